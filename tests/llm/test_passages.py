"""Removal of repeated passages, against plain Python. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from givenstats.llm import substring_dedup

WINDOW = 12


def sentence(rng, n, words=300):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def shared_texts(seed=1):
    """Random texts with exact copies, near copies and passages of others in them."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randrange(1, 90)) for _ in range(40)]
    for _ in range(60):
        words = rng.choice(texts).split() or ["x"]
        start = rng.randrange(len(words))
        part = words[start : start + rng.randrange(1, 70)]
        if rng.random() < 0.4:
            part[rng.randrange(len(part))] = "changed"
        texts.append(rng.choice(["", sentence(rng, 9) + "\n"]) + " ".join(part) + rng.choice(["", "  " + sentence(rng, 9)]))
    return texts + ["a " * 40, "b a " + "a " * 50, None, "", " \n", texts[3], texts[3]]


def plain_removal(texts, window):
    seen, out = {}, {}
    cut = [(t or "").split() for t in texts]
    for i, words in enumerate(cut):
        gone = set()
        runs = [tuple(words[p : p + window]) for p in range(len(words) - window + 1)]
        for p, run in enumerate(runs):
            if seen.get(run, i) < i:
                gone.update(range(p, p + window))
        for run in runs:
            seen.setdefault(run, i)
        out[i] = (len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone))
    return out


def test_repeats_go_as_in_plain_python(spark):
    for seed in (1, 2):
        texts = shared_texts(seed)
        frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("start", F.lit("x")).repartition(5)
        found = {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeats(frame, WINDOW).collect()}
        assert found == plain_removal(texts, WINDOW)
    assert substring_dedup.remove_repeats(frame.limit(0)).count() == 0


def test_rows_with_one_id_or_none(spark):
    text = sentence(random.Random(9), 30)
    rows = [(2, text), (2, text), (2, "x " + text), (None, text), (3, text)]
    kept = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string"), WINDOW).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in kept) == [(0, 0), (2, 0), (2, 0), (2, 0), (3, 30)]


def test_a_passage_twice_in_one_document(spark):
    rng = random.Random(3)
    part, more = sentence(rng, 30), sentence(rng, 20)
    # The second text holds more than the first one does, twice; so do two rows that share an id.
    twice = f"{part} {more} x {part} {more}"
    rows = [(1, f"{part} y"), (2, twice), (3, f"a {part} {more}"), (3, f"b {part} {more}"), (4, f"c {twice}")]
    kept = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string"), WINDOW).collect()
    assert sorted((r.doc_id, r.n_removed) for r in kept) == [(1, 0), (2, 60), (3, 50), (3, 50), (4, 101)]


def test_paths_without_branches_are_brought_together(spark):
    rng = random.Random(6)
    shared = sentence(rng, 400, 10_000)
    frame = spark.createDataFrame([(i, shared) for i in range(5)] + [(9, sentence(rng, 50))], "doc_id int, text string")
    found = substring_dedup.repeated_passages(frame, WINDOW).collect()
    assert sorted((r.doc_id, r.start, r.length) for r in found) == [(i, 0, 400) for i in range(1, 5)]
