"""Shared passages and near-repeated lines, against plain Python. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from givenstats.llm import line_dedup, suffix_dedup
from test_passages import WINDOW, plain_removal, sentence, shared_texts


def test_passages_of_earlier_documents_are_found(spark):
    for seed in (1, 2, 3):
        texts = shared_texts(seed)
        frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("place", F.lit("x")).repartition(5)
        rows = suffix_dedup.repeated_passages(frame, WINDOW).collect()
        removed = {i for i, (_, gone, _) in plain_removal(texts, WINDOW).items() if gone}
        assert {r.doc_id for r in rows} == removed
        for r in rows:
            words = texts[r.doc_id].split()
            assert r.source_doc_id < r.doc_id and WINDOW <= r.n_words <= len(words) - r.start
            others = [f" {' '.join(t.split())} " for i, t in enumerate(texts) if t and i != r.doc_id]
            assert any(f" {' '.join(words[r.start : r.start + WINDOW])} " in t for t in others)
    assert suffix_dedup.repeated_passages(frame.limit(0), WINDOW).count() == 0


def plain_passages(texts, window):
    """``doc_id``, ``start``, ``n_words`` and ``source_doc_id`` of all passages, run by run."""
    first, out = {}, set()
    for i, text in enumerate(texts):
        words, found = (text or "").split(), []
        for p in range(len(words) - window + 1):
            source = first.setdefault(tuple(words[p : p + window]), i)
            if source == i:
                continue
            if found and found[-1][1:] == [p - 1, source]:
                found[-1][1] = p
            else:
                found.append([p, p, source])
        out |= {(i, start, last - start + window, source) for start, last, source in found}
    return out


def passages(spark, texts, window=WINDOW):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    return sorted(map(tuple, suffix_dedup.repeated_passages(frame, window).collect()))


def covered(passages):
    return {(i, p) for i, start, n_words, _ in passages for p in range(start, start + n_words)}


def test_passages_around_a_stock_sentence_are_found(spark):
    rng = random.Random(4)
    stock = sentence(rng, 9)
    shared = [f"{sentence(rng, 5)} {stock}" for _ in range(30)]
    texts = [f"{sentence(rng, 20)} {rng.choice(shared)} {sentence(rng, 20)}" for _ in range(200)]
    assert covered(passages(spark, texts)) == covered(plain_passages(texts, WINDOW))


def test_repetitive_passages_are_covered_whole(spark):
    line = "one two three four five six seven eight nine ten "
    texts = ["x " + "a " * 500 + "y", "a " * 400, line * 40, "z " + line * 30 + "a " * 30, "b " * 11]
    assert covered(passages(spark, texts)) == covered(plain_passages(texts, WINDOW))


def test_sources_hold_their_passages(spark):
    for seed in (1, 2, 3):
        texts = shared_texts(seed)
        assert passages(spark, texts) == sorted(plain_passages(texts, WINDOW))
    rng = random.Random(5)
    before, middle, after = (sentence(rng, n) for n in (8, 9, 8))
    # The last text shares its ends with one of the others each, and these two share too little.
    texts = [f"{before} {middle} x", f"y {middle} {after}", f"{before} {middle} {after}"]
    assert passages(spark, texts) == [(2, 0, 17, 0), (2, 8, 17, 1)]


def line_texts(seed):
    rng = random.Random(seed)
    lines = [sentence(rng, rng.randrange(1, 60), 50) for _ in range(40)]
    for _ in range(80):
        words = rng.choice(lines).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        lines.append(" ".join(words) + rng.choice(["", " more"]))
    rng.shuffle(lines)
    return ["\n".join(lines[i : i + 4]) + rng.choice(["", "\n", "\n\n"]) for i in range(0, 120, 4)] + [None, "", "\n \n"]


def plain_repeats(texts):
    seen, out = [], set()
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            if words := line.lower().split():
                own = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
                if any(5 * len(own & x) >= 4 * len(own | x) for x in seen):
                    out.add((i, n))
                seen.append(own)
    return out


def test_repeated_lines_agree_with_all_pairs(spark):
    for seed in (1, 2):
        texts = line_texts(seed)
        frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("line", F.lit(1)).repartition(3)
        expected = plain_repeats(texts)
        assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(frame).collect()} == expected
    kept = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame).collect()}
    for i, text in enumerate(texts):
        left = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in expected)
        assert kept.get(i, "gone") == (left if not (text or "").split() or left.split() else "gone")
    assert line_dedup.remove_repeated_lines(frame.limit(0)).count() == 0


def test_columns_of_any_name_stay(spark):
    # Made-up texts whose columns are named like those the work needs.
    line = "one two three four five six seven"
    rows = [(1, f"{line}\nother words here", "a", 1, "x"), (2, f"{line}\nmore", "b", 2, "y"), (3, line, "c", 3, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id string, _PRINT int, _lines string")
    kept = line_dedup.remove_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], (2, "more", "b", 2, "y")]
