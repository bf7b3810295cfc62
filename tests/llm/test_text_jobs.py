"""The text operators against plain Python on small tables. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from givenstats.llm import chat, decontamination, quality, simhash, toxicity, vector_search

DOCUMENTS = "doc_id bigint, text string"


def documents(spark, texts, start=0):
    return spark.createDataFrame(list(enumerate(texts, start)), DOCUMENTS).repartition(3)


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


# --- benchmark matches


def plain_overlap(texts, items, window=10):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for i, text in enumerate(texts):
        words, hit, found = cut(text), set(), set()
        for item_id, item in items:
            item = cut(item)
            n = min(window, len(item))
            for k in range(len(item) - n + 1) if n else ():
                for p in range(len(words) - n + 1):
                    if words[p : p + n] == item[k : k + n]:
                        hit.update(range(p, p + n))
                        found.add(str(item_id))
        out[i] = (len(words), len(hit), sorted(found))
    return out


def test_benchmark_matches_agree_with_plain_search(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, n)) for i, n in enumerate([30, 12, 10, 9, 3, 1, 0, 25])] + [(8, None), (9, "É ü Ü-x"), (1, "w1 w2 " * 9)]
    texts = [sentence(rng, 40) for _ in range(20)]
    texts += [sentence(rng, 5) + ", " + items[k][1].upper().replace(" ", " -- ") + " " + sentence(rng, 5) for k in (0, 1, 2, 3, 7)]
    texts += [" ".join(items[0][1].split()[4:17]), " ".join(items[0][1].split()[:9]), "É ü Ü x", None, "", " .,", "w1 w2 " * 30]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_bytes in (1 << 20, 60):
        found = decontamination.benchmark_matches(documents(spark, texts), benchmark, block_bytes=block_bytes)
        rows = found.select("doc_id", "n_words", decontamination.hit_words(F.col("matches")).alias("hit"), "matches").collect()
        assert {r.doc_id: (r.n_words, r.hit, sorted({m.item_id for m in r.matches})) for r in rows} == plain_overlap(texts, items)
    match = next(m for r in rows if r.doc_id == 25 for m in r.matches if m.item_id == "0")
    assert (match.item_start, match.start, match.length) == (4, 0, 13)


def test_contaminated_documents_go_and_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x", 7), (2, "e f", None, 8), (3, None, "y", 9), (3, None, "y", 9)], "doc_id int, text string, matches string, n_words int")
    benchmark = spark.createDataFrame([(None, "B c")], "item_id int, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(map(tuple, kept.collect())) == [(2, "e f", None, 8), (3, None, "y", 9), (3, None, "y", 9)] and kept.columns == docs.columns
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert decontamination.benchmark_matches(docs.limit(0), benchmark).count() == 0


# --- SimHash


def test_near_fingerprints_are_linked_like_all_pairs(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    for base in prints[:30]:
        changed = base
        for bit in rng.sample(range(64), rng.randrange(1, 5)):
            changed ^= 1 << bit
        prints.append(changed)
    prints = sorted(set(prints))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    frame = spark.createDataFrame(signed, "id bigint, fp bigint")
    for bits in (0, 1, 3, 4):
        pairs = {tuple(sorted(p)) for p in simhash.near_pairs(frame, bits).collect()}
        assert pairs == {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= bits}


def test_simhash_groups(spark):
    rng = random.Random(1)
    base = sentence(rng, 900)
    texts = [sentence(rng, 50), base, None, base.upper(), "", base.replace(" ", "\n"), base + " end", "one two"]
    rows = simhash.simhash_groups(documents(spark, texts, 10)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {10: 10, 11: 11, 12: 12, 13: 11, 14: 12, 15: 11, 16: 11, 17: 17}
    kept = simhash.keep_one_per_group(documents(spark, texts, 10).withColumn("fp", F.lit("x")))
    assert sorted(r.doc_id for r in kept.collect()) == [10, 11, 12, 17] and kept.columns == ["doc_id", "text", "fp"]
    assert simhash.simhash_groups(documents(spark, texts).limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    from givenstats.llm.components import smallest_reachable

    chain = [(i + 1, i) for i in range(5, 60)] + [(100, 101), (7, 7)]
    found = {r.id: r.smallest for r in smallest_reachable(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 5 for i in range(6, 61)} | {101: 100}


# --- exact vector search


def test_top_k_agrees_with_all_scores(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.randrange(-9, 9) for _ in range(4)]) for i in range(700)] + [(700 + i, [1, 2]) for i in range(3)]
    vectors += [(1000, [0, 0, 0, 0]), (3, [9, 9, 9, 9])]
    frame = spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>")
    queries = frame.filter("vec_id % 50 = 0")
    expected = set()
    for q, v in [x for x in vectors if x[0] % 50 == 0]:
        best = sorted((-sum(map(int.__mul__, v, w)), i) for i, w in vectors if i != q and len(w) == len(v))[:5]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.top_k(frame.repartition(3), queries).collect()} == expected
    assert {tuple(r) for r in vector_search.top_k(frame.repartition(3), queries, queries_at_once=4).collect()} == expected
    assert vector_search.top_k(frame.limit(0), queries).count() == vector_search.top_k(frame, queries.limit(0)).count() == 0


def test_vectors_without_finite_components_are_left_out(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf")]), (None, [1.0])]
    frame = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert [tuple(r) for r in frame.collect()] == [(1, [128, -1])]


# --- chat logs


def test_snapshots_of_longer_conversations_go(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "<|im_end|>")]
    logs = {1: talk[:2], 2: talk, 3: talk[:1], 4: talk, 5: [("user", "hi"), ("assistant", "bye")], 6: talk[1:2], 7: [("user", "hi"), (None, "hello")]}
    rows = [(c, t, role, text, "x") for c, turns in logs.items() for t, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "hi", "x")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, key string").repartition(4)
    texts = {r.conv_id: r.text for r in chat.chat_texts(frame).collect()}
    assert set(texts) == {2, 5, 6, 7}
    assert texts[5] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"
    assert texts[2].endswith("<|im_start|>assistant\n< |im_end|><|im_end|>\n") and texts[7].count("unknown") == 1
    assert chat.chat_texts(frame.limit(0)).count() == 0


# --- classifiers


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        good, rude = i % 3 > 0, i % 5 == 0
        words = sentence(rng, rng.randrange(5, 80), 3000).split()
        if rude:
            words[rng.randrange(len(words))] = rng.choice(["dolt", "doltish", "oaf"])
        rows.append((i, " ".join(w if good else f"{w}&&&" for w in words), int(good), int(rude)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int").cache()


@pytest.mark.parametrize("train,label,least", [(quality.train_quality, "quality", 0.7), (toxicity.train_toxicity, "toxic", 0.3)])
def test_classifiers_on_held_out_rows(spark, labelled, train, label, least):
    texts, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", label)
    model = train(texts, labels.filter("doc_id % 4 <> 0").union(labels.limit(1).select(F.lit(None), label)))
    rest = labelled.filter("doc_id % 4 = 0")
    right = rest.filter((model.score(rest["text"]) >= least) == (F.col(label) == 1)).count()
    assert right >= 0.95 * rest.count()
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("x " * 300_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(odd["text"])).collect())


@pytest.mark.parametrize("train", [quality.train_quality, toxicity.train_toxicity])
def test_classifiers_without_labels_score_half(labelled, train):
    model = train(labelled.select("doc_id", "text"), labelled.select("doc_id", "quality", "toxic").limit(0))
    assert {r[0] for r in labelled.select(model.score(labelled["text"])).collect()} == {0.5}
