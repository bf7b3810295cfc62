"""The whole pipeline on small tables. All texts are made up for the tests."""

import random

import corpus_pipeline
from givenstats.scratch import staged


def words(rng, n, some="river stone light wind bridge garden letter market school winter"):
    return " ".join(rng.choice(some.split()) + rng.choice(["", "s", "y"]) for _ in range(n))


def tables(spark, folder, documents, labels, benchmark):
    documents = spark.createDataFrame(documents, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name, frame in (
        ("documents", documents),
        ("labels", spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")),
        ("benchmark", spark.createDataFrame(benchmark, "item_id bigint, text string")),
    ):
        frame.write.parquet(f"{folder}/{name}.parquet")
    return documents


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(9)
    good = [words(rng, 60) for _ in range(300)]
    poor = [words(rng, 40, "buy cheap pills click win") for _ in range(100)]
    item = words(rng, 30, "quark lepton boson tensor")
    line = words(rng, 12)
    # The copy breaks its line elsewhere, so only its fingerprint gives it away.
    odd = {"copy": "\n".join([good[0][: good[0].index(" ", 200)], good[0][good[0].index(" ", 200) + 1 :]]), "leak": f"{words(rng, 20)} {item} {words(rng, 20)}", "line": f"{line}\n{words(rng, 50)}", "again": f"{line}\n{words(rng, 50)}", "null": None}
    texts = good + poor + list(odd.values())
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, int(i < len(good)), 0) for i in range(400)]
    docs = tables(spark, tmp_path, rows, labels, [(1, item)])
    copy, leak, first, again, _ = range(400, 405)
    gone = [set(range(300, 400)), set(), {copy}, {leak}]
    for (name, stage), without in zip(corpus_pipeline.STAGES, gone):
        before, docs = docs, staged(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.schema.names == before.schema.names, name
        lost = {r.doc_id for r in before.collect()} - {r.doc_id for r in docs.collect()}
        assert lost - {404} == without, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert kept[first] == odd["line"] and kept[again] == odd["again"].split("\n")[1]
    # Good texts are to be 97 % of the words, and there are no others left.
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= kept.keys() and 0.9 * len(kept) < len(mixed) <= len(kept)


def test_nothing_in_nothing_out(spark, tmp_path):
    tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
