"""Rates for target shares of domains. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from givenstats.llm import mixing


def test_steps_reach_the_targets(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.3, 0.1, 0.2], 500)
    words = rng.integers(0, 900, 500)
    weighed = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(words, posteriors)], "n_words bigint, posteriors array<double>")
    steps = mixing.fit_steps(weighed.repartition(4), [0.2, 0.5, 0.3])
    rates = mixing._rates(posteriors, steps)
    assert (rates >= 0).all()
    assert np.allclose((words * rates) @ posteriors / words.sum(), [0.2, 0.5, 0.3], rtol=0.001)
    assert len(mixing.fit_steps(weighed.limit(0), [0.2, 0.5, 0.3])) == 0


def test_small_targets_are_met_as_closely_as_large_ones(spark):
    rng = np.random.default_rng(2)
    posteriors = np.vstack([rng.dirichlet([9, 0.5, 0.5], 800), rng.dirichlet([0.5, 4, 4], 200)])
    words = rng.integers(1, 900, 1000)
    weighed = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(words, posteriors)], "n_words bigint, posteriors array<double>")
    rates = mixing._rates(posteriors, mixing.fit_steps(weighed, [0.94, 0.02, 0.04]))
    assert (rates >= 0).all() and np.allclose((words * rates) @ posteriors / words.sum(), [0.94, 0.02, 0.04], rtol=0.001)


def test_columns_of_any_name_stay(spark):
    rows = [(i, "boat tide gull reef " * 3, i, 2 * i, 3, 4, "sea") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id int, _print int, _copies int, _copy int, domain string")
    mixed = mixing.mix(docs, docs.limit(0), {"sea": 1.0})
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect())) == sorted(rows)


def test_mixed_corpus_has_the_target_shares(spark):
    rng = random.Random(1)
    kinds = {"sea": "boat tide gull reef".split(), "farm": "barn crop plough calf".split()}
    rows = []
    for i in range(900):
        domain = "sea" if i % 4 else "farm"
        rows.append((i, " ".join(rng.choice(kinds[domain] + ["the", "a", "of"]) for _ in range(rng.randrange(8, 60))), domain, "x"))
    rows += [(900, None, "sea", "y"), (None, "boat", None, "y"), (901, "", None, "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, domain string, copies string").repartition(3)
    labelled = docs.filter("doc_id % 3 = 0").select("doc_id", "domain")
    mixed = mixing.mix(docs, labelled, {"sea": 0.4, "farm": 0.6})
    assert mixed.columns == docs.columns
    words = F.sum(F.size(F.split("text", " ")))
    sums = {r[0]: r[1] for r in mixed.filter("domain is not null and text is not null").groupBy("domain").agg(words).collect()}
    assert abs(sums["farm"] / sum(sums.values()) - 0.6) < 0.05
    assert mixing.mix(docs.limit(0), labelled, {"sea": 0.4, "farm": 0.6}).count() == 0


def test_a_domain_without_examples_takes_no_share_of_others(spark):
    rows = [(i, "boat tide gull reef" if i % 2 else "barn crop plough calf", "sea" if i % 2 else "farm") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, domain string")
    shares = {"sea": 0.3, "farm": 0.69, "city": 0.01}
    rates = mixing.mixing_rates(docs, docs, shares).collect()
    assert all(r.posteriors[2] < 0.001 for r in rates)
    sea = sum(r.rate for r in rates if r.doc_id % 2)
    assert abs(sea / sum(r.rate for r in rates) - 0.3) < 0.02
