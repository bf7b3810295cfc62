"""The audit of sources against plain Python. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from givenstats.llm import source_audit

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int"


def plain_audit(rows, least=3, top=200):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def share(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (counter[t] + 1) // total for t in kept}

        p = {s: share(counts[lang, s]) for s in sources}
        q = share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources - {s}]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(found, 1) if part == "pair" or i <= top}
    return out


def audit(spark, rows, **options):
    frame = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    found = source_audit.source_divergence(frame, **options).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


def texts(n, seed=1):
    rng = random.Random(seed)
    words = [w + rng.choice("aeiouéßб") for w in "Tree house RIVER stone light wind é ж ñandú fire x".split() for _ in range(4)]
    rows = []
    for _ in range(n):
        source = rng.choice(["news", "web", "web", "web", "books", None, ""])
        some = words[: 10 + 9 * (source == "web")]
        rows.append((rng.choice([" ", "-", "3 ", "\x00", ", "]).join(rng.choices(some, k=rng.randrange(30))), rng.choice(["en", "en", "de", None]), source))
    return rows + [(None, "en", "void"), ("", "xx", "a"), ("once", "xx", "b"), ("once", "xx", "b"), ("...", "yy", "alone")]


def test_audit_agrees_with_plain_python(spark):
    rows = texts(400)
    assert audit(spark, rows) == plain_audit(rows)
    assert audit(spark, rows, top_terms=3, least_documents=1) == plain_audit(rows, least=1, top=3)


def test_small_pieces_and_shards_change_nothing(spark, monkeypatch):
    rows = texts(150, seed=2) + [("river Stone " * 5000, "en", "web")] * 3
    for name, value in (("PIECE_BYTES", 100), ("HELD_COUNTS", 5), ("SHARD_COUNTS", 7)):
        monkeypatch.setattr(source_audit, name, value)
    assert audit(spark, rows) == plain_audit(rows)


def test_large_counts_stay_exact(spark):
    n = 3_000_000_000_000
    found = spark.range(1).select(source_audit._probability(source_audit.F.lit(n), source_audit.F.lit(2 * n + 1)).alias("p")).first()
    assert found.p == 1 + 1_000_000_000 * (n + 1) // (2 * n + 1)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_nothing_to_compare(spark, rows):
    assert audit(spark, rows) == set()
