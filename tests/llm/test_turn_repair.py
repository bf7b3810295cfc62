"""Repair of conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import random
import re

from givenstats.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, extra int"


def cheapest(rows):
    """Cost, audit and repaired turns, by trying every sequence of edits that costs no more than deleting all."""
    best = [(4 * len(rows), "D" * len(rows), [])]

    def search(i, cost, audit, made):
        if cost > best[0][0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in made)):
            best[0] = min(best[0], (cost, audit, made))
        for role in ("user", "assistant"):
            search(i, cost + 3, audit + "I", made + [(role, "")])
        if i < len(rows):
            role, text, fault = rows[i]
            search(i + 1, cost + 4, audit + "D", made)
            if fault not in ("blank", "duplicate"):
                cut = 3 * (fault == "truncated")
                search(i + 1, cost + cut, audit + "K", made + [(role, text)])
                for other in ("user", "assistant"):
                    search(i + 1, cost + cut + 3, audit + "R", made + [(other, text)])

    search(0, 0, "", [])
    return best[0]


def plain_repair(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    seen, marked = set(), []
    for _, role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        marked.append((role, text, fault))
    cost, audit, made = cheapest(marked)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults = [f for _, _, f in marked]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), made


def test_repairs_agree_with_a_search_through_all_edits(spark):
    rng = random.Random(5)
    rows = []
    for conv_id in range(300):
        for turn in range(rng.randrange(1, 5)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            text = rng.choice(["Yes.", "No!", "Why? ", "cut", "cut short,\n", "", " \t", None, "é.", " "])
            turn = rng.choice([turn, turn, turn * 3, None])
            rows += [(conv_id, turn, role, text, 1)] * rng.choice([1, 1, 1, 2])
    rows += [(None, 1, "user", "Hello.", 1)]
    found = turn_repair.repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    wanted = {c: plain_repair([r[1:4] for r in rows if r[0] == c]) for c in range(300)}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {r.conv_id: tuple(r[c] for c in columns) for r in found.conversations.collect()} == {c: w[0] for c, w in wanted.items()}
    turns = {}
    for r in sorted(found.turns.collect(), key=lambda r: (r.conv_id, r.place)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns == {c: made for c, (_, made) in wanted.items() if made}
    digests = {r.conv_id: r.sha256 for r in turn_repair.text_digests(found.turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest() for c, made in turns.items()}


def test_a_long_conversation_crosses_batches(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.", 0) for t in range(25_000)] + [(2, 0, "user", "Cut", 0)] + [(3, 1, "user", "Yes.", 0)] * 12_000
    found = turn_repair.repair(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: (r.cost, r.audit) for r in found.conversations.collect()}
    assert got == {1: (0, "K" * 25_000), 2: (4, "D"), 3: (4 * 11_999 + 3, "K" + "D" * 11_999 + "I")}
    digest = hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows[:25_000]).encode()).hexdigest()
    assert {r.conv_id: r.sha256 for r in turn_repair.text_digests(found.turns).collect()}[1] == digest


def test_no_conversations(spark):
    found = turn_repair.repair(spark.createDataFrame([], SCHEMA))
    assert found.conversations.count() == 0 and turn_repair.text_digests(found.turns).count() == 0
