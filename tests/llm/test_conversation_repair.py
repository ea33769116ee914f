"""Repaired conversations against a search over all edits of short ones. All messages are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from tallybook.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn int, role string, text string"


def by_brute_force(rows):
    """The repaired conversation by Dijkstra's search over (position, roles so far), least letters first."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, marks = set(), []
    for _, role, text in rows:
        body = (text or "").strip(cr.BLANKS)
        mark = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        marks.append(mark)
        if mark:
            faults[mark] += 1
    pairs = [(a[1] or " ")[:1] + (b[1] or " ")[:1] for a, b in zip(rows, rows[1:])]
    queue, best = [(0, "", 0, "", "")], None
    done = set()
    while queue:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = (cost, audit, out)
            break
        state = (at, roles[-1:], roles == "s", not roles)
        if state in done:
            continue
        done.add(state)
        def legal(r):
            return re.fullmatch("s?(ua)*u?", r) is not None
        for role in ("user", "assistant"):
            if legal(roles + role[0]):
                heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], out + f"\n{role}:"))
        if at < len(rows):
            _, old, text = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, out))
            if marks[at] not in ("blank", "duplicate"):
                extra = 3 * (marks[at] == "truncated")
                for letter, role in (("K", old or " "), ("R", "user"), ("R", "assistant")):
                    if legal(roles + role[:1]):
                        heapq.heappush(queue, (cost + extra + 3 * (letter == "R"), audit + letter, at + 1, roles + role[:1], out + f"\n{role}:{text}"))
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    return (gaps, *faults.values(), illegal, best[0], best[1], hashlib.sha256(best[2][1:].encode()).hexdigest())


def _conversations(n, seed, longest):
    made = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Well. and", "Ok.", "Fine.", "Go on?"]
    for conv in range(n):
        for turn in range(made.randrange(1, longest)):
            if made.random() < 0.9:
                role = made.choice(["system", "user", "assistant", "user", "assistant", "tool"])
                text = made.choice(texts) if made.random() < 0.6 else f"{turn} {made.random()}."
                for _ in range(1 + (made.random() < 0.1)):
                    yield conv, turn, role, text


@pytest.mark.parametrize("piece_rows", [4096, 2])
def test_equals_search_over_all_edits(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(cr, "PIECE_ROWS", piece_rows)
    rows = list(_conversations(150, piece_rows, 9))
    found = {r[0]: tuple(r)[1:] for r in cr.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {}
    for conv, *rest in rows:
        expected.setdefault(conv, []).append(tuple(rest))
    assert found == {conv: by_brute_force(r) for conv, r in expected.items()}


def test_pieces_of_long_conversations_give_the_same_repair():
    made = random.Random(1)
    kinds = "".join(made.choice("suasuauauaUAxoO") for _ in range(500))
    whole = cr.edits(kinds, *cr.crossings([cr._summary(kinds)]))
    cuts = [0, 1, 7, 250, 251, 499, 500]
    parts = [kinds[a:b] for a, b in zip(cuts, cuts[1:])]
    states = cr.crossings([cr._summary(p) for p in parts])
    assert [e for p, a, b in zip(parts, states, states[1:]) for e in cr.edits(p, a, b)] == whole


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (2, 5, "user", "Hi."), (2, 5, "user", "Hi."), (None, 0, "user", "Hm."), (3, 1, "s", "x" * 300000)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", audit int")
    asked = spark.createDataFrame([(1,), (2,), (4,), (None,)], "conv_id long")
    found = {r["conv_id"]: r for r in cr.repair_conversations(df, asked).collect()}
    assert set(found) == {1, 2, 4, None}
    assert (found[1]["blank"], found[1]["gaps"], found[1]["audit"], found[1]["cost"]) == (1, 0, "DKI", 7)
    assert (found[2]["duplicate"], found[2]["illegal"], found[2]["audit"]) == (1, 1, "KDI")
    assert found[4]["audit"] == "" and found[4]["repaired_sha256"] == hashlib.sha256().hexdigest()
    assert cr.repair_conversations(df.limit(0)).collect() == []
