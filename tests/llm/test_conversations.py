"""Repairing conversations against an exhaustive search over edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from scorekit.llm import conversations
from scorekit.llm.conversations import repair_report, repaired_turns

# Conversations are made up for these tests, faults included.
SCHEMA = "conv_id long, turn long, role string, text string"


def _cheapest(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """Cost, edits and repaired lines: the first path to a well-formed end by cost and then by edits."""
    queue, seen = [(0, "", 0, "", "")], set()
    while queue:
        cost, edits, at, last, lines = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, lines[1:]
        if (at, last) in seen:
            continue
        seen.add((at, last))

        def go(price, edit, to, role, line):
            if role is None or role == "s" and last == "" or role == "u" and last != "u" or role == "a" and last == "u":
                heapq.heappush(queue, (cost + price, edits + edit, to, last if role is None else role, lines + line))
        for new in ("user", "assistant"):
            go(3, "I", at, new[0], f"\n{new}:")
        if at < len(rows):
            role, text, fault = rows[at]
            go(4, "D", at + 1, None, "")
            if fault not in ("blank", "duplicate"):
                broken = 3 * (fault == "truncated")
                go(broken, "K", at + 1, role[:1] or "-", f"\n{role}:{text}")
                for new in ("user", "assistant"):
                    go(3 + broken, "R", at + 1, new[0], f"\n{new}:{text}")
    raise AssertionError


def _expected(turns: list[tuple]) -> tuple:
    turns = [(t, r or " ", x or " ") for t, r, x in turns]
    seen, rows = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    cost, edits, lines = _cheapest(rows)
    faults = [fault for *_, fault in rows]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256(lines.encode()).hexdigest())


def _conversation(rng: random.Random, turns: int) -> list[tuple]:
    roles, weights = ["system", "user", "assistant", "tool", None], rng.choice([[1, 5, 5, 1, 1], [9, 1, 1, 0, 0], [0, 0, 0, 1, 1]])
    texts = ["One.", "Two?", "Three", "Four\n", " \t", "", None, "Cinq !\n", "six"] + [f"Turn {k}." for k in range(30)]
    return [(k + rng.choice((0, 0, 5)) * (k > 3) if rng.random() < 0.95 else None, rng.choices(roles, weights)[0], rng.choice(texts))
            for k in range(turns)]


def _ordered(turns: list[tuple]) -> list[tuple]:
    """Distinct turn numbers, nulls first, so that the order is beyond doubt."""
    used, out = set(), []
    for turn in turns:
        if turn[0] not in used:
            used.add(turn[0])
            out.append(turn)
    return sorted(out, key=lambda t: (t[0] is not None, t[0] or 0))


def test_repairs_match_an_exhaustive_search(spark):
    rng = random.Random(4)
    made = {k: _ordered(_conversation(rng, rng.randint(1, 12))) for k in range(300)}
    rows = [(k, *turn) for k, turns in made.items() for turn in turns]
    rng.shuffle(rows)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: _expected(turns) for k, turns in made.items()}


@pytest.mark.parametrize("roles", [("user", "assistant"), ("system", "system"), ("tool", None), ("user", "user", "assistant")])
def test_long_conversations_are_repaired_in_pieces(spark, monkeypatch, roles):
    """One conversation lies over many parts, whose last costs differ from the first guess."""
    rng = random.Random(len(roles[0]))
    endings = (".", "", "?") if roles[0] != "tool" else ("",)
    long = [(k, rng.choice(roles), f"turn {k}{rng.choice(endings)}") for k in range(3000)] + [(3000, "user", "Bye.")]
    short = {k: _ordered(_conversation(rng, 8)) for k in (1, 2, 8, 9)}
    rows = [(5, *turn) for turn in long] + [(k, *turn) for k, turns in short.items() for turn in turns]
    ran = []
    run_pieces = conversations._run_pieces
    monkeypatch.setattr(conversations, "_run_pieces", lambda ordered, wanted: ran.append(len(wanted)) or run_pieces(ordered, wanted))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert ran and ran[0] >= 5
    assert got == {k: _expected(turns) for k, turns in {5: long, **short}.items()}


def test_repaired_turns_are_well_formed(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Are you there?"), (2, 0, "assistant", "Hi."), (3, 0, "user", " "),
            (None, 4, "user", "No id."), (None, 5, "assistant", "None.")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS edits", "7 AS place")
    got = [tuple(r) for r in repaired_turns(turns).orderBy("conv_id", "position").collect()]
    assert got == [(None, 0, "user", "No id.", "K"), (None, 1, "assistant", "None.", "K"),
                   (1, 0, "user", "Hello.", "K"), (1, 1, "assistant", "Are you there?", "R"),
                   (2, 0, "user", "", "I"), (2, 1, "assistant", "Hi.", "K")]


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
