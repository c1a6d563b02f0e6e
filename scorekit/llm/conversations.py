"""Repair the structure of conversations with the cheapest edits.

A conversation is well formed when it is empty, or is an optional system turn and then user and
assistant turns in pairs. Its turns may be kept (free), given the other role (3), deleted (4) or
joined by new empty turns (3); a turn that breaks off and stays costs 3 more. Turns without text
and repeated ones must go. Among the cheapest repairs, the one whose edits come first in the
alphabet (D, I, K, R) is taken.

This is a shortest path, found from the end: how much each state of the grammar still costs from
a turn on. A conversation may be too long for one task, so turns are sorted over ranges and a
conversation may run through several. Such pieces all start at once from a guess of the costs at
their right border. Costs that differ by a constant lead to the same edits, and few such vectors
exist; pieces run again until each has met the vector that its right neighbour really hands over.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.tables import materialise, whole_groups
from scorekit.llm.words import slices
from scorekit.operators.joins import sized_broadcast

INSERT, RENAME, DELETE, BROKEN_OFF = 3, 3, 4, 3
WHITE = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}

# States of the grammar: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_DUE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the role a new or renamed turn gets
_NEXT = {state: _AFTER[role][state] for state, role in _DUE.items()}
_END = (0, 2 * INSERT, INSERT, 0)  # costs when no turn is left

# What a turn is to the search: its role's initial, with a capital if it breaks off, or '-' if it must go.
MUST_GO = "-"

Costs = tuple[int, int, int, int]
_PIECE = pa.schema([("part", pa.int64()), ("last", pa.bool_()), *((name, pa.list_(pa.int32())) for name in ("after", "before", "exits"))])


@lru_cache(maxsize=None)
def _costs(turn: str, after: Costs) -> Costs:
    """Cost from each state on, this turn included, given the costs ``after`` it."""
    broken = BROKEN_OFF * turn.isupper()
    best = []
    for state in range(4):
        ways = [DELETE + after[state], RENAME + broken + after[_NEXT[state]]]
        kept = _AFTER.get(turn.lower(), {}).get(state)
        best.append(min(ways if kept is None else [*ways, broken + after[kept]]))
    for _ in range(2):  # new turns before this one
        best = [min(best[state], INSERT + best[_NEXT[state]]) for state in range(4)]
    return tuple(best)


@lru_cache(maxsize=None)
def _before(turn: str, after: Costs) -> Costs:
    """The same less the smallest, as only differences decide."""
    if turn == MUST_GO:
        return after
    costs = _costs(turn, after)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def _edit(turn: str, after: Costs, state: int) -> tuple[str, str, int]:
    """The least cheapest edits at a turn, the roles of the turns that come out, and the state then."""
    if turn == MUST_GO:
        return "D", "", state
    costs, edits, roles = _costs(turn, after), "", ""
    while DELETE + after[state] != costs[state]:
        due, following = _DUE[state], _NEXT[state]
        if INSERT + costs[following] == costs[state]:
            edits, roles, state = edits + "I", roles + due, following
            continue
        kept = _AFTER.get(turn.lower(), {}).get(state)
        if kept is not None and BROKEN_OFF * turn.isupper() + after[kept] == costs[state]:
            return edits + "K", roles + turn.lower(), kept
        return edits + "R", roles + due, following
    return edits + "D", roles, state


def _ending(state: int) -> tuple[str, str]:
    """New turns that complete a conversation, and their roles."""
    roles = {SYSTEM: "ua", USER: "a"}.get(state, "")
    return "I" * len(roles), roles


def _backward(turns: list[str], after: Costs) -> list[Costs]:
    """The costs after each turn, and before the first as the last entry; all from the end."""
    costs = [after]
    for turn in reversed(turns):
        costs.append(_before(turn, costs[-1]))
    return costs


def _exits(turns: list[str], costs: list[Costs]) -> list[int]:
    """The state a piece is left in, for each state it is entered in."""
    states = list(range(4))
    for turn, after in zip(turns, costs[-2::-1]):
        states = [_edit(turn, after, state)[2] for state in states]
    return states


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``, other columns ignored.

    ``gaps`` counts the numbers missing between the first and last turn; ``blank``, ``duplicate``
    and ``truncated`` the turns with such a fault, the first that applies; ``illegal`` the
    neighbours whose roles can't follow each other; ``cost`` is that of the repair, ``audit`` its
    edits in order, and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.

    A null role or text counts as one space. Turns without a number come first and don't count as
    gaps; equal numbers stand by role and then in a fixed order. Turns without a conversation id are
    one conversation. An empty table gives no rows.
    """
    schema = (f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, "
              "truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    return _with_edits(turns).mapInArrow(_report_rows, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``role``, ``text`` and the ``edit`` that made the turn.

    Turns are read as in :func:`repair_report`; conversations without a turn left give no rows.
    """
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long, role string, text string, edit string"
    return _with_edits(turns).mapInArrow(_repaired_rows, schema)


def _with_edits(turns: DataFrame) -> DataFrame:
    """Every turn with its edits, whole conversations in order inside a partition.

    Only here do texts move, once. The edits were found on narrow rows and come in beside the
    turns: in the sort each row of edits stands right before the turn it belongs to.
    """
    space = F.lit(" ")
    role, text = F.coalesce(F.col("role").cast("string"), space), F.coalesce(F.col("text").cast("string"), space)
    read = materialise(turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(text).alias("digest"),
                                    F.monotonically_increasing_id().alias("row")), "turns")
    ordered = _in_order(read)
    edits = _find_edits(ordered, _settle(ordered))
    keys = ["conv_id", "turn", "role", "digest", "row"]
    return (read.withColumn("fault", F.lit(None).cast("string")).withColumn("edits", F.lit(None).cast("string"))
            .withColumn("roles", F.lit(None).cast("string"))
            .unionByName(edits.withColumn("text", F.lit(None).cast("string")))
            .repartition("conv_id").sortWithinPartitions(*keys, F.col("text").isNotNull())
            .select("conv_id", "turn", "role", "text", "fault", "edits", "roles"))


def _in_order(turns: DataFrame) -> DataFrame:
    """What the search needs of each turn, in narrow rows, with its ``place`` along all
    conversations and the sorted range, ``part``, that it fell in."""
    same = ["conv_id", "role", "digest"]
    repeated = turns.groupBy(*same).agg(F.min(F.struct("turn", "row")).alias("first"), F.count(F.lit(1)).alias("copies"))
    repeated = sized_broadcast(repeated.where("copies > 1").drop("copies")).alias("repeated")
    match = [F.col(f"turns.{name}").eqNullSafe(F.col(f"repeated.{name}")) for name in same]
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE))
    faults = turns.select("conv_id", "turn", "role", "digest", "row", (trimmed == "").alias("blank"),
                          F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("ended")).alias("turns")
    fault = (F.when(F.col("blank"), "blank").when(F.struct("turn", "row") != F.col("first"), "duplicate")
             .when(~F.col("ended"), "truncated"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    keys = ["conv_id", "turn", "role", "digest", "row"]
    placed = (faults.join(repeated, match, "left").select(*[f"turns.{key}" for key in keys], fault.alias("fault"))
              .withColumn("symbol", symbol).repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("place", F.monotonically_increasing_id()))
    return materialise(placed.withColumn("part", F.shiftright("place", 33)), "turns_in_order")


@dataclass
class Borders:
    """What pieces of conversations that run through several parts take over from their neighbours."""

    costs: dict[int, Costs] = field(default_factory=dict)   # by part: after its last turn
    state: dict[int, int] = field(default_factory=dict)     # by part: before its first turn


def _settle(ordered: DataFrame) -> Borders:
    """Find the borders of all pieces. The driver only sees a few numbers per part."""
    ends = ordered.groupBy("part").agg(F.min_by("conv_id", "place"), F.max_by("conv_id", "place")).collect()
    chains: list[list[int]] = []  # parts that one conversation runs through
    last = None
    for part, first_id, last_id in sorted(ends, key=lambda row: row[0]):
        if last is not None and last[1] == first_id:
            if last[2]:
                chains[-1].append(part)
            else:
                chains.append([last[0], part])
        last = part, last_id, last is not None and last[1] == first_id == last_id
    known: dict[tuple[int, bool, Costs], tuple[Costs, list[int]]] = {}
    borders, guesses = Borders(), {_END}
    while True:
        open_pieces = []
        for chain in chains:
            # A piece is the last conversation of its part, except where the conversation ends.
            pieces = [(part, True) for part in chain[:-1]] + [(chain[-1], False)]
            after, met = _END, []
            for piece in reversed(pieces):
                met.append((piece, after))
                if (*piece, after) not in known:
                    open_pieces += pieces[:len(pieces) - len(met) + 1]
                    break
                after = known[(*piece, after)][0]
            else:
                state = START
                for (part, goes_on), costs in reversed(met):
                    if part != chain[0]:
                        borders.state[part] = state
                    if goes_on:
                        borders.costs[part] = costs
                    state = known[(part, goes_on, costs)][1][state]
        wanted = {piece: [g for g in guesses if (*piece, g) not in known] for piece in open_pieces}
        if not wanted:
            return borders
        for part, is_last, after, before, exits in _run_pieces(ordered, wanted):
            known[part, is_last, tuple(after)] = tuple(before), exits
            guesses.add(tuple(before))


def _run_pieces(ordered: DataFrame, wanted: dict[tuple[int, bool], list[Costs]]) -> list:
    """Costs before each piece and the states it is left in, for each guess of the costs after it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            part, found = table["part"][0].as_py(), []
            conversations = list(_conversations(table))
            for is_last, turns in ((False, conversations[0]), (True, conversations[-1])):
                for after in wanted.get((part, is_last), []):
                    costs = _backward(turns, after)
                    found.append((part, is_last, list(after), list(costs[-1]), _exits(turns, costs)))
            if found:
                yield from _batches(found, _PIECE)

    parts = sorted({part for part, _ in wanted})
    return (_by_part(ordered.where(F.col("part").isin(parts)))
            .mapInArrow(run, "part long, last boolean, after array<int>, before array<int>, exits array<int>").collect())


def _by_part(ordered: DataFrame) -> DataFrame:
    return ordered.repartition("part").sortWithinPartitions("place")


def _conversations(table: pa.Table) -> Iterator[list[str]]:
    """The symbols of each conversation in a part."""
    ids = table["conv_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    symbols = table["symbol"].to_pylist()
    cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
    for start, end in zip(cuts, cuts[1:]):
        yield symbols[start:end]


def _find_edits(ordered: DataFrame, borders: Borders) -> DataFrame:
    """The edits at each turn and the roles that come out of them."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            part, edits, roles = table["part"][0].as_py(), [], []
            conversations = list(_conversations(table))
            for number, turns in enumerate(conversations):
                goes_on = number == len(conversations) - 1 and part in borders.costs
                state = borders.state.get(part, START) if number == 0 else START
                costs = _backward(turns, borders.costs[part] if goes_on else _END)
                for turn, after in zip(turns, costs[-2::-1]):
                    done, made, state = _edit(turn, after, state)
                    edits.append(done)
                    roles.append(made)
                if not goes_on:
                    done, made = _ending(state)
                    edits[-1] += done
                    roles[-1] += made
            kept = table.select(["conv_id", "turn", "role", "digest", "row", "fault"])
            yield from kept.append_column("edits", pa.array(edits)).append_column("roles", pa.array(roles)).to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema if f.name not in ("symbol", "place", "part"))
    return _by_part(ordered).mapInArrow(find, f"{schema}, edits string, roles string")


@dataclass
class _Turn:
    conv_id: object
    turn: object
    role: str
    text: str
    fault: str | None
    edits: str
    roles: str

    def lines(self) -> Iterator[tuple[str, str, str]]:
        """Role, text and edit of each turn that comes out here."""
        roles = iter(self.roles)
        for edit in self.edits:
            if edit != "D":
                role = next(roles)
                yield self.role if edit == "K" else ROLES[role], "" if edit == "I" else self.text, edit


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[_Turn]:
    """Turns put together from the two rows that each has, one at a time."""
    edits = None
    for batch in batches:
        for part in slices(batch):
            columns = [part.column(name) for name in ("conv_id", "turn", "role", "text", "fault", "edits", "roles")]
            for row in range(part.num_rows):
                conv_id, turn, role, text, *found = (column[row].as_py() for column in columns)
                if text is None:
                    edits = found
                else:
                    yield _Turn(conv_id, turn, role, text, *edits)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``size`` characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 64 + sum(len(value) for value in row if isinstance(value, str))
        if chars > size:
            yield _batch(held, schema)
            held, chars = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)


def _by_conversation(batches: Iterator[pa.RecordBatch], make: Callable, columns: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The rows that ``make`` gives for each conversation, which reaches it turn by turn."""
    first = next(batches, None)
    if first is not None:
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *columns])
        groups = groupby(_turns(chain([first], batches)), key=lambda turn: turn.conv_id)
        yield from _batches(((conv_id, *row) for conv_id, turns in groups for row in make(turns)), schema)


def _repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(turns: Iterator[_Turn]) -> Iterator[tuple]:
        for position, line in enumerate(line for turn in turns for line in turn.lines()):
            yield position, *line

    yield from _by_conversation(batches, rows, [
        ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _by_conversation(batches, lambda turns: [_report(turns)], [
        *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _report(turns: Iterator[_Turn]) -> tuple:
    faults, cost, illegal, audit = Counter(), 0, 0, []
    digest, separator = hashlib.sha256(), b""
    lowest = highest = before = None
    distinct = 0
    for turn in turns:
        faults[turn.fault] += 1
        cost += sum({"D": DELETE, "I": INSERT, "R": RENAME, "K": 0}[edit] for edit in turn.edits)
        cost += BROKEN_OFF * (turn.fault == "truncated" and ("K" in turn.edits or "R" in turn.edits))
        audit.append(turn.edits)
        illegal += before is not None and before + turn.role[:1] not in ("su", "ua", "au")
        before = turn.role[:1]
        if turn.turn is not None:
            distinct += turn.turn != highest
            lowest, highest = turn.turn if lowest is None else lowest, turn.turn
        for role, text, _ in turn.lines():
            digest.update(separator + f"{role}:{text}".encode())
            separator = b"\n"
    gaps = 0 if lowest is None else highest - lowest + 1 - distinct
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest())
