"""Repair of conversations whose messages were lost, emptied, cut off, repeated or mislabelled.

A proper conversation is an optional system message followed by pairs of a user
and an assistant message. The cheapest edits that lead there are found over four
states: nothing yet, after the system message, after a user, after an assistant.

Method: Hirschberg's divide and conquer. A stretch of messages is cut in the
middle; the cheapest costs from its start and to its end meet there in one vector
of four states each, the best crossing is fixed, and both halves are solved the
same way, so no table of all messages by states is ever kept. Among equally cheap
crossings the one with the least edit letters wins. Different edits of the same
messages never are a prefix of one another (insertions count to the message they
precede), so comparing the letters of the first halves settles the whole.

Long conversations are cut into pieces of bounded size first. Each piece reports
its cheapest cost from every state to every state, which fixes the crossings
between pieces; then all pieces are repaired independently.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.llm.storage import stored
from tallybook.llm.words import column_or_null
from tallybook.operators.joins import bounded_broadcast

#: A piece of a conversation ends after this many stored messages or bytes of text.
PIECE_ROWS, PIECE_BYTES = 4096, 1 << 22

#: Costs of the edits, and what keeping a cut-off message costs on top.
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

BLANKS = " \t\n\v\f\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

#: For each state the role that may come next, apart from a first system message.
_NEXT = ((USER, "u"), (USER, "u"), (ASSISTANT, "a"), (USER, "u"))
_ROLE = {USER: "user", ASSISTANT: "assistant"}

#: Cost of the insertions that complete a conversation ending in each state.
_END = {NOTHING: 0, SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: 0}

#: A state this much dearer than the cheapest one is on no cheapest way: from any state, at most
#: two insertions and one deletion make up for having started from another.
_HOPELESS = 2 * INSERT + DELETE + 1

# A vector holds, per state, (cost above the cheapest, place of its letters among the four), or None.
Vector = tuple[tuple[int, int] | None, ...]


@cache
def _moves(kind: str) -> tuple[dict[int, tuple[int, str]], ...]:
    """Per state: the states that one message can lead to, with least cost and letters.

    kind is the role's first letter (or "o"), in upper case if the message is cut off, or "x" if it must go.
    """
    out = []
    extra = CUT_OFF if kind.isupper() else 0
    for start in range(4):
        ways: dict[int, tuple[int, str]] = {}
        at = start
        for inserted in range(3):
            after, role = _NEXT[at]
            options = [(DELETE, "D", at)]
            if kind != "x":
                options.append((RELABEL + extra, "R", after))
                if kind.lower() == role:
                    options.append((extra, "K", after))
                if kind.lower() == "s" and at == NOTHING:
                    options.append((extra, "K", SYSTEM))
            for cost, letter, to in options:
                way = (INSERT * inserted + cost, "I" * inserted + letter)
                ways[to] = min(ways.get(to, way), way)
            at = after
        out.append(ways)
    return tuple(out)


def _start(state: int) -> Vector:
    return tuple((0, 0) if s == state else None for s in range(4))


def _ranked(best: dict[int, tuple]) -> tuple[int, Vector]:
    """Costs above the cheapest and places of the letters, from state -> (cost, letters' order)."""
    least = min(cost for cost, *_ in best.values())
    places = {key: i for i, key in enumerate(sorted({tuple(order) for _, *order in best.values()}))}
    return least, tuple((best[s][0] - least, places[tuple(best[s][1:])]) if s in best and best[s][0] - least < _HOPELESS else None
                        for s in range(4))


@cache
def _forward(vector: Vector, kind: str) -> tuple[int, Vector]:
    best: dict[int, tuple] = {}
    for state, held in enumerate(vector):
        if held is not None:
            for to, (cost, letters) in _moves(kind)[state].items():
                way = (held[0] + cost, held[1], letters)
                best[to] = min(best.get(to, way), way)
    return _ranked(best)


@cache
def _backward(vector: tuple[int | None, ...], kind: str) -> tuple[int | None, ...]:
    costs = [min((cost + vector[to] for to, (cost, _) in ways.items() if vector[to] is not None), default=None) for ways in _moves(kind)]
    least = min(c for c in costs if c is not None)
    return tuple(None if c is None else c - least for c in costs)


def edits(kinds: str, start: int, end: int) -> list[str]:
    """The letters of the cheapest edits of each message on the way from one state to another."""
    out: list[str] = []

    def solve(low: int, high: int, start: int, end: int) -> None:
        if high - low == 1:
            out.append(_moves(kinds[low])[start][end][1])
            return
        middle = (low + high) // 2
        there = _start(start)
        for kind in kinds[low:middle]:
            there = _forward(there, kind)[1]
        back: tuple[int | None, ...] = tuple(0 if s == end else None for s in range(4))
        for kind in reversed(kinds[middle:high]):
            back = _backward(back, kind)
        crossing = min((held[0] + back[s], held[1], s) for s, held in enumerate(there) if held is not None and back[s] is not None)[2]
        solve(low, middle, start, crossing)
        solve(middle, high, crossing, end)

    if kinds:
        solve(0, len(kinds), start, end)
    return out


def _summary(kinds: str) -> list[int]:
    """For each start and end state the least cost and the place of its letters; -1 where there is no way."""
    out = []
    for start in range(4):
        total, vector = 0, _start(start)
        for kind in kinds:
            cost, vector = _forward(vector, kind)
            total += cost
        for held in vector:
            out += [-1, -1] if held is None else [total + held[0], held[1]]
    return out


def crossings(summaries: Iterable[list[int]]) -> list[int]:
    """The states before, between and after consecutive pieces on the cheapest way through all of them."""
    vector, origins = _start(NOTHING), []
    for summary in summaries:
        best: dict[int, tuple] = {}
        came: dict[int, int] = {}
        for state, held in enumerate(vector):
            for to in range(4):
                cost, place = summary[8 * state + 2 * to : 8 * state + 2 * to + 2]
                if held is not None and cost >= 0:
                    way = (held[0] + cost, held[1], place)
                    if to not in best or way < best[to]:
                        best[to], came[to] = way, state
        vector = _ranked(best)[1]
        origins.append(came)
    states = [min((held[0] + _END[s], held[1], s) for s, held in enumerate(vector) if held is not None)[2]]
    for came in reversed(origins):
        states.append(came[states[-1]])
    return states[::-1]


_FAULTS = ("blank", "duplicate", "truncated", "illegal")

_PIECE = [T.StructField("part", T.IntegerType()), T.StructField("place", T.IntegerType()),
          T.StructField("kinds", T.StringType()), T.StructField("copies", T.ArrayType(T.LongType())),
          T.StructField("roles", T.ArrayType(T.StringType())), T.StructField("texts", T.ArrayType(T.StringType())),
          T.StructField("summary", T.ArrayType(T.LongType())),
          *[T.StructField(n, T.LongType()) for n in (*_FAULTS, "turns", "first_turn", "last_turn")],
          T.StructField("initials", T.StringType())]


class _Piece:
    """Consecutive messages of one conversation, equal ones as one entry with its number of copies.

    Repeats that must go follow their first copy as an entry of their own without a text.
    """

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.bytes = conv_id, 0
        self.kinds: list[str] = []
        self.copies: list[int] = []
        self.roles: list[str] = []
        self.texts: list[str] = []
        self.turns: list[int] = []
        self.faults = dict.fromkeys(_FAULTS, 0)
        self.initials = ""

    def add(self, turn: int | None, role: str, text: str, copies: int, again: bool) -> None:
        body = text.rstrip(BLANKS)
        initial = role[:1] or " "
        pairs = ([self.initials[-1] + initial] if self.initials else [])
        self.faults["illegal"] += sum(p not in ("su", "ua", "au") for p in pairs) + copies - 1
        self.initials = (self.initials or initial)[:1] + initial
        kind = initial if initial in "sua" else "o"
        if not body:
            self.faults["blank"] += copies
            self._entry("x", copies, "", "")
        elif again:
            self.faults["duplicate"] += copies
            self._entry("x", copies, "", "")
        else:
            cut = body[-1] not in ".!?"
            self.faults["truncated"] += cut
            self._entry(kind.upper() if cut else kind, 1, role, text)
            if copies > 1:
                self.faults["duplicate"] += copies - 1
                self._entry("x", copies - 1, "", "")
        if turn is not None and (not self.turns or self.turns[-1] != turn):
            self.turns.append(turn)

    def _entry(self, kind: str, copies: int, role: str, text: str) -> None:
        self.kinds.append(kind)
        self.copies.append(copies)
        self.roles.append(role)
        self.texts.append(text)
        self.bytes += len(text)

    @property
    def full(self) -> bool:
        return len(self.kinds) >= PIECE_ROWS or self.bytes >= PIECE_BYTES

    def row(self, part: int, place: int) -> tuple:
        # Deleting a message leaves the state as it is, so its copies add the same cost to every way.
        return (self.conv_id, part, place, "".join(self.kinds), self.copies, self.roles, self.texts, _summary("".join(self.kinds)),
                *self.faults.values(), len(self.turns), *((self.turns[0], self.turns[-1]) if self.turns else (None, None)), self.initials)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 64) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Pieces of the conversations in messages sorted by conversation and turn."""
    piece, place = None, 0
    for batch in batches:
        for conv_id, turn, role, text, copies, again, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if piece is None or piece.conv_id != conv_id or piece.full:
                if piece is not None:
                    yield piece.row(part, place)
                piece, place = _Piece(conv_id), place + 1
            piece.add(turn, role, text, copies, again)
    if piece is not None:
        yield piece.row(part, place)


_REPAIRED = [T.StructField("part", T.IntegerType()), T.StructField("place", T.IntegerType()), T.StructField("audit", T.StringType()),
             T.StructField("cost", T.LongType()), T.StructField("repaired", T.StringType()),
             *[T.StructField(n, T.LongType()) for n in (*_FAULTS, "turns", "first_turn", "last_turn")], T.StructField("initials", T.StringType())]


def _repair(kinds: str, copies: list[int], roles: list[str], texts: list[str], start: int, end: int, last: bool) -> tuple[str, int, str | None]:
    """Edit letters, cost and repaired messages of one piece."""
    audit, lines, cost, state = [], [], 0, start
    steps = edits(kinds, start, end)
    for kind, times, role, text, letters in zip(kinds, copies, roles, texts, steps, strict=True):
        for letter in letters:
            if letter == "D":
                continue
            if letter == "K" and kind.lower() == "s":
                state, new = SYSTEM, role
            else:
                state = _NEXT[state][0]
                new = role if letter == "K" else _ROLE[state]
            lines.append(f"{new}:{'' if letter == 'I' else text}")
        audit.append(letters + "D" * (times - 1))
        cost += INSERT * letters.count("I") + {"D": DELETE * times, "R": RELABEL, "K": 0}[letters[-1]]
        cost += CUT_OFF if kind.isupper() and letters[-1] != "D" else 0
    while last and state in (SYSTEM, USER):
        state = _NEXT[state][0]
        lines.append(f"{_ROLE[state]}:")
        audit.append("I")
        cost += INSERT
    return "".join(audit), cost, "\n".join(lines) if lines else None


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            conv_id, part, place, kinds, copies, roles, texts, summary, *rest, start, end, last = row
            if start is None:
                (start, end), last = crossings([summary]), True
            yield conv_id, part, place, *_repair(kinds, copies, roles, texts, start, end, last), *rest


class _Whole:
    """One conversation, put together from its pieces in order."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.audit, self.cost, self.digest, self.empty = conv_id, [], 0, hashlib.sha256(), True
        self.faults = [0] * len(_FAULTS)
        self.turns, self.low, self.high, self.initial = 0, None, None, ""

    def add(self, audit: str, cost: int, repaired: str | None, faults: list[int], turns: int, first: int | None, last: int | None, initials: str) -> None:
        self.audit.append(audit)
        self.cost += cost
        if repaired is not None:
            self.digest.update((repaired if self.empty else "\n" + repaired).encode())
            self.empty = False
        self.faults = [a + b for a, b in zip(self.faults, faults, strict=True)]
        if self.initial and self.initial + initials[0] not in ("su", "ua", "au"):
            self.faults[-1] += 1
        self.initial = initials[-1]
        if turns:
            self.turns += turns - (self.high == first)
            self.low, self.high = first if self.low is None else self.low, last

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults, self.cost, "".join(self.audit), self.digest.hexdigest()


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    whole = None
    for batch in batches:
        for conv_id, _, _, audit, cost, repaired, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if whole is None or whole.conv_id != conv_id:
                if whole is not None:
                    yield whole.row()
                whole = _Whole(conv_id)
            whole.add(audit, cost, repaired, rest[: len(_FAULTS)], *rest[len(_FAULTS) :])
    if whole is not None:
        yield whole.row()


def _mapped(df: DataFrame, rows, fields: list[T.StructField]) -> DataFrame:
    """df through a generator of row tuples; the first column, the conversation's id, keeps its type."""
    schema = T.StructType([df.schema["conv_id"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from _batches(rows(batches), to_arrow_schema(schema))

    return df.mapInArrow(run, schema)


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with every conversation, and the cheapest edits that put it right.

    messages: conv_id, turn, role, text; taken by turn, NULL turns first, messages of
    one turn by role and then in a fixed order. A message is blank (nothing but white space), a duplicate (role and text
    came earlier in the conversation) or truncated (its last character is none of
    ``.!?``); the first of these counts. Blank and duplicate messages are deleted
    (cost 4); any message may be deleted, kept (0) or relabelled user or assistant (3);
    an empty user or assistant message may be inserted (3). A truncated message that stays costs 3 more.

    Returns per conversation: conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours whose roles cannot follow each other), cost, audit (the
    edits' first letters: K, R, D, I; the alphabetically least of the cheapest), repaired_sha256
    (of ``role:text`` lines). Roles count by their first letter. NULL roles and texts count as
    empty. Rows without conv_id form one conversation. With ``conversations``, each of its ids has a
    row, also without messages: zeros, an empty audit and the digest of nothing. Other columns are ignored.
    """
    rows = messages.select("conv_id", column_or_null(messages, "turn", "long").cast("long").alias("turn"),
                           F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Where a text comes up again at another turn: its first turn. Only hashes of the texts are shuffled.
    again = (rows.select("conv_id", F.xxhash64("role", "text").alias("said"), F.struct("turn").alias("turn"))
             .groupBy("conv_id", "said").agg(F.min("turn").alias("first"), F.max("turn").alias("last"))
             .filter(~F.col("first").eqNullSafe(F.col("last"))).select(F.col("conv_id").alias("again_in"), F.col("said").alias("again"), "first"))
    again = bounded_broadcast(stored(again, "repeated_messages"))
    # Equal rows become one with a count, so that no number of copies meets in one task.
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    rows = (rows.join(again, F.col("conv_id").eqNullSafe(F.col("again_in")) & (F.xxhash64("role", "text") == F.col("again")), "left")
            .select("conv_id", "turn", "role", "text", "copies",
                    (F.col("first").isNotNull() & ~F.struct("turn").eqNullSafe(F.col("first"))).alias("again")))
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = stored(_mapped(rows.withColumn("part", F.spark_partition_id()), _cut, _PIECE), "conversation_pieces")

    several = pieces.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.col("conv_id").alias("long_id"))
    chains = (pieces.select("conv_id", "part", "place", "summary")
              .join(several, F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi"))

    def fix(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("place", "ascending")])
        states = crossings(table["summary"].to_pylist())
        last = [False] * (len(table) - 1) + [True]
        return pa.table({"in_id": table["conv_id"], "in_part": table["part"], "in_place": table["place"],
                         "start": pa.array(states[:-1], pa.int32()), "end": pa.array(states[1:], pa.int32()), "last": last})

    schema = T.StructType([T.StructField("in_id", messages.schema["conv_id"].dataType), T.StructField("in_part", T.IntegerType()),
                           T.StructField("in_place", T.IntegerType()), T.StructField("start", T.IntegerType()),
                           T.StructField("end", T.IntegerType()), T.StructField("last", T.BooleanType())])
    fixed = bounded_broadcast(stored(chains.groupBy("conv_id").applyInArrow(fix, schema), "conversation_crossings"))
    pieces = pieces.join(fixed, F.col("conv_id").eqNullSafe(F.col("in_id")) & (F.col("part") == F.col("in_part"))
                         & (F.col("place") == F.col("in_place")), "left").drop("in_id", "in_part", "in_place")

    fields = [*[T.StructField(n, T.LongType()) for n in ("gaps", *_FAULTS, "cost")],
              T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())]
    single = _mapped(pieces.filter("last IS NULL"), _solve, _REPAIRED)
    cut = (_mapped(pieces.filter("last IS NOT NULL"), _solve, _REPAIRED)
           .repartition("conv_id").sortWithinPartitions("conv_id", "part", "place"))
    found = _mapped(single, _join, fields).union(_mapped(cut, _join, fields))
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("asked")).distinct()
    nothing = {**dict.fromkeys(["gaps", *_FAULTS, "cost"], F.lit(0).cast("long")), "audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return (ids.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("asked").alias("conv_id"), *[F.coalesce(F.col(name), value).alias(name) for name, value in nothing.items()]))
