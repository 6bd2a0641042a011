"""Repair of conversations whose turns lost their order of speakers, at the least total cost of edits.

A sound conversation is empty, or a system turn if any followed by pairs of a
user and an assistant turn.  A turn may be kept (cost 0), given the other role
(1) or deleted (2), and an empty turn may be inserted (5).  Blank and repeated
turns must be deleted, and a turn that breaks off costs 5 more unless deleted.

1. Every turn becomes one symbol for its role and fault.  Turns are sorted
   across the cluster, so a very long conversation is spread over many tasks as
   segments of at most about ``SEGMENT_TURNS``.
2. In each task the segments are compressed by Re-Pair: the commonest pair of
   neighbours becomes a new symbol, again and again.  Each symbol has one
   min-plus matrix, from the speaker before it to the speaker after it, whose
   entries hold the least cost and a rope of the edits.  The matrix of a new
   symbol is the product of two others, computed once for all conversations.
3. The few matrices of a conversation's segments are joined from its first to
   its last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, BROKEN_OFF_COST = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = [".", "!", "?"]
LEGAL_NEIGHBOURS = ("su", "ua", "au")

#: What was said last: nothing yet, a system, a user or an assistant turn.
STATES = START, SYSTEM, USER, ASSISTANT = 0, 1, 2, 3
#: A turn to be deleted, then sound turns by role (``o``: another role), then the same broken off.
SYMBOLS = "XsuaoSUAO"
SEGMENT_TURNS = 50_000
#: Rarer pairs take longer to find than their matrix saves.
COMMON_PAIR = 32

_REPAIRS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
_SEGMENTS = (
    "conv_id long, turn long, role string, start string, digest long, last_turn long, last_role string, min_turn long, "
    "max_turn long, turns long, blank long, duplicate long, truncated long, illegal long, costs array<long>, "
    "audits array<string>"
)
ORDER = ["turn", "role", "start", "digest"]

Rope = "str | tuple"
Matrix = "list[list[tuple[int, Rope] | None]]"


def text_of(rope: Rope) -> str:
    """The edits of a rope, in order."""
    parts, todo = [], [rope]
    while todo:
        piece = todo.pop()
        if isinstance(piece, str):
            parts.append(piece)
        else:
            todo += (piece[1], piece[0])
    return "".join(parts)


def _cheapest(options: Iterable[tuple[int, Rope]]) -> tuple[int, Rope] | None:
    """The option of least cost; of equal ones, the edits that come first in the alphabet."""
    best = None
    for option in options:
        if best is None or option[0] < best[0]:
            best = option
        elif option[0] == best[0]:
            best = (best[0], min(text_of(best[1]), text_of(option[1])))
    return best


def then(first: Matrix, second: Matrix) -> Matrix:
    """Min-plus product: what ``first`` and then ``second`` cost between every two states."""
    columns = list(zip(*second))
    return [
        [_cheapest((a[0] + b[0], (a[1], b[1])) for a, b in zip(row, column) if a and b) for column in columns]
        for row in first
    ]


def _next_speaker(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _insertions(state: int) -> dict[int, tuple[int, str]]:
    """States that inserted turns lead to from ``state``, none inserted included."""
    one = _next_speaker(state)
    other = _next_speaker(one)
    found = {one: (INSERT_COST, INSERT), other: (2 * INSERT_COST, INSERT * 2)}
    return found | {state: (0, "")}


def symbol_matrix(symbol: str) -> Matrix:
    """Costs and edits of one turn with the insertions before it."""
    broken = BROKEN_OFF_COST if symbol.isupper() else 0

    def edits(state: int) -> Iterator[tuple[int, int, str]]:
        yield state, DELETE_COST, DELETE
        if symbol == "X":
            return
        yield _next_speaker(state), broken + REROLE_COST, REROLE
        role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
        if role == _next_speaker(state) or (role == SYSTEM and state == START):
            yield role, broken, KEEP

    options = [[[] for _ in STATES] for _ in STATES]
    for before in STATES:
        for state, (cost, inserted) in _insertions(before).items():
            for after, more, edit in edits(state):
                options[before][after].append((cost + more, inserted + edit))
    return [[_cheapest(entry) for entry in row] for row in options]


def pair_up(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair: ``symbols`` with common pairs replaced by new numbers, and the two parts of each new number.

    Negative entries separate sequences and are never part of a pair.
    """
    rules = []
    while True:
        width = len(SYMBOLS) + len(rules)
        apart = (symbols[:-1] < 0) | (symbols[1:] < 0)
        pairs = np.where(apart, width * width, symbols[:-1] * width + symbols[1:])
        counts = np.bincount(pairs, minlength=width * width + 1)[:-1]
        commonest = int(counts.argmax())
        if counts[commonest] < COMMON_PAIR:
            return symbols, rules
        places = np.flatnonzero(pairs == commonest)
        starts = np.flatnonzero(np.diff(places, prepend=-2) > 1)
        in_run = np.arange(len(places)) - np.repeat(starts, np.diff(np.append(starts, len(places))))
        places = places[in_run % 2 == 0]  # of overlapping pairs, as in xxx, every other one
        symbols[places] = width
        symbols = np.delete(symbols, places + 1)
        rules.append(divmod(commonest, width))


def solve(sequences: Iterable[str]) -> dict[str, Matrix]:
    """The matrix of every different sequence of symbols."""
    different = list(dict.fromkeys(sequences))
    numbers = np.full(256, -1, dtype=np.int64)
    numbers[np.frombuffer(SYMBOLS.encode(), np.uint8)] = range(len(SYMBOLS))
    compressed, rules = pair_up(numbers[np.frombuffer("|".join(different).encode(), np.uint8)])
    matrices = [symbol_matrix(symbol) for symbol in SYMBOLS]
    for first, second in rules:
        matrices.append(then(matrices[first], matrices[second]))
    solved = {}
    for sequence, part in zip(different, np.split(compressed, np.flatnonzero(compressed < 0))):
        row = [matrices[number] for number in part.tolist() if number >= 0]
        while len(row) > 1:  # neighbours first, which keeps the compared edits short
            row = [then(*row[i : i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)]
        solved[sequence] = row[0]
    return solved


def _described(turns: DataFrame) -> DataFrame:
    """``turns`` with nulls of role and text as one space, and the columns they are ordered by."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text")).select(
        "*", F.substring("text", 1, 32).alias("start"), F.xxhash64("role", "text").alias("digest")
    )


def _in_order() -> list[Column]:
    return [F.col("conv_id").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in ORDER]]


def _segment_rows(batches: Iterator[pa.RecordBatch], segment_turns: int) -> Iterator[pa.RecordBatch]:
    """Cut ordered turns into segments of one conversation each and solve them, many at a time."""
    held, now, length, total = [], None, 0, 0
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ["conv_id", *ORDER, "blank", "ended", "first", "copies"]))
        for conv_id, turn, role, start, digest, blank, ended, first, copies in rows:
            initial = role[:1]
            if now is None or now["conv_id"] != conv_id or length >= segment_turns:
                if total >= segment_turns:
                    yield _solved(held)
                    held, total = [], 0
                now = dict.fromkeys(["min_turn", "max_turn"]) | dict.fromkeys(["turns", "blank", "duplicate", "truncated", "illegal"], 0)
                now |= {"conv_id": conv_id, "turn": turn, "role": role, "start": start, "digest": digest, "symbols": []}
                held.append(now)
                length = 0
            elif now["last_role"][:1] + initial not in LEGAL_NEIGHBOURS:
                now["illegal"] += 1
            if turn is not None and turn != now["max_turn"]:
                now["min_turn"] = turn if now["min_turn"] is None else now["min_turn"]
                now["max_turn"], now["turns"] = turn, now["turns"] + 1
            symbol = initial if initial in ("s", "u", "a") else "o"
            if blank:
                now["blank"] += copies
                now["symbols"].append("X" * copies)
            else:
                truncated = first and not ended
                now["duplicate"] += copies - first
                now["truncated"] += truncated
                now["symbols"].append(("X" if not first else symbol.upper() if truncated else symbol) + "X" * (copies - 1))
            now["illegal"] += copies - 1  # a role never follows itself
            now["last_turn"], now["last_role"] = turn, role
            length, total = length + copies, total + copies
    if held:
        yield _solved(held)


def _solved(segments: list[dict]) -> pa.RecordBatch:
    for segment in segments:
        segment["symbols"] = "".join(segment["symbols"])
    entries = {
        sequence: [entry for row in matrix for entry in row]
        for sequence, matrix in solve(segment["symbols"] for segment in segments).items()
    }
    costs = {s: [e and e[0] for e in row] for s, row in entries.items()}
    audits = {s: [e and text_of(e[1]) for e in row] for s, row in entries.items()}
    for segment in segments:
        sequence = segment.pop("symbols")
        segment |= {"costs": costs[sequence], "audits": audits[sequence]}
    return _batch(segments, _SEGMENTS)


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the columns of a schema of longs, strings and lists of them."""
    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    fields = [part.split(" ") for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[name] for r in rows], kinds[kind]) for name, kind in fields], [f[0] for f in fields])


def _joined(segments: list[dict]) -> dict:
    """One conversation's repair from its segments in order."""
    ends = [(0, "") if state == START else _insertions(state)[ASSISTANT] for state in STATES]
    rest = [[cost for cost, _ in ends]]  # least cost from each state to the end, from the last segment back
    for segment in reversed(segments):
        costs = np.array([np.inf if c is None else c for c in segment["costs"]]).reshape(len(STATES), -1)
        rest.append((costs + np.array(rest[-1])).min(axis=1))
    cost, state, audit = int(rest[-1][START]), START, []
    for segment, after in zip(segments, rest[-2::-1]):
        options = [
            (segment["costs"][state * len(STATES) + to] + after[to], segment["audits"][state * len(STATES) + to], to)
            for to in STATES
            if segment["costs"][state * len(STATES) + to] is not None
        ]
        _, edits, state = min(options)
        audit.append(edits)
    found = {name: sum(s[name] for s in segments) for name in ["turns", "blank", "duplicate", "truncated", "illegal"]}
    for one, other in zip(segments, segments[1:]):
        found["illegal"] += one["last_role"][:1] + other["role"][:1] not in LEGAL_NEIGHBOURS
        found["turns"] -= other["turn"] is not None and one["last_turn"] == other["turn"]
    lowest = [s["min_turn"] for s in segments if s["min_turn"] is not None]
    highest = [s["max_turn"] for s in segments if s["max_turn"] is not None]
    gaps = max(highest) - min(lowest) + 1 - found["turns"] if lowest else 0
    return found | {"conv_id": segments[0]["conv_id"], "gaps": gaps, "cost": cost, "audit": "".join(audit) + ends[state][1]}


def _repair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for batch in batches:
        done = []
        for segment in batch.to_pylist():
            if held and held[0]["conv_id"] != segment["conv_id"]:
                done.append(_joined(held))
                held = []
            held.append(segment)
        yield _batch(done, _REPAIRS)
    if held:
        yield _batch([_joined(held)], _REPAIRS)


def conversation_repairs(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``; ``gaps``, turn numbers missing between the lowest and
    the highest; ``blank``, ``duplicate`` and ``truncated`` turns, each counted
    by its first fault; ``illegal`` neighbours by role; ``cost``; and ``audit``,
    one letter for each edit in order (Keep, Rerole, Delete, Insert), the first
    in the alphabet of equally cheap ones.

    Turns follow their number, those without one first; equal numbers follow
    role and text.  A null role or text is one space: no role, a blank turn.
    Rows without ``conv_id`` are one conversation.  Very long texts take no more
    memory than others here, since only digests of them are shuffled.
    """
    shown = F.rtrim("text", F.lit(SPACE))
    described = _described(turns).select(
        "conv_id", *ORDER, (shown == "").alias("blank"), F.right(shown, F.lit(1)).isin(SENTENCE_ENDS).alias("ended")
    )
    # Copies of a turn, however many, are one row from here on.
    different = described.groupBy("conv_id", *ORDER, "blank", "ended").agg(F.count(F.lit(1)).alias("copies"))
    said = Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first())
    marked = different.withColumn("first", F.row_number().over(said) == 1)
    ordered = marked.repartitionByRange(*_in_order()).sortWithinPartitions(*_in_order())
    segments = ordered.mapInArrow(partial(_segment_rows, segment_turns=segment_turns), _SEGMENTS)
    return segments.repartition("conv_id").sortWithinPartitions(*_in_order()).mapInArrow(_repair_rows, _REPAIRS)


def _repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits to the turns that follow them."""
    edits, at, place, state = "", 0, 0, START
    for batch in batches:
        done: list[tuple] = []

        def say(conv_id: int, role: str | None, text: str) -> None:
            nonlocal place, state
            state = SYSTEM if role is not None and role[:1] == "s" else _next_speaker(state)
            done.append((conv_id, place, role or ("user" if state == USER else "assistant"), text))
            place += 1

        def insert(conv_id: int) -> None:
            nonlocal at
            while edits[at : at + 1] == INSERT:
                say(conv_id, None, "")
                at += 1

        for conv_id, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ["conv_id", "role", "text", "audit"])):
            if audit is not None:
                edits, at, place, state = audit, 0, 0, START
                insert(conv_id)
                continue
            edit, at = edits[at], at + 1
            if edit != DELETE:
                say(conv_id, role if edit == KEEP else None, text)
            insert(conv_id)
        columns = list(zip(*done)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits in ``repairs``: ``conv_id, place, role, text``, ``place`` counted from 0.

    Each conversation lies in one partition, in order, and is read as a stream.
    """
    rows = _described(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = repairs.select("conv_id", "audit")
    both = rows.unionByName(edits, allowMissingColumns=True)
    order = [F.col("conv_id").asc_nulls_first(), F.col("audit").isNull(), *_in_order()[1:]]
    ordered = both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text", "audit")
    return ordered.mapInArrow(_repaired_rows, "conv_id long, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of :func:`repaired_turns`: its ``role:text`` lines, joined by line breaks.

    A digest is one chain over all lines, so each conversation is hashed in one
    task, line by line.  Conversations without turns have no row.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current = None, None
        for batch in batches:
            ids, found = [], []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ["conv_id", "role", "text"])):
                if digest is not None and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        ids.append(current)
                        found.append(digest.hexdigest())
                    digest, current = hashlib.sha256(), conv_id
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "role", "text").mapInArrow(add_up, "conv_id long, repaired_sha256 string")
