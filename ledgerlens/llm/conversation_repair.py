"""Cheapest repair of chat conversations to alternating roles, by dynamic programming over runs of equal turns.

A conversation is in order if it is empty or holds an optional system turn and
then pairs of a user and an assistant turn.  Turns may be kept, given another
role, deleted or inserted, each at a cost.  What a turn costs depends on its
role and fault only, so equal neighbours form a run, and a run moves the costs
of all states by a power of one min-plus matrix.  The binary powers are cached.
Costs are carried from the end of a conversation to its start; the edits are
then read off from start to end.

A conversation's audit is one value with a character per edit, so the task at
work on it holds one entry per run and that value.  Texts are never held: they
pass by in order, once, after the audit is known.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialise

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping a turn is free, a truncated one that stays costs extra
SPACE = r"\x20\x09-\x0D"
STRETCH = 1024  # turns of a run whose costs are listed at once
BATCH_ROWS, BATCH_CHARS = 1000, 1 << 24

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}  # (state, role's initial): next state
DUE = ("user", "user", "assistant", "user")  # role that a new or relabelled turn gets
AFTER_DUE = (2, 2, 3, 2)
MISSING = (0, 2, 1, 0)  # turns to insert at the end
NEVER = float("inf")

Kind = tuple[str, str]  # initial of the role, fault
Costs = tuple[float, ...]  # least cost from each state to the end


def edits(kind: Kind, state: int) -> Iterator[tuple[float, str, int]]:
    """Cost, initials and next state of every way to pass one turn, with up to two inserted turns before it."""
    initial, fault = kind
    extra = TRUNCATED if fault == "truncated" else 0
    for inserted in range(3):
        cost, name = inserted * INSERT, "I" * inserted
        yield cost + DELETE, name + "D", state
        if fault not in ("blank", "duplicate"):
            if (state, initial) in KEPT:
                yield cost + extra, name + "K", KEPT[state, initial]
            yield cost + extra + RELABEL, name + "R", AFTER_DUE[state]
        state = AFTER_DUE[state]


@lru_cache(maxsize=None)
def power(kind: Kind, k: int) -> tuple[Costs, ...]:
    """Min-plus matrix of 2**k equal turns: least cost from each state to each other."""
    if k:
        half = power(kind, k - 1)
        return tuple(tuple(min(row[m] + half[m][q] for m in STATES) for q in STATES) for row in half)
    return tuple(tuple(min((cost for cost, _, to in edits(kind, p) if to == q), default=NEVER) for q in STATES) for p in STATES)


@lru_cache(maxsize=1 << 16)
def advance(kind: Kind, count: int, costs: Costs) -> tuple[float, Costs]:
    """Costs before ``count`` equal turns, from those after them: the least one, and all above it."""
    for k in range(count.bit_length()):
        if count >> k & 1:
            costs = tuple(min(a + b for a, b in zip(row, costs, strict=True)) for row in power(kind, k))
    return min(costs), tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 16)
def choose(kind: Kind, state: int, costs: Costs) -> tuple[str, int]:
    """Edits of one turn on the cheapest way to the end, the least by name of equally cheap ones, and the next state."""
    _, name, to = min((cost + costs[to], name, to) for cost, name, to in edits(kind, state))
    return name, to


def cheapest_edits(runs: list[tuple[Kind, int]]) -> tuple[int, str]:
    """Cost and edits (``K``eep, ``R``elabel, ``D``elete, ``I``nsert) of the cheapest repair.

    Of equally cheap repairs the one whose edits come first in ASCII order is
    taken.  None of them begins another, as what follows could only be inserted
    turns, which cost more, so the choice can be made turn by turn.
    """
    costs: Costs = tuple(INSERT * n for n in MISSING)
    total, after = 0, []
    for kind, count in reversed(runs):
        after.append(costs)
        least, costs = advance(kind, count, costs)
        total += least
    total += costs[0]
    state, found = 0, []
    for (kind, count), end in zip(runs, reversed(after), strict=True):
        for left in range(count, 0, -STRETCH):  # turns of the run that are still to come
            steps = [advance(kind, max(left - STRETCH, 0), end)[1]]
            while len(steps) < min(left, STRETCH):
                steps.append(advance(kind, 1, steps[-1])[1])
            for costs in reversed(steps):
                name, state = choose(kind, state, costs)
                found.append(name)
    return int(total), "".join(found) + "I" * MISSING[state]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches that end after ``BATCH_ROWS`` rows or with the text that fills ``BATCH_CHARS``."""
    block, room = [], BATCH_CHARS
    for row in rows:
        block.append(row)
        room -= len(row[-1])
        if len(block) == BATCH_ROWS or room < 0:
            yield _batch(block, schema)
            block, room = [], BATCH_CHARS
    if block:
        yield _batch(block, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _report(conv_id: object, turns: Iterator[tuple]) -> tuple:
    """One conversation's row of :func:`repair_report`, from (id, turn, role's initial, fault) in order."""
    runs, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    first = last = None
    distinct = illegal = 0
    before = ""
    for kind, run in groupby(turns, itemgetter(2, 3)):
        count = 0
        for _, turn, initial, _ in run:
            count += 1
            illegal += bool(count + len(runs) > 1 and before + initial not in ("su", "ua", "au"))
            before = initial
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        runs.append((kind, count))
        faults[kind[1]] += count
    cost, audit = cheapest_edits(runs)
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with a digest of their text; null roles and texts are empty."""
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("digest", F.unhex(F.sha2("text", 256))))


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn`` (whole number), ``role`` and ``text``.
    Turns are taken by number, those without one first; turns of one number by
    role and then by a digest of the text.  A null role or text counts as empty, a
    null ``conv_id`` as one conversation.  A turn's first fault counts: ``blank``,
    ``duplicate`` (role and text stand earlier in the conversation) or ``truncated``
    (the last character is no full stop, exclamation or question mark).

    Returns ``conv_id``, ``gaps`` (missing turn numbers), the number of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose roles may not
    follow each other), ``cost`` and ``audit``, the edits' initials in order.
    An empty table gives an empty one.
    """
    text = F.col("text")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (F.when(~text.rlike(f"[^{SPACE}]"), "blank").when(~text.rlike(rf"[.!?][{SPACE}]*+\z"), "truncated").otherwise(""))
    marked = (_ordered(turns).select("conv_id", "turn", "role", "digest", fault.alias("fault")).repartition("conv_id")
              .withColumn("fault", F.when((F.col("fault") != "blank") & again, "duplicate").otherwise(F.col("fault"))))
    ready = (marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest", F.col("fault") == "duplicate")
             .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(iter(batches := iter(batches)), None)
        if first is not None:
            schema = pa.schema([("conv_id", first.schema.types[0]), *((c, pa.int64()) for c in counts), ("audit", pa.string())])
            found = (_report(conv_id, own) for conv_id, own in groupby(_rows(chain([first], batches)), itemgetter(0)))
            yield from _in_batches(found, schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return ready.mapInArrow(reports, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string")


def _repaired(audit: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """Edit, number, role and text of the turns that an audit leaves, from (number, role, text) in order."""
    state = 0
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            state = KEPT[state, role[:1]]
        else:
            role, state = DUE[state], AFTER_DUE[state]
        yield edit, turn, role, text


def _with_audits(turns: DataFrame, report: DataFrame) -> DataFrame:
    """Every conversation's audit, followed by its turns in order."""
    heads = report.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    rows = _ordered(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text", "digest")
    return (heads.union(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "digest")
            .select("conv_id", "turn", "role", "text"))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        audit = next(rows)[3]
        yield conv_id, _repaired(audit, (row[1:] for row in rows))


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The conversations after the edits of their :func:`repair_report`.

    Returns ``conv_id``, ``place`` (from 0), ``edit`` (``K``, ``R`` or ``I``), ``turn``
    (the number before the repair, null for inserted turns), ``role`` and ``text``.
    """
    names = ("conv_id", "place", "edit", "turn", "role", "text")

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(iter(batches := iter(batches)), None)
        if first is not None:
            types = (first.schema.types[0], pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string())
            rows = ((conv_id, place, *row) for conv_id, own in _conversations(chain([first], batches))
                    for place, row in enumerate(own))
            yield from _in_batches(rows, pa.schema(list(zip(names, types, strict=True))))

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _with_audits(turns, report).mapInArrow(
        repair, f"conv_id {kind}, place long, edit string, turn long, role string, text string")


def _digest(turns: Iterator[tuple]) -> str:
    """SHA-256 of the lines ``role:text``."""
    found, between = sha256(), ""
    for _, _, role, text in turns:
        found.update(f"{between}{role}:{text}".encode())
        between = "\n"
    return found.hexdigest()


def repair_summary(turns: DataFrame) -> DataFrame:
    """:func:`repair_report` with ``repaired_sha256``, the digest of each repaired conversation's ``role:text`` lines."""
    report = materialise(repair_report(turns))

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(iter(batches := iter(batches)), None)
        if first is not None:
            schema = pa.schema([("conv_id", first.schema.types[0]), ("repaired_sha256", pa.string())])
            yield from _in_batches(((conv_id, _digest(own)) for conv_id, own in _conversations(chain([first], batches))), schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    found = _with_audits(turns, report).mapInArrow(digests, f"conv_id {kind}, repaired_sha256 string")
    same = report["conv_id"].eqNullSafe(found["conv_id"])
    return report.join(found, same).select(report["*"], "repaired_sha256")
