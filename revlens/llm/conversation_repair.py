"""Repairs the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system message and then pairs of a
user's and an assistant's message.  Rows can be kept, given another role, deleted,
or preceded by inserted empty messages; the cheapest edits are found by weighted
interval parsing:

* The grammar is in Chomsky normal form.  A symbol (p, q) stands for rows that take
  a conversation from state p to state q, and is made of (p, r) and (r, q), or of
  one edited row.  Inserted messages are closed over: they join any row's symbol.
* A cell has the least (cost, edits) of every symbol over one span of rows.  Cells
  are combined bottom-up, spans of length 1, 2, 4 and so on.  In this grammar every
  way to split a span gives the same cell, so each span is split once.

Edits of equal cost over the same rows never begin with one another, as each further
insertion costs something.  So the least edits of a span are made of least parts.

Texts take no part in the parse.  A row is two letters there, and only these are
brought together by conversation; texts are attached to the repaired rows at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import written

RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
BLOCK_BITS = 12  # at most 4,096 rows are brought together at once
# States: nothing yet, after a system, after a user, after an assistant message.
STATES, ACCEPTING = range(4), (0, 3)
STEP = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
SOLVED = (
    "conversation long, cost long, audit string, illegal long, repaired array<struct<position: long, role: string>>"
)
Cell = dict[tuple[int, int], tuple[int, str]]


class Repair(NamedTuple):
    """``summary`` has a row per conversation, ``messages`` one per repaired message."""

    summary: DataFrame
    messages: DataFrame


def _least(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, option in options:
        if symbol not in cell or option < cell[symbol]:
            cell[symbol] = option
    return cell


def _combined(left: Cell, right: Cell) -> Cell:
    return _least(
        ((p, q), (cost + more, edits + further))
        for (p, r), (cost, edits) in left.items()
        for (s, q), (more, further) in right.items()
        if r == s
    )


def _inserted() -> Cell:
    """No row at all: messages are only inserted, or nothing is done."""
    once = _least([((p, p), (0, "")) for p in STATES] + [((p, q), (INSERT, "I")) for (p, role), q in STEP.items() if role in ROLES])
    return _combined(_combined(once, once), once)


NOTHING = _inserted()


@lru_cache(maxsize=1 << 16)
def _short_span(rows: str) -> Cell:
    """The cell of up to eight rows of two letters each: role initial and fault."""
    if len(rows) > 2:
        half = 1 << (len(rows) // 2 - 1).bit_length() - 1
        return _combined(_short_span(rows[: 2 * half]), _short_span(rows[2 * half :]))
    role, fault = rows
    options = [((p, p), (DELETE, "D")) for p in STATES]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        options += [((p, q), (extra, "K")) for (p, r), q in STEP.items() if r == role]
        options += [((p, q), (RETYPE + extra, "R")) for (p, r), q in STEP.items() if r in ROLES]
    return _combined(_combined(NOTHING, _least(options)), NOTHING)


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Least cost and edits (K keep, R new role, D delete, I insert) of a conversation.

    Every row is two letters: ``s``, ``u``, ``a`` or ``x`` for its role, then ``b``
    (blank) or ``d`` (duplicate) if it has to go, ``t`` if it is cut off, else ``-``.
    """
    cells = [_short_span(rows[i : i + 16]) for i in range(0, len(rows), 16)] or [NOTHING]
    while len(cells) > 1:
        pairs = [_combined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return min(cells[0][0, q] for q in ACCEPTING if (0, q) in cells[0])


def _repaired(rows: str, positions: Iterator[int], edits: str) -> list[tuple[int | None, str | None]]:
    """Position and new role of every message that is left; no role means the row's own."""
    out, row, state = [], 0, 0
    for edit in edits:
        position, role = None, rows[2 * row : 2 * row + 1]
        if edit != "I":
            position, row = next(positions), row + 1
        if edit in "RI":
            role = "a" if state == 2 else "u"
        if edit != "D":
            state = STEP[state, role]
            out.append((position, None if edit == "K" else ROLES[role]))
    return out


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conversation", "cost", "audit", "illegal", "repaired"]
    item = pa.list_(pa.struct([("position", pa.int64()), ("role", pa.string())]))
    for batch in batches:
        out = []
        for conversation, spans in zip(*(batch.column(c).to_pylist() for c in ("conversation", "spans"))):
            rows = "".join(s["rows"] for s in spans)
            cost, edits = cheapest_edits(rows)
            positions = (s["first"] + i for s in spans for i in range(len(s["rows"]) // 2))
            roles = rows[::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            items = [dict(zip(("position", "role"), i)) for i in _repaired(rows, positions, edits)]
            out.append((conversation, cost, edits, illegal, items))
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), item]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names=names)


def _fault(text: Column) -> Column:
    solid = F.rtrim(text, F.lit(SPACES))
    return F.when(solid == "", "b").when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")


def repair_conversations(rows: DataFrame) -> Repair:
    """Repairs the conversations of ``conv_id, turn, role, text`` rows.

    ``summary``: ``conv_id``; ``gaps`` in the turn numbers; how many rows are
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no closing
    mark), each row by its first fault; ``illegal`` neighbours; ``cost`` and ``audit``,
    the cheapest edits, of equal ones the first in ASCII order.  ``messages``:
    ``conv_id, step, role, text`` of the repaired conversations, steps from 0.

    Rows are ordered by turn, nulls first, then by role and text hash.  A null role or
    text counts as empty.  Rows without ``conv_id`` belong to no conversation and are
    left out.  Other columns are ignored.  One task handles two letters per row of
    its conversations, never all their texts.
    """
    known = rows.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conversation"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    hashed = known.withColumn("text_hash", F.unhex(F.md5("text")))
    message = ["conversation", "role", "text_hash"]
    order = ["conversation", F.asc_nulls_first("turn"), "role", "text_hash"]
    slim = hashed.select(*message, "turn", _fault(F.col("text")).alias("fault"))
    # Ids that increase with the order also across partitions; writing them fixes them.
    ordered = written(
        slim.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id()), "conversation-rows"
    )

    firsts = ordered.groupBy(*message).agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    marked = ordered.join(firsts, "position", "left").select("conversation", "turn", "position", fault.alias("fault"), role.alias("initial"))
    in_order = F.array_sort(F.collect_list(F.struct("position", F.concat("initial", "fault").alias("row"))))
    count = lambda letter: F.count_if(F.col("fault") == letter)
    blocks = written(
        marked.groupBy("conversation", F.shiftright("position", BLOCK_BITS).alias("block")).agg(
            F.min("position").alias("first"),
            F.array_join(F.transform(in_order, lambda r: r["row"]), "").alias("rows"),
            *[count(letter).alias(name) for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))],
        ),
        "conversation-blocks",
    )
    spans = F.array_sort(F.collect_list(F.struct("first", "rows"))).alias("spans")
    solved = written(blocks.groupBy("conversation").agg(spans).mapInArrow(_solve, SOLVED), "conversation-edits")

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    faults = blocks.groupBy("conversation").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    summary = ordered.groupBy("conversation").agg(gaps.alias("gaps")).join(faults, "conversation").join(solved.drop("repaired"), "conversation")

    items = solved.select("conversation", F.posexplode("repaired").alias("step", "item")).select("conversation", "step", "item.*")
    kept = items.withColumnRenamed("role", "new_role").join(ordered.select("position", "role", "text_hash"), "position")
    # Only the first of equal messages can be kept, so any copy's text will do.
    texts = hashed.groupBy(*message).agg(F.min("text").alias("text"))
    repaired = texts.join(kept.drop("position"), message).select("conversation", "step", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = items.where(F.col("position").isNull()).select("conversation", "step", "role", F.lit("").alias("text"))
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return Repair(
        summary.select(F.col("conversation").alias("conv_id"), *columns),
        repaired.union(inserted).withColumnRenamed("conversation", "conv_id"),
    )
