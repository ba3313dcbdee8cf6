"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A model is trained on conversations that follow a grammar of roles: perhaps one system
turn, then user and assistant in turns. A damaged conversation is parsed by that grammar
as a generalised LR parser would, but with edits next to the plain step of taking a turn:
delete it, give it the other role, or insert an empty one. The cheapest edits win.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.rows import content_key, stored

#: Parser tables for the grammar: conversation = nothing | pairs | system pairs,
#: pairs = pair | pairs pair, pair = user assistant. By what lies on top of the stack, the
#: next top for each role that may follow (a whole pair is reduced at once).
BOTTOM, SYSTEM, USER, PAIRS = range(4)
NEXT_TOP = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": PAIRS}, {"u": USER})
ENDS = (BOTTOM, PAIRS)

#: Edits by the letter that stands for them in an audit, and their costs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Further cost of leaving a turn in that was cut short.
TRUNCATED_COST = 5
#: Edits can give a turn these roles.
ROLES = {"u": "user", "a": "assistant"}

BLANK_CHARACTER = r"\x20\x09-\x0D"
REPAIRS = "conv long, place int, row long, edit string, role string, illegal long, cost long, audit string"
NO_ID = -(1 << 63)
EDITS_PER_BATCH = 100_000

#: For each stack top: cost of the rest, the edit that comes first, and the top after it.
Level = tuple[tuple[int, str, int], ...]


def with_insertions(level: list[tuple[int, str, int]]) -> Level:
    """Let a turn be inserted before what follows, wherever that is cheaper."""
    for _ in level:  # insertions follow one another at most once round the stack tops
        for top, follow in enumerate(NEXT_TOP):
            for role in ROLES:
                if role in follow:
                    then = follow[role]
                    level[top] = min(level[top], (COSTS[INSERT] + level[then][0], INSERT, then))
    return tuple(level)


NEVER = 1 << 40
AT_END = with_insertions([(0 if top in ENDS else NEVER, "", top) for top in range(len(NEXT_TOP))])


@lru_cache(maxsize=100_000)
def before_turn(costs: tuple[int, ...], role: str, truncated: bool, must_go: bool) -> Level:
    """The stack tops before a turn, from what the rest costs after it (``costs`` by top).

    Each top keeps the least of (cost, audit) only. The conversation is read from its end,
    so of two audits of one cost the first letter tells which is less.
    """
    level = []
    for top, follow in enumerate(NEXT_TOP):
        ways = [(COSTS[DELETE] + costs[top], DELETE, top)]
        if not must_go:
            extra = TRUNCATED_COST if truncated else 0
            if role in follow:
                ways.append((COSTS[KEEP] + extra + costs[follow[role]], KEEP, follow[role]))
            ways += [(COSTS[REROLE] + extra + costs[follow[r]], REROLE, follow[r]) for r in ROLES if r in follow]
        level.append(min(ways))
    return with_insertions(level)


def cheapest_repair(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of ``turns`` (initial of the role, truncated,
    must go); of equally cheap ones the audit that comes first in ASCII order."""
    levels = [AT_END]
    total = 0
    for turn in reversed(turns):
        # costs are kept relative to their least, so few different levels occur
        least = min(cost for cost, _, _ in levels[-1])
        total += least
        levels.append(before_turn(tuple(cost - least for cost, _, _ in levels[-1]), *turn))
    levels.reverse()
    audit, top, at = [], BOTTOM, 0
    while True:
        _, edit, then = levels[at][top]
        if not edit:
            return total + levels[0][BOTTOM][0], "".join(audit)
        audit.append(edit)
        top = then
        at += edit != INSERT


def expected_roles(n: int) -> Iterator[str | None]:
    """Roles of a conversation of ``n`` turns by the grammar; None for the system turn."""
    if n % 2:
        yield None
    yield from ("user", "assistant") * (n // 2)


def repairs(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (conv, row, initial, truncated, must_go).

    Gives one row for each edit (``place`` from 0; ``row`` of the turn, NULL for an inserted
    one; ``role`` where it changes) and one for each conversation, without a place: its
    number of ``illegal`` neighbours, ``cost`` and ``audit``. Texts stay out of this step, so
    the task that meets the longest conversation holds some ten bytes for each of its turns.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[] for _ in REPAIRS.split(", ")]

        def put(*values) -> None:
            for column, value in zip(columns, values):
                column.append(value)

        def flushed() -> pa.RecordBatch:
            types = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in REPAIRS.split(", ")]
            )
            for column in columns:
                column.clear()
            return batch

        def finished(conv: int, rows: list[int], own: list[tuple[str, bool, bool]]) -> Iterator[pa.RecordBatch]:
            cost, audit = cheapest_repair(own)
            illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
            put(conv, None, None, None, None, illegal, cost, audit)
            roles = expected_roles(len(audit) - audit.count(DELETE))
            at = 0
            for place, edit in enumerate(audit):
                role = None if edit == DELETE else next(roles)
                put(conv, place, None if edit == INSERT else rows[at], edit, None if edit == KEEP else role, None, None, None)
                at += edit != INSERT
                if len(columns[0]) >= EDITS_PER_BATCH:
                    yield flushed()

        conv, rows, own = None, [], []
        for batch in batches:
            for next_conv, row, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if next_conv != conv:
                    if rows:
                        yield from finished(conv, rows, own)
                    conv, rows, own = next_conv, [], []
                rows.append(row)
                own.append(tuple(turn))
            if len(columns[0]) >= EDITS_PER_BATCH:
                yield flushed()
        if rows:
            yield from finished(conv, rows, own)
        yield flushed()

    return (
        turns.select("conv", "row", "initial", "truncated", "must_go")
        .repartition("conv")
        .sortWithinPartitions("conv", "row")
        .mapInArrow(repair, REPAIRS)
    )


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``conv`` (the id, never NULL) and ``row``, which numbers them by
    conversation, turn (NULL first), role and text. NULL roles and texts become one space.

    The table is sorted by ranges, so a conversation of any length is spread over tasks.
    """
    order = ["conv", "turn", "role", "text"]
    plain = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    ranged = plain.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.withColumn("row", F.monotonically_increasing_id()), "turns")


def with_faults(turns: DataFrame) -> DataFrame:
    """Name the first ``fault`` of each ordered turn: ``blank``, ``duplicate`` (role and text
    came earlier in the conversation) or ``truncated`` (no closing mark at its end), or NULL."""
    keyed = turns.select(
        "conv",
        "turn",
        "row",
        F.substring("role", 1, 1).alias("initial"),
        F.col("text").rlike(f"[^{BLANK_CHARACTER}]").alias("said"),
        F.col("text").rlike(rf"[.!?][{BLANK_CHARACTER}]*\z").alias("closed"),
        content_key("conv", "role", "text").alias("key"),
    )
    first = keyed.groupBy("key").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("uses")).where("uses > 1")
    return keyed.join(first.select("key", "first"), "key", "left").select(
        "conv",
        "turn",
        "row",
        "initial",
        F.when(~F.col("said"), "blank")
        .when(F.col("row") > F.col("first"), "duplicate")
        .when(~F.col("closed"), "truncated")
        .alias("fault"),
    )


def ordered_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines by ``place``, fed turn by turn, so no
    conversation is ever held whole."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own = None, hashlib.sha256()
        for batch in batches:
            ids, digests = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text"))):
                if conv != current:
                    if current is not None:
                        ids.append(current)
                        digests.append(own.hexdigest())
                    current, own = conv, hashlib.sha256()
                else:
                    own.update(b"\n")
                own.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv", "sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([own.hexdigest()])], names=["conv", "sha256"])

    return (
        turns.select("conv", "place", "role", "text")
        .repartition("conv")
        .sortWithinPartitions("conv", "place")
        .mapInArrow(digest, "conv long, sha256 string")
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Returns two tables. The first holds the repaired turns: ``conv_id``, ``place`` (ascending,
    with gaps where turns were deleted), ``role`` and ``text``. The second holds one row for
    each conversation: ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), turns that are ``blank``, ``duplicate`` or ``truncated`` (the first of these that
    holds), ``illegal`` (neighbours whose roles may not follow each other), ``cost``,
    ``audit`` (the edits in order: Delete, Insert, Keep, Rerole) and ``repaired_sha256`` of
    the repaired ``role:text`` lines.

    Blank and duplicate turns always go. Turns are taken by number, those without one first;
    equal numbers by role and text. NULL roles and texts count as one space. Turns without
    conversation id, a whole number, make up one conversation. Other columns are ignored.
    Empty input gives two empty tables.
    """
    ordered = ordered_turns(turns)
    faults = stored(with_faults(ordered), "faults")
    fault = F.col("fault")

    def has(*names: str) -> Column:
        return F.coalesce(fault.isin(*names), F.lit(False))

    found = stored(
        repairs(faults.withColumns({"truncated": has("truncated"), "must_go": has("blank", "duplicate")})), "repairs"
    )
    edits = found.where(F.col("place").isNotNull() & (F.col("edit") != DELETE)).select("conv", "place", "row", F.col("role").alias("new_role"))
    repaired = stored(
        edits.join(ordered.select("row", "role", "text"), "row", "left").select(
            "conv", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ),
        "repaired",
    )
    conv_id = F.nullif("conv", F.lit(NO_ID)).alias("conv_id")
    counted = faults.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(fault == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    report = (
        counted.join(found.where("place is null").select("conv", "illegal", "cost", "audit"), "conv")
        .join(ordered_digests(repaired), "conv", "left")
        .select(
            conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
    return repaired.select(conv_id, "place", "role", "text"), report
