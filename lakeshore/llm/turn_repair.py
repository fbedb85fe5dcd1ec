"""Cheapest repair of conversations whose turns are out of order.

A sound conversation has an optional system turn, then pairs of user and assistant turns.
Every turn may be kept (free), given another role (2) or deleted (3), and empty turns may
be inserted (2). A turn that is cut off costs 1 more unless it is deleted; blank turns and
those seen earlier must go.

The edits of a conversation form a lattice: a node says how many turns are dealt with and
which role came last. The auction algorithm finds the cheapest way through it. Every node
has a price; a path grows along the cheapest arc and, where no arc is worth a node's price,
raises that price and draws back. Once a path has reached its goal, the prices along it are
exact and the arcs whose cost equals the difference of prices are those of cheapest repairs.
Of these, the one whose letters (D, I, K, R) come first in the alphabet is taken.

Conversations are cut into stretches of ``STRETCH`` turns that are solved apart, so that one
with a large share of all turns is spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from lakeshore.operators.numbering import number_rows
from lakeshore.session import kept

STRETCH = 4096

# States: nothing yet, then the role that came last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# What the next empty or renamed turn must be, by state.
MISSING = [USER, USER, ASSISTANT, USER]
# Turns that a conversation still needs at its end, and what they cost.
ENDING = ["", "IuIa", "Ia", ""]
END_PRICES = (0, 4, 2, 0)

INSERT, RENAME, DELETE, CUT_OFF = 2, 2, 3, 1
_NEVER = 1 << 60
_BLOCK = 16  # turns whose prices are settled together
_TEXTS, _NUMBERS = ArrayType(StringType()), ArrayType(LongType())
_BLANK = " \t\n\x0b\f\r"


def _arcs() -> dict[str, list[list[tuple[str, int, int, int]]]]:
    """For each kind of turn and state: the edits, turns they deal with, next states and
    costs, in alphabetical order. Kinds are the initials ``s``, ``u``, ``a`` and ``o``
    (others), as capitals if the turn is cut off, and ``x`` for turns that must go."""
    arcs = {}
    for kind in "suaoSUAOx":
        extra = CUT_OFF if kind.isupper() else 0
        arcs[kind] = []
        for state in range(4):
            found = [("D", 1, state, DELETE), ("I", 0, MISSING[state], INSERT)]
            if kind != "x":
                if (state, kind.lower()) in FOLLOWS:
                    found.append(("K", 1, FOLLOWS[state, kind.lower()], extra))
                found.append(("R", 1, MISSING[state], RENAME + extra))
            arcs[kind].append(found)
    return arcs


ARCS = _arcs()
# What a turn costs at least.
_LEAST = {kind: DELETE if kind == "x" else CUT_OFF if kind.isupper() else 0 for kind in ARCS}


class Auction:
    """Prices of the nodes of one stretch: node ``4 * i + state`` stands before turn ``i``.
    ``goal`` has what it costs to go on from each state after the last turn."""

    def __init__(self, turns: str, goal: tuple[int, ...], closed: tuple[int, ...] = ()):
        self.turns = turns
        self.prices = [0] * (4 * len(turns)) + list(goal)
        self.exact = [False] * (4 * len(turns)) + [True] * 4
        # Starting prices may be too low, never too high. Settling the last turns first
        # keeps them close to the truth.
        for end in range(len(turns), 0, -_BLOCK):
            low = min(self.prices[4 * end : 4 * end + 4])
            begin = max(end - _BLOCK, 0)
            for i in range(end - 1, begin - 1, -1):
                low += _LEAST[turns[i]]
                self.prices[4 * i : 4 * i + 4] = [_NEVER if s in closed else low for s in range(4)]
            for state in range(4):
                self.settle(4 * begin + state)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """Edits possible at a node, the nodes they lead to and their costs."""
        at, state = divmod(node, 4)
        return [(edit, 4 * (at + rows) + after, cost) for edit, rows, after, cost in ARCS[self.turns[at]][state]]

    def settle(self, node: int) -> int:
        """Extend and contract a path from ``node`` until it reaches an exact price."""
        path, prices, exact = [node], self.prices, self.exact
        while not exact[path[-1]]:
            here = path[-1]
            best, nearest = min((cost + prices[there], there) for _, there, cost in self.arcs(here))
            if best >= _NEVER:
                prices[here], exact[here] = _NEVER, True  # no way leads on
            elif prices[here] == best:
                path.append(nearest)
                continue
            else:
                prices[here] = best
            if len(path) > 1:
                path.pop()
        for passed in path:
            exact[passed] = True
        return prices[node]

    def trace(self, state: int) -> tuple[list[str], int]:
        """The first of the cheapest repairs from ``state`` on: the edits of each turn (those
        that give a role are followed by its initial) and the state they end in."""
        node, steps, step = state, [], ""
        while node < 4 * len(self.turns):
            price = self.settle(node)
            for edit, there, cost in self.arcs(node):
                if price == cost + self.prices[there] and price == cost + self.settle(there):
                    break
            step += edit + ("ua"[there % 4 - USER] if edit in "IR" else "")
            if edit != "I":
                steps.append(step)
                step = ""
            node = there
        return steps, node % 4


@lru_cache(1 << 16)
def repair_whole(turns: str) -> list[str]:
    """The edits of a conversation that is one stretch."""
    steps, state = Auction(turns, END_PRICES).trace(START)
    return [*steps[:-1], steps[-1] + ENDING[state]]


@F.udf(_TEXTS, useArrow=True)
def _whole(turns):
    return repair_whole(turns)


@F.udf(_NUMBERS, useArrow=True)
def _crossing(turns):
    """What it costs to cross a stretch from each state to each other."""
    costs = []
    for goal in range(4):
        # Once a user has spoken there is no way back to the states before.
        closed = {START: (SYSTEM, USER, ASSISTANT), SYSTEM: (USER, ASSISTANT)}.get(goal, ())
        auction = Auction(turns, tuple(0 if s == goal else _NEVER for s in range(4)), closed)
        costs.append(auction.prices[:4])
    return [costs[goal][state] for state in range(4) for goal in range(4)]


@F.udf(ArrayType(_NUMBERS), useArrow=True)
def _goals(crossings):
    """The prices after each stretch, given what crossing each one costs."""
    prices, goals = list(END_PRICES), []
    for costs in reversed(crossings):
        goals.append(prices)
        prices = [min(min(costs[4 * s + g] + prices[g] for g in range(4)), _NEVER) for s in range(4)]
    return goals[::-1]


@F.udf(_NUMBERS, useArrow=True)
def _exits(turns, goal):
    """The state after a stretch for each state before it."""
    auction = Auction(turns, tuple(goal))
    return [auction.trace(s)[1] for s in range(4)]


@F.udf(_NUMBERS, useArrow=True)
def _entries(exits):
    """The state before each stretch."""
    states = [START]
    for after in exits[:-1]:
        states.append(after[states[-1]])
    return states


@F.udf(_TEXTS, useArrow=True)
def _stretch(turns, goal, entry, last):
    steps, state = Auction(turns, tuple(goal)).trace(entry)
    return [*steps[:-1], steps[-1] + ENDING[state]] if last else steps


def _along(stretches: DataFrame, value: str, chain, name: str) -> DataFrame:
    """Work out one value for each stretch from those of its whole conversation: a few
    numbers for every ``STRETCH`` turns."""
    rows = stretches.groupBy("first").agg(F.array_sort(F.collect_list(F.struct("stretch", value))).alias("all"))
    rows = rows.select("first", "all", chain(F.col(f"all.{value}")).alias("made"))
    rows = rows.select("first", F.explode(F.arrays_zip(F.col("all.stretch").alias("stretch"), F.col("made").alias(name))).alias("one"))
    return stretches.join(rows.select("first", "one.*"), ["first", "stretch"])


def order_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` in order; ``place`` numbers all turns of
    the table. Turns of one number (nulls come first) are ordered by role and text. Null
    roles and texts count as one space; further columns are left out."""
    space = F.lit(" ")
    turns = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    return number_rows(turns, [*map(F.col, turns.columns), F.monotonically_increasing_id()], "place")


def examine(ordered: DataFrame) -> DataFrame:
    """What is wrong with each turn that :func:`order_turns` returns: its ``fault`` is
    ``blank``, ``duplicate`` (of an earlier turn of its conversation), ``truncated`` or
    null. ``first`` and ``last`` are the places of the conversation's outer turns."""
    said = F.rtrim("text", F.lit(_BLANK))
    initial = F.substring("role", 1, 1)
    turns = ordered.select(
        "conv_id", "turn", "place", F.md5(F.concat_ws("\0", "role", "text").cast("binary")).alias("said"),
        F.when(initial == "", "-").otherwise(initial).alias("initial"),
        F.when(said == "", "blank").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
    )
    new = turns.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    outer = turns.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("place").alias("first"), F.max("place").alias("last"))
    turns = turns.join(new, "place", "left").join(outer, F.col("conv_id").eqNullSafe(F.col("_conv")))
    again = F.col("new").isNull() & ~F.col("fault").eqNullSafe("blank")
    return turns.select(
        "conv_id", "turn", "place", "first", "last", "initial", F.when(again, "duplicate").otherwise(F.col("fault")).alias("fault")
    )


def plan_repairs(examined: DataFrame) -> DataFrame:
    """The edits of every stretch of the turns that :func:`examine` returns: ``steps`` has
    those of each turn from ``place`` on, as letters; an edit that gives a role is followed
    by the role's initial. ``initials`` has the roles as they were."""
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    stretch = F.floor((F.col("place") - F.col("first")) / STRETCH)
    rows = examined.select("*", kind.alias("kind"), stretch.alias("stretch")).groupBy("conv_id", "first", "last", "stretch")
    # At most STRETCH small rows each.
    rows = rows.agg(F.array_sort(F.collect_list(F.struct("place", "initial", "kind"))).alias("rows"))
    rows = kept(rows.select(
        "conv_id", "first", "last", "stretch", F.col("rows")[0]["place"].alias("place"),
        F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.kind", "").alias("turns"),
    ))
    alone = F.col("last") - F.col("first") < STRETCH
    long = rows.where(~alone)
    long = _along(long.withColumn("crossing", _crossing("turns")), "crossing", _goals, "goal").drop("crossing")
    long = _along(long.withColumn("exits", _exits("turns", "goal")), "exits", _entries, "entry").drop("exits")
    ends = F.col("last") < F.col("place") + F.length("turns")
    long = long.withColumn("steps", _stretch("turns", "goal", "entry", ends)).drop("goal", "entry")
    return kept(rows.where(alone).withColumn("steps", _whole("turns")).unionByName(long.select(*rows.columns, "steps")))


def summarize(examined: DataFrame, stretches: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), turns with each fault,
    neighbours whose roles are ``illegal``, the ``cost`` of the repair and the letters of
    its edits (``audit``)."""

    def faulty(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("fault") == name, F.col("n"))), F.lit(0)).alias(name)

    # Counted by number first, so that no task meets all turns of a conversation.
    counts = examined.groupBy("conv_id", "turn", "fault").agg(F.count("*").alias("n"))
    gaps = F.max("turn").cast("bigint") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = counts.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), faulty("blank"), faulty("duplicate"), faulty("truncated")
    )
    spoilt = F.zip_with(F.split("turns", ""), "steps", lambda kind, step: kind.rlike("[SUAO]") & step.rlike("[KR]"))
    audit = F.regexp_replace(F.array_join("steps", ""), "[ua]", "")
    edits = F.regexp_count("audit", F.lit("I")) * INSERT + F.regexp_count("audit", F.lit("R")) * RENAME
    edits += F.regexp_count("audit", F.lit("D")) * DELETE + F.size(F.filter(spoilt, lambda s: s)) * CUT_OFF
    parts = stretches.withColumn("audit", audit).withColumn("cost", edits.cast("bigint"))
    parts = parts.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("stretch", "initials", "audit"))).alias("all")
    )
    initials = F.array_join("all.initials", "")
    # Legal pairs overlap, so their second letter is only looked at.
    legal = F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    parts = parts.select(
        "_conv", (F.char_length(initials) - 1 - legal).cast("bigint").alias("illegal"), "cost", F.array_join("all.audit", "").alias("audit")
    )
    return counts.join(parts, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")


def repaired_turns(ordered: DataFrame, stretches: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (of the turn that one
    was made from or inserted next to), ``part`` (their order at one place), ``role`` and
    ``text``."""
    steps = stretches.select(F.col("place").alias("_from"), F.posexplode("steps").alias("_row", "_step"))
    steps = steps.where("_step != 'D'").select((F.col("_from") + F.col("_row")).alias("place"), "_step")
    edits = F.regexp_extract_all("_step", F.lit("[IR][ua]|[DK]"), F.lit(0))
    turns = ordered.join(steps, "place").select("conv_id", "place", F.posexplode(edits).alias("part", "edit"), "role", "text")
    given = F.when(F.col("edit").endswith("u"), "user").when(F.col("edit").endswith("a"), "assistant")
    return turns.where("edit != 'D'").select(
        "conv_id", "place", "part", F.coalesce(given, "role").alias("role"),
        F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"),
    )


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the lines ``role:text`` of each repaired conversation.
    A digest depends on all that comes before, so a conversation is read by one task, but
    turn by turn: none is ever held in memory."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, now, digest = None, None, None
        for batch in batches:
            done = []
            kind = batch.schema.field("conv_id").type
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conv != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield _pairs(done, kind)
        if digest is not None:
            yield _pairs([(now, digest.hexdigest())], kind)

    lines = turns.select("conv_id", "place", "part", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return lines.mapInArrow(read, f"conv_id {kind}, sha256 string")


def _pairs(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
