"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Documents are dealt in blocks of one source each.  With weights that add up to
W, the i-th block of a source of weight w may go out from slot floor(i W / w)
on and must have gone by slot ceil((i + 1) W / w).  Letting the released block
with the earliest deadline go first meets every deadline, so at any time no
source is a whole block ahead of or behind its share.  When a source runs out,
the others share its weight from there on.

Sources that the weights don't name weigh 1 each.  They take turns in the place of
one source that weighs as much as those that are left, which keeps each of them within
its own slots and lets the plan stay small however many there are.
"""

from __future__ import annotations

import heapq
from collections import Counter
from dataclasses import dataclass
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What stands for the sources without a weight of their own; sources begin with "=", or are empty for null.
OTHERS = "others"


@dataclass
class Run:
    """Slots of the blocks ``first`` to ``last`` - 1 of a source: the ``offsets`` from ``start``,
    again and again after each ``period`` slots."""

    source: str
    first: int
    last: int
    start: int
    period: int
    offsets: list[int]


def one_period(weights: dict[str, int]) -> list[str]:
    """The source of each slot of a period, in which every source gets its weight in slots."""
    common = gcd(*weights.values())
    weights = {source: weight // common for source, weight in weights.items()}
    total = sum(weights.values())
    window = lambda source, i: (-(-(i + 1) * total // weights[source]), source, i)
    waiting = [(0, window(source, 0)) for source in sorted(weights)]
    released, order = [], []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(released, heapq.heappop(waiting)[1])
        _, source, i = heapq.heappop(released)
        order.append(source)
        heapq.heappush(waiting, ((i + 1) * total // weights[source], window(source, i + 1)))
    return order


def schedule(weights: dict[str, int], blocks: dict[str, int], others: list[tuple[int, int]] = []) -> list[Run]:
    """The slots of all blocks, as few runs as the sources' ends allow.

    ``others`` has the weights that ``OTHERS`` has one after the other, each with its number of blocks.
    """
    left = {source: n for source, n in blocks.items() if n}
    weights, stages = dict(weights), others[::-1]
    done, slot, runs = Counter(), 0, []
    while left or stages:
        if stages and OTHERS not in left:
            weights[OTHERS], left[OTHERS] = stages.pop()
        order = one_period({source: weights[source] for source in left})
        places = {source: [i for i, x in enumerate(order) if x == source] for source in left}
        periods = min((n - 1) // len(places[source]) for source, n in left.items())
        after = {source: n - periods * len(places[source]) for source, n in left.items()}
        # A change of the others' weight ends no period before its time, or the named sources would fall behind.
        ends = {source: places[source][n - 1] for source, n in after.items() if n <= len(places[source])}
        if stages and after[OTHERS] == len(places[OTHERS]):
            ends[OTHERS] = len(order) - 1
        end = min(ends.values()) + 1
        until_one_ends = {source: [i for i in own if i < end] for source, own in places.items()}
        spans = [(periods, len(order), places)] * bool(periods) + [(1, end, until_one_ends)]
        for times, length, offsets in spans:
            for source, own in offsets.items():
                if own:
                    first = done[source]
                    done[source] += times * len(own)
                    left[source] -= times * len(own)
                    runs.append(Run(source, first, done[source], slot, length, own))
            slot += times * length
        left = {source: n for source, n in left.items() if n}
    return runs


def stages_of_turns(lengths: dict[int, int]) -> list[tuple[int, int]]:
    """How many sources take turns, and for how many blocks, until the next of them runs out.

    ``lengths`` has the number of sources by their number of blocks.
    """
    stages, taking, before = [], sum(lengths.values()), 0
    for length in sorted(lengths):
        stages.append((taking, taking * (length - before)))
        taking, before = taking - lengths[length], length
    return stages


def turns(sources: DataFrame) -> DataFrame:
    """The place of every block among those of all ``sources`` when these take turns, until they run out.

    Every source's first block comes before any second one, and so on.
    """
    each = sources.select("_source", F.explode(F.expr("sequence(0L, _blocks - 1)")).alias("_block"))
    ahead = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each round of turns.
    rounds = each.groupBy("_block").count().select("_block", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_ahead"))
    within = Window.partitionBy("_block").orderBy("_source")
    placed = each.withColumn("_within", F.row_number().over(within) - 1).join(rounds, "_block")
    return placed.select("_source", "_block", (F.col("_ahead") + F.col("_within")).alias("_turn"))


def mix(documents: DataFrame, weights: dict[str, int], block: int = 32, rows_per_group: int = 2000) -> DataFrame:
    """All documents with their ``position`` in the mix.

    Reads ``doc_id`` and ``source``; the other columns stay as they are, except
    that ``position`` replaces any column of that name.  ``weights`` are whole
    numbers from 1 on; a source that isn't named has weight 1, and a null source
    is one of its own.  Within a source, documents are ranked by a hash of their
    id; repeated rows each get a position.  Positions are unique and leave gaps
    where a source's last block isn't full.  An empty table gives an empty result.
    ``rows_per_group`` only sets how finely the work is spread.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source")
    counted = documents.groupBy(source).count().withColumn("_blocks", F.expr(f"(count + {block - 1}) div {block}"))
    named = [f"={name}" for name in weights]
    alone, rest = counted.where(F.col("_source").isin(named)), counted.where(~F.col("_source").isin(named))
    blocks = {r["_source"]: r["_blocks"] for r in alone.collect()}
    # One row for each number of blocks that a source has.
    lengths = {r["_blocks"]: r["count"] for r in rest.groupBy("_blocks").count().collect()}
    rows_in_all = documents.count()
    runs = schedule({name: weights[name[1:]] for name in blocks}, blocks, stages_of_turns(lengths))
    plan = documents.sparkSession.createDataFrame(
        [(r.source, r.first, r.last, r.start, r.period, r.offsets) for r in runs],
        "_source string, _first long, _last long, _start long, _period long, _offsets array<long>",
    )
    # A source is ranked in groups, so that a large one is spread over many tasks.  Each has a
    # stretch of the hashes, so the ranks are the same for any number of groups.
    groups = 1 + rows_in_all // rows_per_group
    spread = F.floor((F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5) * groups).alias("_group")
    columns = [x for x in documents.columns if x != "position"]
    rows = documents.select(*columns, source, spread)
    ahead = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        documents.select(source, spread).groupBy("_source", "_group").count()
        .select("_source", "_group", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("_source", "_group").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = (
        rows.withColumn("_within", F.row_number().over(within) - 1)
        .join(before, ["_source", "_group"])
        .withColumn("_rank", F.col("_before") + F.col("_within"))
        .withColumn("_block", F.expr(f"_rank div {block}"))
    )
    ranked = ranked.join(turns(rest), ["_source", "_block"], "left").withColumns({
        "_source": F.when(F.col("_turn").isNull(), F.col("_source")).otherwise(OTHERS),
        "_block": F.coalesce("_turn", "_block")}).drop("_turn")
    placed = ranked.join(F.broadcast(plan), "_source").where("_first <= _block and _block < _last")
    step = "_block - _first"
    slot = F.expr(
        f"_start + ({step}) div size(_offsets) * _period + element_at(_offsets, cast(({step}) % size(_offsets) as int) + 1)"
    )
    return placed.select(*columns, (slot * block + F.col("_rank") % block).alias("position"))
