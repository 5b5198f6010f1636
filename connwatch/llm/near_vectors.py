"""Near-duplicate vectors by a forest of random-projection trees with spill.

Every tree splits the vectors again and again by a random direction, at the
emptiest place near the middle, so that a dense group tends to stay together.
Vectors close to a split go to both sides.  Vectors are compared in double
precision within their leaves, over all trees; a link found in several leaves
counts in the first one only.  Equal vectors are placed and compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.llm.components import components
from connwatch.workspace import shared_folder

#: Vectors on which the trees are fitted, and the fewest of them that are split again.
SAMPLE, FEWEST = 20_000, 24
PLACED = "tile string, side int, leaf long, vec_id long, copies long, vector binary, leaves array<long>"


@dataclass
class Leaf:
    number: int
    share: float


@dataclass
class Split:
    direction: np.ndarray
    at: float
    low: Split | Leaf
    high: Split | Leaf


def grow(sample: np.ndarray, total: int, leaf_rows: int, spill: float, rng, number: Iterator[int], whole: int) -> Split | Leaf:
    """A tree over a sample of unit vectors that stands for ``total`` / ``whole`` vectors each."""
    share = len(sample) / max(whole, 1)
    if share * total <= leaf_rows or len(sample) < FEWEST:
        return Leaf(next(number), share)
    direction = rng.normal(size=sample.shape[1])
    direction /= np.linalg.norm(direction)
    along = sample @ direction
    middle = np.sort(along)[len(along) // 4 : -(len(along) // 4)]
    gap = int(np.diff(middle).argmax())
    at = (middle[gap] + middle[gap + 1]) / 2
    low, high = sample[along < at + spill], sample[along >= at - spill]
    if max(len(low), len(high)) > 0.9 * len(sample):  # a dense group, which no direction parts
        return Leaf(next(number), share)
    return Split(direction, at, *(grow(x, total, leaf_rows, spill, rng, number, whole) for x in (low, high)))


def leaves_of(tree: Split | Leaf, units: np.ndarray, rows: np.ndarray, spill: float) -> Iterator[tuple[Leaf, np.ndarray]]:
    """The rows that each leaf of a tree gets."""
    if isinstance(tree, Leaf):
        yield tree, rows
    elif len(rows):
        along = units[rows] @ tree.direction
        yield from leaves_of(tree.low, units, rows[along < tree.at + spill], spill)
        yield from leaves_of(tree.high, units, rows[along >= tree.at - spill], spill)


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch by the length of their vectors, which are the last column."""
    lengths = pc.list_value_length(batch.column(batch.num_columns - 1))
    for size in lengths.unique().to_pylist():
        yield size, batch.filter(pc.equal(lengths, size))


def compare(tile: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within a tile of a leaf: how many each vector has that count here, and whom it reaches.

    A tile holds one part of a leaf, or two, of which only pairs across count.
    A link to a vector counts once for each of its ``copies``.
    """
    tile = tile.sort_values("vec_id", ignore_index=True)
    ids, side, leaf = tile["vec_id"].to_numpy(), tile["side"].to_numpy(), tile["leaf"].iloc[0]
    copies = tile["copies"].to_numpy(np.float64)
    units = np.stack([np.frombuffer(x) for x in tile["vector"]])
    patterns, pattern = np.unique([",".join(map(str, x)) for x in tile["leaves"]], return_inverse=True)
    sets = [set(map(int, x.split(","))) for x in patterns]
    # Which leaf two vectors meet in first is worked out only where such vectors are near.
    asked, first = (np.zeros((len(sets), len(sets)), bool) for _ in range(2))
    linked = np.zeros((len(ids), len(ids)), bool)
    count = np.zeros(len(ids), np.int64)
    for at in range(0, len(ids), 256):
        rows = slice(at, at + 256)
        near = units[rows] @ units.T >= least
        if side.any():
            near &= side[rows, None] != side[None]
        near &= ids[rows, None] != ids[None]
        linked[rows] = near
        one, other = np.nonzero(near)
        pair = pattern[one + at], pattern[other]
        met = np.zeros_like(asked)
        met[pair] = True
        for a, b in np.argwhere(met & ~asked):
            first[a, b] = min(sets[a] & sets[b]) == leaf
        asked |= met
        count[rows] = np.bincount(one, copies[other] * first[pair], len(near))
    kept = linked.any(axis=1)
    linked, reached = linked[kept][:, kept], np.arange(kept.sum())
    while len(reached):
        lower = np.minimum(reached, np.array([reached[x].min() for x in linked]))
        if (lower == reached).all():
            break
        reached = lower[lower]
    return pd.DataFrame({"a": ids[kept], "b": ids[kept][reached], "links": count[kept]})


def group_vectors(
    vectors: DataFrame, least: float = 0.9, trees: int = 5, leaf_rows: int = 1000, spill: float = 0.02, seed: int = 11
) -> DataFrame:
    """For every vector its links of cosine ``least`` or more, and the smallest id they reach.

    Reads ``vec_id`` and ``embedding``; further columns are ignored.  Returns
    ``vec_id``, ``n_links``, ``component_id`` and ``kept``, true where both ids
    are equal.  Rows with one id are one vector.  A vector that is null or zero
    or holds a null or a non-finite number links with nothing, and others only
    with vectors of their length.  For each length, trees are fitted on at most
    ``SAMPLE`` vectors, those whose ids hash lowest; every vector is placed and compared.  Leaves of more
    than twice ``leaf_rows`` are compared in tiles, so that no task gets more.
    """
    spark = vectors.sparkSession
    shared_folder(spark)
    whole = vectors.groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("vector"))
    usable = whole.where("vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('inf')) and exists(vector, x -> x <> 0)")
    usable = usable.withColumn("content", F.md5(F.col("vector").cast("string").cast("binary")))
    classes = (
        usable.groupBy("content")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .checkpoint()
    )
    unit = lambda x: x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(axis=1, keepdims=True)
    rng, number = np.random.default_rng(seed), iter(range(1 << 40))
    # One forest for each length that vectors have; vectors of different lengths have no cosine.
    totals = {r["size"]: r["count"] for r in classes.groupBy(F.size("vector").alias("size")).count().collect()}
    forests = {}
    for size, total in sorted(totals.items()):
        share = min(1.0, 0.9 * SAMPLE / total)
        own = classes.where(F.size("vector") == size)
        drawn = own.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("id").limit(SAMPLE)
        sample = unit(np.array([r.vector for r in drawn.select("vector").collect()] or np.eye(1, size)))
        forests[size] = [grow(sample, total, leaf_rows, spill, rng, number, len(sample)) for _ in range(trees)]
    shared = spark.sparkContext.broadcast(forests)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in ((size, x) for batch in batches for size, x in by_length(batch)):
            ids, copies = (batch.column(i).to_numpy() for i in (0, 1))
            units, total = unit(batch.column(2).flatten().to_numpy().reshape(len(ids), -1)), totals[size]
            found = [x for tree in shared.value[size] for x in leaves_of(tree, units, np.arange(len(ids)), spill)]
            own: list[list[int]] = [[] for _ in ids]
            for leaf, rows in found:
                for i in rows:
                    own[i].append(leaf.number)
            packed = [x.tobytes() for x in units]
            for leaf, rows in found:
                parts = -(-int(leaf.share * total) // (2 * leaf_rows)) or 1
                made = []
                for i in rows:
                    part = int(ids[i]) % parts
                    for other in range(parts):
                        low, high = sorted((part, other))
                        side = int(low != high and part == high)
                        made.append((f"{leaf.number}/{low}/{high}", side, leaf.number, int(ids[i]), int(copies[i]), packed[i], own[i]))
                for at in range(0, len(made), 5000):
                    columns = zip(*made[at : at + 5000])
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = [f.name for f in T.StructType.fromDDL(PLACED)]
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
    placed = classes.select("id", "copies", "vector").mapInArrow(place, PLACED)
    found = placed.groupBy("tile").applyInPandas(lambda x: compare(x, least), "a long, b long, links long").checkpoint()
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(found).withColumnRenamed("node", "id")
    joined = classes.select("content", "id", "copies").join(links, "id", "left").join(groups, "id", "left").select(
        "content", F.coalesce("component", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    placed_in = usable.select("vec_id", "content").join(joined, "content").drop("content")
    own = F.coalesce("component", "vec_id")
    return whole.select("vec_id").join(placed_in, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"), (own == F.col("vec_id")).alias("kept"),
    )
