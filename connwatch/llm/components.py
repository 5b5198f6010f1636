"""Connected components of a graph of links, by union-find over Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node that another one reaches.

    ``links`` has ``a`` and ``b``, in any order and number.  As in union-find,
    every node points to a smaller one and the pointers are shortened until all
    point to their root: first each node hands its larger neighbours on to its
    smallest one, then it hands on the smaller ones.  Every round is a few
    joins over the links and is written to the shared checkpoint folder; the
    number of rounds grows with the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    before = None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # A root's larger neighbours have that root as their smallest neighbour already.
        larger = larger.union(lowest.where("m < u")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = smaller.union(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    roots = links.select("v").distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("v", "v"))
