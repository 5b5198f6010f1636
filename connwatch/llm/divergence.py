"""How far the sources of each language differ in their words.

Terms are cut out of the raw bytes of many texts at once.  They are counted in
buckets by length: a term of up to 8 or 16 bytes is packed into one or two 64-bit
numbers, which are sorted digit by digit, so that equal terms lie side by side and
are counted as runs; longer terms are sorted as bytes, in buckets of their own.
Spark adds the counts up, and compares the sources in blocks of terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connwatch.llm.rows import SLICE, written

#: Bytes of text that are counted at a time; a longer text is counted alone.
TOGETHER = 1 << 23
#: Terms and sources in a block of the comparison.
TERMS, SOURCES = 2000, 200
#: Shares are whole billionths, and every term counts so many times more.
UNIT, MORE = 1_000_000_000, 5

COUNTED = "lang string, source string, term binary, count long, docs long"

#: Letters in lower case and all bytes of other characters; 0 for what separates terms.
FOLD = np.array([x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x >= 128 else 0 for x in range(256)], np.uint8)


def radix_order(key: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` sorted by 64-bit keys, keeping the order of equal ones: digit by digit from the lowest.

    numpy sorts 16-bit numbers by radix.
    """
    for shift in range(0, 64, 16):
        digit = (key[order] >> np.uint64(shift)).astype(np.uint16)
        if digit.size and digit.min() != digit.max():
            order = order[np.argsort(digit, kind="stable")]
    return order


def packed_words(text: np.ndarray, start: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
    """Terms of up to 16 bytes as big-endian numbers of 8 bytes each, filled up with zeros."""
    words = []
    for first in range(0, int(length.max()), 8):
        word = np.zeros(len(start), np.uint64)
        for i in range(first, first + 8):
            byte = np.where(i < length, text[np.minimum(start + i, len(text) - 1)], 0)
            word = word << np.uint64(8) | byte.astype(np.uint64)
        words.append(word)
    return words


def padded(text: np.ndarray, start: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
    """Terms as byte strings of one width, filled up with zeros."""
    places = np.arange(width)
    found = text[np.minimum(start[:, None] + places, len(text) - 1)]
    found[places >= length[:, None]] = 0
    return found.view(f"S{width}").ravel()


def runs(text: np.ndarray, start: np.ndarray, length: np.ndarray, doc: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Group, start, length, number and documents of every term of a group of documents, one row each.

    ``text`` is folded; the terms come by document and the documents by group, an
    order that the sorting keeps, so that a term's documents lie side by side too.
    """
    found = []
    buckets = np.where(length <= 8, 3, np.where(length <= 16, 4, np.ceil(np.log2(length)).astype(np.int64)))
    for bucket in np.unique(buckets):
        own = np.flatnonzero(buckets == bucket)
        if bucket <= 4:
            words = packed_words(text, start[own], length[own])
            order = np.arange(len(own))
            for word in reversed(words):
                order = radix_order(word, order)
        else:
            words = [padded(text, start[own], length[own], 1 << int(bucket))]
            order = np.argsort(words[0], kind="stable")
        changed = np.logical_or.reduce([x[order][1:] != x[order][:-1] for x in words])
        own = own[order]
        new_group = np.concatenate([[True], changed | (np.diff(group[doc[own]]) != 0)])
        new_doc = np.concatenate([[True], changed | (np.diff(doc[own]) != 0)])
        begins = np.flatnonzero(new_group)
        docs = np.add.reduceat(new_doc.astype(np.int64), begins)
        first = own[begins]
        found.append([group[doc[first]], start[first], length[first], np.diff(np.append(begins, len(own))), docs])
    return np.concatenate(found, axis=1)


def count_texts(langs: list[str], sources: list[str], texts: list[bytes]) -> pa.RecordBatch:
    """The rows of ``COUNTED`` for texts that are counted together."""
    order = sorted(range(len(texts)), key=lambda i: (langs[i], sources[i]))
    names = sorted({*zip(langs, sources)})
    number = {x: i for i, x in enumerate(names)}
    group = np.array([number[langs[i], sources[i]] for i in order], np.int64)
    text = FOLD[np.frombuffer(b" ".join([b"", *(texts[i] for i in order), b""]), np.uint8)]
    edge = np.flatnonzero(np.diff(text != 0))
    start, end = edge[::2] + 1, edge[1::2] + 1
    ends = np.cumsum([len(texts[i]) + 1 for i in order])
    which, start, length, count, docs = (
        runs(text, start, end - start, np.searchsorted(ends, start), group) if len(start) else np.zeros((5, 0), np.int64)
    )
    offsets = np.concatenate([[0], np.cumsum(length)])
    bytes_of = text[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])]
    terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(bytes_of)])
    lang, source = (pa.array(x, pa.string()).take(pa.array(which)) for x in zip(*names))
    return pa.RecordBatch.from_arrays(
        [lang, source, terms.cast(pa.binary()), pa.array(count), pa.array(docs)], ["lang", "source", "term", "count", "docs"]
    )


def count_terms(documents: DataFrame) -> DataFrame:
    """How often each term occurs, and in how many documents, by ``lang`` and ``source``.

    The counts of a term come in parts, one for each ``TOGETHER`` bytes of text.
    """
    together = TOGETHER

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                for row in zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns)):
                    waiting.append(row)
                    size += len(row[2])
                    if size >= together:
                        yield count_texts(*map(list, zip(*waiting)))
                        waiting, size = [], 0
        if waiting:
            yield count_texts(*map(list, zip(*waiting)))

    parts = documents.select("lang", "source", F.col("text").cast("binary")).mapInArrow(run, COUNTED)
    return parts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: str, total: str) -> Column:
    """1 + floor(10^9 (``count`` + ``MORE``) / ``total``), in decimals that hold every digit."""
    return F.expr(f"1 + cast({count} + {MORE} as decimal(19, 0)) * {UNIT} div greatest({total}, 1)")


def compare_block(block: pa.Table) -> pa.Table:
    """How far the sources on one side of a block are from those on the other, over the block's terms.

    Rows without a term state each source's ``base``, its share of a term that it
    lacks, and how many terms to count as lacking everywhere.
    """
    block = block.to_pandas()
    stated = block["term"].isna()
    sources = block[stated].drop_duplicates("source").sort_values("source")
    base, high = sources["base"].to_numpy(), sources["high"].to_numpy()
    found = block[~stated]
    row = pd.Index(sources["source"]).get_indexer(found["source"])
    column, terms = pd.factorize(found["term"])
    shares = np.repeat(base[:, None], len(terms), axis=1)
    shares[row, column] = found["share"]
    lacking = sources["terms"].max() - len(terms)
    names, within = sources["source"].to_numpy(), not high.any()
    one, other, values = [], [], []
    for i in np.flatnonzero(~high):
        theirs = np.arange(i + 1, len(base)) if within else np.flatnonzero(high)
        one.append(np.full(len(theirs), i))
        other.append(theirs)
        values.append(np.abs(shares[theirs] - shares[i]).sum(axis=1) + lacking * np.abs(base[theirs] - base[i]))
    one, other, values = map(np.concatenate, (one, other, values))
    return pa.table({
        "lang": pa.array([block["lang"].iloc[0]] * len(one), pa.string()),
        "source": pa.array(names[one], pa.string()),
        "item": pa.array(names[other], pa.string()),
        "value": pa.array(values, pa.int64()),
    })


def compare_sources(totals: DataFrame, shares: DataFrame) -> DataFrame:
    """The summed difference of the term shares of all two sources of a language, both ways round.

    Sources and terms are dealt to blocks, so that no task gets more than ``TERMS``
    terms of twice ``SOURCES`` sources.
    """
    numbered = totals.withColumn("part", F.expr(f"(row_number() over (partition by lang order by source) - 1) div {SOURCES}"))
    placed = numbered.select(
        "lang", "source", "base", "terms", "part",
        F.expr(f"1 + terms div {TERMS}").alias("buckets"), F.max("part").over(Window.partitionBy("lang")).alias("last"),
    )
    stated = placed.withColumn("bucket", F.explode(F.expr("sequence(0L, buckets - 1)"))).select(
        "lang", "source", "base", F.expr("if(bucket = 0, terms, 0L)").alias("terms"), "part", "last", "bucket",
        F.lit(None).cast("binary").alias("term"), F.lit(None).cast("long").alias("share"),
    )
    found = shares.join(placed, ["lang", "source"]).select(
        "lang", "source", "base", F.lit(0).cast("long").alias("terms"), "part", "last",
        F.expr("pmod(xxhash64(term), buckets)").alias("bucket"), "term", "share",
    )
    dealt = stated.union(found).select("*", F.explode(F.expr("sequence(0L, last)")).alias("other")).select(
        "lang", "bucket", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
        F.expr("part > other").alias("high"), "source", "base", "terms", "term", "share",
    )
    compared = dealt.groupBy("lang", "bucket", "one", "two").applyInArrow(
        compare_block, "lang string, source string, item string, value long"
    )
    sums = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return sums.union(sums.select("lang", "item", "source", "value"))


def audit_sources(documents: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """How the sources of each language differ: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A term is a run of letters from A to Z, in any case, and of characters outside
    ASCII.  A language's terms are those in ``least_docs`` of its documents at least.
    A source's share of a term is the term's part, in billionths, of all that it
    holds of the language's terms, each counted ``MORE`` times more.

    In the part ``pair``, an item is another source of the language and its value
    the sum of the differences of all shares.  In the part ``term``, an item is one
    of the ``most_terms`` terms of the source that exceed their share in the whole
    language the most, and its value that excess.  Ranks go by value from the
    highest, then by item.

    A null ``text``, ``lang`` or ``source`` is empty, repeated rows each count,
    other columns are ignored, and an empty table gives an empty result.
    """
    texts = documents.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counts = written(count_terms(texts), "terms")
    wide = counts.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"), F.sum("docs").alias("docs"))
    wide = wide.where(F.col("docs") >= least_docs).drop("docs")
    kept = written(counts.drop("docs").join(wide, ["lang", "term"]), "kept-terms")
    langs = wide.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_sum"))
    totals = (
        texts.select("lang", "source").distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("own_sum")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0)
        .selectExpr("lang", "source", "terms", f"own_sum + {MORE} * terms as total", f"lang_sum + {MORE} * terms as lang_total")
        .withColumn("base", share("0", "total"))
    )
    totals = written(totals, "sources")
    shares = kept.join(totals.select("lang", "source", "total", "lang_total"), ["lang", "source"]).select(
        "lang", "source", "term", share("count", "total").alias("share"), share("in_lang", "lang_total").alias("lang_share")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), F.col("item").cast("string").alias("item"), "value", rank)
    over = shares.where("share > lang_share").selectExpr("lang", "source", "term as item", "share - lang_share as value")
    pairs = compare_sources(totals, shares.drop("lang_share"))
    return pairs.select(*columns("pair")).union(over.select(*columns("term")).where(F.col("rank") <= most_terms))
