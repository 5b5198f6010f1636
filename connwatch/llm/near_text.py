"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

A document is the set of its word shingles.  In a SuperMinHash signature every
element ranks all places of the signature in an order of its own and offers each
place its rank there plus a random fraction; a place keeps the lowest offer.  As
the ranks of one element are all different, places agree more evenly than with
independent hashes, and once every place has an offer no later rank can win, so
that a long text needs only its first few ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from connwatch.llm.components import components
from connwatch.llm.rows import map_rows, schema_of, sieve
from connwatch.workspace import shared_folder

#: Places of a signature, a prime, so that multiplying and adding orders them all.
PLACES = 251
#: Places in a band, and bands.  Texts of similarity 0.8 share none in 4 of a million cases.
ROWS, BANDS = 6, 41
#: Documents signed at a time, and words that a task remembers.
BATCH, REMEMBERED = 64, 1 << 18
#: Texts on each side of a tile; one of ``LONG`` shingles more counts as one text more.
TILE, LONG = 500, 2000
#: Links that are followed on the driver; more are followed in Spark.
FEW = 10_000

SIGNED = "doc_id long, n_shingles long, content binary, sketch binary, bands array<long>"


class WordHashes(dict):
    """64-bit hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        made = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return made


HASHES = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: spreads every bit of the input over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct runs of so many words of a text, as sorted 64-bit hashes.

    Words are separated by ASCII white space and lose their ASCII case.  A text
    with fewer words is one run; without a word there is none.
    """
    found = (text or "").encode().lower().split()
    each = np.fromiter(map(HASHES.__getitem__, found), np.uint64, len(found))
    if not len(each):
        return each
    size = min(words, len(each))
    total = np.full(len(each) - size + 1, size, np.uint64)
    for i in range(size):
        total = mixed(total) + each[i : len(each) - size + 1 + i]
    return np.unique(mixed(total))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A SuperMinHash signature for each set of hashes; empty sets keep the highest value.

    An element x takes the places in the order a j + b modulo ``PLACES`` for j = 0,
    1, ..., with a and b from its hash.  That makes the ranks of any two places as
    random as a full permutation does.  All elements are taken rank by rank, and
    those of a set leave once each of its places has an offer.
    """
    signed = np.full((len(sets), PLACES), 0xFFFFFFFF, np.uint32)
    element = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    place = (element % np.uint64(PLACES)).astype(np.int64)
    stride = 1 + ((element >> np.uint64(20)) % np.uint64(PLACES - 1)).astype(np.int64)
    for rank in range(PLACES):
        fraction = mixed(element + np.uint64(rank * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(40)
        np.minimum.at(signed.reshape(-1), owner * PLACES + place, (fraction + np.uint64(rank << 24)).astype(np.uint32))
        place = (place + stride) % PLACES
        going = (signed == 0xFFFFFFFF).any(axis=1)[owner]
        if not going.all():
            element, owner, place, stride = (x[going] for x in (element, owner, place, stride))
        if not len(owner):
            break
    return signed


def sign(documents: DataFrame, words: int) -> DataFrame:
    """For each document the size and digest of its set, a short sketch and its band hashes."""
    target = to_arrow_schema(schema_of(SIGNED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                ids, texts = (c.to_pylist() for c in batch.slice(at, BATCH).columns)
                sets = [shingles(x, words) for x in texts]
                signed = signatures(sets)
                total = np.arange(BANDS, dtype=np.uint64)[None].repeat(len(sets), 0)
                for row in range(ROWS):
                    total = mixed(total) + signed[:, row : BANDS * ROWS : ROWS]
                bands = (mixed(total) >> np.uint64(1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                    pa.array([x.tobytes() for x in signed.astype(np.uint8)], pa.binary()),
                    pa.array([x if len(own) else [] for x, own in zip(bands.tolist(), sets)], target.field("bands").type),
                ], schema=target)

    return documents.select("doc_id", "text").mapInArrow(run, SIGNED)


def crowded_buckets(classes: DataFrame) -> DataFrame:
    """``id``, ``weight``, ``key`` and ``size`` for every bucket of more than one text."""
    weight = (1 + F.col("n_shingles") / LONG).alias("weight")
    banded = classes.select("id", weight, F.explode("bands").alias("key"))
    return banded.join(banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")


def best_hubs(crowded: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """``id``, its ``weight`` and the ``hub`` that it is compared with first, for texts that may be similar to one.

    A bucket's hub is its member with the most company over all bands, which is
    the text that the others were derived from if there is one.  So a group of n
    near copies gives about n pairs, not n squared.  Of the hubs of its buckets, a
    text gets the one whose signature agrees with its own in the most places, and
    none if that is less than the share ``least``.
    """
    company = crowded.groupBy("id").agg(F.sum("size").alias("company"))
    most = F.max(F.struct("company", (-F.col("id")).alias("minus"))).alias("most")
    hubs = crowded.join(company, "id").groupBy("key").agg(most).select("key", (-F.col("most.minus")).alias("hub"))
    pairs = crowded.join(hubs, "key").where("id <> hub").select("id", "weight", "hub").distinct()
    sketches = classes.select("id", "sketch")
    both = pairs.join(sketches.withColumnRenamed("sketch", "ours"), "id").join(sketches.toDF("hub", "theirs"), "hub")

    def agree(id, weight, hub, ours, theirs):
        return id, weight, hub, float(np.mean(np.frombuffer(ours, np.uint8) == np.frombuffer(theirs, np.uint8)))

    columns = both.select("id", "weight", "hub", "ours", "theirs")
    agreeing = map_rows(columns, lambda: agree, "id long, weight double, hub long, agreement double")
    best = F.max_by("hub", F.struct("agreement", -F.col("hub"))).alias("hub")
    return agreeing.where(F.col("agreement") >= least).groupBy("id").agg(F.first("weight").alias("weight"), best)


def hub_tiles(pairs: DataFrame) -> DataFrame:
    """Each hub with the texts that it is compared with, in tiles (``key``, ``i``) of bounded size.

    So a hub's text is sent once for each tile, not for each text.
    """
    parts = pairs.groupBy(F.col("hub").alias("key")).agg(F.ceil(F.sum("weight") / TILE).alias("parts"))
    asking = parts.select("key", F.explode(F.expr("sequence(0L, parts - 1)")).alias("i"), F.col("key").alias("id"), F.lit(True).alias("asks"))
    asked = pairs.withColumnRenamed("hub", "key").join(parts, "key")
    return asking.union(asked.select("key", F.expr("pmod(xxhash64(id), parts)"), "id", F.lit(False)))


def tiles(crowded: DataFrame, grouped: DataFrame) -> DataFrame:
    """The members of every bucket that spans several groups, dealt to tiles of bounded size.

    The largest group of a bucket is its home.  Every pair of members of
    different groups has one outside the home, so those outside ask all members:
    each tile (``key``, ``i``, ``j``) has one part of those that ask and one
    part of all.
    """
    members = crowded.join(grouped.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "weight", F.coalesce("component", "id").alias("component")
    )
    spanning = (
        members.groupBy("key", "component").agg(F.sum("weight").alias("weight"))
        .groupBy("key").agg(F.count("*").alias("groups"), F.sum("weight").alias("total"), F.max(F.struct("weight", "component")).alias("home"))
        .where("groups > 1")
        .select(
            "key", F.col("home.component").alias("home"), F.ceil(F.col("total") / TILE).alias("parts"),
            F.ceil((F.col("total") - F.col("home.weight")) / TILE).alias("asking"),
        )
    )
    dealt = F.expr("""inline(concat(
        transform(sequence(0L, asking - 1), i -> struct(false as asks, i as i, pmod(xxhash64(id), parts) as j)),
        if(component = home, array(), transform(sequence(0L, parts - 1), j -> struct(true as asks, pmod(xxhash64(id), asking) as i, j as j)))
    ))""")
    return members.join(spanning, "key").select("key", "id", "component", dealt)


def may_be_linked(tile: pa.Table, least: float) -> pa.Table:
    """The rows of a tile whose signature agrees with one of another group on the other side.

    A pair counts only in the first bucket that it shares.  ``bands`` are the
    buckets' keys modulo 2^31.
    """
    asks, component = tile["asks"].to_numpy(), tile["component"].to_numpy()
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(-1, PLACES)
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(-1, BANDS)
    bucket = tile["key"][0].as_py() % (1 << 31)
    asked = np.flatnonzero(~asks)
    found = np.zeros(len(asks), bool)
    for i in np.flatnonzero(asks):
        others = asked[component[asked] != component[i]]
        near = others[np.mean(sketches[others] == sketches[i], axis=1) >= least]
        near = near[bands[near, (bands[near] == bands[i]).argmax(axis=1)] == bucket]
        found[near] = True
        found[i] = len(near) > 0
    return tile.filter(pa.array(found)).drop_columns(["sketch", "bands"])


def links_across(tile: pa.Table, words: int, percent: int) -> pa.Table:
    """The pairs of groups that similar texts of a tile link."""
    asks, component = tile["asks"].to_numpy(), tile["component"].to_numpy()
    sets = [shingles(x, words) for x in tile["text"].to_pylist()]
    size = np.array([len(x) for x in sets])
    known, code = np.unique(np.concatenate(sets), return_inverse=True)
    end = np.cumsum(size)
    links = set()
    for i in np.flatnonzero(asks):
        own = np.zeros(len(known), np.int64)
        own[code[end[i] - size[i] : end[i]]] = 1
        upto = np.concatenate([[0], np.cumsum(own[code])])
        both = upto[end] - upto[end - size]
        linked = ~asks & (component != component[i]) & (both > 0) & (100 * both >= percent * (size + size[i] - both))
        links |= {(int(component[i]), int(x)) for x in component[linked]}
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def few_or_many_components(links: DataFrame) -> DataFrame:
    """As ``components``, without its joins if there are only a few links."""
    links = links.checkpoint()
    few = links.take(FEW + 1)
    if len(few) > FEW:
        return components(links)
    lower: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := lower.setdefault(node, node)) != node:
            lower[node] = node = lower[up]
        return node

    for a, b in few:
        low, high = sorted((root(a), root(b)))
        lower[high] = low
    found = [(node, root(node)) for node in list(lower)]
    return F.broadcast(links.sparkSession.createDataFrame(found, "node long, component long"))


def joined_groups(
    crowded: DataFrame, classes: DataFrame, grouped: DataFrame, texts: DataFrame, words: int, percent: int, least: float
) -> DataFrame:
    """``node`` and ``component`` for groups that further links join: all pairs across groups are compared.

    Only texts whose signatures agree with one of another group are read again.
    """
    place = ["key", "i", "j"]
    bands = F.expr("transform(bands, x -> cast(x % 2147483648 as int))").alias("bands")
    near = (
        tiles(crowded, grouped).join(classes.select("id", "sketch", bands), "id")
        .select(*place, "id", "component", "asks", "sketch", "bands").groupBy(*place)
        .applyInArrow(lambda x: may_be_linked(x, least), "key long, i long, j long, id long, component long, asks boolean")
        .checkpoint()
    )
    return few_or_many_components(compare_tiles(near, texts, place, words, percent))


def compare_tiles(near: DataFrame, texts: DataFrame, place: list[str], words: int, percent: int) -> DataFrame:
    """The links ``a``, ``b`` that ``links_across`` finds in tiles of ``id``, ``component`` and ``asks``.

    Only the texts that the tiles name are moved.
    """
    needed = sieve(texts, "doc_id", near.select("id")).distinct().withColumnRenamed("doc_id", "id")
    tiles = near.join(needed, "id").select(*place, "component", "asks", "text")
    return tiles.groupBy(*place).applyInArrow(lambda x: links_across(x, words, percent), "a long, b long")


def group_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document, by shingles of ``words`` words.

    Documents are linked if they share ``percent`` hundredths of all their
    shingles.  Returns ``doc_id``, ``n_shingles``, ``component_id``, the smallest
    id that links reach, and ``kept``, true for that document.  A document
    without words is linked with nothing.  Copies are handled as one text.
    Columns other than ``doc_id`` and ``text`` are ignored, repeated rows each
    give a row, and an empty table gives an empty result.
    """
    shared_folder(documents.sparkSession)
    signed = sign(documents, words).checkpoint()
    classes = (
        signed.where("n_shingles > 0").groupBy("content")
        .agg(F.min("doc_id").alias("id"), *(F.first(x).alias(x) for x in ("n_shingles", "sketch", "bands")))
        .checkpoint()
    )
    crowded, least = crowded_buckets(classes).checkpoint(), percent / 100 - 0.1
    texts = documents.select("doc_id", "text")
    hubs = hub_tiles(best_hubs(crowded, classes, least).checkpoint()).withColumn("component", F.col("id")).checkpoint()
    grouped = components(compare_tiles(hubs, texts, ["key", "i"], words, percent))
    joined = joined_groups(crowded, classes, grouped, texts, words, percent, least).toDF("group", "joined")
    found = classes.select("content", "id").join(grouped.withColumnRenamed("node", "id"), "id", "left")
    found = found.select("content", F.coalesce("component", "id").alias("group")).join(joined, "group", "left")
    found = found.select("content", F.coalesce("joined", "group").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n_shingles", "content").join(found, "content", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), (own == F.col("doc_id")).alias("kept")
    )
