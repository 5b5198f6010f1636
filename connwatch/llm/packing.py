"""Packing tokenized documents into training sequences by bounded-space online best fit.

Pieces of documents go one by one into the open sequence that they fill best.
The open sequences are kept by their free space, with one bit for each space that
occurs, so that the best fit is the lowest bit from a piece's length on.  Only so
many are open at a time; when one more is needed, the fullest closes.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from connwatch.llm.bpe import PIECES, byte_letters
from connwatch.llm.rows import SLICE, schema_of, written

#: Tokens in a sequence, sequences open at a time, and pieces that are packed together.
ROOM, OPEN, TOGETHER = 2048, 4096, 20_000
#: The token behind every document.
END = 0

PIECE = "doc_id long, piece int, start long, length long, ids binary"


@lru_cache(maxsize=1)
def encoding(model: str) -> tiktoken.Encoding:
    """The encoder of a byte-level tokenizer file, given by its content.

    Such files number their tokens in the order of the merges, so the ids serve as ranks.
    """
    data = json.loads(model)
    letters = byte_letters()
    special = {x["content"]: x["id"] for x in data["added_tokens"]}
    ranks = {bytes(letters[x] for x in token): i for token, i in data["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(documents: DataFrame, model: str, room: int = ROOM) -> DataFrame:
    """Every document's tokens and one ``END``, in pieces of ``room`` tokens at most.

    ``model`` is the content of a byte-level tokenizer file.  Only longer documents
    are cut, from the end, so that all pieces but the first are full.  ``start``
    counts the tokens before a piece and ``ids`` holds its tokens as little-endian
    32-bit integers.  A null text is empty and gives one piece with ``END`` alone;
    repeated rows give their pieces again; an empty table gives none.  Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    target = to_arrow_schema(schema_of(PIECE))

    def pieces(doc_id: int, text: str | None) -> Iterator[tuple]:
        found = encoding(shared.value).encode_to_numpy(text or "", allowed_special="all")
        ids = np.append(found, END).astype("<u4")
        first = (len(ids) - 1) % room + 1
        ends = range(first, len(ids) + 1, room)
        for number, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, number, start, end - start, ids[start:end].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                made = [x for row in zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns)) for x in pieces(*row)]
                columns = [pa.array(c, f.type) for c, f in zip(zip(*made), target)]
                yield pa.RecordBatch.from_arrays(columns, schema=target)

    return documents.select("doc_id", "text").mapInArrow(run, PIECE)


def best_fit(lengths: Iterable[int], room: int = ROOM, most_open: int = OPEN) -> Iterator[tuple[int, int]]:
    """The sequence and the offset for each length, in the order in which they come.

    No length may exceed ``room``.  At most ``most_open`` sequences are open.
    """
    spaces = 0  # bit s is set if an open sequence has s places left
    opened: list[list[int]] = [[] for _ in range(room + 1)]
    count = made = 0

    def take(space: int) -> int:
        nonlocal spaces, count
        sequence = opened[space].pop()
        if not opened[space]:
            spaces ^= 1 << space
        count -= 1
        return sequence

    for length in lengths:
        if fitting := spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = take(space)
        else:
            if count == most_open:
                take((spaces & -spaces).bit_length() - 1)
            space, sequence = room, made
            made += 1
        yield sequence, room - space
        if left := space - length:
            opened[left].append(sequence)
            spaces |= 1 << left
            count += 1


def pack(pieces: DataFrame, room: int = ROOM, most_open: int = OPEN, together: int = TOGETHER) -> DataFrame:
    """The pieces with the ``sequence_id`` and the ``offset`` of each; both replace columns of these names.

    ``length`` is from 1 to ``room`` and (``doc_id``, ``piece``) says which piece it
    is.  Pieces are dealt to groups of about ``together`` by a hash of that key, and
    each group is packed alone, the longest first.  So a task never holds more than
    a few groups, and each group leaves about one sequence that isn't full.  Other
    columns travel along: leave wide ones out, or lower ``together``.  Rows with
    equal keys are placed one by one.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    groups = -(-pieces.count() // together) or 1
    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"

    def place(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        order = [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        group = group.drop_columns(["_group"]).sort_by(order)
        placed = np.array([*best_fit(group["length"].to_pylist(), room, most_open)], np.int64)
        sequence = placed[:, 0] + (key[0].as_py() << 32)
        return group.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(placed[:, 1]))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.repartition(min(groups, 10_000), "_group").groupBy("_group").applyInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``length`` and all its ``ids``, document behind document."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.expr("aggregate(parts, X'', (ids, part) -> ids || part.ids)").alias("ids")
    )
