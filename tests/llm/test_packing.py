"""Token pieces and their places in sequences, against the tokenizers library and the packing's own limits."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from connwatch.llm import packing
from connwatch.llm.jobs import tokenizer

ODD = [None, "", " \t\n", "one", "one", "<|endoftext|> é  😀 中", "x" * 9000, "a b " * 3000, "'re '", "\r\n\r\n  1²"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(tokenizer())
    made.no_truncation()
    made.no_padding()
    return made


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(f"w{rng.randrange(900)}" for _ in range(int(rng.paretovariate(0.7)) % 3000)) for _ in range(150)]
    rows = [(i, x, "clash", 7) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, offset int")


def test_pieces_hold_exactly_the_library_tokens(documents, library):
    found = {}
    for r in packing.token_pieces(documents, tokenizer(), room=256).orderBy("doc_id", "piece").collect():
        own = found.setdefault(r.doc_id, [])
        assert (r.piece, r.start) == (len(own), sum(map(len, own)))
        assert r.length == len(r.ids) // 4 <= 256 and (r.piece == 0 or r.length == 256)
        own.append(np.frombuffer(r.ids, "<u4"))
    for row in documents.collect():
        wanted = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert np.concatenate(found[row.doc_id]).tolist() == wanted


def test_sequences_have_no_gaps_and_waste_little(documents):
    pieces = packing.token_pieces(documents, tokenizer())
    packed = packing.pack(pieces, together=100).cache()
    assert packed.count() == pieces.count()
    own = {}
    for r in packed.collect():
        own.setdefault(r.sequence_id, []).append((r.offset, r.length, r.ids))
    for parts in own.values():
        parts.sort()
        assert [x[0] for x in parts] == [sum(x[1] for x in parts[:i]) for i in range(len(parts))]
        assert sum(x[1] for x in parts) <= packing.ROOM
    groups = math.ceil(packed.count() / 100)
    assert len(own) <= math.ceil(sum(x[1] for parts in own.values() for x in parts) / packing.ROOM) + 2 * groups
    for r in packing.sequences(packed).collect():
        assert r.ids == b"".join(x[2] for x in own[r.sequence_id])


def test_a_length_goes_where_it_fits_best_and_the_fullest_sequence_closes():
    assert [*packing.best_fit([6, 5, 4, 5], 10)] == [(0, 0), (1, 0), (0, 6), (1, 5)]
    assert [*packing.best_fit([6, 7, 8, 2, 3], 10, most_open=2)] == [(0, 0), (1, 0), (2, 0), (2, 8), (0, 6)]


def test_best_fit_against_a_search_of_all_open_sequences():
    rng = random.Random(2)
    for most_open in (1, 3, 50):
        lengths = [rng.randint(1, 20) for _ in range(400)]
        free, filled = [], {}
        for length, (sequence, offset) in zip(lengths, packing.best_fit(lengths, 20, most_open)):
            best = min((x for x in free if x >= length), default=None)
            assert (20 - offset, offset) == (best or 20, filled.get(sequence, 0))
            if best or len(free) == most_open:
                free.remove(best or min(free))
            filled[sequence] = offset + length
            free += [20 - filled[sequence]] * (filled[sequence] < 20)


def test_an_empty_table_has_no_pieces(documents):
    assert packing.pack(packing.token_pieces(documents.limit(0), tokenizer())).count() == 0
