"""Byte-pair encoding as a streaming transducer with bounded lookahead, and back.

Whether two neighbouring tokens stay apart depends only on a bounded stretch of
text to their right: a merge can be undercut only by an earlier merge on its
right-hand side, which in turn can be undercut only by a still earlier one, so
every chain of influence ends.  ``sufficient_lookahead`` gets the longest such
stretch from the merge list.  The encoder then reads a run of bytes window by
window and emits a token once that much text behind it has been seen, keeping
the same small state however long the run is.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from connwatch.llm.rows import map_rows

#: How byte-level vocabularies cut text before merging; no merge crosses a cut.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Characters cut at a time, and encoded pieces that a task remembers.
WINDOW, REMEMBERED = 1 << 16, 1 << 19

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves, the others for letters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes behind a token boundary that settle it, whatever follows them.

    ``reach[s]`` is the lookahead of the merges known so far that have ``s`` on
    their left.  The merges are taken in order, so when the merge of ``left`` and
    ``right`` is read, ``reach`` holds just those that can take ``right`` away
    from it, and ``within[right]`` those that can keep ``right`` from forming.
    """
    reach: dict[bytes, int] = defaultdict(int)
    within: dict[bytes, int] = defaultdict(int)
    for left, right in merges:
        undercut = max(reach[right], within[right])
        reach[left] = max(reach[left], len(right) + undercut)
        within[left + right] = max(within[left + right], undercut)
    return max(reach.values(), default=0)


class Vocabulary(dict):
    """A byte-level vocabulary; as a dict, the packed ids of the pieces met so far."""

    def __init__(self, model: str):
        data = json.loads(model)
        letters = byte_letters()
        raw = lambda token: bytes(letters[x] for x in token)
        ids = {raw(token): i for token, i in data["model"]["vocab"].items()}
        merges = [tuple(map(raw, m.split(" ") if isinstance(m, str) else m)) for m in data["model"]["merges"]]
        self.packed = {token: struct.pack("<I", i) for token, i in ids.items()}
        self.ranks = {pair: rank for rank, pair in reversed([*enumerate(merges)])}
        self.lookahead = sufficient_lookahead(merges)
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.tokens = {i: token for token, i in ids.items()} | {i: x.encode() for x, i in self.special.items()}
        self.cut = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        data = piece.encode()
        short = len(data) <= self.lookahead
        packed = b"".join(map(self.packed.__getitem__, self.merged(data) if short else self.stream(data)))
        if short:
            self[piece] = packed
        return packed

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens of a short run of bytes, by merging its earliest pairs first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        rank, none = self.ranks.get, len(self.ranks)
        found = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while found and (best := min(found)) < none:
            at = found.index(best)
            parts[at] += parts.pop(at + 1)
            del found[at]
            if at:
                found[at - 1] = rank((parts[at - 1], parts[at]), none)
            if at < len(found):
                found[at] = rank((parts[at], parts[at + 1]), none)
        return parts

    def stream(self, data: bytes) -> Iterator[bytes]:
        """The tokens of a run of bytes of any length, each emitted once it is settled."""
        at, step = 0, 2 * self.lookahead + 32
        while at < len(data):
            window = data[at : at + step]
            settled = len(window) - (self.lookahead if at + step < len(data) else 0)
            end = 0
            for token in self.merged(window):
                if end + len(token) > settled:
                    break
                end += len(token)
                yield token
            at += end

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian 32-bit integers."""
        out, at = [], 0
        for found in self.cut.finditer(text):
            out += [*self.plain(text[at : found.start()]), struct.pack("<I", self.special[found[0]])]
            at = found.end()
        return b"".join([*out, *self.plain(text[at:] if at else text)])

    def plain(self, text: str) -> Iterator[bytes]:
        """The packed ids of a text without special tokens, cut window by window.

        The last two pieces of a window may go on behind it and are cut again.
        """
        at, size = 0, WINDOW
        while at < len(text):
            pieces = PIECES.findall(text, at, at + size)
            if at + size < len(text):
                del pieces[-2:]
                if not pieces:
                    size *= 2
                    continue
            yield b"".join(map(self.__getitem__, pieces))
            at, size = at + sum(map(len, pieces)), WINDOW

    def decode(self, ids: Iterable[int], block: int = 1 << 16) -> Iterator[str]:
        """The text of token ids, block by block.

        The state between blocks is the unfinished character, at most three bytes;
        bytes that form no character give U+FFFD.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids = np.asarray(ids, np.uint32)
        for at in range(0, len(ids), block):
            yield state.decode(b"".join(map(self.tokens.__getitem__, ids[at : at + block].tolist())))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=1)
def vocabulary(model: str) -> Vocabulary:
    """The vocabulary of a file's content, read once in each Python process."""
    return Vocabulary(model)


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """Tokens of every whole text, as a count and digests of the ids and the decoded text.

    ``model`` is the content of a byte-level tokenizer file.  A null or empty
    text has no tokens; special tokens in a text are taken as such; repeated
    rows are encoded one by one, and an empty table gives an empty result.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        words = vocabulary(shared.value)

        def row(doc_id, text):
            ids = words.encode(text or "")
            back = hashlib.sha256()
            for part in words.decode(np.frombuffer(ids, "<u4")):
                back.update(part.encode())
            return doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), back.hexdigest()

        return row

    return map_rows(documents.select("doc_id", "text"), start, SCHEMA)


def tokenize_documents(documents: DataFrame, model: str) -> DataFrame:
    """The token ids of every whole text, and whether they decode to exactly that text.

    See ``encode_documents``; ``source`` and ``position`` are kept beside ``doc_id``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        words = vocabulary(shared.value)

        def row(doc_id, source, position, text):
            ids = np.frombuffer(words.encode(text or ""), "<i4")
            return doc_id, source, position, len(ids), ids, "".join(words.decode(ids)) == (text or "")

        return row

    schema = "doc_id long, source string, position long, n_tokens long, tokens array<int>, exact boolean"
    return map_rows(documents.select("doc_id", "source", "position", "text"), start, schema)
