"""Language identification by prediction by partial matching (PPM).

For every language a context tree over all bytes counts what follows the
last three, two, one or no symbols.  The probability of a byte comes from the
longest context that was followed by it before; each shorter context costs an
escape (PPM method C).  The counts are frozen after training, so a text's exact
code length under a language is a sum of fixed costs, and the language with the
shortest code wins.
"""

from __future__ import annotations

import pickle
from functools import lru_cache

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connwatch.llm.rows import DOCUMENT, bounded_sample, document_columns, map_rows, residue

ORDER = 3
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
#: Letters from A to Z lose their case, digits and white space their kind.
FOLD = bytes(48 if 48 <= x <= 57 else 32 if 9 <= x <= 13 else x for x in bytes(range(256)).lower())
SCHEMA = "doc_id long, lang_pred string, score double"


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of ``ORDER`` + 1 bytes in a text, as numbers, and how often each occurs.

    There is one for each byte, which it ends with; the text is taken to follow
    ``ORDER`` zeros.
    """
    data = np.frombuffer(bytes(ORDER) + text.encode().translate(FOLD), np.uint8).astype(np.uint32)
    code = data[: len(data) - ORDER]
    for shift in range(1, ORDER + 1):
        code = code << np.uint32(8) | data[shift : len(data) - ORDER + shift]
    return np.unique(code, return_counts=True)


def fit(examples: list[tuple[str, str]]) -> bytes:
    """The frozen context counts of each language in (language, text) pairs, packed."""
    texts: dict[str, list[str]] = {}
    for lang, text in sorted(examples):
        if text:
            texts.setdefault(lang, []).append(text)
    counts = {}
    for lang, own in texts.items():
        codes, found = map(np.concatenate, zip(*map(windows, own)))
        codes, which = np.unique(codes, return_inverse=True)
        counts[lang] = codes, np.bincount(which, found)
    return pickle.dumps(counts)


def context_tree(codes: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """For contexts of no byte up to ``ORDER`` bytes: the known runs and the bits that their last byte
    costs, and the known contexts and the bits of an escape."""
    levels = []
    for order in range(ORDER + 1):
        runs, which = np.unique(codes & np.uint32(256 ** (order + 1) - 1), return_inverse=True)
        found = np.bincount(which, counts)
        contexts, after = np.unique(runs >> np.uint32(8), return_inverse=True)
        kinds = np.bincount(after)
        total = np.bincount(after, found) + kinds
        levels.append((runs, np.log2(total[after] / found), contexts, np.log2(total / kinds)))
    return levels


def lookup(known: np.ndarray, bits: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes are known, and the bits of those."""
    place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    found = known[place] == codes
    return found, bits[place[found]]


def code_length(levels: list[tuple], codes: np.ndarray, counts: np.ndarray) -> float:
    """The bits that a text's runs take under a language's tree."""
    length = 0.0
    for order in range(ORDER, -1, -1):
        runs, bits, contexts, escapes = levels[order]
        found, cost = lookup(runs, bits, codes)
        length += counts[found] @ cost
        codes, counts = codes[~found], counts[~found]
        if not len(codes):
            break
        found, cost = lookup(contexts, escapes, codes >> np.uint32(8))
        length += counts[found] @ cost
        codes = codes & np.uint32(256**order - 1)
    return length + 8 * counts.sum() * bool(len(codes))


@lru_cache(maxsize=1)
def trees(model: bytes) -> dict[str, list[tuple]]:
    return {lang: context_tree(*own) for lang, own in pickle.loads(model).items()}


def identify(text: str | None, model: bytes) -> tuple[str, float]:
    """The language with the shortest code for a text, and its share of the likelihood."""
    known = trees(model)
    if not text or not known or not LETTER.search(text):
        return UNDETERMINED, 0.0
    found = windows(text)
    lengths = np.array([code_length(levels, *found) for levels in known.values()])
    best = int(lengths.argmin())
    return list(known)[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum())


def held_out() -> Column:
    """The third of the documents that is never learned from: ``crc32`` of the id modulo 3 is 1."""
    return residue("doc_id", 3) == 1


def learn(documents: DataFrame, per_language: int) -> Broadcast:
    """Context trees from the texts of at most ``per_language`` documents of each ``lang``."""
    known = documents.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    picked = bounded_sample(known.select("doc_id", "lang"), "doc_id", "lang", per_language)
    sample = known.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi")
    examples = [(r.lang, r.text) for r in sample.select("lang", "text").collect()]
    return documents.sparkSession.sparkContext.broadcast(fit(examples))


def identify_documents(documents: DataFrame, per_language: int = 300) -> DataFrame:
    """The predicted language of every whole text.

    Learns from ``per_language`` documents of each ``lang`` at most, none of them
    held out.  A text that is null or has no letter, and every text if nothing
    can be learned, is ``und`` with score 0.  Repeated rows are scored one by
    one, ties go to the first language by name, and further columns are ignored.
    """
    model = learn(documents, per_language)

    def start():
        return lambda doc_id, text: (doc_id, *identify(text, model.value))

    found = map_rows(documents.select("doc_id", "text"), start, SCHEMA)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified_documents(documents: DataFrame, per_language: int = 300) -> DataFrame:
    """The documents in a language that was learned, which becomes their ``lang``; see ``identify_documents``."""
    model = learn(documents, per_language)

    def start():
        return lambda doc_id, text, _, source, n_chars: (doc_id, text, identify(text, model.value)[0], source, n_chars)

    return map_rows(document_columns(documents), start, DOCUMENT).where(F.col("lang") != UNDETERMINED)
