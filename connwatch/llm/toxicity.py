"""A convolutional text classifier for toxicity, trained in numpy.

A word is embedded as the sum of two hashed vectors, one for the word and one
for its beginning, which inflected and compound words share.  Filters over one,
two and three words slide along the text; the strongest response of each filter
enters a logistic output.  Since the filters are linear, a trained model is kept
as the response of each hashed vector at each place of each filter, and scoring
a text is a few table reads for each word.  The threshold is calibrated for each
language, which is itself told from the hashed words.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.llm.rows import bounded_sample, map_rows, residue

DIMS, FILTERS, WIDTHS = 12, 6, (1, 2, 3)
PLACES = [(width, place) for width in WIDTHS for place in range(width)]
PREFIX = 4
PUNCTUATION = b".,;:!?#$%&*|<>()[]{}\"'`~^_=+/\\"
REMEMBERED = 1 << 18


def words(text: str | None) -> list[bytes]:
    """The words of a text, punctuation and ASCII case aside."""
    return (text or "").encode().lower().translate(None, PUNCTUATION).split()


def hashes(text: str | None) -> np.ndarray:
    """The two hashes of each word of a text: of the word and of its beginning."""
    found = words(text)
    pairs = np.array([(crc32(x), crc32(b"^" + x[:PREFIX])) for x in found], np.uint32)
    return pairs.reshape(len(found), 2)


class Rows(dict):
    """For each word met so far, the two rows of the embedding table that it adds up.

    ``known`` are the hashes with a row of their own, in order; all others share
    row 0, which is zero.  Both row numbers are packed into one integer.
    """

    def __init__(self, known: np.ndarray):
        self.row = {int(x): i for i, x in enumerate(known, 1)}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        row = self.row.get
        made = self[word] = row(crc32(word), 0) << 32 | row(crc32(b"^" + word[:PREFIX]), 0)
        return made


@dataclass
class Model:
    """``table``: for each known hash the filter responses by place, then its weight for each language."""

    known: np.ndarray
    table: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: float
    thresholds: np.ndarray


def responses(table: np.ndarray, packed: np.ndarray) -> np.ndarray:
    return table.take(packed >> 32, axis=0) + table.take(packed & 0xFFFFFFFF, axis=0)


def slide(each: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Responses of the filters of each width at each word of texts laid end to end.

    A filter that would reach beyond its text sees nothing there; ``ends`` has,
    for each word, the number of words left in its text, itself included.
    """
    out, column = [], 0
    for width in WIDTHS:
        total = each[:, column : column + FILTERS].copy()
        for place in range(1, width):
            at = column + place * FILTERS
            total[:-place] += each[place:, at : at + FILTERS] * (ends[:-place, None] > place)
        out.append(total)
        column += width * FILTERS
    return out


def score(model: Model, rows: Rows, text: str | None) -> float:
    """Between 0 and 1; 0.5 is the threshold of the text's language."""
    found = words(text)
    if not found:
        return 0.0
    packed = np.fromiter(map(rows.__getitem__, found), np.int64, len(found))
    each = responses(model.table, packed)
    filters = len(PLACES) * FILTERS
    pooled = np.concatenate([x.max(axis=0) for x in slide(each, np.arange(len(packed), 0, -1))])
    language = int(each[:, filters:].sum(axis=0).argmax())
    z = np.maximum(pooled + model.bias, 0) @ model.out + model.offset - model.thresholds[language]
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def log_odds(found: list[np.ndarray], size: int, chosen: np.ndarray) -> np.ndarray:
    """How much likelier each number is in the chosen sets than in others, beyond chance.

    The log odds are moved towards zero by twice their standard error, so that a
    word met in a few texts says little.
    """
    inside, outside = np.full(size, 0.5), np.full(size, 0.5)
    for numbers, own in zip(found, chosen):
        (inside if own else outside)[numbers] += 1
    odds = np.log(inside / (chosen.sum() + 1)) - np.log(outside / ((~chosen).sum() + 1))
    return np.sign(odds) * np.maximum(np.abs(odds) - 2 * np.sqrt(1 / inside + 1 / outside), 0)


def train(texts: list[np.ndarray], toxic: np.ndarray, langs: np.ndarray, epochs: int = 4, seed: int = 7) -> Model:
    """Fit the filters by stochastic gradient steps, then a threshold for each language.

    ``texts`` holds the word hashes of each text.  Every fourth text is kept for
    the thresholds.  Hashes that tell neither a class nor a language beyond
    chance have no row in the table.
    """
    rng = np.random.default_rng(seed)
    names = np.unique(langs)
    every, numbers = np.unique(np.concatenate(texts), return_inverse=True)
    numbers = np.split(numbers.reshape(-1, 2), np.cumsum([len(x) for x in texts])[:-1])
    kinds = [np.unique(x) for x in numbers]
    odds = np.stack([log_odds(kinds, len(every), own) for own in (toxic, *(langs == x for x in names))], axis=1)
    telling = (odds != 0).any(axis=1)
    known, odds = every[telling], np.concatenate([np.zeros((1, odds.shape[1])), odds[telling]])
    row = np.where(telling, np.cumsum(telling), 0)
    texts = [row[x[:, 0]] << 32 | row[x[:, 1]] for x in numbers]
    learns = odds[:, :1] != 0
    embedding = rng.normal(0, 0.05, (len(odds), DIMS)) * learns
    embedding[:, 0] = odds[:, 0]
    places = rng.normal(0, 0.1, (len(PLACES), DIMS, FILTERS))
    places[:, 0] = [[1 / width] for width, _ in PLACES]
    bias, out, offset = np.full(len(WIDTHS) * FILTERS, -1.0), np.full(len(WIDTHS) * FILTERS, 0.2), -2.0

    def forward(chosen):
        packed = np.concatenate([texts[i] for i in chosen])
        sizes = np.array([len(texts[i]) for i in chosen])
        starts = np.cumsum(sizes) - sizes
        ends = np.repeat(starts + sizes, sizes) - np.arange(len(packed))
        table = (embedding @ places.transpose(1, 0, 2).reshape(DIMS, -1)).astype(np.float32)
        each = np.concatenate(slide(responses(table, packed), ends), axis=1)
        pooled = np.maximum.reduceat(each, starts, axis=0)
        return packed, sizes, starts, ends, each, pooled

    usable = np.array([i for i, x in enumerate(texts) if len(x)], int)
    fitted, checked = usable[np.arange(len(usable)) % 4 > 0], usable[::4]
    for epoch in range(epochs):
        rate = 0.3 / (1 + epoch)
        for batch in np.array_split(rng.permutation(fitted), max(1, len(fitted) // 48)):
            if not len(batch):
                continue
            packed, sizes, starts, ends, each, pooled = forward(batch)
            hidden = np.maximum(pooled + bias, 0)
            error = (1 / (1 + np.exp(-(hidden @ out + offset))) - toxic[batch]) / len(batch)
            back = np.outer(error, out) * (hidden > 0)
            strongest = np.where(each == np.repeat(pooled, sizes, axis=0), np.arange(len(each))[:, None], len(each))
            strongest = np.minimum.reduceat(strongest, starts, axis=0)
            out -= rate * hidden.T @ error
            offset -= rate * error.sum()
            bias -= rate * back.sum(axis=0)
            for k, (width, place) in enumerate(PLACES):
                columns = slice(WIDTHS.index(width) * FILTERS, (WIDTHS.index(width) + 1) * FILTERS)
                at, own = strongest[:, columns], back[:, columns]
                own = own * (ends[at] > place)
                words = packed[np.minimum(at + place, len(packed) - 1)]
                halves = words >> 32, words & 0xFFFFFFFF
                vectors = embedding[halves[0]] + embedding[halves[1]]
                step = own[:, :, None] * places[k].T[None]
                places[k] -= rate * np.einsum("bf,bfd->df", own, vectors)
                for half in halves:
                    np.add.at(embedding, half.ravel(), -rate * (step * learns[half]).reshape(-1, DIMS))

    table = np.concatenate([embedding @ places.transpose(1, 0, 2).reshape(DIMS, -1), odds[:, 1:]], axis=1)
    *_, pooled = forward(checked)
    z = np.maximum(pooled + bias, 0) @ out + offset
    cuts = [threshold(z, toxic[checked], np.where(langs[checked] == x, 1, 0.05)) for x in names]
    return Model(known, table.astype(np.float32), bias, out, float(offset), np.array(cuts))


def threshold(z: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the cuts of ``z`` with the least weight of errors, false alarms counting twice."""
    order = np.argsort(z)
    z, missed = z[order], np.where(toxic, weight, 0)[order]
    alarms = np.where(toxic, 0, 2 * weight)[order]
    wrong = np.append(0, np.cumsum(missed)) + np.append(alarms[::-1].cumsum()[::-1], 0)
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    edges = np.concatenate([z[:1] - 1, z, z[-1:] + 1])
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def score_documents(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """The toxicity of every whole text.

    Learns from at most ``per_class`` labelled documents of each class, never
    from the held-out fifth (``crc32`` of the id modulo 5 is 0).  The score uses
    the text alone.  A text without words scores 0, as do all texts if the labels
    don't hold both classes.  Repeated rows are scored one by one; further
    columns are ignored.
    """
    held_out = residue("doc_id", 5) == 0
    known = labels.where(~held_out & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = F.broadcast(bounded_sample(known, "doc_id", "toxic", per_class))
    examples = (
        map_rows(
            documents.select("doc_id", "text", "lang").join(picked, "doc_id"),
            lambda: lambda doc_id, text, lang, toxic: (doc_id, lang or "", toxic, hashes(text).tobytes()),
            "doc_id long, lang string, toxic int, words binary",
        )
        .toPandas()
        .sort_values(["doc_id", "words"])
    )
    examples = examples[examples["words"].str.len() > 0]
    toxic = examples["toxic"].to_numpy() == 1
    model = None
    if toxic.any() and not toxic.all():
        texts = [np.frombuffer(x, np.uint32).reshape(-1, 2) for x in examples["words"]]
        model = train(texts, toxic, examples["lang"].to_numpy())
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        if not (model := shared.value):
            return lambda doc_id, text: (doc_id, 0.0)
        rows = Rows(model.known)
        return lambda doc_id, text: (doc_id, score(model, rows, text))

    scored = map_rows(documents.select("doc_id", "text"), start, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
