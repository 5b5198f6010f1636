"""The differences of sources against a plain count over whole texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from connwatch.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least_docs, most_terms):
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((x or "" for x in row) for row in rows):
        terms = TERM.findall(text.translate(LOWER))
        groups[lang].add(source)
        count[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = [x for x, n in docs[lang].items() if n >= least_docs]
        whole = sum((count[lang, x] for x in sources), Counter())

        def shares(own):
            total = sum(own[x] for x in kept) + 5 * len(kept)
            return {x: 1 + 10**9 * (own[x] + 5) // total for x in kept}

        q = shares(whole)
        p = {x: shares(count[lang, x]) for x in sources}
        for source in sources:
            parts = {
                "pair": {x: sum(abs(p[source][t] - p[x][t]) for t in kept) for x in sources - {source}},
                "term": {t: p[source][t] - q[t] for t in kept if count[lang, source][t] and p[source][t] > q[t]},
            }
            for part, values in parts.items():
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
                ranked = ranked[:most_terms] if part == "term" else ranked
                found |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return found


def texts():
    rng = random.Random(3)
    words = ["The", "the", "x", "ABCDEFGH", "abcdefghi", "sixteen" * 2 + "ab", "sixteen" * 2 + "abc", "é" * 8, "é" * 9,
             "中文" * 30, "don't", "a1b", "ß\x85ü", "İ", "É", "é", "w" * 300, "w" * 299, "[z]", "q_q", *"bcdefg"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(60))), rng.choice(["en", "de", None]), f"s{rng.randrange(7)}") for _ in range(300)]
    return rows + rows[:20] + [(None, "en", None), ("", "fr", "a"), ("only here", "fr", "b"), (None, None, None)]


@pytest.mark.parametrize("together, terms, sources", [(1 << 23, 2000, 200), (3000, 5, 3)])
def test_differences_equal_a_plain_count(spark, monkeypatch, together, terms, sources):
    for name, value in {"TOGETHER": together, "TERMS": terms, "SOURCES": sources}.items():
        monkeypatch.setattr(divergence, name, value)
    rows = texts()
    table = spark.createDataFrame([(*x, 1, 2) for x in rows], "text string, lang string, source string, term int, count int")
    found = divergence.audit_sources(table, least_docs=8, most_terms=6).collect()
    assert {tuple(x) for x in found} == plain(rows, 8, 6) and len(found) == len({*found})


def test_an_empty_table_has_no_differences(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
