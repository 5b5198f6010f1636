"""Operators on texts: exact round trips, brute-force versions and odd rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from connwatch.llm import bpe, html_text, language, mixing, near_text, quality, rows, toxicity
from connwatch.llm.jobs import tokenizer

ODD = [None, "", " \t\n", "word", "Äß \x85 x", "a b a b a b", "x" * 5000, "<|endoftext|> é  😀", "one two\r\nthree"]


def documents(spark, texts, **more):
    rows = [(i, x, "en", "s", len(x or ""), "extra") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, content string")


@pytest.fixture(scope="module")
def words():
    return bpe.vocabulary(tokenizer())


def test_tokens_equal_the_library(words):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer())
    rng = random.Random(5)
    pieces = ["  ", "\n", "'re", "'", "é", "中", "😀", "ing", "<|endoftext|>", "1²", "==", "a" * 300, "　", "_", "the"]
    for text in [x or "" for x in ODD] + ["".join(rng.choices(pieces, k=30)) for _ in range(300)]:
        ids = np.frombuffer(words.encode(text), "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(words.decode(ids, block=3)) == text


def test_settled_tokens_do_not_depend_on_what_follows(words):
    rng = random.Random(6)
    for _ in range(100):
        text = "".join(rng.choices("abcdeinrst", k=400)).encode()
        whole, start = words.merged(text), words.merged(text[:300])
        end = 0
        for ours, theirs in zip(start, whole):
            end += len(ours)
            if end > 300 - words.lookahead:
                break
            assert ours == theirs


def test_token_digests_of_odd_rows(spark):
    found = {r.doc_id: r for r in bpe.encode_documents(documents(spark, ODD), tokenizer()).collect()}
    for i, text in enumerate(ODD):
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_quality_measures_against_a_plain_count():
    rng = random.Random(1)
    for _ in range(200):
        found = [rng.choice(["a", "b", "c", "dé"]) for _ in range(rng.randrange(40))]
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeated_words([x.encode() for x in found]) == len(covered)


def test_quality_drops_bad_lines_and_documents_that_are_mostly_bad(spark):
    good = " ".join(f"word{i}" for i in range(80)) + "."
    menu = "home | news | sport | weather | more"
    texts = [good, f"{good}\n{menu}", "\n".join([menu.replace("home", f"home{i}") for i in range(90)] + [good]), *ODD]
    kept = {r.doc_id: r.text for r in quality.keep_clean_documents(documents(spark, texts)).collect()}
    assert kept == {0: good, 1: good}
    assert quality.clean_documents(documents(spark, texts)).count() == len(texts)


def test_a_notice_fails_its_line_but_not_a_long_text():
    """The texts are made up."""
    text = " ".join(f"word{i}" for i in range(800))
    assert quality.judge(f"{text} privacy policy and so on", 0.5)[6]
    for notice in ("© 2024 All rights reserved", "Alle Rechte vorbehalten.", "Tous droits réservés", "Todos los derechos reservados"):
        assert quality.judge(f"{text}\n{notice}", 0.5)[7:] == (1, text)


def test_languages_of_held_out_documents(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.identify_documents(table).where("held_out").join(table.select("doc_id", "lang"), "doc_id")
    right = found.where("lang = lang_pred").count()
    assert right >= 0.95 * found.count() > 0
    odd = language.identify_documents(documents(spark, ODD)).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} >= {0, 1, 2}


def test_rare_languages_of_another_script_are_told_apart():
    """Two languages are made up from Cyrillic syllables, beside much more text in Latin letters."""
    rng = random.Random(6)
    syllables = {x: ["".join(rng.choices(letters, k=2)) for _ in range(60)] for x, letters in
                 {"aa": "абвгдежзиклмнопрстуфх", "bb": "абвгдежзиклмнопрстуфх", "en": "abcdefghijklmnop"}.items()}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    model = language.fit([(lang, text(lang)) for lang in ["aa", "bb"] * 10 + ["en"] * 400])
    assert all(language.identify(text(lang), model)[0] == lang for lang in ["aa", "bb", "en"] * 50)
    assert [language.identify(x, model)[0] for x in ["² ½ Ⅷ 12 _", "", None, "ß"]][:3] == ["und"] * 3


def test_code_lengths_equal_a_plain_walk_of_the_contexts():
    from math import log2

    rng = random.Random(7)
    known = "".join(rng.choices("abé ", k=300))
    levels = language.trees(language.fit([("x", known)]))["x"]
    seen = bytes(3) + known.encode()
    for text in ("".join(rng.choices("abéü z", k=40)) for _ in range(20)):
        data, length = bytes(3) + text.encode(), 0
        for i in range(3, len(data)):
            for order in (3, 2, 1, 0):
                context = data[i - order : i]
                after = [seen[j] for j in range(3, len(seen)) if seen[j - order : j] == context]
                total = len(after) + len({*after})
                if data[i] in after:
                    length += log2(total / after.count(data[i]))
                    break
                length += log2(total / len({*after})) if after else 0
            else:
                length += 8
        assert language.code_length(levels, *language.windows(text)) == pytest.approx(length)


def test_toxicity_of_held_out_texts():
    """Insults and texts are made up for the test."""
    rng = random.Random(2)
    def text(toxic):
        return " ".join(rng.choices([f"w{i}" for i in range(400)], k=40) + ["grumblehead"] * int(toxic))
    labels = np.array([i % 3 == 0 for i in range(600)])
    texts = [text(x) for x in labels]
    model = toxicity.train([toxicity.hashes(x) for x in texts], labels, np.array(["en", "de"] * 300))
    rows = toxicity.Rows(model.known)
    assert all((toxicity.score(model, rows, text(x)) >= 0.5) == x for x in [True, False] * 50)
    assert toxicity.score(model, rows, None) == 0


def test_a_bounded_sample_takes_the_lowest_hashes_of_each_value(spark):
    table = spark.range(5000).selectExpr("id", "if(id % 50 = 0, 'rare', 'common') as kind")
    found = {(r.kind, r.id) for r in rows.bounded_sample(table, "id", "kind", 200).collect()}
    hashed = table.selectExpr("kind", "id", "xxhash64(id) as hash").orderBy("hash").collect()
    common = [("common", r.id) for r in hashed if r.kind == "common"][:200]
    assert found == {*common, *(("rare", i) for i in range(0, 5000, 50))}


def test_toxicity_without_labels_is_zero(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_documents(documents(spark, ODD), labels).collect()} == {0.0}


def test_near_documents_against_all_pairs(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(60)] for _ in range(12)]
    texts = [*ODD, "Word", None]
    for own in base:
        for _ in range(4):
            copy = list(own)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    sets = [set(near_text.shingles(x, 2).tolist()) for x in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a & b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_text.group_documents(documents(spark, texts), words=2)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {
        i: (len(x), root[i]) for i, x in enumerate(sets)
    }


@pytest.mark.parametrize("tile, few", [(near_text.TILE, near_text.FEW), (7, 0)])
def test_texts_near_only_to_copies_of_a_text_are_linked(spark, monkeypatch, tile, few):
    monkeypatch.setattr(near_text, "TILE", tile)
    monkeypatch.setattr(near_text, "FEW", few)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]

    def edited(text, n):
        places = set(rng.sample(range(300), n))
        return [f"e{rng.random()}" if i in places else x for i, x in enumerate(text)]

    copies = [edited(base, 3) for _ in range(20)]
    texts = [" ".join(x) for x in [base, *copies, *(edited(rng.choice(copies), 16) for _ in range(60))]]
    sets = [set(near_text.shingles(x, 2).tolist()) for x in texts]
    linked = np.array([[100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets])
    root = np.arange(len(texts))
    for _ in texts:
        root = np.array([root[x].min() for x in linked])
    found = near_text.group_documents(documents(spark, texts), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root.tolist()))


def test_page_text_by_markup(spark):
    """Pages made up for the test."""
    article = lambda inside: f"<nav>Menu</nav><article><h1>T</h1>{inside}</article><p>d"
    cases = {
        "a<br>b<aside>no</aside><p class='ad'>buy</p><p title='x>y'>c": "T\n\na b\n\nc",
        '<svg width="1"/>a<svg/>b<svg>x<g/></svg>c': "T\n\nabc",
        "<title-x>a</title-x>": "T\n\na",
        "<p class='share-price'>a</p><div id=search-algorithms>b</div><p class='notice-periods'>c": "T\n\na\n\nb\n\nc",
        "<div class='x ad-box-2'>no</div><div id='related-posts'>no</div>a": "T\n\na",
        "<table><tr><td class='sidebar'><div>no</div>no<p>no</td><td>a</table>b": "T\n\na\n\nb",
        "<ul><li class=related><p>no</p><ul><li>no</ul>no<li>a</ul>b": "T\n\na\n\nb",
        "<ul><li class=related><p>no</ul>b": "T\n\nb",
        " x " * 50_000: "T\n\n" + " ".join("x" * 50_000),
    }
    rows = [(i, None, article(x), "clash") for i, x in enumerate(cases)] + [(90, None, None, ""), (91, "u", "", ""), (91, "u", "", "")]
    found = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [
        *((i, x, len(x)) for i, x in enumerate(cases.values())), (90, "", 0), (91, "", 0), (91, "", 0)]
    assert html_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_shared_blocks_against_all_alignments():
    rng = random.Random(4)
    for _ in range(200):
        ours, theirs = (rng.sample("abcdefgh", rng.randrange(8)) for _ in range(2))
        subsequences = lambda x: {tuple(y for i, y in enumerate(x) if bits >> i & 1) for bits in range(1 << len(x))}
        longest = max(map(len, subsequences(ours) & subsequences(theirs)))
        places = sorted(html_text.shared(ours, theirs))
        assert len(places) == longest and tuple(ours[i] for i in places) in subsequences(theirs)


@pytest.mark.parametrize("partitions", [1, 8])
def test_pages_without_an_article_lose_what_the_nearest_page_shares(spark, partitions):
    """Two made-up sites; every page of a site has its menu, and some pages are copies."""
    page = "<div>{0} menu</div><div><p>Text {1}.</p><p>more <i>o</i>f {1}&nbsp;&amp;</div><div>{0} imprint</div>"
    rows = [(100 * s + i, f"http://{site}/news/{i // 4}", page.format(site, i // 4)) for s, site in enumerate("ab") for i in range(80)]
    rows += [(900, "http://c/", page.format("c", 1)), (901, "http://c/x", page.format("c", 1))]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.page_id: r.text for r in html_text.extract_pages(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    wanted = {i: f"Text {i % 100 // 4}.\n\nmore of {i % 100 // 4} &" for i, _, _ in rows[:-2]}
    alone = "c menu\n\nText 1.\n\nmore of 1 &\n\nc imprint"
    assert found == wanted | {900: alone, 901: alone}


def test_pages_that_mark_an_article_are_compared_as_well(spark):
    """Made-up pages of one site; the nearest page shares the menu and a passage of the article, which stays."""
    page = "<nav>Menu</nav><div class=ad>buy {0}</div><article><p>Text {0}.</p><p>Both.</p></article><footer>Imprint</footer>"
    rows = [(i, f"http://a/{i}", page.format(i)) for i in range(5)]
    found = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.text, r.n_shared) for r in found} == {i: (f"Text {i}.\n\nBoth.", 3) for i in range(5)}


def test_a_mix_keeps_every_source_within_a_block_of_its_share(spark):
    weights, blocks = {"a": 5, "b": 3, "c": 1}, {"a": 50, "b": 30, "c": 10}
    slots = {}
    for run in mixing.schedule(weights, blocks):
        for k in range(run.last - run.first):
            slots[run.start + k // len(run.offsets) * run.period + run.offsets[k % len(run.offsets)]] = run.source
    assert sorted(slots) == list(range(90))
    for slot in range(1, 91):
        for source, weight in weights.items():
            assert abs(sum(slots[i] == source for i in range(slot)) - slot * weight / 9) < 1
    mixed = mixing.mix(documents(spark, ODD * 5), {"s": 2}, block=4, rows_per_group=7)
    assert mixed.select("position").distinct().count() == mixed.count() == len(ODD) * 5
    assert mixing.mix(documents(spark, ODD).limit(0), {}).count() == 0


def test_a_mix_of_many_sources_lets_the_others_take_turns(spark):
    rows = [(i, "big" if i % 2 else f"s{i % 80}" if i % 160 else None) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, source string")
    found = mixing.mix(table, {"big": 39}, block=5, rows_per_group=300).orderBy("position").collect()
    assert sorted(r.doc_id for r in found) == [i for i, _ in rows]
    assert len({r.position for r in found}) == len(rows)
    slots = {r.position // 5: r.source for r in found}
    assert len({r.source for r in found if r.position < 400}) >= 35
    # Two of the 41 others run out after two rounds of turns, 160 slots.
    share = lambda n: min(n, 160) * 39 / 80 + max(n - 160, 0) * 39 / 78
    assert all(abs(sum(slots[i] == "big" for i in range(n)) - share(n)) < 1 for n in range(1, 300))


def test_a_mix_follows_one_rule_for_any_size(spark):
    """The plan and the ranks are the same whether sources or groups of rows are few or many."""
    def positions(sources, rows_per_group):
        rows = [(i, f"s{i % sources}") for i in range(1200)]
        mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string"), {"s0": 2}, 1, rows_per_group)
        return {r.doc_id: r.position for r in mixed.collect()}

    assert positions(3, 7) == positions(3, 10_000)
    for sources in (3, 600):
        found = positions(sources, 500)
        assert sorted(found.values()) == list(range(1200))
        first = sorted(found, key=found.get)[: sources + 1]  # a period: s0 twice at most, each other once
        assert sorted(i % sources for i in first) == [0, *range(sources)]
