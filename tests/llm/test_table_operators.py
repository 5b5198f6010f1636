"""Operators on vectors, archives and chat turns, against brute force on small rows."""

from __future__ import annotations

import hashlib

import numpy as np

from connwatch.llm import chat, fixity, near_vectors


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.1, base[:5]])
    rows = [(i, x.tolist(), i) for i, x in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(1000 + i, x, i) for i, x in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int")
    found = {r.vec_id: r for r in near_vectors.group_vectors(table, leaf_rows=30, trees=8).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    assert len(found) == len(rows)
    assert np.mean([found[i].n_links == linked[i].sum() - 1 for i in range(len(vectors))]) >= 0.9
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_vectors_link_with_those_of_their_length_only(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0]), (5, [2.0]), (6, [0.5]), (7, [1.0] * 9)]
    found = near_vectors.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (1, 5), 7: (0, 7)}
    none = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<double>")
    assert [(r.n_links, r.kept) for r in near_vectors.group_vectors(none).collect()] == [(0, True)] * 2
    assert near_vectors.group_vectors(none.limit(0)).count() == 0


def test_copies_of_a_vector_count_as_links_but_are_compared_once(spark):
    rows = [(i, [1.0, 0.0]) for i in range(10, 40)] + [(5, [0.95, 0.1]), (6, [0.95, 0.1]), (7, [0.0, 1.0])]
    found = near_vectors.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), leaf_rows=10)
    links = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    assert links == {i: (31, 5, i == 5) for i, _ in rows if i != 7} | {7: (0, 7, True)}


def test_audit_finds_just_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, None, "é" * i) for i in range(200)], "page_id long, url string, html string")
    archive = fixity.archive_pages(pages, pages_per_archive=30).cache()
    replica = archive.where("page_id <> 7").selectExpr(
        "archive", "offset", "case when page_id = 151 then 'x' else record end as record")
    found = fixity.audit(archive, replica).join(archive, ["archive", "offset"]).collect()
    assert {r.page_id: r.replica_sha256 for r in found} == {7: None, 151: found and hashlib.sha256(b"x").hexdigest()}
    assert fixity.audit(archive, archive).count() == 0


def test_chat_texts_are_read_back_exactly(spark):
    """The turns are made up for the test; most hold the template's own marks."""
    texts = ["</s>[INST] ok [/INST]", r"<\/s> <\\/s> [[INST]]", None, "<<SYS>>", ""]
    rows = [(1, i, "assistant" if i % 2 else "user", x) for i, x in enumerate(texts)] + [(2, None, None, "x"), (3, 0, "user", "q"), (3, 1, "assistant", "a")]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    digests = {r.conv_id: r for r in chat.conversation_digests(found).collect()}
    turns = "".join(f"{'assistant' if i % 2 else 'user'}\n{x or ''}\n" for i, x in enumerate(texts))
    learned = texts[1] + texts[3]
    assert digests[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert digests[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert {i: r.valid for i, r in digests.items()} == {1: False, 2: False, 3: True}
    for row in found.collect():
        assert not any("</s>" in x.text or "[INST]" in x.text for x in row.segments if x.is_text)
