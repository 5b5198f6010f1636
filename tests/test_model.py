"""The detector: training rules, save/load, and scores re-derived from the saved trees."""

from __future__ import annotations

import glob
import os
import random

import pytest

from connwatch.operators.model import (
    ForestParams,
    UntrainableData,
    fit_detector,
    forest_summary,
    load_model,
    save_model,
    score,
)
from connwatch.operators.reports import accuracy_counts
from connwatch.schemas import LINE_SCHEMA
from connwatch.streaming.service import train_detector


def labelled_rows(spark, n=600, seed=7):
    """Invented traffic: attacks send few bytes, normal traffic many, with some noise."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        attack = rnd.random() < 0.4
        src = rnd.randint(0, 300) if attack else rnd.randint(200, 20000)
        dst = rnd.randint(0, 100) if attack else rnd.randint(0, 9000)
        dur = rnd.randint(0, 5) if attack else rnd.randint(0, 60)
        label = int(attack) if rnd.random() > 0.05 else int(not attack)
        rows.append((i, dur, src, dst, label))
    return spark.createDataFrame(rows, "line_id long, duration int, src_bytes int, dst_bytes int, label int")


def tree_nodes(model_path):
    import pyarrow.parquet as pq

    data = glob.glob(os.path.join(model_path, "stages", "*RandomForest*", "data", "*.parquet"))
    trees = {}
    for f in data:
        for r in pq.read_table(f).to_pylist():
            trees.setdefault(r["treeID"], {})[r["nodeData"]["id"]] = r["nodeData"]
    return trees


def brute_force_probability(trees, x):
    """Mean over trees of the class distribution of the leaf each tree reaches (<= goes left)."""
    totals = [0.0, 0.0]
    for nodes in trees.values():
        node = nodes[0]
        while node["leftChild"] >= 0:
            split = node["split"]
            go_left = x[split["featureIndex"]] <= split["leftCategoriesOrThreshold"][0]
            node = nodes[node["leftChild"] if go_left else node["rightChild"]]
        stats = node["impurityStats"]
        s = sum(stats)
        for k in range(2):
            totals[k] += (stats[k] / s) if k < len(stats) and s else 0.0
    return [t / len(trees) for t in totals]


def test_forest_shape_scores_and_round_trip(spark, scratch):
    rows = labelled_rows(spark)
    model = fit_detector(rows, ForestParams(seed=3))
    shape = forest_summary(model)
    assert shape["num_trees"] == 10 and 1 <= shape["max_depth"] <= 5
    path = os.path.join(scratch, "model")
    save_model(model, path)
    save_model(model, path)  # replacing an earlier model is allowed
    reloaded = load_model(path)
    a = {r.line_id: r for r in score(model, rows).collect()}
    b = {r.line_id: r for r in score(reloaded, rows).collect()}
    trees = tree_nodes(path)
    assert len(trees) == 10
    for i, r in a.items():
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
        assert sum(r.rawPrediction) == pytest.approx(10.0, abs=1e-9)
        assert r.probability == b[i].probability and r.prediction == b[i].prediction
        expected = brute_force_probability(trees, r.features)
        assert r.probability == pytest.approx(expected, abs=1e-12)
        assert r.prediction == (1.0 if expected[1] > expected[0] else 0.0)
    fit = accuracy_counts(score(model, rows)).first()
    assert fit.accuracy >= 0.85


def test_save_refuses_to_replace_other_data(spark, scratch):
    model = fit_detector(labelled_rows(spark, 200), ForestParams(num_trees=2))
    other = os.path.join(scratch, "not-a-model")
    os.makedirs(other)
    open(os.path.join(other, "keep.txt"), "w").write("x")
    with pytest.raises(FileExistsError):
        save_model(model, other)
    assert os.path.exists(os.path.join(other, "keep.txt"))


def test_training_needs_both_classes(spark, scratch):
    line = ("0,tcp,http,SF,181,5450," + ",".join(["0"] * 35) + ",normal,21")
    lines = spark.createDataFrame([(i, "t.csv", i, line) for i in range(20)], LINE_SCHEMA)
    with pytest.raises(UntrainableData):
        train_detector(lines, os.path.join(scratch, "m"))
    assert not os.path.exists(os.path.join(scratch, "m"))


def test_train_detector_summary(spark, data_root, scratch):
    lines = spark.read.schema(LINE_SCHEMA).parquet(os.path.join(data_root, "sf0.01", "train_lines.parquet"))
    result = train_detector(lines, os.path.join(scratch, "m"))
    s = result.summary
    assert s["num_trees"] == 10 and s["max_depth"] <= 5
    assert 0 < s["attack_rows"] < s["training_rows"]
    assert s["training_accuracy"] >= 0.9


def test_the_model_does_not_depend_on_how_the_input_is_split(spark, data_root):
    from connwatch.operators.model import forest_of
    from connwatch.schemas import LINE_SCHEMA
    from connwatch.sources.tables import read_table
    from connwatch.streaming.service import train_detector

    lines = read_table(spark, f"{data_root}/sf0.001", "train_lines", LINE_SCHEMA)
    few, many = (train_detector(lines.repartition(n)).model for n in (1, 5))
    assert forest_of(few).toDebugString.split("\n")[1:] == forest_of(many).toDebugString.split("\n")[1:]


def test_training_from_text_files(spark, data_root, scratch):
    from connwatch.schemas import LINE_SCHEMA
    from connwatch.sources.tables import read_csv_lines, read_table
    from connwatch.streaming.service import train_detector

    lines = read_table(spark, f"{data_root}/sf0.001", "train_lines", LINE_SCHEMA)
    lines.select("line").write.text(f"{scratch}/lines")
    summary = train_detector(read_csv_lines(spark, f"{scratch}/lines")).summary
    assert summary["training_rows"] >= train_detector(lines).summary["training_rows"] > 0
