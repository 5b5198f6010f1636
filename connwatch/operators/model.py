"""The detector: a random forest over the three traffic features.

Training and scoring share one ``PipelineModel`` (feature assembly and the
forest), so a saved model scores exactly as it did when it was fitted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.schemas import FEATURES, MEASUREMENTS, TEXT_MEASUREMENTS
from connwatch.sources.store import path_exists

DEFAULT_SEED = 42


@dataclass(frozen=True)
class ForestParams:
    """Forest settings; the defaults are MLlib's, apart from the tree count and seed."""

    num_trees: int = 10
    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "gini"
    subsampling_rate: float = 1.0
    bootstrap: bool = True
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    feature_subset_strategy: str = "auto"
    seed: int = DEFAULT_SEED


class UntrainableData(ValueError):
    """Raised when the training rows cannot give a two-class model."""


def build_pipeline(params: ForestParams = ForestParams(), features: list[str] = FEATURES,
                   label: str = "label") -> Pipeline:
    """Feature assembly followed by the forest.

    The assembler skips rows with a null or NaN feature, at fit and at score
    time alike; callers drop such rows explicitly first so they can count them.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")
    return Pipeline(stages=[assembler, forest(params, label)])


def forest(params: ForestParams, label: str = "label") -> RandomForestClassifier:
    """The untrained forest over the ``features`` vector."""
    return RandomForestClassifier(
        labelCol=label,
        featuresCol="features",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        impurity=params.impurity,
        subsamplingRate=params.subsampling_rate,
        bootstrap=params.bootstrap,
        minInstancesPerNode=params.min_instances_per_node,
        minInfoGain=params.min_info_gain,
        featureSubsetStrategy=params.feature_subset_strategy,
        seed=params.seed,
    )


def build_full_pipeline(params: ForestParams = ForestParams(), category_slots: int = 128) -> Pipeline:
    """A forest over all 41 measurements that scores every row, whatever it lacks.

    A missing number becomes -1. Categories are hashed into ``category_slots``
    0/1 features, so the model's size doesn't grow with odd category texts, and
    one that training never saw is no special case.
    """
    numbers = [c for c in MEASUREMENTS if c not in TEXT_MEASUREMENTS]
    filled = ", ".join(f"double(coalesce(`{c}`, -1)) AS `number_{c}`" for c in numbers)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        FeatureHasher(inputCols=TEXT_MEASUREMENTS, outputCol="categories", numFeatures=category_slots),
        VectorAssembler(inputCols=[*(f"number_{c}" for c in numbers), "categories"],
                        outputCol="features", handleInvalid="keep"),
        forest(params),
    ])


def require_both_classes(counts_row) -> None:
    """Refuse to train unless both classes occur among the usable rows."""
    if counts_row["normal_rows"] <= 0 or counts_row["attack_rows"] <= 0:
        raise UntrainableData(
            f"training needs both classes, got {counts_row['normal_rows']} normal and "
            f"{counts_row['attack_rows']} attack rows")


def fit_detector(rows: DataFrame, params: ForestParams = ForestParams(),
                 features: list[str] = FEATURES) -> PipelineModel:
    """Fit the pipeline on every row (no hold-out, weights or tuning).

    ``rows`` holds the feature columns and a 0/1 ``label``. MLlib caches the
    binned rows itself for the per-level passes over the data.
    """
    return build_pipeline(params, features).fit(rows)


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    return model.stages[-1]


def save_model(model: PipelineModel, path: str) -> None:
    """Save the model at ``path``, replacing an earlier model saved there.

    Anything at ``path`` that is not a saved model is left alone and the save
    is refused, so a mistyped location cannot wipe other data.
    """
    spark = SparkSession.getActiveSession()
    if path_exists(spark, path) and not path_exists(spark, f"{path.rstrip('/')}/metadata"):
        raise FileExistsError(f"{path} exists and is not a saved model; not replacing it")
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Add ``features``, ``rawPrediction``, ``probability`` and ``prediction``.

    The forest averages the class distributions of the leaves each tree
    reaches; ``rawPrediction`` is their per-class sum over the trees and the
    prediction is the larger class, a tie going to class 0. Vectors are
    returned as ``array<double>`` so every consumer (Parquet, pandas, SQL
    engines) can read them.
    """
    scored = model.transform(records)
    return (
        scored.withColumn("features", vector_to_array("features"))
        .withColumn("rawPrediction", vector_to_array("rawPrediction"))
        .withColumn("probability", vector_to_array("probability"))
    )


def forest_summary(model: PipelineModel) -> dict:
    """Tree count and depth of the fitted forest (driver-side model metadata)."""
    forest = forest_of(model)
    return {
        "num_trees": int(forest.getNumTrees),
        "max_depth": max(int(t.depth) for t in forest.trees),
    }


def correctness(label: str = "label", prediction: str = "prediction"):
    """1 when the label equals the prediction as a number, else 0 (a null label is wrong)."""
    return F.when(F.col(label) == F.col(prediction), F.lit(1)).otherwise(F.lit(0))
