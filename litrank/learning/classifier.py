"""Binary classifier shared by gene reranking and link confidence scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, pmod, struct, zeroifnull

from litrank.sources.store import TableStore

HOLDOUT_MODULUS = 5
REG_PARAM = 1e-3
MAX_ITERATIONS = 50
TOLERANCE = 1e-4


def is_held_out(key: Column | str) -> Column:
    """Check whether an id is in the 20% holdout set used for model evaluation."""
    return pmod(key, lit(HOLDOUT_MODULUS)) == 0


def assemble_features(features: Mapping[str, Column]) -> Column:
    """Assemble named numeric and boolean columns into a `features` struct, replacing nulls with 0."""
    values = (
        zeroifnull(feature.cast("double")).alias(name)
        for name, feature in features.items()
    )
    return struct(*values).alias("features")


def fit_classifier(examples: DataFrame, label_col: str) -> LogisticRegressionModel:
    """Fit a logistic regression to `features` and a boolean label.

    One all-zero example per class is added, so training succeeds even if a class has no examples.
    """
    n_features = len(examples.schema["features"].dataType)
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).select(
        lit([0.0] * n_features), "id"
    )
    labelled = examples.select(
        array("features.*").alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    training = labelled.union(dummy_examples).withColumn(
        "features", array_to_vector("features")
    )
    return LogisticRegression(
        regParam=REG_PARAM, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(training)


def with_probability(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace `features` with the positive-class `probability`, computed with native column expressions."""
    weights = zip(
        df.schema["features"].dataType.names,
        model.coefficients.toArray().tolist(),
        strict=True,
    )
    log_odds = sum(
        (col("features")[name] * weight for name, weight in weights),
        lit(model.intercept),
    )
    return df.withColumn("probability", 1 / (1 + exp(-log_odds))).drop("features")


def fit_and_predict(
    store: TableStore, model_name: str, examples: DataFrame, label_col: str
) -> DataFrame:
    """Train on the rows that aren't `held_out`, save the model, and score all rows."""
    model = fit_classifier(examples.filter(~col("held_out")), label_col)
    model.save(store.new_folder(model_name))
    return with_probability(examples, model)


def load_classifier(store: TableStore, model_name: str) -> LogisticRegressionModel:
    """Load a model saved by `fit_and_predict`."""
    path = store.folder(model_name)
    if path is None:
        raise FileNotFoundError(f"{store.root} holds no model {model_name!r}")
    return LogisticRegressionModel.load(path)
