"""Tree models of forward rate returns, one per currency pair, fitted with Spark MLlib.

The pairs are a short list that does not grow with the ledgers.  Their models are
fitted side by side by a few driver threads, each of which only submits Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tresorium.operators.fx_series import FEATURE_NAMES
from tresorium.session import checkpointed

PARALLEL_FITS = 8
COLUMNS = {"featuresCol": "inputs", "labelCol": "target", "predictionCol": "prediction"}


def random_forest() -> RandomForestRegressor:
    """100 regression trees of depth 10 at most, all features considered at every split."""
    return RandomForestRegressor(numTrees=100, maxDepth=10, featureSubsetStrategy="all", seed=42, **COLUMNS)


def gradient_boosting() -> GBTRegressor:
    """100 rounds of regression trees of depth 6 at most, squared error, learning rate 0.1."""
    return GBTRegressor(maxIter=100, maxDepth=6, stepSize=0.1, lossType="squared", seed=42, **COLUMNS)


def fit_per_pair(training_sets: DataFrame, estimator) -> list[tuple[str, DataFrame, object]]:
    """Per currency pair: its name, its rows and the model fitted to its ``train`` rows."""
    rows = checkpointed(training_sets.select(
        "currency_pair", "date", "split", array_to_vector("scaled").alias("inputs"), "target"))
    pairs = [r.currency_pair for r in rows.select("currency_pair").distinct().orderBy("currency_pair").collect()]

    def fit(pair: str):
        # One pair has at most one row a day, which fits one task.
        own = rows.where(F.col("currency_pair") == pair).coalesce(1)
        return pair, own, estimator.fit(own.where("split = 'train'"))

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return list(pool.map(inheritable_thread_target(rows.sparkSession)(fit), pairs))


def predictions(training_sets: DataFrame, estimator) -> DataFrame:
    """Target and prediction of every row, training and test alike, by its pair's model."""
    columns = ["currency_pair", "date", "split", "target", "prediction"]
    fitted = fit_per_pair(training_sets, estimator)
    empty = training_sets.select("currency_pair", "date", "split", "target", F.lit(0.0).alias("prediction")).where("false")
    return reduce(DataFrame.unionByName, [model.transform(own).select(*columns) for _, own, model in fitted], empty)


def feature_importance(training_sets: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` features of each pair's forest by impurity decrease; equal shares if it never splits."""
    rows = []
    for pair, _, model in fit_per_pair(training_sets, random_forest()):
        shares = model.featureImportances.toArray()
        if not shares.any():
            shares = shares + 1 / len(FEATURE_NAMES)
        order = sorted(range(len(shares)), key=lambda j: (-shares[j], j))[:top]
        rows += [(pair, rank, FEATURE_NAMES[j], float(shares[j])) for rank, j in enumerate(order, 1)]
    return training_sets.sparkSession.createDataFrame(
        rows, "currency_pair string, rank int, feature string, importance double")
