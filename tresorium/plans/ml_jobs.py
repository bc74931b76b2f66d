"""Packaged tree models of the 7-day forward rate return: predictions and feature importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tresorium.operators import fx_ml as ML
from tresorium.plans.fx_jobs import training_set


def fx_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test rows of each pair with the prediction of its random forest."""
    return ML.predictions(training_set(spark, data_dir), ML.random_forest())


def fx_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test rows of each pair with the prediction of its boosted trees."""
    return ML.predictions(training_set(spark, data_dir), ML.gradient_boosting())


def fx_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important features of each pair's random forest."""
    return ML.feature_importance(training_set(spark, data_dir))
