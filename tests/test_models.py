"""Fitted FX models: parameter recovery, laws of the forecasts and of the tree models."""

import datetime as dt
import decimal
import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest
from tresorium.operators.fx_series import FEATURE_NAMES


def _errors_against_mean(rows) -> dict:
    """Per pair, mean absolute error over the training rows relative to always predicting their mean target."""
    ratios = {}
    for pair in {r.currency_pair for r in rows}:
        train = [r for r in rows if r.currency_pair == pair and r.split == "train"]
        mean = sum(r.target for r in train) / len(train)
        ratios[pair] = sum(abs(r.prediction - r.target) for r in train) / sum(abs(r.target - mean) for r in train)
    return ratios


def test_random_forest_learns_its_training_rows(spark, sf001):
    from tresorium.plans import fx_jobs, ml_jobs
    rows = ml_jobs.fx_random_forest(spark, sf001).collect()
    assert len(rows) == fx_jobs.training_set(spark, sf001).count() > 0
    assert max(_errors_against_mean(rows).values()) <= 0.7
    for pair in {r.currency_pair for r in rows}:
        targets = [r.target for r in rows if r.currency_pair == pair and r.split == "train"]
        predicted = [r.prediction for r in rows if r.currency_pair == pair]
        assert min(targets) - 1e-12 <= min(predicted) and max(predicted) <= max(targets) + 1e-12


def _one_pair(spark, target):
    """Made-up training set of one pair whose target depends on the second feature alone."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 19))
    rows = [("USD/EUR", dt.date(2024, 1, 1) + dt.timedelta(days=i), "test" if i >= 50 else "train",
             [float(v) for v in x[i]], float(target(x[i]))) for i in range(60)]
    return spark.createDataFrame(
        rows, "currency_pair string, date date, split string, scaled array<double>, target double")


def test_boosted_trees_learn_one_pair(spark):
    from tresorium.operators import fx_ml
    rows = fx_ml.predictions(_one_pair(spark, lambda x: 0.01 * (x[1] > 0)), fx_ml.gradient_boosting()).collect()
    assert len(rows) == 60 and _errors_against_mean(rows)["USD/EUR"] <= 0.4


def test_importance_finds_the_feature_that_matters(spark):
    from tresorium.operators import fx_ml
    rows = fx_ml.feature_importance(_one_pair(spark, lambda x: 0.01 * (x[1] > 0))).collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert rows[0].feature == FEATURE_NAMES[1] and rows[0].importance > 0.9
    flat = fx_ml.feature_importance(_one_pair(spark, lambda x: 0.5)).collect()
    assert [r.feature for r in flat] == FEATURE_NAMES[:10]
    assert all(r.importance == pytest.approx(1 / 19) for r in flat)


def _recommendation(invoice, score, delay, reasons, examples):
    return (f"R-{invoice}", invoice, "Vendor", decimal.Decimal("10.00"), "EUR", dt.date(2024, 7, 3), "delay", score,
            0.1, 0.2, reasons, examples, True, delay)
