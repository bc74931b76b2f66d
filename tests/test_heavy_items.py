"""The bound of the heavy-items summary, in orders that make it drop counters again and again."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tresorium.functions.heavy_items import heavy_items, summarise


def _rows(order):
    """Made-up weights: three heavy items among thousands of light ones."""
    rng = np.random.default_rng(4)
    rows = [(f"light {k}", float(w)) for k, w in enumerate(rng.uniform(0.5, 1.5, 6000))]
    heavy = [("a", 1.0)] * 120 + [("b", 2.0)] * 50 + [("c", 70.0)]
    if order == "first":
        rows = heavy + rows
    elif order == "last":
        rows = rows + heavy
    else:
        rows += heavy
        rng.shuffle(rows)
        rows = [(item, float(weight)) for item, weight in rows]
    return pd.DataFrame(rows, columns=["item", "weight"])


@pytest.mark.parametrize("order", ["first", "last", "mixed"])
def test_sums_stay_within_the_bound(order):
    rows = _rows(order)
    held, total = summarise((rows[k:k + 37] for k in range(0, len(rows), 37)), counters=80)
    exact = rows.groupby("item")["weight"].sum()
    assert len(held) <= 80 and total == pytest.approx(exact.sum())
    missing = exact - held.reindex(exact.index, fill_value=0.0)
    assert missing.min() > -1e-6 and missing.max() <= total / 80
    assert {"a", "b"} <= set(held.index)


@pytest.mark.parametrize("order", ["first", "last", "mixed"])
def test_finds_heavy_items_only(spark, order):
    rows = spark.createDataFrame(_rows(order)).repartition(5)
    got = {r["item"] for r in heavy_items(rows, "item", F.col("weight"), share=0.014, slack=0.005).collect()}
    assert {"a", "b"} == got - {"c"}
    assert heavy_items(rows.limit(0), "item", F.col("weight"), 0.01, 0.005).collect() == []
