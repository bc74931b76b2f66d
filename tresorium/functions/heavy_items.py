"""Items that carry much of a total weight, found with summaries of fixed size.

Each task keeps a limited number of counters.  When there are more, it subtracts the
largest counter that doesn't fit from all of them and drops those that reach zero
(Misra and Gries, weighted).  Summaries of different tasks are simply added up.  An
item's sum is never too high, and too low by at most the total weight divided by the
number of counters, in whatever order the rows come.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tresorium.session import checkpointed, ship_package


def summarise(batches: Iterator[pd.DataFrame], counters: int) -> tuple[pd.Series, float]:
    """Counters by item over all batches (``item``, ``weight``), and the total weight."""
    held, total = pd.Series(dtype=float), 0.0
    for batch in batches:
        total += float(batch["weight"].sum())
        held = pd.concat([held, batch.groupby("item", dropna=False)["weight"].sum()]).groupby(level=0, dropna=False).sum()
        if len(held) > counters:
            held = held - np.partition(held.to_numpy(), -counters - 1)[-counters - 1]
            held = held[held > 0]
    return held, total


def heavy_items(rows: DataFrame, item: str, weight: Column, share: float, slack: float) -> DataFrame:
    """``item`` and ``weight`` of every item with at least ``share`` of all weight, and of none below ``share - slack``.

    Weights must not be negative.  They are reported within ``slack / 4`` of the total.
    """
    counters = math.ceil(4 / slack)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = summarise(batches, counters)
        yield pd.DataFrame({"item": held.index.astype(object), "weight": held.to_numpy(), "total": 0.0})
        yield pd.DataFrame({"item": [None], "weight": [0.0], "total": [total]})

    ship_package(rows.sparkSession)
    summaries = checkpointed(rows.select(F.col(item).alias("item"), weight.cast("double").alias("weight")).mapInPandas(
        run, "item string, weight double, total double"))
    everything = summaries.agg(F.sum("total").alias("total"))
    return (summaries.groupBy("item").agg(F.sum("weight").alias("weight")).crossJoin(F.broadcast(everything))
            .where((F.col("weight") > 0) & (F.col("weight") >= (share - slack / 2) * F.col("total")))
            .select(F.col("item").alias(item), "weight"))
