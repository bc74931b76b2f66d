"""Sharding over fixed virtual slots and a stored, versioned slot-to-shard map.

Records are hashed into thousands of slots once and for all.  A shard is a set of
slots: to balance shards or to add one, only the small slot map is edited, and
only the records of slots that the edit moved change their shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tresorium.session import output_path

SLOTS = 16384
ROW_OVERHEAD = 16


def virtual_slot(id_col: str, text_col: str, slots: int = SLOTS) -> Column:
    """The slot of a record, from its id alone; rows without an id are spread by their text."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.col(text_col))), F.lit(slots)).cast("int")


def record_size(text_col: str) -> Column:
    """Bytes a record takes: its UTF-8 text (null: none) and a fixed overhead."""
    return (F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + ROW_OVERHEAD).cast("long")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Rows and bytes per slot of records with the columns ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))


def balance(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Assigns slots to shards ``0 .. shards - 1`` so that their bytes are nearly equal.

    Without a current map, the largest slots go first, each to the lightest
    shard.  With one, slots stay where they are unless their shard is gone or
    above the mean; what is taken from there fills the lightest shards.
    """
    mean = sum(sizes.values()) / shards
    load = dict.fromkeys(range(shards), 0)
    placed: dict[int, int] = {}
    order = sorted(sizes, key=lambda s: (-sizes[s], s))
    for slot in order if current else []:
        shard = current.get(slot, -1)
        if shard in load and load[shard] + sizes[slot] <= mean:
            placed[slot] = shard
            load[shard] += sizes[slot]
    heap = [(load[s], s) for s in load]
    heapq.heapify(heap)
    for slot in order:
        if slot not in placed:
            size, shard = heapq.heappop(heap)
            placed[slot] = shard
            heapq.heappush(heap, (size + sizes[slot], shard))
    return placed


def write_slot_map(spark: SparkSession, sizes: DataFrame, shards: int, version: int = 1,
                   current: DataFrame | None = None) -> DataFrame:
    """Writes one version of the slot map and returns it as stored.

    The map has one row per non-empty slot, so at most as many rows as there are
    slots, whatever the number of records; only these rows reach the driver.
    Columns: ``version``, ``virtual_slot``, ``shard``, ``first_row`` (how many rows
    of the shard lie in earlier slots), ``n_rows``, ``n_bytes``.
    """
    rows = {r.virtual_slot: r for r in sizes.collect()}
    before = {r.virtual_slot: r.shard for r in current.collect()} if current is not None else None
    placed = balance({s: r.n_bytes for s, r in rows.items()}, shards, before)
    filled = dict.fromkeys(range(shards), 0)
    table = []
    for slot in sorted(placed):
        shard = placed[slot]
        table.append((version, slot, shard, filled[shard], rows[slot].n_rows, rows[slot].n_bytes))
        filled[shard] += rows[slot].n_rows
    path = output_path(spark, f"slot_map_v{version}")
    schema = "version int, virtual_slot int, shard int, first_row long, n_rows long, n_bytes long"
    spark.createDataFrame(table, schema).coalesce(1).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def place(records: DataFrame, slot_map: DataFrame, *order: str) -> DataFrame:
    """Adds ``shard`` and ``position``, which numbers the rows of each shard from 0.

    A row's position is its rank within its slot plus the rows of earlier slots, so
    no task ever sorts a whole shard.  ``order`` breaks ties; rows equal in all of
    it take consecutive positions.
    """
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    small = slot_map.select("virtual_slot", "shard", "first_row")
    return (records.withColumn("_rank", rank).join(F.broadcast(small), "virtual_slot")
            .withColumn("position", F.col("first_row") + F.col("_rank")).drop("first_row", "_rank"))
