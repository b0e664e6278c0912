"""Position stores: a day-partitioned copy of the feed, and a keyed store merged batch by batch."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from wakeline.functions.timeparts import utc_date
from wakeline.operators.tracks import first_by_order

STORE_KEYS = ("mmsi", "timestamp", "latitude", "longitude")
STORE_TIEBREAK = ("sog", "cog", "heading", "nav_status", "vessel_name", "ship_type", "mobile_type")


def partition_by_day(positions: DataFrame, path: str) -> DataFrame:
    """Write every row into the partition of its UTC day of sending; return rows per day.

    Only the partitions present in the input are replaced, so a rerun rewrites
    what it writes and leaves other days alone. Each task writes a range of time, so a
    day has few files, and a busy day is still spread over several tasks.
    """
    with_day = positions.withColumn("day", utc_date("timestamp")).repartitionByRange("timestamp", "mmsi")
    with_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    written = positions.sparkSession.read.parquet(path)
    return written.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per store key: the latest arrival, ties by the tie-break columns (NULLs last)."""
    order = ["_late", *STORE_TIEBREAK]
    keyed = rows.withColumn("_late", -F.unix_micros("received_at"))
    carry = [c for c in rows.columns if c not in STORE_KEYS and c not in STORE_TIEBREAK]
    best = first_by_order(keyed, STORE_KEYS, order, carry=carry)
    return best.select(*rows.columns)


def stored_rows(spark: SparkSession, store: str, schema: StructType, batches: int, days: list[dt.date] | None = None) -> DataFrame:
    """The store's rows after its first ``batches`` merges, on all days or the given ones.

    Of each day these are the rows that the last merge to touch it wrote. Which merge
    that is comes from folder names, one for each day, and no other folder is read.
    """
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch", IntegerType()), StructField("day", DateType())])).parquet(store)
    rows = rows.where(F.col("batch") < batches)
    if days is not None:
        rows = rows.where(F.col("day").isin(days))
    newest = rows.groupBy("day").agg(F.max("batch").alias("batch")).collect()
    folder = F.concat_ws("/", F.col("batch").cast("string"), F.col("day").cast("string"))
    return rows.where(folder.isin([f"{r.batch}/{r.day}" for r in newest])).select(*schema.names)


def merge_batch(store: str, number: int, batch: DataFrame, quarantine: str) -> None:
    """Merge the batch of this ``number``, from 0, into the store; only days that it touches are written.

    Rows with a NULL key part go to the batch's own folder in ``quarantine``. A merge
    writes only folders of its own number, so a stop harms no stored row and replaying
    the batch changes nothing.
    """
    spark = batch.sparkSession
    null_key = F.lit(False)
    for k in STORE_KEYS:
        null_key = null_key | F.col(k).isNull()
    batch.where(null_key).write.mode("overwrite").parquet(f"{quarantine}/batch={number}")
    merged = batch.where(~null_key)
    if number:
        days = [r.day for r in merged.select(utc_date("timestamp").alias("day")).distinct().collect()]
        merged = merged.unionByName(stored_rows(spark, store, batch.schema, number, days))
    latest = latest_per_key(merged).withColumn("day", utc_date("timestamp")).repartitionByRange("timestamp", "mmsi")
    writer = latest.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day")
    writer.parquet(f"{store}/batch={number}")


def upsert_in_batches(positions: DataFrame, root: str, boundaries: Sequence[dt.datetime]) -> DataFrame:
    """Feed the rows into a keyed store in batches of arrival time cut at ``boundaries``; return the store's rows."""
    cuts = [None, *boundaries, None]
    for i in range(len(cuts) - 1):
        lo, hi = cuts[i], cuts[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") >= F.lit(lo).cast("timestamp"))
        if hi is not None:
            cond = cond & (F.col("received_at") < F.lit(hi).cast("timestamp"))
        merge_batch(f"{root}/merged", i, positions.where(cond), f"{root}/quarantine")
    return stored_rows(positions.sparkSession, f"{root}/merged", positions.schema, len(cuts) - 1)
