"""Ordering, top-k and dense numbering of large tables without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.schema import ENCOUNTER_ORDER
from wakeline.plans.storage import reuse


def top_k(df: DataFrame, order: Sequence[str], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` (all ascending); every row when ``k`` is None.

    ``orderBy().limit()`` plans as a per-partition top-k merged in one small
    task, never as a full sort.
    """
    if k is None:
        return df
    return df.orderBy(*order).limit(k)


def number_bounded(df: DataFrame, order: Sequence[str], name: str, dtype: str = "int") -> DataFrame:
    """Number rows from 1 in ``order``. Only for tables with a proven small bound."""
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast(dtype))


def number_rows(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Number rows from 1 in ``order`` (which must be total), at any size.

    A global window would pull every row into one task. Instead the table is
    range-partitioned and sorted within partitions; each row's number is its
    position in its partition plus the sizes of all earlier partitions. The
    per-partition counts form a table with one row per partition. Needs the
    session's checkpoint folder, which also keeps the rows themselves: Spark reads
    them once to find the ranges and once to deal them out.
    """
    df = reuse(df, "unnumbered-rows")
    # The ids depend on physical partitions, so they are written once to the
    # checkpoint folder: the counts and the numbering must see the same rows.
    sorted_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .transform(reuse)
    )
    # monotonically_increasing_id = partition index << 33 | row index in the partition.
    local = sorted_df.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = local.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")).drop(
        "_pid", "_mid", "_pos", "_offset"
    )


def rank_encounters(pairs: DataFrame) -> DataFrame:
    """Every close pair numbered from 1 by distance, time gap, time and ids."""
    ranked = number_rows(pairs, ENCOUNTER_ORDER, "rank")
    return ranked.select("rank", *pairs.columns)


def medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of ``value`` in each group; of an even number of values, the mean of the middle two.

    Values are numbered in order over the whole table and the middle ones picked by number,
    so a group of any size needs no more memory than another.
    """
    numbered = number_rows(df.select(*keys, value), [*keys, value], "_n")
    groups = numbered.groupBy(*keys).agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_size")).transform(reuse)
    place = F.col("_n") - F.col("_first")
    middle = (place == F.floor((F.col("_size") - 1) / 2)) | (place == F.floor(F.col("_size") / 2))
    return numbered.join(groups, list(keys)).where(middle).groupBy(*keys).agg(F.avg(value).alias(value))
