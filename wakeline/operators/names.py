"""Vessel names from static data: the current name and the history of names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.sequences import time_chunk, with_previous, with_run_start


def clean_name(name: Column) -> Column:
    """The name without trailing '@' padding and spaces and without leading spaces; NULL when empty."""
    stripped = F.ltrim(F.regexp_replace(name, "[@ ]+$", ""))
    return F.when(stripped != "", stripped)


def named_reports(positions: DataFrame) -> DataFrame:
    """``(mmsi, timestamp, name)`` of every row that carries a usable name."""
    return positions.select("mmsi", "timestamp", clean_name(F.col("vessel_name")).alias("name")).where(
        F.col("name").isNotNull()
    )


def vessel_names(positions: DataFrame) -> DataFrame:
    """Per vessel: the name of its latest named report (ties: smallest name) and its named reports."""
    # A vessel sends the same few texts over and over: they are cleaned and compared once each.
    sent = positions.where(F.col("vessel_name").isNotNull()).groupBy("mmsi", "vessel_name").agg(
        F.max("timestamp").alias("_latest"), F.max(F.col("timestamp").isNull()).alias("_untimed"), F.count(F.lit(1)).alias("_n")
    )
    named = sent.withColumn("name", clean_name(F.col("vessel_name"))).where(F.col("name").isNotNull())
    # Reports without a time come first.
    latest_first = F.struct(F.when(~F.col("_untimed"), -F.unix_micros("_latest")).alias("t"), F.col("name").alias("n"))
    return named.groupBy("mmsi").agg(F.min_by("name", latest_first).alias("current_name"), F.sum("_n").alias("named_reports"))


def name_history(positions: DataFrame, chunk_s: int = 3600) -> DataFrame:
    """Runs of the same name per vessel, each valid until the next run begins (NULL for the last).

    Copies of a report change no run, so they are dropped before rows are put in order.
    """
    named = named_reports(positions).distinct()
    order = ["timestamp", "name"]
    chunk = time_chunk("timestamp", chunk_s)
    with_prev = with_previous(named, ["mmsi"], order, [], chunk)
    starts = F.col("_prev").isNull() | (F.col("_prev.name") != F.col("name"))
    runs = (
        with_run_start(with_prev, ["mmsi"], order, starts, chunk)
        .groupBy("mmsi", "_run")
        .agg(F.min("timestamp").alias("valid_from"))
        .select("mmsi", F.col("_run.name").alias("name"), "valid_from")
    )
    following = with_previous(runs, ["mmsi"], ["valid_from", "name"], [], time_chunk("valid_from", chunk_s))
    ends = following.where(F.col("_prev").isNotNull()).select(
        "mmsi",
        F.col("_prev.valid_from").alias("valid_from"),
        F.col("_prev.name").alias("name"),
        F.col("valid_from").alias("valid_to"),
    )
    return runs.join(ends, ["mmsi", "valid_from", "name"], "left").select("mmsi", "name", "valid_from", "valid_to")
