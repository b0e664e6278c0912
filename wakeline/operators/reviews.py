"""Analyst reviews of encounters: one verdict per reviewed encounter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEW_KEYS = ("mmsi_a", "mmsi_b", "event_time")


def review_label_consensus(reviews: DataFrame) -> DataFrame:
    """Per reviewed encounter: reviews, the most frequent verdict and whether all verdicts agree.

    Ties between equally frequent verdicts go to the one reviewed most recently,
    then to the smallest text. NULL verdicts do not vote.
    """
    per_verdict = (
        reviews.where(F.col("verdict").isNotNull())
        .groupBy(*REVIEW_KEYS, "verdict")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("reviewed_at").alias("_latest"))
    )
    rank = F.struct((-F.col("_n")).alias("n"), (-F.unix_micros("_latest")).alias("t"), F.col("verdict").alias("v"))
    consensus = per_verdict.groupBy(*REVIEW_KEYS).agg(
        F.min_by("verdict", rank).alias("consensus"), F.count(F.lit(1)).alias("_kinds")
    )
    totals = reviews.groupBy(*REVIEW_KEYS).agg(F.count(F.lit(1)).alias("reviews"))
    return totals.join(consensus, list(REVIEW_KEYS), "left").select(
        *REVIEW_KEYS,
        "reviews",
        "consensus",
        (F.coalesce(F.col("_kinds"), F.lit(0)) <= 1).alias("agreed"),
    )
