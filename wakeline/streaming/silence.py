"""Alerts for vessels that fall silent, raised as time passes and not when the vessel reports again.

The stream's clock is the latest time at which anything was received, from any vessel. A
batch moves it on, and every report whose half hour ran out meanwhile is judged by what
had been received by then. Reports are kept by day; a batch reads only those since half an
hour before the last clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.timeparts import utc_date
from wakeline.operators.filters import valid_positions
from wakeline.operators.sequences import with_greatest_before
from wakeline.streaming.positions import BatchWriter, batch_folder, read_log, run_available, write_by_day

_REPORTS = StructType().add("mmsi", "long").add("timestamp", "timestamp").add("place", StructType().add("latitude", "double").add("longitude", "double"))
_REPORTS = _REPORTS.add("received_at", "timestamp")
_CLOCK = StructType().add("clock", "timestamp")
_ALERTS = StructType().add("mmsi", "long").add("last_timestamp", "timestamp").add("latitude", "double").add("longitude", "double")
_ALERTS = _ALERTS.add("alerted_at", "timestamp")


def _merged(reports: DataFrame) -> DataFrame:
    """One row per vessel and time of sending: the first of its places, and when it was first received."""
    return reports.groupBy("mmsi", "timestamp").agg(F.min("place").alias("place"), F.min("received_at").alias("received_at"))


def last_before_silence(reports: DataFrame, silence_s: int) -> DataFrame:
    """Reports after which nothing newer from the vessel had been received within ``silence_s`` seconds."""
    rows = _merged(reports).withColumn("_back", -F.unix_micros("timestamp"))
    hour = F.floor(F.col("_back") / 3_600_000_000)
    # Newest first: the earliest receipt among all newer reports is the greatest negative one.
    newer = with_greatest_before(rows, ["mmsi"], ["_back"], -F.unix_micros("received_at"), hour, "_newer")
    until = F.unix_micros("timestamp") + silence_s * 1_000_000
    return newer.where(F.col("_newer").isNull() | (-F.col("_newer") > until)).select(
        "mmsi",
        F.col("timestamp").alias("last_timestamp"),
        "place.latitude",
        "place.longitude",
        F.timestamp_micros(until).alias("alerted_at"),
    )


def silent_vessel_writer(root: str, silence_s: int = 1800) -> BatchWriter:
    """Log each batch's reports, move the clock on and raise the alerts that fell due since the last batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A report received later than its own half hour can't be the last one known, nor newer than one that is.
        in_time = F.unix_micros("received_at") <= F.unix_micros("timestamp") + silence_s * 1_000_000
        place = F.struct("latitude", "longitude").alias("place")
        rows = valid_positions(batch).where(in_time).select("mmsi", "timestamp", place, "received_at")
        write_by_day(_merged(rows), f"{root}/reports", batch_id)

        before = read_log(spark, f"{root}/clock", _CLOCK).where(F.col("batch") < batch_id).agg(F.max("clock")).first()[0]
        clock = batch.agg(F.max("received_at").alias("clock")).select(F.greatest("clock", F.lit(before).cast("timestamp")).alias("clock"))
        clock.write.mode("overwrite").parquet(batch_folder(f"{root}/clock", batch_id))
        now = spark.read.parquet(batch_folder(f"{root}/clock", batch_id)).first()[0]

        known = read_log(spark, f"{root}/reports", _REPORTS).where(F.col("batch") <= batch_id)
        due = F.col("alerted_at") <= F.lit(now).cast("timestamp")
        if before is not None:
            since = F.timestamp_seconds(F.unix_seconds(F.lit(before).cast("timestamp")) - silence_s)
            known = known.where((F.col("day") >= utc_date(since)) & (F.col("timestamp") >= since))
            due = due & (F.col("alerted_at") > F.lit(before).cast("timestamp"))
        alerts = last_before_silence(known, silence_s).where(due)
        alerts.write.mode("overwrite").parquet(batch_folder(f"{root}/alerts", batch_id))

    return write


def silent_vessel_alerts(stream: DataFrame, root: str, checkpoint: str, silence_s: int = 1800) -> DataFrame:
    """One alert each time that nothing newer has come from a vessel for ``silence_s`` seconds after its last report.

    Files must come in the order of receipt; reports may have been sent long before. An
    alert stays, even if late reports show that the vessel went on sending.
    """
    run_available(stream, checkpoint, silent_vessel_writer(root, silence_s))
    return read_log(stream.sparkSession, f"{root}/alerts", _ALERTS).drop("batch", "day")
