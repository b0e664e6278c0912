"""A register of vessels from the raw feed: who they are and how large, which position reports alone don't keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.csvtext import split_csv_fields
from wakeline.functions.parsing import parse_double, parse_long, parse_timestamp
from wakeline.operators.names import clean_name
from wakeline.plans.storage import materialize, reuse
from wakeline.sources import feed


def _text_but(text: Column, unknown: str) -> Column:
    return F.when((text != "") & (F.lower(text) != unknown), text)


def _size(text: Column) -> Column:
    return F.when(parse_double(text) > 0, parse_double(text))


# Each column of the register: its header in the feed, and its usable value.
STATIC_COLUMNS = {
    "imo": ("IMO", lambda text: F.when(text.rlike(r"^[0-9]{7}$"), text.cast("bigint"))),
    "call_sign": ("Callsign", lambda text: _text_but(text, "unknown")),
    "name": ("Name", clean_name),
    "ship_type": ("Ship type", lambda text: _text_but(text, "undefined")),
    "length_m": ("Length", _size),
    "width_m": ("Width", _size),
}


def static_reports(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """``mmsi``, ``timestamp`` and the usable static values of each data line of accepted files; the rest are NULL."""
    fields = feed.header_fields(lines)
    places = [F.min(F.when(F.col("raw_header") == header, F.col("position"))).alias(f"at_{c}") for c, (header, _) in STATIC_COLUMNS.items()]
    accepted = layouts.where("status = 'accepted'").select("file_path", "pos_timestamp", "pos_mmsi")
    # One row per file, written so that Spark knows how small it is.
    bound = reuse(accepted.join(fields.groupBy("file_path").agg(*places), "file_path"), "static-layouts")
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select("file_path", split_csv_fields("line").alias("_fields"))
    value = lambda place: F.when(F.col(place).isNotNull(), F.trim(F.try_element_at("_fields", F.col(place))))
    rows = data.join(bound, "file_path").select(
        parse_long(value("pos_mmsi")).alias("mmsi"),
        # Times are exact, spaces included.
        parse_timestamp(F.try_element_at("_fields", F.col("pos_timestamp"))).alias("timestamp"),
        *[usable(value(f"at_{c}")).alias(c) for c, (_, usable) in STATIC_COLUMNS.items()],
    )
    return rows.where(F.col("mmsi").isNotNull() & F.col("timestamp").isNotNull())


def vessel_register(reports: DataFrame) -> DataFrame:
    """One row per vessel: each column's latest usable value, of several the smallest, and how many vessels share the IMO number."""
    latest = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct((-F.unix_seconds("timestamp")).alias("t"), F.col(c).alias("value")))).alias(c)
    vessels = reports.groupBy("mmsi").agg(*map(latest, STATIC_COLUMNS)).select("mmsi", *[F.col(c)["value"].alias(c) for c in STATIC_COLUMNS])
    vessels = reuse(vessels, "register")
    shared = vessels.where(F.col("imo").isNotNull()).groupBy("imo").agg(F.count(F.lit(1)).alias("same_imo"))
    return vessels.join(shared, "imo", "left").select("mmsi", *STATIC_COLUMNS, "same_imo")


def write_register(lines: DataFrame, output_dir: str) -> DataFrame:
    """Build the register from a feed's lines and write it as ``vessels/``, with ``rejected_files/`` beside it; both replace earlier ones."""
    out = output_dir.rstrip("/")
    layouts = feed.file_layouts(lines)
    rejected = layouts.where("status = 'rejected'").select("file_path", "missing_headers")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_files")
    return materialize(vessel_register(static_reports(lines, layouts)), f"{out}/vessels")
