"""CSV feed trees: headered, comma-separated day files in nested folders.

The feed arrives as a tree of files. Here a tree is a table of its text lines,
``(file_path, line_no, line)``, one row per line; ``read_feed_tree`` builds that
table from files on disk and ``feed_lines`` tables hold it directly.

Every ``.csv`` file binds its columns by the exact header text of its first
line, so files may differ in column order and column set. A file lacking the
time, MMSI, latitude or longitude header is rejected whole; other known columns
may be absent and become NULL; unknown columns are dropped. Values are parsed
leniently: malformed text becomes NULL and is reported by ``quarantine``.

Scale: the per-file header table has one row per file. It is written before it
joins the data lines by ``file_path``, so Spark knows its true size and broadcasts
it instead of shuffling the feed. Everything else is a per-line projection: lines
are read and split in parallel, wherever they lie.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.csvtext import split_csv_fields
from wakeline.functions.parsing import is_unparsable, parse_double, parse_long, parse_timestamp
from wakeline.plans.storage import reuse
from wakeline.schema import DOUBLE_COLUMNS, HEADER_ALIASES, POSITION_COLUMNS, REQUIRED_COLUMNS

# Quarantine reasons are listed in this field order.
REASON_ORDER = ("timestamp", "mmsi", "latitude", "longitude", "sog", "cog", "heading")


def _canonical(raw: Column) -> Column:
    """Canonical column name of a raw header, or NULL for unknown headers."""
    out = F.lit(None).cast("string")
    for header, canonical in HEADER_ALIASES.items():
        out = F.when(raw == header, F.lit(canonical)).otherwise(out)
    return out


def is_csv_path(path: Column) -> Column:
    return path.endswith(".csv")


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per header field of every ``.csv`` file: position from 1, raw text, canonical name."""
    headers = lines.where((F.col("line_no") == 1) & is_csv_path(F.col("file_path")))
    return headers.select("file_path", F.posexplode(split_csv_fields(F.col("line"))).alias("_pos", "raw_header")).select(
        "file_path",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_header",
        _canonical(F.col("raw_header")).alias("canonical"),
    )


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file: status, missing required headers and each canonical column's position.

    ``status`` is ``ignored`` for paths not ending in ``.csv``, ``rejected`` when
    a required header is missing, else ``accepted``. A column named twice binds
    to its first position. The table is computed at once and kept in the checkpoint folder.
    """
    files = lines.groupBy("file_path").agg(
        F.count_if(F.col("line_no") > 1).alias("_after_first"),
        F.count(F.lit(1)).alias("_all_lines"),
    )
    fields = header_fields(lines)
    positions = fields.groupBy("file_path").agg(
        *[F.min(F.when(F.col("canonical") == c, F.col("position"))).alias(f"pos_{c}") for c in POSITION_COLUMNS]
    )
    joined = files.join(positions, "file_path", "left")
    is_csv = is_csv_path(F.col("file_path"))
    missing = F.filter(
        F.array(*[F.when(F.col(f"pos_{c}").isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(~is_csv, F.lit("ignored")).when(F.size(missing) > 0, F.lit("rejected")).otherwise(F.lit("accepted"))
    )
    layouts = joined.select(
        "file_path",
        status.alias("status"),
        F.when(is_csv & (F.size(missing) > 0), missing)
        .otherwise(F.array().cast("array<string>"))
        .alias("missing_headers"),
        F.when(is_csv, F.col("_after_first")).otherwise(F.col("_all_lines")).cast("bigint").alias("data_lines"),
        *[F.col(f"pos_{c}") for c in POSITION_COLUMNS],
    )
    return reuse(layouts, "feed-layouts")


def _bound_rows(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Data lines of ``.csv`` files with their raw text and header-bound string fields."""
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "") & is_csv_path(F.col("file_path")))
    # Split each line once; every column below reads the same field array.
    split = data.select("file_path", "line_no", "line", split_csv_fields(F.col("line")).alias("_fields"))
    joined = split.join(layouts.where(F.col("status") != "ignored"), "file_path", "inner")
    fields = F.col("_fields")
    values = []
    for c in POSITION_COLUMNS:
        v = F.when(F.col(f"pos_{c}").isNotNull(), F.try_element_at(fields, F.col(f"pos_{c}")))
        values.append(F.when(v != "", v).alias(c))
    return joined.select("file_path", F.col("line_no").cast("bigint").alias("line_no"), "line", "status", *values)


def csv_rows(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Every data line of every ``.csv`` file as text fields bound by header name.

    Rejected files are included; empty fields and absent headers give NULL.
    """
    layouts = file_layouts(lines) if layouts is None else layouts
    return _bound_rows(lines, layouts).select("file_path", "line_no", *POSITION_COLUMNS)


def _typed(c: str) -> Column:
    if c == "timestamp":
        return parse_timestamp(F.col(c))
    if c == "mmsi":
        return parse_long(F.col(c))
    if c in DOUBLE_COLUMNS:
        return parse_double(F.col(c))
    return F.col(c)


def checked_rows(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Data lines of accepted files: typed values, the line itself and the ``reasons`` that make it bad.

    A line is bad when its time, id or a coordinate is missing or malformed, or
    when a speed, course or heading is present but malformed. Range checks are
    not applied here. Malformed values are NULL.
    """
    layouts = file_layouts(lines) if layouts is None else layouts
    rows = _bound_rows(lines, layouts).where(F.col("status") == "accepted")
    checks = []
    for c in REASON_ORDER:
        typed = _typed(c)
        failed = typed.isNull() if c in REQUIRED_COLUMNS else is_unparsable(F.col(c), typed)
        checks.append(F.when(failed, F.lit(c)))
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    typed_columns = [_typed(c).alias(c) for c in POSITION_COLUMNS]
    return rows.select("file_path", "line_no", "line", *typed_columns, reasons.alias("reasons"))


def parsed_rows(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Data lines of accepted files typed into the canonical schema; malformed values are NULL."""
    return checked_rows(lines, layouts).select("file_path", "line_no", *POSITION_COLUMNS)


def quarantine(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Data lines of accepted files that cannot give a usable report, with the reasons."""
    bad = checked_rows(lines, layouts).where(F.size("reasons") > 0)
    return bad.select("file_path", "line_no", "line", "reasons")


def file_report(layouts: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per delivered file: status, missing headers, data lines and bad lines.

    ``checked`` are the feed's ``checked_rows``, of which ``file_path`` and ``reasons`` are read.
    """
    bad = checked.where(F.size("reasons") > 0).groupBy("file_path").agg(F.count(F.lit(1)).alias("_bad"))
    return layouts.join(bad, "file_path", "left").select(
        "file_path",
        "status",
        "missing_headers",
        "data_lines",
        F.when(F.col("status") == "accepted", F.coalesce(F.col("_bad"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("bad_lines"),
    )


def read_feed_tree(spark: SparkSession, root: str) -> DataFrame:
    """The lines table of every file under ``root``, at any depth.

    Large files are read in blocks by several tasks. The lines are written once to the
    checkpoint folder with their place in the block; a line's number is that place plus
    the lines of the file's earlier blocks. ``file_path`` is relative to ``root``; a final
    line break does not start another line, and a carriage return before a line break
    is dropped.
    """
    root = root.rstrip("/")
    plain_root = root.split(":", 1)[1] if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", root) else root
    plain_root = re.sub(r"^/+", "/", plain_root)
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    # Spark gives paths as URIs, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    rows = text.select(
        F.regexp_extract(path, "^.*?" + re.escape(plain_root) + "/(.*)$", 1).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        # One task reads a whole block, so its lines get consecutive ids.
        F.monotonically_increasing_id().alias("_id"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    rows = reuse(rows, "feed-lines")
    blocks = rows.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    lines_before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    # One row per block. Written, so that Spark knows how small it is.
    shift = reuse(blocks.select("file_path", "_block", (lines_before + 1 - F.col("_first")).alias("_shift")), "feed-blocks")
    numbered = rows.join(shift, ["file_path", "_block"])
    return numbered.select("file_path", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")
