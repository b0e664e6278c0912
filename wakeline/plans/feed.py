"""Loading a CSV feed tree into a typed position table, with its file report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakeline.operators.filters import period_filter
from wakeline.plans.storage import reuse
from wakeline.schema import POSITION_COLUMNS
from wakeline.settings import AreaSettings
from wakeline.sources import feed


@dataclass(frozen=True)
class LoadedFeed:
    """The written position table and the report of every delivered file."""

    positions: DataFrame
    files: DataFrame
    positions_path: str
    files_path: str


def typed_positions(lines: DataFrame, area: AreaSettings = AreaSettings()) -> DataFrame:
    """Canonical position rows of accepted files sent within the period; copies stay."""
    layouts = feed.file_layouts(lines)
    rows = feed.parsed_rows(lines, layouts)
    return period_filter(rows, area.start, area.end).select(*POSITION_COLUMNS)


def load_positions(lines: DataFrame, output_dir: str, area: AreaSettings = AreaSettings()) -> LoadedFeed:
    """Write the typed positions and the file report under ``output_dir``, replacing earlier output.

    Rejected files are listed in the report and never reach the position table.
    The feed is parsed once, into the checkpoint folder, and both tables are made from
    the typed rows. They are read back from the written files.
    """
    out = output_dir.rstrip("/")
    positions_path, files_path = f"{out}/positions", f"{out}/feed_files"
    layouts = feed.file_layouts(lines)
    checked = reuse(feed.checked_rows(lines, layouts).drop("line"), "feed-rows")
    feed.file_report(layouts, checked).write.mode("overwrite").parquet(files_path)
    rows = period_filter(checked, area.start, area.end).select(*POSITION_COLUMNS)
    rows.write.mode("overwrite").parquet(positions_path)
    spark = lines.sparkSession
    return LoadedFeed(
        positions=spark.read.parquet(positions_path),
        files=spark.read.parquet(files_path),
        positions_path=positions_path,
        files_path=files_path,
    )
