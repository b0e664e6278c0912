"""Jobs over the raw CSV feed, given as a ``feed_lines`` table of the tree's text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans import feed as feed_plan
from wakeline.plans.register import write_register
from wakeline.plans.report import run_encounter_job
from wakeline.plans.storage import materialize, state_folder
from wakeline.sources import feed
from wakeline.sources.tables import read_positions, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every .csv file as text fields bound by header name."""
    return feed.csv_rows(_lines(spark, tables_dir))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each header field of each .csv file with its canonical column name."""
    return feed.header_fields(_lines(spark, tables_dir))


def parse_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of accepted files typed into the canonical schema."""
    return feed.parsed_rows(_lines(spark, tables_dir))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable data lines with their reasons, written as their own table."""
    path = f"{state_folder(spark, 'quarantine', tables_dir)}/quarantine"
    return materialize(feed.quarantine(_lines(spark, tables_dir)), path)


def feed_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of every delivered file, written next to the loaded position table."""
    loaded = feed_plan.load_positions(_lines(spark, tables_dir), state_folder(spark, "feed-file-check", tables_dir))
    return loaded.files


def load_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed loaded into typed canonical rows of the default month, as a written table."""
    loaded = feed_plan.load_positions(_lines(spark, tables_dir), state_folder(spark, "load-positions", tables_dir))
    return loaded.positions


def encounter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from the raw feed: load, clean, search, validate, export, report."""
    root = state_folder(spark, "encounter-report", tables_dir)
    loaded = feed_plan.load_positions(_lines(spark, tables_dir), f"{root}/loaded")
    return run_encounter_job(loaded.positions, f"{root}/outputs")


def encounter_report_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job on decoded position reports, with its output folders."""
    root = state_folder(spark, "encounter-report-from-table", tables_dir)
    return run_encounter_job(read_positions(spark, tables_dir), f"{root}/outputs")


def incremental_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed loaded file by file over several runs, each file exactly once."""
    from wakeline.plans.incremental import ingest_all

    return ingest_all(_lines(spark, tables_dir), state_folder(spark, "incremental-ingest", tables_dir), files_per_run=2)


def vessel_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IMO number, call sign, name, type and size of every vessel in the feed, as a written table."""
    return write_register(_lines(spark, tables_dir), f"{state_folder(spark, 'vessel-register', tables_dir)}/register")
