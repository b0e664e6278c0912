"""A feed tree written to disk reads back as the same lines and the same typed rows."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import tempfile
import time
from collections import Counter

from pyspark.sql import functions as F

from wakeline.functions.csvtext import split_csv_fields
from wakeline.plans.feed import typed_positions
from wakeline.plans.register import write_register
from wakeline.plans.report import run_feed_job
from wakeline.settings import EncounterSettings, JobSettings, SupportSettings
from wakeline.sources import feed
from wakeline.sources.tables import read_table


def test_tree_round_trip(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.001", "feed_lines")
    root = tempfile.mkdtemp(prefix="wakeline-feed-")
    by_file: dict[str, list] = {}
    for r in lines.collect():
        by_file.setdefault(r.file_path, []).append((r.line_no, r.line))
    for path, rows in by_file.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(text for _, text in sorted(rows)) + "\n")
    # Blocks far smaller than a file, so that several tasks share each one.
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        blocks = spark.read.option("recursiveFileLookup", "true").text(root).select("_metadata.file_path", "_metadata.file_block_start")
        assert blocks.distinct().count() > len(by_file)
        back = feed.read_feed_tree(spark, root)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert sorted(back.collect()) == sorted(lines.select("file_path", "line_no", "line").collect())
    assert typed_positions(back).exceptAll(typed_positions(lines)).count() == 0


def test_quoted_fields_and_header_binding(spark):
    # Made-up feed lines for the test.
    rows = [
        ("a/x.csv", 1, "MMSI,Latitude,# Timestamp,Longitude,Name,Extra"),
        ("a/x.csv", 2, '219000001,55.2,16/12/2021 10:00:00,14.245,"NAME, WITH ""QUOTES""",z'),
        ("a/x.csv", 3, ""),
        ("a/x.csv", 4, "12.7,55,2,31/02/2021 00:00:00,x,,z"),
        ("b/y.csv", 1, "MMSI,Longitude,Timestamp"),
        ("b/y.csv", 2, "1,2,16/12/2021 10:00:00"),
        ("note.txt", 1, "not data"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    parsed = {r.line_no: r for r in feed.parsed_rows(lines).collect()}
    assert parsed[2].vessel_name == 'NAME, WITH "QUOTES"' and parsed[2].mmsi == 219000001
    assert parsed[4].mmsi is None and parsed[4].timestamp is None and parsed[4].longitude is None
    report = {r.file_path: r for r in feed.file_report(feed.file_layouts(lines), feed.checked_rows(lines)).collect()}
    assert report["b/y.csv"].status == "rejected" and report["b/y.csv"].missing_headers == ["latitude"]
    assert report["note.txt"].status == "ignored" and report["note.txt"].data_lines == 1
    assert report["a/x.csv"].bad_lines == 1
    bad = feed.quarantine(lines).where(F.col("line_no") == 4).first()
    assert bad.reasons == ["timestamp", "mmsi", "longitude"]


def test_long_lines_are_split_in_one_pass(spark):
    # Made-up lines: very many quotes or commas, and a quote that is never closed.
    texts = ['"a,b",' * 10_000 + "x", "," * 60_000, 'a,"b ""q"" c",,"",d', 'x,"y,z', ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, line string")
    begun = time.monotonic()
    fields = [r.fields for r in rows.select("i", split_csv_fields("line").alias("fields")).orderBy("i").collect()]
    assert time.monotonic() - begun < 10
    assert fields == [["a,b"] * 10_000 + ["x"], [""] * 60_001, ["a", 'b "q" c', "", "", "d"], ['x,"y', "z"], [""]]
    header = [("a.csv", 1, "# Timestamp,MMSI,Latitude,Longitude")]
    lines = spark.createDataFrame(header + [("a.csv", i + 2, text) for i, text in enumerate(texts)], "file_path string, line_no bigint, line string")
    assert {r.line_no: r.reasons[0] for r in feed.quarantine(lines).collect()} == dict.fromkeys((2, 3, 4, 5), "timestamp")


def test_folder_of_files_to_named_outputs(spark):
    """Two made-up vessels pass 30 m apart; the job runs from CSV files to its output folders."""
    root, out = tempfile.mkdtemp(prefix="wakeline-feed-"), tempfile.mkdtemp(prefix="wakeline-out-")
    os.makedirs(f"{root}/2021 12")
    for name, mmsi, lat in (("a+b", 219000001, 55.2), ("c d", 219000002, 55.20027)):
        with open(f"{root}/2021 12/{name}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write("# Timestamp,MMSI,Latitude,Longitude,SOG,Name\r\n")
            for i in range(21):
                fh.write(f"16/12/2021 10:{i:02d}:00,{mmsi},{lat},{14.2 + i / 1000 * (1 if mmsi % 2 else -1)},5.0,V{mmsi % 10}\r\n")
    lines = feed.read_feed_tree(spark, root)
    assert {r.file_path for r in lines.select("file_path").distinct().collect()} == {"2021 12/a+b.csv", "2021 12/c d.csv"}
    for limit in (50, None, 50):  # the third run replaces what the others left
        settings = JobSettings(encounter=EncounterSettings(candidate_limit=limit), support=SupportSettings(min_before=0))
        report = run_feed_job(spark, root, out, settings).collect()
        # They meet at the first report, 0.00027 degrees of latitude apart.
        assert [(r.mmsi_a, r.mmsi_b, r.name_a, r.event_time_utc, r.distance_meters) for r in report] == [
            (219000001, 219000002, "V1", "2021-12-16 10:00:00", "30.02")
        ]
        assert (report[0].points_a, report[0].points_before_a, report[0].points_after_a) == (11, 0, 10)
        closest = spark.read.option("header", True).csv(f"{out}/closest_encounters")
        assert closest.select("event_id", "mmsi_a").collect()[0] == ("1", "219000001")
        track = spark.read.option("header", True).csv(f"{out}/collision_trajectory_csv")
        assert track.count() == 22
    assert spark.read.parquet(f"{out}/loaded/positions").count() == 42
    assert [(r.data_lines, r.bad_lines) for r in spark.read.parquet(f"{out}/loaded/feed_files").collect()] == [(21, 0)] * 2


def plain_register(lines):
    """The register by plain Python, with its own CSV reader."""
    files = {}
    for r in lines:
        files.setdefault(r.file_path, {})[r.line_no] = r.line
    usable = {
        "IMO": lambda x: int(x) if re.fullmatch("[0-9]{7}", x) else None,
        "Callsign": lambda x: x if x and x.lower() != "unknown" else None,
        "Name": lambda x: re.sub("[@ ]+$", "", x).lstrip(" ") or None,
        "Ship type": lambda x: x if x and x.lower() != "undefined" else None,
        "Length": lambda x: float(x) if re.fullmatch(r"[0-9.]+", x) and float(x) > 0 else None,
        "Width": lambda x: float(x) if re.fullmatch(r"[0-9.]+", x) and float(x) > 0 else None,
    }
    best = {}
    for path, own in files.items():
        header = next(csv.reader([own[1]]))
        time_name = next((h for h in header if h in ("Timestamp", "# Timestamp")), None)
        if not path.endswith(".csv") or not time_name or not {"MMSI", "Latitude", "Longitude"} <= set(header):
            continue
        for number, line in own.items():
            if number == 1 or not line:
                continue
            row = dict(zip(header, next(csv.reader([line]))))
            try:
                when = dt.datetime.strptime(row[time_name], "%d/%m/%Y %H:%M:%S")
            except ValueError:
                continue
            if not re.fullmatch(r"[+-]?[0-9]+", row.get("MMSI", "").strip(" ")):
                continue
            vessel = best.setdefault(int(row["MMSI"]), {})
            for name, read in usable.items():
                value = read(row.get(name, "").strip(" "))
                if value is not None and ((dt.datetime.max - when), value) < vessel.get(name, (dt.timedelta.max, "")):
                    vessel[name] = (dt.datetime.max - when, value)
    values = {mmsi: tuple(v.get(name, (None, None))[1] for name in usable) for mmsi, v in best.items()}
    same = Counter(v[0] for v in values.values())
    return {mmsi: (*v, same[v[0]] if v[0] else None) for mmsi, v in values.items()}


def test_register_equals_plain_python(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "feed_lines")
    want = plain_register(lines.collect())
    out = tempfile.mkdtemp(prefix="wakeline-register-")
    for _ in range(2):  # a second run replaces the first
        got = {r.mmsi: tuple(r)[1:] for r in write_register(lines, out).collect()}
        assert got == want and len(got) > 50
    rejected = spark.read.parquet(f"{out}/rejected_files").collect()
    assert rejected and all(r.missing_headers for r in rejected)
