"""Result tables as CSV files."""

from __future__ import annotations

from pyspark.sql import functions as F

from wakeline.sources.exports import write_csv


def test_one_file_is_written_from_rows_picked_in_many_tasks(spark, tmp_path):
    picked = spark.range(0, 80, 1, 8).where("id % 5 = 0").withColumn("task", F.spark_partition_id())
    write_csv(picked, str(tmp_path / "out"), ["id"])
    (file,) = (tmp_path / "out").glob("*.csv")
    rows = [line.split(",") for line in file.read_text().splitlines()]
    assert rows[0] == ["id", "task"]
    assert [int(i) for i, _ in rows[1:]] == list(range(0, 80, 5))
    assert len({task for _, task in rows[1:]}) == 8
