"""Writing result tables as headered CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, order: list[str], one_file: bool = True) -> None:
    """Replace ``path`` with headered CSV files of ``df`` in ``order``.

    ``one_file`` is for bounded results (a candidate list, one event's trajectory): the
    rows, but not what they are picked from, pass through one task. Otherwise the files
    follow each other in order. An empty table still replaces the folder, so no older
    output survives a rerun.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order) if one_file else df.orderBy(*order)
    ordered.write.mode("overwrite").option("header", True).csv(path)
