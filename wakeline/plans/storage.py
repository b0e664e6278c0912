"""Where jobs keep intermediate tables: the session's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables must live where every executor (and a restarted job)
    can read them, so a machine-local fallback is never chosen here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/wakeline-work/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting the lineage.

    Later stages re-read the written files instead of recomputing the plan, and a
    lost executor costs a re-read, not a recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def reuse(df: DataFrame, name: str = "reused") -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder for a plan that reads it several times.

    Without it, each branch reading ``df`` recomputes it: Spark reuses shuffle
    output between branches, but not a top-k or the operators after the last
    shuffle. Written as Parquet (computed once, columnar) rather than as an RDD
    checkpoint, which computes its input a second time for the write.
    """
    return materialize(df, f"{work_folder(df.sparkSession, name)}/data")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists. Any other trouble in reaching it is raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def state_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder in which ``job`` keeps its state and output for one input, the same in every run."""
    return f"{checkpoint_root(spark)}/wakeline-state/{job}/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
