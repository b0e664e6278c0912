"""Prepares documents for training a language model, in stages.

Each stage takes all documents that the one before kept and returns a DataFrame, which
is written and read again before the next. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.benchmark_leaks import benchmark_leaks
from wakeline.llm.jobs import PIECE_MODEL, tokenizer_path
from wakeline.llm.secret_ledger import masked, scan_secrets
from wakeline.llm.similar_documents import similar_documents
from wakeline.llm.subword_pieces import encode_pieces
from wakeline.llm.text_outliers import judge_texts
from wakeline.plans.storage import materialize, reuse, state_folder, work_folder
from wakeline.sources.tables import read_table


def _without(docs: DataFrame, bad: DataFrame, how: str = "left_anti") -> DataFrame:
    """Documents other than the given ``(doc_id, copy)``, where ``copy`` is a hash of the text; with ``left_semi``, only those."""
    same = docs["doc_id"].eqNullSafe(bad["doc_id"]) & (F.xxhash64(docs["text"]) == bad["copy"])
    return docs.join(bad, same, how)


def keep_usual_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules; those without words do."""
    return _without(docs, judge_texts(docs).where("not kept").select("doc_id", "copy"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest id.

    Documents without words are in no group and stay. Of rows that share an id, the one
    with the smallest hash of its text stays, and of exact repeats one.
    """
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("copy") == F.col("component_copy"))
    rows = similar_documents(docs).where("n_shingles > 0").groupBy("doc_id", "copy").agg(F.max(first).alias("first"), F.count(F.lit(1)).alias("n"))
    others = rows.where("n > 1 or not first").transform(reuse)
    repeated = _without(docs, others.where("first"), "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(docs, others).unionByName(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark; empty ones contain none."""
    leaks = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, leaks.select("doc_id", "copy").distinct())


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each secret in a text by ``[secret]``; ``n_chars`` follows the text. Null and empty texts stay as they are."""
    found = scan_secrets(docs, state_folder(spark, "pipeline-secret-ledger", sf_dir))
    found = found.where(F.size("findings") > 0).select(F.col("blob").alias("_blob"), "findings").dropDuplicates(["_blob"])
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    joined = docs.join(found, blob == F.col("_blob"), "left")
    joined = joined.withColumn("text", F.when(F.col("_blob").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("findings"))))
    changed = F.when(F.col("_blob").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long"))
    return joined.withColumn("n_chars", changed).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each text, for training, with the bytes that each piece stands for. A null text has the end id alone."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL)).select("doc_id", "ids", "ends")


STAGES = [
    ("quality rules", keep_usual_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; what each returns is written to the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_folder(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
