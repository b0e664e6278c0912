"""Named jobs over tables of documents and web pages: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.benchmark_leaks import benchmark_leaks
from wakeline.llm.license_notices import license_notices
from wakeline.llm.repeated_windows import remove_repeated_passages
from wakeline.llm.secret_ledger import scan_secrets
from wakeline.llm.similar_documents import similar_documents
from wakeline.llm.subword_pieces import encode_pieces
from wakeline.llm.text_outliers import judge_texts
from wakeline.llm.text_scores import text_scores
from wakeline.llm.token_counts import token_counts
from wakeline.llm.url_templates import has_spam_word, judge_urls
from wakeline.llm.vector_codes import vector_codes
from wakeline.plans.storage import state_folder
from wakeline.sources.tables import read_table

#: The tokenizer files that the jobs use, in the folder that TOKENIZER_DIR names.
BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOKEN_LIMIT = 512
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a model's context of 512."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which web pages to block, by rules for hosts and paths and by templates of pages that mostly have spam words in their urls."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, bad=has_spam_word(F.col("url")))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to, to compare encodings between versions."""
    pieces = encode_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path(PIECE_MODEL))
    return pieces.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("ends", -1).cast("long").alias("n_bytes"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under a model of the collection; a seventh of the documents is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return text_scores(read_table(spark, tables_dir, "documents"), held_out)


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of documents that state a licence, and which."""
    return license_notices(read_table(spark, tables_dir, "documents"))


def _joined(spans: Column) -> Column:
    each = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, each))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in documents. The ledger of scanned texts stays between runs on the same tables."""
    ledger = state_folder(spark, "secret-ledger", tables_dir)
    found = scan_secrets(read_table(spark, tables_dir, "documents"), ledger)
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(_joined(F.filter("findings", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        _joined(F.col("findings")).alias("spans"),
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep, by fixed limits and by how usual they are for their language and source."""
    return judge_texts(read_table(spark, tables_dir, "documents")).drop("copy")


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word sequences."""
    return similar_documents(read_table(spark, tables_dir, "documents")).drop("copy", "component_copy")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("copy")


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document remains without passages of 20 words that stand earlier in the collection."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of 16 bytes for embedding vectors, and how much each loses, by vector and by label."""
    return vector_codes(read_table(spark, tables_dir, "embeddings"))
