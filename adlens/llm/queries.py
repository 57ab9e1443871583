"""The operators of this package applied to the tables of a data folder.

Each function takes ``(spark, folder)``. The tokenizer files lie in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.decontamination import find_leaks
from adlens.llm.html_text import extract_main_text
from adlens.llm.jaccard_join import similar_texts
from adlens.llm.packing import pack_texts
from adlens.llm.quality_votes import judge_quality
from adlens.llm.repeated_passages import remove_repeated_passages
from adlens.llm.resampling import resample
from adlens.llm.secret_scan import find_secrets
from adlens.llm.sharding import shard_documents
from adlens.llm.token_counts import count_tokens
from adlens.llm.url_filter import judge_urls
from adlens.session import ensure_checkpoint_dir
from adlens.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
#: Decided URLs: host and start of path.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's class of near duplicates: five-word shingles, similarity of 0.8 or more."""
    return similar_texts(read_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document; the pattern spans as a digest, all spans as text."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    return found.withColumn("base_sha256", F.sha2("base", 256)).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict per document."""
    return judge_quality(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 2048 tokens."""
    pieces = pack_texts(read_table(spark, base_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good and not toxic."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes."""
    shards = shard_documents(read_table(spark, base_dir, "documents"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, base_dir, "pages"), URL_RULES, tokenizer_path(WORD_TOKENIZER))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, counted through a cache that starts empty in a new shared folder."""
    cache = f"{ensure_checkpoint_dir(spark)}/token-counts-{uuid.uuid4()}"
    counts = count_tokens(read_table(spark, base_dir, "documents"), tokenizer_path(WORD_TOKENIZER), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in a 20-word passage found earlier, and a digest of the words left."""
    left = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
