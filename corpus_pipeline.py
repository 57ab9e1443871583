"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept. ``run`` writes every stage's result as Parquet
to a new folder under the session's checkpoint folder, so a lost executor or a failed stage costs no
earlier stage's work.

Rows count one by one: ids may repeat or be missing, and other columns pass through up to the last stage.
An empty table gives an empty result at every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.decontamination import drop_leaks
from adlens.llm.jaccard_join import first_of_each_class
from adlens.llm.packing import pack_texts
from adlens.llm.quality_votes import keep_good_texts
from adlens.llm.queries import BYTE_TOKENIZER, tokenizer_path
from adlens.llm.secret_scan import mask_secrets
from adlens.session import ensure_checkpoint_dir
from adlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality votes keep. Null, empty and very short texts go."""
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, exact copies and repeated rows included. Texts without words stay."""
    return first_of_each_class(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Null texts hold none, null items match none."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their lengths brought up to date. Null texts stay null."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, with their token ids, placed in training sequences. A null text is an empty one."""
    return pack_texts(docs, tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of the folder's documents."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
