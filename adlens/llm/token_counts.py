"""Token counts of texts through a cache of content digests.

The cache is a Parquet table of (tokenizer digest, content digest, count). Texts are looked up by
digest; only distinct texts that it lacks are encoded, and their counts are appended. Runs of ASCII white
space become one space before the digest, which changes no count under a tokenizer that drops white space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.token_ids import WordCounts, encoder, read_tokenizer

CACHE = "version string, digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) per row of ``docs``, without tokens that only mark begin or end.

    ``tokenizer`` is the file of a tokenizer that drops white space. ``cache`` is a folder on
    shared storage; it is made when missing. Null texts count as empty, repeated rows give repeated
    results, null ids stay null and other columns are ignored.
    """
    spark = docs.sparkSession
    content = read_tokenizer(tokenizer)
    version = hashlib.sha256(content.encode()).hexdigest()
    source = spark.sparkContext.broadcast(content)
    spark.createDataFrame([], CACHE).write.mode("ignore").parquet(cache)

    def known() -> DataFrame:
        # A run that was repeated after a failure may have appended a count twice.
        stored = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)
        return stored.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = encoder(WordCounts, source.value)
        for batch in batches:
            yield pd.DataFrame({"version": version, "digest": batch["digest"], "n_tokens": count(batch["text"].tolist())})

    text = F.coalesce(F.col(text_col), F.lit(""))
    normal = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), normal.alias("text"),
                       F.unhex(F.sha2(normal, 256)).alias("digest"))
    missing = rows.join(known(), "digest", "left_anti").groupBy("digest").agg(F.first("text").alias("text"))
    missing.mapInPandas(counted, CACHE).write.mode("append").parquet(cache)
    return rows.drop("text").join(known(), "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
