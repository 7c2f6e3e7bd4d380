"""The corpus operators over stored tables: each function takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.stores import new_workspace
from ..sources.tables import read_table
from . import decontamination, mixing, periodic_runs, personal_data, sharding, simhash_dedup, substring_dedup, token_alignment, token_counts, token_shards, toxicity, vector_search
from .stored import stored

END_ID = 2
SHARDS = 16
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def write_and_read_shards(docs: DataFrame) -> DataFrame:
    """Write the documents' token ids to shards, and describe every document as read back from them."""
    path = new_workspace(docs.sparkSession, "token-shards")
    token_shards.write_shards(docs, path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_shards.read_documents(docs.sparkSession, path).withColumnRenamed("key", "doc_id")


def token_id_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents in binary shards, read back through their index."""
    return write_and_read_shards(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product at 1/256 precision."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(stored(docs, "document-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that never saw the labels of the held-out quarter."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of all documents in bytes and tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Digests of the periodic runs of each document, and its longest run counted in periods."""
    ratio = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]  # above 0 if a has more periods than b
    ahead = lambda a, b: F.when(ratio(a, b) != 0, -ratio(a, b)).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
    found = periodic_runs.find_runs(docs)
    best = F.get(F.array_sort("runs", lambda a, b: F.signum(ahead(a, b)).cast("int")), F.lit(0))
    listed = F.array_join(F.transform("runs", lambda x: F.concat(F.concat_ws(",", *(x[y].cast("string") for y in ("start", "length", "period"))), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{x}").alias(x) for x in ("start", "length", "period")),
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers go together in all documents.

    A row of the last step holds a whole block of texts, so Spark sends its
    workers fewer bytes at a time than it usually does.
    """
    found = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    counts = found.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
    usual = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, "8m")
    try:
        return stored(counts, "aligned-documents")
    finally:
        spark.conf.set(BATCH_BYTES, usual)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to equal shards, and tell where each one is and where one more shard would put it."""
    docs, path = read_table(spark, data_dir, "documents"), new_workspace(spark, "document-shards")
    sharding.write_shards(docs, path, [1] * SHARDS)
    placed, text = sharding.read_shards(spark, path, docs.schema), F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(sharding.record_key(placed), [1] * (SHARDS + 1)).alias("grown_shard"),
    )
