"""From raw documents to token shards: filter, deduplicate, decontaminate, mix, encode.

Every stage takes (spark, docs, data_dir) and gets all that the stage before it
kept.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import decontamination, mixing, simhash_dedup, toxicity
from creditmart.llm.queries import write_and_read_shards
from creditmart.llm.stored import stored
from creditmart.sources.tables import read_table

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model trained on all labels finds toxic."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes to its share of words."""
    # The columns travel together, so that their names can't clash with the mix's own.
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(rows).select(F.explode(F.array_repeat("_row", F.col("copies").cast("int"))).alias("_row")).select("_row.*")


def write_token_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids and describe every document as read back."""
    return write_and_read_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
