"""Splits a corpus over weighted shards by rendezvous hashing of stable record keys.

Every shard draws a number for a key, scaled by its weight, and the lowest
number wins.  The draw depends on the key and the shard alone, so a new shard
takes over only the keys it wins and no other record moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins ``key`` among ``len(weights)`` shards.

    Shards get records in proportion to their weights; one of weight 0 gets
    none.  A key counts by its text, so 7 and '7' are the same key.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one at least must be above 0")
    shards = F.array(*(F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0))

    def draw(shard: Column) -> Column:
        # 53 random bits give a number between 0 and 1, whose logarithm is exponentially distributed.
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard["shard"]), 11)
        return F.struct((-F.log((bits + 0.5) / 2.0**53) / shard["weight"]).alias("draw"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def record_key(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> Column:
    """The key that places a record: its own, or its text where it has none."""
    return F.coalesce(docs[key_col].cast("string"), docs[text_col].cast("string"), F.lit(""))


def moved_records(docs: DataFrame, before: Sequence[float], after: Sequence[float], key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Records that change shards when the weights do: ``key_col``, ``from_shard``, ``to_shard``."""
    key = record_key(docs, key_col, text_col)
    both = docs.select(key_col, shard_of(key, before).alias("from_shard"), shard_of(key, after).alias("to_shard"))
    return both.where("from_shard <> to_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key_col: str = "doc_id", text_col: str = "text", shard_col: str = "shard") -> None:
    """Write all records, with all their columns, to one folder for each shard.

    Records that share a key share a shard.  Records without a key are placed
    by their text, so that many of them don't crowd one shard.  A column of
    ``docs`` that is called ``shard_col`` gives way to the shard's number;
    choose another name to keep it.  Texts of any length are kept whole.  An
    empty table gives an empty dataset.
    """
    placed = docs.withColumn(shard_col, shard_of(record_key(docs, key_col, text_col), weights))
    # Few large files for each shard: a large shard is spread over several tasks.
    placed.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """All records of a dataset with their shard and their slot in it.

    ``schema`` is that of the records written.  The slots of each shard count
    from 0 without gaps, file by file; they stay the same whenever the dataset
    is read.  A column of the records called ``slot_col`` gives way to the slot.
    """
    fields = [f for f in schema.fields if f.name.lower() not in (shard_col.lower(), slot_col.lower())]
    rows = spark.read.schema(StructType([*fields, StructField(shard_col, IntegerType())])).parquet(path)
    names = [f.name for f in fields]
    placed = rows.select(*(F.col(f"`{x}`") for x in names), shard_col, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = placed.groupBy(shard_col, "_file").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(shard_col).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    # One row for each file written, however many records it holds.
    return placed.join(F.broadcast(starts), "_file").select(*(F.col(f"`{x}`") for x in names), shard_col, (F.col("_start") + F.col("_row")).alias(slot_col))
