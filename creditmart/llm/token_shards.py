"""Token ids of whole documents in binary shards with keyed access.

A shard is one row of a Parquet dataset, so any store that Spark writes to can
hold it:

=============  =============================================================
part, shard    number of the writing task, and of the shard within it
before         ids in the task's earlier shards
n_docs, n_ids  documents and ids in the shard
width          bytes an id takes in ``ids`` (2 or 4, little-endian)
first_key,     smallest and largest document key; a keyed read skips all
last_key       other shards by these
keys, unkeyed  int64 key of each document, in order; the first ``unkeyed``
               documents have no key
ends           int64 end of each document in ``ids``, counted in ids
shifts, slots  minimal perfect hash of the keys: slot -> (uint32 fingerprint
               of the key, uint32 number of its first document)
ids            the ids of all documents, one after the other
=============  =============================================================

Parts and shards are in ascending key order.  ``starts`` beside the shards has
the position of each part's first id in the whole dataset.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from . import perfect_hash
from .recent import Recent
from .text import chunks, slices

SHARD_BYTES = 4 << 20
SHARD_DOCS = 1 << 14
#: Chunks a Python worker remembers at least, once it has seen as many.
REMEMBERED = 400_000
#: White space other than U+0009 to U+000D and space: a text with it isn't cut into chunks.
OTHER_SPACE = "[\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

SCHEMA = T.StructType(
    [T.StructField(n, T.IntegerType()) for n in ("part", "shard")]
    + [T.StructField(n, T.LongType()) for n in ("before", "n_docs", "n_ids")]
    + [T.StructField("width", T.IntegerType())]
    + [T.StructField(n, T.LongType()) for n in ("first_key", "last_key", "unkeyed")]
    + [T.StructField(n, T.BinaryType()) for n in ("keys", "ends", "shifts", "slots", "ids")]
)


class Encoder:
    """Encodes texts, and runs the tokenizer once for each different chunk.

    A byte-level tokenizer with the usual split pattern never joins a word to
    white space after it, so the ids of a text are those of its chunks in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.known = Recent(lambda new: self._encoded([x.decode() for x in new]), REMEMBERED)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, f"<u{self.width}").tobytes() for x in found]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as bytes; NULL is an empty text."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, OTHER_SPACE).to_numpy(zero_copy_only=False)
        plain = texts.filter(pa.array(~odd)) if odd.any() else texts
        pieces, of_text = chunks(plain)
        coded = pieces.dictionary_encode()
        ids = pa.array(self.known(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset :] if len(ids) else np.zeros(1, np.int64)
        out = pa.Array.from_buffers(pa.large_binary(), len(plain), [None, pa.py_buffer(ends[of_text]), ids.buffers()[2] if len(ids) else pa.py_buffer(b"")])
        if not odd.any():
            return out
        whole = iter(self._encoded(texts.filter(pa.array(odd)).to_pylist()))
        rest = iter(out.to_pylist())
        return pa.array([next(whole if x else rest) for x in odd], pa.large_binary())


@cache
def encoder_of(path: str) -> Encoder:
    """The worker's encoder: what it learns in one task serves the next."""
    return Encoder(path)


def _shard(keys: list[int | None], ids: list[bytes], width: int, before: int, shard: int) -> dict:
    unkeyed = sum(k is None for k in keys)
    own = np.array([0 if k is None else k for k in keys], "<i8")
    ends = np.cumsum([len(x) // width for x in ids], dtype="<i8")
    distinct, first = np.unique(own[unkeyed:], return_index=True)
    shifts = perfect_hash.build(distinct)
    slots = np.zeros((len(distinct), 2), "<u4")
    at = perfect_hash.slots(distinct, shifts, len(distinct))
    slots[at, 0], slots[at, 1] = perfect_hash.fingerprint(distinct), first + unkeyed
    return {
        "part": TaskContext.get().partitionId(), "shard": shard, "before": before, "n_docs": len(keys), "n_ids": int(ends[-1]), "width": width,
        "first_key": int(distinct[0]) if len(distinct) else None, "last_key": int(distinct[-1]) if len(distinct) else None, "unkeyed": unkeyed,
        "keys": own.tobytes(), "ends": ends.tobytes(), "shifts": shifts.tobytes(), "slots": slots.tobytes(), "ids": b"".join(ids),
    }


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, key_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to it, and write the shards in ascending key order.

    ``tokenizer`` is a file of the tokenizers library, present on every
    machine.  Keys are integers.  A NULL text is empty, so it has the end id
    alone.  Documents without a key come first and can't be looked up;
    documents that share a key are all kept, side by side.  An empty table
    gives an empty dataset.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = encoder_of(tokenizer), 0, 0
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        keys: list[int | None] = []
        ids: list[bytes] = []
        size = 0
        schema = pa.schema([(f.name, {"integer": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[f.dataType.typeName()]) for f in SCHEMA])
        for part in slices(batches):
            for key, own in zip(part.column("key").to_pylist(), encoder.encode(part.column("text")).to_pylist(), strict=True):
                if keys and (size + len(own) > SHARD_BYTES or len(keys) >= SHARD_DOCS):
                    yield pa.RecordBatch.from_pylist([row := _shard(keys, ids, encoder.width, before, shard)], schema)
                    shard, before, keys, ids, size = shard + 1, before + row["n_ids"], [], [], 0
                keys.append(key)
                ids.append(own + end)
                size += len(own) + len(end)
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(keys, ids, encoder.width, before, shard)], schema)

    rows = docs.select(F.col(key_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    # Small row groups let a keyed read fetch little more than the shard it needs.
    ordered.mapInArrow(pack, SCHEMA).write.option("parquet.block.size", 2 * SHARD_BYTES).parquet(f"{path}/shards")
    sizes = docs.sparkSession.read.schema(SCHEMA).parquet(f"{path}/shards").groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task that wrote
    sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).write.parquet(f"{path}/starts")


def _find(shard: dict, keys: np.ndarray) -> np.ndarray:
    """Number of the first document with each key, by the shard's hash; -1 where it has none."""
    slots = np.frombuffer(shard["slots"], "<u4").reshape(-1, 2)
    if not len(slots):
        return np.full(len(keys), -1)
    at = perfect_hash.slots(keys, np.frombuffer(shard["shifts"], "<i4"), len(slots))
    return np.where(slots[at, 0] == perfect_hash.fingerprint(keys), slots[at, 1].astype(np.int64), -1)


def _ids(shard: dict, doc: int) -> np.ndarray:
    ends = np.frombuffer(shard["ends"], "<i8")
    ids = np.frombuffer(shard["ids"], f"<u{shard['width']}")
    return ids[ends[doc - 1] if doc else 0 : ends[doc]].astype("<u4")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a dataset, fetched from its shard through the key index.

    Columns: ``key``; ``start``, the ids of all documents before it;
    ``n_tokens``; ``ids_crc32`` of the ids as little-endian unsigned 32-bit
    integers.  A shard that doesn't give a stored key back raises an error.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1).to_pylist()[0]
                keys, ends = np.frombuffer(shard["keys"], "<i8"), np.frombuffer(shard["ends"], "<i8")
                docs = np.arange(len(keys))
                own = keys[shard["unkeyed"] :]
                repeat = np.append(False, own[1:] == own[:-1])
                found = _find(shard, own[~repeat])
                if len(own) and (found < 0).any() or not np.array_equal(found, docs[shard["unkeyed"] :][~repeat]):
                    raise ValueError(f"shard {shard['part']}/{shard['shard']}: its index doesn't match its keys")
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, mask=docs < shard["unkeyed"]),
                        pa.array(starts + shard["before"] + shard["start"]),
                        pa.array(ends - starts),
                        pa.array([zlib.crc32(_ids(shard, d).tobytes()) for d in docs.tolist()], pa.int64()),
                    ],
                    ["key", "start", "n_tokens", "ids_crc32"],
                )

    shards = spark.read.schema(SCHEMA).parquet(f"{path}/shards")
    starts = spark.read.schema("part int, start long").parquet(f"{path}/starts")
    # One row for each task that wrote, however much it wrote.
    return shards.join(F.broadcast(starts), "part").mapInArrow(unpack, "key long, start long, n_tokens long, ids_crc32 long")


def look_up(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The token ids of the documents with these keys: ``key``, ``ids``; unknown keys give no row.

    Reads only shards whose key range holds one of ``keys``.
    """
    wanted = np.array(sorted(set(keys)), np.int64)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                stored = np.frombuffer(shard["keys"], "<i8")
                rows = []
                for key, doc in zip(wanted.tolist(), _find(shard, wanted).tolist(), strict=True):
                    while 0 <= doc < len(stored) and stored[doc] == key:
                        rows.append({"key": key, "ids": _ids(shard, doc).tolist()})
                        doc += 1
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    holds = F.lit(False)
    for key in wanted.tolist():
        holds = holds | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
    return spark.read.schema(SCHEMA).parquet(f"{path}/shards").where(holds).mapInArrow(fetch, "key long, ids array<long>")
