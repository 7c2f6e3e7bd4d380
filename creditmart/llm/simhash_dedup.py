"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are linked.  With
``max_bits // 2 + 1`` segments, two linked fingerprints agree in one segment
up to a single bit.  Each fingerprint is therefore indexed by its segments, and
looked up by its segments and by each of them with one set bit deleted: an
equality join finds every candidate once per segment, whatever the bit in which
they differ.  Exact copies share a fingerprint and enter that join as one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .components import connected_components
from .stored import stored
from .text import slices, words

BITS = 64
SEED = 42


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    pieces, of_text = words(texts, lower=True)
    ends = np.frombuffer(pieces.buffers()[1], np.int64)
    joined = b" ".join(pieces.to_pylist())
    starts = ends[:-1] + np.arange(len(pieces))
    stops = ends[1:] + np.arange(len(pieces))
    out = np.zeros(len(texts), np.int64)
    digest = xxhash.xxh64_intdigest
    for i, (first, last) in enumerate(zip(of_text[:-1], of_text[1:], strict=True)):
        if first == last:
            continue
        shingles = max(last - first - shingle_words + 1, 1)
        tails = stops[np.minimum(np.arange(first, first + shingles) + shingle_words, last) - 1]
        spans = zip(starts[first : first + shingles].tolist(), tails.tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones = np.zeros(BITS, np.int64)
        for at in range(0, shingles, 1 << 16):
            part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0]
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """SimHash of every text: columns ``id``, ``bits`` (the 64 bits as a long).

    Shingles are ``shingle_words`` consecutive words, A-Z in lower case, joined
    by a space; repeats count.  A shorter text is one shingle; a text without
    words, or NULL, has fingerprint 0.  A bit is set when more than half of the
    shingles' XXH64 values have it.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _with_bits(rows, "text", "bits", shingle_words).drop("text")


def _with_bits(docs: DataFrame, text_col: str, bits_col: str, shingle_words: int) -> DataFrame:
    """``docs`` with the fingerprint of every text as a last column."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            bits = pa.array(_fingerprints(part.column(text_col), shingle_words))
            yield pa.RecordBatch.from_arrays([*part.columns, bits], [*part.schema.names, bits_col])

    return docs.mapInArrow(cut, StructType([*docs.schema.fields, StructField(bits_col, LongType())]))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(number, mask) of each segment of the fingerprint."""
    cuts = np.linspace(0, BITS, max_bits // 2 + 2).astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [(i, m - (1 << BITS) if m >> (BITS - 1) else m) for i, m in enumerate(masks)]


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs of distinct fingerprints at most ``max_bits`` bits apart: ``a``, ``b``.

    ``prints`` has one row per fingerprint, column ``bits``.  A pair can come
    more than once.
    """

    def keyed(segment: int, value: Column) -> Column:
        return F.struct(F.lit(segment).alias("segment"), value.alias("value"))

    exact = [keyed(i, F.col("bits").bitwiseAND(F.lit(mask))) for i, mask in _segments(max_bits)]
    deleted = []
    for i, mask in _segments(max_bits):
        for bit in range(BITS):
            one = 1 << bit if bit < BITS - 1 else -(1 << bit)
            if mask & one:
                less = F.col("bits").bitwiseAND(F.lit(mask & ~one))
                deleted.append(F.when(F.col("bits").bitwiseAND(F.lit(one)) != 0, keyed(i, less)))
    index = prints.select(F.col("bits").alias("a"), F.explode(F.array(*exact)).alias("key"))
    probes = prints.select(F.col("bits").alias("b"), F.explode(F.array(*exact, *deleted)).alias("key"))
    index = index.select("a", F.col("key.segment").alias("segment"), F.col("key.value").alias("value"))
    probes = probes.where("key is not null").select("b", F.col("key.segment").alias("segment"), F.col("key.value").alias("value"))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Each fingerprint has dozens of probes, which Spark's size estimate doesn't count: it would send them all to every executor.
    return index.hint("merge").join(probes, ["segment", "value"]).where(near).select("a", "b")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """The group of every fingerprint: ``bits``, ``component_id``, and ``chosen``, true for one of the group's fingerprints that has this id."""
    nodes = stored(prints.groupBy("bits").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_pairs(nodes, max_bits), "a", "b")
    linked = nodes.join(roots, nodes["bits"] == roots["node"]).select("bits", "root", "first")
    named = F.struct(F.col("first").isNull().alias("none"), "first", "bits")
    smallest = linked.groupBy("root").agg(F.min(named).alias("best"))
    groups = nodes.join(linked.join(smallest, "root").select("bits", "best"), "bits", "left")
    alone = F.col("best").isNull()
    return groups.select("bits", F.when(alone, F.col("first")).otherwise(F.col("best.first")).alias("component_id"), (alone | (F.col("best.bits") == F.col("bits"))).alias("chosen"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    One row per input row: the id under its own name, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of the group.  Other columns
    of ``docs`` are ignored.  A repeated id gives repeated rows; a NULL id is
    grouped too, but names a group only if the group has no other id.  Texts
    without words form one group with fingerprint 0.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    return prints.join(_groups(prints, max_bits).drop("chosen"), "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Of rows that share the kept id and its fingerprint one stays.  A row with
    a NULL id stays only when its group has no other id.  Unlike texts always
    stay, whether their ids are NULL, repeated or neither.
    """
    marked = stored(_with_bits(docs, text_col, "_bits", shingle_words), "fingerprinted")
    groups = _groups(marked.select(F.col(id_col).alias("id"), F.col("_bits").alias("bits")), max_bits).where("chosen")
    # Copies of one text differ in their ids, so they don't meet in this join.
    same = (marked["_bits"] == groups["bits"]) & marked[id_col].eqNullSafe(groups["component_id"])
    return marked.join(groups, same, "left_semi").dropDuplicates([id_col, "_bits"]).drop("_bits")
