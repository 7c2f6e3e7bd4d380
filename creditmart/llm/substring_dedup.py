"""Removal of long passages that an earlier document already has.

Every ``window`` consecutive words of a document are an edge of a De Bruijn
graph of the corpus.  The graph is never held edge by edge:

1. Each window is named by an anchor, the lowest hash among the ``ANCHOR``-word
   sequences inside it.  Neighbouring windows mostly share one, so a document
   becomes a few *paths*: runs of windows with the same anchor.
2. Anchors found in one document only are dropped.  Where an anchor always lies
   in the same path, the path doesn't branch, and all of it repeats.
3. Where paths branch, equal paths still repeat whole; what is left of them is
   opened up and its windows are compared one by one.
4. Repeats next to each other in both documents are joined into spans, and each
   span is verified: the words at the source's coordinates must have the same
   digest as the words to remove.

Each step is a join or an aggregation with partial sums, so a passage that very
many documents share is never gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored
from .text import slices, words

WINDOW = 50
#: Words in an anchor; windows shorter than this are anchored by all their words.
ANCHOR = 12
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Sequences:
    """64-bit hashes of any sequence of the words given, from prefix sums of a polynomial."""

    def __init__(self, pieces: pa.Array):
        coded = pieces.dictionary_encode()
        each = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        own = each[coded.indices.to_numpy()] if len(coded) else each
        powers = np.full(len(own) + 1, _BASE)
        powers[0] = 1
        self.down = np.full(len(own) + 1, _BASE_INVERSE)
        self.down[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self.down, out=self.down)
        self.sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(own * powers[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _scrambled((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _paths(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Document, first word, number of windows, anchor and hash of every path."""
    pieces, of_text = words(texts)
    total, anchor = len(pieces), min(ANCHOR, window)
    if total < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = Sequences(pieces)
    starts = np.arange(total - anchor + 1)
    anchors = _lowest(hashes.of(starts, starts + anchor), window - anchor + 1)
    starts = np.arange(len(anchors))
    doc = np.searchsorted(of_text, starts, side="right") - 1
    whole = starts + window <= of_text[doc + 1]
    starts, doc, anchors = starts[whole], doc[whole], anchors[whole]
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    heads = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (anchors[1:] != anchors[:-1])))
    length = np.diff(np.append(heads, len(starts)))
    first = starts[heads]
    path = hashes.of(first, first + length + window - 1)
    return doc[heads], first - of_text[doc[heads]], length, anchors[heads].view(np.int64), path.view(np.int64)


def _read_paths(docs: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            doc, at, length, anchor, path = _paths(part.column("text"), window)
            columns = [part.column("id").take(pa.array(doc)), pa.array(at, pa.int32()), pa.array(length, pa.int32()), pa.array(anchor), pa.array(path)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "at", "length", "anchor", "path"])

    return docs.mapInArrow(cut, "id long, at int, length int, anchor long, path long")


def _open_paths(docs: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """The windows of ``paths`` (id, at, length), read from the texts again."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            pieces, of_text = words(part.column("text"))
            hashes = Sequences(pieces)
            lists = part.column("paths")
            of_doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            runs = lists.flatten()
            length = runs.field("length").to_numpy()
            doc = np.repeat(of_doc, length)
            at = np.repeat(runs.field("at").to_numpy() - np.cumsum(length) + length, length) + np.arange(len(doc))
            starts = of_text[doc] + at
            content = hashes.of(starts, starts + window)
            columns = [part.column("id").take(pa.array(doc)), pa.array(at, pa.int32()), pa.array(content.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "at", "content"])

    own = paths.groupBy("id").agg(F.collect_list(F.struct("at", "length")).alias("paths"))
    return docs.join(own, "id").mapInArrow(cut, "id long, at int, content long")


def _earlier(pieces: DataFrame, keys: list[str], length: str) -> DataFrame:
    """Pieces that a document with a smaller id has too, with the first place of their content."""
    first = (
        pieces.groupBy(*keys)
        .agg(F.min(F.struct("id", "at")).alias("source"), F.max("id").alias("last"))
        .where("source.id < last")
        .drop("last")
    )
    return pieces.join(first, keys).where("source.id < id").selectExpr("id", "at", f"{length} as length", "source.id as source", "source.at as source_at")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of words that an earlier document has too, not yet verified.

    ``docs`` has columns ``id`` and ``text``.  Columns: ``id``, ``at`` (first
    word), ``n`` (words), ``source``, ``source_at``.
    """
    paths = stored(_read_paths(docs, window), "paths")
    anchors = (
        paths.groupBy("anchor")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), (F.min("path") != F.max("path")).alias("branches"))
        .where("first < last")
    )
    shared = stored(paths.join(anchors.select("anchor", "branches"), "anchor"), "shared-paths")
    whole = _earlier(shared, ["anchor", "path"], "length")
    branching = shared.where("branches")
    firsts = branching.groupBy("anchor", "path").agg(F.min("id").alias("id"))
    opened = stored(_open_paths(docs, branching.join(firsts, ["anchor", "path", "id"], "left_semi"), window), "windows")
    pieces = whole.unionByName(_earlier(opened, ["content"], "1"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                runs = batch.column("pieces")[i].values
                at, length, source, from_at = (runs.field(k).to_numpy().astype(np.int64) for k in range(4))
                order = np.lexsort((at, at - from_at, source))
                at, length, source, shift = at[order], length[order], source[order], (at - from_at)[order]
                follows = (source[1:] == source[:-1]) & (shift[1:] == shift[:-1]) & (at[1:] == at[:-1] + length[:-1])
                heads = np.flatnonzero(np.append(True, ~follows))
                tails = np.append(heads[1:], len(at)) - 1
                n = at[tails] + length[tails] - at[heads] + window - 1
                ids = batch.column("id").take(pa.array(np.full(len(heads), i)))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (at[heads], n, source[heads], at[heads] - shift[heads]))], ["id", "at", "n", "source", "source_at"])

    listed = pieces.groupBy("id").agg(F.collect_list(F.struct("at", "length", "source", "source_at")).alias("pieces"))
    return listed.mapInArrow(join, "id long, at long, n long, source long, source_at long")


def _digest(text_words: list[bytes], at: int, n: int) -> bytes:
    return hashlib.blake2b(b" ".join(text_words[at : at + n]), digest_size=16).digest()


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove every word covered by ``window`` words that also stand in a document with a smaller id.

    Windows are judged on the input, not on what is left of it, and a passage
    that repeats inside one document only stays.  Words are compared as they
    are.  Returns ``id_col``, ``n_words``, ``n_removed``, ``kept_text`` (the
    kept words joined by a space).  A NULL text has no words.  Rows with a NULL
    id come after all others and are returned as they are.  Rows that share an
    id count as one document for the comparison.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = rows.where("id is not null")
    spans = stored(repeated_spans(known, window), "spans")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = []
            for row in part.to_pylist():
                own = (row["text"] or "").encode().split()
                out += [{"source": row["id"], "source_at": s["source_at"], "n": s["n"], "digest": _digest(own, s["source_at"], s["n"])} for s in row["spans"]]
            yield pa.RecordBatch.from_pylist(out, pa.schema([("source", pa.int64()), ("source_at", pa.int64()), ("n", pa.int64()), ("digest", pa.binary())]))

    places = spans.select("source", "source_at", "n").distinct().groupBy(F.col("source").alias("id")).agg(F.collect_list(F.struct("source_at", "n")).alias("spans"))
    digests = known.join(places, "id").mapInArrow(read, "source long, source_at long, n long, digest binary").distinct()
    to_remove = spans.join(digests, ["source", "source_at", "n"]).groupBy("id").agg(F.collect_list(F.struct("at", "n", "digest")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            removed, counts, texts = [], [], []
            for text, found in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("spans").to_pylist(), strict=True):
                own = (text or b"").split()
                counts.append(len(own))
                if found:
                    keep = np.ones(len(own), bool)
                    for s in found:
                        if _digest(own, s["at"], s["n"]) == s["digest"]:
                            keep[s["at"] : s["at"] + s["n"]] = False
                    own = [own[i] for i in np.flatnonzero(keep).tolist()]
                removed.append(counts[-1] - len(own))
                texts.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    return rows.join(to_remove, "id", "left").mapInArrow(remove, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
