"""Exact top-k search by inner product over integer vectors, column by column.

Candidates are stored in blocks with one row per dimension.  For a query, the
score of every candidate is summed over ``STEP`` dimensions at a time; what the
rest can still add is at most the product of the two remaining norms, so
candidates that can't reach the k-th best score any more are dropped and the
next dimensions are read for the survivors only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STEP = 8
BLOCK = 4096
QUERY_BLOCK = 256
#: Up to this size sums of products are exact in 64-bit floats.
EXACT = 1 << 53


def _blocks(vectors: DataFrame, rows: int, id_col: str, vector_col: str) -> DataFrame:
    """Blocks of up to ``rows`` vectors of the same length: ``dims``, ``ids``, ``columns`` (dimension by dimension)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("dims", pa.int32()), ("ids", pa.binary()), ("columns", pa.binary())])
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(dims: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*waiting.pop(dims), strict=True))
            return pa.RecordBatch.from_pylist([{"dims": dims, "ids": ids.tobytes(), "columns": np.ascontiguousarray(values.T).tobytes()}], schema)

        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                lengths = batch.column("vector").value_lengths().to_numpy()
                for dims in np.unique(lengths).tolist():
                    own = batch.filter(pa.array(lengths == dims))
                    values = own.column("vector").flatten().to_numpy().reshape(own.num_rows, dims)
                    if sum(len(x[0]) for x in waiting.get(dims, [])) + own.num_rows > rows:
                        yield block(dims)
                    waiting.setdefault(dims, []).append((own.column("id").to_numpy(), values))
        for dims in list(waiting):
            yield block(dims)

    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).mapInArrow(pack, "dims int, ids binary, columns binary")


def _best(query: np.ndarray, own_id: int, ids: np.ndarray, columns: np.ndarray, tails: np.ndarray, k: int, floor: int | None) -> list[tuple[int, int]]:
    """The k best (score, -id) among a block's candidates that score ``floor`` or more."""
    left = np.flatnonzero(ids != own_id)
    scores = np.zeros(len(left), columns.dtype)
    rest = np.sqrt((query[::-1].astype(float) ** 2).cumsum()[::-1])
    for at in range(0, len(query), STEP):
        step = slice(at, at + STEP)
        scores = scores + query[step] @ (columns[step] if len(left) == len(ids) else columns[step][:, left])
        if at + STEP >= len(query) or len(left) <= k:
            continue
        slack = rest[at + STEP] * tails[at // STEP + 1][left] * (1 + 1e-9) + 1e-6
        bar = np.partition(scores - slack, len(left) - k)[len(left) - k]
        bar = max(bar, floor) if floor is not None else bar
        stays = scores + slack >= bar
        left, scores = left[stays], scores[stays]
    if len(left) > k:
        bar = np.partition(scores, len(left) - k)[len(left) - k]
        left, scores = left[scores >= bar], scores[scores >= bar]
    return heapq.nlargest(k, zip(scores.astype(np.int64).tolist(), (-ids[left]).tolist(), strict=True))


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``queries`` selects.

    ``vector_col`` holds arrays of numbers x, compared as floor(``scale`` * x);
    scores are exact as long as they fit 64-bit integers.  Returns ``query_id``, ``rank`` (from 1),
    ``id_col``, ``score``; ties go to the smaller id.  A row isn't its own
    candidate.  Vectors that are NULL, empty, or hold a NULL, infinite or
    non-numeric component take no part, nor do rows with a NULL id or vectors
    of another length than the query.  With fewer than ``k`` candidates all are returned.

    Query blocks meet candidate blocks by an equality join on a lane: each
    candidate block lies in one lane, each query block is copied to every lane.
    """
    number = F.col(vector_col).cast("array<double>")
    fine = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & fine)
    whole = whole.select(F.col(id_col), F.transform(number, lambda x: F.floor(x * scale)).cast("array<double>").alias(vector_col), queries.alias("asks"))
    lanes = max(vectors.sparkSession.sparkContext.defaultParallelism, 1)
    candidates = _blocks(whole, BLOCK, id_col, vector_col).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    asked = _blocks(whole.where("asks").coalesce(lanes), QUERY_BLOCK, id_col, vector_col)
    asked = asked.select("dims", F.col("ids").alias("query_ids"), F.col("columns").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["query_id", "id", "score"]
        same: bytes | None = None
        best: dict[int, list[tuple[int, int]]] = {}

        def found() -> pa.RecordBatch:
            rows = [(q, -i, score) for q, own in best.items() for score, i in own]
            return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], names)

        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                if row["query_ids"] != same:
                    yield found()
                    same, best = row["query_ids"], {}
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                columns, asks = (np.frombuffer(row[c], float).reshape(row["dims"], -1) for c in ("columns", "queries"))
                if np.abs(columns).max() * np.abs(asks).max() * row["dims"] >= EXACT:
                    columns, asks = columns.astype(np.int64), asks.astype(np.int64)
                squares = np.add.reduceat(columns.astype(float) ** 2, np.arange(0, row["dims"], STEP), axis=0)
                tails = np.sqrt(squares[::-1].cumsum(axis=0)[::-1])
                for j, query_id in enumerate(query_ids.tolist()):
                    have = best.get(query_id, [])
                    floor = have[-1][0] if len(have) == k else None
                    more = _best(asks[:, j], query_id, ids, columns, tails, k, floor)
                    best[query_id] = heapq.nlargest(k, have + more)
        yield found()

    pairs = candidates.join(asked, ["lane", "dims"]).select("dims", "ids", "columns", "query_ids", "queries")
    scored = pairs.mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
