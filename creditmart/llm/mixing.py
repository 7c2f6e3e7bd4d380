"""Mixing sources to target weights, to the word.

Each source gets a word budget.  Whole passes over the source use up most of
it; the rest is a subset-sum problem over document lengths, solved on a
histogram of lengths instead of on documents.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2


def word_count(text: Column) -> Column:
    """Number of words (runs of characters other than space and U+0009 to U+000D); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def exact_fill(budget: int, spare: dict[int, int]) -> dict[int, int]:
    """How many documents of each length to take so that their lengths come closest to ``budget`` from below.

    ``spare`` has the number of documents by length.  Bounded knapsack: bit s
    of a reach is set when some choice adds up to s; counts are split into
    powers of two, and the search ends as soon as the budget itself is reached.
    """
    steps, reach, full = [], 1, (1 << (budget + 1)) - 1
    for length in sorted((x for x in spare if 0 < x <= budget), reverse=True):
        left, some = min(spare[length], budget // length), 1
        while left and not reach >> budget & 1:
            some = min(some, left)
            steps.append((reach, length, some))
            reach |= reach << (some * length) & full
            left, some = left - some, some * 2
    total, taken = reach.bit_length() - 1, {}
    for before, length, some in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + some
            total -= some * length
    return taken


def _quotas(lengths: pd.DataFrame) -> pd.DataFrame:
    """Per length of one source: documents that get one copy more than the others."""
    lengths = lengths.sort_values("size", ignore_index=True)
    total, target = int(lengths["source_size"][0]), float(lengths["target"][0])
    base = min(MOST_COPIES, math.floor(target / total)) if total else 0
    rest = round(target - base * total) if base < MOST_COPIES else 0
    size, n = lengths["size"].to_numpy(), lengths["n"].to_numpy()
    share = n * (rest / total if total else 0.0)
    extra = share.astype(int)
    left = rest - int((extra * size).sum())
    room = 4 * int(size.max())  # left to the exact fill, which needs some choice
    for i in (extra - share).argsort(kind="stable"):  # one more where rounding down took most
        if extra[i] < n[i] and size[i] and left - size[i] >= room:
            extra[i] += 1
            left -= int(size[i])
    found = exact_fill(max(left, 0), dict(zip(size.tolist(), (n - extra).tolist(), strict=True)))
    lengths["base"], lengths["extra"] = base, extra + lengths["size"].map(found).fillna(0).astype(int)
    return lengths[["group", "size", "base", "extra"]]


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """Adds ``target`` to a table of sources (``group``, ``source_size``), in the order of ``group``.

    Sources share ``share`` times all words by weight.  None gets more than
    ``MOST_COPIES`` times its own size; what that leaves goes to the others by weight.
    """
    everything = Window.partitionBy()  # a row for each source
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(everything.orderBy("group")) - 1, F.lit(len(weights))) + 1)
    cap = F.col("source_size") * float(MOST_COPIES)
    by_need = everything.orderBy(F.col("cap") / F.col("weight"), "group")
    rows = sizes.withColumn("weight", weight).withColumn("cap", cap)
    before = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * share - before) / open_weight)
    # Sources fill up in this order; the first that doesn't sets the level for all after it.
    rows = rows.withColumn("level", F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")))
    level = F.first("level", ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return rows.select("group", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    seed: int = 42,
) -> DataFrame:
    """Decide how often the mix takes each row: ``docs`` with ``source_size``, ``target`` and ``copies`` (0 to 2).

    ``size_col`` holds a row's size in words.  Sources in code-point order,
    NULL last, weigh ``weights``, repeating; see ``source_targets`` for their
    budgets.  Within a source every length is taken in proportion; which
    documents of a length get the extra copy is decided by a seeded hash of
    the id, so reruns agree.  A row without words costs nothing and is
    taken with its length group.  Repeated rows count one by one.  A column
    of ``docs`` that is called like one of the three added gives way to it.
    """
    group = F.struct(F.col(source_col).isNull().alias("none"), F.coalesce(source_col, F.lit("")).alias("name"))
    # A length group can hold very many equal documents: it is ranked in up to 1024 parts by the hash.
    order = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = docs.select(F.struct("*").alias("row"), group.alias("group"), F.col(size_col).alias("size"), F.col(id_col).alias("id"), order.alias("order"))
    rows = rows.withColumn("part", F.shiftright("order", 54))
    parts = rows.groupBy("group", "size", "part").agg(F.count("*").alias("n"))
    lengths = parts.groupBy("group", "size").agg(F.sum("n").alias("n"))
    sources = source_targets(lengths.groupBy("group").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, share)
    lengths = lengths.join(sources, "group")
    schema = "group struct<none: boolean, name: string>, size long, base long, extra long"
    plan = lengths.select(F.to_json("group").alias("key"), "group", "size", "n", "source_size", "target")
    quotas = plan.groupBy("key").applyInPandas(lambda x: _quotas(x), schema)
    earlier = Window.partitionBy("group", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(quotas, ["group", "size"]).join(sources, "group")
    rank = F.row_number().over(Window.partitionBy("group", "size", "part").orderBy("order", "id"))
    ranked = rows.withColumn("rank", rank).join(parts.drop("n"), ["group", "size", "part"])
    copies = F.col("base") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")
    kept = [F.col("row").getField(x).alias(x) for x in docs.columns if x.lower() not in ("source_size", "target", "copies")]
    return ranked.select(*kept, "source_size", "target", copies.alias("copies"))
