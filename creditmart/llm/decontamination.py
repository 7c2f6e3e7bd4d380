"""Benchmark passages that leaked into documents, also when slightly changed.

A window of a document is compared with the items that have as many words:

1. Every window is taken that has as many shingles of items as the similarity
   needs, in whatever order they stand.
2. Windows and items get a SimHash of their shingles.  Cut into ``RADIUS + 1``
   blocks, two fingerprints at most ``RADIUS`` bits apart agree in one block at
   least, so an equality join on blocks finds every such pair.
3. A candidate counts if the shingles, weighted by how often they come, are
   similar enough.

Everything is a DataFrame expression; windows with the same words are looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored

SHINGLE = 5
SIMILARITY = 0.8
#: At similarity 0.8 fingerprints differ in 9 of 64 bits on average, with a deviation below 3.
RADIUS = 23
BITS = 64
#: Shingles of items that one pass over the documents looks for.
ITEM_SHINGLES = 100_000


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; words are separated by white space, in lower case."""

    def hashes(found: Column) -> Column:
        runs = F.transform(found, lambda w, i: F.xxhash64(w, *(F.get(found, i + k) for k in range(1, SHINGLE))))
        return F.slice(runs, F.lit(1), F.greatest(F.size(found) - (SHINGLE - 1), F.lit(0)))

    found = F.filter(F.split(F.lower(text), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    return F.transform(F.array(found), hashes)[0]  # as a lambda's argument the text is split only once


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit as in more than half of the shingles."""

    def bit(b: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda h: F.getbit(h, b) == 1))
        return F.when(2 * ones > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), lambda all_bits, b: all_bits.bitwiseOR(bit(b)))


def _blocks(bits: Column) -> Column:
    """The fingerprint's blocks as (number, value)."""
    cuts = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    value = [F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return F.array(*(F.struct(F.lit(i).alias("block"), v.alias("value")) for i, v in enumerate(value)))


def _indexed(rows: DataFrame, name: str) -> DataFrame:
    """A row for each block of the fingerprint of ``shingles``."""
    rows = rows.withColumn(f"{name}_bits", _fingerprint(F.col("shingles"))).withColumnRenamed("shingles", f"{name}_shingles")
    return rows.select("*", F.inline(_blocks(F.col(f"{name}_bits"))))


def _similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all shingles, each as often as it comes (weighted Jaccard)."""

    def times(one: Column, h: Column) -> Column:
        return F.size(F.filter(one, lambda x: x == h))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def _starts(places: Column, n: Column, total: Column) -> Column:
    """Starts of all windows that hold enough of ``places`` to be similar to an item of ``n`` shingles.

    ``places`` is sorted; ``total`` is the number of shingles in the document.
    """
    width = F.least(n, total)
    # Shared shingles over the rest of both reach SIMILARITY from here on; the small term is for rounding.
    enough = F.ceil((width + n) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6).cast("int")

    def from_first(first: Column, i: Column) -> Column:
        """Windows in which ``first`` is the first place."""
        last = F.get(places, i + enough - 1)
        low, high = F.greatest(F.get(places, i - 1) + 1, last - width + 1, F.lit(0)), F.least(first, total - width)
        return F.when(last.isNotNull() & (low <= high), F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    return F.flatten(F.transform(places, from_first))


def _windows(docs: DataFrame, items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Item-sized windows of documents with enough shingles of ``items``: ``id``, ``at``, ``n``, ``shingles``."""
    sized = items.select(F.size("shingles").alias("n"), F.explode("shingles").alias("hash")).distinct()
    # At most ITEM_SHINGLES rows.
    known = sized.select("n", "hash", F.xxhash64("hash", "n").alias("both")).collect()
    wanted, both, sizes = {x["hash"] for x in known}, {x["both"] for x in known}, sorted({x["n"] for x in known})
    own = docs.select(F.col(id_col).alias("id"), _shingles(F.col(text_col)).alias("all"))
    hits = F.filter(F.transform("all", lambda h, i: F.struct(i.alias("at"), h.alias("hash"))), lambda x: x["hash"].isin(wanted))

    def of_size(hits: Column, n: Column) -> Column:
        places = F.transform(F.filter(hits, lambda x: F.xxhash64(x["hash"], n).isin(both)), lambda x: x["at"])
        starts = F.transform(F.array(places), lambda p: _starts(p, n, F.size("all")))[0]
        return F.transform(starts, lambda at: F.struct(at.alias("at"), n.alias("n")))

    laid = F.transform(F.array(hits), lambda found: F.flatten(F.transform(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda n: of_size(found, n))))[0]
    laid = own.select("id", "all", F.explode(laid).alias("window")).select("id", "all", "window.*")
    return laid.select("id", "at", "n", F.slice("all", F.col("at") + 1, F.col("n")).alias("shingles"))


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the best matching window.

    Columns: ``id_col``, ``item_col``, ``word`` (where the window starts,
    from 0), ``similarity`` (0.8 to 1).  Of equally similar windows the first
    counts, before all others one with a shingle in its place.  Documents without a leak give no row.
    Items of fewer than five words are too short to tell and are ignored, as
    are NULL texts.  Items with the same text are all reported.  Rows that
    share an id count as one document; other columns aren't read.
    """
    items = benchmark.select(F.col(item_col).alias("item"), _shingles(F.col(item_text_col)).alias("shingles")).where(F.size("shingles") > 0)
    items = stored(items, "benchmark-items")
    total = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    parts = total // ITEM_SHINGLES + 1
    windows = None
    for part in range(parts):  # one for all but very large benchmarks
        some = _windows(docs, items.where(F.pmod(F.xxhash64("shingles"), F.lit(parts)) == part), id_col, text_col)
        windows = some if windows is None else windows.union(some)
    windows = stored(windows.withColumn("content", F.xxhash64("shingles")), "windows")
    different = _indexed(windows.groupBy("n", "content").agg(F.first("shingles").alias("shingles")), "window")
    index = _indexed(items.withColumn("n", F.size("shingles")), "item")
    near = F.bit_count(F.col("window_bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS
    pairs = different.join(index, ["n", "block", "value"]).where(near).dropDuplicates(["n", "content", "item"])
    in_place = F.exists(F.zip_with("window_shingles", "item_shingles", lambda a, b: a == b), lambda same: same)
    similarity = _similarity(F.col("window_shingles"), F.col("item_shingles"))
    matches = pairs.select("n", "content", "item", in_place.alias("in_place"), similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)
    found = windows.select("id", "at", "n", "content").join(matches, ["n", "content"])
    best = found.groupBy("id", "item").agg(F.max(F.struct("similarity", "in_place", (-F.col("at")).alias("before"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.before")).alias("word"), F.col("best.similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a NULL id stay."""
    leaks = leaked_items(docs, benchmark, id_col, **columns).select(F.col(id_col).alias("_leaked")).distinct()
    return docs.join(leaks, docs[id_col] == leaks["_leaked"], "left_anti")
