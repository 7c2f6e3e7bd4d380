"""Finds periodic runs in texts: stretches in which the same words come again and again.

A run of period q is a stretch of words in which words q apart are identical.
Where it is at least four periods long, its words q apart agree over three
periods or more, which gives the length of the seeds: periods from 2^j to
2^(j+1)-1 are searched with seeds of 3 * 2^j words.  A seed that is at least
one and a half periods long comes back exactly one period later and not
before, so each occurrence is paired with the next one only.  Seeds of one lag
extend each other: what its lag has covered already isn't extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import binary, raw, slices, words

#: A run is at least this many words and this many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
SEED = LEAST_PERIODS - 1

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_DDL = "struct<start: bigint, length: bigint, period: bigint>"


def _named(*keys: np.ndarray) -> np.ndarray:
    """A number for each different combination of the keys."""
    out = keys[0]
    for key in keys[1:]:
        out = np.unique(out * (int(key.max(initial=0)) + 1) + key, return_inverse=True)[1]
    return out


def runs(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs, by start, then period.

    ``word`` numbers the words, ``text`` the texts that they stand in; both
    are in order.  No run crosses from one text to the next.
    """
    found = [np.zeros((0, 3), np.int64)]
    own = _named(text, word)  # equal for equal words of one text only
    at = np.arange(len(own) - SEED + 1) if len(own) >= SEED else np.zeros(0, np.int64)
    seed = _named(own[at], own[at + 1], own[at + 2]) if len(at) else at
    least = 1
    while len(at):
        order = np.argsort(seed, kind="stable")
        again = np.flatnonzero(seed[order[1:]] == seed[order[:-1]])
        here, next_one = at[order[again]], at[order[again + 1]]
        lag = next_one - here
        fits = (lag >= least) & (lag < 2 * least)
        here, lag = here[fits], lag[fits]
        by_lag = np.lexsort((here, lag))
        here, lag = here[by_lag], lag[by_lag]
        # A seed that begins behind what its lag has covered opens a new stretch; any other only prolongs one.
        opens = np.ones(len(here), bool)
        opens[1:] = (lag[1:] != lag[:-1]) | (here[1:] > here[:-1] + SEED * least)
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(here)) - 1 if len(first) else first
        length = here[last] - here[first] + SEED * least + lag[first]
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * lag[first])
        found.append(np.column_stack([here[first], length, lag[first]])[long])
        # Only seeds that come again can be part of longer ones that do.
        repeated = np.zeros(len(own), np.int64) - 1
        several = np.union1d(order[again], order[again + 1])
        repeated[at[several]] = seed[several]
        at = at[several]
        at = at[at + SEED * least < len(own)]
        at = at[repeated[at + SEED * least] >= 0]
        seed = _named(repeated[at], repeated[at + SEED * least]) if len(at) else at
        least *= 2
    out = np.concatenate(found)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All runs of every text, and the text without their repetitions.

    Columns: ``id_col``; ``runs``, each with its ``start`` (word number from
    0), ``length`` and ``period`` in words, by start, then period;
    ``collapsed``, the words left when every run keeps its first period only,
    joined by single spaces.  A NULL or empty text has no runs and collapses
    to an empty one.  A text of any length is searched whole, and equal texts
    have equal runs.  Ids may be NULL or repeat; other columns aren't read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            pieces, of_text = words(part.column("text"))
            text = np.repeat(np.arange(part.num_rows), np.diff(of_text))
            found = runs(pieces.dictionary_encode().indices.to_numpy().astype(np.int64), text)
            # Words that stand in a run behind its first period: more runs have begun there than ended.
            inside = np.zeros(len(pieces) + 1, np.int64)
            np.add.at(inside, found[:, 0] + found[:, 2], 1)
            np.add.at(inside, found[:, 0] + found[:, 1], -1)
            kept = np.cumsum(inside)[:-1] == 0
            ends = np.append(0, np.cumsum(kept))[of_text]
            owner = text[found[:, 0]]
            starts = found[:, 0] - of_text[owner]
            of_runs = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(of_runs), pa.StructArray.from_arrays([pa.array(starts), pa.array(found[:, 1]), pa.array(found[:, 2])], fields=list(_RUN)))
            yield pa.RecordBatch.from_arrays([part.column("id"), lists, _joined(pieces.filter(pa.array(kept)), ends)], ["id", "runs", "collapsed"])

    return rows.mapInArrow(search, f"id {kind}, runs array<{_RUN_DDL}>, collapsed string").withColumnRenamed("id", id_col)


def _joined(pieces: pa.Array, ends: np.ndarray) -> pa.Array:
    """The words of each text joined by spaces; text i has those from ``ends[i]`` to ``ends[i + 1]``."""
    data, starts = raw(pieces)
    # One space behind every word; the last one of each text is left out below.
    spaced = np.full(len(data) + len(pieces), 32, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(len(pieces)), np.diff(starts))] = data
    bounds = (starts + np.arange(len(pieces) + 1))[ends]
    last = bounds[1:][np.diff(ends) > 0] - 1
    keep = np.ones(len(spaced), bool)
    keep[last] = False
    return binary(spaced[keep], (bounds - np.append(0, np.cumsum(np.diff(ends) > 0)))[:-1]).cast(pa.large_string()).cast(pa.string())
