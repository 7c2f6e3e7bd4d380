"""Words of Arrow text columns, cut without a Python loop over words.

A word is a run of characters other than space and U+0009 to U+000D.  Each
function handles a whole batch at once; callers pass slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``size`` bytes a slice, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and the last ends; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.empty(0, np.uint8)
    return data, starts - starts[0]


def binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """An Arrow array of the pieces of ``data`` that begin at ``starts``."""
    ends = np.append(starts, len(data)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def _word_starts(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: whether it belongs to a word, and whether it begins one."""
    inside = (data != 32) & ((data - np.uint8(9)) > 4)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = texts[:-1][np.diff(texts) > 0]
    first[heads] = inside[heads]
    return inside, first


def words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words in a row, and the index of each text's first word (one more entry at the end).

    ``lower`` turns A-Z into a-z and leaves other letters.
    """
    data, bounds = raw(texts)
    inside, first = _word_starts(data, bounds)
    of_text = np.searchsorted(np.flatnonzero(first), bounds)
    data, first = data[inside], first[inside]
    if lower:
        data = np.where((data - np.uint8(65)) < 26, data | np.uint8(32), data)
    return binary(data, np.flatnonzero(first)), of_text


def chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut after each word: every chunk is white space, then a word.

    Chunks joined give the texts again; white space that ends a text is a
    chunk of its own.  Also returns the index of each text's first chunk.
    """
    data, bounds = raw(texts)
    inside, _ = _word_starts(data, bounds)
    begins = ~inside
    begins[1:] &= inside[:-1]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    return binary(data, starts), np.searchsorted(starts, bounds)
