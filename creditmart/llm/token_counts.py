"""Token counts of whole texts without encoding them word by word.

For most words the answer is known beforehand: every vocabulary entry that is a
whole word is encoded once on its own, and those that come out as one token
form a table.  A word cut into pre-tokens then counts one for each pre-token in
the table, and only the remaining pre-tokens are merged by the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .text import slices, words

#: Words a Python worker remembers before it starts anew.
REMEMBERED = 1_000_000
#: How the tokenizer cuts lower-case text into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"


def _tokenizer(path: str) -> tuple[Tokenizer, frozenset[str]]:
    """The tokenizer, and the pre-tokens that it encodes as one token."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    tokenizer = Tokenizer.from_file(path)
    entries = [x.removesuffix(WORD_END) for x in tokenizer.get_vocab(with_added_tokens=False) if x.endswith(WORD_END)]
    plain = [x for x in entries if x.isascii() and PRE_TOKEN.fullmatch(x) and x == x.lower()]
    found = tokenizer.encode_batch_fast(plain, add_special_tokens=False)
    return tokenizer, frozenset(x for x, ids in zip(plain, found, strict=True) if len(ids) == 1)


class Counter:
    """Counts the tokens of texts for a tokenizer that drops white space."""

    def __init__(self, path: str):
        self.tokenizer, self.single = _tokenizer(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[bytes]) -> None:
        """Count new words: known pre-tokens directly, the others by merging them."""
        merge: dict[str, list[bytes]] = {}
        for word in new:
            text = word.decode()
            if not text.isascii() and not text.isalpha() or any(x in text for x in self.special):
                self.known[word] = 0  # normalisation may change how it is cut: the whole word is encoded
                merge.setdefault(text, []).append(word)
                continue
            parts = PRE_TOKEN.findall(text.lower()) if text.isascii() else [text]
            self.known[word] = sum(x in self.single for x in parts)
            for part in parts:
                if part not in self.single:
                    merge.setdefault(part, []).append(word)
        rest = list(merge)
        for part, n in zip(rest, self._encoded(rest), strict=True):
            for word in merge[part]:
                self.known[word] += n

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces, of_text = words(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([x for x in distinct if x not in self.known])
        each = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        totals = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum(each[coded.indices.to_numpy()], out=totals[1:])
        return totals[of_text[1:]] - totals[of_text[:-1]]


@cache
def counter_of(path: str) -> Counter:
    """The worker's counter: what it learns in one task serves the next."""
    return Counter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every text in bytes and tokens, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is a file of the tokenizers library whose tokenizer drops
    white space, present on every machine; counts equal its own.  Special
    tokens written out in a text count as the tokenizer reads them, and none are added.
    Returns ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit``; a NULL text
    is empty and has 0 of both.  Ids may be NULL or repeat; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(tokenizer)
        for part in slices(batches):
            sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
            tokens = pa.array(counter.count(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("id"), sizes, tokens, pc.greater(tokens, limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_col)
