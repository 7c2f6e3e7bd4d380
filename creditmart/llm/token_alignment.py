"""Aligns the tokens of two tokenizers over the same texts and counts which ids go together.

Both tokenizers read a text with a space before it.  Where a token of each ends
at the same byte, the text is cut into groups; within a group, two tokens are
linked if they share a byte.  The spans that the tokenizers report are exact
for whole characters only: tokens that split a character are placed by their
decoded bytes.

Words repeat, so each block of texts encodes its different words once.  Ids are
counted over the whole corpus by Spark, which gets one row for each pair of ids
and block, however often the block has it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from .recent import Recent
from .stored import stored
from .text import binary, chunks, raw, slices
from .token_shards import OTHER_SPACE

BLOCK_BYTES = 2 << 20
#: Words are encoded together up to this many bytes.
ENCODED_BYTES = 1 << 14
SPACE_PIECE = "▁"
FRONT = " a"
#: Words a Python worker remembers at least, once it has seen as many.
REMEMBERED = 200_000
#: Of a word: its tokens by the first and by the second tokenizer, its groups, its links (``first id << 32 | second id``),
#: and its groups as text, each with a semicolon behind it.
type Aligned = tuple[int, int, int, bytes, bytes | None]
#: A word whose tokens don't give its bytes.
UNALIGNED: Aligned = (0, 0, 0, b"", None)

#: A block of texts: the words of each text by number, and of each different word what is known of it.
_BLOCK = {
    "words": pa.binary(), "word_ends": pa.binary(), "tokens": pa.binary(), "groups": pa.binary(), "group_ends": pa.binary(),
    "links": pa.binary(), "link_ends": pa.binary(), "pairs": pa.list_(pa.int64()), "pair_docs": pa.list_(pa.int64()),
}
_BLOCK_DDL = ", ".join(f"{name} {'array<bigint>' if pa.types.is_list(kind) else 'binary'}" for name, kind in _BLOCK.items())
#: Up to this many pairs of ids, each worker gets the counts of all of them; beyond, each block gets those of its own pairs.
SENT_PAIRS = 2_000_000
COUNTS = ("n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _decoded_piece(piece: str) -> bytes:
    """Bytes of a piece: <0xHH> is a byte, and U+2581 a space."""
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace(SPACE_PIECE, " ").encode()


def byte_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end, from the bytes of the characters they touch and their own decoded sizes.

    A token whose span isn't as long as its bytes shares a character with its
    neighbours; it ends where the decoded bytes of such a row of tokens say.
    """
    split = ends - starts != sizes
    if not split.any():
        return ends
    before = np.cumsum(sizes) - sizes
    heads = split.copy()
    heads[1:] &= ~split[:-1]
    head = np.maximum.accumulate(np.where(heads, np.arange(len(split)), 0))
    return np.where(split, starts[head] + before + sizes - before[head], ends)


class Aligner:
    """Encodes words with both tokenizers and aligns their tokens."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True
        letters, vocabulary = _byte_letters(), self.first.get_vocab(with_added_tokens=True)
        decoded = {i: bytes(letters[x] for x in token) if all(x in letters for x in token) else token.encode() for token, i in vocabulary.items()}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_of = [pa.array([decoded.get(i, b"") for i in range(max(decoded) + 1)], pa.large_binary()), pa.array(map(_decoded_piece, pieces), pa.large_binary())]
        self.sizes_of = [pc.binary_length(x).to_numpy() for x in self.bytes_of]
        # A text is cut before white space only if no piece joins it to what stands before it.
        joined = {x for x in "\t\n\x0b\x0c\r" if any(x in piece[1:] for piece in pieces)}
        self.uncut = f"{OTHER_SPACE}|[{''.join(joined)}]" if joined else OTHER_SPACE
        self.words = Recent(self._learn, REMEMBERED)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts' words, each with the white space before it, and the index of each text's first word."""
        odd = pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False)
        pieces, of_text = chunks(texts)
        if not odd.any():
            return pieces, of_text
        data, starts = raw(pieces)
        keep = np.ones(len(pieces), bool)  # an odd text stays in one piece
        for text in np.flatnonzero(odd).tolist():
            keep[of_text[text] + 1 : of_text[text + 1]] = False
        return binary(data, starts[:-1][keep]), np.append(0, np.cumsum(keep))[of_text]

    def _spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers over ``text``, which starts with a space, and the byte that each token ends at."""
        a = self.first.encode(text, add_special_tokens=False)
        a_ids, spans = a.ids, a.offsets
        at = np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2)
        if not text.isascii():  # offsets count characters
            code = np.frombuffer(text.encode("utf-32-le"), "<u4")
            at = np.append(0, np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)))[at]
        pieces = self.second.encode(text[1:], return_type="proto").pieces
        b = np.array([x.id for x in pieces], np.int64)
        b_to = np.array([x.end for x in pieces], np.int64) + 1  # the second tokenizer adds the first space itself
        a = np.array(a_ids, np.int64)
        return a, byte_ends(at[:, 0], at[:, 1], self.sizes_of[0][a]), b, byte_ends(np.append(0, b_to[:-1]), b_to, self.sizes_of[1][b])

    def _align(self, text: str, bounds: np.ndarray) -> list[Aligned] | None:
        """The words of ``text`` that stand between the given bytes; None if the tokens' bytes aren't the text."""
        a, a_ends, b, b_ends = self._spans(text)
        whole = text.encode()
        for table, ids in zip(self.bytes_of, (a, b), strict=True):
            if raw(table.take(pa.array(ids)))[0].tobytes() != whole:
                return None
        is_end = np.zeros(len(whole) + 1, np.int8)
        is_end[a_ends] = 1
        is_end[b_ends] += 2
        ends = np.flatnonzero(is_end)
        shared = is_end[ends] == 3
        # Two tokens overlap in each stretch between neighbouring ends, and in one stretch only.
        of_a, of_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links = a[of_a] << 32 | b[of_b]
        cuts = np.flatnonzero(shared)
        a_to, b_to = (of_a[cuts] + 1).tolist(), (of_b[cuts] + 1).tolist()
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        text_of = [
            f"{a_text[i] if j == i + 1 else ','.join(a_text[i:j])}|{b_text[k] if m == k + 1 else ','.join(b_text[k:m])};"
            for i, j, k, m in zip([0, *a_to], a_to, [0, *b_to], b_to)
        ]
        places = [np.searchsorted(x, bounds, side="right").tolist() for x in (a_ends, b_ends, ends, ends[cuts])]
        return [
            (a1 - a0, b1 - b0, g1 - g0, links[e0:e1].tobytes(), "".join(text_of[g0:g1]).encode())
            for (a0, b0, e0, g0), (a1, b1, e1, g1) in pairwise(zip(*places, strict=True))
        ]

    def _learn(self, distinct: list[bytes]) -> list[Aligned]:
        """Align words, many in one text."""
        out: list[Aligned] = [UNALIGNED] * len(distinct)
        batch: list[int] = []
        batches, size = [batch], 0
        for i, word in enumerate(distinct):
            if word.decode()[-1:].isspace():  # may be read in another way when more follows
                batches.insert(0, [i])
                continue
            if size > ENCODED_BYTES:
                batches.append(batch := [])
                size = 0
            batch.append(i)
            size += len(word)
        while batches:
            if not (batch := batches.pop()):
                continue
            own = [distinct[i] for i in batch]
            # A word in front lets every other one be read as inside a text.
            found = self._align(FRONT + b"".join(own).decode(), len(FRONT) + np.append(0, np.cumsum(list(map(len, own)))))
            if found:
                for i, x in zip(batch, found, strict=True):
                    out[i] = x
            elif len(batch) > 1:
                batches += [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
        return out


@cache
def aligner_of(first: str, second: str) -> Aligner:
    """The worker's tokenizers."""
    return Aligner(first, second)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on in as few bytes each as the largest needs; the first byte says how many."""
    width = np.min_scalar_type(int(numbers.max(initial=0))).itemsize
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def _ends(sizes: list[int] | np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(np.asarray(sizes, np.int64)))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, all in a row."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _block(aligner: Aligner, texts: pa.Array) -> dict:
    """Encode the different words of some texts, and count in how many of the texts each pair of ids is linked."""
    texts = pc.fill_null(texts, "")
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    pieces, of_text = aligner.cut(spaced)
    coded = pieces.dictionary_encode()
    word = coded.indices.to_numpy().astype(np.int64)
    found = aligner.words(coded.dictionary.to_pylist())
    text = np.repeat(np.arange(len(texts)), np.diff(of_text))
    bad = np.array([x[4] is None for x in found], bool)
    if bad.any():  # one such word leaves its text without tokens
        whole = ~np.isin(text, text[bad[word]])
        word, text = word[whole], text[whole]
    links, link_ends = np.frombuffer(b"".join(x[3] for x in found), np.int64), _ends([len(x[3]) // 8 for x in found])
    pairs, link = np.unique(links, return_inverse=True)
    once = np.unique(text * len(found) + word) if len(word) else word
    holder, own = np.divmod(once, max(len(found), 1))
    sizes = np.diff(link_ends)[own] if len(own) else own
    held = np.unique(np.repeat(holder, sizes) * len(pairs) + link[_ranges(link_ends[own], sizes)]) % max(len(pairs), 1)
    docs = np.bincount(held, minlength=len(pairs))
    return {
        "words": _packed(word), "word_ends": _packed(np.searchsorted(text, np.arange(len(texts) + 1))),
        "tokens": _packed(np.array([x[:3] for x in found], np.int64).ravel()), "groups": b"".join(x[4] or b"" for x in found), "group_ends": _packed(_ends([len(x[4] or b"") for x in found])),
        "links": _packed(link), "link_ends": _packed(link_ends), "pairs": pairs, "pair_docs": docs,
    }


def _results(block: dict, count: np.ndarray, is_best: np.ndarray) -> tuple[list[np.ndarray], pa.Array]:
    """The counts of each text of a block and its groups, from how many texts of the corpus hold each of its pairs."""
    word, of_text, tokens, link, link_ends, group_ends = (_unpacked(block[x]) for x in ("words", "word_ends", "tokens", "links", "link_ends", "group_ends"))
    tokens = tokens.reshape(-1, 3)
    by_word = [*tokens.T, np.diff(link_ends), *(np.diff(_ends(x[link])[link_ends]) for x in (is_best, count))]
    totals = [np.diff(_ends(x[word])[of_text]) for x in by_word]
    groups = binary(np.frombuffer(block["groups"], np.uint8), group_ends[:-1]).take(pa.array(word))
    data, starts = raw(groups)
    # The last group of a text has no semicolon behind it.
    full = np.diff(of_text) > 0
    keep = np.ones(len(data), bool)
    keep[starts[of_text[1:][full]] - 1] = False
    return totals, binary(data[keep], starts[of_text[:-1]] - _ends(full)[:-1]).cast(pa.large_string()).cast(pa.string())


def align_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every text by two tokenizers, and weigh the links by how common they are in the corpus.

    ``first`` is a byte-level tokenizer's file of the tokenizers library,
    ``second`` a sentencepiece model with byte fallback; both must be present
    on every machine.  Special tokens written out in a text are plain text.

    Columns: ``id_col``; ``n_first`` and ``n_second``, its tokens; ``n_groups``;
    ``n_links``, pairs of tokens that share a byte; ``n_best``, those whose pair
    of ids is linked in as many texts as any pair with the same first id;
    ``count_sum``, the number of such texts summed over the links; ``groups``,
    as ``a1,a2|b1;a3|b2,b3`` with ids in order.

    A text that is NULL or empty, or that some tokenizer doesn't give back byte
    for byte, has no tokens: all counts are 0 and its groups empty.  Texts of
    any length are aligned whole.  Ids may be NULL or repeat, and each row
    counts as a text of its own; other columns aren't read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    key = ["part", "block"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part = aligner_of(first, second), TaskContext.get().partitionId()
        for n, texts in enumerate(slices(batches, size=BLOCK_BYTES)):
            block = _block(aligner, texts.column("text"))
            ids = pa.ListArray.from_arrays(pa.array([0, texts.num_rows], pa.int32()), texts.column("id"))
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([n], pa.int32()), ids, *(pa.array([block[x]], t) for x, t in _BLOCK.items())], [*key, "ids", *_BLOCK])

    def finished(block: pa.RecordBatch, count: np.ndarray, is_best: np.ndarray) -> pa.RecordBatch:
        totals, groups = _results(block.drop_columns(["ids", "pairs", "pair_docs"]).to_pylist()[0], count, is_best)
        return pa.RecordBatch.from_arrays([block.column("ids").flatten(), *map(pa.array, totals), groups], ["id", *COUNTS, "groups"])

    # Small row groups, so that a task holds a few blocks at a time; by itself Parquet looks at their size after 100 rows only.
    encoded = rows.mapInArrow(encode, f"part int, block int, ids array<{kind}>, {_BLOCK_DDL}")
    blocks = stored(encoded, "aligned-blocks", **{"parquet.block.size": 4 * BLOCK_BYTES, "parquet.page.size.row.check.min": 1})
    own = blocks.select(*key, F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "own")).select(*key, "at", "own.pairs", "own.pair_docs")
    held = own.groupBy("pairs").agg(F.sum("pair_docs").alias("docs"))
    # A first id has at most as many pairs as the second tokenizer has ids.
    same_first = Window.partitionBy(F.shiftright("pairs", 32))
    held = stored(held.withColumn("best", (F.col("docs") == F.max("docs").over(same_first)).cast("int")), "linked-ids")
    result = f"id {kind}, {', '.join(f'{x} long' for x in COUNTS)}, groups string"
    if held.count() <= SENT_PAIRS:
        known = docs.sparkSession.sparkContext.broadcast([x.to_numpy() for x in held.orderBy("pairs").toArrow().columns])

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # What the worker remembers of words isn't needed any more.
            aligner_of.cache_clear()
            pa.default_memory_pool().release_unused()
            pairs, count, is_best = known.value
            for batch in batches:
                for i in range(batch.num_rows):
                    at = np.searchsorted(pairs, batch.column("pairs").slice(i, 1).flatten().to_numpy())
                    yield finished(batch.slice(i, 1), count[at], is_best[at])

        return blocks.mapInArrow(look_up, result).withColumnRenamed("id", id_col)

    def join(block: pa.Table, counted: pa.Table) -> pa.Table:
        own = counted.sort_by("at")
        return pa.Table.from_batches([finished(block.combine_chunks().to_batches()[0], own["docs"].to_numpy(), own["best"].to_numpy())])

    counted = own.join(held, "pairs").select(F.col("part").alias("in_part"), F.col("block").alias("in_block"), "at", "docs", "best")
    return blocks.groupBy(*key).cogroup(counted.groupBy("in_part", "in_block")).applyInArrow(join, result).withColumnRenamed("id", id_col)
