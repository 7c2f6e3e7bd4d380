"""Periodic runs, token alignment and shards, held against plain Python over small rows, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creditmart.llm import periodic_runs, sharding, token_alignment
from creditmart.llm.recent import Recent
from creditmart.sources.stores import new_workspace

#: Made-up texts: no words, odd white space, letters of several bytes, special tokens written out, a piece's own space sign.
ODD_TEXTS = [None, "", " \t\n ", "a", "a\xa0 b  c\r\nd\te ", "漢字 𓀀😀 naïve  Ωmega", "<|endoftext|> </s> <unk> <0x41>", "under▁score", "the the the", "x" * 3000]


def documents(spark, texts):
    """With repeated and NULL ids, and extra columns named like the operators' own."""
    rows = [(None if i == 3 else i - i % 2 if i < 3 else i, t, "clash", 7, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, slot int, pairs string, row int")


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    out = []
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, x in enumerate(same):
            if x:
                continue
            run = words[start : i + q]
            smaller = any(run[r:] == run[:-r] for r in range(1, q))
            if len(run) >= max(6, 4 * q) and not smaller:
                out.append((start, len(run), q))
            start = i + 1
    return sorted(out, key=lambda x: (x[0], x[2]))


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, "z " * 20_000]
    for _ in range(300):
        words = []
        for _ in range(rng.randint(1, 5)):
            period = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 12))
            words += (period * rng.randint(1, 8))[: rng.randint(1, 70)]
        texts.append("\n".join(words))
    docs = documents(spark, texts)
    got = Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in periodic_runs.find_runs(docs).collect())
    want = Counter()
    for row in docs.collect():
        words = (row["text"] or "").replace("\xa0", "_").split() if row["row"] != 4 else re.findall("[^ \t\n\r]+", row["text"])
        found = [(0, 20_000, 1)] if len(words) == 20_000 else plain_runs(words)
        again = {i for start, length, q in found for i in range(start + q, start + length)}
        want[row["doc_id"], tuple(found), " ".join(x for i, x in enumerate(words) if i not in again)] += 1
    assert got == want


@pytest.mark.parametrize("sent_pairs", [0, 1_000_000])
def test_aligned_tokens_equal_brute_force(spark, tokenizers_dir, monkeypatch, sent_pairs):
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent_pairs)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 200)  # several blocks, whose counts must add up
    first, second = f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model"
    rng = random.Random(6)
    texts = ODD_TEXTS + [" ".join(rng.choices(["the", "thé", "them,", "themes", "(the", "12", "字", "\n"], k=rng.randint(1, 30))) for _ in range(60)]
    docs = documents(spark, texts)
    got = Counter(tuple(r) for r in token_alignment.align_tokens(docs, first, second).collect())

    a_side, b_side = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a_side.encode_special_tokens = True
    letters = token_alignment._byte_letters()

    def ends(tokens: list[bytes]) -> list[int]:
        return [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]

    rows, held = [], Counter()
    for row in docs.collect():
        a, b = a_side.encode(" " + (row["text"] or ""), add_special_tokens=False).ids, b_side.encode(row["text"] or "")
        a_bytes = [bytes(letters[x] for x in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b_side.id_to_piece, b)]
        if not row["text"] or b"".join(b_bytes) != b"".join(a_bytes):
            rows.append((row["doc_id"], [], [], [], ""))
            continue
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        links = [(x, y) for x, i, p in zip(a, a_ends, a_bytes) for y, j, q in zip(b, b_ends, b_bytes) if i - len(p) < j and j - len(q) < i]
        groups, before = [], 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, at) if before < e <= cut) for ids, at in ((a, a_ends), (b, b_ends))))
            before = cut
        rows.append((row["doc_id"], a, b, links, ";".join(groups)))
        held.update(set(links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    want = Counter((i, len(a), len(b), g.count(";") + bool(g), len(k), sum(held[x] == best[x[0]] for x in k), sum(held[x] for x in k), g) for i, a, b, k, g in rows)
    assert got == want and sum(not r[4] for r in rows) >= 3


def test_shards_keep_all_rows_and_number_them(spark):
    docs, path = documents(spark, ODD_TEXTS * 30), new_workspace(spark, "shards")
    sharding.write_shards(docs, path, [1, 0, 2, 1])
    got = sharding.read_shards(spark, path, docs.schema)
    assert got.columns == ["doc_id", "text", "id", "pairs", "row", "shard", "slot"]
    rows = got.collect()
    assert Counter((r["doc_id"], r["text"], r["row"]) for r in rows) == Counter((r["doc_id"], r["text"], r["row"]) for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and 1 not in slots
    by_key = {(r["doc_id"], r["text"] if r["doc_id"] is None else None): r["shard"] for r in rows}
    assert all(by_key[r["doc_id"], r["text"] if r["doc_id"] is None else None] == r["shard"] for r in rows)


def test_weights_hold_and_a_new_shard_takes_only_its_own(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'text' as text")
    weights = [1.0, 2.0, 0.5, 1.5]
    sizes = {r["shard"]: r["count"] for r in docs.groupBy(sharding.shard_of(docs["doc_id"], weights).alias("shard")).count().collect()}
    assert all(abs(sizes[i] - 4000 * w) < 300 for i, w in enumerate(weights))
    moved = sharding.moved_records(docs, weights, [*weights, 1.0]).collect()
    assert {r["to_shard"] for r in moved} == {4} and abs(len(moved) - 20_000 / 6) < 300
    with pytest.raises(ValueError, match="weights"):
        sharding.shard_of(docs["doc_id"], [0, 0])


def test_empty_tables(spark, tokenizers_dir):
    empty, path = documents(spark, ODD_TEXTS).where("row < 0"), new_workspace(spark, "shards")
    assert periodic_runs.find_runs(empty).count() == 0
    assert token_alignment.align_tokens(empty, f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model").count() == 0
    sharding.write_shards(empty, path, [1, 1])
    assert sharding.read_shards(spark, path, empty.schema).count() == 0


def test_stored_blocks_are_read_a_few_at_a_time(spark, tokenizers_dir, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 2000)
    paths, store = [], token_alignment.stored
    monkeypatch.setattr(token_alignment, "stored", lambda df, *a, **options: paths.append(store(df, *a, **options)) or paths[-1])
    texts = [" ".join(f"w{i * j % 97}" for j in range(400)) for i in range(60)]
    token_alignment.align_tokens(documents(spark, texts).coalesce(1), f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model")
    files = [pq.ParquetFile(x.removeprefix("file://")).metadata for x in paths[0].inputFiles()]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) > 20 and max(groups) <= 8


def test_only_words_out_of_use_are_forgotten():
    asked = []
    lengths = Recent(lambda words: asked.extend(words) or list(map(len, words)), least=3)
    for word in ("a", "bb", "ccc", "a", "dddd", "a", "eeeee", "a", "bb"):
        assert lengths([word]) == [len(word)]
    assert asked.count("a") == 1 and len(lengths.now) + len(lengths.before) <= 8
