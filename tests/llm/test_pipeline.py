"""The pipeline from documents to token shards over a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, target string, copies int, _size int"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in ("ka", "lo", "mi", "su", "te") for b in ("n", "r", "st", "x", "p")], k=n))


@pytest.fixture()
def data_dir(spark, scratch):
    leaked = prose(999, 40)
    labelled = [(i, prose(i, 40) + (" vile rotten scum" if i % 2 else ""), i % 2) for i in range(100, 160)]
    rows = [(i, text, "a") for i, text, _ in labelled]
    rows += [(1, prose(1, 60), "b"), (2, prose(1, 60), "b"), (3, f"{prose(3, 20)} {leaked} {prose(4, 9)}", "b"), (None, prose(5, 50), None), (None, prose(6, 50), "b"), (7, prose(7, 50), "b"), (7, prose(8, 50), "b"), (8, None, "b"), (9, "", None)]
    docs = spark.createDataFrame([(i, t, None, s, None, "clash", 3, 1) for i, t, s in rows], COLUMNS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, y) for i, _, y in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_drops_what_it_should_and_nothing_else(spark, data_dir, tokenizers_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def kept(name, docs):
        out = stages[name](spark, docs, data_dir)
        assert out.columns == docs.columns
        return spark.createDataFrame(out.collect(), docs.schema)

    clean = kept("toxicity", docs)
    assert {r["doc_id"] for r in clean.collect()} == {r["doc_id"] for r in docs.collect()} - set(range(101, 160, 2))
    single = kept("near_duplicates", clean)
    ids = [r["doc_id"] for r in single.collect()]
    assert single.count() == clean.count() - 2 and 2 not in ids and 9 not in ids  # a copy, and one of two without words
    assert ids.count(None) == 2 and ids.count(7) == 2
    free = kept("decontamination", single)
    assert {r["doc_id"] for r in single.collect()} - {r["doc_id"] for r in free.collect()} == {3}
    mixed = kept("source_mix", free)
    assert {r["text"] for r in mixed.collect()} <= {r["text"] for r in free.collect()} and mixed.count() > free.count()
    assert stages["token_shards"](spark, mixed, data_dir).count() == mixed.count()


def test_an_empty_corpus_gives_an_empty_result(spark, data_dir, scratch, tokenizers_dir):
    empty = f"{scratch}/empty"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
