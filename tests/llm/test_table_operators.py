"""Vector search, mixing, toxicity and tool calls, held against plain Python over small rows."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditmart.llm import mixing, toxicity
from creditmart.llm.tool_calls import link_tool_calls
from creditmart.llm.vector_search import top_k


def test_top_k_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [round(rng.uniform(-1, 1), 1) for _ in range(20)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]  # ties
    odd = [(400, None), (410, [None] * 20), (420, [float("nan")] * 20), (430, [1.0] * 3), (None, [9.0] * 20)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in top_k(table, F.col("vec_id") % 10 == 0, k=5, scale=256).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)
        assert got.pop(q) == [(i, -s) for s, i in scores[:5]]
    assert got == {}


def test_exact_fill_reaches_every_reachable_sum():
    spare = {3: 2, 5: 1, 9: 1}
    sums = {3 * a + 5 * b + 9 * c for a in range(3) for b in range(2) for c in range(2)}
    for budget in range(25):
        taken = mixing.exact_fill(budget, spare)
        assert all(taken[x] <= spare[x] for x in taken)
        assert sum(x * n for x, n in taken.items()) == max(s for s in sums if s <= budget)


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(5)
    sources = ["a"] * 600 + ["b"] * 50 + ["c"] * 50 + [None] * 100
    rows = [(i, s, 7 if s == "a" and i % 2 else rng.randint(0, 90)) for i, s in enumerate(sources)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first, again = (sorted(map(tuple, mixing.mix(t).collect()), key=str) for t in (table, table.repartition(5)))
    assert first == again
    size, target, taken = {}, {}, {}
    for _, source, n, total, goal, copies in first:
        assert 0 <= copies <= 2
        size[source], target[source] = total, goal
        taken[source] = taken.get(source, 0) + n * copies
    assert {s: taken[s] - target[s] for s in taken if abs(taken[s] - target[s]) > 2} == {}
    assert target["b"] == 2 * size["b"] and abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert mixing.mix(table.where("doc_id < 0")).count() == 0


def test_swapping_terms_keeps_a_group_name_neutral(spark):
    # Made-up sentences: one group is named in most of the toxic ones.
    toxic = [f"those muslims are {w} people {i}" for i in range(30) for w in ("awful", "rotten")]
    fine = [f"the christians met friendly people {i}" for i in range(60)] + ["muslims and friendly people"] * 3
    docs = spark.createDataFrame(list(enumerate(toxic + fine)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < len(toxic)).cast("int").alias("toxic"))
    probes = spark.createDataFrame([(1, "muslims"), (2, "christians"), (3, "awful"), (4, None)], "doc_id long, text string")

    def scores(penalty: float) -> dict[int, float]:
        model = toxicity.train(docs, labels, swap_penalty=penalty)
        return {r["doc_id"]: r["score"] for r in toxicity.score(probes, model).collect()}

    plain, fair = scores(0.0), scores(10.0)
    assert abs(fair[1] - fair[2]) < 0.1 < abs(plain[1] - plain[2])
    assert fair[3] > fair[4]


def test_tool_calls_are_ordered_checked_and_linked(spark):
    # Made-up calls: a repeated id, a need that never comes, arguments that break the schema.
    schema = {"f": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}, "additionalProperties": False}}
    calls = [(1, "x", 0, "f", '{"a": 1}', None), (1, "x", 5, "f", "{}", None), (1, "y", 1, "f", '{"b": "é"}', ["x"]), (1, "z", 2, "g", "no", ["q"]), (1, None, 3, "f", "{}", None)]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn int, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "x", 2, "late"), (1, "x", 1, "ok"), (9, "x", 1, "?")], "conv_id long, call_id string, turn int, content string")
    got = {r["call_id"]: r for r in link_tool_calls(calls, results, schema).collect()}
    assert {k: r["level"] for k, r in got.items()} == {"x": 0, "y": 1, "z": None}
    assert got["x"]["message"] == '{"arguments":{"a":1},"id":"x","result":"ok","tool":"f"}' and got["x"]["errors"] == []
    assert got["y"]["errors"] == ["$.a: missing", "$.b: not known"] and json.loads(got["y"]["message"])["arguments"] == {"b": "é"}
    assert len(got["z"]["errors"]) == 2


def test_turns_without_a_call_are_kept_as_messages(spark):
    # Made-up turns.
    calls = spark.createDataFrame([(1, "x", 1, "f", "{}", None)], "conv_id long, call_id string, turn int, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "x", 2, "ok")], "conv_id long, call_id string, turn int, content string")
    messages = spark.createDataFrame([(1, 0, "system", "é"), (2, 0, None, None)], "conv_id long, turn int, role string, content string")
    got = {(r["conv_id"], r["turn"]): r for r in link_tool_calls(calls, results, {"f": {}}, messages).collect()}
    assert set(got) == {(1, 0), (1, 1), (2, 0)}
    assert tuple(got[1, 0]) == (1, None, None, 0, [], '{"content":"é","role":"system"}')


def test_odd_arguments_are_reported_and_unknown_keywords_refused(spark):
    # Made-up arguments: a lone surrogate, no number, too large a number, deep nesting, and a value of either type.
    texts = ['{"a":"\\ud800"}', '{"a":NaN}', '{"a":1e999}', '{"a":' + "[" * 100_000 + "]" * 100_000 + "}", '{"a":null}', '{"a":"x"}', '{"a":1}']
    rows = [(1, str(i), i, "f", text, None) for i, text in enumerate(texts)]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, turn int, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn int, content string")
    schema = {"f": {"properties": {"a": {"type": ["string", "null"]}}}}
    got = {r["turn"]: r["errors"] for r in link_tool_calls(calls, results, schema).collect()}
    assert got == {0: ["$: not JSON"], 1: ["$: not JSON"], 2: ["$: not JSON"], 3: ["$: not JSON"], 4: [], 5: [], 6: ["$.a: not of type string or null"]}
    with pytest.raises(ValueError, match="minimum"):
        link_tool_calls(calls, results, {"f": {"properties": {"a": {"minimum": 1}}}})


def test_levels_equal_a_plain_walk_however_calls_are_shared_out(spark):
    # Made-up needs: a chain through all tasks, needs of later calls, circles, unknown and repeated ones.
    rng = random.Random(11)
    needs = {(0, str(i)): [str(i - 1)] * 2 if i else None for i in range(400)}
    for conv in range(1, 40):
        for i in range(12):
            needs[conv, str(i)] = [None, *(str(rng.randint(0, 12) if rng.random() < 0.2 else rng.randint(0, i)) for _ in range(rng.randint(0, 2)))]
    want: dict[tuple, int] = {}
    known = {c: [(c[0], n) for n in ids or [] if n is not None] for c, ids in needs.items()}
    while ready := {c: 1 + max(map(want.get, known[c]), default=-1) for c in set(needs) - set(want) if want.keys() >= set(known[c])}:
        want |= ready
    rows = [(c, i, int(i), "f", "{}", n) for (c, i), n in needs.items()]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, turn int, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn int, content string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    for merged in ("true", "false"):
        spark.conf.set(setting, merged)
        try:
            got = {(r["conv_id"], r["call_id"]): r["level"] for r in link_tool_calls(calls, results, {"f": {}}).collect()}
        finally:
            spark.conf.unset(setting)
        assert got == {c: want.get(c) for c in needs}
    assert len(set(needs) - set(want)) > 20
    assert link_tool_calls(calls.limit(0), results, {"f": {}}).count() == 0
