"""Tool calls of conversations, linked to their results and written as canonical JSON."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}

_KEYWORDS = {"type", "enum", "required", "properties", "additionalProperties", "items", "title", "description", "default"}


def check_schema(schema: dict) -> None:
    """Raise an error for a keyword that ``schema_errors`` doesn't know, so that none is ignored."""
    if unknown := sorted(set(schema) - _KEYWORDS):
        raise ValueError(f"schema keywords not supported: {', '.join(unknown)}")
    for part in [*schema.get("properties", {}).values(), *([schema["items"]] if "items" in schema else [])]:
        check_schema(part)


def _is(value: object, kind: str) -> bool:
    return isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def schema_errors(value: object, schema: dict, at: str = "$") -> list[str]:
    """What is wrong with a JSON value by type, enum, required, properties, additionalProperties and items."""
    kind = schema.get("type")
    kinds = [kind] if isinstance(kind, str) else kind or []
    if kinds and not any(_is(value, x) for x in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    found = [] if "enum" not in schema or value in schema["enum"] else [f"{at}: not an allowed value"]
    if isinstance(value, dict):
        own = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in own:
                found += schema_errors(value[k], own[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{k}: not known")
    if isinstance(value, list) and "items" in schema:
        found += [e for i, x in enumerate(value) for e in schema_errors(x, schema["items"], f"{at}[{i}]")]
    return found


def canonical(value: object) -> str:
    """JSON with sorted keys and no white space between tokens."""
    return json.dumps(value, sort_keys=True, ensure_ascii=False, separators=(",", ":"), allow_nan=False)


def parsed(text: str | None) -> object:
    """The value of a JSON text, by default an empty object; a ValueError if it can't be written as canonical JSON."""
    try:
        value = json.loads(text or "{}")
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def _set_levels(calls: list[dict]) -> None:
    """Among calls of one conversation, empty the needs of those that can run, and set their level."""
    waiting, unmet = defaultdict(list), {}
    for call in calls:
        unmet[call["call_id"]] = len(call["needs"])
        for need in call["needs"]:
            waiting[need].append(call)
    ready = [call for call in calls if not call["needs"]]
    while ready:
        done = ready.pop()
        done["needs"] = []
        for call in waiting.pop(done["call_id"], []):
            call["level"] = max(call["level"], done["level"] + 1)
            unmet[call["call_id"]] -= 1
            if not unmet[call["call_id"]]:
                ready.append(call)


def _order_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set levels in one task's share of the calls, which come conversation by conversation."""
    schema: list[pa.Schema] = []

    def rows() -> Iterator[dict]:
        for batch in batches:
            schema[:] = [batch.schema]
            yield from batch.to_pylist()

    full: list[dict] = []
    for _, conversation in groupby(rows(), itemgetter("conv_id")):
        calls = list(conversation)
        _set_levels(calls)
        full += calls
        if len(full) >= 10_000:
            yield pa.RecordBatch.from_pylist(full, schema[0])
            full = []
    if full:
        yield pa.RecordBatch.from_pylist(full, schema[0])


def _levels(calls: DataFrame) -> DataFrame:
    """``level`` of each call that can run: 0 without needs, else one above its highest need.

    Tasks share the calls out in order of conversation and turn, so that a very
    long conversation lies in many of them.  Each pass places all calls whose
    needs are in the same task; only those that wait for a call of another
    task go on to the next pass, with the levels found so far.
    """
    key = ["conv_id", "call_id"]
    needs = F.array_distinct(F.array_compact(F.coalesce("needs", F.array().cast("array<string>"))))
    left = calls.select(*key, "turn", needs.alias("needs"), F.lit(0).alias("level"))
    levels = None
    while True:
        order = ["conv_id", "turn", "call_id"]
        shares = left.repartitionByRange(*order).sortWithinPartitions(*order)
        placed = stored(shares.mapInArrow(_order_share, left.schema), "levels")
        found = placed.where("size(needs) = 0").select(*key, "level")
        levels = found if levels is None else levels.union(found)
        if found.isEmpty() or placed.where("size(needs) > 0").isEmpty():
            return levels
        waits = placed.where("size(needs) > 0").select(*key, "turn", "level", F.explode("needs").alias("need"))
        met = found.select("conv_id", F.col("call_id").alias("need"), (F.col("level") + 1).alias("above"))
        unmet = F.collect_list(F.when(F.col("above").isNull(), F.col("need"))).alias("needs")
        level = F.max(F.greatest("level", "above")).alias("level")
        left = stored(waits.join(met, ["conv_id", "need"], "left").groupBy(*key, "turn").agg(unmet, level).select(left.columns), "waiting")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict], messages: DataFrame | None = None) -> DataFrame:
    """One row per tool call, with its result, its place in the order of calls, and its JSON.

    ``calls``: ``conv_id``, ``call_id``, ``turn``, ``tool``, ``arguments``
    (JSON text), ``needs`` (ids of calls of the conversation that must come first).
    ``results``: ``conv_id``, ``call_id``, ``turn``, ``content``.  Other
    columns are ignored.  Returns ``conv_id``, ``call_id``, ``level``, ``turn``,
    ``errors`` and ``message``.  Ordered by level, then turn, every call follows
    what it needs; a call that waits for itself or for an unknown call has no level.

    If an id repeats, its first call and its first result by turn count.
    Calls with a NULL id and results without a call are left out; a call
    without a result has ``null`` for it.  Arguments that aren't JSON are
    kept as text, and ``errors`` says so, as for anything that the tool's schema forbids.

    ``messages`` (``conv_id``, ``turn``, ``role``, ``content``) are the turns that
    are neither call nor result.  Each is a row too, without ``call_id`` and ``level``.
    """
    key = ["conv_id", "call_id"]
    known = calls.where("conv_id is not null and call_id is not null")
    first = F.min(F.struct("turn", "tool", "arguments", "needs")).alias("call")
    known = stored(known.groupBy(*key).agg(first).select(*key, "call.*"), "calls")
    answers = results.groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("answer")).select(*key, F.col("answer.content").alias("content"))
    linked = known.join(answers, key, "left").join(_levels(known), key, "left")

    linked = linked.withColumn("role", F.lit(None).cast("string"))
    if messages is not None:
        linked = linked.unionByName(messages.select("conv_id", "turn", "role", "content"), allowMissingColumns=True)

    for schema in schemas.values():
        check_schema(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, written = [], []
            for row in batch.to_pylist():
                if row["call_id"] is None:
                    errors.append([])
                    written.append(canonical({"role": row["role"], "content": row["content"]}))
                    continue
                found = [] if row["level"] is not None else ["order: a needed call never comes"]
                try:
                    arguments = parsed(row["arguments"])
                    schema = schemas.get(row["tool"])
                    found += ["tool: not known"] if schema is None else schema_errors(arguments, schema)
                except ValueError:
                    arguments = row["arguments"]
                    found.append("$: not JSON")
                errors.append(found)
                written.append(canonical({"id": row["call_id"], "tool": row["tool"], "arguments": arguments, "result": row["content"]}))
            kept = [batch.column(c) for c in ("conv_id", "call_id", "level", "turn")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(errors, pa.list_(pa.string())), pa.array(written, pa.string())], ["conv_id", "call_id", "level", "turn", "errors", "message"])

    kinds = ", ".join(f"{c} {linked.schema[c].dataType.simpleString()}" for c in ("conv_id", "call_id", "level", "turn"))
    return linked.mapInArrow(write, f"{kinds}, errors array<string>, message string")
