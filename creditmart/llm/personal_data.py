"""Personal data in texts: fixed patterns, and identifiers found by the words around them.

What the fixed patterns find is the seed.  Words that stand next to several
different seeds of a kind, and hardly ever next to identifiers of another kind or
form, become a pattern; what else stands there is taken for an
identifier of that kind and can lead to new patterns in the next round, until a
round finds nothing new.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored
from .text import slices

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
#: No pattern gives back characters it took, and none but the one for e-mail addresses can start inside
#: a row of its own characters, so that very long rows are read once.
PATTERNS = {
    "email": re.compile(rf"{_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_NEXT_EMAIL = re.compile(rf"(?<!{_LOCAL}){PATTERNS['email'].pattern}")
#: What may be an identifier: something at something, or six digits and more.
CANDIDATE = re.compile(r"(?<![^\s<(\"'])[^\s@<>(\"']++@[^\s@<>]*\w|(?<![\w.])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){5,}(?!\w)")
#: Different known identifiers that a pattern needs, and their least share of them and all that speaks
#: against it: identifiers of another kind, and values whose form the kind doesn't allow.
SUPPORT = 3
CONFIDENCE = 0.8
_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_MENTION = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("seed", pa.int32()), ("fits", pa.list_(pa.int32())), ("contexts", pa.list_(pa.string()))]
)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return sum(doubled) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in found.split(".")))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[re.Match]:
    """Addresses from left to right; one can start right behind another, otherwise only where a row of its characters does."""
    found = _NEXT_EMAIL.search(text)
    while found:
        yield found
        found = PATTERNS["email"].match(text, found.end()) or _NEXT_EMAIL.search(text, found.end())


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(number of the kind, start, end) of all that the fixed patterns find, by kind, then start."""
    out = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        found = _emails(text) if kind == "email" else pattern.finditer(text)
        out += [(number, *m.span()) for m in found if _holds(kind, m[0])]
    return out


def _fits(value: str) -> list[int]:
    """Kinds that a candidate's form allows."""
    if "@" in value:
        return [KINDS.index("email")]
    digits = sum(x.isdigit() for x in value)
    forms = {"ip": value.count(".") == 3 and digits <= 12, "card": 13 <= digits <= 19, "phone": 7 <= digits <= 15}
    return [KINDS.index(k) for k, fits in forms.items() if fits]


def _mentions(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds and candidates with the words around them."""
    taken = bytearray(len(text))
    for _, a, b in base:
        taken[a:b] = b"\1" * (b - a)
    places = [(a, b, kind) for kind, a, b in base]
    places += [(*m.span(), None) for m in CANDIDATE.finditer(text) if taken.find(1, *m.span()) < 0]
    out = []
    for a, b, kind in places:
        left, right = text[max(0, a - 80) : a].lower().split()[-2:], text[b : b + 40].lower().split()[:1]
        contexts = [" ".join(left) + " _"] if len(left) == 2 else []
        if left and right:
            contexts.append(f"{left[-1]} _ {right[0]}")
        out.append({"start": a, "end": b, "value": text[a:b], "seed": kind, "fits": _fits(text[a:b]), "contexts": contexts})
    return out


def _discovered(mentions: DataFrame) -> DataFrame:
    """Values that high-confidence patterns add: ``value``, ``kind``."""
    places = stored(mentions.select("value", "fits", F.explode("contexts").alias("context")).distinct(), "contexts")
    known = stored(mentions.where("seed is not null").select("value", F.col("seed").alias("kind")).distinct(), "identifiers")
    # A value has one kind at most, so each row of a context is another value.
    counts = [F.count_if(F.col("kind") == k).alias(f"n{k}") for k in range(len(KINDS))]
    counts += [F.count_if(F.col("kind").isNull() & F.array_contains("fits", F.lit(k))).alias(f"open{k}") for k in range(len(KINDS))]
    by_kind = [F.struct(F.lit(k).alias("kind"), F.col(f"n{k}").alias("n"), F.col(f"open{k}").alias("open")) for k in range(len(KINDS))]
    added = None
    while True:  # ends, as every round but the last adds values
        links = places.join(known, "value", "left").select("context", "fits", "kind")
        patterns = links.groupBy("context").agg(F.count("*").alias("all"), *counts).select("context", "all", F.inline(F.array(*by_kind))).where(F.col("n") >= SUPPORT)
        patterns = patterns.withColumn("confidence", F.col("n") / (F.col("all") - F.col("open"))).where(F.col("confidence") >= CONFIDENCE)
        fresh = places.join(known, "value", "left_anti").join(patterns, "context").where(F.array_contains("fits", F.col("kind")))
        fresh = fresh.groupBy("value").agg(F.max_by("kind", F.struct("confidence", "n", -F.col("kind"))).alias("kind"))
        fresh = stored(fresh.select("value", "kind"), "discovered")
        if fresh.isEmpty():
            break
        added = fresh if added is None else added.union(fresh)
        known = known.union(fresh)
    return mentions.sparkSession.createDataFrame([], "value string, kind int") if added is None else added


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(name, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every text.

    Columns: ``id_col``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and
    ``base`` of what the fixed patterns find; ``spans`` of that and what the
    learned patterns add.  Both list kind:start:end in code points, end
    exclusive, by kind, then start.  A NULL text is empty.  Ids may be NULL or
    repeat, other columns aren't read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            base, mentions = [], []
            for text in part.column("text").to_pylist():
                own = base_spans(text or "")
                base.append([dict(zip(("kind", "start", "end"), x, strict=True)) for x in own])
                mentions.append(_mentions(text or "", own))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("row"), pa.array(base, pa.list_(_SPAN)), pa.array(mentions, pa.list_(_MENTION))], ["id", "row", "base", "mentions"])

    span = "array<struct<kind: int, start: int, end: int>>"
    mention = "array<struct<start: int, end: int, value: string, seed: int, fits: array<int>, contexts: array<string>>>"
    found = stored(rows.mapInArrow(read, f"id {kind}, row long, base {span}, mentions {mention}"), "mentions")
    values = _discovered(found.select(F.inline("mentions")))
    own = found.where(F.exists("mentions", lambda x: x["seed"].isNull())).select("row", F.inline("mentions")).where("seed is null")
    more = own.join(values, "value").groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    everything = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(span))))
    found_kinds = F.transform("base", lambda x: x["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(found_kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.join(more, "row", "left").select(F.col("id").alias(id_col), *counts, _listed(F.col("base")).alias("base"), _listed(everything).alias("spans"))
