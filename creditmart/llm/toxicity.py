"""A toxicity classifier that doesn't react to who a text is about.

A logistic regression over words and word beginnings.  Training swaps identity
terms in the labelled texts for others of the same kind and penalises any
change of the score, so that a group's name alone doesn't make a text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .recent import Recent
from .text import slices, words

#: Terms that can stand for each other, by kind.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("women", "men"),
    ("woman", "man"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "autistic"),
    ("old", "young"),
)
IDENTITY = {term: kind for kind in IDENTITY_TERMS for term in kind}
#: Letters of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6)
TRAINING_DOCS = 20_000
FEATURES = 4_000
TRIMMED = ".,;:!?\"'()[]{}<>*_-|"
#: Words a Python worker remembers at least, once it has seen as many.
REMEMBERED = 100_000
NONE: frozenset[str] = frozenset()


def features(word: str) -> tuple[str, ...]:
    """A word's features: itself, and its beginnings unless it is an identity term."""
    word = word.lower().strip(TRIMMED)
    if word in IDENTITY:
        return (f"={word}",)
    return (f"={word}", *(f"{word[:n]}~" for n in BEGINNINGS if len(word) >= n)) if word else ()


@dataclass
class Model:
    """Weights by feature, and the score of a text without any of them (as log-odds)."""

    weights: dict[str, float]
    bias: float

    @cached_property
    def known(self) -> Recent[bytes, frozenset[str]]:
        """The features of words that have a weight."""
        return Recent(lambda new: [frozenset(x for x in features(w.decode()) if x in self.weights) or NONE for w in new], REMEMBERED)

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Each feature counts once a text."""
        pieces, of_text = words(texts)
        coded = pieces.dictionary_encode()
        of_word = self.known(coded.dictionary.to_pylist())
        used = np.fromiter(map(bool, of_word), bool, len(of_word))
        codes = coded.indices.to_numpy()
        places = np.flatnonzero(used[codes]) if len(codes) else codes
        found: dict[int, set[str]] = {}
        for text, code in zip((np.searchsorted(of_text, places, side="right") - 1).tolist(), codes[places].tolist(), strict=True):
            found.setdefault(text, set()).update(of_word[code])
        scores = np.full(len(texts), self.bias)
        for text, own in found.items():
            scores[text] += sum(self.weights[x] for x in sorted(own))
        return scores


def swapped(terms: set[str]) -> set[str]:
    """Identity terms after each gave way to the next of its kind."""
    return {kind[(kind.index(x) + 1) % len(kind)] for x in terms for kind in [IDENTITY[x]]}


def fit(texts: pa.ListArray, labels: np.ndarray, swap_penalty: float = 10.0, shrink: float = 1e-5, rounds: int = 400) -> Model:
    """Logistic regression on the different features of each text, with the squared score change under ``swapped`` as a penalty.

    ``swap_penalty`` 0 gives plain logistic regression.  Without any labelled text the model scores 0.5 throughout.
    """
    if not len(texts):
        return Model({}, 0.0)
    coded = texts.flatten().dictionary_encode()
    column = coded.indices.to_numpy()
    row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy()))
    number = {x: i for i, x in enumerate(coded.dictionary.to_pylist())}
    names = {i: x[1:] for x, i in number.items() if x[0] == "=" and x[1:] in IDENTITY}
    terms: dict[int, set[str]] = {}
    for place in np.flatnonzero(np.isin(column, list(names))).tolist():
        terms.setdefault(int(row[place]), set()).add(names[int(column[place])])
    # All that a swap doesn't touch cancels out of the change, so only the terms lost and gained are summed.
    moved = [[(i, number.setdefault(f"={x}", len(number))) for i, own in terms.items() for x in sorted(change(own, swapped(own)))] for change in (set.difference, lambda a, b: b - a)]
    (lost_row, lost), (gained_row, gained) = (np.array(x, np.int64).reshape(-1, 2).T for x in moved)
    n, w = len(texts), np.zeros(len(number) + 1)
    rate = np.clip(labels.mean(), 1 / (n + 2), 1 - 1 / (n + 2))
    w[-1] = np.log(rate / (1 - rate))
    speed = np.full(len(w), 1e-8)
    momentum = np.zeros(len(w))
    for step in range(1, rounds + 1):
        score = np.bincount(row, w[column], n) + w[-1]
        change = np.bincount(lost_row, w[lost], n) - np.bincount(gained_row, w[gained], n)
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / n
        pull = 2 * swap_penalty * change / n
        slope = shrink * w
        slope[-1] = error.sum()
        slope[:-1] += np.bincount(column, error[row], len(number))
        slope[:-1] += np.bincount(lost, pull[lost_row], len(number)) - np.bincount(gained, pull[gained_row], len(number))
        momentum = 0.9 * momentum + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        w -= 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return Model({x: float(w[i]) for x, i in number.items()}, float(w[-1]))


def train(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = TRAINING_DOCS, **how) -> Model:
    """Fit a model on up to ``sample`` labelled documents, chosen by a hash of the id.

    Of their features the ``FEATURES`` most tied to either label are used, and
    all identity terms.  Rows with a NULL id or label are left out; a repeated id counts once.
    """
    chosen = labelled.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    chosen = chosen.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            pieces, of_text = words(part.column("text"))
            coded = pieces.dictionary_encode()
            of_word, codes = [features(x.decode()) for x in coded.dictionary.to_pylist()], coded.indices.to_numpy()
            own = [sorted({x for code in set(codes[a:b].tolist()) for x in of_word[code]}) for a, b in pairwise(of_text.tolist())]
            yield pa.RecordBatch.from_arrays([part.column("id").cast(pa.int64()), part.column("label"), pa.array(own, pa.list_(pa.string()))], ["id", "label", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fit in one task: the sample is bounded. The weight without a feature is the bias."""
        whole = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("label", pa.int32()), ("features", pa.list_(pa.string()))])).combine_chunks()
        own = whole["features"].combine_chunks()
        model = fit(own, whole["label"].to_numpy().astype(float), **how)
        weights = [*model.weights.items(), (None, model.bias)]
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in weights], pa.string()), pa.array([w for _, w in weights], pa.float64())], ["feature", "weight"])

    # For the same reason it can be sent to every executor.
    rows = texts.join(F.broadcast(chosen), "id").mapInArrow(cut, "id long, label int, features array<string>").persist()
    try:
        total = rows.agg(F.count("*").alias("n"), F.avg("label").alias("rate")).first()
        if not total["n"]:
            return Model({}, 0.0)
        n, rate = F.count("*"), float(np.clip(total["rate"], 1e-6, 1 - 1e-6))
        tie = F.abs(F.sum("label") - n * rate) / F.sqrt(n * rate * (1 - rate))
        tied = rows.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(n.alias("n"), tie.alias("tie"))
        best = {x["feature"] for x in tied.where("n >= 3 and tie >= 4").orderBy(F.desc("tie"), "feature").limit(FEATURES).collect()}
        best |= {f"={x}" for x in IDENTITY}
        useful = pa.array(sorted(best))

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch.column("features")
                own, ends = lists.flatten(), lists.offsets.to_numpy()
                fits = pc.is_in(own, value_set=useful)
                places = np.append(0, np.cumsum(fits.to_numpy(zero_copy_only=False))).astype(np.int32)
                kept = pa.ListArray.from_arrays(pa.array(places[ends - ends[0]]), own.filter(fits))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), kept], ["id", "label", "features"])

        bounded = rows.mapInArrow(keep, rows.schema).repartition(1).sortWithinPartitions("id")
        fitted = bounded.mapInArrow(learn, "feature string, weight double").collect()
    finally:
        rows.unpersist()
    weights = {x["feature"]: x["weight"] for x in fitted}
    return Model(weights, weights.pop(None, 0.0))


def score(docs: DataFrame, model: Model, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every text: ``id_col``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on).

    A NULL or empty text gets the score of a text without known features.
    Ids may be NULL or repeat; other columns aren't read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            odds = np.clip(model.log_odds(part.column("text")), -700, 700)
            scores = 1 / (1 + np.exp(-odds))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    return rows.mapInArrow(rate, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs``, with all columns, without the rows whose text scores ``threshold`` or more."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            odds = np.clip(model.log_odds(part.column(text_col)), -700, 700)
            yield part.filter(pa.array(1 / (1 + np.exp(-odds)) < threshold))

    return docs.mapInArrow(clean, docs.schema)
