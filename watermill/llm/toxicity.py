"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

All thresholds between grades share one weight per feature: a text's sum of weights says how
severe it is, and the thresholds cut that line into grades.  Features are words and their
beginnings, so that inflected forms count too.  Only features that occur more often in toxic or
in harmless training texts than chance allows take part.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watermill.llm.texts import hashed_below, map_batches, small_batches, texts
from watermill.settings import materialize

# Words, and runs of exclamation or question marks.
WORD = regex.compile(r"\p{L}+|[!?]{2,}")
STEMS = (4, 5, 6)
# Labelled texts that the model is fitted on at most, picked by a hash of their id.
FIT_ROWS = 6_000
# Features kept at most, and how often one must occur.
FEATURES, LEAST_TEXTS = 1_000, 5
KNOWN_WORDS = 200_000


def word_features(word: str) -> list[str]:
    """A lower-case word and its beginnings, which end in ``*``."""
    return [word, *(word[:size] + "*" for size in STEMS if len(word) > size)]


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` by feature and ascending ``cuts``: P(grade > k) = logistic(score - cuts[k]).

    A text counts as toxic from the severity ``toxic_from`` on.
    """

    weights: dict[str, float]
    cuts: tuple[float, ...]
    toxic_from: float = 0.5

    def severity(self, scores: np.ndarray) -> np.ndarray:
        """The expected grade: the sum of the chances to exceed each threshold."""
        return (1 / (1 + np.exp(np.clip(np.asarray(self.cuts)[None, :] - scores[:, None], -50, 50)))).sum(axis=1)


class KnownWords(dict):
    """The feature numbers of each word, worked out when it is first seen."""

    def __init__(self, number: dict[str, int]) -> None:
        super().__init__()
        self._number = number

    def __missing__(self, word: str) -> list[int]:
        found = [self._number[f] for f in word_features(word) if f in self._number]
        if len(self) < KNOWN_WORDS:
            self[word] = found
        return found

    def count(self, text: str) -> Counter:
        """How often each feature occurs in a text."""
        found: Counter = Counter()
        for word in WORD.findall(text.lower()):
            if features := self[word]:
                found.update(features)
        return found


def labelled_texts(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                   fit_rows: int = FIT_ROWS) -> DataFrame:
    """Documents with their columns of ``labels`` (``key`` and a grade), for at most ``fit_rows`` labelled keys.

    The keys are picked by their hash among those that have a document with text.  Only keys are
    shuffled; the picked labels, ``fit_rows`` at most, are sent to the texts.
    """
    documents = documents.where(F.col(text).isNotNull())
    present = materialize(labels.dropna().join(documents.select(key), key, "left_semi"))
    picked = present.where(hashed_below(fit_rows, present.count(), key)).orderBy(F.xxhash64(key), *[c for c in labels.columns if c != key]).limit(fit_rows)
    return documents.select(key, text).join(F.broadcast(picked), key)


def fit_severity(df: DataFrame, grade: str = "grade", text: str = "text", key: str = "doc_id", fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit the model on texts with a grade: 0 for harmless, then ascending severity.

    At most ``fit_rows`` rows take part, picked by a hash of ``key``; rows without text or grade
    are left out.  Spark counts the features of this bounded sample; only those kept and their
    counts in each text reach the driver, which fits the weights.  With fewer than two grades no
    feature has a weight and no text is severe.
    """
    small_batches(df.sparkSession)
    sample = df.select(F.col(grade).cast("int").alias("grade"), F.col(text).alias("text"), key).dropna(subset=["grade", "text"])
    sample = sample.orderBy(F.xxhash64(key), F.xxhash64("text")).limit(fit_rows).select("grade", "text")
    sample = materialize(sample)  # read three times

    def count_kinds(batches):
        for batch in batches:
            grades, features = [], []
            for level, body in zip(batch.column("grade").to_pylist(), texts(batch, "text"), strict=True):
                own = {f for word in set(WORD.findall(body.lower())) for f in word_features(word)}
                features += own
                grades += [level] * len(own)
            yield pa.RecordBatch.from_pydict({"grade": pa.array(grades, pa.int32()), "feature": pa.array(features, pa.string())})

    sizes = {row[0]: row[1] for row in sample.groupBy("grade").count().collect()}
    toxic, harmless = sum(n for level, n in sizes.items() if level > 0), sum(n for level, n in sizes.items() if level <= 0)
    if not toxic or not harmless:
        return OrdinalModel({}, ())
    counts = (sample.mapInArrow(count_kinds, "grade int, feature string").groupBy("feature")
              .agg(F.count_if(F.col("grade") > 0).alias("t"), F.count_if(F.col("grade") <= 0).alias("h"))
              .where(F.col("t") + F.col("h") >= LEAST_TEXTS))
    # Log-odds between toxic and harmless texts, in standard errors.
    odds = F.log((F.col("t") + 0.5) / (toxic - F.col("t") + 0.5)) - F.log((F.col("h") + 0.5) / (harmless - F.col("h") + 0.5))
    spread = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("h") + 0.5))
    kept = counts.withColumn("z", odds / spread).where("abs(z) > 3").orderBy(F.desc(F.abs("z")), "feature").limit(FEATURES)
    leaning = {row.feature: row.z > 0 for row in kept.select("feature", "z").collect()}
    names = sorted(leaning)
    number = {name: i for i, name in enumerate(names)}

    def count_kept(batches):
        known = KnownWords(number)
        for batch in batches:
            found = pa.array([list(known.count(body).items()) for body in texts(batch, "text")], pa.map_(pa.int32(), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), found], ["grade", "found"])

    rows = sample.mapInArrow(count_kept, "grade int, found map<int,int>").collect()  # at most fit_rows x FEATURES numbers
    found = [features for _, features in rows]
    toxic_words = [sum(n for f, n in features.items() if leaning[names[f]]) for features in found]
    return fit(ascending_grades([row.grade for row in rows], toxic_words), found, names)


def ascending_grades(grades: list[int], toxic_words: list[int]) -> np.ndarray:
    """Grades numbered from 0 without gaps.

    Labels that only tell toxic from harmless texts become three grades: toxic texts with more
    toxic words than half of them have are the most severe.
    """
    levels, numbered = np.unique(np.maximum(grades, 0), return_inverse=True)
    if len(levels) == 2:
        words = np.array(toxic_words)
        numbered = numbered + ((numbered == 1) & (words > np.median(words[numbered == 1])))
    return numbered


def fit(grades: np.ndarray, rows: list[dict[int, int]], names: list[str], rounds: int = 400, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood with a weight penalty, by gradient steps of adapted size."""
    row = np.array([i for i, found in enumerate(rows) for _ in found], np.int64)
    column = np.array([f for found in rows for f in found], np.int64)
    value = np.log1p(np.array([n for found in rows for n in found.values()], float))
    above = (grades[:, None] > np.arange(grades.max())).astype(float)
    share = above.mean(axis=0).clip(1e-6, 1 - 1e-6)
    weights, cuts = np.zeros(len(names)), np.log((1 - share) / share)
    steps = np.zeros(len(names) + len(cuts))
    momentum = np.zeros_like(steps)
    for _ in range(rounds):
        scores = np.bincount(row, weights[column] * value, len(rows))
        excess = 1 / (1 + np.exp(np.clip(cuts[None, :] - scores[:, None], -50, 50))) - above
        slope = np.bincount(column, excess.sum(axis=1)[row] * value, len(names)) / len(rows) + decay * weights
        slope = np.concatenate([slope, -excess.mean(axis=0)])
        momentum = 0.9 * momentum + 0.1 * slope
        steps = 0.99 * steps + 0.01 * slope**2
        change = 0.1 * momentum / (np.sqrt(steps) + 1e-8)
        weights, cuts = weights - change[: len(names)], np.sort(cuts - change[len(names) :])
    model = OrdinalModel({name: float(w) for name, w in zip(names, weights, strict=True)}, tuple(map(float, cuts)))
    # Between nearly all harmless and nearly all toxic texts of the fit, and never above an even chance.
    severity = np.log(model.severity(np.bincount(row, weights[column] * value, len(rows))))
    between = (np.quantile(severity[grades == 0], 0.998) + np.quantile(severity[grades > 0], 0.05)) / 2
    return replace(model, toxic_from=float(min(0.5, np.exp(between))))


def score_toxicity(df: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add ``severity``, the expected grade of every whole text, and ``toxic``, whether that reaches the model's bound.

    Rows and columns stay as they are; a null or empty text has no features.
    """
    names = sorted(model.weights)
    number = {name: i for i, name in enumerate(names)}
    weights = np.array([model.weights[name] for name in names])

    def make():
        known = KnownWords(number)

        def score(body: str) -> float:
            found = known.count(body)
            return float(weights[list(found)] @ np.log1p(np.array(list(found.values()), float))) if found else 0.0

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.append_column("severity", pa.array(model.severity(np.array([score(x) for x in texts(batch, text)])), pa.float64()))

        return step

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in ("severity", "toxic"))
    scored = map_batches(df.drop("severity", "toxic"), make, f"{columns}, severity double")
    return scored.withColumn("toxic", F.col("severity") >= model.toxic_from)
