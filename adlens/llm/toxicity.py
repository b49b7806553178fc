"""Toxicity scoring with a weighted lexicon.

Texts are folded (lower case, look-alike letters and digit substitutions to one
letter each), lexicon entries are found at word starts with one Aho-Corasick
automaton, exception phrases cancel the entries inside them, and the summed
weight is normalised by the text's length before a logistic link.

Results for odd input: null and empty texts get the score of a text without any
match; texts are scored whole whatever their length; every input row gives one
score, so repeated rows get equal scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters and signs that pass for another letter; i, l, 1 and | fold together.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
    "α": "a", "ο": "o", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "τ": "t",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "|": "i", "l": "i",
}
_FOLD = str.maketrans(LOOKALIKES)
_SPACES = str.maketrans({"\n": " ", "\t": " ", "\r": " "})


def fold(text: str) -> str:
    """Lower-case ``text`` with look-alikes folded and every word preceded by one space or more."""
    return " " + text.lower().translate(_FOLD).translate(_SPACES)


@dataclass(frozen=True)
class ToxicityModel:
    """Entry weights, exception phrases and the logistic link (bias, total weight, weight per word)."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    link: tuple[float, float, float] = (-3.0, 0.5, 10.0)
    _automaton: list = field(default_factory=list, compare=False, repr=False)

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions, "link": self.link, "_automaton": []}

    def automaton(self):
        """Entries and exceptions as one automaton; an exception weighs nothing and wins by its length."""
        if not self._automaton:
            found = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                found.add_word(" " + fold(entry).strip(), weight)
            for phrase in self.exceptions:
                found.add_word(" " + fold(phrase).strip(), 0.0)
            found.make_automaton()
            self._automaton.append(found)
        return self._automaton[0]

    def features(self, text: str | None) -> tuple[float, float]:
        """The matched weight damped by a logarithm, and the matched weight per word."""
        folded = fold(text or "")
        found = self.automaton()
        total = sum(w for _, w in found.iter_long(folded)) if len(found) else 0.0
        return math.log1p(total), total / (folded.count(" ") + 10.0)

    def score(self, text: str | None) -> float:
        total, density = self.features(text)
        bias, a, b = self.link
        return 1.0 / (1.0 + math.exp(-max(-40.0, min(40.0, bias + a * total + b * density))))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of each text between 0 and 1, computed over Arrow batches."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


OPENINGS = (4, 5, 6, 7, 8, 10, 12)


def _openings(words: Iterable[str]) -> set[str]:
    return {w[:n] for w in words for n in OPENINGS if len(w) >= n}


def _fit_link(features: np.ndarray, labels: np.ndarray, steps: int = 60) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a small ridge."""
    x = np.column_stack([np.ones(len(features)), features]) if len(features) else np.ones((1, 3))
    y = labels if len(features) else np.zeros(1)
    w = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.diag([1e-3, 1e-3, 1e-5])
        w = w - np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w), -5, 5)
    return tuple(float(v) for v in w)


def sample_per_class(labels: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled keys of each class 0 and 1, chosen by hash: a bounded training sample."""
    return (
        labels.filter(F.col(label) == 1).select(key, label).orderBy(F.xxhash64(key), key).limit(per_class)
        .unionByName(labels.filter(F.col(label) == 0).select(key, label).orderBy(F.xxhash64(key), key).limit(per_class))
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_class: int = 5000,
    max_entries: int = 4000,
    evidence: float = 12.0,
) -> ToxicityModel:
    """Learn the lexicon from labelled documents.

    At most ``per_class`` documents of each class take part. Word openings of 4
    to 12 letters are counted per class on the executors. Those commoner in
    toxic documents by a log-likelihood ratio of at least ``evidence`` become
    entries, and longer openings of an entry that clean documents hold as often
    become exceptions. Without toxic examples the lexicon is empty and every
    text scores low.
    """
    chosen = F.broadcast(sample_per_class(labels, key, label, per_class).withColumnsRenamed({key: "_key", label: "_label"}))
    sample = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(chosen, "_key")
    sample = sample.select("_text", F.col("_label").cast("int").alias("_label")).checkpoint()
    sizes = {r["_label"]: r["count"] for r in sample.groupBy("_label").count().collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1:
        return ToxicityModel({})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for t, y in zip(batch["_text"], batch["_label"]):
                seen[y].update(_openings(set(fold(t or "").split())))
            terms = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"term": terms, "toxic": [seen[1][w] for w in terms], "clean": [seen[0][w] for w in terms]})

    toxic, clean = F.col("toxic"), F.col("clean")
    share, total = n1 / (n1 + max(n0, 1)), toxic + clean
    ratio = toxic * F.log(toxic / (total * share)) + F.when(clean > 0, clean * F.log(clean / (total * (1 - share)))).otherwise(0.0)
    counted = (
        sample.mapInPandas(count, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(toxic > 0)
        .withColumn("weight", F.log((toxic + 0.5) / (n1 + 1)) - F.log((clean + 0.5) / (n0 + 1)))
        .withColumn("evidence", ratio)
        .checkpoint()
    )
    telling = counted.filter((F.col("weight") > 1.5) & (F.col("evidence") >= evidence))
    rows = {r["term"]: r for r in telling.orderBy(F.desc("evidence"), "term").limit(max_entries).collect()}
    for term in sorted(rows, key=lambda w: (-len(w), w)):  # an opening gives way to a longer one that is found as often
        for n in OPENINGS:
            if n < len(term) and term in rows and term[:n] in rows and rows[term]["toxic"] >= 0.9 * rows[term[:n]]["toxic"]:
                del rows[term[:n]]
    weights: dict[str, float] = {}
    for term in sorted(rows, key=lambda w: (len(w), w)):
        shorter = [weights[term[:n]] for n in OPENINGS if n < len(term) and term[:n] in weights]
        if not shorter or rows[term]["weight"] > max(shorter) + 0.5:
            weights[term] = rows[term]["weight"]
    begins = [F.col("term").substr(1, n).isin([w for w in weights if len(w) == n]) for n in OPENINGS]
    harmless = counted.filter((F.col("weight") < 0.3) & (clean >= 3) & reduce(or_, begins))
    exceptions = [r["term"] for r in harmless.orderBy(F.desc("clean"), "term").limit(max_entries).collect()]
    entries = ToxicityModel(weights, tuple(exceptions))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [entries.features(t) for t in batch["_text"]]
            yield pd.DataFrame({"a": [p[0] for p in pairs], "b": [p[1] for p in pairs], "y": batch["_label"].astype("double")})

    points = sample.mapInPandas(measure, "a double, b double, y double").toPandas()
    return ToxicityModel(weights, tuple(exceptions), _fit_link(points[["a", "b"]].to_numpy(), points["y"].to_numpy()))


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with one more column holding the toxicity score."""
    return documents.withColumn(score, toxicity_score(model, F.col(text)))


def drop_toxic(documents: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents whose score stays below ``threshold``, columns unchanged."""
    return documents.filter(toxicity_score(model, F.col(text)) < threshold)
