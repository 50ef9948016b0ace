"""Toxicity scores by weak supervision: many lexicon voters, a label model, a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.llm.storage import materialize

#: Labelled documents that voters and classifier learn from, at most. The smallest hashes of the ids are taken.
LABELLED_DOCS = 12_000
#: Word beginnings kept as voters.
VOTERS = 240
#: Letters of the word beginnings that are tried as voters.
SHORTEST, LONGEST = 4, 9
#: A voter must stand in this share of the toxic documents and be this many times as frequent there.
LEAST_SHARE, LEAST_LIFT = 0.004, 4.0
#: Documents scoring this much or more are called toxic.
TOXIC_SCORE = 0.5
_WORD = re.compile(r"[^\W\d_]+")


def beginnings(text: str) -> Counter:
    """How often words begin with each short string; whole words are marked by a final space."""
    found: Counter = Counter()
    for word, n in Counter(_WORD.findall(text.lower())).items():
        for end in range(SHORTEST, min(len(word), LONGEST) + 1):
            found[word[:end]] += n
        if len(word) > 1:
            found[word + " "] += n
    return found


@dataclass
class Lexicon:
    """Counts how many words of a text begin with each entry."""

    entries: list[str]
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {"entries": self.entries, "_automaton": None}

    def counts(self, text: str) -> np.ndarray:
        """For each entry, the words of ``text`` that begin with it, or equal it if it ends in a space."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            stems: dict[str, list[int]] = {}
            for i, entry in enumerate(self.entries):
                stems.setdefault(entry.rstrip(" "), []).append(i)
            for stem, owners in stems.items():
                whole = [i for i in owners if self.entries[i][-1] == " "]
                self._automaton.add_word(stem, (len(stem), [i for i in owners if i not in whole], whole))
            self._automaton.make_automaton()
        found = np.zeros(len(self.entries))
        if not self.entries:
            return found
        text = text.lower()
        for end, (length, parts, whole) in self._automaton.iter(text):
            if end >= length and text[end - length].isalpha():
                continue
            for i in parts:
                found[i] += 1
            if whole and not text[end + 1 : end + 2].isalpha():
                for i in whole:
                    found[i] += 1
        return found


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Posterior probability of class 1 for each row, from binary votes and noisy labels.

    The labels are one more voter. Each round estimates how often every voter fires in
    either class, and how the voters' errors correlate within the classes. A voter that
    moves together with others counts for only its share of the group.
    """
    votes = np.column_stack([labels, votes]).astype(float)
    p = np.clip(labels.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        hit = (p @ votes + 0.5) / (p.sum() + 1)
        alarm = ((1 - p) @ votes + 0.5) / ((1 - p).sum() + 1)
        rest = votes - np.outer(p, hit) - np.outer(1 - p, alarm)
        rest /= np.sqrt((rest**2).mean(axis=0)) + 1e-9
        together = np.abs(rest.T @ rest) / len(rest)
        share = 1 / np.where(together > 0.1, together, 0).sum(axis=0).clip(1)
        share[0] = 1  # the labels' own errors are those of people
        fired, silent = share * np.log(hit / alarm), share * np.log((1 - hit) / (1 - alarm))
        prior = np.log(p.mean() / (1 - p.mean()))
        p = 1 / (1 + np.exp(-np.clip(prior + votes @ (fired - silent) + silent.sum(), -30, 30)))
    return p


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels ``y``, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def features(counts: np.ndarray) -> np.ndarray:
    """Classifier inputs of one or more rows of lexicon counts: each entry's presence, repetition and amount."""
    total = counts.sum(axis=1, keepdims=True)
    most = counts.max(axis=1, keepdims=True, initial=0)
    return np.hstack([counts > 0, counts > 1, counts > 2, np.log1p(counts), np.log1p(total), most > 1, most > 2]).astype(float)


@dataclass
class ToxicityModel:
    """A lexicon and the linear classifier over its counts."""

    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; null texts count as empty."""
        if not len(texts):
            return np.zeros(0)
        counts = np.array([self.lexicon.counts(t or "") for t in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(features(counts) @ self.weights[:-1] + self.weights[-1], -30, 30)))

    def column(self, text: str | Column) -> Column:
        """The score of a text column."""

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(self.score(texts.tolist()))

        return score(text)


def without_repeats(entries: DataFrame) -> DataFrame:
    """``entries`` (entry, toxic, clean) without those that always stand for the same words as another.

    A beginning and a longer one with equal counts are found in the same places. The
    longest stays, but rather without the final space, so that it finds inflected forms.
    """
    counts, whole = ["toxic", "clean"], F.col("entry").endswith(" ")
    parts = entries.where(~whole)
    shorter = parts.select(F.expr("left(entry, length(entry) - 1)").alias("entry"), *counts)
    stems = parts.select(F.col("entry").alias("stem"), *counts)
    words = entries.where(whole).withColumn("stem", F.substring(F.rtrim("entry"), 1, LONGEST))
    return parts.join(shorter, ["entry", *counts], "left_anti").unionByName(
        words.join(stems, ["stem", *counts], "left_anti").select("entry", *counts)
    )


def find_voters(labelled: DataFrame, toxic: int, clean: int) -> list[str]:
    """Word beginnings that are far more frequent in toxic documents, the most telling first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, label in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                # a beginning counts double where it repeats, since toxic texts repeat themselves
                found[label == 1].update({k: 1 + (n > 1) for k, n in beginnings(text or "").items()})
        kept = [k for k in found[True]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(kept, pa.string()),
                pa.array([found[True][k] for k in kept], pa.int64()),
                pa.array([0] * len(kept), pa.int64()),
            ],
            ["entry", "toxic", "clean"],
        )
        rest = list(found[False])
        for at in range(0, len(rest), 100_000):
            part = rest[at : at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.string()), pa.array([0] * len(part), pa.int64()), pa.array([found[False][k] for k in part], pa.int64())],
                ["entry", "toxic", "clean"],
            )

    sums = (
        labelled.select("text", "toxic")
        .mapInArrow(count, "entry string, toxic long, clean long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    share, other = F.col("toxic") / toxic, (F.col("clean") + 1) / (clean + 1)
    telling = share * F.log(share / other)
    fit = materialize(sums.where((share >= LEAST_SHARE) & (F.col("toxic") >= 3) & (share >= LEAST_LIFT * other)))
    rows = without_repeats(fit).orderBy(telling.desc(), "entry").limit(VOTERS).collect()
    return [r["entry"] for r in rows]


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCS) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents.

    ``labels`` holds (doc_id, toxic). Rows without an id, text or label are left out. If
    either class is missing, every score is the share of toxic documents.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(most)
    )
    labelled = materialize(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        share = np.clip(toxic / max(1, toxic + clean), 1e-6, 1 - 1e-6)
        return ToxicityModel(Lexicon([]), np.r_[np.zeros(3), np.log(share / (1 - share))])
    lexicon = Lexicon(find_voters(labelled, toxic, clean))

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: lexicon.counts(t).astype("<u4").tobytes())

    rows = labelled.select("toxic", counted("text").alias("counts")).toPandas()
    counts = np.array([np.frombuffer(c, "<u4") for c in rows["counts"]], dtype=float)
    votes = np.hstack([counts > 0, counts > 1])
    posterior = label_model(votes, rows["toxic"].to_numpy())
    return ToxicityModel(lexicon, fit_logistic(features(counts), posterior))


def score_documents(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCS) -> DataFrame:
    """``docs`` with its toxicity score between 0 and 1, from a model trained on ``labels``.

    Rows with null or empty texts are scored like texts without any lexicon word.
    """
    return docs.withColumn("score", train(docs, labels, most).column("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCS) -> DataFrame:
    """The rows of ``docs`` that a model trained on ``labels`` doesn't call toxic, columns unchanged."""
    return docs.where(train(docs, labels, most).column("text") < TOXIC_SCORE)


def is_held_out() -> Column:
    """Documents that training never sees: a fifth of them, by the CRC-32 of the id's text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a folder, learnt from the labels that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())
    return score_documents(docs, labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
