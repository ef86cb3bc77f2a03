"""Toxicity scores from weak supervision.

Many weak voters say whether a text may be toxic: the words of a small lexicon, and
patterns of word beginnings that are more common in texts labelled toxic. None is
reliable, and many repeat each other. A generative model of their votes estimates how
often each fires on toxic and on other texts and how far voters are correlated, and so
gives each training text a probability. A linear classifier learns these
probabilities and scores every text.

Voters are found and the model is fitted on a sample of at most `MOST_LABELLED`
labelled texts; everything else covers all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.words import beginnings

# Common insults in English, German, French and Spanish.
LEXICON = (
    "idiot", "moron", "stupid", "loser", "clown", "scum", "trash", "pathetic", "worthless", "disgusting",
    "dumb", "jerk", "bastard", "bitch", "asshole", "retard",
    "dummkopf", "arschloch", "abschaum", "schlampe",
    "connard", "salaud", "imbécile", "abruti",
    "idiota", "imbécil", "estúpido", "basura",
)
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)

MOST_LABELLED = 6_000
MOST_VOTERS = 1_500
# A pattern becomes a voter if this many labelled toxic texts have it, at these odds against other texts.
LEAST_TEXTS = 3
LEAST_ODDS = 8.0
# How far a training label itself is trusted.
LABEL_ACCURACY = 0.95
THRESHOLD = 0.7


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, by checksum of the id; never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _features(text: str | None) -> np.ndarray:
    return np.unique(np.concatenate(list(beginnings(text, PREFIX_BYTES))))


@dataclass(frozen=True)
class ToxicityModel:
    """Voters, in order of their hashes, with their weights in the classifier."""

    voters: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic for each text; a null or empty text gets the intercept's."""
        shift = np.uint64(48)
        maybe = np.zeros(1 << 16, bool)
        maybe[self.voters >> shift] = True
        totals = np.full(len(texts), self.intercept)
        for i, text in enumerate(texts):
            found = [part[maybe[part >> shift]] for part in beginnings(text.as_py(), PREFIX_BYTES)]
            fired = np.isin(self.voters, np.concatenate(found))
            totals[i] += self.weights[fired].sum()
        return 1 / (1 + np.exp(-totals))


def find_voters(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Hashes of the lexicon's words and of the patterns that tell labelled texts apart best."""
    lexicon = np.unique(np.concatenate([next(beginnings(word, ())) for word in LEXICON]))
    if not toxic.any():
        return lexicon
    seen, times = np.unique(np.concatenate([f for f, t in zip(features, toxic) if t]), return_counts=True)
    seen, times = seen[times >= LEAST_TEXTS], times[times >= LEAST_TEXTS]
    others = np.zeros(len(seen))
    for text in (f for f, t in zip(features, toxic) if not t):
        others[np.isin(seen, text, assume_unique=True)] += 1
    odds = (times / toxic.sum()) / ((others + 0.5) / max(1, (~toxic).sum()))
    good = np.flatnonzero(odds >= LEAST_ODDS)
    best = good[np.lexsort((seen[good], -np.log(odds[good]) * np.sqrt(times[good])))][:MOST_VOTERS]
    return np.union1d(lexicon, seen[best])


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, from its votes and its label.

    Each voter fires at one rate on toxic texts and at another on the rest. Both are
    estimated in turn with the probabilities, starting from the labels. Voters that fire
    together beyond what these rates explain count for less, by the number of voters each repeats.
    """
    chance = np.where(toxic, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    label = np.log(chance / (1 - chance))
    for _ in range(rounds):
        on = (chance @ votes + 0.5) / (chance.sum() + 1)
        off = ((1 - chance) @ votes + 0.05) / ((1 - chance).sum() + 1)
        rest = votes - (np.outer(chance, on) + np.outer(1 - chance, off)).astype(np.float32)
        rest /= np.sqrt((rest**2).sum(axis=0)) + 1e-6
        repeats = ((rest.T @ rest) ** 2).sum(axis=1)
        fired, silent = np.log(on / off) / repeats, np.log((1 - on) / (1 - off)) / repeats
        total = label + votes @ fired + (1 - votes) @ silent
        chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return chance


def fit_classifier(votes: np.ndarray, chance: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on probabilities, by accelerated gradient descent."""
    inputs = np.hstack([votes, np.ones((len(votes), 1), np.float32)])
    weights = ahead = np.zeros(inputs.shape[1])
    probe = np.ones(inputs.shape[1])
    for _ in range(20):
        probe = inputs.T @ (inputs @ (probe / np.linalg.norm(probe)))
    step = 1 / (np.linalg.norm(probe) / (4 * len(inputs)) + penalty)
    held = np.append(np.full(votes.shape[1], penalty), 0)
    for i in range(steps):
        error = 1 / (1 + np.exp(-(inputs @ ahead))) - chance
        new = ahead - step * (inputs.T @ error / len(inputs) + held * ahead)
        ahead = new + i / (i + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


def train(documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Fit on documents (doc_id, text) with labels (doc_id, toxic), leaving out the held-out third.

    Takes at most `most_labelled` rows, half of them toxic if there are so many, in
    order of a hash of their ids. Labels other than 0 and 1, and null ids or texts, are passed over.
    """
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit(1)), F.col("doc_id")
    half = most_labelled // 2
    sample = known.where("toxic = 1").orderBy(*order).limit(half).unionByName(known.where("toxic = 0").orderBy(*order).limit(half))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [_features(text.as_py()).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.int64()))], ["toxic", "features"])

    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")  # at most `most_labelled`
    rows = texts.select("toxic", "text").mapInArrow(read, "toxic int, features array<long>").toArrow()
    toxic = rows["toxic"].to_numpy() == 1
    lists = rows["features"].combine_chunks()
    flat, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
    features = [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]
    order_of_rows = sorted(range(len(features)), key=lambda i: (bool(toxic[i]), len(features[i]), features[i].tobytes()))
    features, toxic = [features[i] for i in order_of_rows], toxic[order_of_rows]
    voters = find_voters(features, toxic)
    if not toxic.any() or toxic.all():
        # Nothing to compare: any word of the lexicon makes a text likely toxic.
        return ToxicityModel(voters, np.full(len(voters), 4.0), -3.0)
    votes = np.array([np.isin(voters, text, assume_unique=True) for text in features], np.float32)
    weights, intercept = fit_classifier(votes, label_model(votes, toxic))
    return ToxicityModel(voters, weights, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add `score` and `predicted` (1 from `threshold` on) to every row; needs only `text`.

    Null and empty texts get a low score. Columns of these names are replaced, all others kept.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    scored = documents.withColumn("score", score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
