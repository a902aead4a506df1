"""Quality scores learned from preference pairs (Bradley-Terry).

Labelled documents give pairs of a better and a worse text. The model is a
linear score of how a text is written, fitted by logistic loss on the
differences of the pairs' features, so it learns an order, not a class. The cut
between good and poor is the quantile of the scores that matches the share of
poor documents among the labelled ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import text_column, with_arrow_columns
from blotter.llm.words import LOWER_VALUES, NOT_SPACE, find_words, mix, text_of_word, text_slices

#: Most labelled documents that a fit looks at, and most pairs made of them.
SAMPLE_ROWS = 20_000
PAIRS = 200_000
STEPS = 300
CUT = 0.7


class Ranking(NamedTuple):
    """``weights`` of the standardised features; ``cut`` is the score given as 0.7."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float


def writing_features(column: pa.Array) -> np.ndarray:
    """For each text: how often each byte occurs, and how long, capital, symbolic and repeated its words are."""
    parts = [np.zeros((0, 261), np.float32)]
    for texts in text_slices(column):
        rows = len(texts.offsets) - 1
        words = find_words(texts, NOT_SPACE, LOWER_VALUES)
        sizes = np.diff(texts.offsets)
        owner = np.repeat(np.arange(rows) << 8, sizes)
        share = np.bincount(owner + texts.data, minlength=rows * 256).reshape(rows, 256) / np.maximum(sizes, 1)[:, None]
        n = np.diff(words.bounds)
        text = text_of_word(words.bounds)
        distinct = np.unique(mix(words.hashes + mix(text.astype(np.uint64))), return_index=True)[1]
        length = words.ends - words.starts
        same = np.zeros(len(text), bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
        last = texts.data[words.ends - 1]
        marked = (last < 128) & ~np.isin(last, np.frombuffer(b".,;:?", np.uint8)) & (last < 48)

        def mean(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values, rows) / np.maximum(n, 1)

        more = [np.log1p(n), np.bincount(text[distinct], minlength=rows) / np.maximum(n, 1), mean(length), mean(same), mean(marked)]
        parts.append(np.concatenate([np.sqrt(share), np.stack(more, 1)], 1).astype(np.float32))
    return np.concatenate(parts)


def _collect_features(docs: DataFrame, text: str, label: Column) -> tuple[np.ndarray, np.ndarray]:
    def run(batches):
        for batch in batches:
            features = writing_features(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([f.tobytes() for f in features], pa.binary()), batch.column(1)],
                                             names=["features", "label"])

    found = docs.select(F.col(text), label.cast("int").alias("label")).mapInArrow(run, "features binary, label int").toArrow()
    rows = np.frombuffer(b"".join(found["features"].to_pylist()), np.float32)
    return rows.reshape(found.num_rows, -1 if found.num_rows else 261), found["label"].to_numpy()


def fit_ranking(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
                sample_rows: int = SAMPLE_ROWS, seed: int = 5) -> Ranking:
    """Fit on at most ``sample_rows`` of the documents that ``labels`` marks 1 (better) or 0.

    Which rows are taken depends on a hash of their ids alone. The score that parts
    better from poor documents comes from all labelled ones. Rows without a
    label are left out; if either label is missing, every document scores alike.
    """
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("key"), F.col(label).alias("label"))
    few = (marks
           .orderBy(F.xxhash64("key"), "key", "label").limit(sample_rows))
    rows = docs.select(F.col(id).alias("key"), text).join(F.broadcast(few), "key")
    features, labels = _collect_features(rows, text, F.col("label"))
    order = np.lexsort((features.sum(1), labels))
    features, labels = features[order].astype(np.float64), labels[order]
    good, poor = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(poor):
        return Ranking(np.zeros(261), np.ones(261), np.zeros(261), 0.0)
    mean, scale = features.mean(0), features.std(0) + 1e-3
    x = ((features - mean) / scale).clip(-8, 8)
    random = np.random.default_rng(seed)
    a, b = random.choice(good, PAIRS), random.choice(poor, PAIRS)
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(STEPS):
        few = slice(step * 4096 % PAIRS, step * 4096 % PAIRS + 4096)
        difference = x[a[few]] - x[b[few]]
        miss = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        speed = 0.9 * speed + (miss @ difference) / len(miss) - 1e-3 * weights
        weights += 0.05 * speed
    found = Ranking(mean, scale, weights, 0.0)
    # The cut leaves as many of all labelled documents below it as the labels call poor.
    share = marks.agg(F.avg(1 - F.col("label"))).first()[0]
    shared = docs.sparkSession.sparkContext.broadcast(found)
    scored = with_arrow_columns(docs.select(F.col(id).alias("key"), F.col(text).alias("text")), "raw double",
                                lambda batch: [pa.array(_raw_scores(text_column(batch, "text"), shared.value))], drop=("text",))
    cut = scored.join(marks.select("key").distinct(), "key").agg(F.percentile_approx("raw", F.lit(share), F.lit(100_000))).first()[0]
    return found._replace(cut=cut)


def _raw_scores(texts: pa.Array, ranking: Ranking) -> np.ndarray:
    """Scores before they are set off against the cut."""
    return ((writing_features(texts) - ranking.mean) / ranking.scale).clip(-8, 8) @ ranking.weights


def rank_quality(docs: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for better texts, and ``predicted``, 1 from a score of 0.7.

    Null and empty texts are scored as texts without any character. Input
    columns with an added column's name are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranking)

    def score(batch):
        r = shared.value
        raw = _raw_scores(text_column(batch, text), r)
        return [pa.array(1 / (1 + np.exp(np.clip(r.cut - raw, -30, 30) - np.log(CUT / (1 - CUT)))))]

    return with_arrow_columns(docs, "score double", score).withColumn("predicted", (F.col("score") >= CUT).cast("int"))
