"""Toxicity by non-negative positive-unlabelled learning.

Only toxic examples are confirmed; everything else is unlabelled and holds some
toxic text too. The risk of calling clean text toxic is therefore estimated
from the unlabelled texts less the toxic share among them, the class prior, and
is kept from going below zero, where a model would only memorise its examples.
The classifier is linear in which words, and beginnings of words, a text holds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import text_column, with_arrow_columns
from blotter.llm.words import ALPHANUMERIC, LOWER_VALUES, find_words, text_of_word, text_slices, word_hashes

#: Most confirmed toxic, and most unlabelled, documents that a fit looks at.
TOXIC_ROWS = 3_000
UNLABELLED_ROWS = 6_000
#: Words the model knows: those that tell the two samples apart best.
VOCABULARY = 2_000
#: A word must be in so many texts, and its shares in the two samples differ by so many standard errors.
LEAST_TEXTS = 4
LEAST_ERRORS = 2.5
#: Besides whole words, their beginnings of so many bytes count, since many languages build words from parts.
BEGINNINGS = (4, 6, 7)
STEPS = 400


class ToxicWords(NamedTuple):
    """Sorted hashes of the known words, their weights, and the score of a text without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


NO_TOXIC_WORDS = ToxicWords(np.zeros(1, np.uint64), np.zeros(1), -5.0)


def _words_and_beginnings(column: pa.Array):
    """For slices of the column: text and hash of every word and beginning, and the number of texts."""
    for texts in text_slices(column):
        words = find_words(texts, ALPHANUMERIC, LOWER_VALUES)
        text, length = text_of_word(words.bounds), words.ends - words.starts
        all_text, hashes = [text], [words.hashes]
        for size in BEGINNINGS:
            longer = np.flatnonzero(length > size)
            all_text.append(text[longer])
            starts = words.starts[longer]
            hashes.append(~word_hashes(texts.data, starts, starts + size, LOWER_VALUES))
        yield np.concatenate(all_text), np.concatenate(hashes), len(words.bounds) - 1


def _distinct_words(column: pa.Array):
    """The same, but each only once for a text."""
    for text, hashes, rows in _words_and_beginnings(column):
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        yield text[new], hashes[new], rows


def _collect_words(docs: DataFrame) -> list[np.ndarray]:
    def run(batches):
        for batch in batches:
            for text, hashes, rows in _distinct_words(batch.column(0)):
                cuts = np.searchsorted(text, np.arange(rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["words"])

    found = docs.mapInArrow(run, "words binary").toArrow()["words"].to_pylist()
    return [np.frombuffer(x, np.uint64) for x in sorted(found)]


def _sample(docs: DataFrame, ids: DataFrame, id: str, text: str, rows: int) -> DataFrame:
    """The texts of at most ``rows`` of the ``ids``, chosen by a hash of them."""
    few = ids.select(F.col(id).alias("key")).where("key is not null").orderBy(F.xxhash64("key"), "key").limit(rows)
    return docs.select(F.col(id).alias("key"), F.col(text)).join(F.broadcast(few.distinct()), "key").select(text)


def fit_toxicity(docs: DataFrame, toxic: DataFrame, prior: float, id: str = "doc_id", text: str = "text",
                 toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicWords:
    """Fit on bounded samples of confirmed toxic documents, whose ids ``toxic`` holds, and of all ``docs``.

    ``prior`` is the share of toxic documents among all. Without toxic texts,
    texts, or words that tell the two samples apart, the model calls every text clean.
    """
    positive = _collect_words(_sample(docs, toxic, id, text, toxic_rows))
    mixed = _collect_words(_sample(docs, docs, id, text, unlabelled_rows))
    if not positive or not mixed:
        return NO_TOXIC_WORDS
    row = np.repeat(np.arange(len(positive) + len(mixed)), [len(w) for w in positive + mixed])
    words, column = np.unique(np.concatenate(positive + mixed), return_inverse=True)
    in_toxic = np.bincount(column[row < len(positive)], minlength=len(words))
    in_mixed = np.bincount(column[row >= len(positive)], minlength=len(words))
    p, u = (in_toxic + 0.5) / (len(positive) + 1), (in_mixed + 0.5) / (len(mixed) + 1)
    telling = np.where(in_toxic + in_mixed >= LEAST_TEXTS,
                       np.abs(p - u) / np.sqrt(p * (1 - p) / len(positive) + u * (1 - u) / len(mixed)), 0)
    known = np.argsort(-telling, kind="stable")[:VOCABULARY]
    known = np.sort(known[telling[known] >= LEAST_ERRORS])
    if not len(known):
        return NO_TOXIC_WORDS
    x = np.zeros((len(positive) + len(mixed), len(known)), np.float32)
    place = np.minimum(np.searchsorted(known, column), len(known) - 1)
    here = known[place] == column
    x[row[here], place[here]] = 1
    weights, bias = _fit(x[:len(positive)], x[len(positive):], prior)
    return ToxicWords(words[known], weights, bias)


def _fit(positive: np.ndarray, mixed: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk with the sigmoid loss by Adam."""
    size = positive.shape[1] + 1
    w, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    w[-1] = -1.0

    def pull(x: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean chance of being called toxic, and its gradient."""
        chance = 1 / (1 + np.exp(-np.clip(x @ w[:-1].astype(np.float32) + w[-1], -30, 30)))
        slope = (chance * (1 - chance)).astype(np.float32)
        return chance.mean(), np.r_[slope @ x, slope.sum()] / len(x)

    random = np.random.default_rng(3)
    for step in range(1, STEPS + 1):
        called, up = pull(positive[random.choice(len(positive), min(len(positive), 2048), replace=False)])
        all_called, all_up = pull(mixed[random.choice(len(mixed), min(len(mixed), 4096), replace=False)])
        clean_risk = all_called - prior * called
        # Where the estimate of the clean texts' risk is below zero, it is raised again.
        gradient = -prior * up + (all_up - prior * up) if clean_risk >= 0 else -(all_up - prior * up)
        gradient[:-1] += 1e-5 * w[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, model: ToxicWords, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for toxic texts, and ``predicted``, 1 from a score of 0.5.

    Null and empty texts hold no toxic word and score low. Input columns with
    an added column's name are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch):
        m, out = shared.value, [np.zeros(0)]
        for owner, hashes, rows in _words_and_beginnings(text_column(batch, text)):
            place = np.minimum(np.searchsorted(m.words, hashes), len(m.words) - 1)
            here = np.flatnonzero(m.words[place] == hashes)
            pairs = np.unique(owner[here] * len(m.words) + place[here])
            total = np.bincount(pairs // len(m.words), m.weights[pairs % len(m.words)], rows)
            out.append(1 / (1 + np.exp(-np.clip(total + m.bias, -30, 30))))
        return [pa.array(np.concatenate(out))]

    return with_arrow_columns(docs, "score double", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
