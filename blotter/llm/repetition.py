"""Repetition coverage: how much of a text lies inside n-grams and lines it repeats.

Word and n-gram hashes of whole batches of texts are computed at once in
numpy; the characters covered by repeated n-grams of several lengths, and by
repeated lines, decide whether a text reads as running prose or as padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import text_column, with_arrow_columns
from blotter.llm.words import NOT_SPACE, covered, find_words, hash_ngrams, mix, text_of_word, text_slices

#: Largest share of a text's word characters inside n-grams that it held before, by n.
NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The same for repeated lines.
LINE_SHARE = 0.20
MIN_WORDS = 50

NOT_LINE_BREAK = np.ones(256, bool)
NOT_LINE_BREAK[10] = False
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur twice or more in their text, and which of those not for the first time."""
    key = mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(key), bool), np.zeros(len(key), bool)
    many = twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key
    again = many.copy()
    where = np.flatnonzero(many)
    again[where[np.unique(key[where], return_index=True)[1]]] = False
    return many, again


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return total[bounds[1:]] - total[bounds[:-1]]


def _measure(column: pa.Array) -> list:
    rows = []
    for texts in text_slices(column):
        words = find_words(texts, NOT_SPACE)
        text = text_of_word(words.bounds)
        characters = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)]
        length = characters[words.ends] - characters[words.starts]
        lines = find_words(texts, NOT_LINE_BREAK)
        filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        line_text = text_of_word(lines.bounds)
        again = np.zeros(len(filled), bool)
        again[filled] = _repeated(lines.hashes[filled], line_text[filled])[1]
        word_chars = _sums(length, words.bounds)

        def inside(n: int, first_too: bool) -> np.ndarray:
            whole = np.flatnonzero(text[:max(0, len(text) - n + 1)] == text[n - 1:])
            many, later = _repeated(hash_ngrams(words.hashes, n)[whole], text[whole])
            return covered(len(text), whole[many if first_too else later], n)

        line_of_word = np.searchsorted(lines.starts, words.starts, "right") - 1
        shares = [_sums(length * inside(n, False), words.bounds) / np.maximum(word_chars, 1) for n in NGRAM_SHARES]
        rows.append((np.diff(words.bounds), word_chars, _sums(SYMBOL[texts.data], texts.offsets),
                     _sums(again, lines.bounds), _sums(inside(3, True), words.bounds), np.stack(shares, 1),
                     _sums(length * again[line_of_word], words.bounds) / np.maximum(word_chars, 1)))
    if not rows:
        return [pa.array([], t) for t in [pa.int64()] * 5 + [pa.list_(pa.float64()), pa.float64()]]
    out = [np.concatenate(c) for c in zip(*rows)]
    width = len(NGRAM_SHARES)
    nested = pa.ListArray.from_arrays(np.arange(0, out[5].size + 1, width, dtype=np.int32), pa.array(out[5].ravel()))
    return [pa.array(c) for c in out[:5]] + [nested, pa.array(out[6])]


def repetition_coverage(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with measures of repetition and a verdict for each text.

    Words are separated by white space. Added columns: ``n_words``;
    ``word_chars``, their characters; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines that hold a word and equal an earlier line;
    ``n_repeat_words``, words in runs of three that the text holds twice or
    more; ``ngram_shares``, the share of word characters inside runs of 5 to
    10 words that occurred before; ``line_share``, that inside such lines; ``base_failed``,
    true below 50 words or if over half of them are repeat words; ``kept``, false
    if that failed or any share is above its limit.

    Null and empty texts have zero for every measure and fail for their length.
    Input columns with an added column's name are replaced.
    """
    measured = with_arrow_columns(
        docs, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
              "ngram_shares array<double>, line_share double", lambda batch: _measure(text_column(batch, text)))
    high = F.col("line_share") > LINE_SHARE
    for i, most in enumerate(NGRAM_SHARES.values()):
        high = high | (F.col("ngram_shares")[i] > most)
    return (measured
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (2 * F.col("n_repeat_words") > F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & ~high))
