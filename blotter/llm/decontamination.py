"""Benchmark decontamination: which documents hold passages of benchmark items.

A prefix-filtered set join. Every window of an item is a set of overlapping
shingles, ordered by how rarely they occur in the documents. A document that
holds the window holds all of its shingles, so looking up the first of that
order, the rarest, is enough to find each candidate place. The window's length
and the shingle's offset in it say where the window would begin and end; places
outside the text go, and the rest are compared word by word.

Benchmark items are a stated query set: they are handled in blocks of bounded
size, and each block goes once over all documents. What a block finds is stored
by itself, for the few texts that have any, and the last block's pass adds it up.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import text_column, with_arrow_columns
from blotter.llm.words import (
    ALPHANUMERIC, LOWER_VALUES, Texts, covered, find_words, hash_ngrams, text_of_word, text_slices,
)
from blotter.sources.lineage import checkpoint

WINDOW = 13
SHINGLE = 4
BLOCK_BYTES = 8 << 20
PAIRS_AT_ONCE = 1 << 20

FOUND = "n_words bigint, n_hit bigint, hit_spans array<int>, found_items array<string>"


class Windows(NamedTuple):
    """Distinct windows of a block of items, and for each shingle the windows it leads to."""

    words: np.ndarray         # word hashes of all items
    start: np.ndarray         # of each window in words
    length: np.ndarray
    items: np.ndarray         # item numbers, by window
    items_from: np.ndarray    # window w is in items[items_from[w]:items_from[w + 1]]
    names: list[str | None]
    shingles: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _item_windows(texts: pa.Array, names: list, window: int) -> Windows:
    parts = [find_words(t, ALPHANUMERIC, LOWER_VALUES) for t in text_slices(texts)]
    words = np.concatenate([p.hashes for p in parts] or [np.zeros(0, np.uint64)])
    sizes = np.concatenate([np.diff(p.bounds) for p in parts] or [np.zeros(0, np.int64)])
    ends = np.cumsum(sizes)
    length = np.minimum(sizes, window)
    count = np.where(sizes > 0, sizes - length + 1, 0)
    item = np.repeat(np.arange(len(sizes)), count)
    start = (ends - sizes)[item] + np.arange(len(item)) - (np.cumsum(count) - count)[item]
    length = length[item]
    key = np.zeros(len(start), np.uint64)
    for n in np.unique(length):
        key[length == n] = hash_ngrams(words, int(n))[start[length == n]]
    _, first, same = np.unique(key, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([same, item], 1), axis=0) if len(item) else np.zeros((0, 2), np.int64)
    items_from = np.searchsorted(pairs[:, 0], np.arange(len(first) + 1))
    return Windows(words, start[first], length[first], pairs[:, 1], items_from, names, {})


def _window_shingles(windows: Windows) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By shingle size: hash, window and offset of every shingle of every window."""
    out = {}
    size = np.minimum(windows.length, SHINGLE)
    for n in np.unique(size):
        mine = np.flatnonzero(size == n)
        count = windows.length[mine] - n + 1
        window = np.repeat(mine, count)
        offset = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
        out[int(n)] = hash_ngrams(windows.words, int(n))[windows.start[window] + offset], window, offset
    return out


def _shingle_counts(docs: DataFrame, text: str, known: np.ndarray, sizes: list[int]) -> np.ndarray:
    """How often each of the sorted shingle hashes ``known`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                words = find_words(texts, ALPHANUMERIC, LOWER_VALUES)
                for n in sizes:
                    place, _ = _look_up(shared.value, words.hashes, n)
                    total += np.bincount(place, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["shingle", "n"])

    counted = docs.select(text).mapInArrow(run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    out = np.zeros(len(known), np.int64)
    out[found["shingle"].to_numpy()] = found["n"].to_numpy()
    return out


def _look_up(known: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes in the sorted ``known`` of the n-grams that are there, and where those begin."""
    grams = hash_ngrams(hashes, n)
    place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    at = np.flatnonzero(known[place] == grams)
    return place[at], at


def _index(docs: DataFrame, text: str, windows: Windows) -> Windows:
    """``windows`` with the rarest shingle of each as the way to it."""
    shingles = _window_shingles(windows)
    if not shingles:
        return windows
    known = np.unique(np.concatenate([s[0] for s in shingles.values()]))
    counts = _shingle_counts(docs, text, known, list(shingles))
    rarest = {}
    for n, (grams, window, offset) in shingles.items():
        order = np.lexsort((grams, counts[np.searchsorted(known, grams)], window))
        order = order[np.r_[True, np.diff(window[order]) > 0]]
        order = order[np.argsort(grams[order], kind="stable")]
        keys, begin = np.unique(grams[order], return_index=True)
        rarest[n] = keys, np.r_[begin, len(order)], window[order], offset[order]
    return windows._replace(shingles=rarest)


def _occurrences(windows: Windows, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in the texts windows occur: first word and window of each occurrence."""
    begins, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    text = text_of_word(bounds)
    for n, (keys, ways, window, offset) in windows.shingles.items():
        place, at = _look_up(keys, hashes, n)
        fan = ways[place + 1] - ways[place]
        cuts = np.searchsorted(np.cumsum(fan), np.arange(0, fan.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE)[1:])
        for few in np.split(np.arange(len(place)), np.minimum(cuts, len(place))):
            pair = np.repeat(few, fan[few])
            way = ways[place[pair]] + np.arange(len(pair)) - np.repeat(np.cumsum(fan[few]) - fan[few], fan[few])
            w, begin = window[way], at[pair] - offset[way]
            inside = (begin >= bounds[text[at[pair]]]) & (begin + windows.length[w] <= bounds[text[at[pair]] + 1])
            w, begin = w[inside], begin[inside]
            for j in range(int(windows.length[w].max(initial=0))):
                same = (j >= windows.length[w]) | (
                    hashes[np.minimum(begin + j, len(hashes) - 1)]
                    == windows.words[np.minimum(windows.start[w] + j, len(windows.words) - 1)])
                w, begin = w[same], begin[same]
            begins.append(begin)
            which.append(w)
    return np.concatenate(begins), np.concatenate(which)


def _items_of(windows: Windows, text: np.ndarray, window: np.ndarray, rows: int) -> list[list[str]]:
    count = windows.items_from[window + 1] - windows.items_from[window]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    item = windows.items[np.repeat(windows.items_from[window], count) + nth]
    out: list[list[str]] = [[] for _ in range(rows)]
    for row, i in np.unique(np.stack([np.repeat(text, count), item], 1), axis=0):
        out[row].append(windows.names[i])
    return out


def _spans(hit: np.ndarray, first: int, last: int) -> list[int]:
    return np.flatnonzero(np.diff(np.r_[False, hit[first:last], False])).tolist()


def _mark(docs: DataFrame, text: str, windows: Windows) -> DataFrame:
    """``docs`` with the places and items that this block of windows finds, and those found before if there are any."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    before = "hit_spans" in docs.columns and "found_items" in docs.columns

    def compute(batch):
        n_words, n_hit, spans, items = [], [], [], []
        old_spans = text_column(batch, "hit_spans").to_pylist() if before else None
        old_items = text_column(batch, "found_items").to_pylist() if before else None
        for texts in text_slices(text_column(batch, text)):
            words = find_words(texts, ALPHANUMERIC, LOWER_VALUES)
            bounds = words.bounds
            begin, window = _occurrences(shared.value, words.hashes, bounds)
            hit = covered(len(words.hashes), begin, shared.value.length[window])
            rows = len(bounds) - 1
            if before:
                for i in range(rows):
                    old = old_spans[texts.first + i] or []
                    for a, b in zip(old[::2], old[1::2]):
                        hit[bounds[i] + a:bounds[i] + b] = True
            here = _items_of(shared.value, np.searchsorted(bounds, begin, "right") - 1, window, rows)
            total = np.r_[0, np.cumsum(hit)]
            n_words.append(np.diff(bounds))
            n_hit.append(total[bounds[1:]] - total[bounds[:-1]])
            spans += [_spans(hit, bounds[i], bounds[i + 1]) if n_hit[-1][i] else [] for i in range(rows)]
            items += [sorted({x for x in here[i] if x is not None} | set(before and old_items[texts.first + i] or ()))
                      for i in range(rows)]
        empty = [np.zeros(0, np.int64)]
        return [pa.array(np.concatenate(n_words or empty)), pa.array(np.concatenate(n_hit or empty)),
                pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]

    return with_arrow_columns(docs, FOUND, compute)


def _add_up(docs: DataFrame, text: str, parts: list[DataFrame]) -> DataFrame:
    """``docs`` with the places and items that ``parts`` hold for their texts, or null."""
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    found = found.groupBy("text_key", "text_check").agg(
        F.flatten(F.collect_list("hit_spans")).alias("hit_spans"), F.flatten(F.collect_list("found_items")).alias("found_items"))
    same = (F.xxhash64(docs[text]) == found["text_key"]) & (F.hash(docs[text]) == found["text_check"])
    return docs.join(found, same, "left").drop(found["text_key"], found["text_check"])


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the benchmark passages found in each document.

    Words are runs of letters, digits and characters outside ASCII, A-Z in
    lower case. An item's windows are its runs of ``window`` words; a shorter
    item is one window. Added columns: ``n_words``; ``n_hit``, the words inside
    any occurrence of a window; ``hit_spans``, first and end word of each hit
    stretch in turn; ``found_items``, the sorted ids, as text, of items with an
    occurring window; ``contaminated``, true if at least a twentieth of the
    words, and one, are hit.

    Null and empty texts have no words and are clean; null and empty items
    match nothing. An item without id counts for the hits and is not listed;
    rows that share an id are one item. Input columns with an added column's
    name are replaced.
    """
    start = docs.drop(*[c for c in docs.columns if c.lower() in ("hit_spans", "found_items")])
    source = items.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    parts = []
    for block in range(blocks):
        part = source.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = part["text"].chunk(0) if part["text"].num_chunks else pa.array([], pa.string())
        windows = _index(start, text, _item_windows(texts, part["name"].to_pylist(), window))
        if block < blocks - 1:
            found = _mark(start.select(F.col(text).alias("text")), "text", windows).where("n_hit > 0")
            parts.append(checkpoint(
                found.select(F.xxhash64("text").alias("text_key"), F.hash("text").alias("text_check"), "hit_spans", "found_items")
                .dropDuplicates(["text_key", "text_check"])))
    out = _mark(_add_up(start, text, parts) if parts else start, text, windows)
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
