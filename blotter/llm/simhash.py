"""SimHash near-duplicate detection: one 64-bit fingerprint per text, and groups of fingerprints a few bits apart.

Fingerprints that differ in at most two bits agree on at least one of any three
groups of bits, so they meet in a cell of fingerprints that agree there. A
crowded cell is split again by the bits that it leaves open, which loses no
pair for the same reason, until no cell holds more than ``CELL`` fingerprints.

Inside the cells fingerprints are compared bit plane by bit plane: a word holds
one bit of 64 fingerprints, and differences are counted for 64 pairs at once.
Equal fingerprints are one from the start, however many texts have them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from blotter.llm.frames import text_column, with_arrow_columns
from blotter.operators.components import components
from blotter.sources.lineage import checkpoint

SHINGLE = 3
SEED = 42
BITS = 64
#: Fingerprints in a cell. A cell that leaves ten bits open cannot hold more.
CELL = 1024
#: So many crowded cells, of 16 bytes each, are sent to every executor; more are joined by a shuffle.
BROADCAST_CELLS = 1_000_000
BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Sets compared at once, which bounds the memory for their pairs.
SETS = 64
#: Planes between two looks at which words still hold a close pair.
STRIDE = 8


def _shingles(text: bytes) -> Iterator[Iterator[bytes]]:
    """The runs of three words of a text, block by block, so that a long one is never held as words at once."""
    text, start, words, short = text.lower(), 0, [], True
    while start < len(text):
        end = SPACE.search(text, start + BLOCK_BYTES)
        end = end.start() if end else len(text)
        words = words[1 - SHINGLE:] + text[start:end].split()
        start = end
        if len(words) >= SHINGLE:
            short = False
            yield map(b" ".join, zip(*[words[i:] for i in range(SHINGLE)]))
    if short and words:
        yield iter([b" ".join(words)])


def fingerprint(text: bytes) -> int:
    """The bits that are set in more than half of the text's shingle hashes, as a signed number; 0 without words."""
    ones, n = np.zeros(BITS, np.int64), 0
    for shingles in _shingles(text):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash of each text's runs of three words, repeats included.

    White space separates words, and A-Z count as lower case. A shorter text is
    one run; a null text and one without words have the fingerprint 0. An input
    column of that name is replaced.
    """
    def compute(batch: pa.RecordBatch) -> list:
        texts = text_column(batch, text).cast(pa.binary())
        return [pa.array([fingerprint(t.as_py() or b"") for t in texts], pa.int64())]

    return with_arrow_columns(docs, "fingerprint bigint", compute)


def _thirds(mask: int) -> list[int]:
    """``mask`` with another third of its open bits added, in each of the three ways."""
    left = [1 << i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(left[len(left) * i // 3:len(left) * (i + 1) // 3]) for i in range(3)]


def _masks(masks: list[int]) -> Column:
    return F.array(*[F.lit(m - (1 << BITS) if m >> BITS - 1 else m).cast("bigint") for m in masks])


def _placed(prints: DataFrame, masks: Column) -> DataFrame:
    """Each fingerprint once for each mask, with the bits that its cell there has in common."""
    return (prints.select("fingerprint", F.explode(masks).alias("mask"))
            .withColumn("common", F.col("fingerprint").bitwiseAND(F.col("mask"))))


def _cells(prints: DataFrame) -> DataFrame:
    """``members``: sets of at most ``CELL`` fingerprints. Any two that are close have a set in common."""
    cell, masks, found = ["mask", "common"], _thirds(0), None
    placed = _placed(prints, _masks(masks))
    while True:
        crowded = checkpoint(placed.groupBy(cell).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CELL).select(cell))
        n_crowded = crowded.count()
        if n_crowded <= BROADCAST_CELLS:
            crowded = F.broadcast(crowded)
        roomy = placed.join(crowded, cell, "left_anti") if n_crowded else placed
        sets = roomy.groupBy(cell).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
        found = sets.select("members") if found is None else found.union(sets.select("members"))
        if not n_crowded:
            return found
        finer = F.create_map(*[c for m in masks for c in (_masks([m])[0], _masks(_thirds(m)))])
        placed = checkpoint(_placed(placed.join(crowded, cell, "left_semi"), finer[F.col("mask")]))
        masks = [third for m in masks for third in _thirds(m)]


def close_pairs(prints: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j of fingerprints that differ in at most two bits: all with j before ``ends[i]``, and some others.

    Plane b holds bit b of all fingerprints, 64 to a word. Each place of the
    counters stands for one fingerprint against one such word: two words of
    bits count the differences of its 64 pairs, a third notes which have more
    than two. Where all 64 have, the remaining planes are not looked at.
    """
    n, full = len(prints), ~np.uint64(0)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    planes = np.packbits(np.pad(bits, ((0, 0), (0, -n % 64))), axis=1, bitorder="little")
    planes = np.ascontiguousarray(planes).view(np.uint64)
    own = np.where(bits, full, np.uint64(0))
    words = (ends - 1) // 64 - np.arange(n) // 64 + 1
    row = np.repeat(np.arange(n), words)
    word = row // 64 + np.arange(len(row)) - np.repeat(np.cumsum(words) - words, words)
    one, two, more = (np.zeros(len(row), np.uint64) for _ in range(3))
    for b in range(BITS):
        differ = planes[b][word] ^ own[b][row]
        carry = one & differ
        one ^= differ
        two |= carry
        more |= two & one
        if b % STRIDE == STRIDE - 1:
            near = more != full
            row, word, one, two, more = row[near], word[near], one[near], two[near], more[near]
    pair, bit = np.nonzero(np.unpackbits((~more).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    i, j = row[pair], word[pair] * 64 + bit
    real = (i < j) & (j < n)
    return i[real], j[real]


def _connect(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of n things the first one that the links i, j lead to."""
    first = np.arange(n)
    while True:
        moved = first.copy()
        np.minimum.at(moved, i, first[j])
        np.minimum.at(moved, j, first[i])
        moved = moved[moved]
        if (moved == first).all():
            return first
        first = moved


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the close fingerprints of each set, fewer than the sets have members."""
    for batch in batches:
        for first in range(0, batch.num_rows, SETS):
            sets = batch.column(0).slice(first, SETS)
            prints, sizes = sets.flatten().to_numpy(), sets.value_lengths().to_numpy()
            near = _connect(*close_pairs(prints, np.repeat(np.cumsum(sizes), sizes)), len(prints))
            moved = np.flatnonzero(near != np.arange(len(prints)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[near[moved]])], names=["a", "b"])


def group_fingerprints(docs: DataFrame, id: str = "doc_id", fingerprint: str = "fingerprint") -> DataFrame:
    """``docs`` with ``component_id``, the smallest id that links from a row's fingerprint lead to.

    Fingerprints are linked if they differ in at most two bits. Null ids count
    only where a whole group has no other: its ``component_id`` is null. A row
    without fingerprint is a group of its own. An input column called
    ``component_id`` is replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == "component_id"])
    prints = checkpoint(docs.where(F.col(fingerprint).isNotNull()).groupBy(F.col(fingerprint).alias("fingerprint"))
                        .agg(F.min(id).alias("first")))
    # The hash of a number is a number of its own. It scatters neighbours, which components() needs to be quick.
    links = _cells(prints).mapInArrow(_links, "a bigint, b bigint").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    grouped = (prints.withColumn("node", F.xxhash64("fingerprint")).join(components(links), "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    found = grouped.join(firsts, "root").select(F.col("fingerprint").alias("_fingerprint"), "component_id")
    out = docs.join(found, docs[fingerprint] == found["_fingerprint"], "left")
    alone = F.when(docs[fingerprint].isNull(), docs[id]).otherwise(found["component_id"])
    return out.select(*[docs[c] for c in docs.columns], alone.alias("component_id"))
