"""Removing passages that a corpus already holds in an earlier document.

Every run of thirteen words is hashed, and equal runs meet by hash: each task
sends, for every range of hash values, one block with the hashes of many
documents, and the task that receives a range finds out which runs also start
in a document with a smaller id. Stretches of such runs go back the same way, in
one block for many documents.

Within a slice of texts only the earliest document sends a run that several of
them share; the others are already known to repeat it. A run that is common to
much of the corpus therefore stays small wherever it meets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import text_column, with_arrow_columns
from blotter.llm.words import NOT_SPACE, covered, find_words, hash_ngrams, mix, text_of_word, text_slices

WINDOW = 13
#: Text bytes whose runs one range of hash values gets, on average.
RANGE_BYTES = 16 << 20
SLICE_BYTES = 4 << 20

SENT = "range bigint, ids binary, sizes binary, hashes binary"
#: ``spans`` holds first and end run of each stretch in turn, counted among the runs that ``mark`` sums up.
STRETCHES = "range:bigint,mark:bigint,spans:array<int>"
BLOCKS = f"part bigint, found array<struct<id:bigint,{STRETCHES}>>"
FOUND = f"id bigint, _found array<struct<{STRETCHES}>>"
#: The range that stands for what a document's own slice already showed.
LOCAL = -1


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _begins(*keys: np.ndarray) -> np.ndarray:
    """Where each stretch of equal keys begins."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    change = np.ones(len(keys[0]), bool)
    change[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(change)


def _earlier(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which runs also start in a document with a smaller id."""
    order = np.argsort(hashes, kind="stable")
    begin = _begins(hashes[order])
    least = np.repeat(np.minimum.reduceat(ids[order], begin), np.diff(np.r_[begin, len(order)])) if len(order) else ids
    out = np.zeros(len(hashes), bool)
    out[order] = ids[order] > least
    return out


def _stretches(marked: np.ndarray, begin: np.ndarray, ids: np.ndarray, ranges: np.ndarray,
               hashes: np.ndarray) -> pa.RecordBatch:
    """Stretches of marked runs in the groups that begin at ``begin`` and hold a marked one."""
    group = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(marked)]))
    first = marked.copy()
    first[1:] &= ~marked[:-1] | (group[1:] != group[:-1])
    last = marked.copy()
    last[:-1] &= ~marked[1:] | (group[1:] != group[:-1])
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    owner = group[starts]
    has = owner[_begins(owner)]
    flat = np.stack([starts - begin[owner], ends - begin[owner]], 1).astype(np.int32).ravel()
    offsets = np.r_[2 * _begins(owner), len(flat)].astype(np.int32)
    marks = np.add.reduceat(hashes, begin).view(np.int64)[has] if len(begin) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[has], pa.int64()), pa.array(ranges[has], pa.int64()), pa.array(marks, pa.int64()),
         pa.ListArray.from_arrays(offsets, pa.array(flat))], names=["id", "range", "mark", "spans"])


def _send(batches, ranges: int, window: int):
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for texts in text_slices(batch.column(1), SLICE_BYTES):
            words = find_words(texts, NOT_SPACE)
            text = text_of_word(words.bounds)
            whole = np.flatnonzero(text[:max(0, len(text) - window + 1)] == text[window - 1:])
            hashes, text = hash_ngrams(words.hashes, window)[whole], text[whole]
            run_ids = ids[texts.first + text]
            known = _earlier(hashes, run_ids)
            if known.any():
                begin = _begins(text)
                local = _stretches(known, begin, run_ids[begin], np.full(len(begin), LOCAL), hashes)
                packed = pa.BufferOutputStream()
                with pa.ipc.new_stream(packed, local.schema) as stream:
                    stream.write_batch(local)
                # Any task can pass these on; they go round by the slice's first id.
                yield _block([ranges + int(run_ids[0]) % ranges], [b""], [b""], [packed.getvalue().to_pybytes()])
            hashes, text, run_ids = hashes[~known], text[~known], run_ids[~known]
            order = np.argsort(_range_of(hashes, ranges), kind="stable")
            hashes, text, run_ids = hashes[order], text[order], run_ids[order]
            place = _range_of(hashes, ranges)
            entry = _begins(place, text)
            sizes = np.diff(np.r_[entry, len(place)]).astype(np.int32)
            of_range = _begins(place)
            cuts, entry_cuts = np.r_[of_range, len(place)], np.searchsorted(entry, np.r_[of_range, len(place)])
            yield _block(place[of_range],
                         [run_ids[entry[a:b]].tobytes() for a, b in zip(entry_cuts, entry_cuts[1:])],
                         [sizes[a:b].tobytes() for a, b in zip(entry_cuts, entry_cuts[1:])],
                         [hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])


def _block(ranges, ids: list[bytes], sizes: list[bytes], hashes: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ranges, pa.int64()), pa.array(ids, pa.binary()), pa.array(sizes, pa.binary()),
         pa.array(hashes, pa.binary())], names=["range", "ids", "sizes", "hashes"])


def _by(keys: np.ndarray, name: str, rows: pa.Table | pa.RecordBatch, into: str) -> pa.Table:
    """One row for each key, with its ``rows`` as a list of structs."""
    order = np.argsort(keys, kind="stable")
    rows = pa.Table.from_batches([rows]) if isinstance(rows, pa.RecordBatch) else rows
    columns = [c.combine_chunks() for c in rows.take(pa.array(order)).columns]
    begin = _begins(keys[order])
    found = pa.StructArray.from_arrays([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns], rows.column_names)
    return pa.table({name: keys[order][begin], into: pa.ListArray.from_arrays(np.r_[begin, len(order)].astype(np.int32), found)})


def _back(rows: pa.Table | pa.RecordBatch, ranges: int) -> pa.Table:
    """``rows`` in blocks, each for a part of the documents."""
    return _by(_range_of(mix(rows["id"].to_numpy().astype(np.uint64)), ranges), "part", rows, "found")


def _gather(blocks: pa.Table) -> pa.Table:
    """What was found for each document of a part."""
    rows = pa.Table.from_struct_array(blocks["found"].combine_chunks().flatten())
    return _by(rows["id"].to_numpy(), "id", rows.drop_columns("id"), "_found")


def _meet(blocks: pa.Table, ranges: int) -> pa.Table:
    place = blocks["range"][0].as_py()
    if place >= ranges:
        return _back(pa.concat_tables([pa.ipc.open_stream(b.as_buffer()).read_all() for b in blocks["hashes"]]), ranges)

    def joined(name: str, kind) -> np.ndarray:
        return np.concatenate([np.frombuffer(b.as_buffer(), kind) for b in blocks[name]])

    ids, sizes, hashes = joined("ids", np.int64), joined("sizes", np.int32), joined("hashes", np.uint64)
    found = _stretches(_earlier(hashes, np.repeat(ids, sizes)), np.cumsum(sizes, dtype=np.int64) - sizes,
                       ids, np.full(len(ids), place), hashes)
    return _back(found, ranges)


def _marked_runs(hashes: np.ndarray, found: list[dict], ranges: int) -> np.ndarray:
    """Which runs of one document are repeated, from what was found for its id."""
    out = np.zeros(len(hashes), bool)
    total = int(hashes.sum(dtype=np.uint64).view(np.int64))
    for row in found:
        if row["range"] == LOCAL and row["mark"] == total:
            for a, b in zip(row["spans"][::2], row["spans"][1::2]):
                out[a:b] = True
    sent = np.flatnonzero(~out)
    place = _range_of(hashes[sent], ranges)
    order = np.argsort(place, kind="stable")
    sent, place = sent[order], place[order]
    for row in found:
        if row["range"] != LOCAL:
            mine = sent[np.searchsorted(place, row["range"]):np.searchsorted(place, row["range"], "right")]
            if int(hashes[mine].sum(dtype=np.uint64).view(np.int64)) == row["mark"]:
                for a, b in zip(row["spans"][::2], row["spans"][1::2]):
                    out[mine[a:b]] = True
    return out


def _remove(batch: pa.RecordBatch, text: str, ranges: int, window: int) -> list:
    found = text_column(batch, "_found")
    n_words, n_removed, sizes, parts = [], [], [], []
    for texts in text_slices(text_column(batch, text), SLICE_BYTES):
        words = find_words(texts, NOT_SPACE)
        runs = hash_ngrams(words.hashes, window)
        gone = np.zeros(len(words.hashes), bool)
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
            here = found[texts.first + i]
            if here.is_valid and b - a >= window:
                marked = _marked_runs(runs[a:b - window + 1], here.as_py(), ranges)
                gone[a:b] = covered(b - a, np.flatnonzero(marked), window)
        total = np.r_[0, np.cumsum(gone)]
        n_words.append(np.diff(words.bounds))
        n_removed.append(total[words.bounds[1:]] - total[words.bounds[:-1]])
        kept = np.flatnonzero(~gone)
        owner = text_of_word(words.bounds)[kept]
        # The byte after a word that is not its text's last is white space: one space stands for it.
        ends = words.ends[kept] + np.r_[owner[1:] == owner[:-1], np.zeros(min(1, len(kept)), bool)]
        data = np.where(NOT_SPACE[texts.data], texts.data, np.uint8(32))
        change = np.bincount(words.starts[kept], minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
        parts.append(data[np.cumsum(change)[:len(data)] > 0])
        length = np.r_[0, np.cumsum(ends - words.starts[kept])]
        sizes.append(np.diff(length[np.searchsorted(owner, np.arange(len(words.bounds)))]))
    if not parts:
        return [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.string())]
    offsets = np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int32)
    kept_text = pa.Array.from_buffers(pa.string(), len(offsets) - 1,
                                      [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(parts))])
    return [pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed)), kept_text]


def remove_shared_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with each text less the passages that an earlier document holds.

    Words are separated by white space and taken as they are. A word goes if it
    lies in a run of ``window`` words that also starts in a document with a
    smaller id; runs are judged on the texts as given. Added columns:
    ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by one space.

    Null and empty texts have no words. Rows without id come neither before nor
    after others and stay whole. Rows that repeat an id are one document: they
    take nothing from each other. Input columns with an added column's name are replaced.
    """
    given = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    if not given.groupBy("id").count().where("count > 1").isEmpty():
        # What is found goes back by id and text, so a repeated row has to have sent its runs from one place.
        given = given.distinct()
    ranges = int((given.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES) + 1
    found = (given.mapInArrow(lambda batches: _send(batches, ranges, window), SENT)
             .groupBy("range").applyInArrow(lambda blocks: _meet(blocks, ranges), BLOCKS)
             .groupBy("part").applyInArrow(_gather, FOUND)
             .withColumnRenamed("id", "_id"))
    joined = docs.join(found, F.col(id).cast("bigint") == F.col("_id"), "left").drop("_id")
    return with_arrow_columns(joined, "n_words bigint, n_removed bigint, kept_text string",
                              lambda batch: _remove(batch, text, ranges, window), drop=("_found",))
