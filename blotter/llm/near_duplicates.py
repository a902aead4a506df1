"""MinHash near-duplicate detection with circulant signatures and exact verification.

Two permutations make the whole signature: the first scatters a document's
shingles, the second, shifted by one place for each further coordinate, ranks
them; a coordinate is the smallest rank. Coordinates are cut into bands, and
texts that agree on a band meet in a bucket.

Texts with equal shingle sets are one class from the start, so exact copies
cost nothing further. Buckets are compared in cells of bounded size that hold
the whole texts, and only pairs whose full shingle sets are similar enough
leave a cell. A prefix filter there spares texts that share a frame and little
more, however many, from being compared with each other. A pair is compared in its first common bucket alone, and not at
all once its texts are already linked through others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import text_column, with_arrow_columns
from blotter.llm.words import LOWER_VALUES, NOT_SPACE, find_words, hash_ngrams, mix, text_of_word, text_slices
from blotter.operators.components import components
from blotter.sources.lineage import checkpoint

SHINGLE = 5
BANDS = 32
ROWS = 4
#: Similarity 0.75 as a fraction, so that the comparison is exact.
SIMILAR = (3, 4)
CELL_BYTES = 4 << 20
SIGNING_BYTES = 1 << 20

LINK = "a bigint, b bigint"


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def shingle_sets(column: pa.Array, max_bytes: int = SIGNING_BYTES):
    """For slices of the column: its first row, all shingle hashes, and where each row's begin."""
    for texts in text_slices(column, max_bytes):
        words = find_words(texts, NOT_SPACE, LOWER_VALUES)
        text = text_of_word(words.bounds)
        grams = hash_ngrams(words.hashes, SHINGLE)
        whole = text[:len(grams)] == text[SHINGLE - 1:][:len(grams)]
        grams, owner = grams[whole], text[:len(grams)][whole]
        sizes = np.diff(words.bounds)
        short = []
        for n in range(1, SHINGLE):
            rows = np.flatnonzero(sizes == n)
            if len(rows):
                short.append((hash_ngrams(words.hashes, n)[words.bounds[rows]], rows))
        if short:
            grams = np.concatenate([grams, *[g for g, _ in short]])
            owner = np.concatenate([owner, *[r for _, r in short]])
            order = np.argsort(owner, kind="stable")
            grams, owner = grams[order], owner[order]
        yield texts.first, grams, np.searchsorted(owner, np.arange(len(sizes) + 1))


def signatures(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The signature of every row that has shingles, one row each."""
    begin = bounds[:-1][np.diff(bounds) > 0]
    scattered = _permute((grams >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x5BD1E995))
    out = np.empty((len(begin), BANDS * ROWS), np.uint32)
    for k in range(BANDS * ROWS if len(begin) else 0):
        out[:, k] = np.minimum.reduceat(_permute(scattered + np.uint32(k)), begin)
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each signature."""
    parts = signature.astype(np.uint64).reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for row in range(ROWS):
        key = mix(key * np.uint64(0x100000001B3) + parts[:, :, row])
    return key.view(np.int64)


def _sign(batch: pa.RecordBatch, text: str) -> list:
    sizes, classes, keys = [], [], []
    for _, grams, bounds in shingle_sets(text_column(batch, text)):
        for i in range(len(bounds) - 1):
            own = np.unique(grams[bounds[i]:bounds[i + 1]])
            sizes.append(len(own))
            classes.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)) if len(own) else None)
        keys.append((np.diff(bounds) > 0, bands(signatures(grams, bounds))))
    has = np.concatenate([k[0] for k in keys] or [np.zeros(0, bool)])
    offsets = np.r_[0, np.cumsum(has * BANDS)].astype(np.int32)
    flat = np.concatenate([k[1].ravel() for k in keys] or [np.zeros(0, np.int64)])
    return [pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(flat))]


def _classes_only(batch: pa.RecordBatch, text: str) -> list:
    sizes, classes = [], []
    for _, grams, bounds in shingle_sets(text_column(batch, text)):
        for i in range(len(bounds) - 1):
            own = np.unique(grams[bounds[i]:bounds[i + 1]])
            sizes.append(len(own))
            classes.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)) if len(own) else None)
    return [pa.array(sizes, pa.int64()), pa.array(classes, pa.int64())]


class _RarestShingles:
    """Which sets of a cell can be similar, by the rarest shingles of each. Sets are in order of size.

    Let shingles be ordered by how rarely they occur in the cell. Of two similar
    sets x and y, x the smaller, at least 3/4 of y and 6/7 of x are common. So one
    of the first shingles of y, all but 3/4 and one more, is among those of x, all
    but 6/7 and one more. Texts with little more than a frame in common share none.
    """

    def __init__(self, sets: list[np.ndarray]):
        size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), size)
        _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.lexsort((shingle, count[shingle], owner))
        left = np.repeat(np.cumsum(size), size) - np.arange(len(order))
        common, whole = SIMILAR
        held = order[left * (common + whole) >= 2 * common * size[owner]]
        asked = order[left * whole >= common * size[owner]]
        held = held[np.argsort(shingle[held], kind="stable")]
        self.holder, self.count = owner[held], np.bincount(shingle[held], minlength=len(count))
        self.begin = np.cumsum(self.count) - self.count
        # Only shingles that a set before this one holds are worth asking for.
        first = np.full(len(count), len(sets))
        np.minimum.at(first, shingle[held], owner[held])
        asked = asked[first[shingle[asked]] < owner[asked]]
        self.asked, self.bounds = shingle[asked], np.searchsorted(owner[asked], np.arange(len(sets) + 1))

    def partners(self, i: int) -> np.ndarray:
        """For each set before set i, whether the two can be similar."""
        mine = self.asked[self.bounds[i]:self.bounds[i + 1]]
        count = self.count[mine]
        place = np.arange(count.sum()) + np.repeat(self.begin[mine] - np.cumsum(count) + count, count)
        out = np.zeros(len(self.bounds) - 1, bool)
        out[self.holder[place]] = True
        return out[:i]


def _links_in_cell(cell: pa.Table) -> pa.Table:
    """Links between similar texts of a cell; of two blocks, only links from one to the other."""
    cell = cell.combine_chunks()
    node, block = cell["node"].to_numpy(), cell["block"].to_numpy()
    band = int(cell["band"][0].as_py())
    apart = cell["first_block"][0].as_py() != cell["second_block"][0].as_py()
    sets, keys = [], []
    for _, grams, bounds in shingle_sets(cell["text"].chunk(0)):
        sets += [np.unique(grams[bounds[i]:bounds[i + 1]]) for i in range(len(bounds) - 1)]
        keys.append(bands(signatures(grams, bounds)))
    order = np.argsort([len(s) for s in sets], kind="stable")
    node, block, keys, sets = node[order], block[order], np.concatenate(keys)[order], [sets[i] for i in order]
    size, rarest = np.array([len(s) for s in sets]), _RarestShingles(sets)
    group, links = np.arange(len(node)), []
    for i in np.flatnonzero(np.diff(rarest.bounds)):
        others = np.flatnonzero(group[:i] != group[i])
        if apart:
            others = others[block[others] != block[i]]
        others = others[size[others] * SIMILAR[1] >= size[i] * SIMILAR[0]]
        if len(others):
            others = others[rarest.partners(i)[others]]
        others = others[(keys[others] == keys[i]).argmax(1) == band]
        if not len(others):
            continue
        theirs = np.concatenate([sets[j] for j in others])
        found = sets[i][np.minimum(np.searchsorted(sets[i], theirs), size[i] - 1)] == theirs
        both = np.add.reduceat(found, np.cumsum(size[others]) - size[others], dtype=np.int64)
        for j in others[both * SIMILAR[1] >= (size[others] + size[i] - both) * SIMILAR[0]]:
            if group[j] != group[i]:
                links.append((node[i], node[j]))
                group[group == group[j]] = group[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _compare(members: DataFrame) -> DataFrame:
    return (members.groupBy("bucket", "first_block", "second_block")
            .applyInArrow(_links_in_cell, LINK))


def _links(docs: DataFrame, id: str, text: str, signed: DataFrame) -> DataFrame:
    """All links needed to connect similar classes."""
    classes = (signed.where("class is not null").groupBy(F.col("class").alias("node"))
               .agg(F.min(F.struct("id", "text_key")).alias("rep"), F.first("bands").alias("bands"),
                    F.first("bytes").alias("bytes")))
    placed = classes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = placed.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader <> last")
    met = checkpoint(placed.join(shared.select("bucket", "leader"), "bucket")
                     .join(classes.select("node", "rep", "bytes"), "node"))
    # Buckets with the same members would compare the same pairs: the first band's is enough.
    buckets = (met.groupBy("bucket", "band")
               .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("node").alias("mark"), F.min("node").alias("first"),
                    F.sum("bytes").alias("all_bytes"))
               .groupBy("first", "n", "mark").agg(F.min(F.struct("band", "bucket", "all_bytes")).alias("b"))
               .select("b.bucket", (F.floor(F.col("b.all_bytes") / CELL_BYTES).cast("int") + 1).alias("blocks")))
    members = checkpoint(met.join(buckets, "bucket").withColumn(
        "block", F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks")).cast("int")))
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    full = (members.join(texts, F.col("id").eqNullSafe(F.col("rep.id")) & (F.col("text_key") == F.col("rep.text_key")))
            .select("bucket", "band", "node", "block", "blocks", "leader", "text"))
    # First each block by itself, with the bucket's leader, which connects most of a large group.
    alone = full.withColumn(
        "first_block", F.explode(F.when(F.col("node") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1))
                                 .otherwise(F.array("block")))).withColumn("second_block", F.col("first_block"))
    links = checkpoint(_compare(alone))
    wide = members.where("blocks > 1")
    if wide.isEmpty():
        return links
    # Then, where a bucket of several blocks is not yet one component, its blocks with each other.
    roots = components(links)
    open_buckets = (wide.join(roots, "node", "left").groupBy("bucket")
                    .agg(F.min(F.coalesce("root", "node")).alias("low"), F.max(F.coalesce("root", "node")).alias("high"))
                    .where("low <> high").select("bucket"))
    across = (full.where("blocks > 1").join(open_buckets, "bucket")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("other <> block")
              .withColumn("first_block", F.least("block", "other")).withColumn("second_block", F.greatest("block", "other")))
    return checkpoint(links.union(_compare(across)))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each document's group of near duplicates.

    Words are separated by white space, A-Z in lower case. A document's set is
    its distinct runs of five words; a shorter text is one run. Documents are
    linked if their sets have a Jaccard similarity of 0.75 or more. Added
    columns: ``n_shingles``, the set's size; ``component_id``, the smallest id
    among the documents that links lead to; ``kept``, true for that document;
    ``repeated``, true if several rows of the group carry that id.

    Texts without words, and null texts, are linked with nothing: their group
    is the row itself. A row without id counts as after all others: it is kept
    only if its whole group has no id. Rows that repeat an id are rows of their
    own. Input columns with an added column's name are replaced.
    """
    return _with_groups(docs, id, text).drop("_root")


def _with_groups(docs: DataFrame, id: str, text: str) -> DataFrame:
    """The result of ``near_duplicates`` with ``_root``, which tells groups apart even if they share an id or have none."""
    signed = checkpoint(with_arrow_columns(
        docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"),
                    F.octet_length(text).cast("bigint").alias("bytes")),
        "n_shingles bigint, class bigint, bands array<bigint>", lambda batch: _sign(batch, "text"), drop=("text",)))
    links = _links(docs, id, text, signed)
    ids = signed.where("class is not null").groupBy("class", "id").agg(F.count(F.lit(1)).alias("rows"))
    grouped = (ids.join(components(links).toDF("class", "root"), "class", "left")
               .withColumn("root", F.coalesce("root", "class")))
    # Ids sort before null here, and the number of rows comes with the smallest.
    first = (grouped.groupBy("root", "id").agg(F.sum("rows").alias("rows")).groupBy("root")
             .agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "rows")).alias("first")))
    groups = (grouped.select("class", "root").distinct().join(first, "root")
              .select(F.col("class").alias("_class"), F.col("root").alias("_root"), F.col("first.id").alias("_id"),
                      (F.col("first.rows") > 1).alias("_many")))
    added = ("component_id", "kept", "repeated")
    marked = with_arrow_columns(docs.drop(*[c for c in docs.columns if c.lower() in added]),
                                "n_shingles bigint, _class bigint", lambda batch: _classes_only(batch, text))
    return (marked.join(groups, "_class", "left")
            .withColumn("component_id", F.when(F.col("_class").isNull(), F.col(id)).otherwise(F.col("_id")))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col(id)))
            .withColumn("repeated", F.coalesce("_many", F.lit(False)))
            .drop("_class", "_id", "_many"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, and its own columns only."""
    kept = _with_groups(docs, id, text).where("kept")
    if docs.groupBy(id).count().where("count > 1").isEmpty():
        return kept.select(docs.columns)
    single = kept.where("not repeated").select(docs.columns)
    return single.union(kept.where("repeated").dropDuplicates(["_root"]).select(docs.columns))
