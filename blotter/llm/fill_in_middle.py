"""Fill-in-the-middle training texts: a document's middle moves behind its ends, between markers.

Cuts are drawn in characters, but texts are cut as UTF-8 bytes. Only the
characters of several bytes are listed, with the bytes they take beyond one;
everything between them is ASCII, where a character is a byte. A binary search
in that list turns a cut in characters into one in bytes, and back.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.llm.words import text_slices

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ADDED = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class WideCharacters(NamedTuple):
    """The characters of several bytes in some bytes of UTF-8, in order.

    ``chars`` and ``bytes`` are their places, ``excess[i]`` the bytes beyond one that the first i of them take.
    """

    chars: np.ndarray
    bytes: np.ndarray
    excess: np.ndarray


def wide_characters(data: np.ndarray) -> WideCharacters:
    places = np.flatnonzero(data >= 0xC0)
    lead = data[places]
    excess = np.r_[0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))]
    return WideCharacters(places - excess[:-1], places, excess)


def to_bytes(wide: WideCharacters, chars: np.ndarray) -> np.ndarray:
    """Cuts between characters as cuts between bytes."""
    return chars + wide.excess[np.searchsorted(wide.chars, chars)]


def to_chars(wide: WideCharacters, cuts: np.ndarray) -> np.ndarray:
    """Cuts between bytes, none of them inside a character, as cuts between characters."""
    return cuts - wide.excess[np.searchsorted(wide.bytes, cuts)]


def _draws(id: str, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)])


def fill_in_middle(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with each text cut in three and its middle put last.

    Added columns: ``n``, the text's characters; ``form``, ``psm`` for prefix,
    suffix, middle, ``spm`` for suffix, prefix, middle, or ``plain``;
    ``prefix_chars`` and ``middle_chars``, null for plain texts; ``output``.

    ``plain_percent`` of the documents stay as they are, and so do empty texts
    and texts that hold a marker, which could not be restored. Of the others,
    ``suffix_first_percent`` have the suffix first. Null texts count as empty.
    A row without id draws as if its id were empty; equal ids draw alike. Input
    columns with an added column's name are replaced.
    """
    new = StructType.fromDDL(ADDED)
    kept = [f for f in docs.schema if f.name.lower() not in new.names]
    at, width = docs.columns.index(text), len(docs.columns)
    stays = [docs.columns.index(f.name) for f in kept]
    schema = StructType(kept + list(new))

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(at)):
                part = batch.slice(texts.first, len(texts.offsets) - 1)
                draws = part.column(width).flatten().to_numpy().reshape(-1, 4)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in stays] + _rearranged(texts.data, texts.offsets, draws), names=schema.names)

    def _rearranged(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> list[pa.Array]:
        wide = wide_characters(data)
        first = to_chars(wide, offsets)
        n = np.diff(first)
        cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        low, high = (to_bytes(wide, first[:-1] + cuts[:, i]) for i in (0, 1))
        whole, forms, outputs = data.tobytes(), [], []
        for start, a, b, end, share, order in zip(offsets[:-1], low, high, offsets[1:], draws[:, 2] % 100, draws[:, 3] % 100):
            own = whole[start:end]
            if not own or share >= 100 - plain_percent or any(mark in own for mark in (PREFIX, SUFFIX, MIDDLE)):
                forms.append("plain")
                outputs.append(own)
                continue
            ends = [PREFIX + whole[start:a], SUFFIX + whole[b:end]]
            forms.append("spm" if order < suffix_first_percent else "psm")
            outputs.append(b"".join([*(ends[::-1] if forms[-1] == "spm" else ends), MIDDLE, whole[a:b]]))
        plain = np.array([form == "plain" for form in forms], bool)
        return [pa.array(n, pa.int64()), pa.array(forms, pa.string()), pa.array(cuts[:, 0], pa.int64(), mask=plain),
                pa.array(cuts[:, 1] - cuts[:, 0], pa.int64(), mask=plain), pa.array(outputs, pa.binary()).view(pa.string())]

    return docs.select("*", _draws(id, seed).alias("_draws")).mapInArrow(run, schema)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` made an output from; an empty one where there was none."""
    parts = F.split(F.col(output), "<[PSM]>", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    return (F.when(F.col(form) == "psm", F.concat(*[F.get(parts, i) for i in order["psm"]]))
            .when(F.col(form) == "spm", F.concat(*[F.get(parts, i) for i in order["spm"]]))
            .otherwise(F.col(output)))
