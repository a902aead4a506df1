"""Token counts of byte-level BPE tokenizers by a compiled finite-state transducer.

The merge table is turned into a deterministic transducer over bytes whose
transitions say by how much the token count changes. A state holds what later
bytes can depend on: for each recent position from which a token could still
grow, the bytes since then and the token that ended there. The last token of a
prefix is the one that starts at such a position and stays apart from the token
before it when the two are encoded together. States and transitions are made
when first needed.

Texts are cut into chunks at the tokenizer's split points, where the transducer
is always back in its first state. A chunk's state map is therefore one number,
and the maps compose by a prefix sum over the chunks.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer as TokenizerFile
from tokenizers.pre_tokenizers import PreTokenizer

from blotter.llm.frames import text_column, with_arrow_columns
from blotter.llm.words import BYTE_VALUES, Texts, text_slices, word_hashes

SPACE, WHITE, LETTER, NUMBER, OTHER = range(1, 6)
#: A transducer that has grown to this many transitions and remembered pairs starts anew, so that it takes some 200 MB.
LARGEST = 900_000
LIMIT = 512


class Tokenizer(NamedTuple):
    """What token counts depend on: ranked merges, the kind of every character, special strings."""

    ranks: dict[tuple[bytes, bytes], int]
    kinds: np.ndarray
    special: list[bytes]


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _character_kinds(split: PreTokenizer) -> np.ndarray:
    """The kind of every character. The splitter itself says which of the newest letters and numbers it knows."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    kinds = np.full(len(every) + 0x800, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", WHITE), (" ", SPACE)):
        kinds[[ord(c) for c in regex.findall(pattern, every)]] = kind
    for char in regex.findall(r"[\p{L}\p{N}]", every):
        if unicodedata.category(char) == "Cn" and len(split.pre_tokenize_str(f"a{char}1")) == 3:
            kinds[ord(char)] = OTHER
    return kinds


def load_tokenizer(path: str) -> Tokenizer:
    """Read the JSON file of a byte-level BPE tokenizer that splits by the usual word pattern."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    split = content["pre_tokenizer"]
    if split["type"] != "ByteLevel" or split["add_prefix_space"] or content["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    to_byte = _printable_bytes()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
    ranks = {(bytes(to_byte[c] for c in a), bytes(to_byte[c] for c in b)): i for i, (a, b) in enumerate(pairs)}
    return Tokenizer(ranks, _character_kinds(TokenizerFile.from_file(path).pre_tokenizer), [t["content"].encode() for t in content["added_tokens"]])


class Transducer:
    """Counts the tokens of a chunk, one transition for each byte."""

    def __init__(self, ranks: dict[tuple[bytes, bytes], int]):
        self.ranks = ranks
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in ranks}
        self.prefixes = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.states, self.numbers, self.steps, self.size = [], {}, [], 0
        self._number(((b"", b"", 0),))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _start_anew(self, state: int) -> int:
        """Forget all but the first state and ``state``, and return the latter's new number."""
        kept = self.states[0], self.states[state]
        for known in (self.apart, self.states, self.numbers, self.steps):
            known.clear()
        self.size = 0
        return [self._number(s) for s in kept][1]

    def _encode(self, text: bytes) -> list[bytes]:
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, before: bytes, token: bytes) -> bool:
        if (before, token) not in self.apart:
            self.apart[before, token] = self._encode(before + token) == [t for t in (before, token) if t]
        return self.apart[before, token]

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        if self.size + len(self.apart) >= LARGEST:
            state = self._start_anew(state)
        grown = [(since + bytes([byte]), token, count) for since, token, count in self.states[state]]
        last, change = next((since, count + 1) for since, token, count in grown
                            if since in self.tokens and self._stay_apart(token, since))
        after = (*((since, token, count - change) for since, token, count in grown if since in self.prefixes),
                 (b"", last, 0))
        self.steps[state][byte] = self._number(after), change
        self.size += 1
        return self.steps[state][byte]

    def count(self, chunk: bytes) -> int:
        state, total, steps = 0, 0, self.steps
        for byte in chunk:
            state, change = steps[state].get(byte) or self._step(state, byte)
            total += change
        return total


def chunk_starts(texts: Texts, tokenizer: Tokenizer) -> np.ndarray:
    """First bytes of all chunks: short endings such as 's, words, numbers or marks with a space before, white space."""
    raw = texts.data.tobytes()
    code = np.frombuffer(raw.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    place = np.flatnonzero((texts.data & 0xC0) != 0x80)
    edges, special = [texts.offsets[:-1][np.diff(texts.offsets) > 0]], []
    for word in tokenizer.special:
        at = raw.find(word)
        while at >= 0:
            special.append((at, at + len(word)))
            at = raw.find(word, at + len(word))
    row_ends = texts.offsets[1:]
    special = [(a, b) for a, b in special if b <= row_ends[np.searchsorted(row_ends, a, "right")]]
    edges.append(np.array(special, np.int64).ravel())
    edge = np.zeros(len(code) + 1, bool)
    edge[np.searchsorted(place, np.concatenate(edges))] = True
    edge[len(code)] = True

    kind = tokenizer.kinds[code]
    before = np.r_[np.uint8(0), kind[:-1]]
    before[edge[:-1]] = 0
    after = np.r_[kind[1:], np.uint8(0)]
    after[edge[1:]] = 0
    white, white_before = kind <= WHITE, (before == SPACE) | (before == WHITE)
    # The last white space before a word is cut off from the rest, and a space then joins the word.
    begins = np.where(white, ~white_before | (after > WHITE), np.where(white_before, before == WHITE, before != kind))
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        size = len(ending) + 1
        at = np.flatnonzero((code == ord("'")) & begins)
        at = at[at + size <= len(code)]
        for i, letter in enumerate(ending, 1):
            at = at[(code[at + i] == ord(letter)) & ~edge[at + i]]
        for i in range(1, size):
            begins[at + i] = False
        begins[(at + size)[at + size < len(code)]] = True
    for first, end in special:
        begins[np.searchsorted(place, first) + 1:np.searchsorted(place, end)] = False
    return place[begins | edge[:-1]]


#: This process's tokenizer and transducer.
_compiled: list = [None, None]


def _count(column: pa.Array, shared) -> list:
    if _compiled[0] is not shared.value:
        _compiled[:] = shared.value, Transducer(shared.value.ranks)
    transducer, special = _compiled[1], set(shared.value.special)
    counts = [np.zeros(0, np.int64)]
    for texts in text_slices(column):
        starts = chunk_starts(texts, shared.value)
        ends = np.r_[starts[1:], len(texts.data)][:len(starts)]
        _, first, same = np.unique(word_hashes(texts.data, starts, ends, BYTE_VALUES), return_index=True, return_inverse=True)
        chunks = (texts.data[a:b].tobytes() for a, b in zip(starts[first], ends[first]))
        tokens = np.array([1 if c in special else transducer.count(c) for c in chunks], np.int64)
        total = np.r_[0, np.cumsum(tokens[same])]
        counts.append(np.diff(total[np.searchsorted(starts, texts.offsets)]))
    return [pa.array(np.concatenate(counts))]


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = LIMIT) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the tokenizer without added begin or end tokens; a
    special token's string inside a text is that one token. The tokenizer's
    file is read where the job is started. Null texts count as empty: no bytes,
    no tokens. Input columns with an added column's name are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    counted = with_arrow_columns(docs, "n_tokens bigint", lambda batch: _count(text_column(batch, text), shared))
    return (counted.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
