"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

A short word is held as a contiguous array of parts and of the merge ranks of
adjacent parts.  The lowest rank is merged, its boundary deleted and the two
neighbouring ranks refreshed, until no pair has a rank.  All new words of a block
take these steps together, one matrix row each; long runs without a break use a
heap over linked parts instead.  Words are remembered, so common ones merge once.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tresorium.llm.text_blocks import blocks, map_texts

#: The split pattern of the vocabulary's pre-tokenizer.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A single space before a non-space always starts a piece, so texts are cut there first.
WORD_BREAK = re.compile(r" (?=\S)")

LONG_PIECE = 64
SEGMENT_CHARS = 1 << 20
REMEMBERED_WORDS = 1_000_000

_NONE = np.int32(2**31 - 1)


def _byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class Vocabulary:
    """Tokens as bytes, ids of single bytes, merges sorted by pair, and the tokens matched verbatim in texts."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    verbatim: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, characters = spec["model"]["vocab"], _byte_characters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (1 + max(chain(vocab.values(), added.values())))
        for token, i in vocab.items():
            tokens[i] = bytes(characters[c] for c in token) if token not in added else token.encode()
        for token, i in added.items():
            tokens[i] = token.encode()
        byte_ids = np.zeros(256, np.int32)
        for character, byte in characters.items():
            byte_ids[byte] = vocab[character]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        return cls(tokens, byte_ids, pairs[order], order.astype(np.int32), merged, added)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of adjacent parts; parts below zero have none."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NONE)


def _merge_rows(vocabulary: Vocabulary, parts: np.ndarray) -> list[bytes]:
    """Token ids of many short words, one row of byte ids each, filled up with -1."""
    out = [b""] * len(parts)
    rows, width = np.arange(len(parts)), parts.shape[1]
    ranks = np.full(parts.shape, _NONE)
    ranks[:, :-1] = vocabulary.rank(parts[:, :-1], parts[:, 1:])
    columns = np.arange(width)
    while len(rows):
        best = ranks.argmin(axis=1)
        line = np.arange(len(rows))
        lowest = ranks[line, best]
        done = lowest == _NONE
        if done.any():
            ended = parts[done]
            for row, ids, n in zip(rows[done].tolist(), ended.astype("<u4"), (ended >= 0).sum(axis=1).tolist()):
                out[row] = ids[:n].tobytes()
            rows, parts, ranks, best, lowest = rows[~done], parts[~done], ranks[~done], best[~done], lowest[~done]
            line = line[:len(rows)]
        if not len(rows):
            break
        # Delete the boundary after the best part: everything behind it moves one to the left.
        source = np.minimum(columns + (columns > best[:, None]), width - 1)
        parts, ranks = np.take_along_axis(parts, source, 1), np.take_along_axis(ranks, source, 1)
        parts[:, -1], ranks[:, -1] = -1, _NONE
        parts[line, best] = vocabulary.merged[lowest]
        after = np.minimum(best + 1, width - 1)
        ranks[line, best] = vocabulary.rank(parts[line, best], np.where(after > best, parts[line, after], -1))
        before = np.flatnonzero(best > 0)
        left = best[before] - 1
        ranks[before, left] = vocabulary.rank(parts[before, left], parts[before, left + 1])
    return out


def _merge_long(vocabulary: Vocabulary, piece: bytes) -> bytes:
    """Token ids of one long word, by a heap of ranks over linked parts."""
    part = vocabulary.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
    n = len(part)
    following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    first = vocabulary.rank(np.array(part[:-1]), np.array(part[1:]))
    heap = [(int(r), i, part[i], part[i + 1]) for i, r in enumerate(first) if r != _NONE]
    heapq.heapify(heap)

    def push(i: int) -> None:
        if i >= 0 and following[i] < n:
            a, b = part[i], part[following[i]]
            r = int(vocabulary.rank(np.array([a]), np.array([b]))[0])
            if r != _NONE:
                heapq.heappush(heap, (r, i, a, b))

    while heap:
        r, i, a, b = heapq.heappop(heap)
        j = following[i]
        if part[i] != a or j >= n or part[j] != b:
            continue
        part[i], part[j] = int(vocabulary.merged[r]), -1
        following[i] = following[j]
        if following[j] < n:
            previous[following[j]] = i
        push(i)
        push(previous[i])
    return np.array([p for p in part if p >= 0], "<u4").tobytes()


def merge_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> list[bytes]:
    """Token ids (little-endian, 32 bits each) of every piece."""
    out = [b""] * len(pieces)
    lengths = np.array([len(p) for p in pieces], np.int64)
    shorter = 0
    for width in (8, 16, 32, LONG_PIECE):
        chosen = np.flatnonzero((lengths > shorter) & (lengths <= width))
        shorter = width
        if len(chosen):
            data = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in chosen.tolist()]), np.uint8).reshape(-1, width)
            parts = np.where(np.arange(width) < lengths[chosen, None], vocabulary.byte_ids[data], -1)
            for i, ids in zip(chosen.tolist(), _merge_rows(vocabulary, parts)):
                out[i] = ids
    for i in np.flatnonzero(lengths > LONG_PIECE).tolist():
        out[i] = _merge_long(vocabulary, pieces[i])
    return out


class Encoder:
    """Encodes texts, keeping a bounded memory of words seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str | tuple[str], bytes] = {}
        self.breaks = re.compile("(" + "|".join(map(re.escape, vocabulary.verbatim)) + ")") if vocabulary.verbatim else None

    def _units(self, text: str) -> Iterator[str | tuple[str]]:
        """Words that follow a space (as strings, without it), and in one-tuples what starts a stretch of text."""
        start = 0
        while start < len(text):
            cut = WORD_BREAK.search(text, start + SEGMENT_CHARS)
            end = cut.start() if cut else len(text)
            first, *rest = WORD_BREAK.split(text[start:end])
            yield (first,)
            yield from rest
            start = end

    def _learn(self, words: set) -> None:
        """Merges all new words of a block together.  A word of letters alone is one piece without a search."""
        known, whole, split = self.known, [], []
        for word in words:
            if word.__class__ is str and word.isalpha():
                whole.append(word)
            else:
                split.append((word, PIECES.findall(" " + word if word.__class__ is str else word[0])))
        pieces = list(set(chain.from_iterable(p for _, p in split)))
        found = merge_pieces(self.vocabulary, [b" " + w.encode() for w in whole] + [p.encode() for p in pieces])
        known.update(zip(whole, found))
        ids = dict(zip(pieces, found[len(whole):]))
        for word, parts in split:
            known[word] = b"".join([ids[p] for p in parts])

    def encode(self, texts: list[str]) -> list[bytes]:
        units: list[list] = []
        for text in texts:
            own: list = []
            for k, stretch in enumerate(self.breaks.split(text) if self.breaks else [text]):
                if k % 2:
                    own.append((stretch, "verbatim"))
                else:
                    own.extend(self._units(stretch))
            units.append(own)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for token, i in self.vocabulary.verbatim.items():
            self.known[token, "verbatim"] = np.array([i], "<u4").tobytes()
        new = set().union(*units).difference(self.known)
        if new:
            self._learn(new)
        look_up = self.known.__getitem__
        return [b"".join(map(look_up, own)) for own in units]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """One row per text: its id, ``ids`` (32-bit little-endian token ids) and, on request, ``decoded``.

    The driver reads the vocabulary file, whose size does not depend on the data,
    and hands it to every task.  Special tokens in a text are encoded as such; null
    texts count as empty and have no ids.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.from_file(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for ids, data, offsets in blocks(batches):
            raw = data.tobytes()
            found = encoder.encode([raw[a:b].decode("utf-8") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
            columns = [ids, pa.array(found, pa.binary())]
            if decoded:
                columns.append(pa.array([encoder.decode(f) for f in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "ids", "decoded"][:len(columns)])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, run, f"id {kind}, ids binary" + ", decoded string" * decoded).withColumnRenamed("id", id_col)
