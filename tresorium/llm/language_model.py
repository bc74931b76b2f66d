"""A trigram language model in Elias-Fano tries, and the scores it gives to texts.

The vocabulary is an ascending sequence of word hashes; a word's id is its place.
A trie has a level for first, second and third words.  The children of a node are
one range of the next level, found through monotone pointers, and hold their word
ids relative to the end of the range before, so that the whole level ascends and a
context's continuation is found by one successor search.  Discounted relative
frequencies and back-off weights are stored in one byte each.

Probabilities interpolate: the discounted frequency of a trigram, plus the freed
mass times that of the bigram, plus its freed mass times the smoothed word
frequency ``(c + 0.1) / (N + 0.1 (V + 1))``.  The discount comes from how many
n-grams occur once and twice.

The model grows with the corpus, so it is cut into files of bounded size.  Tasks map
the files from shared storage and hold only a block of text in memory.  An n-gram's
file depends on its first word, and for very common first words on the second too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tresorium.llm.elias_fano import EliasFano, encode
from tresorium.llm.shared_arrays import open_arrays, write_arrays
from tresorium.llm.text_blocks import blocks, map_texts, span_hashes, word_spans
from tresorium.session import checkpointed, output_path

WORDS_PER_FILE = 1 << 20
TOKENS_PER_FILE = 1 << 20
BUFFERED_TOKENS = 1 << 21
#: Texts are scored in larger blocks than they are read, so that each file answers many words at once.
SCORED_BYTES = 1 << 22

END_OF_TEXT = np.uint64(0x5851F42D4C957F2D)
NONE = np.int64(0xFFFFFFFF)
_U = np.uint64


def _coded(p: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Probabilities in one byte each: equal steps of the logarithm from the smallest one to 1; zero stands for none."""
    logs = np.log10(p, out=np.zeros(len(p)), where=p > 0)
    step = max(-float(logs.min(initial=0)), 1e-3) / 254
    return {name: np.where(p > 0, np.clip(255 + np.round(logs / step), 1, 255), 0).astype(np.uint8), f"{name}.step": np.array([step])}


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by an end token, and the text of each token."""
    starts, ends, text = word_spans(data, offsets)
    n = len(offsets) - 1
    hashes, owner = np.full(len(starts) + n, END_OF_TEXT), np.repeat(np.arange(n), np.bincount(text, minlength=n) + 1)
    hashes[np.arange(len(starts)) + text] = span_hashes(data, starts, ends)
    return hashes, owner


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept, size = [], 0

    def flush() -> pa.RecordBatch:
        keys, counts = _summed(np.concatenate([k for k, _ in kept]), np.concatenate([c for _, c in kept]))
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])

    for _, data, offsets in blocks(batches):
        hashes, _ = tokens(data, offsets)
        kept.append(_summed(hashes, np.ones(len(hashes), np.int64)))
        size += len(kept[-1][0])
        if size > BUFFERED_TOKENS:
            yield flush()
            kept, size = [], 0
    if kept:
        yield flush()


@dataclass
class Model:
    """Where the files of a model are, and the numbers that no single file has."""

    total: int
    distinct: int
    word_bits: int
    word_files: dict[int, tuple[str, int]]
    tries: int = 0
    trie_files: dict[int, str] = field(default_factory=dict)
    common_words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    common_masses: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def lookup(self, hashes: np.ndarray, opened: dict) -> tuple[np.ndarray, np.ndarray]:
        """Word ids, ``NONE`` for unknown words, and counts."""
        words, back = np.unique(hashes, return_inverse=True, sorted=True)
        ids, counts = np.full(len(words), NONE), np.zeros(len(words), np.int64)
        parts = (words >> _U(64 - self.word_bits)).astype(np.int64) if self.word_bits else np.zeros(len(words), np.int64)
        for part in np.unique(parts).tolist():
            if part in self.word_files:
                path, first = self.word_files[part]
                if path not in opened:
                    arrays = open_arrays(path)
                    opened[path] = EliasFano(arrays, "words"), arrays["counts"]
                sequence, n = opened[path]
                here = np.flatnonzero(parts == part)
                at = sequence.find(words[here])
                ids[here] = np.where(at >= 0, at + first, NONE)
                counts[here] = np.where(at >= 0, n[at], 0)
        return ids[back], counts[back]

    def count_of(self, ids: np.ndarray, opened: dict) -> np.ndarray:
        """Counts of known word ids."""
        files = sorted(self.word_files.values(), key=lambda f: f[1])
        part = np.searchsorted([first for _, first in files], ids, side="right") - 1
        out = np.zeros(len(ids), np.int64)
        for k in np.unique(part).tolist():
            path, first = files[k]
            n = opened.setdefault(path, open_arrays(path)["counts"])
            out[part == k] = n[ids[part == k] - first]
        return out

    def trie_of(self, first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The file of each n-gram; the second word spreads the n-grams of common first words."""
        common = counts > self.total // (4 * self.tries)
        return (first + np.where(common, second * 7919 + 1, 0)) % self.tries


def _write_words(folder: str):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        words = group["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        path = write_arrays(folder, encode(words[order], "words") | {"counts": group["n"].to_numpy()[order]})
        return pd.DataFrame({"part": [int(group["part"].iat[0])], "path": [path], "n_words": [len(words)], "total": [int(group["n"].sum())]})
    return run


def _follow(values: np.ndarray, owner: np.ndarray, step: int) -> np.ndarray:
    """The value ``step`` places on in the same text, or ``NONE``."""
    out = np.full(len(values), NONE)
    if step < len(values):
        out[:-step] = np.where(owner[step:] == owner[:-step], values[step:], NONE)
    return out


def _count_trigrams(model):
    """Emits, per trie file, the sorted trigrams of many texts with their counts, as byte strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, opened, kept, size = model.value, {}, [], 0

        def flush() -> pa.RecordBatch:
            pairs, thirds, files = (np.concatenate(c) for c in zip(*kept))
            order = np.lexsort((thirds, pairs, files))
            pairs, thirds, files = pairs[order], thirds[order], files[order]
            first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (thirds[1:] != thirds[:-1])))
            counts = np.diff(np.append(first, len(pairs))).astype(np.uint32)
            pairs, thirds = pairs[first], thirds[first]
            found, begin = np.unique(files[first], return_index=True)
            cuts = list(zip(begin, np.append(begin[1:], len(first))))
            return pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int64)), *(pa.array([column[a:b].tobytes() for a, b in cuts], pa.binary()) for column in (pairs, thirds, counts))],
                names=["file", "pairs", "thirds", "counts"])

        for _, data, offsets in blocks(batches):
            hashes, owner = tokens(data, offsets)
            ids, counts = own.lookup(hashes, opened)
            second, third = _follow(ids, owner, 1), _follow(ids, owner, 2)
            real = np.flatnonzero(second != NONE)
            if len(real):
                kept.append((ids[real].astype(_U) << _U(32) | second[real].astype(_U), third[real].astype(np.uint32),
                             own.trie_of(ids[real], second[real], counts[real]).astype(np.uint32)))
                size += len(real)
            if size > BUFFERED_TOKENS:
                yield flush()
                kept, size = [], 0
        if kept:
            yield flush()
    return run


def _discount(counts: np.ndarray) -> float:
    """The share of a count that goes to unseen n-grams, from how many occur once and twice."""
    once, twice = int((counts == 1).sum()), int((counts == 2).sum())
    return min(0.98, max(0.1, once / (once + 2 * twice))) if once else 0.5


def _children(ids: np.ndarray, first: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """A level of word ids: pointers to where each parent's children begin, and the ids relative to the range before."""
    last = np.append(first[1:], len(ids)) - 1
    tops = ids[last].astype(_U) + _U(1)
    base = np.cumsum(tops) - tops
    sizes = np.diff(np.append(first, len(ids)))
    return encode(np.append(first, len(ids)), f"{name}.pointers") | encode(ids.astype(_U) + _U(1) + np.repeat(base, sizes), f"{name}.ids")


def _write_trie(folder: str, model):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        own, opened, file = model.value, {}, int(group["file"].iat[0])
        # Columns leave the group as they are read, so that their bytes aren't held twice.
        pairs, thirds, counts = (np.frombuffer(b"".join(group.pop(c)), t) for c, t in (("pairs", _U), ("thirds", np.uint32), ("counts", np.uint32)))
        order = np.lexsort((thirds, pairs))
        pairs, thirds, counts = pairs[order], thirds[order].astype(np.int64), counts[order].astype(np.int64)
        new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (thirds[1:] != thirds[:-1])))
        pairs, thirds, counts = pairs[new], thirds[new], np.add.reduceat(counts, new)
        node = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        pair_counts = np.add.reduceat(counts, node)
        # A pair that ends its text has one child that stands for no word; it stays, so that no range is empty.
        real = thirds != NONE
        cut = _discount(counts[real])
        per_pair = np.diff(np.append(node, len(pairs)))
        frequency = np.where(real, (counts - cut) / np.repeat(pair_counts, per_pair), 0)
        free = cut * np.add.reduceat(real.astype(np.int64), node) / pair_counts
        first, second = (pairs[node] >> _U(32)).astype(np.int64), (pairs[node] & _U(0xFFFFFFFF)).astype(np.int64)
        root = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        sizes = np.diff(np.append(root, len(first)))
        words = first[root]
        totals = own.count_of(words, opened)
        pair_cut = _discount(pair_counts)
        masses = pair_cut * sizes / totals
        path = write_arrays(folder, encode(words, "roots") | _children(second, root, "second") | _children(thirds, node, "third")
                            | _coded((pair_counts - pair_cut) / np.repeat(totals, sizes), "second.frequency") | _coded(free, "second.free")
                            | _coded(frequency, "third.frequency") | _coded(masses, "roots.free"))
        shared = np.flatnonzero(totals > own.total // (4 * own.tries))
        return pd.DataFrame({"file": file, "path": path, "word": np.append(words[shared], -1), "mass": np.append(masses[shared], 0.0)})
    return run


class Trie:
    """One file of trigrams."""

    def __init__(self, path: str):
        self.arrays = open_arrays(path)
        self.roots = EliasFano(self.arrays, "roots")
        self.levels = {n: (EliasFano(self.arrays, f"{n}.pointers"), EliasFano(self.arrays, f"{n}.ids")) for n in ("second", "third")}

    def child(self, level: str, parent: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The node of ``word`` below each parent, or -1: a search relative to where the parent's range begins."""
        pointers, ids = self.levels[level]
        out = np.full(len(parent), -1, np.int64)
        real = np.flatnonzero((parent >= 0) & (word != NONE))
        if len(real):
            begin = pointers.values(parent[real]).astype(np.int64)
            end = pointers.values(parent[real] + 1).astype(np.int64)
            base = np.where(begin > 0, ids.values(np.maximum(begin - 1, 0)), _U(0))
            at = ids.find(base + word[real].astype(_U) + _U(1))
            inside = (at >= begin) & (at < end)
            out[real[inside]] = at[inside]
        return out

    def read(self, name: str, node: np.ndarray, missing: float) -> np.ndarray:
        code = self.arrays[name][node]
        value = np.where(code > 0, 10 ** ((code - 255.0) * self.arrays[f"{name}.step"][0]), 0)
        return np.where(node >= 0, value, missing)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words, tries = model.value, {}, {}
        for texts, data, offsets in blocks(batches, SCORED_BYTES):
            hashes, owner = tokens(data, offsets)
            ids, counts = own.lookup(hashes, words)
            plain = (counts + 0.1) / (own.total + 0.1 * (own.distinct + 1))
            second, third = _follow(ids, owner, 1), _follow(ids, owner, 2)
            n = len(ids)
            # Each token with what it says of the next one and, with the next, of the one after.
            pair, pair_free, triple, triple_free = np.zeros(n), np.ones(n), np.zeros(n), np.ones(n)
            if own.tries:
                asked = np.flatnonzero(ids != NONE)
                files = own.trie_of(ids[asked], second[asked], counts[asked])
                order = np.argsort(files, kind="stable")
                found, begin = np.unique(files[order], return_index=True)
                for file, a, b in zip(found.tolist(), begin, np.append(begin[1:], len(order))):
                    if file not in own.trie_files:
                        continue
                    trie = tries.get(file) or tries.setdefault(file, Trie(own.trie_files[file]))
                    here = asked[order[a:b]]
                    root = trie.roots.find(ids[here].astype(_U))
                    node = trie.child("second", root, second[here])
                    pair_free[here] = trie.read("roots.free", root, 1.0)
                    pair[here] = trie.read("second.frequency", node, 0.0)
                    triple_free[here] = trie.read("second.free", node, 1.0)
                    triple[here] = trie.read("third.frequency", trie.child("third", node, third[here]), 0.0)
                at = np.minimum(np.searchsorted(own.common_words, ids), max(len(own.common_words) - 1, 0))
                if len(own.common_words):
                    common = own.common_words[at] == ids
                    pair_free[common] = own.common_masses[at[common]]
            p = plain.copy()
            later = np.flatnonzero(owner[1:] == owner[:-1]) + 1
            p[later] = pair[later - 1] + pair_free[later - 1] * p[later]
            later = np.flatnonzero(owner[2:] == owner[:-2]) + 2
            p[later] = triple[later - 2] + triple_free[later - 2] * p[later]
            m = len(texts)
            yield pa.RecordBatch.from_arrays(
                [texts, pa.array(np.bincount(owner, minlength=m)), pa.array(np.bincount(owner[counts > 0], minlength=m)),
                 pa.array(np.bincount(owner, np.log10(plain), m)), pa.array(np.bincount(owner, np.log10(p), m))],
                names=["id", "n_tokens", "n_known", "base_score", "score"])
    return run


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learns a model from all texts of ``docs``; null texts count as empty.

    Only the list of files, and one number for each very common word, reach the driver.
    """
    spark = docs.sparkSession
    folder = output_path(spark, "language_model")
    counts = checkpointed(map_texts(docs, id_col, text_col, _count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    bits = (counts.count() // WORDS_PER_FILE).bit_length()
    part = F.shiftrightunsigned("word", 64 - bits) if bits else F.lit(0).cast("long")
    files = (counts.withColumn("part", part).groupBy("part")
             .applyInPandas(_write_words(folder), "part bigint, path string, n_words bigint, total bigint").collect())
    placed, first = {}, 0
    for row in sorted(files, key=lambda r: r.part):
        placed[row.part] = (row.path, first)
        first += row.n_words
    if first >= NONE:
        raise ValueError("word ids take 32 bits; the corpus has more distinct words")
    model = Model(sum(r.total for r in files), first, bits, placed)
    model.tries = 1 + model.total // TOKENS_PER_FILE
    shared = spark.sparkContext.broadcast(model)
    rows = (map_texts(docs, id_col, text_col, _count_trigrams(shared), "file bigint, pairs binary, thirds binary, counts binary")
            .groupBy("file").applyInPandas(_write_trie(folder, shared), "file bigint, path string, word bigint, mass double").collect())
    model.trie_files = {r.file: r.path for r in rows}
    if common := pd.DataFrame([(r.word, r.mass) for r in rows if r.word >= 0], columns=["word", "mass"]).groupby("word")["mass"].sum().to_dict():
        model.common_words = np.array(sorted(common), np.int64)
        model.common_masses = np.array([common[w] for w in sorted(common)])
    return model


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: ``n_tokens``, ``n_known``, ``base_score`` from word frequencies alone and ``score`` from the whole model."""
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, id_col, text_col, _score(shared), f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double") \
        .withColumnRenamed("id", id_col)
