"""Benchmark decontamination: n-gram seeds find passages, Smith-Waterman alignment scores them.

Texts and test items are taken as words without punctuation, A-Z in lower case.  A
passage that shares a run of five words with an item is a candidate, however often the
corpus holds that run, so the verdict on a text does not depend on other texts.  A
local alignment of the words then tells edited or paraphrased copies from chance
matches: its score is 1 for an exact copy of the whole item.

A long quote counts whatever share of the item it covers: a stretch of the alignment
in which at least four of five words are equal, and at least twenty in all.  For
items under 25 words, four fifths of the item's words are enough.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tresorium.llm.text_blocks import blocks, map_texts, mix, span_hashes, utf8, word_spans
from tresorium.session import ship_package

SEED_WORDS = 5
MIN_SCORE = 0.8
#: Equal words that make a stretch a quote, if there are at least ``EQUAL_PER_CHANGE`` of them for each word changed, added or left out.
QUOTE_WORDS = 20
EQUAL_PER_CHANGE = 4
ITEM_BLOCK_BYTES = 16 << 20

MATCH, MISMATCH, GAP = 2, -1, 1

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[ord(c) for c in string.punctuation]] = 0x20


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    plain = _PLAIN[data]
    starts, ends, text = word_spans(plain, offsets)
    return span_hashes(plain, starts, ends), starts, ends, text


def _seed_hashes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words within one text, and the first word of each."""
    n = len(words) - SEED_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = words[:n].copy()
    for k in range(1, SEED_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k:n + k]
    first = np.flatnonzero(text[:n] == text[SEED_WORDS - 1:])
    return mix(runs[first]), first


class Items:
    """A bounded block of test items with an index of their seeds."""

    def __init__(self, rows: list):
        raw = [bytes(r.text) for r in rows]
        offsets = np.cumsum([0, *map(len, raw)])
        words, _, _, text = _word_hashes(np.frombuffer(b"".join(raw), np.uint8), offsets)
        bounds = np.searchsorted(text, np.arange(len(rows) + 1))
        self.ids = [r.id for r in rows]
        self.words = [words[a:b] for a, b in zip(bounds, bounds[1:])]
        seeds, first = _seed_hashes(words, text)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.position = seeds[order], text[first][order], (first - bounds[text[first]])[order]
        self.present = np.zeros(1 << 20, bool)
        self.present[self.seeds >> np.uint64(44)] = True

    def hits(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs of equal seeds: into ``seeds`` and into this index."""
        likely = np.flatnonzero(self.present[seeds >> np.uint64(44)])
        low = np.searchsorted(self.seeds, seeds[likely], "left")
        count = np.searchsorted(self.seeds, seeds[likely], "right") - low
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(likely, count), np.repeat(low, count) + within


def align(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Best local alignment scores of word rows, divided by the score of the whole item; zero fills up rows."""
    column = GAP * np.arange(passage.shape[1] + 1)
    above = np.zeros((len(passage), passage.shape[1] + 1), np.int64)
    best = np.zeros(len(passage), np.int64)
    for k in range(item.shape[1]):
        word = item[:, k, None]
        step = np.where((passage == word) & (word != 0), MATCH, MISMATCH)
        row = np.maximum(above - GAP, 0)
        np.maximum(row[:, 1:], above[:, :-1] + step, out=row[:, 1:])
        above = np.maximum.accumulate(row + column, axis=1) - column
        np.maximum(best, above.max(axis=1), out=best)
    return best / (MATCH * np.maximum((item != 0).sum(axis=1), 1))


def is_quote(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Which word rows share a quote; zero fills up rows."""
    none = -(1 << 20)
    column = EQUAL_PER_CHANGE * np.arange(passage.shape[1] + 1, dtype=np.int32)
    # By number of equal words so far, the last one for all from QUOTE_WORDS on: how many more there are than the changes take.
    above = np.full((len(passage), QUOTE_WORDS + 1, passage.shape[1] + 1), none, np.int32)
    above[:, 0] = 0
    best = np.full((len(passage), QUOTE_WORDS + 1), none, np.int32)
    for k in range(item.shape[1]):
        word = item[:, k, None]
        equal = np.where(((passage == word) & (word != 0))[:, None], above[:, :, :-1] + 1, none)
        row = above - EQUAL_PER_CHANGE
        np.maximum(row[:, :, 1:], above[:, :, :-1] - EQUAL_PER_CHANGE, out=row[:, :, 1:])
        np.maximum(row[:, 1:, 1:], equal[:, :-1], out=row[:, 1:, 1:])
        np.maximum(row[:, -1, 1:], equal[:, -1], out=row[:, -1, 1:])
        row[:, 0] = 0
        above = np.maximum.accumulate(row + column, axis=2) - column
        np.maximum(best, above.max(axis=2), out=best)
    enough = np.arange(QUOTE_WORDS + 1) >= _quote_words((item != 0).sum(axis=1))[:, None]
    return ((best >= 0) & enough).any(axis=1)


def _quote_words(sizes: np.ndarray) -> np.ndarray:
    """How many equal words make a quote of items of these sizes."""
    return np.minimum(QUOTE_WORDS, -(-sizes * EQUAL_PER_CHANGE // (EQUAL_PER_CHANGE + 1)))


def _matches(items, min_score: float, item_type: pa.DataType):
    """Aligns the passages around seed hits: one for each stretch of hits on nearly the same diagonal."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = items.value
        sizes = np.array([len(w) for w in index.words], np.int64)
        for ids, data, offsets in blocks(batches):
            words, starts, ends, text = _word_hashes(data, offsets)
            seeds, first = _seed_hashes(words, text)
            hit, entry = index.hits(seeds)
            if not len(hit):
                continue
            at, item = first[hit], index.item[entry]
            owner, diagonal = text[at], at - index.position[entry]
            order = np.lexsort((diagonal, item, owner))
            at, item, owner, diagonal = at[order], item[order], owner[order], diagonal[order]
            slack = np.maximum(4, sizes[item] // 4)
            new = np.ones(len(at), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (item[1:] != item[:-1]) | (diagonal[1:] - diagonal[:-1] > slack[1:])
            begin = np.flatnonzero(new)
            stop = np.append(begin[1:], len(at))
            text_first = np.searchsorted(text, owner[begin], "left")
            text_last = np.searchsorted(text, owner[begin], "right")
            low = np.maximum(diagonal[begin] - slack[begin], text_first)
            high = np.minimum(diagonal[stop - 1] + sizes[item[begin]] + slack[begin], text_last)
            scores, accepted = _scores(index, words, item[begin], low, high, min_score)
            found = np.flatnonzero(accepted)
            base = offsets[owner[begin]]
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(owner[begin][found])), pa.array([index.ids[i] for i in item[begin][found]], item_type), pa.array(scores[found]),
                pa.array((starts[np.minimum.reduceat(at, begin)] - base)[found]),
                pa.array((ends[np.maximum.reduceat(at, begin) + SEED_WORDS - 1] - base)[found]),
            ], names=["id", "item_id", "score", "start", "end"])
    return run


def _scores(index: Items, words: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray,
            min_score: float) -> tuple[np.ndarray, np.ndarray]:
    """The score of each passage ``words[low:high]`` with its item, and whether it counts; equal pairs are aligned once."""
    pairs: dict[tuple[int, bytes], int] = {}
    pair = np.array([pairs.setdefault((i, words[a:b].tobytes()), len(pairs)) for i, a, b in zip(item.tolist(), low, high)], np.int64)
    chosen = np.unique(pair, return_index=True)[1]
    item, low, high = item[chosen], low[chosen], high[chosen]

    def aligned(function, some: np.ndarray, cells: int) -> np.ndarray:
        """``function`` of the chosen pairs, for rows of similar length at a time."""
        out, order, k = np.zeros(len(some)), np.argsort((high - low)[some]), 0
        while k < len(order):
            longest = int((high - low)[some[order[min(k + 2000, len(order) - 1)]]])
            rows = order[k:k + max(1, cells // longest)][:2000]
            out[rows] = function(_filled([index.words[item[r]] for r in some[rows]]), _filled([words[low[r]:high[r]] for r in some[rows]]))
            k += len(rows)
        return out

    scores = aligned(align, np.arange(len(chosen)), 1 << 18)
    accepted = scores >= min_score
    # A quote of n equal words has at most n / EQUAL_PER_CHANGE changes, so a lower alignment score rules it out.
    sizes = np.array([len(index.words[i]) for i in item.tolist()], np.int64)
    least = (MATCH + MISMATCH / EQUAL_PER_CHANGE) * _quote_words(sizes)
    open_ = np.flatnonzero(~accepted & (scores * MATCH * sizes >= least - 1e-6))
    accepted[open_] = aligned(is_quote, open_, (1 << 18) // QUOTE_WORDS) > 0
    return scores[pair], accepted[pair]


def _filled(rows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows))), np.uint64)
    for line, row in zip(out, rows):
        line[:len(row)] = row
    return out


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator:
    """The test items as broadcast indexes of bounded size."""
    items = items.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + total // ITEM_BLOCK_BYTES
    for block in range(count):
        yield items.sparkSession.sparkContext.broadcast(Items(items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).collect()))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Each document and test item that share a passage: one with a ``score`` of at least ``min_score``, or a long quote.

    ``score`` is that of the best passage and refers to the whole item, so quotes may have lower ones.
    ``start`` and ``end`` are the bytes of the text from the first to the last shared
    run of words.  Items meet all documents in blocks of bounded size, one pass
    each.  Null texts count as empty; items of fewer than five words match nothing.
    """
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), items.schema[item_id_col].dataType.simpleString()
    item_type = to_arrow_type(items.schema[item_id_col].dataType)
    found = [map_texts(docs, id_col, text_col, _matches(shared, min_score, item_type),
                       f"id {kind}, item_id {item_kind}, score double, start bigint, end bigint")
             for shared in _item_blocks(items, item_id_col, item_text_col)]
    best = found[0]
    for more in found[1:]:
        best = best.unionAll(more)
    return (best.groupBy("id", "item_id").agg(F.max_by(F.struct("score", "start", "end"), F.struct("score", -F.col("start"))).alias("b"))
            .select(F.col("id").alias(id_col), "item_id", "b.score", "b.start", "b.end"))


def without_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                          item_text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_contamination` finds nothing; they are judged where they are, so no text is moved."""
    ship_package(docs.sparkSession)
    item_type = to_arrow_type(items.schema[item_id_col].dataType)
    for shared in _item_blocks(items, item_id_col, item_text_col):
        docs = docs.where(~F.arrow_udf(_has_match(_matches(shared, min_score, item_type)), "boolean")(utf8(text_col)))
    return docs


def _has_match(matches):
    """Whether ``matches`` finds anything in each text."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            hit = np.zeros(len(texts), bool)
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(len(texts))), texts], names=["id", "text"])
            for found in matches(iter([rows])):
                hit[found.column(0).to_numpy()] = True
            yield pa.array(hit)
    return run
