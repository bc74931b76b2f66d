"""Phrases whose words belong together, mined from all texts after a look at a sample.

A phrase can only be frequent if what remains without its first or its last word is
frequent too.  A sample proposes phrases that are probably frequent.  One pass over all
texts then counts exactly every phrase whose two remainders are among the proposals: the
proposals themselves, and the negative border around them.  If phrases of the border turn
out frequent, the sample missed them, and an expansion pass counts every phrase around
them.  Nothing stays open after it: a frequent phrase that the first pass left out holds a
shorter frequent one that the first pass did count and the sample had missed.

Tasks know the proposals as a bitmap of fixed size, so what is broadcast doesn't grow with
the corpus.  A phrase that shares a bit with another one costs counting, never
correctness: counts are kept by the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tresorium.llm.text_blocks import LOWER, blocks, map_texts, small_batches, span_hashes, word_spans
from tresorium.session import checkpointed

LONGEST = 4
SAMPLE_SHARE = 1 / 16
#: Seen so often in the sample, a phrase is taken for a frequent one.
SAMPLE_COUNT = 2
BITMAP_BITS = 1 << 26
#: Spark's bitmap functions work on parts of this many bits.
PART_BITS = 1 << 15
#: Bytes of text looked at together, occurrences turned into phrases at once, and rows that a task gathers before it passes them on.
BLOCK = 1 << 18
CHUNK = 1 << 15
GATHERED_ROWS = 1 << 17

#: Punctuation and line breaks to a line break, other white space to itself, A-Z to a-z.
_PIECES = LOWER.copy()
_PIECES[list(b".,;:!?\n\x0b\x0c\r")] = 0x0A

_COUNTS = "lang string, phrase string, n bigint"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block joined by single spaces: bytes, starts, ends, text and piece of each word."""
    data = _PIECES[data]
    starts, ends, text = word_spans(data, offsets)
    piece = np.cumsum(data == 0x0A)[starts] + text
    sizes = ends - starts + 1
    begin = np.cumsum(sizes) - sizes
    joined = data[np.minimum(np.arange(sizes.sum()) + np.repeat(starts - begin, sizes), len(data) - 1)]
    joined[begin + sizes - 1] = 0x20
    return joined, begin, begin + sizes - 1, text, piece


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    to = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.arange(to[-1]) + np.repeat(starts - to[:-1], sizes)]
    return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(to.astype(np.int32)), pa.py_buffer(taken)])


def _bits(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (span_hashes(data, starts, ends) & np.uint64(BITMAP_BITS - 1)).astype(np.int64)


def _is_set(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 > 0


def _summed(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])


def _count(proposed, missed, longest: int):
    """Counts phrases whose remainders are both in ``proposed``, or with ``missed`` all other phrases that hold one of these.

    Without ``proposed`` all phrases count.  Without ``missed`` the empty phrase stands for all words of a language.
    """
    def count_block(languages: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.Table]:
        data, starts, ends, text, piece = _words(data, offsets)
        if not len(starts):
            return
        languages = languages.dictionary_encode()
        codes = languages.indices.to_numpy()
        if not missed:
            words = np.bincount(codes[text], minlength=len(languages.dictionary))
            yield pa.table({"lang": languages.dictionary, "phrase": pa.array([""] * len(words)), "n": pa.array(words)})
        # By first word: phrases that the first pass counts, those of them that were proposed, and phrases that hold a missed one.
        bordering, known, around = np.ones(len(starts), bool), None, np.zeros(len(starts), bool)
        for size in range(1, min(longest, len(starts)) + 1):
            last = size - 1
            if last:
                whole = piece[last:] == piece[:-last]
                bordering = known[:-1] & known[1:] & whole
                around = (around[:-1] | around[1:]) & whole
            at = np.flatnonzero(around & ~bordering if missed else bordering)
            for k in range(0, len(at), CHUNK):
                here = at[k:k + CHUNK]
                found = pa.table({"lang": pa.array(codes[text[here]]), "phrase": _slices(data, starts[here], ends[here + last])})
                found = found.group_by(["lang", "phrase"], use_threads=False).aggregate([([], "count_all")])
                yield pa.table({"lang": languages.dictionary.take(found["lang"].combine_chunks()), "phrase": found["phrase"], "n": found["count_all"]})
            if not proposed:
                known = np.ones(len(bordering), bool)
            elif size < longest:
                at = np.flatnonzero(bordering)
                bits = _bits(data, starts[at], ends[at + last])
                known = np.zeros(len(bordering), bool)
                known[at] = _is_set(proposed.value, bits)
                if missed:
                    around[at] |= _is_set(missed.value, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # This pool gives memory back as soon as a table is done with.
        pa.set_memory_pool(pa.system_memory_pool())
        kept, rows = [], 0
        for block in blocks(batches, BLOCK):
            for table in count_block(*block):
                kept.append(table)
                rows += table.num_rows
            if rows > GATHERED_ROWS:
                kept = [_summed(kept)]
                rows = kept[0].num_rows
                if rows > GATHERED_ROWS // 2:
                    yield from kept[0].to_batches(1 << 16)
                    kept, rows = [], 0
        if kept:
            yield from _summed(kept).to_batches(1 << 16)
    return run


def _phrase_bits(known, longest: int):
    """The bits of phrases that can be extended and aren't in ``known``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batches):
            words = np.bincount(np.searchsorted(offsets, np.flatnonzero(data == 0x20), side="right") - 1, minlength=len(offsets) - 1) + 1
            at = np.flatnonzero((np.diff(offsets) > 0) & (words < longest))
            bits = _bits(data, offsets[:-1][at], offsets[1:][at])
            yield pa.RecordBatch.from_arrays([pa.array(bits[~_is_set(known.value, bits)] if known else bits)], names=["bit"])
    return run


def _bitmap(phrases: DataFrame, known, longest: int) -> np.ndarray:
    """A bitmap of all phrases that can be extended and aren't in ``known``."""
    bits = map_texts(phrases, "lang", "phrase", _phrase_bits(known, longest), "bit bigint")
    parts = bits.groupBy(F.expr(f"bit div {PART_BITS}").alias("part")).agg(F.expr(f"bitmap_construct_agg(bit % {PART_BITS})").alias("bits"))
    out = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part in parts.collect():
        out[part["part"] * PART_BITS // 8:(part["part"] + 1) * PART_BITS // 8] = np.frombuffer(part["bits"], np.uint8)
    return out


def frequent_phrases(docs: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase`` and exact count ``n`` of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    The empty phrase counts all words of a language.
    """
    share = docs.sparkSession.sparkContext.broadcast

    def frequent(texts: DataFrame, count, enough: int) -> DataFrame:
        return map_texts(texts, "lang", "text", count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= enough)

    with small_batches(docs.sparkSession):
        sampled = frequent(docs.sample(SAMPLE_SHARE, seed=7), _count(None, None, longest - 1), SAMPLE_COUNT)
        proposed = share(_bitmap(sampled, None, longest))
        counted = checkpointed(frequent(docs, _count(proposed, None, longest), least))
        missed = _bitmap(counted, proposed, longest)
        if not missed.any():
            return counted
        return counted.unionByName(checkpointed(frequent(docs, _count(proposed, share(missed), longest), least)))


def _joined(first: str, size: str) -> str:
    return f"array_join(slice(words, {first}, {size}), ' ')"


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30, top: int = 2000, covered_pct: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words per language that hold together most firmly.

    Texts are lower-cased (A-Z) and cut at punctuation and line breaks; phrases stay inside
    a piece.  A phrase that occurs ``a`` times is cut in two where
    ``2000000 * a / (l + r)``, with the counts ``l`` and ``r`` of its parts, is lowest; that
    is its score.  Phrases that mostly (``covered_pct``) occur inside one longer frequent
    phrase are left out.  Null languages count as ``und``, null texts as empty; languages
    without such phrases don't appear.  Columns: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = frequent_phrases(texts, least)
    words = F.split("phrase", " ")
    phrases = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    # Every phrase of at least two words inside a longer one, with the highest count of such longer ones.
    inner = F.expr(f"""flatten(transform(sequence(2, size(words) - 1), size ->
        transform(sequence(1, size(words) - size + 1), first -> {_joined('first', 'size')})))""")
    covers = (phrases.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = phrases.join(covers, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered_pct} * a"))

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr(_joined("1", "k")).alias("first"), F.expr(_joined("k + 1", "size(words)")).alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000BD div (l + r)")
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    # The best of every slice of a language come first, so that no task sorts a whole language.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    slices = scored.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    best = slices.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
