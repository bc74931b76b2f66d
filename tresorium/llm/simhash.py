"""SimHash near-duplicates: fingerprints that agree in enough bits are brought together and compared.

A fingerprint has one bit for each of 64 majority votes over the hashes of a
text's word shingles.  Its bits are dealt to five parts.  Two fingerprints that differ
in at most three bits agree in two whole parts at least, so every fingerprint goes to
ten places, one for each pair of parts, and meets there all that have the same bits in
both.  What is sent for each fingerprint does not depend on how many there are.

Equal fingerprints are merged first.  Where many different ones meet, the bits that they
do not share are dealt to parts again, so that large groups of similar texts need no
comparison of all pairs either.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tresorium.llm.components import connected_components, forest
from tresorium.llm.text_blocks import IS_SPACE, LOWER, blocks, map_texts, mix, word_spans
from tresorium.session import checkpointed

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
PRINTS_PER_BUCKET = 1 << 18
# Fingerprints with equal bits that are compared pair by pair; no more than 2 ** 6 can differ in six bits.
FEW = 64

_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the bits set in over half of its ``counts`` hashes from ``firsts`` on; zero for none.

    Eight bits are counted at a time in the bytes of one integer, over runs of up to 255 hashes.
    """
    prints = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return prints
    runs = -(-counts[full] // 255)
    owner = np.repeat(np.arange(len(full)), runs)
    run_first = np.cumsum(runs) - runs
    starts = firsts[full][owner] + 255 * (np.arange(len(owner)) - run_first[owner])
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        votes = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), run_first, axis=0, dtype=np.int64)
        for lane in range(8):
            won = 2 * votes[:, lane] > counts[full]
            prints[full] |= won.astype(np.uint64) << np.uint64(8 * lane + bit)
    return prints


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, offsets in blocks(batches):
            starts, ends, text = word_spans(data, offsets)
            # All words with one space between them, so that every shingle is one slice.
            solid = np.flatnonzero(~IS_SPACE[data])
            lengths = ends - starts
            at = np.cumsum(lengths + 1) - lengths - 1
            joined = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
            joined[np.repeat(at - starts, lengths) + solid] = LOWER[data[solid]]
            per_text = np.bincount(text, minlength=len(ids))
            first_word = np.cumsum(per_text) - per_text
            counts = np.where(per_text >= words, per_text - words + 1, np.minimum(per_text, 1))
            firsts = np.cumsum(counts) - counts
            owner = np.repeat(np.arange(len(ids)), counts)
            begin = first_word[owner] + np.arange(len(owner)) - firsts[owner]
            last = np.minimum(begin + words, (first_word + per_text)[owner]) - 1
            view, digest = memoryview(joined), xxhash.xxh64_intdigest
            hashes = np.fromiter((digest(view[a:b], SEED) for a, b in zip(at[begin].tolist(), (at + lengths)[last].tolist())),
                                 np.uint64, len(owner))
            prints = majority_bits(hashes, firsts, counts)
            yield pa.RecordBatch.from_arrays([ids, pa.array(prints.view(np.int64))], names=["id", "fingerprint"])
    return run


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and the 64-bit ``fingerprint`` (as a signed long) of each text, A-Z in lower case.

    Texts with fewer words than a shingle hash their whole word sequence; null texts
    and texts without a word have the fingerprint zero.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, _fingerprints(words), f"id {kind}, fingerprint bigint")


def _agreements(bits: tuple[int, ...]) -> list[tuple[np.uint64, tuple[int, ...]]]:
    """For each pair of five parts of ``bits``: a mask of both, and the other bits."""
    parts = [bits[k::MAX_BITS + 2] for k in range(MAX_BITS + 2)]
    return [(np.uint64(sum(1 << bit for bit in (*a, *b))), tuple(bit for bit in bits if bit not in a and bit not in b))
            for a, b in combinations(parts, 2)]


PLACES = _agreements(tuple(range(64)))


def _buckets(count: int):
    """Emits, per batch and bucket, the fingerprints that go there as one byte string; each place has ``count`` buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for place, (mask, _) in enumerate(PLACES):
                bucket = (mix(prints & mask) % np.uint64(count)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                found, first = np.unique(bucket[order], return_index=True)
                dealt = [part.tobytes() for part in np.split(prints[order], first[1:])] if len(found) else []
                yield pa.RecordBatch.from_arrays([pa.array(place * count + found), pa.array(dealt, pa.binary())], names=["bucket", "prints"])
    return run


def near_forest(prints: np.ndarray, mask: np.uint64, others: tuple[int, ...], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all different ``prints`` with equal bits in ``mask`` that differ in at most ``max_bits`` of the ``others``."""
    keys = prints & mask
    order = np.argsort(keys)
    prints, keys = prints[order], keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[:len(prints)]
    sizes = np.diff(np.append(first, len(prints)))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    few = sizes <= FEW
    ends = np.repeat(np.where(few, first + sizes, 0), sizes)
    at, step = np.arange(len(prints)), 1
    while len(at := at[at + step < ends[at]]):
        a, b = prints[at], prints[at + step]
        near = np.bitwise_count(a ^ b) <= max_bits
        left.append(a[near].view(np.int64))
        right.append(b[near].view(np.int64))
        step += 1
    for start, size in zip(first[~few], sizes[~few]):
        for part, rest in _agreements(others):
            a, b = near_forest(prints[start:start + size], part, rest, max_bits)
            left.append(a)
            right.append(b)
    return forest(np.concatenate(left), np.concatenate(right))


def _meet(count: int, max_bits: int):
    """Links the fingerprints of one bucket."""
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        a, b = near_forest(np.frombuffer(b"".join(group["prints"]), np.uint64), *PLACES[key[0] // count], max_bits)
        return pd.DataFrame({"a": a, "b": b})
    return run


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at ``max_bits`` (3 at most) or fewer bits.

    The number of buckets follows the number of fingerprints, so a bucket keeps one size
    however many there are.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"fingerprints meet if they differ in up to {MAX_BITS} bits")
    count = 1 + distinct.count() // PRINTS_PER_BUCKET
    return (distinct.select("fingerprint").mapInArrow(_buckets(count), "bucket bigint, prints binary")
            .groupBy("bucket").applyInPandas(_meet(count, max_bits), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  It is null if no document of the component has an id.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, words))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(near_links(distinct, max_bits))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return (prints.join(classes, "fingerprint")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
