"""Removal of long byte strings that occur earlier in the corpus.

A byte goes if a string of 100 bytes that covers it also starts earlier: in a text
with a smaller id, or further ahead in the same one.

Every window of 100 bytes has a key, the smallest hash of the 32-byte strings in it.
Neighbouring windows mostly share their key and form a stretch, one for about 35
bytes of text.  Equal windows have equal keys, so stretches that meet by key settle
everything: where whole stretches are equal, all but the first repeat it; where
stretches with one key differ, their windows are compared by suffix sorting, one
bucket at a time.  Each class of equal stretches is sent once per task and sorted
once, however many copies there are.

A line that many texts share gives one key to many different stretches.  From a bound
on, the windows of such a key are compared by their own hashes instead: equal windows
still meet, and different ones spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tresorium.llm.shared_arrays import open_arrays, write_arrays
from tresorium.llm.suffix_order import WINDOW, repeated_windows
from tresorium.llm.text_blocks import EXACT_CODES, blocks, map_texts, mix, run_hashes, span_hashes
from tresorium.session import checkpointed, output_path

GRAM = 32
_SLOTS = WINDOW - GRAM + 1
#: Texts are searched in pieces of this size, whose arrays stay in the processor's cache.
PIECE_BYTES = 1 << 16
STRETCHES_PER_FILE = 1 << 20
STRETCHES_PER_SORT = 1 << 16
#: Keys with more different stretches than this have their windows compared by hash.
STRETCHES_PER_KEY = 1 << 12
WINDOWS_PER_BUCKET = 1 << 20
MARKS_PER_FILE = 1 << 20
BUFFERED = 1 << 20
_U = np.uint64
#: The low bits of a window's smallest hash hold its place in the piece.
_PLACES = _U(2 * PIECE_BYTES - 1)
#: How the stretches of a class are compared with others: not at all, by sorting, or by the hashes of their windows.
_ALONE, _SORTED, _HASHED = range(3)


@dataclass
class Stretches:
    """Runs of windows with one key: text id, first window, number of windows, key, class, and whether a window may recur inside."""

    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    same: np.ndarray
    inner: np.ndarray
    at: np.ndarray


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def _stretches_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, number of windows, key, class and ``inner`` of the stretches of a piece."""
    fits = np.zeros(len(data) - WINDOW + 1, bool)
    for a, b in zip(offsets, offsets[1:] - WINDOW + 1):
        fits[a:max(a, b)] = True
    hashes = run_hashes(data, GRAM, EXACT_CODES)
    # Ties go to the first place, so windows of a stretch can only be equal if the place of their key moves.
    hashes &= ~_PLACES
    hashes |= np.arange(len(hashes), dtype=_U)
    low = _lowest(hashes, _SLOTS)
    step = low[1:] ^ low[:-1]
    new = fits.copy()
    new[1:] &= (step > _PLACES) | ~fits[:-1]
    start = np.flatnonzero(new)
    ends = fits.copy()
    ends[:-1] &= new[1:] | ~fits[1:]
    count = np.flatnonzero(ends) + 1 - start
    moves = np.concatenate([[0, 0], np.cumsum(step != 0)])
    inner = moves[start + count] > moves[start + 1]
    key = mix(low[start] & ~_PLACES)
    return start, count, key, mix(span_hashes(data, start, start + count + WINDOW - 1, EXACT_CODES) ^ (key << _U(1))), inner


def _pieces(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Borders of neighbouring texts that fill a piece together; a longer text comes in parts that overlap by a window."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1
        if end > row:
            yield offsets[row:end + 1]
        else:
            end = row + 1
            for k in range(offsets[row], offsets[end], PIECE_BYTES):
                yield np.array([k, min(k + PIECE_BYTES + WINDOW - 1, offsets[end])])
        row = end


def find_stretches(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Stretches:
    """All stretches of the texts of one block, in the order of ids and starts within each text."""
    found = [(borders[0] + part[0], *part[1:]) for borders in _pieces(offsets) if borders[-1] - borders[0] >= WINDOW
             for part in [_stretches_of(data[borders[0]:borders[-1]], borders - borders[0])]]
    if not found:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none.view(_U), none.view(_U), none.astype(bool), none)
    at, count, key, same, inner = (np.concatenate(c) for c in zip(*found))
    text = np.searchsorted(offsets, at, side="right") - 1
    return Stretches(ids[text], at - offsets[text], count, key, same, inner, at)


def _parts(batches: Iterator[pa.RecordBatch]):
    """Blocks of texts with their stretches."""
    for ids, data, offsets in blocks(batches):
        numbers = ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        yield ids, numbers, data, offsets, find_stretches(numbers, data, offsets)


def _packed(bucket: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per bucket with the bucket's part of each column as bytes."""
    order = np.argsort(bucket, kind="stable")
    found, begin = np.unique(bucket[order], return_index=True)
    cuts = list(zip(begin, np.append(begin[1:], len(order))))
    columns = [c[order] for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *(pa.array([c[a:b].tobytes() for a, b in cuts], pa.binary()) for c in columns)],
                                      names=["bucket", *names])


def _unpacked(group: pd.DataFrame, **kinds) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(group[name]), kind) for name, kind in kinds.items()]


def _firsts(same: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by class, id and start, and where each class begins in it."""
    order = np.lexsort((start, doc, same))
    return order, np.flatnonzero(np.append(True, same[order][1:] != same[order][:-1]))


def _gather(files: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0

        def flush() -> pa.RecordBatch:
            doc, start, key, same, inner = (np.concatenate(c) for c in zip(*kept))
            order, first = _firsts(same, doc, start)
            copies = np.diff(np.append(first, len(order))) > 1
            chosen = order[first]
            state = inner[chosen].astype(np.uint8) | copies.astype(np.uint8) << 1
            return _packed(key[chosen] % _U(files), [doc[chosen], start[chosen], key[chosen], same[chosen], state], ["doc", "start", "key", "same", "state"])

        for _, _, _, _, s in _parts(batches):
            if len(s.doc):
                kept.append((s.doc, s.start, s.key, s.same, s.inner))
                size += len(s.doc)
            if size > BUFFERED:
                yield flush()
                kept, size = [], 0
        if kept:
            yield flush()
    return run


def _settle(folder: str, per_key: int):
    """Writes the classes that have copies or share their key with others; ``open`` says how they are compared."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        doc, start, key, same, state = _unpacked(group, doc=np.int64, start=np.int64, key=_U, same=_U, state=np.uint8)
        order, first = _firsts(same, doc, start)
        chosen = order[first]
        merged = np.bitwise_or.reduceat(state[order], first)
        copies = (merged >> 1 > 0) | (np.diff(np.append(first, len(order))) > 1)
        keys, inverse, number = np.unique(key[chosen], return_inverse=True, return_counts=True)
        open_ = np.where((merged & 1 > 0) | (number[inverse] > 1), _SORTED, _ALONE).astype(np.uint8)
        open_[number[inverse] > per_key] = _HASHED
        keep = np.flatnonzero(copies | (open_ > 0))
        chosen = chosen[keep]
        path = write_arrays(folder, {"same": same[chosen], "doc": doc[chosen], "start": start[chosen], "open": open_[keep]})
        return pd.DataFrame({"file": [int(group["bucket"].iat[0])], "path": [path],
                             "n_sorted": [int((open_ == _SORTED).sum())], "n_hashed": [int((open_ == _HASHED).sum())]})
    return run


@dataclass
class Repeats:
    """Files of stretch classes by key, and of repeated windows by text."""

    classes: int
    class_files: dict[int, str]
    marks: int = 0
    mark_files: dict[int, str] = field(default_factory=dict)

    def judge(self, s: Stretches, opened: dict) -> tuple[np.ndarray, np.ndarray]:
        """Which stretches repeat an earlier one, and how the first one of each class is compared with others."""
        again, compared = np.zeros(len(s.doc), bool), np.zeros(len(s.doc), np.uint8)
        files = (s.key % _U(self.classes)).astype(np.int64)
        order = np.argsort(files, kind="stable")
        for here in np.split(order, np.flatnonzero(np.diff(files[order])) + 1) if len(order) else ():
            path = self.class_files[int(files[here[0]])]
            table = opened.get(path) or opened.setdefault(path, open_arrays(path))
            if len(table["same"]):
                at = np.minimum(np.searchsorted(table["same"], s.same[here]), len(table["same"]) - 1)
                known = table["same"][at] == s.same[here]
                first = (table["doc"][at] == s.doc[here]) & (table["start"][at] == s.start[here])
                again[here] = known & ~first
                compared[here] = np.where(known & first, table["open"][at], _ALONE)
        return again, compared


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as runs of neighbours: text id, first window and number of windows."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))) if len(doc) else np.zeros(0, np.int64)
    return doc[first], start[first], np.diff(np.append(first, len(doc)))


def _send(repeats, sorts: int, hashes: int):
    """Emits what is to be compared.

    The first ``sorts`` buckets get the bytes of stretches by key, the next ``hashes``
    get windows by hash (in ``text``), each hash once for many texts.  The windows
    that repeat one of the same task are settled; they go to the last ``hashes`` buckets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict = {}
        kept, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            doc, start, value = (np.concatenate(c) for c in zip(*kept))
            order, first = _firsts(value, doc, start)
            settled = np.ones(len(order), bool)
            settled[first] = False
            chosen = order[first]
            yield _packed(sorts + (value[chosen] % _U(hashes)).astype(np.int64), [doc[chosen], start[chosen], np.ones(len(chosen), np.int64), value[chosen]],
                          ["doc", "start", "count", "text"])
            doc, start, count = _runs(doc[order[settled]], start[order[settled]])
            if len(doc):
                yield _packed(sorts + hashes + doc % hashes, [doc, start, count, np.zeros(len(doc), "V0")], ["doc", "start", "count", "text"])

        for _, _, data, _, s in _parts(batches):
            compared = repeats.value.judge(s, opened)[1]
            chosen = np.flatnonzero(compared == _SORTED)
            if len(chosen):
                bucket = (s.key[chosen] >> _U(20)) % _U(sorts)
                order = np.argsort(bucket, kind="stable")
                chosen, bucket = chosen[order], bucket[order]
                batch = _packed(bucket, [s.doc[chosen], s.start[chosen], s.count[chosen]], ["doc", "start", "count"])
                begin = np.unique(bucket, return_index=True)[1]
                texts = [b"".join([data[a:b].tobytes() for a, b in zip(s.at[some], s.at[some] + s.count[some] + WINDOW - 1)])
                         for some in np.split(chosen, begin[1:])]
                yield batch.append_column("text", pa.array(texts, pa.binary()))
            chosen = np.flatnonzero(compared == _HASHED)
            if len(chosen):
                count = s.count[chosen]
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(s.at[chosen], count) + within
                kept.append((np.repeat(s.doc[chosen], count), np.repeat(s.start[chosen], count) + within, span_hashes(data, at, at + WINDOW, EXACT_CODES)))
                size += len(at)
            if size > BUFFERED:
                yield from flush()
                kept, size = [], 0
        if kept:
            yield from flush()
    return run


def _compare(sorts: int, hashes: int):
    """Runs of windows that repeat an earlier one, from a bucket of any kind."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group["bucket"].iat[0])
        if bucket < sorts:
            return _sort(group)
        doc, start, count = _unpacked(group, doc=np.int64, start=np.int64, count=np.int64)
        if bucket < sorts + hashes:
            (value,) = _unpacked(group, text=_U)
            order, first = _firsts(value, doc, start)
            again = np.delete(order, first)
            doc, start, count = _runs(doc[again], start[again])
        return pd.DataFrame({"doc": doc, "start": start, "count": count})
    return run


def _sort(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows that repeat an earlier window with the same key."""
    doc, start, count = _unpacked(group, doc=np.int64, start=np.int64, count=np.int64)
    (text,) = _unpacked(group, text=np.uint8)
    size = count + WINDOW - 1
    begin = np.cumsum(size) - size
    order = np.lexsort((start, doc))
    doc, start, count, size, begin = doc[order], start[order], count[order], size[order], begin[order]
    placed = np.cumsum(size) - size
    text = text[np.repeat(begin - placed, size) + np.arange(len(text))]
    owner = np.repeat(np.arange(len(doc)), count)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    again = np.flatnonzero(repeated_windows(text, placed[owner] + offset))
    first = np.flatnonzero(np.append(True, (again[1:] != again[:-1] + 1) | (owner[again][1:] != owner[again][:-1]))) if len(again) else again
    lead = again[first]
    return pd.DataFrame({"doc": doc[owner[lead]], "start": start[owner[lead]] + offset[lead], "count": np.diff(np.append(first, len(again)))})


def _write_marks(folder: str):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc", "start"])
        path = write_arrays(folder, {c: group[c].to_numpy() for c in ("doc", "start", "count")})
        return pd.DataFrame({"file": [int(group["file"].iat[0])], "path": [path]})
    return run


def _cut(repeats):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, opened = repeats.value, {}
        for ids, numbers, data, offsets, s in _parts(batches):
            again = np.flatnonzero(own.judge(s, opened)[0])
            begins, ends = [s.at[again]], [s.at[again] + s.count[again] + WINDOW - 1]
            for row, doc in enumerate(numbers.tolist()):
                if path := own.mark_files.get(doc % own.marks if own.marks else -1):
                    table = opened.get(path) or opened.setdefault(path, open_arrays(path))
                    a, b = np.searchsorted(table["doc"], [doc, doc + 1] if doc < np.iinfo(np.int64).max else [doc, doc])
                    begins.append(table["start"][a:b] + offsets[row])
                    ends.append(begins[-1] + table["count"][a:b] + WINDOW - 1)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.concatenate(begins), 1)
            np.add.at(change, np.concatenate(ends), -1)
            gone = np.cumsum(change[:-1]) > 0
            lead = gone.copy()
            lead[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            lead[inner] = gone[inner]
            removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, lead))
            left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            kept = data[~gone].tobytes()
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(offsets)), pa.array(np.diff(removed[offsets])), pa.array(np.diff(spans[offsets])),
                 pa.array([kept[a:b] for a, b in zip(left, left[1:])], pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes.

    Ids are unique integers.  Null texts count as empty; texts without an id come
    after all others, and only whole stretches are removed from them.
    """
    spark = docs.sparkSession
    folder = output_path(spark, "repeats")
    total = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    classes = 1 + total * 2 // _SLOTS // STRETCHES_PER_FILE
    rows = (map_texts(docs, id_col, text_col, _gather(classes), "bucket bigint, doc binary, start binary, key binary, same binary, state binary")
            .groupBy("bucket").applyInPandas(_settle(folder, STRETCHES_PER_KEY), "file bigint, path string, n_sorted bigint, n_hashed bigint").collect())
    repeats = Repeats(classes, {r.file: r.path for r in rows})
    shared = spark.sparkContext.broadcast(repeats)
    sorts = 1 + sum(r.n_sorted for r in rows) // STRETCHES_PER_SORT
    hashes = 1 + sum(r.n_hashed for r in rows) * _SLOTS // 2 // WINDOWS_PER_BUCKET
    marks = checkpointed(map_texts(docs, id_col, text_col, _send(shared, sorts, hashes), "bucket bigint, doc binary, start binary, count binary, text binary")
                         .groupBy("bucket").applyInPandas(_compare(sorts, hashes), "doc bigint, start bigint, count bigint"))
    number = 1 + marks.count() // MARKS_PER_FILE
    files = (marks.withColumn("file", F.pmod("doc", F.lit(number))).groupBy("file")
             .applyInPandas(_write_marks(folder), "file bigint, path string").collect())
    final = spark.sparkContext.broadcast(Repeats(classes, repeats.class_files, number, {r.file: r.path for r in files}))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, _cut(final), f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary") \
        .withColumnRenamed("id", id_col)
