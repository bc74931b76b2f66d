"""Secret scanning: keyword prefilter, anchored patterns near the hits, checksum validation.

One pass of an Aho-Corasick automaton over a whole text finds where a secret could
start; the pattern of that kind is then tried at that place only.  Kinds whose
format embeds a checksum count only if the checksum holds.

Spans are in code points, end exclusive.  Null texts count as empty.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tresorium.llm.text_blocks import map_texts

_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _crc_tail(secret: bytes) -> bool:
    """Tokens that end in the base-62 CRC-32 of the 30 characters before it."""
    body, tail, value = secret[4:-6], secret[-6:], 0
    for c in tail:
        value = value * 62 + _BASE62.index(c)
    return value == zlib.crc32(body)


def _token_header(secret: bytes) -> bool:
    """Signed web tokens start with a JSON object that names its algorithm."""
    head = secret.split(b".")[0]
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(head + b"=" * (-len(head) % 4)))
    except (ValueError, TypeError, binascii.Error):
        return False


def _always(secret: bytes) -> bool:
    return True


#: Up to the END line, with single hyphens as in header lines; without an END line, header lines and then all up to a hyphen.
_PRIVATE_KEY = re.compile(rb"""(?x)
    -----BEGIN\x20[A-Z\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----
    (?: [^-]*+ (?:-(?!----)[^-]*+)*+ -----END\x20[A-Z\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----
      | (?:\s*+[A-Za-z][A-Za-z-]*+:\x20[^\r\n]*+(?:\r?\n[\x20\t]+[^\r\n]*+)*+)*+ [^-]*+ (?:-----END\x20[A-Z\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----)? )""")


@dataclass(frozen=True)
class Kind:
    """A kind of secret: its keywords (lower case), the pattern tried at a hit, the shortest ``group`` and the checksum."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    group: int = 0
    shortest: int = 1
    valid: Callable[[bytes], bool] = _always


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    Kind("hex", (), re.compile(rb"[0-9a-f]+"), 0, 24),
    Kind("checked_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
         re.compile(rb"(?:gh[pousr]|npm)_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), valid=_crc_tail),
    Kind("web_token", ("eyj",), re.compile(rb"eyJ[\w-]+\.[\w-]+\.[\w-]+"), valid=_token_header),
    Kind("private_key", ("-----begin",), _PRIVATE_KEY),
)

BASE_KINDS = ("assign", "access", "hex")

_RUN = 24
_HEX_CLASS = bytes(0x78 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))


def _keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for index, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (index, len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(text: bytes, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of all secrets in UTF-8 ``text``, in bytes, ordered.

    Per kind, matches are leftmost and do not overlap; one that is too short or
    fails its checksum is dropped but still uses up its characters.
    """
    found = []
    free = [0] * len(KINDS)
    # Latin-1 gives the automaton one character per byte.
    for last, (index, length) in automaton.iter(text.lower().decode("latin-1")):
        start = last - length + 1
        if start >= free[index]:
            kind = KINDS[index]
            if match := kind.pattern.match(text, start):
                free[index] = match.end()
                if len(match[kind.group]) >= kind.shortest and kind.valid(match[0]):
                    found.append((start, index, match.end()))
    # Hexadecimal secrets have no keyword: any run of one character class that is long enough is the hit.
    classes, run, index = text.translate(_HEX_CLASS), b"x" * _RUN, BASE_KINDS.index("hex")
    start = classes.find(run)
    while start >= 0:
        end = KINDS[index].pattern.match(text, start).end()
        found.append((start, index, end))
        start = classes.find(run, end)
    return sorted(found)


def _code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Spans in code points, as rows."""
    if not spans:
        return []
    at = sorted({p for start, _, end in spans for p in (start, end)})
    points, done, count = {}, 0, 0
    for p in at:
        count += len(text[done:p].decode("utf-8"))
        points[p], done = count, p
    return [{"kind": KINDS[k].name, "start": points[s], "end": points[e]} for s, k, e in spans]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _keyword_automaton()
    for batch in batches:
        spans = []
        for text in batch.column(1):
            raw = text.as_buffer().to_pybytes() if text.as_buffer() is not None else b""
            spans.append(_code_points(raw, find_spans(raw, automaton)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], names=["id", "secrets"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (kind, start, end) by start."""
    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, _scan, f"id {kind}, secrets array<struct<kind:string,start:bigint,end:bigint>>") \
        .withColumnRenamed("id", id_col)


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _keyword_automaton()
    for batch in batches:
        column = batch.schema.get_field_index("_bytes")
        texts = []
        for text in batch.column(column).to_pylist():
            parts, done = [], 0
            for start, _, end in find_spans(text, automaton) if text is not None else ():
                if end > done:
                    parts += [text[done:max(start, done)], b"[REDACTED]" if start >= done else b""]
                    done = end
            texts.append(b"".join([*parts, text[done:]]) if parts else text)
        yield batch.set_column(column, "_bytes", pa.array(texts, pa.binary()))


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``[REDACTED]``; null texts stay null."""
    from tresorium.session import ship_package

    ship_package(docs.sparkSession)
    raw = docs.withColumn(text_col, F.col(text_col).cast("binary")).withColumnRenamed(text_col, "_bytes")
    return (raw.mapInArrow(_redact, raw.schema).withColumnRenamed("_bytes", text_col)
            .withColumn(text_col, F.col(text_col).cast("string")))
