"""Quality rules for documents as a short-circuit cascade.

Each rule says when a text fails.  A bounded sample shows what a rule costs and how
many texts it rejects; the cascade then tries the rules in descending order of
rejections per cost and stops at the first failure.  The order changes only the
time taken: a text is kept if it fails no rule.

All measures are built-in column functions over the whole text.  Null texts count
as empty.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tresorium.session import checkpointed

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000

_SPACE = "[ \\t-\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, and only when the result is asked for."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def word_chars(words: Column) -> Column:
    """Code points in words."""
    return F.length(F.array_join(words, "")).cast("long")


def count_of(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
               lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def repeated_words(words: Column) -> Column:
    """Words covered by windows of eight words that occur at least twice in the text.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window are
    sorted; sorting puts equal windows side by side, whatever their number.
    """
    count = F.size(words)
    # Hashes of 1, 2, 4 and then 8 words from each position; those that run over the end are cut off.
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))
    hashes = F.when(count >= WINDOW, F.slice(hashes, F.lit(1), count - (WINDOW - 1)))

    def covered(hashed: Column) -> Column:
        placed = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda p: F.aggregate(
            F.sort_array(F.transform(
                F.filter(p, lambda x, k: (x.h == F.get(p, k - 1).h) | F.coalesce(x.h == F.get(p, k + 1).h, F.lit(False))),
                lambda x: x.i)),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("total")),
            lambda acc, i: F.struct(i.alias("last"), (acc.total + F.least(F.lit(WINDOW), i - acc.last)).alias("total")),
            lambda acc: acc.total))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def measures(text: Column, words: Column) -> dict[str, Column]:
    """The measures the rules use, each a column expression of its own."""
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": word_chars(words),
        "n_symbols": count_of(text, SYMBOLS),
        "n_shouts": count_of(text, "!"),
        "n_capitals": count_of(text, "A-Z"),
        "n_dup_lines": duplicate_lines(text),
        "n_lines": F.size(F.split(text, "\n")).cast("long"),
        "n_distinct_words": F.size(F.array_distinct(words)).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


@dataclass(frozen=True)
class Rule:
    """A named condition under which a text fails, given the measures."""

    name: str
    fails: Callable[[dict[str, Column]], Column]


RULES = (
    Rule("too few words", lambda m: m["n_words"] < 20),
    Rule("repeated passages", lambda m: m["n_repeat_words"] * 100 > m["n_words"] * 30),
    Rule("symbols", lambda m: m["n_symbols"] * 100 > m["n_words"] * 20),
    Rule("shouting", lambda m: m["n_shouts"] * 100 > m["n_words"] * 30),
    Rule("capitals", lambda m: m["n_capitals"] * 100 > m["word_chars"] * 40),
    Rule("word length", lambda m: (m["word_chars"] < m["n_words"] * 2) | (m["word_chars"] > m["n_words"] * 20)),
    Rule("repeated lines", lambda m: m["n_dup_lines"] * 100 > m["n_lines"] * 50),
    # Vocabulary grows with about the square root of a text's length; up to 2,000 words a fifth of them is the lower bound.
    Rule("few distinct words", lambda m: (m["n_distinct_words"] * 100 < m["n_words"] * 20)
         & (m["n_distinct_words"] * m["n_distinct_words"] < m["n_words"] * 80)),
)


def order_by_yield(sample: DataFrame, rules: tuple[Rule, ...], found: Callable[[DataFrame], tuple[DataFrame, dict]]) -> list[Rule]:
    """``rules`` by rejected sample rows per second of work, best first.

    ``found`` gives the frame and measures the rules read.  Each rule runs alone
    over the sample; the time of a run without any rule is taken off.
    """
    frame, measured = found(sample)

    def run(fails: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = frame.agg(F.sum(fails.cast("int"))).first()[0] or 0
        return time.perf_counter() - began, rejected

    run(F.lit(False))
    idle, _ = run(F.length("_text") < 0)
    yields = []
    for rule in rules:
        cost, rejected = run(rule.fails(measured))
        yields.append((-rejected / max(cost - idle, 1e-3), rule.name, rule))
    return [rule for _, _, rule in sorted(yields, key=lambda y: y[:2])]


def cascade(rules: list[Rule], measured: dict[str, Column]) -> Column:
    """True for texts that fail no rule; later rules are not computed for texts already rejected."""
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(rule.fails(measured), F.lit(False)).otherwise(kept)
    return kept


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.withColumn("_text", text).withColumn("_words", text_words(F.col("_text")))


def judge_quality(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                  keep_measures: tuple[str, ...] = (), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``kept`` and the measures named in ``keep_measures``.

    Measures that are returned are computed for every text, and the rules read
    them; all others only where the cascade gets to them.  ``sample_rows`` bounds
    the rows that the order is estimated on.  Existing columns of these names are
    replaced.
    """

    def found(frame: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        frame = _texts(frame, text_col)
        measured = measures(F.col("_text"), F.col("_words"))
        frame = frame.withColumns({f"_{m}": measured[m] for m in keep_measures})
        return frame, measured | {m: F.col(f"_{m}") for m in keep_measures}

    # Written once: a limit that is read for every rule would gather its rows anew each time.
    sample = checkpointed(docs.select(text_col).limit(sample_rows))
    ranked = order_by_yield(sample, rules, found)
    frame, measured = found(docs.drop("kept", *keep_measures))
    returned = {m: measured[m] for m in keep_measures}
    # A filter on the verdict is pushed below the columns it reads; bound here, the words are still split once.
    kept = let(F.col("_words"), lambda words: cascade(ranked, measures(F.col("_text"), words) | returned))
    return (frame.withColumn("kept", kept)
            .withColumnsRenamed({f"_{m}": m for m in keep_measures}).drop("_text", "_words"))
