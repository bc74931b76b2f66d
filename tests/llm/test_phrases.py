"""Phrase mining against plain counting."""

import os
import random
import re
from collections import Counter, defaultdict

from tresorium.llm import phrases


def _expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = [w for w in re.split("[\x20\x09]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[k:k + size] for p, a in candidates.items() for size in range(2, len(p)) for k in range(len(p) - size + 1)
                   if 100 * a >= 80 * count[p[k:k + size]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def _mined(docs, **settings):
    return sorted(map(tuple, phrases.collocations(docs, **settings).collect()))


def test_equals_plain_counting(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    assert _mined(docs) == _expected(rows, 30, 2000)


def test_finds_what_the_sample_misses(spark, monkeypatch):
    """Made-up texts of few words; the sample sees next to nothing, so that most phrases need the expansion pass."""
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", 0.01)
    monkeypatch.setattr(phrases, "CHUNK", 7)
    rng = random.Random(5)
    rows = [(rng.choice(["en", None]), "".join(rng.choice(["A", "b", "Ünd", "d\x1c", "e"]) + rng.choice([" ", "  ", "\t", ". ", "\n"]) for _ in range(rng.choice([0, 1, 9, 60]))))
            for _ in range(150)] + [("en", None), ("en", ""), ("fr", " .\n")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert _mined(docs, least=5, top=40) == _expected(rows, 5, 40) != []


def test_large_counts_and_empty_tables(spark):
    docs = spark.createDataFrame([("en", "New York " * 40_000)], "lang string, text string").withColumn("n", phrases.F.lit(1))
    assert _mined(docs) == _expected([("en", "New York " * 40_000)], 30, 2000)
    assert _mined(docs.limit(0)) == []
