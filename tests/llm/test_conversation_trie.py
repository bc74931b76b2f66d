"""The prefix trie against a plain one, on made-up chats."""

import hashlib
import random
import re
from collections import Counter

from tresorium.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string"


def _expected(rows, extra=()):
    chats = {c: [] for c in extra}
    for conv, turn, role, text in rows:
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: [t[2:] for t in sorted(turns, key=lambda t: t[:2])] for c, turns in chats.items()}
    nodes = {}
    for c in sorted(chats):
        for depth in range(len(chats[c]) + 1):
            nodes.setdefault(tuple(chats[c][:depth]), []).append(c)
    children = Counter(node[:-1] for node in nodes if node)
    saved, leaves = Counter(), Counter()
    for node, members in nodes.items():
        words = (len(members) - 1) * len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += words
            leaves[node[:depth]] += not children[node]
    return sorted((members[0], len(node), nodes[node[:-1]][0] if node else -1, len(members), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in members if len(chats[c]) == len(node)).encode()).hexdigest())
                  for node, members in nodes.items())


def _built(frame, extra=None):
    return sorted(tuple(-1 if v is None else v for v in row) for row in prefix_trie(frame, extra).collect())


def test_equals_a_plain_trie(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(120):
        # Few different texts, so that conversations share beginnings across several blocks; one group of equal chats.
        for turn in range(11 if conv % 3 == 0 else rng.choice([1, 2, 4, 5, 8, 13])):
            text = "same words" if conv % 3 == 0 or rng.random() < 0.8 else rng.choice(["", None, "other  text\nhere", "x"])
            rows.append((conv, turn or None, rng.choice(["user", "user", None]) if conv % 3 else "user", text))
    extra = spark.createDataFrame([(500,), (500,), (7,)], "conv_id bigint")
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as depth", "2 as words")
    assert _built(frame, extra) == _expected(rows, [500])


def test_single_chats_and_none(spark):
    rows = [(4, 1, "user", "a b")]
    assert _built(spark.createDataFrame(rows, SCHEMA)) == _expected(rows)
    empty = spark.createDataFrame([], SCHEMA)
    assert _built(empty) == []
    assert _built(empty, spark.createDataFrame([(9,), (3,)], "conv_id bigint")) == _expected([], [3, 9])
