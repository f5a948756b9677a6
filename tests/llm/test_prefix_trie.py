"""The trie of conversation prefixes against sets of prefixes built one by one."""

import random
from hashlib import sha256

import pytest

from tripmart.llm import prefix_trie
from tripmart.llm.prefix_trie import Node, common_length


def plain_trie(conversations):
    """The rows that ``prefix_trie`` returns, from ``conversations``: id to list of (role, text)."""
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    rows, below = [], {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        under = children.get(prefix, [])
        below[prefix] = sum(below[p][0] for p in under) or 1, own + sum(below[p][1] for p in under)
        ends = ",".join(map(str, sorted(c for c in members[prefix] if tuple(conversations[c]) == prefix)))
        rows.append((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]),
                     len(under), *below[prefix], sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def trie_of(spark, conversations):
    turns = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("node", prefix_trie.F.lit(1))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie.prefix_trie(frame, ids).collect()), key=repr)


@pytest.mark.parametrize("keys", [5, 20_000])
def test_rows_equal_plain_prefixes(spark, monkeypatch, keys):
    monkeypatch.setattr(prefix_trie, "KEYS", keys)
    # Made up for the test: few different turns, so that prefixes repeat; many first ones; copies; none at all.
    dice = random.Random(7)
    words = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "é" * 300), ("user", "12")]
    conversations = {i: dice.choices(words, k=dice.randrange(6)) for i in range(80)}
    conversations |= {100 + i: [("user", str(i))] for i in range(70)} | {200 + i: words for i in range(20)} | {300: [], 301: words * 400}
    assert trie_of(spark, conversations) == plain_trie(conversations)


def test_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 1, "user", "b"), (1, None, None, None), (2, 0, "", ""), (None, 0, "user", "lost")],
                                 "conv_id long, turn long, role string, text string")
    found = sorted(map(tuple, prefix_trie.prefix_trie(rows, rows.select("conv_id")).collect()), key=repr)
    assert found == plain_trie({1: [("", ""), ("user", "b")], 2: [("", "")]})
    assert prefix_trie.prefix_trie(rows.limit(0), rows.select("conv_id").limit(0)).count() == 0


def test_tree_layouts_grow_and_keep_all_keys():
    dice = random.Random(3)
    keys = {bytes([i, dice.randrange(256)]) * dice.randrange(1, 4) for i in range(256)} | {b"", b"\0\0\0\0\0"}
    root = Node(b"")
    for n, key in enumerate(keys, 1):
        root.insert(key, n)

    def walk(node, above):
        here = above + node.prefix
        yield from [(here, node.value)] if node.value else []
        for below in node.branches.in_order():
            yield from walk(below, here)

    assert list(walk(root, b"")) == sorted((k, n) for n, k in enumerate(keys, 1))
    assert root.branches.room == 256 and all(root.branches.get(k[0]).prefix[0] == k[0] for k in keys if k)
    assert common_length(b"abc", b"abd") == 2 and common_length(b"ab", b"abd") == 2
