"""The trie of conversations against one built node by node from the source rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from cinespark.llm.prefix_trie import Parentheses, prefix_trie

DDL = "conv_id bigint, turn bigint, role string, text string, depth string, node int"


def expected(conversations):
    """All nodes of conv_id -> [(role, text), ...], by listing every prefix."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (
            min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, own in members.items()
    )


def found(df):
    rows = df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return sorted(tuple(-1 if value is None else value for value in row) for row in rows.collect())


def turns_of(spark, conversations):
    rows = [(c, i if i else None, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DDL)


@pytest.fixture
def small_shards(spark):
    """Few conversations in each shard, so that nearly every node lies on a spine."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    yield
    spark.conf.set(name, before)


def random_conversations(seed, n):
    """Made-up conversations of few distinct turns; a third of them are copies of one."""
    rng = random.Random(seed)
    found = {}
    for c in range(n):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["a", "bé", "東京", ""])) for _ in range(rng.randint(0, 5))]
        found[c * 7 % 1009] = turns if c % 3 else [("user", "hot"), ("assistant", "copy")]
    return found


def test_trie_equals_all_prefixes(spark):
    conversations = random_conversations(1, 300)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    assert found(prefix_trie(turns_of(spark, conversations), ids)) == expected(conversations)


def test_spines_of_small_shards_merge(spark, small_shards):
    conversations = random_conversations(2, 200)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id bigint")
    assert found(prefix_trie(turns_of(spark, conversations), ids)) == expected(conversations)


def test_odd_conversations(spark):
    """Null roles and texts are empty, roles and texts don't run together, and a long text counts whole."""
    rows = [(1, 0, None, "ab"), (2, 0, "", "ab"), (3, 0, "a", "b"), (4, 0, "user", None), (5, 0, "user", "x" * 100_000), (6, 0, "user", "x" * 100_000)]
    conversations = {c: [(role or "", text or "")] for c, _, role, text in rows}
    trie = prefix_trie(spark.createDataFrame([(*row, "x", 1) for row in rows], DDL))
    assert found(trie) == expected(conversations)


def test_tables_without_turns(spark):
    empty = spark.createDataFrame([], DDL)
    assert prefix_trie(empty).count() == 0
    assert found(prefix_trie(empty, spark.createDataFrame([(4,), (3,)], "conv_id bigint"))) == expected({3: [], 4: []})


def test_find_close_equals_a_stack():
    rng = random.Random(4)
    for size in (1, 40, 3000):
        bits, depth = [1], 1
        for _ in range(size):
            bit = int(depth == 1 or rng.random() < 0.52)
            bits.append(bit)
            depth += 2 * bit - 1
        bits += [0] * depth
        stack, closes = [], {}
        for i, bit in enumerate(bits):
            if bit:
                stack.append(i)
            else:
                closes[stack.pop()] = i
        opens = np.array(sorted(closes))
        assert Parentheses(np.array(bits, np.int8)).find_close(opens).tolist() == [closes[i] for i in opens.tolist()]
