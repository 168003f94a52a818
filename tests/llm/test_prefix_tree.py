"""The prefix tree against one that is built by trying every opening of every conversation."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from churnlens.llm.prefixtree import prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def every_opening(conversations):
    """The expected rows, from conversations as {number: [(role, text), ...]}."""
    members = defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    rows = []
    for opening, starting in members.items():
        below = [o for o in members if o[:len(opening)] == opening]
        children = [o for o in below if len(o) == len(opening) + 1]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[:len(o)] == o for p in below)]
        ends = ",".join(str(n) for n in sorted(starting) if len(conversations[n]) == len(opening))
        rows.append((min(starting), len(opening), min(members[opening[:-1]]) if opening else None, len(starting), len(children), len(leaves),
                     sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def tree_of(frame, **options):
    return sorted(map(tuple, prefix_tree(frame, **options).collect()), key=str)


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_tree_equals_trying_every_opening(spark, block_rows):
    rng = random.Random(block_rows)
    # Turns made up for the test; few different ones, so that openings are shared and whole conversations repeat.
    conversations = {n: [("user" if i % 2 else "assistant", "é" * rng.randint(0, 2)) for i in range(rng.randint(1, 6))] for n in range(150)}
    conversations |= {n: conversations[3] for n in range(200, 290)}
    rows = [(n, i, role, text) for n, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    silent = spark.createDataFrame([(500,), (500,), (-2,), (3,)], "conv_id bigint")
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({"member": F.lit(1), "key": F.lit(2), "block": F.lit("x")})
    assert tree_of(frame, everyone=silent, block_rows=block_rows) == every_opening(conversations | {500: [], -2: []})


def test_odd_turns(spark):
    # Made up for the test: no order, no text, no role, a repeated turn, no conversation, and one very long conversation.
    rows = [(1, None, "user", None), (1, 0, None, "a"), (1, 0, None, "a"), (2, 0, "user", ""), (None, 0, "user", "lost")]
    long = [(9, i, "user", "x" * 50_000 if i == 7 else "y") for i in range(3000)]
    conversations = {1: [("user", ""), ("", "a"), ("", "a")], 2: [("user", "")]}
    assert tree_of(spark.createDataFrame(rows, SCHEMA)) == every_opening(conversations)
    nodes = prefix_tree(spark.createDataFrame(rows + long, SCHEMA))
    assert nodes.where("conv_id = 9").count() == 3000 and nodes.agg(F.max("depth")).first()[0] == 3000


def test_no_conversations_no_nodes(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(empty).count() == 0
    assert tree_of(empty, everyone=spark.createDataFrame([(4,), (None,)], "conv_id bigint")) == every_opening({4: []})
