"""The trie of conversations against one built node by node in plain Python."""

import hashlib
import random

import pytest

from wavemark.llm.conversation_tries import trie

TURNS = "conv_id long, turn long, role string, text string"


def by_hand(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [below(c) for c in children.get(node, [])]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return sorted((
        min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children.get(node, [])), *below(node),
        hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, m in members.items())


def rows(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("container_rows", [1, 3, 5_000])
def test_equals_the_trie_built_by_hand(spark, container_rows):
    rng = random.Random(container_rows)
    # made-up turns: few different ones, so that many conversations share openings
    said = [("user", "a"), ("user", "b b"), ("bot", "b b"), ("", "é€"), ("bot", "")]
    convs = {i * 70_001: [rng.choice(said[:2 + i % 4]) for _ in range(rng.randrange(6))] for i in range(60)}
    long = [("user", "x" * (k % 5)) for k in range(30)]
    convs |= {7: long, 8: long[:20], 9: long[:20] + said, 200_000: long}
    data = [(c, k, *turn) for c, turns in convs.items() for k, turn in enumerate(turns)]
    rng.shuffle(data)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert rows(trie(spark.createDataFrame(data, TURNS), ids, container_rows)) == by_hand(convs)


def test_nulls_repeats_and_further_columns(spark):
    data = [(1, None, "user", "first", 0), (1, 5, None, None, 1), (2, 1, "user", "first", 2), (2, 2, "", "", 3),
            (None, 1, "user", "lost", 4), (3, 1, "user", "first", 5), (3, 1, "user", "first", 6)]
    turns = spark.createDataFrame(data, TURNS + ", above long")
    first, empty = ("user", "first"), ("", "")
    assert rows(trie(turns)) == by_hand({1: [first, empty], 2: [first, empty], 3: [first, first]})
    assert trie(turns.where("conv_id > 9")).count() == 0
