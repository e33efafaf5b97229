"""The prefix tree of conversations against a plain one in memory. All turns here are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from orderflow.llm import conversation_tree
from orderflow.llm.conversation_tree import prefix_tree

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        convs, words = members[node], len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = (len(convs) - 1) * words + sum(saved[child] for child in children[node])
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                  leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def tree_of(spark, conversations):
    turns = [(conv, i, *turn, "clash") for conv, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    rows = [tuple(r) for r in prefix_tree(spark.createDataFrame(turns, TURNS), ids).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("width", [conversation_tree.WIDEST, 16])
def test_equals_the_plain_tree(spark, monkeypatch, width):
    """With few counters, most unshared prefixes look shared; the tree must be the same."""
    monkeypatch.setattr(conversation_tree, "WIDEST", width)
    pick = random.Random(width)
    conversations = {conv: [(pick.choice(["user", "assistant", ""]), pick.choice(["a", "b c", "", "d  e\tf"]))
                            for _ in range(pick.choice([0, 1, 2, 3, 6, 9]))] for conv in range(-20, 150)}
    conversations[7] = [("user", "a")] * 300
    conversations |= {conv: [("user", "the same"), ("assistant", "a common answer")] for conv in range(30_000, 30_300)}
    assert tree_of(spark, conversations) == plain_tree(conversations)


def test_one_conversation_and_none(spark):
    assert tree_of(spark, {5: [("user", "a b"), ("assistant", "c")]}) == plain_tree(
        {5: [("user", "a b"), ("assistant", "c")]})
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_nulls_and_repeated_rows(spark):
    rows = [(1, 2, "user", "b", ""), (1, None, None, None, ""), (2, 2, "user", "b", ""), (2, 2, "user", "b", ""),
            (2, None, "", "", ""), (None, 1, "user", "b", "")]
    got = {tuple(r) for r in prefix_tree(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == plain_tree({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]})
