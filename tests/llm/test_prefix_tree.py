"""The prefix tree against a tree built from the whole turns."""

import random

import pytest

import bazaarflow.llm.prefix_tree as prefix_tree_module
from bazaarflow.llm.prefix_tree import prefix_tree
from bazaarflow.operators import running

TURNS = "conv_id long, turn long, role string, text string, position string, depth string"


def plain(turns, forks):
    convs = {}
    for conv, turn, role, text in sorted(((c, -1 if t is None else t, r or "", x or "") for c, t, r, x in turns
                                          if c is not None)):
        convs.setdefault(conv, []).append((role, text))
    forks = {c: (b, h) for c, b, h in forks}
    members, last = {}, {}
    for conv, own in convs.items():
        base, shared = forks.get(conv, (conv, 0))
        whole = convs.get(base, [])[:shared] + own[shared:]
        last[conv] = tuple(whole)
        for d in range(len(whole) + 1):
            members.setdefault(tuple(whole[:d]), []).append(conv)
    rows = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     sum(len(x) == len(node) + 1 for x in below), len(leaves), saved))
    return rows, [(c, min(members[x]), len(x)) for c, x in last.items()]


def made_up_turns(convs):
    """Random short conversations with few texts, ties, nulls and repeated rows."""
    rng = random.Random(7)
    texts = ["hello", "é", "", None, "no", "a longer answer"]
    rows = [(c, rng.choice([None, *range(6)]), rng.choice(["user", "assistant", None]), rng.choice(texts))
            for c in range(0, convs) for _ in range(rng.choice([1, 2, 5, 9]))]
    rows += [(200 + c, t, "user", "hello") for c in range(9) for t in range(7)]
    return rows + rows[:5] + [(None, 1, "user", "x")]


def check(spark, turns, forks):
    tree = prefix_tree(spark.createDataFrame([(*t, "x", "y") for t in turns], TURNS),
                       spark.createDataFrame(forks, "conv_id long, base_id long, shared long"))
    nodes, ends = plain(turns, forks)
    key = lambda row: [-1 if x is None else x for x in row]
    assert sorted(map(tuple, tree.nodes.collect()), key=key) == sorted(nodes, key=key)
    assert sorted(map(tuple, tree.ends.collect())) == sorted(ends)


@pytest.mark.parametrize("run", [4096, 2])
def test_equals_tree_of_whole_turns(spark, monkeypatch, run):
    monkeypatch.setattr(running, "RUN", run)
    rng = random.Random(3)
    forks = [(c, rng.choice([c, c - c % 5, 999, 200]), rng.randrange(12)) for c in range(0, 60, 2)] + [(777, 1, 1)]
    check(spark, made_up_turns(60), forks)


def test_equal_hashes_of_different_turns(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree_module, "PRIMES", (101,))  # so few values clash at first
    check(spark, [(c, t, "user", f"{c % 2} {t}") for c in range(4) for t in range(4)], [(3, 0, 2)])


def test_empty_table(spark):
    tree = prefix_tree(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long, base_id long, shared long"))
    assert tree.nodes.collect() == tree.ends.collect() == []
