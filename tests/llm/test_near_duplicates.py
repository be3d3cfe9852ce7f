"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import bazaarflow.llm.near_duplicates as near_duplicates_module
from bazaarflow.llm.near_duplicates import near_duplicates


def brute_force(docs, width):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = ({tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
                   or ({tuple(words)} if words else set()))
    name = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= 80 * either and name[a] != name[b]:
                    name[a] = name[b] = min(name[a], name[b])
                    changed = True
    return {i: (len(sets[i]), name[i], name[i] == i) for i in sets}


def random_documents():
    """Invented families: a base text and copies with a few words replaced."""
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(400))
    docs, passage = [], [word() for _ in range(60)]
    for family in range(40):
        base = [word() for _ in range(rng.choice([3, 4, 7, 8, 9, 30, 200]))]
        if family % 3 == 0:
            base = base + passage
        for _ in range(rng.choice([1, 2, 6])):
            text = [word() if rng.random() < 0.02 else w for w in base]
            docs.append(" ".join(text[rng.randrange(2):]))
    rng.shuffle(docs)
    return [(i * 3, t) for i, t in enumerate(docs)]


def test_groups_equal_brute_force(spark):
    docs = random_documents() + [(1, None), (4, ""), (7, " \n"), (10, "One two"), (13, "one  TWO")]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs],
                                 "doc_id long, text string, component_id string, rep int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates(rows, width=4).collect()}
    assert got == brute_force(docs, 4)


def test_split_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", 500)
    docs = random_documents()
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates(rows, width=4).collect()}
    assert got == brute_force(docs, 4)


def test_rows_without_id_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"),
                                  (9, "A b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(rows).collect())
    assert got == [(0, 0, True), (5, 5, True), (5, 5, True), (9, 5, False)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
