"""Benchmark overlaps against a comparison of all pairs in every position."""

import random

from pyspark.sql import functions as F

import bazaarflow.llm.decontamination as decontamination
from bazaarflow.llm.decontamination import MASKS, benchmark_overlaps, item_groups, sure_seeds, without_benchmark

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def test_overlaps_tolerate_replaced_words(spark):
    rng = random.Random(5)
    word = lambda: "w" + str(rng.randrange(500))
    items = [[word() for _ in range(rng.randrange(14, 50))] for _ in range(20)]
    docs, want = [(900, None), (901, ""), (902, "w1")], {(902, 52)}
    for i in range(60):
        text = [word() for _ in range(rng.randrange(200))]
        if i % 2:
            item = i % 20
            leak = [w if k % 9 != 4 else "other" for k, w in enumerate(items[item])]
            text += leak + [word()]
            want.add((i, item))
        docs.append((i, " ".join(text).title() + "."))
    benchmark = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)]
                                      + [(50, ", ".join(items[1])), (51, None), (52, "w1")],
                                      "item_id long, text string")
    rows = spark.createDataFrame(docs + docs[-2:], "doc_id long, text string")
    got = benchmark_overlaps(rows, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted(want)
    assert benchmark_overlaps(rows, benchmark.limit(0)).collect() == []
    assert benchmark_overlaps(rows.limit(0), benchmark).collect() == []


def test_overlaps_with_every_fifth_or_third_word_replaced(spark):
    items = [[f"i{i}w{k}" for k in range(10 + 5 * i)] for i in range(6)]
    docs = [(10 * step + i, " ".join(["before", *(f"x{k}" if k % step == step - 1 else w for k, w in enumerate(item)),
                                      "after"])) for step in (3, 5) for i, item in enumerate(items)]
    got = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                                   "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.place) for r in got) == sorted((d, d % 10, 1) for d, _ in docs)


def fewest_whole_seeds(size):
    """Over all ways to replace up to a third of `size` words, the fewest seeds that stay whole."""
    longest = max(map(len, MASKS))
    fewest = {("", 0): 0}  # by the last words (1: equal) and the number replaced
    for _ in range(size):
        longer = {}
        for (recent, replaced), whole in fewest.items():
            for bit in "01"[3 * (replaced + 1) > size:]:
                now = recent + bit
                more = sum(len(now) >= len(m) and all(w >= b for w, b in zip(now[-len(m):], m)) for m in MASKS)
                state = now[1 - longest:], replaced + (bit == "0")
                longer[state] = min(longer.get(state, whole + more), whole + more)
        fewest = longer
    return min(fewest.values())


def test_seeds_that_are_sure_to_stay_whole(spark):
    rows = spark.range(10, 80).select("id", sure_seeds(F.col("id"), F.lit(0)).alias("sure")).collect()
    assert all(2 <= r.sure <= fewest_whole_seeds(r.id) for r in rows)


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)]
    items = [rng.choices(words, k=rng.choice([1, 3, 4, 5, 7, 9, 10, 12, 20, 33])) for _ in range(60)]
    docs = []
    for k in range(200):
        text = rng.choices(words, k=rng.choice([0, 2, 30]))
        for item in rng.sample(items, rng.randrange(3)):
            text += [rng.choice(words) if rng.random() < rng.choice([0, 0.3]) else w for w in item]
        docs.append(text)
    docs += items[:20]
    found = {(r.doc_id, r.item_id): r.matched for r in benchmark_overlaps(
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(docs)], DOCS),
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], ITEMS)).collect()}
    checked = 0
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            if item in items[:i]:
                continue
            best = max(sum(doc[at + k] == w for k, w in enumerate(item) if 0 <= at + k < len(doc))
                       for at in range(-len(item), len(doc) + 1))
            if len(item) < 5:
                sure = possible = doc == item
            else:
                possible = best >= (1 if len(item) < 10 else 0.5) * len(item)
                sure = possible and 3 * best >= 2 * len(item)
            checked += sure
            assert (d, i) in found if sure else possible or (d, i) not in found
            assert not sure or found[d, i] == best
    assert checked > 100


def test_short_and_unspaced_items(spark):
    items = [(1, "What is the capital city of France today?"), (2, "今天天气很好我们去公园散步吧"), (3, "yes"), (4, "Yes!")]
    docs = [(1, "He asked: what is the capital city of France today? Nobody knew."), (2, "他说今天天气很好我们去公园散步吧。好的"),
            (3, "Yes, of course"), (4, "YES"), (5, "What is the capital city of Spain today?")]
    benchmark = spark.createDataFrame(items, ITEMS)
    got = benchmark_overlaps(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.item_copies) for r in got) == [(1, 1, 1), (2, 2, 1), (4, 3, 2)]
    assert sorted(map(tuple, item_groups(benchmark).collect())) == [(1, 1), (2, 2), (3, 3), (4, 3)]


def test_common_phrases_make_no_hits(spark, monkeypatch):
    rng = random.Random(1)
    text = lambda: " ".join(["which of the following", *(f"w{rng.randrange(10 ** 9)}" for _ in range(12))])
    tables = [spark.createDataFrame([(k, text()) for k in range(400)], schema) for schema in (DOCS, ITEMS)]
    sizes, stored = {}, decontamination.stored

    def counted(table, name):
        result = stored(table, name)
        sizes[name] = result.count()
        return result

    monkeypatch.setattr(decontamination, "stored", counted)
    assert benchmark_overlaps(*tables).collect() == [] and sizes["hits"] == 0
    seeds = decontamination._rare_seeds(decontamination._equal_items(tables[1]))
    assert decontamination._seeds(tables[0].select("doc_id", decontamination._hashed_words("text").alias("words")),
                                  ["doc_id"]).join(seeds, "seed").count() == 0


def test_documents_without_id(spark, tmp_path):
    leak = " ".join(f"word{k}" for k in range(20))
    spark.createDataFrame([(1, leak)], ITEMS).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, leak, "a"), (None, "clean", "b"), (None, None, "c"), (2, leak, "d"), (3, None, "e"),
                                  (3, None, "e"), (4, "", "f")], "doc_id long, text string, leaked string")
    assert sorted(r.leaked for r in without_benchmark(spark, docs, str(tmp_path)).collect()) == ["b", "c", "e", "e", "f"]
