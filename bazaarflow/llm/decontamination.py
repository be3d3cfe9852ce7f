"""Find benchmark items in training documents with spaced seeds.

A seed is the hash of some words of a short window; the words its mask leaves
out may differ.  Items and documents that share enough seeds in one position
are laid over each other there and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.session import stored
from bazaarflow.sources.tables import read_table

# Which words of a window count.
MASKS = ("111", "1101", "11001", "10101")
WHOLE_TEXT = 5  # items of fewer words are found only where they are the whole text
EXACT = 10  # items of fewer words are found only word for word
LEAST_SHARE = 0.5  # of a longer item's words, in place
# Scripts written without spaces, from Thai to Khmer, and kana and Han: each character counts as a word.
UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
MAY_BE_UNSPACED = "[\u0e00-\U0003ffff]"  # quickly told apart


def _hashed_words(text: str) -> Column:
    """Hashes of the words of a text, without case, white space and punctuation."""
    spaced = F.when(F.rlike(text, F.lit(MAY_BE_UNSPACED)), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(F.col(text))
    words = F.array_remove(F.split(F.lower(spaced), r"[\s\p{Punct}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Every window of `words` under every mask: seed and the window's place.

    The seed is null where a longer mask reaches beyond the text.
    """
    windows = F.size("words") - (min(map(len, MASKS)) - 1)
    hashed = F.lit(None)
    for m, mask in enumerate(MASKS):
        chosen = [F.get("words", F.col("place") + k) for k, bit in enumerate(mask) if bit == "1"]
        inside = F.col("place") + len(mask) <= F.size("words")
        hashed = F.when((F.col("mask") == m) & inside, F.xxhash64(*chosen, F.lit(m))).otherwise(hashed)
    return (rows.where(F.size("words") >= WHOLE_TEXT)
            .withColumn("at", F.explode(F.sequence(F.lit(0), windows * len(MASKS) - 1)))
            .withColumn("place", F.floor(F.col("at") / len(MASKS)).cast("int"))
            .withColumn("mask", F.col("at") % len(MASKS))
            .select(*keep, "place", hashed.alias("seed")))


def sure_seeds(words: Column, seeds: Column) -> Column:
    """How many of an item's seeds stay whole, whichever words are replaced.

    All of a short item, for which no word may differ.  For a longer one this
    is a lower bound while two thirds of its words are in place.
    """
    bound = F.greatest(F.floor(words / 2) - 2, F.floor(words * 2 / 3) - 5)
    return F.when(words < EXACT, seeds).when(words < 12, 4).otherwise(bound)


def _rare_seeds(items: DataFrame) -> DataFrame:
    """The seeds by which an item is looked for, and how many must agree in one position.

    As so many seeds of a copy are sure to be whole, nearly as many may be left
    out.  Those that most items share go, so that common phrases find nothing.
    """
    seeds = stored(_seeds(items, ["item_id", F.size("words").alias("item_words")]).where("seed IS NOT NULL"), "item-seeds")
    common = seeds.groupBy("seed").agg(F.count("*").alias("uses"))
    item = Window.partitionBy("item_id")
    needed = F.when(F.col("item_words") < 14, 1).otherwise(2)
    left_out = sure_seeds(F.col("item_words"), F.count("*").over(item)) - needed
    return (seeds.join(common, "seed")
            .withColumns({"rank": F.row_number().over(item.orderBy(F.desc("uses"), "seed", "place")),
                          "left_out": left_out, "needed": needed})
            .where("rank > left_out").select("seed", "item_id", F.col("place").alias("item_place"), "needed"))


def _equal_items(benchmark: DataFrame) -> DataFrame:
    return (benchmark.select("item_id", _hashed_words("text").alias("words")).where(F.size("words") > 0)
            .groupBy("words").agg(F.min("item_id").alias("item_id"), F.count("*").alias("item_copies")))


def item_groups(benchmark: DataFrame) -> DataFrame:
    """For each item the one that stands for all items of equal words: item_id, reported_as."""
    items = benchmark.select("item_id", _hashed_words("text").alias("words"))
    return items.join(_equal_items(benchmark).select("words", F.col("item_id").alias("reported_as")), "words").drop("words")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame,
                       least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with words replaced.

    `docs` needs doc_id and text, `benchmark` item_id and text.  Returns one
    row per pair: doc_id, item_id, place (the item's first word in the
    document, negative if it begins before it), matched, item_words and
    item_copies.  Of items with equal words the smallest id is reported and
    item_copies counts them; `item_groups` names them.

    Items of EXACT words or more are found wherever two thirds of their words
    are in place, and often with fewer, down to `least_share`.  Shorter ones are found
    word for word, and those under WHOLE_TEXT words, which any text may hold by
    chance, only as whole texts.  Null and empty texts match nothing; repeated
    rows count once.

    The stored seeds of the benchmark are sent to all tasks only where Spark
    finds their size below its broadcast limit, and joined by a shuffle beyond.
    """
    items = stored(_equal_items(benchmark), "items")
    seeds = stored(_rare_seeds(items), "seeds")
    words = docs.select("doc_id", _hashed_words("text").alias("words"))
    hits = stored(_seeds(words, ["doc_id"]).join(seeds, "seed")
                  .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("place"))
                  .agg(F.count("*").alias("seeds"), F.max("needed").alias("needed"))
                  .where("seeds >= needed").select("doc_id", "item_id", "place"), "hits")

    inside = F.greatest(F.col("place"), F.lit(0))
    laid_over = F.zip_with(
        F.slice("words", inside + 1, F.size("item_words")),
        F.slice("item_words", inside - F.col("place") + 1, F.size("item_words")),
        lambda a, b: F.when(a == b, 1))
    # Words are hashed before the join, once a document and not once a hit.
    overlap = (words.join(hits, "doc_id")
               .join(items.withColumnRenamed("words", "item_words"), "item_id")
               .select("doc_id", "item_id", "place", F.size(F.array_compact(laid_over)).alias("matched"),
                       F.size("item_words").alias("item_words"), "item_copies"))
    share = F.when(F.col("item_words") < EXACT, 1.0).otherwise(least_share)
    whole = (words.where(F.size("words") < WHOLE_TEXT).join(items.where(F.size("words") < WHOLE_TEXT), "words")
             .select("doc_id", "item_id", F.lit(0).alias("place"), F.size("words").alias("matched"),
                     F.size("words").alias("item_words"), "item_copies"))
    best = F.max(F.struct("matched", "place", "item_words", "item_copies")).alias("best")
    return (overlap.where(F.col("matched") >= share * F.col("item_words")).unionByName(whole)
            .groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.place", "best.matched", "best.item_words", "best.item_copies"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark."""
    return benchmark_overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark.

    Null and empty texts stay, as do all documents if there is no benchmark.
    Documents without an id are told apart by their texts; repeated rows stay or
    go together.
    """
    key = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.sha2(F.col("text").cast("binary"), 256)).alias("text"))
    found = benchmark_overlaps(docs.select(key.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    found = found.select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(found, key == found["leaked"], "left_anti")
