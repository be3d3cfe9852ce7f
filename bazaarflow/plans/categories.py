"""Match category texts to the code table despite misspellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.functions import normalize_lower
from bazaarflow.session import stored
from bazaarflow.sources import read_table

EDITS = 2  # characters that may be inserted, deleted or replaced


def shortened(text: str) -> Column:
    """A text and all that remain when up to EDITS characters are left out."""
    def one_less(t: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1)))
        return F.transform(places, lambda k: F.concat(F.substr(t, F.lit(1), k - 1), F.substr(t, k + 1)))

    found = F.array(F.col(text))
    for _ in range(EDITS):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, one_less))))
    return found


def match_texts(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """The nearest category of each text, at most EDITS characters away.

    Texts so near to each other are equal once each loses as many characters, so
    only texts that then agree are compared.  Texts much longer than
    any code are left out first.
    """
    codes = codes.select(F.col("category").alias("matched_category"), normalize_lower("category").alias("code"))
    longest = codes.agg(F.max(F.char_length("code"))).scalar()
    near = (texts.where(F.char_length("category_text") <= longest + EDITS)
            .select("category_text", F.explode(shortened("category_text")).alias("part"))
            .join(codes.select("matched_category", "code", F.explode(shortened("code")).alias("part")), "part")
            .select("category_text", F.levenshtein("category_text", "code").alias("distance"), "matched_category")
            .where(F.col("distance") <= EDITS)
            .groupBy("category_text").agg(F.min(F.struct("distance", "matched_category")).alias("best")))
    return texts.join(near, "category_text", "left").select(*texts.columns, "best.matched_category", "best.distance")


def category_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category text of orders and products with its rows and the category it means."""
    used = lambda table, orders, products: read_table(spark, tables_dir, table).select(
        normalize_lower("category").alias("category_text"), F.lit(orders).alias("order_rows"), F.lit(products).alias("product_rows"))
    texts = (used("shop_orders", 1, 0).union(used("product_records", 0, 1)).where("category_text != ''")
             .groupBy("category_text").agg(F.sum("order_rows").alias("order_rows"), F.sum("product_rows").alias("product_rows")))
    return match_texts(stored(texts, "category-texts"), read_table(spark, tables_dir, "category_codes"))
