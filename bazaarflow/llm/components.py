"""Connected components of an undirected graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.session import stored


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Name each node (rep) after the smallest node that links (a, b) reach.

    Every turn a node takes the smallest name around it, then its name's own
    name, so that long chains close in few turns.  Nothing but the number of
    changed nodes comes to the driver.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    linked = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("name"))
                    .withColumnRenamed("a", "rep"), "names")
    while True:
        around = (edges.join(linked, F.col("b") == F.col("rep")).groupBy("a")
                  .agg(F.min("name").alias("near")).withColumnRenamed("a", "rep"))
        nearer = linked.join(around, "rep").select(
            "rep", F.col("name").alias("old"), F.least("name", "near").alias("name"))
        jump = linked.select(F.col("rep").alias("name"), F.col("name").alias("next"))
        turned = stored(nearer.join(jump, "name").select(
            "rep", "old", F.least("name", "next").alias("name")), "names")
        linked = turned.select("rep", "name")
        if turned.where("old <> name").isEmpty():
            break
    return nodes.join(linked, "rep", "left").select(
        "rep", F.coalesce("name", "rep").alias("component"))
