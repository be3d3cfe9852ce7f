"""The tree of shared beginnings of conversations that branch off others.

A forked conversation repeats the first turns of another and goes on with its
own.  Its text is never built: a sequence of turns is a product of turn hashes,
and the product of a fork is put together from that of the shared head and that
of the remaining turns.  Equal products form a node.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.operators.running import running_totals
from bazaarflow.session import stored

# A product is one remainder for each of these primes, the largest below 2 ** 31.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
BASE = 48271


class PrefixTree(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def _power(base: int, exponent: str, prime: int) -> Column:
    """base ** exponent modulo prime, bit by bit."""
    def step(power: Column, bit: Column) -> Column:
        factor = F.when(F.getbit(exponent, bit) == 1, base % prime).otherwise(1)
        return power * power % prime * factor % prime

    return F.aggregate(F.sequence(F.lit(30), F.lit(0)), F.lit(1).cast("long"), step)


def _each(part) -> Column:
    """A product: `part` of every prime and its number."""
    return F.array(*(F.pmod(part(k, p), F.lit(p)).cast("int") for k, p in enumerate(PRIMES)))


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns in order, counted from 1."""
    role, text = (F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long"), role, text,
                                                     F.lit(1).alias("position"))
    return (running_totals(rows, "conv_id", F.col("turn"), ["turn", "role", "text"], ["position"])
            .select("conv_id", "position", "role", "text", F.octet_length("text").cast("long").alias("size")))


def _turn_hash(salt: int) -> Column:
    return _each(lambda k, p: F.xxhash64("role", "text", F.lit(salt), F.lit(k)))


def _equal_hashes_differ(turns: DataFrame, salt: int) -> bool:
    """Whether two different turns have one hash: each is held against the first stored turn of its hash."""
    hashed = turns.withColumn("hash", _turn_hash(salt))
    first = (hashed.groupBy("hash").agg(F.min(F.struct("conv_id", "position")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("hash", "first.*"))
    first = (turns.join(first, ["conv_id", "position"])
             .select("hash", F.col("role").alias("first_role"), F.col("text").alias("first_text")))
    return not hashed.join(first, "hash").where("role != first_role OR text != first_text").isEmpty()


def _products(turns: DataFrame, salt: int) -> DataFrame:
    """The product of every conversation's turns up to each, and up to the one before."""
    factors = [f"factor{k}" for k in range(len(PRIMES))]
    rows = (turns.select("conv_id", "position", "size", _turn_hash(salt).alias("hash"))
            .select("conv_id", "position", "size", *(
                (F.col("hash")[k] * _power(BASE, "position", p) % p).alias(f"factor{k}") for k, p in enumerate(PRIMES)))
            .withColumn("factors", F.array(*factors)))
    return (running_totals(rows, "conv_id", F.col("position"), ["position"], factors)
            .select("conv_id", "position", "size", _each(lambda k, p: F.col(f"factor{k}")).alias("product"),
                    _each(lambda k, p: F.col(f"factor{k}") - F.col("factors")[k]).alias("before")))


def _forked(products: DataFrame, forks: DataFrame) -> DataFrame:
    """For each conversation its head, its whole length, and how its own products carry over.

    An own product times `scale` plus `shift` is that of the forked conversation.
    """
    lengths = products.groupBy("conv_id").agg(F.max("position").alias("own"))
    forks = (forks.groupBy("conv_id").agg(F.min(F.struct("base_id", "shared")).alias("fork"))
             .select("conv_id", "fork.*"))
    at = lambda place, name: products.select(F.col("conv_id").alias(place[0]), F.col("position").alias(place[1]),
                                             F.col("product").alias(name))
    part = lambda name, k: F.coalesce(F.col(name)[k], F.lit(0)).cast("long")
    return (lengths.join(forks, "conv_id", "left")
            .select("conv_id", "own", F.coalesce("base_id", "conv_id").alias("base_id"),
                    F.greatest(F.coalesce("shared", F.lit(0)), F.lit(0)).cast("long").alias("shared"))
            .join(lengths.select(F.col("conv_id").alias("base_id"), F.col("own").alias("base")), "base_id", "left")
            .withColumn("head", F.least("shared", F.coalesce("base", F.lit(0))))
            .join(at(("base_id", "head"), "head_product"), ["base_id", "head"], "left")
            .join(at(("conv_id", "shared"), "cut_product"), ["conv_id", "shared"], "left")
            .withColumn("missing", F.col("shared") - F.col("head"))
            .withColumn("scale", _each(lambda k, p: _power(pow(BASE, -1, p), "missing", p)))
            .select("conv_id", "base_id", "shared", "head", "scale",
                    (F.col("head") + F.greatest(F.col("own") - F.col("shared"), F.lit(0))).alias("length"),
                    _each(lambda k, p: part("head_product", k) - part("cut_product", k) * part("scale", k) % p)
                    .alias("shift")))


def _paths(products: DataFrame, convs: DataFrame) -> DataFrame:
    """Every beginning of every forked conversation: its length `depth` and its product."""
    none = F.array(*(F.lit(0) for _ in PRIMES))
    roots = convs.select("conv_id", "length", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"),
                         none.alias("product"), F.lit(None).cast("array<int>").alias("before"))
    heads = (convs.where("head > 0").select("conv_id", "length", "base_id", "head")
             .join(products.withColumnRenamed("conv_id", "base_id"), "base_id").where("position <= head")
             .select("conv_id", "length", F.col("position").alias("depth"), "size", "product", "before"))
    carried = lambda name: _each(lambda k, p: F.col("shift")[k] + F.col(name)[k].cast("long") * F.col("scale")[k]).alias(name)
    own = (products.join(convs.drop("base_id"), "conv_id").where("position > shared")
           .select("conv_id", "length", (F.col("position") - F.col("shared") + F.col("head")).alias("depth"), "size",
                   carried("product"), carried("before")))
    return roots.unionByName(heads).unionByName(own)


def _subtrees(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add to each node the totals of its subtree.

    A node belongs to its smallest member, and a member's nodes form a chain down
    to its end.  A subtree is the rest of a chain and all whole chains that
    branch off below, which are those of its other members.
    """
    values = {"chain": F.lit(1), "n_leaves": (F.col("longest") == F.col("depth")).cast("long"),
              "saved_bytes": (F.col("n_convs") - 1) * F.col("size")}
    nodes = nodes.withColumns(values)
    chains = (nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("n_leaves").alias("more_leaves"),
                                           F.sum("saved_bytes").alias("more_saved")).where("top > 0"))
    branches = (paths.select("conv_id", "depth", "product").join(chains, "conv_id").where("depth < top")
                .groupBy("depth", "product").agg(
                    F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"),
                    F.count_if(F.col("depth") == F.col("top") - 1).alias("branches")))
    more = lambda name: F.coalesce(name, F.lit(0))
    return (running_totals(nodes, "conv_id", -F.col("depth"), [F.desc("depth")], list(values))
            .join(branches, ["depth", "product"], "left")
            .withColumns({"n_children": (F.col("chain") > 1).cast("long") + more("branches"),
                          "n_leaves": F.col("n_leaves") + more("more_leaves"),
                          "saved_bytes": F.col("saved_bytes") + more("more_saved")}))


def prefix_tree(turns: DataFrame, forks: DataFrame) -> PrefixTree:
    """Group conversations by their common beginnings.

    `turns` needs conv_id, turn, role and text.  `forks` needs conv_id, base_id and
    shared: the conversation's first `shared` turns are replaced by those of the
    base, or by as many as it has.  Conversations without a fork stay as they are.

    `nodes` has a row for each distinct beginning: its smallest conversation conv_id,
    depth (its turns), parent_conv_id (null for the root, of depth 0), n_convs that begin so, n_children,
    n_leaves below, and saved_bytes: what its subtree's texts take less if each
    is stored once.  `ends` names for each conversation (member_id) the node where it ends.

    Turns are ordered by turn, role and text, nulls first; null roles and texts are
    empty, and repeated rows stay.  Rows without conv_id take no part, nor do forks of
    conversations without turns.  Of several forks of one conversation the one with
    the smallest base counts.
    """
    turns = stored(_numbered(turns), "turns")
    for salt in count():
        products = stored(_products(turns, salt), "products")
        paths = stored(_paths(products, stored(_forked(products, forks), "forks")), "paths")
        nodes = stored(paths.groupBy("depth", "product", "before").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("longest"),
            F.max("size").alias("size")), "nodes")
        # One product before the last turn and one last turn: by induction, one sequence.
        if (nodes.groupBy("depth", "product").count().where("count > 1").isEmpty()
                and not _equal_hashes_differ(turns, salt)):
            break
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("product").alias("before"),
                           F.col("conv_id").alias("parent_conv_id"))
    ends = (paths.where("depth = length").select(F.col("conv_id").alias("member_id"), "depth", "product")
            .join(nodes.select("conv_id", "depth", "product"), ["depth", "product"]))
    return PrefixTree(
        _subtrees(paths, nodes).join(parents, ["depth", "before"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"),
        ends.select("member_id", "conv_id", "depth"))
