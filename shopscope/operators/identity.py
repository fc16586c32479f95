"""Customer identity groups: connected components of customer ids and emails.

An order that carries both a registered customer id and a billing email links the two;
ids and emails that are linked directly or through a chain of orders form one
identity. Components are found by alternating large-star and small-star rewrites of
the links, entirely as DataFrame joins and aggregations; each round's links are written
as a table under the shared checkpoint folder and read back, so plans stay small and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.text import normalise_email
from shopscope.session import run_folder


def identity_links(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes ('id:<n>' and 'email:<address>') and undirected links from shop orders.

    ``orders`` holds one row per order (newest version) with ``customer_id`` and a raw
    ``billing_email``; refunds are ignored.
    """
    email = normalise_email(F.col("billing_email"))
    keyed = orders.filter(F.col("type") == "shop_order").select(
        F.when(F.col("customer_id") > 0, F.concat(F.lit("id:"), F.col("customer_id").cast("string"))).alias("a"),
        F.when(email != "", F.concat(F.lit("email:"), email)).alias("b"),
    )
    nodes = (
        keyed.select(F.col("a").alias("node"))
        .unionByName(keyed.select(F.col("b").alias("node")))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    links = keyed.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return nodes, edges


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each undirected link as two directed rows (u, v); self-links dropped."""
    return (
        edges.select("u", "v")
        .unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(both: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    return both.filter(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(both: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    spokes = both.filter(F.col("v") < F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return spokes.unionByName(smallest.select("u", F.col("m").alias("v")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label`` where ``label`` is the smallest node (binary order) of its component.

    Alternates the large-star and small-star link rewrites (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until the link set no longer changes, which
    takes O(log^2 n) rounds; each component then forms a star around its smallest node.
    Each node's smallest neighbour is written as a table of one row per node before the
    links are joined with it, so adaptive execution can split the links of a hub. Links are
    written too, under the shared checkpoint folder, so plans stay small and a lost executor
    recomputes at most half a round. Only a count and a hash per round reach the driver.
    """
    spark = nodes.sparkSession
    run = run_folder(spark, "components")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    def summary(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    both = store(_both_ways(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))), "links")
    before, now, step = None, summary(both), 0
    while now != before:
        for star in (_large_star, _small_star):
            smallest = store(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), f"smallest-{step}")
            both = store(_both_ways(star(both, smallest)), f"links-{step}")
            step += 1
        before, now = now, summary(both)
    centres = both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("u")).alias("label"))
    return (
        nodes.select("node")
        .join(centres, "node", "left")
        .select("node", F.coalesce(F.col("label"), F.col("node")).alias("label"))
    )


def identity_groups(orders: DataFrame) -> DataFrame:
    """One row per node with its group (smallest node of the component) and group size."""
    nodes, edges = identity_links(orders)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label", "inner").select("node", F.col("label").alias("group_id"), "group_size")
