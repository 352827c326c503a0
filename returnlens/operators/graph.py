"""Customer groups linked through returns on shared orders.

Customers are linked when an order has rows of both; groups are the connected
components. Only orders with two or more distinct customers can link anyone,
so the graph is first reduced to those orders, and each such order becomes a
star: every customer of the order is joined to the order's smallest customer.
Components are then found by contracting edges: each round joins the
neighbours of every customer to the smallest of them, which halves long chains
instead of walking along them. Each round's edges are written as a Parquet table
in a fresh folder under the session's checkpoint folder and read back, which
cuts the lineage, so a lost executor costs only the current round. A node that
holds a large share of all links never brings them together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.plans.workspace import materialise, run_folder

# A node with more than one in so many links is heavy.
HEAVY_NODES = 1_000
# Fewer links than this fit any task, so that looking for heavy nodes would only take time.
SPLIT_FROM = 1_000_000


def shared_order_edges(returns: DataFrame) -> DataFrame:
    """Customer links ``src, dst``: each customer of a shared order to the order's smallest customer."""
    pairs = returns.select("order_id", "customer_id").where(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    ).distinct()
    hubs = (
        pairs.groupBy("order_id")
        .agg(F.min("customer_id").alias("hub"), F.max("customer_id").alias("_hi"))
        .where(F.col("hub") != F.col("_hi"))
        .select("order_id", "hub")
    )
    star = pairs.join(hubs, "order_id").where(F.col("customer_id") != F.col("hub"))
    return star.select(F.col("customer_id").alias("src"), F.col("hub").alias("dst")).distinct()


def _with_hub(links: DataFrame, hubs: DataFrame, total: int) -> DataFrame:
    """``links`` with the ``hub`` of each ``src``; ``hubs`` has one row per ``src`` and its number ``n`` of links.

    Less than ``HEAVY_NODES`` nodes can hold more than one in ``HEAVY_NODES`` of all
    ``total`` links. Their hubs are sent to every task, so that their links stay
    where they are; the links of all other nodes are shuffled. Below ``SPLIT_FROM``
    links all are, with the same result.
    """
    if total < SPLIT_FROM:
        return links.join(hubs.select("src", "hub"), "src")
    is_heavy = F.col("n") * HEAVY_NODES > total
    heavy = hubs.where(is_heavy).select("src", F.col("hub").alias("_hub"))
    marked = links.join(F.broadcast(heavy), "src", "left")
    light = marked.where(F.col("_hub").isNull()).drop("_hub").join(hubs.where(~is_heavy).select("src", "hub"), "src")
    return marked.where(F.col("_hub").isNotNull()).withColumnRenamed("_hub", "hub").unionByName(light)


def _contract(edges: DataFrame, n_edges: int) -> DataFrame:
    """One round over edges ``src > dst``: every node's larger, then its smaller
    neighbours are joined to the smallest of them instead of to the node."""
    upward = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    hubs = edges.unionByName(upward).groupBy("src").agg(F.least("src", F.min("dst")).alias("hub"), F.count(F.lit(1)).alias("n"))
    larger = _with_hub(upward, hubs, 2 * n_edges).select(F.col("dst").alias("src"), F.col("hub").alias("dst")).distinct()
    low = larger.groupBy("src").agg(F.min("dst").alias("hub"), F.count(F.lit(1)).alias("n"))
    # A node with one smaller neighbour has nothing to join.
    smaller = _with_hub(larger, low.where("n > 1"), n_edges).where("dst != hub").select(F.col("dst").alias("src"), F.col("hub").alias("dst"))
    return smaller.unionByName(low.select("src", F.col("hub").alias("dst"))).distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node that an edge ``src, dst`` links to another.

    ``component`` is the smallest node of the component. Rounds of edge
    contraction turn each component into a star around its smallest node; they
    end when a round changes nothing, and their number grows with the logarithm
    of the longest chain. Each round is written below ``folder``, on storage
    that all executors share. Null ends and loops are ignored, repeated edges
    count once, and no edges give no rows.
    """
    current = materialise(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        f"{folder}/edges-0",
    )
    state, round_no = None, 0
    while True:
        new_state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if new_state == state or new_state[0] == 0:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        state, round_no = new_state, round_no + 1
        current = materialise(_contract(current, state[0]), f"{folder}/edges-{round_no}")


def shared_order_customer_groups(returns: DataFrame) -> DataFrame:
    """One row per customer in a group of two or more: ``customer_id, group_id, group_size``.

    ``group_id`` is the smallest customer_id of the group.
    """
    folder = run_folder(returns.sparkSession, "customer-groups")
    groups = connected_components(shared_order_edges(returns), folder)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size"
    )
