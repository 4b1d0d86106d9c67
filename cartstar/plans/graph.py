"""Graph analytics over buyers, products and browsing paths.

Both jobs iterate DataFrame joins and aggregations until a fixed point, with
one small action per round to test convergence. Every round's result is
checkpointed into the session's shared checkpoint folder, so the lineage
stays one round long and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartstar.operators.dedup import one_row_per_event
from cartstar.operators.sessions import with_previous
from cartstar.plans.sessions import SESSION_GAP_S
from cartstar.plans.transform import CHECKOUT
from cartstar.session import shared_dir


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- components


def purchase_edges(events: DataFrame) -> DataFrame:
    """Distinct (ip, product_id) pairs linked by a completed checkout."""
    return (events.where((F.col("collection") == CHECKOUT) & F.col("ip").isNotNull())
            .select("ip", F.explode("cart_products.product_id").alias("product_id"))
            .where(F.col("product_id").isNotNull()).distinct())


def buyer_product_components(events: DataFrame) -> DataFrame:
    """Connected components of the buyer-product purchase graph.

    Minimum-label propagation: every product starts with its own id; each
    round, an address takes the least label of its products and a product
    the least label of its addresses, until no label changes (rounds grow
    with the graph's diameter). The
    label is then the smallest product id in the component. Both steps are
    aggregations with map-side combining, so the proxy address with many
    products is reduced inside each task before the shuffle.
    """
    edges = _checkpointed(purchase_edges(events))
    labels = _checkpointed(edges.select("product_id").distinct().withColumn("label", F.col("product_id")))
    while True:
        ip_labels = edges.join(labels, "product_id").groupBy("ip").agg(F.min("label").alias("label"))
        new_labels = (edges.join(ip_labels, "ip").groupBy("product_id").agg(F.min("label").alias("new_label"))
                      .join(labels, "product_id")
                      .select("product_id", F.least("label", "new_label").alias("label"),
                              (F.col("new_label") < F.col("label")).alias("changed")))
        new_labels = _checkpointed(new_labels)
        changed = new_labels.where("changed").limit(1).count()
        labels = new_labels.select("product_id", "label")
        if not changed:
            break
    ip_component = edges.join(labels, "product_id").groupBy("ip").agg(F.min("label").alias("component"))
    sizes_ip = ip_component.groupBy("component").agg(F.count(F.lit(1)).alias("component_ips"))
    sizes_product = labels.groupBy(F.col("label").alias("component")).agg(
        F.count(F.lit(1)).alias("component_products"))
    return (ip_component.join(sizes_ip, "component").join(sizes_product, "component")
            .select("ip", "component", "component_ips", "component_products"))


# ---------------------------------------------------------------- product rank


def browsing_edges(events: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Weighted product-to-product moves: consecutive events of one address
    (one per event id, ordered by time then id) on different products at
    most ``gap_s`` seconds apart."""
    rows = one_row_per_event(events.where(F.col("ip").isNotNull() & F.col("product_id").isNotNull())
                             .select("event_id", "ip", "time_stamp", "product_id"))
    paired = with_previous(rows, "ip", "time_stamp", ["event_id"], ["product_id"])
    moves = paired.where(F.col("prev_product_id").isNotNull()
                         & (F.col("time_stamp") - F.col("prev_time_stamp") <= gap_s)
                         & (F.col("prev_product_id") != F.col("product_id")))
    return moves.groupBy(F.col("prev_product_id").alias("src"), F.col("product_id").alias("dst")) \
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))


def product_rank(events: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """Stationary random-walk score of products over browsing moves.

    score(v) = (1 - d)/N + d * (sum over u->v of score(u) w(u,v)/W(u)
    + dangling mass / N), iterated from the uniform vector until the
    largest change is below ``tolerance``. Nodes without out-edges spread
    their score evenly over all nodes.
    """
    edges = browsing_edges(events)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = _checkpointed(edges.join(out_weight, "src")
                                .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")))
    nodes = _checkpointed(transitions.select(F.col("src").alias("product_id"))
                          .union(transitions.select(F.col("dst").alias("product_id"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("product_id", F.lit(0.0).alias("score"))
    # Each round materialises one small table (score, previous score, inflow)
    # and asks one question of it: the total inflow, which gives the mass of
    # nodes without out-edges, and the largest change since the last round.
    scores = nodes.select("product_id", F.lit(1.0 / n).alias("score"), F.lit(None).cast("double").alias("prev"))
    while True:
        inflow = (transitions.join(scores.select(F.col("product_id").alias("src"), "score"), "src")
                  .groupBy(F.col("dst").alias("product_id")).agg(F.sum(F.col("score") * F.col("p")).alias("inflow")))
        step = _checkpointed(scores.join(inflow, "product_id", "left")
                             .select("product_id", "score", "prev",
                                     F.coalesce(F.col("inflow"), F.lit(0.0)).alias("inflow")))
        stats = step.agg(F.sum("inflow").alias("total"),
                         F.max(F.abs(F.col("score") - F.col("prev"))).alias("change")).first()
        if stats["change"] is not None and stats["change"] < tolerance:
            break
        dangling = max(0.0, 1.0 - (stats["total"] or 0.0))
        new_score = (1.0 - damping) / n + damping * (F.col("inflow") + F.lit(dangling / n))
        scores = step.select("product_id", new_score.alias("score"), F.col("score").alias("prev"))
    return step.select("product_id", "score")
