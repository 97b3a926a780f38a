"""Network analyses of the flown route graph.

Airports are nodes and flown directed pairs are edges.  Edges are first
reduced to distinct pairs with a partial aggregate, so the graph is bounded
by the airport network, not by booking volume.  The algorithms iterate as
DataFrame joins and aggregates; every few rounds the current state is
checkpointed (reliably, to ``spark.checkpoint.dir``) to cut the lineage, and
the loop ends on a distributed convergence count.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.operators.journeys import KM_DECIMAL, with_pair_distance
from odflow.operators.masters import Masters


def _cut(df: DataFrame, round_no: int, every: int = 4) -> DataFrame:
    return df.checkpoint(eager=True) if round_no % every == 0 else df


def directed_edges(segments: DataFrame) -> DataFrame:
    """Distinct directed pairs (src, dst) of different, non-NULL airports, with row counts."""
    return (
        segments.where(
            F.col("orig_ap_cd").isNotNull() & F.col("destn_ap_cd").isNotNull()
            & (F.col("orig_ap_cd") != F.col("destn_ap_cd"))
        )
        .groupBy(F.col("orig_ap_cd").alias("src"), F.col("destn_ap_cd").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def busiest_origin(segments: DataFrame) -> str | None:
    """The code that is the origin of the most rows, ties to the smallest code."""
    top = (
        segments.where(F.col("orig_ap_cd").isNotNull())
        .groupBy("orig_ap_cd").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("orig_ap_cd").asc())
        .first()
    )
    return None if top is None else top["orig_ap_cd"]


def route_network_components(segments: DataFrame) -> DataFrame:
    """Connected parts of the undirected route network, labelled by smallest code.

    Minimum-label propagation: every round each airport takes the smallest
    label among itself and its neighbours, until no label changes.
    """
    ends = segments.select(F.col("orig_ap_cd").alias("airport")).unionByName(
        segments.select(F.col("destn_ap_cd").alias("airport"))
    )
    nodes = ends.where(F.col("airport").isNotNull()).distinct()
    e = directed_edges(segments).select("src", "dst")
    edges = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    edges = edges.checkpoint(eager=True)
    labels = nodes.select("airport", F.col("airport").alias("component")).checkpoint(eager=True)
    for round_no in count(1):
        offered = edges.join(labels, edges["src"] == labels["airport"]).select(
            F.col("dst").alias("airport"), "component")
        new = labels.unionByName(offered).groupBy("airport").agg(F.min("component").alias("component"))
        new = new.checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("component", "_old"), "airport").where(
            F.col("component") != F.col("_old")).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("airport", "component", "component_size")


def hub_hops(segments: DataFrame) -> DataFrame:
    """Fewest flown legs from the busiest departure airport to each reachable airport.

    Breadth-first search: each round expands the frontier by one edge and
    keeps only airports not reached before.
    """
    spark = segments.sparkSession
    source = busiest_origin(segments)
    if source is None:
        return spark.createDataFrame([], "airport string, hops int")
    edges = directed_edges(segments).select("src", "dst").checkpoint(eager=True)
    reached = spark.createDataFrame([(source, 0)], "airport string, hops int")
    frontier = reached.select("airport")
    for hops in count(1):
        nxt = (
            edges.join(frontier, edges["src"] == frontier["airport"])
            .select(F.col("dst").alias("airport")).distinct()
            .join(reached, "airport", "left_anti")
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            break
        reached = _cut(reached.unionByName(nxt.select("airport", F.lit(hops).alias("hops"))), hops)
        frontier = nxt
    return reached


def shortest_route_km(segments: DataFrame, masters: Masters) -> DataFrame:
    """Least flown distance, and fewest legs among such paths, from the busiest origin.

    Bellman-Ford over (km, legs) compared in that order; distances are exact
    decimals so path sums do not depend on evaluation order.
    """
    spark = segments.sparkSession
    source = busiest_origin(segments)
    empty = spark.createDataFrame([], "airport string, km double, legs int")
    if source is None:
        return empty
    pairs = directed_edges(segments).select("src", "dst")
    weighted = with_pair_distance(pairs, masters, "src", "dst", "_m", "_km").where(F.col("_km").isNotNull())
    edges = weighted.select("src", "dst", F.col("_km").cast(KM_DECIMAL).alias("w")).checkpoint(eager=True)
    best = spark.createDataFrame([(source,)], "airport string").select(
        "airport", F.struct(F.lit(0).cast("decimal(28,3)").alias("km"), F.lit(0).alias("legs")).alias("d"))
    best = best.checkpoint(eager=True)
    for _ in count():
        relaxed = edges.join(best, edges["src"] == best["airport"]).select(
            F.col("dst").alias("airport"),
            F.struct((F.col("d.km") + F.col("w")).cast("decimal(28,3)").alias("km"),
                     (F.col("d.legs") + 1).alias("legs")).alias("d"))
        new = best.unionByName(relaxed).groupBy("airport").agg(F.min("d").alias("d")).checkpoint(eager=True)
        changed = new.join(best.withColumnRenamed("d", "_old"), "airport", "left").where(
            F.col("_old").isNull() | (F.col("d") != F.col("_old"))).count()
        best = new
        if changed == 0:
            break
    return best.select("airport", F.col("d.km").cast("double").alias("km"), F.col("d.legs").cast("int").alias("legs"))


def airport_rank(segments: DataFrame, damping: float = 0.85, tolerance: float = 1e-11,
                 rounds_per_check: int = 16) -> DataFrame:
    """Damped random-walk importance of each airport, weighted by legs.

    With dangling airports (no outgoing legs) spreading their score evenly,
    the scores are proportional to the solution ``x`` of
    ``x = d·Pᵀx + 1/N``, where ``P`` holds each airport's outgoing leg
    shares.  That iteration needs no global term per round; the scores are
    ``x`` divided by its sum.

    The edge shares are hash-partitioned by source airport and the score
    vector by airport, with the same partition count, so the join of a
    round needs no exchange; the only shuffle per round brings the inflow
    sums to their destination's partition, which is where the next round's
    vector must be.  Rounds are chained lazily and checkpointed every
    ``rounds_per_check`` rounds, where the relative change since the
    previous checkpoint decides convergence (planning cost grows faster
    than linearly with the chain, so chains stay short).
    """
    edges = directed_edges(segments).checkpoint(eager=True)
    # The same partition count as the per-round aggregate's shuffle, so the
    # edge shares, the vector and the inflow sums stay co-partitioned.
    parts = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    share = (edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
             .repartition(parts, "src").checkpoint(eager=True))
    nodes = (share.select(F.col("src").alias("airport")).unionByName(share.select(F.col("dst").alias("airport")))
             .distinct().repartition(parts, "airport").checkpoint(eager=True))
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(0.0).alias("score"))
    base = 1.0 / n
    x = nodes.select("airport", F.lit(base).alias("x")).checkpoint(eager=True)
    checked = x
    for round_no in count(1):
        flow = share.join(x, share["src"] == x["airport"]).groupBy(F.col("dst").alias("airport")).agg(
            F.sum(F.col("p") * F.col("x")).alias("inflow"))
        x = nodes.join(flow, "airport", "left").select(
            "airport", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("x"))
        if round_no % rounds_per_check == 0:
            x = x.checkpoint(eager=True)
            change = x.join(checked.withColumnRenamed("x", "_old"), "airport").agg(
                F.sum(F.abs(F.col("x") - F.col("_old"))).alias("delta"), F.sum("x").alias("total")).first()
            checked = x
            if change["delta"] <= tolerance * change["total"]:
                break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("airport", (F.col("x") / F.lit(total)).alias("score"))
