"""Connected components of large graphs with DataFrame joins.

The alternating large-star / small-star rounds of Kiveris et al. (2014),
"Connected Components in MapReduce and Beyond", label every node with the
smallest node of its component in O(log^2 n) rounds.  Each round is a pair of
group-bys and joins on node ids; no round lists all pairs of a neighbourhood.
Every round's edge set is checkpointed to cut the lineage, so a lost executor
costs at most one round.

A hub's edges meet its neighbourhood minimum in a plain join of two shuffles,
which adaptive execution splits when one node holds a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrelease.session import checkpoint_dir


def _apart(per_key: DataFrame, key: str, value: str) -> DataFrame:
    """Deal the one-row-per-key result of an aggregation out anew.

    A join straight on an aggregation's output reuses its partitioning by key,
    and adaptive execution then cannot split a hot key of the other side.
    """
    return per_key.repartition(key, value)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    mins = _apart(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "u", "m")
    return (
        both.join(mins, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    mins = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = (
        edges.join(_apart(mins, "hi", "m"), "hi")
        .where(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    return moved.unionByName(mins.select("hi", F.col("m").alias("lo"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node has at most one parent and no parent has a parent.

    One aggregation per node answers both: how many edges it is the child
    of, and whether it is anyone's parent.  Counts are combined map-side, so a
    root with many children adds one partial row per task.
    """
    roles = edges.select(
        F.col("hi").alias("node"), F.lit(1).alias("as_child"), F.lit(0).alias("as_parent")
    ).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("as_child"), F.lit(1).alias("as_parent"))
    )
    child, parent = F.col("children"), F.col("parent")
    offending = (
        roles.groupBy("node")
        .agg(F.sum("as_child").alias("children"), F.max("as_parent").alias("parent"))
        .where((child > 1) | ((child >= 1) & (parent == 1)))
    )
    return offending.limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of an undirected graph.

    ``component`` is the smallest node id of the node's component in the
    ids' own ordering.  The rounds go on until every component is a star, so
    a graph of any size and shape is labelled in full.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    a, b = F.col(src), F.col(dst)
    clean = edges.where(a.isNotNull() & b.isNotNull())
    nodes = (
        clean.select(a.alias("node"))
        .unionByName(clean.select(b.alias("node")))
        .distinct()
    )
    current = (
        clean.where(a != b)
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint(eager=True)
    )
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    return nodes.join(current, nodes["node"] == current["hi"], "left").select(
        "node", F.coalesce(F.col("lo"), F.col("node")).alias("component")
    )


def tin_npi_clusters(
    lines: DataFrame,
    *,
    tin_column: str = "tax_num",
    npi_column: str = "prf_npi",
    sentinels: tuple[str, ...] = ("000000000",),
) -> DataFrame:
    """Identifiers grouped into organisations linked by shared clinician numbers.

    ``cluster_id`` is the smallest identifier of the cluster in code-point
    order; ``cluster_tins`` and ``cluster_npis`` count its identifiers and its
    clinician numbers.

    A clinician number that bills under a single identifier cannot link two,
    and most do.  So the bipartite graph is first contracted: each clinician
    number joins every identifier it bills under to the smallest of them.
    Components of that identifier-only graph are the identifier sides of the
    bipartite components, and it has one edge per extra identifier of a
    clinician rather than one per (clinician, identifier) pair, so the rounds
    run over far fewer edges.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    tin, npi = F.col(tin_column), F.col(npi_column)
    keep = tin.isNotNull() & npi.isNotNull()
    if sentinels:
        keep = keep & ~tin.isin(list(sentinels))
    pairs = (
        lines.where(keep)
        .select(tin.alias("tin"), npi.alias("npi"))
        .distinct()
        .checkpoint(eager=True)
    )
    anchors = pairs.groupBy("npi").agg(F.min("tin").alias("anchor"))
    links = (
        pairs.join(_apart(anchors, "npi", "anchor"), "npi")
        .where(F.col("tin") != F.col("anchor"))
        .select(F.col("tin").alias("src"), F.col("anchor").alias("dst"))
    )
    labels = connected_components(links)
    tins = pairs.select("tin").distinct()
    clusters = tins.join(labels, tins["tin"] == labels["node"], "left").select(
        "tin", F.coalesce(F.col("component"), F.col("tin")).alias("cluster_id")
    )
    tin_counts = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_tins"))
    # All identifiers of a clinician number share a cluster, so each number is
    # counted once, at its smallest identifier.
    npi_counts = (
        anchors.groupBy(F.col("anchor").alias("tin"))
        .agg(F.count(F.lit(1)).alias("npis"))
        .join(clusters, "tin")
        .groupBy("cluster_id")
        .agg(F.sum("npis").alias("cluster_npis"))
    )
    return (
        clusters.join(tin_counts, "cluster_id")
        .join(npi_counts, "cluster_id")
        .select("tin", "cluster_id", "cluster_tins", "cluster_npis")
    )
