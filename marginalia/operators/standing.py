"""Who matters in the co-author graph, and which authors belong together.

Both jobs repeat a few joins until their result settles.  Each repetition is written to the
shared working folder, so that lineage stays short and a lost executor costs one step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginalia.operators.graph import coauthor_pair_counts, distinct_names
from marginalia.session import materialize


def author_pagerank(pubs: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``(author, score)`` for every name with a co-author: PageRank, with joint papers as weights.

    Every score is within ``tolerance`` of the exact one, relative to it, and the scores sum to 1.
    Authors pass their score on through papers, so the work is linear in author entries and no
    pairs are built.  Equal author lists are counted first and take part once.

    Steps are combined by Chebyshev semi-iteration, which needs about a third of the plain steps.
    """
    names = pubs.select(distinct_names().alias("names")).where(F.size("names") >= 2)
    papers = names.groupBy("names").agg(F.count("*").alias("n")).withColumn("paper", F.monotonically_increasing_id())
    entries = materialize(papers.select("paper", "n", F.size("names").alias("size"), F.explode("names").alias("author")),
                          "standing-entries")
    # An author's weight is the number of co-author entries over all their papers.
    state = materialize(entries.groupBy("author").agg(F.sum(F.col("n") * (F.col("size") - 1)).alias("weight")),
                        "standing-weights")
    n_authors, total = state.agg(F.count("*"), F.sum("weight")).first()
    if not n_authors:
        return state.select("author", F.lit(0.0).alias("score"))
    base, share = (1 - damping) / n_authors, F.col("weight") / total
    state = state.select("author", "weight", (base + damping * share).alias("guess"), F.lit(0.0).alias("previous"))
    omega = 1.0
    for step in count(1):
        passed = entries.join(state.select("author", (F.col("guess") / F.col("weight")).alias("part")), "author")
        others = F.sum("part").over(Window.partitionBy("paper")) - F.col("part")
        received = (passed.select("author", (F.col("n") * others).alias("part"))
                    .groupBy("author").agg(F.sum("part").alias("received")))
        state = materialize(state.join(received, "author")
                            .withColumn("score", base + damping * F.col("received")), "standing-scores")
        # The true score differs from the guess by at most change * (score + share).
        change, spread = state.agg(
            F.max(F.abs(F.col("score") - F.col("guess")) / (base + (1 - damping) * share)),
            F.max(share / F.col("score"))).first()
        if change * (1 + spread) <= tolerance / 2:
            return state.select("author", "score")
        state = state.select(
            "author", "weight",
            (omega * (F.col("score") - F.col("previous")) + F.col("previous")).alias("guess"),
            F.col("guess").alias("previous"))
        omega = 1 / (1 - damping ** 2 / 2) if step == 1 else 1 / (1 - damping ** 2 * omega / 4)


def _regroup(edges: DataFrame, nodes: DataFrame, total: int, sweep: int) -> DataFrame:
    """Let about half of the nodes move to the group that raises modularity most.

    The other half waits, so that two nodes do not keep trading places.  Ties go to the
    smallest group name."""
    ties = edges.join(nodes.select(F.col("node").alias("v"), "group"), "v").select(F.col("u").alias("node"), "group", "w")
    stay = nodes.select("node", "group", F.lit(0).cast("long").alias("w"))
    options = ties.unionAll(stay).groupBy("node", "group").agg(F.sum("w").alias("w"))
    mass = nodes.groupBy("group").agg(F.sum("weight").alias("mass"))
    own = nodes.select("node", "weight", F.col("group").alias("current"))
    rest = F.col("mass") - F.when(F.col("group") == F.col("current"), F.col("weight")).otherwise(0)
    loss = F.col("weight") * rest / total - F.col("w")
    best = (options.join(mass, "group").join(own, "node")
            .groupBy("node", "weight", "current").agg(F.min(F.struct(loss.alias("loss"), "group")).alias("best")))
    moves = F.xxhash64("node", F.lit(sweep)) % 2 == 0
    return best.select("node", "weight", F.when(moves, F.col("best.group")).otherwise(F.col("current")).alias("group"))


def coauthor_communities(pubs: DataFrame, sweeps: int = 8, gain: float = 1e-5) -> DataFrame:
    """``(author, community, community_size)``: groups of authors who write mostly with each other.

    Louvain's method: authors move between groups while that raises modularity, for ``sweeps``
    rounds; then each group becomes one node, and the same is done again until that raises
    modularity by no more than ``gain``.  A community is named after its smallest author name.  Authors without co-authors
    have no row.
    """
    pairs = coauthor_pair_counts(pubs)
    edges = materialize(
        pairs.select(F.col("author_a").alias("u"), F.col("author_b").alias("v"), F.col("n_papers").alias("w"))
        .unionAll(pairs.select(F.col("author_b"), F.col("author_a"), "n_papers")), "communities-edges")
    nodes = materialize(edges.groupBy(F.col("u").alias("node")).agg(F.sum("w").alias("weight")), "communities-nodes")
    members = nodes.select(F.col("node").alias("author"), F.col("node").alias("group"))
    n_nodes, total = nodes.agg(F.count("*"), F.sum("weight")).first()
    modularity = -1.0
    while n_nodes:
        nodes = nodes.withColumn("group", F.col("node"))
        for sweep in range(sweeps):
            nodes = materialize(_regroup(edges, nodes, total, sweep), "communities-nodes")
        groups = nodes.select("node", F.col("group").alias("next"))
        members = materialize(members.join(groups, members["group"] == groups["node"])
                              .select("author", F.col("next").alias("group")), "communities-members")
        merged = materialize(nodes.groupBy(F.col("group").alias("node")).agg(F.sum("weight").alias("weight")),
                             "communities-nodes")
        edges = materialize(
            edges.join(groups.toDF("u", "to_u"), "u").join(groups.toDF("v", "to_v"), "v")
            .where(F.col("to_u") != F.col("to_v"))
            .groupBy(F.col("to_u").alias("u"), F.col("to_v").alias("v")).agg(F.sum("w").alias("w")),
            "communities-edges")
        between = edges.agg(F.sum("w")).first()[0] or 0
        n_groups, squares = merged.agg(F.count("*"), F.sum((F.col("weight") / total) ** 2)).first()
        before, modularity = modularity, 1 - between / total - squares
        if n_groups == n_nodes or modularity - before <= gain:
            break
        nodes, n_nodes = merged, n_groups
    named = members.groupBy("group").agg(F.min("author").alias("community"), F.count("*").alias("community_size"))
    return members.join(named, "group").select("author", "community", "community_size")
