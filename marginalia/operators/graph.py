"""The co-author graph, kept implicit in the publication table.

Nodes are the distinct non-null names (compared exactly); two names are joined
when they share a publications row.  Nothing materialises all pairs except the
pair-count table itself, whose size is its output:

* connected components link every name of a paper to the paper's smallest name (a
  star per paper, linear in author entries) and then run the iterated
  large-star / small-star contraction of Kiveris et al., "Connected Components in
  MapReduce and Beyond" (SoCC 2014), checkpointing each round;
* hop distances run a breadth-first search over the paper-name incidence table,
  expanding each paper at most once.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginalia.operators.bibliography import with_venue
from marginalia.session import checkpoint_root, materialize

PAIRS_AT_ONCE = 1 << 22  # pairs of co-authors that a task compares with as many others
NO_TRIANGLES = pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})


def distinct_names(col="author"):
    return F.array_sort(F.array_distinct(F.filter(col, lambda a: a.isNotNull())))


def coauthor_pairs(pubs: DataFrame, *keep: str) -> DataFrame:
    """``(*keep, author_a, author_b)``, one row per paper and unordered pair of distinct
    names on it, with the requested paper columns carried along."""
    names = pubs.select(*keep, distinct_names().alias("names")).where(F.size("names") >= 2)
    # One author at a time meets the later ones, so no row ever holds all pairs of a paper.
    each = names.select(*keep, "names", F.posexplode("names").alias("i", "author_a"))
    return each.select(*keep, "author_a", F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("author_b"))


def coauthor_pair_counts(pubs: DataFrame) -> DataFrame:
    """``(author_a, author_b, n_papers)`` with ``author_a < author_b``."""
    return coauthor_pairs(pubs).groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("n_papers"))


def coauthor_links(pubs: DataFrame) -> DataFrame:
    """``(a, b)``, each pair of co-authors once, as 64-bit hashes of their names: a third of the
    bytes that the names take in a shuffle."""
    ids = pubs.select(F.transform(distinct_names(), lambda a: F.xxhash64(a)).alias("ids")).where(F.size("ids") >= 2)
    each = ids.select("ids", F.posexplode("ids").alias("i", "a"))
    return each.select("a", F.explode(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("b")).distinct()


def author_coauthor_degree(pubs: DataFrame) -> DataFrame:
    """``(author, n_papers, n_coauthors)`` for every distinct name."""
    papers = (pubs.select(F.explode(distinct_names()).alias("author"))
              .groupBy("author").agg(F.count(F.lit(1)).alias("n_papers")).withColumn("id", F.xxhash64("author")))
    degree = (coauthor_links(pubs).select(F.explode(F.array("a", "b")).alias("id"))
              .groupBy("id").agg(F.count(F.lit(1)).alias("n_coauthors")))
    return (papers.join(degree, "id", "left")
            .select("author", "n_papers", F.coalesce("n_coauthors", F.lit(0)).alias("n_coauthors")))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are re-linked to the smallest node of its neighbourhood.
    Input and output edges are (larger, smaller) pairs."""
    adj = _both_ways(edges)
    mins = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (adj.where(F.col("v") > F.col("u")).join(mins, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are re-linked to the smallest of them."""
    mins = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(mins, "u")
    out = (linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionAll(mins.select("u", F.col("m").alias("v"))))
    return out.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and no node is both a
    leaf and a centre: each component is then a star around its smallest name."""
    roles = (edges.select(F.col("u").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
             .unionAll(edges.select(F.col("v").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))))
    bad = (roles.groupBy("node").agg(F.sum("leaf").alias("l"), F.sum("centre").alias("c"))
           .where((F.col("l") > 1) | ((F.col("l") >= 1) & (F.col("c") >= 1))))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(u, v)``: the component's
    smallest node.  Each round is written to shared storage; rounds grow with the logarithm
    of the longest path."""
    checkpoint_root(edges.sparkSession)
    edges = materialize(edges.where(F.col("u") != F.col("v"))
                        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                        "components-edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components-edges")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))


def coauthor_components(pubs: DataFrame) -> DataFrame:
    """``(author, component, component_size)``: component is the smallest name in it.

    Names take part in the rounds as 64-bit hashes; a component's smallest name is looked up
    at the end.
    """
    names = pubs.select(distinct_names().alias("names")).where(F.size("names") >= 1)
    ids = F.transform("names", lambda a: F.xxhash64(a))
    nodes = names.select(F.explode("names").alias("author")).distinct().withColumn("node", F.xxhash64("author"))
    # A star per paper: every other name links to the paper's first name.
    star = names.select(ids.alias("ids")).where(F.size("ids") >= 2).select(
        F.explode(F.slice("ids", 2, 1 << 30)).alias("u"), F.element_at("ids", 1).alias("v"))
    labelled = (nodes.join(connected_components(star), "node", "left")
                .select("author", F.coalesce("component", "node").alias("label")))
    groups = labelled.groupBy("label").agg(F.min("author").alias("component"), F.count("*").alias("component_size"))
    return labelled.join(groups, "label").select("author", "component", "component_size")


def author_hop_distance(pubs: DataFrame, seed: str) -> DataFrame:
    """``(author, hops)`` for every name reachable from ``seed`` (breadth-first search).

    Each round expands the papers of the newest names that no earlier round expanded;
    the per-round tables are written out, and the visited set is their union.
    """
    checkpoint_root(pubs.sparkSession)
    # The id is assigned per paper in its own projection, before the names are exploded.
    papers = pubs.select(F.monotonically_increasing_id().alias("row_id"), distinct_names().alias("names"))
    incidence = materialize(papers.select("row_id", F.explode("names").alias("author")), "hops-incidence")
    frontier = materialize(incidence.where(F.col("author") == seed).select("author").distinct(), "hops-frontier")
    visited = frontier.withColumn("hops", F.lit(0))
    seen_rows = None
    for hops in count(1):
        rows = incidence.join(frontier, "author", "left_semi").select("row_id").distinct()
        if seen_rows is not None:
            rows = rows.join(seen_rows, "row_id", "left_anti")
        rows = materialize(rows, "hops-rows")
        seen_rows = rows if seen_rows is None else seen_rows.unionAll(rows)
        reached = incidence.join(rows, "row_id", "left_semi").select("author").distinct()
        new = materialize(reached.join(visited.select("author"), "author", "left_anti"), "hops-frontier")
        if new.limit(1).count() == 0:
            return visited
        visited = visited.unionAll(new.withColumn("hops", F.lit(hops)))
        frontier = new


def top_coauthor_pairs_by_venue_year(pubs: DataFrame, k: int = 10) -> DataFrame:
    """``(venue, year, rank, author_a, author_b, n_papers)``: the ``k`` pairs with most joint
    papers per database venue and year (ties by names); the venue-scoped edge list."""
    pairs = coauthor_pairs(with_venue(pubs), "venue", "year")
    counts = pairs.groupBy("venue", "year", "author_a", "author_b").agg(F.count(F.lit(1)).alias("n_papers"))
    w = Window.partitionBy("venue", "year").orderBy(F.col("n_papers").desc(), F.col("author_a"), F.col("author_b"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("venue", "year", "rank", "author_a", "author_b", "n_papers"))


def _lists(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of ``(node, higher)``, all their lists in one array, and the lists' bounds in it."""
    higher = table["higher"].combine_chunks()
    sizes = higher.value_lengths().to_numpy(zero_copy_only=False)
    return table["node"].to_numpy(), higher.flatten().to_numpy(), np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def closed_triangles(lows: pa.Table, middles: pa.Table) -> pa.Table:
    """``(id, n)``: triangles at each node, of those with the lowest node in ``lows`` and the middle one
    in ``middles``.  Both hold nodes with the list of their higher neighbours."""
    low, reached, bounds = _lists(lows)
    middle, highs, starts = _lists(middles)
    names, number = np.unique(highs, return_inverse=True)
    order = np.argsort(middle)
    at = order[np.minimum(np.searchsorted(middle, reached, sorter=order), len(middle) - 1)]
    is_middle = middle[at] == reached
    high = np.minimum(np.searchsorted(names, reached), len(names) - 1)
    is_high = names[high] == reached
    mine = np.zeros(len(names), bool)
    at_low, on_pair = np.zeros(len(low), np.int64), np.zeros(len(highs), np.int64)
    for i in range(len(low)):
        part = slice(bounds[i], bounds[i + 1])
        through, ends = at[part][is_middle[part]], high[part][is_high[part]]
        if len(through) and len(ends):
            mine[ends] = True
            size = starts[through + 1] - starts[through]
            pairs = np.repeat(starts[through] - np.cumsum(size) + size, size) + np.arange(size.sum())
            pairs = pairs[mine[number[pairs]]]
            at_low[i] = len(pairs)
            on_pair[pairs] += 1  # no pair is met twice from one node
            mine[ends] = False
    summed = np.r_[0, np.cumsum(on_pair)]
    ids = np.concatenate([low, middle, names])
    n = np.concatenate([at_low, np.diff(summed[starts]), np.bincount(number, on_pair, len(names)).astype(np.int64)])
    return pa.table({"id": ids[n > 0], "n": n[n > 0]})


def author_clustering(pubs: DataFrame, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``(author, n_coauthors, n_triangles, clustering)`` for every name: how many pairs of its
    co-authors write with each other too.

    Every pair of names is directed from the one with fewer co-authors to the other.  A triangle is
    then found once, at its name with the fewest, and no name points to more than the square root
    of twice the number of pairs, however many co-authors it has.

    Names are dealt into parts.  Each part meets each other one in a task of its own, where the lists of
    higher neighbours are compared, so that the paths of two pairs, which are far more than the pairs, are
    never written.  A task holds about ``pairs_at_once`` pairs of either part.
    """
    names = pubs.select(F.explode(distinct_names()).alias("author")).distinct().withColumn("id", F.xxhash64("author"))
    pairs = materialize(coauthor_links(pubs), "coauthor-pairs")
    degrees = (pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree")))
    degrees = materialize(degrees, "coauthor-degrees")
    ends = [degrees.select(F.col("id").alias(c), F.struct("degree", "id").alias(f"rank_{c}")) for c in ("a", "b")]
    ranks = pairs.join(ends[0], "a").join(ends[1], "b").select(
        F.least("rank_a", "rank_b")["id"].alias("node"), F.greatest("rank_a", "rank_b")["id"].alias("high"))
    lists = materialize(ranks.groupBy("node").agg(F.collect_list("high").alias("higher")), "higher-coauthors")
    parts = max(4, -(-pairs.count() // pairs_at_once))

    def part(node):
        return F.pmod(F.xxhash64(node), F.lit(parts)).cast("int")

    lows = lists.where(F.size("higher") > 1).select(
        "node", "higher", part("node").alias("low"), F.explode(F.array_distinct(F.transform("higher", part))).alias("middle"))
    middles = lists.select("node", "higher", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("low"), part("node").alias("middle"))
    triangles = (lows.groupBy("low", "middle").cogroup(middles.groupBy("low", "middle"))
                 .applyInArrow(lambda a, b: closed_triangles(a, b) if len(a) and len(b) else NO_TRIANGLES, "id long, n long")
                 .groupBy("id").agg(F.sum("n").alias("n_triangles")))
    n, t = F.coalesce("degree", F.lit(0)), F.coalesce("n_triangles", F.lit(0))
    return names.join(degrees, "id", "left").join(triangles, "id", "left").select(
        "author", n.alias("n_coauthors"), t.alias("n_triangles"), F.when(n >= 2, 2 * t / (n * (n - 1))).alias("clustering"))


def author_namesakes(pubs: DataFrame) -> DataFrame:
    """``(author, pub_id, person)``: the publications under each name, split among those who share it.

    Two publications under a name are by one person if they have another name in common, or if a
    chain of publications under that name links them.  ``person`` is the person's least ``pub_id``.
    """
    entries = pubs.select("pub_id", F.explode(distinct_names()).alias("author")).distinct()
    papers = entries.groupBy("pub_id").agg(F.collect_set("author").alias("names"))
    mine = papers.select("pub_id", "names", F.explode("names").alias("author"))
    node = F.xxhash64("author", "pub_id")
    # Publications with the same other name are linked to the least of them.  Most pairs of names
    # write together once, and then there is nothing to link.
    ties = (mine.select("author", node.alias("u"), F.explode("names").alias("other")).where(F.col("other") != F.col("author"))
            .select("u", F.xxhash64("author", "other").alias("tie")))
    links = ties.withColumn("v", F.min("u").over(Window.partitionBy("tie"))).where(F.col("u") != F.col("v"))
    people = connected_components(links.select("u", "v"))
    found = (mine.select("author", "pub_id", node.alias("node")).join(people, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    first = found.groupBy("component").agg(F.min("pub_id").alias("person"))
    return found.join(first, "component").select("author", "pub_id", "person")
