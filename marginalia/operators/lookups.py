"""Author, co-author and joint-authorship lookups for one needle (or one needle list).

Each lookup is a single filtered scan of the publication table followed, where
needed, by one aggregation.  Repeated rows are separate papers throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginalia.functions.matching import all_needles_match, any_author_matches, name_matches
from marginalia.operators.ordered import global_rank


def title_order():
    """Order of a title list: newest first, unknown years last, then pub_id, then title."""
    return [F.col("year").desc_nulls_last(), F.col("pub_id").asc_nulls_first(),
            F.col("title").asc_nulls_first()]


def coauthor_order():
    """Order of a co-author list: most appearances first, then name."""
    return [F.col("n").desc(), F.col("coauthor").asc()]


def author_match(pubs: DataFrame, needle: str) -> DataFrame:
    """Rows with an author containing ``needle`` (ignoring case), unchanged, repeats kept."""
    return pubs.where(any_author_matches("author", F.lit(needle)))


def author_titles(pubs: DataFrame, needle: str) -> DataFrame:
    """``(rank, pub_id, title, year)`` of every matching row, newest first, no limit."""
    rows = author_match(pubs, needle).select("pub_id", "title", "year")
    return global_rank(rows, title_order()).select("rank", "pub_id", "title", "year")


def coauthored_paper_count(pubs: DataFrame, needle: str) -> DataFrame:
    """``(n)``: matching rows with more than one author entry."""
    return author_match(pubs, needle).agg(F.count_if(F.size("author") > 1).alias("n"))


def distinct_coauthor_count(pubs: DataFrame, needle: str) -> DataFrame:
    """``(n_names_minus_one, n_coauthors)`` over the distinct names on matching rows."""
    lowered = F.lower(F.lit(needle))
    names = (author_match(pubs, needle).select(F.explode("author").alias("name"))
             .where(F.col("name").isNotNull()))
    return names.agg(
        (F.count_distinct("name") - 1).alias("n_names_minus_one"),
        F.count_distinct(F.when(~name_matches("name", lowered), F.col("name"))).alias("n_coauthors"))


def coauthor_counts(pubs: DataFrame, needle: str) -> DataFrame:
    """``(rank, coauthor, n)``: entries of each non-matching name on matching rows."""
    lowered = F.lower(F.lit(needle))
    names = (author_match(pubs, needle).select(F.explode("author").alias("coauthor"))
             .where(F.col("coauthor").isNotNull() & ~name_matches("coauthor", lowered)))
    counts = names.groupBy("coauthor").agg(F.count(F.lit(1)).alias("n"))
    return global_rank(counts, coauthor_order()).select("rank", "coauthor", "n")


def clique_papers(pubs: DataFrame, needles: Sequence[str]) -> DataFrame:
    """``(pub_id, title, author, year)`` of rows on which every needle matches some name."""
    arr = F.array(*[F.lit(n) for n in needles])
    return pubs.where(all_needles_match("author", arr)).select("pub_id", "title", "author", "year")


def clique_check(pubs: DataFrame, needles: Sequence[str], min_papers: int) -> DataFrame:
    """``(n, verdict)``: joint papers of all needles and ``YES`` when ``n >= min_papers``."""
    n = clique_papers(pubs, needles).agg(F.count(F.lit(1)).alias("n"))
    return n.select("n", F.when(F.col("n") >= min_papers, "YES").otherwise("NO").alias("verdict"))
