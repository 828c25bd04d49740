"""Publication-table operators: venue filter, author and title-word counts, rankings.

Counting conventions used throughout:

* every row counts, repeated rows included;
* each entry of an author array is one occurrence (a name twice on a paper counts
  twice); null or empty arrays and null names add nothing;
* names and words compare exactly as stored (binary, i.e. code point order);
* rankings order by count descending, then label ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginalia.functions.text import folded_name, title_words
from marginalia.functions.venues import DEFAULT_MIN_YEAR, DEFAULT_VENUES, venue_of, venue_year_condition
from marginalia.operators.sizing import bounded_broadcast


def venue_year_filter(pubs: DataFrame, venues: Sequence[str] = DEFAULT_VENUES,
                      min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Rows of the given venues from ``min_year`` on, unchanged (the tests push down to Parquet)."""
    return pubs.where(venue_year_condition(venues, min_year))


def with_venue(pubs: DataFrame, venues: Sequence[str] = DEFAULT_VENUES,
               min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Venue-filtered rows with a ``venue`` column: the first venue the url contains."""
    return venue_year_filter(pubs, venues, min_year).withColumn("venue", venue_of("url", venues))


def explode_authors(pubs: DataFrame) -> DataFrame:
    """One row per author entry: ``(pub_id, author)``; null entries give a null author."""
    return pubs.select("pub_id", F.explode("author").alias("author"))


def author_occurrences(pubs: DataFrame, *keep: str) -> DataFrame:
    """Non-null author entries with the requested columns carried along."""
    return (pubs.select(*keep, F.explode("author").alias("author"))
            .where(F.col("author").isNotNull()))


def author_counts(pubs: DataFrame) -> DataFrame:
    """``(author, n)``: occurrences per exact name (partial aggregation before the shuffle)."""
    return author_occurrences(pubs).groupBy("author").agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, label: str, k: int, count_col: str = "n", rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows by count descending then label; ``rank`` runs 1..k.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by a k-row merge,
    so no full sort happens and the final numbering touches only k rows.
    """
    order = [F.col(count_col).desc(), F.col(label).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast(rank_type).alias("rank"),
                      label, count_col)


def top_k_per_group(counts: DataFrame, groups: Sequence[str], label: str, k: int,
                    count_col: str = "n", rank_type: str = "int") -> DataFrame:
    """Top ``k`` per group; the rank filter lets Spark cut each group to k rows before the shuffle."""
    w = Window.partitionBy(*groups).orderBy(F.col(count_col).desc(), F.col(label).asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast(rank_type))
            .where(F.col("rank") <= k)
            .select(*groups, "rank", label, count_col))


def top_authors(pubs: DataFrame, venues: Sequence[str] = DEFAULT_VENUES,
                min_year: int = DEFAULT_MIN_YEAR, k: int = 100) -> DataFrame:
    """``(rank, author, n)``: the most prolific authors at the venues since ``min_year``."""
    return top_k(author_counts(venue_year_filter(pubs, venues, min_year)), "author", k)


def title_tokens(pubs: DataFrame) -> DataFrame:
    """``(pub_id, word)``: one row per normalised title word occurrence."""
    return pubs.select("pub_id", F.explode(title_words("title")).alias("word"))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Tokens whose word equals no stop word exactly (the list is neither trimmed nor lower-cased)."""
    stop = stopwords.select(F.col("word")).where(F.col("word").isNotNull()).distinct()
    return tokens.join(bounded_broadcast(stop), "word", "left_anti").select(*tokens.columns)


def keyword_counts(pubs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``(word, n)``: title word frequencies without stop words."""
    tokens = remove_stopwords(title_tokens(pubs), stopwords)
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_keywords(pubs: DataFrame, stopwords: DataFrame, venues: Sequence[str] = DEFAULT_VENUES,
                 min_year: int = DEFAULT_MIN_YEAR, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the most frequent non-stop title words at the venues."""
    return top_k(keyword_counts(venue_year_filter(pubs, venues, min_year), stopwords), "word", k)


def top_authors_by_venue_year(pubs: DataFrame, venues: Sequence[str] = DEFAULT_VENUES,
                              min_year: int = DEFAULT_MIN_YEAR, k: int = 10) -> DataFrame:
    """``(venue, year, rank, author, n)``: top ``k`` authors per venue and year."""
    occ = author_occurrences(with_venue(pubs, venues, min_year), "venue", "year")
    counts = occ.groupBy("venue", "year", "author").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, ["venue", "year"], "author", k)


def top_keywords_by_venue_year(pubs: DataFrame, stopwords: DataFrame,
                               venues: Sequence[str] = DEFAULT_VENUES,
                               min_year: int = DEFAULT_MIN_YEAR, k: int = 10) -> DataFrame:
    """``(venue, year, rank, word, n)``: top ``k`` non-stop title words per venue and year."""
    rows = with_venue(pubs, venues, min_year)
    tokens = rows.select("venue", "year", F.explode(title_words("title")).alias("word"))
    counts = (remove_stopwords(tokens, stopwords)
              .groupBy("venue", "year", "word").agg(F.count(F.lit(1)).alias("n")))
    return top_k_per_group(counts, ["venue", "year"], "word", k)


def venue_year_paper_counts(pubs: DataFrame, venues: Sequence[str] = DEFAULT_VENUES,
                            min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Papers, solo papers, author entries and author-less papers per venue and year."""
    rows = with_venue(pubs, venues, min_year)
    entries = F.size(F.filter("author", lambda a: a.isNotNull()))
    return rows.groupBy("venue", "year").agg(
        F.count(F.lit(1)).alias("n_papers"),
        F.count_if(F.coalesce(F.size("author") == 1, F.lit(False))).alias("n_solo"),
        F.coalesce(F.sum(entries), F.lit(0)).cast("long").alias("n_author_entries"),
        F.count_if(F.coalesce(F.size("author") == 0, F.lit(True))).alias("n_no_author"),
    )


def keyword_year_counts(pubs: DataFrame, stopwords: DataFrame, venues: Sequence[str] = DEFAULT_VENUES,
                        min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """``(year, word, n, share)``: word counts per year and their share of that year's words."""
    rows = venue_year_filter(pubs, venues, min_year)
    tokens = rows.select("year", F.explode(title_words("title")).alias("word"))
    counts = (remove_stopwords(tokens, stopwords)
              .groupBy("year", "word").agg(F.count(F.lit(1)).alias("n")))
    # One row per year: joined back instead of a per-year window over all its words.
    totals = counts.groupBy("year").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "year")
            .select("year", "word", "n", (F.col("n") / F.col("_total")).cast("double").alias("share")))


def author_career(pubs: DataFrame) -> DataFrame:
    """``(author, n_papers, first_year, last_year, n_years)`` per distinct name: papers
    (rows naming the author at least once, repeats counted) and the span of known years."""
    names = pubs.select("year", F.explode(F.array_distinct(F.filter("author", lambda a: a.isNotNull())))
                        .alias("author"))
    return names.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_papers"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.count_distinct("year").alias("n_years"))


def author_name_variants(pubs: DataFrame) -> DataFrame:
    """``(author, preferred, n)`` for names that differ from another one only in case, accents or
    spacing.  The preferred spelling is the most frequent, then the first in code point order."""
    counts = author_counts(pubs).withColumn("folded", folded_name("author"))
    best = counts.groupBy("folded").agg(
        F.min(F.struct(-F.col("n"), "author"))["author"].alias("preferred"), F.count(F.lit(1)).alias("n_names"))
    return counts.join(best.where("n_names > 1"), "folded").select("author", "preferred", "n")
