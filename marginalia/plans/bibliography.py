"""Bibliography jobs over the ``publications`` and ``stopwords`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marginalia.functions.venues import DEFAULT_MIN_YEAR, DEFAULT_VENUES
from marginalia.operators import bibliography as bib, trends
from marginalia.session import work_path
from marginalia.sources.catalog import PUBLICATION_COLUMNS, read_table, table_path
from marginalia.sources import catalog
from marginalia.sources.reports import read_report, report_sink as write_report


def _pubs(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "publications", list(cols) or None)


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stopwords", ["word"])


def parquet_scan(spark: SparkSession, tables_dir: str, columns: Sequence[str] = PUBLICATION_COLUMNS) -> DataFrame:
    """The stored publication table, whole or with chosen columns, rows unchanged."""
    return catalog.parquet_scan(spark, table_path(tables_dir, "publications"), columns)


def venue_year_filter(spark, tables_dir, venues=DEFAULT_VENUES, min_year=DEFAULT_MIN_YEAR) -> DataFrame:
    """Publications of the database venues from the given year on, unchanged."""
    return bib.venue_year_filter(_pubs(spark, tables_dir), venues, min_year)


def explode_authors(spark, tables_dir) -> DataFrame:
    """One row per author entry of every publication."""
    return bib.explode_authors(_pubs(spark, tables_dir, "pub_id", "author"))


def author_counts(spark, tables_dir) -> DataFrame:
    """Occurrences of every exact author name over the whole table."""
    return bib.author_counts(_pubs(spark, tables_dir, "author"))


def top_authors(spark, tables_dir, venues=DEFAULT_VENUES, min_year=DEFAULT_MIN_YEAR, k=100) -> DataFrame:
    """The k most prolific authors at the database venues since the given year."""
    return bib.top_authors(_pubs(spark, tables_dir, "author", "year", "url"), venues, min_year, k)


def title_tokens(spark, tables_dir) -> DataFrame:
    """Normalised title words, one row per occurrence."""
    return bib.title_tokens(_pubs(spark, tables_dir, "pub_id", "title"))


def remove_stopwords(spark, tables_dir) -> DataFrame:
    """Title word occurrences that are not stop words."""
    return bib.remove_stopwords(bib.title_tokens(_pubs(spark, tables_dir, "pub_id", "title")),
                                _stop(spark, tables_dir))


def keyword_counts(spark, tables_dir) -> DataFrame:
    """Frequency of every non-stop title word over the whole table."""
    return bib.keyword_counts(_pubs(spark, tables_dir, "pub_id", "title"), _stop(spark, tables_dir))


def top_keywords(spark, tables_dir, venues=DEFAULT_VENUES, min_year=DEFAULT_MIN_YEAR, k=100) -> DataFrame:
    """The k most frequent non-stop title words at the database venues."""
    return bib.top_keywords(_pubs(spark, tables_dir, "pub_id", "title", "year", "url"),
                            _stop(spark, tables_dir), venues, min_year, k)


def top_authors_by_venue_year(spark, tables_dir, k=10) -> DataFrame:
    """The k most prolific authors per database venue and year."""
    return bib.top_authors_by_venue_year(_pubs(spark, tables_dir, "author", "year", "url"), k=k)


def top_keywords_by_venue_year(spark, tables_dir, k=10) -> DataFrame:
    """The k most frequent non-stop title words per database venue and year."""
    return bib.top_keywords_by_venue_year(_pubs(spark, tables_dir, "title", "year", "url"),
                                          _stop(spark, tables_dir), k=k)


def venue_year_paper_counts(spark, tables_dir) -> DataFrame:
    """Papers, solo papers, author entries and author-less papers per venue and year."""
    return bib.venue_year_paper_counts(_pubs(spark, tables_dir, "author", "year", "url"))


def keyword_year_counts(spark, tables_dir) -> DataFrame:
    """Counts and yearly shares of non-stop title words at the database venues."""
    return bib.keyword_year_counts(_pubs(spark, tables_dir, "title", "year", "url"), _stop(spark, tables_dir))


def top_authors_report(spark, tables_dir, report_path: str | None = None, k: int = 100) -> DataFrame:
    """Rank the top ``k`` venue authors, write the text report, return the ranking."""
    ranked = top_authors(spark, tables_dir, k=k).persist()
    write_report(ranked, report_path or work_path(spark, "top-authors-report"), "author")
    return ranked


def top_keywords_report(spark, tables_dir, report_path: str | None = None, k: int = 100) -> DataFrame:
    """Rank the top ``k`` venue title words, write the text report, return the ranking."""
    ranked = top_keywords(spark, tables_dir, k=k).persist()
    write_report(ranked, report_path or work_path(spark, "top-keywords-report"), "word")
    return ranked


def report_sink(spark, tables_dir, report_path: str | None = None, k: int = 100) -> DataFrame:
    """Write the top-author report and read it back as ``(line_no, line)``."""
    path = report_path or work_path(spark, "report")
    write_report(top_authors(spark, tables_dir, k=k), path, "author")
    return read_report(spark, path)


def author_career(spark, tables_dir) -> DataFrame:
    """Papers and first, last and distinct publication years per author."""
    return bib.author_career(_pubs(spark, tables_dir, "author", "year"))


def author_name_variants(spark, tables_dir) -> DataFrame:
    """Author names that differ only in case, accents or spacing, with their preferred spelling."""
    return bib.author_name_variants(_pubs(spark, tables_dir, "author"))


def keyword_bursts(spark, tables_dir) -> DataFrame:
    """Runs of years in which a title word was in fashion at the database venues."""
    return trends.keyword_bursts(read_table(spark, tables_dir, "publications", ["title", "year", "url"]),
                                 read_table(spark, tables_dir, "stopwords"))


# Reference SQL (DuckDB dialect, tables as views) used by the tests.  DuckDB lower-cases
# 'İ' to a plain 'i', unlike Unicode (and Spark), so the SQL spells that mapping out.
VENUE_FILTER_SQL = """(year >= 2000 AND (contains(url, 'db/journals/pvldb') OR contains(url, 'db/conf/sigmod')
  OR contains(url, 'db/conf/icde')))"""

TOP_AUTHORS_SQL = f"""
WITH occ AS (SELECT unnest(author) AS author FROM publications WHERE {VENUE_FILTER_SQL}),
c AS (SELECT author, count(*) AS n FROM occ WHERE author IS NOT NULL GROUP BY author)
SELECT CAST(row_number() OVER (ORDER BY n DESC, author) AS INTEGER) AS rank, author, n
FROM c ORDER BY n DESC, author LIMIT 100
"""

AUTHOR_COUNTS_SQL = """
SELECT author, count(*) AS n FROM (SELECT unnest(author) AS author FROM publications)
WHERE author IS NOT NULL GROUP BY author
"""

EXPLODE_AUTHORS_SQL = "SELECT pub_id, unnest(author) AS author FROM publications"

VENUE_YEAR_FILTER_SQL = f"SELECT pub_id, title, author, year, url FROM publications WHERE {VENUE_FILTER_SQL}"

PARQUET_SCAN_SQL = "SELECT pub_id, title, author, year, url FROM publications"

TITLE_WORDS_SQL = """
list_filter(string_split(lower(replace(regexp_replace(regexp_replace(coalesce(title, ''), '</?[A-Za-z0-9]+>', '', 'g'),
  '[!-/:-@\\[-`{-~]', '', 'g'), 'İ', 'i' || chr(775))), ' '), lambda w: w <> '')
"""

TITLE_TOKENS_SQL = f"SELECT pub_id, unnest({TITLE_WORDS_SQL}) AS word FROM publications"

REMOVE_STOPWORDS_SQL = f"""
SELECT pub_id, word FROM ({TITLE_TOKENS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.word = t.word)
"""

KEYWORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({REMOVE_STOPWORDS_SQL}) GROUP BY word"

TOP_KEYWORDS_SQL = f"""
WITH t AS (SELECT unnest({TITLE_WORDS_SQL}) AS word FROM publications WHERE {VENUE_FILTER_SQL}),
c AS (SELECT word, count(*) AS n FROM t WHERE word NOT IN (SELECT word FROM stopwords) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 100
"""

VENUE_SQL = """CASE WHEN contains(url, 'db/journals/pvldb') THEN 'db/journals/pvldb'
  WHEN contains(url, 'db/conf/sigmod') THEN 'db/conf/sigmod'
  WHEN contains(url, 'db/conf/icde') THEN 'db/conf/icde' END"""

TOP_AUTHORS_BY_VENUE_YEAR_SQL = f"""
WITH occ AS (SELECT {VENUE_SQL} AS venue, year, unnest(author) AS author FROM publications WHERE {VENUE_FILTER_SQL}),
c AS (SELECT venue, year, author, count(*) AS n FROM occ WHERE author IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY venue, year ORDER BY n DESC, author) AS INTEGER) AS rank FROM c)
SELECT venue, year, rank, author, n FROM r WHERE rank <= 10
"""

TOP_KEYWORDS_BY_VENUE_YEAR_SQL = f"""
WITH t AS (SELECT {VENUE_SQL} AS venue, year, unnest({TITLE_WORDS_SQL}) AS word FROM publications
           WHERE {VENUE_FILTER_SQL}),
c AS (SELECT venue, year, word, count(*) AS n FROM t WHERE word NOT IN (SELECT word FROM stopwords) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY venue, year ORDER BY n DESC, word) AS INTEGER) AS rank FROM c)
SELECT venue, year, rank, word, n FROM r WHERE rank <= 10
"""

VENUE_YEAR_PAPER_COUNTS_SQL = f"""
SELECT {VENUE_SQL} AS venue, year, count(*) AS n_papers,
  count(*) FILTER (WHERE len(author) = 1) AS n_solo,
  CAST(coalesce(sum(len(list_filter(author, lambda a: a IS NOT NULL))), 0) AS BIGINT) AS n_author_entries,
  count(*) FILTER (WHERE author IS NULL OR len(author) = 0) AS n_no_author
FROM publications WHERE {VENUE_FILTER_SQL} GROUP BY ALL
"""

KEYWORD_YEAR_COUNTS_SQL = f"""
WITH t AS (SELECT year, unnest({TITLE_WORDS_SQL}) AS word FROM publications WHERE {VENUE_FILTER_SQL}),
c AS (SELECT year, word, count(*) AS n FROM t WHERE word NOT IN (SELECT word FROM stopwords) GROUP BY ALL)
SELECT year, word, n, n / sum(n) OVER (PARTITION BY year) AS share FROM c
"""

REPORT_SINK_SQL = f"""
SELECT CAST(rank AS INTEGER) AS line_no, author || ': ' || CAST(n AS VARCHAR) AS line FROM ({TOP_AUTHORS_SQL})
"""

AUTHOR_CAREER_SQL = """
WITH n AS (SELECT DISTINCT p.rid, p.year, a.author FROM
             (SELECT row_number() OVER () AS rid, year, author FROM publications) p,
             unnest(p.author) AS a(author) WHERE a.author IS NOT NULL)
SELECT author, count(*) AS n_papers, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS n_years
FROM n GROUP BY author
"""
