"""Single-needle lookup jobs over the ``publications`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marginalia.operators import lookups
from marginalia.sources.catalog import read_table

DEFAULT_NEEDLE = "lior tambesku"
DEFAULT_CLIQUE = ("tambesku", "ana")
DEFAULT_MIN_PAPERS = 5


def _pubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "publications")


def author_match(spark, tables_dir, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Publications with an author containing the needle, ignoring case."""
    return lookups.author_match(_pubs(spark, tables_dir), needle)


def author_titles(spark, tables_dir, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Every publication of the needle, newest first, numbered."""
    return lookups.author_titles(_pubs(spark, tables_dir), needle)


def coauthored_paper_count(spark, tables_dir, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """The needle's papers with more than one author entry."""
    return lookups.coauthored_paper_count(_pubs(spark, tables_dir), needle)


def distinct_coauthor_count(spark, tables_dir, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Distinct names on the needle's papers, minus one and as true co-authors."""
    return lookups.distinct_coauthor_count(_pubs(spark, tables_dir), needle)


def coauthor_counts(spark, tables_dir, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Co-authors of the needle with their appearances, ranked."""
    return lookups.coauthor_counts(_pubs(spark, tables_dir), needle)


def clique_papers(spark, tables_dir, needles: Sequence[str] = DEFAULT_CLIQUE) -> DataFrame:
    """Papers on which every needle matches some author."""
    return lookups.clique_papers(_pubs(spark, tables_dir), needles)


def clique_check(spark, tables_dir, needles: Sequence[str] = DEFAULT_CLIQUE,
                 min_papers: int = DEFAULT_MIN_PAPERS) -> DataFrame:
    """Joint papers of all needles and a YES/NO verdict against min_papers."""
    return lookups.clique_check(_pubs(spark, tables_dir), needles, min_papers)


# Reference SQL (DuckDB).  Lower-casing maps 'İ' explicitly (see the bibliography module).
def _lower(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


def _matches(needle: str) -> str:
    return (f"coalesce(list_bool_or(list_transform(author, lambda a: contains({_lower('a')}, "
            f"{_lower(repr(needle))}))), false)")


_M = _matches(DEFAULT_NEEDLE)

AUTHOR_MATCH_SQL = f"SELECT pub_id, title, author, year, url FROM publications WHERE {_M}"

AUTHOR_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY year DESC NULLS LAST, pub_id ASC NULLS FIRST, title ASC NULLS FIRST) AS rank,
       pub_id, title, year
FROM publications WHERE {_M}
"""

COAUTHORED_PAPER_COUNT_SQL = f"SELECT count(*) FILTER (WHERE len(author) > 1) AS n FROM publications WHERE {_M}"

DISTINCT_COAUTHOR_COUNT_SQL = f"""
WITH names AS (SELECT DISTINCT unnest(author) AS name FROM publications WHERE {_M})
SELECT count(name) - 1 AS n_names_minus_one,
       count(name) FILTER (WHERE NOT contains({_lower('name')}, {_lower(repr(DEFAULT_NEEDLE))})) AS n_coauthors
FROM names
"""

COAUTHOR_COUNTS_SQL = f"""
WITH names AS (SELECT unnest(author) AS coauthor FROM publications WHERE {_M}),
c AS (SELECT coauthor, count(*) AS n FROM names
      WHERE coauthor IS NOT NULL AND NOT contains({_lower('coauthor')}, {_lower(repr(DEFAULT_NEEDLE))})
      GROUP BY coauthor)
SELECT row_number() OVER (ORDER BY n DESC, coauthor) AS rank, coauthor, n FROM c
"""

_CLIQUE = " AND ".join(_matches(n) for n in DEFAULT_CLIQUE)

CLIQUE_PAPERS_SQL = f"SELECT pub_id, title, author, year FROM publications WHERE {_CLIQUE}"

CLIQUE_CHECK_SQL = f"""
SELECT count(*) AS n, CASE WHEN count(*) >= {DEFAULT_MIN_PAPERS} THEN 'YES' ELSE 'NO' END AS verdict
FROM publications WHERE {_CLIQUE}
"""
