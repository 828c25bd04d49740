"""Venue tests on publication URLs.

A venue is not a column: it is a path fragment that the ``url`` contains,
compared case-sensitively (so ``db/conf/icdew/`` counts as ``db/conf/icde`` and
``db/conf/SIGMOD/`` does not count as ``db/conf/sigmod``).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL path fragments of the three database venues: PVLDB, SIGMOD and ICDE.
DEFAULT_VENUES = ("db/journals/pvldb", "db/conf/sigmod", "db/conf/icde")
DEFAULT_MIN_YEAR = 2000


def in_venues(url="url", venues=DEFAULT_VENUES) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    return reduce(or_, [url.contains(v) for v in venues])


def venue_of(url="url", venues=DEFAULT_VENUES) -> Column:
    """The first venue fragment the url contains, else null."""
    url = F.col(url) if isinstance(url, str) else url
    expr = None
    for v in venues:
        expr = F.when(url.contains(v), F.lit(v)) if expr is None else expr.when(url.contains(v), F.lit(v))
    return expr


def venue_year_condition(venues=DEFAULT_VENUES, min_year: int = DEFAULT_MIN_YEAR) -> Column:
    """Year known and at least ``min_year``, url contains a venue.  Nulls make the
    predicate null, which a filter drops; kept bare so Parquet receives it as pushed filters."""
    return (F.col("year") >= min_year) & in_venues("url", venues)
