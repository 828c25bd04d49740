"""Name-needle matching.

A name matches a needle when the Unicode lower-case of the name contains the
lower-case of the needle as a plain substring (no wildcards, no trimming).  A paper
matches when some entry of its author array matches; null or empty arrays never do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_matches(name, lowered_needle) -> Column:
    """True when ``lower(name)`` contains ``lowered_needle`` (null when either is null)."""
    return F.lower(_col(name)).contains(_col(lowered_needle))


def any_author_matches(authors, needle) -> Column:
    """True when some author entry contains ``needle``, ignoring case; never null."""
    lowered = F.lower(_col(needle))
    return F.coalesce(F.exists(_col(authors), lambda a: name_matches(a, lowered)), F.lit(False))


def all_needles_match(authors, needles) -> Column:
    """True when every needle is contained in some author entry; one name may serve several."""
    authors = _col(authors)
    return F.coalesce(
        F.forall(_col(needles), lambda n: any_author_matches(authors, n)), F.lit(False)
    ) & F.coalesce(F.size(authors) > 0, F.lit(False))
