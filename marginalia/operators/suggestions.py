"""The author who was probably meant by a name that finds nobody.

No needle is compared with all names.  A name is cut into one piece more than the edits allowed, so
one piece at least is untouched and stands in the needle too, at most that many places away.
Equal pieces are joined, and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginalia.operators.requests import match_needles_to_names, route_requests
from marginalia.session import materialize


def _piece(length: Column, pieces: int, i: int) -> tuple[Column, Column]:
    """Start and length of piece ``i`` of a text."""
    start, end = (F.floor(length * j / pieces).cast("int") for j in (i, i + 1))
    return start, end - start


def similar_texts(needles: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """``(needle, text, distance)`` of all pairs at most ``max_edits`` edits apart; both sides are distinct."""
    pieces, n, m = max_edits + 1, F.length("text"), F.length("needle")

    def entry(length: Column, i: int, part: Column) -> Column:
        return F.struct(length.alias("length"), F.lit(i).alias("piece"), part.alias("part"))

    stored = []
    for i in range(pieces):
        start, size = _piece(n, pieces, i)
        stored.append(entry(n, i, F.substring("text", start + 1, size)))
    probes = []
    for other in range(-max_edits, max_edits + 1):
        for i in range(pieces):
            start, size = _piece(m + other, pieces, i)
            for shift in range(-max_edits, max_edits + 1):
                inside = (m + other >= 0) & (start + shift >= 0) & (start + shift + size <= m)
                probes.append(F.when(inside, entry(m + other, i, F.substring("needle", start + shift + 1, size))))
    left = needles.select("needle", F.explode(F.array_distinct(F.array_compact(F.array(*probes)))).alias("x")).select("needle", "x.*")
    right = texts.select("text", F.inline(F.array(*stored)))
    pairs = left.join(right, ["length", "piece", "part"]).select("needle", "text").distinct()
    return pairs.withColumn("distance", F.levenshtein("needle", "text")).where(F.col("distance") <= max_edits)


def request_name_suggestions(requests: DataFrame, pubs: DataFrame, max_edits: int = 2) -> DataFrame:
    """``(request_id, needle, suggestion, distance)`` for needles that no author's name contains.

    The suggestion is the name fewest edits away, without regard to case and outer spaces; then the
    one on most publications, then the first in code point order.
    """
    asked = materialize(route_requests(requests).select("request_id", F.explode(F.array_distinct("needles")).alias("needle"))
                        .withColumn("lneedle", F.lower("needle")), "requested-names")
    names = materialize(pubs.select(F.explode(F.array_distinct("author")).alias("name")).where(F.col("name").isNotNull())
                        .groupBy("name").agg(F.count(F.lit(1)).alias("n")).withColumn("lname", F.lower("name")), "author-names")
    wanted = asked.select("lneedle").distinct()
    known = match_needles_to_names(wanted, names.select("lname").distinct()).select("lneedle").distinct()
    missing = materialize(wanted.join(known, "lneedle", "left_anti").select("lneedle", F.trim("lneedle").alias("needle")), "unknown-names")
    names = names.withColumn("text", F.trim("lname"))
    close = similar_texts(missing.select("needle").distinct(), names.select("text").distinct(), max_edits)
    best = (close.join(names, "text").groupBy("needle")
            .agg(F.min(F.struct("distance", -F.col("n"), F.col("name"))).alias("best"))
            .join(missing, "needle").select("lneedle", F.col("best.name").alias("suggestion"), "best.distance"))
    return asked.join(best, "lneedle").select("request_id", "needle", "suggestion", "distance")
