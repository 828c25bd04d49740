import pytest

from marginalia.plans import bibliography as plans
from tests.compare import assert_same_rows

CASES = [
    ("parquet_scan", plans.PARQUET_SCAN_SQL),
    ("venue_year_filter", plans.VENUE_YEAR_FILTER_SQL),
    ("explode_authors", plans.EXPLODE_AUTHORS_SQL),
    ("author_counts", plans.AUTHOR_COUNTS_SQL),
    ("top_authors", plans.TOP_AUTHORS_SQL),
    ("title_tokens", plans.TITLE_TOKENS_SQL),
    ("remove_stopwords", plans.REMOVE_STOPWORDS_SQL),
    ("keyword_counts", plans.KEYWORD_COUNTS_SQL),
    ("top_keywords", plans.TOP_KEYWORDS_SQL),
    ("top_authors_by_venue_year", plans.TOP_AUTHORS_BY_VENUE_YEAR_SQL),
    ("top_keywords_by_venue_year", plans.TOP_KEYWORDS_BY_VENUE_YEAR_SQL),
    ("venue_year_paper_counts", plans.VENUE_YEAR_PAPER_COUNTS_SQL),
    ("keyword_year_counts", plans.KEYWORD_YEAR_COUNTS_SQL),
    ("report_sink", plans.REPORT_SINK_SQL),
    ("author_career", plans.AUTHOR_CAREER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(plans, name)(spark, tables_dir), sql, tables_dir)


def test_name_variants_share_the_most_frequent_spelling(spark):
    from marginalia.operators.bibliography import author_name_variants
    # Made-up names.
    rows = [(["Émile Exga", "emile  exga", None],), (["Émile Exga", "Ann Lee"],), (["Bo Li ", "bo li"],), (["Bo Li 0002"],), (None,)]
    got = {tuple(r) for r in author_name_variants(spark.createDataFrame(rows, "author array<string>")).collect()}
    assert got == {("Émile Exga", "Émile Exga", 2), ("emile  exga", "Émile Exga", 1), ("Bo Li ", "Bo Li ", 1), ("bo li", "Bo Li ", 1)}
