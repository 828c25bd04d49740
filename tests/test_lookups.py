import pytest

from marginalia.plans import lookups
from tests.compare import assert_same_rows

LOOKUP_CASES = [
    ("author_match", lookups.AUTHOR_MATCH_SQL),
    ("author_titles", lookups.AUTHOR_TITLES_SQL),
    ("coauthored_paper_count", lookups.COAUTHORED_PAPER_COUNT_SQL),
    ("distinct_coauthor_count", lookups.DISTINCT_COAUTHOR_COUNT_SQL),
    ("coauthor_counts", lookups.COAUTHOR_COUNTS_SQL),
    ("clique_papers", lookups.CLIQUE_PAPERS_SQL),
    ("clique_check", lookups.CLIQUE_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", LOOKUP_CASES, ids=[c[0] for c in LOOKUP_CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_lookups_match_reference_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(lookups, name)(spark, tables_dir), sql, tables_dir)
