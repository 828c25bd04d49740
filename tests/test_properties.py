"""Laws of the operators, checked on generated inputs against plain-Python versions."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marginalia.operators import bibliography as bib
from marginalia.operators import cells, lookups
from marginalia.operators.ordered import exclusive_running_sum, global_rank, previous_row

SETTINGS = dict(max_examples=8, deadline=None)
names = st.sampled_from(["Ann Lee", "ann lee", "Bob", "Joann Leeds", "Cy", "Zoë", None])
author_lists = st.one_of(st.none(), st.lists(names, max_size=4))


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 40), st.integers(0, 5)),
                min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])))
def test_running_sum_and_previous_row_match_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, pos long, v long").repartition(3)
    got = {(r.k, r.pos): r.s for r in exclusive_running_sum(df, ["k"], "pos", "v", "s", block_size=4).collect()}
    prev = {(r.k, r.pos): r.prev_pos for r in previous_row(df, ["k"], "pos", ["v"], block_size=4).collect()}
    for k, pos, _ in rows:
        before = [(p, v) for kk, p, v in rows if kk == k and p < pos]
        assert got[(k, pos)] == sum(v for _, v in before)
        assert prev[(k, pos)] == (max(p for p, _ in before) if before else None)


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["x", "y", None])), min_size=1, max_size=80))
def test_global_rank_numbers_every_group_consecutively(spark, rows):
    df = spark.createDataFrame(rows, "g long, v string").repartition(4)
    ranked = global_rank(df, [F.col("v").asc_nulls_first()], group_cols=["g"]).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r.rank, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [rk for rk, _ in items] == list(range(1, len(items) + 1))
        values = [v for _, v in items]
        assert values == sorted(values, key=lambda v: (v is not None, v or ""))
    assert len(ranked) == len(rows)


@settings(**SETTINGS)
@given(st.lists(author_lists, min_size=1, max_size=25))
def test_author_counts_sum_to_entries_and_cliques_shrink(spark, lists):
    rows = [(str(i), f"t{i}", a, 2001, "db/conf/sigmod/x") for i, a in enumerate(lists)]
    pubs = spark.createDataFrame(rows, "pub_id string, title string, author array<string>, year int, url string")
    total = sum(sum(1 for x in a if x is not None) for a in lists if a)
    assert (bib.author_counts(pubs).agg(F.sum("n")).collect()[0][0] or 0) == total
    one = Counter(r.pub_id for r in lookups.clique_papers(pubs, ["ann"]).collect())
    matched = Counter(r.pub_id for r in lookups.author_match(pubs, "ANN").collect())
    two = Counter(r.pub_id for r in lookups.clique_papers(pubs, ["ann", "lee"]).collect())
    assert one == matched and not (two - one)


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "3"]), st.sampled_from([b"\x00", b"\x00\x01", b"\xff", None]),
                          st.integers(0, 3)), min_size=1, max_size=30))
def test_upsert_is_idempotent_and_symmetric(spark, writes):
    schema = "family string, row_key string, col_name string, value binary, write_ts long"
    rows = [("f", k, "integer", v, ts) for k, v, ts in writes]
    half = len(rows) // 2
    a = spark.createDataFrame(rows[:half], schema)
    b = spark.createDataFrame(rows[half:], schema)

    def as_set(df):
        return {(r.row_key, bytes(r.value) if r.value is not None else None, r.write_ts) for r in df.collect()}

    once = cells.keyed_upsert(a, b)
    assert as_set(once) == as_set(cells.keyed_upsert(b, a))
    assert as_set(cells.keyed_upsert(once, b)) == as_set(once)
    for k in {w[0] for w in writes}:
        mine = [(ts, v) for kk, v, ts in writes if kk == k]
        best_ts = max(ts for ts, _ in mine)
        best_v = max((v for ts, v in mine if ts == best_ts), key=lambda v: (v is not None, v or b""))
        assert (k, best_v, best_ts) in as_set(once)


def route_in_python(value):
    """The routing rules, written directly in Python for comparison."""
    import re
    if value is None:
        return "illegal", None, None
    lowered = value.lower()
    if lowered.startswith("author: "):
        return "author", [value[8:]], None
    if lowered.startswith("coauthor: "):
        return "coauthor", [value[10:]], None
    if lowered.startswith("clique: "):
        pieces = re.split(r"[\[\]]", value)
        if len(pieces) >= 2 and re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", pieces[-2]):
            return "clique", re.split(r",[ ]*", pieces[0][8:]), int(pieces[-2])
    return "illegal", None, None


request_text = st.one_of(
    st.none(),
    st.builds(lambda p, rest: p + rest,
              st.sampled_from(["author: ", "AUTHOR: ", "coauthor: ", "CoAuthor: ", "clique: ", "Clique: ",
                               "author:", " author: ", "clique ", ""]),
              st.text(alphabet="ab ,[]12+-x\t", max_size=14)))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=10))
def test_title_words_laws(spark, titles):
    import string
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "pub_id string, title string")
    for r in bib.title_tokens(df).collect():
        assert r.word and " " not in r.word
        assert not any(c in string.punctuation for c in r.word)


entity_like = st.lists(st.one_of(
    st.sampled_from(["&uuml;", "&Uuml;", "&nbsp;", "&nbspx;", "&amp;", "&AMP;", "&lt;", "&gt;", "&quot;", "&apos;",
                     "&#220;", "&#x15F;", "&#X15f;", "&#38;", "&#x26;", "&#60;", "&#0;", "&#xD800;", "&#x110000;",
                     "&#99999999999;", "&", ";", "&#;", "&#x;", "&frac12;", "&sup2;", "&amp;uuml;"]),
    st.text(alphabet="ab <>#x;&", max_size=4)), max_size=8).map("".join)
