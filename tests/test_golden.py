"""Small hand-made tables with odd rows and their expected answers."""

import datetime as dt

import pytest

from marginalia.operators import bibliography as bib
from marginalia.operators import cells, logs, lookups

PUB_SCHEMA = "pub_id string, title string, author array<string>, year int, url string"
# Made-up publications: a look-alike venue, null arrays, a null title, a repeated name.
PUBS = [
    ("1", "Fast Joins on Streams.", ["Ann Lee", "Bob Ray"], 2005, "db/conf/sigmod/s05"),
    ("2", "The Cost-Based Joins", ["Ann Lee", "Bob Ray", "Cy Wu"], 2010, "db/journals/pvldb/v3"),
    ("3", "Streams - a Survey", ["Ann Lee"], 2000, "db/conf/icde/i00"),
    ("4", "Old Joins", ["Bob Ray", "Cy Wu"], 1999, "db/conf/icde/i99"),
    ("5", "Graph Notes", ["Joann Leeds", "Cy Wu"], 2012, "db/journals/sigmod/r41"),
    ("6", "Front Matter", None, 2003, "db/conf/sigmod/s03"),
    ("7", "Home Page", ["Ann Lee"], None, None),
    ("8", None, ["Cy Wu", "Cy Wu"], 2004, "db/conf/icdew/w04"),
]
STOP = [("a",), ("of",), ("on",), ("the",)]


@pytest.fixture(scope="module")
def pubs(spark):
    return spark.createDataFrame(PUBS, PUB_SCHEMA)


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame(STOP, "word string")


def test_venue_filter_and_rankings(pubs, stop):
    assert sorted(r.pub_id for r in bib.venue_year_filter(pubs).collect()) == ["1", "2", "3", "6", "8"]
    assert [tuple(r) for r in bib.top_authors(pubs).collect()] == [(1, "Ann Lee", 3), (2, "Cy Wu", 3),
                                                                 (3, "Bob Ray", 2)]
    assert [(r.word, r.n) for r in bib.top_keywords(pubs, stop).collect()] == [
        ("joins", 2), ("streams", 2), ("costbased", 1), ("fast", 1), ("front", 1), ("matter", 1), ("survey", 1)]


def test_title_words_examples(spark):
    df = spark.createDataFrame([("a", "Cost-Based Joins."), ("b", "On <i>k</i>-means."),
                                ("c", "Über λ-calculus"), ("d", None), ("e", "  double  space ")],
                               "pub_id string, title string")
    got = [(r.pub_id, r.word) for r in bib.title_tokens(df).collect()]
    assert got == [("a", "costbased"), ("a", "joins"), ("b", "on"), ("b", "kmeans"), ("c", "über"),
                   ("c", "λcalculus"), ("e", "double"), ("e", "space")]


def test_single_needle_lookups(pubs):
    titles = lookups.author_titles(pubs, "ann lee").orderBy("rank").collect()
    assert [r.pub_id for r in titles] == ["5", "2", "1", "3", "7"]
    assert lookups.coauthored_paper_count(pubs, "ann lee").collect()[0].n == 3
    assert tuple(lookups.distinct_coauthor_count(pubs, "ann lee").collect()[0]) == (3, 2)
    assert tuple(lookups.distinct_coauthor_count(pubs, "nobody").collect()[0]) == (-1, 0)
    assert [tuple(r) for r in lookups.coauthor_counts(pubs, "ann lee").orderBy("rank").collect()] == [
        (1, "Bob Ray", 2), (2, "Cy Wu", 2)]
    assert tuple(lookups.clique_check(pubs, ["ann", "lee"], 5).collect()[0]) == (5, "YES")
    assert tuple(lookups.clique_check(pubs, ["ann", "ray "], 1).collect()[0]) == (0, "NO")


LINES = [" 10:00:00 up 5 days,  3:02,  2 users,  load average: 0.00, 0.00, 0.05",
         " 10:00:10 up 5 days,  3:02,  2 users,  load average: 0.15, 0.03, 0.05",
         " 10:00:20 up 12 min,  1 user,  load average: 0.00, 0.02, 0.00",
         " 10:00:30 up  3:02,  2 users,  load average: 0.10, 0.00, 0.05"]


def test_log_statistics(spark):
    # Made-up logs: a normal one, one across midnight, one of error text only.
    rows = [("a", i + 1, x) for i, x in enumerate(LINES)]
    rows += [("m", 1, " 23:59:55 up 1 min,  1 user,  load average: 1.00, 1.00, 1.00"),
             ("m", 2, "-bash: uptime: command not found"),
             ("m", 3, " 0:00:05 up 1 min,  1 user,  load average: 1.00, 1.00, 1.00")]
    rows += [("e", 1, ""), ("e", 2, "ssh: connect to host wrk-1 port 22: Connection timed out")]
    df = spark.createDataFrame(rows, "log_id string, line_no long, line string")
    stats = {r.log_id: tuple(r)[1:] for r in logs.log_stats(df).collect()}
    even_a = len(LINES[1]) + 1 + len(LINES[3]) + 1
    assert stats["a"] == (4, 30, 2, even_a)
    assert stats["m"] == (3, -86390, 2, 33)
    assert stats["e"] == (2, None, 0, len(rows[-1][2]) + 1)
    gaps = [tuple(r) for r in logs.sample_gaps(df).collect()]
    assert gaps == []
    samples = {(r.log_id, r.line_no): r.clock_s for r in logs.load_samples(df).collect()}
    assert samples[("a", 2)] == 36010 and samples[("m", 3)] == 5
    assert sorted((r.log_id, r.line_no) for r in logs.reject_lines(df).collect()) == [("e", 1), ("e", 2), ("m", 2)]


def test_sample_gaps_across_blocks(spark):
    # Made-up samples 10 s apart with one late sample; tiny blocks force cross-block pairs.
    clock = [0, 10, 20, 95, 105, 115, 125]
    rows = [("h", i + 1, f" 0:{c // 60:02d}:{c % 60:02d} up 1 min,  1 user,  load average: 0.00, 0.00, 0.00")
            for i, c in enumerate(clock)]
    rows.insert(2, ("h", 100, "junk"))
    df = spark.createDataFrame(rows, "log_id string, line_no long, line string")
    got = [tuple(r) for r in logs.sample_gaps(df, block_size=2).collect()]
    assert got == [("h", 3, 4, 75)]


def test_log_lag(spark):
    rows = [("base", "h0", dt.datetime(2024, 1, 1, 10, 0, 50), 10),
            ("late", "h1", dt.datetime(2024, 1, 1, 10, 17, 10), 10),
            ("late", "h1", dt.datetime(2024, 1, 1, 9, 0, 0), 10),
            ("early", "h2", dt.datetime(2024, 1, 1, 9, 59, 59), 0)]
    files = spark.createDataFrame(rows, "log_id string, host string, mtime timestamp, size_bytes long")
    lag = {r.log_id: r.lag_s for r in logs.log_lag(files, "base").collect()}
    assert lag == {"base": 0, "late": 1020, "early": -60}
    assert logs.log_lag(files, "absent").count() == 0


def test_keyed_upsert_rules(spark):
    fam = "thread_0"
    cur = [(fam, "1", "integer", bytes.fromhex("00000009"), 100), (fam, "2", "integer", bytes.fromhex("00000003"), 100),
           (fam, "3", "integer", None, 50)]
    upd = [(fam, "1", "integer", bytes.fromhex("00000002"), 200), (fam, "2", "integer", bytes.fromhex("00000102"), 100),
           (fam, "3", "integer", bytes.fromhex("00"), 50), (fam, "4", "text", b"12", 7)]
    schema = "family string, row_key string, col_name string, value binary, write_ts long"
    a, b = spark.createDataFrame(cur, schema), spark.createDataFrame(upd, schema)
    merged = {r.row_key: (bytes(r.value) if r.value is not None else None, r.write_ts)
              for r in cells.keyed_upsert(a, b).collect()}
    assert merged == {"1": (bytes.fromhex("00000002"), 200), "2": (bytes.fromhex("00000102"), 100),
                      "3": (bytes.fromhex("00"), 50), "4": (b"12", 7)}
    swapped = {r.row_key: r.write_ts for r in cells.keyed_upsert(b, a).collect()}
    assert swapped == {k: v[1] for k, v in merged.items()}
    decoded = {r.row_key: r.int_value for r in cells.cell_value_decode(cells.keyed_upsert(a, b)).collect()}
    assert decoded == {"1": 2, "2": 258, "3": None, "4": 12}
    conflicts = {r.row_key: r.n_values for r in cells.upsert_conflicts(a, b).collect()}
    assert conflicts == {"2": 2, "3": 2}
    fs = cells.family_summary(a, b).collect()[0]
    assert (fs.n_cells, fs.n_writes, fs.n_bad, fs.max_write_ts) == (4, 7, 1, 200)


def test_negative_int32(spark):
    schema = "family string, row_key string, col_name string, value binary, write_ts long"
    df = spark.createDataFrame([("f", "1", "integer", bytes.fromhex("ffffffff"), 1),
                                ("f", "2", "integer", bytes.fromhex("80000000"), 1),
                                ("f", "3", "text", b"99999999999999999999", 1)], schema)
    got = {r.row_key: r.int_value for r in cells.cell_value_decode(df).collect()}
    assert got == {"1": -1, "2": -2147483648, "3": None}
