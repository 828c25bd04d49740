"""Jobs started from the command line."""

import pytest

from marginalia.__main__ import jobs, main, paths
from marginalia.sources import versioned


def test_paths_of_jobs():
    found = {name: paths(job) for name, job in jobs().items()}
    assert found["top_authors"] == ["tables_dir"]
    assert found["ingest_log_files"] == ["logs_path", "out_root"]
    assert found["dump_file_reports"] == ["dump_path", "stopwords_path", "out_root"]
    assert all(found.values())


def test_wrong_number_of_paths(capsys):
    with pytest.raises(SystemExit):
        main(["log_file_hourly_load", "/raw/logs"])
    assert "log_file_hourly_load takes logs_path out_root" in capsys.readouterr().err


def test_raw_files(spark, scratch, monkeypatch):
    monkeypatch.setattr("marginalia.__main__.clear_intermediates", lambda _: None)  # other tests still read theirs
    # A made-up dump.
    record = "<article key='{}'><author>Ann</author><title>Graphs</title><year>2001</year><url>db/conf/icde/x</url></article>"
    for name, lines in {"dump": ["<dblp>", record.format("a"), record.format("b"), "</dblp>"], "stop": ["of"]}.items():
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/{name}")
    main(["dump_file_reports", f"{scratch}/dump/part*", f"{scratch}/stop", f"{scratch}/reports", "--out", f"{scratch}/rankings"])
    got = sorted(tuple(r) for r in versioned.read_current(spark, f"{scratch}/rankings").collect())
    assert got == [("authors", 1, "Ann", 2), ("keywords", 1, "graphs", 2)]
