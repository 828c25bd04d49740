"""Request answers while the publication table grows, and tables replaced by a job that died."""

import pytest
from pyspark.sql import functions as F

from marginalia import session
from marginalia.sources import versioned
from marginalia.sources.catalog import parquet_scan

PUBLICATIONS = "pub_id string, title string, author array<string>, year int, url string"
REQUESTS = "request_id long, received_at timestamp, value string"


@pytest.mark.parametrize("moves_done", [0, 1])
def test_a_table_survives_a_job_that_dies_while_replacing_it(spark, scratch, monkeypatch, moves_done):
    path = f"{scratch}/table"
    versioned.replace(spark.range(3), path)
    fs_of = versioned._fs

    class Dying:
        """A file system on which the job dies after some moves."""

        def __init__(self, fs):
            self.fs, self.left = fs, moves_done

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def rename(self, source, to):
            if not self.left:
                raise KeyboardInterrupt
            self.left -= 1
            return self.fs.rename(source, to)

    dying = Dying(fs_of(spark, path)[0])
    monkeypatch.setattr(versioned, "_fs", lambda spark, p: (dying, fs_of(spark, p)[1]))
    with pytest.raises(KeyboardInterrupt):
        versioned.replace(spark.range(5), path)
    monkeypatch.undo()
    assert parquet_scan(spark, path).count() == (5 if moves_done else 3)
    versioned.replace(spark.range(7), path)
    assert spark.read.parquet(path).count() == 7


def test_intermediate_tables_are_removed_on_request(spark, monkeypatch):
    monkeypatch.setattr(session, "_written", [])
    table = session.materialize(spark.range(4).select(F.col("id") * 2), "numbers")
    assert table.count() == 4
    (folder,) = session._written
    session.clear_intermediates(spark)
    assert not versioned.exists(spark, folder)
