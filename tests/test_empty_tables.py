"""Every job runs on tables that have the right columns and no rows."""

import glob
import os

import pyarrow.parquet as pq

from marginalia.__main__ import jobs, paths


def test_every_job_runs_on_empty_tables(spark, sf001, scratch):
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        pq.write_table(pq.read_schema(path).empty_table(), os.path.join(scratch, os.path.basename(path)))
    failures = {}
    for name, job in jobs().items():
        if paths(job) != ["tables_dir"]:
            continue
        try:
            job(spark, scratch).write.format("noop").mode("overwrite").save()
        except Exception as exc:
            failures[name] = str(exc)[:200]
    assert not failures
