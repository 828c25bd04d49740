"""Cell-store jobs over the ``cells`` and ``cell_updates`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginalia.operators import cells
from marginalia.session import work_path
from marginalia.sources import bulk, versioned
from marginalia.sources.catalog import read_table, table_path


CELL_SCHEMA = "row_key string, col_name string, value binary, write_ts bigint, family string"


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cells")


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_updates")


def keyed_upsert(spark, tables_dir) -> DataFrame:
    """The newest write of every cell over the stored cells and the update batch."""
    return cells.keyed_upsert(_cells(spark, tables_dir), _updates(spark, tables_dir))


def cell_value_decode(spark, tables_dir) -> DataFrame:
    """Integer values of the merged cells."""
    return cells.cell_value_decode(keyed_upsert(spark, tables_dir))


def upsert_conflicts(spark, tables_dir) -> DataFrame:
    """Cells whose newest time holds several distinct values."""
    return cells.upsert_conflicts(_cells(spark, tables_dir), _updates(spark, tables_dir))


def family_summary(spark, tables_dir) -> DataFrame:
    """Cells, writes, malformed values and newest time per column family."""
    return cells.family_summary(_cells(spark, tables_dir), _updates(spark, tables_dir))


def cell_history(spark, tables_dir) -> DataFrame:
    """Every value a cell has held with the time span in which it was valid."""
    return cells.cell_history(_cells(spark, tables_dir), _updates(spark, tables_dir))


def cell_store_load(spark, tables_dir, store_root: str | None = None) -> DataFrame:
    """Publish the merged snapshot (partitioned by family) and read the current one back."""
    root = store_root or work_path(spark, "cell-store")
    bulk.cell_store_load(_cells(spark, tables_dir), _updates(spark, tables_dir), root)
    # An explicit schema: a snapshot with no rows has no files to infer it from.
    snap = versioned.read_current(spark, root, schema=CELL_SCHEMA)
    return snap.select("family", "row_key", "col_name", "value", "write_ts")


def sharded_write(spark, tables_dir, key: str = "row_key", shards: int = 4, out_root: str | None = None) -> DataFrame:
    """Write ``cells`` as key-range shards and read the written dataset back."""
    root = out_root or work_path(spark, "sharded")
    path = bulk.sharded_write(_cells(spark, tables_dir), root, key, shards)
    return spark.read.parquet(path).select("family", "row_key", "col_name", "value", "write_ts")


def dataset_copy(spark, tables_dir, out_root: str | None = None) -> DataFrame:
    """Copy ``uptime_lines`` to a new location, check the row counts, read the copy back."""
    root = out_root or work_path(spark, "copy")
    path = bulk.dataset_copy(spark, table_path(tables_dir, "uptime_lines"), root)
    return spark.read.parquet(path).select("log_id", "line_no", "line")


# Reference SQL (DuckDB).
_WRITES = "(SELECT family, row_key, col_name, value, write_ts FROM cells UNION ALL " \
          "SELECT family, row_key, col_name, value, write_ts FROM cell_updates)"

KEYED_UPSERT_SQL = f"""
SELECT family, row_key, col_name, value, write_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY family, row_key, col_name
                               ORDER BY write_ts DESC, value DESC NULLS LAST) AS rn FROM {_WRITES})
WHERE rn = 1
"""

CELL_VALUE_DECODE_SQL = f"""
SELECT family, row_key, col_name, write_ts,
  CASE WHEN col_name = 'integer' AND octet_length(value) = 4 THEN
         CAST(('0x' || hex(value))::BIGINT
              - CASE WHEN ('0x' || hex(value))::BIGINT >= 2147483648 THEN 4294967296 ELSE 0 END AS BIGINT)
       WHEN col_name = 'text' AND regexp_full_match(hex(value), '(3[0-9])+') THEN TRY_CAST(decode(value) AS BIGINT)
  END AS int_value
FROM ({KEYED_UPSERT_SQL})
"""

UPSERT_CONFLICTS_SQL = f"""
WITH w AS {_WRITES},
m AS (SELECT family, row_key, col_name, max(write_ts) AS t FROM w GROUP BY ALL)
SELECT w.family, w.row_key, w.col_name, m.t AS write_ts,
       count(DISTINCT w.value) + max(CASE WHEN w.value IS NULL THEN 1 ELSE 0 END) AS n_values
FROM w JOIN m ON w.family = m.family AND w.row_key = m.row_key AND w.col_name = m.col_name AND w.write_ts = m.t
GROUP BY ALL HAVING count(DISTINCT w.value) + max(CASE WHEN w.value IS NULL THEN 1 ELSE 0 END) >= 2
"""

FAMILY_SUMMARY_SQL = f"""
WITH win AS ({KEYED_UPSERT_SQL}),
a AS (SELECT family, count(*) AS n_cells,
             count(*) FILTER (WHERE col_name = 'integer' AND (value IS NULL OR octet_length(value) <> 4)) AS n_bad,
             max(write_ts) AS max_write_ts FROM win GROUP BY family),
b AS (SELECT family, count(*) AS n_writes FROM {_WRITES} GROUP BY family)
SELECT a.family, a.n_cells, b.n_writes, a.n_bad, a.max_write_ts FROM a JOIN b USING (family)
"""

SHARDED_WRITE_SQL = "SELECT family, row_key, col_name, value, write_ts FROM cells"
DATASET_COPY_SQL = "SELECT log_id, line_no, line FROM uptime_lines"

CELL_HISTORY_SQL = f"""
WITH w AS (SELECT family, row_key, col_name, write_ts, max(value) AS value FROM {_WRITES} GROUP BY ALL),
p AS (SELECT *, lag(write_ts) OVER k IS NULL OR value IS DISTINCT FROM lag(value) OVER k AS changed FROM w
      WINDOW k AS (PARTITION BY family, row_key, col_name ORDER BY write_ts))
SELECT family, row_key, col_name, value, write_ts AS valid_from,
       lead(write_ts) OVER (PARTITION BY family, row_key, col_name ORDER BY write_ts) AS valid_to FROM p WHERE changed
"""
