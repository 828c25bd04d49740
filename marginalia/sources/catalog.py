"""Reading the input tables of a folder (``<tables_dir>/<name>.parquet``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marginalia.sources.versioned import recover

PUBLICATION_COLUMNS = ("pub_id", "title", "author", "year", "url")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(recover(spark, table_path(tables_dir, name)))
    return df.select(*columns) if columns else df


def parquet_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The stored publication table (or any Parquet table), whole or projected; rows unchanged."""
    df = spark.read.parquet(recover(spark, path))
    return df.select(*(columns or df.columns))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` (a file or a folder of files) as a streaming source.

    ``max_files_per_trigger`` bounds a batch; by default the source takes all new files.
    """
    path = table_path(tables_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.isDirectory(jvm_path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
