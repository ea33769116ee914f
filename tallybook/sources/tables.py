"""Reading tables with their declared schemas, snapshots and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    The schema is given, not inferred, so a file with different column types
    fails instead of silently changing the jobs' arithmetic. Filters and
    column selections applied later reach the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its Parquet files, with its declared schema.

    A table stored as a folder is streamed file by file as files arrive; a
    table stored as one file is streamed from its folder restricted to that
    file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def scan_table(spark: SparkSession, root: str, name: str, limit: int | None = None) -> DataFrame:
    """All stored rows of a table (repeats kept), or a preview of ``limit`` rows."""
    df = read_table(spark, root, name)
    return df.limit(limit) if limit is not None else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def write_snapshot(df: DataFrame, target: str) -> None:
    """Copy every row unchanged to ``target``; fail, writing nothing, if it exists."""
    df.write.mode("errorifexists").parquet(target)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view, so views can stack."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
