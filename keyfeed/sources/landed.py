"""Readers of the landed tables, each with its declared schema.

Every reader takes the folder that holds the tables; a table ``name`` is the
Parquet data at ``<folder>/<name>.parquet``.  Declared schemas keep a changed file
from silently changing column types, and let Spark prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfeed import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_runs", schemas.RUNS_SCHEMA)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses", schemas.RESPONSES_SCHEMA)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic, read as a batch from its earliest offset."""
    return read_table(spark, folder, "topic_messages", schemas.TOPIC_SCHEMA)


def read_stored_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_users", schemas.STORED_SCHEMA)


def read_commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_commits", schemas.COMMITS_SCHEMA)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a file stream: each new file becomes new input.

    A table stored as a directory of files is watched as that directory.  A file
    stream cannot watch a single file, so a table stored as one file is selected
    from its folder by name.  ``max_files_per_trigger`` bounds one micro-batch.
    """
    path = table_path(folder, name)
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(folder.rstrip("/"))
