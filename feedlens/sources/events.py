"""Readers for the event store: a folder of Parquet tables, one per name.

Every reader applies the declared schema, so a file whose columns cannot be
read as the declared types fails the read instead of producing rows. Date
windows become timestamp range filters that reach the Parquet scan.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import in_days, utc_date
from feedlens.session import table_location
from feedlens.sources.schemas import TABLE_SCHEMAS
from feedlens.sources.tables import path_exists


class SchemaMismatch(ValueError):
    """A stored table, or one of its files, lacks a declared column."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _file_columns(spark: SparkSession, files: list[str]) -> list[set[str]]:
    """Lower-case column names of each Parquet file, from its footer."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def columns(file: str) -> set[str]:
        path = jvm.org.apache.hadoop.fs.Path(file)
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return {f.getName().lower() for f in reader.getFileMetaData().getSchema().getFields()}
        finally:
            reader.close()

    with ThreadPoolExecutor(32) as pool:
        return list(pool.map(columns, files))


def stored_files(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Path and modification time of each file of a table. Lists the files without reading them."""
    files = spark.read.format("binaryFile").load(table_path(source_dir, name))
    return files.select("path", "modificationTime")


def _lacking(spark: SparkSession, source_dir: str, name: str) -> list[str]:
    """Declared columns that a file of a table lacks.

    Files found to be complete are recorded with their times beside the jobs' tables,
    so only files that are new since then are opened.
    """
    columns = TABLE_SCHEMAS[name].names
    record = table_location(spark, source_dir, f"complete_files/{name}")
    declared = F.lit(",".join(columns)).alias("columns")
    files = stored_files(spark, source_dir, name).select("*", declared)
    if path_exists(spark, record):
        files = files.join(spark.read.schema(files.schema).parquet(record), files.columns, "left_anti")
    new = files.collect()
    # A column may come from the folder names instead.
    stored = zip(new, _file_columns(spark, [f["path"] for f in new]))
    lacking = {c for f, found in stored for c in columns if c not in found and f"/{c}=" not in f["path"]}
    if new and not lacking:
        spark.createDataFrame(new, files.schema).coalesce(1).write.mode("append").parquet(record)
    return sorted(lacking)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of the store under its declared schema.

    A column missing from the table or from one of its files is caught from the
    file footers (no data is read), since Spark would read it as nulls; type
    conflicts make the Parquet reader fail when the rows are read.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(source_dir, name)
    stored = spark.read.parquet(path)
    missing = [c for c in schema.names if c not in stored.columns]
    # The schema of a single file is the table's own.
    if not missing and len(stored._jdf.inputFiles()) > 1:
        missing = _lacking(spark, source_dir, name)
    if missing:
        raise SchemaMismatch(f"{path} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(path)


def _window(df: DataFrame, start, end) -> DataFrame:
    if start is not None and end is not None:
        df = df.where(in_days("event_time", start, end))
    return df.withColumn("event_date", utc_date("event_time"))


def read_feed(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Feed events, optionally those on UTC days ``start``..``end``, with ``event_date``."""
    return _window(read_table(spark, source_dir, "feed_actions"), start, end)


def read_messages(
    spark: SparkSession, source_dir: str, start=None, end=None
) -> DataFrame:
    """Message events, optionally those on UTC days ``start``..``end``, with ``event_date``."""
    return _window(read_table(spark, source_dir, "message_actions"), start, end)


def read_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "user_profiles")


def read_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "experiment_plan")


def register_event_store(spark: SparkSession, source_dir: str, names=None) -> str:
    """Expose the store's tables as global temporary views; returns their database.

    Queries written against a database placeholder, ``{db}.feed_actions``,
    then run unchanged on this store through :func:`read_query`.
    """
    for name in names or TABLE_SCHEMAS:
        read_table(spark, source_dir, name).createOrReplaceGlobalTempView(name)
    return spark.conf.get("spark.sql.globalTempDatabase", "global_temp")


_PLACEHOLDER = re.compile(r"\{db\}")


def read_query(
    spark: SparkSession, sql: str, database: str, args: dict | None = None
) -> DataFrame:
    """Run caller-supplied SQL against a configured event store.

    ``{db}`` in the text is replaced by ``database``; named parameters
    (``:start``) are bound from ``args`` by Spark, never pasted into the text.
    """
    text = _PLACEHOLDER.sub(database, sql)
    return spark.sql(text, args=args or None)
