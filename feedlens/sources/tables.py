"""Partitioned Parquet tables written by the jobs.

Writes replace whole partitions with Spark's dynamic partition overwrite:
only the partitions present in the written DataFrame are swapped, at job
commit, and every other partition is left as it was. A rerun therefore
replaces a day instead of adding it a second time, and a failed job leaves
the previous content in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import reliable_checkpoint
from feedlens.sources.schemas import SLICE_SCHEMA


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


_FINISHED = "run long, folder string"


def finished_run(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the latest run that came to its end, if any."""
    record = f"{path}/_finished"
    if not path_exists(spark, record):
        return None
    last = spark.read.schema(_FINISHED).parquet(record).orderBy(F.desc("run")).first()
    return (last["run"], f"{path}/{last['folder']}") if last else None


@contextmanager
def replacing_run(spark: SparkSession, path: str) -> Iterator[str]:
    """The folder to which a run writes all its tables; afterwards they are the ones read.

    Runs take turns between two folders, and a run counts once its completion is
    recorded. So its tables switch together, a failed run changes nothing that readers
    see, and at most two runs are kept. Tables are to be overwritten as a whole.
    """
    run, current = finished_run(spark, path) or (0, "")
    folder = "run_b" if current.endswith("run_a") else "run_a"
    yield f"{path}/{folder}"
    done = spark.createDataFrame([(run + 1, folder)], _FINISHED)
    done.coalesce(1).write.mode("append").parquet(f"{path}/_finished")


def ensure_table(spark: SparkSession, path: str, schema, partition_cols: list[str]) -> None:
    """Create an empty partitioned table at ``path`` if nothing is there yet."""
    if not path_exists(spark, path):
        (
            spark.createDataFrame([], schema)
            .write.mode("append")
            .partitionBy(*partition_cols)
            .parquet(path)
        )


def ensure_slice_table(spark: SparkSession, path: str) -> None:
    """The daily slice table: nine columns, partitioned by ``event_date``."""
    ensure_table(spark, path, SLICE_SCHEMA, ["event_date"])


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; keep all others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def empty_partitions(df: DataFrame, path: str, column: str, values) -> None:
    """Leave the partitions of ``values`` without rows, where the table has them.

    Dynamic overwrite keeps partitions that the new rows don't touch; a load
    that has no rows for a partition calls this to replace it all the same.
    ``df`` gives the columns.
    """
    for value in values:
        folder = f"{path}/{column}={value}"
        if path_exists(df.sparkSession, folder):
            df.limit(0).drop(column).write.mode("overwrite").parquet(folder)


def replace_partitions(df: DataFrame, path: str, column: str, values) -> None:
    """Replace the partitions of ``values`` by ``df``, also those it has no rows for.

    The rows are computed once, into a checkpoint, since both the write and the
    list of partitions with rows need them.
    """
    rows = reliable_checkpoint(df)
    overwrite_partitions(rows, path, [column])
    there = {r[0] for r in rows.select(column).distinct().collect()}
    empty_partitions(rows, path, column, [v for v in values if v not in there])


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    """The slice table under its declared schema."""
    return spark.read.schema(SLICE_SCHEMA).parquet(path).select(*SLICE_SCHEMA.fieldNames())
