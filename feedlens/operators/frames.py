"""Small frame helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row frame to every row of ``df``.

    The single row (a global aggregate such as min and max) is broadcast and
    joined on a constant key.
    """
    return (
        df.withColumn("_one", F.lit(1))
        .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
        .drop("_one")
    )
