"""Where a treatment works: segments of users that react differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import units as U
from feedlens.operators import uplift
from feedlens.plans.experiments import AB_END, AB_START
from feedlens.sources.events import read_feed, read_profiles

ATTRIBUTES = ("os", "source", "gender", "country", "age")


def uplift_segments(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    control: int = 1,
    treatment: int = 2,
    alpha: float = 0.05,
) -> DataFrame:
    """User segments in which the treatment changes CTR most, to decide who should get it.

    Attributes come from the users' profiles. Users with an even id find the segments,
    the others only check them, so a segment that rejects is not a lucky pick."""
    units = U.user_ctr(read_feed(spark, source_dir), start_date, end_date, (control, treatment))
    profiles = read_profiles(spark, source_dir).select("user_id", *ATTRIBUTES)
    return uplift.uplift_segments(
        units.join(profiles, "user_id", "left"),
        "ctr",
        control,
        treatment,
        ATTRIBUTES,
        grows=F.col("user_id") % 2 == 0,
        bands={"age": 10},
        alpha=alpha,
    )
