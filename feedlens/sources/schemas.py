"""Declared schemas of the event store and of the tables the jobs write."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("post_id", LongType()),
        StructField("action", StringType()),
        StructField("event_time", TimestampType()),
        StructField("gender", IntegerType()),
        StructField("age", IntegerType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("os", StringType()),
        StructField("source", StringType()),
        StructField("exp_group", IntegerType()),
        StructField("inserted_at", TimestampType()),
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("receiver_id", LongType()),
        StructField("event_time", TimestampType()),
        StructField("source", StringType()),
        StructField("exp_group", IntegerType()),
        StructField("gender", IntegerType()),
        StructField("age", IntegerType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("os", StringType()),
        StructField("inserted_at", TimestampType()),
    ]
)

PROFILE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("gender", IntegerType()),
        StructField("age", IntegerType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("os", StringType()),
        StructField("source", StringType()),
        StructField("exp_group", IntegerType()),
        StructField("registered_at", TimestampType()),
    ]
)

PLAN_SCHEMA = StructType(
    [
        StructField("test_id", LongType()),
        StructField("test_name", StringType()),
        StructField("kind", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("control_group", IntegerType()),
        StructField("treatment_group", IntegerType()),
        StructField("metric", StringType()),
    ]
)

SLICE_COUNTERS = [
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
]

SLICE_SCHEMA = StructType(
    [
        StructField("event_date", DateType()),
        StructField("dimension", StringType()),
        StructField("dimension_value", StringType()),
    ]
    + [StructField(c, LongType()) for c in SLICE_COUNTERS]
)

TABLE_SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "user_profiles": PROFILE_SCHEMA,
    "experiment_plan": PLAN_SCHEMA,
}
