"""Who writes to whom: contacts of users and the test groups they are in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import reliable_checkpoint

#: Users with the most contacts, whose profiles are looked up without a shuffle.
HUBS = 1000
#: A day's pairs are spread over this many keys to meet the plan.
SALT = 64


def contact_pairs_daily(messages: DataFrame) -> DataFrame:
    """Pairs of different users between whom a message went on a day, once each."""
    two = F.col("receiver_id").isNotNull() & (F.col("receiver_id") != F.col("user_id"))
    return messages.where(two).select(
        F.least("user_id", "receiver_id").alias("first"), F.greatest("user_id", "receiver_id").alias("second"), "event_date"
    ).distinct()


def contacts_by_test(pairs: DataFrame, plan: DataFrame) -> DataFrame:
    """(test_id, user_id, contact): both sides of every pair within each test's window."""
    days = plan.select("test_id", F.explode(F.sequence("start_date", "end_date")).alias("event_date"))
    salted = days.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))))
    in_tests = (
        pairs.withColumn("_salt", F.pmod(F.xxhash64("first", "second"), F.lit(SALT)).cast("int"))
        .join(salted, ["event_date", "_salt"])
        .select("test_id", "first", "second")
        .distinct()
    )
    sides = F.array(
        F.struct(F.col("first").alias("user_id"), F.col("second").alias("contact")),
        F.struct(F.col("second").alias("user_id"), F.col("first").alias("contact")),
    )
    return in_tests.select("test_id", F.explode(sides).alias("s")).select("test_id", "s.*")


def with_contact_group(contacts: DataFrame, groups: DataFrame, hubs: int = HUBS) -> DataFrame:
    """Adds ``contact_group``, NULL for contacts without a profile.

    ``groups`` has user_id and exp_group. The ``hubs`` users met most often are looked
    up in a table of that many rows at most, so no task gets all contacts of one of them."""
    contacts = reliable_checkpoint(contacts)
    groups = groups.select(F.col("user_id").alias("contact"), F.col("exp_group").alias("contact_group"))
    often = contacts.groupBy("contact").count().orderBy(F.desc("count"), "contact").limit(hubs).select("contact")
    known = reliable_checkpoint(often.join(groups, "contact", "left"))
    of_hubs = contacts.join(F.broadcast(known), "contact")
    others = contacts.join(F.broadcast(known.select("contact")), "contact", "left_anti").join(groups, "contact", "left")
    return of_hubs.unionByName(others)


def contact_exposure(messages: DataFrame, profiles: DataFrame, plan: DataFrame, hubs: int = HUBS) -> DataFrame:
    """Per planned test and user in one of its groups: contacts in the test's window
    and how many of them are in the other group.

    Groups are those of the profiles. ``messages`` needs ``event_date``."""
    contacts = contacts_by_test(contact_pairs_daily(messages), plan)
    counts = (
        with_contact_group(contacts, profiles, hubs)
        .groupBy("test_id", "user_id", "contact_group")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    own = counts.join(profiles.select("user_id", "exp_group"), "user_id").join(
        plan.select("test_id", "control_group", "treatment_group"), "test_id"
    )
    other = F.when(F.col("exp_group") == F.col("control_group"), F.col("treatment_group")).when(
        F.col("exp_group") == F.col("treatment_group"), F.col("control_group")
    )
    return (
        own.withColumn("_other", other)
        .where("_other is not null")
        .groupBy("test_id", "user_id", "exp_group")
        .agg(
            F.sum("n").alias("contacts"),
            F.coalesce(F.sum(F.when(F.col("contact_group") == F.col("_other"), F.col("n"))), F.lit(0)).alias("exposed_contacts"),
        )
        .withColumn("exposed_share", F.col("exposed_contacts") / F.col("contacts"))
    )
