"""Households, member groups and the participant roster.

Member rows (a form's repeating group of people) point at their parent
submission through ``parent_key``.  Joins pre-reduce both sides to distinct
(key, value) pairs, so repeated parents and members do not multiply join rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAFETY_FORM = "clean-form/safety/safety.csv"
SAFETY_MEMBERS = "clean-form/safety/safety-repeat_individual.csv"


def household_size(rows: DataFrame, members: DataFrame, parent_path: str = SAFETY_FORM,
                   member_path: str = SAFETY_MEMBERS) -> DataFrame:
    """Distinct non-null people per parent household (null hhid is one group)."""
    parents = rows.where(F.col("path") == parent_path).select("key", "hhid").distinct()
    people = (members.where(F.col("path") == member_path)
              .select(F.col("parent_key").alias("key"), "extid").distinct())
    return (parents.join(people, "key")
            .groupBy("hhid").agg(F.count_distinct("extid").alias("members")))


def household_size_distribution(sizes: DataFrame) -> DataFrame:
    """Number of (non-null) households per household size."""
    return (sizes.where(F.col("hhid").isNotNull())
            .groupBy("members").agg(F.count(F.lit(1)).alias("households")))


def participant_status(members: DataFrame, participants: DataFrame,
                       member_path: str = SAFETY_MEMBERS) -> DataFrame:
    """Every (member row, roster row) pair with equal extid: extid and starting safety status."""
    listed = members.where((F.col("path") == member_path) & F.col("extid").isNotNull()).select("extid")
    return listed.join(participants.select("extid", "starting_safety_status"), "extid")


def orphan_member_rows(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Distinct member rows whose parent key matches no submission key."""
    keys = rows.select(F.col("key").alias("parent_key")).distinct()
    return (members.select("path", "key", "parent_key").distinct()
            .join(keys, "parent_key", "left_anti")
            .select("path", "key", "parent_key"))


def members_missing_from_roster(members: DataFrame, participants: DataFrame) -> DataFrame:
    """Listed person ids unknown to the roster (exact text), with how often they are listed."""
    listings = (members.where(F.col("extid").isNotNull())
                .groupBy("extid").agg(F.count(F.lit(1)).alias("listings")))
    return listings.join(participants.select("extid").distinct(), "extid", "left_anti")


def roster_duplicates(participants: DataFrame) -> DataFrame:
    """Roster ids on several rows, with the number of distinct safety statuses (null is one)."""
    return (participants.groupBy("extid")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct("starting_safety_status")).alias("statuses"))
            .where(F.col("rows") > 1))


def distinct_members_approx(members: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct people per member-group file (HyperLogLog++, relative error ~rsd)."""
    return (members.groupBy("path")
            .agg(F.approx_count_distinct("extid", rsd=rsd).cast("double").alias("people_approx")))


def household_links(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (hhid, extid) pairs of member rows joined to their parent submissions."""
    parents = rows.where(F.col("hhid").isNotNull()).select("key", "hhid").distinct()
    people = (members.where(F.col("extid").isNotNull())
              .select(F.col("parent_key").alias("key"), "extid").distinct())
    return parents.join(people, "key").select("hhid", "extid").distinct()


def household_components(links: DataFrame) -> DataFrame:
    """Households linked through shared people, grouped into connected components.

    ``links`` holds distinct (hhid, extid) pairs.
    Label propagation on the bipartite household-person graph: every household
    starts with its own id as label; each round a person takes the smallest label
    of its households, a household the smallest label of its people, and then
    each label jumps to its own label's label (pointer jumping), which roughly
    halves the remaining distance per round.  Labels only decrease and are always
    a household of the same component, so the loop ends at the component's
    smallest hhid.  Only household pairs through a person are traversed, never
    all pairs of a person's households, so a person listed in very many
    households costs one aggregate row.  Each round's labels are checkpointed to
    the shared checkpoint folder to cut lineage.

    Returns hhid, component, size for households in components of two or more.
    """
    from fieldwatch.session import shared_dir

    spark = links.sparkSession
    shared_dir(spark)
    # Most people belong to one household and link nothing.
    linking = links.groupBy("extid").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = links.join(linking, "extid", "left_semi").select("hhid", "extid").checkpoint()
    if edges.isEmpty():
        return spark.createDataFrame([], "hhid string, component string, size bigint")
    labels = edges.select("hhid").distinct().withColumn("label", F.col("hhid")).checkpoint()
    while True:
        person_min = (edges.join(labels, "hhid")
                      .groupBy("extid").agg(F.min("label").alias("m")))
        house_min = (edges.join(person_min, "extid")
                     .groupBy("hhid").agg(F.min("m").alias("m")))
        stepped = (labels.join(house_min, "hhid", "left")
                   .select("hhid", F.least("label", F.coalesce("m", "label")).alias("label")))
        parent = stepped.select(F.col("hhid").alias("label"), F.col("label").alias("grand"))
        jumped = (stepped.join(parent, "label", "left")
                  .select("hhid", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "hhid")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .where(F.col("size") >= 2)
            .select("hhid", F.col("label").alias("component"), "size"))


def participants_not_listed(participants: DataFrame, members: DataFrame) -> DataFrame:
    """Roster ids that no member group lists (exact text), with their number of roster rows."""
    roster = participants.groupBy("extid").agg(F.count(F.lit(1)).alias("roster_rows"))
    listed = members.where(F.col("extid").isNotNull()).select("extid").distinct()
    return roster.join(listed, "extid", "left_anti")
