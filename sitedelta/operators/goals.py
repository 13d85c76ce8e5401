"""Compute goal metrics: conversion rates and the depth and duration of converting visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions import measures
from sitedelta.functions.changes import is_significant, metric_change
from sitedelta.operators.compare import select_versions
from sitedelta.operators.visits import explode_goals, with_hits_count
from sitedelta.settings import SIGNIFICANT_PERCENT, V1_V2, Versions
from sitedelta.sources.scratch import broadcast_if_small, materialize

GOAL_TOTALS = ("goal_visits_total", "goal_avg_steps", "goal_avg_duration_sec")
_SUM_COLUMNS = ("steps", "with_steps", "seconds", "with_seconds")


def goal_sums(visits: DataFrame) -> DataFrame:
    """Aggregate counts and sums by version and goal, so means can roll up to any coarser grain."""
    return (
        explode_goals(with_hits_count(visits))
        .groupBy("version", "goal_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.sum("hits_count").alias("steps"),
            F.count("hits_count").alias("with_steps"),
            F.sum(measures.visit_duration()).alias("seconds"),
            F.count(measures.visit_duration()).alias("with_seconds"),
        )
    )


def goal_means(sums: DataFrame) -> DataFrame:
    """Derive mean depth and duration from ``goal_sums``, keeping the keys and occurrences."""
    avg_steps, avg_duration = (
        F.try_divide(name, f"with_{name}") for name in ("steps", "seconds")
    )
    return sums.withColumns(
        {"avg_steps": avg_steps, "avg_duration_sec": avg_duration}
    ).drop(*_SUM_COLUMNS)


def goal_stats(visits: DataFrame) -> DataFrame:
    """Compute occurrences, mean depth and mean duration for each version and goal.

    The means cover the whole visit, not the path up to the goal, and each ignores nulls
    independently. List elements that are not valid ids are grouped under a null goal id.
    """
    return goal_means(goal_sums(visits))


def goal_totals(sums: DataFrame) -> DataFrame:
    """Roll up ``goal_sums`` to total occurrences, mean depth and mean duration per version."""
    totals = sums.groupBy("version").agg(
        *map(measures.total, ("occurrences", *_SUM_COLUMNS))
    )
    return goal_means(totals).toDF("version", *GOAL_TOTALS)


def common_goals(stats: DataFrame, versions: Versions = V1_V2) -> DataFrame:
    """Return the ids of the goals present in both versions."""
    return _versions_by_goal(stats, versions).filter("common").select("goal_id")


def _versions_by_goal(stats: DataFrame, versions: Versions) -> DataFrame:
    labels = F.collect_set("version")
    is_common = F.array_contains(labels, versions.base) & F.array_contains(
        labels, versions.other
    )
    valid_stats = stats.filter(F.col("goal_id").isNotNull())
    return valid_stats.groupBy("goal_id").agg(
        labels.alias("versions"), is_common.alias("common")
    )


def keep_common_goals(stats: DataFrame, versions: Versions = V1_V2) -> DataFrame:
    """Filter the statistics to the two compared versions and the goals present in both."""
    common_ids = common_goals(stats, versions)
    common_stats = select_versions(stats, versions).join(
        common_ids, "goal_id", "left_semi"
    )
    return common_stats.select("goal_id", "avg_steps", "avg_duration_sec", "version")


def common_goal_stats(visits: DataFrame, versions: Versions = V1_V2) -> DataFrame:
    """Compute mean depth and duration from visits for the goals present in both versions."""
    return keep_common_goals(materialize(goal_stats(visits)), versions)


def goals_per_version(visits: DataFrame, versions: Versions = V1_V2) -> DataFrame:
    """Count and list each version's distinct goals, and count those common to both versions."""
    goals = _versions_by_goal(explode_goals(visits), versions)
    version_goals = goals.select(
        F.explode("versions").alias("version"), "goal_id", "common"
    )
    sorted_ids = F.sort_array(F.collect_list("goal_id")).cast("array<string>")
    return (
        version_goals.unionByName(
            visits.select("version").distinct(), allowMissingColumns=True
        )
        .groupBy("version")
        .agg(
            F.count("goal_id").alias("goal_count"),
            F.count_if("common").alias("common_count"),
            F.array_join(sorted_ids, ",").alias("goal_list"),
        )
    )


def _distinct_visit_goals(visits: DataFrame) -> DataFrame:
    """Return one row per visit and goal, including goals from any duplicate of the visit."""
    return (
        explode_goals(visits)
        .select("visit_id", "version", "goal_id")
        .dropna()
        .distinct()
    )


def _count_by_version(versions: Versions, suffix: str) -> list[Column]:
    return [
        F.count_if(F.col("version") == label).alias(f"{side}_{suffix}")
        for side, label in zip(("v1", "v2"), versions)
    ]


def conversion_changes(
    visits: DataFrame,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Compare each goal's conversion rate, as a percentage of distinct visits, between versions."""
    visits = select_versions(visits, versions)
    distinct_visits = visits.select("visit_id", "version").distinct()
    site_totals = distinct_visits.agg(
        F.struct(*_count_by_version(versions, "visits"))
    ).scalar()
    change = metric_change(F.col("v1_rate"), F.col("v2_rate"))
    return (
        _distinct_visit_goals(visits)
        .groupBy("goal_id")
        .agg(*_count_by_version(versions, "reached"))
        .withColumn("site", site_totals)
        .filter(F.least("site.v1_visits", "site.v2_visits") > 0)
        .withColumn("v1_rate", measures.percent("v1_reached", "site.v1_visits"))
        .withColumn("v2_rate", measures.percent("v2_reached", "site.v2_visits"))
        .withColumns(
            {"change_percent": change, "significant": is_significant(change, threshold)}
        )
        .drop("site")
    )


def goal_pairs(visits: DataFrame) -> DataFrame:
    """Return pairs of goals that co-occur in a visit, with their lift relative to independence.

    Visits with the same goal set are aggregated into one weighted row before pairs are generated,
    so the cost scales with the number of distinct sets rather than visits. Pairs from a large set
    are spread across partitions by their first goal.
    """
    goal_sets = materialize(
        explode_goals(visits)
        .groupBy("visit_id", "version")
        .agg(F.sort_array(F.collect_set("goal_id")).alias("goals"))
        .groupBy("version", "goals")
        .count()
    )
    remaining_goals = F.slice("goals", F.col("pos") + 2, F.array_size("goals"))
    pairs = (
        goal_sets.select("*", F.posexplode("goals").alias("pos", "goal_a"))
        .repartition(F.xxhash64("goals", "pos"))
        .withColumn("goal_b", F.explode(remaining_goals))
        .groupBy("version", "goal_a", "goal_b")
        .agg(F.sum("count").alias("visits_both"))
    )
    visit_totals = visits.groupBy("version").agg(
        F.count_distinct("visit_id").alias("all_visits")
    )
    goal_counts = broadcast_if_small(
        goal_sets.withColumn("goal", F.explode("goals"))
        .groupBy("version", "goal")
        .agg(F.sum("count").alias("visits"))
        .join(visit_totals, "version")
    )
    counts_a = goal_counts.withColumnsRenamed({"goal": "goal_a", "visits": "visits_a"})
    counts_b = goal_counts.withColumnsRenamed(
        {"goal": "goal_b", "visits": "visits_b"}
    ).drop("all_visits")
    observed = F.col("visits_both").cast("double") * F.col("all_visits")
    expected = F.col("visits_a").cast("double") * F.col("visits_b")
    return (
        pairs.join(counts_a, ["version", "goal_a"])
        .join(counts_b, ["version", "goal_b"])
        .withColumn("lift", observed / expected)
        .select(
            "version", "goal_a", "goal_b", "visits_both", "visits_a", "visits_b", "lift"
        )
    )
