"""Audience metrics: cohort retention and high-traffic clients that may be bots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitedelta.functions import measures
from sitedelta.functions.clock import to_calendar_date, week_start
from sitedelta.operators.skew import top_k
from sitedelta.sources.scratch import broadcast_if_small


def weekly_retention(hits: DataFrame) -> DataFrame:
    """Compute the percentage of each weekly cohort that is active at each week offset.

    Hits are first deduplicated to each client's active weeks, so no window partition has more rows
    than there are weeks.
    """
    active_weeks = (
        hits.dropna(subset=["client_id", "ts"])
        .select("client_id", "version", week_start(F.col("ts")).alias("week"))
        .distinct()
    )
    cohort_week = F.min("week").over(Window.partitionBy("client_id", "version"))
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_window = Window.partitionBy("version", "cohort_week")
    return (
        active_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("version", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_clients"))
        .withColumn("cohort_size", F.max("active_clients").over(cohort_window))
        .withColumn("retention", measures.percent("active_clients", "cohort_size"))
    )


def top_clients_by_hits(hits: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` clients by hit count per version, breaking ties by lowest client ID.

    The ranking reads only two narrow columns. Distinct URLs and days are then counted for the top
    clients only, which avoids shuffling other clients' URLs.
    """
    client_keys = ["version", "client_id"]
    counts = (
        hits.dropna(subset=["client_id"])
        .groupBy(*client_keys)
        .agg(measures.total_hits())
    )
    order = [F.desc("total_hits"), F.asc("client_id")]
    top_clients = broadcast_if_small(
        top_k(counts, ["version"], order, k, rank="client_rank")
        .join(hits.groupBy("version").count(), "version")
        .withColumn("hit_share", measures.percent("total_hits", "count"))
    )
    ranking_columns = ["version", "client_rank", "client_id", "total_hits"]
    return (
        hits.join(top_clients, client_keys)
        .groupBy(*ranking_columns, "hit_share")
        .agg(
            F.count_distinct("url").alias("distinct_urls"),
            F.count_distinct(to_calendar_date(F.col("ts"))).alias("active_days"),
        )
        .select(*ranking_columns, "distinct_urls", "active_days", "hit_share")
    )
