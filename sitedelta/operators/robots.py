"""Rate-based robot detection and metrics by traffic type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitedelta.functions import measures
from sitedelta.functions.clock import time_slot
from sitedelta.operators.skew import HotKeys, join_lookup
from sitedelta.operators.visits import list_key, explode_hit_list

MAX_HITS_PER_MINUTE = 20
_CLIENT_KEY = ["client_id", "version"]


def find_robots(hits: DataFrame, limit: int = MAX_HITS_PER_MINUTE) -> DataFrame:
    """Return clients with over ``limit`` distinct hits in a calendar minute and their peak rate."""
    minute = time_slot(F.col("ts"), 60)
    hit_rates = (
        hits.dropna(subset=["client_id", "ts"])
        .groupBy(*_CLIENT_KEY, minute)
        .agg(F.count_distinct(F.col("watch_id").cast("string")).alias("pace"))
    )
    peak_rate = F.max("pace").alias("peak_hits_per_minute")
    return (
        hit_rates.filter(F.col("pace") > limit)
        .groupBy("version", "client_id")
        .agg(peak_rate)
    )


def with_client(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``client_id`` to each visit: the minimum across its hits, or null if none match."""
    hit_keys = ["digits", "version"]
    hit_list_keys = ["list_key", "version"]
    grouped_hits = hits.groupBy(
        F.col("watch_id").cast("string").alias("digits"), "version"
    )
    min_client_id = F.min("client_id").alias("client_id")
    keyed = visits.drop("client_id").select("*", list_key())
    exploded = keyed.select(*hit_list_keys, "visit_id", explode_hit_list()).dropna(
        subset=["digits"]
    )
    matched = HotKeys.measure(exploded, hit_keys).join(
        exploded, grouped_hits.agg(min_client_id)
    )
    joined = join_lookup(
        keyed, matched.groupBy(*hit_list_keys).agg(min_client_id), hit_list_keys, "left"
    )
    return joined.select(*keyed.drop("list_key").columns, "client_id")


def with_traffic_type(log: DataFrame, robots: DataFrame) -> DataFrame:
    """Add ``traffic``: ``robot``, ``human``, or ``unknown`` for a row without a client."""
    robot_labels = robots.select(*_CLIENT_KEY, F.lit("robot").alias("traffic"))
    default_type = F.when(F.isnull("client_id"), "unknown").otherwise("human")
    joined = join_lookup(log, robot_labels, _CLIENT_KEY, "left")
    return joined.select(
        *log.columns, F.coalesce("traffic", default_type).alias("traffic")
    )


def traffic_summary(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Aggregate clients, hits, visits and visit metrics by version and ``traffic`` type."""
    keys = ["version", "traffic"]
    clients = F.count_distinct("client_id").alias("clients")
    visit_aggs = (
        measures.total_visits(),
        measures.bounce_rate(),
        measures.avg_session_duration(),
    )
    summary = hits.groupBy(*keys).agg(clients, measures.total_hits())
    summary = summary.join(visits.groupBy(*keys).agg(*visit_aggs), keys, "full").fillna(
        0
    )
    pages_per_visit = measures.traffic_ratios()["pages_per_visit"].alias(
        "pages_per_visit"
    )
    return summary.select(
        *summary.columns[:-1], pages_per_visit, "session_duration_sec"
    )
