"""Materialize the clickstream, bucketed by client, for reuse across path analyses."""

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from sitedelta.jobs.parallel import run_in_parallel
from sitedelta.operators.clickstream import CLIENT_KEY, COLUMNS, Clickstream, join_logs
from sitedelta.operators.deliveries import HIT_RANKING
from sitedelta.operators.skew import HotKeys, range_partitioned_running_totals, shares
from sitedelta.sources.buckets import read_bucketed_table, write_buckets
from sitedelta.sources.logs import (
    HITS,
    VISITS,
    parse_string_columns,
    read_log,
    read_full_log,
)
from sitedelta.sources.scratch import batch_scratch
from sitedelta.sources.staging import resolve_committed_path, replacing_in
from sitedelta.sources.tables import read_table, write_table

_VISIT_COLUMNS = ("visit_id", "watch_ids", "is_new_user", "start_url", "visit_duration")


def build_clickstream(
    spark: SparkSession,
    visits: str,
    hits: str,
    goal_hits: str,
    output: str,
    buckets: int | None = None,
) -> Clickstream:
    """Replace ``<output>/clickstream`` by the join of three labelled logs, and return it.

    The table has the folders ``clients=ordinary`` and ``clients=split``. ``buckets`` is the number
    of tasks in which later jobs read the former; it defaults to the shuffle partitions.
    """
    visits_df = read_full_log(spark, VISITS, visits, (*_VISIT_COLUMNS, "export_date"))
    hits_df = read_log(spark, HITS, hits, ("watch_id", *HIT_RANKING))
    goal_hits_df = read_table(spark, goal_hits, ("watch_id", "goal_id", "version"))
    buckets = buckets or shares(spark)
    hot_keys = HotKeys.measure(hits_df.dropna(subset=["client_id"]), ["client_id"])
    kind = (
        F.when(F.isnull("client_id"), "unknown")
        .when(hot_keys.is_hot, "busy")
        .otherwise("ordinary")
    )
    joined = join_logs(parse_string_columns(visits_df, VISITS), hits_df, goal_hits_df)
    joined = joined.withColumn("kind", kind)
    order = [F.asc_nulls_last("ts"), F.asc("watch_id")]

    with batch_scratch(spark) as scratch_dir, replacing_in(
        spark, output
    ) as staging_dir:
        joined, path = (
            write_table(joined, f"{scratch_dir}/joined", "kind"),
            f"{staging_dir}/clickstream",
        )

        def write_ordinary_clients() -> None:
            df = joined.filter(F.col("kind") == "ordinary").repartition(
                buckets, "client_id"
            )
            row_number = F.row_number().over(
                Window.partitionBy(*CLIENT_KEY).orderBy(*order)
            )
            df = df.withColumn("client_hit_no", row_number.cast("long")).select(
                *COLUMNS
            )
            sort_columns = ["version", "client_hit_no"]
            write_buckets(
                df, f"{path}/clients=ordinary", buckets, ["client_id"], sort_columns
            )

        def write_split_clients() -> None:
            df = joined.filter(F.col("kind") == "unknown")
            df = df.withColumn("client_hit_no", F.lit(None).cast("long"))
            if hot_keys:
                skewed = joined.filter(F.col("kind") == "busy")
                skewed = range_partitioned_running_totals(
                    skewed, CLIENT_KEY, order, client_hit_no=F.lit(1)
                )
                df = df.unionByName(skewed)
            write_table(df.select(*COLUMNS), f"{path}/clients=split")

        run_in_parallel(spark, write_ordinary_clients, write_split_clients)
    return read_clickstream(spark, f"{output}/clickstream")


def read_clickstream(spark: SparkSession, path: str) -> Clickstream:
    """Read a saved clickstream with its bucketing preserved, in this or any later session."""
    path = resolve_committed_path(spark, path)
    ordinary = read_bucketed_table(spark, f"{path}/clients=ordinary")
    split = spark.read.schema(ordinary.schema).parquet(f"{path}/clients=split")
    return Clickstream(ordinary, split)
