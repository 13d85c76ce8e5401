"""Build a clickstream of hits enriched with visits and goals, and analyse its navigation paths."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitedelta.functions.clock import interval_to_seconds, seconds
from sitedelta.functions.ids import ID_TYPE
from sitedelta.functions.urls import fill_missing, is_web_url, strip_query_and_fragment
from sitedelta.operators.deliveries import VISIT_KEY, visit_dedup_order, hit_dedup_order
from sitedelta.operators.skew import top_k
from sitedelta.operators.visits import explode_hit_list
from sitedelta.settings import SESSION_TIMEOUT_SEC

CLIENT_KEY = ["client_id", "version"]
COLUMNS = (
    "version",
    "watch_id",
    "client_id",
    "ts",
    "url",
    "client_hit_no",
    "visit_id",
    "step_no",
    "is_new_user",
    "start_url",
    "goal_list",
)
STRETCH_HITS = 100_000

_HIT_KEY = ["digits", "version"]


def join_logs(visits: DataFrame, hits: DataFrame, goal_hits: DataFrame) -> DataFrame:
    """Join each hit's earliest record to its goals and the lowest-id current visit that lists it.

    Every log is first reduced to one row per hit, before and after a shuffle on the join key. The
    joins then need no extra shuffle, and duplicate ids cannot skew them.
    """
    hit_id = F.col("watch_id").cast("string").alias("digits")
    deduped_hits = top_k(
        hits.withColumn("digits", hit_id), _HIT_KEY, hit_dedup_order(), 1
    )
    latest_visits = top_k(visits, VISIT_KEY, visit_dedup_order(visits.columns), 1)
    visit_hits = latest_visits.select(
        *VISIT_KEY, "is_new_user", "start_url", explode_hit_list()
    )
    hit_positions = top_k(
        visit_hits.dropna(subset=["digits"]),
        _HIT_KEY,
        [F.asc("visit_id"), F.asc("pos")],
        1,
    )
    goal_list = F.array_join(
        F.sort_array(F.collect_set("goal_id")).cast("array<string>"), ","
    )
    goals = goal_hits.groupBy(hit_id, "version").agg(goal_list.alias("goal_list"))
    return (
        deduped_hits.select(*_HIT_KEY, "watch_id", "client_id", "ts", "url")
        .join(hit_positions.withColumn("step_no", F.col("pos") + 1), _HIT_KEY, "left")
        .join(goals, _HIT_KEY, "left")
        .fillna("", ["goal_list"])
        .select(*(name for name in COLUMNS if name != "client_hit_no"))
    )


@dataclass(frozen=True)
class Clickstream:
    """A clickstream stored in two parts to isolate skewed clients.

    ``ordinary`` is bucketed and sorted by client, version and ``client_hit_no``, so windows and
    aggregations by client need neither a shuffle nor a sort. ``split`` holds, in sorted runs, the
    hits with a null client id and those of skewed clients with too many hits for one task.
    """

    ordinary: DataFrame
    split: DataFrame

    @property
    def rows(self) -> DataFrame:
        """All hits from both parts."""
        return self.ordinary.union(self.split)

    def with_previous(self, condition: Column, *columns: Column | str) -> DataFrame:
        """Add ``previous``: the columns of the client's latest prior hit matching ``condition``.

        It is null if there is no such hit or no client id. Skewed clients are processed in chunks,
        with the last matching hit carried forward from earlier chunks.
        """
        matching_hit = F.when(condition, F.struct("client_hit_no", *columns))

        def lag_ignore_nulls(value: Column, order_by: str, *keys: str) -> Column:
            window = Window.partitionBy(*CLIENT_KEY, *keys).orderBy(order_by)
            return F.last(value, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        ordinary = self.ordinary.withColumn(
            "previous", lag_ignore_nulls(matching_hit, "client_hit_no")
        )
        skewed = self.split.dropna(subset=["client_id"])
        skewed = skewed.withColumn(
            "stretch", F.floor(F.col("client_hit_no") / STRETCH_HITS)
        )
        carryover = skewed.groupBy(*CLIENT_KEY, "stretch").agg(
            F.max(matching_hit).alias("handed")
        )
        carryover = carryover.withColumn(
            "handed", lag_ignore_nulls(F.col("handed"), "stretch")
        )
        previous = F.coalesce(
            lag_ignore_nulls(matching_hit, "client_hit_no", "stretch"), "handed"
        )
        skewed = skewed.join(carryover, [*CLIENT_KEY, "stretch"]).withColumn(
            "previous", previous
        )
        client_hits = ordinary.union(skewed.select(ordinary.columns))
        return client_hits.unionByName(
            self.split.filter(F.isnull("client_id")), allowMissingColumns=True
        )


def _with_last_page(clicks: Clickstream, timeout_sec: int) -> DataFrame:
    """Add ``gap``, the seconds since the client's last page, and ``last_page`` unless timed out."""
    url = F.col("url")
    lagged_hits = clicks.with_previous(
        is_web_url(url), strip_query_and_fragment(url).alias("page"), "ts", "visit_id"
    )
    gap = F.col("ts") - F.col("previous.ts")
    last_page = F.when(gap <= seconds(timeout_sec), F.col("previous.page"))
    return lagged_hits.withColumns(
        {"gap": interval_to_seconds(gap), "last_page": last_page}
    )


def page_moves(
    clicks: Clickstream, timeout_sec: int = SESSION_TIMEOUT_SEC
) -> DataFrame:
    """Count transitions per page pair: in total, by new users, within a visit and to a goal hit."""
    transitions = _with_last_page(clicks, timeout_sec).dropna(subset=["last_page"])
    page_pair = F.col("last_page").alias("from_page"), strip_query_and_fragment(
        F.col("url")
    ).alias("to_page")
    return (
        transitions.filter(is_web_url(F.col("url")))
        .groupBy("version", *page_pair)
        .agg(
            F.count("*").alias("moves"),
            F.count_if(F.col("is_new_user") == 1).alias("new_user_moves"),
            F.count_if(F.col("visit_id") == F.col("previous.visit_id")).alias(
                "in_visit_moves"
            ),
            F.count_if(F.col("goal_list") != "").alias("goal_moves"),
            F.avg("gap").alias("avg_seconds"),
        )
    )


def pages_before_goals(
    clicks: Clickstream, timeout_sec: int = SESSION_TIMEOUT_SEC
) -> DataFrame:
    """Return each goal's completion count and mean elapsed seconds by preceding page.

    The page is ``unknown`` if the client viewed none within the timeout before the goal hit.
    """
    goal_id = F.explode(F.split("goal_list", ",").cast(f"array<{ID_TYPE}>"))
    return (
        _with_last_page(clicks, timeout_sec)
        .filter(F.col("goal_list") != "")
        .withColumn("goal_id", goal_id)
        .groupBy("version", "goal_id", fill_missing(F.col("last_page")).alias("page"))
        .agg(
            F.count("*").alias("reaches"),
            F.avg(F.when(F.isnotnull("last_page"), F.col("gap"))).alias("avg_seconds"),
        )
    )
