"""Site navigation metrics computed from raw hits."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitedelta.functions.clock import to_calendar_date, interval_to_seconds, seconds
from sitedelta.functions.measures import is_bounce, total
from sitedelta.functions.urls import is_web_url, strip_query_and_fragment
from sitedelta.operators.holdout import HOLDOUT_DAYS, mark_holdout
from sitedelta.operators.skew import HotKeys, salted_join, top_k, with_successor
from sitedelta.operators.visits import list_key, explode_hit_list, has_listed_goal
from sitedelta.settings import SESSION_TIMEOUT_SEC
from sitedelta.sources.scratch import materialize

# The version comes last because sorting is fastest with a high-cardinality leading column.
_CLIENT_KEY = ["client_id", "version"]
_PAGE_KEY = ["page", "version"]
_HIT_ORDER = ["ts", "watch_id", "url"]


class Funnel(NamedTuple):
    """The URL prefixes of a three-step funnel."""

    first: str
    second: str
    third: str


def _filter_valid_web_hits(hits: DataFrame) -> DataFrame:
    return hits.dropna(subset=[*_CLIENT_KEY, *_HIT_ORDER]).filter(
        is_web_url(F.col("url"))
    )


def page_steps(hits: DataFrame, timeout_sec: int = SESSION_TIMEOUT_SEC) -> DataFrame:
    """Return each distinct web hit of a known client as ``version, ts, page, next_page, stay``.

    A hit starts a transition if the client's next hit follows within the timeout; otherwise
    ``next_page`` and the dwell time interval ``stay`` are null.
    """
    with_next = with_successor(
        _filter_valid_web_hits(hits),
        _CLIENT_KEY,
        _HIT_ORDER,
        HotKeys.measure(hits, _CLIENT_KEY),
    )
    gap = F.col("next.ts") - F.col("ts")
    is_transition = gap <= seconds(timeout_sec)
    return with_next.select(
        "version",
        "ts",
        strip_query_and_fragment(F.col("url")).alias("page"),
        F.when(is_transition, strip_query_and_fragment(F.col("next.url"))).alias(
            "next_page"
        ),
        F.when(is_transition, gap).alias("stay"),
    )


def count_moves(steps: DataFrame) -> DataFrame:
    """Count the transitions (``moves``) for each page pair in the output of ``page_steps``."""
    transitions = (
        steps.dropna(subset=["next_page"])
        .groupBy("version", "page", "next_page")
        .count()
    )
    return transitions.toDF("version", "from_page", "to_page", "moves")


def page_transitions(hits: DataFrame) -> DataFrame:
    """Return each page pair's transition count and its share of the source page's total."""
    transitions = materialize(count_moves(page_steps(hits)))
    source_key = ["from_page", "version"]
    outgoing = transitions.groupBy(*source_key).agg(F.sum("moves").alias("outgoing"))
    share = F.col("moves") / F.col("outgoing")
    return salted_join(transitions, outgoing, source_key).select(
        *transitions.columns, share.alias("move_share")
    )


def _running_count(*partition_cols: str, by: str) -> Column:
    return F.sum("stays").over(Window.partitionBy(*partition_cols).orderBy(by))


def time_on_page(hits: DataFrame) -> DataFrame:
    """Compute the mean and exact median dwell time for each page, in seconds.

    Dwell times are bucketed by whole second, which the timeout limits to 1,801 buckets, and the
    two middle values are located in that histogram. This avoids sending all dwell times of a
    high-traffic page to one task.
    """
    dwell_time = F.col("stay")
    dwell_count = F.col("stays")
    steps = page_steps(hits).withColumns(
        {"second": dwell_time.cast("long"), "stay": interval_to_seconds(dwell_time)}
    )
    histogram = steps.groupBy(*_PAGE_KEY, "second").agg(
        F.count("*").alias("page_hits"),
        F.count(dwell_time).alias("stays"),
        F.sum(dwell_time).alias("spent"),
        F.when(F.min(dwell_time) == F.max(dwell_time), F.min(dwell_time)).alias(
            "only_length"
        ),
    )
    running_count = F.col("so_far")
    total_count = F.col("size")

    def find_bucket(rank: Column) -> Column:
        bucket = F.struct(
            "second", (rank - running_count + dwell_count).alias("rank"), "only_length"
        )
        return F.min(F.when((running_count >= rank) & (dwell_count > 0), bucket))

    median_buckets = F.array(
        find_bucket(F.ceil(total_count / 2)), find_bucket(F.floor(total_count / 2) + 1)
    )
    page_stats = materialize(
        histogram.withColumn(
            "size", F.sum(dwell_count).over(Window.partitionBy(*_PAGE_KEY))
        )
        .withColumn("so_far", _running_count(*_PAGE_KEY, by="second"))
        .groupBy(*_PAGE_KEY)
        .agg(
            total("page_hits"),
            total("stays"),
            total("spent"),
            median_buckets.alias("middles"),
        )
    )
    return _with_median_dwell_bounds(page_stats, steps).select(
        "version",
        "page",
        "page_hits",
        "stays",
        F.try_divide("spent", "stays").alias("time_on_page_avg"),
        ((F.col("lower") + F.col("upper")) / 2).alias("time_on_page_median"),
    )


def _with_median_dwell_bounds(page_stats: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the ``lower`` and ``upper`` medians. Only sub-second timestamps need a second pass."""
    bounds = ["lower", "upper"]
    known_bounds = {
        bound: F.col("middles")[pos]["only_length"] for pos, bound in enumerate(bounds)
    }
    median_buckets = page_stats.select(*_PAGE_KEY, F.posexplode("middles")).select(
        *_PAGE_KEY, "pos", "col.*"
    )
    unresolved = median_buckets.filter(F.isnotnull("second") & F.isnull("only_length"))
    if unresolved.isEmpty():
        return page_stats.withColumns(known_bounds)
    resolved = (
        steps.groupBy(*_PAGE_KEY, "second", "stay")
        .agg(F.count("*").alias("stays"))
        .join(unresolved, [*_PAGE_KEY, "second"])
        .withColumn("so_far", _running_count(*_PAGE_KEY, "pos", by="stay"))
        .filter(F.col("so_far") >= F.col("rank"))
        .groupBy(*_PAGE_KEY)
        .pivot("pos", [0, 1])
        .min("stay")
        .toDF(*_PAGE_KEY, *bounds)
    )
    merged_bounds = {bound: F.coalesce(bound, known_bounds[bound]) for bound in bounds}
    return page_stats.join(resolved, _PAGE_KEY, "left").withColumns(merged_bounds)


def likely_next_pages(
    hits: DataFrame, k: int = 3, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each page's ``k`` most frequent next pages, excluding each version's holdout days."""
    hit_date = to_calendar_date(F.col("ts"))
    steps = mark_holdout(
        page_steps(hits), hit_date, holdout_days, calendar=_filter_valid_web_hits(hits)
    )
    transitions = count_moves(steps.filter(~F.col("held_out")))
    source_key = ["version", "from_page"]
    ranked = top_k(transitions, source_key, [F.desc("moves"), F.asc("to_page")], k)
    next_page_cols = [
        F.max(F.when(F.col("rank") == rank, F.col("to_page"))).alias(f"next_{rank}")
        for rank in range(1, k + 1)
    ]
    return ranked.groupBy(*source_key).agg(*next_page_cols)


def _drop_consecutive_duplicates(pages: Column) -> Column:
    return F.filter(pages, lambda page, i: ~page.eqNullSafe(F.get(pages, i - 1)))


def hit_pages(hits: DataFrame) -> DataFrame:
    """Map each hit id (``digits``) and version to the ``page`` of the hit's minimum web URL."""
    return (
        hits.filter(is_web_url(F.col("url")))
        .groupBy(F.col("watch_id").cast("string").alias("digits"), "version")
        .agg(strip_query_and_fragment(F.min("url")).alias("page"))
    )


def visit_routes(visits: DataFrame, hits: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the page ``route``, ``visits`` count and extra aggregates of each distinct hit list.

    Identical lists are resolved once. A route is collected from the ids of one list, so it is never
    longer than its source row. Consecutive duplicate pages are collapsed, and lists with no
    matching pages are dropped.
    """
    aggs = {"visits": F.count("*")} | extra_aggs
    hit_lists = visits.groupBy("version", "watch_ids").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    group_cols = ["list_key", "version", *aggs]
    exploded = hit_lists.select("*", list_key()).select(*group_cols, explode_hit_list())
    hot = HotKeys.measure(
        visits.select("version", explode_hit_list()), ["digits", "version"]
    )
    ordered_pages = F.sort_array(F.collect_list(F.struct("pos", "page")))["page"]
    with_pages = hot.join(exploded, hit_pages(hits))
    page_lists = with_pages.groupBy(*group_cols).agg(ordered_pages.alias("pages"))
    return page_lists.select(
        "version", _drop_consecutive_duplicates(F.col("pages")).alias("route"), *aggs
    )


def page_snapshot(visits: DataFrame, hits: DataFrame, search_page: str) -> DataFrame:
    """Compute page metrics from visit routes, with one row per page and version."""
    route = F.col("route")
    page = F.col("page")
    weight = F.col("visits")
    extra_aggs = {
        "converted": F.count_if(has_listed_goal()),
        "bounced": F.count_if(is_bounce()),
    }
    backtracks = F.filter(
        route, lambda _, i: F.get(route, i - 1) == F.get(route, i + 1)
    )
    routes = visit_routes(visits, hits, **extra_aggs).withColumns(
        {
            "seen": F.array_distinct(route),
            "turns": backtracks,
            "length": F.size(route),
            "searched": F.array_contains(route, search_page),
        }
    )
    # Explode each route into one row per distinct page, followed by one row per backtrack.
    exploded = routes.select(
        "*", F.posexplode(F.concat("seen", "turns")).alias("pos", "page")
    )
    is_backtrack = F.col("pos") >= F.size("seen")
    is_landing = F.col("pos") == 0

    def sum_if(condition: Column, value: Column = weight) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    sessions = sum_if(~is_backtrack)
    metrics = {
        "sessions": sessions,
        "bounce_rate": F.try_divide(
            sum_if(is_landing, F.col("bounced")), sum_if(is_landing)
        ),
        "exit_rate": sum_if(~is_backtrack & (page == F.element_at(route, -1)))
        / sessions,
        "pages_per_session": sum_if(~is_backtrack, weight * F.col("length")) / sessions,
        "search_usage_pct": sum_if(~is_backtrack & F.col("searched")) / sessions,
        "conversions": sum_if(~is_backtrack, F.col("converted")),
        "back_button_clicks": sum_if(is_backtrack),
    }
    page_metrics = exploded.groupBy(*_PAGE_KEY).agg(
        *(value.alias(name) for name, value in metrics.items())
    )
    avg_dwell_time = F.avg(interval_to_seconds(F.col("stay"))).alias("time_on_page_avg")
    snapshot = page_metrics.join(
        page_steps(hits).groupBy(*_PAGE_KEY).agg(avg_dwell_time), _PAGE_KEY, "left"
    )
    return snapshot.select(
        "version", "page", "sessions", "time_on_page_avg", *list(metrics)[1:]
    )


def top_paths(visits: DataFrame, hits: DataFrame, k: int = 100) -> DataFrame:
    """Return each version's ``k`` most common full routes, based on the visits' hit lists."""
    routes = (
        visit_routes(visits, hits)
        .groupBy("version", "route")
        .agg(F.sum("visits").alias("total_visits"))
        .select(
            "version",
            F.array_join("route", " > ").alias("path"),
            F.array_size("route").alias("path_length"),
            "total_visits",
        )
    )
    order = [F.desc("total_visits"), F.asc("path"), F.asc("path_length")]
    ranked = top_k(routes, ["version"], order, k, rank="path_rank")
    return ranked.select("version", "path_rank", "path", "path_length", "total_visits")


def funnel_progress(hits: DataFrame, funnel: Funnel) -> DataFrame:
    """Count the journeys (a client's calendar day) completing one, two and three steps in order.

    A journey completes the funnel if any second step falls between its earliest first step and its
    latest third step. This takes two aggregations and a join, and avoids sorting the journeys.
    """
    is_step_1, is_step_2, is_step_3 = (
        F.col("url").startswith(prefix) for prefix in funnel
    )
    journey_key = [*_CLIENT_KEY, "day"]
    event_order = F.col("moment")
    events = hits.dropna(subset=["client_id", "ts"]).withColumns(
        {"day": to_calendar_date(F.col("ts")), "moment": F.struct("ts", "watch_id")}
    )
    started = materialize(
        events.filter(is_step_1 | is_step_3)
        .groupBy(*journey_key)
        .agg(
            F.min(F.when(is_step_1, event_order)).alias("start"),
            F.max(F.when(is_step_3, event_order)).alias("end"),
        )
        .filter(F.col("start").isNotNull())
    )
    continued = (
        salted_join(
            events.filter(is_step_2).select(*journey_key, "moment").distinct(),
            started,
            journey_key,
        )
        .filter(event_order > F.col("start"))
        .groupBy(*journey_key)
        .agg(F.bool_or(event_order < F.col("end")).alias("finished"))
    )
    step_counts = (
        hits.select("version")
        .distinct()
        .unionByName(started.select("version", F.lit(True).alias("started")), True)
        .unionByName(
            continued.select("version", F.lit(True).alias("continued"), "finished"),
            True,
        )
        .groupBy("version")
        .agg(
            F.array(*map(F.count_if, ("started", "continued", "finished"))).alias(
                "counts"
            )
        )
    )
    step_rate = F.try_divide("journeys", F.get("counts", F.col("pos") - 1)) * 100
    return step_counts.select(
        "*", F.posexplode("counts").alias("pos", "journeys")
    ).select(
        "version",
        (F.col("pos") + 1).alias("step"),
        "journeys",
        step_rate.alias("step_rate"),
    )
