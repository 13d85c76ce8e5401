"""Traffic metrics by URL, page and section."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions import measures
from sitedelta.functions.clock import hour_start
from sitedelta.functions.urls import (
    fill_missing,
    extract_host,
    is_site_url,
    strip_query_and_fragment,
    extract_section,
)
from sitedelta.operators.compare import select_versions
from sitedelta.operators.skew import top_k
from sitedelta.settings import V1_V2, Site, Versions

TOP_URLS = 200
URL_COUNTS = ("page_hits", "page_visits", "page_bounces")


def filter_site(df: DataFrame, column: str, site: Site) -> DataFrame:
    """Keep the rows whose URL in ``column`` belongs to the site."""
    return df.filter(is_site_url(F.col(column), site))


def _landing_and_exit_rows(visits: DataFrame) -> DataFrame:
    """Explode visits into landing and exit rows. Null URLs become ``unknown`` and match no site."""
    is_landing = F.col("pos") == 0
    has_start_url = F.isnotnull("start_url")
    exploded_urls = F.posexplode(F.array("start_url", "end_url")).alias("pos", "end")
    flags = {
        "landings": is_landing,
        "exits": ~is_landing,
        "page_visits": is_landing & has_start_url,
        "page_bounces": is_landing & has_start_url & measures.is_bounce(),
    }
    count_cols = (flag.cast("int").alias(name) for name, flag in flags.items())
    url = fill_missing(F.col("end")).alias("url")
    return visits.select("*", exploded_urls).select("version", url, *count_cols)


def _sum_by_url(df: DataFrame) -> DataFrame:
    return df.groupBy("version", "url").agg(*map(measures.total, df.columns[2:]))


def landing_and_exit_counts(visits: DataFrame) -> DataFrame:
    """Count the visits that start and end on each URL."""
    return _sum_by_url(_landing_and_exit_rows(visits))


def url_counts(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Aggregate visit and hit counts for every URL in either log, on any host.

    The logs are unioned and then aggregated, which outer-joins their counts in a single shuffle.
    """
    is_view = F.isnotnull("page_view_id").cast("int")
    hit_rows = hits.select(
        "version", "url", F.lit(1).alias("page_hits"), is_view.alias("views")
    )
    return _sum_by_url(
        _landing_and_exit_rows(visits).unionByName(hit_rows, allowMissingColumns=True)
    )


def site_traffic(counts_by_url: DataFrame, site: Site) -> DataFrame:
    """Return hits, landing visits, bounces and their ratios per site URL, from ``url_counts``."""
    return (
        filter_site(counts_by_url, "url", site)
        .filter(F.greatest("page_hits", "page_visits") > 0)
        .withColumns(measures.url_ratios())
        .select("url", *URL_COUNTS, "bounce_rate", "avg_pages_per_visit", "version")
    )


def url_traffic(visits: DataFrame, hits: DataFrame, site: Site) -> DataFrame:
    """Compute ``site_traffic`` directly from the logs, reading only the site's rows."""
    return site_traffic(url_counts(filter_site(visits, "start_url", site), hits), site)


def top_urls(traffic: DataFrame, top_n: int = TOP_URLS) -> DataFrame:
    """Return each version's top URLs by hits, breaking ties by ascending URL."""
    return top_k(traffic, ["version"], [F.desc("page_hits"), F.asc("url")], top_n).drop(
        "rank"
    )


def url_metrics(
    counts_by_url: DataFrame, site: Site, top_n: int = TOP_URLS
) -> DataFrame:
    """Return traffic metrics for the site's top URLs in each version, from ``url_counts``."""
    return top_urls(site_traffic(counts_by_url, site), top_n)


def hourly_url_hits(hits: DataFrame, site: Site) -> DataFrame:
    """Count hits and views per site URL and hour."""
    return (
        filter_site(hits.dropna(subset=["ts"]), "url", site)
        .groupBy("version", hour_start(F.col("ts")).alias("hour_start"), "url")
        .agg(F.count("*").alias("page_hits"), measures.views())
    )


def page_churn(hits: DataFrame, site: Site, versions: Versions = V1_V2) -> DataFrame:
    """Find site pages with hits in only one version, and their share of that version's hits."""
    site_hits = filter_site(select_versions(hits, versions), "url", site)
    is_base = F.col("version") == versions.base
    count_exprs = F.count_if(is_base).alias("before"), F.count_if(~is_base).alias(
        "after"
    )
    pages = site_hits.groupBy(strip_query_and_fragment(F.col("url")).alias("page")).agg(
        *count_exprs, F.count_distinct("client_id").alias("unique_clients")
    )
    is_removed = F.col("after") == 0
    page_hits = F.col("before") + F.col("after")
    version_hits = F.when(is_removed, F.col("site.before")).otherwise(
        F.col("site.after")
    )
    return (
        pages.filter(F.least("before", "after") == 0)
        .withColumn("site", site_hits.agg(F.struct(*count_exprs)).scalar())
        .select(
            "page",
            F.when(is_removed, "removed").otherwise("added").alias("status"),
            page_hits.alias("page_hits"),
            "unique_clients",
            measures.percent(page_hits, version_hits).alias("hit_share"),
        )
    )


def section_rollup(hits: DataFrame) -> DataFrame:
    """Count hits, views and exact unique users by host and section, with host/version subtotals."""
    keys = ["version", "host", "section"]
    totals = (
        hits.withColumns(
            {
                "host": extract_host(F.col("url")),
                "section": extract_section(F.col("url")),
            }
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(measures.total_hits(), measures.views(), measures.unique_users())
    )
    grain = (
        F.when(F.col("host").isNull(), "version")
        .when(F.col("section").isNull(), "host")
        .otherwise("section")
    )
    return totals.select(grain.alias("grain"), "*")


def exit_rates(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute views, landings, exits and exits per 100 views for every page on any host."""

    def select_page_counts(
        df: DataFrame, url_col: str, count_expr: Column
    ) -> DataFrame:
        return df.select(
            "version",
            strip_query_and_fragment(fill_missing(F.col(url_col))).alias("page"),
            count_expr,
        )

    is_view = F.col("page_view_id").isNotNull().cast("int")
    return (
        select_page_counts(hits, "url", is_view.alias("views"))
        .unionByName(
            select_page_counts(visits, "start_url", F.lit(1).alias("landings")), True
        )
        .unionByName(
            select_page_counts(visits, "end_url", F.lit(1).alias("exits")), True
        )
        .groupBy("version", "page")
        .agg(*map(measures.total, ("views", "landings", "exits")))
        .withColumn("exit_rate", F.try_divide("exits", "views") * 100)
    )
