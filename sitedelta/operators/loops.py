"""State elimination that shortens a Markov chain's walks and preserves absorption probabilities.

A chain is a table of ``source, target, weight``: the value of a ``target`` is the weighted mean of
the values of its sources. A self-edge represents an exit, which has the value 0.

A bot that loops over some pages a million times traps random walks there for as many steps.
Substituting a page's rows for the links to it preserves all values and saves a step, and any
resulting self-loop drops out of the mean. Each iteration eliminates an independent set of pages,
so cycles and paths shrink by a constant fraction regardless of their length or number.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.operators.skew import HotKeys
from sitedelta.sources.scratch import batch_scratch, materialize
from sitedelta.sources.tables import write_table

# A page traps walks if its exit rate is below this fraction, and a link is significant if it has at
# least this fraction of its page's maximum weight. Other pages converge quickly on their own.
_SMALL_SHARE = 1 / 8


def _is_exit() -> Column:
    return F.col("source") == F.col("target")


def _choose(rows: DataFrame, hot: dict[str, HotKeys], number: int) -> DataFrame:
    """Flag the rows of pages to eliminate as ``retires``, and the links to them as ``bypassed``.

    A page is eliminated if its hash priority, seeded by ``number``, is lower than that of all its
    neighbours. Hubs are therefore deferred until their degree is low, which limits the new rows.
    """
    page_weights = rows.groupBy("target").agg(
        F.sum("weight").alias("total"), F.max("weight").alias("top")
    )
    active_pages = page_weights.select(
        F.col("target").alias("source"), F.lit(True).alias("in_play")
    )
    is_significant = F.col("weight") >= _SMALL_SHARE * F.col("top")
    normalized = (
        hot["source"]
        .join(hot["target"].join(rows, page_weights), active_pages, "left")
        .select(
            "source",
            "target",
            (F.col("weight") / F.col("total")).alias("weight"),
            (is_significant & F.isnotnull("in_play") & ~_is_exit()).alias("carries"),
        )
    )
    priorities = (
        F.struct(F.xxhash64(endpoint, F.lit(number)), F.col(endpoint).alias("page"))
        for endpoint in hot
    )
    deferred_pages = (
        normalized.filter("carries")
        .select(F.greatest(*priorities)["page"], F.lit(True))
        .distinct()
    )
    for endpoint, hot_keys in hot.items():
        normalized = hot_keys.join(
            normalized, deferred_pages.toDF(endpoint, f"{endpoint}_waits"), "left"
        )
    is_bypassed = F.col("carries") & F.isnull("source_waits")
    return normalized.withColumns(
        {"retires": F.isnull("target_waits"), "bypassed": is_bypassed}
    )


def _substitute_bypassed_links(flagged: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the remaining pages' rows, with each bypassed link replaced by its source's rows."""
    bypassed_links = flagged.filter("bypassed").select("source", "target", "weight")
    page = F.col("page")
    substituted = (
        hot.join(
            flagged.filter("retires"), bypassed_links.toDF("target", "page", "share")
        )
        .filter(F.col("source") != page)
        .select(
            F.when(_is_exit(), page).otherwise(F.col("source")),
            page,
            F.col("weight") * F.col("share"),
        )
    )
    unchanged = flagged.filter("NOT retires AND NOT bypassed").select(
        *bypassed_links.columns
    )
    return (
        unchanged.union(substituted)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def bypass_loops(chain: DataFrame, pages: DataFrame) -> DataFrame:
    """Return an equivalent chain with shorter walks through those ``pages`` with a low exit rate.

    An eliminated page keeps the rows it had at elimination, so its value can be derived from the
    other pages. Extra columns are preserved for unaffected pages and are null for the rest.
    """
    hot = {
        endpoint: HotKeys.measure(chain, [endpoint])
        for endpoint in ("source", "target")
    }
    exit_rate = F.sum(F.when(_is_exit(), F.col("weight"))) / F.sum("weight")
    low_exit_pages = (
        chain.groupBy("target")
        .agg((exit_rate < _SMALL_SHARE).alias("sticky"))
        .filter("sticky")
    )
    with batch_scratch(chain.sparkSession) as scratch_dir:
        low_exit_pages = low_exit_pages.select("target").join(
            pages.toDF("target"), "target", "semi"
        )
        low_exit_pages = write_table(low_exit_pages, f"{scratch_dir}/sticky")
        results = [hot["target"].join(chain, low_exit_pages, "anti")]
        remaining = hot["target"].join(
            chain.select("source", "target", "weight"), low_exit_pages, "semi"
        )
        for iteration in count():
            remaining = write_table(remaining, f"{scratch_dir}/rows-{iteration}")
            if remaining.isEmpty():
                return materialize(
                    reduce(lambda acc, df: acc.unionByName(df, True), results)
                )
            flagged = write_table(
                _choose(remaining, hot, iteration), f"{scratch_dir}/marked-{iteration}"
            )
            results.append(flagged.filter("retires").select(*remaining.columns))
            remaining = _substitute_bypassed_links(flagged, hot["target"])
