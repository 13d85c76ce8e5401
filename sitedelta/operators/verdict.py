"""Score which version gives the better user experience, based on the findings for all pages.

Every metric is a signal or the denominator of one. Only signals with a clear preferred direction
are scored; the others are reported as neutral, since more time on page or more clicks may mean
interest or confusion. Each significant finding contributes its direction, weighted by the page's
sessions, so high-traffic pages count for more and no single extreme ratio can dominate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions.changes import symmetric_change
from sitedelta.functions.measures import percent, safe_ratio, to_double, total
from sitedelta.operators.compare import pair_versions
from sitedelta.settings import SIGNIFICANT_PERCENT, V1_V2, Versions


class Signal(NamedTuple):
    """A metric, optionally divided by ``per``. Negative weights mean lower is better; 0 is neutral."""

    name: str
    weight: int
    measure: str
    per: str | None = None

    def value(self) -> Column:
        """Return the signal's value for a snapshot row."""
        return to_double(
            F.try_divide(self.measure, self.per) if self.per else F.col(self.measure)
        )


SIGNALS = (
    Signal("conversion_rate", 3, "conversions", per="sessions"),
    Signal("funnel_completion", 2, "funnel_step_3", per="funnel_step_1"),
    Signal("funnel_entry", 1, "funnel_step_1", per="sessions"),
    Signal("funnel_progress", 1, "funnel_step_2", per="funnel_step_1"),
    Signal("bounce_rate", -2, "bounce_rate"),
    Signal("exit_rate", -1, "exit_rate"),
    *(Signal(f"scroll_{depth}", 1, f"scroll_{depth}") for depth in (25, 50, 75, 100)),
    Signal("back_click_rate", -1, "back_button_clicks", per="sessions"),
    Signal("time_to_first_click", -1, "time_to_first_click"),
    Signal("form_abandonment", -1, "form_abandoned", per="form_started"),
    Signal("field_error_rate", -1, "field_errors", per="field_focuses"),
    Signal("time_to_complete_form", -1, "time_to_complete_form"),
    Signal("sessions", 0, "sessions"),
    Signal("click_rate", 0, "clicks", per="sessions"),
    Signal("search_usage_pct", 0, "search_usage_pct"),
    Signal("pages_per_session", 0, "pages_per_session"),
    Signal("time_on_page_avg", 0, "time_on_page_avg"),
)


def build_scorecard(
    snapshots: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Count each signal's significantly changed pages as better, worse or ``neutral``.

    ``net_share`` is the percentage of sessions on pages that improved, minus that on pages that
    regressed. Changes are relative to the smaller value, so swapping the versions only swaps
    better and worse. Signals whose columns are missing from the table are skipped.
    """
    signals = [s for s in signals if {s.measure, s.per} <= {None, *snapshots.columns}]
    pages = snapshots.select(
        "page",
        "version",
        F.greatest("sessions", F.lit(0)).cast("double").alias("sessions"),
        F.array(*[signal.value() for signal in signals]).alias("values"),
    )
    names = F.lit([s.name for s in signals])
    weights = F.lit([s.weight for s in signals])
    exploded_signals = F.inline(F.arrays_zip(names, weights, "a.values", "b.values"))
    metrics_struct = F.struct("sessions", "values")
    page_signals = pair_versions(
        pages, ["page"], metrics_struct, versions, allow_copies=True
    ).select(
        (F.col("a.sessions") + F.col("b.sessions")).alias("sessions"),
        exploded_signals.alias("signal", "weight", "before", "after"),
    )
    change = symmetric_change(F.col("before"), F.col("after"))
    direction = (
        F.when(change > threshold, 1)
        .when(change < -threshold, -1)
        .when(change.isNotNull(), 0)
    )
    return (
        page_signals.withColumn("move", direction)
        .filter(F.col("move").isNotNull())
        .withColumn("vote", F.col("move") * F.signum("weight").cast("int"))
        .groupBy("signal", F.abs("weight").alias("weight"))
        .agg(
            F.count("*").alias("compared_pages"),
            F.count_if(F.col("vote") > 0).alias("better_pages"),
            F.count_if(F.col("vote") < 0).alias("worse_pages"),
            F.count_if((F.col("vote") == 0) & (F.col("move") != 0)).alias(
                "neutral_pages"
            ),
            percent(F.sum(F.col("vote") * F.col("sessions")), F.sum("sessions")).alias(
                "net_share"
            ),
        )
    )


def pick_winner(scorecard: DataFrame, versions: Versions = V1_V2) -> DataFrame:
    """Return one row: the winning version or ``tie``, the weighted mean net share and the reason."""
    contribution = F.col("weight") * F.col("net_share")
    description = F.format_string(
        "%s (better on %d pages, worse on %d)", "signal", "better_pages", "worse_pages"
    )

    def format_top_signals(direction: int) -> Column:
        ranked = F.struct(
            (contribution * -direction).alias("rank"), description.alias("text")
        )
        descriptions = F.sort_array(
            F.collect_list(F.when(contribution * direction > 0, ranked))
        )["text"]
        return F.nullif(F.array_join(F.slice(descriptions, 1, 3), ", "), F.lit(""))

    summary = scorecard.agg(
        F.round(safe_ratio(F.sum(contribution), F.sum("weight")), 6).alias("score"),
        total("better_pages").alias("better_findings"),
        total("worse_pages").alias("worse_findings"),
        total("neutral_pages").alias("neutral_findings"),
        format_top_signals(1).alias("gains"),
        format_top_signals(-1).alias("losses"),
    )
    score = F.col("score")
    winner = F.when(score > 0, versions.other).when(score < 0, versions.base)
    reason = F.concat_ws(
        " ",
        F.format_string(
            "%s gives the better experience.", F.coalesce(winner, F.lit("Neither"))
        ),
        F.concat(F.lit(f"{versions.other} gains most in "), "gains", F.lit(".")),
        F.concat(F.lit(f"{versions.other} loses most in "), "losses", F.lit(".")),
    )
    return summary.select(
        F.coalesce(winner, F.lit("tie")).alias("winning_version"),
        "score",
        "better_findings",
        "worse_findings",
        "neutral_findings",
        reason.alias("reason"),
    )
