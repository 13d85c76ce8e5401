"""Detection of restated metrics between two published snapshots of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.operators.compare import numeric_metrics

TOLERANCE = 1e-9


def diff_metrics(
    old_df: DataFrame, new_df: DataFrame, key: str | None, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``version, subject, metric, old_value, new_value, status`` for both tables' metrics.

    The subject is ``key`` cast to a string, or ``site`` for a table with one row per version. A
    value is ``added`` or ``removed`` along with its row, and otherwise ``kept`` or ``restated``. A
    numeric column present in only one table is treated as null in the other.
    """
    metrics = list(
        dict.fromkeys(numeric_metrics(old_df, [key]) + numeric_metrics(new_df, [key]))
    )
    subject = (F.col(key).cast("string") if key else F.lit("site")).alias("subject")

    def build_metric_array(df: DataFrame) -> Column:
        values = (
            F.col(name) if name in df.columns else F.lit(None) for name in metrics
        )
        return F.array(*(value.cast("double") for value in values))

    old_value = F.col("old_value")
    new_value = F.col("new_value")
    status = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(
            old_value.eqNullSafe(new_value)
            | (F.abs(new_value - old_value) <= tolerance),
            "kept",
        )
        .otherwise("restated")
    )
    old_metrics = old_df.select(
        "version", subject, build_metric_array(old_df).alias("old")
    )
    new_metrics = new_df.select(
        "version", subject, build_metric_array(new_df).alias("new")
    )
    return (
        old_metrics.join(new_metrics, ["version", "subject"], "full")
        .select("*", F.posexplode(F.lit(metrics)).alias("pos", "metric"))
        .withColumns({f"{side}_value": F.get(side, "pos") for side in ("old", "new")})
        .select(
            "version", "subject", "metric", old_value, new_value, status.alias("status")
        )
    )
