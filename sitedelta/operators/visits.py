"""Parse, explode and validate the hit and goal lists of visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions.ids import ID_TYPE, id_digits, list_fault, list_length

LIST_COLUMNS = ("watch_ids", "goal_ids")


def with_hits_count(visits: DataFrame) -> DataFrame:
    """Add ``hits_count``: the length of the hit list, or null if it is not a JSON array."""
    return visits.withColumn("hits_count", list_length(F.col("watch_ids")))


def with_goal_ids(visits: DataFrame) -> DataFrame:
    """Add ``goals``: the goal ids in list order, keeping duplicates; invalid ids become null."""
    return visits.withColumn(
        "goals", id_digits(F.col("goal_ids")).cast(f"array<{ID_TYPE}>")
    )


def _explode_elements(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    # With an inner explode, Spark would parse each list again to filter out the empty ones.
    elements = df.select("*", F.posexplode_outer(array_col).alias("pos", element_col))
    return elements.filter(F.col("pos").isNotNull()).drop(array_col)


def has_listed_goal() -> Column:
    """Check whether the goal list is a non-empty JSON array, even of invalid ids. Never null."""
    return F.coalesce(list_length(F.col("goal_ids")) > 0, F.lit(False))


def _prefilter_goal_visits(visits: DataFrame) -> DataFrame:
    """Drop visits whose goal list is null or ``[]``, a common case, to avoid parsing them."""
    return visits.filter(F.col("goal_ids") != "[]")


def visits_with_goal(visits: DataFrame) -> DataFrame:
    """Return the visits with a non-empty goal list."""
    return _prefilter_goal_visits(visits).filter(has_listed_goal())


def explode_goals(visits: DataFrame) -> DataFrame:
    """Return one row per goal occurrence, so a goal listed twice counts twice."""
    return _explode_elements(
        with_goal_ids(_prefilter_goal_visits(visits)), "goals", "goal_id"
    ).drop("pos")


def explode_hit_list() -> Column:
    """Explode the hit list into a zero-based ``pos`` and ``digits`` (null for an invalid id)."""
    return F.posexplode(id_digits(F.col("watch_ids"), within_64_bits=False)).alias(
        "pos", "digits"
    )


def list_key() -> Column:
    """Hash the hit list into a compact key for regrouping its exploded elements."""
    return F.unhex(F.md5("watch_ids")).alias("list_key")


def _unpivot_lists(visits: DataFrame) -> DataFrame:
    return visits.unpivot(
        ["version", "visit_id"], list(LIST_COLUMNS), "list_name", "raw_text"
    )


def explode_list_elements(visits: DataFrame) -> DataFrame:
    """Explode the hit and goal lists of each visit row into one typed row per element."""
    lists = _unpivot_lists(visits).withColumn("ids", id_digits(F.col("raw_text")))
    return _explode_elements(
        lists.withColumn("list_length", F.array_size("ids")), "ids", "digits"
    ).select(
        "version",
        "visit_id",
        "list_name",
        (F.col("pos") + 1).alias("element_no"),
        "list_length",
        F.col("digits").cast(ID_TYPE).alias("element_id"),
    )


def find_invalid_lists(visits: DataFrame) -> DataFrame:
    """Return one row per invalid list, with the reason and the raw text."""
    lists = _unpivot_lists(visits).withColumn("reason", list_fault(F.col("raw_text")))
    invalid_lists = lists.filter(F.col("reason").isNotNull())
    return invalid_lists.select(
        "version", "visit_id", "list_name", "reason", "raw_text"
    )


def has_invalid_list(strict: bool = False) -> Column:
    """Check whether either list is invalid. With ``strict``, a non-array value fails the job."""
    errors = F.concat_ws(",", *[list_fault(F.col(name)) for name in LIST_COLUMNS])
    if not strict:
        return errors != ""
    message = F.format_string(
        "A list of visit %s is not a JSON array", F.col("visit_id")
    )
    return F.when(errors.contains("not_an_array"), F.raise_error(message)).otherwise(
        errors != ""
    )


def reconcile_hits(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Find hit ids missing from the hit log (``not_logged``) or from visits (``not_listed``).

    The logs are unioned and aggregated instead of joined, so partial aggregation deduplicates ids
    before the shuffle.
    """
    listed_ids = visits.select(
        F.explode(id_digits(F.col("watch_ids"))).alias("digits"),
        "version",
        "export_date",
        "visit_id",
        F.lit(False).alias("logged"),
    ).filter(F.col("digits").isNotNull())
    logged_ids = hits.select(
        F.col("watch_id").cast("string").alias("digits"),
        "version",
        "export_date",
        F.lit(True).alias("logged"),
    )
    all_ids = (
        listed_ids.unionByName(logged_ids, allowMissingColumns=True)
        .groupBy("digits", "version")
        .agg(
            F.max("logged").alias("logged"),
            F.min("visit_id").alias("visit_id"),
            F.min("export_date").alias("first_export"),
        )
    )
    return all_ids.filter(~F.col("logged") | F.col("visit_id").isNull()).select(
        "version",
        F.col("digits").cast(ID_TYPE).alias("watch_id"),
        F.when(F.col("logged"), "not_listed").otherwise("not_logged").alias("problem"),
        "visit_id",
        "first_export",
    )
