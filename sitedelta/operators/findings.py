"""Parse saved reports into findings, classify their severity and check their consistency.

Reports come from a language model, so any field may be missing or of the wrong type. They are
parsed as variants and validated per field: an invalid field becomes null without affecting others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions import json_text
from sitedelta.functions.changes import (
    change_magnitude,
    change_sign,
    metric_change,
    severity,
)
from sitedelta.functions.display import format_change, format_value, metric_label

# The report schema: each finding and goal field, mapped to the parser for its type.
FINDING_FIELDS = {
    "page": json_text.text_field,
    "metric": json_text.text_field,
    "unit": json_text.text_field,
    "version_a": json_text.number_field,
    "version_b": json_text.number_field,
    "relative_change": json_text.number_field,
    "insight": json_text.text_field,
    "solution": json_text.text_field,
}
GOAL_FIELDS = {"goal_id": json_text.text_field, "goal_name": json_text.text_field}


def _parse_with_duplicate_keys(text: Column, array_path: tuple[str, ...]) -> Column:
    """Parse an object's known fields into a variant; ``array_path`` names its nested arrays.

    JSON allows duplicate keys but variants do not, so those rare documents use this slower
    fallback.
    """
    schema = [f"{name} variant" for name in FINDING_FIELDS | GOAL_FIELDS]
    schema += [f"{name} array<string>" for name in array_path[:1]]
    fields = F.from_json(text, ", ".join(schema))
    if array_path:
        # Blank string values first: read as text, a string containing JSON looks like an object.
        blanked_items = F.from_json(json_text.blank_string_values(text), schema[-1])[
            array_path[0]
        ]
        objects = F.zip_with(
            fields[array_path[0]],
            blanked_items,
            lambda item, blanked: F.when(blanked != "", item),
        )
        items = F.transform(
            objects, lambda item: _parse_with_duplicate_keys(item, array_path[1:])
        )
        fields = fields.withField(array_path[0], items)
    return F.when(json_text.is_json_object(text), F.to_variant_object(fields))


def parse_report(text: Column) -> Column:
    """Return the elements of the ``analysis`` array as variants, or null if there is no array."""
    report = F.coalesce(
        json_text.parse_json(text),
        _parse_with_duplicate_keys(text, ("analysis", "metrics")),
    )
    return json_text.get_array_field(report, "analysis")


def _explode_objects(
    df: DataFrame, elements: Column, pos_col: str, value_col: str
) -> DataFrame:
    """Explode an array, keeping only the objects and their original 1-based positions."""
    items = df.select("*", F.posexplode(elements).alias(pos_col, value_col))
    return items.filter(json_text.is_object(F.col(value_col))).withColumn(
        pos_col, F.col(pos_col) + 1
    )


def _finding_fields(item: Column) -> list[Column]:
    return [parser(item, name).alias(name) for name, parser in FINDING_FIELDS.items()]


def report_items(reports: DataFrame, *kinds: str) -> DataFrame:
    """Extract typed top-level findings from reports of the given kinds, keeping report metadata."""
    selected_reports = reports.filter(F.col("kind").isin(*kinds))
    items = _explode_objects(
        selected_reports, parse_report(F.col("body")), "item_no", "item"
    )
    return items.select("*", *_finding_fields(F.col("item"))).drop("body", "item")


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten site, goal and page reports to one row per finding; goal findings nest one deeper."""
    item = F.col("item")
    is_goal_report = F.col("kind") == "goals"
    body = F.col("body")
    quoted_body = F.when(
        is_goal_report, json_text.quote_integers(body, "goal_id")
    ).otherwise(body)
    reports = reports.withColumn("body", quoted_body)
    items = _explode_objects(
        reports, parse_report(body), "item_no", "item"
    ).withColumns(
        {
            name: F.when(is_goal_report, parser(item, name))
            for name, parser in GOAL_FIELDS.items()
        }
    )
    findings = F.when(
        is_goal_report, json_text.get_array_field(item, "metrics")
    ).otherwise(F.array(item))
    return _explode_objects(items, findings, "inner_no", "finding").select(
        "report_id",
        "kind",
        "item_no",
        F.when(is_goal_report, F.col("inner_no")).otherwise(0).alias("inner_no"),
        *GOAL_FIELDS,
        *_finding_fields(F.col("finding")),
    )


def with_severity(findings: DataFrame) -> DataFrame:
    """Add ``magnitude``, ``direction`` and ``status``, derived only from the two version values."""
    a, b = F.col("version_a"), F.col("version_b")
    return (
        findings.withColumn("magnitude", change_magnitude(a, b))
        .withColumn("direction", change_sign(a, b))
        .withColumn("status", severity(F.col("magnitude")))
    )


def severity_table(reports: DataFrame) -> DataFrame:
    """Return every site report finding with its severity."""
    findings = report_items(reports, "metrics")
    return with_severity(
        findings.select("report_id", "item_no", "metric", "version_a", "version_b")
    )


def severity_summary(reports: DataFrame) -> DataFrame:
    """Count the total, serious and critical items in each site report, without a shuffle."""

    def get_magnitude(item: Column) -> Column:
        a, b = (
            json_text.number_field(item, name) for name in ("version_a", "version_b")
        )
        return change_magnitude(a, b)

    def count_with_severity(level: str) -> Column:
        matching = F.filter(
            "magnitudes", lambda magnitude: severity(magnitude) == level
        )
        return F.array_size(matching).cast("long")

    magnitudes = F.coalesce(
        F.transform(parse_report(F.col("body")), get_magnitude), F.array()
    )
    site_reports = reports.filter(F.col("kind") == "metrics").withColumn(
        "magnitudes", magnitudes
    )
    return site_reports.select(
        "report_id",
        F.array_size("magnitudes").cast("long").alias("total_metrics"),
        count_with_severity("serious").alias("significant_changes"),
        count_with_severity("critical").alias("critical_issues"),
    )


def daily_severity_counts(reports: DataFrame) -> DataFrame:
    """Count minor, serious and critical site findings by save date and metric."""
    findings = with_severity(
        report_items(reports.dropna(subset=["saved_at"]), "metrics")
    )
    counts = [
        F.count_if(F.col("status") == status).alias(status)
        for status in ("minor", "serious", "critical")
    ]
    return (
        findings.dropna(subset=["metric", "magnitude"])
        .groupBy(F.col("saved_at").cast("date").alias("saved_date"), "metric")
        .agg(*counts)
    )


def metric_cards(reports: DataFrame) -> DataFrame:
    """Format the label, both values and the change of each complete site finding for display."""
    findings = report_items(reports, "metrics").dropna(
        subset=["metric", "version_a", "version_b"]
    )
    return with_severity(findings).select(
        "report_id",
        "item_no",
        metric_label(F.col("metric")).alias("label"),
        format_value(F.col("version_a"), F.col("unit")).alias("text_a"),
        format_value(F.col("version_b"), F.col("unit")).alias("text_b"),
        format_change(F.col("direction"), F.col("magnitude")).alias("change_text"),
    )


def misreported_changes(reports: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Return site and page findings whose change is off by over ``tolerance`` percentage points."""
    percent_factor = F.when(F.col("kind") == "pages", 100).otherwise(1)
    changes = report_items(reports, "metrics", "pages").select(
        "report_id",
        "item_no",
        "kind",
        "metric",
        (F.col("relative_change") * percent_factor).alias("stated_percent"),
        metric_change(F.col("version_a"), F.col("version_b")).alias("true_percent"),
    )
    return changes.filter(
        F.abs(F.col("stated_percent") - F.col("true_percent")) > tolerance
    )


def validate_replies(replies: DataFrame) -> DataFrame:
    """Add ``status`` (ok, invalid or missing) and, if ok, ``item_count`` and ``report``.

    A reply is ok only if its entire text is one JSON object; malformed JSON is not repaired.
    ``report`` is that object on one line, with all its fields and with non-ASCII text unescaped.
    """
    reply = F.col("reply")
    document = F.col("document")
    is_valid = F.col("status") == "ok"
    status = (
        F.when(reply.isNull(), "missing")
        .when(json_text.is_object(document), "ok")
        .otherwise("invalid")
    )
    item_count = F.coalesce(
        F.array_size(json_text.get_array_field(document, "analysis")), F.lit(0)
    )
    report = F.coalesce(F.to_json("parsed"), F.get_json_object(reply, "$"))
    return (
        replies.withColumn("parsed", json_text.parse_json(reply))
        .withColumn(
            "document",
            F.coalesce("parsed", _parse_with_duplicate_keys(reply, ("analysis",))),
        )
        .withColumn("status", status)
        .withColumns(
            {
                "item_count": F.when(is_valid, item_count.cast("long")),
                "report": F.when(is_valid, report),
            }
        )
        .drop("parsed", "document")
    )
