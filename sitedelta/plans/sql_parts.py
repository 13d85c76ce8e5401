"""SQL expressions and CTEs shared by the DuckDB queries."""


def json_of_type(expr: str, json_type: str) -> str:
    """Build SQL that keeps only strict JSON of a type. DuckDB allows NaN and trailing commas."""
    masked = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_strict = rf"json_valid({expr}) AND NOT regexp_matches({masked}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN {is_strict} THEN CASE WHEN json_type({expr}) = '{json_type}' THEN {expr} END END"


def json_value(expr: str, name: str, sql_type: str) -> str:
    """Build SQL to extract a field as ``VARCHAR`` or ``DOUBLE`` if its JSON type matches."""
    json_types = (
        "'VARCHAR'" if sql_type == "VARCHAR" else "'BIGINT', 'UBIGINT', 'DOUBLE'"
    )
    value = f"json_extract_string({expr}, '$.{name}')::{sql_type}"
    return f"CASE WHEN json_type({expr}, '$.{name}') IN ({json_types}) THEN {value} END AS {name}"


def ids(expr: str) -> str:
    """Build SQL to parse a JSON array of IDs, mapping invalid elements to null."""
    value = "CASE WHEN regexp_full_match(e, '[0-9]+') THEN TRY_CAST(e AS UBIGINT) END"
    elements = f"json_extract_string({json_of_type(expr, 'ARRAY')}, '$[*]')"
    return f"list_transform({elements}, lambda e: ({value})::DECIMAL(20, 0))"


def change(base: str, other: str) -> str:
    """Build SQL for the percent change relative to the absolute baseline value."""
    return (
        f"CASE WHEN {base} <> 0 THEN (({other} - {base}) / abs({base})) * 100"
        f" WHEN {base} = 0 AND {other} = 0 THEN 0 WHEN {base} = 0 AND {other} <> 0 THEN 100 END"
    )


def page(url: str) -> str:
    """Build SQL to strip the query string and fragment from a URL."""
    return f"regexp_extract({url}, '^[^?#]*')"


def is_internal_url(url: str) -> str:
    """Build a SQL predicate that matches URLs starting with the shop's host."""
    return f"regexp_matches({url}, '^https?://shop[.]example[.]com')"


def unpivot_metrics(table: str, keys: str) -> str:
    """Build SQL to unpivot non-key columns into ``metric`` and ``value`` (null if not finite)."""
    return f"""
        SELECT {keys}, metric, CASE WHEN isfinite(value) THEN value END AS value
        FROM (SELECT {keys}, COLUMNS(* EXCLUDE ({keys}))::DOUBLE FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE ({keys}))))"""


def comparison(table: str, *keys: str) -> str:
    """Build SQL for the change from v1 to v2 in every column except the version and keys."""
    unpivoted = unpivot_metrics(table, ", ".join(["version", *keys]))
    join_condition = " AND ".join(
        f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in (*keys, "metric")
    )
    return f"""
        SELECT a.* EXCLUDE (version, value), a.value AS v1_value, b.value AS v2_value,
            {change("a.value", "b.value")} AS change_percent,
            coalesce(abs(change_percent) > 20, false) AS significant
        FROM ({unpivoted}) a JOIN ({unpivoted}) b ON {join_condition}
        WHERE a.version = 'v1' AND b.version = 'v2'"""


VISIT_FACTS_CTE = f"""
facts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
        {ids("watch_ids")} AS hit_list,
        {ids("goal_ids")} AS goal_list,
        len(hit_list) AS depth,
        coalesce(depth = 1, false) AS bounced,
        coalesce(list_count(goal_list) > 0, false) AS has_goal
    FROM visits
),
occurrences AS (SELECT *, unnest(goal_list) AS goal_id FROM facts)"""

VISIT_HITS_CTE = """
listed AS (
    SELECT version, row_no, ts, generate_subscripts(hit_list, 1) AS place,
        unnest(hit_list) AS watch_id
    FROM facts
)"""

VISIT_QUALITY_EXPRS = """
    count(*) AS total_visits,
    count(*) FILTER (bounced) / count(*) * 100 AS bounce_rate,
    coalesce(sum(visit_duration), 0) / count(*) AS session_duration_sec"""

SEVERITY_EXPRS = """
    abs(100 - (version_b * 100) / nullif(version_a, 0)) AS magnitude,
    CASE WHEN version_b > version_a THEN '+' WHEN version_b <= version_a THEN '-' END AS direction,
    CASE WHEN magnitude > 70 THEN 'critical' WHEN magnitude >= 30 THEN 'serious'
        WHEN magnitude < 30 THEN 'minor' ELSE 'undefined' END AS status"""
