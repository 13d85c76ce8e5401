"""Test column expressions against Python reference implementations and known values."""

import json
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitedelta import Site
from sitedelta.functions import changes, clock, display, ids, json_text, prompts, urls
from tests.checks import parse_id, parse_list
from tests.samples import EDGE_CASE_LISTS

few_large_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, values, data_type, *functions):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    results = df.select(*[function(F.col("x")) for function in functions]).collect()
    return [tuple(row) if len(functions) > 1 else row[0] for row in results]


def reference_list_summary(text):
    elements = parse_list(text)
    if elements is None:
        return None, None, False, False, "not_an_array" if text else None
    parsed_ids = [parse_id(element) for element in elements]
    error = "bad_element" if None in parsed_ids else None
    return parsed_ids, len(parsed_ids), len(parsed_ids) == 1, any(parsed_ids), error


def check_list_parsing(spark, texts):
    functions = (
        ids.id_digits,
        ids.list_length,
        ids.has_one_element,
        ids.has_id,
        ids.list_fault,
    )
    assert dict(zip(texts, evaluate(spark, texts, "string", *functions))) == {
        text: reference_list_summary(text) for text in texts
    }


def test_id_list_parsing_handles_edge_cases(spark):
    boundary_lists = [
        f"[{2**64 + offset}]" for offset in (-(10**16), -1, 0, 10**15, 10**19)
    ]
    long_list = json.dumps(list(range(1, 200_000)))
    check_list_parsing(
        spark, [*EDGE_CASE_LISTS, *boundary_lists, "[-0]", "[7]\n", "[7]\f", long_list]
    )


@few_large_examples
@given(
    st.lists(
        st.tuples(
            st.lists(
                st.integers(0, 2**65) | st.integers(0, 2**65).map(str), max_size=3
            ),
            st.integers(0, 30),
            st.sampled_from(["", "", ",", '"', " ", "]", "0", "-", ".5", "e1"]),
        ),
        min_size=80,
        max_size=80,
    )
)
def test_id_list_parsing_matches_json_parser(spark, cases):
    serialized = [(json.dumps(elements), pos, noise) for elements, pos, noise in cases]
    check_list_parsing(
        spark, [text[:pos] + noise + text[pos:] for text, pos, noise in serialized]
    )


def test_is_json_requires_single_valid_document(spark):
    valid = ["{}", " 1 ", '"a"', "null", '{"a": 1, "a": 2}', json.dumps("it's \"\\'")]
    invalid = [None, "", "1,2", "{} {}", "{}]", '{},"x"]', "{'a': 1}", "[1", "Infinity"]
    invalid += ['"\\\'"', '["\\x"]', '["a\tb"]', "[1 /**/]", "[+1]", "[1.]", "\ufeff[]"]
    expected = [True] * len(valid) + [False] * len(invalid)
    assert evaluate(spark, valid + invalid, "string", json_text.is_json) == expected


def test_change_formulas_match_known_values(spark):
    cases = [
        (0.0, 0.0, 0.0, 100.0, "undefined", False),
        (0.0, -5.0, 100.0, 100.0, "undefined", True),
        (0.0, None, None, None, "undefined", False),
        (-10.0, -5.0, 50.0, -50.0, "serious", True),
        (100.0, 120.0, 20.0, 20.0, "minor", False),
        (3.0, 3.6, 20.000000000000004, 20.000000000000004, "minor", True),
        (100.0, 130.0, 30.0, 30.0, "serious", True),
        (100.0, 170.0, 70.0, 70.0, "serious", True),
        (100.0, 171.0, 71.0, 71.0, "critical", True),
    ]
    a, b = F.col("a"), F.col("b")
    results = spark.createDataFrame(
        [case[:2] for case in cases], "a double, b double"
    ).select(
        "*",
        changes.metric_change(a, b),
        changes.goal_change(a, b),
        changes.severity(changes.change_magnitude(a, b)),
        changes.is_significant(changes.metric_change(a, b)),
    )
    assert results.collect() == cases


def test_nan_is_not_significant(spark):
    assert evaluate(spark, [float("nan")], "double", changes.is_significant) == [False]


def check_rounding(spark, values):
    functions = [
        lambda x: display.format_fixed_point(x, 1),
        lambda x: display.format_fixed_point(x, 2),
    ]
    expected = [(f"{value + 0.0:.1f}", f"{value + 0.0:.2f}") for value in values]
    assert evaluate(spark, values, "double", *functions) == expected


def test_rounding_handles_near_ties_and_extreme_values(spark):
    extremes = [
        1e15 + 0.125,
        2.0**53,
        2.0**63,
        1e23,
        -1.7976931348623157e308,
        5e-324,
        -0.001,
    ]
    check_rounding(spark, [n / 200 for n in range(-500, 3000)] + extremes)


@few_large_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=150, max_size=150
    )
)
def test_rounding_matches_python(spark, values):
    check_rounding(spark, values)


def test_metric_labels_and_units(spark):
    names = [
        "visits_depth_2plus",
        "ДОЛЯ_2х",
        "",
        "bounce_rate",
        "avg_steps",
        "avg_duration_sec",
    ]
    assert evaluate(
        spark, names, "string", display.metric_label, display.metric_unit
    ) == [
        ("Visits Depth 2Plus", "count"),
        ("Доля 2Х", "count"),
        ("", "count"),
        ("Bounce Rate", "percent"),
        ("Avg Steps", "steps"),
        ("Avg Duration Sec", "seconds"),
    ]


def test_site_host_and_equivalent_pattern_match_same_urls(spark):
    sample_urls = [
        "https://a.io/x",
        "http://a.io.other.test",
        "https://A.io",
        "https://axio",
        None,
    ]
    for site in (Site(host="a.io"), Site(pattern="^https?://a[.]io")):
        matches = evaluate(
            spark, sample_urls, "string", lambda url: urls.is_site_url(url, site)
        )
        assert matches == [True, True, False, False, False]
    with pytest.raises(ValueError):
        Site()


def test_timestamps_in_dst_gap_do_not_shift(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 59, 59, 5)
    actual = evaluate(
        spark, [dst_gap_ts], "timestamp_ntz", clock.hour_start, clock.week_start
    )
    assert actual == [(datetime(2024, 3, 10, 2), date(2024, 3, 4))]


def test_render_prompt_inserts_values_verbatim(spark):
    rendered = evaluate(
        spark,
        ["{x} %s", None],
        "string",
        lambda x: prompts.render_prompt("{{{x}}}!", {"x": x}),
    )
    assert rendered == ["{{x} %s}!", "{null}!"]


@pytest.mark.parametrize("template", ["{y}", "{}", "{x:.2f}", "{x!r}", "{x"])
def test_render_prompt_rejects_invalid_templates(spark, template):
    with pytest.raises(ValueError):
        prompts.render_prompt(template, {"x": F.col("x")})
