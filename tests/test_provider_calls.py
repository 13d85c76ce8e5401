"""Tests for rate limits, timeouts and retries using fake providers and synthetic replies."""

import asyncio
import json
import threading
import time
from contextlib import asynccontextmanager
from email.utils import formatdate
from itertools import accumulate, pairwise
from types import SimpleNamespace

import pytest

from sitedelta.jobs import retries
from sitedelta.jobs.advice import Advisor, generate_advice
from sitedelta.operators.annotate import (
    ProviderHTTPError,
    annotate,
    is_report,
    throttling_provider,
)
from sitedelta.operators.calls import (
    ProviderClient,
    CallLimits,
    AdaptiveThrottle,
    get_retry_after,
)
from sitedelta.operators.findings import validate_replies
from sitedelta.plans.shop import load
from sitedelta.sources.incremental import IncrementalTable
from tests.checks import assert_rows
from tests.samples import make_df


def run_prompts(provider, prompts, **limits):
    async def send_all():
        client = ProviderClient(provider, is_report, CallLimits(**limits))
        return await asyncio.gather(*(client.ask("", prompt) for prompt in prompts))

    return asyncio.run(send_all())


def test_retries_use_exponential_backoff():
    call_times = []

    async def failing_provider(instructions, prompt):
        call_times.append(time.monotonic())
        raise ConnectionError("busy")

    outcomes = run_prompts(failing_provider, ["a"], attempts=4, backoff_sec=0.1)
    assert outcomes == [("error", None, "ConnectionError: busy", 4)]
    delays = [later - earlier for earlier, later in pairwise(call_times)]
    assert delays == sorted(delays) and all(
        map(float.__ge__, delays, [0.099, 0.199, 0.399])
    )


def test_blocking_call_releases_concurrency_slot_on_timeout():
    def provider(instructions, prompt):
        return threading.Event().wait() if prompt == "hang" else prompt

    outcomes = run_prompts(
        provider, ["hang", "{}", "prose"], open_calls=1, timeout_sec=0.3, attempts=1
    )
    assert [outcome.status for outcome in outcomes] == ["timeout", "ok", "invalid"]


def test_accepts_awaitables_and_rejects_invalid_responses_and_limits():
    def provider(instructions, prompt):
        return asyncio.sleep(
            0, {"none": None, "half a character": "\ud800"}.get(prompt, prompt)
        )

    outcomes = run_prompts(provider, ["{}", "none", "half a character"], attempts=1)
    assert [outcome.status for outcome in outcomes] == ["ok", "error", "error"]
    with pytest.raises(ValueError, match="positive"):
        CallLimits(calls_per_second=0)


def test_limits_are_enforced_across_tasks_while_call_hangs(spark, tmp_path):
    def log_event(delta):
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(f"{time.time()} {delta}\n")

    async def connect():
        async def provider(instructions, prompt):
            log_event(1)
            try:
                return await asyncio.sleep(
                    3600 if prompt == "0" else 0.2, instructions + prompt
                )
            finally:
                log_event(-1)

        return provider

    df = spark.range(60).selectExpr("string(id) AS prompt", "'replaced' AS status")
    limits = CallLimits(open_calls=5, calls_per_second=15, timeout_sec=2, attempts=1)
    actual_df = annotate(df, "prompt", "я", connect, limits, tasks=3).drop("error")
    expected = [(str(n), "ok", f"я{n}", 1) for n in range(1, 60)]
    assert_rows(actual_df, [("0", "timeout", None, 1), *expected])
    events = sorted(
        tuple(map(float, line.split())) for line in open(tmp_path / "calls")
    )
    assert 3 <= max(accumulate(delta for _, delta in events)) <= 5
    start_times = [timestamp for timestamp, delta in events if delta > 0]
    assert (
        min(later - earlier for earlier, later in zip(start_times, start_times[18:]))
        > 1
    )


def test_rate_limit_lets_all_findings_succeed_against_burst_limited_provider(
    spark, tmp_path
):
    def connect():
        success_times = []

        async def provider(instructions, prompt):
            if len(success_times) >= 5 and time.monotonic() - success_times[-5] < 0.1:
                raise ConnectionRefusedError("too many requests")
            success_times.append(time.monotonic())
            return json.dumps({"analysis": [{"insight": prompt}]})

        return provider

    def count_successes(**limits):
        advisor = Advisor(connect, template="{id}", limits=CallLimits(**limits))
        advice_df = generate_advice(
            spark.range(40), advisor, f"{tmp_path}/{min(limits)}"
        )
        return advice_df.filter("insight = string(id)").count()

    assert count_successes(attempts=1) < 40 == count_successes(calls_per_second=40)


def test_resumed_retry_skips_replies_with_committed_outcomes(
    spark, tmp_path, monkeypatch
):
    async def provider(instructions, prompt):
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(f"{prompt}\n")
        return "sorry" if prompt.startswith("-") else ' {"é": 1}\n'

    texts = {-1: "prose", 0: None, 1: "{}", **dict.fromkeys(range(2, 10), "[]")}
    rows = [
        {"reply_id": n, "kind": "goals", "reply": text} for n, text in texts.items()
    ]
    replies_df = make_df(spark, "model_replies", rows)
    limits = CallLimits(backoff_sec=0)
    advisor = Advisor(
        lambda: provider, "", "{reply_id}/{kind}/{reply}", limits, wave_size=4
    )
    original_commit = IncrementalTable.commit

    def fail_after_commit(table, df):
        original_commit(table, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncrementalTable, "commit", fail_after_commit)
        retries.retry_replies(replies_df, str(tmp_path), advisor)
    expected = [(n, "goals", "ok", 1, ' {"é": 1}\n') for n in (0, *range(2, 10))]
    for _ in range(2):
        actual_df = retries.retry_replies(replies_df, str(tmp_path), advisor)
        assert_rows(actual_df, [(-1, "goals", "invalid", 3, None), *expected])
    prompts = [
        *["-1/goals/prose"] * 3,
        "0/goals/",
        *(f"{n}/goals/[]" for n in range(2, 10)),
    ]
    assert sorted((tmp_path / "calls").read_text().split()) == prompts


def test_is_report_agrees_with_validate_replies(spark, data_dir):
    validated_df = validate_replies(load(spark, data_dir, "model_replies")).dropna(
        subset="reply"
    )
    for reply, status in validated_df.select("reply", "status").collect():
        assert is_report(reply) == (status == "ok"), reply


def make_provider_error(**details):
    error = ConnectionRefusedError("too many requests")
    vars(error).update(details)
    return error


@pytest.mark.parametrize(
    ("details", "seconds"),
    [
        ({}, 0),
        ({"retry_after": 2.5}, 2.5),
        ({"retry_after": float("nan")}, 0),
        ({"headers": {"Retry-After": "-1"}}, 0),
        ({"headers": {"Retry-After": "soon"}}, 0),
        ({"response": None}, 0),
        ({"response": SimpleNamespace(headers={})}, 0),
        ({"response": SimpleNamespace(headers={"Retry-After": "7"})}, 7),
    ],
)
def test_extracts_retry_after_from_error(details, seconds):
    assert get_retry_after(make_provider_error(**details)) == seconds


@pytest.mark.parametrize("asked_for", [0.3, float("inf")])
def test_retry_after_delays_all_pending_requests(asked_for):
    call_times = []

    async def provider(instructions, prompt):
        call_times.append(time.monotonic())
        if call_times[-1] - call_times[0] < 0.3:
            raise make_provider_error(retry_after=asked_for)
        return prompt

    limits = {
        "calls_per_second": 500,
        "open_calls": 1,
        "backoff_sec": 0,
        "longest_hold_sec": 0.4,
    }
    outcomes = run_prompts(provider, ["{}"] * 10, attempts=2, **limits)
    assert {outcome.status for outcome in outcomes} == {"ok"} and len(call_times) == 11


def test_circuit_breaker_requires_consecutive_failures_and_null_prompt_is_not_sent():
    async def provider(instructions, prompt):
        return prompt or 1 / 0

    prompts = ["", "prose", "", None, "{}", "", "", "{}"]
    outcomes = run_prompts(provider, prompts, open_calls=1, attempts=1, outage_after=2)
    expected_statuses = "error invalid error error ok error error skipped".split()
    assert [outcome.status for outcome in outcomes] == expected_statuses
    assert [outcome.attempts for outcome in outcomes] == [1, 1, 1, 0, 1, 1, 1, 0]


def test_provider_is_closed_after_last_reply_and_close_errors_are_ignored(
    spark, tmp_path
):
    @asynccontextmanager
    async def connect():
        received_prompts = []
        yield lambda instructions, prompt: received_prompts.append(prompt) or prompt
        with open(tmp_path / "closed", "a") as close_log:
            close_log.write(f"{len(received_prompts)}\n")
        raise ConnectionResetError

    df = spark.range(6, numPartitions=1).selectExpr("string(id) AS prompt")
    actual_df = annotate(df, "prompt", "", connect, tasks=2).select("response")
    assert_rows(actual_df, zip("012345"))
    assert (tmp_path / "closed").read_text().split() == ["3", "3"]


def test_outage_fails_fast_and_second_pass_retries_failures(spark, tmp_path):
    async def provider(instructions, prompt):
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(f"{prompt}\n")
        if not (tmp_path / "back").exists():
            raise make_provider_error()
        return "sorry" if prompt == "0" else '{"analysis": [1, 2]}'

    def count_calls():
        return len((tmp_path / "calls").read_text().split())

    rows = [
        {"reply_id": n, "kind": "goals", "reply": "{}" if n == 1 else "x"}
        for n in range(40)
    ]
    limits = CallLimits(open_calls=1, attempts=1, outage_after=3)
    advisor = Advisor(lambda: provider, "", "{reply_id}", limits)
    job_args = make_df(spark, "model_replies", rows), f"{tmp_path}/out", advisor
    with pytest.raises(ConnectionError, match="down"):
        retries.repair_replies(*job_args)
    failed_ids = set(map(int, (tmp_path / "calls").read_text().split()))
    assert count_calls() == 3 and not (tmp_path / "out/reports").exists()

    (tmp_path / "back").touch()
    assert (
        retries.retry_replies(*job_args).filter("status = 'error'").count() == 3
        and count_calls() == 39
    )
    repaired_rows = [(n, "goals", "ok", 2, 1 + (n in failed_ids)) for n in range(2, 40)]
    other_rows = [(0, "goals", "invalid", None, 2), (1, "goals", "ok", 0, 0)]
    for _ in range(2):
        assert_rows(
            retries.repair_replies(*job_args, passes=2), repaired_rows + other_rows
        )
        assert count_calls() == 39 + len(failed_ids | {0})
    assert spark.read.text(f"{tmp_path}/out/reports").count() == 39
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected"), [(0, "goals", "invalid", "x")]
    )


def test_retry_after_accepts_http_date():
    def get_delay(offset_sec):
        http_date = formatdate(time.time() + offset_sec, usegmt=True)
        return get_retry_after(make_provider_error(headers={"Retry-After": http_date}))

    assert 58 < get_delay(60) <= 60 and get_delay(-60) == 0


@pytest.mark.parametrize(
    ("details", "calls"),
    [
        ({"status_code": 400}, 1),
        ({"response": SimpleNamespace(status_code=413)}, 1),
        ({"status": 408}, 3),
        ({"status": 500}, 3),
        ({"status": "UNAVAILABLE"}, 3),
        ({"status": 429}, 5),
    ],
)
def test_status_code_determines_attempt_count(details, calls):
    async def provider(instructions, prompt):
        raise make_provider_error(**details)

    (outcome,) = run_prompts(provider, ["a"], backoff_sec=0, free_refusals=2)
    assert (outcome.status, outcome.attempts) == ("error", calls)


def test_throttle_backs_off_once_per_burst_and_recovers_on_success():
    throttle = AdaptiveThrottle()
    burst_start = time.monotonic()
    for _ in range(16):
        throttle.slow_down(burst_start)
    first_gap = throttle.gap
    throttle.slow_down(time.monotonic())
    assert 0 < first_gap < 0.01 and throttle.gap == 2 * first_gap
    for _ in range(35):
        throttle.speed_up()
    assert 0.9 * first_gap < throttle.gap < first_gap


def test_throttle_adapts_to_unknown_rate_limit_with_few_retries():
    def run(**limits):
        provider = throttling_provider(per_sec=0.05)
        prompts = map(str, range(200))
        return run_prompts(provider, prompts, attempts=1, backoff_sec=0, **limits)

    assert sum(outcome.status == "ok" for outcome in run()) < 150
    outcomes = run(free_refusals=8)
    assert {outcome.status for outcome in outcomes} == {"ok"}
    assert sum(outcome.attempts for outcome in outcomes) < 260


def test_byte_rate_limit_is_enforced_across_tasks(spark, tmp_path):
    def log_bytes_sent(size):
        with open(tmp_path / "sent", "a") as request_log:
            request_log.write(f"{time.time()} {size}\n")

    def connect():
        log_bytes_sent(0)
        return lambda *request: log_bytes_sent(len("".join(request).encode())) or "done"

    df = spark.range(30).selectExpr("repeat('я', int(id % 3 * 200)) AS prompt")
    actual_df = annotate(
        df, "prompt", "x" * 100, connect, CallLimits(bytes_per_second=9000), tasks=3
    )
    assert actual_df.filter("status = 'ok'").count() == 30
    events = sorted(tuple(map(float, line.split())) for line in open(tmp_path / "sent"))
    timestamps, sizes = zip(*events)
    assert sum(sizes) == 15_000
    for timestamp, total_bytes in zip(timestamps, accumulate(sizes)):
        assert total_bytes <= 9000 * (timestamp - timestamps[0] + 0.01)


def test_exhausted_quota_counts_as_outage_and_estimate_covers_pending_replies(
    spark, tmp_path
):
    async def provider(instructions, prompt):
        if int(prompt) >= 14:
            raise ProviderHTTPError(429)
        return "{}"

    rows = [{"reply_id": n, "kind": "goals", "reply": "x"} for n in range(10, 20)]
    limits = CallLimits(
        backoff_sec=0, longest_hold_sec=0.2, bytes_per_second=600, free_refusals=20
    )
    advisor = Advisor(lambda: provider, "abc", "{reply_id}", limits)
    job_args = make_df(spark, "model_replies", rows), str(tmp_path), advisor
    assert_rows(
        retries.estimate_retries(*job_args), [("goals", 10, 50, 5, 230, 50 / 600)]
    )
    with pytest.raises(ConnectionError, match="down"):
        retries.retry_replies(*job_args)
    assert_rows(
        retries.estimate_retries(*job_args), [("goals", 6, 30, 5, 138, 30 / 600)]
    )
