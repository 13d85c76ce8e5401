"""Retry model requests whose replies are missing or are not valid reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitedelta.functions.prompts import render_prompt
from sitedelta.jobs.advice import Advisor, send_requests_in_batches
from sitedelta.jobs.intake import ingest_replies
from sitedelta.operators.annotate import is_report
from sitedelta.operators.findings import validate_replies
from sitedelta.sources.incremental import IncrementalTable
from sitedelta.sources.scratch import broadcast_if_small, materialize
from sitedelta.sources.tables import require_columns

INSTRUCTIONS = (
    "Reply with one JSON object that has an analysis array, and with nothing else."
)
TEMPLATE = "Reply {reply_id} should have been a {kind} report. Write it again. It was:\n{reply}"

_REPLY_COLUMNS = ("reply_id", "kind", "reply")


def _get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome for each reply, with its total passes and attempts."""
    latest = F.max(F.struct("pass_no", "status", "response")).alias("last")
    totals = F.count("*").alias("passes"), F.sum("attempts").cast("int").alias(
        "attempts"
    )
    return (
        outcomes.groupBy("reply_id")
        .agg(latest, *totals)
        .select("*", "last.*")
        .drop("last")
    )


def _build_retry_prompts(replies: DataFrame, template: str) -> DataFrame:
    validated = validate_replies(
        require_columns(replies, _REPLY_COLUMNS, "The reply table").select(
            *_REPLY_COLUMNS
        )
    )
    prompt = render_prompt(template, {name: F.col(name) for name in _REPLY_COLUMNS})
    invalid = validated.filter(F.col("status") != "ok").fillna("", ["reply"])
    return materialize(invalid.select("reply_id", "kind", prompt.alias("prompt")))


def _get_pending_retries(
    prompts: DataFrame, outcomes: IncrementalTable, passes: int
) -> DataFrame:
    if passes < 1:
        raise ValueError("There must be at least one pass")
    if not outcomes.exists:
        return prompts.withColumn("pass_no", F.lit(1))
    joined = prompts.join(
        _get_latest_outcomes(outcomes.read()), "reply_id", "left"
    ).fillna(0, ["passes"])
    pending = joined.filter(
        ~F.col("status").eqNullSafe("ok") & (F.col("passes") < passes)
    )
    pass_no = (F.col("passes") + 1).cast("int").alias("pass_no")
    return materialize(pending.select(*prompts.columns, pass_no))


def estimate_retries(
    replies: DataFrame, output: str, advisor: Advisor, passes: int = 1
) -> DataFrame:
    """Estimate, per kind, what ``retry_replies`` would send next, without calling the provider.

    ``least_sec`` is the minimum duration under the rate limits if every first attempt succeeds.
    ``most_calls`` is the call count if every attempt fails. ``longest_bytes`` helps identify
    prompts that may be too large.
    """
    outcomes = IncrementalTable(replies.sparkSession, f"{output}/outcomes")
    limits = advisor.limits
    pending = _get_pending_retries(
        _build_retry_prompts(replies, advisor.template), outcomes, passes
    )
    request_bytes = F.octet_length("prompt").cast("long") + len(
        advisor.instructions.encode()
    )
    prompt_count = F.count("prompt")
    total_bytes = F.sum(request_bytes)
    rates = (prompt_count, limits.calls_per_second), (
        total_bytes,
        limits.bytes_per_second,
    )
    seconds = (amount / rate if rate else F.lit(0.0) for amount, rate in rates)
    return pending.groupBy("kind").agg(
        prompt_count.alias("prompts"),
        total_bytes.alias("bytes"),
        F.max(request_bytes).alias("longest_bytes"),
        (prompt_count * (limits.attempts + limits.free_refusals)).alias("most_calls"),
        F.greatest(*seconds).alias("least_sec"),
    )


def retry_replies(
    replies: DataFrame, output: str, advisor: Advisor, passes: int = 1
) -> DataFrame:
    """Retry missing or invalid replies; return their ``status``, ``attempts`` and ``new_reply``.

    The template may reference ``reply_id``, ``kind`` and ``reply``. Each valid response or final
    failure is stored in ``<output>/outcomes``, including the ``error`` or rejected text. Later
    runs retry only replies that have no stored outcome or have failed in fewer than ``passes``
    runs. To retry exhausted replies, such as after an outage, increase ``passes`` by one.
    """
    prompts = _build_retry_prompts(replies, advisor.template)
    outcomes = IncrementalTable(replies.sparkSession, f"{output}/outcomes")
    pending = _get_pending_retries(prompts, outcomes, passes)
    send_requests_in_batches(
        pending, advisor, is_report, lambda df: df.drop("prompt"), outcomes
    )
    new_reply = F.when(F.col("status") == "ok", F.col("response")).alias("new_reply")
    results = prompts.join(_get_latest_outcomes(outcomes.read()), "reply_id")
    return results.select("reply_id", "kind", "status", "attempts", new_reply)


def repair_replies(
    replies: DataFrame, output: str, advisor: Advisor, passes: int = 1
) -> DataFrame:
    """Retry missing or invalid replies, substitute the valid responses, and ingest all replies.

    Valid replies are written to ``reports`` and the rest to ``rejected`` in their original form.
    Returns the final ``status``, ``item_count`` and number of ``attempts`` for each reply.
    """
    retries = retry_replies(replies, output, advisor, passes).drop("kind", "status")
    retries = broadcast_if_small(retries)
    repaired = replies.select(*_REPLY_COLUMNS).join(retries, "reply_id", "left")
    repaired = repaired.select(
        "reply_id", "kind", F.coalesce("new_reply", "reply").alias("reply")
    )
    ingested = ingest_replies(repaired, output).join(
        retries.drop("new_reply"), "reply_id", "left"
    )
    return ingested.fillna(0, ["attempts"])
