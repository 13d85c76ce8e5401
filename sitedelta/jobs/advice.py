"""Generate an insight and a suggested fix per finding, caching responses to avoid repeat costs."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitedelta.functions.json_text import to_json_record, text_field
from sitedelta.functions.prompts import render_prompt
from sitedelta.operators.annotate import annotate, has_insight, offline_provider
from sitedelta.operators.calls import CallLimits, ProviderFactory
from sitedelta.operators.findings import parse_report
from sitedelta.sources.incremental import IncrementalTable
from sitedelta.sources.scratch import materialize

log = logging.getLogger(__name__)

INSTRUCTIONS = (
    "You advise the designers of a website. Explain what the change means for its visitors and "
    "propose one concrete fix. Reply with JSON only, in the form "
    '{"analysis": [{"insight": "...", "solution": "..."}]}.'
)
TEMPLATE = "This metric changed from version A to version B:\n{finding}"

_MIN_CALLS_PER_TASK = 100


@dataclass(frozen=True)
class Advisor:
    """Provider, prompt and batching configuration for generating advice.

    The template can reference any column of a finding, or ``{finding}`` for all columns as JSON.
    Responses are committed every ``wave_size`` rows, so an interruption loses at most one batch.
    """

    provider_factory: ProviderFactory = offline_provider
    instructions: str = INSTRUCTIONS
    template: str = TEMPLATE
    limits: CallLimits = CallLimits()
    wave_size: int = 250_000


def generate_advice(
    findings: DataFrame, advisor: Advisor, cache_path: str
) -> DataFrame:
    """Add ``insight``, ``solution`` and a ``status`` of ``ok`` or ``failed`` to distinct findings.

    Each finding's latest response or error is cached in the table at ``cache_path``, and only
    findings without a cached response are sent. The cache key covers the finding, its prompt and
    the instructions. Only text fields are extracted from a response, never metric values.
    """
    values = {name: F.col(name) for name in findings.columns} | {
        "finding": to_json_record("*")
    }
    request_id = F.sha2(F.concat(F.lit(advisor.instructions), to_json_record("*")), 256)
    prompts = findings.withColumn("prompt", render_prompt(advisor.template, values))
    requests = materialize(prompts.withColumn("request_id", request_id))

    cache = IncrementalTable(findings.sparkSession, cache_path)
    pending = requests.select("request_id", "prompt")
    if cache.exists:
        cached = cache.read().dropna(subset=["response"])
        pending = materialize(pending.join(cached, "request_id", "left_anti"))
    send_requests_in_batches(pending, advisor, has_insight, _validate_responses, cache)
    advice = (
        cache.read()
        .dropna(subset=["insight"])
        .select("request_id", "insight", "solution")
    )
    enriched = requests.join(advice, "request_id", "left")
    if num_failed := enriched.filter(F.isnull("insight")).count():
        log.warning(
            "%d findings got no usable reply; the errors are in %s",
            num_failed,
            cache_path,
        )
    status = F.when(F.isnull("insight"), "failed").otherwise("ok")
    return enriched.select(
        *findings.columns, status.alias("status"), "insight", "solution"
    )


def send_requests_in_batches(
    requests: DataFrame,
    advisor: Advisor,
    is_valid: Callable[[str], bool],
    transform: Callable[[DataFrame], DataFrame],
    results: IncrementalTable,
) -> None:
    """Send each materialized request's ``prompt`` and commit the transformed results per batch.

    If the limits enable outage detection and an outage occurs, the batch's completed results are
    committed and ``ConnectionError`` is raised. Skipped rows are not recorded, so they are sent on
    restart.
    """
    num_pending = requests.count()
    if results.exists and not num_pending:
        return
    num_batches = max(math.ceil(num_pending / advisor.wave_size), 1)
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_pending // num_batches // _MIN_CALLS_PER_TASK + 1, parallelism)
    requests = requests.withColumn(
        "wave", F.pmod(F.xxhash64(requests.columns[0]), num_batches)
    )
    if num_batches > 1:
        requests = materialize(requests.hint("rebalance", "wave"), split_by="wave")
    args = (
        advisor.instructions,
        advisor.provider_factory,
        advisor.limits,
        is_valid,
        num_tasks,
    )
    for batch_id in range(num_batches):
        batch = requests.filter(F.col("wave") == batch_id).drop("wave")
        results.commit(
            transform(
                annotate(batch, "prompt", *args).filter(F.col("status") != "skipped")
            )
        )
        if (
            advisor.limits.defines_outage
            and results.read_last().count() < batch.count()
        ):
            raise ConnectionError(
                f"The provider is down; a restart goes on from {results.path}"
            )


def _validate_responses(responses: DataFrame) -> DataFrame:
    item = F.col("item")
    fields = {
        name: F.nullif(text_field(item, name), F.lit(""))
        for name in ("insight", "solution")
    }
    parse_error = F.when(
        F.isnull("insight"), "The reply is not a JSON report with an insight"
    )
    return (
        responses.withColumn("item", F.get(parse_report(F.col("response")), 0))
        .withColumns(fields)
        .withColumn("error", F.coalesce("error", parse_error))
        .drop("item")
    )
