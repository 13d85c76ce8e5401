"""Annotate DataFrame rows with responses from a text provider, such as a hosted LLM."""

import asyncio
import json
import re
import sys
import threading
import time
from collections import Counter, deque
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from http import HTTPStatus
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sitedelta.operators import calls
from sitedelta.operators.calls import CallLimits, Provider, ProviderFactory

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTCOME_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "response": pa.string(),
        "error": pa.string(),
        "attempts": pa.int32(),
    }
)
# In-flight rows per concurrent call, so rows in retry backoff do not leave concurrency slots idle.
_ROWS_PER_CALL = 32


def annotate(
    df: DataFrame,
    prompt_column: str,
    instructions: str,
    provider_factory: ProviderFactory,
    limits: CallLimits = CallLimits(),
    validator: Callable[[str], bool] = bool,
    tasks: int | None = None,
) -> DataFrame:
    """Call the provider for each prompt and add ``status``, ``response``, ``error`` and ``attempts``.

    The provider may be async or blocking; blocking providers run in threads. A call is retried if
    it fails, times out or returns a response that ``validator`` rejects; none of these fails the
    job. Rows are repartitioned across ``tasks`` tasks, one per core by default. Each task creates
    its own provider and enforces its share of the limits. Disable speculative execution, since two
    copies of a task would each use that share.

    A null prompt produces an error without a call. Every evaluation of the result calls the
    provider again, so materialize it before use.
    """
    tasks = min(
        tasks or df.sparkSession.sparkContext.defaultParallelism, limits.open_calls
    )

    def append_outcomes(batch: pa.RecordBatch, futures: list[Future]) -> pa.RecordBatch:
        outcomes = pa.RecordBatch.from_pylist(
            [f.result()._asdict() for f in futures], _OUTCOME_SCHEMA
        )
        names = batch.column_names + outcomes.column_names
        return pa.record_batch(batch.columns + outcomes.columns, names)

    def annotate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_semaphore = threading.Semaphore(_ROWS_PER_CALL * limits.open_calls // tasks)
        task_index = TaskContext.get().partitionId() % tasks
        pending = deque()
        if (first_batch := next(batches, None)) is None:
            return
        with (
            calls.event_loop() as submit,
            calls.connected(submit, provider_factory) as provider,
        ):
            client = calls.ProviderClient(
                provider, validator, limits, task_index, tasks
            )
            for batch in chain([first_batch], batches):
                pending.append((batch, futures := []))
                for prompt in batch[prompt_column].to_pylist():
                    row_semaphore.acquire()
                    futures.append(submit(client.ask(instructions, prompt)))
                    futures[-1].add_done_callback(lambda _: row_semaphore.release())
                while pending and all(f.done() for f in pending[0][1]):
                    yield append_outcomes(*pending.popleft())
            yield from (append_outcomes(*entry) for entry in pending)

    df = df.drop(*_OUTCOME_SCHEMA.names)
    schema = StructType([*df.schema, *from_arrow_schema(_OUTCOME_SCHEMA)])
    return df.repartition(tasks).mapInArrow(annotate_partition, schema)


def _parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_int=float, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def is_report(reply: str) -> bool:
    """Return whether the entire reply parses as a single strict JSON object."""
    return _parse_json_object(reply) is not None


def has_insight(reply: str) -> bool:
    """Return whether the reply is a report whose first ``analysis`` entry has a non-empty insight."""
    match _parse_json_object(reply):
        case {"analysis": [{"insight": str(insight)}, *_]}:
            return bool(insight)
    return False


def offline_provider(failing_pages: tuple[str, ...] = ()) -> Provider:
    """Create a dry-run provider that builds its response from the JSON on the prompt's last line.

    To simulate an outage, it fails for pages that start with any prefix in ``failing_pages``.
    """

    def respond(instructions: str, prompt: str) -> str:
        finding = json.loads(prompt.rpartition("\n")[2])
        if finding.get("page", "").startswith(failing_pages):
            raise ConnectionError(f"No answer for {finding['page']}")
        metric = finding["metric"]
        a = finding["version_a"]
        b = finding["version_b"]
        if a is None or b is None:
            insight = f"{metric} was not measured in both versions."
        else:
            insight = f"{metric} went from {a:g} to {b:g}."
        solution = f"Review the design changes that bear on {metric}."
        return json.dumps({"analysis": [{"insight": insight, "solution": solution}]})

    return respond


def unreliable_provider() -> Provider:
    """Create an async dry-run provider that simulates the failure modes of a hosted one.

    The prompt's first number modulo 20 selects the mode: 0 always hangs, 1 always fails, 2 always
    returns non-JSON text, 3 to 5 fail twice, 6 hangs once, and 7 to 9 return non-JSON text once.
    """
    attempt_counts = Counter()

    async def respond(instructions: str, prompt: str) -> str:
        prompt_id = int(re.search("-?[0-9]+", prompt)[0])
        attempt_counts[prompt_id] += 1
        mode = prompt_id % 20
        attempt = attempt_counts[prompt_id]
        if mode == 0 or (mode == 6 and attempt == 1):
            await asyncio.Event().wait()
        if mode == 1 or (3 <= mode <= 5 and attempt <= 2):
            raise ConnectionRefusedError(f"No answer for {prompt_id}")
        if mode == 2 or (7 <= mode <= 9 and attempt == 1):
            return "All figures look fine."
        return f'{{"analysis":[],"id":{prompt_id}}}'

    return respond


class ProviderHTTPError(ConnectionError):
    """An error with an HTTP status code, for providers whose own exceptions lack one."""

    def __init__(self, status: int) -> None:
        super().__init__(HTTPStatus(status).phrase)
        self.status = status


def throttling_provider(
    burst: int = 5, per_sec: float = 0.02, longest: int = 2000
) -> Provider:
    """Create a dry-run provider with an undisclosed rate limit that echoes the prompt's first number.

    It allows ``burst`` calls in any ``per_sec`` seconds and rejects prompts over ``longest`` characters.
    """
    call_times = deque(maxlen=burst)

    async def respond(instructions: str, prompt: str) -> str:
        if len(prompt) > longest:
            raise ProviderHTTPError(HTTPStatus.REQUEST_ENTITY_TOO_LARGE)
        if len(call_times) == burst and time.monotonic() - call_times[0] < per_sec:
            raise ProviderHTTPError(HTTPStatus.TOO_MANY_REQUESTS)
        call_times.append(time.monotonic())
        prompt_id = re.search("-?[0-9]+", prompt)[0]
        return f'{{"analysis":[],"id":{prompt_id}}}'

    return respond
