"""Per-task text provider client with rate limiting, timeouts and retries."""

import asyncio
import inspect
import math
import random
import sys
import threading
import time
from collections.abc import Awaitable, Callable, Iterator
from concurrent.futures import Future, wait
from contextlib import AbstractAsyncContextManager, AsyncExitStack, contextmanager
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from http import HTTPStatus
from itertools import count
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A provider takes instructions and a prompt, and returns the response text or an awaitable of it.
Provider = Callable[[str, str], str | Awaitable[str]]
ProviderFactory = Callable[
    [], Provider | Awaitable[Provider] | AbstractAsyncContextManager
]

_CANCEL_GRACE_SEC = 1.0
_INITIAL_INTERVAL_SEC = 0.002
# Each response shrinks the call interval by this factor, so 35 responses undo one doubling.
_INTERVAL_DECAY = 0.98
# Transient HTTP client errors, where retrying the same request may succeed.
_RETRYABLE_STATUSES = (
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.CONFLICT,
    HTTPStatus.TOO_EARLY,
    HTTPStatus.TOO_MANY_REQUESTS,
)


@dataclass(frozen=True)
class CallLimits:
    """Job-wide limits on provider calls, independent of the number of tasks.

    A call times out after ``timeout_sec``. Each row gets at most ``attempts`` attempts, with an
    exponential backoff that starts at ``backoff_sec`` or more and doubles. An error with a
    Retry-After value pauses all of its task's calls for up to ``longest_hold_sec``. If set,
    ``outage_after`` is a circuit breaker: a task stops calling after that many consecutive failures.

    ``bytes_per_second`` limits the UTF-8 bytes of instructions and prompts, for providers that
    meter text. If the provider's rate limit is unknown or shared, set ``free_refusals``: that many
    HTTP 429 responses per row throttle the task instead of counting against ``attempts``.
    A provider that rejects even one call per ``longest_hold_sec`` is then considered down.
    """

    open_calls: int = 16
    calls_per_second: float | None = None
    timeout_sec: float = 120.0
    attempts: int = 3
    backoff_sec: float = 1.0
    longest_hold_sec: float = 300.0
    outage_after: int | None = None
    bytes_per_second: float | None = None
    free_refusals: int = 0

    def __post_init__(self) -> None:
        optional_limits = (
            self.calls_per_second,
            self.bytes_per_second,
            self.outage_after,
        )
        configured_limits = [limit for limit in optional_limits if limit is not None]
        min_limit = min(
            self.open_calls, self.attempts, self.timeout_sec, *configured_limits
        )
        if (
            min_limit <= 0
            or min(self.backoff_sec, self.longest_hold_sec, self.free_refusals) < 0
        ):
            raise ValueError(
                "Call limits must be positive, and no pause can be negative"
            )

    @property
    def defines_outage(self) -> bool:
        """Whether a task may mark the provider as down and skip rows."""
        return bool(self.outage_after or self.free_refusals)


class CallOutcome(NamedTuple):
    """The result of a row's last call, with status ``ok``, ``invalid``, ``error`` or ``timeout``.

    The status is ``skipped`` if an outage began before the row exhausted its attempts.
    """

    status: str
    response: str | None = None
    error: str | None = None
    attempts: int = 1


class TokenBucket:
    """Rate limiter for one task's share of a job-wide rate.

    Token ``n`` is due ``n / rate`` seconds after the epoch and belongs to task ``n mod tasks``.
    Tasks therefore interleave without coordination, and neither a retried task nor a restarted
    job begins with a burst. Unused tokens are discarded rather than accumulated.
    """

    def __init__(self, rate: float, task_index: int, tasks: int) -> None:
        self._rate = rate
        self._tasks = tasks
        self._next = task_index
        self._epoch = time.monotonic() - time.time()
        self._queue = asyncio.Lock()

    async def take(self, tokens: int = 1) -> None:
        """Wait for this task's next tokens."""
        async with self._queue:
            now = time.monotonic() - self._epoch
            expired_tokens = math.ceil((now * self._rate - self._next) / self._tasks)
            self._next += (max(expired_tokens, 0) + tokens) * self._tasks
            await asyncio.sleep((self._next - self._tasks) / self._rate - now)


class AdaptiveThrottle:
    """Per-task throttle whose call interval doubles on rate-limit errors and shrinks on success.

    It converges near the provider's allowed rate and adapts when that rate changes.
    """

    def __init__(self) -> None:
        self.gap = 0.0
        self._last_start = self._last_change = -math.inf
        self._queue = asyncio.Lock()

    async def wait(self) -> None:
        """Wait until the current interval has elapsed since the previous call started."""
        async with self._queue:
            while (remaining_sec := self._last_start + self.gap - time.monotonic()) > 0:
                await asyncio.sleep(remaining_sec)
            self._last_start = time.monotonic()

    def slow_down(self, started_at: float) -> None:
        """Double the interval, ignoring stale errors from calls started before the last doubling."""
        if started_at >= self._last_change:
            self.gap, self._last_change = (
                max(2 * self.gap, _INITIAL_INTERVAL_SEC),
                time.monotonic(),
            )

    def speed_up(self) -> None:
        """Shrink the interval after a call returns a response."""
        self.gap *= _INTERVAL_DECAY


def get_retry_after(error: BaseException) -> float:
    """Return the delay in seconds from an error's ``retry_after`` or Retry-After header, or 0.

    Either value may be a number of seconds or an HTTP date to wait until.
    """
    headers = getattr(getattr(error, "response", error), "headers", None)
    try:
        retry_after = getattr(error, "retry_after", None) or headers["Retry-After"]
        retry_at = parsedate_tz(str(retry_after))
        seconds = mktime_tz(retry_at) - time.time() if retry_at else float(retry_after)
    except (KeyError, OverflowError, TypeError, ValueError):
        return 0.0
    return seconds if seconds > 0 else 0.0


def get_http_status(error: BaseException) -> int:
    """Return the ``status_code`` or ``status`` that HTTP clients set on an error or response, or 0."""
    sources = (error, getattr(error, "response", None))
    attr_names = ("status_code", "status")
    candidates = (
        getattr(source, name, None) for source in sources for name in attr_names
    )
    return next((status for status in candidates if isinstance(status, int)), 0)


def _is_non_retryable(status: int) -> bool:
    return 400 <= status < 500 and status not in _RETRYABLE_STATUSES


class ProviderClient:
    """Rate-limited, retrying provider client for task ``task_index`` out of ``tasks``."""

    def __init__(
        self,
        provider: Provider,
        validator: Callable[[str], bool],
        limits: CallLimits,
        task_index: int = 0,
        tasks: int = 1,
    ) -> None:
        self._provider = provider
        self._accept = validator
        self._limits = limits
        self._lines = asyncio.Semaphore(
            len(range(task_index, limits.open_calls, tasks))
        )
        self._tokens = limits.calls_per_second and TokenBucket(
            limits.calls_per_second, task_index, tasks
        )
        self._bytes = limits.bytes_per_second and TokenBucket(
            limits.bytes_per_second, task_index, tasks
        )
        self._pace = AdaptiveThrottle()
        self._held_until = 0.0
        self._failures = 0
        self._is_down = False

    async def ask(self, instructions: str, prompt: str | None) -> CallOutcome:
        """Call the provider until a response is valid or the attempts are exhausted.

        Backoff releases the concurrency slot. Permanent errors such as HTTP 400 or 413 are not retried.
        """
        if prompt is None:
            return CallOutcome("error", error="The prompt is null", attempts=0)
        limits, exempt_attempts = self._limits, 0
        for attempt in count(1):
            async with self._lines:
                await self._next_turn(len(instructions.encode()) + len(prompt.encode()))
                if self._is_down:
                    return CallOutcome(
                        "skipped", error="The provider is down", attempts=attempt - 1
                    )
                started_at = time.monotonic()
                outcome, status = await self._try(instructions, prompt)
                if (
                    status == HTTPStatus.TOO_MANY_REQUESTS
                    and exempt_attempts < limits.free_refusals
                ):
                    exempt_attempts += 1
                    self._note_refusal(started_at)
                else:
                    self._note_outcome(outcome)
            if (
                outcome.status == "ok"
                or _is_non_retryable(status)
                or attempt - exempt_attempts == limits.attempts
            ):
                return outcome._replace(attempts=attempt)
            if not self._is_down:
                backoff_sec = limits.backoff_sec * 2 ** max(
                    attempt - exempt_attempts - 1, 0
                )
                await asyncio.sleep(backoff_sec * random.uniform(1, 1.5))

    def _note_refusal(self, started_at: float) -> None:
        self._pace.slow_down(started_at)
        self._is_down |= self._pace.gap > self._limits.longest_hold_sec
        if self._is_down:
            self._pace.gap = 0.0

    def _note_outcome(self, outcome: CallOutcome) -> None:
        self._failures = self._failures + 1 if outcome.response is None else 0
        self._is_down |= self._failures == self._limits.outage_after
        if not self._failures:
            self._pace.speed_up()

    async def _next_turn(self, request_bytes: int) -> None:
        """Wait for the rate limiters, discarding tokens during a Retry-After pause to avoid a burst."""
        while not self._is_down:
            await asyncio.sleep(self._held_until - time.monotonic())
            if self._bytes:
                await self._bytes.take(request_bytes)
            await self._pace.wait()
            if self._tokens:
                await self._tokens.take()
            if time.monotonic() >= self._held_until:
                return

    async def _try(self, *request: str) -> tuple[CallOutcome, int]:
        """Make one call and return its outcome and HTTP error status (0 if there is none)."""
        call = asyncio.ensure_future(self._call(*request))
        await asyncio.wait([call], timeout=self._limits.timeout_sec)
        if not call.done():
            call.cancel()
            await asyncio.wait([call], timeout=_CANCEL_GRACE_SEC)
            message = f"No reply within {self._limits.timeout_sec:g} seconds"
            return CallOutcome("timeout", error=message), 0
        try:
            response = call.result().encode().decode()
        except (Exception, asyncio.CancelledError) as error:
            retry_after_sec = min(get_retry_after(error), self._limits.longest_hold_sec)
            self._held_until = max(self._held_until, time.monotonic() + retry_after_sec)
            message = f"{type(error).__name__}: {error}".encode(
                errors="replace"
            ).decode()
            return CallOutcome("error", error=message), get_http_status(error)
        return CallOutcome("ok" if self._accept(response) else "invalid", response), 0

    async def _call(self, *request: str) -> str:
        if any(
            map(inspect.iscoroutinefunction, (self._provider, self._provider.__call__))
        ):
            return await self._provider(*request)
        return await _maybe_await(await _run_in_daemon_thread(self._provider, *request))


@contextmanager
def connected(
    start: Callable[[Awaitable], Future], factory: ProviderFactory
) -> Iterator[Provider]:
    """Create the provider inside the event loop, since async clients bind to the running loop.

    A provider that is an async context manager is closed on exit. Its responses have already been
    paid for by then, so a close that fails or hangs does not fail the task.
    """
    exit_stack = AsyncExitStack()

    async def connect() -> Provider:
        provider = await _maybe_await(factory())
        if isinstance(provider, AbstractAsyncContextManager):
            return await exit_stack.enter_async_context(provider)
        return provider

    try:
        yield start(connect()).result()
    finally:
        wait([start(exit_stack.aclose())], _CANCEL_GRACE_SEC)


async def _maybe_await(value: object) -> object:
    return await value if inspect.isawaitable(value) else value


def _run_in_daemon_thread(func: Callable, *args: str) -> asyncio.Future:
    """Run a blocking call in a daemon thread, as it cannot be cancelled and must not block shutdown."""
    future = Future()

    def run() -> None:
        if future.set_running_or_notify_cancel():
            try:
                future.set_result(func(*args))
            except Exception as error:
                future.set_exception(error)

    threading.Thread(target=run, daemon=True).start()
    return asyncio.wrap_future(future)


@contextmanager
def event_loop() -> Iterator[Callable[[Awaitable], Future]]:
    """Yield a function that submits coroutines to a background loop, which runs during task I/O."""
    loop = asyncio.new_event_loop()
    stop_event = asyncio.Event()

    def run_loop() -> None:
        with asyncio.Runner(loop_factory=lambda: loop) as runner:
            runner.run(stop_event.wait())

    thread = threading.Thread(target=run_loop, daemon=True)
    thread.start()
    try:
        yield lambda coroutine: asyncio.run_coroutine_threadsafe(coroutine, loop)
    finally:
        loop.call_soon_threadsafe(stop_event.set)
        thread.join(_CANCEL_GRACE_SEC)
