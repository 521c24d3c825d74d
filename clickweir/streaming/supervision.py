"""Start, monitor and stop streaming queries, ensuring that failures propagate and no query is left running."""

import signal
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

POLL_SECONDS = 0.02
# A micro-batch still running this long after a stop request is aborted and reprocessed on restart.
GRACE_SECONDS = 20
# Spark retains progress for only the last 100 micro-batches, which take longer than this interval.
AUDIT_SECONDS = 5


class OutOfOrderError(RuntimeError):
    """Messages arrived further out of broker order than the job's tolerance, so the watermark had passed them."""


@dataclass(frozen=True)
class LiveOutput:
    """A running query and a `read` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, as it does in a catch-up run, and return its output."""
        return await_results([self])[0]


def start_all(start_fns: Iterable[Callable[[], LiveOutput]]) -> list[LiveOutput]:
    """Start several outputs. If one fails to start, stop those already running."""
    outputs = []
    with ExitStack() as on_failure:
        for start_fn in start_fns:
            outputs.append(start_fn())
            on_failure.callback(outputs[-1].query.stop)
        on_failure.pop_all()
    return outputs


def supervise(
    queries: Sequence[StreamingQuery],
    seconds: float | None = None,
    stop: Event | None = None,
) -> None:
    """Block until all queries have terminated, `seconds` have elapsed or `stop` is set.

    Raises as soon as a query fails or a watermark is found to have dropped rows. All queries are stopped on
    exit, including on an interrupt.
    """
    stop = stop or Event()
    deadline = time.monotonic() + (float("inf") if seconds is None else seconds)
    next_audit = time.monotonic() + AUDIT_SECONDS
    with ExitStack() as cleanup:
        for query in queries:
            cleanup.callback(query.stop)
        while True:
            terminated = [query for query in queries if not query.isActive]
            for query in terminated:
                query.awaitTermination()
            if (
                len(terminated) == len(queries)
                or stop.is_set()
                or time.monotonic() >= deadline
            ):
                break
            if time.monotonic() >= next_audit:
                _check_no_watermark_drops(queries)
                next_audit = time.monotonic() + AUDIT_SECONDS
            time.sleep(POLL_SECONDS)
        _stop_between_batches(queries)
    _check_no_watermark_drops(queries)


def _check_no_watermark_drops(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        for progress in query.recentProgress:
            if any(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                raise OutOfOrderError(
                    f"Batch {progress.batchId} of {query.name} lost clicks that came out of broker order. Start anew "
                    "with a larger tolerance or without a rate limit, or sort a recording with `clickweir order`."
                )


def _stop_between_batches(queries: Sequence[StreamingQuery]) -> None:
    deadline = time.monotonic() + GRACE_SECONDS
    while (
        active := [query for query in queries if query.isActive]
    ) and time.monotonic() < deadline:
        for query in active:
            if not query.status["isTriggerActive"]:
                query.stop()
        time.sleep(POLL_SECONDS)


def run_until_stopped(
    queries: Sequence[StreamingQuery], seconds: float | None = None
) -> None:
    """Run `supervise` with graceful shutdown on Ctrl-C and SIGTERM. Must be called from the main thread.

    PySpark's default interrupt handler cancels all jobs, which would fail the queries.
    """
    stop = Event()
    with ExitStack() as cleanup:
        for signum in (signal.SIGINT, signal.SIGTERM):
            previous_handler = signal.signal(signum, lambda *_: stop.set())
            cleanup.callback(signal.signal, signum, previous_handler)
        supervise(queries, seconds, stop)


def await_results(outputs: Sequence[LiveOutput]) -> list[DataFrame]:
    """Wait for all queries to terminate, as they do in a catch-up run, and return their outputs."""
    supervise([output.query for output in outputs])
    return [output.read() for output in outputs]


@contextmanager
def running(output: LiveOutput) -> Iterator[LiveOutput]:
    """Keep a query running inside a `with` block, then process all available data and stop it."""
    try:
        yield output
        output.query.processAllAvailable()
        _check_no_watermark_drops([output.query])
    finally:
        output.query.stop()
