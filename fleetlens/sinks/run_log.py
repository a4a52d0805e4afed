"""Audit log of batch job steps, streaming micro-batches and their failures."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from fleetlens.folders import HadoopFolder

LOADED, FAILED = "loaded", "failed"
COUNT_FIELDS = ("rows_read", "rows_repeated", "rows_set_aside", "rows_kept")

_ENTRY_SCHEMA = f"""
    run_id string, step string, path string, started_at timestamp_ntz, ended_at timestamp_ntz,
    status string, {" bigint, ".join(COUNT_FIELDS)} bigint, error_message string
"""
_LAST_EVENT_TIMEOUT_SECONDS = 60

_logger = logging.getLogger(__name__)


class RunLog:
    """Writes one run's log entries to a folder shared by all runs.

    Each entry is a JSON file written directly by the driver. Entries therefore appear immediately
    and atomically, steps can finish concurrently, and failures are logged even if the cluster can
    no longer run jobs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.run_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        self._folder = HadoopFolder(spark, path)
        self._numbers = count(1)
        self._folder.create()

    def note(
        self, step: str, status: str, started_at: datetime, **extra_fields: object
    ) -> None:
        """Append an entry for a finished step. ``extra_fields`` set additional log columns."""
        entry = {"run_id": self.run_id, "step": step, "status": status}
        entry |= {"started_at": started_at, "ended_at": utc_now(), **extra_fields}
        payload = json.dumps(
            entry, default=lambda dt: dt.isoformat(timespec="milliseconds")
        )
        self._folder.write_note(
            f"{self.run_id}-{next(self._numbers)}.json", f"{payload}\n"
        )
        _logger.log(logging.ERROR if status == FAILED else logging.INFO, "%s", payload)

    def all_runs(self) -> DataFrame:
        return self.spark.read.json(self.path, _ENTRY_SCHEMA)

    def this_run(self) -> DataFrame:
        return self.spark.read.json(
            self.path, _ENTRY_SCHEMA, pathGlobFilter=f"{self.run_id}-*"
        )

    @contextmanager
    def following_streams(self) -> Iterator[None]:
        """Log every micro-batch and streaming query failure in the session within this context."""
        listener = _StreamListener(self)
        self.spark.streams.addListener(listener)
        try:
            yield
        finally:
            listener.await_ended(
                {str(query.runId) for query in self.spark.streams.active}
            )
            self.spark.streams.removeListener(listener)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all other timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


class _StreamListener(StreamingQueryListener):
    def __init__(self, log: RunLog):
        self._log = log
        self._started = {}
        self._change = Condition()

    def onQueryStarted(self, event) -> None:
        self._started[str(event.runId)] = utc_now()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        started_at = datetime.fromisoformat(progress.timestamp).replace(tzinfo=None)
        self._log.note(
            f"stream {progress.id}, batch {progress.batchId}",
            LOADED,
            started_at,
            ended_at=started_at + timedelta(milliseconds=progress.batchDuration),
            path=", ".join(source.description for source in progress.sources),
            rows_read=progress.numInputRows,
        )

    def onQueryTerminated(self, event) -> None:
        with self._change:
            started_at = self._started.pop(str(event.runId), None)
            if event.exception:
                error_message = event.exception.partition("\n\tat ")[0]
                self._log.note(
                    f"stream {event.id}",
                    FAILED,
                    started_at,
                    error_message=error_message,
                )
            self._change.notify_all()

    def await_ended(self, active_run_ids: set[str]) -> None:
        """Wait for each stopped query's termination event. Events are ordered but asynchronous."""
        with self._change:
            self._change.wait_for(
                lambda: self._started.keys() <= active_run_ids,
                _LAST_EVENT_TIMEOUT_SECONDS,
            )
