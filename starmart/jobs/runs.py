"""Resumable table-by-table loads with checkpointing and audit logging."""

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import chain, takewhile
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.concurrency import side_by_side
from starmart.session import create_small_dataframe
from starmart.storage.table import Table
from starmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

AUDIT_TABLE = "audit.loads"
# Rows with a null step are layer-level audit records.
AUDIT_SCHEMA = """
    run_id string, attempt int, layer string, step int, table_name string, status string,
    rows_read bigint, rows_written bigint, rows_rejected bigint,
    started_at timestamp, seconds double, error string
"""
AuditEntry = dict[str, Any]

_PROGRESS_KEY = "load"


@dataclass(frozen=True)
class StepResult:
    """The tables staged by a load step, and its row counts keyed by audit column name."""

    tables: Mapping[str, Table] = field(default_factory=dict)
    counts: Mapping[str, int] = field(default_factory=dict)


Step = Callable[[], StepResult]


class LoadFailed(Exception):
    """Raised when a table fails to load. That table and all later ones are left unchanged."""


class LoadRejectedError(LoadFailed):
    """Raised when a table's input fails validation. ``evidence`` is published for diagnosis."""

    def __init__(self, message: str, evidence: StepResult) -> None:
        super().__init__(message)
        self.evidence = evidence


class LoadStopped(Exception):
    """Raised when the run reaches its ``stop_before`` table."""


@dataclass
class RunProgress:
    """Checkpoint state needed to resume a run in a new process.

    Attributes:
        settings: JSON-serialisable values reused by later attempts.
        finished: row counts for each completed ``layer.table``, which is not reloaded on resume.
        held_back: staged tables waiting to be published in a single release.
    """

    run_id: str
    attempt: int = 0
    settings: dict[str, Any] = field(default_factory=dict)
    finished: dict[str, dict[str, int]] = field(default_factory=dict)
    held_back: dict[str, dict[str, Any]] = field(default_factory=dict)


class LoadRun:
    """A warehouse load spanning one or more attempts. The warehouse stores its last run's state."""

    def __init__(
        self, warehouse: Warehouse, progress: RunProgress, stop_before: str | None
    ) -> None:
        self.warehouse = warehouse
        self.settings = progress.settings
        self._progress = progress
        self._stop_before = stop_before
        progress.attempt += 1
        self._save()

    @classmethod
    def start(
        cls, warehouse: Warehouse, stop_before: str | None = None, **settings
    ) -> "LoadRun":
        """Start a run that raises ``LoadStopped`` at ``stop_before``, a ``layer.table`` name."""
        return cls(
            warehouse, RunProgress(uuid.uuid4().hex, settings=settings), stop_before
        )

    @classmethod
    def resume(cls, warehouse: Warehouse, **setting_overrides) -> "LoadRun":
        """Resume the warehouse's last run as a new attempt, without reloading completed tables."""
        progress = get_last_progress(warehouse)
        progress.settings.update(setting_overrides)
        return cls(warehouse, progress, stop_before=None)

    def held_back(self, name: str) -> DataFrame:
        """Read a table that this run has staged but not yet published."""
        return Table(**self._progress.held_back[name]).scan(self.warehouse.spark)

    def load(
        self,
        layer: str,
        *step_groups: Mapping[str, Step],
        together: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Load a layer's tables, stopping at the first error, and append to the audit table.

        Step groups run sequentially. Tables within a group are written concurrently but
        published in order, so a failure leaves the same state as a sequential load would.
        With ``together``, all tables are staged first, then published atomically with ``notes``.
        """
        layer_entry: AuditEntry = {"status": "stopped"}
        entries = {
            table: {"step": step, "table_name": table, "status": "skipped"}
            for step, table in enumerate(chain(*step_groups), start=1)
        }
        try:
            with _timed(layer_entry), _record_outcome(layer_entry):
                for group in step_groups:
                    steps = {
                        f"{layer}.{table}": (group[table], entries[table])
                        for table in group
                    }
                    self._load_wave(steps, hold_back=together)
                if together:
                    self._publish_held_back(notes or {})
        finally:
            self._append_audit(layer, [*entries.values(), layer_entry])

    def _load_wave(
        self, steps: Mapping[str, tuple[Step, AuditEntry]], hold_back: bool
    ) -> None:
        finished = self._progress.finished
        for name in finished.keys() & steps.keys():
            steps[name][1].update(finished[name], status="kept")
        pending = [name for name in steps if name not in finished]
        to_run = list(takewhile(lambda name: name != self._stop_before, pending))

        actions = [partial(_run_timed, *steps[name]) for name in to_run]
        with side_by_side(self.warehouse.spark, actions) as futures:
            for name, future in zip(to_run, futures, strict=True):
                self._finish(name, future, steps[name][1], hold_back)
        if to_run != pending:
            raise LoadStopped(f"stopped before {self._stop_before}")

    def _finish(
        self, name: str, future: Future[StepResult], entry: AuditEntry, hold_back: bool
    ) -> None:
        """Wait for a step and checkpoint its progress in the same release as its tables."""
        try:
            with _record_outcome(entry):
                result = future.result()
                self._progress.finished[name] = dict(result.counts)
                if hold_back:
                    self._progress.held_back |= asdict(result)["tables"]
                self._save({} if hold_back else result.tables)
        except LoadRejectedError as rejection:
            entry.update(rejection.evidence.counts)
            self.warehouse.publish(rejection.evidence.tables)
            raise
        except Exception as error:
            raise LoadFailed(f"{name}: {error}") from error
        entry.update(result.counts)
        logger.info("%s: %s in %.1f s", name, dict(result.counts), entry["seconds"])

    def _publish_held_back(self, notes: Mapping[str, Any]) -> None:
        tables = {
            name: Table(**metadata)
            for name, metadata in self._progress.held_back.items()
        }
        self._progress.held_back = {}
        self._save(tables, **notes)

    def _save(self, tables: Mapping[str, Table] | None = None, **notes: Any) -> None:
        self.warehouse.publish(tables, {_PROGRESS_KEY: asdict(self._progress), **notes})

    def _append_audit(self, layer: str, entries: list[AuditEntry]) -> None:
        run_info = {
            "run_id": self._progress.run_id,
            "attempt": self._progress.attempt,
            "layer": layer,
        }
        audit_df = create_small_dataframe(
            self.warehouse.spark, (run_info | entry for entry in entries), AUDIT_SCHEMA
        )
        base_release = self.warehouse.latest()
        audit_table = self.warehouse.stage_append(AUDIT_TABLE, audit_df.coalesce(1))
        self.warehouse.publish({AUDIT_TABLE: audit_table}, base=base_release)


def get_last_progress(warehouse: Warehouse) -> RunProgress:
    """Return the checkpointed progress of the warehouse's last run."""
    checkpoint = warehouse.latest().notes.get(_PROGRESS_KEY)
    if checkpoint is None:
        raise LookupError(f"nothing has been loaded into {warehouse.root}")
    return RunProgress(**deepcopy(checkpoint))


def get_last_audit(warehouse: Warehouse) -> DataFrame:
    """Return the table-level audit records for all attempts of the last run."""
    is_last_run = col("run_id") == get_last_progress(warehouse).run_id
    return warehouse.read(AUDIT_TABLE).filter(is_last_run & col("step").isNotNull())


def _run_timed(step: Step, entry: AuditEntry) -> StepResult:
    with _timed(entry):
        return step()


@contextmanager
def _timed(entry: AuditEntry) -> Iterator[None]:
    entry["started_at"] = datetime.now(UTC)
    start_time = time.monotonic()
    try:
        yield
    finally:
        entry["seconds"] = time.monotonic() - start_time


@contextmanager
def _record_outcome(entry: AuditEntry) -> Iterator[None]:
    try:
        yield
    except LoadStopped:
        raise
    except Exception as error:
        entry.update(status="failed", error=str(error))
        raise
    entry["status"] = "loaded"
