"""The monthly job: reload the lookups, load the month's facts, rebuild the cumulative report."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql.functions import col, lit, localtimestamp

from tillhouse.periods import (
    format_compact_date,
    cumulative_period,
    monthly_load_window,
    parse_day,
)
from tillhouse.plans.audit_log import AuditLog
from tillhouse.plans.fact_loads import WindowLoad, reload_window
from tillhouse.plans.lookups import LookupSource
from tillhouse.plans.reporting import build_report
from tillhouse.schemas import BIGINT, FACTS, LOOKUPS, TEXT, TIMESTAMP, TableSpec
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import FactSource
from tillhouse.storage.scratch import short_lived_scratch
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

MONTHLY_JOB = "Monthly run"
FINISHED_STEPS = TableSpec(
    "finished_steps",
    {"run_id": TEXT, "step": TEXT, "row_count": BIGINT, "finished_at": TIMESTAMP},
)


@dataclass(frozen=True)
class MonthlyJob:
    """The monthly job for a warehouse; a scheduler calls ``run`` on the first of each month.

    Consecutive load windows overlap by one day. Using ``reload_window`` as ``load_facts`` stores that
    day once. Using ``append_window`` duplicates it, which matches the retail chain's published figures.
    """

    warehouse: Warehouse
    lookups: LookupSource
    facts: FactSource
    load_facts: Callable[..., WindowLoad] = reload_window
    retry_delay_seconds: float = 0

    def run(self, run_date: date | str, rerun_label: str = "") -> dict[str, int]:
        """Run the pending steps and return the row count of every step.

        Finished steps are checkpointed in the warehouse, so calling this again resumes an interrupted
        run and is a no-op after a completed one. Pass a new ``rerun_label`` to force a rerun of a date.
        A failed step is logged and retried once; a second failure aborts the run.
        """
        day = parse_day(run_date)
        run_id = f"run_{format_compact_date(day)}_{rerun_label}".rstrip("_")
        row_counts = self._finished_steps(run_id)
        for stage in self._stages(day, run_id):
            pending = {
                step: partial(self._run_step, run_id, step, step_fn)
                for step, step_fn in stage.items()
                if step not in row_counts
            }
            row_counts |= run_concurrently(self.warehouse.spark, pending)
        return row_counts

    def _stages(self, day: date, run_id: str) -> list[dict[str, Callable[[], int]]]:
        """Return the stages in execution order. Steps within a stage are independent."""
        window = monthly_load_window(day)
        period = cumulative_period(day)

        def load_fact(spec: TableSpec) -> int:
            return self.load_facts(
                self.warehouse, self.facts, spec, window.start, window.end, run_id
            ).inserted

        return [
            {
                spec.name: partial(self.lookups.reload, self.warehouse, spec, day)
                for spec in LOOKUPS
            },
            {spec.name: partial(load_fact, spec) for spec in FACTS},
            {"report": partial(build_report, self.warehouse, period.start, period.end)},
        ]

    def _run_step(
        self, run_id: str, step: str, step_fn: Callable[[], int], retries: int = 1
    ) -> int:
        try:
            with short_lived_scratch(self.warehouse.spark):
                row_count = step_fn()
        except Exception as error:
            AuditLog(self.warehouse).failure(
                MONTHLY_JOB, f"Step {step} of {run_id}", error
            )
            if not retries:
                raise
            time.sleep(self.retry_delay_seconds)
            return self._run_step(run_id, step, step_fn, retries - 1)
        self._record(run_id, step, row_count)
        return row_count

    def _record(self, run_id: str, step: str, row_count: int) -> None:
        values = (lit(run_id), lit(step), lit(row_count), localtimestamp())
        entry = (
            self.warehouse.spark.range(1, numPartitions=1)
            .select(*values)
            .toDF(*FINISHED_STEPS.columns)
        )
        self.warehouse.table(FINISHED_STEPS).append(entry)
        logger.info("%s finished step %s with %d rows", run_id, step, row_count)

    def _finished_steps(self, run_id: str) -> dict[str, int]:
        steps = self.warehouse.read(FINISHED_STEPS).filter(col("run_id") == run_id)
        return dict(steps.select("step", "row_count").collect())
