"""Tests that streaming results match batch results despite out-of-order data, restarts, replays and compactions."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.compare import assert_matches_sql
from tillhouse.schemas import BILLS_HEAD, BILLS_ITEM, STORES, TableSpec
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import runner, sql
from tillhouse.streaming.counter_feed import CounterSessions, FeedIngest, HourlyTraffic
from tillhouse.streaming.coupons import COUPON_REJECTS, CouponFileIngest, CouponReuse
from tillhouse.streaming.run_log import ErrorBursts
from tillhouse.streaming.sales import (
    DAILY_REVENUE,
    BillMatching,
    DailyRevenue,
    LiveConversion,
)

NUM_BATCHES = 3

# Reference SQL for each job's expected result over the full dataset.
JOBS = {
    FeedIngest: sql.FEED_MESSAGES_SQL,
    HourlyTraffic: sql.HOURLY_TRAFFIC_SQL,
    CounterSessions: sql.COUNTER_SESSIONS_SQL,
    DailyRevenue: sql.STORE_DAILY_REVENUE_SQL,
    BillMatching: sql.MATCHED_BILL_LINES_SQL,
    LiveConversion: sql.DAILY_CONVERSION_SQL,
    CouponReuse: sql.COUPON_REUSE_ALERTS_SQL,
    ErrorBursts: sql.ERROR_BURSTS_SQL,
    CouponFileIngest: sql.PROMO_COUPON_COUNTS_SQL,
}


class CrashingTable(Table):
    """Simulates a process crash by raising after every write that commits a new load."""

    def _write(self, *args) -> int:
        loads_before = self.loads()
        row_count = super()._write(*args)
        if self.loads() != loads_before:
            raise RuntimeError("made-up crash")
        return row_count


class CrashingWarehouse(Warehouse):
    def table(self, spec) -> Table:
        return CrashingTable(self.spark, f"{self.root}/{spec.name}", spec)


def write_input_batch(
    folder: Path, tables: dict, specs: list, batch_index: int
) -> None:
    """Write a third of each table's rows and of the coupon files, regardless of event time."""
    for spec in specs:
        (folder / f"{spec.name}.parquet").mkdir(exist_ok=True)
        batch = made_up.make_arrow_table(
            spec, tables[spec.name][batch_index::NUM_BATCHES]
        )
        pq.write_table(
            batch, folder / f"{spec.name}.parquet" / f"wave-{batch_index}.parquet"
        )
    (folder / "coupons").mkdir(exist_ok=True)
    for file_index, (name, lines) in enumerate(
        groupby(sorted(tables["coupon_file_lines"]), lambda line: line[0])
    ):
        if file_index % NUM_BATCHES == batch_index:
            (folder / "coupons" / name).write_text(
                "".join(f"{text}\n" for _, _, text in lines), encoding="utf-8"
            )


def run_in_waves(spark, job_type, tables: dict, whole_dir: str, folder: Path) -> None:
    """Restart the job for each input batch, crash it after each write in the last batch, and verify the result."""

    def run_job(warehouse_type):
        return job_type.on(
            Dataset(spark, folder), warehouse_type(spark, str(folder / "warehouse"))
        ).catch_up()

    for spec in job_type.complete:
        pq.write_table(
            made_up.make_arrow_table(spec, tables[spec.name]),
            folder / f"{spec.name}.parquet",
        )
    for batch_index in range(NUM_BATCHES - 1):
        write_input_batch(folder, tables, job_type.streamed, batch_index)
        run_job(Warehouse)
    write_input_batch(folder, tables, job_type.streamed, NUM_BATCHES - 1)
    for crash_count in range(10):
        try:
            result = run_job(CrashingWarehouse)
            break
        except Exception as error:
            assert "made-up crash" in str(error)
    assert 0 < crash_count < 9
    assert_matches_sql(result, whole_dir, JOBS[job_type])
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    assert all(
        len(warehouse.table(TableSpec(name, {})).current_loads()) < NUM_BATCHES
        for name in warehouse.table_names()
    )


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Yield a future per job. Jobs run concurrently because each mostly waits on small micro-batches."""
    tables = made_up.generate_dirty_tables(seed=2)
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    whole_dir = made_up.write_tables(tmp_path_factory.mktemp("whole"), **tables)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(JOBS)) as pool:
        patch.setattr("tillhouse.storage.table.COMPACT_AFTER", NUM_BATCHES - 1)
        yield {
            job: pool.submit(
                run_in_waves,
                spark,
                job,
                tables,
                whole_dir,
                tmp_path_factory.mktemp(job.name),
            )
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_records_are_processed_exactly_once(outcomes, job):
    outcomes[job].result()


def test_starting_stream_preserves_session_config(spark, outcomes):
    for future in outcomes.values():
        future.exception()
    assert {spark.conf.get(name, None) for name in runner.STATE_STORE_SETTINGS} == {
        None
    }


def test_running_stream_ingests_new_file_and_quarantines_malformed_line(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = CouponFileIngest(warehouse, str(landing_dir))
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        (tmp_path / "new.csv").write_text("header\nK1;;C1;P1;7;1\ntoo;short\n")
        (tmp_path / "new.csv").rename(landing_dir / "new.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().collect() == [("P1", 1, 1, 1, 1)]
    assert warehouse.read(COUPON_REJECTS).collect() == [
        ("new.csv", 3, "too;short", "field_count")
    ]


def test_running_stream_counts_lines_with_on_time_or_late_headers(
    spark, warehouse, tmp_path
):
    def write_input_file(spec, name: str, rows: list[tuple]) -> None:
        (tmp_path / f"{spec.name}.parquet").mkdir(exist_ok=True)
        pq.write_table(made_up.make_arrow_table(spec, rows), tmp_path / "landing")
        (tmp_path / "landing").rename(tmp_path / f"{spec.name}.parquet" / name)

    for spec, rows in (
        (STORES, [("K1", "Hall")]),
        (BILLS_HEAD, []),
        (BILLS_ITEM, [made_up.line(1)]),
    ):
        write_input_file(spec, "first", rows)
    job = DailyRevenue.on(Dataset(spark, tmp_path), warehouse)
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        write_input_file(
            BILLS_HEAD, "second", [(1, "K1", made_up.DAY), (2, "K1", made_up.DAY)]
        )
        assert [row.revenue for row in job.result().collect()] == [120]
        write_input_file(BILLS_ITEM, "second", [made_up.line(2, netval=1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        job.result().collect()
        == warehouse.read(DAILY_REVENUE).collect()
        == [("K1", made_up.DAY, 2, 141, 4, 0)]
    )
