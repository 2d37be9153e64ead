"""Builders for small test tables. All values, including the malformed lines, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import schemas
from tillhouse.functions.text import strip_padding
from tillhouse.schemas import TableSpec

SOURCE_TABLES = (
    *schemas.FACTS,
    *schemas.LOOKUPS,
    schemas.PROMO_PERIODS,
    schemas.COUPON_FILE_LINES,
    schemas.LOOKUP_FILE_LINES,
    schemas.TRAFFIC_FEED,
    schemas.LOG_CALLS,
    schemas.REPORT_REQUESTS,
)
DAY = date(2021, 1, 15)


def make_arrow_table(spec: TableSpec, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema))


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all source tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for spec in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(spec, tables.get(spec.name, [])),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


class InMemoryDataset:
    """A test double for ``Dataset`` backed by in-memory source tables."""

    def __init__(self, spark: SparkSession, **tables: list[tuple]):
        self.spark = spark
        self.tables = tables

    def read(self, spec: TableSpec) -> DataFrame:
        return strip_padding(
            make_dataframe(self.spark, spec, self.tables.get(spec.name, []))
        )

    def read_window(self, spec: TableSpec, window) -> DataFrame:
        return self.read(spec).where(window.contains(spec.date_column))


def line(
    billnum=1, material=7, qty=2, netval=100, tax=20, calday=DAY, billitem=1
) -> tuple:
    """Build a bill line item whose POS amount equals its gross amount (``netval + tax``)."""
    netval, tax = (
        None if amount is None else Decimal(str(amount)) for amount in (netval, tax)
    )
    return (
        billnum,
        billitem,
        material,
        qty,
        netval,
        tax,
        None if None in (netval, tax) else netval + tax,
        calday,
    )


_PLANTS = ["K1", "K1   ", "K2", "K3", "K4", "k1", " K1", "", "K1-WEB", "Ж9"]
_PROMO_CODES = ["P1", "P1  ", "P2", "P3", "P4", "P5", "p1", ""]
_COUPON_NUMBERS = [*(f"C{number}" for number in range(90)), "C1  ", "c1", "", "   "]
_BILLS = [-3, 0, *range(1, 70), 2**62]
_MATERIALS = [-1, *range(1, 9), 9_000_000_001]
_DAYS = [
    *(
        date(2021, month, 1) + timedelta(days=offset)
        for month in range(1, 7)
        for offset in (-1, 0, 6, 7, 14)
    ),
    *(date(2021, 5, day) for day in (17, 18)),
]
_FULL_HOURS = [f"{hour:02}0000" for hour in (0, 8, 9, 9, 10, 10, 11, 15, 21, 22)]
_TIMES = [*_FULL_HOURS, "093000", "235959", "240000", "9:00", ""]
_DATE_STRINGS = [
    *(
        "20210101",
        "2021-02-28",
        "20210201",
        "2021-05-31",
        "00010101",
        "9999-12-31",
        "15.01.2021",
        "15821010",
    ),
    *(
        "20210230",
        "00000101",
        "20210101 ",
        "20210101\n",
        "2021-1-1",
        "２０２１０１０１",
        "",
        "31.04.2021",
    ),
]
# 45-minute intervals, some offset by one microsecond, spanning the European DST transition.
_TIMESTAMPS = [
    datetime(2021, 3, 27, 22) + timedelta(minutes=45 * step, microseconds=offset)
    for step in range(40)
    for offset in (0, 0, 1)
]
_AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.01", "-0.05", "1", "10.05", "99.99", "-40", "1234567890.12")
]
_NAMES = ["Hall", "Hall  ", 'The "Old"; Mill', "Лавка", ""]
_COUNTERS = ["F1", "F1 ", "F2", ""]
_COUPON_VALUE_POOLS = (
    _PLANTS,
    _DATE_STRINGS[:8],
    _COUPON_NUMBERS,
    _PROMO_CODES,
    _MATERIALS,
    _BILLS,
)
_LOOKUP_VALUE_POOLS = {
    "stores": (_PLANTS, _NAMES),
    "promos": (
        _PROMO_CODES,
        _NAMES[:2],
        [1, 2, 2, 7],
        _MATERIALS,
        [-250, -20, 0, 20, 99, 100, 230],
    ),
    "promo_types": ([1, 2], _NAMES),
}
_MALFORMED_COUPON_LINES = [
    *(
        "",
        ";",
        '"open',
        'a"b',
        '"a"b;c',
        ' "a";b',
        '"' + 'x""' * 3000 + '"',
        ";" * 4000,
    ),
    *("a;b;c;d;1.5;2", 'a;b;c;d;"";2', f"a;b;c;d;1;{2**63}", "K1234567890;b;c;d;1;2"),
]


class _DirtyDataGenerator(random.Random):
    """Samples rows from small value pools so that nulls, duplicates, ties and boundary values often coincide."""

    def pick(self, values):
        return None if self.random() < 0.06 else self.choice(values)

    def rows(self, count: int, *value_pools) -> list[tuple]:
        sampled_rows = [tuple(map(self.pick, value_pools)) for _ in range(count)]
        return sampled_rows + self.choices(sampled_rows, k=count // 8)

    def events(self, timestamps: list[datetime], *value_pools) -> list[tuple]:
        return [
            (3 * i, self.choice(timestamps), *map(self.pick, value_pools))
            for i in self.sample(range(260), 260)
        ]

    def field(self, value) -> str:
        if value is None:
            return ""
        text = str(value)
        must_quote = text == "" or ";" in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or self.random() < 0.2
            else text
        )

    def file(
        self, file_key: tuple, rows: list[tuple], malformed_lines: list[str]
    ) -> list[tuple]:
        raw_lines = [
            *(";".join(map(self.field, row)) for row in rows),
            *malformed_lines,
        ]
        self.shuffle(raw_lines)
        return [
            (*file_key, line_number, text)
            for line_number, text in enumerate(['\ufeffany;"header', *raw_lines], 1)
        ]

    def coupon_files(self, coupons: list[tuple]) -> list[tuple]:
        updates = [(self.pick(_PLANTS), *row[1:]) for row in coupons[:30]] + coupons[
            20:60
        ]
        lines = self.file(("only header.csv",), [], [])
        for name, error_count in {
            "a.csv": 0,
            "b+c%20.csv": 0,
            "d=1.csv": 1,
            "e.csv": 9,
            "f.csv": 10,
            "g.csv": 12,
        }.items():
            rows = self.sample(updates, 25) + self.rows(
                16, *_COUPON_VALUE_POOLS[:4], ["+007", " 3 ", -1], _BILLS
            )
            lines += self.file(
                (name,), rows, self.sample(_MALFORMED_COUPON_LINES, error_count)
            )
        return lines

    def list_files(self) -> list[tuple]:
        lines = self.file(("other", DAY), [("x",)], [])
        for target_table, value_pools in _LOOKUP_VALUE_POOLS.items():
            base_rows = self.rows(8, *value_pools)
            for month in range(1, 7):
                rows = self.sample(base_rows, 7) + self.rows(1, *value_pools)
                lines += self.file(
                    (target_table, date(2021, month, 1)),
                    rows,
                    ['a"b'] if self.random() < 0.3 else [],
                )
        return lines


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate a small set of dirty, edge-case rows for every source table."""
    gen = _DirtyDataGenerator(seed)
    stores = [
        ("K1  ", "Hall"),
        ("K1", "Hall"),
        ("K2", None),
        ("K2", ""),
        ("K1-WEB", "Web"),
    ]
    coupons = gen.rows(130, *_COUPON_VALUE_POOLS) + gen.rows(
        20, _PLANTS, _DATE_STRINGS, *_COUPON_VALUE_POOLS[2:]
    )
    full_day_traffic = [
        ("K2", day, f"{hour:02}0000", counter, hour)
        for day in _DAYS[10:16]
        for counter in gen.sample(["F1", "F2", "F3", ""], 3)
        for hour in range(9, 22)
    ]
    feed_days = [
        *(day.isoformat() for day in _DAYS[:5]),
        "2021-07-01",
        "2021-02-30",
        "20210101",
        "",
    ]
    feed = gen.events(
        _TIMESTAMPS, _PLANTS[:4], feed_days, _TIMES, _COUNTERS, [-1, 0, 3, 8]
    )
    log_types = ["INFO", "INFO", "info", "ERROR", "Error", "warn", "INFO "]
    messages = [
        "Start job",
        "start job",
        "End job",
        "5 rows inserted",
        "007 rows inserted",
        "5 rows inserted\n",
        "",
    ]
    request_dates = [None, *_DATE_STRINGS[:6], *_DATE_STRINGS]
    requests = gen.rows(55, [*_DAYS, date(2024, 2, 1)], request_dates, request_dates)
    return {
        "stores": stores + gen.rows(5, *_LOOKUP_VALUE_POOLS["stores"]),
        "promos": gen.rows(16, *_LOOKUP_VALUE_POOLS["promos"]),
        "promo_types": gen.rows(4, *_LOOKUP_VALUE_POOLS["promo_types"]),
        "coupons": coupons,
        "bills_head": gen.rows(120, _BILLS, _PLANTS, _DAYS),
        "bills_item": gen.rows(
            700,
            _BILLS,
            range(30),
            _MATERIALS,
            [-2, 0, 1, 1, 2, 3],
            *[_AMOUNTS] * 3,
            _DAYS,
        ),
        "traffic": full_day_traffic
        + gen.rows(
            900, _PLANTS, _DAYS[:12], _TIMES, _COUNTERS, [-1, 0, 0, 3, 4, 5, 6, 400]
        ),
        "coupon_file_lines": gen.coupon_files(coupons),
        "lookup_file_lines": gen.list_files(),
        "traffic_feed": feed + feed[:40],
        "log_calls": gen.events(
            _TIMESTAMPS[:20], log_types, messages, ["Job", "JOB", "Отчёт"], "ab"
        ),
        "report_requests": [
            (request_id, *request) for request_id, request in enumerate(requests)
        ],
        "promo_periods": gen.rows(12, _PROMO_CODES, _DAYS, _DAYS),
    }
