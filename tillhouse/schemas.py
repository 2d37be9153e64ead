"""Schemas and partitioning of the retail chain's source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(17, 2)
MONEY = DecimalType(38, 2)
EXACT_MONEY = DecimalType(38, 4)

BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning.

    ``CharType(n)`` declares a string of at most n characters; it is stored as a plain string without
    padding. ``date_column`` is the column that window loads filter on, and ``by_day`` partitions by it
    so that date range queries can prune partitions. Alternatively, ``bucket`` is a SQL expression that
    computes each row's partition. ``free_text`` marks a source whose strings aren't padded, so trailing
    spaces are significant.
    """

    name: str
    columns: Mapping[str, DataType]
    date_column: str | None = None
    by_day: bool = False
    bucket: str | None = None
    free_text: bool = False

    @property
    def partition_column(self) -> str | None:
        return self.date_column if self.by_day else self.bucket and BUCKET_COLUMN

    @property
    def widths(self) -> dict[str, int]:
        return {
            name: dtype.length
            for name, dtype in self.columns.items()
            if isinstance(dtype, CharType)
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(*column) for column in self.without_widths().columns.items()]
        )

    def without_widths(self) -> TableSpec:
        """Return a copy of this spec without string length limits."""
        return replace(
            self, columns={**self.columns, **dict.fromkeys(self.widths, TEXT)}
        )

    def companion(self, suffix: str, **extra_columns: DataType) -> TableSpec:
        """Return a spec for an auxiliary table, such as a quarantine, with these columns plus ``extra_columns``."""
        return TableSpec(
            f"{self.name}_{suffix}",
            {**self.without_widths().columns, **extra_columns},
            self.date_column,
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns. A missing column or an overflowing value is an error."""
        return df.select(*self.columns).to(self.schema)


# The source systems allow ten characters for a store code; the fact tables allow only four.
TRAFFIC = TableSpec(
    "traffic",
    {
        "plant": CharType(4),
        "traffic_date": DATE,
        "traffic_time": TEXT,
        "frame_id": TEXT,
        "quantity": INT,
    },
    date_column="traffic_date",
    by_day=True,
)
BILLS_HEAD = TableSpec(
    "bills_head",
    {"billnum": BIGINT, "plant": CharType(4), "calday": DATE},
    date_column="calday",
    by_day=True,
)
BILLS_ITEM = TableSpec(
    "bills_item",
    {
        "billnum": BIGINT,
        "billitem": BIGINT,
        "material": BIGINT,
        "qty": BIGINT,
        "netval": AMOUNT,
        "tax": AMOUNT,
        "rpa_sat": AMOUNT,
        "calday": DATE,
    },
    date_column="calday",
    by_day=True,
)

STORES = TableSpec("stores", {"plant": CharType(10), "plant_txt": CharType(30)})
COUPONS = TableSpec(
    "coupons",
    {
        "plant": CharType(10),
        "coupon_day": CharType(20),
        "coupon_num": CharType(30),
        "coupon_promo": CharType(50),
        "material": BIGINT,
        "bill": BIGINT,
    },
    # Bill numbers increase over time, so a batch of recent coupons touches few of these million-bill buckets.
    bucket="pmod(bill div 1000000, 4096)",
)
PROMOS = TableSpec(
    "promos",
    {
        "coupon_promo": CharType(40),
        "promo_name": CharType(30),
        "promo_type": INT,
        "material": BIGINT,
        "discount": INT,
    },
)
PROMO_TYPES = TableSpec("promo_types", {"promo_type": INT, "promo_txt": CharType(50)})
PROMO_PERIODS = TableSpec(
    "promo_periods", {"coupon_promo": CharType(40), "first_day": DATE, "last_day": DATE}
)

_FILE_LINE_COLUMNS = {"line_no": INT, "line_text": TEXT}
COUPON_FILE_LINES = TableSpec(
    "coupon_file_lines", {"file_name": TEXT, **_FILE_LINE_COLUMNS}, free_text=True
)
LOOKUP_FILE_LINES = TableSpec(
    "lookup_file_lines",
    {"target_table": TEXT, "delivered_on": DATE, **_FILE_LINE_COLUMNS},
    free_text=True,
)
TRAFFIC_FEED = TableSpec(
    "traffic_feed",
    {
        "message_id": BIGINT,
        "sent_at": TIMESTAMP,
        "plant": TEXT,
        "traffic_date": TEXT,
        "traffic_time": TEXT,
        "frame_id": TEXT,
        "quantity": INT,
    },
)
LOG_CALLS = TableSpec(
    "log_calls",
    {
        "call_id": BIGINT,
        "called_at": TIMESTAMP,
        "log_type": TEXT,
        "log_message": TEXT,
        "log_location": TEXT,
        "log_user": TEXT,
    },
    free_text=True,
)
REPORT_REQUESTS = TableSpec(
    "report_requests",
    {"request_id": BIGINT, "run_date": DATE, "start_text": TEXT, "end_text": TEXT},
    free_text=True,
)

FACTS = (TRAFFIC, BILLS_HEAD, BILLS_ITEM)
MONTHLY_SNAPSHOTS = (STORES, PROMOS, PROMO_TYPES)
LOOKUPS = (*MONTHLY_SNAPSHOTS, COUPONS)
