"""Tests for reading, parsing and loading delivered files. The malformed lines are synthetic."""

from datetime import date

import pytest

from tests.made_up import make_dataframe
from tillhouse.plans.file_loads import (
    load_coupons,
    load_monthly_snapshot,
    rejects_table,
)
from tillhouse.plans.lookups import DeliveredLookups
from tillhouse.schemas import COUPON_FILE_LINES, COUPONS, PROMOS, STORES
from tillhouse.sources.delimited import REJECT_LIMIT, parse_lines
from tillhouse.sources.external import ExternalTables
from tillhouse.sources.files import read_coupon_files, read_lookup_files

WELL_FORMED_LINES = {
    "P1;Лавка;001;9000000001;-5": ("P1", "Лавка", 1, 9000000001, -5),
    ';"";;;': (None, "", None, None, None),
    '"a;b";"say ""hi""";" +7 ";-0;2147483647': ("a;b", 'say "hi"', 7, 0, 2147483647),
    " lead  ;tab\t;1;-9223372036854775808;0": (" lead", "tab\t", 1, -(2**63), 0),
    f"   ;{'😀' * 30}     ;{'0' * 40}1;1;1": ("", "😀" * 30, 1, 1, 1),
}
MALFORMED_LINES = {
    'a"b;x;1;1;1': "quoting",
    '"a" ;x;1;1;1': "quoting",
    '"open;x;1': "quoting",
    '"' + '""' * 100_000: "quoting",
    "": "field_count",
    "a;b;no;1": "field_count",
    "a;b;1;1;1;": "field_count",
    "a;b;1.0;1;1": "integer",
    'a;b;"";1;1': "integer",
    "a;b;\t1;1;1": "integer",
    "a;b;١;1;1": "integer",
    f"a;{'x' * 31};2147483648;1;1": "integer",
    f"a;{'x' * 31};1;1;1": "width",
}
COUPON_LINE = "K1;20210101;C1;P1;7;1"


def write_stores_file(lookups_dir, delivered_on: str, text: str) -> None:
    partition_dir = lookups_dir / "target_table=stores" / f"delivered_on={delivered_on}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "list.csv").write_text(text, encoding="utf-8-sig")


def test_parse_lines_returns_values_or_first_error(spark):
    raw_lines = ['a "header', *WELL_FORMED_LINES, *MALFORMED_LINES]
    lines = make_dataframe(
        spark,
        COUPON_FILE_LINES,
        [("f", number, text) for number, text in enumerate(raw_lines, 1)],
    )
    parsed = parse_lines(lines, PROMOS).collect()
    values = {
        row.line_text: tuple(row[name] for name in PROMOS.columns)
        for row in parsed
        if row.well_formed
    }
    assert values == WELL_FORMED_LINES
    assert {
        row.line_text: row.reason for row in parsed if row.reason
    } == MALFORMED_LINES


def test_preserves_line_numbers_across_input_splits(spark, settings, tmp_path):
    raw_lines = [
        "" if number % 7 == 3 else f"строка {number}\r{'x' * (number % 50)}."
        for number in range(1, 901)
    ]
    (tmp_path / "a b+c%.csv").write_bytes("\r\n".join(raw_lines).encode("utf-8-sig"))
    parts_dir = tmp_path / "file_name=large.csv"
    parts_dir.mkdir()
    (parts_dir / "part-1").write_text(
        "\n".join(raw_lines[:400]) + "\n", encoding="utf-8"
    )
    (parts_dir / "part-2").write_text("\n".join(raw_lines[400:]), encoding="utf-8")
    settings({"spark.sql.files.maxPartitionBytes": "3000"})
    lines = sorted(map(tuple, read_coupon_files(spark, str(tmp_path)).collect()))
    assert lines == [
        (name, *line)
        for name in ("a b+c%.csv", "large.csv")
        for line in enumerate(raw_lines, 1)
    ]


@pytest.mark.parametrize(
    ("limit", "rows", "refused"), [(1, 2, ["1", "10", "9"]), (REJECT_LIMIT, 6, ["10"])]
)
def test_rejects_coupon_file_at_reject_limit(
    spark, warehouse, tmp_path, limit, rows, refused
):
    coupons_dir = tmp_path / "coupons"
    coupons_dir.mkdir()
    for error_count in (0, 1, 9, 10):
        (coupons_dir / str(error_count)).write_text(
            "\n".join(
                ["header", COUPON_LINE, *['"unclosed'] * error_count, COUPON_LINE]
            )
        )
    warehouse.table(COUPONS).replace(
        make_dataframe(spark, COUPONS, [("old", None, None, None, None, None)])
    )

    result = load_coupons(warehouse, read_coupon_files(spark, str(coupons_dir)), limit)

    assert (result.rows, result.rejected_lines) == (rows, 20)
    assert sorted(file.file_name for file in result.refused_files.collect()) == refused
    assert (
        warehouse.read(COUPONS).collect()
        == [("K1", "20210101", "C1", "P1", 7, 1)] * rows
    )
    rejects = warehouse.read(rejects_table(COUPONS)).filter("file_name = '1'")
    assert rejects.collect() == [("1", 3, '"unclosed', "quoting")]


def test_lookup_table_is_overwritten_by_latest_valid_snapshot(
    spark, warehouse, tmp_path
):
    lookups_dir = tmp_path / "lookups"
    write_stores_file(lookups_dir, "2021-01-01", "site;LABEL\nK1;too;many")
    write_stores_file(lookups_dir, "2021-02-01", "site;LABEL\nK1;Лавка\nK1;Лавка")
    write_stores_file(lookups_dir, "2021-03-01", "site;LABEL\nK2;Hall\n\nK3;Mill")
    write_stores_file(lookups_dir, "2021-04-01", "site;LABEL\n")
    lines = read_lookup_files(spark, str(lookups_dir))
    warehouse.table(STORES).replace(make_dataframe(spark, STORES, [("K0", "Old")]))

    for month, expected in ((1, [("K0", "Old")]), (3, [("K1", "Лавка")] * 2), (4, [])):
        load_monthly_snapshot(warehouse, lines, STORES, up_to=date(2021, month, 1))
        assert warehouse.read(STORES).collect() == expected


def test_skips_header_of_each_file_in_delivery(spark, warehouse, tmp_path):
    write_stores_file(tmp_path / "lookups", "2021-01-01", "plant;TXT\nK1;Hall")
    next(tmp_path.rglob("list.csv")).with_name("more.csv").write_text(
        "plant;TXT\nK2;Mill"
    )
    DeliveredLookups(str(tmp_path)).reload(warehouse, STORES, None)
    assert sorted(warehouse.read(STORES).collect()) == [("K1", "Hall"), ("K2", "Mill")]


def test_external_tables_are_not_materialized_and_pick_up_new_files(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.__init__", None)
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    write_stores_file(
        tmp_path / "lookups", "2021-01-01", "plant;TXT\r\nK1;Ha\rll\r\n\r\n"
    )
    parts_dir = tmp_path / "coupons" / "file_name=large.csv"
    parts_dir.mkdir(parents=True)
    tables = ExternalTables(spark, "_live")
    tables.declare_files(str(tmp_path))
    assert tables.preview(STORES).collect() == [("K1", "Ha\rll")]
    assert (
        tables.read(COUPONS).dtypes == make_dataframe(spark, COUPONS, []).dtypes
        and tables.read(COUPONS).isEmpty()
    )

    (parts_dir / "part-1").write_text("\n".join([COUPON_LINE] * 11))
    (parts_dir / "part-2").write_text("\n".join([COUPON_LINE] * 10))
    (tmp_path / "coupons" / "refused.csv").write_text(
        "\n".join(["header", COUPON_LINE, *["bad"] * REJECT_LIMIT])
    )
    assert spark.sql("SELECT count(*), sum(material) FROM coupons_live").collect() == [
        (20, 140)
    ]
