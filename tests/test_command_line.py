from datetime import datetime

import pytest

from tests.made_up import DAY, line, write_tables
from tillhouse.cli import main, discover_queries
from tillhouse.marts.daily import DAILY_REPORT
from tillhouse.streaming.counter_feed import FEED_MESSAGES

FILES = {
    "lookups/target_table=stores/delivered_on=2021-01-01/list.csv": "site;name\nK1;Hall",
    "lookups/target_table=promos/delivered_on=2021-01-01/list.csv": "code;name;type;article;off\nP1;Deal;001;7;50",
    "coupons/january.csv": "site;day;number;code;article;bill\nK1;20210115;C1;P1;7;1",
}


@pytest.fixture
def deliveries(tmp_path) -> str:
    for name, text in FILES.items():
        path = tmp_path / "deliveries" / name
        path.parent.mkdir(parents=True)
        path.write_text(text)
    return str(tmp_path / "deliveries")


def test_init_is_idempotent_and_tables_are_queryable(
    spark, warehouse, deliveries, tmp_path, capsys
):
    traffic = [("K1", DAY, "090000", "F1", 4)]
    facts_dir = write_tables(
        tmp_path, bills_head=[(1, "K1", DAY)], bills_item=[line()], traffic=traffic
    )
    warehouse_args = ["--warehouse", warehouse.root]
    period_args = ["--start", "20210101", "--end", "2021-02-28"]
    for attempt in ("first", "second"):
        output = str(tmp_path / attempt)
        main(
            [
                "init",
                *warehouse_args,
                *period_args,
                "--deliveries",
                deliveries,
                "--facts",
                facts_dir,
                "--output",
                output,
            ]
        )
        totals = {
            row.table_name: tuple(row)[1:]
            for row in spark.read.parquet(output).collect()
        }
        assert totals["report"] == (1, 120, 4)
        assert totals["bills_item"] == (1, 120, None)
        assert totals["logs"] == (3, None, None)

    main(
        [
            "sql",
            "SELECT revenue_no_discounts FROM report_20210101_to_20210228 JOIN stores USING (plant)",
            *warehouse_args,
        ]
    )
    assert "70.00" in capsys.readouterr().out
    main(
        [
            "query",
            "segment_row_counts",
            "--data",
            f"warehouse:{warehouse.root}",
            "--output",
            str(tmp_path / "skew"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "skew")).filter("row_count = 1").count() == 3
    )


def test_individual_commands_update_warehouse(spark, warehouse, deliveries, tmp_path):
    feed = [(1, datetime(2021, 1, 15, 10), "K1", "2021-01-15", "090000", "F1", 4)]
    data_dir = write_tables(
        tmp_path, bills_head=[(1, "K1", DAY)], bills_item=[line()], traffic_feed=feed
    )
    period_args = ["--start", "20210115", "--end", "20210115"]
    for command in (
        ["load-lookup", "stores", "--deliveries", deliveries],
        ["merge-coupons", "--deliveries", deliveries],
        ["load-facts", "bills_head", "--facts", data_dir, *period_args],
        ["load-facts", "bills_item", "--facts", data_dir, *period_args, "--append"],
        ["merge-traffic", "--data", data_dir],
        ["maintain"],
        ["daily", *period_args],
        ["stream", "feed_ingest", "--data", data_dir],
    ):
        main([*command, "--warehouse", warehouse.root])
    assert warehouse.read(DAILY_REPORT).select(
        "revenue", "coupons_used", "conversion"
    ).collect() == [(120, 1, 0.25)]
    assert warehouse.read(FEED_MESSAGES).count() == 1


def test_delivered_files_can_be_queried_without_loading(spark, deliveries, capsys):
    statement = "SELECT sum(discount + bill) FROM coupons_ext JOIN promos_ext USING (coupon_promo)"
    main(["sql-files", statement, "--deliveries", deliveries])
    assert "|51 " in capsys.readouterr().out
    main(["preview", "stores", "--deliveries", deliveries])
    assert "Hall" in capsys.readouterr().out


def test_builtin_queries_are_documented_and_run_by_name(spark, sample_dir, capsys):
    assert all(query.__doc__ for query in discover_queries().values())
    main(["query", "report_request_periods", "--data", sample_dir])
    assert "report_20210101_to_20210228" in capsys.readouterr().out


def test_rejects_invalid_date_before_running_command(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "report",
                "--warehouse",
                "unused",
                "--start",
                "20210101",
                "--end",
                "20210230",
            ]
        )
    assert "20210230" in capsys.readouterr().err
