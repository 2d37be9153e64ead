from collections import Counter
from datetime import date

import pytest

from tests.made_up import make_dataframe
from tillhouse.periods import Period
from tillhouse.schemas import BILLS_HEAD
from tillhouse.sources.database import SOURCE_CONF_PREFIX, Database
from tillhouse.sources.external import ExternalTables

JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))
HEADERS = [
    (1, "K1      ", JANUARY),
    (-2, "K1", FEBRUARY),
    (-2, "K1", FEBRUARY),
    (None, None, date(2021, 2, 14)),
    (4, "K1-WEB", FEBRUARY),
    (-(2**63), "", MARCH),
    (6, "K1", date(2021, 3, 2)),
    (7, "K1", None),
]


@pytest.fixture(scope="module")
def database_url(spark, in_process_database) -> str:
    headers = make_dataframe(spark, BILLS_HEAD, HEADERS).toDF(
        "BILLNUM", "PLANT", "CALDAY"
    )
    headers.write.jdbc(in_process_database, "bills_head")
    return in_process_database


@pytest.mark.parametrize("slices", [1, 2, 7, 40])
def test_partitioned_jdbc_scan_reads_each_row_in_window_once(
    spark, database_url, slices
):
    df = Database(spark, database_url, slices=slices).scan(
        BILLS_HEAD, Period(JANUARY, MARCH)
    )
    assert slices / 2 < df.rdd.getNumPartitions() <= slices
    assert Counter(map(tuple, df.collect())) == Counter(
        [(1, "K1", JANUARY), *HEADERS[1:6]]
    )


def test_source_table_can_be_remapped_in_config(spark, settings, database_url):
    subquery = "(SELECT 2 * billnum AS billnum, plant, calday FROM bills_head WHERE billnum > 0) receipts"
    settings(
        {
            SOURCE_CONF_PREFIX + "url": database_url,
            SOURCE_CONF_PREFIX + "table.bills_head": subquery,
        }
    )
    df = Database.from_settings(spark).read_window(BILLS_HEAD, Period(JANUARY, JANUARY))
    assert df.collect() == [(2, "K1", JANUARY)]


def test_jdbc_fact_table_can_be_previewed_without_loading(spark, database_url):
    empty_query = "(SELECT {} FROM bills_head WHERE 1 = 0) absent"
    table_overrides = {
        "traffic": empty_query.format(
            "plant, calday AS traffic_date, '' AS traffic_time, '' AS frame_id, 0 AS quantity"
        ),
        "bills_item": empty_query.format(
            "billnum, 0 billitem, 0 material, 0 qty, 0 netval, 0 tax, 0 rpa_sat, calday"
        ),
    }
    tables = ExternalTables(spark, "_remote")
    tables.declare_facts(Database(spark, database_url, tables=table_overrides))
    assert tables.preview(BILLS_HEAD).count() == len(HEADERS)
