"""What each check returns, stated plainly in DuckDB SQL over the source tables. The tests compare the two."""

from collections.abc import Iterable

from tillhouse.functions.sql import parse_time_sql, safe_divide_sql, parse_date_sql
from tillhouse.operators.sql import WITH_TABLES
from tillhouse.schemas import (
    COUPONS,
    FACTS,
    LOOKUPS,
    MONTHLY_SNAPSHOTS,
    TEXT,
    TableSpec,
)
from tillhouse.sources.sql import COUPON_LINES_CTE, valid_deliveries_sql


def _build_union_all_sql(selects: Iterable[str]) -> str:
    return f"{WITH_TABLES}, t_bills_item AS (FROM bills_item) " + " UNION ALL ".join(
        selects
    )


TABLE_COUNTS_SQL = _build_union_all_sql(
    f"""SELECT '{spec.name}' AS table_name, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
               row_count - distinct_rows AS repeated_rows
        FROM t_{spec.name} whole_row"""
    for spec in (*FACTS, *LOOKUPS)
)


def _build_column_profile_sql(table: str, column: str, is_text: bool) -> str:
    empties, width = (
        (f"count(*) FILTER ({column} = '')", f"max(length({column}))")
        if is_text
        else ("NULL", "NULL")
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           min({column})::TEXT AS min_value, max({column})::TEXT AS max_value,
           ({empties})::BIGINT AS empty_count, ({width})::INT AS max_length
    FROM t_{table}"""


COLUMN_PROFILE_SQL = _build_union_all_sql(
    _build_column_profile_sql(spec.name, field.name, field.dataType == TEXT)
    for spec in (*FACTS, COUPONS)
    for field in spec.schema
)

KEY_SKEW_REPORT_SQL = _build_union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               (SELECT count(*) FROM t_{table} WHERE {column} IS NULL) AS null_rows, count(*) AS distinct_values,
               first(v ORDER BY n DESC, v)::TEXT AS top_value, max(n) AS top_rows, max(n) / sum(n) AS top_share,
               100 * stddev_samp(n) / avg(n) AS skew_coefficient
        FROM (SELECT {column} AS v, count(*) AS n FROM t_{table} WHERE {column} IS NOT NULL GROUP BY v)"""
    for table, columns in {
        "bills_item": "billnum material calday",
        "bills_head": "billnum plant calday",
        "traffic": "plant traffic_date frame_id",
    }.items()
    for column in columns.split()
)


def _build_segment_rows_sql(segments: int) -> str:
    keys = {
        "traffic": "traffic_date - DATE '1970-01-01'",
        "bills_head": "billnum",
        "bills_item": "billnum",
    }
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, {segments} AS segments, segment::INT AS segment,
                   count(placed_in) AS row_count, count(DISTINCT k) AS key_count
            FROM range({segments}) every(segment)
            LEFT JOIN (SELECT {key} AS k, coalesce((k % {segments} + {segments}) % {segments}, 0) AS placed_in
                       FROM {table}) ON placed_in = segment
            GROUP BY segment"""
        for table, key in keys.items()
    )


SEGMENT_ROW_COUNTS_SQL = f"""
SELECT * EXCLUDE (segments), {safe_divide_sql("row_count", "sum(row_count) OVER (PARTITION BY table_name)")} AS share
FROM ({_build_segment_rows_sql(8)})"""

DISTRIBUTION_SKEW_REPORT_SQL = f"""
SELECT table_name, segments, sum(row_count)::BIGINT AS total_rows, min(row_count) AS min_rows,
       max(row_count) AS max_rows, count(*) FILTER (row_count = 0) AS empty_segments,
       {safe_divide_sql("100 * stddev_samp(row_count)", "avg(row_count)")} AS skew_coefficient
FROM ({" UNION ALL ".join(map(_build_segment_rows_sql, (8, 64, 512)))}) GROUP BY ALL"""


def _build_foreign_key_check_sql(child: str, parent: str, **parent_columns: str) -> str:
    key = ", ".join(parent_columns)
    complete = " AND ".join(f"{column} IS NOT NULL" for column in parent_columns)
    match = " AND ".join(
        f"c.{own} = p.{other}" for own, other in parent_columns.items()
    )
    return f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
           count(*) FILTER (NOT complete) AS null_key_rows, count(*) FILTER (complete AND n = 0) AS orphan_rows,
           count(*) FILTER (n = 1) AS single_rows, count(*) FILTER (n > 1) AS multiple_rows,
           count(DISTINCT ({key})) FILTER (complete AND n = 0) AS orphan_keys
    FROM (SELECT {key}, {complete} AS complete, (SELECT count(*) FROM t_{parent} p WHERE {match}) AS n
          FROM t_{child} c)"""


REFERENTIAL_INTEGRITY_REPORT_SQL = _build_union_all_sql(
    [
        _build_foreign_key_check_sql("bills_item", "bills_head", billnum="billnum"),
        _build_foreign_key_check_sql("bills_head", "bills_item", billnum="billnum"),
        *(
            _build_foreign_key_check_sql(child, "stores", plant="plant")
            for child in ("bills_head", "traffic", "coupons")
        ),
        _build_foreign_key_check_sql(
            "coupons", "bills_item", bill="billnum", material="material"
        ),
        _build_foreign_key_check_sql("coupons", "promos", coupon_promo="coupon_promo"),
        _build_foreign_key_check_sql("promos", "promo_types", promo_type="promo_type"),
    ]
)

BILL_HEADER_CONFLICTS_SQL = f"""{WITH_TABLES}
SELECT h.*, CASE WHEN plants > 1 THEN 'plant_conflict' WHEN days > 1 THEN 'day_conflict' ELSE 'repeat' END AS kind,
       coalesce(line_rows, 0) AS line_rows, ((header_rows - 1) * coalesce(gross, 0))::DECIMAL(38, 2) AS excess_revenue
FROM (SELECT billnum, count(*) AS header_rows, count(DISTINCT plant) AS plants, count(DISTINCT calday) AS days
      FROM t_bills_head WHERE billnum IS NOT NULL GROUP BY billnum HAVING count(*) > 1) h
LEFT JOIN (SELECT billnum, count(*) AS line_rows, sum(gross) AS gross FROM lines GROUP BY billnum) USING (billnum)"""

COUPON_REDEMPTION_CHECKS_SQL = f"""{WITH_TABLES}
SELECT coupon_num, bill, material, used_on, NOT has_bill AS no_bill,
       NOT EXISTS (FROM bills_item i WHERE i.billnum = c.bill AND i.material = c.material) AS no_line,
       has_bill AND NOT EXISTS (FROM t_bills_head h WHERE h.billnum = c.bill AND h.plant = c.plant) AS wrong_store,
       has_bill AND NOT EXISTS (FROM t_bills_head h WHERE h.billnum = c.bill AND h.calday = c.used_on) AS wrong_day,
       NOT has_promo AS no_promo,
       has_promo AND NOT EXISTS (FROM t_promos p WHERE p.coupon_promo = c.coupon_promo AND p.material = c.material)
           AS wrong_material,
       (SELECT count(DISTINCT o.bill) FROM t_coupons o WHERE o.coupon_num = c.coupon_num) > 1 AS reused
FROM (SELECT *, {parse_date_sql("coupon_day", "yyyyMMdd", "yyyy-MM-dd", "dd.MM.yyyy")} AS used_on,
             EXISTS (FROM t_bills_head h WHERE h.billnum = c.bill) AS has_bill,
             EXISTS (FROM t_promos p WHERE p.coupon_promo = c.coupon_promo) AS has_promo
      FROM t_coupons c) c"""

LATE_LINE_REPORT_SQL = f"""{WITH_TABLES}
SELECT sale_month, (calday - sale_day)::INT AS lag_days, count(*) AS line_rows, count(DISTINCT billnum) AS bills,
       coalesce(sum(gross), 0) AS revenue, count(*) FILTER (slipped) AS other_month_rows,
       coalesce(sum(gross) FILTER (slipped), 0) AS other_month_revenue
FROM (SELECT *, date_trunc('month', sale_day)::DATE AS sale_month, date_trunc('month', calday) <> sale_month AS slipped
      FROM lines JOIN (SELECT billnum, min(calday) AS sale_day FROM bills_head GROUP BY billnum) USING (billnum)
      WHERE calday IS NOT NULL AND sale_day IS NOT NULL)
GROUP BY ALL"""

BILL_LINES_CLEAN_SQL = """
SELECT *, CASE WHEN billnum IS NULL OR billitem IS NULL OR material IS NULL OR qty IS NULL OR netval IS NULL
                    OR tax IS NULL OR calday IS NULL THEN 'missing_value'
               WHEN qty = 0 THEN 'zero_quantity'
               WHEN (qty > 0 AND netval + tax < 0) OR (qty < 0 AND netval + tax > 0) THEN 'sign_mismatch'
               WHEN NOT EXISTS (FROM bills_head h WHERE h.billnum = d.billnum) THEN 'no_header'
               WHEN count(*) OVER (PARTITION BY billnum, billitem) > 1 THEN 'position_conflict'
               ELSE 'ok' END AS verdict
FROM (SELECT *, count(*) AS copies FROM bills_item GROUP BY ALL) d"""

TRAFFIC_CLEAN_SQL = f"""{WITH_TABLES},
checked AS (
    SELECT *, CASE WHEN plant IS NULL OR traffic_date IS NULL OR traffic_time IS NULL OR frame_id IS NULL
                        OR quantity IS NULL THEN 'missing_value'
                   WHEN NOT EXISTS (FROM t_stores s WHERE s.plant = d.plant) THEN 'unknown_store'
                   WHEN reading_at IS NULL THEN 'bad_time'
                   WHEN quantity < 0 THEN 'negative_count' END AS fault
    FROM (SELECT *, traffic_date + {parse_time_sql("traffic_time")} AS reading_at, count(*) AS copies
          FROM t_traffic GROUP BY ALL) d)
SELECT * EXCLUDE (fault),
       coalesce(fault, if(row_number() OVER (PARTITION BY fault, plant, frame_id, date_trunc('hour', reading_at)
                                             ORDER BY quantity DESC, reading_at) = 1, 'ok', 'superseded')) AS verdict
FROM checked"""

COUPON_FILE_COUNTS_SQL = f"""
WITH {COUPON_LINES_CTE}
SELECT file_name, count(line_no) AS data_lines, count(line_no) - count(reason) AS good_lines,
       count(reason) AS malformed_lines, count(reason) < 10 AS readable,
       count(DISTINCT coupon_promo) FILTER (reason IS NULL) AS promos_seen,
       count(DISTINCT bill) FILTER (reason IS NULL) AS bills_seen
FROM (SELECT DISTINCT file_name FROM coupon_file_lines) LEFT JOIN coupon_lines USING (file_name) GROUP BY file_name"""

COUPON_FILE_REJECTS_SQL = f"""
WITH {COUPON_LINES_CTE}
SELECT file_name, line_no, line_text, reason, file_faults >= 10 AS file_refused
FROM coupon_lines WHERE reason IS NOT NULL"""


def _build_snapshot_diff_sql(spec: TableSpec) -> str:
    columns = ", ".join(spec.columns)
    return f"""(
    WITH {valid_deliveries_sql(spec)},
    new_rows AS (SELECT delivered_on, {columns} FROM {spec.name}_lines JOIN {spec.name}_dates USING (delivered_on)),
    old_rows AS (
        SELECT (SELECT min(delivered_on) FROM {spec.name}_dates WHERE delivered_on > r.delivered_on) AS delivered_on,
               {columns}
        FROM new_rows r),
    added AS (FROM new_rows EXCEPT ALL FROM old_rows),
    removed AS (FROM old_rows EXCEPT ALL FROM new_rows)
    SELECT d.*, malformed_lines = 0 AS readable,
           (SELECT count(*) FROM added WHERE delivered_on = d.delivered_on) AS added_rows,
           (SELECT count(*) FROM removed WHERE delivered_on = d.delivered_on) AS removed_rows
    FROM (SELECT target_table, delivered_on, count(line_no) - count(reason) AS good_lines,
                 count(reason) AS malformed_lines
          FROM (SELECT DISTINCT target_table, delivered_on FROM lookup_file_lines WHERE target_table = '{spec.name}')
          LEFT JOIN {spec.name}_lines USING (target_table, delivered_on) GROUP BY ALL) d)"""


LOOKUP_DELIVERY_CHANGES_SQL = " UNION ALL ".join(
    map(_build_snapshot_diff_sql, MONTHLY_SNAPSHOTS)
)
