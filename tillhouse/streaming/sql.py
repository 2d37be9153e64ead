"""DuckDB reference queries over the source tables. Tests compare each stream's final result against them."""

from tillhouse.functions.sql import safe_divide_sql
from tillhouse.operators.sql import WITH_TABLES
from tillhouse.sources.sql import COUPON_LINES_CTE

FEED_MESSAGES_SQL = f"""{WITH_TABLES}
SELECT message_id, plant, frame_id, traffic_date + clock_time AS reading_at, quantity,
       CASE WHEN plant IS NULL OR frame_id IS NULL THEN 'no_counter' WHEN reading_at IS NULL THEN 'bad_time'
            WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity' ELSE 'ok' END AS verdict,
       date_diff('second', reading_at + INTERVAL 1 HOUR, date_trunc('second', sent_at)) AS delay_seconds
FROM messages"""

HOURLY_TRAFFIC_SQL = f"""{WITH_TABLES}
SELECT plant, traffic_date, hour_of_day, sum(quantity)::BIGINT AS visitors, count(*) AS counters,
       max(sent_at) AS last_sent_at
FROM (SELECT *, hour(clock_time)::INT AS hour_of_day FROM usable_messages
      QUALIFY row_number() OVER (
          PARTITION BY plant, frame_id, traffic_date, hour_of_day ORDER BY sent_at DESC, message_id DESC) = 1)
GROUP BY ALL"""

COUNTER_SESSIONS_SQL = f"""{WITH_TABLES},
gaps AS (
    SELECT *, (epoch_us(sent_at) - epoch_us(lag(sent_at) OVER in_order)) / 1e6 AS gap
    FROM messages WHERE plant IS NOT NULL AND frame_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY plant, frame_id ORDER BY sent_at, message_id))
SELECT plant, frame_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS messages,
       max(gap) FILTER (gap > 5400) AS silence_seconds
FROM (SELECT *, count(*) FILTER (gap > 5400) OVER (PARTITION BY plant, frame_id ORDER BY sent_at) AS session_no
      FROM gaps)
GROUP BY plant, frame_id, session_no"""

STORE_DAILY_REVENUE_SQL = f"""{WITH_TABLES}
SELECT plant, calday, count(*) AS line_rows, coalesce(sum(gross), 0) AS revenue,
       coalesce(sum(qty), 0)::BIGINT AS goods_sold, coalesce(sum(gross) FILTER (qty < 0), 0) AS returned_revenue
FROM store_lines WHERE calday IS NOT NULL GROUP BY ALL"""

MATCHED_BILL_LINES_SQL = f"""{WITH_TABLES}
SELECT i.billnum, billitem, material, i.calday AS line_day, gross::DECIMAL(38, 2) AS gross, plant, h.calday AS head_day
FROM lines i LEFT JOIN t_bills_head h ON h.billnum = i.billnum AND i.calday - h.calday BETWEEN -1 AND 7
WHERE i.calday IS NOT NULL"""

DAILY_CONVERSION_SQL = f"""{WITH_TABLES}
SELECT plant, report_day, count(DISTINCT billnum) AS bills_num, coalesce(sum(quantity), 0)::BIGINT AS traffic,
       {safe_divide_sql("count(DISTINCT billnum)", "sum(quantity)")} AS conversion
FROM (SELECT plant, calday AS report_day, billnum, NULL AS quantity FROM t_bills_head
      UNION ALL SELECT plant, traffic_date, NULL, quantity FROM t_traffic)
WHERE report_day IS NOT NULL AND plant IN (SELECT plant FROM t_stores) GROUP BY plant, report_day"""

COUPON_REUSE_ALERTS_SQL = f"""{WITH_TABLES}
SELECT coupon_num, count(DISTINCT bill) AS bills, min(bill) AS smallest_bill, max(bill) AS largest_bill,
       count(*) AS coupon_rows, count(DISTINCT plant) AS plants
FROM t_coupons WHERE bill IS NOT NULL AND coupon_num <> '' GROUP BY coupon_num HAVING bills > 1"""

ERROR_BURSTS_SQL = """
SELECT log_location, window_start, count(*) FILTER (is_error) AS errors, count(*) AS calls,
       min(called_at) FILTER (is_error) AS first_error_at
FROM (SELECT lower(log_location) AS log_location, called_at, upper(log_type) = 'ERROR' AS is_error,
             time_bucket(INTERVAL 15 MINUTE, called_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM log_calls WHERE upper(log_type) IN ('ERROR', 'INFO'))
GROUP BY ALL HAVING errors >= 3"""

PROMO_COUPON_COUNTS_SQL = f"""
WITH {COUPON_LINES_CTE}
SELECT coupon_promo, count(*) AS coupon_rows, count(DISTINCT coupon_num) AS coupon_numbers,
       count(DISTINCT bill) AS bills, count(DISTINCT file_name) AS files
FROM coupon_lines WHERE reason IS NULL AND file_faults < 10 GROUP BY coupon_promo"""
