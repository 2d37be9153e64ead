"""DuckDB reference queries over the source tables. Tests compare each job's output against them."""

from tillhouse.marts.sql import REPORT_REQUEST_PERIODS_SQL, build_store_report_sql
from tillhouse.operators.sql import WITH_TABLES
from tillhouse.schemas import PROMOS
from tillhouse.sources.sql import COUPON_LINES_CTE, valid_deliveries_sql

STORE_SALES_MART_SQL = WITH_TABLES + build_store_report_sql(
    "'2021-01-01'", "'2021-02-28'"
)

SERVING_COPY_SQL = f"""
SELECT * REPLACE (revenue::DOUBLE AS revenue, discount::DOUBLE AS discount,
                  revenue_no_discounts::DOUBLE AS revenue_no_discounts, goods_sold::INT AS goods_sold,
                  bills_num::INT AS bills_num, traffic::INT AS traffic, goods_with_promo::INT AS goods_with_promo)
FROM ({STORE_SALES_MART_SQL})"""

MART_FOR_REQUESTS_SQL = f"""{WITH_TABLES}
SELECT request_id, start_date, end_date, report.*
FROM ({REPORT_REQUEST_PERIODS_SQL}) r, LATERAL ({build_store_report_sql("r.start_date", "r.end_date")}) report"""

MART_INCREMENTAL_REFRESH_SQL = f"""{WITH_TABLES}
SELECT period_end, report.*
FROM (SELECT last_day(make_date(2021, month, 1)) AS period_end FROM range(1, 6) months(month)) m,
     LATERAL ({build_store_report_sql("'2021-01-01'", "m.period_end")}) report"""

FACT_WINDOW_LOAD_SQL = f"""{WITH_TABLES},
facts AS (
    SELECT 'traffic' AS table_name, traffic_date AS load_day, plant, quantity::BIGINT AS units,
           NULL::DECIMAL(18, 2) AS gross
    FROM t_traffic
    UNION ALL SELECT 'bills_head', calday, plant, NULL, NULL FROM t_bills_head
    UNION ALL SELECT 'bills_item', calday, NULL, qty, gross FROM lines)
SELECT table_name, load_day, count(*) FILTER (fits) AS loaded_rows, count(*) FILTER (NOT fits) AS refused_rows,
       (sum(units) FILTER (fits))::BIGINT AS units, sum(gross) FILTER (fits) AS gross
FROM (SELECT *, coalesce(length(plant), 0) <= 4 AS fits FROM facts)
WHERE load_day BETWEEN '2021-01-01' AND '2021-02-28' GROUP BY ALL"""

TRAFFIC_UPSERT_SQL = f"""{WITH_TABLES},
winners AS (
    SELECT plant, traffic_date, traffic_time, frame_id, quantity FROM usable_messages
    QUALIFY row_number() OVER (
        PARTITION BY plant, frame_id, traffic_date, traffic_time ORDER BY sent_at DESC, message_id DESC) = 1)
SELECT *, 'kept' AS origin FROM t_traffic ANTI JOIN winners USING (plant, frame_id, traffic_date, traffic_time)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN t_traffic USING (plant, frame_id, traffic_date, traffic_time)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN t_traffic USING (plant, frame_id, traffic_date, traffic_time)"""

COUPONS_MERGE_SQL = f"""{WITH_TABLES}, {COUPON_LINES_CTE},
winners AS (
    SELECT plant, coupon_day, coupon_num, coupon_promo, material, bill FROM coupon_lines
    WHERE reason IS NULL AND file_faults < 10 AND coupon_num IS NOT NULL AND bill IS NOT NULL AND material IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coupon_num, bill, material ORDER BY file_name DESC, line_no DESC) = 1)
SELECT *, 'kept' AS origin FROM t_coupons ANTI JOIN winners USING (coupon_num, bill, material)
UNION ALL
SELECT w.*, CASE WHEN count(c.bill) = 0 THEN 'inserted'
                 WHEN bool_and(c.plant IS NOT DISTINCT FROM w.plant AND c.coupon_day IS NOT DISTINCT FROM w.coupon_day
                               AND c.coupon_promo IS NOT DISTINCT FROM w.coupon_promo) THEN 'unchanged'
                 ELSE 'updated' END
FROM winners w LEFT JOIN t_coupons c ON c.coupon_num = w.coupon_num AND c.bill = w.bill AND c.material = w.material
GROUP BY 1, 2, 3, 4, 5, 6"""

PROMO_HISTORY_SQL = f"""
WITH {valid_deliveries_sql(PROMOS)},
deliveries AS (
    SELECT delivered_on, row_number() OVER by_date AS delivery_no, lead(delivered_on) OVER by_date AS replaced_on
    FROM promos_dates WINDOW by_date AS (ORDER BY delivered_on)),
listings AS (
    SELECT * FROM promos_lines JOIN deliveries USING (delivered_on) WHERE coupon_promo IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY coupon_promo, delivered_on)),
versions AS (
    SELECT coupon_promo, promo_name, promo_type, material, discount, min(delivered_on) AS valid_from,
           if(count(replaced_on) = count(*), max(replaced_on), NULL) AS valid_to
    FROM (SELECT *, delivery_no - row_number() OVER (
                     PARTITION BY coupon_promo, promo_name, promo_type, material, discount ORDER BY delivery_no) AS run
          FROM listings)
    GROUP BY coupon_promo, promo_name, promo_type, material, discount, run)
SELECT coupon_promo, row_number() OVER (PARTITION BY coupon_promo ORDER BY valid_from)::INT AS version_no,
       * EXCLUDE (coupon_promo)
FROM versions"""

BILLS_COLOCATED_JOIN_SQL = f"""{WITH_TABLES}
SELECT plant, h.calday, count(*) AS joined_rows, count(DISTINCT billnum) AS bills, sum(qty)::BIGINT AS goods_sold,
       sum(gross) AS revenue
FROM t_bills_head h JOIN lines USING (billnum) GROUP BY ALL"""

AUDIT_LOG_SQL = """
SELECT row_number() OVER (ORDER BY call_id) AS log_id, called_at AS log_timestamp, upper(log_type) AS log_type,
       coalesce(log_message, 'empty') AS log_msg, lower(log_location) AS log_location,
       upper(log_type) = 'ERROR' AS is_error, log_user
FROM log_calls WHERE upper(log_type) IN ('ERROR', 'INFO')"""

JOB_RUN_DURATIONS_SQL = """
WITH calls AS (
    SELECT call_id, called_at, log_user, lower(log_location) AS log_location, upper(log_type) = 'ERROR' AS is_error,
           if(upper(log_type) = 'INFO', log_message, NULL) AS info
    FROM log_calls WHERE upper(log_type) IN ('ERROR', 'INFO')),
assigned AS (
    SELECT *, max(if(info LIKE 'Start %', call_id, NULL))
                  OVER (PARTITION BY log_user, log_location ORDER BY call_id) AS start_call_id
    FROM calls),
runs AS (
    SELECT start_call_id, log_user, log_location, arg_min(called_at, call_id) AS started_at,
           arg_min(called_at, call_id) FILTER (info LIKE 'End %') AS ended_at,
           arg_min(info, call_id) FILTER (regexp_full_match(info, '[0-9]{1,18} rows inserted')) AS inserted,
           count(*) FILTER (is_error) AS errors
    FROM assigned WHERE start_call_id IS NOT NULL GROUP BY ALL)
SELECT start_call_id, log_user, log_location, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
       split_part(inserted, ' ', 1)::BIGINT AS rows_inserted, errors,
       CASE WHEN errors > 0 THEN 'failed' WHEN ended_at IS NOT NULL THEN 'finished' ELSE 'open' END AS status
FROM runs"""

_LOADED_HALF_YEAR = """
w_traffic AS (FROM t_traffic WHERE coalesce(length(plant), 0) <= 4
                              AND traffic_date BETWEEN '2020-12-01' AND '2021-05-31'),
w_bills_head AS (FROM t_bills_head WHERE coalesce(length(plant), 0) <= 4
                                    AND calday BETWEEN '2020-12-01' AND '2021-05-31'),
w_bills_item AS (FROM bills_item WHERE calday BETWEEN '2020-12-01' AND '2021-05-31')"""

COLOCATED_WAREHOUSE_REPORT_SQL = f"""{WITH_TABLES}, {_LOADED_HALF_YEAR},
w_stores AS (FROM t_stores), w_coupons AS (FROM t_coupons), w_promos AS (FROM t_promos)
{build_store_report_sql("'2021-01-01'", "'2021-05-31'", "w_", "w_bills_item")}"""

WAREHOUSE_MAINTENANCE_SQL = f"""{WITH_TABLES}, {_LOADED_HALF_YEAR},
placed AS (
    SELECT table_name, coalesce((k % 8 + 8) % 8, 0) AS segment, units, true AS is_row
    FROM (SELECT 'traffic' AS table_name, traffic_date - DATE '1970-01-01' AS k, quantity AS units FROM w_traffic
          UNION ALL SELECT 'bills_head', billnum, NULL FROM w_bills_head
          UNION ALL SELECT 'bills_item', billnum, qty FROM w_bills_item)),
totals AS (
    SELECT table_name, segment::INT AS segment, count(is_row) AS row_count, sum(units)::BIGINT AS units
    FROM (FROM (VALUES ('traffic'), ('bills_head'), ('bills_item')) names(table_name), range(8) every(segment))
    LEFT JOIN placed USING (table_name, segment) GROUP BY ALL)
SELECT *, 100 * stddev_samp(row_count) OVER whole / nullif(avg(row_count) OVER whole, 0) AS skew_coefficient
FROM totals WINDOW whole AS (PARTITION BY table_name)"""

BACKFILL_PUBLISH_SQL = f"""
SELECT table_name, p.start_date, p.end_date, requests,
       count(bills_num) AS report_rows, count(bills_num) AS serving_rows,
       sum(revenue) AS revenue, sum(discount) AS discount, sum(bills_num)::BIGINT AS bills_num
FROM (SELECT table_name, start_date, end_date, count(*) AS requests, min(request_id) AS request_id
      FROM ({REPORT_REQUEST_PERIODS_SQL}) WHERE status = 'ok' GROUP BY ALL) p
LEFT JOIN ({MART_FOR_REQUESTS_SQL}) USING (request_id) GROUP BY ALL"""

DISCOUNT_RESTATEMENT_SQL = f"""{WITH_TABLES},
history AS MATERIALIZED ({PROMO_HISTORY_SQL})
SELECT date_trunc('month', calday)::DATE AS sale_month, c.coupon_promo, count(*) AS redemptions,
       count(*) - count(old.version_no) AS unlisted_then, count(*) - count(new.version_no) AS unlisted_now,
       coalesce(sum(if(old.promo_type = 1, old.discount, (old.discount // 100) * gross)), 0)::DECIMAL(38, 2)
           AS discount_then,
       coalesce(sum(if(new.promo_type = 1, new.discount, (new.discount // 100) * gross)), 0)::DECIMAL(38, 2)
           AS discount_now,
       (discount_now - discount_then)::DECIMAL(38, 2) AS restated
FROM lines
JOIN (SELECT DISTINCT bill AS billnum, material, coupon_promo FROM t_coupons) c USING (billnum, material)
LEFT JOIN history old ON old.coupon_promo = c.coupon_promo AND calday >= old.valid_from
                     AND calday < coalesce(old.valid_to, 'infinity')
LEFT JOIN (FROM history WHERE valid_to IS NULL) new ON new.coupon_promo = c.coupon_promo
WHERE calday IS NOT NULL AND gross IS NOT NULL AND c.coupon_promo IS NOT NULL GROUP BY 1, 2"""
