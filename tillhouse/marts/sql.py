"""What each report returns, stated plainly in DuckDB SQL over the source tables. The tests compare the two."""

from tillhouse.functions.sql import safe_divide_sql, parse_date_sql
from tillhouse.operators.sql import WITH_TABLES

_BOOKED_DISCOUNT = "CASE WHEN p.promo_type = 1 THEN p.discount ELSE (p.discount // 100) * (i.netval + i.tax) END"


def build_store_report_sql(
    start: str, end: str, prefix: str = "t_", bills_item: str = "bills_item"
) -> str:
    """The store report between two SQL dates, over the relations ``<prefix>stores`` and so on."""
    return f"""
    SELECT plant, plant_txt, revenue, discount, (revenue - discount)::DECIMAL(38, 2) AS revenue_no_discounts,
           goods_sold, bills_num, coalesce(visitors, 0) AS traffic, goods_with_promo,
           {safe_divide_sql("goods_with_promo", "goods_sold")} AS goods_with_discount,
           {safe_divide_sql("goods_sold", "bills_num")} AS avg_number_goods,
           {safe_divide_sql("bills_num", "visitors")} AS conversion,
           {safe_divide_sql("revenue", "bills_num")} AS avg_bill,
           {safe_divide_sql("revenue", "visitors")} AS arpu
    FROM (SELECT plant, plant_txt, sum(gross) AS revenue, sum(line_discount) AS discount,
                 sum(qty)::BIGINT AS goods_sold, count(DISTINCT billnum) AS bills_num,
                 count(DISTINCT coupon_num) AS goods_with_promo
          FROM ({_build_report_lines_sql(prefix, bills_item)})
          WHERE line_day BETWEEN {start} AND {end} GROUP BY plant, plant_txt)
    LEFT JOIN (SELECT plant, sum(quantity)::BIGINT AS visitors FROM {prefix}traffic GROUP BY plant) USING (plant)"""


def _build_report_lines_sql(prefix: str, bills_item: str) -> str:
    return f"""
    SELECT s.plant, s.plant_txt, i.billnum, i.billitem, h.calday AS head_day, i.calday AS line_day, i.material, i.qty,
           c.coupon_num, c.coupon_promo, p.promo_type, (i.netval + i.tax)::DECIMAL(38, 2) AS gross,
           ({_BOOKED_DISCOUNT})::DECIMAL(38, 2) AS line_discount
    FROM {bills_item} i
    JOIN {prefix}bills_head h ON h.billnum = i.billnum
    JOIN {prefix}stores s ON s.plant = h.plant
    LEFT JOIN {prefix}coupons c ON c.bill = i.billnum AND c.material = i.material
    LEFT JOIN {prefix}promos p ON p.coupon_promo = c.coupon_promo"""


ENRICHED_BILL_LINES_SQL = WITH_TABLES + _build_report_lines_sql("t_", "bills_item")

REPORT_REQUEST_PERIODS_SQL = f"""
SELECT *,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'invalid'
            WHEN start_date > end_date THEN 'reversed' ELSE 'ok' END AS status,
       CASE WHEN start_date <= end_date
            THEN 'report_' || strftime(start_date, '%Y%m%d') || '_to_' || strftime(end_date, '%Y%m%d') END AS table_name
FROM (SELECT request_id,
             if(start_text IS NULL, DATE '2021-01-01', {parse_date_sql("start_text", "yyyyMMdd", "yyyy-MM-dd")})
                 AS start_date,
             if(end_text IS NULL, last_day(run_date), {parse_date_sql("end_text", "yyyyMMdd", "yyyy-MM-dd")})
                 AS end_date
      FROM report_requests)"""

STORE_SALES_MART_CORRECTED_SQL = f"""{WITH_TABLES},
priced AS (
    SELECT i.*, (SELECT max(if(p.promo_type = 1, p.discount::DECIMAL(38, 4),
                               i.gross::DECIMAL(24, 2) * p.discount * 0.01))
                 FROM t_coupons c JOIN t_promos p USING (coupon_promo)
                 WHERE c.bill = i.billnum AND c.material = i.material) AS offer
    FROM (SELECT DISTINCT * FROM store_lines
          WHERE gross IS NOT NULL AND calday BETWEEN '2021-01-01' AND '2021-02-28') i),
sales AS (
    SELECT plant, sum(gross) AS revenue, coalesce(sum(offer), 0)::DECIMAL(38, 4) AS discount,
           coalesce(sum(qty), 0)::BIGINT AS goods_sold, count(DISTINCT billnum) AS bills_num
    FROM priced GROUP BY plant),
footfall AS (
    SELECT plant, sum(quantity)::BIGINT AS visitors
    FROM (SELECT DISTINCT * FROM t_traffic WHERE traffic_date BETWEEN '2021-01-01' AND '2021-02-28') GROUP BY plant)
SELECT plant, revenue, discount, revenue::DECIMAL(38, 4) - discount AS net_revenue, goods_sold, bills_num,
       coalesce(visitors, 0) AS traffic, {safe_divide_sql("bills_num", "visitors")} AS conversion,
       {safe_divide_sql("revenue", "bills_num")} AS avg_bill, {safe_divide_sql("revenue", "visitors")} AS arpu
FROM sales LEFT JOIN footfall USING (plant)"""


def _build_bridge_stage_sql(stage_no: int, stage: str, partners: str) -> str:
    """One stage, given how many copies it makes of each row ``r`` of the stage before."""
    return f"""
    SELECT {stage_no} AS stage_no, '{stage}' AS stage, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n * gross), 0)::DECIMAL(38, 2) AS revenue,
           count(*) FILTER (n = 0) AS dropped_rows,
           coalesce(sum(gross) FILTER (n = 0), 0)::DECIMAL(38, 2) AS dropped_revenue,
           coalesce(sum(n - 1) FILTER (n > 1), 0)::BIGINT AS added_rows,
           coalesce(sum((n - 1) * gross) FILTER (n > 1), 0)::DECIMAL(38, 2) AS added_revenue
    FROM (SELECT gross, {partners} AS n FROM after_{max(stage_no - 1, 1)} r)"""


MART_REVENUE_BRIDGE_SQL = f"""{WITH_TABLES},
after_1 AS (SELECT billnum, material, gross FROM lines WHERE calday BETWEEN '2021-01-01' AND '2021-02-28'),
after_2 AS (SELECT r.*, plant FROM after_1 r JOIN t_bills_head USING (billnum)),
after_3 AS (SELECT r.* FROM after_2 r JOIN t_stores USING (plant)),
used AS (SELECT bill AS billnum, material, coupon_promo FROM t_coupons),
after_4 AS (SELECT gross, coupon_promo FROM after_3 LEFT JOIN used USING (billnum, material))
{_build_bridge_stage_sql(1, "lines", "1")}
UNION ALL {_build_bridge_stage_sql(2, "bills_head", "(SELECT count(*) FROM t_bills_head WHERE billnum = r.billnum)")}
UNION ALL {_build_bridge_stage_sql(3, "stores", "(SELECT count(*) FROM t_stores WHERE plant = r.plant)")}
UNION ALL {_build_bridge_stage_sql(4, "coupons",
    "(SELECT greatest(count(*), 1) FROM used WHERE billnum = r.billnum AND material = r.material)")}
UNION ALL {_build_bridge_stage_sql(5, "promos",
    "(SELECT greatest(count(*), 1) FROM t_promos WHERE coupon_promo = r.coupon_promo)")}"""

DAILY_STORE_REPORT_SQL = f"""{WITH_TABLES},
sales AS (
    SELECT plant, calday AS report_day, sum(gross) AS revenue, sum(qty) AS goods_sold,
           count(DISTINCT billnum) AS bills_num
    FROM store_lines GROUP BY ALL),
used AS (
    SELECT i.plant, calday AS report_day, count(DISTINCT coupon_num) AS coupons_used
    FROM store_lines i JOIN t_coupons c ON c.bill = i.billnum AND c.material = i.material GROUP BY ALL),
footfall AS (
    SELECT plant, traffic_date AS report_day, sum(quantity) AS traffic
    FROM t_traffic WHERE plant IN (SELECT plant FROM t_stores) GROUP BY ALL)
SELECT *, {safe_divide_sql("bills_num", "traffic")} AS conversion, {safe_divide_sql("revenue", "bills_num")} AS avg_bill,
       {safe_divide_sql("revenue", "traffic")} AS arpu, {safe_divide_sql("goods_sold", "bills_num")} AS avg_number_goods
FROM (SELECT plant, report_day, coalesce(revenue, 0) AS revenue, coalesce(goods_sold, 0)::BIGINT AS goods_sold,
             coalesce(bills_num, 0) AS bills_num, coalesce(coupons_used, 0) AS coupons_used,
             coalesce(traffic, 0)::BIGINT AS traffic
      FROM sales LEFT JOIN used USING (plant, report_day) FULL JOIN footfall USING (plant, report_day)
      WHERE report_day IS NOT NULL)"""

ROLLING_STORE_KPIS_SQL = f"""{WITH_TABLES},
days AS (
    SELECT plant, unnest(generate_series(min(calday), max(calday), INTERVAL 1 DAY))::DATE AS report_day
    FROM store_lines GROUP BY plant),
sales AS (
    SELECT d.plant, report_day, coalesce(sum(gross), 0) AS revenue_7d, count(DISTINCT billnum) AS bills_7d
    FROM days d LEFT JOIN store_lines i ON i.plant = d.plant AND calday BETWEEN report_day - 6 AND report_day
    GROUP BY ALL),
footfall AS (
    SELECT d.plant, report_day, coalesce(sum(quantity), 0)::BIGINT AS traffic_7d
    FROM days d LEFT JOIN t_traffic t ON t.plant = d.plant AND traffic_date BETWEEN report_day - 6 AND report_day
    GROUP BY ALL)
SELECT *, {safe_divide_sql("bills_7d", "traffic_7d")} AS conversion_7d, {safe_divide_sql("revenue_7d", "bills_7d")} AS avg_bill_7d
FROM sales JOIN footfall USING (plant, report_day)"""

BILL_TOTALS_SQL = f"""{WITH_TABLES}
SELECT billnum, plant, sale_day, coalesce(line_rows, 0) AS line_rows, coalesce(materials, 0) AS materials,
       coalesce(goods_sold, 0)::BIGINT AS goods_sold, coalesce(gross, 0) AS gross,
       coalesce(till_difference, 0) AS till_difference, coalesce(coupons_used, 0) AS coupons_used
FROM (SELECT billnum, min(plant) AS plant, min(calday) AS sale_day FROM t_bills_head GROUP BY billnum)
FULL JOIN (SELECT billnum, count(*) AS line_rows, count(DISTINCT material) AS materials, sum(qty) AS goods_sold,
                  sum(gross) AS gross, sum(rpa_sat - gross) AS till_difference
           FROM lines GROUP BY billnum) USING (billnum)
LEFT JOIN (SELECT bill AS billnum, count(DISTINCT coupon_num) AS coupons_used FROM t_coupons GROUP BY bill)
    USING (billnum)
WHERE billnum IS NOT NULL"""

SALES_DASHBOARD_CUBE_SQL = f"""{WITH_TABLES}
SELECT plant, sale_month, with_coupon, coalesce(sum(gross), 0) AS revenue, coalesce(sum(qty), 0)::BIGINT AS goods_sold,
       count(DISTINCT billnum) AS bills_num, {safe_divide_sql("revenue", "bills_num")} AS avg_bill
FROM (SELECT *, date_trunc('month', calday)::DATE AS sale_month,
             EXISTS (FROM coupons c WHERE c.bill = i.billnum AND c.material = i.material) AS with_coupon
      FROM store_lines i WHERE calday IS NOT NULL)
GROUP BY CUBE (plant, sale_month, with_coupon) HAVING count(*) > 0"""

STORE_MONTH_RANKING_SQL = f"""{WITH_TABLES},
months AS (
    SELECT plant, date_trunc('month', calday)::DATE AS sale_month, coalesce(sum(gross), 0) AS revenue
    FROM store_lines WHERE calday IS NOT NULL GROUP BY ALL)
SELECT m.*,
       (1 + (SELECT count(*) FROM months WHERE sale_month = m.sale_month AND revenue > m.revenue))::INT AS month_rank,
       {safe_divide_sql("m.revenue", "(SELECT sum(revenue) FROM months WHERE sale_month = m.sale_month)")} AS chain_share,
       p.revenue AS previous_revenue, {safe_divide_sql("m.revenue - p.revenue", "p.revenue")} AS growth,
       (SELECT sum(revenue) FROM months
        WHERE plant = m.plant AND sale_month BETWEEN date_trunc('year', m.sale_month) AND m.sale_month) AS year_to_date
FROM months m LEFT JOIN months p ON p.plant = m.plant AND p.sale_month = m.sale_month - INTERVAL 1 MONTH"""

TOP_MATERIALS_BY_STORE_SQL = f"""{WITH_TABLES}
SELECT plant, sale_month,
       row_number() OVER (PARTITION BY plant, sale_month ORDER BY revenue DESC, material)::INT AS place,
       material, revenue, goods_sold, bills_num
FROM (SELECT plant, date_trunc('month', calday)::DATE AS sale_month, material, sum(gross) AS revenue,
             coalesce(sum(qty), 0)::BIGINT AS goods_sold, count(DISTINCT billnum) AS bills_num
      FROM store_lines WHERE calday IS NOT NULL AND material IS NOT NULL AND gross IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

LIKE_FOR_LIKE_GROWTH_SQL = f"""{WITH_TABLES},
months AS (
    SELECT plant, date_trunc('month', calday)::DATE AS sale_month, coalesce(sum(gross), 0) AS revenue,
           count(DISTINCT billnum) AS bills
    FROM store_lines WHERE calday IS NOT NULL GROUP BY ALL),
previous AS (SELECT * REPLACE ((sale_month + INTERVAL 1 MONTH)::DATE AS sale_month) FROM months),
headers AS (SELECT plant, calday FROM t_bills_head SEMI JOIN t_stores USING (plant) WHERE calday IS NOT NULL),
trading AS (
    SELECT DISTINCT plant, date_trunc('month', calday)::DATE AS sale_month,
           min(calday) OVER store <= min(calday) OVER chain AS from_start,
           max(calday) OVER store >= max(calday) OVER chain AS to_end
    FROM headers WINDOW store AS (PARTITION BY plant), chain AS (PARTITION BY date_trunc('month', calday))),
changes AS (
    SELECT *, coalesce(now, 0) - coalesce(before, 0) AS change,
           CASE WHEN NOT EXISTS (FROM trading t WHERE t.plant = c.plant AND t.sale_month = c.sale_month AND to_end)
                     OR bills IS NULL THEN 'closed'
                WHEN NOT EXISTS (FROM trading t WHERE t.plant = c.plant AND from_start
                                 AND t.sale_month = c.sale_month - INTERVAL 1 MONTH)
                     OR bills_before IS NULL THEN 'opened' END AS kind
    FROM (SELECT plant, sale_month, m.revenue AS now, p.revenue AS before, m.bills, p.bills AS bills_before
          FROM months m FULL JOIN previous p USING (plant, sale_month)) c),
comparable AS (
    SELECT sale_month, count(*) AS stores, sum(now) AS revenue_now, sum(before) AS revenue_then,
           sum(bills) AS bills_now, sum(bills_before) AS bills_then
    FROM changes WHERE kind IS NULL GROUP BY sale_month)
SELECT sale_month, revenue,
       (SELECT coalesce(sum(revenue), 0) FROM previous WHERE sale_month = m.sale_month) AS previous_revenue,
       (SELECT coalesce(sum(change), 0) FROM changes WHERE sale_month = m.sale_month AND kind = 'opened')
           AS opened_revenue,
       (SELECT coalesce(-sum(change), 0) FROM changes WHERE sale_month = m.sale_month AND kind = 'closed')
           AS closed_revenue,
       coalesce(stores, 0) AS comparable_stores,
       {safe_divide_sql("revenue_now", "revenue_then")} - 1 AS like_for_like_growth,
       bills_now / bills_then - 1 AS bills_growth,
       {safe_divide_sql("revenue_now::DOUBLE / bills_now", "revenue_then::DOUBLE / bills_then")} - 1 AS avg_bill_growth
FROM (SELECT sale_month, sum(revenue) AS revenue FROM months GROUP BY sale_month) m
LEFT JOIN comparable USING (sale_month)"""

COUNTED_DAYS_CONVERSION_SQL = f"""{WITH_TABLES},
counters AS (
    SELECT plant, min(traffic_date) AS since, max(traffic_date) AS until FROM readings GROUP BY plant, frame_id),
days AS (
    SELECT plant, traffic_date AS calday, sum(quantity) AS visitors,
           count(*) FILTER (hour_of_day BETWEEN 9 AND 21) AS hours
    FROM readings GROUP BY ALL)
SELECT plant, date_trunc('month', calday)::DATE AS sale_month, count(*) AS counted_days,
       coalesce(sum(bills), 0)::BIGINT AS bills_num, sum(visitors)::BIGINT AS traffic,
       {safe_divide_sql("coalesce(sum(bills), 0)", "sum(visitors)")} AS conversion
FROM days d
LEFT JOIN (SELECT plant, calday, count(DISTINCT billnum) AS bills FROM t_bills_head GROUP BY ALL) USING (plant, calday)
WHERE hours = 13 * (SELECT count(*) FROM counters WHERE plant = d.plant AND d.calday BETWEEN since AND until)
GROUP BY plant, sale_month"""
