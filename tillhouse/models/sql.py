"""The exact parts of the models' results, stated plainly in DuckDB SQL. The tests compare the two."""

from tillhouse.operators.sql import WITH_TABLES

STORE_REVENUE_OUTCOMES_SQL = f"""{WITH_TABLES}
SELECT plant, forecast_day, coalesce(sum(gross) FILTER (calday = forecast_day), 0) AS actual,
       coalesce(sum(gross) FILTER (calday BETWEEN '2021-04-20' AND '2021-05-17'
                                   AND isodow(calday) = isodow(forecast_day)), 0)::DOUBLE / 4 AS baseline
FROM (SELECT *, DATE '2021-05-18' + unnest(range(14))::INT AS forecast_day FROM store_lines)
GROUP BY plant, forecast_day HAVING min(calday) <= '2021-05-17'"""

ARTICLE_DEMAND_OUTCOMES_SQL = """
SELECT material, coalesce(sum(qty) FILTER (calday BETWEEN '2021-05-18' AND '2021-05-31'), 0)::BIGINT AS actual,
       coalesce(sum(qty) FILTER (calday BETWEEN '2021-04-20' AND '2021-05-17'), 0) / 2 AS baseline
FROM bills_item WHERE material IS NOT NULL AND qty > 0 GROUP BY material HAVING min(calday) <= '2021-05-17'"""

HELD_OUT_READINGS_SQL = f"""{WITH_TABLES},
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY plant, frame_id ORDER BY traffic_date DESC) AS age FROM readings)
SELECT plant, frame_id, traffic_date, hour_of_day, quantity AS actual, baseline
FROM ranked
JOIN (SELECT plant, frame_id, avg(quantity) AS baseline FROM ranked WHERE age > 2 GROUP BY ALL HAVING max(age) >= 4)
    USING (plant, frame_id)
WHERE age <= 2"""

SCORED_PURCHASES_SQL = f"""{WITH_TABLES},
purchases AS (
    SELECT *, EXISTS (FROM coupons c WHERE c.bill = p.billnum AND c.material = p.material) AS used_coupon
    FROM (SELECT billnum, material, plant, min(calday) >= '2021-05-01' AS is_scored FROM store_lines
          WHERE qty > 0 AND calday IS NOT NULL AND material IN (SELECT material FROM promos) GROUP BY ALL) p)
SELECT billnum, material, plant, used_coupon,
       coalesce((SELECT avg(used_coupon::INT) FROM purchases WHERE NOT is_scored AND material = p.material),
                (SELECT avg(used_coupon::INT) FROM purchases WHERE NOT is_scored), 0) AS baseline
FROM purchases p WHERE is_scored"""

SPLIT_BASKETS_SQL = """
SELECT min(calday) >= '2021-05-01' AS is_test, list(DISTINCT material) AS articles
FROM bills_item WHERE qty > 0 AND billnum IS NOT NULL AND material IS NOT NULL GROUP BY billnum"""

STORE_HOUR_VISITORS_SQL = f"""{WITH_TABLES}
SELECT plant, hour_of_day, sum(quantity) AS visitors FROM readings GROUP BY ALL"""

OFFERED_UNITS_SQL = f"""{WITH_TABLES},
sales AS (FROM store_lines WHERE qty > 0 AND gross > 0 AND calday IS NOT NULL AND material IS NOT NULL),
offer_days AS (
    SELECT DISTINCT rtrim(coupon_promo, ' ') AS coupon_promo, calday
    FROM promo_periods,
         (SELECT unnest(generate_series(min(calday), max(calday), INTERVAL 1 DAY))::DATE AS calday FROM sales)
    WHERE calday >= first_day AND (last_day IS NULL OR calday <= last_day))
SELECT coupon_promo, material, min(calday) AS first_day, max(calday) AS last_day, coalesce(sum(qty), 0)::BIGINT AS units
FROM (SELECT DISTINCT coupon_promo, material FROM t_promos WHERE coupon_promo IS NOT NULL AND material IS NOT NULL)
LEFT JOIN offer_days USING (coupon_promo) LEFT JOIN sales USING (material, calday) GROUP BY ALL"""
