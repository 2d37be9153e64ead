"""DuckDB reference queries over the source tables, used by the tests to verify each exact analysis."""

from tillhouse.functions.sql import safe_divide_sql
from tillhouse.operators.sql import WITH_TABLES

_PRICED_LINES = "(FROM lines WHERE material IS NOT NULL AND calday IS NOT NULL AND qty > 0 AND gross > 0)"
_BASKET_COUNT = "(SELECT count(DISTINCT billnum) FROM basket_items)"

MATERIAL_ABC_CLASSES_SQL = """
SELECT material, revenue, place, so_far::DOUBLE / chain::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < chain * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < chain * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER ranked AS place, sum(revenue) OVER ranked AS so_far, sum(revenue) OVER () AS chain
      FROM (SELECT material, sum(netval + tax) AS revenue FROM bills_item
            WHERE material IS NOT NULL GROUP BY material HAVING revenue > 0)
      WINDOW ranked AS (ORDER BY revenue DESC, material))"""

PRICE_CHANGE_HISTORY_SQL = f"""{WITH_TABLES},
days AS (
    SELECT material, calday, first(price ORDER BY line_rows DESC, price DESC) AS price, sum(units) AS units
    FROM (SELECT material, calday, ((((gross * 200)::HUGEINT + qty) // (2 * qty))::DECIMAL(30, 0) * 0.01) AS price,
                 count(*) AS line_rows, sum(qty) AS units
          FROM {_PRICED_LINES} GROUP BY ALL)
    GROUP BY material, calday),
runs AS (
    SELECT material, min(calday) AS first_day, max(calday) AS last_day, price::DECIMAL(38, 2) AS price,
           count(*) AS selling_days, sum(units)::BIGINT AS units
    FROM (SELECT *, row_number() OVER (PARTITION BY material ORDER BY calday)
                    - row_number() OVER (PARTITION BY material, price ORDER BY calday) AS run FROM days)
    GROUP BY material, price, run)
SELECT *, lag(price) OVER (PARTITION BY material ORDER BY first_day) AS previous_price FROM runs"""

PRICE_ELASTICITY_SQL = f"""{WITH_TABLES},
fits AS (
    SELECT material, count(*) AS weeks, regr_slope(ln(units), ln(price)) AS slope,
           regr_intercept(ln(units), ln(price)) AS crossing
    FROM (SELECT material, date_trunc('week', calday), sum(qty) AS units, sum(gross)::DOUBLE / sum(qty) AS price
          FROM {_PRICED_LINES} GROUP BY ALL)
    GROUP BY material HAVING count(*) >= 8 AND max(price) / min(price) >= 1.05 - 1e-14)
SELECT material, weeks, if(abs(slope) < 1e-9, 0, slope) AS elasticity,
       if(abs(crossing) < 1e-9, 0, crossing) AS intercept
FROM fits"""

PROMO_PERFORMANCE_SQL = f"""{WITH_TABLES},
codes AS (
    SELECT coupon_promo, promo_type, discount
    FROM (SELECT coupon_promo FROM t_promos UNION SELECT coupon_promo FROM t_coupons)
    LEFT JOIN t_promos USING (coupon_promo) WHERE coupon_promo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coupon_promo ORDER BY discount DESC NULLS LAST, promo_type NULLS LAST) = 1),
sales AS (
    SELECT coupon_promo, count(DISTINCT billnum) AS bills, sum(gross) AS revenue,
           sum(if(promo_type = 1, discount, (discount // 100) * gross::DECIMAL(24, 2))) AS report_cost,
           sum(if(promo_type = 1, discount, gross::DECIMAL(24, 2) * discount * 0.01)) AS exact_cost
    FROM codes
    JOIN (SELECT DISTINCT coupon_promo, bill AS billnum, material FROM t_coupons) USING (coupon_promo)
    JOIN lines USING (billnum, material) GROUP BY coupon_promo)
SELECT coupon_promo, promo_type,
       (SELECT min(promo_txt) FROM t_promo_types WHERE promo_type = k.promo_type) AS promo_txt,
       discount, (SELECT count(DISTINCT coupon_num) FROM t_coupons WHERE coupon_promo = k.coupon_promo) AS coupons_used,
       coalesce(bills, 0) AS bills, revenue, report_cost, exact_cost
FROM codes k LEFT JOIN sales USING (coupon_promo)"""

PROMO_UPLIFT_SQL = f"""{WITH_TABLES},
sold AS (FROM bills_item WHERE qty > 0 AND calday IS NOT NULL),
spans AS (
    SELECT coupon_promo, material, min(calday) AS first_day, max(calday) AS last_day
    FROM (SELECT coupon_promo, material, bill AS billnum FROM t_coupons JOIN t_promos USING (coupon_promo, material))
    JOIN sold USING (billnum, material) GROUP BY ALL)
SELECT *, {safe_divide_sql("units_during / (last_day - first_day + 1)", "units_before / 28")} AS uplift
FROM (SELECT spans.*, (sum(qty) FILTER (calday BETWEEN first_day AND last_day))::BIGINT AS units_during,
             coalesce(sum(qty) FILTER (calday BETWEEN first_day - 28 AND first_day - 1), 0)::BIGINT AS units_before
      FROM spans JOIN sold USING (material) GROUP BY ALL)"""

TRAFFIC_HEATMAP_SQL = f"""{WITH_TABLES}
SELECT *, visitors / days AS avg_visitors, {safe_divide_sql("visitors", "sum(visitors) OVER (PARTITION BY plant)")} AS share,
       row_number() OVER (PARTITION BY plant ORDER BY visitors DESC, weekday_no, hour_of_day) = 1 AS is_peak
FROM (SELECT plant, isodow(traffic_date)::INT AS weekday_no, hour_of_day, sum(quantity)::BIGINT AS visitors,
             count(DISTINCT traffic_date) AS days
      FROM readings GROUP BY ALL)"""

TRAFFIC_ANOMALIES_SQL = f"""{WITH_TABLES},
centred AS (
    SELECT * FROM readings
    JOIN (SELECT plant, frame_id, hour_of_day, median(quantity::DOUBLE) AS usual
          FROM readings GROUP BY ALL HAVING count(*) >= 4) USING (plant, frame_id, hour_of_day))
SELECT *, (quantity - usual) / greatest(spread, 1) AS score
FROM centred
JOIN (SELECT plant, frame_id, hour_of_day, median(abs(quantity - usual)) AS spread FROM centred GROUP BY ALL)
    USING (plant, frame_id, hour_of_day)
WHERE abs(score) > 6"""

TRAFFIC_MISSING_HOURS_SQL = f"""{WITH_TABLES},
expected AS (
    SELECT *, unnest(range(9, 22))::INT AS hour_of_day
    FROM (SELECT plant, frame_id,
                 unnest(generate_series(min(traffic_date), max(traffic_date), INTERVAL 1 DAY))::DATE AS traffic_date
          FROM readings GROUP BY plant, frame_id))
SELECT plant, frame_id, traffic_date, min(hour_of_day) AS first_hour, max(hour_of_day) AS last_hour,
       count(*)::INT AS hours_missing
FROM (SELECT *, hour_of_day - row_number() OVER (PARTITION BY plant, frame_id, traffic_date ORDER BY hour_of_day) AS run
      FROM expected ANTI JOIN readings USING (plant, frame_id, traffic_date, hour_of_day))
GROUP BY plant, frame_id, traffic_date, run"""


def _fit_iteration_sql(number: int) -> str:
    return f"""
    levels_{number} AS MATERIALIZED (
        SELECT plant, frame_id, traffic_date, coalesce({safe_divide_sql("sum(quantity)", "sum(weight)")}, 0) AS level
        FROM kept JOIN weights_{number - 1} USING (plant, hour_of_day) GROUP BY ALL),
    weights_{number} AS MATERIALIZED (
        SELECT plant, hour_of_day, coalesce({safe_divide_sql("sum(quantity)", "sum(level)")}, 0) AS weight
        FROM kept JOIN levels_{number} USING (plant, frame_id, traffic_date) GROUP BY ALL)"""


TRAFFIC_GAP_FILL_SQL = f"""{WITH_TABLES},
kept AS MATERIALIZED (FROM readings WHERE hour_of_day BETWEEN 9 AND 21),
weights_0 AS (SELECT DISTINCT plant, hour_of_day, 1 AS weight FROM kept),
{",".join(map(_fit_iteration_sql, range(1, 11)))}
SELECT plant, frame_id, traffic_date, hour_of_day, level * coalesce(weight, 0) AS estimate
FROM (SELECT *, unnest(range(9, 22))::INT AS hour_of_day FROM levels_10)
ANTI JOIN kept USING (plant, frame_id, traffic_date, hour_of_day)
LEFT JOIN weights_10 USING (plant, hour_of_day)"""

BASKET_PAIRS_SQL = f"""{WITH_TABLES}
SELECT *, baskets_both / {_BASKET_COUNT} AS support, baskets_both / baskets_a AS confidence_ab,
       baskets_both / baskets_b AS confidence_ba, baskets_both * {_BASKET_COUNT} / (baskets_a * baskets_b) AS lift
FROM pair_baskets WHERE baskets_both >= 5"""


def _itemsets_sql(size: int) -> str:
    return f"""
    sets_{size} AS MATERIALIZED (
        SELECT billnum, list_append(s.members, i.members[1]) AS members
        FROM sets_{size - 1} s JOIN sets_1 i USING (billnum) WHERE i.members[1] > s.members[-1]
        QUALIFY count(*) OVER (PARTITION BY s.members, i.members) >= (FROM minimum))"""


FREQUENT_MATERIAL_SETS_SQL = f"""{WITH_TABLES},
minimum AS (SELECT greatest(3, {_BASKET_COUNT} / 2000)),
sets_1 AS MATERIALIZED (
    SELECT billnum, [material] AS members FROM basket_items
    QUALIFY count(*) OVER (PARTITION BY material) >= (FROM minimum)),
{",".join(map(_itemsets_sql, (2, 3, 4)))}
SELECT members[1] AS material_1, members[2] AS material_2, members[3] AS material_3, members[4] AS material_4,
       len(members)::INT AS set_size, count(*) AS baskets, count(*) / {_BASKET_COUNT} AS support
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY members"""

# Propagates labels from each node with no smaller neighbour. Edges (a, b) must be given in both directions.
_CONNECTED_COMPONENTS_CTE = """
reached(node, origin) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reached JOIN edges ON a = node),
components AS (SELECT node, min(origin) AS component FROM reached GROUP BY node)"""

MATERIAL_AFFINITY_GROUPS_SQL = f"""{WITH_TABLES},
edges AS MATERIALIZED (
    SELECT unnest([material_a, material_b]) AS a, unnest([material_b, material_a]) AS b FROM pair_baskets
    WHERE baskets_both >= 3 AND 20 * baskets_both >= baskets_a + baskets_b - baskets_both),
{_CONNECTED_COMPONENTS_CTE}
SELECT node AS material, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size,
       (SELECT count(*) FROM edges WHERE a = node) AS links
FROM components"""

COUPON_SHARING_RINGS_SQL = f"""{WITH_TABLES},
uses AS (SELECT DISTINCT coupon_num, bill FROM t_coupons WHERE bill IS NOT NULL AND coupon_num <> ''),
edges AS MATERIALIZED (
    SELECT coupon_num, x.bill AS a, y.bill AS b FROM uses x JOIN uses y USING (coupon_num) WHERE x.bill <> y.bill),
{_CONNECTED_COMPONENTS_CTE}
SELECT node AS bill, component AS ring_id, ring_bills, shared_numbers
FROM components
JOIN (SELECT component, count(DISTINCT node) AS ring_bills, count(DISTINCT coupon_num) AS shared_numbers
      FROM components JOIN edges ON a = node GROUP BY component) USING (component)"""
