"""Shared CTEs for the DuckDB reference queries that the tests compare against."""

from tillhouse.functions.sql import parse_time_sql, parse_date_sql
from tillhouse.sources.sql import TRIMMED_TABLE_CTES

# WITH clause that defines the trimmed tables and the CTEs shared by many queries.
WITH_TABLES = f"""
WITH RECURSIVE {TRIMMED_TABLE_CTES},
lines AS (SELECT *, netval + tax AS gross FROM bills_item),
store_lines AS (
    SELECT * FROM lines
    JOIN (SELECT billnum, min(plant) AS plant FROM t_bills_head
          WHERE plant IN (SELECT plant FROM t_stores) GROUP BY billnum) USING (billnum)),
readings AS (
    SELECT plant, frame_id, traffic_date, hour({parse_time_sql("traffic_time")})::INT AS hour_of_day,
           max(quantity) AS quantity
    FROM t_traffic
    WHERE plant IN (SELECT plant FROM t_stores) AND frame_id IS NOT NULL AND traffic_date IS NOT NULL
      AND {parse_time_sql("traffic_time")} IS NOT NULL AND quantity >= 0
    GROUP BY ALL),
messages AS (
    SELECT DISTINCT * REPLACE ({parse_date_sql("traffic_date", "yyyy-MM-dd")} AS traffic_date),
           {parse_time_sql("traffic_time")} AS clock_time
    FROM t_traffic_feed),
usable_messages AS (
    SELECT * FROM messages
    WHERE plant IS NOT NULL AND frame_id IS NOT NULL AND traffic_date IS NOT NULL AND clock_time IS NOT NULL
      AND quantity >= 0),
basket_items AS (
    SELECT DISTINCT billnum, material FROM bills_item WHERE qty > 0 AND billnum IS NOT NULL AND material IS NOT NULL),
article_baskets AS (SELECT material, count(*) AS baskets FROM basket_items GROUP BY material),
pair_baskets AS (
    SELECT p.*, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (SELECT a.material AS material_a, b.material AS material_b, count(*) AS baskets_both
          FROM basket_items a JOIN basket_items b ON a.billnum = b.billnum AND a.material < b.material
          GROUP BY ALL) p
    JOIN article_baskets a ON a.material = material_a JOIN article_baskets b ON b.material = material_b)"""
