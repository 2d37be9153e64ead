"""DuckDB SQL for trimmed tables and parsed file lines, shared by the reference queries used in tests."""

from tillhouse.schemas import (
    BILLS_HEAD,
    COUPONS,
    MONTHLY_SNAPSHOTS,
    TEXT,
    TRAFFIC,
    TRAFFIC_FEED,
    TableSpec,
)

_FIELD_PATTERN = '("([^"]|"")*"|[^;"]*)'


def _trimmed_table_cte(spec: TableSpec) -> str:
    trimmed = ", ".join(
        f"rtrim({field.name}, ' ') AS {field.name}"
        for field in spec.schema
        if field.dataType == TEXT
    )
    return f"t_{spec.name} AS (SELECT * REPLACE ({trimmed}) FROM {spec.name})"


# CTEs t_stores, t_coupons and so on: the source tables with trailing padding removed.
TRIMMED_TABLE_CTES = ",\n".join(
    map(
        _trimmed_table_cte,
        (*MONTHLY_SNAPSHOTS, COUPONS, BILLS_HEAD, TRAFFIC, TRAFFIC_FEED),
    )
)


def parsed_lines_sql(relation: str, spec: TableSpec) -> str:
    """Build a query that parses a relation's data lines into typed columns, with a ``reason`` for malformed lines."""
    field_exprs = {name: f"texts[{i}]" for i, name in enumerate(spec.columns, 1)}
    int_casts = {
        name: f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
        f" THEN try_cast(trim({expr}) AS {spec.columns[name].simpleString()}) END"
        for name, expr in field_exprs.items()
        if name not in spec.widths
    }
    cast_failures = [
        f"({field_exprs[name]} IS NOT NULL AND {cast_expr} IS NULL)"
        for name, cast_expr in int_casts.items()
    ]
    width_violations = [
        f"length({field_exprs[name]}) > {width}" for name, width in spec.widths.items()
    ]
    return f"""
    SELECT * EXCLUDE (texts),
           {", ".join(f"{int_casts.get(name, expr)} AS {name}" for name, expr in field_exprs.items())},
           CASE WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(;{_FIELD_PATTERN})*') THEN 'quoting'
                WHEN len(texts) <> {len(field_exprs)} THEN 'field_count'
                WHEN {" OR ".join(["false", *cast_failures])} THEN 'integer'
                WHEN {" OR ".join(width_violations)} THEN 'width' END AS reason
    FROM (SELECT *, [rtrim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END, ' ')
                     FOR f IN regexp_extract_all(line_text || ';', '{_FIELD_PATTERN};', 1)] AS texts
          FROM {relation} WHERE line_no <> 1)"""


# The parsed coupon lines, each with the number of malformed lines in its file.
COUPON_LINES_CTE = f"""coupon_lines AS (
    SELECT *, count(reason) OVER (PARTITION BY file_name) AS file_faults
    FROM ({parsed_lines_sql("coupon_file_lines", COUPONS)}))"""


def valid_deliveries_sql(spec: TableSpec) -> str:
    """Build the CTEs ``<table>_lines`` (parsed lines) and ``<table>_dates`` (deliveries with no malformed lines)."""
    lines_sql = f"(SELECT * FROM lookup_file_lines WHERE target_table = '{spec.name}')"
    return f"""
    {spec.name}_lines AS ({parsed_lines_sql(lines_sql, spec)}),
    {spec.name}_dates AS (
        SELECT delivered_on FROM {lines_sql}
        EXCEPT SELECT delivered_on FROM {spec.name}_lines WHERE reason IS NOT NULL)"""
