"""DuckDB SQL helpers for date and time parsing and safe division, used in the tests' reference queries."""

_DATE_FORMATS = {
    "yyyyMMdd": ("[0-9]{8}", "%Y%m%d"),
    "yyyy-MM-dd": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    "dd.MM.yyyy": ("[0-9]{2}[.][0-9]{2}[.][0-9]{4}", "%d.%m.%Y"),
}


def parse_date_sql(expr: str, *formats: str) -> str:
    cases = [
        f"WHEN regexp_full_match({expr}, '{regex}') AND year(try_strptime({expr}, '{strptime_format}')) > 0"
        f" THEN try_strptime({expr}, '{strptime_format}')::DATE"
        for regex, strptime_format in map(_DATE_FORMATS.get, formats)
    ]
    return f"CASE {' '.join(cases)} END"


def parse_time_sql(expr: str) -> str:
    is_valid = f"regexp_full_match({expr}, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')"
    return f"CASE WHEN {is_valid} THEN try_strptime({expr}, '%H%M%S')::TIME END"


def safe_divide_sql(dividend: str, divisor: str) -> str:
    return f"({dividend})::DOUBLE / nullif({divisor}, 0)::DOUBLE"
