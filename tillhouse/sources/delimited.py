"""Parse the lines of semicolon-delimited files into typed rows.

Line 1 of a file is a header whose names are ignored; fields map to columns by position. A field
either contains no double quotes or is fully enclosed in them, with ``""`` as an escaped quote. An
unquoted empty field is null and a quoted one is an empty string.

Spark's CSV reader skips empty lines, tolerates unescaped quotes and doesn't report why it rejects a line,
so the lines are read as text and validated with column expressions instead.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import IntegralType

from tillhouse.schemas import TableSpec

# A tolerant load rejects a file once it has this many malformed lines; a strict load rejects it at the first.
REJECT_LIMIT = 10
STRICT_REJECT_LIMIT = 1

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^;"]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"

# Splits a line into fields, keeping their quotes. Evaluates to null if the quoting is invalid.
_SPLIT_FIELDS_SQL = f"""CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ';')
    WHEN line_text RLIKE r'{_VALID_QUOTING_PATTERN}' THEN regexp_extract_all(line_text || ';', r'({_FIELD_PATTERN});', 1) END"""


def _build_unquote_field_sql(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""rtrim(CASE WHEN startswith({field}, '"') THEN {unquoted} WHEN {field} != '' THEN {field} END)"""


def _parsing_steps(spec: TableSpec) -> list[list[str]]:
    """Return the projections to apply in order, as SQL so that view definitions can reuse them."""
    text_cols = {name: f"{name}_text" for name in spec.columns}
    int_casts = {
        name: f"if({text_cols[name]} RLIKE r'{_INTEGER_PATTERN}', try_cast({text_cols[name]} AS {dtype.simpleString()}), NULL)"
        for name, dtype in spec.columns.items()
        if isinstance(dtype, IntegralType)
    }
    cast_failures = [
        f"{text_cols[name]} IS NOT NULL AND {cast_expr} IS NULL"
        for name, cast_expr in int_casts.items()
    ]
    width_violations = [
        f"length({text_cols[name]}) > {width}" for name, width in spec.widths.items()
    ]
    reason = f"""CASE WHEN line_no = 1 THEN NULL
        WHEN fields IS NULL THEN 'quoting'
        WHEN size(fields) != {len(text_cols)} THEN 'field_count'
        WHEN {" OR ".join(["false", *cast_failures])} THEN 'integer'
        WHEN {" OR ".join(["false", *width_violations])} THEN 'width' END"""
    typed_cols = [
        f"{int_casts.get(name, text_col)} AS {name}"
        for name, text_col in text_cols.items()
    ]
    return [
        # Splitting in a generator stops later filters from re-evaluating the regular expressions per column.
        ["*", f"explode(array({_SPLIT_FIELDS_SQL})) AS fields"],
        [
            "*",
            *(
                f"{_build_unquote_field_sql(f'get(fields, {i})')} AS {text_col}"
                for i, text_col in enumerate(text_cols.values())
            ),
        ],
        [
            f"* EXCEPT (fields, {', '.join(text_cols.values())})",
            *typed_cols,
            f"{reason} AS reason",
        ],
        ["*", "line_no != 1 AND reason IS NULL AS well_formed"],
    ]


def parsing_query(relation: str, spec: TableSpec) -> str:
    """Build the SQL equivalent of ``parse_lines`` for a relation."""
    source = f"SELECT * FROM {relation}"
    return reduce(
        lambda subquery, step: f"SELECT {', '.join(step)} FROM ({subquery})",
        _parsing_steps(spec),
        source,
    )


def parse_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the table's typed columns to ``lines_df`` (``line_no``, ``line_text``, and any others).

    ``reason`` names the first check that a malformed line fails: quoting, field_count, integer or width.
    ``well_formed`` is true for data lines that pass every check. Headers are kept, with a null ``reason``
    and ``well_formed`` false, so that a file without data lines still appears in the output.
    """
    return reduce(lambda df, step: df.selectExpr(*step), _parsing_steps(spec), lines_df)


def summarize_file_quality(
    parsed_df: DataFrame,
    file_key: Sequence[str],
    reject_limit: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Return each file's valid and malformed line counts, whether it is under the reject limit, and ``extra_aggs``."""
    return parsed_df.groupBy(*file_key).agg(
        count_if("well_formed").alias("good_lines"),
        count("reason").alias("malformed_lines"),
        (count("reason") < reject_limit).alias("readable"),
        *extra_aggs,
    )
