"""Synthetic texts and DataFrames for tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.llm.batches import as_arrow_schema
from tillhouse.storage.scratch import materialize

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    *(
        "block",
        "chunks",
        "component",
        "copies",
        "count",
        "digest",
        "kept",
        "name",
        "part",
        "payload",
        "place",
    ),
    *("row", "score", "size", "source_key", "target", "value", "weight"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "12 34 %",
    "non breaking wide\x85\x1c",
    "😀 ß İ 漢字",
    "a\x00b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def random_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(random_words(seed, n_words, alphabet))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with a few partitions and extra columns that collide with the operators' column names."""
    arrow_schema = as_arrow_schema(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    df = materialize(spark.createDataFrame(arrow_table).coalesce(3))
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )
