"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import make_df

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ro", "ti", "pé", "vu", "zo", "ni", "ßa"]

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "\n\n\n\n",
    "x",
    "Ünï😀code and wide spaces\x00\x1c",
    "two\vsmall\fWORDS",
]

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = [
    "row",
    "given",
    "text_hash",
    "content_hash",
    "line",
    "lines",
    "removed",
    "n_removed",
    "size",
    "copies",
    "count",
    "kept",
    "node",
    "digest",
    "bucket",
    "score",
    "spans",
    "length",
    "start",
    "_metadata",
    "_lookup_doc_id",
    "a.b",
]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", list(rows)).repartition(3)
    )


def write_parquet_part(
    table_dir: Path, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> str:
    """Append one part file to the Parquet table in ``table_dir``."""
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(table_dir)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
