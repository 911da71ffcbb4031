"""Synthetic data helpers and reference implementations for the corpus tests."""

import random
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.runtime import create_small_table

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "text_key",
    "row",
    "rank",
    "node",
    "position",
    "start",
    "count",
    "term",
    "owner",
    "_salt",
    "_kept_0",
    "a.b",
)


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ba de fi go ku la me ni po ru sa te vi wo",
) -> str:
    """Generate reproducible random words from the given syllables."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, replacement: str = "changed") -> str:
    """Replace the words at the given zero-based positions."""
    return " ".join(
        replacement if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, ...) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_small_table(
            spark, rows, f"doc_id bigint, text string{extra_columns_ddl}"
        ).coalesce(2)
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def run_duckdb_query(query: str, **tables: pa.Table) -> pa.Table:
    """Run a SQL query in DuckDB against the given Arrow tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()
