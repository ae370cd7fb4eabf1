"""Helpers for generating synthetic text and comparing results with SQL over the corpus tables."""

from collections import Counter
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support.spark import create_arrow_table, create_df, collect_rows
from tidegate.llm.tables import SCHEMAS

ENGLISH_STOPWORDS = (
    ["the"] * 6 + ["of", "and"] * 3 + ["to", "in", "a", "is", "it", "for", "on", "as"]
)
GERMAN_STOPWORDS = (
    ["der"] * 6
    + ["die", "und"] * 3
    + ["von", "zu", "das", "mit", "den", "ist", "für", "des"]
)
_SYLLABLES = "ba ke li mo nu pra ste tri vo gel han dir sol wen cor fay".split()


def words(seed, count, stopwords=ENGLISH_STOPWORDS):
    """Generate synthetic words, about a third stopwords. Different seeds give unrelated texts."""
    rng = Random(seed)
    return [
        (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_text(seed, count=120, stopwords=ENGLISH_STOPWORDS):
    tokens = words(seed, count, stopwords)
    return " ".join(
        " ".join(tokens[n : n + 12]).capitalize() + "." for n in range(0, count, 12)
    )


def create_documents_df(spark, texts, *junk_columns):
    """Create documents from texts or (id, text) pairs. ``junk_columns`` test name collisions."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return with_junk_columns(
        create_df(spark, rows, "doc_id long, text string"), *junk_columns
    )


def with_junk_columns(df, *names):
    return df.select("*", *(F.lit("junk").alias(name) for name in names))


def collect_by_id(result, key="doc_id"):
    rows = result.collect()
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    return {row[key]: row for row in rows}


def write_tables(tables_dir, **rows_by_table):
    """Write all corpus tables to ``tables_dir`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(
            rows_by_table.get(name, []), StructType.fromDDL(schema)
        )
        pq.write_table(table, f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


def assert_columns_match_sql(result, sql, tables_dir):
    """Assert that the leading columns of ``result`` match the columns and rows ``sql`` returns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert result.columns[: expected.num_columns] == expected.column_names
    expected_rows = Counter(tuple(row.values()) for row in expected.to_pylist())
    assert collect_rows(result, *expected.column_names) == expected_rows


def shuffled_columns(df):
    """Return the set of column names for each shuffle in the executed plan of ``df``."""

    def to_list(scala_seq):
        return [scala_seq.apply(n) for n in range(scala_seq.size())]

    def iter_exchange_columns(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_exchange_columns(node.executedPlan())
        if node.nodeName() == "Exchange":
            yield {column.name() for column in to_list(node.output())}
        for child in to_list(node.children()):
            yield from iter_exchange_columns(child)

    return list(iter_exchange_columns(df._jdf.queryExecution().executedPlan()))
