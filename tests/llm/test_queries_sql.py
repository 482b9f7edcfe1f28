"""Compare the exact corpus queries with their reference SQL on sample, edge-case and empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bellsift.llm import queries, queries_sql
from tests.llm import made_up
from tests.support.compare import assert_same_rows, fetch_sql_rows

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
EDGE_CASE_ITEMS = [
    *enumerate(made_up.EDGE_CASE_TEXTS, 8),
    (2, made_up.make_text(1, 30).upper()),
    (2, "tic, tac!"),
    (None, "ha ha"),
]
EDGE_CASE_LINES = [
    (-101, "a\n\n b\r\nc\nd"),
    (-100, "top\na\nb\n \nc\nd\n"),
    (-99, "same\n" * 9),
    (-98, "a\nb\nc"),
]


def write_inputs(directory, documents, items):
    for name, schema, rows in (
        ("documents", made_up.DOCUMENT_SCHEMA, documents),
        ("benchmark", BENCHMARK_SCHEMA, items),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    rows = (
        (made_up.make_repetitive_corpus() + EDGE_CASE_LINES, EDGE_CASE_ITEMS)
        if request.param == "odd"
        else ([], [])
    )
    return write_inputs(tmp_path_factory.mktemp(request.param), *rows)


@pytest.mark.parametrize(
    "query", [queries.passage_dedup, queries.benchmark_overlap, queries.line_dedup]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    assert_same_rows(
        query(spark, data_dir),
        fetch_sql_rows(connection, getattr(queries_sql, query.__name__.upper())),
    )
