import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture
def documents(spark):
    """Provide a function that builds a documents DataFrame from (doc_id, text[, lang[, source]]) tuples.

    The DataFrame includes extra columns whose names collide with the operators' internal columns.
    """

    def make_documents(rows, session=spark):
        full_rows = [
            (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
            for row in rows
        ]
        table = pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows],
            DOCUMENT_SCHEMA,
        )
        for name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(name, pa.repeat(name, len(table)))
        return session.createDataFrame(table).repartition(3)

    return make_documents


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return the sample corpus as (doc_id, text, lang, source) tuples."""
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder that holds the tokenizer files")
    return os.environ["TOKENIZER_DIR"]
