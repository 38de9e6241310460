import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA


@pytest.fixture
def documents(table):
    """Return a factory for document DataFrames with extra columns to test for name collisions."""

    def create_documents(rows, schema=DOCUMENTS_SCHEMA):
        return (
            table(schema, rows)
            .coalesce(2)
            .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
        )

    return create_documents


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads selected columns of a sample table as row tuples."""

    def read_rows(table_name, *columns):
        arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return list(zip(*(arrow_table[column].to_pylist() for column in columns)))

    return read_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain
