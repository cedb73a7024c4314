import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA, edge_case_rows


@pytest.fixture(scope="package", autouse=True)
def few_partitions(setting):
    with setting("spark.sql.shuffle.partitions", "3"):
        yield


@pytest.fixture(scope="session")
def documents(frame):
    """``documents((doc_id, text), ...)`` creates a DataFrame with extra collision-prone columns."""
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )

    def make_documents(*rows):
        padded_rows = (
            (*row, *[None] * (4 - len(row)), *CONFLICTING_COLUMNS) for row in rows
        )
        return frame(schema, *padded_rows).coalesce(2)

    return make_documents


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(*edge_case_rows())


@pytest.fixture(scope="session")
def table(spark, data_dir):
    """``table(name)`` reads a sample table."""
    return lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
