"""Fixtures for the sample corpus and for building small DataFrames from test rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.support import CLASHING_COLUMNS


@pytest.fixture(scope="session")
def corpus(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def documents(corpus):
    return pq.read_table(f"{corpus}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a DataFrame factory that adds extra columns whose names collide with the operators' internal columns."""

    def create_df(rows, schema="doc_id long, text string"):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        )
        folder = tmp_path_factory.mktemp("table")
        for name, half in (
            ("first", arrow_table[: len(arrow_table) // 2]),
            ("second", arrow_table[len(arrow_table) // 2 :]),
        ):
            pq.write_table(half, folder / f"{name}.parquet")
        df = spark.read.schema(schema).parquet(str(folder))
        return df.withColumns(
            {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
        )

    return create_df
