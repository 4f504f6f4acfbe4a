"""Helpers for building small tables and comparing results."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgermart.schemas import DATASET_TABLES, to_ddl
from ledgermart.session import scoped_settings

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_shared_dataset_dir(name):
    """Return the directory of the named dataset under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(rows, schema):
    """Create an Arrow table from dicts or tuples, filling missing columns with null."""

    def to_arrow_type(dtype):
        return _ARROW_TYPES.get(dtype) or pa.decimal128(
            *map(int, dtype[len("decimal(") : -1].split(","))
        )

    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: to_arrow_type(dtype) for name, dtype in schema.items()}),
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), to_ddl(schema))


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def write_dataset(folder, **tables):
    """Write a Parquet dataset with the given rows and return its path. Unspecified tables are empty."""
    for name, schema in DATASET_TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df):
    """Return the physical plan as text. This is the final AQE plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_executed_plans(spark, action):
    """Run ``action`` and return each executed query's final physical plan as a list of node descriptions."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        action()
    plans = [
        status_store.planGraph(execution_id).allNodes()
        for execution_id in range(previous_id + 1, get_last_execution_id() + 1)
    ]
    return [
        [nodes.apply(index).desc() for index in range(nodes.size())] for nodes in plans
    ]


def find_file_scans(plans, path):
    """Return the FileScan nodes from ``capture_executed_plans`` whose location contains ``path``."""
    return [
        node
        for plan in plans
        for node in plan
        if node.startswith("FileScan") and path in node
    ]


def run_sql(data_dir, sql):
    """Run SQL against a dataset in DuckDB and return the schema as (name, Spark type) pairs, along with the rows."""
    with duckdb.connect() as connection:
        for name in DATASET_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ], result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the schema and rows match the SQL result. Serial IDs may have gaps, so they are compared by rank."""
    expected_schema, expected = run_sql(data_dir, sql)
    assert df.dtypes == expected_schema
    actual = df.collect()
    if df.columns[0] == "id":
        actual = _ids_as_ranks(actual)
        expected = _ids_as_ranks(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring row order and allowing for floating-point error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted


def _sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _ids_as_ranks(rows):
    ranks = {value: rank for rank, value in enumerate(sorted({row[0] for row in rows}))}
    return [(ranks[row[0]], *row[1:]) for row in rows]
