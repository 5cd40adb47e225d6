"""Test helpers for building small tables, comparing results and inspecting query plans."""

import math
import re
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termlens import schemas
from termlens.sources.tables import SCHEMAS, table_path

DEFAULT_LOG_ROW = {
    **dict.fromkeys(schemas.COUNTERS, 0),
    **dict.fromkeys(schemas.AVERAGES, 0.0),
    "namer_level": 4,
    "name_vatt": "Экзамен",
    "depart": 1,
    "name_osno": 1,
    "name_formopril": 1,
    "leveled": 1,
    "num_sem": 2,
    "kurs": 1,
    "date_vatt": date(2024, 6, 14),
}

_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def make_log_row(userid, courseid, num_week, s_all=0, **overrides) -> dict:
    """Build a log row, using defaults for unspecified columns."""
    return {
        **DEFAULT_LOG_ROW,
        "userid": userid,
        "courseid": courseid,
        "num_week": num_week,
        "s_all": s_all,
        **overrides,
    }


def _to_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession,
    rows: Iterable[Mapping | tuple],
    schema: StructType | str = schemas.LOGS,
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using the log schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all portal tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_duckdb_query(
    sql: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return its columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            if table.stem in sql:
                connection.execute(
                    f"CREATE TABLE {table.stem} AS SELECT * FROM '{table}'"
                )
        schema_rows = connection.sql(f"DESCRIBE {sql}").fetchall()
        columns = [
            (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return columns, connection.sql(sql).fetchall()


def fetch_duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return its rows."""
    return run_duckdb_query(sql, data_dir)[1]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the same columns, types and rows as the DuckDB result of ``sql``."""
    columns, rows = run_duckdb_query(sql, data_dir)
    assert actual_df.dtypes == columns, f"got {actual_df.dtypes}, expected {columns}"
    assert_same_rows(actual_df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle in a formatted plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def assert_scalable_plans(*plans: str, python: bool = False) -> None:
    """Assert that the plans have no Cartesian or nested loop joins and, unless ``python`` is set, no Python UDFs."""
    for operator in [
        "CartesianProduct",
        "NestedLoopJoin",
        *([] if python else ["EvalPython", "InPandas", "InArrow"]),
    ]:
        for plan in plans:
            assert operator not in plan, f"{operator} in\n{plan}"
