"""Test helpers for building small tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from placeloom.schemas import TABLE_SCHEMAS

_METADATA_LENGTH_KEY = "spark.sql.maxMetadataStringLength"

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Dataset:
    """A folder of Parquet tables, each exposed as a list of records, e.g. `dataset.places`."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    @cache
    def __getattr__(self, table: str) -> list[SimpleNamespace]:
        if table not in TABLE_SCHEMAS:
            raise AttributeError(table)
        return to_records(pq.read_table(f"{self.folder}/{table}.parquet"))

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in TABLE_SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            return connection.sql(query).to_arrow_table()


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts. Missing values become null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def write_dataset(folder: Path, **tables) -> Dataset:
    """Write every table as Parquet. Tables that aren't provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return Dataset(folder)


def make_delivery_row(place_id, batch_no=1, **values) -> dict:
    """Build a valid delivery row, with `values` overriding the defaults."""
    return {
        "id": place_id,
        "postal_code": "00100",
        "location_name": f"Place {place_id}",
        "latitude": 10.0,
        "longitude": 20.0,
        "country_code": "XA",
        "city": "Alder",
        "region": "R1",
        "geometry_type": "POINT",
        "batch_no": batch_no,
        **values,
    }


def make_place_row(key: int, **values) -> dict:
    """Build a row of the places table, with `values` overriding the defaults."""
    return {
        "place_key": key,
        "id": f"p{key}",
        "postal_code": "00100",
        "location_name": f"Place {key}",
        "latitude": 10.0,
        "longitude": 20.0,
        "city_key": 1,
        "geometry_type": "POINT",
        "footprint": "POLYGON EMPTY",
        **values,
    }


def to_records(table) -> list[SimpleNamespace]:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def to_tuples(table) -> list[tuple]:
    if hasattr(table, "schema"):
        return [tuple(vars(row).values()) for row in to_records(table)]
    return [tuple(row) for row in table]


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row):
        exact_values = [
            v.timestamp() if isinstance(v, datetime) else v
            for v in row
            if not isinstance(v, float)
        ]
        return (
            repr(exact_values),
            [f"{v + 0.0:.5e}" for v in row if isinstance(v, float)],
            repr(row),
        )

    return sorted(rows, key=sort_key)


def _approx_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 10) or (
            a != a and b != b
        )
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames, Arrow tables or lists of tuples match, ignoring row order."""
    actual = _sort_rows(to_tuples(actual))
    expected = _sort_rows(to_tuples(expected))
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            _approx_equal(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"{actual_row} instead of {expected_row}, among {len(actual)} for {len(expected)} rows"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_jobs_concurrently(spark, jobs, data: Dataset) -> dict[Callable, Future]:
    """Run jobs concurrently to save minutes. Each future holds the job's table or exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, data.folder).toArrow())
            for job in jobs
        }


@contextmanager
def executed_plans(spark, mode: str = "simple"):
    """Yield a list, filled on exit with the initial and final plan of each query in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(i)
            for i in range(max(executions.size() - 200, 0), executions.size())
        ]

    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    with settings(
        spark, {"spark.sql.ui.explainMode": mode, _METADATA_LENGTH_KEY: "5000"}
    ):
        yield plans
    for execution in get_recent_executions():
        if execution.executionId() > last_execution_id:
            plans.append(execution.physicalPlanDescription())


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
