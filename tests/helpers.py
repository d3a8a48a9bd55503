"""Test data builders and assertions that ignore row order."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sources.files import CATALOG_DIR, FileKind
from tallyhouse.sources.tables import table_path


def data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for the given scale."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_table(
    folder: Path, name: str, rows: Iterable[Mapping] | pa.Table, part: int = 0
) -> str:
    """Add one Parquet file to an input table in `folder` and return the table's path."""
    path = folder / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
        path / f"{part}.parquet",
    )
    return str(path)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write `files`, a mapping of relative path to content, and return the directory."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def write_archive(folder: Path, tables_dir: str, kind: FileKind) -> str:
    """Export a table of files as an archive (individual files plus a catalog) and return the directory."""
    table = pq.read_table(table_path(tables_dir, kind.table))
    paths = [f"{file_id % 3}/{file_id} é.txt" for file_id in table[kind.id].to_pylist()]
    (folder / CATALOG_DIR).mkdir(parents=True)
    pq.write_table(
        table.drop_columns("body").append_column("path", [paths]),
        folder / CATALOG_DIR / "0.parquet",
    )
    return write_files(
        folder,
        {
            path: body
            for path, body in zip(paths, table["body"].to_pylist())
            if body is not None
        },
    )


def make_posting(
    day: str | None,
    account: str | None,
    amount: object,
    book_id: int = 1,
    **overrides: object,
) -> dict:
    return {
        "book_id": book_id,
        "xtn_date": day and date.fromisoformat(day),
        "account": account,
        "commodity": "$",
        "amount": None if amount is None else Decimal(str(amount)),
        "received_at": datetime(2011, 1, 1),
        **overrides,
    }


def make_transfer(
    day: str, debit: str, credit: str, amount: object, **overrides: object
) -> list[dict]:
    return [
        make_posting(day, debit, amount, **overrides),
        make_posting(day, credit, -Decimal(str(amount)), **overrides),
    ]


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""

    def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
        rows = collect_tuples(rows) if isinstance(rows, DataFrame) else rows
        return sorted(
            rows,
            key=lambda row: [
                _sort_key(value) for value in row if not isinstance(value, float)
            ],
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), (got, wanted)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def _sort_key(value: object) -> tuple:
    return (0, value) if isinstance(value, (int, Decimal)) else (1, str(value))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every input table in `folder`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names, (
        actual.columns,
        expected.column_names,
    )
    assert_same_rows(actual, collect_tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan without truncation."""
    explain_conf = {"spark.sql.maxMetadataStringLength": 10_000}
    with settings(df.sparkSession, explain_conf), redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """Return the input column names of every shuffle exchange in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df, "formatted")
    )
    return re.findall(r"(\w+)#", " ".join(exchange_inputs))


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner: object, function: str, after_calls: int = 0) -> Iterator[None]:
    """Patch `function` on `owner` to fail after `after_calls` calls, and assert that the block raises that failure."""
    original = getattr(owner, function)
    call_counter = count()

    def fail_or_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= after_calls:
            raise SimulatedJobFailure("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, fail_or_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
