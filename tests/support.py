"""Test helpers for building small DataFrames and comparing results with DuckDB."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa

from tillwatch import schemas
from tillwatch.parallel import run_concurrently
from tillwatch.store.parts import PartFolder

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(15,2)": pa.decimal128(15, 2),
}

PAYMENT_HEADER = ",".join(schemas.PAYMENT_FILE_LAYOUT.header)


class Crash(Exception):
    """A simulated failure injected by a test."""


def at(seconds):
    """Return the timestamp ``seconds`` after 2025-03-01 00:00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def paid(count=1, customer="C", merchant="M", amount=100.0, **extra_fields):
    """Return ``count`` identical payment rows to pass to ``payments``."""
    return [
        {"customer": customer, "merchant": merchant, "amount": amount, **extra_fields}
    ] * count


def payments(spark, rows):
    """Build a payments DataFrame, assigning non-contiguous row numbers in input order."""
    numbered_rows = [{"row_no": 3 * i, **row} for i, row in enumerate(rows)]
    return make_df(spark, schemas.PAYMENTS_SCHEMA, numbered_rows)


def importance(spark, rows=()):
    return make_df(spark, schemas.IMPORTANCE_SCHEMA, rows)


def opening(spark, **merchant_totals):
    return make_df(spark, schemas.MERCHANT_STATS_SCHEMA, merchant_totals.items())


def file_lines(spark, files):
    rows = [
        (path, *line)
        for path, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return make_df(spark, schemas.FILE_LINES_SCHEMA, rows)


def row_multiset(df, *columns):
    """Count the occurrences of each row, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*[column.to_pylist() for column in table.columns]))


def collect_as_dict(df, key_col, value_col):
    return dict(row_multiset(df, key_col, value_col).keys())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir, **tables):
    """Connect to DuckDB with a view for each Parquet file in ``data_dir`` and each given table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    for name, table in tables.items():
        connection.register(name, table)
    return connection


def assert_matches_sql(result, data_dir, sql):
    """Assert that an Arrow table has the same schema and rows as a DuckDB query result.

    Doubles are compared to nine significant digits.
    """
    with connect_duckdb(data_dir, result=result) as connection:
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual_schema, expected_schema = (
            [column[:2] for column in connection.execute(f"DESCRIBE {name}").fetchall()]
            for name in ("result", "expected")
        )
        assert actual_schema == expected_schema
        # Multiply by pi so short decimals don't land on ties that could round either way.
        select_list = ", ".join(
            (
                f"printf('%.8e', {name} * pi() + 0.0)"
                if sql_type == "DOUBLE"
                else f"{name}::varchar"
            )
            for name, sql_type in actual_schema
        )
        for left, right in (("result", "expected"), ("expected", "result")):
            diff_query = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
            unmatched_rows = connection.execute(f"{diff_query} LIMIT 5").fetchall()
            assert not unmatched_rows, f"only in the {left} table: {unmatched_rows}"


def check_concurrently(spark, check, cases):
    """Run ``check`` on the cases concurrently, since one small job leaves most cores idle."""
    run_concurrently(spark, *[partial(check, case) for case in cases])


@contextmanager
def crash_after_writes(counts):
    """Raise ``Crash`` once a store has committed ``counts[store]`` parts.

    The last write succeeds, but the job fails before that write is acknowledged.
    """
    original_add = PartFolder.add
    write_counts = Counter()

    def add_then_crash(folder, *args):
        part = original_add(folder, *args)
        (store,) = (
            store for store in counts if Path(folder.path).is_relative_to(store.root)
        )
        write_counts[store] += 1
        if write_counts[store] == counts[store]:
            raise Crash
        return part

    with mock.patch.object(PartFolder, "add", add_then_crash):
        yield
