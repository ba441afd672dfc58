"""Helpers for writing small test datasets and comparing results."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from math import isclose
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schema
from tallyhouse.schema import TABLES, Field
from tallyhouse.sources import files

Rows = Sequence[Mapping[str, object]]

# Matches a cross join, a row-at-a-time Python UDF, or an unpartitioned window that runs in a single task.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*Exchange SinglePartition"

DEFAULT_VALUES = {
    schema.ID: 1,
    schema.MONEY: 0,
    schema.QUANTITY: 1,
    schema.NUMBER: 0,
    schema.FRACTION: 0,
    schema.DATE: date(2024, 1, 1),
    schema.TIME: datetime(2024, 1, 10, 12),
    schema.BOOLEAN: False,
    schema.TEXT_DATE: "2023-01-01",
    schema.FLAG: 1,
    schema.BASKET: [],
    schema.LINES: [],
    schema.OFFERS: [],
}


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dictionaries from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _field_value(field: Field, row: Mapping[str, object], row_id: object) -> object:
    if field.name not in row and field.kind == schema.TEXT:
        return field.vocabulary[0] if field.vocabulary else f"{field.name} {row_id}"
    value = row[field.name] if field.name in row else DEFAULT_VALUES[field.kind]
    if value is not None and field.kind in (schema.MONEY, schema.FRACTION):
        return Decimal(str(value))
    if value is not None and field.kind == schema.BASKET:
        return [
            item and (item[0], item[1], item[2] and Decimal(str(item[2])))
            for item in value
        ]
    return value


def write_landing_file(
    folder: Path, table_name: str, rows: Rows, omit: Iterable[str] = ()
) -> Path:
    """Append one Parquet file to a table, filling each row's missing columns with valid defaults."""
    spec = TABLES[table_name]
    filled_rows = [
        {f.name: _field_value(f, row, row.get(spec.primary_key)) for f in spec.fields}
        for row in rows
    ]
    arrow_table = pa.Table.from_pylist(
        filled_rows, to_arrow_schema(spec.landed_schema)
    ).drop_columns(list(omit))
    temp_path = folder / f"{table_name}.parquet" / ".landing"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, temp_path)
    return temp_path.rename(temp_path.with_name(f"{uuid4().hex}.parquet"))


def write_shop(folder: Path, **tables: Rows) -> Path:
    """Write all tables to a landing folder. Unspecified tables are written empty."""
    for table_name in TABLES:
        write_landing_file(folder, table_name, tables.get(table_name, []))
    return folder


def query_duckdb(folder: Path, sql: str) -> list[tuple]:
    """Run SQL in DuckDB over the tables in a folder."""
    with duckdb.connect() as conn:
        for table_name in TABLES:
            path = Path(folder, f"{table_name}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql).fetchall()


def collect_rows(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order and converting decimals to floats for easy comparison."""
    selected_df = df.select(columns.split()) if columns else df
    return decimals_to_floats(
        zip(
            *(column.to_pylist() for column in selected_df.toArrow().columns),
            strict=True,
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def decimals_to_floats(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows with decimal values converted to floats."""
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert rows are equal, ignoring order. The float tolerance allows rounding error but not a one-cent difference."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            decimals_to_floats(rows),
            key=lambda row: [(value is None, value) for value in row],
        )

    def values_match(left: object, right: object) -> bool:
        return left == right or (
            isinstance(left, float)
            and right is not None
            and isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def stopped_before_publishing() -> Iterator[None]:
    """Inject a failure into the enclosed job after all output is written but before it is committed."""

    def inject_failure(*_: object) -> None:
        raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "create_marker", inject_failure)
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Yield a list that captures the physical plan of each Parquet write in the block, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


@contextmanager
def task_metrics(
    spark: SparkSession, folder: Path
) -> Iterator[list[tuple[dict, dict]]]:
    """Yield a list of (job properties, metrics) for each task in the block, populated from the event log on exit."""
    jvm, sc, tasks = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_dir_uri, conf
    )
    listener.start()
    sc.listenerBus().addToEventLogQueue(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    job_properties_by_stage = {}
    with (folder / "events").open() as log_file:
        for event in map(
            json.loads,
            (
                line
                for line in log_file
                if "JobStart" in line[:40] or "TaskEnd" in line[:40]
            ),
        ):
            if "Stage IDs" in event:
                job_properties_by_stage |= dict.fromkeys(
                    event["Stage IDs"], event["Properties"]
                )
            elif "Task Metrics" in event:
                tasks.append(
                    (
                        job_properties_by_stage.get(event["Stage ID"], {}),
                        event["Task Metrics"],
                    )
                )
