"""Test that every job returns its documented schema and matches its reference SQL query, if it has one.

Results are compared on realistic, dirty and empty datasets.
"""

import re
import tomllib
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.jobs import all_jobs
from tallyhouse.statements import has_statement, load_statement
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    query_duckdb,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

JOBS = all_jobs()
SHAPES = tomllib.loads(Path(__file__).with_name("result_shapes.toml").read_text())

# Plan queries on the dirty dataset as if its tables were large, to verify results under those plans too.
SESSIONS = {"rough_shop": "at_scale", "medium_shop": "spark", "empty_shop": "spark"}


@pytest.fixture(scope="module")
def plan_faults():
    """Collect unscalable plan operators for each Parquet write, including intermediate tables and micro-batches."""
    violations = []
    original_write = DataFrameWriter.parquet

    def inspect_plan_and_write(writer, *args, **kwargs):
        violations.append(
            re.findall(UNSCALABLE_PLAN_PATTERN, get_physical_plan(writer._df))
        )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_plan_and_write)
        yield violations


@pytest.fixture(scope="module")
def results(request, plan_faults):
    """Map each selected case to a (dtypes, rows) future. Cases run concurrently as each is too small to use all cores."""
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    pool = ThreadPoolExecutor(max_workers=6)

    def run_job(name, spark, folder):
        result_df = JOBS[name](spark, folder)
        return result_df.dtypes, collect_rows(result_df)

    yield {
        (name, shop): pool.submit(
            run_job,
            name,
            request.getfixturevalue(SESSIONS[shop]),
            request.getfixturevalue(shop),
        )
        for name, shop in dict.fromkeys((case["name"], case["shop"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_statement, JOBS)))
@pytest.mark.parametrize("shop", SESSIONS)
def test_job_matches_reference_sql(request, results, name, shop):
    expected = query_duckdb(request.getfixturevalue(shop), load_statement(name))
    assert expected or shop == "empty_shop", "the tables give this job nothing to find"
    assert_same_rows(results[name, shop].result()[1], expected)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("shop", ["medium_shop"])
def test_job_has_expected_schema_and_unique_keys(results, name, shop):
    dtypes, rows = results[name, shop].result()
    columns = dict(
        column.split() for column in re.split(r",\s", SHAPES[name]["columns"])
    )
    assert dtypes == [
        (column, dtype.replace("money", "decimal(18,2)"))
        for column, dtype in columns.items()
    ]
    key_indices = [list(columns).index(column) for column in SHAPES[name]["key"]]
    assert len({tuple(row[i] for i in key_indices) for row in rows}) == len(rows) > 0


def test_jobs_have_no_unscalable_plans(results, plan_faults):
    wait(results.values())
    assert not any(plan_faults)
