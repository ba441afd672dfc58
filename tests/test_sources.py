"""Test table reads, versioned publishing and upserts."""

from types import SimpleNamespace

import pytest

from tallyhouse import open_shop
from tallyhouse.quality.conform import conform_customers
from tallyhouse.sources import files, keyed
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.scratch import (
    new_scratch_path,
    loop_steps,
    materialize,
    materialize_result,
    scratch_scope,
    get_scratch_root,
)
from tests.support import write_landing_file, collect_rows, table


def test_default_applies_only_to_files_missing_the_column(spark, tmp_path):
    write_landing_file(
        tmp_path, "customers", table("customer_id", (1,)), omit=["marketing_opt_in"]
    )
    write_landing_file(
        tmp_path, "customers", table("customer_id marketing_opt_in", (2, None), (3, 1))
    )
    flags = collect_rows(
        conform_customers(spark, tmp_path),
        "customer_id marketing_opt_in was_unreadable",
    )
    assert sorted(flags) == [(1, False, False), (2, None, False), (3, True, False)]


def test_default_applies_to_missing_dataframe_column(spark, tea_shop):
    customers_df = open_shop(spark, tea_shop)["customers"].drop("marketing_opt_in")
    assert set(
        collect_rows(
            conform_customers(spark, {"customers": customers_df}), "marketing_opt_in"
        )
    ) == {(False,)}


def test_csv_export_is_read_by_column_name(spark, tmp_path):
    csv_text = 'unit_price,product_id,product_name,unit_cost\n9.5,7,"Mug, ""large""\nblue",n/a\n'
    (tmp_path / "products.csv").write_text(csv_text)
    products = collect_rows(
        open_shop(spark, tmp_path)["products"],
        "product_id product_name unit_price unit_cost is_active",
    )
    assert products == [(7, 'Mug, "large"\nblue', 9.5, None, 1)]


def test_open_shop_rejects_non_database_job_output(spark, tmp_path):
    with OutputFolder(spark, tmp_path).publish("booking"):
        pass
    with pytest.raises(ValueError, match="not a database"):
        open_shop(spark, tmp_path)


def test_open_shop_exposes_only_existing_tables(spark, tmp_path):
    write_landing_file(tmp_path, "stores", [])
    shop = open_shop(spark, tmp_path)
    assert list(shop) == ["stores"]
    with pytest.raises(FileNotFoundError, match="table 'payments' is missing"):
        shop["payments"]


def test_failed_run_publishes_nothing(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        output.read("numbers")
    with output.publish("first") as version:
        version.write("numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt), output.publish("second") as version:
        version.write("numbers", spark.range(2))
        raise KeyboardInterrupt
    assert output.read("numbers").count() == 1
    with output.publish("third") as version:
        version.write("numbers", spark.range(3))
    assert [version.label for version in output.versions()] == ["first", "third"]
    assert (
        output.read("numbers").count(),
        output.read_appended("numbers").count(),
    ) == (3, 4)


def test_publish_fails_when_concurrent_run_commits_first(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    with pytest.raises(RuntimeError, match="another run"), output.publish(
        "slow"
    ), output.publish("fast"):
        pass
    assert [version.label for version in output.versions()] == ["fast"]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MERGE_EVERY", 2)
    output = OutputFolder(spark, tmp_path)
    stock = KeyedTable("stock", ("id",), "id bigint, units int")
    expected = {}
    assert collect_rows(stock.read(output)) == []
    for changes in (
        {1: 5, 2: 5, 3: 5},
        {1: 6, 2: 0},
        {4: 1},
        {3: 0, 4: 2},
        {2: 9, 1: 0},
        {6: 0},
        {5: 1},
    ):
        with output.publish("change") as version:
            changes_df = spark.sql(
                f"VALUES {', '.join(map(str, changes.items()))} AS changes(id, units)"
            )
            stock.upsert(version, changes_df, withdraw_if="units = 0")
        expected = {key: units for key, units in (expected | changes).items() if units}
        assert sorted(collect_rows(stock.read(output))) == sorted(expected.items())
    assert collect_rows(stock.read(output, spark.range(2, 4))) == [(2, 9)]


def test_scratch_paths_are_unique_and_under_scratch_root(spark):
    first_path = new_scratch_path(spark, "work")
    second_path = new_scratch_path(spark, "work")
    assert first_path != second_path and first_path.startswith(get_scratch_root(spark))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_df = materialize(spark.range(1))
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (outer_df, scoped_df)
    ] == [True, False]


def test_scratch_cleanup_retains_only_final_result_and_latest_iteration(spark):
    def check_files_exist(*dfs):
        return [files.exists(spark, df.inputFiles()[0]) for df in dfs]

    intermediate_dfs = []
    result_df = materialize_result(
        lambda: intermediate_dfs.append(materialize(spark.range(3)))
        or intermediate_dfs[0]
    )
    assert (
        check_files_exist(*intermediate_dfs, result_df) == [False, True]
        and result_df.count() == 3
    )
    with loop_steps() as run_step:
        first_df = run_step(spark.range, 2)
        second_df = run_step(first_df.union, first_df)
        assert (
            check_files_exist(first_df, second_df) == [False, True]
            and second_df.count() == 4
        )
    assert check_files_exist(second_df, result_df) == [False, True]
