"""Test the command-line interface."""

from datetime import date

import pytest

from tallyhouse.cli import build_parser, main
from tallyhouse.jobs import all_jobs
from tallyhouse.sources.outputs import OutputFolder
from tests.support import collect_rows


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_options_are_parsed_to_declared_types():
    options = build_parser().parse_args(
        ["promo_lifecycle", "landed", "--as-of", "2025-03-01"]
    )
    assert (options.as_of, options.horizon) == (date(2025, 3, 1), date(2025, 12, 31))
    with pytest.raises(SystemExit):
        build_parser().parse_args(["store_margin", "landed", "--top", "many"])


def test_report_is_printed_and_written_to_output_folder(
    spark, tea_shop, tmp_path, capsys
):
    main(["store_margin", str(tea_shop), str(tmp_path), "--min-orders", "2"])
    assert "Alder" in capsys.readouterr().out
    assert collect_rows(
        OutputFolder(spark, tmp_path).read("store_margin"), "store_name"
    ) == [("Alder",)]


def test_output_folder_is_passed_to_job_that_writes_tables(spark, tea_shop, tmp_path):
    main(["quarantine_order_items", str(tea_shop), str(tmp_path)])
    assert OutputFolder(spark, tmp_path).read("order_items").count() == 5


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["customer_segments", str(tmp_path)])
    assert "table 'store_orders' is missing" in capsys.readouterr().err


def test_ad_hoc_sql_can_query_source_tables(spark, tea_shop, capsys):
    main(
        [
            "sql",
            str(tea_shop),
            "SELECT max(store_name) FROM stores JOIN store_orders USING (store_id)",
        ]
    )
    assert "Birch" in capsys.readouterr().out
