"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support import create_df, collect_rows
from tillworks.catalog import discover_queries
from tillworks.cli import main
from tillworks.functions.dates import RUN_DATE_ENV_VAR
from tillworks.sources.counters import read_counters
from tillworks.sources.schemas import CUSTOMER_INTAKE, CUSTOMERS
from tillworks.sources.tables import read_table, write_table


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_query(spark, awkward_dir, capsys):
    main(["monthly_revenue", awkward_dir, "--run-date", "2025-10-01"])
    stdout = capsys.readouterr().out
    assert "2025-07-01" in stdout and "2025-06-01" not in stdout


def test_run_date_defaults_to_today(spark, awkward_dir, capsys, monkeypatch):
    monkeypatch.delenv(RUN_DATE_ENV_VAR)
    main(["generate_products", awkward_dir])
    assert f"{date.today()} 00:00:00" in capsys.readouterr().out


def test_save_writes_result_and_fails_if_path_exists(spark, awkward_dir, tmp_path):
    args = [
        "table_counts",
        awkward_dir,
        "--save",
        str(tmp_path / "counts"),
        "--format",
        "csv",
    ]
    main(args)
    assert spark.read.csv(str(tmp_path / "counts"), header=True).count() == 3
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(args)


def test_report_parameters_are_exposed_as_options(spark, shop_dir, tmp_path):
    def count_saved_rows(query: str, *options: str) -> int:
        path = str(tmp_path / "".join([query, *options]))
        main([query, shop_dir, "--save", path, *options])
        return spark.read.parquet(path).count()

    assert (
        0
        < count_saved_rows("customer_report", "--days-back", "7")
        < count_saved_rows("customer_report")
    )
    assert count_saved_rows("orders_per_customer_preview", "--limit", "3") == 3


def test_write_job_requires_output_dir_or_dry_run(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["back_up_products", awkward_dir])
    assert "--output-dir --dry-run is required" in capsys.readouterr().err
    main(["back_up_products", awkward_dir, "--dry-run"])
    assert "product_id" in capsys.readouterr().out


def test_load_can_resume_from_id_counters_of_freshly_seeded_database(spark, tmp_path):
    seeded_dir = str(tmp_path / "seeded")
    loaded_dir = str(tmp_path / "loaded")
    main(
        [
            "seed_shop_database",
            "--output-dir",
            seeded_dir,
            "--customers",
            "10",
            "--orders",
            "8",
            "--order-items",
            "9",
        ]
    )
    write_table(
        create_df(
            spark, CUSTOMER_INTAKE, [(1, "2025-06-12", "Ada", "ada@example.org")]
        ),
        seeded_dir,
        CUSTOMER_INTAKE,
    )
    for options, expected_id in [([], 11), (["--use-counters"], 16)]:
        main(["load_customers", seeded_dir, "--output-dir", loaded_dir, *options])
        assert max(
            collect_rows(read_table(spark, loaded_dir, CUSTOMERS), "customer_id")
        ) == (expected_id,)
    assert read_counters(spark, loaded_dir) == read_counters(spark, seeded_dir) | {
        CUSTOMERS: 17
    }
