"""Tests for catalog tables and the persistent views over them."""

import pytest

from fleetlens import cli
from fleetlens.registry import load_equivalent_sql
from fleetlens.sources.tables import catalog_source, read_table
from fleetlens.storage.growth import file_growth_view
from fleetlens.storage.publish import storage_catalog_publish
from fleetlens.storage.space import file_space_usage
from tests.support.compare import assert_same_rows, run_sql

FEEDS = ("file_polls", "backup_sets")


def test_view_reflects_later_loads_in_new_session_without_shuffle(
    spark, rough_data, tmp_path, plans
):
    output_dir = str(tmp_path / "it's here")
    partial_source = {
        feed: read_table(spark, rough_data, feed).sample(0.5, seed=1) for feed in FEEDS
    }
    storage_catalog_publish(spark, partial_source, output_dir, "loaded_twice")
    for _ in range(2):
        storage_catalog_publish(spark, rough_data, output_dir, "loaded_twice")
    view_df = spark.newSession().table("loaded_twice.database_storage")
    assert_same_rows(
        view_df, run_sql(load_equivalent_sql(storage_catalog_publish), rough_data)
    )
    plan = plans.leading_to(view_df)
    assert "Join" in plan and "Exchange" not in plan
    growth_df = spark.newSession().table("loaded_twice.file_growth")
    assert_same_rows(
        growth_df, run_sql(load_equivalent_sql(file_growth_view), rough_data)
    )


def test_reports_read_catalog_tables_by_name(
    spark, sample_data, tmp_path, monkeypatch, capsys
):
    storage_catalog_publish(spark, sample_data, tmp_path, "by_name")
    result_df = file_space_usage(spark, catalog_source(spark, "by_name"))
    assert_same_rows(
        result_df, run_sql(load_equivalent_sql(file_space_usage), sample_data)
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["file_growth_forecast", "--source", "catalog:by_name"])
    assert "mb_per_day" in capsys.readouterr().out
    with pytest.raises(ValueError, match="already exists"):
        storage_catalog_publish(spark, sample_data, tmp_path / "elsewhere", "by_name")


def test_new_catalog_reuses_existing_table_files(spark, source, sample_data, mounted):
    storage_catalog_publish(spark, sample_data, mounted, "first_name", buckets=3)
    view_df = storage_catalog_publish(spark, source, mounted, "second_name", buckets=5)
    assert_same_rows(
        view_df, run_sql(load_equivalent_sql(storage_catalog_publish), sample_data)
    )
