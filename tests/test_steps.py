"""Tests for settings, pipeline step orchestration and the CLI."""

import logging
from datetime import date

import pytest
from cashtide.config import Settings, load_settings
from cashtide.errors import MissingTableError
from cashtide.plans import steps
from cashtide.plans.outputs import CLEAN, ENRICHED
from cashtide.queries.boosting import run_all_steps
from cashtide.queries.inputs_sql import CLEAN_ORDERS
from tests.builders import make_export, make_export_row
from tests.compare import run_duckdb_query


def test_settings_are_read_from_toml(tmp_path):
    (tmp_path / "settings.toml").write_text("""
        source = "database"
        order_day = 2026-06-30
        database = { url = "jdbc:example://orders", options = { password = "made-up for the test" } }
        cleaning = { period_start = 2025-01-01 }
        planning = { minimum_order = 500, notes_per_cassette = { 5 = 1000 } }
        boosting = { preset = "deep", seed = 7 }
        """)
    settings = load_settings(str(tmp_path / "settings.toml"))
    assert (settings.order_day, settings.cleaning.period_start) == (
        date(2026, 6, 30),
        date(2025, 1, 1),
    )
    assert settings.planning.notes_per_cassette == {
        5: 1_000,
        10: 2_500,
        20: 2_500,
        50: 2_500,
        100: 2_500,
    }
    assert (settings.boosting.depth, settings.boosting.seed) == (8, 7)
    assert "made-up" not in repr(settings)


def test_rejects_invalid_source_step_name_and_step_range(store):
    with pytest.raises(ValueError, match="unknown source"):
        Settings(source="fax")
    with pytest.raises(ValueError, match="unknown steps"):
        steps.run_steps(store, Settings(), ["ingest"])
    with pytest.raises(ValueError, match="comes after"):
        steps.select_steps("boosting", "analysis")


def test_step_fails_when_input_table_is_missing(store):
    (result,) = steps.run_steps(
        store, Settings(), steps.select_steps(first="enrichment")
    )
    assert (result.step, result.output_rows, type(result.error)) == (
        "enrichment",
        None,
        MissingTableError,
    )


def test_pipeline_stops_at_first_failure_and_rerun_overwrites_outputs(spark, store):
    store.write(
        "export", make_export(spark, [make_export_row(1), make_export_row(2, on=1)])
    )
    settings = Settings(source_path=store.path("export"))
    step_row_counts = [
        (result.step, result.output_rows) for result in steps.run_steps(store, settings)
    ]
    assert step_row_counts == [
        ("ingestion", 2),
        ("enrichment", 2),
        ("analysis", 2),
        ("baselines", None),
    ]
    steps.run_steps(store, settings, steps.select_steps(last="enrichment"))
    assert store.read(CLEAN).count() == store.read(ENRICHED).count() == 2


def test_resumed_pipeline_completes_all_steps(spark, small_dir):
    order_count = run_duckdb_query(small_dir, CLEAN_ORDERS).num_rows
    rows = run_all_steps(spark, small_dir).collect()
    assert [(row.step_no, row.step) for row in rows if row.succeeded] == list(
        enumerate(steps.PIPELINE_STEPS, start=1)
    )
    assert [row.output_rows for row in rows[:4]] == [order_count, order_count, 7, 7]
