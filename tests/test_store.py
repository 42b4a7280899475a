"""Tests for the table store and its scratch storage."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from cashtide.errors import MissingTableError
from cashtide.session import run_concurrently
from cashtide.sources.store import Store, materialize, scratch_scope
from tests.builders import make_df
from tests.compare import physical_plan


def test_csv_round_trip_preserves_strings(spark, store):
    whitespace_cases = ["", " ", " a ", "\t", "a\nb", "a\r\nb", "a\rb", "\r"]
    texts = [*whitespace_cases, 'é, "b"', '"', '""', "a\\", '\\"', "#a", "null", None]
    other_columns = {"x": 1 / 3, "day": date(2026, 1, 2)}
    df = make_df(
        spark,
        [
            {"text": text, "n": n, **other_columns, "last": text}
            for n, text in enumerate(texts)
        ],
    )
    assert store.write_csv("texts", df).orderBy("n").collect() == df.collect()


def test_store_raises_on_missing_tables_and_path_traversal(spark, store):
    with pytest.raises(MissingTableError):
        store.read("absent")
    for name in ("", "..", "a/../..", "/a"):
        with pytest.raises(ValueError, match="invalid table name"):
            store.write(name, spark.range(1))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_scratch_stores_created_in_scope(spark, store):
    unscoped_store = Store.scratch(spark)
    with scratch_scope():
        (scoped_store,) = run_concurrently(spark, [partial(Store.scratch, spark)])
        for target in (store, unscoped_store, scoped_store):
            target.write("numbers", spark.range(3))
    assert [
        target.exists("numbers") for target in (store, unscoped_store, scoped_store)
    ] == [True, True, False]


def test_first_merge_partitions_table_without_shuffle(spark, store, monkeypatch):
    store.write("numbers", spark.range(100).selectExpr("id", "0 AS version"))
    updates = materialize(spark.range(98, 102).selectExpr("id", "1 AS version"))
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    store.merge("numbers", updates, "id", "int(id % 3)")
    assert plans and "hashpartitioning" not in "".join(plans)
    assert sorted(store.read("numbers").collect()) == [
        (n, int(n >= 98)) for n in range(102)
    ]
