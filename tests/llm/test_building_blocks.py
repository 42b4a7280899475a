"""Tests for the helpers shared by the corpus operators."""

import sys
import time
import weakref
from functools import partial
from operator import length_hint
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, spark_partition_id

from cashtide.llm import corpus, workers
from cashtide.llm.arrays import sizes_to_offsets, window_hashes
from cashtide.llm.corpus import with_deterministic_row_id
from cashtide.llm.parcels import pack, unpack
from cashtide.llm.tables import (
    stored,
    materialize_with_cleanup,
    with_exclusive_prefix_sum,
)
from cashtide.llm.tasks import map_batches
from cashtide.llm.text import Texts, Words
from cashtide.session import run_concurrently
from tests.llm import brute_force

SIMILAR_WORDS = ["a", "a\0", "b" * 8, "b" * 9, "b" * 8 + "a" * 8, "a" * 8 + "b" * 8]


@pytest.mark.parametrize("kind", ["u1", "u4", "u8, u1", "S208"])
@pytest.mark.parametrize(
    "sizes", [[], [0], [1] * 50, [3, 5_000, 0, 9, 10, 2_048, 1, 255, 256]]
)
def test_pack_unpack_round_trip_preserves_records_and_order(kind, sizes):
    records = np.frombuffer(
        np.random.default_rng(0).bytes(sum(sizes) * np.dtype(kind).itemsize), kind
    )
    unpacked, offsets = unpack(
        pa.chunked_array([pack(records, sizes_to_offsets(sizes))]), kind
    )
    assert (
        unpacked.tobytes() == records.tobytes() and np.diff(offsets).tolist() == sizes
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(SIMILAR_WORDS)), st.integers(1, 7))
def test_window_hashes_match_iff_words_are_equal(words, width):
    hashes = window_hashes(
        Words.of(Texts.of(pa.array([" ".join(words)], pa.binary()))).hashes(), width
    ).tolist()
    windows = brute_force.windows(tuple(words), width)
    assert [hashes.index(value) for value in hashes] == [
        windows.index(window) for window in windows
    ]


def test_prefix_sum_accumulates_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    result_df = with_exclusive_prefix_sum(
        spark.range(100), [desc("id")], col("id"), "larger"
    )
    assert sorted(result_df.collect()) == [
        (n, sum(range(n + 1, 100))) for n in range(100)
    ]


def test_row_ids_are_independent_of_input_order(spark):
    for input_df in (spark.range(0, 50, 1, 1), spark.range(49, -1, -1, 1)):
        result_df = with_deterministic_row_id(input_df, [col("id")], "n").orderBy(
            "id", "n"
        )
        assert result_df.collect() == [(n, n) for n in range(50)]


def test_hash_join_partition_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(corpus, "HASHED_ROWS", 100)
    docs = corpus.Corpus.of(
        spark.range(3_000).selectExpr("id AS doc_id", "string(id) AS text")
    )
    joined_df = docs.attach(spark.range(3_000).selectExpr("id AS key", "id AS result"))
    assert sorted(joined_df.collect()) == [(n, str(n), n) for n in range(3_000)]
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 150


def test_materialize_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []
    result_df = materialize_with_cleanup(
        spark,
        lambda: intermediate_dfs.append(stored(spark.range(3))) or intermediate_dfs[0],
    )
    assert result_df.count() == 3
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        spark.read.parquet(*intermediate_dfs[0].inputFiles())


def test_concurrent_writes_preserve_session_config(spark, configure):
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    configure(option, "false")
    run_concurrently(spark, [partial(stored, spark.range(10**n)) for n in range(6)])
    assert spark.conf.get(option) == "false"


def test_worker_caches_model_for_one_stage_only(monkeypatch):
    load_model = workers.kept_for_stage(lambda name: np.zeros(1))

    def run_task(stage_id: int) -> None:
        monkeypatch.setattr(
            workers.TaskContext,
            "get",
            lambda: SimpleNamespace(stageId=lambda: stage_id),
        )
        workers.begin_task()

    run_task(1)
    model_ref = weakref.ref(load_model("model"))
    run_task(1)
    assert load_model("model") is model_ref()
    run_task(2)
    assert model_ref() is None


def test_package_archive_is_on_worker_python_path(spark):
    paths_df = map_batches(
        spark.range(0, 1, 1, 1),
        lambda batches: ([sys.path] for _ in batches),
        "path string",
    )
    assert any(path.endswith("cashtide-modules.zip") for (path,) in paths_df.collect())


def test_blocked_output_triggers_bounded_read_ahead():
    batches = iter(range(6))
    task_input = workers.TaskInput(batches, stall_seconds=0.001)
    assert next(task_input) == 0
    for _ in range(4):
        with task_input.writing():
            time.sleep(0.2)
    assert length_hint(batches) == 3 and list(task_input) == [1, 2, 3, 4, 5]
