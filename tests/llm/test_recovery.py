"""Results are unchanged when shuffle output is lost during a job, as happens on executor failure."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from cashtide.llm import queries


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate the loss of the worker that holds all shuffle output, once per job."""
    tracker = spark.sparkContext.statusTracker()
    context = spark._jsc.sc()
    stop_event = Event()
    affected_job_ids = set()
    host = context.env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.002):
            job_ids = list(tracker.getActiveJobsIds())
            if len(job_ids) == 1 and job_ids[0] not in affected_job_ids:
                affected_job_ids.update(job_ids)
                context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = (
        tracker.getStageInfo(stage_id)
        for job in map(tracker.getJobInfo, affected_job_ids)
        if job
        for stage_id in job.stageIds
    )
    assert any(
        stage.currentAttemptId for stage in stages if stage
    ), "no stage had to be run again"


@pytest.mark.parametrize(
    "query",
    [
        queries.suffix_array_dedup,
        queries.ppm_scoring,
        queries.range_coded_tokens,
        queries.nearest_neighbours,
        queries.source_divergence,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_dir, configure, query
):
    expected = Counter(query(spark, small_dir).collect())
    # Use more tasks than cores so that only some have read their input when the loss occurs.
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 4)
    with losing_shuffles(spark):
        actual = Counter(query(spark, small_dir).collect())
    assert actual == expected
