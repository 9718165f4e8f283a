"""Helpers for inspecting query plans and a job's input and shuffle metrics."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain()`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of rows its tasks read from files."""
    return sum(count_rows_read_per_stage(spark, job))


def count_rows_read_per_stage(
    spark: SparkSession, job: Callable[[], object]
) -> list[int]:
    """Run ``job`` and return the input row count of each stage that reads from files, in stage order."""
    return [
        n_rows
        for stage in _get_job_stages(spark, job)
        if (n_rows := stage.inputRecords())
    ]


def count_rows_shuffled(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of shuffle rows its tasks write."""
    return sum(stage.shuffleWriteRecords() for stage in _get_job_stages(spark, job))


def mean_shuffle_rows_per_task(spark: SparkSession, job: Callable[[], object]) -> float:
    """Run ``job`` and return the mean shuffle rows read per task in the stage with the largest shuffle read."""
    largest_stage = max(
        _get_job_stages(spark, job), key=lambda stage: stage.shuffleReadRecords()
    )
    return largest_stage.shuffleReadRecords() / largest_stage.numTasks()


def max_shuffle_rows_per_task(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the maximum number of shuffle rows read by a single task."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in _get_job_stages(spark, job):
        if stage.shuffleReadRecords() > max_rows:
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            metrics = [
                tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
            ]
            max_rows = max(
                max_rows, *[task.shuffleReadMetrics().recordsRead() for task in metrics]
            )
    return max_rows


def _get_job_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in sorted(stage_ids)]
