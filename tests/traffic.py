"""Helpers for measuring Spark shuffle writes."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    n_rows: int
    n_bytes: int


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run ``action`` and return the total shuffle rows and bytes written by its stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids = get_job_ids()
    action()
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - prior_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    shuffle_writes = [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages
    ]
    return ShuffleMetrics(*map(sum, zip(*shuffle_writes)))
