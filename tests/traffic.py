"""Measure the shuffle writes of a block of code using stage metrics from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class IoMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def traffic_of(spark: SparkSession) -> Iterator[IoMetrics]:
    """Yield shuffle write metrics for the jobs run in the block. The values are populated when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = IoMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing in a long-running session, where Spark evicts skipped stages first.
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
