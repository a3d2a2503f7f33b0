"""Collect per-stage read and shuffle metrics from Spark jobs."""

from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4


class Stage(NamedTuple):
    tasks: int
    rows_read: int
    rows_shuffled: int
    broadcasts: bool


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = sc._jsc.sc().statusStore()
    tracker = sc.statusTracker()
    is_broadcast_by_stage = {}
    for job_id in tracker.getJobIdsForGroup(job_group):
        is_broadcast = (
            "broadcast exchange" in status_store.job(job_id).jobTags().toString()
        )
        is_broadcast_by_stage |= dict.fromkeys(
            tracker.getJobInfo(job_id).stageIds, is_broadcast
        )
    for stage_id, is_broadcast in is_broadcast_by_stage.items():
        # Spark evicts skipped stages from the status store first, so their info may be missing.
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            stage = status_store.lastStageAttempt(stage_id)
            rows_read = stage.inputRecords() + stage.shuffleReadRecords()
            stages.append(
                Stage(
                    info.numTasks, rows_read, stage.shuffleWriteRecords(), is_broadcast
                )
            )
