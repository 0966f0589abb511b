"""Helpers for inspecting a job's task counts and the physical plans of its writes."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from footfall.session import session_settings


def max_tasks_per_stage(spark, action):
    """Run an action and return the maximum number of completed tasks in any of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numCompletedTasks for stage in stages if stage)


def capture_write_plans(spark, action):
    """Run an action and return the physical plan of each Parquet write, in order."""
    plans, original = [], DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        action()
    return plans
