"""Helpers for measuring a job's table and shuffle writes."""

import uuid
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq


def count_stored_rows(warehouse):
    """Count rows per table across all data files, including superseded ones."""
    root = Path(warehouse.folder.root)
    row_counts = Counter()
    for file in root.glob("*/data/**/*.parquet"):
        row_counts[file.relative_to(root).parts[0]] += pq.read_metadata(file).num_rows
    return row_counts


def get_stage_ids(spark, action):
    """Run ``action`` and return the stage IDs of the Spark jobs it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    return {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total number of shuffle records its jobs write."""
    stage_ids = get_stage_ids(spark, action)
    status_store = spark.sparkContext._jsc.sc().statusStore()
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
