"""Helpers that read scan metrics, query plans and shuffle metrics from Spark's status stores."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows output by all Parquet scans while ``action`` runs, including checkpoints and probe queries."""
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def run_marker_query() -> int:
        spark.range(1).count()
        listener_bus.waitUntilEmpty()
        return store.executionsList().last().executionId()

    start_execution_id = run_marker_query()
    action()
    row_counts = {}
    for execution_id in range(start_execution_id, run_marker_query()):
        if store.execution(execution_id).isDefined():
            metric_values = {
                pair._1(): pair._2()
                for pair in as_java(store.executionMetrics(execution_id).toSeq())
            }
            scans = (
                node
                for node in as_java(store.planGraph(execution_id).allNodes())
                if "Scan parquet" in node.name()
            )
            for metric in (
                metric for scan in scans for metric in as_java(scan.metrics())
            ):
                if metric.name() == "number of output rows":
                    row_counts[execution_id, metric.accumulatorId()] = (
                        metric_values.get(metric.accumulatorId(), "0")
                    )
    return sum(int(count.replace(",", "")) for count in row_counts.values())


def capture_query_plans(spark: SparkSession, action: Callable[[], object]) -> str:
    """Return the physical plans of all queries ``action`` runs in this thread, including checkpoints and writes."""
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    job_description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        action()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = as_java(
        spark._jsparkSession.sharedState().statusStore().executionsList()
    )
    return "".join(
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == job_description
    )


def count_shuffled_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written by the jobs that ``action`` starts in this thread."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )
