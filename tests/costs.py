"""Helpers for collecting metrics on the Spark stages run inside a ``with`` block."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    n_tasks: int
    rows_fetched: int
    bytes_written: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list of stage metrics, populated on exit. ``bytes_written`` sums shuffle, spill and output bytes."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            if stage.numCompleteTasks():
                total_bytes = (
                    stage.shuffleWriteBytes()
                    + stage.diskBytesSpilled()
                    + stage.outputBytes()
                )
                stages.append(
                    StageMetrics(
                        stage.numTasks(), stage.shuffleReadRecords(), total_bytes
                    )
                )


def bytes_written(stages: list[StageMetrics]) -> int:
    return sum(stage.bytes_written for stage in stages)


def max_rows_per_task(stages: list[StageMetrics]) -> float:
    return max(stage.rows_fetched / stage.n_tasks for stage in stages)
