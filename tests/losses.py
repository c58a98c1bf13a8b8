"""Simulate executor loss in a local Spark session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class ExecutorLossSimulator:
    """Force Spark to recompute half of a query's shuffle files; `n_files` counts the lost files.

    The result mixes original and recomputed map outputs. This exposes nondeterministic tasks that
    number, salt or group their rows differently on retry.
    """

    def __init__(self, spark: SparkSession):
        spark_env = spark.sparkContext._jsc.sc().env()
        self._spark = spark
        self._tracker = spark_env.mapOutputTracker()
        self._executor = spark_env.blockManager().shuffleServerId()
        self.n_files = 0

    def during(self, df: DataFrame) -> DataFrame:
        """Return `df` with executor loss injected between its shuffles and its final stage."""
        new_shuffle_id = self._spark.sparkContext._jsc.sc().newShuffleId
        first_shuffle_id = new_shuffle_id()
        final_stage_rdd = df._jdf.queryExecution().toRdd()
        for shuffle_id in range(first_shuffle_id, new_shuffle_id()):
            status = self._tracker.shuffleStatuses().get(shuffle_id)
            n_map_outputs = (
                status.get().numAvailableMapOutputs() if status.isDefined() else 0
            )
            for map_index in range(0, n_map_outputs, 2):
                self._tracker.unregisterMapOutput(shuffle_id, map_index, self._executor)
            self.n_files += n_map_outputs - self._tracker.getNumAvailableOutputs(
                shuffle_id
            )
        jvm_session = self._spark._jsparkSession
        resumed_jdf = jvm_session.internalCreateDataFrame(
            final_stage_rdd, df._jdf.schema(), False
        )
        return DataFrame(resumed_jdf, self._spark)
