"""Results kept current batch by batch.

Each batch is reduced to what it contributes and written as a partition
named by its batch id. A replayed batch overwrites its own partition, so it
counts once however often it runs, and nothing else is touched. The current
result is an aggregate over all partitions: a sum, or the newest row, per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.warehouse import path_exists

Step = Callable[[DataFrame], DataFrame]


class BatchedResult:
    """A result under `root`.

    contribute: rows of a batch -> what is kept of it. combine: everything
    kept -> the result. incoming: rows (or a stream) as they will arrive.
    """

    def __init__(self, root: str, incoming: DataFrame, contribute: Step, combine: Step):
        self.root, self.contribute, self.combine = root.rstrip("/"), contribute, combine
        self.schema = contribute(incoming).schema

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.contribute(rows).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def kept(self, spark: SparkSession) -> DataFrame:
        """What all batches contributed, with the id of each row's batch."""
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema) + ", batch long"
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.root)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.combine(self.kept(spark).drop("batch"))

    def catch_up(self, stream: DataFrame, checkpoint: str) -> "BatchedResult":
        """Apply everything that `stream` has now, then stop; a later call resumes from `checkpoint`.

        A long-running deployment would use a processing-time trigger instead.
        """
        query = stream.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        return self
