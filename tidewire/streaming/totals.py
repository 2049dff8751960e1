"""Running totals over an at-least-once stream, each message counted once.

The acknowledgements of an output topic repeat messages across batches, runs and restarts.
The stream remembers, in its checkpoint, which input messages it has counted, however far
apart their repeats are.  That state grows with the number of messages, so a long-running
query should keep it on disk (``spark.sql.streaming.stateStore.providerClass`` set to Spark's
RocksDB provider).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.delivery import SOURCE

TOTALS = "acct string, cur string, payments long, total decimal(28,2), last_timestamp timestamp"


class PaymentTotals:
    """Totals per account and currency, kept in ``path``: every batch adds the rows it changed."""

    def __init__(self, spark: SparkSession, path: str, checkpoint: str):
        self.spark, self.path, self.checkpoint = spark, path, checkpoint

    def _write(self, changed: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a stop replaces nothing: it adds the same rows.
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            "batch_id").parquet(self.path)

    def catch_up(self, log: DataFrame, payments: DataFrame, out_topic: str) -> None:
        """Process all that the stream ``log`` (a delivery log) holds now.

        ``payments`` has one row for each payment: src_topic, src_partition, src_offset, acct,
        cur, amt, timestamp.  Log rows of other messages add nothing.
        """
        counted = log.filter(F.col("out_topic") == F.lit(out_topic)).select(*SOURCE).dropDuplicates(SOURCE)
        totals = counted.join(payments, SOURCE).groupBy("acct", "cur").agg(
            F.count("*").alias("payments"), F.sum("amt").alias("total"), F.max("timestamp").alias("last_timestamp"))
        query = (totals.writeStream.outputMode("update").foreachBatch(self._write)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def read(self) -> DataFrame:
        """The current totals: of each account and currency, the row of its latest batch."""
        rows = self.spark.read.schema(f"{TOTALS}, batch_id long").parquet(self.path)
        numbers = ["payments", "total", "last_timestamp"]
        return (rows.groupBy("acct", "cur").agg(F.max_by(F.struct(*numbers), "batch_id").alias("now"))
                .select("acct", "cur", "now.*"))
