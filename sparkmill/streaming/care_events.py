"""Build the activity-instance table from a stream of care events.

Events arrive as files of rows (start or complete of an activity instance),
possibly repeated and possibly logged long after they happened.  Each
micro-batch is reduced to one partial row per instance -- earliest start,
latest completion, start and completion resources -- and appended to a
partials table.  Reading the table folds the partials with the same min/max
rules.  Because those rules ignore duplicates, a batch that is replayed
after a failure, a repeated event, or a late event arriving in a later batch
all leave the folded result exactly as if every event had been seen once.
The stream's checkpoint records which files were consumed, so a restarted
job resumes where it stopped.  No watermark is used: late rows are accepted
whenever they arrive, and the state lives in the partials table rather than
in the streaming state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators.process import ACTIVITY, CASE, INSTANCE, RESOURCE


def _partials(events: DataFrame) -> DataFrame:
    is_start = F.col("lifecycle") == "start"
    is_complete = F.col("lifecycle") == "complete"
    return events.dropDuplicates(["event_row_id"]).groupBy(INSTANCE).agg(
        F.min(CASE).alias(CASE), F.min(ACTIVITY).alias(ACTIVITY),
        F.max(F.when(is_start, F.col(RESOURCE))).alias("start_resource"),
        F.max(F.when(is_complete, F.col(RESOURCE))).alias("complete_resource"),
        F.min(F.when(is_start, F.col("ts"))).alias("start_ts"),
        F.max(F.when(is_complete, F.col("ts"))).alias("end_ts"),
    )


def fold_partials(partials: DataFrame) -> DataFrame:
    """Combine partial rows into one row per instance."""
    return partials.groupBy(INSTANCE).agg(
        F.min(CASE).alias(CASE), F.min(ACTIVITY).alias(ACTIVITY),
        F.coalesce(F.max("start_resource"), F.max("complete_resource")).alias(RESOURCE),
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
    ).select(INSTANCE, CASE, ACTIVITY, RESOURCE, "start_ts", "end_ts")


def run_instance_stream(spark: SparkSession, source: str, schema, output_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream from Parquet files at ``source`` into ``output_path``.

    ``source`` is a folder or a glob of Parquet files.  With ``available_now``
    the query processes everything present and stops; otherwise it keeps
    running.  Returns the ``StreamingQuery``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _partials(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(output_path)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_instances(spark: SparkSession, output_path: str) -> DataFrame:
    """The instance table as of the batches written so far."""
    return fold_partials(spark.read.parquet(output_path))
