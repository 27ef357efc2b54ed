"""Structured Streaming cleaning of log files as they arrive.

Each log file lands whole as one Parquet file of ``file_name, line_no, line`` in a
landing folder. Two streams run one after the other (or side by side):

1. ``run_body_stream`` reads landed files one micro-batch at a time. A file is
   always complete inside its batch, so the batch can drop blank lines and each
   file's first remaining line with the ordinary batch operators. The remaining
   lines go to ``bodies/batch=<id>``, replacing any earlier attempt of that batch.
2. ``run_distinct_stream`` reads those bodies as a stream and keeps the first
   copy of every line text with ``dropDuplicates``; its state remembers every line
   already emitted, however much later a copy arrives, and the file sink with its
   checkpoint writes each emitted line exactly once.

A rerun of step 1 after a failure may write a batch again; step 2 drops those
lines as already seen, so no line is emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemsift.operators.cleaning import LOG_SCHEMA, skip_headers


def run_body_stream(spark: SparkSession, landing: str, checkpoint: str, bodies: str,
                    files_per_batch: int = 1, once: bool = True):
    """Strip blank lines and headers from each landed log file."""
    lines = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        skip_headers(batch).select("line").write.mode("overwrite").parquet(f"{bodies}/batch={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def run_distinct_stream(spark: SparkSession, bodies: str, checkpoint: str, cleaned: str, once: bool = True):
    """Emit each distinct line text once, into Parquet files under ``cleaned``."""
    body = spark.readStream.schema("line string").parquet(bodies)
    writer = (body.dropDuplicates(["line"]).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", cleaned))
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def cleaned_lines(spark: SparkSession, cleaned: str) -> DataFrame:
    """The lines emitted so far (only files the sink committed are read)."""
    return spark.read.parquet(cleaned).select("line")
