"""Text files in and out: log files as numbered lines, and line tables as text.

``read_text_files`` gives each line its file and 1-based line number without
sending a file through one task: every input split counts its lines, a small table
of split counts gives each split its starting number, and each line adds its
position inside the split. ``write_log_files`` writes one text file per
``file_name`` with its lines in ``line_no`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsift.operators.joins import DEFAULT_BROADCAST_BYTES, join_small


def write_log_files(lines: DataFrame, path: str) -> None:
    """Write ``file_name, line_no, line`` as text, one folder per file, replacing ``path``.

    All lines of one file go to one task and are written in ``line_no`` order, each
    ended by a line feed. The folder of a file is Spark's partition folder for the
    value of ``file_name``, so reading ``path`` back restores the name.
    """
    (lines.select("file_name", "line_no", "line")
     .repartition("file_name")
     .sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line")
     .write.mode("overwrite").option("lineSep", "\n").partitionBy("file_name").text(path))


def read_text_files(spark: SparkSession, path: str, file_name_from_partition: bool = True,
                    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Read every text file under ``path`` as ``file_name, line_no, line``.

    Lines are split at line feeds only, so carriage returns and other characters stay
    in the line. With ``file_name_from_partition`` the name comes from the
    ``file_name=`` partition folder that ``write_log_files`` makes; otherwise it is
    the file's full path.
    """
    reader = spark.read.option("lineSep", "\n")
    if file_name_from_partition:
        reader = reader.schema("value string, file_name string")
    raw = reader.text(path)
    name = F.col("file_name") if file_name_from_partition else F.col("_metadata.file_path")
    located = raw.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # One row per split: its line count and the id of its first line (a task may read
    # several small splits one after another, so ids run on across them), then the
    # number of lines in earlier splits of the same file. The table has as many rows
    # as there are input splits.
    splits = located.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    by_file = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_start", "_first",
                            F.coalesce(F.sum("_n").over(by_file), F.lit(0)).alias("_offset"))
    numbered = join_small(located, offsets, ["_path", "_start"], "inner", max_broadcast_bytes)
    line_no = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "line")


def write_lines(lines: DataFrame, path: str, in_order: bool = False) -> None:
    """Write a one-column table of lines as text files, replacing ``path``.

    With ``in_order`` the lines are range-sorted as binary strings over many tasks,
    so reading the part files in name order gives one sorted sequence.
    """
    lines = lines.select("line")
    if in_order:
        lines = lines.orderBy("line")
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as Parquet, replacing ``path``."""
    df.write.mode("overwrite").parquet(path)
