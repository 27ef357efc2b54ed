"""Stage 1: turn raw log lines into the cleaned log.

A log is a DataFrame of ``file_name, line_no, line``, one row per line of a log file.
Cleaning drops blank lines, drops the first remaining line of every file as its
header (whatever it holds), and keeps each distinct line text once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsift.functions.text import field_count, is_blank, comma_fields
from itemsift.functions.weights import DEFAULT_WEIGHTS
from itemsift.operators.joins import DEFAULT_BROADCAST_BYTES, join_small, reuse

LOG_SCHEMA = "file_name string, line_no bigint, line string"


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Remove lines that are empty or only white space."""
    return lines.where(~is_blank("line"))


def file_headers(lines: DataFrame) -> DataFrame:
    """The header position of each file: its lowest line number that isn't blank.

    Each task sends one row per file it has read.
    """
    return drop_blank_lines(lines).groupBy("file_name").agg(F.min("line_no").alias("line_no"))


def skip_headers(lines: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Drop blank lines and each file's first remaining line, before any parsing.

    A file without a header loses its first data line, and a header repeated in
    mid-file stays, as the stored layout implies. The per-file table has one row per
    file; it is broadcast when its counted size allows, else joined by shuffle.
    """
    lines = lines.select("file_name", "line_no", "line")
    headers = file_headers(lines)
    return join_small(drop_blank_lines(lines), headers, ["file_name", "line_no"], "left_anti", max_broadcast_bytes)


def dedupe_log(body: DataFrame) -> DataFrame:
    """How often each line text occurs: ``line, copies``.

    Texts compare byte for byte, so lines that differ in any field, even one never
    parsed, stay distinct. Counting is partial before the shuffle, so a line repeated
    millions of times costs one row per task.
    """
    return body.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))


def clean_log(lines: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The cleaned log: one row per distinct data line (column ``line``)."""
    return skip_headers(lines, max_broadcast_bytes).select("line").distinct()


def _content_reason(line: str, weights) -> F.Column:
    fields = comma_fields(line)
    action = F.get(fields, 2)
    known = action.isin(list(weights.keys()))
    return (F.when(field_count(line) < 3, F.lit("malformed"))
            .when(~known, F.lit("unknown_action")))


def quarantine_malformed_lines(lines: DataFrame, weights=None,
                               max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The data lines the job drops for their content, each copy with its position.

    ``reason`` is ``malformed`` (fewer than three fields once trailing empty fields
    are removed) or ``unknown_action`` (field three is not a weighted action).
    """
    weights = DEFAULT_WEIGHTS if weights is None else weights
    body = skip_headers(lines, max_broadcast_bytes)
    return (body.select("file_name", "line_no", "line",
                        _content_reason("line", weights).alias("reason"))
            .where(F.col("reason").isNotNull()))


def log_quality_report(lines: DataFrame, weights=None,
                       max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Count lines by what the job does with them: ``category, lines``.

    Each line falls in the first matching category of blank, header, duplicate
    (every copy of a text beyond the first), malformed, unknown_action and valid, so
    the counts add up to the number of input lines.
    """
    weights = DEFAULT_WEIGHTS if weights is None else weights
    lines = lines.select("file_name", "line_no", "line")
    blank = lines.where(is_blank("line")).agg(F.count(F.lit(1)).alias("lines")) \
        .select(F.lit("blank").alias("category"), "lines")
    nonblank = drop_blank_lines(lines)
    header = nonblank.agg(F.countDistinct("file_name").alias("lines")) \
        .select(F.lit("header").alias("category"), "lines")
    copies = reuse(dedupe_log(skip_headers(lines, max_broadcast_bytes)))
    duplicate = copies.agg(F.sum(F.col("copies") - 1).alias("lines")) \
        .select(F.lit("duplicate").alias("category"), "lines")
    firsts = (copies.select(F.coalesce(_content_reason("line", weights), F.lit("valid")).alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("lines")))
    report = blank.unionByName(header).unionByName(duplicate).unionByName(firsts)
    return report.select("category", F.col("lines").cast("bigint").alias("lines")) \
        .where(F.col("lines") > 0)
