"""Readers for the stored text layouts of user vectors, co-occurrence and scores.

Each reader takes a DataFrame of ``file_name, line_no, line`` (one row per stored
line, as ``read_text_files`` or a table of lines gives it) and parses it with
built-in expressions only. Bad pieces are skipped by the readers and can be listed
with ``bad_cells``; nothing is silently coerced.

Layouts:

* user vectors: ``user<TAB>item:pref,item:pref,``
* co-occurrence: ``itemA:itemB<TAB>count``
* scores and partial scores: ``user<TAB>item,score``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsift.functions.text import integer_or_null, is_blank, number_or_null, parent_dir

TAB = "\t"


def _usable(lines: DataFrame) -> DataFrame:
    """Non-blank lines that hold a tab."""
    return lines.where(~is_blank("line") & (F.instr("line", TAB) > 0))


def _before_tab(line: str = "line") -> Column:
    return F.substring_index(F.col(line), TAB, 1)


def _after_tab(line: str = "line") -> Column:
    c = F.col(line)
    return c.substr(F.instr(c, TAB) + 1, F.length(c))


def _count_of(text: Column, ch: str) -> Column:
    """How many times the single character ``ch`` occurs in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def vector_entries(lines: DataFrame) -> DataFrame:
    """Every non-empty entry of every usable vector line, with its verdict.

    Columns ``file_name, line_no, pos, user_id, entry, item_id, pref`` where
    ``pref`` is null for a bad entry (not exactly one colon, or a pref that is not a
    64-bit integer).
    """
    exploded = _usable(lines).select(
        "file_name", "line_no", _before_tab().alias("user_id"),
        F.posexplode(F.split(_after_tab(), ",", -1)).alias("pos", "entry"))
    entry = F.col("entry")
    one_colon = _count_of(entry, ":") == 1
    return (exploded.where(entry != "")
            .select("file_name", "line_no", "pos", "user_id", "entry",
                    F.when(one_colon, F.substring_index(entry, ":", 1)).alias("item_id"),
                    F.when(one_colon, integer_or_null(F.substring_index(entry, ":", -1))).alias("pref")))


def stored_preferences(lines: DataFrame) -> DataFrame:
    """The stored ``P``: ``user_id, item_id, pref``, one row per kept user and item.

    When a user and item occur more than once, in one line or several, the last
    occurrence wins, ordering by file_name, line_no and position in the line. The
    choice is a partial aggregate (``max_by``), so repeats cost one row per task.
    """
    kept = vector_entries(lines).where(F.col("pref").isNotNull())
    order = F.struct("file_name", "line_no", "pos")
    return (kept.groupBy("user_id", "item_id")
            .agg(F.max_by("pref", order).alias("pref")))


def read_user_vectors(lines: DataFrame) -> DataFrame:
    """Stored user vectors: ``user_id, prefs map<string,bigint>``, one row per user."""
    return (stored_preferences(lines).groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("item_id", "pref"))).alias("prefs")))


def cooccurrence_cells(lines: DataFrame) -> DataFrame:
    """Every usable matrix line with its parsed parts; ``cooc`` null when bad."""
    key = _before_tab()
    count_text = _after_tab()
    one_colon = _count_of(key, ":") == 1
    return _usable(lines).select(
        "file_name", "line_no", "line",
        F.when(one_colon, F.substring_index(key, ":", 1)).alias("item_a"),
        F.when(one_colon, F.substring_index(key, ":", -1)).alias("item_b"),
        integer_or_null(count_text).alias("_count"),
    ).select("file_name", "line_no", "line", "item_a", "item_b",
             F.when(F.col("item_a").isNotNull(), F.col("_count")).alias("cooc"))


def read_cooccurrence(lines: DataFrame) -> DataFrame:
    """The stored ``C``: ``item_a, item_b, cooc``; the last of repeated cells wins.

    The matrix is taken as stored; no symmetry is added or checked.
    """
    kept = cooccurrence_cells(lines).where(F.col("cooc").isNotNull())
    return (kept.groupBy("item_a", "item_b")
            .agg(F.max_by("cooc", F.struct("file_name", "line_no")).alias("cooc")))


def score_cells(lines: DataFrame) -> DataFrame:
    """Every usable score line with its parsed parts; ``score`` null when bad."""
    rest = _after_tab()
    one_comma = _count_of(rest, ",") == 1
    return _usable(lines).select(
        "file_name", "line_no", "line",
        _before_tab().alias("user_id"),
        F.when(one_comma, F.substring_index(rest, ",", 1)).alias("item_id"),
        F.when(one_comma, number_or_null(F.substring_index(rest, ",", -1))).alias("score"),
    )


def read_scores(lines: DataFrame) -> DataFrame:
    """Stored scores or partial scores, one row per valid line; repeats are kept.

    Columns ``file_name, line_no, user_id, item_id, score``.
    """
    return (score_cells(lines).where(F.col("score").isNotNull())
            .select("file_name", "line_no", "user_id", "item_id", "score"))


def bad_cells(vector_lines: DataFrame | None = None, cooc_lines: DataFrame | None = None,
              score_lines: DataFrame | None = None) -> DataFrame:
    """The pieces the three readers skip: ``source, file_name, line_no, text, reason``.

    A whole non-blank line is listed when it has no tab or (for the matrix and
    scores) a bad key, number or comma count; for vectors, each bad entry is listed
    on its own. Empty lines and repeats overwritten by a later occurrence are not
    bad and are not listed.
    """
    parts = []

    def no_tab(lines: DataFrame, source: str) -> DataFrame:
        return (lines.where(~is_blank("line") & (F.instr("line", TAB) == 0))
                .select(F.lit(source).alias("source"), "file_name", "line_no",
                        F.col("line").alias("text"), F.lit("no_tab").alias("reason")))

    if vector_lines is not None:
        parts.append(no_tab(vector_lines, "vector_lines"))
        entries = vector_entries(vector_lines).where(F.col("pref").isNull())
        parts.append(entries.select(
            F.lit("vector_lines").alias("source"), "file_name", "line_no", F.col("entry").alias("text"),
            F.when(F.col("item_id").isNull(), F.lit("bad_entry")).otherwise(F.lit("bad_number")).alias("reason")))
    if cooc_lines is not None:
        parts.append(no_tab(cooc_lines, "cooc_lines"))
        cells = cooccurrence_cells(cooc_lines).where(F.col("cooc").isNull())
        parts.append(cells.select(
            F.lit("cooc_lines").alias("source"), "file_name", "line_no", F.col("line").alias("text"),
            F.when(F.col("item_a").isNull(), F.lit("bad_key")).otherwise(F.lit("bad_number")).alias("reason")))
    if score_lines is not None:
        parts.append(no_tab(score_lines, "score_lines"))
        cells = score_cells(score_lines).where(F.col("score").isNull())
        parts.append(cells.select(
            F.lit("score_lines").alias("source"), "file_name", "line_no", F.col("line").alias("text"),
            F.when(F.col("item_id").isNull(), F.lit("bad_comma_count")).otherwise(F.lit("bad_number"))
            .alias("reason")))
    if not parts:
        raise ValueError("give at least one table of stored lines")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_sources(*tables: DataFrame) -> DataFrame:
    """All stored lines of several tables, each tagged with its file's directory name.

    Nothing is removed or merged: ``source, file_name, line_no, line``.
    """
    if not tables:
        raise ValueError("give at least one table of stored lines")
    tagged = [t.select(parent_dir("file_name").alias("source"), "file_name", "line_no", "line") for t in tables]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out
