"""Named jobs over tables stored by an earlier run: user vectors (``vector_lines``),
the co-occurrence matrix (``cooc_lines``) and scores (``score_lines``).

These resume the recommender from any stored stage: build the matrix from stored
vectors, multiply stored vectors by a stored matrix, sum stored partial scores, or
rank stored scores. Next to each job is the DuckDB statement of its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsift.operators.cooccurrence import check_cooccurrence, item_cooccurrence
from itemsift.operators.joins import reuse
from itemsift.operators.ranking import rank_items
from itemsift.operators.scoring import score_contributions, sum_scores
from itemsift.plans.outputs import JobOutput, load
from itemsift.plans.recommend import recommend, recommend_from_prefs
from itemsift.plans.refresh import ModelStore, store_for
from itemsift.plans.resume import resume_from_model
from itemsift.plans.sql_parts import LOG_BODY, PARSED, log_prefs, top_k_from
from itemsift.sources import layouts
from itemsift.sources.stored import (
    bad_cells,
    read_cooccurrence,
    read_scores,
    read_user_vectors,
    stored_preferences,
    union_sources,
)


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load(spark, folder, name).select("file_name", "line_no", "line")


def stored_p(spark: SparkSession, folder: str) -> DataFrame:
    return stored_preferences(_lines(spark, folder, "vector_lines"))


def stored_c(spark: SparkSession, folder: str) -> DataFrame:
    return read_cooccurrence(_lines(spark, folder, "cooc_lines"))


# DuckDB pieces: the same parsing rules as ``itemsift.sources.stored``.
_BLANK = r"regexp_matches(line, '\A[ \t\n\x0B\f\r]*\z')"
_INTEGER = r"'\A-?[0-9]+\z'"
_NUMBER = r"'\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z'"


def _usable_sql(table: str) -> str:
    return f"SELECT file_name, line_no, line FROM {table} WHERE NOT {_BLANK} AND strpos(line, chr(9)) > 0"


def _integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, {_INTEGER}) THEN TRY_CAST({text} AS BIGINT) END"


STORED_P_CTE = """
v_usable AS (""" + _usable_sql("vector_lines") + """),
v_split AS (
  SELECT file_name, line_no, split_part(line, chr(9), 1) AS user_id,
         string_split(substr(line, strpos(line, chr(9)) + 1), ',') AS parts
  FROM v_usable
),
v_entries AS (
  SELECT file_name, line_no, user_id, unnest(parts) AS entry, unnest(range(1, len(parts) + 1)) AS pos FROM v_split
),
v_parsed AS (
  SELECT file_name, line_no, user_id, pos, entry,
         CASE WHEN length(entry) - length(replace(entry, ':', '')) = 1 THEN split_part(entry, ':', 1) END AS item_id,
         CASE WHEN length(entry) - length(replace(entry, ':', '')) = 1
              THEN """ + _integer_sql("split_part(entry, ':', 2)") + """ END AS pref
  FROM v_entries WHERE entry <> ''
),
sp AS (
  SELECT user_id, item_id, pref FROM v_parsed WHERE pref IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY file_name DESC, line_no DESC, pos DESC) = 1
)"""

STORED_C_CTE = """
c_usable AS (""" + _usable_sql("cooc_lines") + """),
c_parsed AS (
  SELECT file_name, line_no, line, split_part(line, chr(9), 1) AS k,
         """ + _integer_sql("substr(line, strpos(line, chr(9)) + 1)") + """ AS n
  FROM c_usable
),
sc AS (
  SELECT split_part(k, ':', 1) AS item_a, split_part(k, ':', 2) AS item_b, n AS cooc FROM c_parsed
  WHERE length(k) - length(replace(k, ':', '')) = 1 AND n IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY split_part(k, ':', 1), split_part(k, ':', 2)
                             ORDER BY file_name DESC, line_no DESC) = 1
)"""

SCORE_ROWS_CTE = """
s_usable AS (""" + _usable_sql("score_lines") + """),
s_rest AS (SELECT file_name, line_no, split_part(line, chr(9), 1) AS user_id,
                  substr(line, strpos(line, chr(9)) + 1) AS rest FROM s_usable),
ss AS (
  SELECT file_name, line_no, user_id, split_part(rest, ',', 1) AS item_id,
         TRY_CAST(split_part(rest, ',', 2) AS DOUBLE) AS score
  FROM s_rest
  WHERE length(rest) - length(replace(rest, ',', '')) = 1
    AND regexp_matches(split_part(rest, ',', 2), """ + _NUMBER + """)
    AND isfinite(TRY_CAST(split_part(rest, ',', 2) AS DOUBLE))
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


# ---------------------------------------------------------------------------
# Readers


def user_vector_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Stored user vectors as ``user_id, prefs map``; bad cells skipped, last repeat wins."""
    return read_user_vectors(_lines(spark, folder, "vector_lines"))


def stored_preference_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored user vectors unnested: one row per kept user and item."""
    return stored_p(spark, folder)


STORED_PREFERENCE_ROWS_SQL = _with(STORED_P_CTE) + "\nSELECT user_id, item_id, pref FROM sp"


def stored_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The stored co-occurrence matrix; bad cells skipped, last repeat wins."""
    return stored_c(spark, folder)


STORED_MATRIX_SQL = _with(STORED_C_CTE) + "\nSELECT item_a, item_b, cooc FROM sc"


def stored_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scores, one row per valid line."""
    return read_scores(_lines(spark, folder, "score_lines"))


STORED_SCORE_ROWS_SQL = _with(SCORE_ROWS_CTE) + "\nSELECT file_name, line_no, user_id, item_id, score FROM ss"


def tagged_stored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored vector and matrix lines together, tagged with their directory name."""
    return union_sources(_lines(spark, folder, "vector_lines"), _lines(spark, folder, "cooc_lines"))


TAGGED_STORED_LINES_SQL = """
SELECT regexp_extract(file_name, '([^/]*)/[^/]*$', 1) AS source, file_name, line_no, line FROM vector_lines
UNION ALL
SELECT regexp_extract(file_name, '([^/]*)/[^/]*$', 1) AS source, file_name, line_no, line FROM cooc_lines"""


def skipped_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored line or vector entry the readers skip, stored in its own table."""
    out = JobOutput(spark, "quarantine_bad_cells", folder)
    bad = bad_cells(_lines(spark, folder, "vector_lines"), _lines(spark, folder, "cooc_lines"),
                    _lines(spark, folder, "score_lines"))
    return out.table("cells", bad)


def matrix_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Stored matrix cells that break symmetry or exceed an item's audience."""
    return check_cooccurrence(stored_c(spark, folder))


MATRIX_PROBLEMS_SQL = _with(STORED_C_CTE) + """,
d AS (SELECT item_a AS item, cooc AS d FROM sc WHERE item_a = item_b)
SELECT s.item_a, s.item_b, 'asymmetric' AS problem, s.cooc FROM sc s
LEFT JOIN sc m ON m.item_a = s.item_b AND m.item_b = s.item_a
WHERE m.cooc IS NULL OR m.cooc <> s.cooc
UNION ALL
SELECT s.item_a, s.item_b, 'exceeds_diagonal' AS problem, s.cooc FROM sc s
LEFT JOIN d da ON da.item = s.item_a LEFT JOIN d db ON db.item = s.item_b
WHERE s.cooc > coalesce(da.d, 0) OR s.cooc > coalesce(db.d, 0)"""


# ---------------------------------------------------------------------------
# Stages 3 to 6 from stored tables


def matrix_from_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3 job: ``C`` from stored user vectors, stored as matrix text lines."""
    out = JobOutput(spark, "build_cooccurrence", folder)
    cooc = out.table("cooc", item_cooccurrence(stored_p(spark, folder)))
    lines, rejected = layouts.cooccurrence_lines(cooc)
    out.text("text", lines, in_order=True)
    out.report("rejected_cells", rejected)
    return cooc


MATRIX_FROM_VECTORS_SQL = _with(STORED_P_CTE) + """
SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(count(*) AS BIGINT) AS cooc
FROM sp a JOIN sp b USING (user_id) GROUP BY 1, 2"""


def stored_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 4 job: stored P times stored C, one partial score per user, source and target."""
    out = JobOutput(spark, "build_contributions", folder)
    parts = out.table("contributions", score_contributions(stored_p(spark, folder), stored_c(spark, folder)))
    lines, rejected = layouts.score_lines(parts, "partial")
    out.text("text", lines)
    out.report("rejected_rows", rejected)
    return parts


STORED_CONTRIBUTIONS_SQL = _with(STORED_P_CTE, STORED_C_CTE) + """
SELECT sp.user_id, sp.item_id AS source_item, sc.item_b AS item_id, CAST(sp.pref * sc.cooc AS BIGINT) AS partial
FROM sp JOIN sc ON sp.item_id = sc.item_a"""


def summed_stored_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 5 job: stored partial scores summed per user and item, stored as text."""
    out = JobOutput(spark, "sum_saved_contributions", folder)
    rows = stored_score_rows(spark, folder).select("user_id", "item_id", F.col("score").alias("partial"))
    summed = out.table("scores", rows.groupBy("user_id", "item_id")
                       .agg(F.sum("partial").cast("double").alias("score")))
    lines, rejected = layouts.score_lines(summed)
    out.text("text", lines)
    out.report("rejected_rows", rejected)
    return summed


SUMMED_STORED_CONTRIBUTIONS_SQL = _with(SCORE_ROWS_CTE) + """
SELECT user_id, item_id, CAST(sum(score) AS DOUBLE) AS score FROM ss GROUP BY 1, 2"""


def ranked_stored_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking stage alone: each user's ten best stored candidates, stored as list lines."""
    out = JobOutput(spark, "rank_saved_scores", folder)
    ranked = out.table("ranked", rank_items(stored_score_rows(spark, folder), k=10))
    lines, rejected = layouts.recommendation_lines(ranked)
    out.text("lists", lines)
    out.report("rejected_users", rejected)
    return ranked


RANKED_STORED_SCORES_SQL = _with(SCORE_ROWS_CTE) + """
SELECT user_id, CAST(rank AS BIGINT) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM ss
) WHERE rank <= 10"""


def scores_from_model(spark: SparkSession, folder: str, keep_contributions: bool = False) -> DataFrame:
    """Stages 4 and 5: scores from stored P and C, stored as text lines.

    Partial scores are stored too only with ``keep_contributions``; otherwise the
    join feeds the sum directly and they never reach storage.
    """
    out = JobOutput(spark, "model_to_scores", folder)
    parts = score_contributions(stored_p(spark, folder), stored_c(spark, folder))
    if keep_contributions:
        parts = out.table("contributions", parts)
    summed = out.table("scores", sum_scores(parts))
    lines, rejected = layouts.score_lines(summed)
    out.text("text", lines)
    out.report("rejected_rows", rejected)
    return summed


SCORES_FROM_MODEL_SQL = _with(STORED_P_CTE, STORED_C_CTE) + """
SELECT sp.user_id, sc.item_b AS item_id, CAST(sum(sp.pref * sc.cooc) AS DOUBLE) AS score
FROM sp JOIN sc ON sp.item_id = sc.item_a GROUP BY 1, 2"""


def resumed_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the recommendation from stored P and C; see ``plans.resume``."""
    return resume_from_model(spark, stored_p(spark, folder), stored_c(spark, folder), "resume_recommend")


RESUMED_TOP_ITEMS_SQL = _with(STORED_P_CTE, STORED_C_CTE) + """,
r AS (
  SELECT sp.user_id, sc.item_b AS item_id, CAST(sum(sp.pref * sc.cooc) AS DOUBLE) AS score
  FROM sp JOIN sc ON sp.item_id = sc.item_a GROUP BY 1, 2
)
SELECT user_id, CAST(rank AS BIGINT) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM r
) WHERE rank <= 10"""


# ---------------------------------------------------------------------------
# Upkeep: merging new logs into stored vectors


def _log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder, "action_lines")


def _merged_store(spark: SparkSession, folder: str, job: str, matrix: Callable[[DataFrame], DataFrame] | None = None,
                  *more: DataFrame) -> ModelStore:
    """The stored vectors with the log merged in. Only log files that the store of ``job``
    lacks are read; it begins anew if the log no longer holds what was merged before.
    ``matrix`` gives the co-occurrence matrix of the stored vectors, if it is to be kept."""
    vectors, log = _lines(spark, folder, "vector_lines"), _log_lines(spark, folder)
    store = store_for(spark, job, vectors, *more, matrix=matrix is not None)
    if not store.covers_part_of(log):
        prefs = reuse(stored_preferences(vectors))
        store.begin(prefs, matrix(prefs) if matrix else None)
    store.merge(log)
    return store


def merged_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Stored P plus the P of the log, each log file merged exactly once."""
    return _merged_store(spark, folder, "merge_preferences").preferences()


_MERGED_P = """
merged AS (
  SELECT coalesce(sp.user_id, p.user_id) AS user_id, coalesce(sp.item_id, p.item_id) AS item_id,
         CAST(coalesce(sp.pref, 0) + coalesce(p.pref, 0) AS BIGINT) AS pref
  FROM sp FULL OUTER JOIN p ON sp.user_id = p.user_id AND sp.item_id = p.item_id
)"""

MERGED_PREFERENCES_SQL = _with(STORED_P_CTE, LOG_BODY, PARSED, log_prefs(), _MERGED_P) + \
    "\nSELECT user_id, item_id, pref FROM merged"


def refreshed_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Daily refresh: merge the log into stored vectors, bring the matrix up to date with
    what that changed, and re-rank every user. Stores the merged vectors, the matrix and the
    list lines, each taking the place of the previous ones."""
    store = _merged_store(spark, folder, "refresh_recommend", item_cooccurrence)
    out = JobOutput(spark, "refresh_recommend", folder)
    merged = out.table("prefs", store.preferences())
    vec_lines, rejected_users = layouts.user_vector_lines(merged)
    out.text("vectors_text", vec_lines)
    out.report("rejected_vector_users", rejected_users)
    cooc = out.table("cooc", store.cooccurrence())
    cooc_text, rejected_cells = layouts.cooccurrence_lines(cooc)
    out.text("cooc_text", cooc_text)
    out.report("rejected_cells", rejected_cells)
    ranked = out.table("ranked", recommend_from_prefs(merged, k=10, cooc=cooc))
    lists, rejected_list_users = layouts.recommendation_lines(ranked)
    out.text("lists", lists)
    out.report("rejected_list_users", rejected_list_users)
    return ranked


REFRESHED_TOP_ITEMS_SQL = _with(STORED_P_CTE, LOG_BODY, PARSED, log_prefs(), _MERGED_P) + """,
mc AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(count(*) AS BIGINT) AS cooc
  FROM merged a JOIN merged b USING (user_id) GROUP BY 1, 2
),
r AS (
  SELECT merged.user_id, mc.item_b AS item_id, CAST(sum(merged.pref * mc.cooc) AS DOUBLE) AS score
  FROM merged JOIN mc ON merged.item_id = mc.item_a GROUP BY 1, 2
)""" + top_k_from("r", 10)



def updated_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The stored matrix with the pairs that the log's users newly hold added to it."""
    cells = _lines(spark, folder, "cooc_lines")
    return _merged_store(spark, folder, "update_cooccurrence", lambda _: read_cooccurrence(cells), cells).cooccurrence()


UPDATED_MATRIX_SQL = _with(STORED_P_CTE, STORED_C_CTE, LOG_BODY, PARSED, log_prefs(), _MERGED_P) + """,
held AS (
  SELECT m.user_id, m.item_id, sp.item_id IS NOT NULL AS before
  FROM merged m LEFT JOIN sp ON sp.user_id = m.user_id AND sp.item_id = m.item_id
),
added AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n
  FROM held a JOIN held b USING (user_id) WHERE NOT (a.before AND b.before) GROUP BY 1, 2
)
SELECT coalesce(sc.item_a, added.item_a) AS item_a, coalesce(sc.item_b, added.item_b) AS item_b,
       CAST(coalesce(cooc, 0) + coalesce(n, 0) AS BIGINT) AS cooc
FROM sc FULL OUTER JOIN added ON sc.item_a = added.item_a AND sc.item_b = added.item_b"""


def matrix_without_erased_users(spark: SparkSession, folder: str) -> DataFrame:
    """Honour deletion requests: the matrix without the users named in ``target_users``.

    Also stores the vectors and scores without them, and lists requested users that no
    stored table knows. A user is erased only on the exact text of the ID.
    """
    out = JobOutput(spark, "erase_users", folder)
    asked = reuse(load(spark, folder, "target_users").select("user_id").distinct())
    prefs = reuse(stored_p(spark, folder))
    scores = reuse(stored_score_rows(spark, folder).select("user_id", "item_id", "score"))
    store = store_for(spark, "erase_users", _lines(spark, folder, "vector_lines"), matrix=True)
    store.begin(prefs, item_cooccurrence(prefs))
    store.erase(asked)
    out.table("scores", scores.join(asked, "user_id", "left_anti"))
    out.report("unknown_users", asked.join(prefs.select("user_id").union(scores.select("user_id")), "user_id", "left_anti"))
    return store.cooccurrence()


MATRIX_WITHOUT_ERASED_USERS_SQL = _with(STORED_P_CTE) + """,
rest AS (SELECT * FROM sp WHERE user_id NOT IN (SELECT user_id FROM target_users))
SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(count(*) AS BIGINT) AS cooc
FROM rest a JOIN rest b USING (user_id) GROUP BY 1, 2"""


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load log files in the order of their names and account for each: its lines, the new
    ones among them, and the preferences that it began or raised."""
    log = _log_lines(spark, folder)
    store = ModelStore(spark, JobOutput(spark, "load_log_files", folder).folder)
    if not store.covers_part_of(log):
        store.begin()
    store.merge(log)
    return store.files()


LOADED_FILES_SQL = _with(LOG_BODY, PARSED) + """,
texts AS (SELECT line, min(file_name) AS file_name FROM body GROUP BY line),
brought AS (
  SELECT DISTINCT t.file_name, p.user_id, p.item_id FROM texts t JOIN parsed p ON p.line = t.line
  WHERE p.n_fields >= 3 AND p.action IN ('click', 'collect', 'cart', 'alipay')
),
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY file_name) = 1 AS begins FROM brought)
SELECT f.file_name,
       (SELECT count(*) FROM body b WHERE b.file_name = f.file_name) AS lines,
       (SELECT count(*) FROM texts t WHERE t.file_name = f.file_name) AS new_lines,
       (SELECT count(*) FROM placed p WHERE p.file_name = f.file_name AND begins) AS new_preferences,
       (SELECT count(*) FROM placed p WHERE p.file_name = f.file_name AND NOT begins) AS raised_preferences
FROM (SELECT DISTINCT file_name FROM action_lines) f"""


def list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How the lists of a new run over the log differ from those of the stored scores:
    each item's rank in both, null where a list lacks it."""
    old = rank_items(stored_score_rows(spark, folder), k=10).groupBy("user_id", "item_id").agg(F.min("rank").alias("old_rank"))
    new = recommend(_log_lines(spark, folder), k=10).select("user_id", "item_id", F.col("rank").alias("new_rank"))
    return old.join(new, ["user_id", "item_id"], "full_outer")


LIST_CHANGES_SQL = _with(SCORE_ROWS_CTE, LOG_BODY, PARSED, log_prefs()) + """,
c AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS cooc FROM p a JOIN p b USING (user_id) GROUP BY 1, 2),
r AS (SELECT p.user_id, c.item_b AS item_id, sum(p.pref * c.cooc) AS score FROM p JOIN c ON p.item_id = c.item_a GROUP BY 1, 2),
new AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS new_rank FROM r
        QUALIFY new_rank <= 10),
placed AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM ss
           QUALIFY rank <= 10),
old AS (SELECT user_id, item_id, min(rank) AS old_rank FROM placed GROUP BY 1, 2)
SELECT user_id, item_id, old_rank, new_rank FROM old FULL OUTER JOIN new USING (user_id, item_id)"""
