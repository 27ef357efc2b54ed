"""Named jobs over raw log lines (table ``action_lines``: file_name, line_no, line).

Each job takes a session and the folder holding the tables, reads the whole log and
returns a DataFrame. Jobs whose purpose includes storing something (the cleaned
log, list lines, rejected rows) write it under their own folder, replacing what an
earlier run left, and return the stored table.

Next to each job is the DuckDB statement that states the same result over the same
tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsift.functions.text import holds_any
from itemsift.operators.cleaning import (
    clean_log,
    dedupe_log,
    log_quality_report,
    quarantine_malformed_lines,
    skip_headers,
)
from itemsift.operators.cooccurrence import item_cooccurrence, item_pairs, similar_items, similar_items_cosine
from itemsift.operators.interactions import parse_interactions, weighted_interactions
from itemsift.operators.joins import by_user, reuse
from itemsift.operators.preferences import (
    item_audience,
    preferences_from_cleaned,
    preferences_from_log,
    user_profile_sizes,
    user_vectors,
)
from itemsift.operators.ranking import popular_items, recommendation_lists, sorted_positions
from itemsift.operators.scoring import fanout_by_item, score_contributions
from itemsift.plans.outputs import JobOutput, load
from itemsift.plans.recommend import (
    explain_from_prefs,
    recommend,
    recommend_capped_fanout,
    recommend_from_prefs,
    score_from_prefs,
)
from itemsift.plans.sql_parts import (
    COOC,
    LOG_BODY,
    LOG_TO_C,
    LOG_TO_P,
    LOG_TO_R,
    PARSED,
    SCORES,
    log_prefs,
    split_fields,
    top_k_from,
    weights_values,
    with_ctes,
)
from itemsift.sources import layouts

# Weights of the campaign that values collects and purchases more highly.
CAMPAIGN_WEIGHTS = {"click": 1, "collect": 3, "cart": 5, "alipay": 10}


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "action_lines").select("file_name", "line_no", "line")


def log_preferences(spark: SparkSession, folder: str, weights=None, dedupe: bool = True) -> DataFrame:
    return preferences_from_log(log_lines(spark, folder), weights, dedupe=dedupe, on_malformed="drop")


# ---------------------------------------------------------------------------
# Stage 1: cleaning


def cleaned_log(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned log, stored as header-less text and returned as ``line``."""
    out = JobOutput(spark, "clean_log", folder)
    cleaned = out.table("cleaned", clean_log(log_lines(spark, folder)))
    out.text("text", cleaned)
    return cleaned


CLEANED_LOG_SQL = with_ctes(LOG_BODY) + "\nSELECT DISTINCT line FROM body"


def header_free_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines without blank lines and without each file's first remaining line."""
    return skip_headers(log_lines(spark, folder))


HEADER_FREE_LINES_SQL = with_ctes(LOG_BODY) + "\nSELECT file_name, line_no, line FROM body"


def line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """How often each line text occurs once headers and blank lines are gone."""
    return dedupe_log(skip_headers(log_lines(spark, folder)))


LINE_COPIES_SQL = with_ctes(LOG_BODY) + "\nSELECT line, CAST(count(*) AS BIGINT) AS copies FROM body GROUP BY line"


def log_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Lines counted by what the job does with them."""
    return log_quality_report(log_lines(spark, folder))


LOG_QUALITY_SQL = r"""
WITH t AS (
  SELECT *, regexp_matches(line, '\A[ \t\n\x0B\f\r]*\z') AS blank FROM action_lines
),
h AS (
  SELECT *, NOT blank AND row_number() OVER (PARTITION BY file_name, blank ORDER BY line_no) = 1 AS header FROM t
),
d AS (
  SELECT *, CASE WHEN blank OR header THEN false
                 ELSE row_number() OVER (PARTITION BY blank OR header, line ORDER BY file_name, line_no) > 1 END AS dup
  FROM h
),
f AS (SELECT *, """ + split_fields("line") + r""" AS fl FROM d)
SELECT category, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT CASE WHEN blank THEN 'blank' WHEN header THEN 'header' WHEN dup THEN 'duplicate'
              WHEN len(fl) < 3 THEN 'malformed'
              WHEN fl[3] NOT IN ('click', 'collect', 'cart', 'alipay') THEN 'unknown_action'
              ELSE 'valid' END AS category
  FROM f
) GROUP BY category"""


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the job drops for their content, stored in their own table."""
    out = JobOutput(spark, "quarantine_malformed_lines", folder)
    return out.table("quarantine", quarantine_malformed_lines(log_lines(spark, folder)))


MALFORMED_LINES_SQL = with_ctes(LOG_BODY, PARSED) + """
SELECT file_name, line_no, line,
       CASE WHEN n_fields < 3 THEN 'malformed' ELSE 'unknown_action' END AS reason
FROM parsed
WHERE n_fields < 3 OR action NOT IN ('click', 'collect', 'cart', 'alipay')"""


# ---------------------------------------------------------------------------
# Stage 2: parsing, weighting, preferences


def parsed_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned log lines split into item, user and action."""
    return parse_interactions(clean_log(log_lines(spark, folder)), on_malformed="drop")


_CLEANED_FIELDS = with_ctes(LOG_BODY) + """,
cleaned AS (SELECT DISTINCT line FROM body),
fields AS (SELECT line, """ + split_fields("line") + """ AS f FROM cleaned)"""

PARSED_LOG_SQL = _CLEANED_FIELDS + """
SELECT line, f[1] AS item_id, f[2] AS user_id, f[3] AS action FROM fields WHERE len(f) >= 3"""


def weighted_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed cleaned lines with their action weight; unweighted actions dropped."""
    return weighted_interactions(clean_log(log_lines(spark, folder)), on_malformed="drop")


WEIGHTED_LOG_SQL = _CLEANED_FIELDS + """
SELECT line, f[1] AS item_id, f[2] AS user_id, f[3] AS action, CAST(w.weight AS INTEGER) AS weight
FROM fields JOIN """ + weights_values() + """ ON f[3] = w.action WHERE len(f) >= 3"""


def preferences(spark: SparkSession, folder: str) -> DataFrame:
    """``P``: the summed action weight of each user and item."""
    return log_preferences(spark, folder)


PREFERENCES_SQL = LOG_TO_P + "\nSELECT user_id, item_id, pref FROM p"


def stored_user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 2 job: user vectors, stored as text lines (rejected users reported)."""
    out = JobOutput(spark, "build_user_vectors", folder)
    prefs = out.table("prefs", log_preferences(spark, folder))
    lines, rejected = layouts.user_vector_lines(prefs)
    out.text("text", lines)
    out.report("rejected_users", rejected)
    return user_vectors(prefs)


def vector_text(spark: SparkSession, folder: str) -> DataFrame:
    """User vectors as stored text lines; users the layout cannot carry are reported."""
    out = JobOutput(spark, "user_vector_lines", folder)
    lines, rejected = layouts.user_vector_lines(log_preferences(spark, folder))
    out.report("rejected_users", rejected)
    return out.table("lines", lines)


VECTOR_TEXT_SQL = LOG_TO_P + r""",
bad_users AS (
  SELECT DISTINCT user_id FROM p
  WHERE regexp_matches(user_id, '[\t:,]') OR regexp_matches(item_id, '[\t:,]')
)
SELECT user_id || chr(9) || string_agg(item_id || ':' || CAST(pref AS VARCHAR) || ',', '' ORDER BY item_id) AS line
FROM p WHERE user_id NOT IN (SELECT user_id FROM bad_users) GROUP BY user_id"""


# ---------------------------------------------------------------------------
# Stage 3: co-occurrence


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered pair of items held by one user, each item with itself too."""
    return item_pairs(by_user(log_preferences(spark, folder)))


PAIRS_SQL = LOG_TO_P + "\nSELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b FROM p a JOIN p b USING (user_id)"


def cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """``C``: distinct users per ordered item pair, diagonal included."""
    return item_cooccurrence(by_user(log_preferences(spark, folder)))


COOCCURRENCE_SQL = LOG_TO_C + "\nSELECT item_a, item_b, cooc FROM c"


def model_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stages 1 to 3: store the cleaned log, user vectors and matrix; return ``C``."""
    out = JobOutput(spark, "log_to_model", folder)
    lines = log_lines(spark, folder)
    cleaned = out.table("cleaned", clean_log(lines))
    out.text("cleaned_text", cleaned)
    prefs = out.table("prefs", preferences_from_cleaned(cleaned))
    vec_lines, rejected_users = layouts.user_vector_lines(prefs)
    out.text("vectors_text", vec_lines)
    out.report("rejected_users", rejected_users)
    cooc = out.table("cooc", item_cooccurrence(prefs))
    cooc_text, rejected_cells = layouts.cooccurrence_lines(cooc)
    out.text("cooc_text", cooc_text, in_order=True)
    out.report("rejected_cells", rejected_cells)
    return cooc


def matrix_lines(prefs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``C`` as text lines, and the cells that the layout cannot carry.

    Such a cell counts only users who hold an item that the layout cannot carry, so for these
    cells the pairs of all other users are not counted again.
    """
    prefs = by_user(prefs)
    lines, _ = layouts.cooccurrence_lines(item_cooccurrence(prefs))
    concerned = prefs.where(holds_any("item_id", ":,\t")).select("user_id").distinct()
    _, rejected = layouts.cooccurrence_lines(item_cooccurrence(prefs.join(concerned, "user_id", "left_semi")))
    return lines, rejected


def cooccurrence_text(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix cells as stored text lines; cells the layout cannot carry are reported."""
    out = JobOutput(spark, "cooccurrence_lines", folder)
    lines, rejected = matrix_lines(log_preferences(spark, folder))
    out.report("rejected_cells", rejected)
    return out.table("lines", lines)


COOCCURRENCE_TEXT_SQL = LOG_TO_C + r"""
SELECT item_a || ':' || item_b || chr(9) || CAST(cooc AS VARCHAR) AS line FROM c
WHERE NOT regexp_matches(item_a, '[\t:,]') AND NOT regexp_matches(item_b, '[\t:,]')"""


def sorted_cooccurrence_text(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix lines numbered in ascending binary order of the whole line."""
    out = JobOutput(spark, "cooccurrence_lines_sorted", folder)
    lines, rejected = matrix_lines(log_preferences(spark, folder))
    out.report("rejected_cells", rejected)
    # Numbered lines stay in their sorted partitions, so the files come out in order.
    numbered = sorted_positions(lines, "line", "pos")
    out.text("text", numbered)
    out.report("lines", numbered.select("line"))
    return numbered


SORTED_COOCCURRENCE_TEXT_SQL = "SELECT CAST(row_number() OVER (ORDER BY line) AS BIGINT) AS pos, line FROM (" + \
    COOCCURRENCE_TEXT_SQL + ")"


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's ten most co-occurring other items."""
    return similar_items(cooccurrence(spark, folder), 10)


NEIGHBOURS_SQL = LOG_TO_C + """
SELECT item_a, CAST(rank AS BIGINT) AS rank, item_b, cooc FROM (
  SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY cooc DESC, item_b) AS rank
  FROM c WHERE item_a <> item_b
) WHERE rank <= 10"""


def cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's ten most similar other items by cosine of their audiences."""
    prefs = by_user(log_preferences(spark, folder))
    return similar_items_cosine(item_cooccurrence(prefs), 10, item_audience(prefs))


COSINE_NEIGHBOURS_SQL = LOG_TO_C + """,
d AS (SELECT item_a AS item, cooc AS d FROM c WHERE item_a = item_b)
SELECT item_a, CAST(rank AS BIGINT) AS rank, item_b, cooc, similarity FROM (
  SELECT c.item_a, c.item_b, c.cooc, c.cooc / sqrt(CAST(da.d AS DOUBLE) * CAST(db.d AS DOUBLE)) AS similarity,
         row_number() OVER (PARTITION BY c.item_a
                            ORDER BY CAST(c.cooc AS DOUBLE) * CAST(c.cooc AS DOUBLE) / CAST(db.d AS DOUBLE) DESC,
                                     c.item_b) AS rank
  FROM c JOIN d da ON da.item = c.item_a JOIN d db ON db.item = c.item_b
  WHERE c.item_a <> c.item_b
) WHERE rank <= 10"""


# ---------------------------------------------------------------------------
# Stages 4 to 6: scores and rankings


def contributions(spark: SparkSession, folder: str) -> DataFrame:
    """One partial score per user, held item and candidate."""
    prefs = by_user(log_preferences(spark, folder))
    return score_contributions(prefs, item_cooccurrence(prefs))


CONTRIBUTIONS_SQL = LOG_TO_C + """
SELECT p.user_id, p.item_id AS source_item, c.item_b AS item_id, CAST(p.pref * c.cooc AS BIGINT) AS partial
FROM p JOIN c ON p.item_id = c.item_a"""


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """``R = P . C`` for every user and candidate."""
    return score_from_prefs(log_preferences(spark, folder))


SCORES_SQL = LOG_TO_R + "\nSELECT user_id, item_id, score FROM r"


def score_text(spark: SparkSession, folder: str) -> DataFrame:
    """All scores as stored text lines; rows the layout cannot carry are reported."""
    out = JobOutput(spark, "score_text_lines", folder)
    lines, rejected = layouts.score_lines(scores(spark, folder))
    out.report("rejected_rows", rejected)
    return out.table("lines", lines)


def java_double_sql(x: str) -> str:
    """DuckDB text of a whole-number double as Java prints it (``14.0``, ``2.5E9``)."""
    digits = f"CAST(CAST(abs({x}) AS HUGEINT) AS VARCHAR)"
    m = f"rtrim({digits}, '0')"
    return f"""CASE WHEN abs({x}) < 1e7 THEN CAST(CAST({x} AS HUGEINT) AS VARCHAR) || '.0'
  ELSE CASE WHEN {x} < 0 THEN '-' ELSE '' END
       || CASE WHEN len({m}) = 1 THEN {m} || '.0' ELSE substr({m}, 1, 1) || '.' || substr({m}, 2) END
       || 'E' || CAST(len({digits}) - 1 AS VARCHAR)
  END"""


SCORE_TEXT_SQL = LOG_TO_R + r"""
SELECT user_id || chr(9) || item_id || ',' || (""" + java_double_sql("score") + r""") AS line FROM r
WHERE NOT regexp_matches(user_id, '[\t,]') AND NOT regexp_matches(item_id, '[\t,]')"""


def ranked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored item of every user, ranked, with no cut-off."""
    return recommend(log_lines(spark, folder), k=None)


RANKED_ITEMS_SQL = LOG_TO_R + top_k_from("r", None)


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship job: each user's ten best items, stored as list lines."""
    out = JobOutput(spark, "recommend", folder)
    ranked = out.table("ranked", recommend(log_lines(spark, folder), k=10))
    lines, rejected = layouts.recommendation_lines(ranked)
    out.text("lists", lines)
    out.report("rejected_users", rejected)
    return ranked


TOP_ITEMS_SQL = LOG_TO_R + top_k_from("r", 10)


def top_items_every_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten when repeated log lines each add their weight again."""
    out = JobOutput(spark, "recommend_as_written", folder)
    ranked = out.table("ranked", recommend(log_lines(spark, folder), k=10, dedupe=False))
    lines, rejected = layouts.recommendation_lines(ranked)
    out.text("lists", lines)
    out.report("rejected_users", rejected)
    return ranked


TOP_ITEMS_EVERY_COPY_SQL = with_ctes(LOG_BODY, PARSED, log_prefs(dedupe=False), COOC, SCORES) + top_k_from("r", 10)


def top_fifty_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's fifty best items."""
    return recommend(log_lines(spark, folder), k=50)


TOP_FIFTY_ITEMS_SQL = LOG_TO_R + top_k_from("r", 50)


def top_items_campaign_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten with the campaign's action weights instead of the standard ones."""
    return recommend(log_lines(spark, folder), weights=CAMPAIGN_WEIGHTS, k=10)


TOP_ITEMS_CAMPAIGN_WEIGHTS_SQL = with_ctes(LOG_BODY, PARSED, log_prefs(CAMPAIGN_WEIGHTS), COOC, SCORES) + \
    top_k_from("r", 10)


def top_unseen_items(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten among items the user does not hold yet."""
    return recommend(log_lines(spark, folder), k=10, exclude_seen=True)


TOP_UNSEEN_ITEMS_SQL = LOG_TO_R + """,
unseen AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = r.user_id AND p.item_id = r.item_id))
""" + top_k_from("unseen", 10)


def top_items_for_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten for the users listed in ``target_users`` only, scored on the whole log."""
    users = load(spark, folder, "target_users").select("user_id")
    return recommend(log_lines(spark, folder), k=10, users=users)


TOP_ITEMS_FOR_AUDIENCE_SQL = LOG_TO_R + """,
audience AS (SELECT * FROM r WHERE user_id IN (SELECT user_id FROM target_users))
""" + top_k_from("audience", 10)


def top_items_min_support(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten ignoring co-occurrence counts below two users."""
    return recommend(log_lines(spark, folder), k=10, min_cooc=2)


TOP_ITEMS_MIN_SUPPORT_SQL = with_ctes(LOG_BODY, PARSED, log_prefs(), COOC) + """,
r AS (
  SELECT user_id, item_b AS item_id, CAST(sum(pref * cooc) AS DOUBLE) AS score
  FROM p JOIN c ON p.item_id = c.item_a WHERE c.cooc >= 2 GROUP BY 1, 2
)""" + top_k_from("r", 10)


def top_items_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten with at most 50 items per user and 100 neighbours per item scoring."""
    return recommend_capped_fanout(log_preferences(spark, folder), max_items_per_user=50, max_neighbours=100, k=10)


TOP_ITEMS_CAPPED_SQL = with_ctes(LOG_BODY, PARSED, log_prefs(), COOC) + """,
pk AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY pref DESC, item_id) <= 50),
ck AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY item_a ORDER BY cooc DESC, item_b) <= 100),
r AS (
  SELECT user_id, item_b AS item_id, CAST(sum(pref * cooc) AS DOUBLE) AS score
  FROM pk JOIN ck ON pk.item_id = ck.item_a GROUP BY 1, 2
)""" + top_k_from("r", 10)


def top_item_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered array of the top ten per user."""
    return recommendation_lists(recommend(log_lines(spark, folder), k=10))


def list_text(spark: SparkSession, folder: str) -> DataFrame:
    """The top-ten lists as stored text lines; users the layout cannot carry are reported."""
    out = JobOutput(spark, "recommendation_lines", folder)
    lines, rejected = layouts.recommendation_lines(recommend(log_lines(spark, folder), k=10))
    out.report("rejected_users", rejected)
    return out.table("lines", lines)


LIST_TEXT_SQL = LOG_TO_R + r""",
top AS (""" + top_k_from("r", 10) + r"""),
bad AS (SELECT DISTINCT user_id FROM top WHERE regexp_matches(user_id, '\t') OR regexp_matches(item_id, '[\t:,]'))
SELECT user_id || chr(9) || string_agg(item_id || ':' || (""" + java_double_sql("score") + r""") || ',', ''
                                       ORDER BY rank) AS line
FROM top WHERE user_id NOT IN (SELECT user_id FROM bad) GROUP BY user_id"""


def explained_items(spark: SparkSession, folder: str) -> DataFrame:
    """Why each of a user's ten best items is there: what each own item adds to its score."""
    return explain_from_prefs(log_preferences(spark, folder), 10)


EXPLAINED_ITEMS_SQL = LOG_TO_R + """,
top AS (""" + top_k_from("r", 10) + """)
SELECT t.user_id, t.rank, t.item_id, p.item_id AS source_item, CAST(p.pref * c.cooc AS BIGINT) AS partial
FROM top t JOIN p ON p.user_id = t.user_id JOIN c ON c.item_a = p.item_id AND c.item_b = t.item_id"""


# ---------------------------------------------------------------------------
# Reports for planning and validation


def audience(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: users holding it and their total preference."""
    return item_audience(log_preferences(spark, folder))


AUDIENCE_SQL = LOG_TO_P + """
SELECT item_id, CAST(count(*) AS BIGINT) AS users, CAST(sum(pref) AS BIGINT) AS total_pref FROM p GROUP BY item_id"""


def estimated_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, an estimate of its distinct users from mergeable sketches.

    The estimate reads the weighted lines directly, so no exact ``P`` has to be
    built: each task keeps one sketch per item and only sketches shuffle. A sketch grows
    with the users it has seen, so rare items cost little.
    """
    weighted = weighted_interactions(skip_headers(log_lines(spark, folder)).select("line"), on_malformed="drop")
    return weighted.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(12))).cast("double").alias("users_estimate"))


def popular(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items held by the most users."""
    return popular_items(audience(spark, folder), 10)


POPULAR_SQL = "SELECT CAST(row_number() OVER (ORDER BY users DESC, total_pref DESC, item_id) AS BIGINT) AS rank, " \
    "item_id, users, total_pref FROM (" + AUDIENCE_SQL + ") ORDER BY users DESC, total_pref DESC, item_id LIMIT 10"


def profile_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: items held, total preference and the pair rows the user causes."""
    return user_profile_sizes(log_preferences(spark, folder))


PROFILE_SIZES_SQL = LOG_TO_P + """
SELECT user_id, CAST(count(*) AS BIGINT) AS items, CAST(sum(pref) AS BIGINT) AS total_pref,
       CAST(count(*) * count(*) AS BIGINT) AS pair_rows
FROM p GROUP BY user_id"""


def pair_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Users by the pair rows they cause, hottest first, with their share of all pair rows:
    shows how to size the blocks of the self-join."""
    sizes = reuse(user_profile_sizes(log_preferences(spark, folder)).drop("total_pref"))
    total = sizes.agg(F.sum("pair_rows")).first()[0]
    hottest_first = F.struct((-F.col("pair_rows")).alias("rows"), "user_id")
    placed = sorted_positions(sizes.withColumn("place", hottest_first), "place", "rank")
    share = F.col("pair_rows") / F.lit(total).cast("double")
    return placed.select("rank", "user_id", "items", "pair_rows", share.alias("share"))


PAIR_SKEW_SQL = LOG_TO_P + """,
sizes AS (SELECT user_id, CAST(count(*) AS BIGINT) AS items, CAST(count(*) * count(*) AS BIGINT) AS pair_rows
          FROM p GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY pair_rows DESC, user_id) AS BIGINT) AS rank, user_id, items, pair_rows,
       CAST(pair_rows AS DOUBLE) / CAST(sum(pair_rows) OVER () AS DOUBLE) AS share
FROM sizes"""


def item_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: users, neighbours and the partial-score rows it causes."""
    prefs = by_user(log_preferences(spark, folder))
    return fanout_by_item(prefs, item_cooccurrence(prefs))


ITEM_FANOUT_SQL = LOG_TO_C + """
SELECT u.item_id, u.users, n.neighbours, CAST(u.users * n.neighbours AS BIGINT) AS contributions
FROM (SELECT item_id, CAST(count(*) AS BIGINT) AS users FROM p GROUP BY 1) u
JOIN (SELECT item_a AS item_id, CAST(count(*) AS BIGINT) AS neighbours FROM c GROUP BY 1) n USING (item_id)"""



def segment_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign segment, the ten items with the largest total score over the
    segment's users: what a segment-wide banner would show.

    Users are matched to ``target_users`` exactly and counted once per segment;
    rows without a segment are left out. Scores are summed per segment and item
    with a partial aggregate, and each segment keeps its ten best (ties: item_id).
    """
    targets = (load(spark, folder, "target_users").where(F.col("segment").isNotNull())
               .select("user_id", "segment").distinct())
    prefs = log_preferences(spark, folder)
    r = scores_for_users(prefs, targets.select("user_id").distinct())
    per_segment = (r.join(targets, "user_id").groupBy("segment", "item_id")
                   .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("users")))
    w = Window.partitionBy("segment").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (per_segment.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= 10)
            .select("segment", "rank", "item_id", "score", F.col("users").cast("bigint").alias("users")))


def scores_for_users(prefs: DataFrame, users: DataFrame) -> DataFrame:
    """``R`` for an audience, with ``C`` built from every user."""
    return score_from_prefs(prefs, users)


SEGMENT_TOP_ITEMS_SQL = LOG_TO_R + """,
targets AS (SELECT DISTINCT user_id, segment FROM target_users WHERE segment IS NOT NULL),
seg AS (
  SELECT t.segment, r.item_id, sum(r.score) AS score, CAST(count(*) AS BIGINT) AS users
  FROM r JOIN targets t USING (user_id) GROUP BY 1, 2
)
SELECT segment, CAST(rank AS BIGINT) AS rank, item_id, score, users FROM (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY score DESC, item_id) AS rank FROM seg
) WHERE rank <= 10"""
