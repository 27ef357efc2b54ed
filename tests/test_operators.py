"""Operators on small hand-built inputs, laws of the model, and plan shape.

All rows here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from itemsift.operators.cleaning import clean_log, skip_headers
from itemsift.operators.cooccurrence import item_cooccurrence
from itemsift.operators.joins import grid_join
from itemsift.operators.preferences import preferences_from_log
from itemsift.operators.ranking import recommendation_lists
from itemsift.plans import log_jobs, stored_jobs
from itemsift.plans.recommend import recommend
from itemsift.sources import layouts
from itemsift.sources.files import read_text_files, write_log_files
from itemsift.sources.stored import bad_cells, read_user_vectors, stored_preferences

from support import data_root

# A small log with an exact duplicate, a repeat differing only in its tail, every
# action, an unknown action, an action in the wrong case and a user sharing nothing.
F1_LINES = [
    "item_id,user_id,action,tail",
    "i1,u1,click,t1", "i1,u1,click,t1", "i1,u1,click,t2", "i2,u1,alipay,t3", "i4,u1,view,t4",
    "i1,u2,collect,t5", "i3,u2,cart,t6", "i1,u3,click,t7", "i2,u3,click,t8", "i3,u3,click,t9",
    "i3,u3,alipay,t10", "i4,u4,cart,t11", "i5,u5,Click,t12",
]


def lines_df(spark, texts, file_name="logs/a.csv"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no bigint, line string")


def lists_of(ranked):
    out = {}
    for r in ranked.orderBy("user_id", "rank").collect():
        out.setdefault(r.user_id, []).append((r.item_id, r.score))
    return out


def test_hand_computed_recommendations(spark):
    ranked = recommend(lines_df(spark, F1_LINES), k=10)
    assert lists_of(ranked) == {
        "u1": [("i1", 14.0), ("i2", 12.0), ("i3", 8.0)],
        "u2": [("i1", 12.0), ("i3", 10.0), ("i2", 7.0)],
        "u3": [("i1", 15.0), ("i3", 13.0), ("i2", 9.0)],
        "u4": [("i4", 3.0)],
    }


def test_every_copy_counts_when_not_deduplicated(spark):
    ranked = recommend(lines_df(spark, F1_LINES), k=10, dedupe=False)
    assert lists_of(ranked)["u1"] == [("i1", 17.0), ("i2", 14.0), ("i3", 10.0)]


def test_ties_at_the_cut_break_by_item_id(spark):
    texts = ["h"] + [f"i{n},u1,click" for n in range(1, 13)]
    ranked = recommend(lines_df(spark, texts), k=10)
    assert [i for i, _ in lists_of(ranked)["u1"]] == ["i1", "i10", "i11", "i12", "i2", "i3", "i4", "i5", "i6", "i7"]


def test_headers_blank_lines_and_short_lines(spark):
    rows = [("a", 1, ""), ("a", 2, "header"), ("a", 3, "i1,u1,click"), ("a", 4, "header"),
            ("b", 1, "i2,u1,click"), ("b", 2, "   "), ("b", 3, "i1,u1,"), ("b", 4, "i3,u1,,t")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    kept = sorted((r.file_name, r.line_no) for r in skip_headers(df).collect())
    assert kept == [("a", 3), ("a", 4), ("b", 3), ("b", 4)]
    assert sorted(r.line for r in clean_log(df).collect()) == ["header", "i1,u1,", "i1,u1,click", "i3,u1,,t"]
    prefs = preferences_from_log(df).collect()
    assert [(r.user_id, r.item_id, r.pref) for r in prefs] == [("u1", "i1", 1)]


def test_cooccurrence_laws_and_weight_doubling(spark):
    folder = f"{data_root()}/sf0.001"
    prefs = log_jobs.preferences(spark, folder)
    cooc = {(r.item_a, r.item_b): r.cooc for r in item_cooccurrence(prefs).collect()}
    for (a, b), n in cooc.items():
        assert cooc[(b, a)] == n
        assert n <= min(cooc[(a, a)], cooc[(b, b)])
    items_per_user = Counter(r.user_id for r in prefs.collect())
    assert sum(cooc.values()) == sum(n * n for n in items_per_user.values())
    lines = log_jobs.log_lines(spark, folder)
    base = {(r.user_id, r.rank): (r.item_id, r.score) for r in recommend(lines, k=10).collect()}
    double = {(r.user_id, r.rank): (r.item_id, r.score)
              for r in recommend(lines, weights={"click": 2, "collect": 4, "cart": 6, "alipay": 8}, k=10).collect()}
    assert base.keys() == double.keys()
    for key, (item, score) in base.items():
        assert double[key] == (item, 2 * score)


def test_lists_match_ranked_rows(spark):
    folder = f"{data_root()}/sf0.001"
    ranked = recommend(log_jobs.log_lines(spark, folder), k=10)
    want = {u: [(i, s) for i, s in v] for u, v in lists_of(ranked).items()}
    got = {r.user_id: [(e.item_id, e.score) for e in r.recs] for r in recommendation_lists(ranked).collect()}
    assert got == want
    for r in recommendation_lists(ranked).collect():
        assert [e.rank for e in r.recs] == list(range(1, len(r.recs) + 1))


def test_grid_join_equals_plain_join(spark):
    # One hot user with many items and a few ordinary ones.
    rows = [("hot", f"i{n}") for n in range(60)] + [(f"u{n}", f"i{n % 7}") for n in range(40)]
    p = spark.createDataFrame(rows, "user_id string, item_id string")
    a = p.select("user_id", F.col("item_id").alias("item_a"))
    b = p.select("user_id", F.col("item_id").alias("item_b"))
    blocked = sorted(tuple(r) for r in grid_join(a, b, "user_id", "user_id", "item_a", "item_b", block=8)
                     .select("user_id", "item_a", "item_b").collect())
    plain = sorted(tuple(r) for r in a.join(b, "user_id").select("user_id", "item_a", "item_b").collect())
    assert blocked == plain


def test_plan_has_group_limit_and_no_python_or_cartesian(spark):
    folder = f"{data_root()}/sf0.001"
    ranked = recommend(log_jobs.log_lines(spark, folder), k=10)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_log_files_round_trip(spark, scratch_dir):
    # Made-up log files: blank, white-space-only, carriage return and long lines.
    texts = ["item_id,user_id,action", "", "   ", "i1,u1,click\r", "x" * 5000, "i2,u2,cart,a,b"]
    df = lines_df(spark, texts, "logs/dt=2026-04-17/part-0.csv").unionByName(lines_df(spark, ["h", "i9,u9,click"]))
    write_log_files(df, f"{scratch_dir}/logs")
    back = read_text_files(spark, f"{scratch_dir}/logs")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_stored_vectors_and_bad_cells(spark):
    # Made-up stored vector lines with bad entries and repeats.
    rows = [("v/a", 1, "u1\ti1:2,i2:x,i3:2.0,i1:5,"), ("v/a", 2, "u2 i1:3,"), ("v/b", 1, "u1\ti2:7,i4:3000000000"),
            ("v/b", 2, ""), ("v/b", 3, "u3\t:,a:b:1,")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    maps = {r.user_id: dict(r.prefs) for r in read_user_vectors(df).collect()}
    assert maps == {"u1": {"i1": 5, "i2": 7, "i4": 3000000000}}
    listed = sorted((r.text, r.reason) for r in bad_cells(vector_lines=df).collect())
    assert listed == sorted([("i2:x", "bad_number"), ("i3:2.0", "bad_number"), ("u2 i1:3,", "no_tab"),
                             (":", "bad_number"), ("a:b:1", "bad_entry")])
    assert sorted(tuple(r) for r in stored_preferences(df).collect()) == \
        [("u1", "i1", 5), ("u1", "i2", 7), ("u1", "i4", 3000000000)]


def test_layouts_print_doubles_and_leave_out_bad_ids(spark):
    scores = spark.createDataFrame([("u1", "i1", 14.0), ("u1", "i2", 2.5e9), ("u1", "i3", 123456789.0),
                                    ("u\t2", "i1", 1.0), ("u3", "i,1", 1.0)],
                                   "user_id string, item_id string, score double")
    good, bad = layouts.score_lines(scores)
    assert sorted(r.line for r in good.collect()) == ["u1\ti1,14.0", "u1\ti2,2.5E9", "u1\ti3,1.23456789E8"]
    assert bad.count() == 2


def test_estimated_audience_within_bounds(spark):
    folder = f"{data_root()}/sf0.01"
    exact = {r.item_id: r.users for r in log_jobs.audience(spark, folder).collect()}
    est = {r.item_id: r.users_estimate for r in log_jobs.estimated_audience(spark, folder).collect()}
    assert est.keys() == exact.keys()
    errors = sorted(abs(est[k] - exact[k]) / exact[k] for k in exact)
    assert errors[-1] <= 0.20
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_skipped_cells_cover_every_unread_line(spark):
    folder = f"{data_root()}/odd"
    bad = stored_jobs.skipped_cells(spark, folder)
    listed = {(r.file_name, r.line_no) for r in bad.where(F.col("source") == "cooc_lines").collect()}
    lines = stored_jobs._lines(spark, folder, "cooc_lines").collect()
    from itemsift.sources.stored import cooccurrence_cells
    parsed = {(r.file_name, r.line_no) for r in cooccurrence_cells(stored_jobs._lines(spark, folder, "cooc_lines"))
              .where(F.col("cooc").isNotNull()).collect()}
    for r in lines:
        if r.line.strip(" \t\n\x0b\f\r") == "":
            continue
        assert ((r.file_name, r.line_no) in listed) != ((r.file_name, r.line_no) in parsed)


@pytest.mark.parametrize("k", [10])
def test_built_vectors_match_preferences(spark, k):
    folder = f"{data_root()}/sf0.001"
    maps = {r.user_id: dict(r.prefs) for r in log_jobs.stored_user_vectors(spark, folder).collect()}
    want = {}
    for r in log_jobs.preferences(spark, folder).collect():
        want.setdefault(r.user_id, {})[r.item_id] = r.pref
    assert maps == want


def test_hash_codes_give_the_same_lists(spark):
    from itemsift.plans.recommend import Tuning

    folder = f"{data_root()}/odd"
    lines = log_jobs.log_lines(spark, folder)
    plain = sorted(tuple(r) for r in recommend(lines, k=10, tuning=Tuning(encode_items=False)).collect())
    coded = sorted(tuple(r) for r in recommend(lines, k=10, tuning=Tuning(encode_items=True)).collect())
    assert coded == plain


def test_headers_found_below_the_probe(spark):
    from itemsift.operators.cleaning import file_headers

    # Made-up files: one starts with blank lines past the probe, one is all blank.
    rows = [("a", 1, ""), ("a", 2, " "), ("a", 3, "\t"), ("a", 4, "hdr"), ("a", 5, "i1,u1,click"),
            ("b", 1, "hdr"), ("b", 2, "i2,u2,cart"), ("c", 1, ""), ("c", 2, "  ")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = sorted(tuple(r) for r in file_headers(df).collect())
    assert got == [("a", 4), ("b", 1)]


@pytest.mark.parametrize("encode", [True, False])
def test_shuffle_path_with_hot_key_blocks_matches_sql(spark, encode):
    from itemsift.plans.recommend import Tuning

    from support import assert_same_rows, duck_for

    folder = f"{data_root()}/odd"
    # No side may be broadcast and any key with more than 20 rows is split.
    tuning = Tuning(broadcast_bytes=1, block=20, encode_items=encode)
    ranked = recommend(log_jobs.log_lines(spark, folder), k=10, tuning=tuning)
    assert_same_rows(ranked, duck_for(folder), log_jobs.TOP_ITEMS_SQL)


@pytest.mark.parametrize("budget", [1, 2_000, 10**8])
def test_scores_are_summed_where_their_lists_arrive(spark, budget):
    """Lists that are broadcast, moved or split between both give the same scores, and no
    partial score is shuffled."""
    from itemsift.operators.cooccurrence import item_cooccurrence
    from itemsift.operators.scoring import score_contributions, score_items, sum_scores

    rows = [(f"u{n}", f"i{(n * m) % (5 + n % 40)}", 1 + m) for n in range(80) for m in (1, 2, 3)]
    prefs = spark.createDataFrame(rows, "user_id string, item_id string, pref bigint").dropDuplicates(["user_id", "item_id"])
    cooc = item_cooccurrence(prefs).localCheckpoint()
    scores = score_items(prefs, cooc, budget)
    want = sorted(tuple(r) for r in sum_scores(score_contributions(prefs, cooc)).collect())
    assert sorted(tuple(r) for r in scores.collect()) == want
    plan = scores._jdf.queryExecution().sparkPlan().toString()
    assert "explode" in plan
    planned = scores._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in planned[:planned.index("Generate explode")]


@pytest.mark.parametrize("unseen", [False, True])
def test_users_are_ranked_whole_however_their_lists_are_cut(spark, monkeypatch, unseen):
    """Users whose lists fill several batches, or several steps of a task, get the same
    ranks as with plain sums, and no partial score becomes a row of its own."""
    from itemsift.operators import scoring, user_sums
    from itemsift.operators.ranking import rank_items

    monkeypatch.setattr(scoring, "LIST_ITEMS", 3)
    monkeypatch.setattr(user_sums, "PIECE", 7)
    rows = [(None if n == 5 else f"u{n}", (n * m) % (5 + n % 20), 1 + m) for n in range(40) for m in range(1, 2 + n % 9)]
    prefs = spark.createDataFrame(rows, "user_id string, item_id int, pref bigint").dropDuplicates(["user_id", "item_id"])
    listed = scoring.lists_by_user(prefs, scoring.neighbour_lists(prefs, item_cooccurrence(prefs)))
    want = sorted(map(repr, rank_items(scoring.sum_lists(listed, unseen), 4).collect()))
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        ranked = user_sums.rank_user_lists(listed, 4, unseen)
        assert sorted(map(repr, ranked.collect())) == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert "explode(items" not in ranked._jdf.queryExecution().executedPlan().toString()


def test_sorted_text_sink_orders_lines(spark, scratch_dir):
    from itemsift.sources.files import write_lines

    df = spark.createDataFrame([(f"i{n}:i1\t1",) for n in range(50)], "line string")
    write_lines(df, f"{scratch_dir}/sorted", in_order=True)
    import glob
    text = []
    for part in sorted(glob.glob(f"{scratch_dir}/sorted/part-*")):
        text += open(part).read().splitlines()
    assert text == sorted(text, key=lambda t: t.encode())


def test_results_do_not_depend_on_partition_count_or_row_order(spark):
    folder = f"{data_root()}/sf0.001"
    lines = log_jobs.log_lines(spark, folder)
    want = sorted(tuple(r) for r in recommend(lines, k=10).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = lines.orderBy(F.rand(7)).repartition(5)
        assert sorted(tuple(r) for r in recommend(shuffled, k=10).collect()) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_vector_map_lines_match_row_lines(spark):
    folder = f"{data_root()}/sf0.001"
    prefs = log_jobs.preferences(spark, folder)
    from itemsift.operators.preferences import user_vectors

    from_rows, _ = layouts.user_vector_lines(prefs)
    from_maps, _ = layouts.map_vector_lines(user_vectors(prefs))
    assert sorted(r.line for r in from_maps.collect()) == sorted(r.line for r in from_rows.collect())


def test_cooccurrence_counts_one_order_of_each_pair(spark):
    """Each pair is counted in one order and turned round after; repeats and null items count as before."""
    rows = [("u1", "a"), ("u1", "b"), ("u1", None), ("u2", "b"), ("u2", "a"), ("u2", "a"), ("u3", "c"), (None, "a")]
    cooc = item_cooccurrence(spark.createDataFrame(rows, "user_id string, item_id string"))
    want = Counter((a, b) for u, a in rows for v, b in rows if u == v and u is not None)
    assert {(r.item_a, r.item_b): r.cooc for r in cooc.collect()} == want
    assert cooc.count() == len(want)
    plan = cooc._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode") < plan.index("HashAggregate")


def test_only_line_texts_move_to_drop_repeats(spark):
    plan = preferences_from_log(lines_df(spark, F1_LINES))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(line#\d+, \d+\)", plan)


def test_sorted_matrix_lines_are_stored_in_order(spark):
    """The text and the table of lines both come out of the one sort that numbers them."""
    from itemsift.plans.outputs import JobOutput

    folder = f"{data_root()}/sf0.001"
    want = [r.line for r in log_jobs.sorted_cooccurrence_text(spark, folder).orderBy("pos").collect()]
    assert want == sorted(want, key=str.encode)
    out = JobOutput(spark, "cooccurrence_lines_sorted", folder)
    for part, read in (("text", spark.read.text), ("lines", spark.read.parquet)):
        kept = out.part(part)
        files = sorted(read(kept.path(kept.current())).inputFiles())
        assert [r[0] for f in files for r in read(f).collect()] == want


def test_cosine_neighbours_with_and_without_a_given_audience(spark):
    from itemsift.operators.cooccurrence import similar_items_cosine
    from itemsift.operators.preferences import item_audience

    rows = [(f"u{n}", f"i{(n * m) % (3 + n % 9)}", 1) for n in range(40) for m in (1, 2, 3)]
    prefs = spark.createDataFrame(rows, "user_id string, item_id string, pref bigint").distinct()
    cooc = item_cooccurrence(prefs).localCheckpoint()
    want = sorted(tuple(r) for r in similar_items_cosine(cooc, 3).collect())
    for budget in (1, 10**8):
        assert sorted(tuple(r) for r in similar_items_cosine(cooc, 3, item_audience(prefs), budget).collect()) == want
