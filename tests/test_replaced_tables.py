"""A job run again after its table was replaced answers from the new table."""

from __future__ import annotations

import pytest

from itemsift.plans import log_jobs

LOG = "file_name string, line_no bigint, line string"


def write_log(spark, folder, lines):
    rows = [("a.csv", n, line) for n, line in enumerate(["item,user,action,time", *lines], 1)]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("overwrite").parquet(f"{folder}/action_lines.parquet")


@pytest.mark.parametrize("job", [log_jobs.header_free_lines, log_jobs.line_copies, log_jobs.log_quality, log_jobs.pairs,
                                 log_jobs.cooccurrence, log_jobs.scores, log_jobs.ranked_items, log_jobs.top_items,
                                 log_jobs.neighbours, log_jobs.item_fanout])
def test_new_rows_after_a_table_is_replaced(spark, tmp_path, job):
    folder, other = str(tmp_path / "one"), str(tmp_path / "two")
    new = ["i7,u9,cart,t", "i8,u9,click,t", "i8,u8,click,t", "i8,u8,click,t"]
    write_log(spark, folder, ["i1,u1,click,t", "i2,u1,click,t"])
    job(spark, folder).collect()
    write_log(spark, folder, new)
    write_log(spark, other, new)
    assert sorted(job(spark, folder).collect()) == sorted(job(spark, other).collect())


def test_results_of_two_folders_stand_side_by_side(spark, tmp_path):
    write_log(spark, tmp_path / "one", ["i1,u1,click,t"])
    write_log(spark, tmp_path / "two", ["i2,u2,cart,t"])
    one, two = (log_jobs.top_items(spark, str(tmp_path / x)) for x in ("one", "two"))
    assert [tuple(r) for r in one.collect()] == [("u1", 1, "i1", 1.0)]
    assert [tuple(r) for r in two.collect()] == [("u2", 1, "i2", 3.0)]
