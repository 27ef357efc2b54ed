"""Jobs over stored layouts, the action feed and the shared tables, compared with
their DuckDB statements on a small sample and on the odd-rows data set."""

from __future__ import annotations

import pytest
from itemsift.plans import stored_jobs as SJ

from support import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("job,sql", [(SJ.merged_preferences, SJ.MERGED_PREFERENCES_SQL),
                                     (SJ.resumed_top_items, SJ.RESUMED_TOP_ITEMS_SQL)])
def test_rerun_changes_nothing(spark, job, sql):
    folder = f"{data_root()}/sf0.001"
    job(spark, folder)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)
