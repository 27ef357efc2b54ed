"""Every job over the raw log, compared with its DuckDB statement on two data sets.

``sf0.001`` is a small clean-ish sample; ``odd`` holds nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from itemsift.plans import log_jobs as J

from support import assert_same_rows, data_root, duck_for

CASES = [
    (J.cleaned_log, J.CLEANED_LOG_SQL),
    (J.header_free_lines, J.HEADER_FREE_LINES_SQL),
    (J.line_copies, J.LINE_COPIES_SQL),
    (J.log_quality, J.LOG_QUALITY_SQL),
    (J.malformed_lines, J.MALFORMED_LINES_SQL),
    (J.parsed_log, J.PARSED_LOG_SQL),
    (J.weighted_log, J.WEIGHTED_LOG_SQL),
    (J.preferences, J.PREFERENCES_SQL),
    (J.vector_text, J.VECTOR_TEXT_SQL),
    (J.pairs, J.PAIRS_SQL),
    (J.cooccurrence, J.COOCCURRENCE_SQL),
    (J.model_from_log, J.COOCCURRENCE_SQL),
    (J.cooccurrence_text, J.COOCCURRENCE_TEXT_SQL),
    (J.sorted_cooccurrence_text, J.SORTED_COOCCURRENCE_TEXT_SQL),
    (J.neighbours, J.NEIGHBOURS_SQL),
    (J.cosine_neighbours, J.COSINE_NEIGHBOURS_SQL),
    (J.contributions, J.CONTRIBUTIONS_SQL),
    (J.scores, J.SCORES_SQL),
    (J.score_text, J.SCORE_TEXT_SQL),
    (J.ranked_items, J.RANKED_ITEMS_SQL),
    (J.top_items, J.TOP_ITEMS_SQL),
    (J.top_items_every_copy, J.TOP_ITEMS_EVERY_COPY_SQL),
    (J.top_fifty_items, J.TOP_FIFTY_ITEMS_SQL),
    (J.top_items_campaign_weights, J.TOP_ITEMS_CAMPAIGN_WEIGHTS_SQL),
    (J.top_unseen_items, J.TOP_UNSEEN_ITEMS_SQL),
    (J.top_items_for_audience, J.TOP_ITEMS_FOR_AUDIENCE_SQL),
    (J.top_items_min_support, J.TOP_ITEMS_MIN_SUPPORT_SQL),
    (J.top_items_capped, J.TOP_ITEMS_CAPPED_SQL),
    (J.list_text, J.LIST_TEXT_SQL),
    (J.explained_items, J.EXPLAINED_ITEMS_SQL),
    (J.audience, J.AUDIENCE_SQL),
    (J.popular, J.POPULAR_SQL),
    (J.profile_sizes, J.PROFILE_SIZES_SQL),
    (J.pair_skew, J.PAIR_SKEW_SQL),
    (J.item_fanout, J.ITEM_FANOUT_SQL),
    (J.segment_top_items, J.SEGMENT_TOP_ITEMS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, data):
    folder = f"{data_root()}/{data}"
    assert_same_rows(job(spark, folder), duck_for(folder), sql)
