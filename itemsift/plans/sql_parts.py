"""Shared pieces of the DuckDB statements that state what the log queries return.

Each query module combines these into a statement named for what it computes; the
tests run those statements over the same tables and compare. The pieces follow the
definitions in the docstrings of the operators: blank lines and each file's first
remaining line dropped, comma fields with trailing empty fields removed, byte-exact
action weights, ``P``, ``C`` by distinct users, and ``R = P . C``.
"""

from __future__ import annotations

from collections.abc import Mapping

from itemsift.functions.weights import DEFAULT_WEIGHTS


def weights_values(weights: Mapping[str, int] | None = None) -> str:
    """The action weights as a DuckDB table ``w(action, weight)``."""
    weights = DEFAULT_WEIGHTS if weights is None else weights
    rows = ", ".join(f"('{a}', {int(w)})" for a, w in weights.items())
    return f"(VALUES {rows}) w(action, weight)"


# Log lines without blank lines and without each file's first remaining line.
LOG_BODY = r"""
nonblank AS (
  SELECT file_name, line_no, line FROM action_lines
  WHERE NOT regexp_matches(line, '\A[ \t\n\x0B\f\r]*\z')
),
body AS (
  SELECT file_name, line_no, line FROM nonblank
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
)"""


def split_fields(line: str) -> str:
    """The comma fields of ``line`` once trailing empty fields are removed."""
    return rf"string_split(regexp_replace({line}, ',+\z', ''), ',')"


# Parsed body lines, every copy: fields after trailing empty fields are removed.
PARSED = """
parsed AS (
  SELECT file_name, line_no, line, f[1] AS item_id, f[2] AS user_id, f[3] AS action, len(f) AS n_fields
  FROM (SELECT *, """ + split_fields("line") + """ AS f FROM body)
)"""


def log_prefs(weights: Mapping[str, int] | None = None, dedupe: bool = True) -> str:
    """CTEs ``weighted`` and ``p`` over PARSED: distinct lines (or every copy) to ``P``."""
    distinct = "DISTINCT " if dedupe else ""
    return f"""
weighted AS (
  SELECT {distinct}line, item_id, user_id, weight
  FROM parsed JOIN {weights_values(weights)} USING (action)
  WHERE n_fields >= 3
),
p AS (
  SELECT user_id, item_id, CAST(sum(weight) AS BIGINT) AS pref FROM weighted GROUP BY 1, 2
)"""


# C from p, R from p and c.
COOC = """
c AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(count(*) AS BIGINT) AS cooc
  FROM p a JOIN p b USING (user_id) GROUP BY 1, 2
)"""

SCORES = """
r AS (
  SELECT user_id, item_b AS item_id, CAST(sum(pref * cooc) AS DOUBLE) AS score
  FROM p JOIN c ON p.item_id = c.item_a GROUP BY 1, 2
)"""


def top_k_from(table: str, k: int | None = 10) -> str:
    """Rank rows of ``table`` per user by score, then item_id, and keep ranks 1..k."""
    keep = "" if k is None else f" WHERE rank <= {k}"
    return f"""
SELECT user_id, CAST(rank AS BIGINT) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM {table}
){keep}"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)


LOG_TO_P = with_ctes(LOG_BODY, PARSED, log_prefs())
LOG_TO_C = with_ctes(LOG_BODY, PARSED, log_prefs(), COOC)
LOG_TO_R = with_ctes(LOG_BODY, PARSED, log_prefs(), COOC, SCORES)
