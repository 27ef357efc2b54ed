"""Stage 2 input: parse cleaned log lines into weighted interactions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsift.functions.text import comma_fields
from itemsift.functions.weights import DEFAULT_WEIGHTS, weight_of

ON_MALFORMED = ("fail", "drop")


def parse_interactions(log: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Split each line into ``item_id, user_id, action`` (fields one to three).

    Lines are split on every comma after trailing empty fields are removed, so
    ``i,u,`` has two fields and ``i,u,,t`` four. Nothing is trimmed and quotes are
    ordinary characters; later fields are ignored. A line with fewer than three
    fields fails the job, or is dropped with ``on_malformed='drop'``.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}")
    keep = [c for c in log.columns if c != "line"]
    parsed = log.select(*keep, "line", comma_fields("line").alias("_f"))
    too_short = F.size("_f") < 3
    if on_malformed == "fail":
        parsed = parsed.where(
            F.when(too_short, F.raise_error(F.concat(F.lit("malformed log line: "), F.col("line"))))
            .otherwise(F.lit(True)))
    else:
        parsed = parsed.where(~too_short)
    return parsed.select(
        *keep, "line",
        F.get("_f", 0).alias("item_id"),
        F.get("_f", 1).alias("user_id"),
        F.get("_f", 2).alias("action"),
    )


def weight_actions(interactions: DataFrame, weights: Mapping[str, int] | None = None) -> DataFrame:
    """Attach each action's weight, matched byte for byte (null when it has none)."""
    return interactions.withColumn("weight", weight_of("action", weights))


def filter_known_actions(weighted: DataFrame) -> DataFrame:
    """Drop interactions whose action has no weight."""
    return weighted.where(F.col("weight").isNotNull())


def weighted_interactions(log: DataFrame, weights: Mapping[str, int] | None = None,
                          on_malformed: str = "fail") -> DataFrame:
    """Parse, weight and keep only weighted actions.

    When short lines are dropped anyway, a cheaper split gives the same rows: a line
    whose third comma field is a weighted (non-empty) action has at least three
    fields however its trailing empty fields fall, and a line whose third field is
    anything else is dropped either way. So the line is cut at the third comma
    only, without removing trailing commas first and without splitting long tails.
    """
    chosen = DEFAULT_WEIGHTS if weights is None else weights
    if on_malformed != "drop" or "" in chosen:
        return filter_known_actions(weight_actions(parse_interactions(log, on_malformed), weights))
    keep = [c for c in log.columns if c != "line"]
    cut = log.select(*keep, "line", F.split("line", ",", 4).alias("_f"))
    weighted = cut.select(
        *keep, "line",
        F.get("_f", 0).alias("item_id"),
        F.get("_f", 1).alias("user_id"),
        F.get("_f", 2).alias("action"),
    ).withColumn("weight", weight_of("action", weights))
    return filter_known_actions(weighted)
