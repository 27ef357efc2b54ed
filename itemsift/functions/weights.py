"""Action weights: how strongly each kind of shopping action signals a preference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard weights: a click 1, a collect (favourite) 2, an add to cart 3,
# a purchase (alipay) 4.
DEFAULT_WEIGHTS: dict[str, int] = {"click": 1, "collect": 2, "cart": 3, "alipay": 4}


def weight_of(action: str | Column, weights: Mapping[str, int] | None = None) -> Column:
    """The weight of an action, matched byte for byte; null for any other action.

    The lookup is a CASE expression over literals, so it stays inside generated code
    and needs no broadcast or Python.
    """
    weights = DEFAULT_WEIGHTS if weights is None else weights
    if not weights:
        raise ValueError("at least one action weight is needed")
    a = F.col(action) if isinstance(action, str) else action
    expr = None
    for name, w in weights.items():
        cond = a == F.lit(name)
        expr = F.when(cond, F.lit(int(w))) if expr is None else expr.when(cond, F.lit(int(w)))
    return expr.cast("int")
