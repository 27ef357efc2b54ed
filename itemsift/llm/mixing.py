"""Mix sources to target weights, by entropy balancing of document rates.

Each source has a target in words. Among all ways to repeat or thin out its documents
that reach the target, the one closest to taking each document once (in relative
entropy) takes a document of ``size`` words at the rate ``exp(tilt * size)``, at most
``MAX_COPIES``. The tilt of each source solves a convex problem; Newton steps find
it, each one aggregation over all sources. Rates are then rounded to whole copies by
a hash of the document, with one cut per source that brings its words to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsift.llm.storage import stored, table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
MAX_STEPS = 40
# Steps end when every source is this near its target; rounding takes up the rest.
TOLERANCE = 1e-3
# Copies are ordered by a code of this many bits, searched in two halves.
CODE_BITS = 24
HALF = 1 << (CODE_BITS // 2)


def words_in(text: Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, mean_size, target`` from rows of ``source`` and ``size``.

    Sources in the order of their names, null last, weigh as in ``WEIGHTS``, over and
    over. A target stops at ``MAX_COPIES`` times the source; what it can't take is
    shared by the others by weight. That leaves every source below its limit at one
    common level of words per weight, found among the limits in order.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    # One row per source: these windows see no document.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS)) + 1))
    limit = F.col("source_size") * MAX_COPIES
    everything = Window.partitionBy()
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * TOTAL_SHARE
    levels = weighed.withColumn("level", (budget - before) / open_weight)
    # Past the right place levels only fall, so the largest possible one is it.
    common = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    return levels.withColumn("common", common).select(
        "source", "source_size", "mean_size",
        F.least(limit.cast("double"), F.coalesce("common", F.lit(0.0)) * F.col("weight")).alias("target"))


def rate(size: Column, tilt: Column, mean_size: Column) -> Column:
    """How often a document is taken, before rounding. A null tilt stands for the limit."""
    return F.coalesce(F.least(F.lit(float(MAX_COPIES)), F.exp(F.least(F.lit(50.0), tilt * size / mean_size))),
                      F.lit(float(MAX_COPIES)))


def solve_tilts(sizes: DataFrame, goals: DataFrame) -> DataFrame:
    """``goals`` with the ``tilt`` whose rates reach each source's target.

    Newton steps on the dual, kept inside the interval known to hold the solution. A
    source whose target is its limit needs no tilt (null).
    """
    counted = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "counted")
    at_limit = F.col("target") >= F.col("source_size") * MAX_COPIES * (1 - 1e-9)
    state = goals.withColumns({"tilt": F.when(~at_limit, F.lit(0.0)), "low": F.lit(None).cast("double"),
                               "high": F.lit(None).cast("double")})
    for _ in range(MAX_STEPS):
        state = stored(state, "tilts")
        names = [F.col(f"s.{c}") for c in state.columns]
        joined = counted.alias("c").join(state.where("tilt is not null").alias("s"), F.expr("c.source <=> s.source"))
        taken = rate(F.col("c.size"), F.col("s.tilt"), F.col("s.mean_size"))
        words = F.col("c.n") * F.col("c.size") * taken
        sums = joined.groupBy(F.col("s.source").alias("of")).agg(
            F.sum(words).alias("words"),
            F.sum(F.when(taken < MAX_COPIES, words * F.col("c.size") / F.col("s.mean_size"))).alias("slope"))
        sums = stored(sums, "sums")
        known = state.alias("s").join(sums.alias("t"), F.expr("s.source <=> t.of"), "left")
        missing = F.col("s.target") - F.col("t.words")
        off = known.agg(F.max(F.abs(missing) / F.col("s.target"))).first()[0]
        if off is None or off <= TOLERANCE:
            break
        low = F.when(missing > 0, F.col("s.tilt")).otherwise(F.col("s.low"))
        high = F.when(missing < 0, F.col("s.tilt")).otherwise(F.col("s.high"))
        step = F.coalesce(missing / F.col("t.slope"), F.signum(missing) * 4)
        newton = F.col("s.tilt") + F.greatest(F.lit(-4.0), F.least(F.lit(4.0), step))
        outside = F.coalesce(newton <= low, F.lit(False)) | F.coalesce(newton >= high, F.lit(False))
        tilt = F.when(outside, F.coalesce((low + high) / 2, newton)).otherwise(newton)
        done = missing.isNull() | (F.abs(missing) <= TOLERANCE * F.col("s.target"))
        state = known.select(*[c for c in names[:-3]], F.when(done, F.col("s.tilt")).otherwise(tilt).alias("tilt"),
                             low.alias("low"), high.alias("high"))
    return state.drop("low", "high")


def copy_code(key: Column, rates: Column, copy: int) -> Column:
    """Where the ``copy``-th copy of a document stands in its source's order of taking:
    its lack of rate plus chance that depends on the document only."""
    chance = F.pmod(F.xxhash64(key, F.lit("copy")), F.lit(1 << 30)) / float(1 << 30)
    place = (copy - rates - chance + MAX_COPIES) / (2 * MAX_COPIES)
    return F.floor(F.greatest(F.lit(0.0), place) * ((1 << CODE_BITS) - 1)).cast("long")


def _nearest(totals: DataFrame, bin_name: str) -> DataFrame:
    """Running totals of words over each source's bins, a bounded number."""
    order = Window.partitionBy("source").orderBy(bin_name)
    return totals.withColumn("upto", F.col("before") + F.sum("words").over(order))


def plan_mix(sizes: DataFrame) -> DataFrame:
    """One row per source: its size, target, tilt and ``cut``, the last code taken.

    ``sizes`` holds ``doc_id, source, size`` of all documents.
    """
    goals = stored(solve_tilts(sizes, stored(targets(sizes), "targets")), "goals")
    joined = sizes.alias("d").join(goals.alias("g"), F.expr("d.source <=> g.source"))
    rates = rate(F.col("d.size"), F.col("g.tilt"), F.col("g.mean_size"))
    codes = F.array(*[copy_code(F.col("d.doc_id"), rates, k + 1) for k in range(MAX_COPIES)])
    copies = joined.select(F.col("g.source").alias("source"), F.col("d.size").alias("size"), F.explode(codes).alias("code"))
    coarse = (copies.groupBy("source", F.expr(f"code div {HALF}").alias("bin")).agg(F.sum("size").alias("words"))
              .withColumn("before", F.lit(0)))
    reached = _nearest(coarse, "bin").alias("b").join(goals.alias("g"), F.expr("b.source <=> g.source"))
    # The first bin in which the source reaches its target, and the words before it.
    crossing = stored(reached.where("b.upto >= g.target and g.target > 0").groupBy(F.col("g.source").alias("source")).agg(
        F.min_by(F.struct(F.col("b.bin"), (F.col("b.upto") - F.col("b.words")).alias("before"), F.col("g.target")),
                 "b.bin").alias("at")).select("source", "at.*"), "crossing")
    inside = copies.alias("c").join(crossing.alias("x"), F.expr(f"c.source <=> x.source and c.code div {HALF} = x.bin"))
    fine = inside.groupBy(F.col("x.source").alias("source"), "x.before", "x.target", "c.code").agg(F.sum("c.size").alias("words"))
    ends = _nearest(fine, "code").select("source", "target", "code", "upto").unionByName(
        crossing.select("source", "target", (F.col("bin") * HALF - 1).alias("code"), F.col("before").alias("upto")))
    cuts = ends.groupBy("source").agg(F.min_by("code", F.struct(F.abs(F.col("upto") - F.col("target")), "code")).alias("cut"))
    return stored(goals.alias("g").join(cuts.alias("k"), F.expr("g.source <=> k.source"), "left").select(
        "g.*", F.coalesce("k.cut", F.lit(-1)).alias("cut")), "mix")


def copies_taken(key: Column, size: Column) -> Column:
    """Whole copies of a document, given its source's row of the plan."""
    rates = rate(size, F.col("m.tilt"), F.col("m.mean_size"))
    taken = [(copy_code(key, rates, k + 1) <= F.col("m.cut")).cast("int") for k in range(MAX_COPIES)]
    return F.when(F.col("m.tilt").isNull() & (F.col("m.target") > 0), F.lit(MAX_COPIES)).otherwise(sum(taken[1:], taken[0]))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", words_in(F.col("text")).alias("size")), "sizes")
    joined = sizes.alias("d").join(plan_mix(sizes).alias("m"), F.expr("d.source <=> m.source"))
    return joined.select("d.doc_id", "d.size", "m.source_size", "m.target",
                         (F.col("d.size") * copies_taken(F.col("d.doc_id"), F.col("d.size"))).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the columns they came with."""
    sizes = stored(docs.select("doc_id", "source", words_in(F.col("text")).alias("size")), "sizes")
    plan = plan_mix(sizes)
    joined = docs.alias("d").join(plan.alias("m"), F.expr("d.source <=> m.source"))
    copies = copies_taken(F.col("d.doc_id"), words_in(F.col("d.text")))
    # An empty array drops its row. A filter on the copies would count all words once more.
    return joined.select(F.struct("d.*").alias("row"), F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
