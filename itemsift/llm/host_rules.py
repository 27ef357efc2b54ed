"""Quality rules by document and by host.

Each document is measured by a few rules. A host's rate of failing documents is
shrunk towards the rate usual among hosts (a beta prior fitted to the hosts at
hand), so that a host with few documents isn't judged by chance. Documents of hosts
that are bad with near certainty go, whatever their own figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsift.llm.storage import stored, table

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A host's shrunk rate of failing documents, less two standard deviations, above
# which all its documents go.
MAX_HOST_RATE = 0.5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur at least twice, given each window's hash.

    Only texts with an equal pair of windows (few) need the positions: windows sorted
    by hash stand beside their copies, and each repeated window adds the words up to
    the next repeated one.
    """
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def beside(x: Column, i: Column, rows: Column) -> Column:
        before = F.get(rows, i - 1)["h"]
        after = F.get(rows, i + 1)["h"]
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

    # Aggregation binds the sorted array once; inside a filter it would be sorted anew
    # for every element.
    positions = F.aggregate(
        F.array(pairs), F.array().cast("array<int>"),
        lambda _, rows: F.sort_array(F.transform(F.filter(rows, lambda x, i: beside(x, i, rows)), lambda x: x["i"])))
    words = F.aggregate(
        positions, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n")),
        lambda a: a["n"])
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), words).otherwise(F.lit(0).cast("long"))


def _joined_pairs(hashes: str, apart: int) -> Column:
    """Each hash combined with the one ``apart`` places later: windows twice as long."""
    n = F.size(hashes) - apart
    return F.when(n > 0, F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(apart + 1), n),
                                    lambda x, y: F.xxhash64(x, y))).otherwise(F.array().cast("array<bigint>"))


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the measures of ``text`` as a struct ``_rules``.

    A null text has no words, so it fails for being short.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keep = [f"`{c}`" for c in keep]
    # The columns of each step are used more than once in the next.
    words = docs.select(*keep, F.array_remove(F.split(text, BLANKS), "").alias("_words"),
                        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("_symbols"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    ones = words.select(
        *keep, F.size("_words").cast("long").alias("_n"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("_chars"), "_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("_dup_lines"),
        F.transform("_words", lambda x: F.xxhash64(x)).alias("_hashes"))
    for apart in (1, 2, 4):
        ones = ones.withColumn("_hashes", _joined_pairs("_hashes", apart))
    return ones.select(*keep, F.struct(
        F.col("_n").alias("n_words"), F.col("_chars").alias("word_chars"), F.col("_symbols").alias("n_symbols"),
        F.col("_dup_lines").alias("n_dup_lines"), _repeated_words(F.col("_hashes")).alias("n_repeat_words"),
    ).alias("_rules"))


def base_failed(of: str = "") -> Column:
    """True where the document's own figures (columns or fields below ``of``) reject it."""
    words, repeated = F.col(f"{of}n_words"), F.col(f"{of}n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def host_verdicts(rules: DataFrame) -> DataFrame:
    """Per ``host`` its failing share, shrunk, and ``host_failed``.

    The prior's mean and weight come from the hosts' own rates by the method of
    moments. With one host, or hosts that are all alike, the prior weighs as much as
    ten documents.
    """
    hosts = stored(rules.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("bad")), "hosts")
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"), F.var_samp(rate).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise")).select(
        F.greatest("mean", F.lit(1e-4)).alias("mean"), "spread", "noise")
    usual = F.col("mean") * (1 - F.col("mean"))
    between = F.col("spread") - usual * F.col("noise")
    weight = F.when(between > 0, F.greatest(F.lit(1.0), F.least(F.lit(1000.0), usual / between - 1))).otherwise(10.0)
    shrunk = (F.col("bad") + F.col("weight") * F.col("mean")) / (F.col("n") + F.col("weight"))
    deviation = F.sqrt(F.col("host_rate") * (1 - F.col("host_rate")) / (F.col("n") + F.col("weight") + 1))
    # The prior is one row, so this join repeats nothing.
    return (hosts.join(F.broadcast(prior.withColumn("weight", F.coalesce(weight, F.lit(10.0)))))
            .withColumn("host_rate", shrunk)
            .select("host", "host_rate", (F.col("host_rate") - 2 * deviation > MAX_HOST_RATE).alias("host_failed")))


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the measures, ``base_failed``, the
    host's rate and ``kept``. Documents without a host are judged together."""
    rules = stored(measured(docs.select("doc_id", "text", F.col(host).alias("host")), ["doc_id", "host"])
                   .select("doc_id", "host", "_rules.*").withColumn("base_failed", base_failed()), "rules")
    verdicts = stored(host_verdicts(rules), "verdicts")
    # Spark sends the verdicts to every task if their files are small, and splits a
    # large host's rows otherwise.
    same = rules["host"].eqNullSafe(verdicts["host"])
    return rules.join(verdicts, same, "left").select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"), "host_rate")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict on every document."""
    return judged(table(spark, folder, "documents"))


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that neither their own figures nor their host reject, with
    the columns they came with."""
    # As one struct, the columns can't clash with those of the measures.
    rows = docs.select(F.struct("*").alias("row"), "text", F.col(f"`{host}`").alias("host"))
    own = stored(measured(rows, ["row", "host"]), "measured")
    verdicts = host_verdicts(own.select("host", base_failed("_rules.").alias("base_failed")))
    bad = stored(verdicts.where("host_failed").select("host"), "bad-hosts")
    good = own.where(~base_failed("_rules."))
    return good.join(bad, good["host"].eqNullSafe(bad["host"]), "left_anti").select("row.*")
