"""Quality rules whose cutoffs are chosen by how many good documents they may cost.

Each rule rejects documents in which a share (of symbols, of repeated lines, of
repeated words) is above a cutoff. Labelled good documents decide the cutoffs:
in every stratum of text length, an exact binomial test asks of one cutoff after
another, from loose to strict, whether the rule rejects too many of them, and the
last one that passes is taken. Within such a fixed order the error level holds as
it is; across strata and rules it is divided by their number, so the limit holds
for all at once. A stratum with too few labels to prove anything rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
# Lower ends of the strata, in words.
STRATA = (MIN_WORDS, 4 * MIN_WORDS, 16 * MIN_WORDS)
RULES = ("symbols", "lines", "repeats")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of every whole text; a null text has no words.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line; ``n_repeat_words`` counts the words in
    three-word windows that occur twice or more, compared by 64-bit hash.
    """
    split = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(text), F.lit("")).alias("body"),
        F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "").alias("words"),
    )
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    counted = split.select(
        "key",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        F.slice(windows, 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    # Windows sorted by hash: equal ones stand side by side.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    counted = counted.withColumn("placed", placed)

    def twice(window: Column, i: Column) -> Column:
        before, after = F.get("placed", i - 1)["hash"], F.get("placed", i + 1)["hash"]
        return F.coalesce(window["hash"] == before, F.lit(False)) | F.coalesce(window["hash"] == after, F.lit(False))

    repeated = F.sort_array(F.transform(F.filter("placed", twice), lambda window: window["at"]))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("count")),
        lambda seen, at: F.struct((at + 3).alias("end"), (seen["count"] + at + 3 - F.greatest(at, seen["end"])).alias("count")),
        lambda seen: seen["count"].cast("bigint"),
    )
    return counted.select(
        F.col("key").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
    ).withColumn("base_failed", _base_failed())


def _base_failed() -> Column:
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeated


def _stratum() -> Column:
    return sum((F.col("n_words") >= start).cast("int") for start in STRATA)


def _percent(rule: str) -> Column:
    """A rule's share in whole percent, rounded up."""
    part, whole = {
        "symbols": ("n_symbols", "word_chars"),
        "lines": ("n_dup_lines", "n_lines"),
        "repeats": ("n_repeat_words", "n_words"),
    }[rule]
    return F.coalesce(F.ceil(100 * F.col(part) / F.nullif(F.col(whole), F.lit(0))), F.lit(0)).cast("int")


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Exact P(X <= successes) of a binomial distribution, summed from its logarithmic terms."""
    odds = F.lit(rate / (1 - rate))
    none = trials * F.log(F.lit(1 - rate))
    return F.aggregate(
        F.filter(F.sequence(F.lit(0).cast("bigint"), successes), lambda i: i > 0),
        F.struct(none.alias("term"), F.exp(none).alias("total")),
        lambda acc, i: F.struct(
            (acc["term"] + F.log((trials - i + 1) / i * odds)).alias("term"),
            (acc["total"] + F.exp(acc["term"] + F.log((trials - i + 1) / i * odds))).alias("total"),
        ),
        lambda acc: acc["total"],
    )


def choose_cutoffs(
    measured: DataFrame, good: DataFrame, max_rejected: float = 0.02, error: float = 0.05, key: str = "doc_id"
) -> DataFrame:
    """One row per stratum with its cutoff for each rule, in percent; null where none is proven.

    ``good`` holds the keys of documents labelled good. All rules together reject
    at most the share ``max_rejected`` of a stratum's good documents, in every
    stratum at once with probability ``1 - error``.
    """
    rate, tests = max_rejected / len(RULES), len(STRATA) * len(RULES)
    percents = F.array(*[F.struct(F.lit(rule).alias("rule"), _percent(rule).alias("percent")) for rule in RULES])
    held_out = measured.filter("not base_failed").join(good.select(key).distinct(), key)
    counts = held_out.select(_stratum().alias("stratum"), F.inline(percents)).groupBy("stratum", "rule", "percent").count()
    every = F.inline(F.expr("transform(sequence(0, 100), p -> struct(p as percent, 0L as count))"))
    grid = counts.select("stratum", "rule").distinct().select("stratum", "rule", every)
    above = Window.partitionBy("stratum", "rule").orderBy(F.desc("percent")).rangeBetween(Window.unboundedPreceding, -1)
    # At most 101 percentages (and those over 100) of each stratum and rule, whatever the corpus.
    tested = (
        counts.union(grid.select("stratum", "rule", "percent", "count"))
        .groupBy("stratum", "rule", "percent")
        .agg(F.sum("count").alias("count"))
        .withColumn("rejected", F.coalesce(F.sum("count").over(above), F.lit(0)))
        .withColumn("all", F.sum("count").over(Window.partitionBy("stratum", "rule")))
        .filter((F.col("percent") <= 100) & (F.col("rejected") < rate * F.col("all")))
        .filter(binomial_tail(F.col("rejected"), F.col("all"), rate) <= error / tests)
    )
    # Stricter cutoffs reject more, so those that pass are the first ones of the order.
    strictest = [F.min(F.when(F.col("rule") == rule, F.col("percent"))).alias(f"max_{rule}") for rule in RULES]
    return tested.groupBy("stratum").agg(*strictest)


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds ``kept``: false if a base rule failed or a share is above its stratum's cutoff."""
    judged = measured.withColumn("stratum", _stratum()).join(F.broadcast(cutoffs), "stratum", "left")
    over = [F.coalesce(_percent(rule) > F.col(f"max_{rule}"), F.lit(False)) for rule in RULES]
    return judged.withColumn("kept", ~(F.col("base_failed") | over[0] | over[1] | over[2]))
