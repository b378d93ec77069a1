"""URL filters: listed hosts and paths, and combinations of URL tokens learned from them.

Addresses that a listed rule covers are labelled by it. Frequent-pattern mining
finds the token combinations that go with either label; those with enough
support, confidence and lift become rules for all other addresses. Which addresses
have a label is decided by the listed rules, so labelled ones alone would prove
too much: where only the French pages of a domain are listed, and blocked, all of
the domain looks blocked. Addresses without a label therefore count against a
combination, and it blocks others only if most that hold it are blocked already.
To match them,
every rule is listed under each of its tokens, and an address meets a rule when
it holds as many of the rule's tokens as the rule has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.corpus import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LABEL = "="
REPEATED_TOGETHER = 1_000


def host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z as a-z. Else empty."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end. Empty without ``://``."""
    return _part(url, 2)


def _part(url: Column | str, group: int) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return F.coalesce(F.regexp_extract(after, r"^([^/?#]*)([^?#]*)", group), F.lit(""))


def listed_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the rules (verdict, host, path) that covers the columns ``host`` and ``path``, as a struct.

    A rule covers its host and all subdomains where the path starts with its own.
    """
    longest_first = sorted(rules, key=lambda rule: len(rule[1] + rule[2]), reverse=True)
    return F.coalesce(
        *[
            F.when(
                F.concat(F.lit("."), F.col("host")).endswith(f".{of}") & F.col("path").startswith(start),
                F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict")),
            )
            for verdict, of, start in longest_first
        ]
    )


def url_tokens() -> Column:
    """Distinct tokens of ``host`` and ``path``: host labels and their words, and path words without digits."""
    labels = F.split("host", r"\.")
    words = F.split(F.concat_ws("/", "host", "path"), r"[^\p{L}]+")
    return F.array_remove(F.array_distinct(F.concat(F.transform(labels, lambda label: F.concat(F.lit("."), label)), words)), "")


def met_by(sets: DataFrame, combinations: DataFrame) -> DataFrame:
    """Which of ``combinations`` (antecedent, ...) each row of ``sets`` (tokens, ...) holds, found by their tokens.

    A combination is listed under each of its tokens, and a set meets it if it meets as
    many of them as it has. ``sets`` must not repeat rows.
    """
    kept = [c for c in combinations.columns if c != "antecedent"]
    index = combinations.select("*", F.explode("antecedent").alias("token"))
    met = sets.select("*", F.explode("tokens").alias("token")).join(index, "token")
    met = met.groupBy(*sets.columns, "antecedent", *kept).count()
    return met.filter(F.col("count") == F.size("antecedent")).drop("count")


def frequent_items(sets: DataFrame, least_rows: int) -> DataFrame:
    """``sets`` (tokens, verdict, number) with only the tokens that ``least_rows`` addresses or more share with some verdict.

    No other token is in a combination that so many share. Returns items, verdict and number.
    """
    each = sets.select("*", F.explode("tokens").alias("token"))
    often = each.filter("verdict is not null").groupBy("token", "verdict").agg(F.sum("number").alias("rows"))
    each = each.join(often.filter(F.col("rows") >= least_rows).select("token").distinct(), "token")
    items = each.groupBy("tokens", "verdict", "number").agg(F.sort_array(F.collect_list("token")).alias("items"))
    return items.groupBy("items", "verdict").agg(F.sum("number").alias("number"))


def choices(sets: DataFrame, size: int) -> DataFrame:
    """Each row of (items, ...) once for every ``size`` of its items, in their order."""
    places = [f"_place{i}" for i in range(size)]
    chosen, after = sets.filter(F.size("items") >= size), F.lit(0)
    for i, place in enumerate(places):
        chosen = chosen.withColumn(place, F.explode(F.sequence(after, F.size("items") - (size - i))))
        after = F.col(place) + 1
    return chosen.withColumn("items", F.array(*[F.get("items", F.col(place)) for place in places])).drop(*places)


def repeated(counted: DataFrame) -> DataFrame:
    """Each row of (items, number) as so many rows of items. What is repeated often is spread over many tasks."""
    last = F.floor((F.col("number") - 1) / REPEATED_TOGETHER)
    parts = counted.select("items", "number", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("part"))
    left = F.least(F.lit(REPEATED_TOGETHER), F.col("number") - F.col("part") * REPEATED_TOGETHER)
    return parts.repartition("items", "part").select("items", F.explode(F.sequence(F.lit(1), left.cast("int")))).select("items")


def mine_rules(
    addresses: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.8,
    max_tokens: int = 3,
    min_lift: float = 1.2,
    min_rows: int = 20,
    most_items: int = 8,
) -> DataFrame:
    """Token combinations that go with a verdict, from rows of (tokens, verdict); the verdict is null where unknown.

    Returns antecedent (sorted tokens), verdict and confidence, the share of all
    rows with these tokens that have the verdict. To block, that share must be
    ``min_lift`` times the one among all rows; to allow needs no such proof, as it
    is what happens without a rule. A combination is left out if fewer of its
    tokens go with the same verdict as surely.

    All combinations of up to ``max_tokens`` tokens are found. Mining lists every subset of what it
    is given, so an address with more than ``most_items`` frequent tokens is given as all choices of
    ``max_tokens`` of them. That counts their parts too often; what is found is counted again over all rows.
    """
    verdicts = {row["verdict"]: row["count"] for row in addresses.groupBy("verdict").count().collect()}
    rows = sum(verdicts.values())
    least = max(min_rows, -int(-min_support * rows // 1))
    shares = {verdict: verdicts.get(verdict, 0) / max(rows, 1) for verdict in ("allow", "block")}
    sets = stage(addresses.groupBy("tokens", "verdict").agg(F.count("*").alias("number")), "url-tokens")
    sets = stage(frequent_items(sets, least), "url-items")
    labelled, whole = sets.filter("verdict is not null"), F.size("items") <= max(most_items, max_tokens)
    given = labelled.filter(whole).unionByName(choices(labelled.filter(~whole), max_tokens))
    given = given.groupBy(F.array_append("items", F.concat(F.lit(LABEL), F.col("verdict"))).alias("items"))
    # What is given so often is frequent already.
    given = stage(given.agg(F.least(F.sum("number"), F.lit(least)).alias("number")), "url-parts")
    # Half a row less, as the product of share and rows is rounded up.
    share = (least - 0.5) / (given.agg(F.sum("number")).first()[0] or 1)
    found = FPGrowth(itemsCol="items", minSupport=min(share, 1.0)).fit(repeated(given)).freqItemsets
    antecedent = F.array_sort(F.filter("items", lambda item: ~item.startswith(LABEL)))
    found = found.filter(F.exists("items", lambda item: item.startswith(LABEL))).select(antecedent.alias("antecedent")).distinct()
    found = stage(found.filter(F.size("antecedent").between(1, max_tokens)), "url-combinations")

    held = reduce(DataFrame.unionByName, [choices(sets, size) for size in range(1, max_tokens + 1)])
    counted = held.withColumnRenamed("items", "antecedent").join(found, "antecedent", "left_semi").groupBy("antecedent")
    counted = counted.agg(*[F.sum(F.when(F.col("verdict") == v, F.col("number")).otherwise(0)).alias(v) for v in shares], F.sum("number").alias("all"))
    sure = [F.struct(F.lit(v).alias("verdict"), (F.col(v) / F.col("all")).alias("confidence"), F.col(v).alias("rows")) for v in shares]
    rules = counted.select("antecedent", F.inline(F.array(*sure))).filter((F.col("rows") >= least) & (F.col("confidence") >= min_confidence))
    rules = rules.filter((F.col("verdict") == "allow") | (F.col("confidence") >= min_lift * shares["block"])).drop("rows")
    rules = stage(rules, "url-rules")

    without_one = F.transform("antecedent", lambda token: F.array_remove("antecedent", token))
    shorter = F.array_distinct(F.flatten(F.array(without_one, F.transform("antecedent", lambda token: F.array(token)))))
    wider = rules.select("antecedent", "verdict", "confidence", F.explode(shorter).alias("part")).filter("part <> antecedent")
    known = rules.select(F.col("antecedent").alias("part"), "verdict", F.col("confidence").alias("as_sure"))
    needless = wider.join(known, ["part", "verdict"]).filter("as_sure >= confidence").select("antecedent", "verdict")
    return rules.join(needless, ["antecedent", "verdict"], "left_anti")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the most confident rule that each distinct ``tokens`` meets; those that meet none are left out.

    Ties go to the rule with more tokens, then to ``block``.
    """
    strength = F.struct("confidence", F.size("antecedent").alias("size"), "verdict").alias("strength")
    met = met_by(addresses.select("tokens"), rules.select("antecedent", strength))
    return met.groupBy("tokens").agg(F.max("strength").alias("strength")).select("tokens", "strength.verdict")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], key: str = "page_id", url: str = "url") -> DataFrame:
    """A verdict for every address: key, host, path, rule and verdict.

    ``rules`` are (verdict, host, path). The longest one that covers an address
    decides. Where none does, ``rule`` is null and learned token combinations
    decide; where none of these fits, the address is allowed. Null addresses have
    an empty host and path. Every row is judged, repeated ones alike.
    """
    parts = pages.select(F.col(key).alias("key"), host(url).alias("host"), path(url).alias("path"))
    parts = parts.select("*", listed_rule(rules).alias("listed"), F.array_sort(url_tokens()).alias("tokens"))
    # Addresses of one site and section share their tokens, so few distinct sets are matched.
    open_tokens = parts.filter("listed is null").select("tokens").distinct()
    learned = stage(match_rules(open_tokens, mine_rules(parts.select("tokens", "listed.verdict"))).withColumnRenamed("verdict", "learned"), "url-verdicts")
    return parts.join(learned, "tokens", "left").select(
        F.col("key").alias(key),
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", "learned", F.lit("allow")).alias("verdict"),
    )
