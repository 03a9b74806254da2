"""Allow or block web addresses by given rules and by rules mined from them.

Given rules decide what they fit.  The addresses they decided teach the rest: FP-growth finds
combinations of address tokens that go with a verdict, and those with enough
support and confidence judge the other addresses through an inverted index.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repograph.llm.tables import saved

ALLOW, BLOCK = "allow", "block"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (after the first ``://``, A-Z lower-cased) and path; both are empty
    where url is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract("url", _ADDRESS, n), F.lit(""))
    return pages.withColumn("host", F.translate(part(1), _UPPER, _LOWER)).withColumn("path", part(2))


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)


def _tokens() -> Column:
    """Tokens of an address: the host's ending of two labels, each label, and each part of its path and query."""
    labels = F.transform(F.split("host", r"\."), lambda label: F.concat(F.lit("host:"), label))
    ending = F.concat(F.lit("ending:"), F.substring_index("host", ".", -2))
    words = F.transform(F.regexp_extract_all(F.coalesce(F.regexp_extract("url", r"(?s)://[^/?#]*(.*)", 1), F.lit("")), F.lit(r"([A-Za-z]+)")), lambda word: F.concat(F.lit("part:"), word))
    return F.array_sort(F.array_distinct(F.concat(F.array(ending), labels, words)))


def _with_items(judged: DataFrame, min_support: float) -> DataFrame:
    """The items (array) of every distinct ``tokens`` array: its frequent tokens, where tokens
    that nearly always occur together are one item.

    Mining lists every combination of items that is frequent enough.  Twenty words that always
    come together would make a million combinations that all say the same.  Tokens share an
    item if the same addresses have the least hashes, under four hash functions, among all
    addresses with that token; two tokens whose addresses overlap by a share s do so with a
    chance of s^4."""
    examples = judged.filter("given IS NOT NULL")
    least = examples.count() * min_support
    hashes = F.array(*[F.xxhash64(F.lit(k), "tokens") for k in range(4)])
    frequent = (
        examples.select(hashes.alias("hashes"), F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("times"), F.array(*[F.min(F.col("hashes")[k]) for k in range(4)]).alias("places"))
        .filter(F.col("times") >= least)
    )
    # At most (mean tokens of an address / min_support) rows, whatever the number of addresses.
    named = saved(frequent.select("token", F.min("token").over(Window.partitionBy("places")).alias("item")), "frequent_tokens")
    return (
        judged.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
        .join(named, "token")
        .groupBy("tokens")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], min_support: float = 0.005, min_confidence: float = 0.8, otherwise: str = ALLOW
) -> DataFrame:
    """Judge every url of ``pages`` (page_id, url).

    ``rules`` are (verdict, host/path) pairs.  A rule fits its host and all
    subdomains if the path starts with its own; the longest wins.  One row per input row: page_id, host,
    path, rule (null if none fits), verdict and confidence (of the mined rule that
    gave it, else null).  Where no mined rule matches, the verdict is ``otherwise``."""
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    first = lambda value: F.coalesce(*[F.when(_fits(rule), F.lit(value(verdict, rule))) for verdict, rule in ordered], F.lit(None).cast("string"))
    judged = saved(
        with_host_and_path(pages.select("page_id", "url"))
        .withColumn("rule", first(lambda verdict, rule: rule))
        .withColumn("given", first(lambda verdict, rule: verdict))
        .select("page_id", "host", "path", "rule", "given", _tokens().alias("tokens")),
        "judged",
    )
    items = saved(_with_items(judged, min_support), "items")
    # A verdict is one more item of its address; rules that end in it are kept.
    verdict_item = F.concat(F.lit("verdict:"), F.col("given"))
    examples = judged.filter("given IS NOT NULL").join(items, "tokens", "left").select(F.array_append(F.coalesce("items", F.array().cast("array<string>")), verdict_item).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(examples).associationRules
    mined = saved(
        mined.filter(F.col("consequent")[0].startswith("verdict:")).select(
            F.col("antecedent"), F.size("antecedent").alias("parts"), F.regexp_replace(F.col("consequent")[0], "^verdict:", "").alias("learned"), "confidence", "support"
        ),
        "mined",
    )
    index = mined.withColumn("name", F.array_join(F.array_sort("antecedent"), " ")).withColumn("item", F.explode("antecedent")).drop("antecedent")
    open_ = items.join(judged.filter("rule IS NULL").select("tokens"), "tokens", "left_semi").select("items").distinct()
    matches = (
        open_.select("items", F.explode("items").alias("item"))
        .join(index, "item")
        .groupBy("items", "name", "learned")
        .agg(F.count("*").alias("found"), F.first("parts").alias("parts"), F.first("confidence").alias("confidence"), F.first("support").alias("support"))
        .filter("found = parts")
        .groupBy("items")
        .agg(F.max(F.struct("confidence", "parts", "support", "learned")).alias("best"))
    )
    # Stored, so that Spark may split the join where many pages share an address.
    matches = saved(items.join(matches, "items").select(F.col("tokens").alias("of"), "best"), "matches")
    return judged.join(matches, (F.col("tokens") == F.col("of")) & F.col("rule").isNull(), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", "best.learned", F.lit(otherwise)).alias("verdict"), F.col("best.confidence").alias("confidence")
    )
