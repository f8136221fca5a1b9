"""URL filter: site rules first, then the ratio of two character language models.

URLs that a rule allows or blocks train one variable-order Markov model each. A URL without a rule is judged by
the difference of its log-likelihoods under both, per character, against a limit calibrated on labelled URLs
that were held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.operators.lineage import cut_lineage

#: (verdict, host and path); a rule holds for its host and all subdomains, the longest one that fits wins.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Characters before each one that the models look at, and the weight of the next shorter context.
ORDER, BACKOFF = 4, 2.0
#: Characters that can be told apart; the rest count as one of them when nothing is known.
ALPHABET = 64
#: One labelled URL in so many calibrates the limit instead of training the models.
HELD_OUT = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """A struct (verdict, rule) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """For each character its context and itself; digits count as one character."""
    text = F.concat(F.lit("^" * ORDER), F.regexp_replace(F.concat(host, path), "[0-9]", "0"), F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(text) - ORDER), lambda i: F.substr(text, i, F.lit(ORDER + 1)))


def fit(counts: DataFrame) -> DataFrame:
    """(gram, ratio): log-probability of a gram's last character after the others, accepted minus rejected.

    `counts` has each gram of ORDER + 1 characters with its number in `allow` and in `block` URLs. Shorter contexts
    are sums over it. Each order is smoothed towards the next shorter one.
    """
    classes = ("allow", "block")
    model = None
    for size in range(1, ORDER + 2):
        cut = counts.groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(*(F.sum(c).alias(c) for c in classes))
        context = F.left("gram", F.lit(size - 1))
        totals = cut.groupBy(context.alias("context")).agg(*(F.sum(c).alias(f"all_{c}") for c in classes))
        cut = cut.withColumn("context", context).join(totals, "context")
        if model is None:
            lower = {c: F.lit(1.0 / ALPHABET) for c in classes}
        else:
            cut = cut.withColumn("shorter", F.right("gram", F.lit(size - 1))).join(model, "shorter")
            lower = {c: F.col(f"p_{c}") for c in classes}
        model = cut.select(F.col("gram").alias("shorter"), *(
            ((F.col(c) + BACKOFF * lower[c]) / (F.col(f"all_{c}") + BACKOFF)).alias(f"p_{c}") for c in classes))
    return model.select(F.col("shorter").alias("gram"), (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules=RULES) -> DataFrame:
    """One row per row of `pages`: key, host, path, rule (or null), score and verdict (allow or block).

    Equal URLs are scored once. A null URL, or one without ://, has an empty host and path and is judged by the
    models alone. Without labelled URLs of both kinds everything unknown is allowed.
    """
    own = pages.select(F.col(key).alias(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    own = own.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    distinct = own.groupBy("host", "path").agg(F.first("found.verdict").alias("label"))
    distinct = distinct.withColumn("held_out", F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0)
    grams = distinct.select("*", F.explode(_grams(F.col("host"), F.col("path"))).alias("gram"))
    trains = ~F.col("held_out")
    counts = grams.groupBy("gram").agg(*(
        F.count(F.when(trains & (F.col("label") == c), 1)).alias(c) for c in ("allow", "block")))
    wanted = grams.where(F.col("label").isNull() | F.col("held_out"))
    scores = cut_lineage(wanted.join(fit(cut_lineage(counts)), "gram").groupBy("host", "path", "label").agg(
        F.avg("ratio").alias("score")))
    middle = {r["label"]: r["middle"] for r in scores.where("label is not null").groupBy("label").agg(
        F.percentile_approx("score", 0.5).alias("middle")).collect()}
    limit = (middle["allow"] + middle["block"]) / 2 if len(middle) == 2 else float("-inf")
    judged = scores.where("label is null").select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "score",
        F.when(F.col("score") >= limit, "allow").otherwise("block").alias("by_model"))
    return own.join(judged, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left").select(
        key, "host", "path", F.col("found.rule").alias("rule"), "score",
        F.coalesce("found.verdict", "by_model").alias("verdict"))
