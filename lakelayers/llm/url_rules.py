"""URL filter: given rules by host and path, and rules mined from the URLs that these judge."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host, path, verdict): holds for the host and its subdomains where the URL's path starts so.
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
# A mined rule needs this share of the judged URLs, and this share of those with its tokens.
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.005, 0.8
DEFAULT_VERDICT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column | str) -> Column:
    """What follows the first :// up to a slash, question mark or hash, A-Z as a-z; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _given(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest given rule that fits, and its verdict; else null."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _site_tokens() -> Column:
    """What a URL tells about its site and kind of page: a few typed tokens, however long it is."""
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    token = lambda kind, value: F.when(value != "", F.concat(F.lit(kind + "="), value))
    return F.array_compact(F.array(
        token("domain", F.element_at(labels, -1)),
        token("site", F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2))),
        token("host", F.col("host")),
        token("section", _numbered(F.coalesce(F.get(parts, F.lit(1)), F.lit("")))),
        token("type", F.regexp_extract("path", r"\.([A-Za-z]{1,5})$", 1))))


def _numbered(part: Column) -> Column:
    """All numbers count as one."""
    return F.regexp_replace(part, "[0-9]+", "0")


def _detail_tokens(url: Column | str) -> Column:
    """Every further segment of the path, and the name of every parameter."""
    parts = F.transform(F.slice(F.split("path", "/"), 3, 1 << 30), lambda x: F.concat(F.lit("part="), _numbered(x)))
    query = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1), "&")
    names = F.transform(query, lambda x: F.concat(F.lit("query="), F.substring_index(x, "=", 1)))
    return F.array_distinct(F.filter(F.concat(parts, names), lambda x: ~x.isin("part=", "query=")))


def _mined(transactions: DataFrame, least_support: float) -> DataFrame:
    """(needs, says, confidence, n): token combinations that nearly always go with one verdict, and how many URLs have them."""
    model = FPGrowth(itemsCol="items", minSupport=min(least_support, 1.0), minConfidence=LEAST_CONFIDENCE).fit(transactions)
    verdict = F.col("consequent")[0]
    rules = model.associationRules.where(F.startswith(verdict, F.lit("verdict=")))
    return rules.select(F.array_sort("antecedent").alias("needs"), F.substring(verdict, 9, 99).alias("says"), "confidence", "support")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """pages (page_id, url) with host, path, rule and verdict; these replace columns of the same names.

    rule is the longest given rule that fits, and its verdict holds. Where none fits, rule is null
    and mined rules decide: combinations of tokens that nearly always go with one verdict among the
    URLs that given rules judge. Tokens are the parts of the host, the file type, all segments of the path and the names of
    all parameters; a combination has at most one segment after the first, or parameter, so that long URLs don't make endless ones.
    The most certain rule that the URL has all tokens of wins (ties:
    the commoner, then longer one, then block); without any, the URL is allowed. A null URL, or one
    without ://, has an empty host and path. rules must be a short list; mined ones may be many, and are
    found by their rarest token.
    """
    rule, verdict = _given(rules)
    urls = pages.withColumn("host", host_of("url")).withColumn("path", path_of("url")).withColumn("rule", rule).withColumn("_given", verdict)

    judged = urls.where("_given is not null").select(
        F.array_append(_site_tokens(), F.concat(F.lit("verdict="), F.col("_given"))).alias("items"), _detail_tokens("url").alias("details"))
    details = judged.select("items", F.explode("details").alias("detail")).select(F.array_append("items", F.col("detail")).alias("items"))
    n_judged, n_details = (df.count() for df in (judged, details))
    # The same number of URLs is asked for, though one may have several details.
    with_detail = _mined(details, LEAST_SUPPORT * n_judged / max(n_details, 1)).where(F.exists("needs", lambda x: F.startswith(x, F.lit("part=")) | F.startswith(x, F.lit("query="))))
    found = (_mined(judged.select("items"), LEAST_SUPPORT).withColumn("n", F.col("support") * n_judged)
             .unionByName(with_detail.withColumn("n", F.col("support") * n_details)).drop("support"))
    common = found.select(F.explode("needs").alias("token")).groupBy("token").agg(F.count("*").alias("uses"))
    index = (found.select("*", F.explode("needs").alias("token")).join(common, "token")
             .groupBy("needs", "says", "confidence", "n").agg(F.min(F.struct("uses", "token"))["token"].alias("token")))
    # One copy of each combination of tokens that no given rule judges, however many URLs have it.
    unjudged = urls.where("_given is null").withColumn("_tokens", F.array_sort(F.concat(_site_tokens(), _detail_tokens("url"))))
    best = (unjudged.select("_tokens").distinct().select("_tokens", F.explode("_tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("needs", "_tokens")) == 0)
            .groupBy("_tokens").agg(F.max(F.struct("confidence", F.round("n").alias("n"), F.size("needs").alias("size"), "says"))["says"].alias("_mined")))
    return (unjudged.join(best, "_tokens", "left").withColumn("verdict", F.coalesce("_mined", F.lit(DEFAULT_VERDICT))).drop("_tokens", "_given", "_mined")
            .unionByName(urls.where("_given is not null").withColumn("verdict", F.col("_given")).drop("_given")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict")
