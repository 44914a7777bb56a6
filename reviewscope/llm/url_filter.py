"""Allowing or blocking pages by URL: explicit rules first, a learned model for the rest.

The model is a logistic regression on character trigrams of host and path, hashed to a fixed number
of features and trained on a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.storage import saved
from reviewscope.sources.tables import read_table

FEATURES = 1 << 15
GRAM = 3
# The model is fitted to at most so many labelled URLs, chosen evenly by fingerprint.
MAX_LABELLED = 10_000


@dataclass(frozen=True)
class Rule:
    """``prefix`` is a host and the start of a path, such as ``example.com/en/``; it also holds for
    all subdomains of the host."""

    prefix: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.prefix.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


RULES = (Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"),
         Rule("net/es/", "block"), Rule("net/fr/", "block"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url, pattern = F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2)


def longest_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> tuple[Column, Column]:
    """The prefix and the verdict of the longest rule that fits; null if none does."""
    prefix, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        fits = rule.fits(host, path)
        prefix, verdict = F.when(fits, rule.prefix).otherwise(prefix), F.when(fits, rule.verdict).otherwise(verdict)
    return prefix, verdict


def with_features(urls: DataFrame) -> DataFrame:
    """Add the hashed trigrams of ``host`` and ``path`` as ``features``. Digits count as one letter,
    so that page numbers teach nothing."""
    whole = F.concat(F.lit("^"), "host", F.lit("|"), F.regexp_replace("path", "[0-9]+", "0"), F.lit("$$"))
    grams = F.transform(F.sequence(F.lit(1), F.length("__whole") - GRAM + 1), lambda i: F.substring(F.col("__whole"), i, F.lit(GRAM)))
    rows = urls.withColumn("__whole", whole).withColumn("__grams", grams)
    hashed = HashingTF(inputCol="__grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashed.transform(rows).drop("__whole", "__grams")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel | str:
    """Fit to (host, path, verdict). With labels of one kind only that kind is the answer for every
    URL, without any it is ``allow``."""
    sample = saved(labelled.select("host", "path", "verdict").distinct()
                   .orderBy(F.xxhash64("host", "path"), "verdict").limit(MAX_LABELLED), "labelled-urls")
    kinds = [r.verdict for r in sample.select("verdict").distinct().collect()]
    if len(kinds) < 2:
        return kinds[0] if kinds else "allow"
    rows = with_features(sample).select("features", (F.col("verdict") == "block").cast("double").alias("label"))
    return LogisticRegression(maxIter=50, regParam=0.001).fit(rows)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    ``labelled`` holds url and verdict (``allow`` or ``block``). Null URLs and URLs without ``://``
    have an empty host and path and are judged by the model. Repeated rows get equal verdicts.
    """
    host, path = url_parts(F.col("url"))
    known = labelled.select("url", "verdict").select(host.alias("host"), path.alias("path"), "verdict").where("verdict is not null")
    model = train_url_model(known)
    rule, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"rule": rule, "given": verdict})
    if isinstance(model, str):
        learned = F.lit(model)
    else:
        urls = model.transform(with_features(urls))
        learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return urls.select("page_id", "host", "path", "rule", F.coalesce("given", learned).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed; URLs that a rule decides are the labelled examples."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    host, path = url_parts(F.col("url"))
    labelled = pages.select("url", longest_rule(RULES, host, path)[1].alias("verdict")).where("verdict is not null")
    return judge_urls(pages, labelled)
