"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Every rule rejects documents whose signal lies above a cutoff. Labelled good documents say how
often that would be wrong: a cutoff may be used only if an exact binomial test shows, per
stratum (language), that the rule rejects at most its share of ``max_false_rejection``. The
allowance is split over the rules, the error probability ``risk`` over all rules and strata
(Bonferroni); within one rule and stratum, cutoffs are tested from the loosest on and testing
stops at the first failure, which needs no further correction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.llm.columns import let, whole_text
from reviewscope.llm.storage import saved
from reviewscope.operators.ordering import broadcast_if_small
from reviewscope.sources.tables import read_table

MAX_FALSE_REJECTION = 0.05
RISK = 0.05
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SPACE = r"[\x20\x09-\x0D]"
# Cutoffs tried by each rule, loosest first.
CUTOFFS = {
    "symbols": [1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05, 0.03, 0.02],
    "repeats": [0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2],
    "duplicate_lines": [0.5, 0.35, 0.25, 0.15, 0.1, 0.06, 0.04, 0.025],
    "shouting": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "word_length": [40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0],
}


def _repeat_words(words: Column) -> Column:
    """Words that lie in 3-word windows found twice or more among ``words``."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def repeated(ordered: Column) -> Column:
        found = F.filter(ordered, lambda w, k: (F.get(ordered, k - 1)["hash"] == w["hash"]) | (F.get(ordered, k + 1)["hash"] == w["hash"]))
        return F.sort_array(F.transform(found, lambda w: w["at"]))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda a, at: F.struct(
            (a["total"] + at + 3 - F.greatest(at, a["end"])).alias("total"), (at + 3).alias("end")), lambda a: a["total"])

    return F.when(F.size(words) < 3, 0).otherwise(let(let(F.sort_array(windows), repeated), covered))


def _measures(text: Column) -> Column:
    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _repeat_words(words).cast("long").alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        let(F.filter(F.split(text, _SPACE + "+"), lambda w: w != ""), of_words).alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[A-Z!]+", ""))).cast("long").alias("n_shouted"))


def with_measures(documents: DataFrame) -> DataFrame:
    """Add the struct ``__quality`` of counts the rules need; a null text has no words."""
    return documents.withColumn("__quality", let(whole_text(), _measures))


def _signals(q: Column) -> dict[str, Column]:
    words, chars = F.greatest(q["words"]["n_words"], F.lit(1)), F.greatest(q["words"]["word_chars"], F.lit(1))
    return {"symbols": q["n_symbols"] / chars, "repeats": q["words"]["n_repeat_words"] / words,
            "duplicate_lines": q["n_dup_lines"] / words, "shouting": q["n_shouted"] / chars, "word_length": chars / words}


def _base_failed(q: Column) -> Column:
    words = q["words"]["n_words"]
    return (words < MIN_WORDS) | (100 * q["words"]["n_repeat_words"] > MAX_REPEAT_PERCENT * words)


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, shifted by ten so that it is exact to about 15 digits."""
    x = n.cast("double") + 1
    y = x + 10
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum((F.log(x + i) for i in range(1, 10)), F.log(x))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p); 1 where k is above the mean, which no test needs.

    Terms are added from k downwards. They fall at least as fast as a normal density, so those
    left out after 40 standard deviations are below double precision.
    """
    log_term = (_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    steps = F.least(k, (40 * F.sqrt(n * p) + 100).cast("long"))
    terms = F.aggregate(
        F.when(steps > 0, F.sequence(F.lit(0).cast("long"), steps - 1)).otherwise(F.array().cast("array<bigint>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda a, i: let(a["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p),
                         lambda t: F.struct(t.alias("term"), (a["total"] + t).alias("total"))),
        lambda a: a["total"])
    return F.when(k > n * p, 1.0).otherwise(F.exp(log_term) * terms)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                   risk: float = RISK) -> DataFrame:
    """(stratum, cutoffs): per language, the strictest proven cutoff of every rule that has one.

    ``measured`` comes from ``with_measures``; ``labels`` has doc_id and quality (1: good). A
    document counts as good if all its labels say so. Only documents that pass the base limits
    count, since the rules judge no others.
    """
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    q = F.col("__quality")
    signals = F.array(*[F.struct(F.lit(rule).alias("rule"), signal.alias("value"), F.array(*map(F.lit, CUTOFFS[rule])).alias("tried"))
                        for rule, signal in _signals(q).items()])
    held = (measured.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), "__quality").where(~_base_failed(q))
            .join(good, "doc_id", "left_semi").select("stratum", F.explode(signals).alias("s")))
    # How many of a rule's cutoffs would reject the document; counts are combined before the shuffle.
    hit = held.groupBy("stratum", F.col("s.rule").alias("rule"), F.col("s.tried").alias("tried"),
                       F.size(F.filter("s.tried", lambda c: F.col("s.value") > c)).alias("hits")).count()
    per_rule = hit.groupBy("stratum", "rule", "tried").agg(
        F.sum("count").alias("n"), F.collect_list(F.struct("hits", "count")).alias("by_hits"))
    tests = measured.select(F.coalesce("lang", F.lit(""))).distinct().count() * len(CUTOFFS)
    tried = (per_rule.select("stratum", "rule", "n", "by_hits", F.size("tried").alias("tried"), F.posexplode("tried").alias("at", "cutoff"))
             # Cutoffs run from loose to strict: one that rejects takes all stricter ones along.
             .withColumn("wrong", F.aggregate("by_hits", F.lit(0).cast("long"), lambda a, b: a + F.when(
                 b["hits"] >= F.col("tried") - F.col("at"), b["count"]).otherwise(0))))
    passed = binomial_tail(F.col("wrong"), F.col("n"), max_false_rejection / len(CUTOFFS)) * tests <= risk
    so_far = Window.partitionBy("stratum", "rule").orderBy("at")
    return (tried.withColumn("proven", F.min(passed.cast("int")).over(so_far)).where("proven = 1")
            .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))


def _with_cutoffs(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``__cutoffs``, the proven ones of the row's language."""
    known = broadcast_if_small(saved(cutoffs, "quality-cutoffs").select(F.col("stratum").alias("__stratum"), F.col("cutoffs").alias("__cutoffs")), 10_000)
    return rows.join(known, F.coalesce("lang", F.lit("")) == F.col("__stratum"), "left").drop("__stratum")


def _passes(q: Column) -> Column:
    """Whether measures pass the base limits and every rule in ``__cutoffs``."""
    rejected = F.lit(False)
    for rule, signal in _signals(q).items():
        rejected = rejected | F.coalesce(signal > F.col("__cutoffs")[rule], F.lit(False))
    return ~_base_failed(q) & ~rejected


def with_verdict(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``__base_failed`` and ``__kept`` to the result of ``with_measures``."""
    q = F.col("__quality")
    return _with_cutoffs(measured, cutoffs).withColumn("__base_failed", _base_failed(q)).withColumn("__kept", _passes(q)).drop("__cutoffs")


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base limits and every proven rule, with their own columns.

    Texts that are null, empty or shorter than 50 words fail. Languages without enough labelled
    documents to prove a cutoff are judged by the base limits alone. An empty table stays empty.
    """
    measured = saved(with_measures(documents.select("doc_id", "lang", "text")).drop("text"), "quality-measures")
    # ``let`` keeps Spark from copying the formula of the measures to every place that uses one.
    passes = let(let(whole_text(), _measures), _passes)
    return _with_cutoffs(documents, choose_cutoffs(measured, labels)).where(passes).select(*documents.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is good enough to keep."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = saved(with_measures(documents).drop("text"), "quality-measures")
    judged = with_verdict(measured, choose_cutoffs(measured, read_table(spark, data_dir, "labels")))
    q = F.col("__quality")
    return judged.select("doc_id", q["words"]["n_words"].alias("n_words"), q["words"]["word_chars"].alias("word_chars"),
                         q["n_symbols"].alias("n_symbols"), q["n_dup_lines"].alias("n_dup_lines"),
                         q["words"]["n_repeat_words"].alias("n_repeat_words"),
                         F.col("__base_failed").alias("base_failed"), F.col("__kept").alias("kept"))
