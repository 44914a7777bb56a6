"""Finding personal data: fixed patterns, and further spans learned from weak labels.

The patterns for e-mail addresses, IP addresses, payment cards and phone numbers always count.
Other strings that hold a digit are candidates. Four labelers vote on each: one by its shape,
one by lists of known strings, one by the word just before it, one by its mix of characters. Expectation
maximisation over the observed vote patterns estimates how reliable each labeler is, and with
that how likely each pattern marks a secret. These likelihoods are the training labels of the
final classifier, a naive Bayes model over the candidate's own features.

All work on texts is done by Spark expressions. Only counts per vote pattern and per combination
of features reach the driver; there are a few hundred of them whatever the size of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.columns import let, parts, whole_text
from reviewscope.llm.storage import saved
from reviewscope.sources.tables import read_table

_LOCAL = "A-Za-z0-9._%+-"
# Possessive repeats and look-behinds keep the matches of the plain patterns, in linear time and
# without deep recursion on long runs of letters or digits.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[0-9]|[\x20-][0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_CANDIDATE = r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{6,}+"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT_CHARS = 24
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"

# Strings known as passwords that many people use, and names of formats and versions that only look like secrets.
KNOWN_SECRETS = ["password1", "password123", "passw0rd", "admin123", "qwerty123", "letmein1", "welcome1", "iloveyou1", "abc123", "123456789"]
KNOWN_PLAIN = ["sha256", "sha512", "base64", "utf8mb4", "python3", "windows10", "windows11", "covid19", "web2py", "log4j2"]
# Words that announce a secret or an identifier, and words that announce a plain number.
SECRET_WORDS = ["password", "passwd", "pwd", "token", "secret", "key", "apikey", "credential", "auth", "ssn", "passport", "iban", "account"]
PLAIN_WORDS = ["page", "chapter", "figure", "table", "section", "version", "year", "item", "part", "line"]
MIN_PROBABILITY = 0.9
ROUNDS = 100


def _luhn(value: Column) -> Column:
    def checks(digits: Column) -> Column:
        def share(i: Column) -> Column:
            digit = F.substring(digits, -i, F.lit(1)).cast("int")
            return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), share), F.lit(0), lambda a, d: a + d)
        return F.length(digits).between(16, 19) & (total % 10 == 0)
    return let(F.regexp_replace(value, "[^0-9]", ""), checks)


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": _luhn,
    "phone": lambda v: F.length(F.regexp_replace(v, "[^0-9]", "")).between(8, 15),
}


def _found(text: Column, pattern: str, before: int = 0) -> Column:
    """Start, end, value and the ``before`` characters ahead of each match, from left to right."""
    def located(values: Column) -> Column:
        pieces = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(values)), values, lambda gap, value: F.struct(
            F.length(gap).alias("gap"), value.alias("value"), (F.right(gap, F.lit(before)) if before else F.lit("")).alias("before")))
        return F.when(F.size(values) > 0, let(let(pieces, parts), _placed))
    return F.coalesce(let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located), F.array().cast(_SPANS))


def _placed(pieces: Column) -> Column:
    """Matches with their places, from parts of (gap, value, before): characters between matches, and matches."""
    def match(a: Column, p: Column) -> Column:
        start = a["at"] + p["gap"]
        return let(F.struct(start.alias("start"), (start + F.length(p["value"])).alias("end"), p["value"].alias("value"), p["before"].alias("before")),
                   lambda m: F.struct(m["end"].alias("at"), F.array_append(a["spans"], m).alias("spans")))

    def part(a: Column, p: Column) -> Column:
        found = F.aggregate(p, F.struct(a["at"].alias("at"), F.array().cast(_SPANS).alias("spans")), match)
        return let(found, lambda f: F.struct(f["at"].alias("at"), F.array_append(a["lists"], f["spans"]).alias("lists")))
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("lists")), part, lambda a: F.flatten(a["lists"]))


def _valid_spans(kind: str, found: Column) -> Column:
    return F.transform(F.filter(found, lambda m: _VALID[kind](m["value"])),
                       lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def with_matches(documents: DataFrame) -> DataFrame:
    """Add ``__base`` (kind, start, end of every valid pattern match, by kind and start) and
    ``__candidates`` (start, end, votes, features of other strings holding digits)."""
    text = whole_text()
    kinds = [_valid_spans(kind, _found(text, pattern)) for kind, pattern in PATTERNS.items()]
    out = documents.withColumn("__base", F.concat(*kinds))
    return out.withColumn("__candidates", F.transform(_found(text, _CANDIDATE, CONTEXT_CHARS), lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), _votes(c).alias("votes"), _features(c).alias("features"))))


def _switches(value: Column) -> Column:
    """How often letters and digits alternate."""
    return F.length(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[A-Za-z_]+", "a"), "^.", ""))


def _votes(c: Column) -> Column:
    value, before = c["value"], F.lower(c["before"])
    word = F.regexp_extract(before, r"([a-z]+)[^a-z0-9]*$", 1)
    shape = F.when(value.rlike(r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{20,}|[0-9a-f]{16,})$"), "+").when(value.rlike(r"^[0-9]{1,8}$"), "-").otherwise("0")
    listed = F.when(F.lower(value).isin(KNOWN_SECRETS), "+").when(F.lower(value).isin(KNOWN_PLAIN), "-").otherwise("0")
    context = F.when(word.isin(SECRET_WORDS), "+").when(word.isin(PLAIN_WORDS), "-").otherwise("0")
    mixed = F.when((F.length(value) >= 12) & (_switches(value) >= 2), "+").when(F.length(value) < 10, "-").otherwise("0")
    return F.concat(shape, listed, context, mixed)


def _features(c: Column) -> Column:
    value = c["value"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return F.concat_ws("|", F.least(F.floor(F.length(value) / 4), F.lit(8)).cast("string"),
                       F.floor(digits * 4 / F.length(value)).cast("string"),
                       F.least(_switches(value), F.lit(5)).cast("string"),
                       F.when(value.rlike("[a-z]") & value.rlike("[A-Z]"), "both").when(value.rlike("[A-Z]"), "upper").otherwise("lower"),
                       F.when(c["before"].rlike(r"[=:][\x20\"']*$"), "set").otherwise("free"))


def estimate_reliability(patterns: dict[str, int], rounds: int = ROUNDS) -> dict[str, float]:
    """Probability that each vote pattern marks a secret, by expectation maximisation.

    Labelers are taken as independent given the truth. The start trusts every labeler a little,
    which also fixes which of the two classes is called secret.
    """
    if not patterns:
        return {}
    labelers = range(len(next(iter(patterns))))
    prior = 0.5
    chance = {True: [{"+": 0.6, "0": 0.3, "-": 0.1} for _ in labelers], False: [{"+": 0.1, "0": 0.3, "-": 0.6} for _ in labelers]}
    belief = {}
    for _ in range(rounds):
        for votes in patterns:
            yes = prior * math.prod(chance[True][i][votes[i]] for i in labelers)
            no = (1 - prior) * math.prod(chance[False][i][votes[i]] for i in labelers)
            belief[votes] = yes / (yes + no)
        total = sum(patterns.values())
        prior = min(max(sum(n * belief[v] for v, n in patterns.items()) / total, 1e-6), 1 - 1e-6)
        for truth in (True, False):
            weight = {v: n * (belief[v] if truth else 1 - belief[v]) for v, n in patterns.items()}
            for i in labelers:
                chance[truth][i] = {vote: (sum(w for v, w in weight.items() if v[i] == vote) + 1) / (sum(weight.values()) + 3) for vote in "+0-"}
    return belief


@dataclass(frozen=True)
class SpanClassifier:
    """Naive Bayes log-odds: of a secret as such, and of each value of each feature."""

    prior: float
    odds: tuple[dict[str, float], ...]

    def accepts(self, features: Column) -> Column:
        score = F.lit(self.prior)
        for i, odds in enumerate(self.odds):
            if odds:
                table = F.create_map(*[F.lit(x) for pair in odds.items() for x in pair])
                score = score + F.coalesce(table[F.get(F.split(features, r"\|"), F.lit(i))], F.lit(0.0))
        return score > math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))


def train_classifier(matched: DataFrame) -> SpanClassifier:
    """Fit the classifier to all candidates of ``with_matches``. Without candidates it accepts none."""
    counts = (matched.select(F.explode("__candidates").alias("c")).groupBy("c.votes", "c.features").count().collect())
    patterns: dict[str, int] = {}
    for row in counts:
        patterns[row["votes"]] = patterns.get(row["votes"], 0) + row["count"]
    belief = estimate_reliability(patterns)
    yes = sum(r["count"] * belief[r["votes"]] for r in counts)
    no = sum(r["count"] for r in counts) - yes
    odds: list[dict[str, list[float]]] = [{} for _ in range(5)]
    for row in counts:
        for table, value in zip(odds, row["features"].split("|")):
            pair = table.setdefault(value, [0.0, 0.0])
            pair[0] += row["count"] * belief[row["votes"]]
            pair[1] += row["count"] * (1 - belief[row["votes"]])
    return SpanClassifier(math.log((yes + 0.01) / (no + 1)), tuple(
        {v: math.log((a + 0.5) / (yes + 1)) - math.log((b + 0.5) / (no + 1)) for v, (a, b) in table.items()} for table in odds))


def _all_spans(classifier: SpanClassifier) -> Column:
    """Base spans, then the accepted candidates that overlap none of them."""
    def clear(c: Column) -> Column:
        return ~F.exists("__base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    added = F.filter("__candidates", lambda c: classifier.accepts(c["features"]) & clear(c))
    return F.concat("__base", F.transform(added, lambda c: F.struct(F.lit("secret").alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(documents: DataFrame) -> DataFrame:
    """Replace every found span by its kind in angle brackets, such as ``<email>``.

    All rows and columns stay, ``n_chars`` follows the new text if there is one. Where spans
    overlap, the one that starts first (then the longer) names the whole stretch. Null texts stay null.
    """
    found = with_matches(documents)
    spans = F.sort_array(F.transform(_all_spans(train_classifier(found)), lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def rebuilt(ordered: Column) -> Column:
        def start(at: Column) -> Column:
            return F.struct(at.alias("at"), F.array().cast("array<string>").alias("pieces"))

        def part(a: Column, spans: Column) -> Column:
            def replaced(section: Column) -> Column:  # the text from the last part's end to this one's
                def step(b: Column, s: Column) -> Column:
                    piece = F.concat(F.substring(section, b["at"] - a["at"] + 1, s["start"] - b["at"]), F.lit("<"), s["kind"], F.lit(">"))
                    return F.struct(F.greatest(b["at"], -s["back"]).alias("at"),
                                    F.when(s["start"] < b["at"], b["pieces"]).otherwise(F.array_append(b["pieces"], piece)).alias("pieces"))
                return F.aggregate(spans, start(a["at"]), step)
            length = F.array_max(F.transform(spans, lambda s: -s["back"])) - a["at"]
            return let(let(F.substring(F.col("text"), a["at"] + 1, length), replaced), lambda b: F.struct(
                b["at"].alias("at"), F.array_append(a["pieces"], F.array_join(b["pieces"], "")).alias("pieces")))
        return F.aggregate(parts(ordered), start(F.lit(0)), part, lambda a: F.concat(
            F.array_join(a["pieces"], ""), F.substring(F.col("text"), a["at"] + 1, F.length("text"))))

    changed = found.withColumn("text", F.when(F.size(spans) > 0, let(spans, rebuilt)).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(documents.schema["n_chars"].dataType))
    return changed.select(*documents.columns)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, cards, phone numbers and secrets."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = saved(with_matches(documents).drop("text"), "personal-data")
    kinds = F.transform("__base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(kinds, lambda k: k == F.lit(kind)), False)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("__base")), 256).alias("base_sha256"),
                        _written(_all_spans(train_classifier(found))).alias("spans"))
