"""Quality measures against plain Python, and the guarantee behind the cutoffs."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reviewscope.llm.quality import binomial_tail, choose_cutoffs, keep_good_documents, with_measures


def measures(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(covered), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_measures(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "é ü\né ü\n\n é ü\n", "x# *y\nx# *y", "a b c\x0bd\x1fe"]
    texts += ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#"]) for _ in range(rng.randint(1, 200))) for _ in range(60)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in with_measures(df).collect():
        q = r["__quality"]
        got = (q.words.n_words, q.words.word_chars, q.words.n_repeat_words, q.n_symbols, q.n_dup_lines)
        assert got == measures(texts[r.doc_id]), texts[r.doc_id]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 1000), (9, 1000), (0, 100_000), (900, 100_000), (1, 1)]
    df = spark.createDataFrame(cases, "k long, n long").withColumn("p", binomial_tail(F.col("k"), F.col("n"), 0.01))
    for k, n, p in df.collect():
        expected = 1.0 if k > n * 0.01 else math.fsum(
            math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.01) + (n - i) * math.log1p(-0.01)) for i in range(k + 1))
        assert math.isclose(p, expected, rel_tol=1e-6), (k, n)


def corpus(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(60)]
        junk = i % 10 == 0
        rows.append((i, "en", " ".join(w + "###" if junk else w for w in words), int(not junk)))
    rows += [(9001, "xx", "one two " * 2, 1), (9002, None, None, 1), (9003, "xx", rows[1][2], 1), (9003, "xx", rows[1][2], 1)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int").withColumn("stratum", F.lit("own"))
    return df.drop("quality"), df.select("doc_id", "quality")


def test_junk_goes_and_clean_documents_stay(spark):
    documents, labels = corpus(spark)
    kept = keep_good_documents(documents, labels)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert not [i for i in ids if i < 3000 and i % 10 == 0]
    assert sum(i < 3000 for i in ids) >= 2700 * 0.95
    assert ids.count(9003) == 2 and 9001 not in ids and 9002 not in ids
    assert keep_good_documents(documents.limit(0), labels).count() == 0
    assert keep_good_documents(documents, labels.limit(0)).count() == 3002


def test_too_few_labels_prove_nothing(spark):
    documents, labels = corpus(spark)
    assert choose_cutoffs(with_measures(documents), labels.where("doc_id < 200")).count() == 0
