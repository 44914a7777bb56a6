"""Personal data: pattern matches against Python's regular expressions, and learned spans.

All addresses, numbers and credentials here are made up for the test.
"""

import random
import re

from pyspark.sql import functions as F

from reviewscope.llm.personal_data import estimate_reliability, redact, with_matches

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def expected(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_patterns_equal_plain_regular_expressions(spark):
    rng = random.Random(7)
    texts = [None, "", "a@b.c_d@e.f x@y", "é 1.2.3.4.5 256.1.1.1 010.0.0.255", "4111 1111-1111 1111 and 4111111111111112",
             "+1 (234) 555-0100, +44", "1" * 30_000, "a" * 30_000 + "@", "1 " * 20_000, "😀 a@b.cd"]
    texts += ["".join(rng.choice(["@", ".", "a", "_", "1", "4", "22", "+", " ", "-", "(", "é", "4111111111111111", "a@b.c"]) for _ in range(40)) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in with_matches(df).select("doc_id", "__base").collect():
        assert [tuple(s) for s in r["__base"]] == expected(texts[r.doc_id]), texts[r.doc_id][:80]


def test_secrets_are_learned_and_removed(spark):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        secret = "".join(rng.choice("0123456789abcdef") for _ in range(18))
        rows.append((i, f"word and password={secret} then" if i % 3 == 0 else f"see page {rng.randint(100000, 999999)} then", "k"))
    rows += [(900, None, None), (901, "", "k"), (902, "mail jo@example.com or +1 (234) 555-0100!", "k"), (902, "mail jo@example.com or +1 (234) 555-0100!", "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, kind string").withColumn("n_chars", F.length("text"))
    out = redact(df)
    assert out.schema == df.schema
    got = {r.doc_id: r.text for r in out.collect()}
    for i, text, _ in rows[:300]:
        assert got[i] == (re.sub("=[0-9a-f]+", "=<secret>", text) if i % 3 == 0 else text)
    assert got[900] is None and got[901] == "" and got[902] == "mail <email> or <phone>!"
    assert redact(df.limit(0)).count() == 0 and out.count() == len(rows)


def test_reliable_labelers_win():
    belief = estimate_reliability({"+++": 80, "++-": 10, "---": 800, "--+": 60, "0--": 50})
    assert belief["+++"] > 0.95 and belief["---"] < 0.01 and belief["--+"] < 0.5


def replaced(text):
    out, at = [], 0
    for kind, start, end in sorted(expected(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def test_texts_with_very_many_matches(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["a@b.cd", "1.2.3.4", "word", "+1 (234) 555-0100", "é"]) for _ in range(n)) for n in (255, 256, 257, 700, 20_000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in with_matches(df).select("doc_id", "__base").collect():
        assert [tuple(s) for s in r["__base"]] == expected(texts[r.doc_id])
    for r in redact(df).collect():
        assert r.text == replaced(texts[r.doc_id])
