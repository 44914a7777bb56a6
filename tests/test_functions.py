"""Column helpers against plain-Python versions on generated values."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewscope.functions.numbers import strict_int, utility
from reviewscope.functions.text import qualifying_words

FIELD_CHARS = st.sampled_from(list("0123456789-+ .x\n\t") + ["٣", "１", "2147483648", "9223372036854775808"])


def python_int(text, bits):
    if text is None:
        return None
    body = text[1:] if text.startswith("-") else text
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    value = int(text)
    return value if -(1 << (bits - 1)) <= value < (1 << (bits - 1)) else None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(FIELD_CHARS, max_size=6).map("".join)), min_size=1, max_size=40))
def test_strict_int(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(strict_int("v", "int").alias("i"), strict_int("v", "bigint").alias("l")).collect()
    assert [(r.i, r.l) for r in got] == [(python_int(v, 32), python_int(v, 64)) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 20)), st.one_of(st.none(), st.integers(-3, 20))),
                min_size=1, max_size=40))
def test_utility(spark, votes):
    df = spark.createDataFrame(votes, "num int, den int")
    got = [r[0] for r in df.select(utility("num", "den")).collect()]
    expected = [0.0 if den in (None, 0) else (None if num is None else num / den) for num, den in votes]
    assert got == expected


WORD_CHARS = st.sampled_from(list("ab é.,!") + ["\t", "\n", " ", " ", "　", "\x1c", "\x85",
                                               "​", "é", "👍", "ﬁ"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(WORD_CHARS, max_size=30).map("".join)), min_size=1, max_size=30))
def test_words_split_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [list(r[0]) for r in df.select(qualifying_words("t")).collect()]
    expected = [[w for w in (t or "").split() if len(w) >= 4] for t in texts]
    assert got == expected
