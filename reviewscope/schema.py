"""The typed review record and the narrow layouts of the three per-job extracts."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten review fields in export order, with their typed columns.
REVIEW_FIELDS = [
    ("Id", "id", T.LongType()),
    ("ProductId", "product_id", T.StringType()),
    ("UserId", "user_id", T.StringType()),
    ("ProfileName", "profile_name", T.StringType()),
    ("HelpfulnessNumerator", "helpful_num", T.IntegerType()),
    ("HelpfulnessDenominator", "helpful_den", T.IntegerType()),
    ("Score", "score", T.IntegerType()),
    ("Time", "time", T.LongType()),
    ("Summary", "summary", T.StringType()),
    ("Text", "text", T.StringType()),
]

REVIEW_COLUMNS = [name for _, name, _ in REVIEW_FIELDS]
EXPORT_HEADER_NAMES = [header for header, _, _ in REVIEW_FIELDS]
EXPORT_HEADER = ",".join(EXPORT_HEADER_NAMES)

REVIEW_SCHEMA = T.StructType([T.StructField(name, dtype, True) for _, name, dtype in REVIEW_FIELDS])

# Per-job extract layouts: (column, type) in file order.
WORD_EXTRACT = [("year", T.IntegerType()), ("product_id", T.StringType()), ("text", T.StringType())]
VOTE_EXTRACT = [("user_id", T.StringType()), ("helpful_num", T.IntegerType()),
                ("helpful_den", T.IntegerType())]
SCORE_EXTRACT = [("product_id", T.StringType()), ("user_id", T.StringType()), ("score", T.IntegerType())]

# Header line of the helpfulness extract (tab-separated).
VOTE_EXTRACT_HEADER = "UserId\tHelpfulnessNumerator\tHelpfulnessDenominator"

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])


def extract_schema(layout):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in layout])
