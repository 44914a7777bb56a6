"""Parsing review exports delivered as line tables: (file_name, line_no, line).

The exports are comma-separated files with a header line naming the ten review fields. A field
wrapped in double quotes may hold commas, doubled quotes (one literal quote) and line breaks, so
one record can continue over several physical lines. Quoting follows the common reading of CSV
used by Python's ``csv`` module: a quote opens a quoted field only at the start of a field;
after a closing quote, any further characters up to the next comma are kept literally.

Where a record ends depends on the quoting state carried over from every earlier line of its
file. That state is computed without sending a whole file to one task: each line is reduced to
the function "state at line start -> state at line end" (one of four: keep, flip, always open,
always closed), lines are grouped into fixed-size blocks, the functions are composed inside each
block with window functions, the block summaries (one row per block) are composed per file, and
the result is joined back; finally the lines of each record are grouped and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.numbers import empty_to_null, strict_int
from reviewscope.operators.ordering import broadcast_if_small
from reviewscope.schema import EXPORT_HEADER_NAMES, REVIEW_FIELDS

BOM = "﻿"
# Lines per block of the two-level quoting scan.
DEFAULT_BLOCK_LINES = 1 << 16
# Above this many export files (about 12 MB of header lines) the per-file header table is joined
# by shuffle, not broadcast.
MAX_BROADCAST_FILES = 100_000

# CSV grammar pieces (Java regex). A quoted field's content: characters other than a quote, or a
# doubled quote; possessive, so a lone quote always ends it. Written as runs of non-quotes
# separated by doubled quotes, so matching loops once per doubled quote, not once per character.
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
# A complete field: quoted (then, after the closing quote, literal characters up to the next
# comma), unquoted (quotes inside are literal), or empty.
_FIELD_DONE = rf'"{_QUOTED_BODY}"[^,]*|[^,"][^,]*|'
# One field as found in a record: like a complete field, but a quoted field may run to the end.
_FIELD_ANY = rf'"{_QUOTED_BODY}(?:"[^,]*)?|[^,"][^,]*|'
# A line that starts outside any field leaves a quoted field open at its end. Fields repeat
# possessively: what a field is never depends on later ones, and the match then loops instead of
# recursing once per comma.
_OPENS_FROM_CLOSED = rf'\A(?:(?:{_FIELD_DONE}),)*+"{_QUOTED_BODY}\z'
# A line that starts inside a quoted field leaves one open at its end: either it never closes the
# field, or it closes it and later opens another that stays open.
_OPENS_FROM_OPEN = rf'\A{_QUOTED_BODY}(?:"[^,]*,(?:(?:{_FIELD_DONE}),)*+"{_QUOTED_BODY})?\z'


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return per line and a byte-order mark at the start of line 1."""
    no_cr = F.regexp_replace("line", r"\r\z", "")
    line = F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, rf"\A{BOM}", "")).otherwise(no_cr)
    return lines.select("file_name", "line_no", line.alias("line"))


def csv_fields(record: Column | str) -> Column:
    """Split one CSV record into its field values (array of strings, quotes resolved).

    A quoted field's doubled quotes become one quote; characters after its closing quote are
    appended literally; an unclosed quoted field runs to the end of the record.
    """
    record = F.col(record) if isinstance(record, str) else record
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f"(?s),({_FIELD_ANY})"), 1)

    def value(f: Column) -> Column:
        body = F.regexp_extract(f, rf'(?s)\A"({_QUOTED_BODY})', 1)
        tail = F.regexp_extract(f, rf'(?s)\A"{_QUOTED_BODY}"(.*)\z', 1)
        return F.when(f.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(f)

    return F.transform(raw, value)


def _file_headers(lines: DataFrame) -> DataFrame:
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("__header"))
    return broadcast_if_small(headers, MAX_BROADCAST_FILES)


def _compose(is_const: Column, const_val: Column, flip: Column, window: Window, start: Column) -> Column:
    """State before the current row, composing the per-row functions of all earlier rows in
    ``window`` (ordered), beginning from ``start``.

    The last constant function fixes the state; flips after it toggle it. ``flip_cum`` must be
    the inclusive running count of flips, available as column ``__flip_cum``.
    """
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    k_val = F.last(F.when(is_const, const_val), ignorenulls=True).over(before)
    k_cum = F.last(F.when(is_const, F.col("__flip_cum")), ignorenulls=True).over(before)
    prev_cum = F.col("__flip_cum") - flip.cast("long")
    from_const = k_val != ((prev_cum - k_cum) % 2 == 1)
    from_start = start != (prev_cum % 2 == 1)
    return F.when(k_val.isNull(), from_start).otherwise(from_const)


def _block_summaries(base: DataFrame) -> DataFrame:
    """One row per block of lines: the quoting state at the block's start (``__S``) and the
    first line of the record open at that point (``__carry``), composed over earlier blocks.

    Each block is folded in line order over small (line_no, flags) structs, at most
    ``block_lines`` of them, giving its end state and last record start for either start state;
    the blocks of a file are then composed with window functions (one row per block).
    """
    items = F.array_sort(F.collect_list(F.struct("line_no", "__f0", "__f1", "__skip")))
    start = F.struct(F.lit(False).alias("s0"), F.lit(True).alias("s1"),
                     F.lit(None).cast("long").alias("l0"), F.lit(None).cast("long").alias("l1"))

    def step(acc, x):
        return F.struct(
            F.when(acc["s0"], x["__f1"]).otherwise(x["__f0"]).alias("s0"),
            F.when(acc["s1"], x["__f1"]).otherwise(x["__f0"]).alias("s1"),
            F.when(~acc["s0"] & ~x["__skip"], x["line_no"]).otherwise(acc["l0"]).alias("l0"),
            F.when(~acc["s1"] & ~x["__skip"], x["line_no"]).otherwise(acc["l1"]).alias("l1"))

    folded = (base.select("file_name", "__blk", "line_no", "__f0", "__f1", "__skip")
              .groupBy("file_name", "__blk").agg(F.aggregate(items, start, step).alias("__end")))
    per_file = Window.partitionBy("file_name").orderBy("__blk")
    b_const = F.col("__end.s0") == F.col("__end.s1")
    b_flip = F.col("__end.s0") & ~F.col("__end.s1")
    blocks = folded.withColumn("__flip_cum", F.sum(b_flip.cast("long")).over(
        per_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocks = blocks.withColumn("__S", _compose(b_const, F.col("__end.s0"), b_flip, per_file, F.lit(False)))
    effective_start = F.when(F.col("__S"), F.col("__end.l1")).otherwise(F.col("__end.l0"))
    return blocks.select(
        "file_name", "__blk", "__S",
        F.last(effective_start, ignorenulls=True).over(per_file.rowsBetween(Window.unboundedPreceding, -1))
        .alias("__carry"))


def assemble_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Group cleaned export lines into CSV records.

    Returns (file_name, line_no, record, header): one row per record, ``line_no`` being its first
    line. Line 1 of each file is the header; later lines equal to it and empty lines are skipped
    when they stand outside a quoted field. Lines of a multi-line record are joined by a line
    feed.

    The line text is shuffled twice: once by (file, block) for the in-block window functions and
    once by record for joining a record's lines; the block summaries travel as small structs.
    """
    opens_closed = F.col("line").rlike(_OPENS_FROM_CLOSED)
    opens_open = F.col("line").rlike(_OPENS_FROM_OPEN)
    # A file delivered without its first line has no header to repeat.
    skip = (F.col("line_no") == 1) | (F.col("line") == "") | F.coalesce(F.col("line") == F.col("__header"), F.lit(False))
    base = (lines.join(_file_headers(lines), "file_name", "left")
            .select("file_name", "line_no", "line", "__header",
                    F.floor((F.col("line_no") - 1) / block_lines).alias("__blk"),
                    opens_closed.alias("__f0"), opens_open.alias("__f1"), skip.alias("__skip")))
    is_const = F.col("__f0") == F.col("__f1")
    flip = F.col("__f0") & ~F.col("__f1")

    in_block = Window.partitionBy("file_name", "__blk").orderBy("line_no")
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = base.withColumn("__flip_cum", F.sum(flip.cast("long")).over(running))
    # g0 / g1: quoting state at the start of this line if its block starts closed / open.
    staged = staged.select(
        "*",
        _compose(is_const, F.col("__f0"), flip, in_block, F.lit(False)).alias("__g0"),
        _compose(is_const, F.col("__f0"), flip, in_block, F.lit(True)).alias("__g1"))
    starts = [(~F.col(f"__g{s}") & ~F.col("__skip")) for s in (0, 1)]
    staged = staged.select(
        "*", *[F.max(F.when(starts[s], F.col("line_no"))).over(running).alias(f"__ls{s}") for s in (0, 1)])

    states = staged.join(_block_summaries(base), ["file_name", "__blk"])
    state = F.when(F.col("__S"), F.col("__g1")).otherwise(F.col("__g0"))
    record_start = F.coalesce(F.when(F.col("__S"), F.col("__ls1")).otherwise(F.col("__ls0")), F.col("__carry"))
    located = (states.where(state | ~F.col("__skip"))
               .select("file_name", "line_no", "line", "__header", record_start.alias("__record"))
               .where(F.col("__record").isNotNull()))
    pieces = (located.groupBy("file_name", "__record")
              .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__parts"),
                   F.first("__header").alias("header")))
    return pieces.select("file_name", F.col("__record").alias("line_no"),
                         F.array_join(F.transform("__parts", lambda p: p["line"]), "\n").alias("record"),
                         "header")


def _typed(fields: Column, index_of) -> list[Column]:
    out = []
    for _, name, dtype in REVIEW_FIELDS:
        raw = index_of(fields, name)
        if dtype.typeName() in ("long", "integer"):
            out.append(strict_int(raw, "bigint" if dtype.typeName() == "long" else "int").alias(name))
        else:
            out.append(empty_to_null(raw).alias(name))
    return out


def _by_position(fields: Column, name: str) -> Column:
    position = [n for _, n, _ in REVIEW_FIELDS].index(name)
    return F.get(fields, position)


def _header_positions(cleaned: DataFrame) -> DataFrame:
    """Per file, the 1-based place of each review column in its header (0 when absent); one
    row per file, so each header is parsed once rather than once per record."""
    fields = csv_fields("line")
    return (cleaned.where(F.col("line_no") == 1)
            .select("file_name", *[F.array_position(fields, header).alias(f"__at_{name}")
                                   for header, name, _ in REVIEW_FIELDS]))


def _by_header(fields: Column, name: str) -> Column:
    index = F.col(f"__at_{name}")
    return F.when(index > 0, F.get(fields, (index - 1).cast("int")))


def parse_export_records(lines: DataFrame, mapping: str = "position", multiline: bool = True,
                         block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Typed review records with their location (file_name, line_no of the first line).

    ``mapping='position'`` maps field i to the i-th review column whatever the header says;
    ``'header'`` maps it to the column the file's header names in place i. With
    ``multiline=False`` every physical line is a record of its own: a quoted field still open at
    the end of a line ends there. Missing fields are NULL, extra fields are ignored, empty fields
    are NULL, and integer columns are NULL unless the field is a plain integer in range.
    """
    cleaned = clean_lines(lines)
    if multiline:
        records = assemble_records(cleaned, block_lines)
    else:
        records = (cleaned.join(_file_headers(cleaned), "file_name", "left")
                   .where((F.col("line_no") != 1) & (F.col("line") != "")
                          & (F.col("__header").isNull() | (F.col("line") != F.col("__header"))))
                   .select("file_name", "line_no", F.col("line").alias("record"), F.col("__header").alias("header")))
    fields = csv_fields("record")
    if mapping == "position":
        pick = _by_position
    elif mapping == "header":
        positions = broadcast_if_small(_header_positions(cleaned), MAX_BROADCAST_FILES)
        records = records.join(positions, "file_name", "left")
        pick = _by_header
    else:
        raise ValueError("mapping must be 'position' or 'header'")
    return records.select("file_name", "line_no", *_typed(fields, pick))


def _drop_location(df: DataFrame) -> DataFrame:
    return df.drop("file_name", "line_no")


def parse_review_csv(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Review rows from export lines: standard quoting, multi-line fields, positional mapping."""
    return _drop_location(parse_export_records(lines, "position", True, block_lines))


def parse_review_csv_single_line(lines: DataFrame) -> DataFrame:
    """Review rows reading every physical line as its own record (quoted line breaks split)."""
    return _drop_location(parse_export_records(lines, "position", False))


def parse_reviews_by_header(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Review rows mapping fields by each file's header names, so reordered columns load right."""
    return _drop_location(parse_export_records(lines, "header", True, block_lines))


def split_reviews_unquoted(lines: DataFrame) -> DataFrame:
    """Review rows from plain comma splitting that ignores quotes, header lines included.

    Every non-empty line is split at every comma; the first ten pieces map by position.
    """
    cleaned = clean_lines(lines).where(F.col("line") != "")
    pieces = F.split("line", ",", -1)
    return cleaned.select(*_typed(pieces, _by_position))


# What each job needs from a record; a record missing any of them fails that job.
JOB_REQUIREMENTS = {
    "words": ["product_id", "time"],
    "helpfulness": ["user_id", "helpful_num", "helpful_den"],
    "scores": ["product_id", "user_id", "score"],
}


def with_failed_jobs(records: DataFrame) -> DataFrame:
    """Add ``failed_jobs``: the jobs whose needed fields the record lacks, empty for sound records."""
    checks = [F.when(F.exists(F.array(*[F.col(c).isNull() for c in cols]), lambda x: x), F.lit(job))
              for job, cols in JOB_REQUIREMENTS.items()]
    return records.withColumn("failed_jobs", F.array_compact(F.array(*checks)))


def reject_malformed_reviews(records: DataFrame) -> DataFrame:
    """Quarantine rows: (file_name, line_no, job) for each record and job whose needed fields are
    not all present. ``records`` come from :func:`parse_export_records`."""
    return with_failed_jobs(records).select("file_name", "line_no", F.explode("failed_jobs").alias("job"))


def quarantine_summary(records: DataFrame) -> DataFrame:
    """Per export file and job: how many records fail the job's needs, out of how many records.
    Files where every record passes a job give that job a row with ``failed`` 0."""
    totals = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    failed = reject_malformed_reviews(records).groupBy("file_name", "job").agg(F.count(F.lit(1)).alias("failed"))
    jobs = totals.select("file_name", "records", F.explode(F.array(*[F.lit(j) for j in JOB_REQUIREMENTS])).alias("job"))
    return (jobs.join(failed, ["file_name", "job"], "left")
            .select("file_name", "job", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
                    F.col("records").cast("bigint")))


def records_for_job(records: DataFrame, job: str) -> DataFrame:
    """The records that carry every field ``job`` needs (the rows the quarantine lets through)."""
    cond = F.lit(True)
    for c in JOB_REQUIREMENTS[job]:
        cond = cond & F.col(c).isNotNull()
    return records.where(cond)


__all__ = [
    "EXPORT_HEADER_NAMES", "clean_lines", "csv_fields", "assemble_records", "parse_export_records",
    "parse_review_csv", "parse_review_csv_single_line", "parse_reviews_by_header",
    "split_reviews_unquoted", "with_failed_jobs", "reject_malformed_reviews", "quarantine_summary", "records_for_job",
]
