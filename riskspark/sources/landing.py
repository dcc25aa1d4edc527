"""Typing and validating raw CSV landing lines.

Drops arrive as text.  Each line is typed with built-in expressions only
(regular expressions, ``try_cast``, ``try_make_timestamp``), so the parse
runs in generated JVM code.  A line that lands twice (same file and line
number, identical content) is kept once.  Accepted and rejected lines are
written in ONE pass, partitioned by status, so a large landing zone is read
and parsed once for both the typed table and the quarantine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from riskspark.session import join_path
from riskspark.sources.csv_files import read_records

TEXT_FIELDS = [
    "transaction_id", "batch_id", "account_id", "subscription_id", "customer_id",
    "currency_code", "country_code", "provider_id", "product_id", "product_category",
    "channel_id", "amount", "value", "transaction_start_time", "pricing_strategy",
    "fraud_result",
]
KEY = ["source_file", "line_number"]
REQUIRED = ("customer_id", "amount", "transaction_start_time")
DECIMAL_FIELDS = ("amount", "value")
INTEGER_FIELDS = ("country_code", "pricing_strategy", "fraud_result")

# Every landing column is read as text; typing happens here, not in the reader.
LANDING_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_number", LongType())]
    + [StructField(name, StringType()) for name in TEXT_FIELDS])

# Field texts that mean "missing", compared exactly.
NULL_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None"]

_DATE = r"(\d{4})-(\d{2})-(\d{2})"
_TIME_RE = _DATE + r"(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(?:Z|\+00:00)?)?"
_NUMBER_RE = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_INTEGER_RE = r"^[+-]?\d+\z"

REASONS = ("bad_time", "bad_amount", "bad_value", "bad_integer")

TYPED_COLUMNS = ["source_file", "line_number"] + TEXT_FIELDS
_TYPES = {"amount": DoubleType(), "value": DoubleType(),
          "transaction_start_time": TimestampType(), "country_code": IntegerType(),
          "pricing_strategy": IntegerType(), "fraud_result": IntegerType()}
TYPED_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_number", LongType())]
    + [StructField(n, _TYPES.get(n, StringType())) for n in TEXT_FIELDS])
_STORED_SCHEMA = StructType(
    TYPED_SCHEMA.fields + [StructField(n, StringType()) for n in ("reason", "raw_value", "status")])


def cleaned(name: str) -> Column:
    """The field as text, or null when blank or a missing-value token."""
    raw = F.col(name)
    return F.when((F.trim(raw) != "") & ~raw.isin(NULL_TOKENS), raw)


def _number(text: Column) -> tuple[Column, Column]:
    """(value, ok) for trimmed text that must be a decimal number if present."""
    ok = text.isNull() | text.rlike(_NUMBER_RE)
    return F.when(ok, text.try_cast("double")), ok


def _integer(text: Column) -> tuple[Column, Column]:
    value = text.try_cast("int")
    ok = text.isNull() | (text.rlike(_INTEGER_RE) & value.isNotNull())
    return F.when(ok, value), ok


def _timestamp(text: Column) -> tuple[Column, Column]:
    """Accepted: ``YYYY-MM-DD`` or that date, ``T`` or a blank, and
    ``HH:MM:SS[.fraction][Z|+00:00]``; a real calendar instant in UTC.

    One ``rlike`` validates the shape, which fixes every field's position;
    the parts are rebuilt into one text with an explicit ``+00:00`` offset
    and parsed with a fixed pattern.  The strict parser rejects impossible
    dates and times (2026-02-31, hour 24, second 60), and the explicit offset
    makes the result independent of the session time zone."""
    shaped = text.rlike("^" + _TIME_RE + r"\z")
    clock = F.when(F.length(text) > 10, F.substring(text, 12, 8)).otherwise(F.lit("00:00:00"))
    fraction = F.regexp_extract(text, r"^.{19}\.(\d+)", 1)
    micros = F.substring(F.rpad(fraction, 6, "0"), 1, 6)
    normal = F.concat(F.substring(text, 1, 10), F.lit(" "), clock, F.lit("."), micros,
                      F.lit("+00:00"))
    parsed = F.when(shaped, F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))
    ok = text.isNull() | parsed.isNotNull()
    return parsed, ok


def parse_landing(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every line and name the first failing check; columns in ``keep`` pass through.

    Output: the typed columns plus ``reason`` and ``raw_value`` (null for
    accepted lines).  Check order: time, amount, value, then the integer
    codes in column order.  Cleaned and trimmed texts are computed once in
    their own projection and reused by every check.
    """
    typed_fields = ("transaction_start_time", "amount", "value", *INTEGER_FIELDS)
    staged = lines.select(
        *KEY, *keep, *[cleaned(n).alias(n) for n in TEXT_FIELDS],
        *[F.col(n).alias(f"_raw_{n}") for n in typed_fields],
        *[F.trim(cleaned(n)).alias(f"_t_{n}") for n in typed_fields])
    ts, ts_ok = _timestamp(F.col("_t_transaction_start_time"))
    amount, amount_ok = _number(F.col("_t_amount"))
    value, value_ok = _number(F.col("_t_value"))
    ints = {name: _integer(F.col(f"_t_{name}")) for name in INTEGER_FIELDS}
    checks = [("bad_time", ts_ok, "transaction_start_time"),
              ("bad_amount", amount_ok, "amount"), ("bad_value", value_ok, "value")]
    checks += [("bad_integer", ok, name) for name, (_, ok) in ints.items()]
    reason = F.lit(None).cast("string")
    raw_value = F.lit(None).cast("string")
    for label, ok, name in reversed(checks):
        reason = F.when(~ok, F.lit(label)).otherwise(reason)
        raw_value = F.when(~ok, F.col(f"_raw_{name}")).otherwise(raw_value)
    typed = {name: F.col(name) for name in TEXT_FIELDS}
    typed["amount"] = amount
    typed["value"] = value
    typed["transaction_start_time"] = ts
    for name, (col, _) in ints.items():
        typed[name] = col
    return staged.select(*KEY, *keep, *[typed[n].alias(n) for n in TEXT_FIELDS],
                         reason.alias("reason"), raw_value.alias("raw_value"))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read landing lines with the explicit all-text schema.

    The file schema is inspected first (footers only) so that a landing zone
    without the required columns fails instead of reading them as nulls.
    """
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in (*KEY, *REQUIRED) if c not in present]
    if missing:
        raise ValueError(f"landing files lack required columns: {missing}")
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def check_landing(lines: DataFrame) -> None:
    missing = [c for c in (*KEY, *REQUIRED) if c not in lines.columns]
    if missing:
        raise ValueError(f"landing lines lack required columns: {missing}")
    if lines.isEmpty():
        raise ValueError("landing input is empty")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """A line landed twice is identical, so whole-row de-duplication keeps
    one copy per (file, line) as a hash aggregate instead of a sort."""
    return lines.dropDuplicates()


def load_landing(lines: DataFrame, out_dir: str, strict_time: bool = False) -> str:
    """Validate, type and write the landing lines; returns the table path.

    Writes one Parquet table partitioned by ``status`` (``accepted`` /
    ``rejected``): :func:`read_typed` and :func:`read_quarantine` read its
    two halves with partition pruning.  ``strict_time`` fails the whole load
    on the first line with a bad time instead of setting it aside.
    """
    check_landing(lines)
    parsed = parse_landing(distinct_lines(lines))
    if strict_time:
        offending = (parse_landing(lines).where(F.col("reason") == "bad_time")
                     .select("raw_value").limit(1).collect())
        if offending:
            raise ValueError(f"unparseable transaction_start_time: {offending[0][0]!r}")
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    path = join_path(out_dir, "landing_load")
    parsed.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(path)
    return path


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """The typed transaction table written by :func:`load_landing`."""
    table = spark.read.schema(_STORED_SCHEMA).parquet(path)
    return table.where(F.col("status") == "accepted").select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine written by :func:`load_landing`."""
    table = spark.read.schema(_STORED_SCHEMA).parquet(path)
    return table.where(F.col("status") == "rejected").select(*KEY, "reason", "raw_value")


CSV_SCHEMA = ("source_file string, line_number bigint, fault string, description string, others map<string,string>, "
              + ", ".join(f"{name} string" for name in TEXT_FIELDS))


_KNOWN = {*TEXT_FIELDS, "description"}
_CSV_ROWS = pa.schema([("source_file", pa.string()), ("line_number", pa.int64()), ("fault", pa.string()), ("description", pa.string()),
                       ("others", pa.map_(pa.string(), pa.string())), *((name, pa.string()) for name in TEXT_FIELDS)])


def _csv_rows(source_file: str, header: list[str], records: Iterator[tuple[int, list[str]]], first: bool) -> Iterator[dict]:
    missing = [name for name in REQUIRED if name not in header]
    if missing:
        if first:
            yield {"source_file": source_file, "line_number": 1, "fault": "missing columns: " + ", ".join(missing)}
        return
    for line, fields in records:
        row = dict(zip(header, fields))
        yield {**{k: v for k, v in row.items() if k in _KNOWN}, "source_file": source_file, "line_number": line,
               "fault": "too many fields" if len(fields) > len(header) else None,
               "others": [(k, v) for k, v in row.items() if k not in _KNOWN]}


def parse_csv_files(lines: DataFrame) -> DataFrame:
    """The records of CSV files, all fields as text; ``lines`` is what
    :func:`riskspark.sources.csv_files.read_records` asks for.

    Quoted fields may hold commas, line breaks and doubled quotes.  Fields are
    matched to names through each file's header, whatever its order and width;
    those beyond the transaction's go to ``others``.  ``line_number`` is the line
    on which a record starts.  ``fault`` names what is wrong with a record, or
    with a whole file that lacks a required column.
    """
    return read_records(lines, _csv_rows, _CSV_ROWS, CSV_SCHEMA)


def written_csv_files(files: DataFrame, path: str) -> DataFrame:
    """Write (source_file, content) rows as one CSV file each below ``path``, and
    give their lines.  A line feed ends each file, which adds a blank line at most."""
    files.select("source_file", "content").write.partitionBy("source_file").text(path)
    return (files.sparkSession.read.schema("value string, source_file string").option("lineSep", "\n").text(path)
            .withColumnRenamed("source_file", "file"))


def read_csv_drops(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Read CSV drop files under ``root`` as landing lines (see :func:`parse_csv_files`).

    ``source_file`` is the path below ``root``.  A file that lacks a required
    column fails the read.
    """
    lines = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
             .option("lineSep", "\n").text(root))
    if not lines.inputFiles():
        raise ValueError(f"no CSV drops under {root}")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.element_at(F.split(path, re.escape(root.rstrip("/").removeprefix("file:") + "/"), 2), -1)
    lines = parse_csv_files(lines.withColumn("file", below))
    checked = F.when(F.col("fault").startswith("missing"), F.raise_error(F.concat(
        F.lit("CSV drop lacks a required column: "), F.col("source_file")))).otherwise(F.col("source_file"))
    return lines.withColumn("source_file", checked.cast("string")).select(*KEY, *TEXT_FIELDS)
