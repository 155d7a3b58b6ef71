"""Delivered monthly CSV files: reading, parsing and whole-file validation.

A delivered file is handled as a table of its lines, ``(path, line_no, line)``.
``read_delivered_lines`` produces that table from files (plain or gzip) with
exact line numbers even when Spark splits one large file across tasks; a table
already holding delivered lines can be used directly.

Parsing binds fields by position to the typed raw columns of the service,
following the rules of a database bulk load: an unquoted empty field is NULL, a
quoted empty field is the empty string (valid in text columns only), quoted
values are unquoted (``""`` is a quote), and every field must convert to its
column's type. A line with the wrong number of fields or a value that does not
convert is bad, and a file with one bad line is invalid as a whole. All of this
is native column expressions: no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schemas import RAW_BY_SERVICE
from tripyard.sources.writers import materialize_table

# Possessive quantifiers: a quoted field of any length is matched without growing the stack.
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'
# Accepted texts: 'YYYY-MM-DD HH:MM:SS' timestamps, optionally signed whole numbers for integers, plain or
# scientific decimals for doubles; surrounding spaces are allowed in numbers.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DOUBLE_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NAME = r"(?:^|/)(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})\.csv(?:\.gz)?$"

SERVICES = ("yellow", "green")


def file_name(path: Column) -> Column:
    """The file's name without folders and without a trailing ``.gz``."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.gz$", "")


def service_of(path: Column) -> Column:
    """'yellow' or 'green' from a monthly file name; NULL for other names."""
    return F.nullif(F.regexp_extract(path, _NAME, 1), F.lit(""))


def month_key_of(path: Column) -> Column:
    """'YYYY-MM' of a monthly file name."""
    return F.concat_ws("-", F.regexp_extract(path, _NAME, 2), F.regexp_extract(path, _NAME, 3))


def qualified_prefix(spark: SparkSession, root: str) -> str:
    """The fully qualified URI of ``root`` with a trailing slash, as file paths report it."""
    fs_root = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = fs_root.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = fs.makeQualified(fs_root).toUri().toString().rstrip("/") + "/"
    return "file:/" + uri[len("file:///"):] if uri.startswith("file:///") else uri


def number_lines(raw: DataFrame, prefix: str) -> DataFrame:
    """``(path, line_no, line)`` from text lines carrying ``_file``, ``_start`` (split offset) and ``line``.

    Line numbers are exact even when one file is split across tasks: each
    split's lines are counted, the counts of the file's earlier splits are
    summed (a small table with one row per split, which adaptive execution
    broadcasts once its measured size is known), and every line adds its
    position inside its split. The position comes from
    ``monotonically_increasing_id`` taken right above the scan, where a split's
    lines are consecutive and in file order.
    """
    raw = raw.withColumns(
        {"_rid": F.monotonically_increasing_id(), "_file": F.regexp_replace("_file", "^file:///", "file:/")}
    )
    splits = raw.groupBy("_file", "_start").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumn("_before", F.coalesce(before, F.lit(0)))
    numbered = raw.join(splits, ["_file", "_start"])
    rel = F.regexp_replace(
        F.when(F.startswith(F.col("_file"), F.lit(prefix)), F.substring(F.col("_file"), len(prefix) + 1, 1 << 20))
        .otherwise(F.col("_file")),
        r"\.gz$",
        "",
    )
    return numbered.select(
        rel.alias("path"),
        (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_delivered_lines(spark: SparkSession, root: str, name_glob: str | None = None) -> DataFrame:
    """All files below ``root`` as ``(path, line_no, line)``; ``path`` is relative, without ``.gz``.

    ``name_glob`` keeps only files whose name matches the pattern.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    raw = reader.text(root).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"),
    )
    return number_lines(raw, qualified_prefix(spark, root))


def without_return(line: Column) -> Column:
    """The line without one carriage return at its end, which belongs to the line end and not to the last field."""
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Raw field texts of a CSV line, quotes kept (quoted commas stay inside their field)."""
    return F.regexp_extract_all(F.concat(F.lit(","), without_return(line)), F.lit(_FIELD), 1)


def _unquote(token: Column) -> Column:
    quoted = (F.length(token) >= 2) & F.startswith(token, F.lit('"')) & F.endswith(token, F.lit('"'))
    inner = F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(token)


def _convert(value: Column, is_null: Column, data_type: T.DataType) -> Column:
    """Typed value of one field; NULL when it is NULL or does not convert."""
    if isinstance(data_type, T.StringType):
        return F.when(~is_null, value)
    if isinstance(data_type, T.TimestampNTZType):
        typed = F.when(value.rlike(_TIMESTAMP_TEXT), value.try_cast(T.TimestampNTZType()))
    elif isinstance(data_type, (T.IntegerType, T.LongType)):
        typed = F.when(value.rlike(_INTEGER_TEXT), F.trim(value).try_cast(data_type))
    elif isinstance(data_type, T.DoubleType):
        typed = F.when(value.rlike(_DOUBLE_TEXT), F.trim(value).try_cast(data_type))
    else:
        typed = value.try_cast(data_type)
    return F.when(~is_null, typed)


def parse_lines(lines: DataFrame, service: str) -> DataFrame:
    """Typed rows of one service's delivered lines, with a ``bad`` flag per line.

    Output: ``path``, ``line_no``, ``bad`` and the service's raw columns in
    file order. Line 1 (the header) is kept with ``bad`` false.
    """
    schema = RAW_BY_SERVICE[service]
    width = len(schema.fields)
    tokens = (
        lines.where(service_of(F.col("path")) == F.lit(service))
        .select("path", "line_no", "line", split_fields(F.col("line")).alias("_tok"))
        .select(
            "path",
            "line_no",
            ((F.size("_tok") != F.lit(width)) | (F.concat_ws(",", F.col("_tok")) != without_return(F.col("line")))).alias("_shape"),
            F.transform("_tok", _unquote).alias("_val"),
            F.transform("_tok", lambda t: t == F.lit("")).alias("_nul"),
        )
    )
    flags = tokens.select(
        "path",
        "line_no",
        "_shape",
        "_val",
        *[F.coalesce(F.get(F.col("_nul"), i), F.lit(True)).alias(f"_n{i}") for i in range(width)],
    )
    typed = flags.select(
        "path",
        "line_no",
        "_shape",
        *[f"_n{i}" for i in range(width)],
        *[
            _convert(F.get(F.col("_val"), i), F.col(f"_n{i}"), f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ],
    )
    failed = F.col("_shape")
    for i, f in enumerate(schema.fields):
        if not isinstance(f.dataType, T.StringType):
            failed = failed | (~F.col(f"_n{i}") & F.col(f.name).isNull())
    bad = (F.col("line_no") > 1) & failed
    return typed.select("path", "line_no", bad.alias("bad"), *schema.fieldNames())


def validate_files(lines: DataFrame) -> DataFrame:
    """One row per delivered file: service, line count, whether it may load, first bad line."""
    parts = [parse_lines(lines, s).select("path", "line_no", "bad") for s in SERVICES]
    checked = parts[0].unionByName(parts[1])
    other = lines.where(service_of(F.col("path")).isNull()).select(
        "path", "line_no", (F.col("line_no") > 1).alias("bad")
    )
    return file_report(checked.unionByName(other))


def file_report(checked: DataFrame) -> DataFrame:
    """The report of ``validate_files`` from lines with a ``bad`` flag."""
    per_file = checked.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
    )
    return per_file.select(
        "path",
        service_of(F.col("path")).alias("service"),
        F.col("lines").cast("bigint"),
        F.col("first_bad_line").isNull().alias("valid"),
        F.col("first_bad_line").cast("int"),
    )


class InvalidFile(ValueError):
    """A delivered file failed validation; nothing of it was loaded."""


def checked_rows(lines: DataFrame, service: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse the service's lines once: the report per file, and the data rows of the valid files.

    The parsed rows are stored in ``folder``, so that the whole-file check and the load both start from them. Rows have
    ``path``, ``line_no``, ``filename`` and the raw columns.
    """
    parsed = materialize_table(parse_lines(lines, service), folder)
    report = file_report(parsed).checkpoint(eager=True)
    valid = report.where("valid").select("path")
    rows = parsed.where(F.col("line_no") > 1).join(valid, "path", "left_semi")
    return report, rows.select(
        "path", "line_no", file_name(F.col("path")).alias("filename"), *RAW_BY_SERVICE[service].fieldNames()
    )
