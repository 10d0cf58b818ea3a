"""Parse raw-trace CSV files that landed as lines of text.

Each landed file carries its own header, in any column order, so columns are
bound per file by header name. The work is a join of every data line with its
file's header (one row per file) followed by JVM-side string functions; there
is no Python in the hot path. Lines that cannot become raw rows are set aside
with the first reason that applies.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from .. import schema, storage

# Commas outside double quotes separate fields (RFC 4180 quoting).
_FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*\\z)'
# A decimal number: sign, digits, fraction, exponent.
_DECIMAL = "^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"
_NUMERIC_RAW = [f.name for f in schema.RAW_SCHEMA.fields if f.dataType.typeName() in ("double", "integer")]

REASONS = ("field_count", "missing_id", "bad_number")


def landed_files(reader: DataFrameReader | DataStreamReader, root: str, partition_column: str | None = None) -> DataFrame:
    """CSV files under ``root``, one row per whole file: its name and ``text``.

    The name (``file``) is the path below ``root``, or the value of a partition column when
    the landing folders carry the name as one. A batch reader and a stream reader both do.
    """
    fields = [T.StructField("value", T.StringType())]
    if partition_column:
        fields.append(T.StructField(partition_column, T.StringType()))
    files = (
        reader.schema(T.StructType(fields))
        .option("wholetext", True)
        .option("recursiveFileLookup", partition_column is None)
        .format("text")
        .load(root)
    )
    if partition_column:
        name = F.col(partition_column)
    else:
        # Paths are given with spaces and other signs as %20 and the like; a plus is itself.
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        folder = re.sub("^[a-z0-9]+:/*", "/", storage.qualify(files.sparkSession, root)).rstrip("/")
        name = F.regexp_extract(path, f"(?s)^.*?\\Q{folder}/\\E(.*)$", 1)
    return files.select(name.alias("file"), F.col("value").alias("text"))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each whole file: file, 1-based line_no, line."""
    return files.select("file", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line")).select(
        "file", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def _unquote(field: Column) -> Column:
    quoted = field.rlike('(?s)^".*"\\z')
    inner = F.regexp_extract(field, '(?s)^"(.*)"\\z', 1)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _fields(text: Column) -> Column:
    # The quote-aware pattern scans ahead to the end of the line at every comma;
    # lines without a quote take the plain split, which gives the same fields.
    quoted = F.transform(F.split(text, _FIELD_SPLIT, -1), _unquote)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def _normalised_lines(lines: DataFrame) -> DataFrame:
    """Strip a leading byte-order mark from line 1 and one trailing CR from every line."""
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^﻿", "")).otherwise(F.col("line"))
    return lines.select("file", "line_no", "line", F.regexp_replace(text, "\r\\z", "").alias("text"))


def _classified(lines: DataFrame) -> DataFrame:
    """Data lines joined with their file's header, with fields and a reason (NULL when valid)."""
    norm = _normalised_lines(lines)
    # One row per file: the header width and, per raw column, its 1-based
    # position in the header (0 when absent), so data lines index directly.
    header = _fields(F.col("text"))
    headers = norm.where(F.col("line_no") == 1).select(
        "file",
        F.size(header).alias("header_width"),
        *[F.array_position(header, F.lit(name)).cast("int").alias(f"_pos_{name}") for name in schema.RAW_COLUMNS],
    )
    data = norm.where((F.col("line_no") > 1) & ~F.col("text").rlike("^\\s*\\z"))
    joined = data.join(headers, "file", "inner").withColumn("fields", _fields(F.col("text")))
    # Each raw column's text is taken from the fields once; the checks and
    # casts below read these columns instead of indexing the array again.
    located = joined.select(
        "file",
        "line_no",
        "line",
        (F.size("fields") != F.col("header_width")).alias("_bad_width"),
        *[
            F.when(F.col(f"_pos_{name}") > 0, F.try_element_at(F.col("fields"), F.col(f"_pos_{name}"))).alias(name)
            for name in schema.RAW_COLUMNS
        ],
    )

    bad_number = F.lit(False)
    for name in _NUMERIC_RAW:
        value = F.col(name)
        bad_number = bad_number | (
            value.isNotNull() & (value != "") & ~value.rlike(_DECIMAL) & (value != "NaN")
        )
    id_value = F.col("id")
    reason = (
        F.when(F.col("_bad_width"), F.lit("field_count"))
        .when(id_value.isNull() | (id_value == ""), F.lit("missing_id"))
        .when(bad_number, F.lit("bad_number"))
    )
    typed = []
    for f in schema.RAW_SCHEMA.fields:
        raw = F.when(F.col(f.name) != "", F.col(f.name))
        if f.dataType.typeName() == "double":
            typed.append(raw.try_cast("double").alias(f.name))
        elif f.dataType.typeName() == "integer":
            typed.append(raw.try_cast("double").try_cast("int").alias(f.name))
        else:
            typed.append(raw.alias(f.name))
    return located.select("file", "line_no", "line", reason.alias("reason"), *typed)


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Valid data lines as typed raw rows: file, line_no and the 15 raw columns.

    Absent columns and empty fields are NULL; text is kept exactly.
    """
    return _classified(lines).where(F.col("reason").isNull()).select("file", "line_no", *schema.RAW_COLUMNS)


def quarantine_landed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines that cannot become raw rows, with the stored text and a reason."""
    return _classified(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def split_landed_lines(lines: DataFrame) -> DataFrame:
    """Both outcomes in one pass: typed columns plus ``reason`` (NULL for valid lines)."""
    return _classified(lines)
