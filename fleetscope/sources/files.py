"""CSV and JSON files, and atomic publication of a shared table.

Writers run in parallel, one file per partition; nothing is collected on the
Spark driver. Readers declare types and bind CSV columns by header name.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema, storage

_COMMITS = "_commits"
# Instants with all their microseconds.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# What no cell holds: only cells without anything in them are NULL, and "" is an empty text.
NO_CELL = "\u0000"
# Opening a file takes about as long as reading this many bytes, as Spark assumes too.
LARGE_FILE = 4 << 20
FILES_AT_ONCE = 16


def write_cleaned_csv(df: DataFrame, path: str, *, single_file: bool = False) -> str:
    """Write CSV files with a header line; fail, leaving it untouched, if ``path`` exists.

    Text is written exactly: outer spaces are kept (``' car'`` stays distinct).

    Output is parallel: one file per partition. ``single_file`` merges into one
    writer task and is meant only for small extracts.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMPS)
        .csv(path)
    )
    return path


def _header_schema(spark: SparkSession, path: str, declared: T.StructType) -> T.StructType:
    first = spark.read.text(path).first()
    if first is None:
        return declared
    names = [name.strip().lstrip("﻿") for name in first[0].rstrip("\r").split(",")]
    by_name = {f.name.lower(): f for f in declared.fields}
    fields = []
    for name in names:
        known = by_name.get(name.lower())
        fields.append(T.StructField(name, known.dataType if known else T.StringType()))
    return T.StructType(fields)


def _read_csv_by_header(spark: SparkSession, path: str, declared: T.StructType, mode: str) -> DataFrame:
    ordered = _header_schema(spark, path, declared)
    missing = [f.name for f in declared.fields if f.name.lower() not in {n.name.lower() for n in ordered.fields}]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    df = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .option("nullValue", NO_CELL)
        .option("multiLine", True)
        .option("mode", mode)
        .schema(ordered)
        .csv(path)
    )
    return df


def read_cleaned_csv(spark: SparkSession, path: str, *, mode: str = "FAILFAST") -> DataFrame:
    """Read cleaned-trace CSV with declared types, binding columns by header name.

    The header decides the column order, so both stored orders of the cleaned
    table read the same. Every file must carry the same header (checked).
    """
    df = _read_csv_by_header(spark, path, schema.CLEANED_SCHEMA, mode)
    return df.select(*schema.CLEANED_COLUMNS)


def _file_headers(spark: SparkSession, path: str, wanted: list[str]) -> DataFrame:
    """``_file`` and ``_names``, the lower-case column names of its header, for every file that names all ``wanted`` columns.

    Of a large file only the first line is read, which nearly always is the header. Small
    files, and large ones that start with something else, are searched line by line.
    """
    line = F.lower(F.regexp_replace("value", "\ufeff", ""))
    names = F.transform(F.split(line, ","), lambda name: F.trim(F.replace(name, F.lit('"'), F.lit(""))))
    required = F.array(*[F.lit(name.lower()) for name in wanted])

    def headers(lines: DataFrame) -> DataFrame:
        return lines.select("_file", names.alias("_names")).where(F.size(F.array_intersect("_names", required)) == len(wanted))

    sizes = spark.read.format("binaryFile").load(path).where(F.col("length") >= LARGE_FILE)
    large = [row[0] for row in sizes.select("_metadata.file_path").collect()]
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        first_lines = list(pool.map(lambda file: storage.first_line(spark, file), large))
    first_lines = pa.table({"_file": pa.array(large, pa.string()), "value": pa.array(first_lines, pa.string())})
    found = headers(spark.createDataFrame(first_lines))
    other = sorted(set(large) - {row["_file"] for row in found.select("_file").collect()})
    # Spark tells by these two columns which files it need not open.
    searched = spark.read.text(path).where((F.col("_metadata.file_size") < LARGE_FILE) | F.col("_metadata.file_path").isin(other))
    searched = headers(searched.select(F.col("_metadata.file_path").alias("_file"), "value"))
    return searched.dropDuplicates(["_file"]).union(found)


def read_raw_csv(spark: SparkSession, path: str, *, mode: str = "FAILFAST") -> DataFrame:
    """Read raw-trace CSV files with declared types, each by the names in its own header.

    Files may order their columns differently, hold further ones, and lack the four that
    the reports never use, which are then NULL. Quotes are doubled inside quoted text, which
    may hold line breaks. A cell without anything in it is NULL; ``""`` is an empty text.
    A file whose header lacks other columns fails the job. So does a number that can't be
    read, unless ``mode`` is ``PERMISSIVE``, which makes it NULL.

    Headers are looked up once and stored, one row a file, then joined with the rows.
    """
    headers = storage.stored(_file_headers(spark, path, schema.USED_RAW_COLUMNS), "csv_headers")
    widest = headers.agg(F.max(F.size("_names"))).first()[0]
    if widest is None:
        if spark.read.text(path).isEmpty():
            return spark.createDataFrame([], schema.RAW_SCHEMA)
        raise ValueError(f"no CSV file at {path} names the columns {schema.USED_RAW_COLUMNS}")
    cells = [f"_cell{i}" for i in range(widest)]
    rows = (
        spark.read.option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NO_CELL)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .schema(T.StructType([T.StructField(name, T.StringType()) for name in cells]))
        .csv(path)
        .select(F.array(*cells).alias("_cells"), F.col("_metadata.file_path").alias("_file"))
    )
    places = [F.array_position("_names", f.name.lower()).cast("int").alias(f"_at_{f.name}") for f in schema.RAW_SCHEMA]
    placed = rows.join(headers.select("_file", F.lit(True).alias("_known"), *places), "_file", "left")
    missing = F.raise_error(F.concat(F.lit("no header with all columns in "), F.col("_file")))

    def cell(name: str):
        return F.when(F.col(f"_at_{name}") > 0, F.try_element_at("_cells", F.col(f"_at_{name}")))

    # The header itself is the row with a column's name where its value should be.
    data = placed.where(F.when(F.col("_known"), ~F.lower(cell("timestep")).eqNullSafe("timestep")).otherwise(missing.cast("boolean")))
    strict = mode.upper() == "FAILFAST"
    return data.select(
        *[
            (cell(f.name) if f.dataType == T.StringType() else cell(f.name).cast(f.dataType) if strict else cell(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema.RAW_SCHEMA
        ]
    )


def export_records(df: DataFrame, path: str) -> str:
    """Write one JSON record per row, keeping NULL fields as explicit nulls."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).option("timestampFormat", TIMESTAMPS).json(path)
    return path


def read_records(spark: SparkSession, path: str, declared: T.StructType = schema.CLEANED_SCHEMA) -> DataFrame:
    """Read JSON records back with declared types (NaN doubles included)."""
    return (
        spark.read.schema(declared)
        .option("allowNonNumericNumbers", True)
        .option("mode", "FAILFAST")
        .json(path)
        .select(*[f.name for f in declared.fields])
    )


def publish_table(df: DataFrame, target: str) -> str:
    """Replace the shared table at ``target`` with the rows of ``df``.

    Each publication writes a new version folder and then commits a small
    pointer file by atomic rename. Readers (``read_published``) follow the
    newest pointer, so they see the old or the new content, never a mix. A run
    stopped before its commit leaves an unreferenced folder; rerunning
    publishes exactly one copy. Older versions stay for readers still on them.
    A target that is also an input of ``df`` is refused.
    """
    spark = df.sparkSession
    qualified_target = storage.qualify(spark, target)
    # An input has many files but few folders.
    for folder in {source.rsplit("/", 1)[0] for source in df.inputFiles()}:
        if storage.same_or_inside(storage.qualify(spark, folder), qualified_target):
            raise ValueError(f"refusing to publish over an input of the job: {target}")
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    version = f"v-{stamp}"
    df.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/{version}")
    storage.write_text_atomically(spark, f"{target.rstrip('/')}/{_COMMITS}/{stamp}", version)
    return f"{target.rstrip('/')}/{version}"


def published_version(spark: SparkSession, target: str) -> str | None:
    commits = [n for n in storage.list_names(spark, f"{target.rstrip('/')}/{_COMMITS}") if not n.startswith("_")]
    if not commits:
        return None
    return storage.read_text(spark, f"{target.rstrip('/')}/{_COMMITS}/{max(commits)}").strip()


def read_published(spark: SparkSession, target: str, declared: T.StructType = schema.CLEANED_SCHEMA) -> DataFrame:
    """Read the current version of a table written by ``publish_table``."""
    version = published_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing published at {target}")
    return spark.read.schema(declared).parquet(f"{target.rstrip('/')}/{version}").select(*[f.name for f in declared.fields])
