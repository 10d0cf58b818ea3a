"""Landed CSV parsing, checked against a brute-force parser built on Python's csv module."""

from __future__ import annotations

import csv
import math
import os
import re
from collections import defaultdict

import pytest

from fleetscope import schema
from fleetscope.plans import ingest
from fleetscope.sources.landed_csv import parse_landed_lines, quarantine_landed_lines

from .compare import assert_same_bag, rows_of
from .conftest import tables_root

_DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_NUMERIC = [f.name for f in schema.RAW_SCHEMA.fields if f.dataType.typeName() in ("double", "integer")]


def _strip(line: str, first: bool) -> str:
    if first and line.startswith("﻿"):
        line = line[1:]
    return line[:-1] if line.endswith("\r") else line


def _split(text: str) -> list[str]:
    return next(csv.reader([text], quotechar='"', delimiter=",", strict=False)) if text else [""]


def brute_force(lines: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """(valid rows, quarantined lines) computed line by line in plain Python."""
    by_file = defaultdict(list)
    for file, line_no, line in lines:
        by_file[file].append((line_no, line))
    valid, bad = [], []
    for file, items in by_file.items():
        items.sort()
        header = None
        for line_no, line in items:
            if line_no == 1:
                header = _split(_strip(line, True))
        if header is None:
            continue
        for line_no, line in items:
            if line_no == 1:
                continue
            text = _strip(line, False)
            if text.strip() == "":
                continue
            fields = _split(text)
            values = {name: fields[i] for i, name in reversed(list(enumerate(header))) if i < len(fields)}
            reason = None
            if len(fields) != len(header):
                reason = "field_count"
            elif values.get("id", "") == "":
                reason = "missing_id"
            elif any(
                values.get(c) not in (None, "", "NaN") and not _DECIMAL.fullmatch(values[c]) for c in _NUMERIC
            ):
                reason = "bad_number"
            if reason:
                bad.append((file, line_no, line, reason))
                continue
            row = [file, line_no]
            for f in schema.RAW_SCHEMA.fields:
                v = values.get(f.name)
                if v is None or v == "":
                    row.append(None)
                elif f.dataType.typeName() == "double":
                    row.append(float(v))
                elif f.dataType.typeName() == "integer":
                    x = float(v)
                    row.append(None if math.isnan(x) else int(x))
                else:
                    row.append(v)
            valid.append(tuple(row))
    return valid, bad


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_landed_lines_match_brute_force(spark, folder):
    path = os.path.join(tables_root(), folder, "raw_csv_lines.parquet")
    lines = spark.read.schema(schema.CSV_LINES_SCHEMA).parquet(path)
    expected_valid, expected_bad = brute_force(rows_of(lines))
    assert_same_bag(rows_of(parse_landed_lines(lines)), expected_valid)
    assert_same_bag(rows_of(quarantine_landed_lines(lines)), expected_bad)


def _made_up_lines():
    # Made-up landed files for the test: a BOM, CRLF endings, a reordered header
    # with an extra column, quoted commas, doubled quotes and broken lines.
    return [
        ("a.csv", 1, "﻿id,timestep,type,x,y,speed,acceleration,distance,odometer,pos,lane,extra\r"),
        ("a.csv", 2, 'veh1,1.5,bus_bus,-105.0,39.7,3.5,0.1,1,2,3,"E1,2_0",zzz\r'),
        ("a.csv", 3, 'veh2,2,veh_passenger,-105.0,39.7,NaN,,,,,"say ""hi""",q\r'),
        ("a.csv", 4, ",3,bus_bus,-105.0,39.7,3.5,0.1,1,2,3,E1_0,z"),
        ("a.csv", 5, "veh3,4,bus_bus,-105.0,39.7,n/a,0.1,1,2,3,E1_0,z"),
        ("a.csv", 6, "veh3,4,bus_bus,-105.0,39.7,12,5,0.1,1,2,3,E1_0,z"),
        ("a.csv", 7, ""),
        ("a.csv", 8, "\r"),
        ("b.csv", 1, "timestep,id,type,x,y,speed,acceleration,distance,odometer,pos,lane"),
        ("b.csv", 2, "-1e1,veh9, car ,1,2,+.5,1.,2e-3,0,0,L"),
        ("b.csv", 3, "1,veh9,car,1,2,3"),
    ]


def test_made_up_lines(spark):
    lines = spark.createDataFrame(_made_up_lines(), schema.CSV_LINES_SCHEMA)
    expected_valid, expected_bad = brute_force(_made_up_lines())
    assert_same_bag(rows_of(parse_landed_lines(lines)), expected_valid)
    assert_same_bag(rows_of(quarantine_landed_lines(lines)), expected_bad)
    reasons = {(r["file"], r["line_no"]): r["reason"] for r in quarantine_landed_lines(lines).collect()}
    assert reasons == {
        ("a.csv", 4): "missing_id",
        ("a.csv", 5): "bad_number",
        ("a.csv", 6): "field_count",
        ("b.csv", 3): "field_count",
    }
    parsed = {r["line_no"]: r for r in parse_landed_lines(lines).where("file = 'a.csv'").collect()}
    assert parsed[2]["lane"] == "E1,2_0"
    assert parsed[3]["lane"] == 'say "hi"'
    assert math.isnan(parsed[3]["speed"]) and parsed[3]["acceleration"] is None
    assert parsed[2]["timestep"] == 1.5 and parsed[2]["angle"] is None


def test_ingest_twice_adds_nothing(spark, scratch_dir):
    lines = spark.createDataFrame(_made_up_lines(), schema.CSV_LINES_SCHEMA)
    table = os.path.join(scratch_dir, "raw")
    assert ingest.ingest_landed_lines(lines, table) == 2
    first = rows_of(ingest.read_ingested(spark, table))
    assert ingest.ingest_landed_lines(lines, table) == 0
    assert_same_bag(rows_of(ingest.read_ingested(spark, table)), first)
    expected_valid, expected_bad = brute_force(_made_up_lines())
    assert_same_bag(first, expected_valid)
    assert_same_bag(rows_of(ingest.read_quarantine(spark, table)), expected_bad)


def test_ingest_reads_rolled_up_file_lists(spark, scratch_dir):
    all_lines = spark.createDataFrame(_made_up_lines(), schema.CSV_LINES_SCHEMA)
    only_a = all_lines.where("file = 'a.csv'")
    table = os.path.join(scratch_dir, "raw_rolled")
    assert ingest.ingest_landed_lines(only_a, table, rollup_every=2) == 1
    assert ingest.ingest_landed_lines(all_lines, table, rollup_every=2) == 1
    assert ingest.ingest_landed_lines(all_lines, table, rollup_every=2) == 0
    runs = sorted(os.listdir(os.path.join(table, "runs")))
    # The third call finds nothing new and commits no run.
    assert [os.path.isdir(os.path.join(table, "runs", r, "files_all")) for r in runs] == [False, True]
    expected_valid, expected_bad = brute_force(_made_up_lines())
    assert_same_bag(rows_of(ingest.read_ingested(spark, table)), expected_valid)
    assert_same_bag(rows_of(ingest.read_quarantine(spark, table)), expected_bad)
