"""Raw CSV files with different column orders, and landed files cleaned in one go. All rows are made up."""

from __future__ import annotations

import os

import pytest

from fleetscope import schema
from fleetscope.plans.cleaning import clean_csv_files
from fleetscope.sources import files
from fleetscope.sources.files import read_raw_csv
from fleetscope.sources.landed_csv import landed_files
from fleetscope.streaming import queries as sq
from fleetscope.streaming.sinks import wait

from .compare import assert_same_bag, rows_of

NAMES = schema.RAW_COLUMNS


def write(folder, name, header, rows):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\n".join([header, *rows]) + "\n")


def test_columns_are_bound_by_each_files_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "raw trace")
    write(folder, "a.csv", ",".join(NAMES), ['1.5,veh1,"a ""b"", c",-104.9,39.7,0.1,NaN,1,2,3,"E1\n_0",4,5,6,7', '2,,"",1e-3,,-1,,,,, E2_0 ,,,,'])
    write(folder, "b.csv", '﻿"lane","extra",' + ",".join(NAMES[:10]), ["Straße_1,x,3,veh2,bus,1,2,3,4,5,6,7"])
    nan = float("nan")
    expected = [
        (1.5, "veh1", 'a "b", c', -104.9, 39.7, 0.1, nan, 1.0, 2.0, 3.0, "E1\n_0", 4.0, 5.0, 6, 7.0),
        (2.0, None, "", 0.001, None, -1.0, None, None, None, None, " E2_0 ", None, None, None, None),
        (3.0, "veh2", "bus", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, "Straße_1", None, None, None, None),
    ]
    found = read_raw_csv(spark, folder)
    assert found.schema == schema.RAW_SCHEMA
    assert_same_bag(rows_of(found), expected)


def test_bad_numbers_and_headers_fail(spark, scratch_dir):
    write(scratch_dir, "bad/a.csv", ",".join(NAMES), ["x" + "," * 14])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_raw_csv(spark, f"{scratch_dir}/bad").collect()
    assert read_raw_csv(spark, f"{scratch_dir}/bad", mode="PERMISSIVE").first()["timestep"] is None
    write(scratch_dir, "bad/b.csv", "id,lane", ["veh1,E1_0"])
    with pytest.raises(Exception, match="no header with all columns"):
        read_raw_csv(spark, f"{scratch_dir}/bad", mode="PERMISSIVE").collect()
    write(scratch_dir, "none/b.csv", "id,lane", ["veh1,E1_0"])
    with pytest.raises(ValueError, match="names the columns"):
        read_raw_csv(spark, f"{scratch_dir}/none")


def test_large_files_are_not_read_through_for_their_headers(spark, scratch_dir, monkeypatch):
    folder = os.path.join(scratch_dir, "raw trace+é%20")
    write(folder, "a 1.csv", ",".join(NAMES), ["1,veh1" + "," * 13] * 50)
    write(folder, "b.csv", '﻿"lane",' + ",".join(NAMES[:10]), ["E1_0,2,veh2" + "," * 8, ""])
    write(folder, "blank first.csv", "", [",".join(reversed(NAMES)), "," * 13 + "veh3,3"])
    write(folder, "long.csv", ",".join([*NAMES, "x" * 70_000]), ["4,veh4" + "," * 14])
    small = rows_of(read_raw_csv(spark, folder))
    assert sorted({(r[0], r[1], r[10]) for r in small}, key=str) == [(1.0, "veh1", None), (2.0, "veh2", "E1_0"), (3.0, "veh3", None), (4.0, "veh4", None)]
    monkeypatch.setattr(files, "LARGE_FILE", 1)
    assert_same_bag(rows_of(read_raw_csv(spark, folder)), small)
    # Only files that don't start with their header are named as those to search.
    plan = files._file_headers(spark, folder, schema.USED_RAW_COLUMNS)._jdf.queryExecution().toString()
    assert "blank%20first.csv" in plan and "long.csv" in plan and "a%201.csv" not in plan


def landed(scratch_dir) -> str:
    """130 good lines of one vehicle over two files, one bad line, and a vehicle with few lines."""
    folder = os.path.join(scratch_dir, "landed here+now")
    write(folder, "x/a 1.csv", ",".join(NAMES), [f"{i},veh1,bus_bus,1,2,3,4,5,6,7,E1_0,,,,\r" for i in range(70)] + ["1,veh1,too short"])
    write(folder, "b.csv", "﻿id,timestep," + ",".join(NAMES[2:11]), [f"veh1,{i},bus_bus,1,2,3,4,5,6,7,E1_0" for i in range(60)] + ["veh2,1,x,1,2,3,4,5,6,7,E1_0"])
    return folder


def test_landed_files_become_a_cleaned_trace(spark, scratch_dir):
    target = os.path.join(scratch_dir, "cleaned")
    result = clean_csv_files(landed_files(spark.read, landed(scratch_dir)), target)
    assert (result.rows_before, result.rows_after, result.mean_samples) == (131, 130, 65.5)
    rows = result.read(spark)
    assert rows.count() == 130 and {tuple(r) for r in rows.select("id", "type", "speed_kmh").distinct().collect()} == {("veh1", "bus", 10.8)}
    assert [tuple(r) for r in result.quarantined.select("file", "line_no", "reason").collect()] == [("x/a 1.csv", 72, "field_count")]
    with pytest.raises(FileExistsError):
        clean_csv_files(landed_files(spark.read, landed(scratch_dir)), target)


def test_files_under_a_path_with_signs_keep_their_names_in_a_stream(spark, scratch_dir):
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    wait(sq.start_ingest_files(sq.landed_files_stream(spark, landed(scratch_dir)), out, checkpoint))
    counts = {r["file"]: r["count"] for r in sq.read_ingested_files(spark, out).groupBy("file").count().collect()}
    assert counts == {"x/a 1.csv": 70, "b.csv": 61}
