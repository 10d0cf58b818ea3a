"""The command line: clean a raw trace, then report on the stored result."""

from __future__ import annotations

import json
import os

import pytest

from fleetscope import schema
from fleetscope.__main__ import main
from fleetscope.operators import cleaning
from fleetscope.params import TimeSpan
from fleetscope.plans.reports import speed_report


def test_clean_then_report(spark, odd, scratch_dir, capsys):
    raw_path = os.path.join(odd, "raw_trace.parquet")
    cleaned = os.path.join(scratch_dir, "cleaned")
    assert main(["clean", "--raw", raw_path, "--out", cleaned]) == 0
    printed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    raw = spark.read.schema(schema.RAW_SCHEMA).parquet(raw_path)
    expected = cleaning.cleaning_diagnostics(cleaning.project_samples(raw)).first().asDict()
    assert printed["rows_before"] == expected["rows_before"]
    assert printed["rows_after"] == expected["rows_after"]
    assert printed["mean_samples"] == pytest.approx(expected["mean_samples"], rel=1e-12)

    listing = os.path.join(scratch_dir, "fast")
    argv = ["report", "--positions", cleaned, "--start", "2023-02-11 09:30:00", "--end", "2023-02-11 10:30:00"]
    assert main([*argv, "--listing-out", listing]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    positions = spark.read.schema(schema.CLEANED_SCHEMA).parquet(cleaned)
    report = speed_report(positions, span=TimeSpan.example())
    want = report.summary.first().asDict()
    assert set(summary) == set(want)
    for key, value in want.items():
        assert summary[key] == (pytest.approx(value, rel=1e-9, nan_ok=True) if isinstance(value, float) else value)
    assert spark.read.json(listing).count() == report.listing.count()


def test_span_needs_both_bounds(spark, scratch_dir):
    with pytest.raises(SystemExit):
        main(["report", "--positions", scratch_dir, "--start", "2023-02-11 09:30:00"])
