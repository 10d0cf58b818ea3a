"""Boundaries, NULL and NaN, empty input and parameter checks on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from fleetscope import schema, storage
from fleetscope.operators import cleaning, metrics, ordering, selection
from fleetscope.params import BoundingBox, TimeSpan
from fleetscope.plans import cleaning as cleaning_plans
from fleetscope.plans.reports import speed_report
from fleetscope.sources import files

from .compare import assert_same_bag, rows_of

NAN = float("nan")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def positions(spark, rows):
    """Cleaned-shape rows from (id, timestamp, type, lat, lon, speed) with the other measures filled."""
    full = [
        (i, t, ty, la, lo, sp, 0.0, 1.0, float(k), 2.0, "E1_0")
        for k, (i, t, ty, la, lo, sp) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schema.CLEANED_SCHEMA)


def test_time_span_is_closed(spark):
    df = positions(
        spark,
        [("a", ts(t), "car", 39.7, -105.0, 10.0) for t in ("2023-02-11 09:29:59", "2023-02-11 09:30:00", "2023-02-11 10:30:00", "2023-02-11 10:30:01")]
        + [("a", None, "car", 39.7, -105.0, 10.0)],
    )
    got = sorted(r["timestamp"] for r in selection.filter_timespan(df, TimeSpan.example()).collect())
    assert got == [ts("2023-02-11 09:30:00"), ts("2023-02-11 10:30:00")]
    reversed_span = TimeSpan.of("2023-02-11 10:30:00", "2023-02-11 09:30:00")
    assert selection.filter_timespan(df, reversed_span).count() == 0


def test_time_bounds_with_offsets_are_instants(spark):
    df = positions(spark, [("a", ts("2023-02-11 08:30:00"), "car", 39.7, -105.0, 1.0)])
    span = TimeSpan.of("2023-02-11T09:30:00+01:00", "2023-02-11T09:30:00+01:00")
    assert selection.filter_timespan(df, span).count() == 1


def test_type_match_is_exact(spark):
    df = positions(spark, [("a", ts("2023-02-11 09:45:00"), t, 39.7, -105.0, 1.0) for t in ("car", "Car", " car", None)])
    got = [r["type"] for r in selection.filter_type_timespan(df, "car", TimeSpan.example()).collect()]
    assert got == ["car"]


def test_box_edges_match_and_reversed_box_matches_nothing(spark):
    box = BoundingBox.example()
    edges = [(box.south, -105.0), (box.north, -105.0), (39.72, box.west), (39.72, box.east), (None, -105.0), (39.72, None)]
    df = positions(spark, [("a", ts("2023-02-11 09:45:00"), "car", la, lo, 1.0) for la, lo in edges])
    assert selection.filter_bbox(df, box).count() == 4
    swapped = BoundingBox.of(box.south, box.east, box.north, box.west)
    assert selection.filter_bbox(df, swapped).count() == 0


def test_negative_and_malformed_bounds(spark):
    df = positions(spark, [("a", ts("2023-02-11 09:45:00"), "car", -33.9, 18.4, 1.0)])
    assert selection.filter_bbox(df, BoundingBox.of("-34", "18", "-33", "19")).count() == 1
    with pytest.raises(ValueError):
        BoundingBox.of("39.7x", -105.0, 39.8, -104.9)
    with pytest.raises(ValueError):
        TimeSpan.of("2023-02-11 9h30", "2023-02-11 10:30:00")


def test_all_three_predicates_together(spark):
    inside = ("a", ts("2023-02-11 09:45:00"), "car", 39.72, -105.0, 1.0)
    rows = [
        inside,
        ("b", ts("2023-02-11 09:45:00"), "bus", 39.72, -105.0, 1.0),
        ("c", ts("2023-02-11 11:45:00"), "car", 39.72, -105.0, 1.0),
        ("d", ts("2023-02-11 09:45:00"), "car", 39.90, -105.0, 1.0),
    ]
    df = positions(spark, rows)
    got = selection.filter_type_timespan_bbox(df, "car", TimeSpan.example(), BoundingBox.example()).collect()
    assert [r["id"] for r in got] == ["a"]


def test_threshold_listing_is_strict_and_nan_is_above(spark):
    df = positions(spark, [(str(i), ts("2023-02-11 09:45:00"), "car", 39.7, -105.0, v) for i, v in enumerate([80.0, 80.01, None, NAN])])
    speeds = [r["speed_kmh"] for r in selection.samples_above_threshold(df, "speed_kmh", 80).collect()]
    assert sorted(speeds, key=lambda v: (math.isnan(v), v))[0] == 80.01
    assert len(speeds) == 2 and any(math.isnan(v) for v in speeds)


def test_vehicles_above_threshold_counts_null_id_once(spark):
    df = positions(spark, [(i, ts("2023-02-11 09:45:00"), "car", 39.7, -105.0, v) for i, v in [("a", 60.0), ("a", 70.0), ("b", 50.0), (None, 90.0)]])
    assert selection.vehicles_above_threshold(df, "speed_kmh", 50).first()["n_vehicles"] == 2
    with pytest.raises(TypeError):
        selection.vehicles_above_threshold(df, "speed_kmh", "50")
    with pytest.raises(TypeError):
        selection.vehicles_above_threshold(df, "speed_kmh", True)


def test_statistics_edge_values(spark):
    def stats(values):
        df = positions(spark, [("a", ts("2023-02-11 09:45:00"), "car", 39.7, -105.0, v) for v in values])
        return tuple(metrics.measure_statistics(df, "speed_kmh").first())

    assert stats([10.0, 20.0, 30.0, None]) == (20.0, 30.0, 10.0, 10.0)
    assert stats([7.0]) == (7.0, 7.0, 7.0, None)
    assert stats([]) == (None, None, None, None)
    mean, top, low, spread = stats([1.0, NAN])
    assert math.isnan(mean) and math.isnan(top) and low == 1.0 and math.isnan(spread)


def test_sort_puts_null_first_and_nan_last(spark):
    df = positions(spark, [(str(i), ts("2023-02-11 09:45:00"), "car", 39.7, -105.0, v) for i, v in enumerate([5.0, None, 0.0, NAN])])
    got = [r["speed_kmh"] for r in ordering.sort_by_speed(df).collect()]
    assert got[0] is None and got[1:3] == [0.0, 5.0] and math.isnan(got[3])


def raw_rows(spark, rows):
    full = [
        (t, i, ty, -105.0, 39.7, sp, 0.1, 1.0, float(k), 2.0, "E1_0", 0.0, 0.0, 0, 0.0)
        for k, (t, i, ty, sp) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schema.RAW_SCHEMA)


def test_conversions(spark):
    raw = raw_rows(spark, [(1.75, "a", "bus_bus", 13.89), (-1.75, "a", "veh_passenger", 13.9), (None, "a", "truck_truck", None), (0.1, "a", None, NAN)])
    got = rows_of(cleaning.project_samples(raw).select("timestamp", "type", "speed_kmh"))
    assert got[0] == (ts("2023-02-11 08:00:01"), "bus", 50.0)
    assert got[1] == (ts("2023-02-11 07:59:59"), "car", 50.04)
    assert got[2] == (None, "truck_truck", None)
    assert got[3][0] == ts("2023-02-11 08:00:00") and got[3][1] is None and math.isnan(got[3][2])


def test_cutoff_at_120_and_null_ids(spark):
    rows = [(float(k), "v119", "bus_bus", 1.0) for k in range(119)]
    rows += [(float(k), "v120", "bus_bus", 1.0) for k in range(120)]
    rows += [(float(k), "v121", "bus_bus", 1.0) for k in range(121)]
    rows += [(float(k), None, "bus_bus", 1.0) for k in range(120)]
    samples = cleaning.project_samples(raw_rows(spark, rows))
    kept = cleaning.keep_well_sampled(samples)
    assert kept.count() == 241
    assert sorted(r["id"] for r in cleaning.well_sampled_ids(samples).collect()) == ["v120", "v121"]
    assert cleaning.mean_samples_per_vehicle(samples).first()["mean_samples"] == 90.0
    assert tuple(cleaning.cleaning_row_counts(samples).first()) == (480, 241)
    assert cleaning.keep_well_sampled(kept).count() == 241


def three_cleaned_rows(spark):
    return spark.createDataFrame(
        [
            ("veh1", ts("2023-02-11 09:30:00"), "car", 39.74, -104.99, 50.0, 0.5, 120.0, 950.0, 12.5, "e1_0"),
            ("veh2", ts("2023-02-11 09:30:01"), "bus", 39.75, -104.98, 36.0, -1.2, 40.0, 300.0, 7.0, "e2_1"),
            ("veh3", ts("2023-02-11 10:30:01"), "truck_truck", 39.69, -105.04, 90.0, 0.0, 10.0, 80.0, 3.0, "e3_0"),
        ],
        schema.CLEANED_SCHEMA,
    )


def test_report_lists_over_the_whole_table_by_default(spark):
    report = speed_report(three_cleaned_rows(spark), span=TimeSpan.example())
    summary = report.summary.first()
    assert summary["mean_value"] == 43.0 and summary["n_vehicles"] == 0
    assert [r["id"] for r in report.listing.collect()] == ["veh3"]
    inside = speed_report(three_cleaned_rows(spark), span=TimeSpan.example(), listing_in_selection=True)
    assert inside.listing.count() == 0
    with pytest.raises(TypeError):
        speed_report(three_cleaned_rows(spark), threshold=True)


def test_csv_round_trip_binds_by_header_and_refuses_existing(spark, scratch_dir):
    df = three_cleaned_rows(spark).withColumn("type", F.concat(F.lit(" "), "type"))
    first = os.path.join(scratch_dir, "id_first")
    files.write_cleaned_csv(df, first)
    assert_same_bag(rows_of(files.read_cleaned_csv(spark, first)), rows_of(df))
    reordered = os.path.join(scratch_dir, "timestamp_first")
    files.write_cleaned_csv(df.select("timestamp", *[c for c in schema.CLEANED_COLUMNS if c != "timestamp"]), reordered)
    assert_same_bag(rows_of(files.read_cleaned_csv(spark, reordered)), rows_of(df))
    with pytest.raises(Exception):
        files.write_cleaned_csv(df, first)


def test_csv_timestamps_keep_their_instant(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "offset")
    os.makedirs(folder)
    header = ",".join(schema.CLEANED_COLUMNS)
    with open(os.path.join(folder, "part-0.csv"), "w") as out:
        out.write(header + "\n" + "veh1,2023-02-11T09:30:00.000+01:00,car,1,2,3,4,5,6,7,L\n")
    row = files.read_cleaned_csv(spark, folder).first()
    assert row["timestamp"] == ts("2023-02-11 08:30:00")


def test_publication_replaces_and_refuses_its_own_input(spark, scratch_dir):
    target = os.path.join(scratch_dir, "shared")
    files.publish_table(three_cleaned_rows(spark), target)
    files.publish_table(three_cleaned_rows(spark).limit(1), target)
    assert files.read_published(spark, target).count() == 1
    current = files.read_published(spark, target)
    with pytest.raises(ValueError):
        files.publish_table(current, target)


def test_incremental_cleaning_releases_earlier_rows(spark, scratch_dir):
    early = raw_rows(spark, [(float(k), "late_bloomer", "bus_bus", 1.0) for k in range(100)] + [(0.0, "early", "bus_bus", 1.0)] * 120)
    later = raw_rows(spark, [(float(k), "late_bloomer", "bus_bus", 1.0) for k in range(100, 125)] + [(1.0, "early", "bus_bus", 1.0)])
    table = os.path.join(scratch_dir, "incremental")
    assert cleaning_plans.clean_incrementally(early, table, 1)
    assert cleaning_plans.read_incremental(spark, table).count() == 120
    assert cleaning_plans.clean_incrementally(later, table, 2)
    assert not cleaning_plans.clean_incrementally(later, table, 2)
    whole = cleaning.clean(early.unionByName(later))
    assert_same_bag(rows_of(cleaning_plans.read_incremental(spark, table)), rows_of(whole))


def test_incremental_cleaning_equals_whole_cleaning_after_every_run(spark, scratch_dir):
    # Made-up batches: a vehicle stuck at 119 rows, one that crosses the cutoff
    # only in the third batch, repeated rows and rows without an id.
    stuck = [(float(k), "stuck", "car_car", 2.0) for k in range(119)]
    three_step = [(float(k), "three_step", "taxi_taxi", 3.0) for k in range(120)]
    no_id = [(5.0, None, "car_car", 1.0)] * 3
    repeated = [(7.0, "twins", "bus_bus", 4.0)] * 200
    batches = [
        raw_rows(spark, stuck[:60] + three_step[:50] + no_id + repeated[:100]),
        raw_rows(spark, stuck[60:] + three_step[50:100] + no_id),
        raw_rows(spark, three_step[100:] + repeated[100:]),
    ]
    for rollup_every in (2, 32):
        table = os.path.join(scratch_dir, f"incremental_odd_{rollup_every}")
        so_far = None
        for run, batch in enumerate(batches, start=1):
            assert cleaning_plans.clean_incrementally(batch, table, run, rollup_every=rollup_every)
            so_far = batch if so_far is None else so_far.unionByName(batch)
            assert_same_bag(rows_of(cleaning_plans.read_incremental(spark, table)), rows_of(cleaning.clean(so_far)))
        ids = {r["id"] for r in cleaning_plans.read_incremental(spark, table).select("id").distinct().collect()}
        assert ids == {"three_step", "twins"}
    assert os.path.isdir(os.path.join(scratch_dir, "incremental_odd_2", "counts_all"))


def test_what_an_incremental_run_writes_does_not_grow(spark, scratch_dir):
    """Ten made-up batches of vehicles that stay below the cutoff."""
    table = os.path.join(scratch_dir, "incremental_long")
    for run in range(1, 11):
        batch = raw_rows(spark, [(float(run), f"veh{k}", "car_car", 2.0) for k in range(50)])
        assert cleaning_plans.clean_incrementally(batch, table, run)
    written = spark.read.parquet(f"{table}/rows").groupBy("run").count().collect()
    assert len(written) == 10 and {r["count"] for r in written} == {50}
    assert cleaning_plans.read_incremental(spark, table).count() == 0


def test_stored_cleaning_reports_the_diagnostics_of_its_input(spark, odd, scratch_dir):
    raw = spark.read.schema(schema.RAW_SCHEMA).parquet(os.path.join(odd, "raw_trace.parquet"))
    samples = cleaning.project_samples(raw)
    assert samples.where(F.col("id").isNull()).count() > 0
    result = cleaning_plans.clean_trace(raw, os.path.join(scratch_dir, "cleaned_odd"))
    expected = cleaning.cleaning_diagnostics(samples).first()
    assert (result.rows_before, result.rows_after) == (expected["rows_before"], expected["rows_after"])
    assert result.mean_samples == pytest.approx(expected["mean_samples"], rel=1e-12)
    assert result.rows_before == raw.count()
    assert_same_bag(rows_of(result.read(spark)), rows_of(cleaning.clean(raw)))
    assert result.read(spark).count() == result.rows_after


def test_one_of_two_attempts_at_a_batch_counts(spark, scratch_dir):
    for number, folder in [(2, "b"), (1, "x.y"), (2, "a")]:
        storage.commit_folder(spark, scratch_dir, number, folder)
    assert storage.committed_folders(spark, scratch_dir) == {1: "x.y", 2: "a"}
    assert storage.committed_folders(spark, f"{scratch_dir}/none") == {}
