"""Every job that SQL can state, compared with that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from fleetscope.jobs import cleaning as jc
from fleetscope.jobs import files as jf
from fleetscope.jobs import movements as jv
from fleetscope.jobs import positions as jp
from fleetscope.jobs import zones as jz

from .compare import assert_matches_sql, assert_same_bag, rows_of
from .conftest import duck_for

CASES = [
    (jc.scan_raw_trace, jc.RAW_TRACE_AS_STORED_SQL),
    (jc.rename_columns, jc.RAW_POSITIONS_RENAMED_SQL),
    (jc.drop_unused_columns, jc.RAW_USED_COLUMNS_SQL),
    (jc.project_samples, jc.CONVERTED_RAW_SQL),
    (jc.speed_to_kmh, jc.SPEEDS_IN_KMH_SQL),
    (jc.timestep_to_timestamp, jc.ABSOLUTE_TIMESTAMPS_SQL),
    (jc.normalize_vehicle_type, jc.SHORT_VEHICLE_TYPES_SQL),
    (jc.samples_per_vehicle, jc.SAMPLES_PER_VEHICLE_SQL),
    (jc.well_sampled_ids, jc.WELL_SAMPLED_IDS_SQL),
    (jc.keep_well_sampled, jc.CLEANED_TRACE_SQL),
    (jc.mean_samples_per_vehicle, jc.MEAN_SAMPLES_PER_VEHICLE_SQL),
    (jc.cleaning_row_counts, jc.ROWS_BEFORE_AND_AFTER_CUTOFF_SQL),
    (jc.preview_samples, jc.PREVIEW_ROW_COUNT_SQL),
    (jc.raw_type_counts, jc.RAW_TYPE_COUNTS_SQL),
    (jc.well_sampled_vehicles_by_type, jc.WELL_SAMPLED_VEHICLES_BY_TYPE_SQL),
    (jc.trace_quality_summary, jc.RAW_DEFECT_TOTALS_SQL),
    (jc.validate_raw_trace, jc.RAW_ROWS_WITH_FIRST_DEFECT_SQL),
    (jc.clean_trace, jc.CLEANED_TRACE_SQL),
    (jc.clean_and_report, jc.EXAMPLE_HOUR_REPORT_FROM_RAW_SQL),
    (jc.publish_cleaned_trace, jc.CLEANED_TRACE_SQL),
    (jc.cleaning_diagnostics, jc.CLEANING_DIAGNOSTICS_SQL),
    (jp.scan_positions, jp.POSITIONS_AS_STORED_SQL),
    (jp.filter_timespan, jp.SAMPLES_IN_EXAMPLE_HOUR_SQL),
    (jp.filter_type_timespan, jp.BUS_SAMPLES_IN_EXAMPLE_HOUR_SQL),
    (jp.filter_bbox, jp.SAMPLES_IN_EXAMPLE_BOX_SQL),
    (jp.filter_type_bbox, jp.CAR_SAMPLES_IN_EXAMPLE_BOX_SQL),
    (jp.filter_type_timespan_bbox, jp.CAR_SAMPLES_IN_EXAMPLE_HOUR_AND_BOX_SQL),
    (jp.samples_above_threshold, jp.SAMPLES_ABOVE_80_SQL),
    (jp.measure_statistics, jp.SPEED_STATISTICS_SQL),
    (jp.vehicles_above_threshold, jp.VEHICLES_ABOVE_50_SQL),
    (jp.speed_report, jp.EXAMPLE_HOUR_REPORT_SQL),
    (jp.report_with_listing_in_selection, jp.SAMPLES_ABOVE_80_IN_EXAMPLE_HOUR_SQL),
    (jp.speed_stats_by_type, jp.SPEED_STATS_BY_TYPE_SQL),
    (jp.speed_stats_by_vehicle, jp.SPEED_STATS_BY_VEHICLE_SQL),
    (jp.speed_stats_by_quarter_hour, jp.SPEED_STATS_BY_QUARTER_HOUR_SQL),
    (jp.lane_speed_stats, jp.LANE_SPEED_STATS_SQL),
    (jp.speed_histogram, jp.SPEED_HISTOGRAM_SQL),
    (jp.samples_per_type_and_hour, jp.SAMPLES_PER_TYPE_AND_HOUR_SQL),
    (jp.vehicle_summary, jp.VEHICLE_SUMMARY_SQL),
    (jp.deduplicate_positions, jp.DISTINCT_POSITIONS_SQL),
    (jp.validate_positions, jp.POSITIONS_WITH_FIRST_DEFECT_SQL),
    (jp.type_spelling_variants, jp.TYPE_SPELLING_VARIANTS_SQL),
    (jp.batch_speed_reports, jp.BATCH_REPORTS_SQL),
    (jp.request_selection_sizes, jp.REQUEST_SELECTION_SIZES_SQL),
    (jp.vehicles_seen_above, jp.VEHICLES_SEEN_ABOVE_50_SQL),
    (jz.zone_speed_stats, jz.ZONE_SPEED_STATS_SQL),
    (jz.zone_type_counts, jz.ZONE_TYPE_COUNTS_SQL),
    (jz.zone_hour_vehicle_counts, jz.ZONE_HOUR_VEHICLE_COUNTS_SQL),
    (jz.zone_counts, jz.ZONE_COUNTS_SQL),
    (jz.vehicles_in_zone_during_span, jz.VEHICLES_IN_ZONE_DURING_EXAMPLE_HOUR_SQL),
    (jz.zone_name_lookup, jz.ZONE_NAME_LOOKUP_SQL),
    (jf.write_cleaned_csv, jf.POSITIONS_AS_STORED_SQL),
    (jf.export_fast_samples, jf.SAMPLES_ABOVE_80_SQL),
    (jv.vehicle_trips, jv.VEHICLE_TRIPS_SQL),
    (jv.trips_between_zones, jv.TRIPS_BETWEEN_ZONES_SQL),
    (jv.speeding_episodes, jv.SPEEDING_EPISODES_SQL),
    (jv.turning_counts, jv.TURNING_COUNTS_SQL),
    (jv.resample_traces, jv.RESAMPLED_TRACES_SQL),
    (jv.vehicle_positions_at, jv.VEHICLE_POSITIONS_AT_SQL),
    (jv.vehicle_encounters, jv.VEHICLE_ENCOUNTERS_SQL),
    (jv.congestion_periods, jv.CONGESTION_PERIODS_SQL),
    (jv.compare_traces, jv.COMPARED_TRACES_SQL),
    (jv.speed_cube, jv.SPEED_CUBE_SQL),
]

# Ordered results: (job, SQL, positions of the columns that fix the order).
# Rows equal on those columns may come in either order, so the whole rows are
# compared as bags (the first ``width`` columns) and the ordering columns row by row.
_SPEED_KEY = [5, 0, 1, 8]
ORDERED = [
    (jp.sort_by_speed, jp.SAMPLES_BY_SPEED_SQL, _SPEED_KEY, 11),
    (jp.slowest_samples, jp.SLOWEST_20_SAMPLES_SQL, _SPEED_KEY, 11),
    (jp.fastest_vehicles, jp.TEN_FASTEST_VEHICLES_SQL, [0, 1, 2], 3),
    (
        jp.slowest_samples_by_type,
        jp.SLOWEST_20_SAMPLES_PER_TYPE_SQL + " ORDER BY type NULLS FIRST, rank",
        [2, 11, 5, 0, 1, 8],
        12,
    ),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    from .conftest import tables_root
    import os

    tables_dir = os.path.join(tables_root(), folder)
    assert_matches_sql(job(spark, tables_dir), duck_for(tables_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key,width", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_job_matches_sql(spark, job, sql, key, width, folder):
    from .conftest import tables_root
    import os

    tables_dir = os.path.join(tables_root(), folder)
    df = job(spark, tables_dir)
    if "rank" in df.columns and "type" in df.columns:
        df = df.orderBy(df["type"].asc_nulls_first(), "rank")
    actual = rows_of(df)
    expected = duck_for(tables_dir).execute(sql).fetchall()
    assert_same_bag([r[:width] for r in actual], [r[:width] for r in expected])
    assert_same_bag([tuple(r[i] for i in key) for r in actual], [tuple(r[i] for i in key) for r in expected], ordered=True)
