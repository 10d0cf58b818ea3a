"""Command line: clean a raw trace, or report on a cleaned one.

    python -m fleetscope clean  --raw RAW --out CLEANED [--format csv|parquet] [--min-samples 120]
    python -m fleetscope report --positions CLEANED [--format csv|parquet]
                                [--start "2023-02-11 09:30:00" --end "2023-02-11 10:30:00"]
                                [--type car] [--box SOUTH WEST NORTH EAST]
                                [--measure speed_kmh] [--threshold 50] [--listing-threshold 80]
                                [--listing-in-selection] [--listing-out PATH]

Bounds are checked before any data is read. The summary is printed as one
JSON object; the listing of fast samples is written as JSON records in
parallel when ``--listing-out`` is given.
"""

from __future__ import annotations

import argparse
import json
import sys

from . import schema
from .params import BoundingBox, TimeSpan
from .session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetscope")
    sub = parser.add_subparsers(dest="command", required=True)

    clean = sub.add_parser("clean", help="clean a raw trace into a new table")
    clean.add_argument("--raw", required=True)
    clean.add_argument("--out", required=True)
    clean.add_argument("--format", choices=["csv", "parquet"], default="parquet")
    clean.add_argument("--min-samples", type=int, default=schema.MIN_SAMPLES)

    report = sub.add_parser("report", help="speed statistics for one selection")
    report.add_argument("--positions", required=True)
    report.add_argument("--format", choices=["csv", "parquet"], default="parquet")
    report.add_argument("--start")
    report.add_argument("--end")
    report.add_argument("--type", dest="vehicle_type")
    report.add_argument("--box", nargs=4, metavar=("SOUTH", "WEST", "NORTH", "EAST"))
    report.add_argument("--measure", default="speed_kmh", choices=schema.MEASURES)
    report.add_argument("--threshold", type=float, default=schema.REPORT_THRESHOLD)
    report.add_argument("--listing-threshold", type=float, default=schema.LISTING_THRESHOLD)
    report.add_argument("--listing-in-selection", action="store_true")
    report.add_argument("--listing-out")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "report":
        if (args.start is None) != (args.end is None):
            raise SystemExit("give both --start and --end, or neither")
        span = TimeSpan.of(args.start, args.end) if args.start is not None else None
        box = BoundingBox.of(*args.box) if args.box else None

    spark = build_session(args.master) if args.master else build_session()
    from .plans.cleaning import clean_trace
    from .plans.reports import speed_report
    from .sources.files import export_records, read_cleaned_csv, read_raw_csv, write_cleaned_csv
    from .sources.tables import read_positions, read_raw_trace

    if args.command == "clean":
        raw = read_raw_csv(spark, args.raw) if args.format == "csv" else read_raw_trace(spark, args.raw)
        if args.format == "csv":
            from .operators.cleaning import cleaning_diagnostics, clean, project_samples

            write_cleaned_csv(clean(raw, args.min_samples), args.out)
            diag = cleaning_diagnostics(project_samples(raw), args.min_samples).first().asDict()
        else:
            result = clean_trace(raw, args.out, args.min_samples)
            diag = {"rows_before": result.rows_before, "rows_after": result.rows_after, "mean_samples": result.mean_samples}
        print(json.dumps(diag))
        return 0

    positions = read_cleaned_csv(spark, args.positions) if args.format == "csv" else read_positions(spark, args.positions)
    report = speed_report(
        positions,
        vehicle_type=args.vehicle_type,
        span=span,
        box=box,
        measure=args.measure,
        threshold=args.threshold,
        listing_threshold=args.listing_threshold,
        listing_in_selection=args.listing_in_selection,
    )
    print(json.dumps(report.summary.first().asDict()))
    if args.listing_out:
        export_records(report.listing, args.listing_out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
