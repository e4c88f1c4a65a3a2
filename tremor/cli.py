"""Run one catalog job over a folder of tables and write its result.

    python -m tremor JOB FOLDER OUTPUT [--format parquet|json|csv] [--master local[8]]
    python -m tremor --list

``FOLDER`` holds the tables (``quake_rows.parquet``, ``lookup_requests.parquet`` ...,
and ``catalog`` once an ingest has written it). ``ingest`` writes ``catalog`` and
``quarantine`` into ``OUTPUT``; with ``--csv``, ``FOLDER`` is a CSV export file or a folder of them.
"""

from __future__ import annotations

import argparse
import sys

from tremor.plans import catalog, forecast, hotspots, lookup, magnitude
from tremor.session import build_session
from tremor.sources.csv_exports import ingest_csv, read_export_lines
from tremor.sources.tables import ingest_folder, write_ingest_into

JOBS = {
    fn.__name__: fn
    for fn in [
        catalog.ingest_exports, catalog.ingest_quarantine, catalog.normalize_times, catalog.normalize_locations,
        catalog.normalize_magnitudes, catalog.ingest_quality_report, catalog.upsert_catalog,
        catalog.quarantine_report, catalog.event_history, catalog.mark_aftershocks, catalog.ingest_csv_files,
        catalog.parse_export_lines, catalog.parse_export_lines_quarantine, catalog.nest_events,
        catalog.flatten_events, catalog.format_events, catalog.event_distances, catalog.filter_earthquakes,
        catalog.filter_time_range, catalog.filter_date_range, catalog.filter_radius, catalog.filter_min_magnitude,
        catalog.sort_by_magnitude,
        lookup.historical_lookup, lookup.lookup_summary, lookup.batch_lookup, lookup.batch_lookup_summary,
        lookup.radius_join, lookup.validate_lookup_requests,
        hotspots.count_by_place, hotspots.top_places, hotspots.rank_hotspots, hotspots.hotspot_events,
        hotspots.approx_top_places, hotspots.top_hotspots, hotspots.batch_hotspots,
        hotspots.validate_hotspot_requests, hotspots.daily_place_counts_report,
        forecast.annual_rate, forecast.forecast_probability, forecast.forecast_by_magnitude,
        forecast.batch_forecast, forecast.hotspot_forecast, forecast.forecast_grid,
        forecast.place_exceedance_probability, forecast.magnitude_frequency_law, forecast.forecast_backtest,
        forecast.forecast_by_address, magnitude.nearest_earthquakes,
        forecast.validate_forecast_requests,
        magnitude.magnitude_features, magnitude.train_test_split, magnitude.fit_magnitude_model,
        magnitude.training_summary, magnitude.score_holdout, magnitude.holdout_residuals,
        magnitude.residual_band_count, magnitude.residual_autocorrelation, magnitude.model_convergence_history,
        magnitude.pearson_matrix, magnitude.spearman_matrix, magnitude.approx_spearman_matrix,
        magnitude.model_diagnostics, magnitude.predict_magnitude, magnitude.batch_predict_magnitude,
        magnitude.validate_magnitude_points,
    ]
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m tremor", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, or 'ingest'")
    parser.add_argument("folder", nargs="?", help="folder of tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--csv", action="store_true", help="ingest CSV exports instead of a folder of tables")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(["ingest", *sorted(JOBS)]))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    spark = build_session(args.master)
    if args.job == "ingest":
        if args.csv:
            write_ingest_into(ingest_csv(read_export_lines(spark, args.folder)), args.output)
        else:
            ingest_folder(spark, args.folder, args.output)
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    writer = JOBS[args.job](spark, args.folder).write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
