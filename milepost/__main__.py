"""Command line: ``python -m milepost JOB TABLES_DIR [options]``.

Runs one job over the tables in TABLES_DIR on a local session and writes
its result as Parquet to the folder given by ``--out`` (or prints a sample).
``--id``, ``--since`` and ``--years`` choose the detector and years of jobs that
take them.  Jobs with the same ``--store`` build on what the last one left there.  On a cluster, call the job functions from ``milepost.plans`` and
``milepost.streaming`` in a session of your own instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from milepost.plans import (archive, coverage, documents, history, history_table, incremental, ordered, quality, revisions,
                            roster, store_reports, sync)
from milepost.session import local_session
from milepost.sources import slices
from milepost.streaming import district, history as streaming_history, roster as streaming_roster
from milepost.streaming import sync as streaming_sync

JOBS = {
    "yearly_history": history.yearly_history,
    "yearly_history_since": history.yearly_history_since,
    "yearly_history_in_years": history.yearly_history_in_years,
    "history_table_refresh": history_table.history_table_refresh,
    "ordered_history": ordered.ordered_history,
    "ordered_roster": ordered.ordered_roster,
    "balanced_slices": slices.balanced_slices,
    "detector_history": history.detector_history,
    "complete_history": history.complete_history,
    "history_year_summary": history.history_year_summary,
    "history_documents": documents.history_documents,
    "write_documents": documents.write_documents,
    "count_records": documents.count_records,
    "sync_documents": sync.sync_documents,
    "sync_recent_years": sync.sync_recent_years,
    "sync_listed_years": sync.sync_listed_years,
    "sync_one_detector": sync.sync_one_detector,
    "sync_changed_detectors": incremental.sync_changed_detectors,
    "sync_dry_run": sync.sync_dry_run,
    "deliver_batches": sync.deliver_batches,
    "orphan_documents": sync.orphan_documents,
    "store_year_coverage": sync.store_year_coverage,
    "read_documents": store_reports.read_documents,
    "fetch_documents": store_reports.fetch_documents,
    "scan_document_range": store_reports.scan_document_range,
    "store_conflicts": store_reports.store_conflicts,
    "resolve_conflicts": revisions.resolve_conflicts,
    "attribute_archive": archive.attribute_archive,
    "stored_history": store_reports.stored_history,
    "store_field_types": store_reports.store_field_types,
    "active_roster": roster.active_roster,
    "active_roster_legacy": roster.active_roster_legacy,
    "service_span": roster.service_span,
    "district_latest": roster.district_latest,
    "first_last_attributes": roster.first_last_attributes,
    "retired_detectors": roster.retired_detectors,
    "district_roster_summary": roster.district_roster_summary,
    "district_release_gaps": coverage.district_release_gaps,
    "freeway_neighbours": coverage.freeway_neighbours,
    "collapse_versions": quality.collapse_versions,
    "ingest_metadata": quality.ingest_metadata,
    "missing_lookups_report": quality.missing_lookups_report,
    "duplicate_snapshots": quality.duplicate_snapshots,
    "orphan_snapshots": quality.orphan_snapshots,
    "lookup_conflicts": quality.lookup_conflicts,
    "approx_detectors_per_year": quality.approx_detectors_per_year,
    "postmile_numeric": quality.postmile_numeric_report,
    "point_geojson": quality.point_geojson_report,
    "configuration_changes": quality.configuration_changes,
    "streaming_yearly_history": streaming_history.streaming_yearly_history,
    "streaming_district_latest": district.streaming_district_latest,
    "streaming_active_roster": streaming_roster.streaming_active_roster,
    "streaming_document_sync": streaming_sync.streaming_document_sync,
}


# Options and the parameters of jobs that they set.
OPTIONS = {"id": ("detector_id",), "since": ("since_year",), "years": ("years",),
           "store": ("store_root", "table_root", "state_root", "archive_root", "outbox")}


def job_arguments(job, options: dict) -> dict:
    """Keyword arguments of ``job`` for the given options; fails for one that it doesn't take."""
    taken, found = inspect.signature(job).parameters, {}
    for option, value in options.items():
        names = [name for name in OPTIONS[option] if name in taken]
        if value is not None and not names:
            raise ValueError(f"this job has no option --{option}")
        found |= {name: value for name in names[:1] if value is not None}
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--out", default=None, help="folder for the result as Parquet")
    parser.add_argument("--id", default=None, help="one detector")
    parser.add_argument("--since", type=int, default=None, help="a year; later ones count too")
    parser.add_argument("--years", type=lambda text: [int(year) for year in text.split(",") if year], default=None,
                        help="a list of years, such as 2013,2014")
    parser.add_argument("--store", default=None, help="folder of the store, table or state that the job continues")
    args = parser.parse_args(argv)
    try:
        chosen = job_arguments(JOBS[args.job], {option: getattr(args, option) for option in OPTIONS})
    except ValueError as error:
        parser.error(f"{args.job}: {error}")
    spark = local_session(cores=args.cores)
    result = JOBS[args.job](spark, args.tables_dir, **chosen)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
