"""Command-line entry points for the batch jobs, for ``spark-submit`` or ``python -m``.

Example::

    spark-submit --py-files adlens.zip adlens/plans/cli.py \
        area-counts /data/adlog/ad_log.parquet /reports/area_counts
    python -m adlens.plans.cli area-counts /data/adlog/ad_log.parquet /reports/area_counts

Each sub-command takes the same positional paths as its job function in
:mod:`adlens.plans.jobs`; the session comes from :func:`adlens.session.build_session`,
so the master and any other setting come from ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import sys

from adlens.plans import jobs
from adlens.session import build_session

# Sub-command name, job function, positional argument names.
COMMANDS = {
    "ingest": (jobs.ingest_job, ["input_path", "codec", "output_path"]),
    "area-report": (jobs.area_report_job, ["input_path"]),
    "area-counts": (jobs.area_counts_job, ["input_path", "output_path"]),
    "area-report-text": (jobs.area_report_text_job, ["input_path", "output_path"]),
    "app-report": (jobs.app_report_job, ["log_path", "dict_path", "output_path"]),
    "publish-app-dict": (jobs.publish_app_dict_job, ["dict_path", "output_path"]),
    "app-report-stored-dict": (jobs.app_report_stored_dict_job, ["log_path", "lookup_path", "output_path"]),
    "build-district-dict": (
        jobs.build_district_dict_job, ["log_path", "responses_path", "current_path", "output_path"]
    ),
    "user-profiles": (
        jobs.user_profiles_job,
        ["log_path", "dict_path", "stop_path", "districts_path", "day", "output_path"],
    ),
    "daily-profiles": (
        jobs.daily_profiles_job,
        ["log_path", "dict_path", "stop_path", "districts_path", "day", "output_path"],
    ),
    "unified-profiles": (
        jobs.unified_profiles_job, ["log_path", "dict_path", "stop_path", "day", "output_path"]
    ),
    "merge-identity-records": (jobs.merge_identity_records_job, ["input_path", "output_path"]),
    "component-members": (jobs.component_members_job, ["vertices_path", "edges_path", "output_path"]),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="adlens", description="Run one adlens batch job.")
    sub = p.add_subparsers(dest="command", required=True)
    for name, (fn, args) in COMMANDS.items():
        cmd = sub.add_parser(name, help=(fn.__doc__ or "").strip().splitlines()[0])
        for a in args:
            cmd.add_argument(a)
        if name == "ingest":
            cmd.add_argument("--partitioned", action="store_true", help="partition by province and city")
        if name == "publish-app-dict":
            cmd.add_argument("--current-path", help="published lookup that the dictionary updates")
        if name == "area-report":
            cmd.add_argument("--table", help="SQL table name (else spark.adlens.sql.table)")
    return p


def main(argv: list[str] | None = None) -> None:
    opts = parser().parse_args(argv)
    fn, names = COMMANDS[opts.command]
    spark = build_session(app_name=f"adlens-{opts.command}")
    values = [getattr(opts, a) for a in names]
    if opts.command == "ingest":
        fn(spark, *values, partitioned=opts.partitioned)
    elif opts.command == "publish-app-dict":
        fn(spark, *values, current_path=opts.current_path)
    elif opts.command == "area-report":
        settings = jobs.sql_settings(spark, table=opts.table)
        if "table" not in settings:
            raise SystemExit("area-report needs --table or spark.adlens.sql.table")
        fn(spark, *values, settings)
    else:
        fn(spark, *values)


if __name__ == "__main__":
    main(sys.argv[1:])
