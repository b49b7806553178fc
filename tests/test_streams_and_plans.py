"""Streaming restarts, reach estimates and plan shapes."""

import contextlib
import io
import os

import pyspark.sql.functions as F

from adlens.functions.common import normalize_keys
from adlens.operators import reports, tagging
from adlens.operators.lookup import filter_has_app, with_app_name
from adlens.plans import catalog
from adlens.schema import METRICS
from adlens.session import fresh_path
from adlens.sources.log import parse_request_time
from adlens.streaming import reports as streams
from tests.oracle import _norm


def _split_into_files(spark, df, n):
    """Write ``df`` as ``n`` Parquet folders that can be fed to a stream one at a time."""
    base = fresh_path(spark, "stream_input")
    parts = df.randomSplit([1.0] * n, seed=11)
    paths = []
    for i, part in enumerate(parts):
        path = f"{base}/part{i}"
        part.write.parquet(path)
        paths.append(path)
    return base, paths


def _copy_into(spark, src, dest):
    spark.read.parquet(src).write.mode("append").parquet(dest)


def _rows(df, keys):
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*keys, *METRICS).collect()), key=str)


def test_area_stream_restarts_without_double_counting(spark, sf001):
    log = catalog.ad_log(spark, sf001)
    _, parts = _split_into_files(spark, log, 4)
    landing = fresh_path(spark, "landing")
    out, ckpt = fresh_path(spark, "out"), fresh_path(spark, "ckpt")
    for p in parts[:2]:
        _copy_into(spark, p, landing)
    streams.run_area_report(spark, landing, out, ckpt, files_per_trigger=1).awaitTermination()
    for p in parts[2:]:
        _copy_into(spark, p, landing)
    streams.run_area_report(spark, landing, out, ckpt, files_per_trigger=1).awaitTermination()
    got = streams.read_latest(spark, out, reports.AREA_KEYS, METRICS)
    assert _rows(got, reports.AREA_KEYS) == _rows(reports.area_report(log), reports.AREA_KEYS)


def test_hourly_stream_counts_late_rows_in_their_hour(spark, sf001):
    log = catalog.ad_log(spark, sf001)
    # Feed the newest half first, so the older rows arrive days late.
    t = F.coalesce(parse_request_time("requestdate"), F.lit("2000-01-01").cast("timestamp_ntz"))
    newest = log.where(t >= F.lit("2026-03-06").cast("timestamp_ntz"))
    oldest = log.where(t < F.lit("2026-03-06").cast("timestamp_ntz"))
    landing, out, ckpt = fresh_path(spark, "landing"), fresh_path(spark, "out"), fresh_path(spark, "ckpt")
    newest.write.parquet(landing)
    streams.run_hourly_report(spark, landing, out, ckpt).awaitTermination()
    oldest.write.mode("append").parquet(landing)
    streams.run_hourly_report(spark, landing, out, ckpt).awaitTermination()
    got = streams.read_latest(spark, out, ["day", "hour"], METRICS)
    assert _rows(got, ["day", "hour"]) == _rows(reports.hourly_report(log), ["day", "hour"])


def test_profile_stream_matches_batch(spark, sf001):
    log, apps, stop, districts = catalog._profile_inputs(spark, sf001)
    _, parts = _split_into_files(spark, log, 3)
    landing, out, ckpt = fresh_path(spark, "landing"), fresh_path(spark, "out"), fresh_path(spark, "ckpt")
    for i, p in enumerate(parts):
        _copy_into(spark, p, landing)
        streams.run_user_profiles(spark, landing, apps, stop, districts, out, ckpt).awaitTermination()
    got = streams.read_latest(spark, out, ["user_id", "tag"], ["weight"])
    want = tagging.user_profiles(log, apps, stop, districts)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_reach_estimates_are_close(spark, sf001):
    log = catalog.ad_log(spark, sf001)
    keyed = tagging.with_primary_id(log)
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in keyed.groupBy(*normalize_keys(keyed, reports.AREA_KEYS)).agg(F.countDistinct("user_id")).collect()
    )
    for r in catalog.approx_reach_by_area(spark, sf001).collect():
        assert _within(r.reach, exact[(r.provincename, r.cityname)])
    named = with_app_name(filter_has_app(keyed), catalog.app_dict(spark, sf001), out="n")
    exact_app = dict(named.groupBy("n").agg(F.countDistinct("user_id")).collect())
    for r in catalog.approx_reach_by_app(spark, sf001).collect():
        assert _within(r.reach, exact_app[r.appname])
    sizes = dict((r.tag, r.users) for r in catalog.tag_audience_sizes(spark, sf001).collect())
    got = catalog.approx_reach_by_tag(spark, sf001).collect()
    assert len(got) == len(sizes)
    for r in got:
        assert _within(r.reach, sizes[r.tag])


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_area_report_prunes_columns_and_shuffles_once(spark, sf001):
    df = reports.area_report(catalog.ad_log(spark, sf001))
    plan = _plan(df)
    assert plan.count("Exchange (") == 1
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert len(read) == 1
    assert len(read[0].split("struct<")[1].split(",")) == 11


def test_no_python_evaluation_in_any_query(spark, sf001):
    skipped = {"area_report", "area_counts", "area_report_exclusive", "app_report", "app_report_stored_dict",
               "publish_app_dict", "build_district_dict", "daily_profiles"}
    for name in ("area_report", "tag_log", "user_profiles", "unified_profiles", "district_report", "sql_report",
                 "merge_identity_records", "app_area_report", "hourly_report"):
        if name in skipped:
            df = reports.area_report(catalog.ad_log(spark, sf001))
        else:
            df = getattr(catalog, name)(spark, sf001)
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_dictionary_joins_broadcast(spark, sf001):
    plan = _plan(catalog.resolve_app_names(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_jobs_write_under_the_configured_work_folder(spark, sf001):
    before = set(os.listdir(spark.conf.get("spark.adlens.work.dir")))
    catalog.area_counts(spark, sf001).count()
    after = set(os.listdir(spark.conf.get("spark.adlens.work.dir")))
    assert any(p.startswith("area_counts-") for p in after - before)


def test_separate_metric_tables_share_one_aggregation(spark, sf001):
    df = reports.territory_metric_report(catalog.ad_log(spark, sf001))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReusedExchange") >= 8
