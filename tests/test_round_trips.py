"""Report text, request times, stored answers, streams over folders and the new reports on small rows."""

import pytest
from pyspark.sql import functions as F

from adlens.operators import geo, reports
from adlens.plans import catalog, cli, jobs
from adlens.schema import METRICS
from adlens.session import fresh_path
from adlens.sinks import writers
from adlens.sources import dictionaries
from adlens.sources.log import clean_log, field_quality, ingest_raw_log, short_lines, split_log, split_log_strict
from adlens.streaming import reports as streams
from tests.helpers import lines, log_line, make_log


def test_clean_up_leaves_nothing_behind(tmp_path, spark, sf001, monkeypatch):
    from adlens import session
    from adlens.plans import catalog

    for made in ("_scratch_paths", "_scratch_tables"):
        monkeypatch.setattr(session, made, [])
    before = spark.conf.get("spark.adlens.work.dir")
    spark.conf.set("spark.adlens.work.dir", str(tmp_path / "work"))
    try:
        replaced = catalog.append_area_report(spark, sf001, "overwrite")
        assert replaced.count() == catalog.area_report(spark, sf001).count() == reports.area_report(catalog.ad_log(spark, sf001)).count()
        assert catalog.area_counts(spark, sf001).count() > 0
        (tmp_path / "work" / "of another").mkdir()
        tables = list(session._scratch_tables)
        assert len(tables) == 2 and all(spark.catalog.tableExists(t) for t in tables)
        session.clean_up(spark)
        assert not any(spark.catalog.tableExists(t) for t in tables)
        assert [p.name for p in (tmp_path / "work").iterdir()] == ["of another"]
    finally:
        spark.conf.set("spark.adlens.work.dir", before)


def test_report_text_keeps_every_name(spark):
    # Names made up to hold all that could break a line or a field.
    names = ["a\rb", "a\u0085b", "a\u2028b", "a,b", "a\\b", "a\\eb", "\\N", None, "", "a\nb", "\\c"]
    report = spark.createDataFrame([(n, n) for n in names], "appid string, appname string").select(
        "appid", "appname", *(F.lit(1).alias(m) for m in METRICS)
    )
    path = fresh_path(spark, "names")
    writers.write_report_text(report, path, ["appid", "appname"])
    back = [(r.appid, r.appname) for r in writers.read_report_text(spark, path, ["appid", "appname"]).collect()]
    assert sorted(back, key=str) == sorted([(n, n) for n in names], key=str)


def test_times_do_not_depend_on_the_session_zone(spark):
    log = make_log(spark, [{"requestdate": "2026-03-08 02:30:00"}, {"requestdate": "2026/13/08 02:30:00"}])
    found = {}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", z)
            found[z] = {(str(r.day), r.hour) for r in reports.hourly_report(log).collect()}
            assert [r.t for r in clean_log(log).select(F.col("request_time").cast("string").alias("t")).collect()] == ["2026-03-08 02:30:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found["UTC"] == found["America/New_York"] == {("2026-03-08", 2), ("None", None)}


def test_stored_answers_are_read_strictly(spark):
    # Broken and odd answers made up for the test.
    bodies = {
        '{"result":{"business":"x,y"}}': "x,y", "{'result':{'business':'x'}}": None, '{"result":{"business":"x"}} more': None,
        '{"result":{"business":"x"}},{}': None, '{"result":{"business":123,"pois":[{"tag":"t"}]}}': "t", '{"result":{"business":["a"]}}': None,
    }
    rows = [(str(i), "1", f"renderReverse&&renderReverse({b})") for i, b in enumerate(bodies)]
    got = geo.extract_districts(spark.createDataFrame(rows, "lat string, long string, body string")).orderBy(F.col("lat").cast("int"))
    assert [r.business for r in got.collect()] == list(bodies.values())


def test_a_final_line_break_is_no_part_of_a_number(spark):
    row = ingest_raw_log(lines(spark, [log_line(client="3\r")])).first()
    assert row.client == 0
    assert dictionaries.parse_identity_records(lines(spark, ["n\tLC01:5\r"])).first().tags == []
    full = ",".join(["x"] * 84 + ["\r"])
    assert split_log_strict(lines(spark, [full])).count() == 1


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_files_and_folders(spark, sf001, as_folder):
    data = sf001
    if as_folder:
        data = fresh_path(spark, "tables")
        for name in ("ad_log", "ad_log_text", "app_dict"):
            spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{data}/{name}.parquet")
    pairs = [(catalog.stream_area_report, catalog.area_counts), (catalog.stream_hourly_report, catalog.hourly_report)]
    for stream, batch in pairs:
        assert stream(spark, data).count() == batch(spark, data).count() > 0


def test_compaction_changes_nothing(spark):
    out, compacted, again = (fresh_path(spark, n) for n in ("updates", "compacted", "compacted_again"))
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]):
        spark.createDataFrame(rows, "k string, v int").write.parquet(f"{out}/batch_id={batch}")
    expected = {("a", 2), ("b", 1), ("c", 3)}
    streams.compact(spark, out, ["k"], ["v"], compacted)
    assert {tuple(r) for r in streams.read_latest(spark, out, ["k"], ["v"], compacted).collect()} == expected
    spark.createDataFrame([("b", 9)], "k string, v int").write.parquet(f"{out}/batch_id=3")
    streams.compact(spark, out, ["k"], ["v"], again, compacted)
    for base in (None, compacted, again):
        assert {tuple(r) for r in streams.read_latest(spark, out, ["k"], ["v"], base).collect()} == expected - {("b", 1)} | {("b", 9)}


def test_funnel_and_frequency(spark):
    log = make_log(spark, [
        dict(sessionid="s", requestmode=1, provincename="p"), dict(sessionid="s", requestmode=2, iseffective=1, imei="i", adplatformproviderid=7),
        dict(sessionid="s", requestmode=2, iseffective=1, imei="i", adplatformproviderid=7), dict(sessionid="s", requestmode=3, iseffective=1, provincename="q"),
        dict(sessionid="t", requestmode=1, provincename="p"), dict(sessionid="t", requestmode=3, iseffective=1), dict(sessionid="u", requestmode=2, iseffective=1),
    ])
    assert [tuple(r) for r in reports.session_funnel(log).collect()] == [("p", "", 2, 1, 1)]
    assert [tuple(r) for r in reports.frequency_report(log).collect()] == [(7, 2, 1)]


def test_raw_line_quality(spark):
    batch = lines(spark, ["too,short", log_line(client="x", lat=""), log_line(client="+7")])
    found = {r.column_name: (r.empty, r.malformed) for r in field_quality(split_log(batch)).collect()}
    assert len(found) == 85 and found["client"] == (0, 1) and found["lat"] == (2, 0)
    assert [r.value for r in short_lines(batch).collect()] == ["too,short"]


def test_profile_tags_are_the_entries_of_the_maps(spark, odd):
    maps = {(r.component, t, w) for r in catalog.unified_profiles(spark, odd).collect() for t, w in r.tags.items()}
    assert {tuple(r) for r in catalog.unified_profile_tags(spark, odd).collect()} == maps


def test_reports_by_id_and_by_columns_sum_to_the_same(spark, odd):
    total = lambda df: [round(x or 0, 6) for x in df.agg(*(F.sum(m) for m in METRICS)).first()]
    assert total(catalog.app_report_by_id(spark, odd)) == total(catalog.app_report(spark, odd))
    assert total(catalog.dimension_report_exclusive(spark, odd)) == total(catalog.area_report_exclusive(spark, odd))


def test_group_jobs_write_json(spark, odd):
    merged, members = fresh_path(spark, "merged"), fresh_path(spark, "members")
    jobs.merge_identity_records_job(spark, f"{odd}/identity_records.parquet", merged)
    jobs.component_members_job(spark, f"{odd}/members.parquet", f"{odd}/member_links.parquet", members)
    assert spark.read.json(merged).count() == catalog.merge_identity_records(spark, odd).count()
    assert spark.read.json(members).count() == catalog.component_members(spark, odd).count()


def test_command_line_passes_the_current_app_lookup(monkeypatch):
    calls = []

    def publish(*args, **options):
        """Publish."""
        calls.append((args, options))

    monkeypatch.setattr(cli, "build_session", lambda **_: "session")
    monkeypatch.setitem(cli.COMMANDS, "publish-app-dict", (publish, ["dict_path", "output_path"]))
    cli.main(["publish-app-dict", "dict", "out", "--current-path", "now"])
    assert calls == [(("session", "dict", "out"), {"current_path": "now"})]
