"""Ingest, metric and report operators on hand-built rows."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from adlens.functions.metrics import row_contributions
from adlens.operators import reports
from adlens.operators.lookup import app_report, resolve_app_names
from adlens.plans import catalog, jobs
from adlens.session import fresh_path
from adlens.sinks import writers
from adlens.sources import dictionaries
from adlens.sources import log as logsrc
from tests.helpers import lines, log_line, make_log


def test_split_keeps_wide_lines(spark):
    rows = [",".join(["a"] * n) for n in (84, 85, 86)] + [",".join(["a"] * 84) + ","]
    got = sorted(len(r.fields) for r in logsrc.split_log(lines(spark, rows)).collect())
    assert got == [85, 85, 86]


def test_strict_split_drops_trailing_empty_fields(spark):
    rows = [",".join(["a"] * n) for n in (84, 85, 86)] + [",".join(["a"] * 84) + ","]
    got = [len(r.fields) for r in logsrc.split_log_strict(lines(spark, rows)).collect()]
    assert got == [85]


def test_integer_fields_parse_strictly(spark):
    # Made-up log lines with deliberately broken numbers.
    raws = ["", "x", "1.5", " 1", "2147483648", "+7"]
    # Put each raw value into requestmode (position 8).
    texts = []
    for i, raw in enumerate(raws):
        fields = log_line(sessionid=f"s{i}").split(",")
        fields[8] = raw
        texts.append(",".join(fields))
    got = {r.sessionid: r.requestmode for r in logsrc.ingest_raw_log(lines(spark, texts)).collect()}
    assert [got[f"s{i}"] for i in range(len(raws))] == [0, 0, 0, 0, 0, 7]


def test_double_fields_default_to_zero(spark):
    fields = log_line(sessionid="s").split(",")
    fields[41] = "x"
    fields[75] = " 1e3"
    row = logsrc.ingest_raw_log(lines(spark, [",".join(fields)])).first()
    assert row.winprice == 0.0 and row.adpayment == 1000.0


def test_text_round_trip_matches_typed_rows(spark):
    rows = [
        dict(sessionid="a", requestmode=1, processnode=3, winprice=2.5, provincename="P", cityname=""),
        dict(sessionid="b", iseffective=1, adpayment=7.0, appname="名字", mediatype=2),
    ]
    typed = make_log(spark, rows)
    parsed = logsrc.ingest_raw_log(lines(spark, [log_line(**r) for r in rows]))
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, typed.collect()))


def test_clean_log_blanks_and_times(spark):
    log = make_log(
        spark,
        [
            dict(sessionid="a", appname="null", requestdate="2016-10-01 18:19:17"),
            dict(sessionid="b", appname="   ", requestdate="2016/10/01 18:19:17"),
            dict(sessionid="c", appname="x", requestdate="junk"),
        ],
    )
    got = {r.sessionid: r for r in logsrc.clean_log(log).collect()}
    assert got["a"].appname is None and got["b"].appname is None and got["c"].appname == "x"
    ts = datetime.datetime(2016, 10, 1, 18, 19, 17)
    assert got["a"].request_time == ts and got["b"].request_time == ts
    assert got["c"].request_time is None


def test_app_dict_last_listing_wins_and_short_lines_drop(spark, tmp_path):
    path = tmp_path / "apps.txt"
    path.write_text("1\tOld\tc\t1\tid1\n2\tShort\tc\n3\tNew\tc\t1\tid1\n4\tOther\tc\t1\tid2\n\n")
    got = {r.appid: r.appname for r in dictionaries.read_app_dict(spark, str(path)).collect()}
    assert got == {"id1": "New", "id2": "Other"}


def test_stop_words_are_exact_lines(spark):
    got = {r.word for r in dictionaries.read_stop_words(lines(spark, ["Error", "error", "error ", "error"])).collect()}
    assert got == {"Error", "error", "error "}


def _contrib(spark, mode, **row):
    return make_log(spark, [row]).select(row_contributions(mode)).first()


def test_out_of_range_process_node(spark):
    ind = _contrib(spark, "independent", requestmode=1, processnode=4)
    exc = _contrib(spark, "exclusive", requestmode=1, processnode=4)
    assert (ind.raw_requests, ind.valid_requests, ind.ad_requests) == (1, 1, 0)
    assert (exc.raw_requests, exc.valid_requests, exc.ad_requests) == (0, 0, 0)


def test_winning_bid_in_both_modes(spark):
    row = dict(iseffective=1, isbilling=1, isbid=1, adorderid=5, iswin=1, winprice=2000.0, adpayment=1000.0)
    ind = _contrib(spark, "independent", **row)
    exc = _contrib(spark, "exclusive", **row)
    assert (ind.bids, ind.wins, ind.spend, ind.cost) == (1, 1, 2.0, 1.0)
    assert (exc.bids, exc.wins, exc.spend, exc.cost) == (1, 0, 0.0, 0.0)


def test_null_flags_count_as_zero(spark):
    log = make_log(spark, [dict(sessionid="a", requestmode=1, processnode=1)]).withColumn(
        "iseffective", F.lit(None).cast("int")
    )
    row = reports.area_report(log).first()
    assert row.raw_requests == 1 and row.impressions == 0 and row.bids == 0


def test_rates_are_null_on_zero_divisor(spark):
    log = make_log(spark, [dict(requestmode=2, iseffective=1)])
    row = reports.report_rates(reports.area_report(log)).first()
    assert row.win_rate is None and row.click_rate == 0.0


def test_city_in_two_provinces_stays_apart(spark):
    log = make_log(
        spark,
        [dict(provincename="P1", cityname="C", requestmode=1, processnode=1),
         dict(provincename="P2", cityname="C", requestmode=1, processnode=1)],
    )
    got = reports.territory_metric_report(log).collect()
    assert sorted((r.provincename, r.raw_requests) for r in got) == [("P1", 1), ("P2", 1)]


def test_laws_hold_on_tables(spark, sf001):
    from adlens.plans import catalog

    report = reports.area_report(catalog.ad_log(spark, sf001))
    bad = report.where(
        (F.col("ad_requests") > F.col("valid_requests")) | (F.col("valid_requests") > F.col("raw_requests"))
    )
    assert bad.count() == 0
    totals = catalog.area_counts(spark, sf001).agg(F.sum("ct")).first()[0]
    assert totals == catalog.ad_log(spark, sf001).count()


def test_row_metrics_sum_to_report(spark, sf001):
    from adlens.plans import catalog

    log = catalog.ad_log(spark, sf001)
    per_row = log.select("provincename", "cityname", *row_contributions("exclusive"))
    summed = per_row.groupBy(
        F.coalesce("provincename", F.lit("")).alias("provincename"),
        F.coalesce("cityname", F.lit("")).alias("cityname"),
    ).agg(*[F.sum(m).alias(m) for m in ("raw_requests", "bids", "wins", "clicks")])
    direct = reports.area_report(log, "exclusive").select("provincename", "cityname", "raw_requests", "bids", "wins", "clicks")
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, direct.collect()))


def test_app_names_resolve_from_row_dictionary_or_default(spark):
    log = make_log(
        spark,
        [dict(sessionid="own", appid="a1", appname="Mine"),
         dict(sessionid="dict", appid="a1"),
         dict(sessionid="miss", appid="zz"),
         dict(sessionid="none")],
    )
    apps = spark.createDataFrame([("a1", "FromDict")], "appid string, appname string")
    got = {r.sessionid: r.resolved_name for r in resolve_app_names(log, apps).collect()}
    assert got == {"own": "Mine", "dict": "FromDict", "miss": "未知"}
    stored = {r.appname for r in app_report(log, apps, default=None).collect()}
    assert stored == {"Mine", "FromDict", None}


def test_duplicate_dictionary_ids_do_not_multiply_rows(spark):
    log = make_log(spark, [dict(sessionid="x", appid="a1")])
    raw = lines(spark, ["1\tA\tc\t1\ta1", "2\tB\tc\t1\ta1"]).withColumn("pos", F.monotonically_increasing_id())
    apps = dictionaries.parse_app_dict(raw)
    assert resolve_app_names(log, apps).count() == 1


def test_report_text_round_trip_keeps_null_and_commas(spark):
    df = spark.createDataFrame(
        [("a,b", 1, 1, 1, 1, 1, 0.5, 0.25, 1, 1), (None, 2, 2, 2, 2, 2, 1.0, 2.0, 2, 2)],
        "appname string, raw_requests bigint, valid_requests bigint, ad_requests bigint, bids bigint, "
        "wins bigint, spend double, cost double, impressions bigint, clicks bigint",
    )
    out = fresh_path(spark, "text")
    writers.write_report_text(df, out, ["appname"])
    back = writers.read_report_text(spark, out, ["appname"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_sql_table_sink_refuses_an_existing_table(spark, sf001):
    name = "area_report_once"
    settings = {"table": name, "path": fresh_path(spark, "table")}
    jobs.area_report_job(spark, os.path.join(sf001, "ad_log.parquet"), settings)
    assert spark.table(name).count() > 0
    with pytest.raises(Exception):
        jobs.area_report_job(spark, os.path.join(sf001, "ad_log.parquet"), settings)


def test_area_counts_job_writes_one_file(spark, sf001):
    out = fresh_path(spark, "counts")
    jobs.area_counts_job(spark, os.path.join(sf001, "ad_log.parquet"), out)
    jobs.area_counts_job(spark, os.path.join(sf001, "ad_log.parquet"), out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1


def test_partitioned_write_reads_back_unchanged(spark):
    log = make_log(spark, [dict(sessionid="a", provincename="", cityname="01"),
                           dict(sessionid="b", provincename="P", cityname="C")])
    out = fresh_path(spark, "partitioned")
    writers.write_partitioned(log, out)
    back = logsrc.read_log_parquet(spark, out, partition_columns=("provincename", "cityname"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, log.collect()))


def test_hourly_report_groups_unparsable_times(spark):
    log = make_log(
        spark,
        [dict(requestdate="2026-03-02 05:10:00", requestmode=1, processnode=1),
         dict(requestdate="2026/03/02 05:59:59", requestmode=1, processnode=1),
         dict(requestdate="", requestmode=1, processnode=1)],
    )
    got = {(r.day, r.hour): r.raw_requests for r in reports.hourly_report(log).collect()}
    assert got == {(datetime.date(2026, 3, 2), 5): 2, (None, None): 1}


def test_csv_reader_keeps_short_rows(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(log_line(sessionid="a", requestmode=2) + "\nb,1\n")
    got = {r.sessionid: r.requestmode for r in logsrc.read_log_csv(spark, str(path)).collect()}
    assert got["a"] == 2 and got["b"] is None


def test_bzip2_lines_ingest_to_parquet(spark, tmp_path):
    import bz2

    # Made-up log lines, plus one deliberately short line that must be dropped.
    rows = [dict(sessionid="a", requestmode=1, provincename="P"), dict(sessionid="b", winprice=3.5)]
    path = tmp_path / "log.bz2"
    path.write_bytes(bz2.compress(("\n".join(log_line(**r) for r in rows) + "\nshort,line\n").encode()))
    out = fresh_path(spark, "ingested")
    jobs.ingest_job(spark, str(path), "gzip", out)
    back = logsrc.read_log_parquet(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, make_log(spark, rows).collect()))


def test_json_log_reader_round_trip(spark, tmp_path):
    from adlens.schema import LOG_SCHEMA

    log = make_log(spark, [dict(sessionid="a", requestmode=2, keywords="k|w")])
    out = str(tmp_path / "json")
    writers.write_json(log, out)
    back = logsrc.read_log_json(spark, out, LOG_SCHEMA)
    assert back.collect() == log.collect()
    inferred = logsrc.read_log_json(spark, out)
    assert inferred.first().sessionid == "a"


def test_json_log_takes_little_disk(spark, tmp_path):
    rows = make_log(spark, [dict(sessionid=str(i), requestmode=2, keywords="k|w") for i in range(500)])
    rows.write.parquet(str(tmp_path / "ad_log.parquet"))
    plain = str(tmp_path / "plain")
    writers.write_json(rows, plain)
    back = catalog.json_log(spark, str(tmp_path))
    size = lambda files: sum(os.path.getsize(f.removeprefix("file://")) for f in files)
    assert size(back.inputFiles()) * 4 < size(spark.read.text(plain).inputFiles())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_filters_on_ids_and_box(spark):
    from adlens.operators.lookup import filter_geo_box, filter_has_user_id

    log = make_log(spark, [dict(sessionid="a", macsha1="x", lat="30", long="100"),
                           dict(sessionid="b", lat="3", long="100")])
    assert [r.sessionid for r in filter_has_user_id(log).collect()] == ["a"]
    assert [r.sessionid for r in filter_geo_box(log).collect()] == ["a"]


def test_results_ignore_partitioning(spark, sf001):
    from adlens.plans import catalog
    from tests.oracle import spark_rows

    log = catalog.ad_log(spark, sf001)
    base = spark_rows(reports.area_report(log))
    for n in (1, 3, 17):
        shuffled = log.repartition(n, "sessionid")
        assert spark_rows(reports.area_report(shuffled)) == base
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert spark_rows(reports.area_report(log)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_upsert_replaces_adds_and_keeps(spark):
    from adlens.operators.lookup import upsert_lookup

    current = spark.createDataFrame([("a", "old"), ("b", "keep"), (None, "nullkey")], "k string, v string")
    updates = spark.createDataFrame([("a", "new"), ("c", None)], "k string, v string")
    got = sorted(map(tuple, upsert_lookup(current, updates, "k").collect()), key=str)
    assert got == sorted([("a", "new"), ("b", "keep"), (None, "nullkey"), ("c", None)], key=str)


def test_command_line_runs_a_job(spark, sf001):
    from adlens.plans import cli

    out = fresh_path(spark, "cli_counts")
    cli.main(["area-counts", os.path.join(sf001, "ad_log.parquet"), out])
    back = spark.read.schema("provincename string, cityname string, ct bigint").json(out)
    assert back.agg(F.sum("ct")).first()[0] == spark.read.parquet(os.path.join(sf001, "ad_log.parquet")).count()
    with pytest.raises(SystemExit):
        cli.main(["no-such-job"])
