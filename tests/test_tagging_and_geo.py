"""Taggers, profiles and location operators on hand-built rows."""

import os

from pyspark.sql import functions as F

from adlens.functions.geo import with_geohash
from adlens.functions.ids import user_ids
from adlens.operators import geo, tagging
from adlens.plans import jobs
from adlens.session import fresh_path
from tests.helpers import make_log

EMPTY_APPS = "appid string, appname string"


def _tags(spark, rows, taggers, stop=(), districts=(), apps=(), rules=None):
    log = make_log(spark, rows)
    stop_df = spark.createDataFrame([(w,) for w in stop], "word string")
    dist_df = spark.createDataFrame(list(districts), "geohash string, business string")
    apps_df = spark.createDataFrame(list(apps), EMPTY_APPS)
    out = tagging.tag_rows(log, apps_df, stop_df, dist_df, taggers, rules=rules)
    return sorted((r.sessionid, r.tag, r.weight) for r in out.collect())


def test_ad_slot_codes_pad_to_two_digits(spark):
    rows = [dict(sessionid=str(v), adspacetype=v) for v in (0, 9, 10, 123)]
    assert _tags(spark, rows, ("ad_slot",)) == [("10", "LC10", 1), ("123", "LC123", 1), ("9", "LC09", 1)]


def test_device_and_area_tags_look_at_their_own_column(spark):
    rows = [dict(sessionid="s", device="", provincename="", cityname="C1")]
    assert _tags(spark, rows, ("device_model", "area")) == [("s", "ZCC1", 1)]


def test_network_tags_ignore_case(spark):
    log = make_log(spark, [dict(sessionid="a", networkmannername="wifi"), dict(sessionid="b", networkmannername="5G"),
                           dict(sessionid="c")]).withColumn(
        "networkmannername", F.when(F.col("sessionid") == "c", F.lit(None)).otherwise(F.col("networkmannername")))
    got = sorted((r.sessionid, r.tag) for r in tagging.tag_rows(log, taggers=("network",)).collect())
    assert got == [("a", "D000300001"), ("b", "D000300005"), ("c", "D000300005")]


def test_carrier_names_must_match_exactly(spark):
    rows = [dict(sessionid="a", ispname="移动"), dict(sessionid="b", ispname=" 移动")]
    assert [t for _, t, _ in _tags(spark, rows, ("carrier",))] == ["D000400001", "D000400004"]


def test_keywords_trim_filter_and_count_once(spark):
    rows = [dict(sessionid="s", keywords="ab| abc |abc|eightchr|ninechars|error|\tabc")]
    assert _tags(spark, rows, ("keywords",), stop=["error"]) == [("s", "Kabc", 1), ("s", "Keightchr", 1)]


def test_district_tags_split_and_deduplicate(spark):
    rows = [dict(sessionid="s", lat="39.92324", long="116.3906"), dict(sessionid="out", lat="3", long="100")]
    got = _tags(spark, rows, ("districts",), districts=[("wx4g0ec1", "a,,b,a")])
    assert got == [("s", "BSa", 1), ("s", "BSb", 1)]


def test_app_tag_from_row_or_dictionary_only(spark):
    rows = [dict(sessionid="own", appname="N"), dict(sessionid="dict", appid="a1"), dict(sessionid="miss", appid="zz")]
    assert _tags(spark, rows, ("app",), apps=[("a1", "D")]) == [("dict", "APPD", 1), ("own", "APPN", 1)]


def test_secondary_ids_weigh_zero_and_win_ties(spark):
    rows = [dict(sessionid="s", imei="i1", mac="m1", idfa="f1")]
    got = _tags(spark, rows, ("secondary_ids", "os"), rules=[("DF:F1", "true")])
    assert got == [("s", "D000100004", 1), ("s", "DF:F1", 0), ("s", "MC:M1", 0)]


def test_custom_rule_equal_to_keyword_counts_once(spark):
    rows = [dict(sessionid="s", keywords="abc", iswin=1)]
    got = _tags(spark, rows, ("keywords",), rules=[("Kabc", "iswin = 1"), ("WON", "iswin = 1"), ("NO", "NULL")])
    assert got == [("s", "Kabc", 1), ("s", "WON", 1)]


def test_id_priority_order(spark):
    cols = ["imei", "idfa", "mac", "androidid", "openudid", "imeimd5", "idfamd5", "macmd5", "androididmd5",
            "openudidmd5", "imeisha1", "idfasha1", "macsha1", "androididsha1", "openudidsha1"]
    full = make_log(spark, [{c: "v" for c in cols}]).select(user_ids().alias("ids")).first().ids
    assert [i.split(":")[0] for i in full] == ["IM", "DF", "MC", "AD", "OU", "IMM", "DFM", "MCM", "ADM", "OUM",
                                             "IMS", "DFS", "MCS", "ADS", "OUS"]
    two = make_log(spark, [dict(macmd5="ab", openudid="cd")]).select(user_ids().alias("ids")).first().ids
    assert two == ["OU:CD", "MCM:AB"]


def test_profile_weights_sum_to_nonzero_tag_occurrences(spark, sf001):
    from adlens.plans import catalog

    log, apps, stop, districts = catalog._profile_inputs(spark, sf001)
    keyed = tagging.with_primary_id(log)
    occurrences = tagging.tag_rows(keyed, apps, stop, districts, carry=("user_id",)).where("weight > 0")
    expected = dict(occurrences.groupBy("user_id").count().collect())
    profiles = tagging.user_profiles(log, apps, stop, districts)
    got = dict(profiles.groupBy("user_id").agg(F.sum("weight")).collect())
    assert got == expected


def test_daily_profiles_rerun_replaces_only_that_day(spark, sf001):
    out = fresh_path(spark, "daily")
    args = [os.path.join(sf001, f"{t}.parquet") for t in ("ad_log", "app_dict", "stop_words", "district_dict")]
    jobs.daily_profiles_job(spark, *args, "d1", out)
    jobs.daily_profiles_job(spark, *args, "d2", out)
    first = sorted(map(tuple, jobs.read_daily_profiles(spark, out, "d1").collect()))
    jobs.daily_profiles_job(spark, *args, "d1", out)
    assert sorted(map(tuple, jobs.read_daily_profiles(spark, out, "d1").collect())) == first
    assert jobs.read_daily_profiles(spark, out, "d2").count() == len(first)
    assert sorted(d for d in os.listdir(out) if d.startswith("day=")) == ["day=d1", "day=d2"]


def test_render_sorts_by_tag_not_by_text(spark):
    profiles = spark.createDataFrame([("u", "a", 1), ("u", "a!", 2)], "user_id string, tag string, weight bigint")
    assert tagging.render_profiles(profiles).first().tags == "a:1,a!:2"


def test_known_geohashes(spark):
    pts = [("57.64911", "10.40744", "u4pruydq"), ("39.92324", "116.3906", "wx4g0ec1"),
           ("31.2304", "121.4737", "wtw3sjq6"), ("45", "90", "y0000000"), ("x", "1", None), ("91", "0", None)]
    df = spark.createDataFrame(pts, "lat string, long string, want string")
    for r in with_geohash(df).collect():
        assert r.geohash == r.want, r


def test_box_is_strict(spark):
    log = make_log(spark, [dict(lat=v, long="100") for v in ("3", "3.5", "54", "x", "NaN")])
    assert [r.lat for r in geo.distinct_coordinates(log).collect()] == ["3.5"]


def test_district_extraction_falls_back_to_first_poi(spark):
    # Made-up geocoder answers, some deliberately malformed.
    prefix = "renderReverse&&renderReverse("
    bodies = [
        ("1", prefix + '{"result":{"business":"","pois":[{"tag":"a(b)"},{"tag":"x"}]}})', "a(b)"),
        ("2", prefix + '{"result":{"business":"b1,b2","pois":[]}})', "b1,b2"),
        ("3", prefix + '{"result":{"business":"","pois":[]}})', None),
        ("4", prefix + '{"status":1,"msg":', None),
        ("5", None, None),
        ("6", '{"result":{"business":"nope"}}', None),
    ]
    df = spark.createDataFrame(bodies, "lat string, body string, want string").withColumn("long", F.lit("0"))
    got = {r.lat: r.business for r in geo.extract_districts(df).collect()}
    assert got == {b[0]: b[2] for b in bodies}


def test_answers_that_name_a_key_twice_keep_their_district(spark):
    body = 'renderReverse&&renderReverse({"result":{"business":"a,b","x":1,"x":2}})'
    responses = spark.createDataFrame([("39.92324", "116.3906", body)], "lat string, long string, body string")
    assert geo.extract_districts(responses).first().business == "a,b"
    current = spark.createDataFrame([], "geohash string, business string")
    log = make_log(spark, [dict(lat="39.92324", long="116.3906")])
    assert [r.business for r in geo.build_district_dict(log, responses, current).collect()] == ["a,b"]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_district_dict_upsert_keeps_other_cells(spark):
    log = make_log(spark, [dict(lat="39.92324", long="116.3906")])
    prefix = "renderReverse&&renderReverse("
    responses = spark.createDataFrame(
        [("39.92324", "116.3906", prefix + '{"result":{"business":"z,y"}})'),
         ("39.92324", "116.3906", prefix + '{"result":{"business":"a"}})')],
        "lat string, long string, body string",
    )
    current = spark.createDataFrame([("wx4g0ec1", "old"), ("other", "keep")], "geohash string, business string")
    got = dict(geo.build_district_dict(log, responses, current).collect())
    assert got == {"wx4g0ec1": "a", "other": "keep"}


def test_profiles_export_as_one_json_record_per_user(spark, sf001):
    import json

    out = fresh_path(spark, "profiles_json")
    args = [os.path.join(sf001, f"{t}.parquet") for t in ("ad_log", "app_dict", "stop_words", "district_dict")]
    jobs.user_profiles_job(spark, *args, "d1", out)
    records = [json.loads(line) for f in os.listdir(out) if f.startswith("part-")
               for line in open(os.path.join(out, f), encoding="utf-8")]
    from adlens.plans import catalog

    profiles = catalog.user_profiles(spark, sf001)
    assert len(records) == profiles.select("user_id").distinct().count()
    want = {(r.user_id, r.tag): r.weight for r in profiles.collect()}
    got = {(rec["user_id"], k): v for rec in records for k, v in rec["tags"].items()}
    assert got == want


def test_district_fallback_path_is_configurable(spark):
    prefix = "renderReverse&&renderReverse("
    df = spark.createDataFrame(
        [("1", "0", prefix + '{"result":{"business":"","places":[{"label":"L"}]}})')],
        "lat string, long string, body string",
    )
    got = geo.extract_districts(df, fallback_list="places", fallback_field="label").first().business
    assert got == "L"


def test_rule_path_without_firing_rules_equals_builtin_tags(spark, sf001):
    from adlens.plans import catalog

    log, apps, stop, districts = catalog._profile_inputs(spark, sf001)
    builtin = tagging.tag_log(log, apps, stop, districts)
    never = tagging.custom_tags(log, apps, stop, districts, [("NEVER", "1 = 0")])
    empty = tagging.custom_tags(log, apps, stop, districts, [])
    rows = sorted(map(tuple, builtin.collect()))
    assert sorted(map(tuple, never.collect())) == rows
    assert sorted(map(tuple, empty.collect())) == rows


def _bisect_geohash(lat: float, lon: float, precision: int = 8) -> str:
    """Textbook geohash: halve the longitude and latitude ranges in turn, longitude first."""
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_rng, lon_rng = [-90.0, 90.0], [-180.0, 180.0]
    bits, even = [], True
    while len(bits) < 5 * precision:
        rng, v = (lon_rng, lon) if even else (lat_rng, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
        even = not even
    return "".join(alphabet[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, len(bits), 5))


def test_geohash_matches_bisection_on_random_points(spark):
    import random

    rnd = random.Random(5)
    pts = [(round(rnd.uniform(-89.9, 89.9), 6), round(rnd.uniform(-179.9, 179.9), 6)) for _ in range(300)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pts], "lat string, long string")
    got = {(r.lat, r.long): r.geohash for r in with_geohash(df).collect()}
    for a, b in pts:
        assert got[(str(a), str(b))] == _bisect_geohash(a, b), (a, b)
