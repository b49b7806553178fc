"""Audiences, click credits, reach and device groups over several batches, against brute force on invented rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from adlens.operators import audiences, reach
from adlens.operators.attribution import click_attribution, one_row_per_click
from adlens.operators.identity import identity_components, update_identity_groups
from adlens.schema import LOG_SCHEMA
from adlens.streaming.attribution import read_click_attribution, run_click_attribution
from tests.helpers import log_row, make_log

DAY = datetime(2026, 3, 2)


def profiles(spark, rows):
    return spark.createDataFrame(rows, "user_id string, tag string, weight long")


def test_similarity_equals_the_cosine_by_hand(spark):
    draw = random.Random(1)
    rows = {(f"u{draw.randrange(40)}", f"t{draw.randrange(12)}"): draw.randrange(5) for _ in range(300)}
    rows |= {("zero", "t1"): 0, ("apart", "other"): 3, ("twin a", "t1"): 7, ("twin b", "t1"): 7}
    seed = {f"u{i}" for i in range(9)}
    summed = Counter()
    for (user, tag), weight in rows.items():
        summed[tag] += weight * (user in seed)
    wanted = {}
    for user in {u for u, _ in rows} - seed:
        own = {t: w for (u, t), w in rows.items() if u == user}
        lengths = math.hypot(*own.values()) * math.hypot(*summed.values())
        wanted[user] = sum(w * summed[t] for t, w in own.items()) / lengths if lengths else 0.0
    table = profiles(spark, [(*k, w) for k, w in rows.items()])
    got = {r.user_id: r.score for r in audiences.similarity_to_seed(table, spark.createDataFrame([(s,) for s in seed], "user_id string")).collect()}
    assert got.keys() == wanted.keys() and all(math.isclose(got[u], wanted[u], abs_tol=1e-12) for u in got)
    assert got["twin a"] == got["twin b"] and got["zero"] == got["apart"] == 0
    nobody = audiences.similarity_to_seed(table, spark.createDataFrame([], "user_id string"))
    assert nobody.count() == len({u for u, _ in rows}) and nobody.where("score <> 0").isEmpty()


def test_audience_rules(spark):
    rows = [
        {"imei": "a", "client": 1, "networkmannername": "WIFI"}, {"imei": "a", "mac": "m", "client": 1}, {"imei": "b", "client": 1},
        {"imei": "c", "client": 1, "networkmannername": "wifi"}, {"imei": "c", "idfa": "i", "client": 2}, {"client": 1}, {"imei": "a", "mac": "m", "client": 1},
    ]
    apps, stop = spark.createDataFrame([], "appid string, appname string"), spark.createDataFrame([], "word string")
    inputs = make_log(spark, rows), apps, stop, spark.createDataFrame([], "geohash string, business string")
    chosen = lambda **rule: sorted(tuple(r) for r in audiences.export_audience(*inputs, **rule).collect())
    android, wifi, ios = "D000100001", "D000300001", "D000100002"
    a, b, c = [("IM:A", "IM:A"), ("IM:A", "MC:M")], [("IM:B", "IM:B")], [("IM:C", "DF:I"), ("IM:C", "IM:C")]
    assert chosen(all_of=[android, wifi], none_of=[ios]) == a
    assert chosen(all_of=[android, wifi, wifi]) == a + c
    assert chosen(none_of=[ios]) == a + b
    assert chosen() == a + b + c
    assert chosen(all_of=[android], none_of=[android]) == []


def events(seed, n=400):
    draw = random.Random(seed)
    for _ in range(n):
        at = (DAY + timedelta(seconds=draw.randrange(60))).strftime("%Y-%m-%d %H:%M:%S")
        yield {
            "sessionid": f"s{draw.randrange(12)}", "requestmode": draw.choice([1, 2, 2, 3]), "iseffective": draw.choice([1, 1, 1, 0, None]),
            "requestdate": draw.choice([at] * 9 + ["", None, "no time"]), "adcreativeid": draw.choice([None, 1, 2, 3]),
        }


def credits_by_hand(rows):
    when = lambda r: datetime.strptime(r["requestdate"], "%Y-%m-%d %H:%M:%S") if (r["requestdate"] or "").startswith("2026") else None
    found = Counter()
    for click in rows:
        if click["requestmode"] == 3 and click["iseffective"] == 1:
            at, shown = when(click), defaultdict(list)
            for r in rows:
                if r["requestmode"] == 2 and r["iseffective"] == 1 and r["sessionid"] == click["sessionid"] and at and when(r) and when(r) <= at:
                    shown[when(r)].append(r["adcreativeid"])
            last = max(shown, default=None)
            found[click["sessionid"], at, last, min((c for c in shown.get(last, []) if c is not None), default=None)] += 1
    return found


def test_clicks_are_credited_to_the_impression_before(spark):
    rows = list(events(2))
    assert Counter(tuple(r) for r in click_attribution(make_log(spark, rows)).collect()) == credits_by_hand(rows)


def test_many_clicks_of_one_second(spark, monkeypatch):
    monkeypatch.setattr("adlens.operators.attribution._CLICKS_AT_ONCE", 3)
    credits = spark.createDataFrame([("a", DAY, n, DAY, n) for n in (1, 3, 4, 10)], "sessionid string, clicked_at timestamp, clicks long, shown_at timestamp, adcreativeid int")
    assert Counter(r.adcreativeid for r in one_row_per_click(credits).collect()) == {n: n for n in (1, 3, 4, 10)}


def test_streamed_credits_are_corrected_and_survive_a_restart(spark, tmp_path):
    rows = list(events(3))
    landing, out, progress = (str(tmp_path / d) for d in ("landing", "out", "progress"))
    for part in range(4):
        # Every run but the first goes on from the saved progress.
        spark.createDataFrame([log_row(**r) for r in rows[part::4]], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = run_click_attribution(spark, landing, out, progress)
        query.awaitTermination()
        arrived = [r for i, r in enumerate(rows) if i % 4 <= part]
        assert Counter(tuple(r) for r in read_click_attribution(spark, out).collect()) == credits_by_hand(arrived)


def test_reach_from_stored_summaries(spark):
    draw = random.Random(4)
    rows = [(f"d{min(draw.randrange(3000), draw.randrange(3000))}", draw.choice(["p", "q", None]), draw.choice([0, 1, 2, 9, 10])) for _ in range(9000)]
    log = make_log(spark, [{"imei": i, "provincename": p, "requestdate": f"{DAY + timedelta(days=d)}"} for i, p, d in rows] + [{"imei": "x"}, {"requestdate": str(DAY)}])
    seen = defaultdict(set)
    for device, province, day in rows:
        seen[province or "", day].add(device)
    summaries = reach.daily_reach_summaries(log).cache()
    near = lambda got, exact: abs(got - exact) <= max(0.05 * exact, 2)
    found = reach.rolling_reach(summaries).collect()
    assert {(r.provincename, (r.day - date(2026, 3, 2)).days) for r in found} == set(seen)
    for r in found:
        day = (r.day - date(2026, 3, 2)).days
        week = set().union(*(seen.get((r.provincename, d), set()) for d in range(day - 6, day + 1)))
        assert near(r.day_reach, len(seen[r.provincename, day])) and near(r.week_reach, len(week))
    for r in reach.reach_between(summaries, "2026-03-03", "2026-03-11").collect():
        assert near(r.reach, len(set().union(*(seen[r.provincename, d] for d in (1, 2, 9)))))


def test_groups_of_several_batches_equal_a_full_run(spark):
    draw = random.Random(5)
    batches = [[{"imei": f"i{draw.randrange(150)}", "mac": draw.choice(["", f"m{draw.randrange(150)}"])} for _ in range(60)] for _ in range(3)]
    stored = identity_components(make_log(spark, batches[0]))
    for n in (2, 3):
        updated = update_identity_groups(stored, make_log(spark, batches[n - 1])).cache()
        whole = {r.user_id: r.component for r in identity_components(make_log(spark, sum(batches[:n], []))).collect()}
        before = {r.user_id: r.component for r in stored.collect()}
        assert {r.user_id: (r.component, r.previous) for r in updated.collect()} == {i: (c, before.get(i)) for i, c in whole.items()}
        assert updated.count() == len(whole)
        stored = updated.select("user_id", "component")
