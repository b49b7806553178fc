"""Connected components and identity resolution against brute-force answers."""

import random

import pytest

from adlens.operators.graph import component_members, connected_components
from adlens.operators.identity import merge_identity_records, unified_profiles
from tests.helpers import lines, make_log


def union_find(vertices, edges):
    parent = {v: v for v in vertices}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _components(spark, vertices, edges):
    v = spark.createDataFrame([(x,) for x in vertices], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    return {r.id: r.component for r in connected_components(e, v).collect()}


def test_members_of_two_families_and_a_loner(spark):
    members = spark.createDataFrame(
        [(10, "ann", 31), (11, None, 5), (12, "", -1), (40, "bo", None), (41, "cy", 62), (77, "di", 44)],
        "id bigint, name string, age int",
    )
    links = spark.createDataFrame([(12, 11), (11, 10), (41, 40), (40, 41)], "src bigint, dst bigint")
    got = {r.component: [(m.id, m.name, m.age) for m in r.members] for r in component_members(members, links).collect()}
    assert got == {
        10: [(10, "ann", 31), (11, None, 5), (12, "", -1)], 40: [(40, "bo", None), (41, "cy", 62)], 77: [(77, "di", 44)]
    }


def test_a_hub_with_most_edges(spark):
    edges = [(0, i) for i in range(1, 3000)] + [(5000 + i, 5001 + i) for i in range(50)]
    got = _components(spark, [], edges)
    assert set(got.values()) == {0, 5000} and len(got) == 3051


def test_empty_isolated_self_loops_duplicates_and_edge_only_ends(spark):
    assert _components(spark, [], []) == {}
    got = _components(spark, [1, 2], [(2, 2), (3, 4), (4, 3), (3, 4), (9, 8)])
    assert got == {1: 1, 2: 2, 3: 3, 4: 3, 8: 8, 9: 8}


def test_long_chain_resolves(spark):
    n = 1000
    order = list(range(n))
    random.Random(7).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(n - 1)]
    got = _components(spark, [], edges)
    assert set(got.values()) == {0} and len(got) == n


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_union_find(spark, seed):
    rnd = random.Random(seed)
    vertices = list(range(300))
    edges = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(rnd.randrange(100, 400))]
    assert _components(spark, vertices, edges) == union_find(vertices, edges)


def test_identity_records_merge(spark):
    # Made-up identity records: tab-separated names and tag:weight pairs.
    recs = ["a\tb\tx:2\ty:1", "b\tc\tx:3", "d\tz:1\tz:4", "\tLC01:x\tMC:AA:BB", "d\td\tq:1:2"]
    got = {r.component: (r.names, dict(r.tags)) for r in merge_identity_records(lines(spark, recs)).collect()}
    assert got == {"a": (["a", "b", "c"], {"x": 5, "y": 1}), "d": (["d"], {"z": 5, "q": 1})}


def test_unlinked_ids_stay_separate_profiles(spark):
    log = make_log(spark, [dict(sessionid="1", imei="AO"), dict(sessionid="2", imei="B0")])
    apps = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    got = sorted(r.component for r in unified_profiles(log, apps, stop).collect())
    assert got == ["IM:AO", "IM:B0"]


def test_shared_secondary_id_links_profiles(spark):
    log = make_log(spark, [dict(sessionid="1", imei="A", mac="M"), dict(sessionid="2", imei="B", mac="M"),
                           dict(sessionid="3", idfa="Z")])
    apps = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    got = {r.component: (r.ids, r.tags["D000100004"]) for r in unified_profiles(log, apps, stop).collect()}
    assert got == {"DF:Z": (["DF:Z"], 1), "IM:A": (["IM:A", "IM:B", "MC:M"], 2)}


def test_unified_profiles_keep_total_tag_weight(spark, sf001):
    from pyspark.sql import functions as F

    from adlens.operators.tagging import UNIFIED_TAGGERS, tag_rows, with_primary_id
    from adlens.plans import catalog

    log, apps, stop = catalog.ad_log(spark, sf001), catalog.app_dict(spark, sf001), catalog.stop_words(spark, sf001)
    expected = tag_rows(with_primary_id(log), apps, stop, None, UNIFIED_TAGGERS, carry=("user_id",)).agg(
        F.sum("weight")).first()[0]
    profiles = unified_profiles(log, apps, stop)
    got = profiles.select(F.explode("tags")).agg(F.sum("value")).first()[0]
    assert got == expected
    ids = profiles.select(F.explode("ids")).count()
    assert ids == profiles.select(F.explode("ids")).distinct().count()
