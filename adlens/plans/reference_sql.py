"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states, over the raw tables registered as views under their
table names (``ad_log``, ``ad_log_text``, ``app_dict``, ...), what one query
of :mod:`adlens.plans.catalog` returns. The tests run both and compare. The
statements are written for plain clarity, not speed: connected components,
for instance, is a keyed recursive label propagation.
"""

from __future__ import annotations

from adlens.functions.geo import GEOHASH_ALPHABET
from adlens.schema import LOG_COLUMNS

# Flags with NULL read as 0, and the bid (B) and win (W) conditions.
_RM = "coalesce(requestmode, 0)"
_PN = "coalesce(processnode, 0)"
_EFF = "coalesce(iseffective, 0) = 1"
_B = f"({_EFF} AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 AND coalesce(adorderid, 0) <> 0)"
_W = f"({_EFF} AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1)"
_XW = f"({_W} AND NOT {_B})"


def _metric_predicates(mode: str) -> dict[str, str]:
    if mode == "independent":
        raw, valid, win = f"{_PN} >= 1", f"{_PN} >= 2", _W
    else:
        raw, valid, win = f"{_PN} IN (1, 2, 3)", f"{_PN} IN (2, 3)", _XW
    return {
        "raw_requests": f"{_RM} = 1 AND {raw}",
        "valid_requests": f"{_RM} = 1 AND {valid}",
        "ad_requests": f"{_RM} = 1 AND {_PN} = 3",
        "bids": _B,
        "wins": win,
        "impressions": f"{_RM} = 2 AND {_EFF}",
        "clicks": f"{_RM} = 3 AND {_EFF}",
    }


def _metric_sums(mode: str) -> str:
    p = _metric_predicates(mode)
    win = p["wins"]
    cols = [f"CAST(count_if({p[m]}) AS BIGINT) AS {m}" for m in
            ("raw_requests", "valid_requests", "ad_requests", "bids", "wins")]
    cols.append(f"CAST(sum(CASE WHEN {win} THEN coalesce(winprice, 0) / 1000.0::DOUBLE ELSE 0.0 END) AS DOUBLE) AS spend")
    cols.append(f"CAST(sum(CASE WHEN {win} THEN coalesce(adpayment, 0) / 1000.0::DOUBLE ELSE 0.0 END) AS DOUBLE) AS cost")
    cols += [f"CAST(count_if({p[m]}) AS BIGINT) AS {m}" for m in ("impressions", "clicks")]
    return ",\n  ".join(cols)


def _metric_row(mode: str, prefix: str = "") -> str:
    p = _metric_predicates(mode)
    win = p["wins"]
    cols = [f"CAST(CASE WHEN {p[m]} THEN 1 ELSE 0 END AS BIGINT) AS {prefix}{m}" for m in
            ("raw_requests", "valid_requests", "ad_requests", "bids", "wins")]
    cols.append(f"CASE WHEN {win} THEN coalesce(winprice, 0) / 1000.0::DOUBLE ELSE 0.0 END AS {prefix}spend")
    cols.append(f"CASE WHEN {win} THEN coalesce(adpayment, 0) / 1000.0::DOUBLE ELSE 0.0 END AS {prefix}cost")
    cols += [f"CAST(CASE WHEN {p[m]} THEN 1 ELSE 0 END AS BIGINT) AS {prefix}{m}" for m in ("impressions", "clicks")]
    return ",\n  ".join(cols)


IND = _metric_sums("independent")
EXC = _metric_sums("exclusive")

AREA_KEYS = "coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname"


def _report(keys: str, group: str, source: str = "ad_log", mode_sql: str = IND) -> str:
    return f"SELECT {keys},\n  {mode_sql}\nFROM {source}\nGROUP BY {group}"


AREA_REPORT = _report(AREA_KEYS, "ALL")


def _by(col: str, text: bool) -> str:
    key = f"coalesce({col}, '') AS {col}" if text else col
    return _report(key, "ALL")


MEDIA_REPORT = _by("mediatype", False)
CHANNEL_REPORT = _by("adplatformproviderid", False)
OS_REPORT = _by("client", False)
NETWORK_REPORT = _by("networkmannername", True)
CARRIER_REPORT = _by("ispname", True)
DEVICE_TYPE_REPORT = _by("devicetype", False)
AD_SLOT_REPORT = _by("adspacetype", False)
DIMENSION_REPORT = _report(
    "mediatype, adplatformproviderid, client, coalesce(networkmannername, '') AS networkmannername",
    "ALL",
)

# Request time in either log layout; NULL when neither parses.
REQUEST_TIME = (
    "coalesce(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S'), try_strptime(requestdate, '%Y/%m/%d %H:%M:%S'))"
)
HOURLY_REPORT = f"""
SELECT CAST(t AS DATE) AS day, CAST(hour(t) AS INTEGER) AS hour,
  {IND}
FROM (SELECT *, {REQUEST_TIME} AS t FROM ad_log)
GROUP BY ALL"""

AREA_COUNTS = f"SELECT {AREA_KEYS}, CAST(count(*) AS BIGINT) AS ct FROM ad_log GROUP BY ALL"

AREA_RATES = f"""
SELECT *, CASE WHEN bids = 0 THEN NULL ELSE wins / bids END AS win_rate,
  CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS click_rate
FROM ({AREA_REPORT})"""

TERRITORY_METRIC_REPORT = f"SELECT * FROM ({AREA_REPORT}) WHERE raw_requests > 0"

FILTERED_COUNTS = f"""
SELECT {AREA_KEYS}, CAST(count(*) AS BIGINT) AS n
FROM ad_log WHERE requestmode = 3 AND iseffective = 1 GROUP BY ALL"""

PAIR_METRICS = f"""
SELECT provincename, cityname, bids, wins FROM ({AREA_REPORT}) WHERE bids > 0 AND wins > 0"""

ROW_METRICS = f"""
SELECT sessionid, requestmode,
  {_metric_row("independent")},
  {_metric_row("exclusive", "x_")}
FROM ad_log"""

# Raw log lines parsed into the typed columns the reports read.
_INT = "coalesce(CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+') THEN TRY_CAST(f[{i}] AS INTEGER) END, 0)"
_DBL = "coalesce(TRY_CAST(f[{i}] AS DOUBLE), 0.0)"
_TEXT_FIELDS = {
    "adorderid": (2, _INT), "requestmode": (8, _INT), "appid": (13, None), "appname": (14, None),
    "provincename": (24, None), "cityname": (25, None), "iseffective": (30, _INT),
    "isbilling": (31, _INT), "processnode": (35, _INT), "isbid": (39, _INT),
    "winprice": (41, _DBL), "iswin": (42, _INT), "adpayment": (75, _DBL),
}


def _text_log() -> str:
    cols = []
    for name, (pos, fmt) in _TEXT_FIELDS.items():
        i = pos + 1
        cols.append(f"f[{i}] AS {name}" if fmt is None else fmt.format(i=i) + f" AS {name}")
    return (
        "(SELECT " + ", ".join(cols) + " FROM (SELECT string_split(value, ',') AS f FROM ad_log_text)"
        " WHERE len(f) >= 85)"
    )


TEXT_LOG = _text_log()

SPLIT_LOG = "SELECT f AS fields FROM (SELECT string_split(value, ',') AS f FROM ad_log_text) WHERE len(f) >= 85"

AREA_REPORT_EXCLUSIVE = _report("provincename, cityname", "ALL", TEXT_LOG, EXC)

# The app dictionary: field 4 is the id, field 1 the name; the last listing of an id wins.
PARSE_APP_DICT = """
SELECT f[5] AS appid, arg_max(f[2], rn) AS appname
FROM (SELECT string_split(value, chr(9)) AS f, row_number() OVER () AS rn FROM app_dict)
WHERE len(f) >= 5
GROUP BY 1"""

PUBLISH_APP_DICT = PARSE_APP_DICT

APP_REPORT = f"""
SELECT coalesce(CASE WHEN coalesce(l.appname, '') <> '' THEN l.appname END, d.appname, '未知') AS appname,
  {EXC}
FROM {TEXT_LOG} l LEFT JOIN ({PARSE_APP_DICT}) d ON coalesce(l.appid, '') = d.appid
WHERE coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> ''
GROUP BY 1"""

APP_REPORT_STORED_DICT = f"""
SELECT coalesce(CASE WHEN coalesce(l.appname, '') <> '' THEN l.appname END, d.appname) AS appname,
  {EXC}
FROM {TEXT_LOG} l LEFT JOIN ({PARSE_APP_DICT}) d ON coalesce(l.appid, '') = d.appid
WHERE coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> ''
GROUP BY 1"""

_RESOLVED = (
    "coalesce(CASE WHEN coalesce(l.appname, '') <> '' THEN l.appname END, d.appname, '未知')"
)
_APP_JOIN = f"ad_log l LEFT JOIN ({PARSE_APP_DICT}) d ON coalesce(l.appid, '') = d.appid"
_HAS_APP = "(coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> '')"

RESOLVE_APP_NAMES = f"""
SELECT l.sessionid, l.requestmode, l.appid, {_RESOLVED} AS resolved_name
FROM {_APP_JOIN} WHERE {_HAS_APP}"""

APP_AREA_REPORT = f"""
SELECT {_RESOLVED} AS appname, coalesce(l.provincename, '') AS provincename,
  coalesce(l.cityname, '') AS cityname,
  {IND}
FROM {_APP_JOIN} WHERE {_HAS_APP}
GROUP BY ALL"""

READ_STOP_WORDS = "SELECT DISTINCT value AS word FROM stop_words"

DISTINCT_APP_NAMES = "SELECT DISTINCT coalesce(appname, '') AS appname FROM ad_log"

# Coordinates: parsed values, the service box and the usable range.
_LAT, _LONG = "TRY_CAST(lat AS DOUBLE)", "TRY_CAST(long AS DOUBLE)"
IN_BOX = f"coalesce({_LAT} > 3 AND {_LAT} < 54 AND {_LONG} > 73 AND {_LONG} < 136, false)"
IN_RANGE = f"coalesce({_LAT} >= -90 AND {_LAT} <= 90 AND {_LONG} >= -180 AND {_LONG} <= 180, false)"


def _geohash(lat: str, long: str) -> str:
    """An 8-character geohash of numeric coordinates, bit by bit."""
    x = f"least(greatest(CAST(floor(({long} + 180.0) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)"
    y = f"least(greatest(CAST(floor(({lat} + 90.0) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)"
    chars = []
    for k in range(8):
        terms = []
        for t in range(5):
            j = 5 * k + t
            src, idx = (x, 19 - j // 2) if j % 2 == 0 else (y, 19 - j // 2)
            terms.append(f"(((({src}) >> {idx}) & 1) << {4 - t})")
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST(({' | '.join(terms)}) AS INTEGER) + 1, 1)")
    return " || ".join(chars)


GEOHASH = _geohash(_LAT, _LONG)

DISTINCT_COORDINATES = f"SELECT DISTINCT lat, long FROM ad_log WHERE {IN_BOX}"

ASSIGN_GEOHASH = f"SELECT lat, long, {GEOHASH} AS geohash FROM (SELECT DISTINCT lat, long FROM ad_log WHERE {IN_RANGE})"

JOIN_DISTRICTS = f"""
SELECT l.sessionid, l.requestmode, l.lat, l.long, l.geohash, d.business
FROM (SELECT sessionid, requestmode, lat, long, CASE WHEN {IN_RANGE} THEN {GEOHASH} END AS geohash FROM ad_log) l
LEFT JOIN district_dict d ON l.geohash = d.geohash"""

_JSON = "CASE WHEN starts_with(body, 'renderReverse&&renderReverse(') AND strpos(body, ')') > 0 THEN substr(body, 30, length(body) - 30 - strpos(reverse(body), ')') + 1) END"
EXTRACT_DISTRICTS = f"""
SELECT lat, long,
  coalesce(nullif(json_extract_string(j, '$.result.business'), ''),
           nullif(json_extract_string(j, '$.result.pois[0].tag'), '')) AS business
FROM (SELECT lat, long, CASE WHEN json_valid(j0) THEN j0 END AS j
      FROM (SELECT lat, long, {_JSON} AS j0 FROM geo_responses))"""

BUILD_DISTRICT_DICT = f"""
WITH upd AS (
  SELECT {GEOHASH} AS geohash, min(r.business) AS business
  FROM (SELECT DISTINCT lat, long FROM ad_log WHERE {IN_BOX}) p
  JOIN ({EXTRACT_DISTRICTS}) r USING (lat, long)
  WHERE r.business IS NOT NULL
  GROUP BY 1)
SELECT geohash, business FROM district_dict WHERE geohash NOT IN (SELECT geohash FROM upd)
UNION ALL SELECT geohash, business FROM upd"""

_BOX_DISTRICTS = f"""
  SELECT l.*, d.business AS _business
  FROM (SELECT *, CASE WHEN {IN_BOX} THEN {GEOHASH} END AS _cell FROM ad_log) l
  LEFT JOIN district_dict d ON l._cell = d.geohash"""

DISTRICT_REPORT = f"""
SELECT business,
  {IND}
FROM (SELECT *, unnest(list_distinct(list_filter(string_split(_business, ','), lambda s: s <> ''))) AS business
      FROM ({_BOX_DISTRICTS}) WHERE _business IS NOT NULL)
GROUP BY ALL"""

# Device ids in priority order with their prefixes.
_ID_COLUMNS = [
    ("IM", "imei"), ("DF", "idfa"), ("MC", "mac"), ("AD", "androidid"), ("OU", "openudid"),
    ("IMM", "imeimd5"), ("DFM", "idfamd5"), ("MCM", "macmd5"), ("ADM", "androididmd5"),
    ("OUM", "openudidmd5"), ("IMS", "imeisha1"), ("DFS", "idfasha1"), ("MCS", "macsha1"),
    ("ADS", "androididsha1"), ("OUS", "openudidsha1"),
]
USER_IDS = "list_filter([" + ", ".join(
    f"CASE WHEN coalesce({c}, '') <> '' THEN '{p}:' || upper({c}) END" for p, c in _ID_COLUMNS
) + "], lambda x: x IS NOT NULL)"

EXTRACT_USER_IDS = f"""
SELECT sessionid, requestmode, ids AS user_ids, ids[1] AS primary_id
FROM (SELECT sessionid, requestmode, {USER_IDS} AS ids FROM ad_log)"""

_KEYED = f"(SELECT *, ids[1] AS user_id FROM (SELECT *, {USER_IDS} AS ids FROM ad_log) WHERE len(ids) > 0)"

IDENTITY_EDGES = f"SELECT DISTINCT user_id AS src, unnest(ids) AS dst FROM {_KEYED}"


def _components(edges: str, vertices: str, id_type: str = "VARCHAR") -> str:
    """Keyed recursive label propagation: each vertex takes the smallest label among its neighbours."""
    return f"""
WITH RECURSIVE e AS (SELECT a, b FROM ({edges}) UNION SELECT b, a FROM ({edges})),
v AS (SELECT CAST(a AS {id_type}) AS id FROM e UNION SELECT CAST(x AS {id_type}) FROM ({vertices})),
cc(id, comp) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  (SELECT e.b AS id, min(cc.comp) AS comp FROM cc JOIN e ON cc.id = e.a
   GROUP BY e.b
   HAVING min(cc.comp) < (SELECT min(c2.comp) FROM recurring.cc c2 WHERE c2.id = e.b))
)
SELECT id, comp FROM cc"""


IDENTITY_COMPONENTS = (
    "SELECT id AS user_id, comp AS component FROM ("
    + _components(f"SELECT src AS a, dst AS b FROM ({IDENTITY_EDGES})", f"SELECT dst AS x FROM ({IDENTITY_EDGES})")
    + ")"
)

IDENTITY_COMPONENT_SIZES = f"""
WITH c AS ({IDENTITY_COMPONENTS}),
r AS (SELECT c.component, CAST(count(*) AS BIGINT) AS n_rows FROM {_KEYED} k JOIN c ON k.user_id = c.user_id GROUP BY 1)
SELECT c.component, CAST(count(*) AS BIGINT) AS n_ids, any_value(coalesce(r.n_rows, 0)) AS n_rows
FROM c LEFT JOIN r USING (component) GROUP BY c.component"""

LABEL_LOG_COMPONENTS = f"""
SELECT k.sessionid, k.requestmode, k.user_id AS primary_id, c.component
FROM {_KEYED} k JOIN ({IDENTITY_COMPONENTS}) c ON k.user_id = c.user_id"""

CONNECTED_COMPONENTS = (
    "SELECT id, comp AS component FROM ("
    + _components("SELECT src AS a, dst AS b FROM member_links", "SELECT id AS x FROM members", "BIGINT")
    + ")"
)

COMPONENT_MEMBERS = f"""
SELECT c.component, list({{'id': m.id, 'name': m.name, 'age': m.age}} ORDER BY m.id) AS members
FROM members m JOIN ({CONNECTED_COMPONENTS}) c ON m.id = c.id
GROUP BY c.component"""

# Tags of each row, one tagger at a time, as (sessionid, requestmode, tag, weight).
_SLOT = """list_filter([CASE WHEN adspacetype > 0 THEN printf('LC%02d', adspacetype) END,
  CASE WHEN coalesce(adspacetypename, '') <> '' THEN 'LN' || adspacetypename END], lambda x: x IS NOT NULL)"""
_CHANNEL = "list_filter([CASE WHEN adplatformproviderid > 0 THEN 'CN' || CAST(adplatformproviderid AS VARCHAR) END], lambda x: x IS NOT NULL)"
_OS = "[CASE coalesce(client, 0) WHEN 1 THEN 'D000100001' WHEN 2 THEN 'D000100002' WHEN 3 THEN 'D000100003' ELSE 'D000100004' END]"
_DEVICE = "list_filter([CASE WHEN coalesce(device, '') <> '' THEN 'DN' || device END], lambda x: x IS NOT NULL)"
_NETWORK = """[CASE upper(coalesce(networkmannername, '')) WHEN 'WIFI' THEN 'D000300001' WHEN '4G' THEN 'D000300002'
  WHEN '3G' THEN 'D000300003' WHEN '2G' THEN 'D000300004' ELSE 'D000300005' END]"""
_CARRIER = """[CASE coalesce(ispname, '') WHEN '移动' THEN 'D000400001' WHEN '联通' THEN 'D000400002'
  WHEN '电信' THEN 'D000400003' ELSE 'D000400004' END]"""
_AREA = """list_filter([CASE WHEN coalesce(provincename, '') <> '' THEN 'ZP' || provincename END,
  CASE WHEN coalesce(cityname, '') <> '' THEN 'ZC' || cityname END], lambda x: x IS NOT NULL)"""
_APP = "list_filter([CASE WHEN coalesce(_app, '') <> '' THEN 'APP' || _app END], lambda x: x IS NOT NULL)"
_DISTRICTS = "list_transform(list_distinct(list_filter(string_split(coalesce(_business, ''), ','), lambda s: s <> '')), lambda s: 'BS' || s)"
_SECONDARY = "ids[2:]"
_KEYWORDS = """list_distinct(list_filter(
  list_transform(string_split(coalesce(keywords, ''), '|'), lambda w: regexp_replace(w, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
  lambda w: length(w) BETWEEN 3 AND 8))"""

_TAG_BASE = f"""(
  SELECT l.*, {USER_IDS} AS ids,
    CASE WHEN coalesce(l.appname, '') <> '' THEN l.appname ELSE a.appname END AS _app,
    dd.business AS _business
  FROM (SELECT *, CASE WHEN {IN_BOX} THEN {GEOHASH} END AS _cell FROM ad_log) l
  LEFT JOIN ({PARSE_APP_DICT}) a ON coalesce(l.appid, '') = a.appid
  LEFT JOIN district_dict dd ON l._cell = dd.geohash)"""


def _tags_of(array_sql: str, weight: int = 1) -> str:
    return (
        f"SELECT sessionid, requestmode, unnest({array_sql}) AS tag, CAST({weight} AS BIGINT) AS weight FROM {_TAG_BASE}"
    )


_KEYWORD_TAGS = f"""
SELECT sessionid, requestmode, 'K' || w AS tag, CAST(1 AS BIGINT) AS weight
FROM (SELECT sessionid, requestmode, unnest({_KEYWORDS}) AS w FROM ad_log)
WHERE w NOT IN (SELECT value FROM stop_words)"""

TAG_AD_SLOT = _tags_of(_SLOT)
TAG_CHANNEL = _tags_of(_CHANNEL)
TAG_OS = _tags_of(_OS)
TAG_DEVICE_MODEL = _tags_of(_DEVICE)
TAG_NETWORK = _tags_of(_NETWORK)
TAG_CARRIER = _tags_of(_CARRIER)
TAG_AREA = _tags_of(_AREA)
TAG_APP = _tags_of(_APP)
TAG_DISTRICTS = _tags_of(f"CASE WHEN {IN_BOX} THEN {_DISTRICTS} ELSE [] END")
TAG_SECONDARY_IDS = _tags_of(_SECONDARY, 0)
TAG_KEYWORDS = _KEYWORD_TAGS

_POSITIVE = f"list_distinct(list_concat({_SLOT}, {_CHANNEL}, {_OS}, {_DEVICE}, {_NETWORK}, {_CARRIER}, {_AREA}, {_APP}, {_DISTRICTS}))"

TAG_LOG = f"""
SELECT sessionid, requestmode, unnest(list_filter({_POSITIVE}, lambda t: NOT list_contains({_SECONDARY}, t))) AS tag,
  CAST(1 AS BIGINT) AS weight FROM {_TAG_BASE}
UNION ALL {TAG_SECONDARY_IDS}
UNION ALL {_KEYWORD_TAGS}"""

MERGE_TAG_WEIGHTS = f"SELECT sessionid, tag, CAST(sum(weight) AS BIGINT) AS weight FROM ({TAG_LOG}) GROUP BY ALL"

_PROFILE_TAGS = f"""
SELECT ids[1] AS user_id, unnest(list_filter({_POSITIVE}, lambda t: NOT list_contains({_SECONDARY}, t))) AS tag,
  CAST(1 AS BIGINT) AS weight FROM {_TAG_BASE} WHERE len(ids) > 0
UNION ALL
SELECT ids[1], unnest({_SECONDARY}), CAST(0 AS BIGINT) FROM {_TAG_BASE} WHERE len(ids) > 0
UNION ALL
SELECT user_id, 'K' || w, CAST(1 AS BIGINT)
FROM (SELECT user_id, unnest({_KEYWORDS}) AS w FROM {_KEYED})
WHERE w NOT IN (SELECT value FROM stop_words)"""

USER_PROFILES = f"SELECT user_id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM ({_PROFILE_TAGS}) GROUP BY ALL"

DAILY_PROFILES = f"""
SELECT user_id, '2026-03-08' AS day,
  string_agg(tag || ':' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags
FROM ({USER_PROFILES}) GROUP BY user_id"""

TAG_AUDIENCE_SIZES = f"""
SELECT tag, CAST(count(*) AS BIGINT) AS users, CAST(sum(weight) AS BIGINT) AS total_weight
FROM ({USER_PROFILES}) WHERE weight > 0 GROUP BY tag"""

APPROX_REACH_BY_TAG = f"SELECT tag, users AS reach FROM ({TAG_AUDIENCE_SIZES})"

_UNIFIED_POSITIVE = f"list_distinct(list_concat({_SLOT}, {_CHANNEL}, {_OS}, {_DEVICE}, {_NETWORK}, {_CARRIER}, {_AREA}, {_APP}))"

UNIFIED_PROFILES = f"""
WITH c AS ({IDENTITY_COMPONENTS}),
t AS (
  SELECT ids[1] AS user_id, unnest({_UNIFIED_POSITIVE}) AS tag FROM {_TAG_BASE} WHERE len(ids) > 0
  UNION ALL
  SELECT user_id, 'K' || w FROM (SELECT user_id, unnest({_KEYWORDS}) AS w FROM {_KEYED})
  WHERE w NOT IN (SELECT value FROM stop_words)),
g AS (SELECT c.component, t.tag, CAST(count(*) AS BIGINT) AS weight FROM t JOIN c USING (user_id) GROUP BY ALL),
m AS (SELECT component, map(list(tag ORDER BY tag), list(weight ORDER BY tag)) AS tags FROM g GROUP BY component)
SELECT c.component, list(c.user_id ORDER BY c.user_id) AS ids, any_value(m.tags) AS tags
FROM c LEFT JOIN m USING (component) GROUP BY c.component"""

# Identity records: names, then tag:weight pairs.
_TOKENS = "list_filter(string_split(value, chr(9)), lambda t: t <> '')"
_PAIRS = """list_transform(list_filter(toks, lambda t: strpos(t, ':') > 0),
  lambda t: {'tag': split_part(t, ':', 1), 'w': split_part(t, ':', 2)})"""

PARSE_IDENTITY_RECORDS = f"""
SELECT list_filter(toks, lambda t: strpos(t, ':') = 0) AS names,
  list_transform(list_filter({_PAIRS}, lambda p: regexp_full_match(p.w, '[+-]?[0-9]+') AND TRY_CAST(p.w AS INTEGER) IS NOT NULL),
    lambda p: {{'tag': p.tag, 'weight': CAST(p.w AS INTEGER)}}) AS tags
FROM (SELECT {_TOKENS} AS toks FROM identity_records)"""

MERGE_IDENTITY_RECORDS = f"""
WITH r AS (SELECT names, tags, names[1] AS first FROM ({PARSE_IDENTITY_RECORDS}) WHERE len(names) > 0),
ed AS (SELECT DISTINCT first AS a, unnest(names) AS b FROM r),
c AS (SELECT id AS name, comp AS component FROM ({_components("SELECT a, b FROM ed", "SELECT b AS x FROM ed")})),
t AS (SELECT first AS name, unnest(tags) AS p FROM r),
g AS (SELECT c.component, t.p.tag AS tag, CAST(sum(t.p.weight) AS BIGINT) AS weight FROM t JOIN c USING (name) GROUP BY ALL),
m AS (SELECT component, map(list(tag ORDER BY tag), list(weight ORDER BY tag)) AS tags FROM g GROUP BY component)
SELECT c.component, list(c.name ORDER BY c.name) AS names, coalesce(any_value(m.tags), map([]::VARCHAR[], []::BIGINT[])) AS tags
FROM c LEFT JOIN m USING (component) GROUP BY c.component"""

CUSTOM_TAGS_RULES = [
    ("RTB_WON", "iswin = 1 AND isbilling = 1"),
    ("VIDEO_MEDIA", "mediatype = 2"),
    ("TABLET", "devicetype = 2"),
    ("NIGHT_OWL", "substr(requestdate, 12, 2) IN ('00', '01', '02', '03', '04')"),
]
_RULES = "list_filter([" + ", ".join(
    f"CASE WHEN coalesce({cond}, false) THEN '{tag}' END" for tag, cond in CUSTOM_TAGS_RULES
) + "], lambda x: x IS NOT NULL)"
CUSTOM_TAGS = f"""
SELECT sessionid, requestmode,
  unnest(list_filter(list_distinct(list_concat({_POSITIVE}, {_RULES})), lambda t: NOT list_contains({_SECONDARY}, t))) AS tag,
  CAST(1 AS BIGINT) AS weight FROM {_TAG_BASE}
UNION ALL {TAG_SECONDARY_IDS}
UNION ALL
SELECT sessionid, requestmode, 'K' || w, CAST(1 AS BIGINT)
FROM (SELECT sessionid, requestmode, {_RULES} AS rules, unnest({_KEYWORDS}) AS w FROM ad_log)
WHERE w NOT IN (SELECT value FROM stop_words) AND NOT list_contains(rules, 'K' || w)"""

SQL_REPORT = AREA_REPORT


def _typed_columns() -> str:
    cols = []
    for i, (name, dtype) in enumerate(LOG_COLUMNS):
        kind = dtype.simpleString()
        if kind == "int":
            cols.append(_INT.format(i=i + 1) + f" AS {name}")
        elif kind == "double":
            cols.append(_DBL.format(i=i + 1) + f" AS {name}")
        else:
            cols.append(f"f[{i + 1}] AS {name}")
    return ",\n  ".join(cols)


INGEST_RAW_LOG = f"""
SELECT {_typed_columns()}
FROM (SELECT string_split(value, ',') AS f FROM ad_log_text) WHERE len(f) >= 85"""

SPLIT_LOG_STRICT = """
SELECT f AS fields FROM (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM ad_log_text)
WHERE len(f) = 85"""


def _cleaned_columns() -> str:
    cols = []
    for name, dtype in LOG_COLUMNS:
        if dtype.simpleString() == "string":
            cols.append(
                f"CASE WHEN upper(regexp_replace({name}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) IN ('', 'NULL')"
                f" THEN NULL ELSE {name} END AS {name}"
            )
        else:
            cols.append(name)
    return ",\n  ".join(cols)


CLEAN_LOG = f"""
SELECT {_cleaned_columns()},
  {REQUEST_TIME} AS request_time,
  {REQUEST_TIME.replace("requestdate", "callbackdate")} AS callback_time
FROM ad_log"""

LOOKALIKE_AUDIENCE = f"""
WITH profiles AS ({USER_PROFILES}),
seed AS (SELECT DISTINCT user_id FROM {_KEYED} WHERE requestmode = 3 AND iseffective = 1),
wanted AS (SELECT tag, CAST(sum(weight) AS DOUBLE) AS w FROM profiles WHERE user_id IN (FROM seed) GROUP BY tag)
SELECT p.user_id,
  coalesce(sum(p.weight * w.w) / nullif(sqrt(sum(p.weight::DOUBLE ** 2)) * (SELECT sqrt(sum(w ** 2)) FROM wanted), 0), 0) AS score
FROM profiles p LEFT JOIN wanted w USING (tag)
WHERE p.user_id NOT IN (FROM seed)
GROUP BY p.user_id"""

EXPORT_AUDIENCE = f"""
WITH held AS (SELECT user_id, tag FROM ({USER_PROFILES}) WHERE weight > 0)
SELECT DISTINCT user_id, unnest(ids) AS device_id FROM {_KEYED}
WHERE user_id IN (SELECT user_id FROM held WHERE tag = 'D000100001')
  AND user_id IN (SELECT user_id FROM held WHERE tag = 'D000300001')
  AND user_id NOT IN (SELECT user_id FROM held WHERE tag = 'D000100002')"""

CLICK_ATTRIBUTION = f"""
WITH events AS (
  SELECT row_number() OVER () AS n, sessionid, requestmode, adcreativeid, {REQUEST_TIME} AS t
  FROM ad_log WHERE iseffective = 1),
credits AS (
  SELECT c.sessionid, c.t AS clicked_at, max(i.t) AS shown_at
  FROM events c LEFT JOIN events i ON i.sessionid = c.sessionid AND i.requestmode = 2 AND i.t <= c.t
  WHERE c.requestmode = 3 GROUP BY c.n, c.sessionid, c.t),
shown AS (SELECT sessionid, t, min(adcreativeid) AS adcreativeid FROM events WHERE requestmode = 2 GROUP BY ALL)
SELECT c.sessionid, clicked_at, shown_at, adcreativeid
FROM credits c LEFT JOIN shown s ON s.sessionid = c.sessionid AND s.t = c.shown_at"""

APPEND_AREA_REPORT = f"{_report(AREA_KEYS, 'ALL', f'({INGEST_RAW_LOG})')} UNION ALL {AREA_REPORT}"

_LATER_EDGES = IDENTITY_EDGES.replace("FROM ad_log", f"FROM ({INGEST_RAW_LOG})")
_BOTH_EDGES = f"SELECT src AS a, dst AS b FROM ({IDENTITY_EDGES} UNION {_LATER_EDGES})"
UPDATE_IDENTITY_GROUPS = f"""
SELECT now.id AS user_id, now.comp AS component, earlier.component AS previous
FROM ({_components(_BOTH_EDGES, f"SELECT b AS x FROM ({_BOTH_EDGES})")}) now
LEFT JOIN ({IDENTITY_COMPONENTS}) earlier ON now.id = earlier.user_id"""

_LOG_COLUMNS = ", ".join(name for name, _ in LOG_COLUMNS)
_DEVICES = f"CAST(count(DISTINCT {USER_IDS}[1]) AS BIGINT) AS devices"
AREA_SUBTOTALS = f"""
SELECT 'city' AS level, {AREA_KEYS}, {IND}, {_DEVICES} FROM ad_log GROUP BY ALL
UNION ALL SELECT 'province', coalesce(provincename, '') AS p, NULL, {IND}, {_DEVICES} FROM ad_log GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, {IND}, {_DEVICES} FROM ad_log"""

_FILLED = ", ".join(f"coalesce({name}, {chr(39) * 2 if kind.simpleString() == 'string' else 0}) AS {name}" for name, kind in LOG_COLUMNS)
BILL_ADVERTISERS = f"""
SELECT advertisersid, CAST({REQUEST_TIME} AS DATE) AS day, count(*) AS wins,
  sum(winprice / 1000.0::DOUBLE) AS spend, sum(adpayment / 1000.0::DOUBLE) AS cost
FROM (SELECT {_FILLED} FROM ad_log UNION SELECT {_FILLED} FROM ({INGEST_RAW_LOG}))
WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1
GROUP BY ALL"""

DEVICE_RETENTION = f"""
WITH seen AS (SELECT DISTINCT user_id, CAST({REQUEST_TIME} AS DATE) AS day FROM {_KEYED} WHERE {REQUEST_TIME} IS NOT NULL)
SELECT first_day, day, count(*) AS devices
FROM seen JOIN (SELECT user_id, min(day) AS first_day FROM seen GROUP BY user_id) USING (user_id)
GROUP BY ALL"""


def _middle(first: int, span: int) -> str:
    """The middle of a geohash cell: every other of its 40 bits, from the first or second one on."""
    digit = lambda i: f"(strpos('{GEOHASH_ALPHABET}', geohash[{i // 5 + 1}]) - 1)"
    bits = " + ".join(f"(({digit(i)} >> {4 - i % 5}) & 1) * {2 ** (19 - i // 2)}" for i in range(first, 40, 2))
    return f"({bits} + 0.5::DOUBLE) * {span} / 1048576 - {span / 2}::DOUBLE"


NEAREST_DISTRICT = f"""
WITH known AS (
  SELECT geohash, business, {_middle(1, 180)} AS la, {_middle(0, 360)} AS lo FROM district_dict
  WHERE regexp_full_match(geohash, '[{GEOHASH_ALPHABET}]{{8}}') AND regexp_matches(business, '[^,]')),
met AS (
  SELECT lat, long, geohash, business, 2 * 6371 * asin(sqrt(sin(radians({_LAT} - la) / 2) ** 2
    + cos(radians({_LAT})) * cos(radians(la)) * sin(radians({_LONG} - lo) / 2) ** 2)) AS distance_km
  FROM ({DISTINCT_COORDINATES}), known),
near AS (SELECT * FROM met QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY lat, long) + 1e-6)
SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY lat, long ORDER BY geohash) = 1"""

# Query name to reference SQL. The sketch-based reach estimates (by area and by
# app) have no exact statement and no entry; reach by tag is counted exactly.
REFERENCE_SQL = {
    "media_report": MEDIA_REPORT,
    "channel_report": CHANNEL_REPORT,
    "os_report": OS_REPORT,
    "network_report": NETWORK_REPORT,
    "carrier_report": CARRIER_REPORT,
    "device_type_report": DEVICE_TYPE_REPORT,
    "ad_slot_report": AD_SLOT_REPORT,
    "app_area_report": APP_AREA_REPORT,
    "hourly_report": HOURLY_REPORT,
    "district_report": DISTRICT_REPORT,
    "dimension_report": DIMENSION_REPORT,
    "split_log": SPLIT_LOG,
    "parse_app_dict": PARSE_APP_DICT,
    "read_stop_words": READ_STOP_WORDS,
    "publish_app_dict": PUBLISH_APP_DICT,
    "build_district_dict": BUILD_DISTRICT_DICT,
    "assign_geohash": ASSIGN_GEOHASH,
    "extract_districts": EXTRACT_DISTRICTS,
    "distinct_coordinates": DISTINCT_COORDINATES,
    "distinct_app_names": DISTINCT_APP_NAMES,
    "resolve_app_names": RESOLVE_APP_NAMES,
    "join_districts": JOIN_DISTRICTS,
    "connected_components": CONNECTED_COMPONENTS,
    "component_members": COMPONENT_MEMBERS,
    "extract_user_ids": EXTRACT_USER_IDS,
    "user_profiles": USER_PROFILES,
    "daily_profiles": DAILY_PROFILES,
    "unified_profiles": UNIFIED_PROFILES,
    "parse_identity_records": PARSE_IDENTITY_RECORDS,
    "merge_identity_records": MERGE_IDENTITY_RECORDS,
    "identity_edges": IDENTITY_EDGES,
    "identity_components": IDENTITY_COMPONENTS,
    "identity_component_sizes": IDENTITY_COMPONENT_SIZES,
    "tag_audience_sizes": TAG_AUDIENCE_SIZES,
    "approx_reach_by_tag": APPROX_REACH_BY_TAG,
    "label_log_components": LABEL_LOG_COMPONENTS,
    "area_counts": AREA_COUNTS,
    "area_report": AREA_REPORT,
    "area_report_exclusive": AREA_REPORT_EXCLUSIVE,
    "app_report": APP_REPORT,
    "app_report_stored_dict": APP_REPORT_STORED_DICT,
    "territory_metric_report": TERRITORY_METRIC_REPORT,
    "sql_report": SQL_REPORT,
    "area_rates": AREA_RATES,
    "filtered_counts": FILTERED_COUNTS,
    "pair_metrics": PAIR_METRICS,
    "stream_area_report": AREA_REPORT,
    "stream_app_report": APP_REPORT,
    "stream_user_profiles": USER_PROFILES,
    "stream_hourly_report": HOURLY_REPORT,
    "row_metrics": ROW_METRICS,
    "tag_area": TAG_AREA,
    "tag_keywords": TAG_KEYWORDS,
    "tag_districts": TAG_DISTRICTS,
    "tag_secondary_ids": TAG_SECONDARY_IDS,
    "tag_log": TAG_LOG,
    "custom_tags": CUSTOM_TAGS,
    "merge_tag_weights": MERGE_TAG_WEIGHTS,
    "tag_ad_slot": TAG_AD_SLOT,
    "tag_channel": TAG_CHANNEL,
    "tag_app": TAG_APP,
    "tag_os": TAG_OS,
    "tag_device_model": TAG_DEVICE_MODEL,
    "tag_network": TAG_NETWORK,
    "tag_carrier": TAG_CARRIER,
    "ingest_raw_log": INGEST_RAW_LOG,
    "split_log_strict": SPLIT_LOG_STRICT,
    "clean_log": CLEAN_LOG,
    "ingest_partitioned": INGEST_RAW_LOG,
    "lookalike_audience": LOOKALIKE_AUDIENCE,
    "export_audience": EXPORT_AUDIENCE,
    "click_attribution": CLICK_ATTRIBUTION,
    "stream_click_attribution": CLICK_ATTRIBUTION,
    "append_area_report": APPEND_AREA_REPORT,
    "update_identity_groups": UPDATE_IDENTITY_GROUPS,
    "csv_log": INGEST_RAW_LOG,
    "json_log": f"SELECT {_LOG_COLUMNS} FROM ad_log",
    "area_subtotals": AREA_SUBTOTALS,
    "bill_advertisers": BILL_ADVERTISERS,
    "device_retention": DEVICE_RETENTION,
    "nearest_district": NEAREST_DISTRICT,
}
