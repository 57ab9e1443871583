"""Reference SQL for the exact queries, written for DuckDB over the same tables.

Each constant states in plain SQL what one query returns, with the tables
registered as views under their own names (``ad_events``, ``app_dict_lines``
and so on). The test suite runs these next to the Spark jobs and compares the
results as multisets. They are independent restatements of the rules, not
the execution plan: the Spark jobs never run them.
"""

from __future__ import annotations

from adlens.functions.geohash import GEOHASH_ALPHABET
from adlens.schema import AD_LOG_FIELDS, ID_COLUMNS, NUMERIC_FIELDS

# Characters the JVM counts as white space (blank text is made only of these).
_WS = r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"


def _nb(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '[^{_WS}]'), false)"


def _u16(x: str) -> str:
    return f"(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


_IDENTIFIED = "(" + " OR ".join(_nb(c) for c, _ in ID_COLUMNS) + ")"
_PRIMARY = "coalesce(" + ", ".join(f"CASE WHEN {_nb(c)} THEN {c} END" for c, _ in ID_COLUMNS) + ")"
_IDS = (
    "list_filter([" + ", ".join(f"CASE WHEN {_nb(c)} THEN '{p}: ' || {c} END" for c, p in ID_COLUMNS)
    + "], lambda x: x IS NOT NULL)"
)


def _i(c: str) -> str:
    return f"coalesce({c}, 0)"


def _measures(rule: str) -> str:
    mode, node = _i("requestmode"), _i("processnode")
    billable = f"({_i('iseffective')} = 1 AND {_i('isbilling')} = 1)"
    if rule == "flat":
        raw, valid = f"{mode} = 1 AND {node} >= 1", f"{mode} = 1 AND {node} >= 2"
        win = f"{billable} AND {_i('iswin')} = 1 AND {_i('adorderid')} <> 0"
        money = f"{billable} AND {_i('iswin')} = 1"
    else:
        raw, valid = f"{mode} = 1 AND {node} IN (1, 2, 3)", f"{mode} = 1 AND {node} IN (2, 3)"
        win = f"{billable} AND {_i('isbid')} = 1 AND {_i('iswin')} = 1 AND {_i('adorderid')} <> 0"
        money = win
    counts = {
        "raw_requests": raw, "valid_requests": valid, "ad_requests": f"{mode} = 1 AND {node} = 3",
        "bids": f"{billable} AND {_i('isbid')} = 1", "wins": win,
        "impressions": f"{mode} = 2 AND {_i('iseffective')} = 1",
        "clicks": f"{mode} = 3 AND {_i('iseffective')} = 1",
    }
    parts = [f"CAST(count_if({c}) AS BIGINT) AS {n}" for n, c in counts.items()]
    parts.append(f"sum(CASE WHEN {money} THEN coalesce(winprice, 0.0) ELSE 0.0 END) / 1000 AS win_cost")
    parts.append(f"sum(CASE WHEN {money} THEN coalesce(adpayment, 0.0) ELSE 0.0 END) / 1000 AS ad_spend")
    return ", ".join(parts)


_M = "raw_requests, valid_requests, ad_requests, bids, wins, impressions, clicks, win_cost, ad_spend"


def _funnel(keys: str, rule: str = "flat") -> str:
    return f"SELECT {keys}, {_measures(rule)} FROM ad_events GROUP BY ALL"


REGION_VOLUME_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS ct, provincename, cityname FROM ad_events "
    "GROUP BY provincename, cityname ORDER BY ct DESC, provincename, cityname"
)
LOCATION_FUNNEL_SQL = _funnel("provincename, cityname", "nested")
LOCATION_FUNNEL_FLAT_SQL = _funnel("provincename, cityname", "flat")
CARRIER_FUNNEL_SQL = _funnel("ispname")
NETWORK_FUNNEL_SQL = _funnel("networkmannername")
CHANNEL_FUNNEL_SQL = _funnel("adplatformproviderid")
CHANNEL_MEDIA_FUNNEL_SQL = _funnel("adplatformproviderid, appname")
DEVICE_FUNNEL_SQL = (
    "SELECT devicetype, CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_label, "
    f"{_measures('flat')} FROM ad_events GROUP BY devicetype"
)
OS_FUNNEL_SQL = (
    "SELECT client, CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'IOS' ELSE '其他' END AS os_label, "
    f"{_measures('flat')} FROM ad_events GROUP BY client"
)
OS_FUNNEL_RATES_SQL = (
    f"SELECT *, CASE WHEN bids <> 0 THEN wins / bids END AS win_rate, "
    f"CASE WHEN impressions <> 0 THEN clicks / impressions END AS click_rate FROM ({OS_FUNNEL_SQL})"
)
MEDIA_FUNNEL_FLAT_SQL = (
    "SELECT appname, CASE WHEN appname IN ('爱奇艺') THEN appname END AS app_label, "
    f"{_measures('flat')} FROM ad_events GROUP BY appname"
)
FUNNEL_TOTALS_SQL = (
    f"SELECT 'flat' AS rule, {_measures('flat')} FROM ad_events "
    f"UNION ALL SELECT 'nested' AS rule, {_measures('nested')} FROM ad_events"
)
HOURLY_FUNNEL_SQL = (
    "SELECT CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    f"THEN substr(requestdate, 1, 13) END AS hour, {_measures('flat')} FROM ad_events GROUP BY 1"
)

# ------------------------------------------------------------------ dictionaries

_DICT_FIELDS = "string_split(line, chr(9))"
APP_DICTIONARY_SQL = (
    f"SELECT {_DICT_FIELDS}[5] AS appid, arg_max({_DICT_FIELDS}[2], line_no) AS appname "
    f"FROM app_dict_lines WHERE len({_DICT_FIELDS}) >= 6 GROUP BY 1"
)
MEDIA_APP_DICTIONARY_SQL = (
    f"SELECT {_DICT_FIELDS}[5] AS appid, arg_max({_DICT_FIELDS}[2], line_no) AS appname "
    "FROM app_dict_lines WHERE len(string_split(regexp_replace(line, '\\t+$', ''), chr(9))) >= 6 GROUP BY 1"
)
STOPWORD_SET_SQL = "SELECT DISTINCT line AS word FROM stopword_lines"
LOAD_APP_DICTIONARY_SQL = (
    f"WITH d AS ({APP_DICTIONARY_SQL}) "
    "SELECT appid, appname, true AS from_dictionary FROM d "
    "UNION ALL SELECT s.appid, s.appname, false FROM app_name_store s WHERE s.appid NOT IN (SELECT appid FROM d)"
)
MEDIA_FUNNEL_SQL = (
    f"WITH d AS ({MEDIA_APP_DICTIONARY_SQL}) "
    "SELECT CASE WHEN coalesce(e.appname, '') = '其他' THEN coalesce(d.appname, '无名') ELSE coalesce(e.appname, '') END "
    f"AS media_name, {_measures('nested')} FROM ad_events e LEFT JOIN d ON e.appid = d.appid GROUP BY 1"
)

# ------------------------------------------------------------------ ingest

_FIELDS = "string_split(line, ',')"
_INT_RE = "^[+-]?[0-9]+$"
_DBL_RE = "^[+-]?(NaN|Infinity|(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))$"


def _int_text(x: str) -> str:
    return f"translate({x}, '０１２３４５６７８９', '0123456789')"


def _dbl_text(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _valid_int(x: str) -> str:
    t = _int_text(x)
    return f"(regexp_matches({t}, '{_INT_RE}') AND TRY_CAST({t} AS INTEGER) IS NOT NULL)"


def _valid_dbl(x: str) -> str:
    return f"regexp_matches({_dbl_text(x)}, '{_DBL_RE}')"


def _typed(x: str, kind: str) -> str:
    if kind == "int":
        return f"CASE WHEN {_valid_int(x)} THEN CAST({_int_text(x)} AS INTEGER) ELSE 0 END"
    if kind == "double":
        t = _dbl_text(x)
        return f"CASE WHEN {_valid_dbl(x)} THEN CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END"
    return x


INGEST_AD_LOG_SQL = (
    "SELECT " + ", ".join(f"{_typed(f'f[{i + 1}]', k)} AS \"{n}\"" for i, (n, k) in enumerate(AD_LOG_FIELDS))
    + f" FROM (SELECT {_FIELDS} AS f FROM ad_log_lines) WHERE len(f) >= 85"
)
INGEST_REJECTED_LINES_SQL = (
    f"SELECT file_name, line_no, received_at, line, CAST(len({_FIELDS}) AS INTEGER) AS field_count "
    f"FROM ad_log_lines WHERE len({_FIELDS}) < 85"
)
_POS = {n: i + 1 for i, (n, _) in enumerate(AD_LOG_FIELDS)}
INGEST_PARSE_DEFAULTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, '{k}' AS column_type, "
    f"CAST(count_if(f[{_POS[n]}] = '') AS BIGINT) AS empty_fields, "
    f"CAST(count_if(f[{_POS[n]}] <> '' AND NOT {_valid_int(f'f[{_POS[n]}]') if k == 'int' else _valid_dbl(f'f[{_POS[n]}]')}) AS BIGINT) AS invalid_fields "
    f"FROM (SELECT {_FIELDS} AS f FROM ad_log_lines) WHERE len(f) >= 85"
    for n, k in NUMERIC_FIELDS
)

# ------------------------------------------------------------------ identifiers and tags

EVENT_PRIMARY_IDS_SQL = f"SELECT sessionid, requestmode, {_PRIMARY} AS primary_id FROM ad_events WHERE {_IDENTIFIED}"
EVENT_ID_LISTS_SQL = f"SELECT sessionid, requestmode, {_IDS} AS ids FROM ad_events WHERE {_IDENTIFIED}"

_OS = ("CASE coalesce(client, 0) WHEN 1 THEN '1 Android D00010001' WHEN 2 THEN '2 IOS D00010002' "
       "WHEN 3 THEN '3 WinPhone D00010003' ELSE '_ 其 他 D00010004' END")
_NET = (f"CASE WHEN {_nb('networkmannername')} THEN CASE networkmannername WHEN 'Wifi' THEN 'Wifi D00020001' "
        "WHEN '4G' THEN '4G D00020002' WHEN '3G' THEN '3G D00020003' WHEN '2G' THEN '2G D00020004' ELSE '_' END END")
_CAR = (f"CASE WHEN {_nb('ispname')} THEN CASE ispname WHEN '移动' THEN '移动 D00030001' "
        "WHEN '联通' THEN '联通 D00030002' WHEN '电信' THEN '电信 D00030003' ELSE '_ D00030004' END END")
_DEV3 = ("[CASE coalesce(client, 0) WHEN 1 THEN ' Android D00010001' WHEN 2 THEN ' IOS D00010002' "
         "WHEN 3 THEN ' WinPhone D00010003' ELSE '_ 其 他 D00010004' END, "
         "CASE coalesce(networkmannername, '') WHEN 'Wifi' THEN ' D00020001' WHEN '4G' THEN ' D00020002' "
         "WHEN '3G' THEN ' D00020003' WHEN '2G' THEN ' D00020004' ELSE ' D00020005' END, "
         "CASE coalesce(ispname, '') WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' "
         "WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END]")
EVENT_DEVICE_TAGS_SQL = (
    f"SELECT sessionid, requestmode, {_OS} AS os_tag, {_NET} AS network_tag, {_CAR} AS carrier_tag "
    f"FROM ad_events WHERE {_IDENTIFIED}"
)
EVENT_DEVICE_TAGS_COMPACT_SQL = f"SELECT sessionid, requestmode, {_DEV3} AS device_tags FROM ad_events WHERE {_IDENTIFIED}"

_SW = "(SELECT coalesce(list(DISTINCT line), []) AS words FROM stopword_lines)"
_KW = (
    "list_transform(list_filter(string_split(coalesce(keywords, ''), '|'), "
    f"lambda w: {_u16('w')} BETWEEN 3 AND 8 AND NOT list_contains(sw.words, w)), lambda w: 'K' || w)"
)
EVENT_KEYWORD_TAGS_SQL = (
    f"SELECT sessionid, requestmode, {_KW} AS keyword_tags FROM ad_events, {_SW} sw WHERE {_IDENTIFIED}"
)
_AD_SPACE = ("CASE WHEN coalesce(adspacetype, 0) > 9 THEN 'LC' || CAST(coalesce(adspacetype, 0) AS VARCHAR) "
             "ELSE 'LC0' || CAST(coalesce(adspacetype, 0) AS VARCHAR) END")
_AD_NAME = f"CASE WHEN {_nb('adspacetypename')} THEN 'LN' || adspacetypename END"
_APP = (f"CASE WHEN {_nb('e.appname')} THEN 'App ' || e.appname "
        f"WHEN {_nb('e.appid')} THEN 'App ' || coalesce(d.appname, '无') END")
_REGION = (f"CASE WHEN {_nb('provincename')} THEN 'ZP' || provincename "
           f"WHEN {_nb('cityname')} THEN 'ZC' || cityname END")
_REGIONS = (f"list_filter([CASE WHEN {_nb('provincename')} THEN 'ZP' || provincename END, "
            f"CASE WHEN {_nb('cityname')} THEN 'ZC' || cityname END], lambda x: x IS NOT NULL)")
_CHANNEL = "'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR)"
EVENT_TAGS_SQL = (
    f"WITH d AS ({APP_DICTIONARY_SQL}) "
    f"SELECT sessionid, requestmode, {_PRIMARY} AS user_id, {_AD_SPACE} AS ad_space_tag, "
    f"{_AD_NAME} AS ad_space_name_tag, {_APP} AS app_tag, {_CHANNEL} AS channel_tag, "
    f"{_OS} AS os_tag, {_NET} AS network_tag, {_CAR} AS carrier_tag, {_KW} AS keyword_tags, "
    f"{_REGION} AS region_tag FROM ad_events e LEFT JOIN d ON e.appid = d.appid, {_SW} sw WHERE {_IDENTIFIED}"
)
EVENT_APP_TAGS_FROM_STORE_SQL = (
    f"WITH d AS ({LOAD_APP_DICTIONARY_SQL}) "
    f"SELECT sessionid, requestmode, {_APP} AS app_tag FROM ad_events e LEFT JOIN d ON e.appid = d.appid "
    f"WHERE {_IDENTIFIED}"
)
KEYWORD_TAG_COUNTS_SQL = (
    f"WITH k AS (SELECT row_number() OVER () AS rid, {_KW} AS tags FROM ad_events, {_SW} sw WHERE {_IDENTIFIED}) "
    "SELECT tag, CAST(count(*) AS BIGINT) AS weight, CAST(count(DISTINCT rid) AS BIGINT) AS events "
    "FROM (SELECT rid, unnest(tags) AS tag FROM k) GROUP BY tag"
)
TOP_KEYWORDS_BY_PROVINCE_SQL = (
    f"WITH k AS (SELECT provincename, unnest({_KW}) AS tag FROM ad_events, {_SW} sw WHERE {_IDENTIFIED}), "
    "w AS (SELECT provincename, tag, CAST(count(*) AS BIGINT) AS weight FROM k GROUP BY ALL) "
    "SELECT provincename, CAST(rank AS INTEGER) AS rank, tag, weight FROM ("
    "SELECT *, row_number() OVER (PARTITION BY provincename ORDER BY weight DESC, tag) AS rank FROM w) WHERE rank <= 10"
)
_PROFILE_TAGS = (
    f"list_concat([{_AD_SPACE}], list_filter([{_AD_NAME}, {_APP}], lambda x: x IS NOT NULL), [{_CHANNEL}], "
    f"{_DEV3}, {_KW}, {_REGIONS})"
)
PROFILE_BY_PRIMARY_ID_SQL = (
    f"WITH d AS ({APP_DICTIONARY_SQL}), t AS (SELECT {_PRIMARY} AS user_id, unnest({_PROFILE_TAGS}) AS tag "
    f"FROM ad_events e LEFT JOIN d ON e.appid = d.appid, {_SW} sw WHERE {_IDENTIFIED}) "
    "SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY ALL"
)
IDENTITY_EDGES_SQL = f"SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ({EVENT_ID_LISTS_SQL})"
HUB_IDENTIFIERS_SQL = (
    f"WITH x AS (SELECT {_PRIMARY} AS pid, {_IDS} AS ids FROM ad_events WHERE {_IDENTIFIED}), "
    "u AS (SELECT unnest(ids) AS id, pid FROM x), "
    "g AS (SELECT id, CAST(count(DISTINCT pid) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events FROM u GROUP BY id) "
    "SELECT CAST(row_number() OVER (ORDER BY users DESC, events DESC, id) AS INTEGER) AS rank, id, users, events "
    "FROM g ORDER BY users DESC, events DESC, id LIMIT 100"
)
IDENTITY_COMPONENTS_SQL = (
    f"WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({IDENTITY_EDGES_SQL})), "
    "u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e), "
    "r(id, reach) AS (SELECT a, a FROM u UNION SELECT r.id, u.b FROM r JOIN u ON r.reach = u.a) "
    "SELECT id, min(reach) AS component FROM r GROUP BY id"
)
COMPONENT_MEMBERS_SQL = (
    f"SELECT component, list_sort(list(id)) AS members, CAST(count(*) AS BIGINT) AS member_count "
    f"FROM ({IDENTITY_COMPONENTS_SQL}) GROUP BY component"
)
LARGEST_COMPONENTS_SQL = (
    f"WITH c AS ({IDENTITY_COMPONENTS_SQL}), "
    "s AS (SELECT component, CAST(count(*) AS BIGINT) AS member_count FROM c GROUP BY component), "
    f"f AS (SELECT ids[1] AS id FROM ({EVENT_ID_LISTS_SQL})), "
    "ev AS (SELECT c.component, CAST(count(*) AS BIGINT) AS events FROM f JOIN c ON f.id = c.id GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY member_count DESC, s.component) AS INTEGER) AS rank, s.component, "
    "member_count, coalesce(events, 0) AS events FROM s LEFT JOIN ev ON s.component = ev.component "
    "ORDER BY member_count DESC, s.component LIMIT 20"
)

# ------------------------------------------------------------------ geohash, cells and business areas


def _cell(v: str, low: float, span: float) -> str:
    w = span / (1 << 20)
    c = f"least(greatest({v}, {low}), {low + span})"
    est = f"CAST(floor(({c} - ({low})) / {span} * 1048576) AS BIGINT)"
    return (
        f"least(greatest({est} + CASE WHEN {low} + CAST({est} + 1 AS DOUBLE) * {w} <= {c} THEN 1 ELSE 0 END"
        f" - CASE WHEN {low} + CAST({est} AS DOUBLE) * {w} > {c} THEN 1 ELSE 0 END, 0), 1048575)"
    )


def _with_geohash(src: str, lat: str, lon: str, out: str, cond: str = "true") -> str:
    """Wrap ``src`` adding column ``out`` (the geohash), computed in stages."""
    bits = " | ".join(
        f"(((_gx >> {i}) & 1) << {2 * i + 1}) | (((_gy >> {i}) & 1) << {2 * i})" for i in range(20)
    )
    digits = " || ".join(
        f"substr('{GEOHASH_ALPHABET}', CAST(((_gh >> {35 - 5 * i}) & 31) + 1 AS INTEGER), 1)" for i in range(8)
    )
    ok = f"({cond}) AND isfinite({lat}) AND isfinite({lon})"
    s1 = f"SELECT *, {ok} AS _gok, {_cell(lon, -180.0, 360.0)} AS _gx, {_cell(lat, -90.0, 180.0)} AS _gy FROM ({src})"
    s2 = f"SELECT *, ({bits}) AS _gh FROM ({s1})"
    return f"SELECT * EXCLUDE (_gok, _gx, _gy, _gh), CASE WHEN _gok THEN {digits} END AS {out} FROM ({s2})"


_LOCATED = (
    f"SELECT *, {_typed('long', 'double')} AS long_value, {_typed('lat', 'double')} AS lat_value FROM ad_events"
)
_IN_BOX = "coalesce(long_value BETWEEN 73 AND 135 AND lat_value BETWEEN 3 AND 54, false)"
_EVENT_CELLS = _with_geohash(f"SELECT *, {_IN_BOX} AS in_bounds FROM ({_LOCATED})", "lat_value", "long_value", "geohash", "in_bounds")
EVENT_GEO_CELLS_SQL = f"SELECT sessionid, requestmode, long_value, lat_value, in_bounds, geohash FROM ({_EVENT_CELLS})"

_J = "CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END"
_STATUS = "TRY_CAST(json_extract_string(j, '$.status') AS DOUBLE)"
_STATUS_OK = f"coalesce(isfinite({_STATUS}) AND trunc({_STATUS}) <> 0, false)"
_REGEO_OK = "coalesce(json_type(j, '$.regeocode') = 'OBJECT' AND len(json_keys(j, '$.regeocode')) > 0, false)"
_POIS_OK = "coalesce(json_type(j, '$.regeocode.pois') = 'ARRAY' AND json_array_length(j, '$.regeocode.pois') > 0, false)"
_AC_OK = ("coalesce(json_type(j, '$.regeocode.addressComponent') = 'OBJECT' "
          "AND len(json_keys(j, '$.regeocode.addressComponent')) > 0, false)")
_OBJS = "list_filter(coalesce(json_extract(j, '{path}[*]'), []), lambda x: json_type(x) = 'OBJECT')"
_PARSED = (
    f"SELECT *, CASE WHEN j IS NULL THEN 'malformed' WHEN NOT {_STATUS_OK} THEN 'status' "
    f"WHEN NOT {_REGEO_OK} THEN 'no_regeocode' WHEN NOT {_POIS_OK} THEN 'no_pois' END AS reason, "
    f"{_OBJS.format(path='$.regeocode.pois')} AS pois, "
    f"CASE WHEN j IS NOT NULL AND {_STATUS_OK} AND {_REGEO_OK} AND {_AC_OK} THEN "
    f"list_transform(list_filter({_OBJS.format(path='$.regeocode.addressComponent.businessAreas')}, "
    "lambda x: json_type(x, '$.name') = 'VARCHAR'), lambda x: json_extract_string(x, '$.name')) ELSE [] END AS areas "
    f"FROM (SELECT *, {_J} AS j FROM geocode_responses)"
)
VALID_GEOCODE_RESPONSES_SQL = f"SELECT request_id, long, lat, requested_at FROM ({_PARSED}) WHERE reason IS NULL"
INVALID_GEOCODE_RESPONSES_SQL = f"SELECT request_id, reason, body FROM ({_PARSED}) WHERE reason IS NOT NULL"
GEOCODE_BUSINESS_AREAS_SQL = f"SELECT request_id, long, lat, CAST(areas AS VARCHAR[]) AS areas FROM ({_PARSED})"


def _text(field: str) -> str:
    return f"CASE WHEN json_type(x, '$.{field}') = 'VARCHAR' THEN json_extract_string(x, '$.{field}') END"


_POIS = (
    f"SELECT {_text('businessarea')} AS businessarea, {_text('type')} AS type "
    f"FROM (SELECT unnest(pois) AS x FROM ({_PARSED}) WHERE reason IS NULL)"
)
POI_TYPE_LISTS_SQL = (
    "SELECT request_id, coalesce(array_to_string(list_transform(list_filter(pois, "
    "lambda x: json_type(x, '$.type') = 'VARCHAR'), lambda x: json_extract_string(x, '$.type')), ';'), '') AS types "
    f"FROM ({_PARSED}) WHERE reason IS NULL"
)
POI_AREA_COUNTS_SQL = (
    f"SELECT businessarea, CAST(count(*) AS BIGINT) AS pois FROM ({_POIS}) "
    "WHERE businessarea IS NOT NULL AND businessarea <> '[]' GROUP BY businessarea"
)
_PIECES = "SELECT *, unnest(string_split(type, ';')) AS piece FROM ({src}) WHERE type IS NOT NULL"
POI_TYPE_COUNTS_SQL = (
    "SELECT 'type：' || piece AS type_key, CAST(count(*) AS BIGINT) AS occurrences "
    f"FROM ({_PIECES.format(src=_POIS)}) WHERE piece <> '' GROUP BY 1 ORDER BY occurrences, type_key"
)
POI_TYPE_TAGS_SQL = (
    f"SELECT type AS tag, CAST(count(*) AS BIGINT) AS weight FROM ({_POIS}) WHERE {_nb('type')} GROUP BY type"
)
POI_TYPE_COUNTS_BY_AREA_SQL = (
    "SELECT businessarea, piece, CAST(count(*) AS BIGINT) AS occurrences FROM ("
    + _PIECES.format(src=f"SELECT * FROM ({_POIS}) WHERE businessarea IS NOT NULL AND businessarea <> '[]'")
    + ") WHERE piece <> '' GROUP BY ALL"
)

_SPLIT_AREAS = "list_filter(string_split(coalesce({a}, ''), ','), lambda n: n <> '')"
_ANSWERS = (
    "SELECT geohash, areas AS answer FROM (SELECT *, row_number() OVER (PARTITION BY geohash "
    "ORDER BY long, lat, request_id) AS rn FROM ("
    + _with_geohash(f"SELECT * FROM ({GEOCODE_BUSINESS_AREAS_SQL}) WHERE len(areas) > 0", "lat", "long", "geohash")
    + ") WHERE geohash IS NOT NULL) WHERE rn = 1"
)
_USABLE = f"SELECT geohash, {_SPLIT_AREAS.format(a='areas')} AS areas FROM area_cache WHERE {_nb('areas')}"
AREA_CACHE_MISSES_SQL = (
    f"WITH c AS (SELECT geohash, CAST(count(*) AS BIGINT) AS events FROM ({_EVENT_CELLS}) WHERE in_bounds GROUP BY 1), "
    f"a AS ({_ANSWERS}) "
    "SELECT c.geohash, c.events, a.answer IS NOT NULL AS has_answer FROM c LEFT JOIN a ON c.geohash = a.geohash "
    f"WHERE c.geohash NOT IN (SELECT geohash FROM ({_USABLE}))"
)
REFRESH_AREA_CACHE_SQL = (
    f"WITH m AS ({AREA_CACHE_MISSES_SQL}), a AS ({_ANSWERS}) "
    f"SELECT geohash, {_SPLIT_AREAS.format(a='areas')} AS areas, false AS refreshed FROM area_cache "
    "WHERE geohash NOT IN (SELECT geohash FROM m) "
    "UNION ALL SELECT m.geohash, coalesce(a.answer, CAST([] AS VARCHAR[])), true FROM m LEFT JOIN a ON m.geohash = a.geohash"
)
_HASH = " + ".join(
    f"((strpos('{GEOHASH_ALPHABET}', substr(geohash, {i + 1}, 1)) - 1)::BIGINT << {35 - 5 * i})" for i in range(8))
_CENTRE = "{low} + ({bits} + 0.5::DOUBLE) * {span} / 1048576"
_CENTRE_LONG = _CENTRE.format(low=-180, span=360, bits="(" + " + ".join(f"(((h >> {2 * i + 1}) & 1) << {i})" for i in range(20)) + ")")
_CENTRE_LAT = _CENTRE.format(low=-90, span=180, bits="(" + " + ".join(f"(((h >> {2 * i}) & 1) << {i})" for i in range(20)) + ")")
NEAREST_ANSWERED_CELL_SQL = (
    f"WITH r AS (SELECT geohash, areas, {_HASH} AS h FROM ({REFRESH_AREA_CACHE_SQL}) "
    f"WHERE regexp_full_match(geohash, '[{GEOHASH_ALPHABET}]{{8}}')), "
    f"c AS (SELECT geohash, areas, radians({_CENTRE_LAT}) AS y, radians({_CENTRE_LONG}) AS x FROM r), "
    f"o AS (SELECT * FROM c WHERE len(areas) = 0 AND geohash IN (SELECT geohash FROM ({_EVENT_CELLS}))), "
    "d AS (SELECT o.geohash, c.geohash AS nearest, c.areas, CAST(round(2 * 6371008.8 * asin(sqrt("
    "sin((c.y - o.y) / 2) ** 2 + cos(c.y) * cos(o.y) * sin((c.x - o.x) / 2) ** 2))) AS BIGINT) AS distance_m "
    "FROM o, c WHERE len(c.areas) > 0) "
    "SELECT geohash, nearest, distance_m, areas FROM d WHERE distance_m <= 2000 "
    "QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY distance_m, nearest) = 1"
)
EVENT_BUSINESS_AREA_TAGS_SQL = (
    f"SELECT e.sessionid, e.requestmode, unnest(u.areas) AS area FROM ({_EVENT_CELLS}) e "
    f"JOIN ({_USABLE}) u ON e.geohash = u.geohash WHERE e.in_bounds"
)
BUSINESS_AREA_TAGS_SQL = (
    f"SELECT e.sessionid, e.requestmode, unnest(r.areas) AS area FROM ({_EVENT_CELLS}) e "
    f"JOIN ({REFRESH_AREA_CACHE_SQL}) r ON e.geohash = r.geohash WHERE e.in_bounds"
)
BUSINESS_AREA_FUNNEL_SQL = (
    f"WITH e AS (SELECT e.*, list_distinct({_SPLIT_AREAS.format(a='c.areas')}) AS l FROM ({_EVENT_CELLS}) e "
    "LEFT JOIN area_cache c ON e.geohash = c.geohash) "
    f"SELECT area, {_measures('flat')} FROM (SELECT *, unnest(CASE WHEN len(l) = 0 THEN [NULL] ELSE l END) AS area FROM e) "
    "GROUP BY area"
)

# ------------------------------------------------------------------ profiles across identifiers

_ID_LIST_TAGS = (
    f"WITH d AS ({APP_DICTIONARY_SQL}), r AS ({REFRESH_AREA_CACHE_SQL}) "
    f"SELECT {_IDS} AS ids, list_concat([{_AD_SPACE}], list_filter([{_AD_NAME}, {_APP}], lambda x: x IS NOT NULL), "
    f"{_DEV3}, {_KW}, {_REGIONS}, coalesce(r.areas, CAST([] AS VARCHAR[]))) AS tags "
    f"FROM ({_EVENT_CELLS}) e LEFT JOIN d ON e.appid = d.appid LEFT JOIN r ON e.geohash = r.geohash, {_SW} sw "
    f"WHERE {_IDENTIFIED}"
)
PROFILE_BY_ID_LIST_SQL = (
    f"SELECT ids, tag, CAST(count(*) AS BIGINT) AS weight FROM (SELECT ids, unnest(tags) AS tag FROM ({_ID_LIST_TAGS})) "
    "GROUP BY ALL"
)
UNIFIED_PROFILES_SQL = (
    f"WITH t AS ({_ID_LIST_TAGS}), c AS ({IDENTITY_COMPONENTS_SQL}), "
    "w AS (SELECT ids[1] AS id, unnest(tags) AS tag, 1 AS w FROM t UNION ALL SELECT ids[1], unnest(ids), 0 FROM t) "
    "SELECT c.component, w.tag, CAST(sum(w.w) AS BIGINT) AS weight FROM w JOIN c ON w.id = c.id GROUP BY ALL"
)
PREVIEW_PROFILES_SQL = (
    f"WITH u AS ({UNIFIED_PROFILES_SQL}) SELECT * FROM u WHERE component IN "
    "(SELECT DISTINCT component FROM u ORDER BY component LIMIT 10)"
)
TAG_REACH_SQL = (
    f"SELECT tag, CAST(count(*) AS BIGINT) AS persons, CAST(sum(weight) AS BIGINT) AS total_weight "
    f"FROM ({UNIFIED_PROFILES_SQL}) WHERE weight > 0 GROUP BY tag"
)
TOP_TAGS_PER_PROFILE_SQL = (
    "SELECT component, CAST(rank AS INTEGER) AS rank, tag, weight FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY component ORDER BY weight DESC, tag) AS rank FROM ({UNIFIED_PROFILES_SQL}) WHERE weight > 0) "
    "WHERE rank <= 5"
)


# ------------------------------------------------------------------ journeys and trends

_SECOND = (r"CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
           "THEN CAST(epoch(TRY_CAST(requestdate AS TIMESTAMP)) AS BIGINT) END")
_DEVICE_TIMES = f"SELECT *, {_PRIMARY} AS primary_id, {_SECOND} AS t FROM ad_events WHERE {_IDENTIFIED}"
_PERSON_TIMES = (
    f"SELECT e.*, c.component, {_SECOND} AS t, row_number() OVER () AS rid FROM (SELECT *, {_IDS}[1] AS first_id FROM ad_events) e "
    f"LEFT JOIN ({IDENTITY_COMPONENTS_SQL}) c ON e.first_id = c.id"
)
DEVICE_VISITS_SQL = (
    f"WITH e AS (SELECT * FROM ({_DEVICE_TIMES}) WHERE t IS NOT NULL), "
    "g AS (SELECT *, t - lag(t) OVER (PARTITION BY primary_id ORDER BY t) AS gap FROM e), "
    "v AS (SELECT *, count_if(gap IS NULL OR gap >= 1800) OVER (PARTITION BY primary_id ORDER BY t) AS visit FROM g) "
    "SELECT primary_id, min(requestdate) AS visit_start, max(requestdate) AS visit_end, max(t) - min(t) AS seconds, "
    "CAST(count(*) AS BIGINT) AS events, CAST(count_if(requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks FROM v GROUP BY primary_id, visit"
)
DEVICE_RETENTION_SQL = (
    f"WITH d AS (SELECT DISTINCT primary_id, CAST(requestdate[:10] AS DATE) AS day FROM ({_DEVICE_TIMES}) WHERE t IS NOT NULL), "
    "f AS (SELECT *, min(day) OVER (PARTITION BY primary_id) AS first_day FROM d), "
    "n AS (SELECT first_day, count(DISTINCT primary_id) AS devices FROM f GROUP BY 1) "
    "SELECT CAST(first_day AS VARCHAR) AS first_day, CAST(day - first_day AS INTEGER) AS days_later, CAST(count(*) AS BIGINT) AS devices, "
    "count(*) / any_value(n.devices) AS share FROM f JOIN n USING (first_day) GROUP BY 1, 2"
)
SPEND_SPIKES_SQL = (
    f"WITH h AS (SELECT advertisersid, requestdate[:13] AS hour, {_SECOND} // 3600 AS h, {_measures('flat')} FROM ad_events "
    "GROUP BY 1, 2, 3 HAVING h IS NOT NULL AND ad_spend > 0), "
    "r AS (SELECT a.advertisersid, a.hour, a.ad_spend AS spend, median(b.ad_spend) AS recent_level FROM h a JOIN h b "
    "ON a.advertisersid = b.advertisersid AND b.h BETWEEN a.h - 72 AND a.h - 1 GROUP BY ALL HAVING count(*) >= 5) "
    "SELECT * FROM r WHERE spend > 3 * recent_level"
)
CLICK_ATTRIBUTION_SQL = (
    f"WITH e AS ({_PERSON_TIMES}), m AS (SELECT c.rid, max(row(i.t, i.sessionid, i.adorderid, i.requestdate)) AS best "
    "FROM e c JOIN e i ON c.component = i.component AND i.t <= c.t WHERE c.requestmode = 3 AND c.iseffective = 1 "
    "AND i.requestmode = 2 AND i.iseffective = 1 AND i.adorderid <> 0 GROUP BY c.rid) "
    "SELECT sessionid, requestdate, best[3] AS credited_order, best[2] AS credited_session, best[4] AS credited_date "
    "FROM e LEFT JOIN m USING (rid) WHERE requestmode = 3 AND iseffective = 1"
)
ORDERED_PATHS_SQL = (
    f"WITH e AS (SELECT * FROM ({_PERSON_TIMES}) WHERE component IS NOT NULL AND t IS NOT NULL), "
    "r AS (SELECT DISTINCT appid, component, t FROM e WHERE requestmode = 1), "
    "i AS (SELECT DISTINCT appid, component, t FROM e WHERE requestmode = 2 AND iseffective = 1), "
    "k AS (SELECT DISTINCT appid, component, t FROM e WHERE requestmode = 3 AND iseffective = 1), "
    "s AS (SELECT r.appid, r.component, r.t AS asked, i.t AS seen FROM r JOIN i USING (appid, component) WHERE i.t > r.t AND i.t <= r.t + 3600), "
    "c AS (SELECT s.appid, s.component FROM s JOIN k USING (appid, component) WHERE k.t > s.seen AND k.t <= s.asked + 3600), "
    "a AS (SELECT appid, component, 1 AS step FROM r UNION ALL SELECT appid, component, 2 FROM s UNION ALL SELECT appid, component, 3 FROM c) "
    "SELECT appid, CAST(count(DISTINCT component) AS BIGINT) AS requested, CAST(count(DISTINCT component) FILTER (step = 2) AS BIGINT) AS saw, "
    "CAST(count(DISTINCT component) FILTER (step = 3) AS BIGINT) AS clicked FROM a GROUP BY appid"
)


# ------------------------------------------------------------------ streams: final results over the typed lines


def _over_typed_lines(sql: str) -> str:
    """``sql`` with ``ad_events`` replaced by the lines typed as ingest types them."""
    typed = f"ad_events AS ({INGEST_AD_LOG_SQL})"
    if sql.startswith("WITH "):
        return f"WITH {typed}, " + sql[len("WITH "):]
    return f"WITH {typed} " + sql


STREAM_LOCATION_FUNNEL_SQL = _over_typed_lines(LOCATION_FUNNEL_SQL)
STREAM_EVENT_TAGS_SQL = _over_typed_lines(EVENT_TAGS_SQL)
STREAM_PROFILE_BY_PRIMARY_ID_SQL = _over_typed_lines(PROFILE_BY_PRIMARY_ID_SQL)
STREAM_POI_AREA_COUNTS_SQL = POI_AREA_COUNTS_SQL
_MATCH_FIELDS = ("sessionid", "adorderid", "requestmode", "requestdate", "iseffective")
_RECEIVED = (
    "SELECT received_at, " + ", ".join(f"{_typed(f'f[{i + 1}]', k)} AS {n}" for i, (n, k) in enumerate(AD_LOG_FIELDS) if n in _MATCH_FIELDS)
    + f" FROM (SELECT received_at, {_FIELDS} AS f FROM ad_log_lines) WHERE len(f) >= 85"
)
STREAM_CLICK_JOIN_SQL = (
    f"WITH e AS (SELECT *, {_SECOND} AS t FROM ({_RECEIVED})), "
    "n AS (SELECT * FROM e WHERE iseffective = 1 AND floor(epoch(received_at)) - t BETWEEN 0 AND 345600) "
    "SELECT DISTINCT i.sessionid, i.adorderid, i.requestdate AS impression_date, c.requestdate AS click_date FROM n i JOIN n c "
    "ON i.sessionid = c.sessionid AND i.requestmode = 2 AND c.requestmode = 3 AND c.t - i.t BETWEEN 0 AND 3600"
)


def by_query() -> dict[str, str]:
    """Reference SQL keyed by query name."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and not name.startswith("_"):
            out[name[: -len("_SQL")].lower()] = value
    out["region_volume_folders"] = REGION_VOLUME_SQL
    return out
