"""Independent SQL for the ready-made jobs in :mod:`seriesframe.jobs`, for DuckDB.

Each constant is one query over the exports registered as views under their own
names (``uid_cells``, ``data_cells``, ``row_cells``, ``series_requests``,
``tag_lookups``) and returns what the job of the same topic returns.  The SQL is
written independently of the Spark code: live cells come from an anti-join with
delete markers and a ranking window, bytes are handled as hex text, floats are
rebuilt from sign, exponent and fraction, and names are attached per row key.
Tests run both and compare the results as multisets.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# Shared common table expressions
# ---------------------------------------------------------------------------

# Dictionary entries of the three kinds, UID as hex; then the UIDs held by exactly
# one name of their kind.
_DICTIONARY = """
dict AS (
  SELECT DISTINCT CAST(qualifier AS VARCHAR) AS kind, decode(row_key) AS name, hex(value) AS uid
  FROM uid_cells
  WHERE family = 'id' AND CAST(qualifier AS VARCHAR) IN ('metrics', 'tagk', 'tagv')
    AND octet_length(value) = 3),
named AS (
  SELECT kind, uid, min(name) AS name FROM dict GROUP BY kind, uid HAVING count(*) = 1)"""

# Cell versions of the cell export and of the row export.
_DATA_VERSIONS = """
versions AS (
  SELECT DISTINCT row_key, qualifier, value, cell_ts FROM data_cells WHERE family = 't')"""

_ROW_VERSIONS = """
versions AS (
  SELECT DISTINCT r.row_key, e.c.qualifier AS qualifier, e.c.value AS value, e.c.cell_ts AS cell_ts
  FROM (SELECT DISTINCT row_key, cells FROM row_cells) r, unnest(r.cells) AS e(c))"""

# Live cells: puts newer than the cell's newest delete marker, newest first.
_LIVE = """
deletes AS (
  SELECT row_key, qualifier, max(cell_ts) AS deleted_at
  FROM versions WHERE value IS NULL GROUP BY row_key, qualifier),
live AS (
  SELECT row_key, qualifier, value, cell_ts FROM (
    SELECT v.row_key, v.qualifier, v.value, v.cell_ts,
           row_number() OVER (PARTITION BY v.row_key, v.qualifier
                              ORDER BY v.cell_ts DESC, v.value DESC) AS newest
    FROM versions v LEFT JOIN deletes d ON v.row_key = d.row_key AND v.qualifier = d.qualifier
    WHERE v.value IS NOT NULL AND (d.deleted_at IS NULL OR v.cell_ts > d.deleted_at))
  WHERE newest = 1)"""

# Live cells with their byte fields as hex and numbers.
_FIELDS = """
fields AS (
  SELECT row_key, qualifier, value, cell_ts,
         hex(row_key) AS hk, hex(qualifier) AS hq, hex(value) AS hv,
         octet_length(row_key) AS nk, octet_length(qualifier) AS nq, octet_length(value) AS nv,
         octet_length(row_key) >= 7 AND (octet_length(row_key) - 7) % 6 = 0 AS key_ok,
         octet_length(qualifier) = 2
           OR (octet_length(qualifier) = 4 AND hex(qualifier) LIKE 'F%') AS qualifier_ok,
         CASE WHEN octet_length(qualifier) IN (2, 4) THEN ('0x' || hex(qualifier))::BIGINT END AS q,
         CASE WHEN octet_length(value) BETWEEN 1 AND 8 THEN ('0x' || hex(value))::UBIGINT END AS u,
         CASE WHEN octet_length(row_key) >= 7
              THEN ('0x' || substr(hex(row_key), 7, 8))::BIGINT END AS base_ts
  FROM live),
timed AS (
  SELECT *,
         base_ts * 1000 + CASE WHEN nq = 2 THEN (q >> 4) * 1000 ELSE (q >> 6) & 4194303 END AS ts_ms,
         CASE WHEN (u >> 31) & 1 = 1 THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END AS sign32,
         CASE WHEN (u >> 63) & 1 = 1 THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END AS sign64
  FROM fields)"""

# Single float: exponent all ones is infinity or NaN, zero is subnormal.
_FLOAT32 = """CASE
    WHEN (u >> 23) & 255 = 255 THEN
      CASE WHEN u & 8388607 = 0 THEN sign32 * 'inf'::DOUBLE ELSE 'nan'::DOUBLE END
    WHEN (u >> 23) & 255 = 0 THEN sign32 * (u & 8388607)::DOUBLE * pow(2.0::DOUBLE, -149)
    ELSE sign32 * (1.0::DOUBLE + (u & 8388607)::DOUBLE / 8388608.0::DOUBLE)
         * pow(2.0::DOUBLE, ((u >> 23) & 255)::INTEGER - 127)
  END"""

_FLOAT64 = """CASE
    WHEN (u >> 52) & 2047 = 2047 THEN
      CASE WHEN u & 4503599627370495 = 0 THEN sign64 * 'inf'::DOUBLE ELSE 'nan'::DOUBLE END
    WHEN (u >> 52) & 2047 = 0 THEN sign64 * (u & 4503599627370495)::DOUBLE * pow(2.0::DOUBLE, -1074)
    ELSE sign64 * (1.0::DOUBLE + (u & 4503599627370495)::DOUBLE / 4503599627370496.0::DOUBLE)
         * pow(2.0::DOUBLE, ((u >> 52) & 2047)::INTEGER - 1023)
  END"""

# Signed two's complement of 1, 2, 4 or 8 bytes.
_SIGNED = """(u::HUGEINT - CASE WHEN u >= (1::UBIGINT << (8 * nv - 1))
                        THEN (1::HUGEINT << (8 * nv)) ELSE 0 END)::DOUBLE"""

# Points under length typing: 1 byte unsigned, 4 bytes single float.
_LENGTH_POINTS = f"""
points AS (
  SELECT hk, ts_ms,
         CASE WHEN nv = 1 THEN u::DOUBLE ELSE {_FLOAT32} END AS value
  FROM timed WHERE key_ok AND qualifier_ok AND nv IN (1, 4))"""

# Points under flag typing: bit 3 float, bits 0-2 length minus one.
_FLAG_POINTS = f"""
flagged AS (
  SELECT *, q & 15 AS f FROM timed WHERE key_ok AND qualifier_ok),
points AS (
  SELECT hk, ts_ms,
         CASE WHEN f & 8 = 8 AND nv = 4 THEN {_FLOAT32}
              WHEN f & 8 = 8 AND nv = 8 THEN {_FLOAT64}
              ELSE {_SIGNED} END AS value
  FROM flagged
  WHERE (f & 7) + 1 = nv
    AND ((f & 8 = 8 AND nv IN (4, 8)) OR (f & 8 = 0 AND nv IN (1, 2, 4, 8))))"""

# Names of each row key of ``points``: metric and tag map, when every UID is named.
_KEY_NAMES = """
keys AS (SELECT DISTINCT hk FROM points),
pairs AS (
  SELECT hk, i, substr(hk, 15 + 12 * i, 6) AS ku, substr(hk, 21 + 12 * i, 6) AS vu
  FROM (SELECT hk, unnest(range((length(hk) // 2 - 7) // 6)) AS i FROM keys)),
pair_names AS (
  SELECT p.hk, p.i, k.name AS k, v.name AS v
  FROM pairs p
  LEFT JOIN named k ON k.kind = 'tagk' AND k.uid = p.ku
  LEFT JOIN named v ON v.kind = 'tagv' AND v.uid = p.vu),
tag_sets AS (
  SELECT hk, count(*) AS n, count(k) AS nk, count(v) AS nv, count(DISTINCT k) AS dk,
         map_from_entries(list(struct_pack(key := k, value := v) ORDER BY i)
                          FILTER (WHERE k IS NOT NULL AND v IS NOT NULL)) AS tags
  FROM pair_names GROUP BY hk),
key_names AS (
  SELECT keys.hk, m.name AS metric,
         coalesce(t.tags, MAP {}::MAP(VARCHAR, VARCHAR)) AS tags
  FROM keys
  JOIN named m ON m.kind = 'metrics' AND m.uid = substr(keys.hk, 1, 6)
  LEFT JOIN tag_sets t ON t.hk = keys.hk
  WHERE t.hk IS NULL OR (t.n = t.nk AND t.n = t.nv AND t.n = t.dk))"""

_HEX_CELLS = "SELECT hex(row_key) AS row_key, hex(qualifier) AS qualifier, hex(value) AS value, cell_ts"


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


def _uid_of(kind: str, name: str) -> str:
    return f"(SELECT uid FROM dict WHERE kind = '{kind}' AND name = '{name}')"


def _pair(key: str, value: str) -> str:
    return f"({_uid_of('tagk', key)} || {_uid_of('tagv', value)})"


def _key_pairs(hk: str = "hk") -> str:
    """The 12-hex-digit tag pairs of a row key in hex, in key order."""
    return (f"list_transform(range((length({hk}) // 2 - 7) // 6), "
            f"lambda i: substr({hk}, 15 + 12 * i, 12))")


def _series_points(metric: str, tags: dict[str, str], start_ms: int | None,
                   end_ms: int | None) -> str:
    """``ts_ms, value`` of one request over length-typed points (a CTE body)."""
    cond = [f"substr(hk, 1, 6) = {_uid_of('metrics', metric)}"]
    for k, v in tags.items():
        cond.append(f"list_contains({_key_pairs()}, {_pair(k, v)})")
    if start_ms is not None:
        cond.append(f"ts_ms >= {start_ms}")
    if end_ms is not None:
        cond.append(f"ts_ms < {end_ms}")
    return f"SELECT ts_ms, value FROM points WHERE {' AND '.join(cond)}"


# Parameters of the demonstration jobs, as epoch milliseconds.
_MS_2026_03_04_0030 = 1772584200000
_MS_2026_03_05 = 1772668800000
_MS_2026_03_08 = 1772928000000
_MS_2026_03_10 = 1773100800000
_MS_2026_03_10_0030 = 1773102600000
_MS_2026_03_10_0600 = 1773122400000
_MS_2026_03_11 = 1773187200000
_MS_2026_03_15 = 1773532800000

_LIVE_DATA = _with(_DICTIONARY, _DATA_VERSIONS, _LIVE, _FIELDS)

# ---------------------------------------------------------------------------
# One constant per job
# ---------------------------------------------------------------------------

DICTIONARY_TABLE_SQL = _with(_DICTIONARY) + "SELECT kind, name, uid FROM dict"

LIVE_CELLS_SQL = _with(_DATA_VERSIONS, _LIVE) + f"{_HEX_CELLS} FROM live"

MERGED_CELLS_SQL = _with("""
cell_export AS (
  SELECT DISTINCT row_key, qualifier, value, cell_ts FROM data_cells WHERE family = 't')""",
    _ROW_VERSIONS.replace("versions AS", "row_export AS"), """
versions AS (
  SELECT * FROM row_export
  UNION ALL
  SELECT c.* FROM cell_export c
  WHERE NOT EXISTS (SELECT 1 FROM row_export r WHERE r.row_key = c.row_key
                    AND r.qualifier = c.qualifier AND r.cell_ts = c.cell_ts))""",
    _LIVE) + f"{_HEX_CELLS} FROM live"

SEARCH_NAMES_SQL = _with(_DICTIONARY) + r"""SELECT kind, name, uid FROM dict
WHERE regexp_full_match(name, 'app\.http\.latency_ms(\.p[0-9]+)?', 's')
   OR regexp_full_match(name, 'dc-a.', 's')"""

REQUESTED_METRIC_UIDS_SQL = _with(_DICTIONARY) + """SELECT r.metric, d.uid
FROM (SELECT DISTINCT metric FROM series_requests) r
LEFT JOIN dict d ON d.kind = 'metrics' AND d.name = r.metric"""

# Strip characters U+0000 to U+0020 from both ends.
_TRIM = r"regexp_replace({0}, '^[\x{{00}}-\x{{20}}]+|[\x{{00}}-\x{{20}}]+$', '', 'g')"

_TRIMMED_LOOKUPS = f"""
lookups AS (
  SELECT lookup_id, pos, {_TRIM.format('tagk')} AS tagk, {_TRIM.format('tagv')} AS tagv
  FROM tag_lookups)"""

LOOKUP_TAG_UIDS_SQL = _with(_DICTIONARY, _TRIMMED_LOOKUPS) + """SELECT l.lookup_id, l.pos, l.tagk, l.tagv,
       k.uid AS tagk_uid, v.uid AS tagv_uid
FROM lookups l
LEFT JOIN dict k ON k.kind = 'tagk' AND k.name = l.tagk
LEFT JOIN dict v ON v.kind = 'tagv' AND v.name = l.tagv"""

KNOWN_LOOKUP_PAIRS_SQL = _with(_DICTIONARY, _TRIMMED_LOOKUPS) + """SELECT l.lookup_id, l.pos, l.tagk, l.tagv
FROM lookups l
WHERE EXISTS (SELECT 1 FROM dict k WHERE k.kind = 'tagk' AND k.name = l.tagk)
  AND EXISTS (SELECT 1 FROM dict v WHERE v.kind = 'tagv' AND v.name = l.tagv)"""

LOOKUP_TAG_FILTERS_SQL = _with(_DICTIONARY, _TRIMMED_LOOKUPS, """
given AS (SELECT * FROM lookups WHERE tagk IS NOT NULL AND tagv IS NOT NULL),
last_pos AS (SELECT lookup_id, tagk, max(pos) AS pos FROM given GROUP BY lookup_id, tagk),
at_last AS (
  SELECT g.lookup_id, g.tagk, g.tagv FROM given g
  JOIN last_pos p ON g.lookup_id = p.lookup_id AND g.tagk = p.tagk AND g.pos = p.pos),
conflicted AS (
  SELECT DISTINCT lookup_id FROM at_last GROUP BY lookup_id, tagk HAVING count(DISTINCT tagv) > 1),
encoded AS (
  SELECT a.lookup_id, list_sort(list_distinct(list(k.uid || v.uid))) AS tag_pairs
  FROM at_last a
  JOIN dict k ON k.kind = 'tagk' AND k.name = a.tagk
  JOIN dict v ON v.kind = 'tagv' AND v.name = a.tagv
  GROUP BY a.lookup_id)""") + """SELECT i.lookup_id,
       CASE WHEN c.lookup_id IS NOT NULL THEN NULL
            ELSE coalesce(e.tag_pairs, []::VARCHAR[]) END AS tag_pairs
FROM (SELECT DISTINCT lookup_id FROM tag_lookups) i
LEFT JOIN conflicted c ON c.lookup_id = i.lookup_id
LEFT JOIN encoded e ON e.lookup_id = i.lookup_id"""

# Text requests: validity, surviving tags, bounds.  ``rid`` numbers the rows.
_PARSED_REQUESTS = f"""
numbered AS (SELECT row_number() OVER () AS rid, * FROM series_requests),
items AS (
  SELECT rid, i, string_split(string_split(tag_spec, ',')[i], '->') AS parts
  FROM (SELECT rid, tag_spec, unnest(range(1, len(string_split(tag_spec, ',')) + 1)) AS i
        FROM numbered WHERE {_TRIM.format('tag_spec')} <> '*')),
syntax AS (SELECT rid, bool_and(len(parts) = 2) AS ok FROM items GROUP BY rid),
kv AS (
  SELECT rid, i, {_TRIM.format('parts[1]')} AS k, {_TRIM.format('parts[2]')} AS v
  FROM items WHERE len(parts) = 2),
last_kv AS (SELECT rid, k, arg_max(v, i) AS v, max(i) AS i FROM kv GROUP BY rid, k),
known_kv AS (
  SELECT l.rid, l.i, l.k, l.v, tk.uid || tv.uid AS pair
  FROM last_kv l
  JOIN dict tk ON tk.kind = 'tagk' AND tk.name = l.k
  JOIN dict tv ON tv.kind = 'tagv' AND tv.name = l.v),
request_tags AS (
  SELECT rid, map_from_entries(list(struct_pack(key := k, value := v) ORDER BY i)) AS tags,
         list_sort(list(pair)) AS pairs
  FROM known_kv GROUP BY rid),
checked AS (
  SELECT n.rid, n.query_id, n.metric, m.uid AS metric_uid,
         n.query_id IS NOT NULL AND n.metric IS NOT NULL AND n.tag_spec IS NOT NULL
           AND n.start_spec IS NOT NULL AND n.end_spec IS NOT NULL
           AND m.uid IS NOT NULL
           AND ({_TRIM.format('n.tag_spec')} = '*' OR coalesce(s.ok, false))
           AND (n.start_spec = '*' OR (regexp_full_match(n.start_spec, '[0-9]{{10}}:[0-9]{{2}}')
                AND try_strptime(n.start_spec, '%d%m%Y%H:%M') IS NOT NULL))
           AND (n.end_spec = '*' OR (regexp_full_match(n.end_spec, '[0-9]{{10}}:[0-9]{{2}}')
                AND try_strptime(n.end_spec, '%d%m%Y%H:%M') IS NOT NULL)) AS ok,
         t.tags, t.pairs,
         CASE WHEN n.start_spec <> '*' THEN epoch_ms(try_strptime(n.start_spec, '%d%m%Y%H:%M')) END AS s_ms,
         CASE WHEN n.end_spec <> '*' THEN epoch_ms(try_strptime(n.end_spec, '%d%m%Y%H:%M')) END AS e_ms
  FROM numbered n
  LEFT JOIN dict m ON m.kind = 'metrics' AND m.name = n.metric
  LEFT JOIN syntax s ON s.rid = n.rid
  LEFT JOIN request_tags t ON t.rid = n.rid),
requests AS (
  SELECT rid, query_id, metric, coalesce(ok, false) AS valid,
         CASE WHEN ok THEN coalesce(tags, MAP {{}}::MAP(VARCHAR, VARCHAR)) END AS tags,
         CASE WHEN ok THEN coalesce(pairs, []::VARCHAR[]) END AS pairs,
         CASE WHEN ok THEN metric_uid END AS metric_uid,
         CASE WHEN ok THEN s_ms END AS start_ms,
         CASE WHEN ok THEN e_ms END AS end_ms
  FROM checked)"""

CHECKED_REQUESTS_SQL = _with(_DICTIONARY, _PARSED_REQUESTS) + \
    "SELECT query_id, metric, valid, tags, start_ms, end_ms FROM requests"

REQUEST_SCAN_FILTERS_SQL = _with(_DICTIONARY, _PARSED_REQUESTS) + \
    "SELECT query_id, metric_uid, pairs AS tag_pairs, start_ms, end_ms FROM requests WHERE valid"

ANSWERED_REQUESTS_SQL = _with(_DICTIONARY, _PARSED_REQUESTS, _DATA_VERSIONS, _LIVE, _FIELDS,
                              _LENGTH_POINTS) + f"""SELECT r.query_id, p.ts_ms, p.value
FROM points p
JOIN requests r ON r.valid AND substr(p.hk, 1, 6) = r.metric_uid
  AND (r.start_ms IS NULL OR p.ts_ms >= r.start_ms)
  AND (r.end_ms IS NULL OR p.ts_ms < r.end_ms)
  AND list_has_all({_key_pairs('p.hk')}, r.pairs)"""

ROW_KEY_FIELDS_SQL = f"""SELECT hk AS row_key, substr(hk, 1, 6) AS metric_uid,
       ('0x' || substr(hk, 7, 8))::BIGINT AS base_ts, {_key_pairs()} AS tag_pairs
FROM (SELECT DISTINCT hex(row_key) AS hk FROM data_cells
      WHERE family = 't' AND octet_length(row_key) >= 7 AND (octet_length(row_key) - 7) % 6 = 0)"""

ROW_EXPORT_CELLS_SQL = f"""{_HEX_CELLS}
FROM (SELECT r.row_key, e.c.qualifier AS qualifier, e.c.value AS value, e.c.cell_ts AS cell_ts
      FROM (SELECT DISTINCT row_key, cells FROM row_cells) r, unnest(r.cells) AS e(c))"""

SECOND_OFFSETS_SQL = _LIVE_DATA + """SELECT hk AS row_key, hq AS qualifier,
       (q >> 4) * 1000 AS offset_ms, (q & 15)::INTEGER AS flags
FROM fields WHERE nq = 2"""

MILLI_OFFSETS_SQL = _LIVE_DATA + """SELECT hk AS row_key, hq AS qualifier,
       (q >> 6) & 4194303 AS offset_ms, (q & 63)::INTEGER AS flags
FROM fields WHERE nq = 4 AND hq LIKE 'F%'"""

BYTE_VALUES_SQL = _LIVE_DATA + "SELECT hk AS row_key, hq AS qualifier, u::DOUBLE AS num FROM fields WHERE nv = 1"

FLOAT_VALUES_SQL = _with(_DATA_VERSIONS, _LIVE, _FIELDS) + \
    f"SELECT hk AS row_key, hq AS qualifier, {_FLOAT32} AS num FROM timed WHERE nv = 4"

_NAMED = """SELECT n.metric, n.tags, p.ts_ms, p.value
FROM points p JOIN key_names n ON n.hk = p.hk"""

NAMED_POINTS_SQL = _with(_DICTIONARY, _DATA_VERSIONS, _LIVE, _FIELDS, _LENGTH_POINTS, _KEY_NAMES) + _NAMED

FLAG_TYPED_POINTS_SQL = _with(_DICTIONARY, _DATA_VERSIONS, _LIVE, _FIELDS, _FLAG_POINTS, _KEY_NAMES) + _NAMED

BARE_POINTS_SQL = _with(_DATA_VERSIONS, _LIVE, _FIELDS, _LENGTH_POINTS) + "SELECT ts_ms, value FROM points"

UNDECODABLE_CELLS_SQL = _with(_DATA_VERSIONS, _LIVE, _FIELDS) + f"""{_HEX_CELLS} FROM fields
WHERE NOT (key_ok AND qualifier_ok AND nv IN (1, 4))"""

ROW_EXPORT_POINTS_SQL = _with(_DICTIONARY, _ROW_VERSIONS, _LIVE, _FIELDS, _LENGTH_POINTS, _KEY_NAMES) + _NAMED

def metric_cells_sql(metric: str) -> str:
    """Live cells (hex) of every series of ``metric``."""
    return _LIVE_DATA + f"""{_HEX_CELLS} FROM fields
WHERE substr(hk, 1, 6) = {_uid_of('metrics', metric)}"""


def series_points_sql(metric: str, tags: dict[str, str], start_ms: int | None = None,
                      end_ms: int | None = None) -> str:
    """``ts_ms, value`` of one request: every requested pair must be in the key."""
    return _POINTS_CTES + _series_points(metric, tags, start_ms, end_ms)


METRIC_CELLS_SQL = metric_cells_sql("sys.cpu.user")

CELLS_WITH_ALL_TAGS_SQL = _LIVE_DATA + f"""{_HEX_CELLS} FROM fields
WHERE substr(hk, 1, 6) = {_uid_of('metrics', 'lb.conn.active')} AND key_ok
  AND list_has_all({_key_pairs()}, [{_pair('host', 'lb-edge-01')}, {_pair('cpu', '1')}])"""

CELLS_WITH_ANY_TAG_SQL = _LIVE_DATA + f"""{_HEX_CELLS} FROM fields
WHERE substr(hk, 1, 6) = {_uid_of('metrics', 'lb.conn.active')} AND key_ok
  AND list_has_any({_key_pairs()}, [{_pair('cpu', '1')}, {_pair('env', 'staging')}])"""

HOUR_ROWS_IN_RANGE_SQL = _LIVE_DATA + f"""{_HEX_CELLS} FROM fields
WHERE substr(hk, 1, 6) = {_uid_of('metrics', 'lb.req.latency_ms')} AND key_ok
  AND base_ts >= {_MS_2026_03_10 // 1000} AND base_ts < {_MS_2026_03_11 // 1000}"""

POINTS_IN_RANGE_SQL = NAMED_POINTS_SQL + \
    f"\nWHERE p.ts_ms >= {_MS_2026_03_10_0030} AND p.ts_ms < {_MS_2026_03_10_0600}"

_POINTS_CTES = _with(_DICTIONARY, _DATA_VERSIONS, _LIVE, _FIELDS, _LENGTH_POINTS)

EDGE_LATENCY_SQL = _POINTS_CTES + _series_points(
    "lb.req.latency_ms", {"host": "lb-edge-01"}, _MS_2026_03_04_0030, _MS_2026_03_05)

LATENCY_RESULT_SQL = _POINTS_CTES + _series_points(
    "lb.req.latency_ms", {"host": "lb-edge-01"}, None, None)

RATE_WITH_CONNECTIONS_SQL = _POINTS_CTES + f"""SELECT a.ts_ms, a.value AS v1, b.value AS v2
FROM ({_series_points('lb.req.rate', {}, None, None)}) a
JOIN ({_series_points('lb.conn.active', {}, None, None)}) b ON a.ts_ms = b.ts_ms"""

EDGE_ALIGNMENT_SQL = _POINTS_CTES + f"""SELECT a.ts_ms, a.value AS v1, b.value AS v2, c.value AS v3
FROM ({_series_points('lb.req.rate', {'host': 'lb-edge-01'}, None, None)}) a
JOIN ({_series_points('lb.req.error_ratio', {'host': 'lb-edge-01'}, _MS_2026_03_08, _MS_2026_03_15)}) b
  ON a.ts_ms = b.ts_ms
JOIN ({_series_points('lb.conn.active', {'host': 'lb-edge-01'}, _MS_2026_03_08, _MS_2026_03_15)}) c
  ON a.ts_ms = c.ts_ms"""

SERIES_LIST_SQL = _with(_DICTIONARY, f"""
points AS (
  SELECT DISTINCT hex(row_key) AS hk FROM data_cells
  WHERE family = 't' AND octet_length(row_key) >= 7 AND (octet_length(row_key) - 7) % 6 = 0)""",
    _KEY_NAMES) + """SELECT n.metric, n.tags, count(*) AS rows,
       min(('0x' || substr(n.hk, 7, 8))::BIGINT) AS first_base_ts,
       max(('0x' || substr(n.hk, 7, 8))::BIGINT) AS last_base_ts
FROM key_names n
GROUP BY substr(n.hk, 1, 6) || substr(n.hk, 15), n.metric, n.tags"""

UNNAMED_UID_LIST_SQL = _LIVE_DATA + f""", roles AS (
  SELECT DISTINCT hk, hq, 'metrics' AS kind, substr(hk, 1, 6) AS uid FROM fields WHERE key_ok
  UNION
  SELECT DISTINCT hk, hq, 'tagk', substr(hk, 15 + 12 * i, 6)
  FROM (SELECT hk, hq, unnest(range((nk - 7) // 6)) AS i FROM fields WHERE key_ok)
  UNION
  SELECT DISTINCT hk, hq, 'tagv', substr(hk, 21 + 12 * i, 6)
  FROM (SELECT hk, hq, unnest(range((nk - 7) // 6)) AS i FROM fields WHERE key_ok))
SELECT kind, uid, count(*) AS cells FROM roles r
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.kind = r.kind AND n.uid = r.uid)
GROUP BY kind, uid"""

SERIES_OUTAGES_SQL = _with(_DICTIONARY, """
points AS (
  SELECT DISTINCT hex(row_key) AS hk FROM data_cells
  WHERE family = 't' AND octet_length(row_key) >= 7 AND (octet_length(row_key) - 7) % 6 = 0)""",
    _KEY_NAMES, """
hours AS (
  SELECT n.metric, n.tags, substr(n.hk, 1, 6) || substr(n.hk, 15) AS series,
         ('0x' || substr(n.hk, 7, 8))::BIGINT AS base_ts
  FROM key_names n),
steps AS (
  SELECT metric, tags, base_ts,
         lag(base_ts) OVER (PARTITION BY series ORDER BY base_ts) AS prev
  FROM hours)""") + """SELECT metric, tags, prev + 3600 AS gap_start_ts, base_ts AS gap_end_ts,
       (base_ts - prev) // 3600 - 1 AS missing_rows
FROM steps
WHERE base_ts - prev > 3600 AND (base_ts - prev) // 3600 - 1 > 0"""

# The sorted copy holds exactly the export's rows.
KEY_SORTED_CELLS_SQL = """SELECT hex(row_key) AS row_key, family, hex(qualifier) AS qualifier,
       hex(value) AS value, cell_ts FROM data_cells"""

# The latest connection count at or before each latency point.
LATENCY_WITH_CONNECTIONS_SQL = _POINTS_CTES + f"""SELECT a.ts_ms, a.value AS v1, b.ts_ms AS right_ts_ms, b.value AS v2
FROM ({_series_points('lb.req.latency_ms', {'host': 'lb-edge-01'}, None, None)}) a
ASOF JOIN (
  SELECT ts_ms, max(value) AS value
  FROM ({_series_points('lb.conn.active', {'host': 'lb-edge-01', 'cpu': '0'}, None, None)})
  WHERE NOT isnan(value) GROUP BY ts_ms) b
ON a.ts_ms >= b.ts_ms"""

# Rounded, as sums in another order differ in the last digits.
EDGE_CORRELATIONS_SQL = f"""WITH edge AS (
  SELECT * FROM ({FLAG_TYPED_POINTS_SQL})
  WHERE tags['host'] = 'lb-edge-01' AND isfinite(value))
SELECT a.metric AS metric_a, a.tags AS tags_a, b.metric AS metric_b, b.tags AS tags_b, count(*) AS points,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN round(corr(a.value, b.value), 9) END AS correlation
FROM edge a JOIN edge b ON a.ts_ms = b.ts_ms AND (a.metric <> b.metric OR a.tags <> b.tags)
GROUP BY a.metric, a.tags, b.metric, b.tags"""

# The bits of whole numbers up to 255 as single floats come from their highest bit.
STORED_LATENCY_MEDIANS_SQL = _with(_DICTIONARY, _DATA_VERSIONS, _LIVE, _FIELDS, f"""
points AS (
  SELECT hk, ts_ms, CASE WHEN nv = 1 THEN u::DOUBLE ELSE {_FLOAT32} END AS value,
         CASE WHEN nv = 4 THEN u::BIGINT WHEN u > 0
              THEN ((127 + floor(log2(u))) * 8388608 + (u / pow(2, floor(log2(u))) - 1) * 8388608)::BIGINT END AS bits
  FROM timed
  WHERE key_ok AND qualifier_ok AND nv IN (1, 4)
    AND substr(hk, 1, 6) = {_uid_of('metrics', 'app.http.latency_ms')})""", _KEY_NAMES, f"""
placed AS (
  SELECT list_aggregate(list_sort({_key_pairs('hk')}), 'string_agg', '') AS pairs, ts_ms // 3600000 * 3600 AS start,
         CASE WHEN value = 0 THEN 0 ELSE bits END AS bits,
         row_number() OVER (PARTITION BY pairs, start ORDER BY value) AS i,
         count(*) OVER (PARTITION BY pairs, start) AS n
  FROM points JOIN key_names USING (hk) WHERE NOT isnan(value))""") + f"""
SELECT {_uid_of('metrics', 'app.http.latency_ms.p50')} || printf('%08X', start) || coalesce(pairs, '') AS row_key,
       '000B' AS qualifier, printf('%08X', bits) AS value
FROM placed WHERE i = (n + 1) // 2"""
