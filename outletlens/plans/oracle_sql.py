"""Reference SQL (DuckDB dialect) stating what several jobs return, over the stored tables.

Each constant is a single SELECT over views named like the tables. Tests run these in DuckDB and
compare with the Spark jobs. The helpers below spell the shared cell rules once: trimming every
kind of white space, the outlet key, lenient numbers and half-even rounding to one decimal.
"""

from __future__ import annotations

from outletlens.functions.cells import WHITESPACE

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def t(x: str) -> str:
    return f"trim({x}, {_WS})"


def k(x: str) -> str:
    return f"upper({t(x)})"


def n(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({t(x)}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({t(x)} AS DOUBLE) END)"


def xs(x: str) -> str:
    """Exact (decimal) sum of a numeric expression, as DOUBLE; NULL when there are no values."""
    return f"CAST(sum(CAST({x} AS DECIMAL(38,10))) AS DOUBLE)"


def n0(x: str) -> str:
    return f"coalesce({n(x)}, 0)"


def blank(x: str) -> str:
    return f"coalesce({t(x)} = '', true)"


def r1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10)"


def ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) > 0 THEN {r1(f'100.0 * ({num}) / ({den})')} END)"


def pct(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NOT NULL THEN printf('%.1f%%', {r1(x)}) END)"


def cur(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE version = (SELECT max(version) FROM {table}))"


def cur_by(table: str, col: str) -> str:
    return (
        f"(SELECT x.* FROM {table} x JOIN (SELECT {col} AS _s, max(version) AS _v FROM {table} GROUP BY {col}) m "
        f"ON x.{col} = m._s AND x.version = m._v)"
    )


LOOKUP = f"""lk0 AS (
  SELECT {k('outlet_code')} AS code_key, {t('emp_id')} AS emp_id, {t('emp_name')} AS emp_name, row_seq
  FROM {cur('outlet_directory')} d
  WHERE outlet_code IS NOT NULL AND coalesce({t('emp_id')} <> '', false)
), lookup AS (
  SELECT code_key, emp_id, emp_name, row_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY code_key ORDER BY row_seq, emp_id, emp_name) AS rn FROM lk0
  ) WHERE rn = 1
)"""


def filled(source: str) -> str:
    """Rows of ``source`` with owners filled from ``lookup``."""
    return f"""(SELECT s.* REPLACE (
      CASE WHEN l.code_key IS NOT NULL AND {blank('s.emp_id')} THEN l.emp_id ELSE s.emp_id END AS emp_id,
      CASE WHEN l.code_key IS NOT NULL AND {blank('s.emp_name')} THEN l.emp_name ELSE s.emp_name END AS emp_name)
    FROM {source} s LEFT JOIN lookup l ON {k('s.outlet_code')} = l.code_key)"""


OWNER_LOOKUP = f"""WITH {LOOKUP} SELECT code_key, emp_id, emp_name, row_seq FROM lookup"""

SALES_OVERVIEW_REPORT = f"""WITH {LOOKUP},
kept AS (SELECT * FROM {filled(cur('overview_sheet'))} WHERE {t('branch')} = '한솔지사'),
detail AS (
  SELECT CAST(row_number() OVER (ORDER BY {n('postpaid')} DESC NULLS LAST, row_seq) AS INTEGER) AS position, false AS is_total,
    row_seq, emp_id, emp_name, branch, center, outlet_code, outlet_name,
    {n('postpaid')} AS postpaid, {n('port_in')} AS port_in, {n('wired_new_it')} AS wired_new_it, {n('mit_i_total')} AS mit_i_total,
    {ratio(n('bundle'), n('bundle_base'))} AS bundle_rate
  FROM kept)
SELECT * FROM detail
UNION ALL
SELECT 0, true, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  CAST(trunc(coalesce({xs(n('postpaid'))}, 0)) AS DOUBLE), CAST(trunc(coalesce({xs(n('port_in'))}, 0)) AS DOUBLE),
  CAST(trunc(coalesce({xs(n('wired_new_it'))}, 0)) AS DOUBLE), CAST(trunc(coalesce({xs(n('mit_i_total'))}, 0)) AS DOUBLE),
  {ratio(f"coalesce({xs(n('bundle'))}, 0)", f"coalesce({xs(n('bundle_base'))}, 0)")}
FROM kept HAVING count(*) > 0"""

_PARTNER_M = ["target", "wireless", "mit", "mit_credited", "port_in", "bundle", "subsidy"]


def _pct_cell(x: str) -> str:
    return f"""(CASE WHEN {x} IS NULL THEN '--' WHEN contains({x}, '%') THEN {t(x)}
      WHEN {n(x)} IS NOT NULL THEN {pct(f'{n(x)} * 100.0')} ELSE {x} END)"""


PARTNER_SCORECARD_REPORT = f"""WITH {LOOKUP},
kept AS (SELECT * FROM {filled(cur('partner_sheet'))} WHERE branch = '한솔지사'),
sums AS (SELECT {', '.join(f"coalesce({xs(n(m))}, 0) AS {m}" for m in _PARTNER_M)} FROM kept)
SELECT CAST(row_number() OVER (ORDER BY row_seq) AS INTEGER) AS position, false AS is_total, row_seq, emp_id, emp_name, branch, center,
  outlet_code, outlet_name, {', '.join(f"{n(m)} AS {m}" for m in _PARTNER_M)},
  {_pct_cell('attainment')} AS attainment_text, {_pct_cell('bundle_rate')} AS bundle_rate_text
FROM kept
UNION ALL
SELECT 0, true, NULL, NULL, NULL, NULL, NULL, NULL, NULL, {', '.join(_PARTNER_M)},
  coalesce(CASE WHEN target > 0 THEN {pct('100.0 * (wireless + mit_credited) / target')} END, '--'),
  coalesce(CASE WHEN port_in > 0 THEN {pct('100.0 * bundle / port_in')} END, '--')
FROM sums"""

_DAYS = [f"day_{d:02d}" for d in range(1, 32)] + ["total"]


def _daily_total(c: str) -> str:
    s = f"coalesce({xs(n(c))}, 0)"
    return f"(CASE WHEN {s} <> 0 THEN CAST(trunc({s}) AS DOUBLE) END)"


DAILY_WIRELESS_REPORT = f"""WITH {LOOKUP},
kept AS (SELECT * FROM {filled(cur_by('daily_sheet', 'sheet'))} WHERE sheet = '일자별무선' AND {t('branch')} = '한솔지사')
SELECT CAST(row_number() OVER (ORDER BY {n('total')} DESC NULLS LAST, row_seq) AS INTEGER) AS position, false AS is_total, row_seq,
  emp_id, emp_name, branch, center, outlet_code, outlet_name, {', '.join(f"{n(c)} AS {c}" for c in _DAYS)}
FROM kept
UNION ALL
SELECT 0, true, NULL, NULL, NULL, NULL, NULL, NULL, NULL, {', '.join(_daily_total(c) for c in _DAYS)} FROM kept"""

_MODEL_M = ["total", "new_line", "port_in", "upgrade"]


def _whole(c: str) -> str:
    return f"coalesce(CAST(trunc({n(c)}) AS BIGINT), 0)"


MODEL_SALES_REPORT = f"""WITH rows AS (
  SELECT branch, center, model, {', '.join(f"{_whole(m)} AS {m}" for m in _MODEL_M)} FROM {cur('model_sales_sheet')} s),
grp AS (SELECT branch, center, model, {', '.join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in _MODEL_M)} FROM rows GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, center DESC NULLS LAST, branch ASC NULLS LAST, center ASC NULLS LAST,
  model ASC NULLS LAST) AS INTEGER) AS position, false AS is_total, branch, center, CAST(NULL AS VARCHAR) AS outlet_code,
  CAST(NULL AS VARCHAR) AS outlet_name, model, {', '.join(_MODEL_M)}
FROM grp
UNION ALL
SELECT 0, true, '합계', NULL, NULL, NULL, NULL, {', '.join(f"CAST(coalesce(sum({m}), 0) AS BIGINT)" for m in _MODEL_M)} FROM rows"""

_COHORTS = ["전월가동(무선)", "전월가동(유선)", "2개월(무선)", "2개월(유선)", "전월신규점"]

ACTIVITY_COHORT_SUMMARY = f"""WITH names AS (SELECT unnest([{', '.join(repr(c) for c in _COHORTS)}]) AS cohort),
c AS (SELECT cohort, count(*) AS total, count(*) FILTER (WHERE upper(active_flag) = 'O') AS active
      FROM {cur_by('cohort_sheet', 'cohort')} x GROUP BY cohort)
SELECT names.cohort, coalesce(total, 0) AS total, coalesce(active, 0) AS active, coalesce(total, 0) - coalesce(active, 0) AS inactive,
  CASE WHEN coalesce(total, 0) > 0 THEN {pct('100.0 * active / total')} ELSE '0%' END AS rate_text
FROM names LEFT JOIN c ON names.cohort = c.cohort"""

_DIR_COLS = ["outlet_code", "outlet_name", "branch", "center", "emp_id", "emp_name", "address"]

DIRECTORY_SEARCH = f"""SELECT * FROM (SELECT row_seq, {', '.join(f"coalesce({t(c)}, '') AS {c}" for c in _DIR_COLS)}
  FROM {cur('outlet_directory')} d) WHERE branch = '한솔지사'"""

MODEL_SUMS_PER_OUTLET = f"""SELECT code_key, model, count(*) AS rows, {', '.join(f"CAST(trunc(coalesce({xs(m)}, 0)) AS BIGINT) AS {m}" for m in _MODEL_M)}
FROM (SELECT {k('outlet_code')} AS code_key, {t('model')} AS model, {', '.join(f"{n(m)} AS {m}" for m in _MODEL_M)} FROM {cur('model_sales_sheet')} s)
WHERE code_key IS NOT NULL AND coalesce(model <> '', false) GROUP BY ALL"""

FIRST_ROW_PER_OUTLET = f"""SELECT code_key, center, row_seq, outlet_code, outlet_name, postpaid FROM (
  SELECT {k('outlet_code')} AS code_key, {t('center')} AS center, row_seq, outlet_code, outlet_name, postpaid,
    row_number() OVER (PARTITION BY {k('outlet_code')}, {t('center')} ORDER BY row_seq, outlet_code, outlet_name, postpaid) AS rn
  FROM {cur('overview_sheet')} s WHERE {k('outlet_code')} IS NOT NULL) WHERE rn = 1"""

DIRECTORY_KEY_AUDIT = f"""WITH d AS (
  SELECT {k('outlet_code')} AS code_key, row_seq, outlet_code, {t('center')} AS center_t,
    CASE WHEN {t('emp_id')} <> '' THEN {t('emp_id')} END AS owner FROM {cur('outlet_directory')} x)
SELECT code_key, count(*) AS rows, count(DISTINCT outlet_code) AS spellings, count(DISTINCT center_t) AS centers,
  count(DISTINCT owner) AS owners, arg_min(owner, row_seq) FILTER (WHERE owner IS NOT NULL) AS first_emp_id,
  count(DISTINCT owner) > 1 AS conflict
FROM d GROUP BY code_key"""

OWNER_PORTFOLIO = f"""WITH {LOOKUP},
f AS (SELECT CASE WHEN {t('emp_id')} <> '' THEN {t('emp_id')} END AS emp_id, {k('outlet_code')} AS code_key,
        {n('postpaid')} AS postpaid, {n('port_in')} AS port_in, {n('bundle')} AS bundle, {n('bundle_base')} AS bundle_base
      FROM {filled(cur('overview_sheet'))} x)
SELECT emp_id, count(DISTINCT code_key) AS outlets, count(*) AS rows, coalesce({xs('postpaid')}, 0) AS postpaid,
  coalesce({xs('port_in')}, 0) AS port_in, {ratio(f"coalesce({xs('bundle')}, 0)", f"coalesce({xs('bundle_base')}, 0)")} AS bundle_rate
FROM f GROUP BY emp_id"""


def _sales_union(cols: str) -> str:
    return " UNION ALL ".join(
        [
            f"SELECT 'overview_sheet' AS dataset, 'overview_sheet' AS sheet, {cols} FROM {cur('overview_sheet')} a",
            f"SELECT 'model_sales_sheet', 'model_sales_sheet', {cols} FROM {cur('model_sales_sheet')} b",
            f"SELECT 'partner_sheet', 'partner_sheet', {cols} FROM {cur('partner_sheet')} c",
            f"SELECT 'daily_sheet', sheet, {cols} FROM {cur_by('daily_sheet', 'sheet')} d",
            f"SELECT 'cohort_sheet', cohort, {cols} FROM {cur_by('cohort_sheet', 'cohort')} e",
        ]
    )


OWNER_FILL_COVERAGE = f"""WITH {LOOKUP},
s AS ({_sales_union('branch, emp_id, outlet_code')})
SELECT dataset, sheet, branch, count(*) AS rows,
  count(*) FILTER (WHERE NOT {blank('s.emp_id')}) AS owned,
  count(*) FILTER (WHERE {blank('s.emp_id')} AND l.code_key IS NOT NULL) AS filled,
  count(*) - count(*) FILTER (WHERE NOT {blank('s.emp_id')}) - count(*) FILTER (WHERE {blank('s.emp_id')} AND l.code_key IS NOT NULL) AS ownerless
FROM s LEFT JOIN lookup l ON {k('s.outlet_code')} = l.code_key GROUP BY dataset, sheet, branch"""

ORPHAN_SALES_OUTLETS = f"""WITH known AS (SELECT DISTINCT {k('outlet_code')} AS code_key FROM {cur('outlet_directory')} d),
s AS (SELECT dataset, sheet, {k('outlet_code')} AS code_key FROM ({_sales_union('outlet_code')}))
SELECT dataset, sheet, code_key, count(*) AS rows FROM s
WHERE code_key IS NOT NULL AND code_key <> '' AND code_key NOT IN (SELECT code_key FROM known WHERE code_key IS NOT NULL)
GROUP BY ALL"""


def _owner_of(version_sql: str) -> str:
    return f"""(SELECT code_key, arg_min(owner, row_seq) FILTER (WHERE owner IS NOT NULL) AS owner FROM (
      SELECT {k('outlet_code')} AS code_key, row_seq, CASE WHEN {t('emp_id')} <> '' THEN {t('emp_id')} END AS owner
      FROM outlet_directory WHERE outlet_code IS NOT NULL AND version = ({version_sql})) GROUP BY code_key)"""


DIRECTORY_VERSION_DIFF = f"""SELECT coalesce(o.code_key, nw.code_key) AS code_key, o.owner AS old_owner, nw.owner AS new_owner,
  CASE WHEN o.code_key IS NULL THEN 'added' WHEN nw.code_key IS NULL THEN 'removed'
       WHEN o.owner IS DISTINCT FROM nw.owner THEN 'owner_changed' ELSE 'same' END AS status
FROM {_owner_of('SELECT min(version) FROM outlet_directory')} o
FULL OUTER JOIN {_owner_of('SELECT max(version) FROM outlet_directory')} nw ON o.code_key = nw.code_key"""

BRANCH_BUNDLE_RATE_TREND = f"""SELECT version, branch, max(uploaded_at) AS uploaded_at, coalesce({xs(n('bundle'))}, 0) AS bundle,
  coalesce({xs(n('bundle_base'))}, 0) AS bundle_base,
  {ratio(f"coalesce({xs(n('bundle'))}, 0)", f"coalesce({xs(n('bundle_base'))}, 0)")} AS rate
FROM overview_sheet GROUP BY version, branch"""

MODEL_SHARE_BY_BRANCH = f"""WITH r AS (SELECT branch, {t('model')} AS model, coalesce(CAST(trunc({n('total')}) AS BIGINT), 0) AS u
  FROM {cur('model_sales_sheet')} s WHERE coalesce({t('model')} <> '', false)),
g AS (SELECT branch, model, CAST(sum(u) AS BIGINT) AS units FROM r GROUP BY ALL)
SELECT branch, model, units, CASE WHEN sum(units) OVER (PARTITION BY branch) <> 0 THEN units / sum(units) OVER (PARTITION BY branch) END AS share,
  CAST(row_number() OVER (PARTITION BY branch ORDER BY units DESC, model) AS INTEGER) AS rank FROM g"""

DAILY_TOTAL_MISMATCH = f"""WITH d AS (SELECT DISTINCT ON (sheet, version, row_seq) * FROM {cur_by('daily_sheet', 'sheet')} x),
r AS (SELECT sheet, row_seq, outlet_code, {n('total')} AS stated,
  {' + '.join(f"CAST({n0(f'day_{i:02d}')} AS DECIMAL(38,10))" for i in range(1, 32))} AS exact_sum FROM d)
SELECT sheet, row_seq, outlet_code, stated, CAST(exact_sum AS DOUBLE) AS day_sum,
  CASE WHEN stated IS NULL THEN 'total_missing' ELSE 'total_differs' END AS reason
FROM r WHERE stated IS NULL OR CAST(stated AS DECIMAL(38,10)) <> exact_sum"""

DAILY_PEAK_DAY_BY_BRANCH = f"""WITH l AS (
  SELECT sheet, branch, d.day, coalesce({xs('d.u')}, 0) AS units FROM (
    SELECT sheet, branch, unnest([{', '.join(f"{{'day': {i}, 'u': {n(f'day_{i:02d}')}}}" for i in range(1, 32))}]) AS d
    FROM {cur_by('daily_sheet', 'sheet')} x) GROUP BY ALL)
SELECT sheet, branch, CAST(arg_max(day, units * 100 - day) AS INTEGER) AS peak_day, max(units) AS peak_units, {xs('units')} AS month_units
FROM l GROUP BY sheet, branch"""

PARTNER_CONTRACT_EXPIRY = f"""WITH p AS (SELECT DISTINCT ON (version, row_seq) * FROM {cur('partner_sheet')} x),
r AS (SELECT row_seq, outlet_code, branch,
        CASE WHEN regexp_full_match({t('contract_end')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t('contract_end')}, '%Y-%m-%d')::DATE END AS end_date,
        CAST(timezone('UTC', uploaded_at) AS DATE) AS ref FROM p)
SELECT row_seq, outlet_code, branch, end_date, CAST(end_date - ref AS INTEGER) AS days_to_end,
  CASE WHEN end_date - ref < 0 THEN 'expired' ELSE 'expiring' END AS status
FROM r WHERE end_date IS NOT NULL AND end_date - ref <= 90"""

HISTORY_TREND_BY_BRANCH = f"""SELECT branch, {', '.join(f"coalesce({xs(n(c))}, 0) AS {c}" for c in ['m3_wireless_m', 'm2_wireless_m', 'm1_wireless_m', 'postpaid', 'm3_wired_new_m', 'm2_wired_new_m', 'm1_wired_new_m', 'wired_new_it'])},
  CASE WHEN coalesce({xs(n('m1_wireless_m'))}, 0) <> 0 THEN (coalesce({xs(n('postpaid'))}, 0) - coalesce({xs(n('m1_wireless_m'))}, 0)) / coalesce({xs(n('m1_wireless_m'))}, 0) END AS growth
FROM {cur('overview_sheet')} s GROUP BY branch"""

_ROLL = ["postpaid", "new_line", "port_in", "upgrade", "g5", "wired_new_it", "wired_renew_it", "mit_m_total", "mit_i_total", "bundle", "bundle_base"]

OVERVIEW_ROLLUP_BY_CENTER = f"""SELECT CASE grouping(branch, center) WHEN 0 THEN 'center' WHEN 1 THEN 'branch' ELSE 'all' END AS level, branch, center,
  count(DISTINCT {k('outlet_code')}) AS outlets, {', '.join(f"CAST(trunc(coalesce({xs(n(m))}, 0)) AS BIGINT) AS {m}" for m in _ROLL)}
FROM {cur('overview_sheet')} s GROUP BY ROLLUP (branch, center)"""

BOARD_ACTIVITY_BY_USER = """WITH p AS (SELECT "user", count(*) AS posts,
    sum(CASE WHEN image_filenames IS NULL OR trim(image_filenames) = '' THEN 0 ELSE coalesce(json_array_length(image_filenames), 0) END) AS attachments,
    min(time) AS first_post, max(time) AS last_post FROM board_messages GROUP BY "user"),
r AS (SELECT "user", count(*) AS replies FROM board_replies GROUP BY "user")
SELECT coalesce(p."user", r."user") AS "user", coalesce(posts, 0) AS posts, coalesce(replies, 0) AS replies,
  CAST(coalesce(attachments, 0) AS BIGINT) AS attachments, first_post, last_post
FROM p FULL OUTER JOIN r ON p."user" = r."user\""""

_VALID = "(starts_with(username, '1') AND length(username) = 7)"

SIGNUP_REQUEST_VALIDATION = f"""WITH f AS (SELECT username, min(request_id) AS first_id FROM signup_requests WHERE {_VALID} GROUP BY username)
SELECT r.request_id, r.username,
  CASE WHEN NOT coalesce({_VALID}, false) THEN 'bad_id' WHEN r.request_id <> f.first_id THEN 'pending' END AS reject_reason,
  coalesce({_VALID}, false) AND r.request_id = f.first_id AS accepted
FROM signup_requests r LEFT JOIN f USING (username)"""

SIGNUP_BACKLOG_BY_TEAM = f"""WITH f AS (SELECT username, min(request_id) AS first_id FROM signup_requests WHERE {_VALID} GROUP BY username),
b AS (SELECT r.* FROM signup_requests r JOIN f ON r.request_id = f.first_id WHERE r.username NOT IN (SELECT emp_id FROM staff_roster))
SELECT team1, team2, count(*) AS waiting, min(created_at) AS oldest, max(created_at) AS newest FROM b GROUP BY team1, team2"""

DELETE_SIGNUP_REQUESTS = """SELECT * FROM signup_requests WHERE username NOT IN (SELECT emp_id FROM staff_roster)"""

STAFF_OUTLET_LOAD = f"""WITH {LOOKUP}, o AS (SELECT emp_id, count(*) AS outlets FROM lookup GROUP BY emp_id)
SELECT coalesce(s.emp_id, o.emp_id) AS emp_id, coalesce(outlets, 0) AS outlets, s.emp_id IS NOT NULL AS on_roster, s.team1, s.team2
FROM staff_roster s FULL OUTER JOIN o ON s.emp_id = o.emp_id"""

DIRECTORY_DELETE_OUTLETS = f"""SELECT row_number() OVER (ORDER BY row_seq, {', '.join(_DIR_COLS)}) AS position, {', '.join(_DIR_COLS)}
FROM {cur('outlet_directory')} d
WHERE outlet_code IS NULL OR lower(outlet_code) NOT IN (SELECT lower(outlet_code) FROM directory_edits WHERE action = 'delete' AND outlet_code IS NOT NULL)"""

DIRECTORY_PREPEND_ROWS = f"""SELECT row_number() OVER (ORDER BY g, o, {', '.join(_DIR_COLS)}) AS position, {', '.join(_DIR_COLS)} FROM (
  SELECT 0 AS g, -edit_id AS o, {', '.join(f"coalesce({c}, '') AS {c}" for c in _DIR_COLS)} FROM directory_edits WHERE action = 'prepend'
  UNION ALL SELECT 1, row_seq, {', '.join(_DIR_COLS)} FROM {cur('outlet_directory')} d)"""

LIST_SHEET_CATALOG = " UNION ALL ".join(
    f"SELECT '{tbl}' AS dataset, {sheet} AS sheet, version, max(uploaded_at) AS uploaded_at, count(*) AS rows, "
    f"version = max(version) OVER (PARTITION BY {sheet}) AS is_current FROM {tbl} GROUP BY {sheet}, version"
    for tbl, sheet in [
        ("outlet_directory", "'outlet_directory'"), ("overview_sheet", "'overview_sheet'"), ("model_sales_sheet", "'model_sales_sheet'"),
        ("partner_sheet", "'partner_sheet'"), ("daily_sheet", "sheet"), ("cohort_sheet", "cohort"),
    ]
)

LATEST_MODEL_SALES_SNAPSHOT = f"""SELECT version, row_seq, outlet_code, model, total, new_line, port_in, upgrade FROM {cur('model_sales_sheet')} s"""

DISTINCT_MODELS = f"""SELECT CAST(row_number() OVER (ORDER BY model) AS INTEGER) AS position, model FROM (
  SELECT DISTINCT model FROM {cur('model_sales_sheet')} s WHERE model IS NOT NULL)"""

COHORT_TRANSITION = f"""WITH c AS (SELECT * FROM cohort_sheet WHERE cohort = '전월가동(무선)'),
v AS (SELECT version, row_number() OVER (ORDER BY version DESC) AS rk FROM (SELECT DISTINCT version FROM c)),
st AS (SELECT v.rk, {k('outlet_code')} AS code_key, bool_or(coalesce(upper(active_flag) = 'O', false)) AS act, arg_min(branch, row_seq) AS branch
       FROM c JOIN v USING (version) WHERE v.rk <= 2 AND outlet_code IS NOT NULL GROUP BY v.rk, code_key),
p AS (SELECT * FROM st WHERE rk = 2), q AS (SELECT * FROM st WHERE rk = 1)
SELECT CASE WHEN q.code_key IS NOT NULL THEN q.branch ELSE p.branch END AS branch,
  CASE WHEN p.code_key IS NULL THEN 'absent' WHEN p.act THEN 'active' ELSE 'inactive' END AS from_state,
  CASE WHEN q.code_key IS NULL THEN 'absent' WHEN q.act THEN 'active' ELSE 'inactive' END AS to_state, count(*) AS outlets
FROM p FULL OUTER JOIN q ON p.code_key = q.code_key GROUP BY ALL"""

OVERVIEW_MONTH_OVER_MONTH = f"""WITH v AS (SELECT version, row_number() OVER (ORDER BY version DESC) AS rk FROM (SELECT DISTINCT version FROM overview_sheet)),
s AS (SELECT v.rk, {k('outlet_code')} AS code_key, coalesce({xs(n('postpaid'))}, 0) AS pp, coalesce({xs(n('port_in'))}, 0) AS pi
      FROM overview_sheet o JOIN v USING (version) WHERE v.rk <= 2 AND outlet_code IS NOT NULL GROUP BY v.rk, code_key),
p AS (SELECT * FROM s WHERE rk = 2), c AS (SELECT * FROM s WHERE rk = 1)
SELECT coalesce(p.code_key, c.code_key) AS code_key, p.pp AS prev_postpaid, c.pp AS cur_postpaid, coalesce(c.pp, 0) - coalesce(p.pp, 0) AS delta_postpaid,
  p.pi AS prev_port_in, c.pi AS cur_port_in, coalesce(c.pi, 0) - coalesce(p.pi, 0) AS delta_port_in
FROM p FULL OUTER JOIN c ON p.code_key = c.code_key"""

MEASURE_COLUMNS = [
    "postpaid", "new_line", "port_in", "upgrade", "used_device", "g5", "g3_lte", "over_100k", "choice4", "s25", "aip16", "second",
    "wired_new_it", "wired_new_i", "wired_new_t", "wired_renew_it", "wired_renew_i", "wired_renew_t", "mit_m_total", "mit_m_new",
    "mit_m_renew", "mit_i_total", "mit_i_new", "mit_i_renew", "bundle", "bundle_base",
    *[f"m{m}_{w}_{v}" for m in (3, 2, 1) for w in ("wireless", "wired_new") for v in ("m", "d")],
]

MEASURE_CELL_QUALITY = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, branch, count(*) AS cells, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
      count(*) FILTER (WHERE {c} IS NOT NULL AND {t(c)} = '') AS blanks, count(*) FILTER (WHERE NOT {blank(c)} AND {n(c)} IS NULL) AS bad,
      count(*) FILTER (WHERE {n(c)} <> floor({n(c)})) AS fractional, coalesce({xs(n(c))}, 0) AS sum_value
    FROM {cur('overview_sheet')} s GROUP BY branch"""
    for c in MEASURE_COLUMNS
)

ORACLES = {
    "owner_lookup": OWNER_LOOKUP,
    "model_sums_per_outlet": MODEL_SUMS_PER_OUTLET,
    "first_row_per_outlet": FIRST_ROW_PER_OUTLET,
    "directory_key_audit": DIRECTORY_KEY_AUDIT,
    "owner_portfolio": OWNER_PORTFOLIO,
    "owner_fill_coverage": OWNER_FILL_COVERAGE,
    "orphan_sales_outlets": ORPHAN_SALES_OUTLETS,
    "directory_version_diff": DIRECTORY_VERSION_DIFF,
    "branch_bundle_rate_trend": BRANCH_BUNDLE_RATE_TREND,
    "model_share_by_branch": MODEL_SHARE_BY_BRANCH,
    "daily_total_mismatch": DAILY_TOTAL_MISMATCH,
    "daily_peak_day_by_branch": DAILY_PEAK_DAY_BY_BRANCH,
    "partner_contract_expiry": PARTNER_CONTRACT_EXPIRY,
    "history_trend_by_branch": HISTORY_TREND_BY_BRANCH,
    "overview_rollup_by_center": OVERVIEW_ROLLUP_BY_CENTER,
    "board_activity_by_user": BOARD_ACTIVITY_BY_USER,
    "signup_request_validation": SIGNUP_REQUEST_VALIDATION,
    "signup_backlog_by_team": SIGNUP_BACKLOG_BY_TEAM,
    "delete_signup_requests": DELETE_SIGNUP_REQUESTS,
    "staff_outlet_load": STAFF_OUTLET_LOAD,
    "list_sheet_catalog": LIST_SHEET_CATALOG,
    "latest_model_sales_snapshot": LATEST_MODEL_SALES_SNAPSHOT,
    "distinct_models": DISTINCT_MODELS,
    "cohort_transition": COHORT_TRANSITION,
    "overview_month_over_month": OVERVIEW_MONTH_OVER_MONTH,
    "measure_cell_quality": MEASURE_CELL_QUALITY,
}


DAILY_WIRED_REPORT = f"""WITH {LOOKUP},
kept AS (SELECT * FROM {filled(cur_by('daily_sheet', 'sheet'))} WHERE sheet = '신규개통I+T')
SELECT CAST(row_number() OVER (ORDER BY {n('total')} DESC NULLS LAST, row_seq) AS INTEGER) AS position, false AS is_total, row_seq,
  emp_id, emp_name, branch, center, outlet_code, outlet_name, {', '.join(f"{n(c)} AS {c}" for c in _DAYS)}
FROM kept
UNION ALL
SELECT 0, true, NULL, NULL, NULL, NULL, NULL, NULL, NULL, {', '.join(_daily_total(c) for c in _DAYS)} FROM kept"""

ACTIVITY_COHORT_DETAIL = f"""WITH {LOOKUP},
kept AS (SELECT * FROM {filled(cur_by('cohort_sheet', 'cohort'))} WHERE cohort IN ('전월가동(무선)', '2개월(유선)'))
SELECT CAST(row_number() OVER (ORDER BY {n('prev_wireless')} DESC NULLS LAST, {n('prev_wired')} DESC NULLS LAST, cohort, row_seq) AS INTEGER) AS position,
  cohort, row_seq, emp_id, emp_name, branch, center, outlet_code, outlet_name, active_flag,
  {n('prev_wireless')} AS prev_wireless, {n('prev_wired')} AS prev_wired
FROM kept"""

BOARD_PAGE = """WITH c AS (SELECT count(*) AS total FROM board_messages),
p AS (SELECT *, row_number() OVER (ORDER BY id DESC) - 1 AS idx FROM board_messages ORDER BY id DESC LIMIT 15),
r AS (SELECT message_id, list({'id': id, 'user': "user", 'text': text, 'time': time} ORDER BY id) AS replies FROM board_replies
      WHERE message_id IN (SELECT id FROM p) GROUP BY message_id)
SELECT p.id, p."user", p.text, p.time,
  CASE WHEN p.image_filenames IS NULL OR trim(p.image_filenames) = '' THEN CAST([] AS VARCHAR[])
       ELSE coalesce(CAST(p.image_filenames AS JSON)::VARCHAR[], CAST([] AS VARCHAR[])) END AS attachments,
  coalesce(r.replies, []) AS replies, c.total - p.idx AS number, 1 AS page, CAST(ceil(c.total / 15.0) AS INTEGER) AS pages
FROM p CROSS JOIN c LEFT JOIN r ON r.message_id = p.id"""

_BASE = f"(SELECT * FROM {cur('outlet_directory')} d0)"
_OUT = ", ".join(_DIR_COLS)


def _numbered(rows: str) -> str:
    return f"SELECT row_number() OVER (ORDER BY g, o, {', '.join(f'{c} NULLS FIRST' for c in _DIR_COLS)}) AS position, {_OUT} FROM ({rows})"


DIRECTORY_UPSERT = f"""WITH ch AS (
  SELECT edit_id, {t('outlet_code')} AS kc, {t('center')} AS kk, {t('outlet_name')} AS nm, {t('emp_id')} AS ei, {t('emp_name')} AS en,
    {t('branch')} AS br, {t('address')} AS ad FROM directory_edits WHERE action = 'upsert'),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kc, kk ORDER BY edit_id DESC) AS rn FROM ch) WHERE rn = 1),
base AS {_BASE}
{_numbered(f'''SELECT 1 AS g, b.row_seq AS o, b.outlet_code,
      CASE WHEN l.edit_id IS NOT NULL THEN l.nm ELSE b.outlet_name END AS outlet_name,
      CASE WHEN l.edit_id IS NOT NULL THEN l.br ELSE b.branch END AS branch, b.center,
      CASE WHEN l.edit_id IS NOT NULL THEN l.ei ELSE b.emp_id END AS emp_id,
      CASE WHEN l.edit_id IS NOT NULL THEN l.en ELSE b.emp_name END AS emp_name,
      CASE WHEN l.edit_id IS NOT NULL THEN l.ad ELSE b.address END AS address
    FROM base b LEFT JOIN last l ON {t('b.outlet_code')} = l.kc AND {t('b.center')} = l.kk
    UNION ALL
    SELECT 2, edit_id, kc, nm, br, kk, ei, en, ad FROM last
    WHERE NOT EXISTS (SELECT 1 FROM base b WHERE {t('b.outlet_code')} = last.kc AND {t('b.center')} = last.kk)''')}"""

DIRECTORY_REPLACE_ROWS = f"""WITH ch AS (
  SELECT edit_id, {', '.join(f"coalesce({t(c)}, '') AS n_{c}" for c in _DIR_COLS)} FROM directory_edits WHERE action = 'replace'),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY n_outlet_code ORDER BY edit_id DESC) AS rn FROM ch) WHERE rn = 1),
base AS {_BASE}
{_numbered(f'''SELECT 1 AS g, b.row_seq AS o, {', '.join(f"CASE WHEN l.edit_id IS NOT NULL THEN l.n_{c} ELSE b.{c} END AS {c}" for c in _DIR_COLS)}
    FROM base b LEFT JOIN last l ON b.outlet_code = l.n_outlet_code
    UNION ALL
    SELECT 2, edit_id, {', '.join(f"n_{c}" for c in _DIR_COLS)} FROM last
    WHERE n_outlet_code NOT IN (SELECT outlet_code FROM base WHERE outlet_code IS NOT NULL)''')}"""

DIRECTORY_PATCH_CELLS = f"""WITH base AS (SELECT *, row_number() OVER (PARTITION BY row_seq ORDER BY {', '.join(f'{c} NULLS FIRST' for c in _DIR_COLS)}) AS cp FROM {_BASE}),
targets AS (SELECT {k('outlet_code')} AS kk, min(row_seq) AS target FROM base WHERE outlet_code IS NOT NULL AND cp = 1 GROUP BY kk),
p AS (SELECT edit_id, {k('outlet_code')} AS kk, field, {t('value')} AS value FROM directory_edits
      WHERE action = 'patch' AND field IN ({', '.join(repr(c) for c in _DIR_COLS)})),
last AS (SELECT target, field, arg_max(value, edit_id) AS value FROM p JOIN targets USING (kk) GROUP BY target, field),
cells AS (SELECT target, {', '.join(f"bool_or(field = '{c}') AS has_{c}, max(value) FILTER (WHERE field = '{c}') AS v_{c}" for c in _DIR_COLS)}
          FROM last GROUP BY target)
{_numbered(f'''SELECT 1 AS g, b.row_seq AS o, {', '.join(f"CASE WHEN b.cp = 1 AND coalesce(c.has_{c}, false) THEN c.v_{c} ELSE {t('b.' + c)} END AS {c}" for c in _DIR_COLS)}, b.cp
    FROM base b LEFT JOIN cells c ON b.row_seq = c.target''').replace('ORDER BY g, o,', 'ORDER BY g, o, cp,')}"""


def _replace_scope(col: str, scope: str) -> str:
    inside = f"coalesce(lower({t(col)}) = '{scope}', false)"
    return f"""WITH base AS {_BASE}, up AS (SELECT * FROM outlet_directory WHERE version = 100)
{_numbered(f"SELECT 1 AS g, row_seq AS o, {_OUT} FROM base WHERE NOT {inside} UNION ALL SELECT 2, row_seq, {_OUT} FROM up WHERE {inside}")}"""


DIRECTORY_REPLACE_BRANCH = _replace_scope("branch", "누리지사")
DIRECTORY_REPLACE_CENTER = _replace_scope("center", "한솔1센터")

SIGNUP_APPROVAL = f"""WITH f AS (SELECT username, min(request_id) AS first_id FROM signup_requests WHERE {_VALID} GROUP BY username),
pend AS (SELECT r.* FROM signup_requests r JOIN f ON r.request_id = f.first_id)
SELECT emp_id, name, team1, team2, level, role, false AS is_new FROM staff_roster
UNION ALL
SELECT username, name, team1, team2, level, '사용자', true FROM pend WHERE username NOT IN (SELECT emp_id FROM staff_roster)"""

DELETE_BOARD_MESSAGES = """WITH rc AS (SELECT message_id, count(*) AS reply_count FROM board_replies GROUP BY message_id)
SELECT m.*, coalesce(rc.reply_count, 0) AS reply_count FROM board_messages m LEFT JOIN rc ON rc.message_id = m.id
WHERE m.id NOT IN (SELECT id FROM board_messages WHERE time < '2026-08-01')"""


def _bad(c: str) -> str:
    return f"(NOT {blank(c)} AND {n(c)} IS NULL)"


QUARANTINE_BAD_MEASURE_ROWS = f"""SELECT row_seq, {t('outlet_code')} AS outlet_code, {t('model')} AS model, {', '.join(f"{n(m)} AS {m}" for m in _MODEL_M)},
  CASE WHEN coalesce({t('outlet_code')} = '', true) THEN 'outlet_code' {' '.join(f"WHEN {_bad(m)} THEN '{m}'" for m in _MODEL_M)} END AS reason
FROM {cur('model_sales_sheet')} s"""

MODEL_SALES_DEDUP = f"""SELECT version, row_seq, any_value({k('outlet_code')}) AS code_key, any_value(branch) AS branch, any_value(center) AS center,
  any_value({t('model')}) AS model, {', '.join(f"any_value(CAST(trunc({n(m)}) AS BIGINT)) AS {m}" for m in _MODEL_M)}, CAST(count(*) AS INTEGER) AS copies
FROM model_sales_sheet GROUP BY version, row_seq"""

DAILY_LONG_FORM = f"""SELECT sheet, version, row_seq, code_key, branch, center, CAST(d.day AS INTEGER) AS day, d.u AS units FROM (
  SELECT sheet, version, row_seq, {k('outlet_code')} AS code_key, branch, center,
    unnest([{', '.join(f"{{'day': {i}, 'u': {n(f'day_{i:02d}')}}}" for i in range(1, 32))}]) AS d
  FROM {cur_by('daily_sheet', 'sheet')} x) WHERE d.u IS NOT NULL"""

OUTLET_CARD_REPORT = f"""WITH {LOOKUP},
ov AS (SELECT {k('outlet_code')} AS code_key, {t('center')} AS center, row_seq, outlet_name, branch,
         {n('postpaid')} AS postpaid, {n('port_in')} AS port_in, {n('bundle')} AS bundle, {n('bundle_base')} AS bundle_base
       FROM {cur('overview_sheet')} s WHERE coalesce({k('outlet_code')} <> '', false)),
cards AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code_key, center ORDER BY row_seq, outlet_name, branch, postpaid, port_in, bundle, bundle_base) AS rn FROM ov) WHERE rn = 1),
ms AS (SELECT {k('outlet_code')} AS code_key, {t('model')} AS model, CAST(trunc(coalesce({xs(n('total'))}, 0)) AS BIGINT) AS total
       FROM {cur('model_sales_sheet')} m WHERE coalesce({k('outlet_code')} <> '', false) AND coalesce({t('model')} <> '', false) GROUP BY ALL),
tops AS (SELECT code_key, list_slice(list({{'model': model, 'total': total}} ORDER BY total DESC, model), 1, 8) AS top_models FROM ms GROUP BY code_key)
SELECT c.code_key, c.center, c.outlet_name, c.branch, coalesce(l.emp_id, '-') AS emp_id, coalesce(l.emp_name, '-') AS emp_name,
  c.postpaid, c.port_in, c.bundle, c.bundle_base, coalesce(tops.top_models, []) AS top_models
FROM cards c LEFT JOIN lookup l ON c.code_key = l.code_key LEFT JOIN tops ON c.code_key = tops.code_key"""

SNAPSHOT_JSON_ROUNDTRIP = """SELECT version, row_number() OVER (PARTITION BY version ORDER BY row_seq, outlet_code, attainment, bundle_rate, contract_end, subsidy) AS position,
  row_seq, outlet_code, attainment, bundle_rate, contract_end, subsidy FROM partner_sheet"""

ORACLES.update(
    {
        "signup_approval": SIGNUP_APPROVAL,
        "delete_board_messages": DELETE_BOARD_MESSAGES,
        "quarantine_bad_measure_rows": QUARANTINE_BAD_MEASURE_ROWS,
        "model_sales_dedup": MODEL_SALES_DEDUP,
        "daily_long_form": DAILY_LONG_FORM,
        "snapshot_json_roundtrip": SNAPSHOT_JSON_ROUNDTRIP,
    }
)


MODEL_SALES_TREND = f"""WITH v AS (SELECT version, max(uploaded_at) AS uploaded_at, row_number() OVER (ORDER BY version) AS rk FROM model_sales_sheet GROUP BY version),
r AS (SELECT version, {t('model')} AS model, {k('outlet_code')} AS code_key, coalesce(CAST(trunc({n('total')}) AS BIGINT), 0) AS u
      FROM model_sales_sheet WHERE coalesce({t('model')} <> '', false)),
g AS (SELECT version, model, CAST(sum(u) AS BIGINT) AS units, count(DISTINCT code_key) AS outlets FROM r GROUP BY ALL),
gv AS (SELECT g.*, v.uploaded_at, v.rk FROM g JOIN v USING (version))
SELECT a.version, a.uploaded_at, a.model, a.units, a.outlets,
  CASE WHEN a.rk > 1 THEN coalesce(b.units, 0) END AS prev_units,
  a.units - coalesce(CASE WHEN a.rk > 1 THEN coalesce(b.units, 0) END, 0) AS change
FROM gv a LEFT JOIN gv b ON a.model = b.model AND b.rk = a.rk - 1"""

CENTER_ATTAINMENT_RANKING = f"""WITH a AS (
  SELECT branch, center, count(DISTINCT {k('outlet_code')}) AS partners, coalesce({xs(n('target'))}, 0) AS target,
    coalesce({xs(n('wireless'))}, 0) + coalesce({xs(n('mit_credited'))}, 0) AS achieved
  FROM {cur('partner_sheet')} p GROUP BY branch, center),
b AS (SELECT *, {ratio('achieved', 'target')} AS attainment FROM a)
SELECT branch, center, partners, target, achieved, attainment,
  CAST(row_number() OVER (PARTITION BY branch ORDER BY attainment DESC NULLS LAST, center ASC NULLS LAST) AS INTEGER) AS rank FROM b"""

ORACLES.update({"model_sales_trend": MODEL_SALES_TREND, "center_attainment_ranking": CENTER_ATTAINMENT_RANKING})


def _profile_part(table: str, source: str, sheet: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        tc = t(c)
        date = (
            f"(regexp_full_match({tc}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({tc}, '%Y-%m-%d') IS NOT NULL) "
            f"OR (regexp_full_match({tc}, '[0-9]{{2}}/[0-9]{{2}}') AND try_strptime('2000/' || {tc}, '%Y/%m/%d') IS NOT NULL)"
        )
        parts.append(
            f"""SELECT '{table}' AS dataset, {sheet} AS sheet, '{c}' AS column_name, count(*) AS cells,
      count(*) FILTER (WHERE {blank(c)}) AS blank, count(*) FILTER (WHERE NOT {blank(c)} AND {n(c)} IS NOT NULL) AS numeric,
      count(*) FILTER (WHERE NOT {blank(c)} AND coalesce({date}, false)) AS dates,
      coalesce(bool_and({n(c)} = floor({n(c)})) FILTER (WHERE {n(c)} IS NOT NULL), true) AS whole,
      coalesce(bool_and({n(c)} BETWEEN 0 AND 1) FILTER (WHERE {n(c)} IS NOT NULL), true) AS unit
    FROM {source} x GROUP BY {sheet}"""
        )
    return " UNION ALL ".join(parts)


_PROFILE_COLUMNS = {
    "overview_sheet": (cur("overview_sheet"), "'overview_sheet'", ["address", *MEASURE_COLUMNS[:26], "bundle_rate", *MEASURE_COLUMNS[26:]]),
    "model_sales_sheet": (cur("model_sales_sheet"), "'model_sales_sheet'", ["model", "total", "new_line", "port_in", "upgrade"]),
    "partner_sheet": (cur("partner_sheet"), "'partner_sheet'", ["target", "wireless", "mit", "mit_credited", "port_in", "bundle", "subsidy",
                                                                "attainment", "bundle_rate", "misses_last_year", "contract_start", "contract_end", "days_left"]),
    "daily_sheet": (cur_by("daily_sheet", "sheet"), "sheet", [f"day_{d:02d}" for d in range(1, 32)] + ["total"]),
    "cohort_sheet": (cur_by("cohort_sheet", "cohort"), "cohort", ["active_flag", "prev_wireless", "prev_wired", "tag"]),
}

COLUMN_TYPE_PROFILE = f"""WITH p AS ({' UNION ALL '.join(_profile_part(tb, src, sh, cols) for tb, (src, sh, cols) in _PROFILE_COLUMNS.items())})
SELECT dataset, sheet, column_name, cells, blank, numeric, dates,
  CASE WHEN numeric = cells - blank AND cells - blank > 0 AND whole THEN 'integer'
       WHEN numeric = cells AND cells > 0 AND unit THEN 'percent'
       WHEN dates = cells - blank AND cells - blank > 0 THEN 'date' ELSE 'text' END AS chosen
FROM p"""

ORACLES["column_type_profile"] = COLUMN_TYPE_PROFILE

COHORT_FLAG_CONFLICTS = f"""WITH r AS (
  SELECT cohort, version, {k('outlet_code')} AS code_key, row_seq, branch, coalesce(upper(active_flag) = 'O', false) AS a,
    CASE cohort WHEN '전월가동(무선)' THEN {n('prev_wireless')} WHEN '전월가동(유선)' THEN {n('prev_wired')} END AS u
  FROM {cur_by('cohort_sheet', 'cohort')} x WHERE cohort IN ('전월가동(무선)', '전월가동(유선)')),
f AS (SELECT *, first_value(branch) OVER (PARTITION BY cohort, version, code_key ORDER BY row_seq) AS first_branch
      FROM r WHERE coalesce(code_key <> '', false)),
g AS (SELECT cohort, version, code_key, max(first_branch) AS branch, count(*) AS rows, bool_or(a) AS active,
        coalesce({xs('u')}, 0) AS prev_units FROM f GROUP BY cohort, version, code_key),
c AS (SELECT *, CASE WHEN active AND prev_units <= 0 THEN 'active_without_sales'
                     WHEN NOT active AND prev_units > 0 THEN 'inactive_with_sales' END AS conflict FROM g)
SELECT * FROM c WHERE conflict IS NOT NULL"""

ORACLES["cohort_flag_conflicts"] = COHORT_FLAG_CONFLICTS

COHORT_ACTIVITY_TREND = f"""WITH r AS (
  SELECT cohort, version, uploaded_at, {k('outlet_code')} AS code_key, row_seq, branch, coalesce(upper(active_flag) = 'O', false) AS a
  FROM cohort_sheet),
f AS (SELECT *, first_value(branch) OVER (PARTITION BY cohort, version, code_key ORDER BY row_seq) AS first_branch
      FROM r WHERE coalesce(code_key <> '', false)),
o AS (SELECT cohort, version, code_key, max(uploaded_at) AS uploaded_at, bool_or(a) AS a, max(first_branch) AS branch
      FROM f GROUP BY cohort, version, code_key),
g AS (SELECT cohort, version, max(uploaded_at) AS uploaded_at, branch, count(*) AS outlets, count(*) FILTER (WHERE a) AS active
      FROM o GROUP BY cohort, version, branch)
SELECT cohort, version, uploaded_at, branch, outlets, active, outlets - active AS inactive, {ratio('active', 'outlets')} AS rate FROM g"""

ORACLES["cohort_activity_trend"] = COHORT_ACTIVITY_TREND

OWNER_ACTIVITY_SUMMARY = f"""WITH {LOOKUP},
r AS (SELECT cohort, CASE WHEN {t('emp_id')} <> '' THEN {t('emp_id')} END AS emp_id, coalesce(upper(active_flag) = 'O', false) AS a
      FROM {filled(cur_by('cohort_sheet', 'cohort'))} x),
g AS (SELECT cohort, emp_id, count(*) AS total, count(*) FILTER (WHERE a) AS active FROM r GROUP BY cohort, emp_id)
SELECT cohort, emp_id, total, active, total - active AS inactive, {ratio('active', 'total')} AS rate FROM g"""
