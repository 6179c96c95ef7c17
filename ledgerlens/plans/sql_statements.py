"""The jobs' results stated as plain SQL (DuckDB dialect) over the raw tables.

Each statement reads the landed-file tables (``agg_files``, ``map_files``,
``top_files``, ``boundary_files``) and ``region_names`` as views of those
names, and computes what the job of the same name returns, independently of
the Spark code. Tests run both and compare. Statements are assembled from a
few shared pieces: current versions per path, path keys, and the
flattening of each document family.
"""

from __future__ import annotations

COUNTRY = "avalora"


def _current(table: str, pattern: str) -> str:
    return (
        "SELECT path, modified_at, content FROM ("
        "SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS rn "
        f"FROM {table} WHERE regexp_full_match(path, '{pattern}')) WHERE rn = 1"
    )


def _state_docs(table: str, prefix: str) -> str:
    pattern = prefix + r"/state/[^/]+/[0-9]{4}/[0-9]+\.json"
    return (
        "SELECT path, modified_at, content, "
        r"regexp_extract(path, '/state/([^/]+)/[0-9]{4}/[0-9]+\.json$', 1) AS state, "
        r"CAST(regexp_extract(path, '/([0-9]{4})/[0-9]+\.json$', 1) AS INTEGER) AS year, "
        r"CAST(regexp_extract(path, '/([0-9]+)\.json$', 1) AS INTEGER) AS quarter "
        f"FROM ({_current(table, pattern)})"
    )


def _national_docs(table: str, prefix: str) -> str:
    pattern = prefix + r"/[0-9]{4}/[0-9]+\.json"
    return (
        "SELECT path, modified_at, content, "
        r"CAST(regexp_extract(path, '/([0-9]{4})/[0-9]+\.json$', 1) AS INTEGER) AS year, "
        r"CAST(regexp_extract(path, '/([0-9]+)\.json$', 1) AS INTEGER) AS quarter "
        f"FROM ({_current(table, pattern)})"
    )


def _first_metric(docs: str, list_key: str, metric_key: str, names: tuple[str, str, str]) -> str:
    name, count, amount = names
    return (
        f"SELECT state, year, quarter, e ->> 'name' AS {name}, "
        f"CAST(json_extract_string(e, '$.{metric_key}[0].count') AS BIGINT) AS {count}, "
        f"CAST(json_extract_string(e, '$.{metric_key}[0].amount') AS DOUBLE) AS {amount} "
        f"FROM (SELECT state, year, quarter, "
        f"unnest(CAST(json_extract(content, '$.data.{list_key}') AS JSON[])) AS e FROM ({docs}))"
    )


def _prefix(family: str, subject: str) -> str:
    hover = "/hover" if family == "map" else ""
    return f"{family}/{subject}{hover}/country/{COUNTRY}"


AGG_TRANS = _first_metric(
    _state_docs("agg_files", _prefix("aggregated", "transaction")),
    "transactionData",
    "paymentInstruments",
    ("transaction_type", "transaction_count", "transaction_amount"),
)
AGG_INSUR = _first_metric(
    _state_docs("agg_files", _prefix("aggregated", "insurance")),
    "transactionData",
    "paymentInstruments",
    ("transaction_type", "transaction_count", "transaction_amount"),
)
MAP_TRANS = _first_metric(
    _state_docs("map_files", _prefix("map", "transaction")),
    "hoverDataList",
    "metric",
    ("transaction_type", "transaction_count", "transaction_amount"),
)
MAP_INSUR = _first_metric(
    _state_docs("map_files", _prefix("map", "insurance")),
    "hoverDataList",
    "metric",
    ("insurance_type", "insurance_count", "insurance_amount"),
)


def _opt(obj: str, path: str, sql_type: str, default: str) -> str:
    """Value at ``path`` with a default for an absent key; an explicit null stays NULL."""
    value = f"json_extract({obj}, '{path}')"
    return f"CASE WHEN {value} IS NULL THEN {default} ELSE CAST(({value}) ->> '$' AS {sql_type}) END"


_USER_DOCS = (
    "SELECT state, year, quarter, content, "
    "coalesce(json_valid(content), false) AS ok, "
    "CASE WHEN coalesce(json_valid(content), false) "
    "THEN CAST(json_extract(content, '$.data.usersByDevice') AS JSON[]) END AS devices "
    f"FROM ({_state_docs('agg_files', _prefix('aggregated', 'user'))})"
)

AGG_USERS = (
    "SELECT state, year, quarter, "
    f"{_opt('d', '$.brand', 'VARCHAR', "'Unknown'")} AS brand, "
    f"{_opt('d', '$.count', 'BIGINT', '0')} AS registered_users, "
    "o AS app_opens, u AS total_registered_users, o AS total_app_opens, "
    f"{_opt('d', '$.percentage', 'DOUBLE', '0.0')} AS user_percentage "
    "FROM (SELECT state, year, quarter, unnest(devices) AS d, "
    f"{_opt('content', '$.data.aggregated.registeredUsers', 'BIGINT', '0')} AS u, "
    f"{_opt('content', '$.data.aggregated.appOpens', 'BIGINT', '0')} AS o "
    f"FROM ({_USER_DOCS}) WHERE ok AND len(devices) > 0) "
    "UNION ALL "
    "SELECT state, year, quarter, NULL, 0, 0, 0, 0, 0.0 "
    f"FROM ({_USER_DOCS}) WHERE NOT ok OR coalesce(len(devices), 0) = 0"
)

DEVICE_SHARES = (
    "SELECT state, year, quarter, "
    f"{_opt('d', '$.brand', 'VARCHAR', "'Unknown'")} AS user_brand, "
    f"{_opt('d', '$.count', 'BIGINT', '0')} AS user_count, "
    f"{_opt('d', '$.percentage', 'DOUBLE', '0.0')} AS user_percentage "
    f"FROM (SELECT state, year, quarter, unnest(devices) AS d FROM ({_USER_DOCS}) WHERE ok) "
    "UNION ALL "
    f"SELECT state, year, quarter, NULL, 0, 0.0 FROM ({_USER_DOCS}) WHERE NOT ok"
)

_MAP_USER_DOCS = (
    "SELECT state, year, quarter, coalesce(json_valid(content), false) AS ok, "
    "CASE WHEN coalesce(json_valid(content), false) "
    "THEN CAST(json_extract(content, '$.data.hoverData') AS MAP(VARCHAR, JSON)) END AS hover "
    f"FROM ({_state_docs('map_files', _prefix('map', 'user'))})"
)

MAP_USERS_KEYED = (
    "SELECT state, year, quarter, e.key AS district, "
    f"{_opt('e.value', '$.registeredUsers', 'BIGINT', '0')} AS registered_users, "
    f"{_opt('e.value', '$.appOpens', 'BIGINT', '0')} AS app_opens "
    f"FROM (SELECT state, year, quarter, unnest(map_entries(hover)) AS e FROM ({_MAP_USER_DOCS}) WHERE ok) "
    "UNION ALL "
    f"SELECT state, year, quarter, NULL, 0, 0 FROM ({_MAP_USER_DOCS}) WHERE NOT ok"
)
MAP_USERS = f"SELECT state, year, quarter, registered_users, app_opens FROM ({MAP_USERS_KEYED})"


def _top_levels(docs: str, keys: str) -> str:
    parts = [
        f"SELECT {keys}, '{level}' AS category, "
        f"unnest(CAST(json_extract(content, '$.data.{level}') AS JSON[])) AS e FROM ({docs})"
        for level in ("states", "districts", "pincodes")
    ]
    return " UNION ALL ".join(parts)


def _top_metric(subject: str, count: str, amount: str) -> str:
    docs = _national_docs("top_files", _prefix("top", subject))
    return (
        f"SELECT e ->> 'entityName' AS location, year, quarter, category, "
        f"CAST(json_extract_string(e, '$.metric.count') AS BIGINT) AS {count}, "
        f"CAST(json_extract_string(e, '$.metric.amount') AS DOUBLE) AS {amount} "
        f"FROM ({_top_levels(docs, 'year, quarter')})"
    )


TOP_TRANS = _top_metric("transaction", "transaction_count", "transaction_amount")
TOP_INSUR = _top_metric("insurance", "insurance_count", "insurance_amount")
TOP_USERS_KEYED = (
    "SELECT state, "
    f"{_opt('e', '$.name', 'VARCHAR', "'Unknown'")} AS location, year, quarter, category, "
    f"{_opt('e', '$.registeredUsers', 'BIGINT', '0')} AS registered_users "
    f"FROM ({_top_levels(_state_docs('top_files', _prefix('top', 'user')), 'state, year, quarter')})"
)
TOP_USERS = f"SELECT location, year, quarter, registered_users FROM ({TOP_USERS_KEYED})"


def _with(body: str, **tables: str) -> str:
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())
    return f"WITH {ctes}\n{body}"


_GROWTH = "(total_amount - prev) / NULLIF(prev, 0) * 100"
_TREND = (
    "CASE WHEN g > 5 THEN 'Growing' WHEN g BETWEEN -5 AND 5 THEN 'Stable' ELSE 'Declining' END"
)


def _dynamics(table: str) -> str:
    return (
        "SELECT state, transaction_type, year, quarter, total_transactions, total_amount, g AS growth_percentage, "
        f"{_TREND} AS trend_status FROM ("
        f"SELECT *, {_GROWTH} AS g FROM ("
        "SELECT state, transaction_type, year, quarter, CAST(sum(transaction_count) AS BIGINT) AS total_transactions, "
        "sum(transaction_amount) AS total_amount, lag(sum(transaction_amount)) OVER "
        "(PARTITION BY state, transaction_type ORDER BY year, quarter) AS prev "
        f"FROM {table} GROUP BY state, transaction_type, year, quarter))"
    )


TRANSACTION_DYNAMICS = _with(_dynamics("agg_trans"), agg_trans=AGG_TRANS)

CATEGORY_GROWTH = _with(
    "SELECT transaction_type, year, quarter, total_transactions, total_amount, "
    f"{_GROWTH} AS growth_percentage FROM ("
    "SELECT transaction_type, year, quarter, CAST(sum(transaction_count) AS BIGINT) AS total_transactions, "
    "sum(transaction_amount) AS total_amount, lag(sum(transaction_amount)) OVER "
    "(PARTITION BY transaction_type ORDER BY year, quarter) AS prev FROM agg_trans "
    "GROUP BY transaction_type, year, quarter)",
    agg_trans=AGG_TRANS,
)


def _engagement(per_state: bool) -> str:
    window = (
        "PARTITION BY brand, state ORDER BY year, quarter"
        if per_state
        else "PARTITION BY brand ORDER BY year, quarter, state"
    )
    return _with(
        "SELECT state, brand, year, quarter, total_registered_users, total_app_opens, engagement_rate, "
        "prev_app_opens, (total_app_opens - prev_app_opens) / NULLIF(prev_app_opens, 0) * 100 AS growth_percentage "
        "FROM (SELECT *, CAST(total_app_opens AS DOUBLE) / NULLIF(CAST(total_registered_users AS DOUBLE), 0) * 100 "
        f"AS engagement_rate, lag(total_app_opens) OVER ({window}) AS prev_app_opens FROM ("
        "SELECT state, brand, year, quarter, CAST(sum(registered_users) AS BIGINT) AS total_registered_users, "
        "CAST(sum(app_opens) AS BIGINT) AS total_app_opens FROM agg_users "
        "WHERE brand IS NOT NULL AND lower(brand) <> 'unknown' GROUP BY ALL))",
        agg_users=AGG_USERS,
    )


def _penetration(fanout: bool) -> str:
    rate = (
        "CAST(total_policies AS DOUBLE) * n * 100.0 / NULLIF(CAST(t AS DOUBLE) * m, 0)"
        if fanout
        else "CAST(total_policies AS DOUBLE) * 100.0 / NULLIF(CAST(t AS DOUBLE), 0)"
    )
    return _with(
        "SELECT i.state, i.year, i.quarter, insurance_type, total_policies, total_value, "
        "(total_value - prev) / NULLIF(prev, 0) * 100 AS growth_percentage, "
        f"{rate} AS penetration_rate FROM ("
        "SELECT state, year, quarter, insurance_type, CAST(sum(insurance_count) AS BIGINT) AS total_policies, "
        "sum(insurance_amount) AS total_value, count(*) AS m, lag(sum(insurance_amount)) OVER "
        "(PARTITION BY state, insurance_type ORDER BY year, quarter) AS prev FROM map_insur "
        "GROUP BY state, year, quarter, insurance_type) i "
        "JOIN (SELECT state, year, quarter, sum(transaction_count) AS t, count(*) AS n FROM agg_trans GROUP BY ALL) a "
        "ON i.state = a.state AND i.year = a.year AND i.quarter = a.quarter WHERE insurance_type IS NOT NULL",
        map_insur=MAP_INSUR,
        agg_trans=AGG_TRANS,
    )


INSURANCE_PENETRATION = _penetration(True)
INSURANCE_PENETRATION_DIRECT = _penetration(False)
TOP_INSURANCE_GROWTH = (
    f"SELECT * FROM ({INSURANCE_PENETRATION}) ORDER BY growth_percentage DESC NULLS LAST, "
    "state, year, quarter, insurance_type LIMIT 10"
)
INSURANCE_STATE_BARS = (
    "SELECT state, insurance_type, sum(total_value) AS value_total, sum(penetration_rate) AS penetration_total, "
    f"count(*) AS quarters FROM ({INSURANCE_PENETRATION}) GROUP BY ALL"
)

MARKET_EXPANSION = _with(
    "SELECT state, CAST(sum(total_transactions) AS BIGINT) AS total_transactions, "
    "sum(total_amount) AS total_transaction_amount, round(avg(g), 2) AS avg_growth_rate FROM ("
    f"SELECT *, {_GROWTH} AS g FROM (SELECT state, year, quarter, sum(transaction_count) AS total_transactions, "
    "sum(transaction_amount) AS total_amount, lag(sum(transaction_amount)) OVER (PARTITION BY state "
    "ORDER BY year, quarter) AS prev FROM agg_trans GROUP BY state, year, quarter)) GROUP BY state",
    agg_trans=AGG_TRANS,
)
MARKET_METRICS_LONG = (
    "SELECT state, 'total_transaction_amount' AS metric, total_transaction_amount AS value "
    f"FROM ({MARKET_EXPANSION}) UNION ALL SELECT state, 'total_transactions', "
    f"CAST(total_transactions AS DOUBLE) FROM ({MARKET_EXPANSION})"
)


def _stacked(level: str | None) -> str:
    where = f"WHERE category = '{level}'" if level else ""
    return _with(
        "SELECT 'State' AS category, state AS name, CAST(sum(transaction_count) AS BIGINT) AS total_transactions, "
        "sum(transaction_amount) AS total_amount FROM agg_trans GROUP BY state UNION ALL "
        "SELECT 'District', location, CAST(sum(transaction_count) AS BIGINT), sum(transaction_amount) "
        f"FROM top_trans {where} GROUP BY location",
        agg_trans=AGG_TRANS,
        top_trans=TOP_TRANS,
    )


STATE_DISTRICT_TOTALS = _stacked(None)
STATE_DISTRICT_TOTALS_BY_LEVEL = _stacked("districts")
CATEGORY_TRANSACTION_BARS = (
    "SELECT category, CAST(sum(total_transactions) AS BIGINT) AS total_transactions, count(*) AS rows "
    f"FROM ({STATE_DISTRICT_TOTALS}) GROUP BY category"
)

_YEAR, _QUARTER = 2023, 2

STATE_TOTALS = _with(
    "SELECT lower(state) AS state, CAST(sum(transaction_count) AS BIGINT) AS total_transactions, "
    "sum(transaction_amount) AS total_amount FROM agg_trans "
    f"WHERE year = {_YEAR} AND quarter = {_QUARTER} AND lower(transaction_type) = 'merchant payments' "
    "GROUP BY lower(state)",
    agg_trans=AGG_TRANS,
)


def _leaderboard(source: str, name: str, amount: str, where: str = "") -> str:
    return (
        "SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, name ASC NULLS FIRST) AS INTEGER) "
        "AS rank, name, total_amount, printf('%.2f', total_amount / 1e7) || ' Cr' AS amount_label FROM ("
        f"SELECT {name} AS name, sum({amount}) AS total_amount FROM ({source}) "
        f"WHERE year = {_YEAR} AND quarter = {_QUARTER} {where} GROUP BY {name} "
        "ORDER BY total_amount DESC NULLS LAST, name ASC NULLS FIRST LIMIT 10)"
    )


TOP_STATES = _leaderboard(AGG_TRANS, "state", "transaction_amount")
TOP_DISTRICTS = _leaderboard(MAP_TRANS, "transaction_type", "transaction_amount")
TOP_POSTAL_CODES = _leaderboard(TOP_TRANS, "location", "transaction_amount")
TOP_POSTAL_CODES_BY_LEVEL = _leaderboard(TOP_TRANS, "location", "transaction_amount", "AND category = 'pincodes'")
TOP_INSURANCE_LOCATIONS = _leaderboard(TOP_INSUR, "location", "insurance_amount")

DISTRICT_LEADERBOARD_PER_STATE = _with(
    "SELECT state, year, quarter, rank, district, total_amount, total_transactions FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY state, year, quarter ORDER BY total_amount DESC NULLS LAST, "
    "district ASC NULLS FIRST) AS INTEGER) AS rank FROM (SELECT state, year, quarter, transaction_type AS district, "
    "sum(transaction_amount) AS total_amount, CAST(sum(transaction_count) AS BIGINT) AS total_transactions "
    "FROM map_trans GROUP BY ALL)) WHERE rank <= 10",
    map_trans=MAP_TRANS,
)

DISTRICT_TRANSACTION_GROWTH = _with(
    "SELECT state, district, year, quarter, total_transactions, total_amount, g AS growth_percentage, "
    f"{_TREND} AS trend_status FROM (SELECT *, {_GROWTH} AS g FROM ("
    "SELECT state, transaction_type AS district, year, quarter, CAST(sum(transaction_count) AS BIGINT) "
    "AS total_transactions, sum(transaction_amount) AS total_amount, lag(sum(transaction_amount)) OVER "
    "(PARTITION BY state, transaction_type ORDER BY year, quarter) AS prev FROM map_trans "
    "GROUP BY state, transaction_type, year, quarter))",
    map_trans=MAP_TRANS,
)

CATEGORY_SHARE_BY_STATE = _with(
    "SELECT *, amount / NULLIF(state_amount, 0) * 100 AS share_percentage FROM ("
    "SELECT state, year, quarter, transaction_type, sum(transaction_amount) AS amount, "
    "sum(sum(transaction_amount)) OVER (PARTITION BY state, year, quarter) AS state_amount "
    "FROM agg_trans GROUP BY state, year, quarter, transaction_type)",
    agg_trans=AGG_TRANS,
)

DISTRICT_SHARE_OF_STATE = _with(
    "SELECT d.state, d.year, d.quarter, district, district_amount, state_amount, "
    "district_amount / NULLIF(state_amount, 0) * 100 AS share_percentage FROM ("
    "SELECT state, year, quarter, transaction_type AS district, sum(transaction_amount) AS district_amount "
    "FROM map_trans GROUP BY ALL) d LEFT JOIN (SELECT state, year, quarter, sum(transaction_amount) AS state_amount "
    "FROM agg_trans GROUP BY ALL) s ON d.state = s.state AND d.year = s.year AND d.quarter = s.quarter",
    map_trans=MAP_TRANS,
    agg_trans=AGG_TRANS,
)

USER_GROWTH_BY_STATE = _with(
    "SELECT state, year, quarter, registered_users, app_opens, "
    "CAST(app_opens AS DOUBLE) / NULLIF(CAST(registered_users AS DOUBLE), 0) AS opens_per_user, "
    "(registered_users - prev) / NULLIF(prev, 0) * 100 AS user_growth_percentage FROM ("
    "SELECT *, lag(registered_users) OVER (PARTITION BY state ORDER BY year, quarter) AS prev FROM ("
    "SELECT state, year, quarter, max(total_registered_users) AS registered_users, "
    "max(total_app_opens) AS app_opens FROM agg_users GROUP BY ALL))",
    agg_users=AGG_USERS,
)

STATE_QUARTER_SCORECARD = _with(
    "SELECT coalesce(t.state, i.state, u.state) AS state, coalesce(t.year, i.year, u.year) AS year, "
    "coalesce(t.quarter, i.quarter, u.quarter) AS quarter, transactions, transaction_amount, policies, "
    "policy_amount, registered_users, app_opens FROM "
    "(SELECT state, year, quarter, CAST(sum(transaction_count) AS BIGINT) AS transactions, "
    "sum(transaction_amount) AS transaction_amount FROM agg_trans GROUP BY ALL) t "
    "FULL JOIN (SELECT state, year, quarter, CAST(sum(transaction_count) AS BIGINT) AS policies, "
    "sum(transaction_amount) AS policy_amount FROM agg_insur GROUP BY ALL) i "
    "ON t.state = i.state AND t.year = i.year AND t.quarter = i.quarter "
    "FULL JOIN (SELECT state, year, quarter, max(total_registered_users) AS registered_users, "
    "max(total_app_opens) AS app_opens FROM agg_users GROUP BY ALL) u "
    "ON coalesce(t.state, i.state) = u.state AND coalesce(t.year, i.year) = u.year "
    "AND coalesce(t.quarter, i.quarter) = u.quarter",
    agg_trans=AGG_TRANS,
    agg_insur=AGG_INSUR,
    agg_users=AGG_USERS,
)

NATIONAL_LIST_CONSISTENCY = _with(
    "SELECT location, l.year, l.quarter, transaction_amount AS listed_amount, state_amount, "
    "transaction_amount - state_amount AS difference FROM (SELECT * FROM top_trans WHERE category = 'states') l "
    "LEFT JOIN (SELECT state, year, quarter, sum(transaction_amount) AS state_amount FROM agg_trans GROUP BY ALL) s "
    "ON l.location = s.state AND l.year = s.year AND l.quarter = s.quarter",
    top_trans=TOP_TRANS,
    agg_trans=AGG_TRANS,
)

TYPE_TREND_BARS = (
    "SELECT transaction_type, trend_status, coalesce(sum(total_amount) FILTER (WHERE total_amount > 0), 0.0) "
    "AS positive_total, coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0.0) AS negative_total, "
    "coalesce(sum(total_amount) FILTER (WHERE total_amount > 0), 0.0) + "
    "coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0.0) AS net_total "
    f"FROM ({TRANSACTION_DYNAMICS}) GROUP BY ALL"
)

_ALL_FILES = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, path, modified_at, content FROM {t}"
    for t in ("agg_files", "map_files", "top_files", "boundary_files")
)

CURRENT_FILES = (
    "SELECT source_table, path, modified_at, content, versions FROM ("
    "SELECT *, row_number() OVER (PARTITION BY source_table, path ORDER BY modified_at DESC) AS rn, "
    "count(DISTINCT modified_at) OVER (PARTITION BY source_table, path) AS versions "
    f"FROM ({_ALL_FILES})) WHERE rn = 1"
)

DOCUMENT_REVISIONS = (
    "SELECT source_table, path, count(DISTINCT modified_at) AS versions, min(modified_at) AS first_modified_at, "
    "max(modified_at) AS current_modified_at, arg_min(content, modified_at) <> arg_max(content, modified_at) "
    "AS changed FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS source_table, path, modified_at, content FROM {t}"
        for t in ("agg_files", "map_files", "top_files")
    )
    + ") GROUP BY source_table, path HAVING count(DISTINCT modified_at) >= 2"
)

BAD_FILE_REPORT = (
    "SELECT path, state, year, quarter, modified_at, CASE WHEN length(content) = 0 THEN 'empty' "
    r"WHEN regexp_full_match(content, '\s+') THEN 'blank' ELSE 'invalid_json' END AS reason FROM ("
    f"{_state_docs('agg_files', _prefix('aggregated', 'user'))} UNION ALL "
    f"{_state_docs('map_files', _prefix('map', 'user'))}) WHERE NOT coalesce(json_valid(content), false)"
)

FILE_GAPS = (
    "WITH p AS (SELECT DISTINCT regexp_extract(path, '^aggregated/([^/]+)/', 1) AS subject, "
    r"regexp_extract(path, '/state/([^/]+)/[0-9]{4}/[1-4]\.json$', 1) AS state, "
    r"CAST(regexp_extract(path, '/([0-9]{4})/[1-4]\.json$', 1) AS INTEGER) * 4 + "
    r"CAST(regexp_extract(path, '/([1-4])\.json$', 1) AS INTEGER) - 1 AS t FROM agg_files "
    rf"WHERE regexp_full_match(path, 'aggregated/[^/]+/country/{COUNTRY}/state/[^/]+/[0-9]{{4}}/[1-4]\.json')), "
    "s AS (SELECT subject, state, min(t) AS lo, max(t) AS hi FROM p GROUP BY ALL), "
    "g AS (SELECT subject, state, unnest(range(lo, hi + 1)) AS t FROM s) "
    "SELECT subject, state, CAST(floor(t / 4) AS INTEGER) AS year, CAST(t % 4 + 1 AS INTEGER) AS quarter "
    "FROM g ANTI JOIN p USING (subject, state, t)"
)

SCAN_STATE_TREE = (
    "SELECT path, state, year, quarter, content AS doc FROM ("
    f"{_state_docs('agg_files', _prefix('aggregated', 'transaction'))})"
)
SCAN_NATIONAL_TREE = (
    f"SELECT path, year, quarter, content AS doc FROM ({_national_docs('top_files', _prefix('top', 'transaction'))})"
)
SCAN_TOLERANT = (
    "SELECT path, split_part(path, '/', 1) AS subject, state, year, quarter, "
    "NOT coalesce(json_valid(content), false) AS is_corrupt, "
    "CASE WHEN coalesce(json_valid(content), false) THEN content END AS doc FROM ("
    f"{_state_docs('agg_files', _prefix('aggregated', 'user'))} UNION ALL "
    f"{_state_docs('map_files', _prefix('map', 'user'))})"
)

TREND_BOX_STATS = (
    "WITH v AS (SELECT trend_status, growth_percentage AS g FROM ("
    f"{TRANSACTION_DYNAMICS}) WHERE growth_percentage IS NOT NULL), "
    "q AS (SELECT trend_status, count(*) AS n, quantile_cont(g, 0.25) AS q1, quantile_cont(g, 0.5) AS median, "
    "quantile_cont(g, 0.75) AS q3 FROM v GROUP BY trend_status) "
    "SELECT q.trend_status, n, q1, median, q3, min(g) FILTER (WHERE g >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, "
    "max(g) FILTER (WHERE g <= q3 + 1.5 * (q3 - q1)) AS upper_whisker, "
    "count(*) FILTER (WHERE g < q1 - 1.5 * (q3 - q1) OR g > q3 + 1.5 * (q3 - q1)) AS outliers "
    "FROM q JOIN v USING (trend_status) GROUP BY q.trend_status, n, q1, median, q3"
)

AMOUNT_TREND_FORECAST = (
    "SELECT state, transaction_type, points, slope, CAST(floor(nxt / 4) AS INTEGER) AS next_year, "
    "CAST(nxt % 4 + 1 AS INTEGER) AS next_quarter, intercept + slope * nxt AS forecast_amount FROM ("
    "SELECT state, transaction_type, count(*) AS points, regr_slope(total_amount, t) AS slope, "
    "regr_intercept(total_amount, t) AS intercept, max(t) + 1 AS nxt FROM ("
    f"SELECT *, year * 4 + quarter - 1 AS t FROM ({TRANSACTION_DYNAMICS}) WHERE total_amount IS NOT NULL) "
    "GROUP BY state, transaction_type HAVING count(*) >= 3)"
)

STREAM_STATE_PERIOD_TOTALS = _with(
    "SELECT state, year, quarter, CAST(sum(transaction_count) AS BIGINT) AS transactions, "
    "sum(transaction_amount) AS amount FROM agg_trans GROUP BY state, year, quarter",
    agg_trans=AGG_TRANS,
)

STREAM_BAD_FILE_ALERTS = (
    "SELECT DISTINCT path, modified_at, CASE WHEN length(content) = 0 THEN 'empty' "
    r"WHEN regexp_full_match(content, '\s+') THEN 'blank' ELSE 'invalid_json' END AS reason FROM ("
    + " UNION ALL ".join(
        f"SELECT path, modified_at, content FROM {table} WHERE regexp_full_match(path, "
        + "'" + prefix + r"/state/[^/]+/[0-9]{4}/[0-9]+\.json')"
        for table, prefix in (
            ("agg_files", _prefix("aggregated", "user")),
            ("map_files", _prefix("map", "user")),
        )
    )
    + ") WHERE NOT coalesce(json_valid(content), false)"
)


BRAND_LEADERS_BY_STATE = _with(
    "SELECT state, year, quarter, brand AS leader, u AS leader_users, "
    "CAST(u AS DOUBLE) / NULLIF(CAST(tot AS DOUBLE), 0) * 100 AS leader_share, nb AS brands FROM ("
    "SELECT *, row_number() OVER (PARTITION BY state, year, quarter ORDER BY u DESC NULLS LAST, brand) AS rn, "
    "sum(u) OVER (PARTITION BY state, year, quarter) AS tot, count(*) OVER (PARTITION BY state, year, quarter) AS nb "
    "FROM (SELECT state, year, quarter, brand, CAST(sum(registered_users) AS BIGINT) AS u FROM agg_users "
    "WHERE brand IS NOT NULL AND lower(brand) <> 'unknown' GROUP BY ALL)) WHERE rn = 1",
    agg_users=AGG_USERS,
)

TOP_USER_LOCATIONS = _with(
    "SELECT state, category, year, quarter, location AS leader, registered_users AS leader_users, entries FROM ("
    "SELECT *, row_number() OVER (PARTITION BY state, category, year, quarter ORDER BY registered_users DESC "
    "NULLS LAST, location ASC NULLS LAST) AS rn, count(*) OVER (PARTITION BY state, category, year, quarter) "
    "AS entries FROM top_users) WHERE rn = 1",
    top_users=TOP_USERS_KEYED,
)

USER_SOURCE_CONSISTENCY = _with(
    "SELECT coalesce(d.state, s.state) AS state, coalesce(d.year, s.year) AS year, "
    "coalesce(d.quarter, s.quarter) AS quarter, district_users, state_users, "
    "district_users - state_users AS difference FROM (SELECT state, year, quarter, "
    "CAST(sum(registered_users) AS BIGINT) AS district_users FROM map_users GROUP BY ALL) d FULL JOIN ("
    "SELECT state, year, quarter, registered_users AS state_users FROM growth) s "
    "ON d.state = s.state AND d.year = s.year AND d.quarter = s.quarter",
    map_users=MAP_USERS,
    growth=USER_GROWTH_BY_STATE,
)

_ENGAGEMENT = _engagement(False)

BRAND_HIERARCHY_TOTALS = (
    "SELECT 'brand' AS level, brand, NULL AS state, CAST(sum(total_app_opens) AS BIGINT) AS app_opens_total, "
    f"sum(engagement_rate) AS engagement_total FROM ({_ENGAGEMENT}) GROUP BY brand UNION ALL "
    "SELECT 'state', brand, state, CAST(sum(total_app_opens) AS BIGINT), sum(engagement_rate) "
    f"FROM ({_ENGAGEMENT}) GROUP BY brand, state"
)

BRAND_STACKED_ENGAGEMENT = (
    "SELECT quarter, brand, year, engagement_sum, sum(engagement_sum) OVER (PARTITION BY quarter "
    "ORDER BY brand, year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stacked_top FROM ("
    "SELECT quarter, brand, year, coalesce(sum(engagement_rate), 0.0) AS engagement_sum "
    f"FROM ({_ENGAGEMENT}) GROUP BY quarter, brand, year)"
)

RESTATED_STATE_TOTALS = (
    "WITH v AS (SELECT DISTINCT path, modified_at, content FROM agg_files WHERE regexp_full_match(path, '"
    + _prefix("aggregated", "transaction")
    + r"/state/[^/]+/[0-9]{4}/[0-9]+\.json')), "
    "a AS (SELECT path, modified_at, (SELECT sum(CAST(json_extract_string(e, '$.paymentInstruments[0].amount') "
    "AS DOUBLE)) FROM (SELECT unnest(CAST(json_extract(content, '$.data.transactionData') AS JSON[])) AS e)) "
    "AS amount FROM v), "
    "p AS (SELECT path, count(*) AS versions, arg_min(amount, modified_at) AS first_amount, "
    "arg_max(amount, modified_at) AS current_amount FROM a GROUP BY path HAVING count(*) >= 2) "
    r"SELECT regexp_extract(path, '/state/([^/]+)/[0-9]{4}/[0-9]+\.json$', 1) AS state, "
    r"CAST(regexp_extract(path, '/([0-9]{4})/[0-9]+\.json$', 1) AS INTEGER) AS year, "
    r"CAST(regexp_extract(path, '/([0-9]+)\.json$', 1) AS INTEGER) AS quarter, versions, first_amount, "
    "current_amount, (current_amount - first_amount) / NULLIF(first_amount, 0) * 100 AS change_percentage FROM p"
)

AGG_TRANS_HISTORY = (
    "SELECT state, year, quarter, e ->> 'name' AS transaction_type, "
    "CAST(json_extract_string(e, '$.paymentInstruments[0].count') AS BIGINT) AS transaction_count, "
    "CAST(json_extract_string(e, '$.paymentInstruments[0].amount') AS DOUBLE) AS transaction_amount, valid_from, valid_to "
    r"FROM (SELECT regexp_extract(path, '/state/([^/]+)/[0-9]{4}/[0-9]+\.json$', 1) AS state, "
    r"CAST(regexp_extract(path, '/([0-9]{4})/[0-9]+\.json$', 1) AS INTEGER) AS year, "
    r"CAST(regexp_extract(path, '/([0-9]+)\.json$', 1) AS INTEGER) AS quarter, modified_at AS valid_from, "
    "lead(modified_at) OVER (PARTITION BY path ORDER BY modified_at) AS valid_to, "
    "unnest(CAST(json_extract(content, '$.data.transactionData') AS JSON[])) AS e "
    "FROM (SELECT path, modified_at, any_value(content) AS content FROM agg_files "
    f"WHERE regexp_full_match(path, '{_prefix('aggregated', 'transaction')}" + r"/state/[^/]+/[0-9]{4}/[0-9]+\.json') GROUP BY ALL))"
)

_OUTLINE = r"CAST(regexp_extract_all(CAST(json_extract(f, '$.geometry.coordinates') AS VARCHAR), '\[([-+.\deE]+),([-+.\deE]+)', {}) AS DOUBLE[])"
OVERLAPPING_REGIONS = _with(
    "SELECT a.path, a.feature_index, a.display_name, b.path AS other_path, b.feature_index AS other_feature_index, b.display_name AS other_display_name, "
    "(least(a.east, b.east) - greatest(a.west, b.west)) * (least(a.north, b.north) - greatest(a.south, b.south)) "
    "/ least((a.east - a.west) * (a.north - a.south), (b.east - b.west) * (b.north - b.south)) AS overlap_share "
    "FROM boxes a JOIN boxes b ON (a.path, a.feature_index) < (b.path, b.feature_index) "
    "AND a.west < b.east AND b.west < a.east AND a.south < b.north AND b.south < a.north",
    features="SELECT path, CAST(unnest(range(len(fs))) AS INTEGER) AS feature_index, unnest(fs) AS f FROM ("
    f"SELECT path, CAST(json_extract(content, '$.features') AS JSON[]) AS fs FROM ({_current('boundary_files', '.*[.]geojson')}))",
    boxes="SELECT path, feature_index, f -> 'properties' ->> 'NAME_1' AS display_name, list_min(x) AS west, list_max(x) AS east, "
    f"list_min(y) AS south, list_max(y) AS north FROM (SELECT *, {_OUTLINE.format(1)} AS x, {_OUTLINE.format(2)} AS y FROM features)",
)

STATE_TOTALS_AS_PUBLISHED = _with(
    "SELECT as_of, state, CAST(sum(transaction_count) AS BIGINT) AS total_transactions, sum(transaction_amount) AS total_amount, "
    "max(year) AS last_year, max(year * 4 + quarter - 1) % 4 + 1 AS last_quarter "
    "FROM history JOIN dates ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of) GROUP BY as_of, state",
    history=AGG_TRANS_HISTORY,
    dates="SELECT as_of FROM (SELECT low, unnest(generate_series(date_trunc('quarter', low), high, INTERVAL 3 MONTH)) AS as_of "
    "FROM (SELECT min(valid_from) AS low, max(valid_from) AS high FROM history)) WHERE as_of >= low",
)

FIRST_PUBLISHED_GROWTH = _with(
    f"SELECT state, transaction_type, year, quarter, published_at, g AS first_growth, CASE WHEN listed THEN {_TREND} END AS first_trend, "
    "growth_percentage AS current_growth, trend_status AS current_trend FROM ("
    f"SELECT state, transaction_type, year, quarter, {_GROWTH} AS g, true AS listed FROM ("
    "SELECT *, lag(total_amount) OVER (PARTITION BY state, at_year, at_quarter, transaction_type ORDER BY year, quarter) AS prev "
    "FROM snapshots) WHERE year = at_year AND quarter = at_quarter) "
    "FULL JOIN today USING (state, transaction_type, year, quarter) JOIN published USING (state, year, quarter)",
    history=AGG_TRANS_HISTORY,
    published="SELECT state, year, quarter, min(valid_from) AS published_at FROM history GROUP BY ALL",
    snapshots="SELECT h.state, h.transaction_type, h.year, h.quarter, p.year AS at_year, p.quarter AS at_quarter, "
    "sum(h.transaction_amount) AS total_amount FROM history h JOIN published p ON h.state = p.state AND valid_from <= published_at "
    "AND (valid_to IS NULL OR valid_to > published_at) GROUP BY ALL",
    now="SELECT * FROM history WHERE valid_to IS NULL",
    today=_dynamics("now"),
)

_SINCE = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"

REFRESH_TRANSACTION_DYNAMICS = _with(
    "SELECT CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed' ELSE 'changed' END AS change, "
    "coalesce(n.state, o.state) AS state, coalesce(n.transaction_type, o.transaction_type) AS transaction_type, "
    "coalesce(n.year, o.year) AS year, coalesce(n.quarter, o.quarter) AS quarter, "
    "n.total_transactions, n.total_amount, n.growth_percentage, n.trend_status "
    "FROM old_report o FULL JOIN new_report n ON o.state = n.state AND o.transaction_type = n.transaction_type "
    "AND o.year = n.year AND o.quarter = n.quarter WHERE o.year IS NULL OR n.year IS NULL "
    "OR o.total_transactions IS DISTINCT FROM n.total_transactions OR o.trend_status IS DISTINCT FROM n.trend_status "
    "OR round(o.total_amount, 3) IS DISTINCT FROM round(n.total_amount, 3) "
    "OR round(o.growth_percentage, 6) IS DISTINCT FROM round(n.growth_percentage, 6)",
    history=AGG_TRANS_HISTORY,
    before=f"SELECT * FROM history WHERE valid_from < {_SINCE} AND (valid_to IS NULL OR valid_to >= {_SINCE})",
    now="SELECT * FROM history WHERE valid_to IS NULL",
    old_report=_dynamics("before"),
    new_report=_dynamics("now"),
)


def _home_leaders(panel: str, table: str, name: str) -> str:
    return (
        f"SELECT '{panel}' AS panel, year, quarter, NULL AS transaction_type, name, rank, NULL AS total_transactions, total_amount FROM ("
        "SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY total_amount DESC NULLS LAST, name ASC NULLS FIRST) AS INTEGER) AS rank "
        f"FROM (SELECT year, quarter, {name} AS name, sum(transaction_amount) AS total_amount FROM {table} GROUP BY ALL)) WHERE rank <= 10"
    )


PUBLISH_HOME_PAGE = _with(
    "SELECT 'map' AS panel, year, quarter, lower(transaction_type) AS transaction_type, lower(state) AS name, CAST(NULL AS INTEGER) AS rank, "
    "CAST(sum(transaction_count) AS BIGINT) AS total_transactions, sum(transaction_amount) AS total_amount FROM agg_trans "
    "WHERE transaction_type IS NOT NULL GROUP BY ALL UNION ALL "
    "SELECT 'categories', year, quarter, transaction_type, NULL, NULL, CAST(sum(transaction_count) AS BIGINT), NULL "
    "FROM agg_trans GROUP BY ALL UNION ALL "
    + " UNION ALL ".join([
        _home_leaders("states", "agg_trans", "state"),
        _home_leaders("districts", "map_trans", "transaction_type"),
        _home_leaders("postal_codes", "top_trans", "location"),
    ]),
    agg_trans=AGG_TRANS,
    map_trans=MAP_TRANS,
    top_trans=TOP_TRANS,
)

STATE_POSTAL_CODES = (
    "SELECT state, e ->> 'entityName' AS postal_code, count(DISTINCT (year, quarter)) AS quarters_listed, "
    "CAST(sum(CAST(json_extract_string(e, '$.metric.count') AS BIGINT)) AS BIGINT) AS total_transactions, "
    "sum(CAST(json_extract_string(e, '$.metric.amount') AS DOUBLE)) AS total_amount "
    "FROM (SELECT state, year, quarter, unnest(CAST(json_extract(content, '$.data.pincodes') AS JSON[])) AS e "
    f"FROM ({_state_docs('top_files', _prefix('top', 'transaction'))})) GROUP BY ALL"
)

_TREES = f"(.*country/{COUNTRY}|.*country/{COUNTRY}/state/[^/]+)"
_FIELD = (
    r"regexp_replace(regexp_replace(regexp_replace(fullkey, '^\$\.data\.hoverData\.(\"[^\"]*\"|[^.\[]+)', '$.data.hoverData.*'), "
    r"'\[[0-9]+\]', '[]', 'g'), '^\$\.', '')"
)

DOCUMENT_FIELD_HISTORY = (
    "SELECT tree, field, json_type, count(*) AS files, min((year, quarter))[1] AS first_year, min((year, quarter))[2] AS first_quarter, "
    "max((year, quarter))[1] AS last_year, max((year, quarter))[2] AS last_quarter FROM (SELECT DISTINCT d.path, "
    r"regexp_replace(regexp_extract(d.path, '^(.*)/[0-9]{4}/[0-9]+\.json$', 1), '/state/[^/]+$', '/state') AS tree, "
    r"CAST(regexp_extract(d.path, '/([0-9]{4})/[0-9]+\.json$', 1) AS INTEGER) AS year, "
    r"CAST(regexp_extract(d.path, '/([0-9]+)\.json$', 1) AS INTEGER) AS quarter, "
    f"{_FIELD} AS field, CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type) WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type "
    "FROM (" + " UNION ALL ".join(_current(t, _TREES + r"/[0-9]{4}/[0-9]+\.json") for t in ("agg_files", "map_files", "top_files"))
    + r") d, json_tree(CASE WHEN json_valid(d.content) THEN d.content END) t WHERE fullkey <> '$' AND fullkey NOT LIKE '%]') GROUP BY tree, field, json_type"
)


# Query name to statement. Only queries whose result SQL can state exactly are listed.
STATEMENTS = {
    "extract_agg_trans": AGG_TRANS,
    "extract_agg_insur": AGG_INSUR,
    "extract_map_trans": MAP_TRANS,
    "extract_map_insur": MAP_INSUR,
    "extract_agg_users": AGG_USERS,
    "extract_device_shares": DEVICE_SHARES,
    "extract_map_users": MAP_USERS,
    "extract_map_users_keyed": MAP_USERS_KEYED,
    "extract_top_trans": TOP_TRANS,
    "extract_top_insur": TOP_INSUR,
    "extract_top_users": TOP_USERS,
    "extract_top_users_keyed": TOP_USERS_KEYED,
    "transaction_dynamics": TRANSACTION_DYNAMICS,
    "category_growth": CATEGORY_GROWTH,
    "device_engagement": _engagement(False),
    "device_engagement_per_state": _engagement(True),
    "insurance_penetration": INSURANCE_PENETRATION,
    "insurance_penetration_direct": INSURANCE_PENETRATION_DIRECT,
    "top_insurance_growth": TOP_INSURANCE_GROWTH,
    "insurance_state_bars": INSURANCE_STATE_BARS,
    "market_expansion": MARKET_EXPANSION,
    "market_metrics_long": MARKET_METRICS_LONG,
    "state_district_totals": STATE_DISTRICT_TOTALS,
    "state_district_totals_by_level": STATE_DISTRICT_TOTALS_BY_LEVEL,
    "category_transaction_bars": CATEGORY_TRANSACTION_BARS,
    "state_totals": STATE_TOTALS,
    "top_states": TOP_STATES,
    "top_districts": TOP_DISTRICTS,
    "top_postal_codes": TOP_POSTAL_CODES,
    "top_postal_codes_by_level": TOP_POSTAL_CODES_BY_LEVEL,
    "top_insurance_locations": TOP_INSURANCE_LOCATIONS,
    "district_leaderboard_per_state": DISTRICT_LEADERBOARD_PER_STATE,
    "district_transaction_growth": DISTRICT_TRANSACTION_GROWTH,
    "category_share_by_state": CATEGORY_SHARE_BY_STATE,
    "district_share_of_state": DISTRICT_SHARE_OF_STATE,
    "user_growth_by_state": USER_GROWTH_BY_STATE,
    "state_quarter_scorecard": STATE_QUARTER_SCORECARD,
    "national_list_consistency": NATIONAL_LIST_CONSISTENCY,
    "type_trend_bars": TYPE_TREND_BARS,
    "current_files": CURRENT_FILES,
    "document_revisions": DOCUMENT_REVISIONS,
    "bad_file_report": BAD_FILE_REPORT,
    "file_gaps": FILE_GAPS,
    "scan_state_tree": SCAN_STATE_TREE,
    "scan_national_tree": SCAN_NATIONAL_TREE,
    "scan_tolerant": SCAN_TOLERANT,
    "trend_box_stats": TREND_BOX_STATS,
    "brand_leaders_by_state": BRAND_LEADERS_BY_STATE,
    "top_user_locations": TOP_USER_LOCATIONS,
    "user_source_consistency": USER_SOURCE_CONSISTENCY,
    "brand_hierarchy_totals": BRAND_HIERARCHY_TOTALS,
    "brand_stacked_engagement": BRAND_STACKED_ENGAGEMENT,
    "restated_state_totals": RESTATED_STATE_TOTALS,
    "stream_state_period_totals": STREAM_STATE_PERIOD_TOTALS,
    "stream_extract_map_trans": MAP_TRANS,
    "stream_bad_file_alerts": STREAM_BAD_FILE_ALERTS,
    "upsert_agg_trans_incremental": AGG_TRANS,
    "export_csv": AGG_TRANS,
    "load_tables": TOP_TRANS,
    "run_sql": STATE_TOTALS,
    "amount_trend_forecast": AMOUNT_TREND_FORECAST,
    "agg_trans_history": AGG_TRANS_HISTORY,
    "overlapping_regions": OVERLAPPING_REGIONS,
    "first_published_growth": FIRST_PUBLISHED_GROWTH,
    "state_totals_as_published": STATE_TOTALS_AS_PUBLISHED,
    "refresh_transaction_dynamics": REFRESH_TRANSACTION_DYNAMICS,
    "publish_home_page": PUBLISH_HOME_PAGE,
    "state_postal_codes": STATE_POSTAL_CODES,
    "document_field_history": DOCUMENT_FIELD_HISTORY,
}
