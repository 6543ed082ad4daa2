"""DuckDB SQL stating what the descriptive jobs return, used as their tests.

Each ``*_SQL`` constant is a complete query over the source tables registered
as views under their own names. The export is parsed, unpivoted and collapsed
in SQL alone, independently of the Spark code.
"""

# Series catalog of the merged export: column, series, field, group.
CATALOG_VALUES = """
    ('btc_usdt_1h_open', 'BTC', 'open', 'crypto'),
    ('btc_usdt_1h_high', 'BTC', 'high', 'crypto'),
    ('btc_usdt_1h_low', 'BTC', 'low', 'crypto'),
    ('btc_usdt_1h_close', 'BTC', 'close', 'crypto'),
    ('btc_usdt_1h_volume', 'BTC', 'volume', 'crypto'),
    ('eth_usdt_1h_open', 'ETH', 'open', 'crypto'),
    ('eth_usdt_1h_high', 'ETH', 'high', 'crypto'),
    ('eth_usdt_1h_low', 'ETH', 'low', 'crypto'),
    ('eth_usdt_1h_close', 'ETH', 'close', 'crypto'),
    ('eth_usdt_1h_volume', 'ETH', 'volume', 'crypto'),
    ('bnb_usdt_1h_open', 'BNB', 'open', 'crypto'),
    ('bnb_usdt_1h_high', 'BNB', 'high', 'crypto'),
    ('bnb_usdt_1h_low', 'BNB', 'low', 'crypto'),
    ('bnb_usdt_1h_close', 'BNB', 'close', 'crypto'),
    ('bnb_usdt_1h_volume', 'BNB', 'volume', 'crypto'),
    ('sol_usdt_1h_open', 'SOL', 'open', 'crypto'),
    ('sol_usdt_1h_high', 'SOL', 'high', 'crypto'),
    ('sol_usdt_1h_low', 'SOL', 'low', 'crypto'),
    ('sol_usdt_1h_close', 'SOL', 'close', 'crypto'),
    ('sol_usdt_1h_volume', 'SOL', 'volume', 'crypto'),
    ('xrp_usdt_1h_open', 'XRP', 'open', 'crypto'),
    ('xrp_usdt_1h_high', 'XRP', 'high', 'crypto'),
    ('xrp_usdt_1h_low', 'XRP', 'low', 'crypto'),
    ('xrp_usdt_1h_close', 'XRP', 'close', 'crypto'),
    ('xrp_usdt_1h_volume', 'XRP', 'volume', 'crypto'),
    ('doge_usdt_1h_open', 'DOGE', 'open', 'crypto'),
    ('doge_usdt_1h_high', 'DOGE', 'high', 'crypto'),
    ('doge_usdt_1h_low', 'DOGE', 'low', 'crypto'),
    ('doge_usdt_1h_close', 'DOGE', 'close', 'crypto'),
    ('doge_usdt_1h_volume', 'DOGE', 'volume', 'crypto'),
    ('cattle_close_le_f', 'cattle', 'close', 'commodity'),
    ('cattle_volume_le_f', 'cattle', 'volume', 'commodity'),
    ('corn_close_zc_f', 'corn', 'close', 'commodity'),
    ('corn_volume_zc_f', 'corn', 'volume', 'commodity'),
    ('crude_close_cl_f', 'crude', 'close', 'commodity'),
    ('crude_volume_cl_f', 'crude', 'volume', 'commodity'),
    ('gold_close_gc_f', 'gold', 'close', 'commodity'),
    ('gold_volume_gc_f', 'gold', 'volume', 'commodity'),
    ('silver_close_si_f', 'silver', 'close', 'commodity'),
    ('silver_volume_si_f', 'silver', 'volume', 'commodity'),
    ('soybeans_close_zs_f', 'soybeans', 'close', 'commodity'),
    ('soybeans_volume_zs_f', 'soybeans', 'volume', 'commodity'),
    ('wheat_close_zw_f', 'wheat', 'close', 'commodity'),
    ('wheat_volume_zw_f', 'wheat', 'volume', 'commodity'),
    ('cac_close_fchi', 'CAC', 'close', 'index'),
    ('cac_volume_fchi', 'CAC', 'volume', 'index'),
    ('dax_close_gdaxi', 'DAX', 'close', 'index'),
    ('dax_volume_gdaxi', 'DAX', 'volume', 'index'),
    ('dow_close_dji', 'Dow', 'close', 'index'),
    ('dow_volume_dji', 'Dow', 'volume', 'index'),
    ('euro_close_stoxx50e', 'EURO', 'close', 'index'),
    ('euro_volume_stoxx50e', 'EURO', 'volume', 'index'),
    ('ftse_close_ftse', 'FTSE', 'close', 'index'),
    ('ftse_volume_ftse', 'FTSE', 'volume', 'index'),
    ('ibovespa_close_bvsp', 'IBOVESPA', 'close', 'index'),
    ('ibovespa_volume_bvsp', 'IBOVESPA', 'volume', 'index'),
    ('ipc_close_mxx', 'IPC', 'close', 'index'),
    ('ipc_volume_mxx', 'IPC', 'volume', 'index'),
    ('nasdaq_close_ixic', 'NASDAQ', 'close', 'index'),
    ('nasdaq_volume_ixic', 'NASDAQ', 'volume', 'index'),
    ('russell_close_rut', 'Russell', 'close', 'index'),
    ('russell_volume_rut', 'Russell', 'volume', 'index'),
    ('sp_close_gspc', 'SP', 'close', 'index'),
    ('sp_volume_gspc', 'SP', 'volume', 'index'),
    ('sp_close_gsptse', 'SP_TSE', 'close', 'index'),
    ('sp_volume_gsptse', 'SP_TSE', 'volume', 'index'),
    ('vix_close_vix', 'VIX', 'close', 'macro'),
    ('vix_vol_vix', 'VIX', 'volume', 'macro'),
    ('funding_rate', 'funding rt', 'value', 'macro'),
    ('fear_gread_index', 'fear greed', 'value', 'macro'),
    ('google_trends_buy_crypto', 'G_Trends crypto', 'value', 'macro'),
    ('google_trends_bitcoin', 'G_Trends BTC', 'value', 'macro')
"""

# Long hourly panel: parsed times, NaN and unreadable text as NULL, repeats averaged.
PANEL_CTE = r"""
WITH parsed AS (
    SELECT
        feed_id,
        datetime,
        coalesce(
            try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S'),
            try_strptime(trim(datetime), '%Y-%m-%dT%H:%M:%S+00:00'),
            try_strptime(trim(datetime), '%Y-%m-%d %H:%M')
        ) AS ts,
        COLUMNS(lambda c: c NOT IN ('feed_id', 'datetime', 'funding_rate', 'fear_gread_index', 'google_trends_buy_crypto', 'google_trends_bitcoin')),
        CASE WHEN regexp_full_match(trim(funding_rate), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(funding_rate) AS DOUBLE) END AS funding_rate,
        CASE WHEN regexp_full_match(trim(fear_gread_index), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fear_gread_index) AS DOUBLE) END AS fear_gread_index,
        CASE WHEN regexp_full_match(trim(google_trends_buy_crypto), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(google_trends_buy_crypto) AS DOUBLE) END AS google_trends_buy_crypto,
        CASE WHEN regexp_full_match(trim(google_trends_bitcoin), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(google_trends_bitcoin) AS DOUBLE) END AS google_trends_bitcoin
    FROM merged_hours
),
cells AS (
    UNPIVOT (SELECT * EXCLUDE (datetime) FROM parsed WHERE ts IS NOT NULL)
    ON COLUMNS(* EXCLUDE (feed_id, ts)) INTO NAME raw_name VALUE value
),
catalog(raw_name, series, field, grp) AS (VALUES """ + CATALOG_VALUES + r"""),
panel AS (
    SELECT c.feed_id, k.series, k.field, c.ts, avg(c.value) AS value
    FROM cells c JOIN catalog k USING (raw_name)
    WHERE NOT isnan(c.value)
    GROUP BY c.feed_id, k.series, k.field, c.ts
),
closes AS (SELECT * FROM panel WHERE field IN ('close', 'value'))
"""

# Names of the merged export's columns, in stored order.
_EXPORT_COLUMNS = [v.split("'")[1] for v in CATALOG_VALUES.strip().splitlines()]
_INDICATOR_COLUMNS = ["funding_rate", "fear_gread_index", "google_trends_buy_crypto", "google_trends_bitcoin"]
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PARSE_TS = """coalesce(
    try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S'),
    try_strptime(trim(datetime), '%Y-%m-%dT%H:%M:%S+00:00'),
    try_strptime(trim(datetime), '%Y-%m-%d %H:%M'))"""

HOURLY_PANEL_SQL = PANEL_CTE + """
SELECT feed_id, series, field, ts, value FROM panel
"""

EXPORT_SERIES_CATALOG_SQL = """
WITH catalog(raw_name, series, field, grp) AS (VALUES """ + CATALOG_VALUES + """)
SELECT c.column_name AS raw_name, k.series, k.field, k.grp AS "group"
FROM (DESCRIBE merged_hours) c LEFT JOIN catalog k ON k.raw_name = c.column_name
WHERE c.column_name NOT IN ('feed_id', 'datetime')
"""


def _profile_sql() -> str:
    parts = ["SELECT 'feed_id' AS \"column\", 'bigint' AS type, count(feed_id) AS present, count(*) AS rows FROM merged_hours",
             "SELECT 'datetime', 'string', count(datetime), count(*) FROM merged_hours"]
    for c in _EXPORT_COLUMNS:
        if c in _INDICATOR_COLUMNS:
            parts.append(f"SELECT '{c}', 'string', count({c}), count(*) FROM merged_hours")
        else:
            parts.append(
                f"SELECT '{c}', 'double', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})), count(*) FROM merged_hours"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def _null_counts_sql() -> str:
    coerced = []
    for c in _EXPORT_COLUMNS:
        if c in _INDICATOR_COLUMNS:
            coerced.append(
                f"CASE WHEN regexp_full_match(trim({c}), '{_DECIMAL}') THEN CAST(trim({c}) AS DOUBLE) END AS {c}"
            )
        else:
            coerced.append(c)
    base = (
        "WITH parsed AS (SELECT feed_id, " + _PARSE_TS + " AS ts, "
        + ", ".join(coerced) + " FROM merged_hours)\n"
    )
    parts = ["SELECT 'feed_id' AS \"column\", count(*) FILTER (WHERE feed_id IS NULL) AS missing FROM parsed WHERE ts IS NOT NULL",
             "SELECT 'datetime', count(*) FILTER (WHERE ts IS NULL) FROM parsed WHERE ts IS NOT NULL"]
    for c in _EXPORT_COLUMNS:
        parts.append(
            f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) FROM parsed WHERE ts IS NOT NULL"
        )
    return base + "SELECT \"column\", missing, missing > 0 AS any_missing FROM (\n" + "\nUNION ALL\n".join(parts) + ")"


NULL_COUNTS_SQL = _null_counts_sql()

TIME_SPAN_SQL = PANEL_CTE + """
SELECT feed_id, min(ts) AS first, max(ts) AS last,
       CAST(floor(epoch(max(ts) - min(ts)) / 86400) AS BIGINT) AS days,
       count(DISTINCT ts) AS hours
FROM panel GROUP BY feed_id
"""

HOUR_DUPLICATES_SQL = """
WITH rows AS (
    SELECT feed_id, """ + _PARSE_TS + """ AS ts, COLUMNS(* EXCLUDE (feed_id, datetime))
    FROM merged_hours
)
SELECT feed_id, ts, count(*) AS copies,
       count(DISTINCT (""" + ", ".join(_EXPORT_COLUMNS) + """)) AS versions
FROM rows WHERE ts IS NOT NULL
GROUP BY feed_id, ts HAVING count(*) > 1
"""

UNPARSEABLE_TIMES_SQL = """
SELECT feed_id, datetime AS raw, count(*) AS rows
FROM merged_hours WHERE """ + _PARSE_TS + """ IS NULL
GROUP BY feed_id, datetime
"""

SUMMARY_STATS_SQL = PANEL_CTE + """,
rets AS (
    SELECT *, CASE WHEN lag(value) OVER w = 0 THEN NULL ELSE value / lag(value) OVER w - 1 END AS ret
    FROM closes WINDOW w AS (PARTITION BY feed_id, series ORDER BY ts)
)
SELECT feed_id, series, count(value) AS n, avg(value) AS mean,
       var_samp(value) AS variance, stddev_samp(ret) AS volatility
FROM rets GROUP BY feed_id, series
"""

REBASED_SQL = PANEL_CTE + """,
starts AS (SELECT feed_id, min(ts) AS start FROM panel GROUP BY feed_id),
firsts AS (
    SELECT c.feed_id, c.series, c.value AS first
    FROM closes c JOIN starts s ON c.feed_id = s.feed_id AND c.ts = s.start
)
SELECT c.feed_id, c.series, c.ts,
       CASE WHEN f.first IS NULL THEN NULL WHEN f.first = 0 THEN c.value
            ELSE c.value / f.first * 100 END AS rebased
FROM closes c LEFT JOIN firsts f ON c.feed_id = f.feed_id AND c.series = f.series
"""

PERIOD_RETURNS_SQL = PANEL_CTE + """,
lagged AS (
    SELECT feed_id, series, ts, value,
           row_number() OVER w - 1 AS pos,
           lag(value, 1) OVER w AS l1, lag(value, 168) OVER w AS l168
    FROM closes WINDOW w AS (PARTITION BY feed_id, series ORDER BY ts)
)
SELECT feed_id, series, ts, CAST(1 AS INTEGER) AS k,
       CASE WHEN l1 = 0 THEN NULL ELSE value / l1 - 1 END AS ret
FROM lagged WHERE pos >= 1
UNION ALL
SELECT feed_id, series, ts, CAST(168 AS INTEGER) AS k,
       CASE WHEN l168 = 0 THEN NULL ELSE value / l168 - 1 END AS ret
FROM lagged WHERE pos >= 168
"""


def _horizon_returns_sql() -> str:
    horizons = [("1d", 24), ("1w", 168), ("1m", 720), ("6m", 4320), ("1y", 8760)]
    lags = ", ".join(f"lag(value, {k}) OVER w AS l_{name}" for name, k in horizons)
    parts = [
        f"SELECT feed_id, series, ts, '{name}' AS horizon, CASE WHEN l_{name} = 0 THEN NULL ELSE value / l_{name} - 1 END AS ret FROM lagged WHERE pos >= {k}"
        for name, k in horizons
    ]
    return PANEL_CTE + """,
lagged AS (
    SELECT feed_id, series, ts, value, row_number() OVER w - 1 AS pos, """ + lags + """
    FROM closes
    WHERE field = 'close' AND series IN ('soybeans', 'gold', 'corn', 'wheat', 'IPC', 'Dow', 'SP', 'EURO', 'NASDAQ', 'BTC')
    WINDOW w AS (PARTITION BY feed_id, series ORDER BY ts)
)
""" + "\nUNION ALL\n".join(parts)


HORIZON_RETURNS_SQL = _horizon_returns_sql()

FORWARD_RETURNS_SQL = PANEL_CTE + """,
led AS (
    SELECT feed_id, series, ts, value,
           lead(value, 24) OVER w AS f24, lead(value, 168) OVER w AS f168
    FROM closes WINDOW w AS (PARTITION BY feed_id, series ORDER BY ts)
)
SELECT feed_id, series, ts, CAST(24 AS INTEGER) AS k,
       CASE WHEN value = 0 THEN NULL ELSE f24 / value - 1 END AS fwd
FROM led WHERE f24 IS NOT NULL
UNION ALL
SELECT feed_id, series, ts, CAST(168 AS INTEGER) AS k,
       CASE WHEN value = 0 THEN NULL ELSE f168 / value - 1 END AS fwd
FROM led WHERE f168 IS NOT NULL
"""

ROLLING_MEAN_SQL = PANEL_CTE + """
SELECT feed_id, series, ts,
       CASE WHEN row_number() OVER w >= 24
            THEN avg(value) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END AS mean24
FROM closes WINDOW w AS (PARTITION BY feed_id, series ORDER BY ts)
"""

SERIES_TAIL_SQL = PANEL_CTE + """
SELECT feed_id, series, ts, CAST(pos AS INTEGER) AS pos, value FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, series ORDER BY ts DESC) AS pos FROM closes
) WHERE pos <= 168
"""

# The 29 close-or-value series in output column order, with their column names.
_CLOSE_SERIES = [
    ("BTC", "BTC"), ("BNB", "BNB"), ("DOGE", "DOGE"), ("ETH", "ETH"), ("SOL", "SOL"), ("XRP", "XRP"),
    ("cattle", "cattle"), ("corn", "corn"), ("crude", "crude"), ("gold", "gold"), ("silver", "silver"),
    ("soybeans", "soybeans"), ("wheat", "wheat"), ("CAC", "CAC"), ("DAX", "DAX"), ("Dow", "Dow"),
    ("EURO", "EURO"), ("FTSE", "FTSE"), ("IBOVESPA", "IBOVESPA"), ("IPC", "IPC"), ("NASDAQ", "NASDAQ"),
    ("Russell", "Russell"), ("SP", "SP"), ("SP_TSE", "SP_TSE"), ("VIX", "VIX"),
    ("funding rt", "funding_rt"), ("fear greed", "fear_greed"), ("G_Trends crypto", "G_Trends_crypto"),
    ("G_Trends BTC", "G_Trends_BTC"),
]

WIDE_CLOSES_CTE = PANEL_CTE + """,
wide AS (
    SELECT feed_id, ts, """ + ", ".join(
    f"max(value) FILTER (WHERE series = '{s}') AS \"{c}\"" for s, c in _CLOSE_SERIES
) + """
    FROM closes GROUP BY feed_id, ts
),
complete AS (
    SELECT * FROM wide WHERE """ + " AND ".join(f'"{c}" IS NOT NULL' for _s, c in _CLOSE_SERIES) + """
)
"""

WIDE_CLOSE_PANEL_SQL = WIDE_CLOSES_CTE + """
SELECT * FROM complete
"""

FUTURE_HOURS_SQL = PANEL_CTE + """
SELECT feed_id, CAST(step AS INTEGER) AS step, last + step * INTERVAL 1 HOUR AS ts
FROM (SELECT feed_id, max(ts) AS last FROM panel GROUP BY feed_id), range(1, 337) r(step)
"""

SELECT_COMMODITY_SQL = PANEL_CTE + """
SELECT p.feed_id, p.series, p.field, p.ts, p.value
FROM panel p WHERE p.series IN (SELECT series FROM catalog WHERE grp = 'commodity')
"""

# Pearson r from co-moments, NULL on fewer than two pairs or a constant side.
_R = "CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) * regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END"

PAIRS_CTE = PANEL_CTE + """,
pairs AS (
    SELECT a.feed_id, a.series AS a, b.series AS b, a.value AS x, b.value AS y
    FROM closes a JOIN closes b ON a.feed_id = b.feed_id AND a.ts = b.ts
)
"""

CORRELATION_MATRIX_SQL = PAIRS_CTE + """
SELECT feed_id, a, b, regr_count(y, x) AS n, """ + _R + """ AS r
FROM pairs GROUP BY feed_id, a, b
"""

GROUP_CORRELATIONS_SQL = PAIRS_CTE + """
SELECT p.feed_id, ka.grp AS "group", p.a, p.b, regr_count(y, x) AS n, """ + _R + """ AS r
FROM pairs p
JOIN (SELECT DISTINCT series, grp FROM catalog) ka ON ka.series = p.a
JOIN (SELECT DISTINCT series, grp FROM catalog) kb ON kb.series = p.b AND kb.grp = ka.grp
GROUP BY p.feed_id, ka.grp, p.a, p.b
"""

BTC_RANKING_SQL = PAIRS_CTE + """
SELECT feed_id, feature, n, r,
       CAST(row_number() OVER (PARTITION BY feed_id ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM (
    SELECT feed_id, b AS feature, regr_count(y, x) AS n, """ + _R + """ AS r
    FROM pairs WHERE a = 'BTC' AND b <> 'BTC' GROUP BY feed_id, b
)
"""

SENTIMENT_TOP_FEATURES_SQL = PANEL_CTE + """,
target AS (SELECT feed_id, ts, value AS y FROM panel WHERE series = 'fear greed' AND field = 'value'),
feats AS (
    SELECT p.feed_id, p.series || '_' || p.field AS feature, p.value AS x, t.y
    FROM panel p JOIN target t ON p.feed_id = t.feed_id AND p.ts = t.ts
    WHERE p.field IN ('close', 'volume', 'value') AND p.series <> 'fear greed'
),
corr AS (
    SELECT feed_id, feature, """ + _R + """ AS r FROM feats GROUP BY feed_id, feature
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY feed_id ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank
    FROM corr
)
SELECT feed_id, feature, r, rank, coalesce(abs(r) > 0.1, false) AS significant
FROM ranked WHERE rank <= 30
"""

SENTIMENT_SHIFT_SQL = PANEL_CTE + """,
btc AS (
    SELECT feed_id, ts, value, row_number() OVER w - 1 AS pos,
           lag(value, 1) OVER w AS l1, lag(value, 168) OVER w AS l168
    FROM closes WHERE series = 'BTC' WINDOW w AS (PARTITION BY feed_id ORDER BY ts)
),
rets AS (
    SELECT feed_id, ts, 1 AS k, CASE WHEN l1 = 0 THEN NULL ELSE value / l1 - 1 END AS x FROM btc WHERE pos >= 1
    UNION ALL
    SELECT feed_id, ts, 168, CASE WHEN l168 = 0 THEN NULL ELSE value / l168 - 1 END FROM btc WHERE pos >= 168
),
paired AS (
    SELECT r.feed_id, r.k, r.x, c.value AS y
    FROM rets r JOIN closes c ON c.feed_id = r.feed_id AND c.ts = r.ts AND c.series = 'fear greed'
)
SELECT feed_id, CAST(k AS INTEGER) AS k, regr_count(y, x) AS n, """ + _R + """ AS r
FROM paired GROUP BY feed_id, k
"""
