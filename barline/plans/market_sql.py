"""DuckDB SQL stating what the trade and indicator jobs return, used as their tests."""

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

DISTINCT_PRINTS_CTE = """
WITH prints AS (SELECT DISTINCT * FROM trades),
priced AS (SELECT * FROM prints WHERE price IS NOT NULL AND price > 0 AND qty IS NOT NULL)
"""

HOURLY_BARS_SQL = DISTINCT_PRINTS_CTE + """
SELECT instrument_id, date_trunc('hour', ts) AS hour,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, sum(qty) AS volume, count(*) AS trades
FROM priced GROUP BY instrument_id, date_trunc('hour', ts)
"""

GRID_ALIGNMENT_SQL = """
WITH bars AS (""" + HOURLY_BARS_SQL + """),
spans AS (SELECT instrument_id, min(hour) AS f, max(hour) AS l FROM bars GROUP BY instrument_id),
grid AS (
    SELECT instrument_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour FROM spans
)
SELECT g.instrument_id, g.hour,
       (SELECT b2.close FROM bars b2 WHERE b2.instrument_id = g.instrument_id AND b2.hour <= g.hour
        ORDER BY b2.hour DESC LIMIT 1) AS close,
       coalesce(b.volume, 0.0) AS volume, b.volume IS NULL AS filled
FROM grid g LEFT JOIN bars b ON b.instrument_id = g.instrument_id AND b.hour = g.hour
"""

TRADE_DUPLICATES_SQL = """
SELECT trade_id, count(*) AS copies FROM trades GROUP BY trade_id HAVING count(*) > 1
"""

CLEAN_PRINTS_SQL = DISTINCT_PRINTS_CTE + """
SELECT trade_id, instrument_id, upper(trim(symbol)) AS symbol, venue, ts, recv_ts, price, qty,
       CASE WHEN lower(trim(side)) IN ('buy', 'b') THEN 'buy'
            WHEN lower(trim(side)) IN ('sell', 's') THEN 'sell' END AS side
FROM priced
"""

CLEAN_CATALOG_SQL = """
SELECT instrument_id, upper(trim(symbol)) AS symbol_norm, asset_group, quote_ccy,
       CAST(listed_at AS DATE) AS listed_day
FROM instruments
"""

SYMBOL_MISMATCH_SQL = """
WITH prints AS (SELECT DISTINCT trade_id, instrument_id, upper(trim(symbol)) AS trade_symbol FROM trades)
SELECT p.instrument_id, p.trade_symbol, count(*) AS prints, bool_or(i.instrument_id IS NOT NULL) AS known
FROM prints p LEFT JOIN instruments i ON i.instrument_id = p.instrument_id
WHERE i.instrument_id IS NULL OR upper(trim(i.symbol)) <> p.trade_symbol
GROUP BY p.instrument_id, p.trade_symbol
"""

READABLE_CTE = """
WITH readable AS (
    SELECT *, CAST(trim(value_raw) AS DOUBLE) AS value FROM indicator_feed
    WHERE regexp_full_match(trim(value_raw), '""" + _DECIMAL + """')
)
"""

INDICATOR_PARSE_SQL = """
SELECT obs_id, indicator, v AS value, v IS NOT NULL AS readable FROM (
    SELECT obs_id, indicator,
           CASE WHEN regexp_full_match(trim(value_raw), '""" + _DECIMAL + """')
                THEN CAST(trim(value_raw) AS DOUBLE) END AS v
    FROM indicator_feed
)
"""

INDICATOR_LATEST_SQL = READABLE_CTE + """
SELECT indicator, period_start,
       arg_max(value, (published_at, revision, obs_id)) AS value,
       max(published_at) AS published_at,
       count(DISTINCT published_at) AS versions
FROM readable GROUP BY indicator, period_start
"""

INDICATOR_POINT_IN_TIME_SQL = READABLE_CTE + """,
hours AS (
    SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 HOUR)) AS hour
    FROM indicator_feed
),
ranked AS (
    SELECT h.hour, r.indicator, r.period_start, r.value,
           row_number() OVER (PARTITION BY h.hour, r.indicator
                              ORDER BY r.period_start DESC, r.published_at DESC, r.revision DESC, r.obs_id DESC) AS rn
    FROM hours h JOIN readable r
      ON r.period_start <= h.hour AND r.published_at < h.hour + INTERVAL 1 HOUR
)
SELECT hour, indicator, period_start, value FROM ranked WHERE rn = 1
"""

ORDER_FLOW_SQL = """
WITH hours AS (""" + GRID_ALIGNMENT_SQL + """),
prints AS (""" + CLEAN_PRINTS_SQL + """),
flows AS (
    SELECT instrument_id, date_trunc('hour', ts) AS hour,
           coalesce(sum(qty) FILTER (side = 'buy'), 0) AS b, coalesce(sum(qty) FILTER (side = 'sell'), 0) AS s
    FROM prints GROUP BY ALL
),
returns AS (
    SELECT instrument_id, hour, close / lag(close) OVER (PARTITION BY instrument_id ORDER BY hour) - 1 AS ret FROM hours
),
pairs AS (
    SELECT i.instrument_id, CAST(k.lag AS INTEGER) AS lag, (f.b - f.s) / nullif(f.b + f.s, 0) AS x, r.ret AS y
    FROM (SELECT DISTINCT instrument_id FROM hours) i CROSS JOIN range(25) k(lag)
    LEFT JOIN flows f ON f.instrument_id = i.instrument_id
    LEFT JOIN returns r ON r.instrument_id = i.instrument_id AND r.hour = f.hour + k.lag * INTERVAL 1 HOUR
),
both_known AS (SELECT instrument_id, lag, CASE WHEN y IS NOT NULL THEN x END AS x, CASE WHEN x IS NOT NULL THEN y END AS y FROM pairs)
SELECT instrument_id, lag, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM both_known GROUP BY ALL
"""

SENTIMENT_EVENTS_SQL = """
WITH hours AS (""" + GRID_ALIGNMENT_SQL + """),
known AS (""" + INDICATOR_POINT_IN_TIME_SQL + """),
moves AS (
    SELECT b.indicator, b.hour, CASE WHEN b.value > a.value THEN 'up' ELSE 'down' END AS move
    FROM known a JOIN known b ON a.indicator = b.indicator AND b.hour = a.hour + INTERVAL 1 HOUR AND a.value <> b.value
),
changes AS (
    SELECT a.instrument_id, a.hour, CAST(k AS INTEGER) AS k, b.close / a.close - 1 AS change
    FROM hours a CROSS JOIN (VALUES (1), (24), (168)) v(k)
    JOIN hours b ON b.instrument_id = a.instrument_id AND b.hour = a.hour + k * INTERVAL 1 HOUR
),
usual AS (SELECT instrument_id, k, avg(change) AS mean_any FROM changes GROUP BY ALL)
SELECT m.indicator, m.move, c.instrument_id, c.k, count(*) AS events, avg(c.change) AS mean_change,
       avg(CASE WHEN c.change > 0 THEN 1.0 ELSE 0.0 END) AS rise_share, any_value(u.mean_any) AS mean_any
FROM changes c JOIN moves m ON m.hour = c.hour JOIN usual u ON u.instrument_id = c.instrument_id AND u.k = c.k
GROUP BY m.indicator, m.move, c.instrument_id, c.k
"""
