"""DuckDB SQL stating what the modelling-input and scoring jobs return, used as their tests."""

from barline.plans.descriptive_sql import PANEL_CTE, WIDE_CLOSES_CTE, _CLOSE_SERIES

_FEATURES = sorted(c for s, c in _CLOSE_SERIES if s != "BTC")
_ALL = ["BTC"] + _FEATURES


def _quoted(cols):
    return ", ".join(f'"{c}"' for c in cols)


POSITIONED_CTE = WIDE_CLOSES_CTE + """,
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY ts) - 1 AS pos,
           count(*) OVER (PARTITION BY feed_id) AS n
    FROM complete
)
"""

CHRONOLOGICAL_SPLIT_SQL = POSITIONED_CTE + """
SELECT feed_id, ts, pos,
       CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split,
       pos < floor(0.8 * n) AND pos >= floor(0.9 * floor(0.8 * n)) AS val
FROM positioned
"""


def _scaled_sql(cols, stat_sql, expr, value):
    return POSITIONED_CTE + f""",
feature_cells AS (
    UNPIVOT (SELECT feed_id, ts, pos, n, {_quoted(cols)} FROM positioned)
    ON {_quoted(cols)} INTO NAME feature VALUE v
),
stats AS (
    SELECT feed_id, feature, {stat_sql} FROM feature_cells WHERE pos < floor(0.8 * n) GROUP BY feed_id, feature
)
SELECT c.feed_id, c.ts, c.feature, {expr} AS {value}
FROM feature_cells c JOIN stats s USING (feed_id, feature)
"""


STANDARDIZE_SQL = _scaled_sql(
    _FEATURES,
    "avg(v) AS m, stddev_pop(v) AS s",
    "CASE WHEN s.s > 0 THEN (c.v - s.m) / s.s ELSE 0.0 END",
    "z",
)

MINMAX_SQL = _scaled_sql(
    _ALL,
    "min(v) AS lo, max(v) AS hi",
    "(c.v - s.lo) / CASE WHEN s.hi - s.lo = 0 THEN 1.0 ELSE s.hi - s.lo END",
    "scaled",
)

DAILY_DIRECTION_CTE = PANEL_CTE + """,
btc AS (
    SELECT feed_id, ts, value,
           CASE WHEN lag(value, 168) OVER w = 0 THEN NULL ELSE value / lag(value, 168) OVER w - 1 END AS trailing_return,
           CASE WHEN value = 0 THEN NULL ELSE lead(value, 24) OVER w / value - 1 END AS fwd
    FROM closes WHERE series = 'BTC' WINDOW w AS (PARTITION BY feed_id ORDER BY ts)
),
daily AS (
    SELECT feed_id, ts, trailing_return, CAST(fwd > 0 AS INTEGER) AS label
    FROM btc WHERE trailing_return IS NOT NULL AND fwd IS NOT NULL
),
calls AS (
    SELECT * FROM (
        SELECT feed_id, ts, label, lag(label, 24) OVER (PARTITION BY feed_id ORDER BY ts) AS prediction FROM daily
    ) WHERE prediction IS NOT NULL
)
"""

DIRECTION_DAILY_SQL = DAILY_DIRECTION_CTE + """
SELECT feed_id, ts, trailing_return, label FROM daily
"""

WEEKLY_CTE = POSITIONED_CTE + """,
wk AS (
    SELECT *,
           CASE WHEN lag("BTC", 168) OVER w = 0 THEN NULL ELSE "BTC" / lag("BTC", 168) OVER w - 1 END AS trailing_return,
           CASE WHEN "BTC" = 0 THEN NULL ELSE lead("BTC", 168) OVER w / "BTC" - 1 END AS fwd
    FROM complete WINDOW w AS (PARTITION BY feed_id ORDER BY ts)
),
weekly AS (
    SELECT feed_id, ts, trailing_return,
           [""" + ", ".join(f"{{'feature': '{c}', 'value': \"{c}\"}}" for c in _FEATURES) + """] AS features,
           CAST(fwd > 0 AS INTEGER) AS label
    FROM wk WHERE trailing_return IS NOT NULL AND fwd IS NOT NULL
),
weekly_pos AS (
    SELECT feed_id, ts, row_number() OVER (PARTITION BY feed_id ORDER BY ts) - 1 AS pos,
           count(*) OVER (PARTITION BY feed_id) AS n
    FROM weekly
),
folds AS (
    SELECT feed_id, CAST(i AS INTEGER) AS fold,
           n - (k - i) * s - 168 AS train_end, n - (k - i) * s AS test_start, n - (k - i - 1) * s AS test_end,
           n - (k - i) * s - 168 >= greatest(1, floor(0.5 * n)) AS fitted
    FROM (SELECT feed_id, n, n // 168 AS k, n // (n // 168 + 1) AS s FROM (SELECT DISTINCT feed_id, n FROM weekly_pos)) c,
         LATERAL (SELECT unnest(range(0, c.k)) AS i)
    WHERE k > 0
)
"""

DIRECTION_WEEKLY_SQL = WEEKLY_CTE + """
SELECT feed_id, ts, trailing_return, features, label FROM weekly
"""

PURGED_FOLDS_SQL = WEEKLY_CTE + """
SELECT feed_id, fold, CAST(train_end AS BIGINT) AS train_end, CAST(test_start AS BIGINT) AS test_start,
       CAST(test_end AS BIGINT) AS test_end, fitted
FROM folds
"""

FOLD_SUMMARY_SQL = WEEKLY_CTE + """
SELECT f.feed_id, f.fold, 'train' AS role, min(p.ts) AS first, max(p.ts) AS last, count(*) AS rows
FROM folds f JOIN weekly_pos p ON p.feed_id = f.feed_id AND p.pos < f.train_end
GROUP BY f.feed_id, f.fold
UNION ALL
SELECT f.feed_id, f.fold, 'test', min(p.ts), max(p.ts), count(*)
FROM folds f JOIN weekly_pos p ON p.feed_id = f.feed_id AND p.pos >= f.test_start AND p.pos < f.test_end
GROUP BY f.feed_id, f.fold
"""

CONFUSION_SQL = DAILY_DIRECTION_CTE + """
SELECT f.feed_id, CAST(g.label AS INTEGER) AS label, CAST(g.prediction AS INTEGER) AS prediction,
       count(c.label) AS count
FROM (SELECT DISTINCT feed_id FROM calls) f
CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)
LEFT JOIN calls c ON c.feed_id = f.feed_id AND c.label = g.label AND c.prediction = g.prediction
GROUP BY f.feed_id, g.label, g.prediction
"""

REPORT_SQL = DAILY_DIRECTION_CTE + """,
per AS (
    SELECT f.feed_id, k.cls,
           count(*) FILTER (WHERE c.label = k.cls AND c.prediction = k.cls) AS tp,
           count(*) FILTER (WHERE c.prediction = k.cls) AS pp,
           count(*) FILTER (WHERE c.label = k.cls) AS sup,
           count(*) AS total
    FROM (SELECT DISTINCT feed_id FROM calls) f CROSS JOIN (VALUES (0), (1)) k(cls)
    JOIN calls c ON c.feed_id = f.feed_id
    GROUP BY f.feed_id, k.cls
),
scored AS (
    SELECT feed_id, cls, sup, total,
           CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS p,
           CASE WHEN sup = 0 THEN 0.0 ELSE tp / sup END AS r
    FROM per
),
f1 AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f FROM scored)
SELECT feed_id, CAST(cls AS VARCHAR) AS class, p AS precision, r AS recall, f AS f1, sup AS support FROM f1
UNION ALL
SELECT feed_id, 'macro avg', avg(p), avg(r), avg(f), max(total) FROM f1 GROUP BY feed_id
UNION ALL
SELECT feed_id, 'weighted avg', sum(p * sup) / max(total), sum(r * sup) / max(total), sum(f * sup) / max(total), max(total)
FROM f1 GROUP BY feed_id
"""

SCORES_SQL = DAILY_DIRECTION_CTE + """,
acc AS (
    SELECT feed_id, count(*) AS n, avg(CAST(label = prediction AS DOUBLE)) AS accuracy FROM calls GROUP BY feed_id
),
bal AS (
    SELECT feed_id, avg(rec) AS balanced_accuracy FROM (
        SELECT feed_id, label, avg(CAST(label = prediction AS DOUBLE)) AS rec FROM calls GROUP BY feed_id, label
    ) GROUP BY feed_id
),
thr AS (
    SELECT DISTINCT c.feed_id, c.prediction AS t FROM calls c
),
curve AS (
    SELECT t.feed_id, t.t,
           count(*) FILTER (WHERE c.prediction >= t.t AND c.label = 1) AS tp,
           count(*) FILTER (WHERE c.prediction >= t.t) AS pp,
           count(*) FILTER (WHERE c.label = 1) AS positives
    FROM thr t JOIN calls c ON c.feed_id = t.feed_id
    GROUP BY t.feed_id, t.t
),
ap AS (
    SELECT feed_id,
           CASE WHEN max(positives) > 0 THEN sum((tp - coalesce(prev_tp, 0)) / positives * tp / pp) END AS average_precision
    FROM (SELECT *, lag(tp) OVER (PARTITION BY feed_id ORDER BY t DESC) AS prev_tp FROM curve)
    GROUP BY feed_id
)
SELECT a.feed_id, a.n, a.accuracy, b.balanced_accuracy, ap.average_precision
FROM acc a JOIN bal b USING (feed_id) JOIN ap USING (feed_id)
"""

PERSISTENCE_CTE = PANEL_CTE + """,
pred AS (
    SELECT feed_id, ts, value AS actual, lag(value) OVER (PARTITION BY feed_id ORDER BY ts) AS prediction
    FROM closes WHERE series = 'BTC'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY ts) - 1 AS pos,
           count(*) OVER (PARTITION BY feed_id) AS m
    FROM pred WHERE prediction IS NOT NULL
),
test AS (SELECT feed_id, ts, actual, prediction FROM ranked WHERE pos >= floor(0.8 * m)),
corrected AS (
    SELECT t.*, t.prediction + o.abs_off AS corrected, t.prediction + o.signed_off AS signed_corrected
    FROM test t JOIN (
        SELECT feed_id, avg(abs(actual - prediction)) AS abs_off, avg(actual - prediction) AS signed_off
        FROM test GROUP BY feed_id
    ) o USING (feed_id)
)
"""

OFFSET_CORRECTION_SQL = PERSISTENCE_CTE + """
SELECT feed_id, ts, actual, prediction, corrected, signed_corrected FROM corrected
"""

_METRICS = """count(*) AS n, avg((actual - f) ^ 2) AS mse, sqrt(avg((actual - f) ^ 2)) AS rmse,
       avg(abs(actual - f)) AS mae,
       CASE WHEN var_pop(actual) > 0 THEN 1 - sum((actual - f) ^ 2) / (var_pop(actual) * count(*)) END AS r2"""

FORECAST_METRICS_SQL = PERSISTENCE_CTE + """
SELECT feed_id, variant, """ + _METRICS + """,
       least(min(actual), min(f)) AS extent_min, greatest(max(actual), max(f)) AS extent_max
FROM (
    SELECT feed_id, 'raw' AS variant, actual, prediction AS f FROM corrected
    UNION ALL
    SELECT feed_id, 'corrected', actual, corrected FROM corrected
)
GROUP BY feed_id, variant
"""

HORIZON_METRICS_SQL = PANEL_CTE + """,
btc AS (
    SELECT feed_id, ts, value, row_number() OVER w - 1 AS pos, count(*) OVER (PARTITION BY feed_id) AS n,
           lag(value) OVER w AS prev
    FROM closes WHERE series = 'BTC' WINDOW w AS (PARTITION BY feed_id ORDER BY ts)
),
origins AS (
    SELECT feed_id, pos, prev FROM btc WHERE pos >= floor(0.8 * n) AND pos + 336 < n AND prev IS NOT NULL
),
pairs AS (
    SELECT o.feed_id, o.pos AS origin, b.pos - o.pos + 1 AS step, b.value AS actual, o.prev AS f
    FROM origins o JOIN btc b ON b.feed_id = o.feed_id AND b.pos >= o.pos AND b.pos < o.pos + 336
),
spread AS (
    SELECT feed_id, avg(abs(m - first)) AS spread FROM (
        SELECT feed_id, origin, avg(f) AS m, arg_min(f, step) AS first FROM pairs GROUP BY feed_id, origin
    ) GROUP BY feed_id
)
SELECT p.feed_id, """ + _METRICS + """, max(s.spread) AS spread
FROM pairs p JOIN spread s USING (feed_id)
GROUP BY p.feed_id
"""

SPLIT_WINDOWS_CTE = POSITIONED_CTE + """,
split_rows AS (
    SELECT *, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM positioned
),
framed AS (
    SELECT feed_id, split, ts, "BTC" AS y0,
           row_number() OVER w - 1 AS spos, count(*) OVER (PARTITION BY feed_id, split) AS m,
           list([""" + _quoted(_FEATURES) + """]) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS x,
           list("BTC") OVER (w ROWS BETWEEN CURRENT ROW AND 335 FOLLOWING) AS ys
    FROM split_rows WINDOW w AS (PARTITION BY feed_id, split ORDER BY ts)
)
"""

LOOKBACK_WINDOWS_SQL = SPLIT_WINDOWS_CTE + """
SELECT feed_id, split, ts, x, y0 AS y FROM framed WHERE spos >= 168
"""

MULTI_HORIZON_WINDOWS_SQL = SPLIT_WINDOWS_CTE + """
SELECT feed_id, split, ts AS origin_ts, x, ys AS y FROM framed WHERE spos >= 168 AND spos < m - 336
"""
