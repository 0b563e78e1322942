"""DuckDB SQL for scoring and evaluating the registered models."""

from viewcast.plans.inputs_sql import (
    CATEGORY_FEATURES,
    CHANNEL_FEATURES,
    CLEAN,
    REQUESTS,
    calendar_features_sql,
)
from viewcast.plans.training_data_sql import TRAINING

SERVING_MODEL = """
serving AS (
    FROM model_versions WHERE stage = 'production' ORDER BY created_at DESC, version_id DESC LIMIT 1
)"""

# Traverse the trees in ``models`` for each row of ``looked_up``, one level per recursive step.
_TREE_TRAVERSAL = """
tree_nodes AS MATERIALIZED (SELECT version_id, unnest(nodes, recursive := true) FROM models),
walk AS (
    SELECT request_id, n.* FROM looked_up, tree_nodes n WHERE status = 'ok' AND n.node = 0
    UNION ALL
    SELECT request_id, n.*
    FROM (
        SELECT request_id, version_id, tree, if(value < threshold, yes_node, no_node) AS node
        FROM walk LEFT JOIN inputs USING (request_id, feature) WHERE leaf IS NULL
    ) JOIN tree_nodes n USING (version_id, tree, node)
),
outputs AS (
    SELECT request_id, version_id, base_score + coalesce(leaves, 0) AS output
    FROM (SELECT request_id, version_id, base_score FROM looked_up, models WHERE status = 'ok')
    LEFT JOIN (SELECT request_id, version_id, sum(leaf) AS leaves FROM walk GROUP BY ALL)
    USING (request_id, version_id)
)"""

MODEL_OUTPUTS = f"""
looked_up AS (
    SELECT r.*, {calendar_features_sql("as_of")}, {CATEGORY_FEATURES}, {CHANNEL_FEATURES}, encoded,
           CASE WHEN r.channel IS NULL OR r.category IS NULL OR as_of IS NULL THEN 'invalid'
                WHEN h.channel_title IS NULL THEN 'unknown_channel'
                WHEN c.category IS NULL THEN 'unknown_category' ELSE 'ok' END AS status
    FROM requests r
    LEFT JOIN channel_store h ON h.channel_title = r.channel
    LEFT JOIN category_store c ON c.category = r.category
),
inputs AS MATERIALIZED (
    SELECT request_id, feature, value FROM looked_up UNPIVOT (
        value FOR feature IN (is_weekday, year, month, {CATEGORY_FEATURES}, {CHANNEL_FEATURES})
    )
    UNION ALL
    SELECT request_id, unnest(encoded, recursive := true) FROM looked_up
),
{_TREE_TRAVERSAL}"""

SERVING_OUTPUTS = f"{SERVING_MODEL}, models AS (FROM serving), {MODEL_OUTPUTS}"

PRODUCTION_PREDICT = f"""
WITH RECURSIVE {REQUESTS}, {SERVING_OUTPUTS}
SELECT request_id, status, (SELECT version_id FROM serving) AS version_id,
       exp(output) AS predicted_views
FROM looked_up LEFT JOIN outputs USING (request_id)
"""

FALLBACK_PREDICT = f"""
WITH RECURSIVE
requests AS (
    SELECT DISTINCT request_id, coalesce(h.channel_title, 'unk') AS channel,
           coalesce(c.category, 'unk') AS category, as_of,
           h.channel_title IS NULL AS channel_fallback, c.category IS NULL AS category_fallback
    FROM prediction_requests r
    LEFT JOIN channel_store h ON h.channel_title = r.channel
    LEFT JOIN category_store c ON c.category = r.category
),
{SERVING_OUTPUTS}
SELECT request_id, status, channel_fallback, category_fallback, exp(output) AS predicted_views
FROM looked_up LEFT JOIN outputs USING (request_id)
"""

SCORE_ALL_PAIRS = f"""
WITH RECURSIVE
requests AS MATERIALIZED (
    SELECT row_number() OVER () AS request_id, channel_title AS channel, category,
           DATE '2024-03-17' AS as_of
    FROM channel_store, category_store
),
{SERVING_OUTPUTS}
SELECT channel AS channel_title, category, exp(output) AS predicted_views
FROM requests JOIN outputs USING (request_id)
"""

MODEL_VERSION_COMPARISON = f"""
WITH RECURSIVE {REQUESTS}, {SERVING_MODEL}, models AS (FROM model_versions), {MODEL_OUTPUTS},
gaps AS (
    SELECT o.version_id, o.output, abs(o.output - p.output) AS gap
    FROM outputs o JOIN outputs p USING (request_id)
    WHERE p.version_id = (SELECT version_id FROM serving)
)
SELECT version_id, version_id = (SELECT version_id FROM serving) AS is_serving,
       count(output) AS n_scored, avg(output) AS mean_output,
       avg(gap) AS mean_abs_gap, max(gap) AS max_abs_gap
FROM models LEFT JOIN gaps USING (version_id) GROUP BY version_id
"""

MODEL_VERSION_ERRORS = f"""
WITH RECURSIVE {TRAINING}, {SERVING_MODEL}, models AS (FROM model_versions),
looked_up AS MATERIALIZED (
    SELECT row_number() OVER () AS request_id, 'ok' AS status, *
    FROM training WHERE split = 'validation'
),
inputs AS MATERIALIZED (
    SELECT request_id, feature, value FROM looked_up UNPIVOT (
        value FOR feature IN (is_weekday, year, month, {CATEGORY_FEATURES}, {CHANNEL_FEATURES})
    )
    UNION ALL
    SELECT request_id, v.hot_column, (l.hot_column IS NOT DISTINCT FROM v.hot_column)::DOUBLE
    FROM looked_up l, vocabulary v
),
{_TREE_TRAVERSAL}
SELECT version_id, version_id = (SELECT version_id FROM serving) AS is_serving, count(*) AS n_rows,
       avg(output - log_view_count) AS bias, avg(abs(output - log_view_count)) AS mae,
       sqrt(avg((output - log_view_count) ^ 2)) AS rmse
FROM outputs JOIN looked_up USING (request_id) GROUP BY version_id
"""

OUTCOMES = """
outcomes AS (
    SELECT request_id, count(view_count) AS n_rows, avg(ln(1 + view_count)) AS mean_log_views,
           max(view_count) AS max_views
    FROM requests r
    LEFT JOIN clean c ON c.channel_title = r.channel AND c.category = r.category
                     AND c.trending_day BETWEEN as_of AND as_of + 6
    GROUP BY request_id
)"""

PREDICTION_MONITOR = f"""
WITH RECURSIVE {CLEAN}, {REQUESTS}, {SERVING_OUTPUTS}, {OUTCOMES}
SELECT as_of - dayofweek(as_of)::INTEGER AS week_start, category, count(*) AS n_requests,
       count(mean_log_views) AS n_matched, avg(abs(output - mean_log_views)) AS mae,
       sqrt(avg((output - mean_log_views) ^ 2)) AS rmse
FROM requests JOIN outputs USING (request_id) JOIN outcomes USING (request_id)
GROUP BY ALL
"""
