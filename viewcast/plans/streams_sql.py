"""DuckDB SQL for the final state of the streaming jobs after all input has been processed."""

from viewcast.plans.feature_store_sql import LOG_SCALED_FEATURES, UPSERTED
from viewcast.plans.ingestion_sql import PARSED_REQUESTS, LAND_DELIVERIES
from viewcast.plans.inputs_sql import CHANNEL_FEATURES, CLEAN, REQUESTS, frame_features
from viewcast.plans.prediction_sql import OUTCOMES, SERVING_OUTPUTS
from viewcast.plans.quality_sql import CLEAN_FACTS

STREAM_LAND_DELIVERIES = LAND_DELIVERIES

STREAM_CLEAN_FACTS = CLEAN_FACTS

STREAM_CATEGORY_FEATURES = f"""
WITH {CLEAN}
SELECT d.category, d.trending_day, {frame_features("category")}
FROM (SELECT DISTINCT category, trending_day FROM clean) d
JOIN clean c ON c.category = d.category
            AND c.trending_day BETWEEN d.trending_day - 6 AND d.trending_day
GROUP BY d.category, d.trending_day
"""

STREAM_CHANNEL_SNAPSHOT = f"""
WITH {CLEAN}
SELECT channel_title, last_day, {frame_features("channel")}
FROM (SELECT *, max(trending_day) OVER (PARTITION BY channel_title) AS last_day FROM clean)
WHERE trending_day >= last_day - 6
GROUP BY channel_title, last_day
"""

STREAM_STORE_REFRESH = f"""
WITH filled AS (
    SELECT * REPLACE (
        coalesce(if(isfinite(channel_view_like_ratio_7d), channel_view_like_ratio_7d, NULL),
                 avg(channel_view_like_ratio_7d) FILTER (isfinite(channel_view_like_ratio_7d))
                 OVER ()) AS channel_view_like_ratio_7d)
    FROM ({STREAM_CHANNEL_SNAPSHOT})
),
live AS (SELECT channel_title, {LOG_SCALED_FEATURES}, last_day FROM filled WHERE channel_title <> 'unk'),
written AS (
    FROM live UNION ALL SELECT 'unk', avg(COLUMNS('_7d$')), NULL FROM live HAVING count(*) > 0
)
SELECT *, true AS refreshed FROM written
UNION ALL BY NAME
SELECT *, false AS refreshed FROM channel_store ANTI JOIN written USING (channel_title)
"""

STREAM_FEATURE_UPSERT = f"""
WITH {UPSERTED} SELECT channel_title, {CHANNEL_FEATURES}, update_id, written_at FROM upserted
"""

STREAM_PREDICT = f"""
WITH RECURSIVE {PARSED_REQUESTS},
requests AS (
    SELECT body_id AS request_id, channel, category, received_at::DATE AS as_of
    FROM calls WHERE status = 'ok'
),
{SERVING_OUTPUTS}
SELECT body_id, coalesce(l.status, calls.status) AS status, exp(output) AS predicted_views
FROM calls LEFT JOIN looked_up l ON l.request_id = body_id LEFT JOIN outputs USING (request_id)
"""

STREAM_REQUEST_OUTCOMES = f"WITH {CLEAN}, {REQUESTS}, {OUTCOMES} FROM outcomes"
