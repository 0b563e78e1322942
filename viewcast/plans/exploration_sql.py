"""DuckDB SQL for the exact exploratory queries."""

from viewcast.plans.inputs_sql import CLEAN
from viewcast.sources.tables import SCHEMAS

_MEASURE_FUNCTION_BY_TYPE = {
    "string": "length",
    "timestamp_ntz": "epoch_us",
    "bigint": "",
}

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null,
           count(DISTINCT {name}) AS n_distinct,
           min({_MEASURE_FUNCTION_BY_TYPE[dtype]}({name})) AS min_value, max({_MEASURE_FUNCTION_BY_TYPE[dtype]}({name})) AS max_value
    FROM trending_videos""" for name, dtype in SCHEMAS["trending_videos"].items())

TOP_CHANNELS = f"""
WITH {CLEAN}
SELECT category, trending_month,
       row_number() OVER (
           PARTITION BY category, trending_month ORDER BY n_rows DESC, views DESC, channel_title
       )::INTEGER AS place,
       channel_title, n_rows, views
FROM (
    SELECT category, strftime(trending_date, '%Y-%m') AS trending_month, channel_title,
           count(*) AS n_rows, sum(view_count)::BIGINT AS views
    FROM clean WHERE channel_title <> 'unk' GROUP BY ALL
)
QUALIFY place <= 10
"""

VIDEO_TRENDING_RUNS = """
WITH sightings AS (
    SELECT video_id, trending_date::DATE AS day, view_count FROM trending_videos
    WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
),
starts AS (
    SELECT DISTINCT video_id, day AS first_day FROM sightings s
    WHERE NOT EXISTS (FROM sightings o WHERE o.video_id = s.video_id AND o.day = s.day - 1)
)
SELECT s.video_id, first_day, max(day) AS last_day, count(DISTINCT day)::INTEGER AS n_days,
       min(view_count) AS min_views, max(view_count) AS max_views
FROM sightings s ASOF JOIN starts ON s.video_id = starts.video_id AND day >= first_day
GROUP BY ALL
"""

CATEGORY_CALENDAR_SUMMARY = f"""
WITH {CLEAN}
SELECT category, trending_month, is_weekday, count(*) AS n_rows,
       count(DISTINCT channel_title) AS n_channels, avg(ln(1 + view_count)) AS mean_log_views
FROM (
    SELECT *, strftime(trending_date, '%Y-%m') AS trending_month,
           (isodow(trending_date) <= 5)::INTEGER AS is_weekday
    FROM clean
)
GROUP BY CUBE (category, trending_month, is_weekday)
HAVING count(*) > 0
"""

APPROX_FREQUENT_CHANNELS = """
SELECT channel, count(*) AS est_requests, sum(count(*)) OVER ()::BIGINT AS n_total
FROM prediction_requests WHERE channel IS NOT NULL GROUP BY channel
QUALIFY est_requests >= 0.002 * n_total
"""
