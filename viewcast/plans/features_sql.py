"""DuckDB SQL for the rolling totals and features."""

from viewcast.plans.inputs_sql import (
    CLEAN,
    RECENT,
    REQUESTS,
    TOTALS,
    calendar_features_sql,
    frame_features,
    rolling_features,
)

_SIGHTING_COLUMNS = f"channel_title, trending_date, category, view_count, {calendar_features_sql('trending_date')}"

FEATURED_FROM_RECENT = f"""
featured AS (
    SELECT split, {_SIGHTING_COLUMNS}, {rolling_features()} FROM recent QUALIFY split IS NOT NULL
)"""

ROLLING_FEATURES = (
    f"WITH {RECENT}, {FEATURED_FROM_RECENT} SELECT * EXCLUDE (split) FROM featured"
)

MULTI_HORIZON_FEATURES = f"""
WITH {CLEAN}
SELECT {_SIGHTING_COLUMNS}, {rolling_features(3)}, {rolling_features(7)}, {rolling_features(28)} FROM clean
"""

LEAK_FREE_FEATURES = (
    f"WITH {CLEAN} SELECT {_SIGHTING_COLUMNS}, {rolling_features(gap=1)} FROM clean"
)

DAILY_TOTALS = f"""
WITH {CLEAN} SELECT entity, name, trending_day, {TOTALS} FROM by_entity GROUP BY ALL
"""

ROLLING_SUMS = f"""
WITH {CLEAN}
SELECT entity, name, frame_end, {TOTALS}
FROM (SELECT *, trending_day + unnest(range(7))::INTEGER AS frame_end FROM by_entity)
WHERE frame_end <= (SELECT max(trending_day) FROM clean)
GROUP BY ALL
"""

INCREMENTAL_ROLLING_REFRESH = f"""
WITH {CLEAN},
aged AS (
    SELECT *, known_at <= (SELECT max(arrived_at) FROM trending_videos) - INTERVAL 7 DAY AS is_old
    FROM clean
)
SELECT d.channel_title, d.trending_day, {TOTALS},
       CASE WHEN NOT bool_or(is_old AND c.trending_day = d.trending_day) THEN 'insert'
            WHEN bool_and(is_old) THEN 'same' ELSE 'update' END AS change_kind
FROM (SELECT DISTINCT channel_title, trending_day FROM clean) d
JOIN aged c ON c.channel_title = d.channel_title
           AND c.trending_day BETWEEN d.trending_day - 6 AND d.trending_day
GROUP BY d.channel_title, d.trending_day
"""

WEEKLY_SNAPSHOT_BACKFILL = f"""
WITH {CLEAN},
runs AS (
    SELECT last_day + (7 - dayofweek(last_day) - 7 * unnest(range(26)))::INTEGER AS run_date
    FROM (SELECT max(trending_day) AS last_day FROM clean)
)
SELECT run_date, channel_title,
       {frame_features("channel", over="FILTER (trending_day >= run_date - 7)")}
FROM runs JOIN clean ON trending_date < run_date AND known_at < run_date
GROUP BY run_date, channel_title
"""

_POINT_IN_TIME_CONDITION = (
    "c.trending_day BETWEEN as_of - 7 AND as_of - 1 AND c.known_at < as_of"
)

POINT_IN_TIME_FEATURES = f"""
WITH {CLEAN}, {REQUESTS}
FROM (
    SELECT request_id, {frame_features("category")}
    FROM requests r LEFT JOIN clean c ON c.category = r.category AND {_POINT_IN_TIME_CONDITION}
    GROUP BY request_id
) JOIN (
    SELECT request_id, {frame_features("channel")}
    FROM requests r LEFT JOIN clean c ON c.channel_title = r.channel AND {_POINT_IN_TIME_CONDITION}
    GROUP BY request_id
) USING (request_id)
"""

TRAINING_SERVING_SKEW = f"""
WITH {CLEAN},
frames AS (
    SELECT entity, name, {TOTALS} FROM by_entity
    WHERE trending_day >= (SELECT max(trending_day) FROM clean) - 6 GROUP BY ALL
)
SELECT entity, name, coalesce(f.n_rows, 0) AS n_rows,
       views / f.n_rows AS unpadded_avg_views,
       coalesce(views / (f.n_rows + 1), 0) AS padded_avg_views,
       comments / f.n_rows AS unpadded_avg_comments,
       coalesce(comments / (f.n_rows + 1), 0) AS padded_avg_comments
FROM (SELECT DISTINCT entity, name FROM by_entity WHERE name <> 'unk')
LEFT JOIN frames f USING (entity, name)
"""
