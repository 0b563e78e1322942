"""DuckDB SQL for the queries that build, update and audit the feature store."""

from viewcast.plans.inputs_sql import (
    CATEGORY_FEATURES,
    CHANNEL_FEATURES,
    CLEAN,
    CLEAN_FROM_CATEGORIZED,
    CATEGORIZED,
    RECENT_FROM_CATEGORIZED,
    REQUESTS,
    calendar_features_sql,
    frame_features,
    rolling_features,
)
from viewcast.plans.training_data_sql import SCALED_FEATURES, TRAINING_FROM_RECENT

_ROLLING_COLUMNS = "COLUMNS('_7d$')"

LOG_SCALED_FEATURES = """
    channel_trending_videos_last_7d::DOUBLE AS channel_trending_videos_last_7d,
    ln(1 + channel_avg_n_views_7d) AS log_channel_avg_n_views_7d,
    ln(1 + channel_avg_n_comments_7d) AS log_channel_avg_n_comments_7d,
    ln(1 + channel_view_like_ratio_7d) AS log_channel_view_like_ratio_7d"""

PADDED_FROM_CLEAN = """
padded AS (
    SELECT channel_title, category, trending_date, trending_day, likes, comment_count, view_count,
           false AS is_padding
    FROM clean
    UNION ALL
    SELECT *, latest::DATE, 0, 0, 0, true
    FROM (
        SELECT DISTINCT channel_title, 'unk' AS category FROM clean
        UNION ALL
        SELECT DISTINCT 'unk', category FROM clean
    ), (SELECT max(trending_date) AS latest FROM clean)
)"""

SNAPSHOT_FROM_CATEGORIZED = f"""
{CLEAN_FROM_CATEGORIZED}, {RECENT_FROM_CATEGORIZED}, {TRAINING_FROM_RECENT}, {PADDED_FROM_CLEAN},
at_latest AS (
    SELECT channel_title, category, is_padding, view_count, {rolling_features()}
    FROM padded QUALIFY trending_date = max(trending_date) OVER ()
),
repaired AS (
    SELECT channel_title, category, is_padding, view_count,
           CASE WHEN isfinite({_ROLLING_COLUMNS}) THEN {_ROLLING_COLUMNS}::DOUBLE
                ELSE avg(CASE WHEN isfinite({_ROLLING_COLUMNS}) THEN {_ROLLING_COLUMNS} END) OVER () END
    FROM at_latest
),
snapshot AS MATERIALIZED (
    SELECT channel_title, category, is_padding, {SCALED_FEATURES}, hot_column
    FROM repaired LEFT JOIN vocabulary USING (category)
),
channel_records AS (
    SELECT DISTINCT channel_title, {CHANNEL_FEATURES} FROM snapshot WHERE channel_title <> 'unk'
),
channel_table AS (
    FROM channel_records UNION ALL SELECT 'unk', avg({_ROLLING_COLUMNS}) FROM channel_records
),
category_values AS (
    SELECT DISTINCT category, feature, feature_value
    FROM snapshot UNPIVOT INCLUDE NULLS (feature_value FOR feature IN ({CATEGORY_FEATURES}))
    UNION ALL
    SELECT s.category, v.hot_column, (s.category = v.category)::DOUBLE
    FROM (SELECT DISTINCT category FROM snapshot) s, vocabulary v
),
category_table AS (
    FROM category_values WHERE category <> 'unk'
    UNION ALL
    SELECT 'unk', feature, avg(feature_value) FILTER (category <> 'unk')
    FROM category_values GROUP BY feature
)"""

_SNAPSHOT = f"{CATEGORIZED}, {SNAPSHOT_FROM_CATEGORIZED}"

UPSERTED = """
winners AS (
    FROM channel_updates WHERE channel_title IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY channel_title ORDER BY written_at DESC, update_id DESC
    )
),
upserted AS (
    SELECT *, CASE WHEN channel_title IN (SELECT channel_title FROM channel_store)
                   THEN 'replace' ELSE 'insert' END AS change_kind
    FROM winners
    UNION ALL BY NAME
    SELECT *, 'keep' AS change_kind FROM channel_store ANTI JOIN winners USING (channel_title)
)"""

FEATURE_SNAPSHOT = f"WITH {_SNAPSHOT} FROM snapshot"

CHANNEL_FEATURE_TABLE = f"WITH {_SNAPSHOT} FROM channel_table"

UNPADDED_CHANNEL_FEATURES = f"""
WITH {CLEAN}, {PADDED_FROM_CLEAN},
frames AS (
    SELECT channel_title, {frame_features("channel")}
    FROM (SELECT DISTINCT channel_title FROM padded)
    LEFT JOIN (FROM clean QUALIFY trending_day > max(trending_day) OVER () - 7)
    USING (channel_title) GROUP BY channel_title
),
repaired AS (
    SELECT channel_title,
           CASE WHEN isfinite({_ROLLING_COLUMNS}) THEN {_ROLLING_COLUMNS}::DOUBLE
                ELSE avg(CASE WHEN isfinite({_ROLLING_COLUMNS}) THEN {_ROLLING_COLUMNS} END) OVER () END
    FROM (SELECT channel_title FROM padded QUALIFY trending_date = max(trending_date) OVER ())
    JOIN frames USING (channel_title)
),
records AS (SELECT DISTINCT channel_title, {LOG_SCALED_FEATURES} FROM repaired WHERE channel_title <> 'unk')
FROM records UNION ALL SELECT 'unk', avg({_ROLLING_COLUMNS}) FROM records
"""

CATEGORY_FEATURE_TABLE = f"WITH {_SNAPSHOT} FROM category_table"

FEATURE_REFRESH = f"""
WITH {_SNAPSHOT},
channels AS (
    SELECT *, true AS refreshed FROM channel_table
    UNION ALL BY NAME
    SELECT *, false AS refreshed FROM channel_store ANTI JOIN channel_table USING (channel_title)
),
kept AS (FROM category_store ANTI JOIN category_table USING (category))
SELECT 'channel' AS entity, channel_title AS name, feature, feature_value, refreshed
FROM channels UNPIVOT INCLUDE NULLS (feature_value FOR feature IN ({CHANNEL_FEATURES}))
UNION ALL
SELECT 'category', category, feature, feature_value, true FROM category_table
UNION ALL
SELECT 'category', category, feature, feature_value, false
FROM kept UNPIVOT INCLUDE NULLS (feature_value FOR feature IN ({CATEGORY_FEATURES}))
UNION ALL
SELECT 'category', category, unnest(encoded, recursive := true), false FROM kept
"""

ITEM_LISTS = f"""
WITH {CLEAN}
SELECT entity, name FROM by_entity UNION VALUES ('channel', 'unk'), ('category', 'unk')
"""

FEATURE_UPSERT = f"""
WITH {UPSERTED} SELECT channel_title, {CHANNEL_FEATURES}, change_kind FROM upserted
"""

FEATURE_HISTORY = f"""
WITH log AS (
    FROM channel_updates WHERE channel_title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel_title, written_at ORDER BY update_id DESC) = 1
),
openings AS (
    FROM log
    QUALIFY [{CHANNEL_FEATURES}] IS DISTINCT FROM
        lag([{CHANNEL_FEATURES}]) OVER (PARTITION BY channel_title ORDER BY written_at)
)
SELECT channel_title, written_at AS valid_from,
       lead(written_at) OVER (PARTITION BY channel_title ORDER BY written_at) AS valid_to,
       {CHANNEL_FEATURES}
FROM openings
"""

FEATURE_LOOKUP = f"""
WITH {REQUESTS},
flagged AS (
    SELECT *,
           NOT EXISTS (FROM channel_store s WHERE s.channel_title = r.channel) AS channel_fallback,
           NOT EXISTS (FROM category_store s WHERE s.category = r.category) AS category_fallback
    FROM requests r
)
SELECT request_id, channel_fallback, category_fallback, {calendar_features_sql("as_of")},
       {CATEGORY_FEATURES}, {CHANNEL_FEATURES},
       [entry.weight FOR entry IN encoded] AS encoded_weights
FROM flagged r
LEFT JOIN channel_store h ON h.channel_title = if(channel_fallback, 'unk', r.channel)
LEFT JOIN category_store c ON c.category = if(category_fallback, 'unk', r.category)
"""

STORE_AUDIT = f"""
WITH {CLEAN}
SELECT channel_title, last_day,
       (latest_day - last_day)::INTEGER AS idle_days,
       CASE WHEN s.channel_title IS NULL THEN 'unpublished' WHEN last_day IS NULL THEN 'orphan'
            WHEN idle_days >= 7 THEN 'idle' ELSE 'active' END AS status
FROM (SELECT channel_title, max(trending_day) AS last_day FROM clean GROUP BY ALL)
FULL JOIN channel_store s USING (channel_title),
(SELECT max(trending_day) AS latest_day FROM clean)
WHERE channel_title <> 'unk'
"""

REQUEST_COVERAGE = f"""
WITH {REQUESTS}
SELECT as_of, count(*) AS n_requests,
       count(h.channel_title || c.category) AS n_answerable,
       count(*) - count(h.channel_title) AS n_unknown_channel,
       count(*) - count(c.category) AS n_unknown_category,
       count(*) FILTER ('unk' IN (r.channel, r.category)) AS n_asked_unk,
       count(DISTINCT r.channel) FILTER (h.channel_title IS NULL) AS n_missing_channels
FROM requests r
LEFT JOIN channel_store h ON h.channel_title = r.channel
LEFT JOIN category_store c ON c.category = r.category
WHERE as_of IS NOT NULL GROUP BY as_of
"""

NEAR_MISS_CHANNELS = rf"""
WITH {REQUESTS}
SELECT channel, count(DISTINCT request_id) AS n_requests, min(channel_title) AS stored_title,
       count(DISTINCT channel_title) AS n_titles
FROM requests JOIN channel_store
  ON lower(regexp_replace(channel, '[\t-\r\x85\pZ]', '', 'g'))
   = lower(regexp_replace(channel_title, '[\t-\r\x85\pZ]', '', 'g'))
WHERE channel NOT IN (SELECT channel_title FROM channel_store)
GROUP BY channel
"""
