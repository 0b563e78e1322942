"""DuckDB SQL for the queries that build and profile the training set."""

from viewcast.plans.features_sql import FEATURED_FROM_RECENT
from viewcast.plans.inputs_sql import CATEGORY_FEATURES, CHANNEL_FEATURES, RECENT

_ROLLING_COLUMNS = "COLUMNS('_7d$')"
_NUMERIC_FEATURES = f"is_weekday, year, month, {CATEGORY_FEATURES}, {CHANNEL_FEATURES}"

# Rolling features and the label, selected from imputed rows and scaled for the model.
SCALED_FEATURES = """
    category_trending_videos_last_7d,
    (category_avg_n_views_7d - (SELECT min_value FROM scaler))
        / (SELECT coalesce(nullif(max_value - min_value, 0), 1) FROM scaler)
        AS category_avg_n_views_7d,
    category_avg_n_comments_7d, category_view_like_ratio_7d, channel_trending_videos_last_7d,
    ln(1 + channel_avg_n_views_7d) AS log_channel_avg_n_views_7d,
    ln(1 + channel_avg_n_comments_7d) AS log_channel_avg_n_comments_7d,
    ln(1 + channel_view_like_ratio_7d) AS log_channel_view_like_ratio_7d,
    ln(1 + view_count) AS log_view_count"""

TRAINING_FROM_RECENT = f"""
{FEATURED_FROM_RECENT},
filled AS (
    SELECT COLUMNS(lambda name: name NOT LIKE '%7d'),
           coalesce({_ROLLING_COLUMNS}::DOUBLE, avg({_ROLLING_COLUMNS}) OVER (PARTITION BY split))
    FROM featured
),
imputed AS (
    SELECT COLUMNS(lambda name: name NOT LIKE '%7d'),
           CASE WHEN isinf({_ROLLING_COLUMNS})
                THEN avg(CASE WHEN split = 'train' AND isfinite({_ROLLING_COLUMNS}) THEN {_ROLLING_COLUMNS} END)
                     OVER ()
                ELSE {_ROLLING_COLUMNS} END
    FROM filled
),
scaler AS (
    SELECT min(category_avg_n_views_7d) AS min_value, max(category_avg_n_views_7d) AS max_value
    FROM imputed WHERE split = 'train'
),
vocabulary AS (
    SELECT row_number() OVER (ORDER BY category)::INTEGER AS slot, category,
           'category_' || replace(split_part(category, '_', 1), ' ', '') AS hot_column
    FROM imputed WHERE split = 'train' GROUP BY category
),
training AS MATERIALIZED (
    SELECT split, channel_title, trending_date, is_weekday, year, month, {SCALED_FEATURES}, hot_column
    FROM imputed LEFT JOIN vocabulary USING (category)
)"""

TRAINING = f"{RECENT}, {TRAINING_FROM_RECENT}"

TRAINING_SET = f"WITH {TRAINING} FROM training"

FITTED_STATE = f"""
WITH {TRAINING}
SELECT 0 AS slot, 'category_avg_n_views_7d' AS feature, NULL AS category, min_value, max_value
FROM scaler
UNION ALL
SELECT slot, hot_column, category, NULL, NULL FROM vocabulary
"""

IMPUTATION_REPORT = f"""
WITH {RECENT}, {FEATURED_FROM_RECENT},
cells AS (
    FROM (SELECT split, {_ROLLING_COLUMNS}::DOUBLE FROM featured)
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({_ROLLING_COLUMNS}))
)
SELECT split, feature, count(*) - count(value) AS n_null,
       count(*) FILTER (isinf(value)) AS n_infinite,
       CASE WHEN bool_or(isinf(value)) THEN infinity_fill ELSE avg(value) END AS null_fill,
       infinity_fill
FROM cells LEFT JOIN (
    SELECT feature, avg(value) AS infinity_fill
    FROM cells WHERE split = 'train' AND isfinite(value) GROUP BY feature
) USING (feature)
GROUP BY split, feature, infinity_fill
"""

FEATURE_MATRIX = f"""
WITH {TRAINING}
SELECT split, log_view_count AS label,
       [{_NUMERIC_FEATURES}]::DOUBLE[]
           || [(name IS NOT DISTINCT FROM hot_column)::DOUBLE FOR name IN names] AS features
FROM training, (SELECT list(hot_column ORDER BY slot) AS names FROM vocabulary)
"""

FEATURE_DRIFT = f"""
WITH {TRAINING},
cells AS (
    SELECT split, feature, value FROM training UNPIVOT INCLUDE NULLS (
        value FOR feature IN ({CATEGORY_FEATURES}, {CHANNEL_FEATURES}, log_view_count)
    )
),
summary AS (
    SELECT feature,
           avg(value) FILTER (split = 'train') AS train_mean,
           avg(value) FILTER (split = 'validation') AS validation_mean,
           count(value) FILTER (split = 'train') AS n_train,
           count(value) FILTER (split = 'validation') AS n_validation,
           list(value ORDER BY value) FILTER (split = 'train' AND value IS NOT NULL) AS sorted
    FROM cells GROUP BY feature
),
edges AS (
    SELECT feature, [sorted[(k * n_train + 9) // 10] FOR k IN range(1, 10)] AS edges FROM summary
),
bins AS (
    SELECT feature, len([edge FOR edge IN edges IF edge < value]) AS bin,
           count(value) FILTER (split = 'train') AS in_train,
           count(value) FILTER (split = 'validation') AS in_validation
    FROM cells JOIN edges USING (feature) GROUP BY 1, 2
),
shares AS (
    SELECT feature, train_mean, validation_mean,
           (coalesce(in_train, 0) + 0.5) / (nullif(n_train, 0) + 5) AS t,
           (coalesce(in_validation, 0) + 0.5) / (nullif(n_validation, 0) + 5) AS v
    FROM (SELECT * EXCLUDE (sorted), unnest(range(10)) AS bin FROM summary)
    LEFT JOIN bins USING (feature, bin)
)
SELECT feature, train_mean, validation_mean, sum((v - t) * ln(v / t)) AS psi
FROM shares GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH {TRAINING},
cells AS MATERIALIZED (
    SELECT id, feature, value
    FROM (SELECT row_number() OVER () AS id, * FROM training WHERE split = 'train')
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({_NUMERIC_FEATURES}, log_view_count))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n_rows,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.id = b.id AND a.feature < b.feature
GROUP BY ALL
"""

ONE_HOT_COLUMNS = f"""
WITH {TRAINING},
entries AS (
    SELECT *, row_number() OVER (ORDER BY place, number, value) - 1 AS slot,
           encoded || '_' || replace(split_part(value, '_', 1), ' ', '') AS name
    FROM (
        SELECT 1 AS place, 'category' AS encoded, 0 AS number, category AS value
        FROM imputed WHERE split = 'train'
        UNION SELECT 2, 'channel_title', 0, channel_title FROM imputed WHERE split = 'train'
        UNION SELECT 3, 'month', month, month::VARCHAR FROM imputed WHERE split = 'train'
    )
)
SELECT split, channel_title, trending_date, category, month, ln(1 + view_count) AS log_view_count,
       (SELECT count(*) FROM entries) AS n_slots,
       [x FOR x IN [c.slot, h.slot, m.slot] IF x IS NOT NULL] AS hot_slots,
       [x FOR x IN [c.name, h.name, m.name] IF x IS NOT NULL] AS hot_names
FROM imputed
LEFT JOIN (FROM entries WHERE place = 1) c ON c.value = category
LEFT JOIN (FROM entries WHERE place = 2) h ON h.value = channel_title
LEFT JOIN (FROM entries WHERE place = 3) m ON m.number = month
"""
