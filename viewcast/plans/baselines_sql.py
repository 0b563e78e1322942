"""DuckDB SQL for the group-mean baselines."""

from viewcast.plans.inputs_sql import CLEAN, RECENT

_LATEST_WEEK = f"""
{RECENT},
labelled AS (
    SELECT 0 AS weeks_back, split, channel_title, category, ln(1 + view_count) AS log_view_count
    FROM recent WHERE split IS NOT NULL
)"""

_ERRORS = """
train AS (FROM labelled WHERE split = 'train'),
means AS (
    SELECT v.*,
           (SELECT avg(log_view_count) FROM train t WHERE t.weeks_back = v.weeks_back) AS overall,
           (SELECT avg(log_view_count) FROM train t
            WHERE t.weeks_back = v.weeks_back AND t.category = v.category) AS of_category,
           (SELECT avg(log_view_count) FROM train t
            WHERE t.weeks_back = v.weeks_back AND t.channel_title = v.channel_title) AS of_channel
    FROM labelled v WHERE split = 'validation'
),
baselines AS (SELECT unnest(['global', 'category', 'channel']) AS baseline),
errors AS (
    SELECT *,
           CASE baseline WHEN 'category' THEN of_category WHEN 'channel' THEN of_channel END AS own,
           coalesce(own, overall) - log_view_count AS error
    FROM means, baselines
)"""

_METRICS = "avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse"

BASELINE_INPUTS = f"WITH {_LATEST_WEEK} SELECT * EXCLUDE (weeks_back) FROM labelled"

BASELINE_PREDICTIONS = f"""
WITH {_LATEST_WEEK}, {_ERRORS}
SELECT channel_title, category, log_view_count, overall AS global_mean,
       of_category AS category_mean, of_channel AS channel_mean
FROM means
"""

BASELINE_REPORT = f"""
WITH {_LATEST_WEEK}, {_ERRORS}
SELECT baseline, count(split) AS n_rows,
       count(split) FILTER (own IS NULL AND baseline <> 'global') AS n_fallback, {_METRICS}
FROM baselines LEFT JOIN errors USING (baseline) GROUP BY baseline
"""

BASELINE_ERRORS_BY_SEGMENT = f"""
WITH {_LATEST_WEEK}, {_ERRORS}
SELECT category, of_channel IS NULL AS new_channel, count(*) FILTER (baseline = 'global') AS n_rows,
       avg(abs(error)) FILTER (baseline = 'global') AS global_mae,
       avg(abs(error)) FILTER (baseline = 'category') AS category_mae,
       avg(abs(error)) FILTER (baseline = 'channel') AS channel_mae
FROM errors GROUP BY ALL
"""

BASELINE_BACKTEST = f"""
WITH {CLEAN},
anchors AS (
    SELECT week::INTEGER AS weeks_back,
           (SELECT max(trending_date) FROM clean) - INTERVAL (week) WEEK AS anchor
    FROM range(12) AS weeks(week)
),
labelled AS (
    SELECT weeks_back, channel_title, category, ln(1 + view_count) AS log_view_count,
           CASE WHEN trending_date >= anchor - INTERVAL 21 DAY THEN 'validation'
                WHEN trending_date >= anchor - INTERVAL 171 DAY THEN 'train' END AS split
    FROM anchors LEFT JOIN clean ON trending_date <= anchor
),
{_ERRORS},
sizes AS (
    SELECT weeks_back, baseline, count(*) FILTER (split = 'train') AS n_train,
           count(*) FILTER (split = 'validation') AS n_validation
    FROM labelled, baselines GROUP BY ALL
)
SELECT weeks_back, baseline, n_train, n_validation, {_METRICS}
FROM sizes LEFT JOIN errors USING (weeks_back, baseline) GROUP BY ALL
"""
