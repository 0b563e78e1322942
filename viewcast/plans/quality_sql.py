"""DuckDB SQL for the queries that clean trending records and report on data quality."""

from viewcast.plans.inputs_sql import CLEAN

CLEAN_FACTS = f"""
WITH {CLEAN}
SELECT channel_title, trending_date, category, likes, comment_count, view_count FROM clean
"""

CLEANING_AUDIT = """
SELECT trending_month, outcome, count(*) AS n_rows
FROM (
    SELECT coalesce(strftime(trending_date, '%Y-%m'), 'none') AS trending_month,
           CASE WHEN c.category_id IS NULL THEN 'no_category'
                WHEN row_number() OVER (
                    PARTITION BY c.category_id IS NULL, channel_title, trending_date, category,
                                 likes, comment_count, view_count
                ) > 1 THEN 'duplicate'
                WHEN trending_date IS NULL THEN 'no_date'
                WHEN view_count IS NULL THEN 'no_views'
                WHEN channel_title IS NULL OR category IS NULL THEN 'kept_as_unk'
                ELSE 'kept' END AS outcome
    FROM trending_videos v LEFT JOIN video_categories c ON v.category_id = c.category_id
)
GROUP BY ALL
"""

DATA_QUALITY_CHECKS = """
WITH flags AS (
    SELECT channel_title IS NULL OR trending_date IS NULL OR category_id IS NULL OR likes IS NULL
               OR comment_count IS NULL OR view_count IS NULL AS missing_required,
           category_id IS NOT NULL
               AND category_id NOT IN (SELECT category_id FROM video_categories)
               AS unlisted_category,
           likes > view_count AS likes_over_views,
           trending_date < published_at AS before_publication,
           EXISTS (FROM trending_videos o
                   WHERE o.video_id = v.video_id AND o.trending_date = v.trending_date
                     AND o.view_count <> v.view_count) AS conflicting_views,
           EXISTS (FROM trending_videos o
                   WHERE o.video_id = v.video_id AND o.trending_date < v.trending_date
                     AND o.view_count > v.view_count) AS views_fell
    FROM trending_videos v
)
SELECT check_name, (SELECT count(*) FROM trending_videos) AS n_rows, n_failed,
       n_failed = 0 AS passed
FROM (SELECT count(nullif(COLUMNS(*), false)) FROM flags)
UNPIVOT (n_failed FOR check_name IN (COLUMNS(*)))
"""

LATE_ARRIVAL_REPORT = """
WITH due AS (
    SELECT *, trending_date::DATE + (7 - dayofweek(trending_date))::INTEGER AS run_date,
           arrived_at >= run_date AS is_late
    FROM trending_videos WHERE trending_date IS NOT NULL
)
SELECT run_date, count(*) AS n_rows, count(*) FILTER (is_late) AS n_late,
       count(DISTINCT (coalesce(channel_title, 'unk'), trending_date::DATE)) FILTER (is_late)
           AS n_channel_days,
       max(len(generate_series(run_date::TIMESTAMP, arrived_at, INTERVAL 7 DAY)))::INTEGER
           AS max_runs_missed
FROM due GROUP BY run_date
"""

CHANNEL_IDENTITY_GROUPS = """
WITH RECURSIVE
carried AS (
    SELECT DISTINCT channel_id, nullif(channel_title, 'unk') AS title
    FROM trending_videos WHERE channel_id IS NOT NULL
),
reachable(channel_id, other) AS (
    SELECT channel_id, channel_id FROM carried
    UNION
    SELECT r.channel_id, b.channel_id
    FROM reachable r JOIN carried a ON a.channel_id = r.other JOIN carried b ON b.title = a.title
),
members AS (SELECT channel_id, min(other) AS group_id FROM reachable GROUP BY channel_id)
SELECT channel_id, group_id, n_ids, n_titles
FROM members JOIN (
    SELECT group_id, count(DISTINCT channel_id) AS n_ids, count(DISTINCT title) AS n_titles
    FROM members JOIN carried USING (channel_id) GROUP BY group_id
) USING (group_id)
"""
