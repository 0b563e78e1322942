"""Shared DuckDB SQL fragments: common table expressions (CTEs) and column lists."""

CATEGORIZED = """
named AS (
    SELECT channel_title, trending_date, category, likes, comment_count, view_count, arrived_at
    FROM trending_videos JOIN video_categories USING (category_id)
)"""

CLEAN_FROM_CATEGORIZED = """
clean AS (
    SELECT coalesce(channel_title, 'unk') AS channel_title, trending_date,
           coalesce(category, 'unk') AS category, likes, comment_count, view_count,
           trending_date::DATE AS trending_day, known_at
    FROM (
        SELECT channel_title, trending_date, category, likes, comment_count, view_count,
               min(arrived_at) AS known_at
        FROM named GROUP BY ALL
    )
    WHERE trending_date IS NOT NULL AND view_count IS NOT NULL
),
by_entity AS (
    SELECT 'channel' AS entity, channel_title AS name, * FROM clean
    UNION ALL
    SELECT 'category', category, * FROM clean
)"""

RECENT_FROM_CATEGORIZED = """
recent AS (
    SELECT coalesce(channel_title, 'unk') AS channel_title, trending_date,
           coalesce(category, 'unk') AS category, likes, comment_count, view_count,
           trending_date::DATE AS trending_day,
           CASE WHEN trending_date >= max(trending_date) OVER () - INTERVAL 21 DAY THEN 'validation'
                WHEN trending_date >= max(trending_date) OVER () - INTERVAL 171 DAY THEN 'train'
           END AS split
    FROM (
        SELECT DISTINCT channel_title, trending_date, category, likes, comment_count, view_count
        FROM named
        WHERE trending_date >= (SELECT max(trending_date) FROM named) - INTERVAL 178 DAY
    )
    WHERE view_count IS NOT NULL
)"""

CLEAN = f"{CATEGORIZED}, {CLEAN_FROM_CATEGORIZED}"
RECENT = f"{CATEGORIZED}, {RECENT_FROM_CATEGORIZED}"

REQUESTS = "requests AS (SELECT DISTINCT * FROM prediction_requests)"

TOTALS = """
    count(*) AS n_rows, sum(view_count)::BIGINT AS views,
    coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(comment_count), 0)::BIGINT AS comments"""

CATEGORY_FEATURES = """category_trending_videos_last_7d, category_avg_n_views_7d,
    category_avg_n_comments_7d, category_view_like_ratio_7d"""
CHANNEL_FEATURES = """channel_trending_videos_last_7d, log_channel_avg_n_views_7d,
    log_channel_avg_n_comments_7d, log_channel_view_like_ratio_7d"""


def calendar_features_sql(date_expr: str) -> str:
    """Return SQL for the three calendar features of a date or timestamp expression."""
    return f"""(isodow({date_expr}) <= 5)::INTEGER AS is_weekday,
        year({date_expr})::INTEGER AS year, month({date_expr})::INTEGER AS month"""


def frame_features(entity: str, days: int = 7, over: str = "") -> str:
    """Return SQL for an entity's four features over clean rows, grouped or windowed by ``over``."""
    n_rows = f"count(view_count) {over}"
    views = f"sum(view_count) {over}"
    likes = f"coalesce(sum(likes) {over}, 0)"
    return f"""
        {n_rows} AS {entity}_trending_videos_last_{days}d,
        {views} / nullif({n_rows}, 0) AS {entity}_avg_n_views_{days}d,
        coalesce(sum(comment_count) {over}, 0) / nullif({n_rows}, 0)
            AS {entity}_avg_n_comments_{days}d,
        CASE WHEN {likes} > 0 THEN {views} / {likes} WHEN {views} > 0 THEN 'Infinity'::DOUBLE END
            AS {entity}_view_like_ratio_{days}d"""


def rolling_features(days: int = 7, gap: int = 0) -> str:
    """Return SQL for per-row category and channel features over windows lagged by ``gap`` days."""
    window_frame = f"""ORDER BY trending_day RANGE BETWEEN INTERVAL {days - 1 + gap} DAY PRECEDING
        AND INTERVAL {gap} DAY PRECEDING"""
    return ",".join(
        frame_features(entity, days, f"OVER (PARTITION BY {key} {window_frame})")
        for entity, key in (("category", "category"), ("channel", "channel_title"))
    )
