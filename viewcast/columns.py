"""Column names and constants shared by all jobs."""

# Placeholder for a missing channel or category, and the key of a feature store's fallback record.
UNKNOWN = "unk"

# Status of a delivery or request that passed validation.
OK = "ok"

LABEL = "log_view_count"

TRAIN = "train"
VALIDATION = "validation"
SPLITS = (TRAIN, VALIDATION)

# Maps each feature entity type to its key column.
ENTITY_KEYS = {"category": "category", "channel": "channel_title"}
ENTITIES = tuple(ENTITY_KEYS)

COUNTERS = ("likes", "comment_count", "view_count")
FACT_COLUMNS = ("channel_title", "trending_date", "category", *COUNTERS)

# The date part of ``trending_date``. Stored facts may include it to enable data skipping.
DAY = "trending_day"

CALENDAR_FEATURES = ("is_weekday", "year", "month")

# Columns derivable from a request, so they can be one-hot encoded in both training and serving.
CATEGORICAL_COLUMNS = (*ENTITY_KEYS.values(), *CALENDAR_FEATURES)

# Sums over a rolling window of days, and the features derived from them.
TOTALS = ("n_rows", "views", "likes", "comments")
WINDOW_METRICS = (
    "trending_videos_last",
    "avg_n_views",
    "avg_n_comments",
    "view_like_ratio",
)


def window_feature_names(entity: str, days: int) -> list[str]:
    """Return an entity's four rolling-window feature names, such as ``channel_avg_n_views_7d``."""
    return [f"{entity}_{metric}_{days}d" for metric in WINDOW_METRICS]


def one_hot_name(column: str, value: str) -> str:
    """Build a one-hot column name from the value up to its first underscore, without spaces."""
    return f"{column}_" + value.partition("_")[0].replace(" ", "")
