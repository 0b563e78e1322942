"""DuckDB SQL for the training pipeline outputs that can be computed without fitting a model."""

from viewcast.plans.feature_store_sql import SNAPSHOT_FROM_CATEGORIZED
from viewcast.plans.ingestion_sql import LANDED

WEEKLY_RUN = f"""
WITH {LANDED},
named AS (
    SELECT *, trending_date AS arrived_at
    FROM landed JOIN dimension USING (delivery_id, category_id)
),
{SNAPSHOT_FROM_CATEGORIZED}
SELECT 'landed' AS output_name, 1 AS stage, count(*) AS n_rows, NULL::DOUBLE AS label_mean
FROM landed
UNION ALL SELECT split, 2, count(*), avg(log_view_count) FROM training GROUP BY split
UNION ALL SELECT 'channel_features', 3, count(*), NULL FROM channel_table
UNION ALL SELECT 'category_features', 3, count(DISTINCT category), NULL FROM category_table
UNION ALL SELECT 'channel_store', 3, count(*), NULL
FROM (SELECT channel_title FROM channel_table UNION SELECT channel_title FROM channel_store)
UNION ALL SELECT 'category_store', 3, count(*), NULL
FROM (SELECT category FROM category_table UNION SELECT category FROM category_store)
UNION ALL SELECT 'production_model', 4, count(*), avg(log_view_count) FROM training
"""
