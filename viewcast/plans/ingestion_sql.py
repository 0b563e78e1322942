"""DuckDB SQL for the queries that ingest delivered files and raw request bodies."""

_DOCUMENTS = """
items AS (
    SELECT delivery_id, item ->> '$.id' AS id,
           CASE WHEN json_type(item, '$.snippet.title') = 'VARCHAR'
                THEN item ->> '$.snippet.title' END AS category
    FROM (
        SELECT delivery_id,
               unnest(json_extract(try_cast(categories_json AS JSON), '$.items[*]')) AS item
        FROM raw_deliveries
    )
),
dimension AS (
    SELECT delivery_id, try_cast(id AS BIGINT) AS category_id, category
    FROM items
    WINDOW document AS (PARTITION BY delivery_id)
    QUALIFY bool_and(regexp_full_match(coalesce(id, ''), '[0-9]{1,18}')) OVER document
        AND count(category) OVER document > 0
)"""

# Tokenize each CSV into fields with their delimiters, then number records by counting line endings.
_FIELDS = r"""
files AS (
    SELECT delivery_id, facts_csv || chr(10) AS text,
           regexp_extract_all(text, '("(?:[^"]|"")*"|[^",\n]*?)(,|\r?\n)') AS tokens
    FROM raw_deliveries
),
tokens AS (
    SELECT delivery_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY delivery_id ORDER BY place ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
           ) AS line
    FROM (
        SELECT delivery_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM files
    )
),
fields AS (
    SELECT delivery_id, line, row_number() OVER (record ORDER BY place) AS slot,
           CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                ELSE field END AS text
    FROM tokens
    WINDOW record AS (PARTITION BY delivery_id, line)
    QUALIFY field <> '' OR count(*) OVER record > 1
),
headers AS (
    SELECT * FROM fields QUALIFY line = min(line) OVER (PARTITION BY delivery_id)
),
cells AS (
    SELECT f.delivery_id, f.line, h.text AS header,
           CASE WHEN f.text NOT IN (
               '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
               'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) THEN f.text END AS value
    FROM (FROM fields ANTI JOIN headers USING (delivery_id, line)) f
    LEFT JOIN headers h USING (delivery_id, slot)
    QUALIFY f.slot = min(f.slot) OVER (PARTITION BY f.delivery_id, f.line, h.text)
)"""

_VALIDATION_RESULTS = r"""
bad_cells AS (
    SELECT delivery_id FROM cells
    WHERE header IS NULL
       OR header IN ('categoryId', 'likes', 'comment_count', 'view_count')
          AND NOT regexp_full_match(value, '[0-9]{1,18}')
       OR header = 'trending_date' AND value IS NOT NULL AND NOT (
          regexp_full_match(value, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ| \d\d:\d\d:\d\d)?')
          AND value[:4] <> '0000' AND value[12:13] < '24'
          AND try_cast(value AS TIMESTAMP) IS NOT NULL)
),
records AS (
    SELECT delivery_id,
           max(value) FILTER (header = 'video_id') AS video_id,
           max(value) FILTER (header = 'channelTitle') AS channel_title,
           try_cast(max(value) FILTER (header = 'categoryId') AS BIGINT) AS category_id,
           try_cast(max(value) FILTER (header = 'trending_date') AS TIMESTAMP) AS trending_date,
           try_cast(max(value) FILTER (header = 'likes') AS BIGINT) AS likes,
           try_cast(max(value) FILTER (header = 'comment_count') AS BIGINT) AS comment_count,
           try_cast(max(value) FILTER (header = 'view_count') AS BIGINT) AS view_count,
           max(value) FILTER (header = 'description') AS description
    FROM cells GROUP BY delivery_id, line
),
absent AS (
    SELECT delivery_id, string_agg(text, ',' ORDER BY place) AS names
    FROM raw_deliveries,
         unnest(['channelTitle', 'trending_date', 'categoryId', 'likes', 'comment_count',
                 'view_count']) WITH ORDINALITY AS required(text, place)
    WHERE (delivery_id, text) NOT IN (SELECT (delivery_id, text) FROM headers)
    GROUP BY delivery_id
),
judged AS (
    SELECT delivery_id, names,
           CASE WHEN facts_csv IS NULL THEN 'no_facts_file'
                WHEN categories_json IS NULL THEN 'no_categories_file'
                WHEN names IS NOT NULL THEN 'missing_column'
                WHEN array_to_string(tokens, '') <> text OR delivery_id IN (FROM bad_cells)
                    THEN 'bad_record'
                WHEN delivery_id NOT IN (SELECT delivery_id FROM dimension) THEN 'bad_categories'
                ELSE 'ok' END AS status
    FROM raw_deliveries JOIN files USING (delivery_id) LEFT JOIN absent USING (delivery_id)
),
verdicts AS (
    SELECT delivery_id, status,
           CASE WHEN status = 'missing_column' THEN names END AS missing_columns,
           CASE WHEN status = 'ok' THEN coalesce(n, 0) END AS n_records
    FROM judged
    LEFT JOIN (SELECT delivery_id, count(*) AS n FROM records GROUP BY ALL) USING (delivery_id)
),
landed AS (
    FROM records WHERE delivery_id IN (SELECT delivery_id FROM verdicts WHERE status = 'ok')
)"""

LANDED = f"{_DOCUMENTS}, {_FIELDS}, {_VALIDATION_RESULTS}"

PARSED_REQUESTS = """
calls AS (
    SELECT body_id, received_at,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (doc ->> 'channel') IS NULL OR (doc ->> 'category') IS NULL
                    THEN 'missing_field'
                WHEN json_type(doc, 'channel') IN ('ARRAY', 'OBJECT')
                  OR json_type(doc, 'category') IN ('ARRAY', 'OBJECT') THEN 'wrong_type'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN doc ->> 'channel' END AS channel,
           CASE WHEN status = 'ok' THEN doc ->> 'category' END AS category
    FROM (SELECT DISTINCT body_id, received_at, try_cast(body AS JSON) AS doc FROM request_bodies)
)"""

LAND_DELIVERIES = f"WITH {LANDED} FROM landed"

VALIDATE_DELIVERIES = f"WITH {LANDED} FROM verdicts"

CATEGORY_DIMENSION = f"WITH {_DOCUMENTS} FROM dimension"

LOAD_WINDOW = f"""
WITH {LANDED}
SELECT delivery_id, channel_title, trending_date, category, likes, comment_count, view_count
FROM landed JOIN dimension USING (delivery_id, category_id)
QUALIFY trending_date >= max(trending_date) OVER () - INTERVAL 178 DAY
"""

MERGE_DELIVERIES = f"""
WITH {LANDED},
versions AS (
    SELECT *, arrived_at AS version_at FROM trending_videos
    UNION ALL BY NAME
    SELECT landed.*, fetched_at AS version_at FROM landed JOIN raw_deliveries USING (delivery_id)
)
SELECT video_id, trending_date, channel_title, category_id, likes, comment_count, view_count,
       delivery_id, version_at
FROM versions
WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY video_id, trending_date
    ORDER BY version_at DESC, delivery_id DESC NULLS LAST, view_count DESC NULLS LAST,
             likes DESC NULLS LAST, comment_count DESC NULLS LAST, category_id DESC NULLS LAST,
             channel_title DESC NULLS LAST
)
"""

VALIDATE_REQUESTS = (
    f"WITH {PARSED_REQUESTS} SELECT body_id, status, channel, category FROM calls"
)
