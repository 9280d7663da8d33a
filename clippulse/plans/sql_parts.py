"""SQL fragments shared across plans. Output timestamps are timezone-naive UTC."""

# The first English-language record per non-null `post_id`, with event time in epoch seconds.
DEDUPLICATED_POSTS = """
    SELECT *, ts // 1000 AS second FROM posts
    WHERE post_id IS NOT NULL AND lang = 'en'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY landed_at, ts, video_id, author_id) = 1
"""

# The same filtering and deduplication, applied to bronze posts.
DEDUPLICATED_BRONZE_POSTS = """
    SELECT *, ts // 1000 AS second FROM bronze_posts
    WHERE post_id IS NOT NULL AND lang = 'en'
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY ingest_date, ts, video_id, author_id) = 1
"""

# Exact sliding-window metrics of a relation `counted` with `video_id`, `author_id` and `second`.
SLIDING_METRICS = """
    SELECT make_timestamp(start * 1000000) AS window_start,
           make_timestamp((start + 3600) * 1000000) AS window_end,
           video_id, count(*) AS post_count, count(DISTINCT author_id) AS authors
    FROM (SELECT *, (floor(second / 300)::BIGINT - unnest(range(12))) * 300 AS start
          FROM counted WHERE second IS NOT NULL)
    GROUP BY start, video_id
"""

# Assigns each post to one of the three replay deliveries.
DELIVERY_NUMBER = """
    CASE WHEN landed_at < TIMESTAMPTZ '2025-03-10 00:00:00+00' THEN 1
         WHEN landed_at < TIMESTAMPTZ '2025-03-16 00:00:00+00' THEN 2
         ELSE 3 END
"""

# English posts with a `post_id`, plus their delivery and the watermark from earlier deliveries.
DELIVERED_POSTS = f"""
    SELECT *, max(second) OVER (
                  ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) - 600 AS watermark
    FROM (SELECT *, ts // 1000 AS second, {DELIVERY_NUMBER} AS delivery
          FROM posts WHERE post_id IS NOT NULL AND lang = 'en')
"""

# Landing lines with a `record` column: the line if it is a JSON object, otherwise null.
LINE_RECORDS = """
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END
              AS record
    FROM landing_lines
"""

# Non-blank landing lines parsed into post columns.
LINE_POSTS = rf"""
    SELECT record ->> 'post_id' AS post_id, record ->> 'video_id' AS video_id,
           record ->> 'author_id' AS author_id, record ->> 'text' AS text,
           record ->> 'lang' AS lang,
           CASE WHEN json_type(record, 'ts') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> 'ts' AS BIGINT) END AS ts,
           landed_at, file_id, line_no
    FROM ({LINE_RECORDS}) WHERE regexp_matches(line, '\S')
"""

# Silver metrics with the window struct flattened into start and end columns.
WINDOWS = """
    SELECT make_timestamp(epoch_us(time_window.start)) AS window_start,
           make_timestamp(epoch_us(time_window."end")) AS window_end,
           video_id, post_count, uniq_users_est
    FROM window_metrics
"""

# The prediction log with timezone-naive run timestamps.
PREDICTIONS = """
    SELECT video_id, score, make_timestamp(epoch_us(event_time)) AS event_time FROM prediction_log
"""

# Model results, excluding rows with a null or NaN AUCPR or latency.
MEASURED_RESULTS = "FROM model_results WHERE NOT isnan(aucpr) AND NOT isnan(latency_ms)"
