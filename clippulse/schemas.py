"""Schema definitions, as DDL strings."""

POST_TEXT_FIELDS = ("post_id", "video_id", "author_id", "text", "lang")
POST_FIELDS = (*POST_TEXT_FIELDS, "ts")

POST = "post_id string, video_id string, author_id string, text string, lang string, ts bigint"
LANDED_POST = f"{POST}, landed_at timestamp"
LANDING_LINE = "file_id bigint, line_no bigint, line string, landed_at timestamp"
BRONZE = f"{POST}, ingest_date date, source string"
SILVER = (
    "video_id string, time_window struct<start: timestamp, end: timestamp>, "
    "post_count bigint, uniq_users_est bigint"
)
FEATURES = "video_id string, engagement_24h bigint, uniq_authors_est bigint, label int"
PREDICTION = "video_id string, score double, event_time timestamp"
MODEL_RESULT = "result_id bigint, run_id bigint, name string, aucpr double, latency_ms double, feat_count int"
LOOKUP_REQUEST = "lookup_id bigint, query_text string, asked_at timestamp"
