"""Generate edge-case archives that still satisfy the tables' data contracts.

All data is synthetic, including the deliberately malformed landing lines.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clippulse.sources.archive import AS_OF, table_path

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_POST = {
    **dict.fromkeys(("post_id", "video_id", "author_id", "text", "lang"), pa.string()),
    "ts": pa.int64(),
}
_SCHEMAS = {
    "posts": {**_POST, "landed_at": _TIMESTAMP_TYPE},
    "landing_lines": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line": pa.string(),
        "landed_at": _TIMESTAMP_TYPE,
    },
    "bronze_posts": {**_POST, "ingest_date": pa.date32(), "source": pa.string()},
    "window_metrics": {
        "video_id": pa.string(),
        "time_window": pa.struct({"start": _TIMESTAMP_TYPE, "end": _TIMESTAMP_TYPE}),
        "post_count": pa.int64(),
        "uniq_users_est": pa.int64(),
    },
    "video_features": {
        "video_id": pa.string(),
        "engagement_24h": pa.int64(),
        "uniq_authors_est": pa.int64(),
        "label": pa.int32(),
    },
    "prediction_log": {
        "video_id": pa.string(),
        "score": pa.float64(),
        "event_time": _TIMESTAMP_TYPE,
    },
    "model_results": {
        "result_id": pa.int64(),
        "run_id": pa.int64(),
        "name": pa.string(),
        "aucpr": pa.float64(),
        "latency_ms": pa.float64(),
        "feat_count": pa.int32(),
    },
    "lookup_requests": {
        "lookup_id": pa.int64(),
        "query_text": pa.string(),
        "asked_at": _TIMESTAMP_TYPE,
    },
}

_LONG_ID = "clips/2025/march/KKKK-KKKK-" + "ab" * 12
_EDGE_CASE_VIDEO_IDS = [
    None,
    "",
    " ",
    "007",
    "7",
    "K",
    "k",
    "a/b=c%",
    "v?*",
    "\uffee",
    "\U0001f602",
]
_VIDEO_IDS = [*_EDGE_CASE_VIDEO_IDS, _LONG_ID, "hot", *(f"vK{n}" for n in range(12))]
_TEXTS = [None, "", "zumra", "Zumra", '"zumraki"\\', "a\nb\r ", "\xe9 é \U0001f602"]
_NAN = float("nan")


def _at(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, tzinfo=timezone.utc)


# Every time boundary used by a plan. Daylight saving time starts on March 9 in many time zones.
_BOUNDARY_TIMES = [
    _at(1),
    _at(9, 6),
    *map(_at, (10, 13, 15, 16, 18)),
    _at(18, 12),
    _at(19, 12),
    AS_OF,
]
_INGEST_DATES = [date(2025, 3, day) for day in (1, 4, 5, 12, 13, 20, 21)]
_ENGAGEMENTS = [-1, -2, 0, 12, 12, 333, 334, 1000]
_FRAGMENTS = [
    "K",
    "KK",
    "ab",
    "%",
    ".*",
    "old1",
    "ab" * 9,
    _LONG_ID[3:30],
    _LONG_ID + "x",
]


def write_edge_case_archive(output_dir: Path, seed: int = 0) -> str:
    """Write an archive with many ties, skewed keys, nulls, and times at and near every boundary."""
    choice = random.Random(seed).choice

    def skewed_choice(hot_key, other_keys):
        return choice([hot_key, choice(other_keys), choice(other_keys)])

    def sample_boundary_time() -> datetime:
        return choice(_BOUNDARY_TIMES) + choice(
            [-60, -1e-6, 0, 0, 1e-6, 60]
        ) * timedelta(seconds=1)

    def make_post(landed_at: datetime) -> tuple:
        lag_ms = choice(
            [0, 1, 999, 1000, 300_000, 599_000, 600_000, 660_000, 3_600_000, -600_000]
        )
        event_ms = int(landed_at.timestamp()) * 1000 - lag_ms
        return (
            skewed_choice("stuck", [None, "", "P1", *(f"p{n}" for n in range(150))]),
            skewed_choice("hot", _VIDEO_IDS),
            skewed_choice("bot", [None, "", *(f"u{n}" for n in range(9))]),
            choice(_TEXTS),
            choice(["en"] * 12 + [None, "", "EN", "en "]),
            choice(
                [event_ms] * 30
                + [None, None, 0, 1500, -1500, -86_400_000 * 400, event_ms // 1000]
            ),
        )

    def make_json_line(landed_at: datetime) -> str:
        record = dict(zip(_POST, make_post(landed_at), strict=True))
        invalid_fields = [
            {"ts": "12"},
            {"ts": 1.5},
            {"author_id": 7},
            {"post_id": True},
            {"Lang": []},
        ]
        record |= choice([{}] * 12 + invalid_fields + [{"device": {"lang": "ko"}}])
        return json.dumps(record, ensure_ascii=choice([True, False]))

    def make_window() -> dict:
        end = choice(_BOUNDARY_TIMES) + timedelta(
            minutes=choice([-60, -5, 0, 0, 5, 60])
        )
        return {"start": end - timedelta(hours=1), "end": end}

    malformed_lines = [
        "",
        " \t",
        "503",
        "null",
        '{"post_id": "cut',
        "[]",
        '[{"post_id": "p1"}]',
        "{} {}",
    ]
    files = [(file_id, sample_boundary_time()) for file_id in range(12)]
    tables = {
        "posts": [
            (*make_post(landed_at), landed_at)
            for landed_at in (sample_boundary_time() for _ in range(900))
        ],
        "landing_lines": [
            (
                file_id,
                n,
                (
                    choice(malformed_lines)
                    if file_id % 3 == 0 and n % 4 == 0
                    else make_json_line(landed_at)
                ),
                landed_at,
            )
            for file_id, landed_at in files
            for n in range(30, 0, -1)
        ],
        "bronze_posts": [
            (
                *make_post(sample_boundary_time()),
                choice(_INGEST_DATES),
                choice(["", "007", "a/b"]),
            )
            for _ in range(200)
        ],
        "window_metrics": [
            (
                skewed_choice("hot", _VIDEO_IDS),
                make_window(),
                choice([-3, 0, 1, 2, 2, 900]),
                choice([None, 0, 5]),
            )
            for _ in range(500)
        ],
        "video_features": [
            (
                video_id,
                choice(_ENGAGEMENTS),
                choice([None, 0, 10, 20]),
                choice([0, 0, 1, 2]),
            )
            for video_id in [*_VIDEO_IDS[:-3], *(f"old{n}" for n in range(227))]
        ]
        + [("huge", 2**62, 1, 1)],
        "prediction_log": [
            (
                skewed_choice("hot", _VIDEO_IDS),
                choice([None, _NAN, 0.0, 0.25, 0.5, 1.0]),
                choice(_BOUNDARY_TIMES[3:]),
            )
            for _ in range(250)
        ],
        "model_results": [
            (
                result_id,
                skewed_choice(1, range(20)),
                choice(["lr", ""]),
                choice([None, _NAN, *(n / 100 for n in range(55, 62))]),
                choice([None, _NAN, *map(float, range(9))]),
                choice([1, 2, 3, 100]),
            )
            for result_id in range(200)
        ],
        "lookup_requests": [
            (lookup_id, text, sample_boundary_time())
            for lookup_id, text in enumerate(_VIDEO_IDS + _FRAGMENTS)
        ],
    }
    return _write_tables(output_dir, tables)


def write_empty_archive(output_dir: Path) -> str:
    """Write an archive in which every table has its schema but no rows."""
    return _write_tables(output_dir, dict.fromkeys(_SCHEMAS, []))


def _write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = pa.schema(_SCHEMAS[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)
