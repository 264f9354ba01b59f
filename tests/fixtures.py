"""Small hand-made tables written as a data folder for tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

ARROW_SCHEMAS = {
    "artist_plays": pa.schema([("user_id", pa.int64()), ("artist_id", pa.int64()), ("play_count", pa.int64())]),
    "artist_catalog": pa.schema([("artist_id", pa.int64()), ("artist_name", pa.string())]),
    "artist_aliases": pa.schema([("bad_id", pa.int64()), ("good_id", pa.int64())]),
    "play_dump_lines": pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]),
    "artist_dump_lines": pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]),
    "alias_dump_lines": pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]),
    "recommendation_requests": pa.schema([("user_id", pa.int64())]),
    "submissions": pa.schema(
        [
            ("submission_id", pa.int64()),
            ("user_id", pa.int64()),
            ("artist_id", pa.int64()),
            ("artist_name", pa.string()),
            ("track_title", pa.string()),
            ("played_at", pa.timestamp("us", tz="UTC")),
            ("received_at", pa.timestamp("us", tz="UTC")),
            ("client", pa.string()),
        ]
    ),
}


def write_table(folder: str, name: str, rows: list, file_name: str | None = None) -> str:
    schema = ARROW_SCHEMAS[name]
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, file_name or f"{name}.parquet")
    pq.write_table(table, path)
    return path


def write_folder(folder: str, tables: dict) -> str:
    for name in ARROW_SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return folder
