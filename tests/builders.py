"""Small landing tables built inside tests. Every value here is made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json

from tidewater.sources.landing import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[name])


def track(song_id, name="Song", duration_ms=203500, popularity=37, markets=("NO", "PT"), total_tracks=7, artists=None):
    artists = artists if artists is not None else [("a1", "The Lanterns")]
    return (
        song_id,
        name,
        duration_ms,
        popularity,
        False,
        artists,
        ("Harbour Songs", "2017-06-09", list(markets), "album", total_tracks),
    )


def screen_report(report_id, received_at, **body):
    return (report_id, ts(received_at), json.dumps(body))


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def multipart(csv: str, newline: str = "\n") -> str:
    lines = [
        "--Boundary-123",
        'Content-Disposition: form-data; name="file"; filename="export.csv"',
        "Content-Type: text/csv",
        "",
        *csv.split("\n"),
        "--Boundary-123--",
        "",
    ]
    return newline.join(lines)


def feature(lng, lat, **props):
    return {"type": "Feature", "geometry": {"type": "Point", "coordinates": [lng, lat]}, "properties": props}
