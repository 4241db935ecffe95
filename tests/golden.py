"""A small hand-worked fixture: raw JSON song files and log lines.

All rows are made up for the tests.  Each event line pins one rule:
two plays in one second collapse; a play can match two song ids; a
non-play event sets the user's latest level; ``.999`` truncates; an
anonymous event reaches only the time dimension; title matching is
case-sensitive and a near-equal duration does not match.
"""

from __future__ import annotations

import json
import os

SONG_LINES = [
    '{"num_songs":1,"song_id":"SO1","title":"Tide","duration":200.5,"year":2001,"artist_id":"AR1","artist_name":"Vela","artist_location":"Oslo","artist_latitude":59.9,"artist_longitude":10.7}',
    '{"num_songs":1,"song_id":"SO2","title":"Tide","duration":180.25,"year":0,"artist_id":"AR2","artist_name":"Orin","artist_location":null}',
    '{"num_songs":1,"song_id":"SO2","title":"Tide","duration":180.25,"year":0,"artist_id":"AR2","artist_name":"Orin","artist_location":null}',
    '{"num_songs":1,"song_id":"SO3","title":"Moss","duration":99.0,"year":2005,"artist_id":"AR1","artist_name":"Vela Trio","artist_location":"Oslo","artist_latitude":59.9,"artist_longitude":10.7}',
    '{"num_songs":1,"song_id":"SO4","title":"Moss","duration":99.0,"year":2006,"artist_id":"AR1","artist_name":"Vela Trio","artist_location":"Oslo","artist_latitude":59.9,"artist_longitude":10.7,"extra":true}',
]

EVENT_LINES = [
    '{"ts":1541289600100,"userId":"1","firstName":"Ari","lastName":"Aas","level":"free","page":"NextSong","song":"Tide","artist":"Vela","length":200.5,"sessionId":10,"itemInSession":0,"location":"Oslo","userAgent":"ua","registration":1540919166796.0}',
    '{"ts":1541289600900,"userId":"1","firstName":"Ari","lastName":"Aas","level":"free","page":"NextSong","song":"Tide","artist":"Vela","length":200.5,"sessionId":10,"itemInSession":1,"location":"Oslo","userAgent":"ua"}',
    '{"ts":1541289660000,"userId":"1","firstName":"Ari","lastName":"Aas","level":"free","page":"NextSong","song":"Moss","artist":"Vela Trio","length":99.0,"sessionId":10,"location":"Oslo","userAgent":"ua"}',
    '{"ts":1541289720000,"userId":"1","firstName":"Ari","lastName":"Aas","level":"paid","page":"Home","sessionId":10,"location":"Oslo","userAgent":"ua"}',
    '{"ts":1546300799999,"userId":2,"firstName":"Bo","lastName":"Berg","level":"free","page":"NextSong","song":"Tide","artist":"Orin","length":180.25,"sessionId":20,"userAgent":"ua"}',
    '{"ts":1546300799999,"userId":2,"firstName":"Bo","lastName":"Berg","level":"paid","page":"NextSong","song":"Tide","artist":"Vela","length":200.500001,"sessionId":20,"userAgent":"ua"}',
    '{"ts":1609459200000,"userId":"","level":"free","page":"Home","sessionId":30}',
    '{"ts":1541289780000,"userId":"3","firstName":"Cy","lastName":"Dahl","level":"free","page":"NextSong","song":"tide","artist":"Vela","length":200.5,"sessionId":40,"location":"Lima","userAgent":"ua"}',
]

# Staged event column -> camelCase JSON key, in staged column order.
EVENT_KEYS = [
    ("artist", "artist"), ("auth", "auth"), ("firstname", "firstName"), ("gender", "gender"),
    ("iteminsession", "itemInSession"), ("lastname", "lastName"), ("length", "length"),
    ("level", "level"), ("location", "location"), ("method", "method"), ("page", "page"),
    ("registration", "registration"), ("sessionid", "sessionId"), ("song", "song"),
    ("status", "status"), ("ts", "ts"), ("useragent", "userAgent"), ("userid", "userId"),
]


def event_paths_rows():
    return [(i + 1, col, f"$['{key}']") for i, (col, key) in enumerate(EVENT_KEYS)]


def write_tree(root: str, songs=SONG_LINES, events=EVENT_LINES) -> tuple[str, str]:
    """Write one file per song in nested folders and one daily log file."""
    song_root = os.path.join(root, "song_data")
    for i, line in enumerate(songs):
        folder = os.path.join(song_root, "A", chr(ord("A") + i % 3))
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"TR{i:04d}.json"), "w", encoding="utf-8") as f:
            f.write(line + "\n")
    log_root = os.path.join(root, "log_data", "2018", "11")
    os.makedirs(log_root, exist_ok=True)
    with open(os.path.join(log_root, "2018-11-04-events.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(events) + "\n")
    return os.path.join(root, "log_data"), song_root


def edited_event(index: int, **changes) -> list[str]:
    """The event lines with one line's keys changed (``None`` removes a key)."""
    lines = list(EVENT_LINES)
    obj = json.loads(lines[index])
    for k, v in changes.items():
        if v is None:
            obj.pop(k, None)
        else:
            obj[k] = v
    lines[index] = json.dumps(obj)
    return lines
