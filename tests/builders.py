"""Test data builders for table rows, feed records and responses. All data is synthetic."""

import datetime
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from seasonlake.schemas import FEEDS, LEGACY_MATCHES, STORED_TABLES

TABLES = {
    table.name: table
    for table in (*STORED_TABLES, LEGACY_MATCHES, *(feed.landing for feed in FEEDS))
}

FIRST_FETCH = datetime.datetime(2026, 4, 6, tzinfo=datetime.UTC)


def write_export(folder: Path, **tables) -> str:
    """Write each named table's row dicts to a single Parquet file and return the directory path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        table = TABLES[name]
        arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
        pq.write_table(arrow_table, folder / f"{table.stored_as}.parquet")
    return str(folder)


def write_mirror(folder: Path, payloads: dict) -> str:
    """Write each response payload as JSON at its relative path and return the directory's file URI."""
    for path, payload in payloads.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(json.dumps(payload))
    return folder.as_uri()


def read_export(root: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{root}/{TABLES[table_name].stored_as}.parquet").to_pylist()


def roster(entries):
    """Convert integer entries to team keys, leaving other values unchanged."""
    return entries and [
        f"team{entry}" if isinstance(entry, int) else entry for entry in entries
    ]


def match(
    key: str, red=(1,), blue=(2,), red_score=10, blue_score=5, time=None, **other
) -> dict:
    """Build a match row, parsing its season, event, level and number from a key such as ``2026a_qm3``."""
    event_key, suffix = key.split("_")
    level = suffix.rstrip("0123456789")
    return {
        "key": key,
        "event_key": event_key,
        "year": int(key[:4]),
        "comp_level": level,
        "match_number": int(suffix.removeprefix(level)),
        "red_teams": roster(red),
        "blue_teams": roster(blue),
        "red_score": red_score,
        "blue_score": blue_score,
        "time": time,
        **other,
    }


def breakdown(key: str, document, **other) -> dict:
    text = json.dumps(document) if isinstance(document, dict) else document
    return {"key": key, "year": int(key[:4]), "score_breakdown": text, **other}


def hub_side(total, *points) -> dict:
    """Build one side of a score breakdown from its total and its hub points in order of play."""
    field_names = [
        "autoPoints",
        "transitionPoints",
        *(f"shift{shift}Points" for shift in (1, 2, 3, 4)),
    ]
    return {"totalPoints": total, "hubScore": dict(zip(field_names, points))}


def event(key: str, name="Some Meet", event_type=0, **other) -> dict:
    """Build an event row, also usable as an event feed record."""
    return {
        "key": key,
        "name": name,
        "event_code": key[4:],
        "event_type": event_type,
        "year": int(key[:4]),
        **other,
    }


def team(team_number: int, **other) -> dict:
    """Build a team row, also usable as a team feed record."""
    return {"key": f"team{team_number}", "team_number": team_number, **other}


def award(
    event_key: str, award_type=0, name="Some Award", team_key="team1", **other
) -> dict:
    year = int(event_key[:4])
    return {
        "event_key": event_key,
        "year": year,
        "award_type": award_type,
        "name": name,
        "team_key": team_key,
        **other,
    }


def match_record(stored: dict, **other) -> dict:
    """Convert a stored match row to the equivalent feed record."""
    alliances = {
        colour: {
            "team_keys": stored[f"{colour}_teams"],
            "score": stored[f"{colour}_score"],
        }
        for colour in ("red", "blue")
    }
    scalar_fields = {
        name: stored[name]
        for name in ("key", "event_key", "comp_level", "match_number", "time")
    }
    return {**scalar_fields, "alliances": alliances, **other}


def award_record(award_type, name, *team_keys) -> dict:
    return {
        "award_type": award_type,
        "name": name,
        "recipient_list": [{"team_key": key} for key in team_keys],
    }


def response(
    fetch_id: int, body, *, year=2026, event_key=None, page=0, minute=0
) -> dict:
    """Build a landing table row for any feed. A list body is serialized as JSON; others are left unchanged."""
    return {
        "fetch_id": fetch_id,
        "year": year,
        "event_key": event_key or f"{year}a",
        "page": page,
        "fetched_at": FIRST_FETCH + datetime.timedelta(minutes=minute),
        "body": json.dumps(body) if isinstance(body, list) else body,
    }
