"""Generate a small lake of edge-case data that still conforms to the table schemas.

All data is synthetic, including the deliberately corrupted JSON. It is also skewed: one event, one team and
the duplicates of one match each account for a large share of the rows.
"""

import json
import random

from tests.builders import (
    award,
    breakdown,
    event,
    hub_side,
    match,
    match_record,
    response,
    team,
)

INT_MAX = 2**31 - 1

# The last two sort differently by code point than in UTF-16.
EDGE_CASE_TEAMS = [
    None,
    "",
    "team7B",
    "team70",
    "Team7",
    "\uff5eteam",
    "\U0001f916team",
]
EDGE_CASE_NUMBERS = [
    None,
    "7",
    "-3",
    "n/a",
    "",
    1.5,
    True,
    INT_MAX,
    INT_MAX + 1,
    [1],
    {"a": 1},
]
EDGE_CASE_VALUES = [None, 7, 1.5, "7", "", True, [], {}, ["a", 1], {"a": 1}, 2**63]
MALFORMED_BODIES = [
    None,
    "",
    "[",
    '[{"key": 1',
    '{"Error": 1}',
    "<html>",
    "[] x",
    "['a']",
    "[NaN]",
    "[1,]",
]
MALFORMED_DOCUMENTS = [
    None,
    "",
    "{}",
    "[1]",
    '{"red": {"totalPoints": 5}',
    '{"red": {"totalPoints": 5}} x',
    "7",
]
TEXTS = [
    None,
    "",
    "_",
    "Alpha",
    "alpha",
    "Alpha ",
    '\u00c6r\u00f8\'s "Cup"\n',
    "\U0001f916",
]
DATES = [
    None,
    "2026-03-04",
    "2026-03-09",
    "2026-03-15",
    "2027-01-01",
    "2026-02-30",
    "2026-3-4",
    "2026-03-04 x",
]

EVENT_KEYS = [
    "2026hot",
    *(
        f"{year}{code}"
        for year in (2004, 2012, 2014, 2024, 2025, 2026)
        for code in "abcd"
    ),
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    matches = [_random_match(rng, index) for index in range(420)]
    breakdowns = [_random_breakdown(rng, row["key"]) for row in matches[:400]] + [
        breakdown("2026z_qm1", None)
    ]
    hot_match = match("2024a_qm0", (7, 8, 9), (1, 2, 3), 150, 120, time=5)
    hot_breakdown = breakdown(hot_match["key"], {"red": {"autoPoints": "12"}})
    return {
        "matches": _with_duplicates(rng, matches) + [hot_match] * 200,
        "score_breakdowns": _with_duplicates(rng, breakdowns) + [hot_breakdown] * 200,
        "legacy_matches": [
            {**row, "score_breakdown": rng.choice(MALFORMED_DOCUMENTS)}
            for row in matches[:40] * 2
        ],
        "events": [_random_event(rng, key) for key in EVENT_KEYS[:-1]],
        "teams": [_random_team(rng, team_number) for team_number in range(2, 34)],
        "awards": _with_duplicates(rng, [_random_award(rng) for _ in range(200)]),
        "award_types": [
            {"award_type": code, "name": name}
            for code, name in enumerate(["LODESTAR", None, "X", "X"])
        ],
        "feed_events": _random_feed(rng, _random_event_record, pages=range(3)),
        "feed_matches": _random_feed(
            rng,
            lambda rng: _random_match_record(rng, rng.choice(matches)),
            pages=range(2),
        ),
        "feed_awards": _random_feed(rng, _random_award_record, pages=range(2)),
        "feed_teams": _random_feed(rng, _random_team_record, pages=range(-2, 25)),
    }


def _maybe_edge_case(rng: random.Random, default, edge_cases: list, probability=0.15):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    combined = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(combined)
    return combined


def _random_roster(rng: random.Random):
    entries = [
        _maybe_edge_case(rng, rng.choice([7, rng.randrange(30)]), EDGE_CASE_TEAMS, 0.08)
        for _ in range(rng.randint(2, 5))
    ]
    return _maybe_edge_case(rng, entries, [None, [], [None]], 0.1)


def _random_match(rng: random.Random, index: int) -> dict:
    event_key = rng.choice(EVENT_KEYS + ["2026hot"] * 12)
    key = (
        f"{event_key}_{_maybe_edge_case(rng, 'qm', ['f', 'sf', 'QM'], 0.3)}{index + 1}"
    )
    scores = [
        _maybe_edge_case(rng, rng.randrange(1, 12) * 25, [None, -1, 0, 1, INT_MAX])
        for _ in "rb"
    ]
    time = _maybe_edge_case(
        rng,
        900 * rng.randrange(1, 40) + rng.choice([0, 0, 1]),
        [None, 0, -5, 2**40],
        0.25,
    )
    year = _maybe_edge_case(rng, int(event_key[:4]), [2025, 2026, 2027], 0.05)
    return match(
        key,
        _random_roster(rng),
        _random_roster(rng),
        *scores,
        time,
        year=year,
        match_number=rng.randrange(5),
    )


def _random_document(rng: random.Random) -> dict:
    def random_points(limit: int):
        return _maybe_edge_case(rng, rng.randrange(limit), EDGE_CASE_NUMBERS, 0.05)

    def random_side():
        extra_fields = {
            "autoPoints": random_points(30),
            "total_points": random_points(300),
            "lanes": [[1, "a"], {"b": None}, []],
        }
        return _maybe_edge_case(
            rng,
            {
                **hub_side(random_points(300), *(random_points(40) for _ in range(6))),
                **extra_fields,
            },
            EDGE_CASE_VALUES,
            0.05,
        )

    return {"red": random_side(), "blue": random_side(), "Red": {"totalPoints": 1}}


def _random_breakdown(rng: random.Random, key: str) -> dict:
    return breakdown(
        key,
        _maybe_edge_case(rng, _random_document(rng), MALFORMED_DOCUMENTS),
        year=_maybe_edge_case(rng, int(key[:4]), [2026]),
    )


def _random_event(rng: random.Random, key: str) -> dict:
    if key == "2026hot":
        return event(
            key,
            "Alpha",
            1,
            start_date="2026-03-04",
            district="North",
            state_prov="Orrow",
        )
    return event(
        key,
        rng.choice(TEXTS),
        _maybe_edge_case(rng, rng.randrange(6), [None, -1, 6, 99], 0.3),
        city=rng.choice(TEXTS),
        state_prov=rng.choice([None, "Orrow", "Tarn"]),
        start_date=rng.choice(DATES),
        district=rng.choice([None, "North", "north"]),
    )


def _random_team(rng: random.Random, team_number: int) -> dict:
    return team(
        team_number,
        nickname=rng.choice(TEXTS),
        city=rng.choice([None, "Brindlemoor", "brindlemoor", "Brindlemoor "]),
        state_prov=rng.choice([None, "Orrow", "Orrow", "Tarn"]),
        rookie_year=rng.choice([None, 1990, 2024, 2026, 2030]),
    )


def _random_award(rng: random.Random) -> dict:
    raw_team_keys = [
        None,
        "",
        " ",
        "7",
        " 7\t",
        "TEAM7",
        "\ufeffteam7\u00a0",
        "team7",
        "team7",
        "te am",
    ]
    team_key = _maybe_edge_case(rng, f"team{rng.randrange(30)}", raw_team_keys, 0.4)
    name = rng.choice([None, "Jury's Pick", "Jury's Pick", "jury's pick", "Other"])
    return award(
        rng.choice(EVENT_KEYS), rng.choice([0, 1, 2, 3, 2**40]), name, team_key
    )


def _corrupt_value(rng: random.Random, value, probability=0.04):
    """Recursively corrupt a value by randomly dropping fields or substituting values of other types."""
    if isinstance(value, dict):
        value = {
            name: _corrupt_value(rng, child)
            for name, child in value.items()
            if rng.random() > probability
        }
    elif isinstance(value, list):
        value = [_corrupt_value(rng, element) for element in value]
    return _maybe_edge_case(rng, value, EDGE_CASE_VALUES, probability)


def _random_feed_text(rng: random.Random):
    return rng.choice([*TEXTS, "cut \ud83e", "\udd16\ud83e", "not an escape: \\ud83e"])


def _random_event_record(rng: random.Random) -> dict:
    record = _random_event(rng, rng.choice(EVENT_KEYS))
    return {
        **record,
        "name": _random_feed_text(rng),
        "district": {"display_name": _random_feed_text(rng)},
    }


def _random_match_record(rng: random.Random, stored: dict) -> dict:
    rescored = {
        **stored,
        "red_score": _maybe_edge_case(rng, stored["red_score"], [None, 3], 0.4),
    }
    return match_record(
        rescored,
        score_breakdown=_maybe_edge_case(
            rng, _random_document(rng), [None, {}, [], [1], "", "n/a"]
        ),
    )


def _random_award_record(rng: random.Random) -> dict:
    recipients = [
        {"team_key": f" {rng.randrange(9)}", "awardee": _random_feed_text(rng)}
        for _ in range(rng.randrange(3))
    ]
    return {
        "award_type": rng.randrange(9),
        "name": _random_feed_text(rng),
        "recipient_list": recipients,
        "event_key": "x",
    }


def _random_team_record(rng: random.Random) -> dict:
    return {**_random_team(rng, rng.randrange(50)), "nickname": _random_feed_text(rng)}


def _random_feed(rng: random.Random, make_record, pages: range) -> list[dict]:
    responses = []
    for fetch_id in range(-3, 67):
        records = [
            _corrupt_value(rng, make_record(rng)) for _ in range(rng.randrange(9))
        ]
        body = _maybe_edge_case(
            rng,
            json.dumps(records, indent=rng.choice([None, 2])),
            MALFORMED_BODIES,
            0.3,
        )
        event_key = rng.choice(EVENT_KEYS[9:])
        request = {
            "year": int(event_key[:4]),
            "event_key": event_key,
            "page": rng.choice(pages),
        }
        responses.append(
            response(fetch_id, body, **request, minute=45 * rng.randrange(4))
        )
    return _with_duplicates(rng, responses)
