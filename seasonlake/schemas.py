"""Schema definitions for all stored tables and raw feeds."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table definition. Tables with a ``year`` column are partitioned by season."""

    name: str
    stored_as: str
    schema: StructType
    description: str
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def seasonal(self) -> bool:
        return "year" in self.columns


@dataclass(frozen=True)
class Feed:
    """An endpoint of the results API. Each response is a JSON array of objects with the ``record`` schema.

    Records missing any ``required`` field are rejected. The ``verbatim`` fields have no fixed
    schema and are stored as raw JSON strings.
    """

    name: str
    request: StructType
    record: StructType
    required: tuple[str, ...]
    verbatim: tuple[str, ...] = ()

    @property
    def request_columns(self) -> list[str]:
        return self.request.fieldNames()

    @property
    def landing(self) -> Table:
        """The landing table of raw, unmodified responses."""
        schema = self._per_response(body=TEXT)
        return Table(
            f"feed_{self.name}",
            f"feed_{self.name}",
            schema,
            f"Landed {self.name} responses.",
        )

    @property
    def quarantine(self) -> Table:
        """The quarantine table of responses and records that could not be loaded."""
        name = f"quarantine_{self.name}"
        schema = self._per_response(position=INT, reason=TEXT, payload=TEXT)
        return Table(
            name, name, schema, f"Unusable {self.name} responses and rejected records."
        )

    def without_verbatim(self) -> "Feed":
        """Return a copy of the feed without its large raw JSON fields, so the parser skips them."""
        pruned_schema = StructType(
            [field for field in self.record if field.name not in self.verbatim]
        )
        return replace(self, record=pruned_schema, verbatim=())

    def _per_response(self, **extra_fields: DataType) -> StructType:
        trailing_fields = _struct(fetched_at=TimestampType(), **extra_fields)
        return StructType(
            [StructField("fetch_id", BIGINT), *self.request, *trailing_fields]
        )


MATCHES = Table(
    "matches",
    "lake_matches",
    _struct(
        key=TEXT,
        event_key=TEXT,
        year=INT,
        comp_level=TEXT,
        match_number=INT,
        red_teams=ArrayType(TEXT),
        blue_teams=ArrayType(TEXT),
        red_score=INT,
        blue_score=INT,
        time=BIGINT,
    ),
    "Qualification and playoff matches, with the roster and score of both sides. "
    "A negative score means not played; time is in Unix seconds.",
    sort_by=("year", "key"),
)

SCORE_BREAKDOWNS = Table(
    "score_breakdowns",
    "lake_breakdowns",
    _struct(key=TEXT, year=INT, score_breakdown=TEXT),
    "The scoring document of each match, under the match key, as JSON whose members change every season.",
    sort_by=("year", "key"),
)

EVENTS = Table(
    "events",
    "lake_events",
    _struct(
        key=TEXT,
        name=TEXT,
        event_code=TEXT,
        event_type=INT,
        city=TEXT,
        state_prov=TEXT,
        country=TEXT,
        start_date=TEXT,
        end_date=TEXT,
        year=INT,
        district=TEXT,
    ),
    "Competitions with their place, dates and type code. Matches and awards point here by event_key.",
    sort_by=("year", "key"),
)

TEAMS = Table(
    "teams",
    "lake_teams",
    _struct(
        key=TEXT,
        team_number=BIGINT,
        nickname=TEXT,
        city=TEXT,
        state_prov=TEXT,
        country=TEXT,
        rookie_year=BIGINT,
    ),
    "Registered teams with their home town and first season.",
)

AWARDS = Table(
    "awards",
    "lake_awards",
    _struct(
        event_key=TEXT,
        year=INT,
        award_type=BIGINT,
        name=TEXT,
        team_key=TEXT,
        awardee=TEXT,
    ),
    "Recipients of the awards given at each event: a team, a person, or both.",
    sort_by=("year", "event_key", "award_type"),
)

AWARD_TYPES = Table(
    "award_types",
    "lake_award_types",
    _struct(award_type=BIGINT, name=TEXT),
    "Award codes, each with the name under which it was first seen.",
    sort_by=("award_type",),
)

LEGACY_MATCHES = Table(
    "legacy_matches",
    "legacy_matches",
    StructType([*MATCHES.schema, StructField("score_breakdown", TEXT)]),
    "Matches in the old wide layout, which carried the scoring document in every row.",
)

SEASON_FETCHES = Table(
    "season_fetches",
    "season_fetches",
    _struct(
        year=INT, fetches=BIGINT, missing=BIGINT, failed=BIGINT, complete=BooleanType()
    ),
    "Whether the matches and awards of every listed event of a season have been fetched.",
)

TEAM_SKETCHES = Table(
    "team_sketches",
    "team_sketches",
    _struct(year=INT, sketch=BinaryType()),
    "A mergeable HyperLogLog summary of the teams that competed in each season.",
)

EVENT_FEED = Feed(
    "events",
    request=_struct(year=INT, page=INT),
    record=_struct(
        key=TEXT,
        name=TEXT,
        event_code=TEXT,
        event_type=INT,
        city=TEXT,
        state_prov=TEXT,
        country=TEXT,
        start_date=TEXT,
        end_date=TEXT,
        district=_struct(display_name=TEXT),
    ),
    required=("key", "name", "event_code", "event_type"),
)

_ALLIANCE = _struct(team_keys=ArrayType(TEXT), score=INT)

MATCH_FEED = Feed(
    "matches",
    request=_struct(year=INT, event_key=TEXT, page=INT),
    record=_struct(
        key=TEXT,
        event_key=TEXT,
        comp_level=TEXT,
        match_number=INT,
        alliances=_struct(red=_ALLIANCE, blue=_ALLIANCE),
        time=BIGINT,
        score_breakdown=TEXT,
    ),
    required=("key", "event_key", "comp_level", "match_number", "alliances"),
    verbatim=("score_breakdown",),
)

AWARD_FEED = Feed(
    "awards",
    request=_struct(year=INT, event_key=TEXT, page=INT),
    record=_struct(
        award_type=BIGINT,
        name=TEXT,
        recipient_list=ArrayType(_struct(team_key=TEXT, awardee=TEXT)),
    ),
    required=("award_type", "name"),
)

TEAM_FEED = Feed(
    "teams",
    request=_struct(page=INT),
    record=TEAMS.schema,
    required=("key", "team_number"),
)

STORED_TABLES = (MATCHES, SCORE_BREAKDOWNS, EVENTS, TEAMS, AWARDS, AWARD_TYPES)
SEASON_FEEDS = (EVENT_FEED, MATCH_FEED, AWARD_FEED)
FEEDS = (*SEASON_FEEDS, TEAM_FEED)
