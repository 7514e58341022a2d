"""Schemas, defaults, constraints and foreign keys for the stored tables and raw inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pitchlake.vocabulary import BATTING_SLOTS

AT_BAT_KEY = ("game_id", "at_bat_number")
PITCH_KEY = (*AT_BAT_KEY, "pitch_number")
RUNNER_FLAGS = ("runner_on_1b", "runner_on_2b", "runner_on_3b")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Table:
    """A stored table definition. Parquet does not enforce constraints, so loads and audits read them from here."""

    name: str
    columns: Mapping[str, str]
    serial_key: bool = False
    defaults: Mapping[str, bool | int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    allowed: Mapping[str, tuple] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    links: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key, which is always the first column."""
        return next(iter(self.columns))

    @property
    def values(self) -> list[str]:
        """The names of all columns except the primary key."""
        return list(self.columns)[1:]


TEAMS = Table(
    name="teams",
    columns={
        "team_id": "bigint",
        "team_name": "string",
        "abbreviation": "string",
        "league": "string",
        "division": "string",
        "season_year": "int",
    },
    serial_key=True,
    required=("team_name", "abbreviation", "season_year"),
    allowed={"league": ("AL", "NL"), "division": ("East", "West", "Central")},
    max_lengths={"team_name": 100, "abbreviation": 5, "league": 2, "division": 7},
)

PLAYERS = Table(
    name="players",
    columns={
        "player_id": "bigint",
        "team_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "position": "string",
        "bats": "string",
        "throws": "string",
        "birth_date": "date",
        "jersey_number": "int",
    },
    allowed={"bats": ("L", "R", "S"), "throws": ("L", "R")},
    max_lengths={
        "first_name": 100,
        "last_name": 100,
        "position": 5,
        "bats": 1,
        "throws": 1,
    },
    links={"team_id": "teams"},
)

GAMES = Table(
    name="games",
    columns={
        "game_id": "bigint",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "game_date": "date",
        "season_year": "int",
        "inning_final": "int",
        "home_score": "int",
        "away_score": "int",
        "venue": "string",
        "game_type": "string",
    },
    required=("game_date", "season_year"),
    allowed={"game_type": ("regular", "playoff", "wildcard")},
    max_lengths={"venue": 100, "game_type": 20},
    links={"home_team_id": "teams", "away_team_id": "teams"},
)

LINEUPS = Table(
    name="lineups",
    columns={
        "lineup_id": "bigint",
        "game_id": "bigint",
        "player_id": "bigint",
        "team_id": "bigint",
        "batting_order": "int",
        "fielding_position": "string",
        "is_starter": "boolean",
    },
    serial_key=True,
    defaults={"is_starter": True},
    allowed={"batting_order": BATTING_SLOTS},
    max_lengths={"fielding_position": 5},
    links={"game_id": "games", "player_id": "players", "team_id": "teams"},
)

# Games and players are late-arriving dimensions, so these foreign keys are audited but never enforced.
_FACT_FOREIGN_KEYS = {
    "game_id": "games",
    "batter_id": "players",
    "pitcher_id": "players",
}

AT_BATS = Table(
    name="at_bats",
    columns={
        "at_bat_id": "bigint",
        "game_id": "bigint",
        "at_bat_number": "bigint",
        "batter_id": "bigint",
        "pitcher_id": "bigint",
        "inning": "bigint",
        "half_inning": "string",
        "outs_before": "bigint",
        "runner_on_1b": "boolean",
        "runner_on_2b": "boolean",
        "runner_on_3b": "boolean",
        "hit_type": "string",
        "home_score": "bigint",
        "away_score": "bigint",
        "game_date": "date",
        "result": "string",
        "is_hit": "boolean",
        "runs_scored": "bigint",
        "is_rbi": "boolean",
    },
    serial_key=True,
    defaults={
        **dict.fromkeys(RUNNER_FLAGS, False),
        "is_hit": False,
        "runs_scored": 0,
        "is_rbi": False,
    },
    links=_FACT_FOREIGN_KEYS,
    partition_by=("game_date",),
    sort_by=AT_BAT_KEY,
)

PITCHES = Table(
    name="pitches",
    columns={
        "pitch_id": "bigint",
        "at_bat_id": "bigint",
        "game_id": "bigint",
        "pitcher_id": "bigint",
        "batter_id": "bigint",
        "at_bat_number": "int",
        "pitch_number": "int",
        "pitch_type": "string",
        "velocity_mph": "decimal(5,2)",
        "plate_x": "decimal(6,3)",
        "plate_z": "decimal(6,3)",
        "zone": "int",
        "pitch_result": "string",
        "hit_type": "string",
        "launch_angle": "decimal(6,2)",
        "exit_velocity": "decimal(6,2)",
        "inning": "int",
        "half_inning": "string",
        "outs_before": "int",
        "runner_on_1b": "boolean",
        "runner_on_2b": "boolean",
        "runner_on_3b": "boolean",
        "home_score": "int",
        "away_score": "int",
        "home_team": "string",
        "away_team": "string",
        "game_date": "date",
    },
    serial_key=True,
    defaults=dict.fromkeys(RUNNER_FLAGS, False),
    max_lengths={
        "pitch_type": 10,
        "pitch_result": 50,
        "hit_type": 50,
        "half_inning": 3,
        "home_team": 5,
        "away_team": 5,
    },
    links=_FACT_FOREIGN_KEYS,
    partition_by=("game_date",),
    sort_by=PITCH_KEY,
)

# Dependency order: parent tables come before the tables that reference them.
DIMENSIONS = (TEAMS, PLAYERS, GAMES, LINEUPS)
FACTS = (PITCHES, AT_BATS)
TABLES = {table.name: table for table in (*DIMENSIONS, AT_BATS, PITCHES)}

# Staging table for each dimension's unvalidated records. Its schema is record_no followed by the dimension's columns.
RECORD_SOURCES = {
    "teams": "team_records",
    "players": "player_records",
    "games": "game_records",
    "lineups": "lineup_records",
}

# Raw feed schema: one row per delivered pitch, using the source column names.
FEED_COLUMNS = {
    "game_pk": "bigint",
    "game_date": "date",
    "at_bat_number": "int",
    "pitch_number": "string",
    "batter": "bigint",
    "pitcher": "bigint",
    "pitch_type": "string",
    "release_speed": "string",
    "plate_x": "string",
    "plate_z": "string",
    "zone": "int",
    "description": "string",
    "events": "string",
    "launch_angle": "string",
    "launch_speed": "string",
    "inning": "string",
    "inning_topbot": "string",
    "outs_when_up": "string",
    "on_1b": "double",
    "on_2b": "double",
    "on_3b": "double",
    "home_score": "int",
    "away_score": "int",
    "home_team": "string",
    "away_team": "string",
    "stand": "string",
    "p_throws": "string",
    "release_spin_rate": "int",
    "pfx_x": "double",
    "pfx_z": "double",
    "des": "string",
    "revision": "int",
    "landed_at": "timestamp",
}
FEED_IDS = ("game_pk", "batter", "pitcher")
REQUIRED_FEED_COLUMNS = (*FEED_IDS, "at_bat_number", "pitch_number")

# Downloaded CSV chunks of the feed, one row per file.
FEED_FILE_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp",
    "body": "string",
}
