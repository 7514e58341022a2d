"""Tests for feed cleaning and aggregation, using hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from pitchlake.operators import cleaning, keys, plate_appearances
from pitchlake.operators.relational import (
    conform_to_schema,
    create_local_df,
    union_chunks,
)
from pitchlake.schemas import AT_BATS, LINEUPS, RUNNER_FLAGS
from tests import builders
from tests.builders import values


def test_clean_pitches_casts_columns_and_drops_null_ids(spark):
    raw_row = {"inning_topbot": "\tTop ", "release_speed": "bad", "plate_x": "-.0005"}
    raw_row |= {"on_1b": 123.0, "on_2b": float("nan")}
    feed = builders.feed(
        spark,
        [raw_row, raw_row, {"pitcher": None}, {"batter": None}, {"game_pk": None}],
    )
    actual = values(
        cleaning.clean_pitches(feed),
        *RUNNER_FLAGS,
        "half_inning",
        "velocity_mph",
        "plate_x",
    )
    assert actual == [(True, False, False, "top", None, Decimal("-0.001"))] * 2


def test_half_inning_normalization_matches_python(spark):
    texts = ["Top", "BOT\n", "\x85 tOp\u2003", "T op", " ", "\u0130", "\u039f\u03a3"]
    cleaned_df = cleaning.clean_pitches(
        builders.feed(spark, [{"inning_topbot": text} for text in texts])
    )
    assert values(cleaned_df, "half_inning") == sorted(
        (text.lower().strip(),) for text in texts
    )


def test_missing_columns_are_skipped(spark):
    feed = builders.feed(spark, [{}]).select(
        "game_pk", "batter", "pitcher", "at_bat_number", "pitch_number", "des"
    )
    at_bats = plate_appearances.derive_at_bats(cleaning.clean_pitches(feed))
    assert at_bats.columns == [
        "game_id",
        "at_bat_number",
        "batter_id",
        "pitcher_id",
        "runs_scored",
        "is_rbi",
    ]
    assert values(at_bats) == [(1, 1, 10, 20, 0, False)]


def test_malformed_game_date_raises(spark):
    def parse_dates(*texts):
        return values(
            cleaning.parse_game_date(
                create_local_df(spark, [(t,) for t in texts], {"game_date": "string"})
            )
        )

    assert parse_dates("2023-08-01", None) == [(date(2023, 8, 1),), (None,)]
    for invalid_date in ("2023-02-30", "2023-08-01 junk", "2023"):
        with pytest.raises(
            PySparkException, match=f"malformed game_date: {invalid_date}"
        ):
            parse_dates(invalid_date)


def test_at_bats_take_last_non_null_value_per_column(spark):
    rows = [
        {"pitch_number": "9", "events": "walk", "inning": "1", "batter": 11},
        {"pitch_number": "10", "batter": 12},
        {"at_bat_number": 2},
        {"at_bat_number": None, "events": "single"},
    ]
    actual = plate_appearances.derive_at_bats_from_feed(builders.feed(spark, rows))
    expected = [(1, 12, 1, "walk"), (2, 10, None, "other")]
    assert values(actual, "at_bat_number", "batter_id", "inning", "result") == expected


@pytest.mark.parametrize(
    ("rival", "result"),
    [
        ({"events": "double", "pitch_number": "?"}, "double"),
        ({"events": "double", "revision": 2}, "double"),
        ({"events": "double"}, "single"),
        ({"events": "triple", "pitch_number": "0", "revision": 2}, "single"),
        ({"events": "Single", "revision": 2}, "other"),
        ({"events": "force_out", "revision": 2}, "field_out"),
    ],
    ids=[
        "unnumbered_is_last",
        "newer_revision",
        "greater_value",
        "number_first",
        "exact_match",
        "renamed_event",
    ],
)
def test_plate_appearance_result_follows_event_precedence(spark, rival, result):
    feed = builders.feed(spark, [rival, {"events": "single"}, rival])
    assert values(plate_appearances.derive_at_bats_from_feed(feed), "result") == [
        (result,)
    ]


def test_runs_scored_is_derived_from_batting_team_score(spark):
    plays = [
        {"result": "home_run"},
        {"result": "gdp", "away_score": 2},
        {"half_inning": "bot", "away_score": 3, "home_score": 1},
        {"half_inning": "bottom", "away_score": 3},
        {"away_score": 3},
        {"game_id": 2, "away_score": 9},
    ]
    scored_df = plate_appearances.derive_runs_scored(builders.at_bats(spark, plays))
    actual = [
        row[1:] for row in values(scored_df, "at_bat_number", "runs_scored", "is_rbi")
    ]
    assert actual == [
        (2, True),
        (1, False),
        (-1, False),
        (None, False),
        (None, False),
        (None, False),
    ]


def test_surrogate_keys_are_null_for_out_of_range_inputs(spark):
    max_id = keys.MAX_GAME_ID
    cases = {
        (7, 12, 3): (7012, 701203),
        (max_id, 999, 99): (max_id * 1000 + 999, max_id * 100_000 + 99_999),
        (7, 12, 100): (7012, None),
        (7, 1000, 1): (None, None),
        (7, None, 1): (None, None),
        (-1, 1, 1): (None, None),
        (2**63 - 1, 1, 1): (None, None),
    }
    pitches = create_local_df(
        spark,
        list(cases),
        {"game_id": "bigint", "at_bat_number": "int", "pitch_number": "int"},
    )
    assert {
        tuple(row[:3]): tuple(row[3:])
        for row in keys.assign_keys(pitches.repartition(2)).collect()
    } == cases


def test_conform_to_schema_applies_defaults_only_to_missing_columns(spark):
    df = create_local_df(
        spark,
        [(None, "7", "x")],
        {"is_hit": "boolean", "game_id": "string", "extra": "string"},
    )
    conformed_df = conform_to_schema(df, AT_BATS)
    assert conformed_df.dtypes == list(AT_BATS.columns.items())
    assert values(
        conformed_df, "game_id", "is_hit", "is_rbi", "runs_scored", "result"
    ) == [(7, None, False, 0, None)]
    assert values(conform_to_schema(df, LINEUPS), "is_starter") == [(True,)]


def test_union_chunks_matches_columns_by_name(spark):
    first_df = create_local_df(spark, [(1, 2), (1, 2)], {"a": "int", "b": "int"})
    second_df = create_local_df(spark, [(3, 4)], {"c": "int", "a": "int"})
    assert values(union_chunks(spark, [first_df, second_df])) == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]
    assert union_chunks(spark, []).count() == 0
