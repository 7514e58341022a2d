"""Test the audits against hand-computed results. The malformed records and files are synthetic test data."""

from pitchlake.operators import feed_files, keys
from pitchlake.schemas import FEED_FILE_COLUMNS, TEAMS
from tests import builders
from tests.builders import values

HEADER = "game_pk,batter,pitcher,at_bat_number,pitch_number"


def test_serial_ids_start_above_max_existing_key(spark, either_key_size):
    records = {
        "teams": builders.records(spark, "teams", [{}, {"team_id": 40}, *[{}] * 9]),
        "lineups": builders.records(spark, "lineups", [{}]),
    }
    existing_tables = {"teams": builders.table(spark, TEAMS.columns, [{"team_id": 7}])}
    assert values(keys.assign_serial_ids(records, existing_tables)) == [
        ("lineups", 1, 1, True),
        ("teams", 1, 41, True),
        ("teams", 2, 40, False),
        *(
            ("teams", record_number, record_number + 39, True)
            for record_number in range(3, 12)
        ),
    ]


def test_each_file_is_parsed_using_its_own_header(spark, either_key_size):
    bodies = [
        None,
        HEADER + "\n\n",
        "error: try again\nlater\n",
        f"{HEADER},game_date\n1,2,3,4,5,2023-02-30\n" + "1,2,3,4,5,\n" * 9,
        f'{HEADER},game_date,des\r\n1,2,3,4,5,2023-09-03,"a, ""b"""\r\n1,2,3,4,6,bad\r\n1,2,3,4,7,bad,"cut',
        '"pitcher",on_2b,pitch_number,at_bat_number,batter,game_pk,batter\n3.0,9e2,"",4,2,1,99\n,,1,1,1,1,1',
    ]
    files = builders.table(
        spark,
        FEED_FILE_COLUMNS,
        [{"file_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    records = feed_files.parse_records(files)
    audit = feed_files.audit_feed_files(records)
    assert values(audit) == [
        (0, "empty", 0, 0, 0),
        (1, "empty", 5, 0, 0),
        (2, "missing_columns", 1, 1, 0),
        (3, "bad_date", 6, 10, 0),
        (4, "ok", 7, 3, 2),
        (5, "ok", 7, 2, 0),
    ]
    pitches = feed_files.extract_valid_pitches(records, audit)
    assert values(
        pitches, "file_id", "batter_id", "pitcher_id", "pitch_number", "runner_on_2b"
    ) == [
        (4, 2, 3, 5, False),
        (5, 2, 3, None, True),
    ]
