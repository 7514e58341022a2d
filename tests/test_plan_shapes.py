"""Tests for the physical plan properties required to scale to large tables."""

import io
import re
import shutil
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path
from unittest.mock import patch

import pytest

from pitchlake.operators import runs, skew, trends
from pitchlake.plans import audits, hitters, pitchers, scoring, stages
from pitchlake.sources.warehouse import scan_table
from tests.builders import session_settings

# The JVM does not JIT-compile larger methods, and interpreting them is several times slower.
MAX_CODEGEN_METHOD_BYTES = 8000

READ_ONLY_MODULES = {
    module.__name__ for module in (hitters, pitchers, scoring, audits, stages)
}


def get_explain_output(df, mode: str) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture(scope="module")
def planned(spark, small_dir, tmp_path_factory):
    """Yield a plan builder that mimics large data, with tables stored as directories and auto-broadcast disabled."""
    data_dir = tmp_path_factory.mktemp("folders")
    for table_path in Path(small_dir).glob("*.parquet"):
        (data_dir / table_path.name).mkdir()
        shutil.copyfile(table_path, data_dir / table_path.name / "0.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, settings):
        yield cache(lambda plan: plan(spark, str(data_dir)))


def test_ordering_plays_requires_single_shuffle(spark, small_dir):
    plan_text = get_explain_output(
        runs.get_plays_with_state(
            scan_table(spark, small_dir, "at_bats"), ["batter_id"]
        ),
        "simple",
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, \d+\)", plan_text) == [
        "game_id"
    ]
    assert plan_text.count("Exchange") == 1


def test_skewed_batter_key_adds_no_table_scan(spark, small_dir):
    with (
        session_settings(spark, {skew.HOT_KEY_SETTING: 16}),
        patch.object(
            trends, "materialize", wraps=trends.materialize
        ) as materialize_spy,
    ):
        report_df = hitters.rolling_trends(spark, small_dir)
    dfs = [*(call.args[0] for call in materialize_spy.call_args_list), report_df]
    assert ["FileScan" in get_explain_output(df, "simple") for df in dfs] == [
        True,
        False,
        False,
    ]
