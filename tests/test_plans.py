"""Physical plans: no Python evaluation, filters and columns pushed into the scan, top-k operators."""

import contextlib
import io
import re

import pytest

from clicklens.plans.conditions import parse_task_conditions
from clicklens.plans.tasks import category_session_top10
from clicklens.sources.tables import read_actions, read_table
from tests.conftest import sf_dir
from tests.registry import WITH_SQL

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def shuffles(text: str) -> list[tuple[str, str]]:
    """Columns and partitioning of every shuffle."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", text)


@pytest.fixture(scope="module")
def base():
    return sf_dir("0.001")


BATCH_ONLY = [n for n in sorted(WITH_SQL) if not n.endswith("_job") and not n.startswith("load_")]


@pytest.mark.parametrize("name", BATCH_ONLY)
def test_no_python_in_plan(spark, base, name):
    text = plan(WITH_SQL[name][0](spark, base))
    assert not any(node in text for node in PYTHON_NODES)


def test_date_filter_reaches_the_scan(spark, base):
    text = plan(WITH_SQL["filter_dates"][0](spark, base))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-06-10), LessThanOrEqual(date,2025-06-16)]" in text


def test_scan_reads_only_needed_columns(spark, base):
    text = plan(WITH_SQL["category_action_counts"][0](spark, base))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("search_keyword" not in line and "city_id" not in line for line in read)


def test_global_top_k_is_take_ordered(spark, base):
    assert "TakeOrderedAndProject" in plan(WITH_SQL["top_categories"][0](spark, base))


def test_top_n_per_group_limits_before_shuffle(spark, base):
    text = plan(WITH_SQL["top_sessions_per_category"][0](spark, base))
    assert "WindowGroupLimit" in text


def test_session_order_uses_hash_aggregation(spark, base):
    text = plan(WITH_SQL["page_transition_counts"][0](spark, base))
    assert "SortAggregate" not in text and "ObjectHashAggregate" not in text


def test_sessions_of_a_category_are_summed_in_many_tasks(spark, base):
    conditions = parse_task_conditions(read_table(spark, base, "task_conditions"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = shuffles(plan(category_session_top10(read_actions(spark, base), conditions)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the first sessions of every task, which have their final click_count, meet by category.
    by = [how for columns, how in found if "session_id" in columns and "click_count" not in columns]
    assert by and all("session_id" in how for how in by)


def test_whole_rows_are_not_counted_before_their_shuffle(spark, base):
    rows = [columns for columns, _ in shuffles(plan(WITH_SQL["action_validation_report"][0](spark, base))) if "search_keyword" in columns]
    assert rows and all("count" not in columns for columns in rows)
