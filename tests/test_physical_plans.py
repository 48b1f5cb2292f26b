"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from newslens.plans import catalog

QUERIES = catalog.queries()


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    """Return a function that runs a query and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(query_name: str) -> str:
        result_df = QUERIES[query_name](spark, small_tables)
        result_df.collect()
        result_df.explain()
        lines, initial_plan_depth = [], None
        for line in capsys.readouterr().out.splitlines():
            depth = re.match(r"[ :+-]*", line).end()
            if "== Initial Plan ==" in line and (
                initial_plan_depth is None or depth < initial_plan_depth
            ):
                initial_plan_depth = depth
            elif initial_plan_depth is None or depth < initial_plan_depth:
                initial_plan_depth = None
                lines.append(line)
        return "\n".join(lines)

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "label_breakdown",
        "entity_tone_by_side",
        "daily_label_drift",
        "feed_poll_audit",
        "feed_delay_percentiles",
    ],
)
def test_json_is_read_and_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("from_json")) == (1, 1)


@pytest.mark.parametrize(
    "name",
    ["batch_score_category", "classification_report", "story_cards", "multiplex"],
)
def test_python_udfs_are_evaluated_once_with_arrow(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("ArrowEvalPython"), plan.count("BatchEvalPython")) == (1, 0)


@pytest.mark.parametrize("name", ["headline_entities", "train_test_split"])
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange", plan_of(name))


@pytest.mark.parametrize(
    "name", ["trending_entities", "top_sources_per_category", "bias_marker_words"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert re.search("WindowGroupLimit.*Partial", plan) and plan.count("FileScan") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<msg_value:binary>" in plan_of("top_entity_words")
    plan = plan_of("story_coverage_balance")
    assert "ReadSchema: struct<title:string,source:string,bias_rating:string>" in plan
    assert "PushedFilters: [IsNotNull(" in plan
