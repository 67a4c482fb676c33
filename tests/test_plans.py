"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import pytest

from tests.support import get_physical_plan
from wardpost.catalog import QUERIES


@pytest.fixture
def plan_of(spark, small_data_dir, set_conf):
    set_conf("spark.sql.debug.maxToStringFields", "1000")
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_physical_plan(QUERIES[name](spark, small_data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "shred_worklist",
        "shred_requests",
        "checkout_mismatches",
        "reconcile_account_totals",
        "itemized_statements",
    ],
)
def test_documents_are_parsed_once_in_the_jvm_without_a_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_typical_payloads_are_profiled_without_python_udfs(plan_of):
    plan = plan_of("payload_path_profile")
    assert plan.count("parseJson") == plan.count("Exchange") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["mail_records", "fulfilment_plan", "match_exceptions", "worklist_with_exceptions"],
)
def test_facility_lookups_use_broadcast_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Join") == plan.count("BroadcastHashJoin") > 0


@pytest.mark.parametrize(
    "name", ["pending_worklist", "pending_counts", "checkout_calls", "mail_records"]
)
def test_scans_use_predicate_pushdown_and_column_pruning(plan_of, name):
    plan = plan_of(name)
    assert "EqualTo(status_code,1)" in plan and "EqualTo(lock_flag,0)" in plan
    assert "exception_msg" not in plan


@pytest.mark.parametrize(
    "name", ["duplicate_requests", "overlapping_attempts", "duplicate_charges"]
)
def test_uses_single_shuffle_and_no_self_join(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
