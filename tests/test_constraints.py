"""The declared-rule audit: one known violation of each kind (rows made up), and the whole report."""

from __future__ import annotations

from starforge.operators.quality import NOT_NULL, PRIMARY_KEY, UNIQUE, references, rule_violations
from starforge.plans.constraints import HOURLY_RULES, WAREHOUSE_RULES, declared_constraint_violations
from starforge.session import session_conf


def test_each_kind_of_rule(spark):
    tables = {
        "child": spark.createDataFrame([(1, "a", 7), (1, "abc", 8), (None, None, None), (2, "b", 9), (None, "a", 7)], "id int, name string, parent int"),
        "parent": spark.createDataFrame([(7,), (8,), (8,)], "id int"),
        "empty": spark.createDataFrame([], "id int"),
    }
    rules = {
        "child": {"id": [NOT_NULL, PRIMARY_KEY], "name": [2], "parent": [references("parent", "id"), references("empty", "id")]},
        "parent": {"id": [UNIQUE]}, "empty": {"id": [NOT_NULL, PRIMARY_KEY, references("parent", "id")]},
    }
    got = {(r.table_name, r.rule, r.column_name): r.violations for r in rule_violations(tables, rules).collect()}
    assert got == {
        ("child", "not_null", "id"): 2, ("child", "primary_key", "id"): 2, ("child", "varchar(2)", "name"): 1,
        ("child", "references parent", "parent"): 1, ("child", "references empty", "parent"): 4, ("parent", "unique", "id"): 2,
        ("empty", "not_null", "id"): 0, ("empty", "primary_key", "id"): 0, ("empty", "references parent", "id"): 0,
    }


def test_every_declared_rule_is_reported_once(spark, data_dir):
    got = declared_constraint_violations(spark, f"{data_dir}/odd").collect()
    assert len({r[:3] for r in got}) == len(got) == sum(len(r) for t in (WAREHOUSE_RULES | HOURLY_RULES).values() for r in t.values())
    broken = {(r.table_name, r.rule, r.column_name) for r in got if r.violations}
    assert ("hourly.time", "primary_key", "start_time") in broken
    assert not any(t == "hourly.artists" and rule == "primary_key" for t, rule, _ in (r[:3] for r in got))


def test_no_task_gets_all_keys_of_a_column(spark):
    """Only sums, never single keys, are dealt out by table and column."""
    tables = {"a": spark.range(9), "b": spark.range(5)}
    with session_conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = rule_violations(tables, {"a": {"id": [PRIMARY_KEY, references("b", "id")]}})._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "hashpartitioning(table_name" in line and "key#" not in line:
            assert "Aggregate" in lines[i + 1] or not any(" n#" in x or "key#" in x for x in lines[i + 1:i + 4]), plan
