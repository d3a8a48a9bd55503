from datetime import date
from decimal import Decimal

from tallyhouse.config import Horizon
from tallyhouse.operators import plan_risk
from tests.helpers import (
    assert_same_rows,
    make_df,
    settings,
    get_shuffled_columns,
    collect_tuples,
)

YEAR_HORIZON = Horizon(date(2012, 1, 1), date(2012, 12, 31))


def risk(spark, leg, trials, **rule_overrides):
    """Estimate the plan risk for an account with three identical monthly payment rules."""
    legs = [{"account": "Expenses:Any", **leg}, {"account": "Assets:Cash"}]
    rule = {
        "book_id": 1,
        "payees": ["Any"],
        "month_days": [1],
        "legs": legs,
        **rule_overrides,
    }
    rules_df = make_df(
        spark, "schedule_rules", [{"rule_id": rule_id, **rule} for rule_id in range(3)]
    )
    return plan_risk.estimate_plan_risk(
        rules_df, make_df(spark, "postings", []), YEAR_HORIZON, trials
    )


def test_simulated_daily_flows_are_not_shuffled_and_large_sums_are_exact(
    spark, shuffled
):
    amount = Decimal("9000000000000000.01")
    risk_df = risk(spark, {"amount": amount}, 25)
    assert "xtn_date" not in shuffled + get_shuffled_columns(risk_df)
    assert collect_tuples(risk_df) == [(1, "Assets:Cash", 0, *[-36 * amount] * 3, 1.0)]


def test_result_is_unchanged_when_account_is_split_across_tasks_and_batches(
    spark, monkeypatch
):
    expected = collect_tuples(risk(spark, {"low": 1, "high": 90}, 45, probability=0.5))
    monkeypatch.setattr(plan_risk, "_FLOWS_PER_SHARE", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            risk(spark, {"low": 1, "high": 90}, 45, probability=0.5), expected
        )
