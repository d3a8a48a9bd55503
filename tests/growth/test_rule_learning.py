from tallyhouse.models.rule_learning import learn_schedule_rules
from tests.helpers import make_df, collect_dicts, get_shuffled_columns, make_transfer


def test_notes_are_shuffled_once_with_postings_and_not_during_leg_fitting(
    spark, shuffled
):
    days = [f"2010-{month:02d}-03" for month in range(1, 13)]
    postings = [
        leg
        for day in days
        for leg in make_transfer(
            day, "Expenses:Rent", "Assets:Bank", 800, note="Landlord"
        )
    ]
    rules_df = learn_schedule_rules(make_df(spark, "postings", postings + postings[:2]))
    assert (
        shuffled.count("xtn_date"),
        get_shuffled_columns(rules_df).count("note"),
    ) == (1, 0)
    (rule,) = collect_dicts(rules_df)
    assert (rule["month_days"], rule["occurrences"]) == ([3], 12)
    assert [(leg["account"], leg["amount"]) for leg in rule["legs"]] == [
        ("Expenses:Rent", 800),
        ("Assets:Bank", None),
    ]
