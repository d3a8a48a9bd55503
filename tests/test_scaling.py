"""Scalability tests: scan pruning, absence of cross joins and data skew handling."""

import json
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ordered
from tallyhouse.operators.joins import join_on_substring, null_safe_join
from tallyhouse.operators.schedules import project_postings
from tallyhouse.operators.selections import selection_monthly_totals
from tallyhouse.operators.statements import income_statement
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sources import journals
from tallyhouse.sources.files import (
    LARGE_FILE_SETTING,
    RULE_FILES,
    TextFiles,
    read_files,
)
from tallyhouse.sources.rule_files import read_elements
from tallyhouse.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    settings,
    get_shuffled_columns,
    collect_tuples,
)

REPORTS = [
    "income_statement",
    "balance_sheet",
    "net_worth_by_month",
    "burn_report",
    "runway_history",
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def get_query_plan(spark, name):
    return get_physical_plan(QUERIES[name](spark, data_dir("sf0.001")))


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    tagged_df = df.select(
        F.spark_partition_id().alias("place"), F.xxhash64("*").alias("content")
    )
    sizes = [
        size
        for _, size, _ in collect_tuples(
            tagged_df.groupBy("place").agg(F.count("*"), F.max("content"))
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", REPORTS)
def test_report_uses_single_scan_with_column_pruning(spark, name):
    plan = get_query_plan(spark, name)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) <= {
        "book_id",
        "xtn_date",
        "account",
        "commodity",
        "amount",
    }
    assert plan.count("Expenses:Hous)") == 1, "the rewrite was copied into the filters"


def test_date_and_commodity_filters_are_pushed_down(spark):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*)\]", get_query_plan(spark, "income_statement")
    )
    assert (
        "EqualTo(commodity,$)" in pushed_filters
        and "LessThanOrEqual(xtn_date,2008-07-31)" in pushed_filters
    )


@pytest.mark.parametrize("name", ["current_burn", "filter_burn_window"])
def test_burn_window_filter_is_pushed_down(spark, name):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*)\]", get_query_plan(spark, name)
    )
    assert "GreaterThanOrEqual(xtn_date,2010-07-01)" in pushed_filters


def test_sql_as_of_filter_is_pushed_down(spark):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*)\]", get_query_plan(spark, "sql_bound_query")
    )
    assert "LessThanOrEqual(xtn_date,2011-07-31)" in pushed_filters


@pytest.mark.parametrize("as_table", [True, False], ids=["table", "folder"])
def test_large_rule_file_is_split_across_partitions(spark, tmp_path, as_table):
    rules = [
        {"payee": f"Shop {i}", "day": 3, "postings": [["A", i], ["B"]]}
        for i in range(800)
    ]
    bodies = {
        1: json.dumps(rules),
        2: json.dumps(rules[:2]),
        3: json.dumps(rules)[:-1],
        4: "",
    }
    (rules_dir := tmp_path / "rules").mkdir()
    for file_id, body in bodies.items():
        (rules_dir / f"{file_id}.json").write_text(body)
    df = spark.createDataFrame(
        [(file_id, 1, body) for file_id, body in bodies.items()],
        TABLE_SCHEMAS["rule_files"],
    )

    def load_elements():
        files = (
            TextFiles.of(df, RULE_FILES)
            if as_table
            else read_files(spark, str(rules_dir), RULE_FILES)
        )
        return read_elements(files)

    baseline_df = load_elements()
    assert get_max_partition_fraction(baseline_df) > 0.9
    with settings(spark, {LARGE_FILE_SETTING: 1000}):
        assert get_max_partition_fraction(load_elements()) < 0.2
        assert sorted(load_elements().toJSON().collect()) == sorted(
            baseline_df.toJSON().collect()
        )


def test_journal_text_is_rendered_after_sort_and_shuffled_at_most_once(
    spark, monkeypatch
):
    df = read_table(spark, data_dir("sf0.001"), "journal_entries")
    checkpoint = journals.checkpoint
    shuffled_cols = []
    monkeypatch.setattr(
        journals,
        "checkpoint",
        lambda x: shuffled_cols.extend(get_shuffled_columns(x)) or checkpoint(x),
    )
    text_df = journals.journal_text(df, ["book_id"], "txn_id")
    assert shuffled_cols.count("txn_id") == 1 and "entry_text" not in shuffled_cols
    assert not get_shuffled_columns(journals.number_entries(text_df, ["book_id"]))
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            get_shuffled_columns(journals.number_entries(text_df, ["book_id"])).count(
                "entry_text"
            )
            == 1
        )


def test_income_statement_prunes_monthly_partitions(spark, target):
    monthly = QUERIES["rebuild_derived_tables"](spark, data_dir("sf0.001"), target)
    (filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\]",
        get_physical_plan(income_statement(monthly, "2011-07")),
    )
    assert "2008-07-01" in filters


def test_rules_expand_without_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        project_postings(read_table(spark, data_dir("sf0.001"), "schedule_rules"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "account_flows",
        "forecast_net_worth",
        "missed_scheduled_payments",
        "month_end_balances",
        "rewrite_accounts_by_book",
        "selection_monthly_totals",
        "sql_burn_functions",
        "validate_csv_exports",
        "validate_journals",
        "validate_rule_files",
    ],
)
def test_plan_has_no_cross_joins_single_partitions_or_python_udfs(spark, name):
    assert not re.findall(
        r"Cartesian|NestedLoop|SinglePartition|Python|InArrow|InPandas",
        get_query_plan(spark, name),
    )


@pytest.mark.parametrize("name", ["top_payees", "sample_entries_for_audit"])
def test_top_n_limit_is_applied_before_shuffle(spark, name):
    assert re.search(r"WindowGroupLimit .* Partial", get_query_plan(spark, name))


def test_skewed_join_key_is_split_across_partitions(spark):
    df = spark.range(200_000, numPartitions=16).withColumn(
        "key", F.when(F.col("id") % 2 == 0, F.col("id"))
    )
    with settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        assert (
            get_max_partition_fraction(
                null_safe_join(df, df.groupBy("key").count(), ["key"])
            )
            < 0.2
        )


@pytest.mark.parametrize(
    "ties", [1, 1000, 10**9], ids=["no ties", "many ties", "all tied"]
)
def test_skewed_group_is_split_across_partitions_with_same_results(spark, ties):
    row_id = F.col("id")
    df = spark.range(60_000, numPartitions=16).select(
        F.when(row_id % 2 == 0, row_id % 200).alias("group"),
        F.floor(row_id / ties).alias("moment"),
        F.nullif(row_id % 7, F.lit(0)).alias("value"),
        F.md5(row_id.cast("string")).alias("payload"),
    )

    def compute_sums_and_ranks():
        running_sum_df = ordered.running_sum(
            df, ["group"], ["moment"], "value", "result"
        )
        return running_sum_df, ordered.rank_rows(df, ["group"], ["moment"], "result")

    baselines = [collect_tuples(result) for result in compute_sums_and_ranks()]
    with settings(
        spark,
        NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF | {ordered.HOT_GROUP_SETTING: 10_000},
    ):
        for actual, expected in zip(compute_sums_and_ranks(), baselines):
            assert get_max_partition_fraction(actual) < 0.2
            assert_same_rows(actual, expected)


def test_substring_lookup_join_matches_brute_force_join(spark, odd_dir):
    names = (
        read_table(spark, odd_dir, "postings").select("book_id", "account").distinct()
    )
    rules = read_table(spark, odd_dir, "account_rewrites")
    assert_same_rows(
        *(
            join_on_substring(names, rules, ["book_id"], "account", "match_text", limit)
            for limit in (0, 1000)
        )
    )


def test_selection_totals_match_for_join_and_predicate_strategies(spark, odd_dir):
    postings, selections = (
        read_table(spark, odd_dir, name) for name in ("postings", "account_selections")
    )
    assert_same_rows(
        *(selection_monthly_totals(postings, selections, limit) for limit in (0, 1000))
    )
