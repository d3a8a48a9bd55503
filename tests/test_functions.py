import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.config import Rewrite
from tallyhouse.functions import accounts, dates, draws, money, text
from tallyhouse.schemas import TOTAL_TYPE
from tests.helpers import collect_tuples


def assert_column_mapping(spark, data_type, column_fn, cases):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(collect_tuples(df.select("value", column_fn("value")))) == cases


def test_pay_period_before_and_after_calendar_cutover(spark):
    before = {
        date(2010, 11, 6): 1,
        date(2010, 11, 7): 2,
        date(2010, 11, 21): 2,
        date(2010, 11, 22): 1,
    }
    after = {
        date(2010, 12, 7): 1,
        date(2010, 12, 14): 1,
        date(2010, 12, 15): 2,
        date(2010, 12, 22): 2,
    }
    assert_column_mapping(spark, "date", dates.pay_period, {**before, **after, None: 2})


def test_first_matching_rewrite_replaces_full_account_name(spark):
    cases = {
        "Expenses:Income Protection": "Income:Other",
        "Expenses:Taxes:Income": "Expenses:Taxes",
        "[Expenses:Food:Budget]": "Expenses:Food:Out",
        "Expenses:Food:Groceries": "Expenses:Food:Groceries",
        "Income:401K": "Income:Other",
        "expenses:food": "expenses:food",
        None: None,
    }
    assert_column_mapping(spark, "string", accounts.normalize_account, cases)


def test_rewrites_support_literal_and_regex_patterns(spark):
    rewrites = [
        Rewrite(re.compile(r"^Car:\d+$"), "Cars", unless=re.compile("0$")),
        Rewrite("a.c", "Literal"),
    ]
    cases = {"Car:12": "Cars", "Car:10": "Car:10", "abc": "abc", "xa.c": "Literal"}
    assert_column_mapping(
        spark,
        "string",
        lambda column: accounts.normalize_account(column, rewrites),
        cases,
    )


def test_case_insensitive_matching_is_ascii_only(spark):
    cases = {
        "my INCOME": True,
        "İncome": False,
        "401k": True,
        "401\N{KELVIN SIGN}": False,
    }
    assert_column_mapping(
        spark,
        "string",
        lambda column: accounts.contains_any(column, ["Income", "401K"], True),
        cases,
    )


def test_virtual_accounts_have_square_brackets(spark):
    cases = {"[a]": True, "a[\n]b": True, "(a)": False, "]a[": False, None: None}
    assert_column_mapping(spark, "string", accounts.is_virtual, cases)


def test_this_month_parses_only_strict_iso_dates(spark):
    invalid = dict.fromkeys(
        [
            "2011-07",
            "2011-7-7",
            " 2011-07-07",
            "2011-07-07\n",
            "2011-02-30",
            "0000-01-01",
            "",
        ]
    )
    assert_column_mapping(
        spark, "string", dates.this_month, {"2011-07-07": date(2011, 7, 1), **invalid}
    )


def test_this_month_defaults_to_current_month(spark):
    month, today = spark.range(1).select(dates.this_month(), F.current_date()).first()
    assert month == today.replace(day=1)
    assert dates.first_day(None) == date.today().replace(day=1)


@pytest.mark.parametrize("month", ["2012-01", "2012-01-31", date(2012, 1, 15)])
def test_month_boundaries_accept_strings_and_dates(month):
    assert dates.first_day(month, -1) == date(2011, 12, 1)
    assert dates.last_day(month, 1) == date(2012, 2, 29)


def test_fractional_months_use_thirty_day_month(spark):
    cases = {
        "2.5": date(2011, 10, 16),
        "4.3": date(2011, 12, 10),
        "12": date(2012, 8, 1),
        "-2.5": date(2011, 5, 17),
    }
    cases |= {
        "-0.1": date(2011, 7, 29),
        "-24127": date(1, 1, 1),
        "-24127.1": None,
        "95861": None,
        "1e20": None,
    }
    start = F.lit(date(2011, 8, 1))
    expected = {Decimal(months): day for months, day in cases.items()}
    assert_column_mapping(
        spark,
        "decimal(28,1)",
        lambda months: dates.add_fractional_months(start, months),
        expected,
    )


@pytest.mark.parametrize("scale", [1, 2, 4])
def test_rounded_ratio_avoids_double_rounding(spark, scale):
    rng = Random(scale)
    cents = [
        (245, 100),
        (-245, 100),
        (244_999_999_999, 10**11),
        (1, -20),
        (0, -5),
        (10**20, 3),
        (5, 10**20),
    ]
    cents += [
        (rng.randint(-(10**18), 10**18), rng.randint(1, 10 ** rng.randint(1, 18)))
        for _ in range(300)
    ]
    pairs = [
        (Decimal(numer).scaleb(-2), Decimal(denom).scaleb(-2))
        for numer, denom in [*cents, (7, 0)]
    ]
    df = spark.createDataFrame(pairs, f"above {TOTAL_TYPE}, below {TOTAL_TYPE}")
    with localcontext(prec=80):
        for numer, denom, ratio in collect_tuples(
            df.select("*", money.rounded_ratio("above", "below", scale))
        ):
            assert ratio == (
                (numer / denom).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
                if denom
                else None
            )


def test_format_fixed_applies_and_validates_mask(spark):
    cases = {
        "2.46": "2.5",
        "-2.5": "-2.5",
        "0.4": ".4",
        "-0.04": ".0",
        "9.94": "9.9",
        "9.95": "#.#",
        "-12": "-#.#",
    }
    expected = {Decimal(number): formatted for number, formatted in cases.items()}
    assert_column_mapping(
        spark,
        TOTAL_TYPE,
        lambda column: money.format_fixed(column, "9.9"),
        {**expected, None: None},
    )
    with pytest.raises(ValueError, match="mask"):
        money.format_fixed("number", "9,999")


def test_format_money_places_sign_after_currency_symbol(spark):
    cases = {
        Decimal(-5): "$-5.00",
        Decimal("0.5"): "$0.50",
        Decimal(1234567): "$1234567.00",
        None: "",
    }
    assert_column_mapping(spark, TOTAL_TYPE, money.format_money, cases)


def test_payee_normalization(spark):
    cases = {
        "  Corner   CAFÉ #26 ": "corner cafÉ",
        "a #1 #2": "a #1",
        "#1": "#1",
        "a #1\n": "a #1\n",
    }
    assert_column_mapping(spark, "string", text.plain_payee, cases)


@pytest.mark.parametrize(
    ("low", "high", "peak", "below_peak"),
    [(5, 50, 14, 0.2), (50, 5, 14, 0.2), (10, 30, None, 0.5)],
)
def test_triangular_samples_match_expected_distribution(
    spark, low, high, peak, below_peak
):
    params = [F.lit(value).cast("double") for value in (low, high, peak)]
    sample = draws.sample_triangular(
        draws.triangular_params(*params),
        draws.uniform(1, "one", "id"),
        draws.uniform(1, "other", "id"),
    )
    is_below_peak = (sample < (peak or 20)).cast("int")
    agg_exprs = (
        F.min(sample),
        F.max(sample),
        F.avg(sample),
        F.avg(is_below_peak),
        draws.triangular_mean(*params),
    )
    min_value, max_value, mean, fraction_below_peak, expected_mean = (
        spark.range(200_000).agg(*agg_exprs).first()
    )
    assert min(low, high) <= min_value < max_value <= max(low, high)
    assert mean == pytest.approx(expected_mean, abs=0.1)
    assert fraction_below_peak == pytest.approx(below_peak, abs=0.005)
