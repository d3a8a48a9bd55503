"""Parse and validate hand-written JSON files of recurring rules.

    [{"payee": ["North Ferry", "Harbour Taxi"], "dow": 5, "probability": 0.35,
      "postings": [["Expenses:Outings", [12, 48, 19]], ["Assets:Wallet"]]}]

Most keys accept either a scalar or an array, so no fixed schema applies. Values are read as raw JSON text,
validated and then cast. Parsing strips the quotes from strings, so each string is first prefixed with a
marker to distinguish "7" from 7. The VARIANT type would preserve types, but it rejects duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.columns import (
    all_of,
    evaluated_once,
    first_matching_label,
    is_true,
)
from tallyhouse.functions.dates import parse_journal_date
from tallyhouse.operators.filters import with_values
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.schemas import MONEY_TYPE, RULE_NUMBER_LIMIT
from tallyhouse.sources.files import TextFiles

RULE_KEYS = ("rule_file_id", "rule_idx")
_FILE_COLUMNS = ("rule_file_id", "book_id")

# Rule fields whose values are parsed. `once` is only checked for presence.
_RULE_FIELDS = ("payee", "postings", "start", "end", "day", "dow", "probability")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "$"


def read_elements(files: TextFiles) -> DataFrame:
    """Parse each JSON array element into a typed rule row with a `fault` column (null if valid).

    A file with no elements produces one row with a null `rule_idx`. A large file is split into elements by a
    single task; validation and casting then run in parallel.
    """

    def has_key(key: str) -> Column:
        return F.array_contains("keys", _STRING_MARKER + key)

    def get_value(key: str) -> Column:
        return F.col("values")[_STRING_MARKER + key]

    raw_values = F.from_json(
        "text", ", ".join(f"`{_STRING_MARKER}{key}` string" for key in _RULE_FIELDS)
    )
    elements = (
        files.pieces(_split_arrays, *RULE_KEYS)
        .withColumn(
            "values", evaluated_once(F.when(F.col("text").startswith("{"), raw_values))
        )
        .withColumn("keys", F.json_object_keys("text"))
        .withColumns({key: _as_list(get_value(key)) for key in ("payee", "day", "dow")})
        .withColumn(
            "postings",
            F.transform(
                F.transform(_parse_array(get_value("postings")), _parse_array),
                _extract_leg_fields,
            ),
        )
    )
    optional_field_checks = {
        "start": _parse_date(get_value("start")).isNotNull(),
        "end": _parse_date(get_value("end")).isNotNull(),
        "day": F.forall("day", _is_integer),
        "dow": F.forall("dow", _is_integer),
        "probability": _is_number(get_value("probability")),
    }
    is_valid = (
        (F.size("payee") > 0)
        & F.forall("payee", lambda payee: payee.startswith(_STRING_MARKER))
        & F.forall("postings", _is_valid_leg)
        & all_of(~has_key(key) | check for key, check in optional_field_checks.items())
    )
    return elements.select(
        *RULE_KEYS,
        "book_id",
        F.transform("payee", _parse_string).alias("payees"),
        _parse_date(get_value("start")).alias("start_date"),
        _parse_date(get_value("end")).alias("end_date"),
        has_key("once").alias("once"),
        F.col("day").try_cast("array<int>").alias("month_days"),
        get_value("day").startswith("[").alias("day_is_list"),
        F.col("dow").try_cast("array<int>").alias("dows"),
        get_value("probability").try_cast("double").alias("probability"),
        F.transform("postings", _parse_leg).alias("legs"),
        F.coalesce(
            "fault",
            F.when(F.col("rule_idx").isNotNull() & ~is_true(is_valid), "bad_rule"),
        ).alias("fault"),
    )


def check_rule_files(elements: DataFrame) -> DataFrame:
    """Summarize `read_elements` output per file: `fault`, `rule_count` and `bad_rules` (invalid rule indexes)."""
    is_array = F.coalesce(F.max("fault") == "bad_rule", F.lit(True))
    invalid_rule_indexes = F.sort_array(
        F.collect_list(F.when(F.col("fault").isNotNull(), F.col("rule_idx")))
    )
    return elements.groupBy(*_FILE_COLUMNS).agg(
        F.max("fault").alias("fault"),
        F.when(is_array, F.count("rule_idx").cast("int")).alias("rule_count"),
        F.when(is_array, invalid_rule_indexes).alias("bad_rules"),
    )


def schedule_rules(elements: DataFrame) -> DataFrame:
    """Return the rules from files that passed validation. `elements` is scanned twice."""
    invalid_files = with_values(elements, "fault").select("rule_file_id").distinct()
    return null_safe_join(
        with_values(elements, "rule_idx"), invalid_files, ["rule_file_id"], "anti"
    ).drop("fault")


def read_schedule_rules(files: TextFiles) -> DataFrame:
    """Return one typed row per rule, skipping files that fail validation."""
    return schedule_rules(checkpoint(read_elements(files)))


def _split_arrays(bodies: DataFrame) -> DataFrame:
    """Return one row per element with its JSON `text` (string markers added), or one row with the file's `fault`."""
    body = F.col("body")
    # The parser ignores content after a complete value. Append a sentinel, which it only reaches if there is none.
    sentinel = F.md5(body)
    with_sentinel = _parse_array(
        F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    )
    fault = first_matching_label(
        {
            "not_json": ~is_true(F.get(with_sentinel, 1) == sentinel),
            "not_array": ~body.rlike(r"\A\s*\["),
        }
    )
    marked_json = F.regexp_replace(
        F.btrim(body, F.lit(" \t\r\n")), _JSON_STRING_PATTERN, rf'"\{_STRING_MARKER}$1"'
    )
    return bodies.withColumn("fault", fault).select(
        *_FILE_COLUMNS,
        "fault",
        F.posexplode_outer(
            _parse_array(F.when(F.col("fault").isNull(), marked_json))
        ).alias("rule_idx", "text"),
    )


def _parse_array(value: Column) -> Column:
    """Parse a JSON array into an array of strings, returning null for any other value."""
    return F.when(
        value.startswith("["), F.from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
    )


def _as_list(value: Column) -> Column:
    return F.when(value.isNotNull(), F.coalesce(_parse_array(value), F.array(value)))


def _parse_string(value: Column) -> Column:
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def _parse_date(value: Column) -> Column:
    return parse_journal_date(_parse_string(value))


def _is_number(value: Column) -> Column:
    return value.rlike(r"\A-?([0-9]|Infinity)")


def _is_integer(value: Column) -> Column:
    return value.try_cast("int").isNotNull()


def _is_amount(value: Column) -> Column:
    return F.abs(value.try_cast("double")) < RULE_NUMBER_LIMIT


def _extract_leg_fields(items: Column) -> Column:
    return F.struct(
        F.size(items).alias("size"),
        _parse_string(F.get(items, 0)).alias("account"),
        F.get(items, 1).alias("value"),
        _parse_array(F.get(items, 1)).alias("bounds"),
    )


def _is_valid_leg(leg: Column) -> Column:
    is_range = F.size(leg["bounds"]).between(2, 3) & F.forall(leg["bounds"], _is_amount)
    is_valid_value = leg["value"].isNull() | is_range | _is_amount(leg["value"])
    return (leg["size"] <= 2) & leg["account"].isNotNull() & is_valid_value


def _parse_leg(leg: Column) -> Column:
    amount = F.when(_is_number(leg["value"]), leg["value"].try_cast(MONEY_TYPE))
    bounds = leg["bounds"].try_cast("array<double>")
    named_bounds = (
        F.get(bounds, index).alias(name)
        for index, name in enumerate(("low", "high", "peak"))
    )
    return F.struct(
        leg["account"].alias("account"), amount.alias("amount"), *named_bounds
    )
