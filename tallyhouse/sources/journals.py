"""Read, validate and write plain-text journals.

An entry consists of a header and one indented line per posting. At most one posting may omit its amount:

    2008/01/03 * Corner Cafe
        Expenses:Food:Lunch    $7.45
        Assets:Checking
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, materialize, get_shuffle_partitions
from tallyhouse.config import CLEARED, HOME_COMMODITY
from tallyhouse.functions.columns import evaluated_once, first_matching_label, is_true
from tallyhouse.functions.dates import format_journal_date, parse_journal_date
from tallyhouse.functions.money import sum_amounts, format_money
from tallyhouse.operators.entries import validate_entries, explode_postings
from tallyhouse.operators.filters import with_values, assert_no_faults
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.versions import diff_versions
from tallyhouse.schemas import MONEY_TYPE, RULE_NUMBER_LIMIT
from tallyhouse.sources.files import TextFiles, add_running_totals, concat_ordered_lines
from tallyhouse.sources.storage import write_lines

_FILE_COLUMNS = ("file_id", "book_id", "file_name")

# Journal entry format.
_POSTING_SEPARATOR = "    "
_DATE_WIDTH = len("YYYY/MM/DD")
_CLEARED_SEPARATOR = f" {CLEARED} "
_POSTING_PATTERN = rf"\A{_POSTING_SEPARATOR}[^ \t]++(?: [^ \t]++)*+(?:{_POSTING_SEPARATOR}\$-?[0-9]{{1,12}}\.[0-9]{{2}})?\z"

# Trailing whitespace is ignored. Any non-blank, unindented line starts a new entry.
_NON_WHITESPACE_PATTERN = r"[^ \t\r\n]"
_ENTRY_START_PATTERN = rf"(?![ \t])[ \t\r]*+{_NON_WHITESPACE_PATTERN}"
_TRAILING_WHITESPACE_PATTERN = r"(?<![ \t\r])[ \t\r]++(?=\n|\z)"


def read_entries(files: TextFiles) -> DataFrame:
    """Return one row per entry with `entry_no`, `line_no`, `xtn_date`, `payee`, `legs` and `fault` (null if valid).

    Lines before the first header are grouped into entry 0. A blank file also produces a single entry 0.
    """
    entries = _split_whole_files(files.bodies)
    if files.lines is not None:
        entries = entries.unionByName(_group_lines_into_entries(files.lines))

    lines = F.array_remove(
        F.split(F.regexp_replace("text", _TRAILING_WHITESPACE_PATTERN, ""), "\n"), ""
    )
    header = F.get("lines", 0)
    postings = F.slice("lines", 2, F.size("lines"))
    has_cleared_marker = (
        F.substring(header, _DATE_WIDTH + 1, len(_CLEARED_SEPARATOR))
        == _CLEARED_SEPARATOR
    )
    payee = F.substr(header, F.lit(_DATE_WIDTH + len(_CLEARED_SEPARATOR) + 1))
    is_well_formed = has_cleared_marker & F.forall(
        postings, lambda line: line.rlike(_POSTING_PATTERN)
    )
    parsed = entries.withColumn("lines", evaluated_once(lines)).withColumns(
        {
            "xtn_date": F.when(
                has_cleared_marker,
                parse_journal_date(F.left(header, F.lit(_DATE_WIDTH))),
            ),
            "payee": F.when(has_cleared_marker, payee),
            "legs": F.when(is_well_formed, F.transform(postings, _leg)),
        }
    )
    null_amount_count = F.size(F.filter("legs", lambda leg: leg["amount"].isNull()))
    fault = first_matching_label(
        {
            "empty": header.isNull(),
            "orphan": F.col("entry_no") == 0,
            "header": F.col("xtn_date").isNull(),
            "posting": F.col("legs").isNull(),
            "no_amount": null_amount_count == F.size("legs"),
            "many_blanks": null_amount_count > 1,
            "unbalanced": (null_amount_count == 0) & (sum_amounts("legs.amount") != 0),
        }
    )
    validated = parsed.withColumn("fault", evaluated_once(fault))
    return validated.select(
        *_FILE_COLUMNS, "entry_no", "line_no", "xtn_date", "payee", "legs", "fault"
    )


def _leg(line: Column) -> Column:
    account, amount_text = (
        F.split_part(line, F.lit(_POSTING_SEPARATOR), F.lit(part)) for part in (2, 3)
    )
    amount = F.when(amount_text != "", F.substr(amount_text, F.lit(2)).cast(MONEY_TYPE))
    return F.struct(account.alias("account"), amount.alias("amount"))


def _split_whole_files(bodies: DataFrame) -> DataFrame:
    """Split whole files into one `text` row per entry, without a shuffle."""
    body = F.coalesce("body", F.lit(""))
    entry_texts = F.split(F.concat(F.lit("\n"), body), rf"\n(?={_ENTRY_START_PATTERN})")
    header_line_numbers = F.transform(
        F.split(body, "\n"),
        lambda line, index: F.when(_is_entry_start(line), index + 1),
    )
    first_line_number = F.when(
        body.rlike(_NON_WHITESPACE_PATTERN),
        F.size(F.split(F.regexp_extract(body, r"\A[ \t\r\n]*", 0), "\n")),
    )
    line_numbers = F.array_prepend(
        F.array_compact(header_line_numbers), first_line_number
    )
    return (
        bodies.select(
            *_FILE_COLUMNS,
            F.arrays_zip(
                entry_texts.alias("text"), line_numbers.alias("line_no")
            ).alias("entries"),
        )
        .select(
            *_FILE_COLUMNS, F.posexplode_outer("entries").alias("entry_no", "entry")
        )
        .select(*_FILE_COLUMNS, "entry_no", "entry.line_no", "entry.text")
        .filter(
            (F.col("entry_no") > 0)
            | F.col("line_no").isNull()
            | F.col("text").rlike(_NON_WHITESPACE_PATTERN)
        )
    )


def _group_lines_into_entries(lines: DataFrame) -> DataFrame:
    """Group the lines of large files into one `text` row per entry."""
    is_non_blank = F.col("line").rlike(_NON_WHITESPACE_PATTERN)
    # Lines before the first header are always invalid and may span the whole file, so keep only one of them.
    text = F.coalesce(
        F.min(F.when(F.col("entry_no") == 0, F.col("line"))),
        concat_ordered_lines(F.col("entry_no") > 0),
    )
    entries = (
        add_running_totals(
            lines,
            _FILE_COLUMNS,
            line_no=F.lit(1),
            entry_no=_is_entry_start(F.col("line")).cast("int"),
        )
        .filter(is_non_blank)
        .groupBy(*_FILE_COLUMNS, F.col("entry_no").cast("int").alias("entry_no"))
        .agg(F.min("line_no").cast("int").alias("line_no"), text.alias("text"))
    )
    blank_files = (
        lines.groupBy(*_FILE_COLUMNS)
        .agg(F.bool_or(is_non_blank).alias("has_text"))
        .filter(~F.col("has_text"))
        .select(*_FILE_COLUMNS, F.lit(0).alias("entry_no"), F.lit("").alias("text"))
    )
    return entries.unionByName(blank_files, allowMissingColumns=True)


def _is_entry_start(line: Column) -> Column:
    return line.rlike(rf"\A{_ENTRY_START_PATTERN}")


def get_invalid_entries(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the invalid entries from `read_entries` with their file, line number and failure reason."""
    return with_values(entries, "fault").select(
        "file_id", "entry_no", "book_id", "line_no", "fault", *extra_cols
    )


def entry_postings(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode `read_entries` output into postings and infer missing amounts. An invalid entry fails the job."""
    columns = (
        "book_id",
        "xtn_date",
        "note",
        "account",
        "commodity",
        "amount",
        "cleared",
        "inferred",
    )
    postings = explode_postings(assert_no_faults(entries, "file_name", "entry_no"))
    return postings.select("file_id", "entry_no", "posting_idx", *columns, *extra_cols)


def read_journal(files: TextFiles) -> DataFrame:
    """Return one row per posting, skipping files with invalid entries. Only the valid file list is checkpointed."""
    invalid_files = (
        get_invalid_entries(read_entries(files)).select("file_id").distinct()
    )
    return entry_postings(
        read_entries(
            files.only(checkpoint(files.catalog.join(invalid_files, "file_id", "anti")))
        )
    )


def diff_journals(files: TextFiles) -> DataFrame:
    """Return the postings whose occurrence count changed between consecutive valid versions of a file."""
    entries = checkpoint(read_entries(files))
    valid_files = files.catalog.join(
        get_invalid_entries(entries).select("file_id").distinct(), "file_id", "anti"
    )
    postings = explode_postings(entries.filter(F.col("fault").isNull()))
    diff_input = postings.select(
        "file_id", "book_id", "xtn_date", "note", "account", "amount"
    )
    return diff_versions(
        diff_input, valid_files, "file_id", ["book_id", "file_name"], "saved_at"
    )


def is_writable_payee(payee: Column) -> Column:
    """Check that the payee can be written on a header line: non-empty, with no control characters."""
    return is_true(payee.rlike(r"\A *+[^\x00-\x1f]+\z"))


def is_writable_account(account: Column) -> Column:
    """Check that the account name can be parsed unambiguously between the indent and the amount."""
    return is_true(account.rlike(r"\A[^\x00-\x20]++(?: [^\x00-\x20]++)*+\z"))


def is_writable_amount(amount: Column) -> Column:
    """Check that the amount is null or within the journal's digit limit after rounding to cents."""
    return amount.isNull() | is_true(
        F.abs(amount.try_cast(MONEY_TYPE)) < int(RULE_NUMBER_LIMIT)
    )


def validate_entries_for_write(entries: DataFrame) -> DataFrame:
    """Add a `fault` column with the reason a typed entry cannot be written to a journal, or null if it can."""
    fault = first_matching_label(
        {
            "no_date": F.col("xtn_date").isNull(),
            "commodity": F.exists(
                "legs",
                lambda leg: leg["amount"].isNotNull()
                & ~leg["commodity"].eqNullSafe(HOME_COMMODITY),
            ),
            "payee": ~is_writable_payee(F.col("payee")),
            "account": ~F.forall("legs.account", is_writable_account),
        }
    )
    return validate_entries(entries).withColumn("fault", F.coalesce("fault", fault))


def journal_text(
    entries: DataFrame, journal_keys: Sequence[str], tie_break: str
) -> DataFrame:
    """Replace `payee` and `legs` with the rendered `entry_text`, sorted by journal and date.

    Entries are range-partitioned and sorted before rendering, so a large journal spans multiple partitions.
    """
    header = F.concat(
        format_journal_date("xtn_date"), F.lit(_CLEARED_SEPARATOR), "payee"
    )
    postings = F.transform(
        "legs",
        lambda leg: F.concat(
            F.lit(_POSTING_SEPARATOR),
            leg["account"],
            F.lit(_POSTING_SEPARATOR),
            format_money(leg["amount"]),
        ),
    )
    sort_cols = [*journal_keys, "xtn_date", tie_break]
    new_cols = {
        "entry_text": F.concat_ws("\n", header, postings),
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_entries = entries.repartitionByRange(
        get_shuffle_partitions(entries.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return checkpoint(sorted_entries.withColumns(new_cols).drop("payee", "legs"))


def number_entries(entry_texts: DataFrame, journal_keys: Sequence[str]) -> DataFrame:
    """Add a per-journal `entry_no` to `journal_text` output, offset by the entry counts of preceding partitions."""
    preceding_window = (
        Window.partitionBy(*journal_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum("entries").over(preceding_window)) + 1 - F.col("first")
    partition_stats = entry_texts.groupBy(*journal_keys, "_range").agg(
        F.count("*").alias("entries"), F.min("_place").alias("first")
    )
    offsets = broadcast_if_small(
        materialize(
            partition_stats.select(*journal_keys, "_range", offset.alias("_shift"))
        )
    )
    numbered = entry_texts.join(offsets, [*journal_keys, "_range"]).withColumn(
        "entry_no", F.col("_place") + F.col("_shift")
    )
    return numbered.drop("_range", "_place", "_shift")


def write_journal(
    entry_texts: DataFrame, folder: str, journal_keys: Sequence[str]
) -> None:
    """Write `journal_text` output to a new directory, partitioned by journal, without a shuffle.

    A large journal is split at entry boundaries into multiple files whose names sort in entry order.
    """
    write_lines(
        entry_texts.sortWithinPartitions(*journal_keys, "_place"),
        "entry_text",
        folder,
        journal_keys,
    )
