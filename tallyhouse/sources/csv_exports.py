"""Strict parsing and validation of untrusted external CSV exports.

Spark's CSV reader is permissive: it skips blank lines, accepts stray quotes and drops excess
decimal places. An export replaces a book's postings and must be rejected for any of these
problems, so its records are split and cast with strict column expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.columns import evaluated_once, first_matching_label
from tallyhouse.functions.dates import parse_journal_date
from tallyhouse.functions.text import count_occurrences
from tallyhouse.operators.filters import assert_no_faults
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.versions import diff_versions
from tallyhouse.schemas import CENT_DECIMALS, POSTING_FIELDS, WHOLE_DIGITS
from tallyhouse.sources.files import TextFiles, add_running_totals, concat_ordered_lines

_EXPORT_KEYS = ("export_id", "book_id")
_PART_KEYS = (*_EXPORT_KEYS, "part")

# Validation errors in priority order. Only the first that applies to an export is reported.
_FAULT_TYPES = ("empty", "syntax", "date", "amount", "cleared")

# A record ends at an unquoted line feed. A field is either fully quoted or has no quotes or line breaks.
_RECORD_PATTERN = r'\G(?!\z)((?:[^"\n]++|"[^"]*+"?)*+)\n?'
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"\r\n]*+)'


def read_records(
    files: TextFiles, scale: int = CENT_DECIMALS, escape: str = '"'
) -> DataFrame:
    """Parse each record into typed fields and a `fault` (null if valid). An empty export also yields one row.

    Amounts keep `scale` decimal places; an amount that needs more is invalid. `escape` is the character that
    escapes a quote inside a field.
    """

    def normalize_escaped_quotes(df: DataFrame, col_name: str) -> DataFrame:
        return (
            df
            if escape == '"'
            else df.withColumn(
                col_name, F.replace(col_name, F.lit(f'{escape}"'), F.lit('""'))
            )
        )

    records = _split_whole_files(normalize_escaped_quotes(files.bodies, "body"))
    if files.lines is not None:
        records = records.unionByName(
            _group_lines_into_records(normalize_escaped_quotes(files.lines, "line"))
        )

    record = F.col("record")
    trimmed_record = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G{_FIELD_PATTERN},"), 1
    )
    tokenized_records = (
        records.withColumn("record", trimmed_record)
        .withColumn("fields", evaluated_once(fields))
        .withColumn("values", evaluated_once(F.transform("fields", _unquote)))
        .withColumns(
            {name: F.get("values", index) for index, name in enumerate(POSTING_FIELDS)}
        )
    )
    is_malformed = (F.size("fields") != len(POSTING_FIELDS)) | (
        F.array_join("fields", ",") != record
    )
    is_valid_amount = F.col("amount").rlike(
        rf"\A-?0*[0-9]{{1,{WHOLE_DIGITS}}}(?:\.(?=[0-9])[0-9]{{0,{scale}}}0*)?\z"
    )
    fault = first_matching_label(
        {
            "empty": record.isNull(),
            "syntax": is_malformed,
            "date": F.col("xtn_date").isNotNull()
            & parse_journal_date("xtn_date").isNull(),
            "amount": ~is_valid_amount,
            "cleared": F.length("cleared") > 1,
        }
    )
    amount = F.when(
        is_valid_amount,
        F.col("amount").cast(f"decimal({WHOLE_DIGITS + scale},{scale})"),
    )
    typed_columns = {
        "xtn_date": parse_journal_date("xtn_date"),
        "amount": amount,
        "fault": fault,
    }
    return tokenized_records.select(
        *_EXPORT_KEYS,
        *(
            typed_columns.get(name, F.col(name)).alias(name)
            for name in (*POSTING_FIELDS, "fault")
        ),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _split_whole_files(bodies: DataFrame) -> DataFrame:
    """Split whole files into records at unquoted line feeds, without a shuffle."""
    body = F.col("body")
    terminated_body = F.when(body.endswith("\n"), body).when(
        body != "", F.concat(body, F.lit("\r\n"))
    )
    return bodies.select(
        *_EXPORT_KEYS,
        F.explode_outer(
            F.regexp_extract_all(terminated_body, F.lit(_RECORD_PATTERN), 1)
        ).alias("record"),
    )


def _group_lines_into_records(lines: DataFrame) -> DataFrame:
    """Group the lines of large files into records. A record starts after an even number of quotes.

    An unmatched quote would merge all subsequent lines into one record, so quoting is first validated
    line by line. An export that fails is reduced to a single malformed record.
    """
    quote_count = count_occurrences("line", '"')
    starts_quoted = (F.col("quotes") - quote_count) % 2 == 1
    ends_quoted = F.col("quotes") % 2 == 1
    balanced_line = F.concat_ws(
        "", F.when(starts_quoted, '"'), "line", F.when(ends_quoted, '"')
    )
    has_valid_quoting = balanced_line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
    )
    ends_with_lf = F.sum(F.octet_length("line") + 1) == F.max("file_size")
    ends_with_cr = F.max_by(F.col("line").endswith("\r"), F.struct("block", "position"))
    is_valid = (
        F.bool_and(has_valid_quoting)
        & (F.max("quotes") % 2 == 0)
        & (ends_with_lf | ~ends_with_cr)
    )

    lines_with_counts = checkpoint(
        add_running_totals(lines, _PART_KEYS, quotes=quote_count)
    )
    validation_results = lines_with_counts.groupBy(*_PART_KEYS).agg(
        is_valid.alias("sound")
    )
    malformed_parts = checkpoint(
        validation_results.filter(~F.col("sound")).select(
            *_PART_KEYS, F.lit('"').alias("record")
        )
    )
    valid_lines = null_safe_join(lines_with_counts, malformed_parts, _PART_KEYS, "anti")
    numbered_lines = add_running_totals(
        valid_lines, _PART_KEYS, record_no=(~starts_quoted).cast("int")
    )
    records = numbered_lines.groupBy(*_PART_KEYS, "record_no").agg(
        concat_ordered_lines().alias("record")
    )
    return records.drop("record_no").unionByName(malformed_parts).drop("part")


def check_exports(records: DataFrame) -> DataFrame:
    """Aggregate the output of `read_records` into one row per export with `valid`, `fault` and `record_count`."""
    fault = first_matching_label(
        {name: F.bool_or(F.col("fault") == name) for name in _FAULT_TYPES}
    )
    is_valid = F.col("fault").isNull()
    return (
        records.groupBy(*_EXPORT_KEYS)
        .agg(fault.alias("fault"), F.count("*").alias("records"))
        .select(
            *_EXPORT_KEYS,
            is_valid.alias("valid"),
            "fault",
            F.when(is_valid, F.col("records")).alias("record_count"),
        )
    )


def parse_postings_strict(records: DataFrame) -> DataFrame:
    """Return the records as postings, failing the job if any record is invalid."""
    return assert_no_faults(records, *_EXPORT_KEYS)


def read_exports(files: TextFiles) -> DataFrame:
    """Return one posting per record of each valid export. Only validation results are kept between the two passes."""
    valid_exports = checkpoint(check_exports(read_records(files)).filter("valid"))
    return parse_postings_strict(read_records(files.only(valid_exports)))


def diff_exports(files: TextFiles) -> DataFrame:
    """Return the records whose occurrence count changed between consecutive valid exports of a book."""
    records = checkpoint(read_records(files))
    valid_exports = files.catalog.join(
        check_exports(records).filter("valid"), "export_id", "semi"
    )
    return diff_versions(
        records.drop("fault"), valid_exports, "export_id", ["book_id"], "exported_at"
    )
