"""Read and write postings as headerless, eight-field CSV, partitioned into `book_id=N` directories.

An unquoted empty field is null and a quoted one is the empty string. Quotes inside a field are escaped by doubling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_journal_date
from tallyhouse.schemas import CENT_DECIMALS, POSTING_FIELDS
from tallyhouse.sources.csv_exports import read_records, parse_postings_strict
from tallyhouse.sources.files import CSV_EXPORTS, read_files
from tallyhouse.sources.storage import write_lines


def write_postings_csv(
    postings: DataFrame, folder: str, records_per_file: int = 100_000
) -> None:
    """Write postings to a new directory, as one export per book that `reload_csv_exports` can load.

    A large book is split across multiple tasks and files, which are read back as a single export.
    """

    def format_field(name: str) -> Column:
        value = (
            format_journal_date(name)
            if name == "xtn_date"
            else F.col(name).cast("string")
        )
        if POSTING_FIELDS[name] == "string":
            value = F.concat(
                F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
            )
        return F.coalesce(value, F.lit(""))

    record = F.concat_ws(",", *map(format_field, POSTING_FIELDS)).alias("record")
    records = postings.select("book_id", record).hint("rebalance", "book_id")
    # Sort deterministically so that a retried task writes the same records to the same files.
    write_lines(
        records.sortWithinPartitions("book_id", "record"),
        "record",
        folder,
        ["book_id"],
        records_per_file,
    )


def read_postings_csv(
    spark: SparkSession, source: str, decimals: int = CENT_DECIMALS, escape: str = '"'
) -> DataFrame:
    """Read the records of all CSV files in `source`, each with its `book_id`. A malformed record fails the job.

    `escape` is the character that escapes a quote inside a field. To quarantine malformed files instead, use
    `csv_exports.read_exports`, which applies the same parsing.
    """
    return parse_postings_strict(
        read_records(read_files(spark, source, CSV_EXPORTS), decimals, escape)
    ).drop("export_id")
