"""Load exports with sub-cent precision, such as fractional shares, without rounding the amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.export_reloads import validate_exports, rejected_exports
from tallyhouse.plans.steps import require_arguments, run_concurrently
from tallyhouse.schemas import CENT_DECIMALS
from tallyhouse.sources.csv_exports import read_records, parse_postings_strict
from tallyhouse.sources.files import CSV_EXPORTS, read_files
from tallyhouse.sources.warehouse import Table, Warehouse

HOLDING_POSTINGS = Table("holding_postings")
REJECTED = Table("rejected_holding_exports")

# A larger scale would leave no room for a sum's 10 extra integer digits within Spark's maximum precision of 38.
MAX_DECIMALS = 12


def load_holdings(
    spark: SparkSession, source: str, target: str, decimals: int = CENT_DECIMALS
) -> DataFrame:
    """Store the postings of every export that is valid at the given scale and return holdings per export."""
    require_arguments(source=source, target=target)
    if not 0 <= decimals <= MAX_DECIMALS:
        raise ValueError(f"amounts can have from 0 to {MAX_DECIMALS} decimals")
    warehouse = Warehouse(spark, target)
    files = read_files(spark, source, CSV_EXPORTS)
    exports = validate_exports(files, decimals)
    postings = parse_postings_strict(
        read_records(files.only(exports.filter("valid")), decimals)
    )
    run_concurrently(
        spark,
        lambda: warehouse.replace(HOLDING_POSTINGS, postings),
        lambda: warehouse.replace(REJECTED, rejected_exports(exports)),
    )
    warehouse.commit()
    return compute_holdings(warehouse.read(HOLDING_POSTINGS.name))


def compute_holdings(postings: DataFrame) -> DataFrame:
    """Sum the exact `quantity` by export, account and commodity, and count amounts with sub-cent precision."""
    return postings.groupBy("export_id", "account", "commodity", "book_id").agg(
        F.sum("amount").alias("quantity"),
        F.count("*").alias("posting_count"),
        F.count_if(F.col("amount") != F.round("amount", CENT_DECIMALS)).alias(
            "fine_count"
        ),
    )
