import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.journals import journal_text, number_entries, write_journal
from tests.helpers import assert_same_rows, get_physical_plan, settings


@pytest.fixture
def texts(spark):
    """Return journal entries exploded from a single row, so that Spark underestimates their size."""
    txn_id = F.col("txn_id")
    entries_df = spark.range(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(299))).alias("txn_id")
    )
    entry_cols = {
        "book_id": txn_id % 3,
        "xtn_date": F.lit(date(2011, 1, 1)),
        "payee": txn_id.cast("string"),
        "legs": F.array(
            F.struct(F.lit("A").alias("account"), F.lit(0).alias("amount"))
        ),
    }
    return journal_text(entries_df.withColumns(entry_cols), ["book_id"], "txn_id")


def test_numbering_does_not_broadcast_entries(texts):
    numbered_df = number_entries(texts, ["book_id"])
    assert not re.search(
        r"\) BroadcastExchange\nInput .*entry_text",
        get_physical_plan(numbered_df, "formatted"),
    )
    assert_same_rows(
        numbered_df.select("txn_id", "entry_no"),
        [(txn_id, txn_id // 3 + 1) for txn_id in range(300)],
    )


def test_write_journal_writes_all_batches_and_rejects_existing_directory(
    spark, texts, target
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        write_journal(texts, target, ["book_id"])
    with pytest.raises(FileExistsError):
        write_journal(texts, target, ["book_id"])
    actual_text = "".join(
        part.read_text() for part in sorted(Path(target, "book_id=1").iterdir())
    )
    assert actual_text == "".join(
        f"2011/01/01 * {txn_id}\n    A    $0.00\n" for txn_id in range(1, 300, 3)
    )
