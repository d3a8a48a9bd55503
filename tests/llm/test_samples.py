import pytest

from tallyhouse.llm.samples import bounded_sample
from tests.helpers import assert_same_rows, collect_tuples


@pytest.mark.parametrize("distinct", [0, 1, 100, 5_000])
@pytest.mark.parametrize("copies", [1, 40])
def test_duplicates_do_not_reduce_sample_size(spark, distinct, copies):
    df = spark.range(distinct * copies).selectExpr(f"id div {copies} AS doc_id")
    sample = collect_tuples(bounded_sample(df, 100))
    assert len(sample) == len(set(sample)) == min(distinct, 100)


def test_sample_does_not_depend_on_partitioning(spark):
    df = spark.range(30_000).selectExpr("id % 7000 AS doc_id")
    assert_same_rows(
        bounded_sample(df.coalesce(1), 100), bounded_sample(df.repartition(7), 100)
    )
