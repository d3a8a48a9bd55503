from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import settings, get_shuffled_columns


@pytest.fixture
def shuffled(spark, monkeypatch) -> Iterator[list[str]]:
    """Record the columns shuffled by Parquet writes and checkpoints, with auto-broadcast off to simulate large tables."""
    columns, df_class = [], type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def parquet_spy(writer, *args, **kwargs):
        columns.extend(get_shuffled_columns(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: columns.extend(get_shuffled_columns(df)) or original_checkpoint(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield columns
