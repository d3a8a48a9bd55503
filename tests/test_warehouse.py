import re
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.cluster import IterationCheckpointer, get_shared_dir
from tallyhouse.sources import warehouse as module
from tallyhouse.sources.warehouse import BUCKETS_SETTING, Table, Warehouse
from tests.helpers import assert_same_rows, get_physical_plan, settings

KEYED_TABLE = Table("keyed", "key")
LOG_TABLE = Table("log", "key")


@pytest.fixture
def rows(spark):
    def build_df(*pairs):
        values = ", ".join(
            f"({'NULL' if key is None else key}, {value})" for key, value in pairs
        )
        return spark.sql(
            f"SELECT /*+ COALESCE(1) */ int(col1) AS key, col2 AS value FROM VALUES {values}"
        )

    return build_df


def test_writes_become_visible_atomically_on_commit(spark, target, rows):
    writer = Warehouse(spark, target)
    writer.replace(KEYED_TABLE, rows((1, 1)))
    writer.commit()
    writer.replace(KEYED_TABLE, rows((2, 2)))
    writer.replace(LOG_TABLE, rows((3, 3)))
    pre_commit_reader = Warehouse(spark, target)
    writer.commit({"batch": 5})

    assert_same_rows(pre_commit_reader.read("keyed"), [(1, 1)])
    assert not pre_commit_reader.has("log") and pre_commit_reader.mark("batch") is None
    reader = Warehouse(spark, target)
    assert_same_rows(reader.read("keyed").union(reader.read("log")), [(2, 2), (3, 3)])
    assert reader.mark("batch") == 5
    assert len(reader.unused_parts()) == 1


def test_read_returns_latest_rows_in_single_scan_after_many_writes(
    spark, target, rows, monkeypatch
):
    monkeypatch.setattr(module, "_MAX_PARTS", 3)
    rng, warehouse, latest, appended = Random(1), Warehouse(spark, target), {}, []
    for batch_id in range(9):
        pairs = [(key, batch_id) for key in rng.choices([None, *range(5)], k=3)]
        latest |= {key: [pair for pair in pairs if pair[0] == key] for key, _ in pairs}
        appended += pairs
        # The first write fixes the bucket count, regardless of later session settings.
        with settings(spark, {BUCKETS_SETTING: 2 + batch_id}):
            warehouse.upsert(KEYED_TABLE, rows(*pairs), ["key"])
            warehouse.append(LOG_TABLE, rows(*pairs))
    warehouse.commit()

    reader = Warehouse(spark, target)
    assert_same_rows(
        reader.read("keyed"), [pair for pairs in latest.values() for pair in pairs]
    )
    assert_same_rows(
        reader.lookup(KEYED_TABLE, rows((None, 0), (3, 0), (3, 1)).select("key")),
        latest[None] + latest[3],
    )
    assert_same_rows(reader.read("log"), appended)
    assert len(reader.folders("keyed")) <= 2 and len(reader.folders("log")) <= 2 * 3
    for name in ("keyed", "log"):
        assert re.findall(
            "FileScan|Join|Union|Exchange", get_physical_plan(reader.read(name))
        ) == ["FileScan"]


def test_lookup_and_upsert_touch_only_affected_partitions(spark, target):
    table = Table("totals", "book_id", by_month=True)
    warehouse = Warehouse(spark, target)
    df = spark.sql(
        "SELECT id book_id, explode(array(DATE '2011-06-01', NULL)) xtn_month, 1 n FROM range(40)"
    )
    with settings(spark, {BUCKETS_SETTING: 48}):
        warehouse.replace(table, df)
    initial_dirs = set(warehouse.folders("totals"))
    updates_df = df.filter("book_id = 7 AND xtn_month IS NULL")
    assert (
        len(initial_dirs) == 8
        and len(warehouse.lookup(table, updates_df.drop("n")).inputFiles()) == 1
    )
    warehouse.upsert(table, updates_df, ["book_id", "xtn_month"])
    assert len(initial_dirs & set(warehouse.folders("totals"))) == 7
    warehouse.upsert(table, updates_df, ["book_id"])
    assert len(initial_dirs & set(warehouse.folders("totals"))) == 6
    assert_same_rows(
        warehouse.read("totals"), df.filter("book_id <> 7 OR xtn_month IS NULL")
    )


def test_second_concurrent_commit_is_rejected(spark, target, rows):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    first_writer.replace(KEYED_TABLE, rows((1, 1)))
    second_writer.replace(KEYED_TABLE, rows((2, 2)))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert_same_rows(Warehouse(spark, target).read("keyed"), [(1, 1)])


def test_raises_on_missing_table_or_column(spark, target, rows):
    warehouse = Warehouse(spark, target)
    with pytest.raises(LookupError):
        warehouse.read("keyed")
    warehouse.replace(KEYED_TABLE, rows((1, 1)))
    with pytest.raises(AnalysisException, match="value"):
        warehouse.upsert(KEYED_TABLE, rows((1, 1)).drop("value"), ["key"])


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(1))
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    assert_same_rows(checkpointer.store(first_df.selectExpr("id + 1 AS id")), [(1,)])
    assert files and not any(file.exists() for file in files)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
