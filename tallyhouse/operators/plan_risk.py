"""Monte Carlo simulation of asset account drawdowns under their recurring rules."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.cluster import (
    checkpoint,
    default_setting,
    materialize,
    get_shuffle_partitions,
)
from tallyhouse.config import ASSETS, HOME_COMMODITY, SEED, Horizon
from tallyhouse.functions.batches import group_batches_by_key
from tallyhouse.functions.columns import is_true
from tallyhouse.functions.draws import triangular_params, sample_triangular, uniform
from tallyhouse.functions.money import or_zero, total
from tallyhouse.operators.balances import ACCOUNT_KEYS
from tallyhouse.operators.filters import select_accounts
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.schedules import (
    firing_probability,
    due_dates,
    is_blank,
    is_ranged,
    filter_valid_rules,
)
from tallyhouse.schemas import TOTAL_TYPE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PERCENTILES = (10, 50, 90)
# The number of trials packed into each row as columns, and the maximum number of trial rows per shard.
_TRIALS_PER_ROW, _ROWS_PER_SHARE = 10, 20
_TRIAL_COLUMNS = [f"trial_{index}" for index in range(_TRIALS_PER_ROW)]
# An account gets one shard per this many flows, which spreads its trials across tasks.
_FLOWS_PER_SHARE = 500
# The JVM does not JIT-compile methods larger than this, and the sampling code for one row would exceed it.
_MAX_CODEGEN_METHOD_BYTES = 8000


def estimate_plan_risk(
    rules: DataFrame,
    postings: DataFrame,
    horizon: Horizon,
    trials: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Estimate minimum balance percentiles and overdraft probability for each real asset account in a recurring rule.

    Every trial starts from the `opening` balance on the day before the horizon and adds the postings that
    `project_postings` could generate, excluding one-offs. `dry_chance` is the fraction of trials that go below zero.
    """
    if trials < 1:
        raise ValueError("at least one trial is needed")
    flows = checkpoint(_asset_flows(rules))
    opening_balances = (
        select_accounts(
            postings.filter(F.col("xtn_date") < horizon.start), ASSETS.real_money()
        )
        .groupBy(*ACCOUNT_KEYS)
        .agg(total().alias("opening"))
    )
    accounts = (
        flows.select(*ACCOUNT_KEYS)
        .distinct()
        .join(opening_balances, list(ACCOUNT_KEYS), "left")
        .join(
            _simulate_drawdowns(flows, horizon, trials, seed).hint("merge"),
            list(ACCOUNT_KEYS),
            "left",
        )
        .withColumns(
            {
                "opening": or_zero("opening"),
                "dips": F.coalesce("dips", F.array_repeat(F.lit(0), trials)),
            }
        )
    )

    def to_balance(cents: Column) -> Column:
        return (F.col("opening") + cents.cast(TOTAL_TYPE) / 100).cast(TOTAL_TYPE)

    percentile_cols = (
        to_balance(F.col("dips")[math.ceil(p * trials / 100) - 1]).alias(f"low_p{p}")
        for p in _PERCENTILES
    )
    overdraft_count = F.size(F.filter("dips", lambda cents: to_balance(cents) < 0))
    return accounts.select(
        *ACCOUNT_KEYS,
        "opening",
        *percentile_cols,
        (overdraft_count / trials).alias("dry_chance"),
    )


def _asset_flows(rules: DataFrame) -> DataFrame:
    """Explode rules into one row per non-blank leg and affected asset `account` (its own and the blank leg's)."""
    leg = F.col("leg")
    blank_leg = F.get(F.filter("legs", is_blank), 0)
    accounts_by_sign = F.create_map(
        F.lit(1), leg["account"], F.lit(-1), blank_leg["account"]
    )
    flows = (
        filter_valid_rules(rules.filter(~is_true("once")))
        .select("*", F.posexplode("legs").alias("position", "leg"))
        .filter(~is_blank(leg))
        .select("*", F.explode(accounts_by_sign).alias("sign", "account"))
        .withColumns(
            {
                "commodity": F.lit(HOME_COMMODITY),
                "cents": (leg["amount"] * 100).cast("bigint"),
                "shape": F.when(
                    is_ranged(leg),
                    triangular_params(leg["low"], leg["high"], leg["peak"]),
                ),
            }
        )
    )
    return select_accounts(flows, ASSETS.real_money()).drop("payees", "legs", "leg")


def _simulate_drawdowns(
    flows: DataFrame, horizon: Horizon, trials: int, seed: int
) -> DataFrame:
    """Return each account's `dips`, sorted ascending: each trial's minimum balance minus the opening one, in cents.

    Only the flows are shuffled and sorted. Due dates and random samples are then generated and aggregated in one pass.
    """

    def sample_change(trial_col: str) -> Column:
        # The legs of one firing share their random draws, so that it balances like a real entry.
        draws = (
            uniform(seed, f"{salt} in {trial_col}", "firing", "position")
            for salt in ("amount", "amount again")
        )
        cents = F.coalesce(
            "cents",
            F.rint(100 * sample_triangular(F.col("shape"), *draws)).cast("bigint"),
        )
        is_triggered = (
            uniform(seed, f"gate in {trial_col}", "firing") < firing_probability()
        )
        return F.coalesce(F.when(is_triggered, F.col("sign") * cents), F.lit(0)).alias(
            trial_col
        )

    first_trials = F.sequence(
        F.col("share") * _TRIALS_PER_ROW,
        F.lit(trials - 1),
        F.col("shares") * _TRIALS_PER_ROW,
    )
    day_offset = F.datediff("xtn_date", F.lit(horizon.start)).alias("day")
    changes = (
        due_dates(_shard_by_trials(flows, trials), horizon)
        .select("*", F.posexplode(first_trials).alias("row", "first"))
        .withColumn("firing", F.xxhash64("rule_id", "xtn_date", "first"))
        .select(
            *ACCOUNT_KEYS,
            "share",
            "row",
            "first",
            day_offset,
            *map(sample_change, _TRIAL_COLUMNS),
        )
    )
    schema = StructType(
        [
            *flows.select(*ACCOUNT_KEYS).schema,
            *StructType.fromDDL("dips array<decimal(38,0)>"),
        ]
    )
    with default_setting(
        flows.sparkSession,
        "spark.sql.codegen.hugeMethodLimit",
        _MAX_CODEGEN_METHOD_BYTES,
    ):
        shard_drawdowns = materialize(
            changes.mapInArrow(partial(_aggregate_shards, trials), schema)
        )
    return shard_drawdowns.groupBy(*ACCOUNT_KEYS).agg(
        F.sort_array(F.flatten(F.collect_list("dips"))).alias("dips")
    )


def _shard_by_trials(flows: DataFrame, trials: int) -> DataFrame:
    """Replicate flows for each shard (`share`) of their account's trials, keeping each shard's rows contiguous."""
    num_rows = math.ceil(trials / _TRIALS_PER_ROW)
    target_shards = F.greatest(
        F.ceil(F.count("*") / _FLOWS_PER_SHARE),
        F.lit(math.ceil(num_rows / _ROWS_PER_SHARE)),
    )
    shard_counts = flows.groupBy(*ACCOUNT_KEYS).agg(
        F.least(target_shards, F.lit(num_rows)).cast("int").alias("shares")
    )
    return (
        null_safe_join(flows, shard_counts.hint("merge"), ACCOUNT_KEYS)
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .repartition(get_shuffle_partitions(flows.sparkSession), *ACCOUNT_KEYS, "share")
        .sortWithinPartitions(*ACCOUNT_KEYS, "share")
    )


def _aggregate_shards(
    trials: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in group_batches_by_key(batches, [*ACCOUNT_KEYS, "share"]):
        yield _compute_shard_drawdowns(shard_batches, trials)


def _compute_shard_drawdowns(
    shard_batches: Iterable[pa.RecordBatch], trials: int
) -> pa.RecordBatch:
    """Return one row with a shard's account keys and `dips`. Only one sum per day and trial is kept in memory."""
    trial_offsets = np.arange(_TRIALS_PER_ROW)
    width = _TRIALS_PER_ROW * _ROWS_PER_SHARE
    sums = np.zeros(0, np.int64)
    first_trials = np.full(_ROWS_PER_SHARE, trials)
    days = set()
    sum_bound = 0
    for batch in shard_batches:
        day, row, first_trial = (
            batch[name].to_numpy().astype(np.int64) for name in ("day", "row", "first")
        )
        cents = np.concatenate(
            [batch[trial_col].to_numpy() for trial_col in _TRIAL_COLUMNS]
        )
        sums = np.concatenate(
            [sums, np.zeros(max(0, (day.max() + 1) * width - len(sums)), sums.dtype)]
        )
        sum_bound += int(np.abs(cents).max()) * len(batch)
        if sum_bound > np.iinfo(np.int64).max:
            # Fall back to Python integers to keep the sums exact when they could overflow int64.
            sums = sums.astype(object)
            cents = cents.astype(object)
        np.add.at(
            sums,
            np.add.outer(trial_offsets, day * width + row * _TRIALS_PER_ROW).ravel(),
            cents,
        )
        first_trials[row] = first_trial
        days.update(day[row == 0].tolist())
    minima = sums.reshape(-1, width)[sorted(days)].cumsum(axis=0).min(axis=0, initial=0)
    valid_minima = minima[np.add.outer(first_trials, trial_offsets).ravel() < trials]
    decimal_type = pa.decimal128(38, 0)
    drawdowns = (
        pa.array(valid_minima.tolist(), decimal_type)
        if valid_minima.dtype == object
        else pa.array(valid_minima).cast(decimal_type)
    )
    return (
        batch.select(ACCOUNT_KEYS)
        .take([0])
        .append_column("dips", pa.ListArray.from_arrays([0, len(drawdowns)], drawdowns))
    )
