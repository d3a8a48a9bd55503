"""Suggests rewrite rules that map a book's variant account names to their canonical names.

A name is a variant if a similar name in the same book is used far more often. Candidates are matched on
blocking keys, keeping only the most frequent account per key as the target, to avoid an all-pairs comparison.
Budget envelopes and real accounts are never mapped to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, ensure_parallelism
from tallyhouse.functions.accounts import is_virtual
from tallyhouse.functions.columns import evaluated_once, first_matching_label
from tallyhouse.functions.text import normalize_text, count_occurrences, remove_char_at
from tallyhouse.operators.filters import with_values
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordered import get_first_per_group, rank_rows
from tallyhouse.operators.rewrites import (
    NAME,
    join_matching_rules,
    get_first_matching_rules,
)

# Ways a variant can differ from its canonical name, ordered from highest to lowest confidence.
_REASONS = ("spelling", "typo", "detail", "prefix")


def suggest_account_rewrites(
    postings: DataFrame, rules: DataFrame, min_posting_ratio: int = 5
) -> DataFrame:
    """Return proposed rules in the `account_rewrites` schema, without IDs, each with a `reason` and posting counts.

    A canonical account has at least `min_posting_ratio` times as many postings as each of its variants. Names
    already rewritten by the book's `rules` are skipped. If a rule cannot exclude other names that contain the
    variant, `withheld` gives the reason and the proposal is left for manual review. Applying all remaining
    proposals changes only variant names.
    """
    names = checkpoint(
        with_values(postings, "account")
        .groupBy(*NAME)
        .agg(F.count("*").alias("postings"))
        .withColumns(
            {
                "plain": _normalize_account_name("account"),
                "is_envelope": is_virtual("account"),
            }
        )
    )
    renamed = get_first_matching_rules(names, rules).select(
        *NAME, F.col("becomes").alias("renamed")
    )
    names = checkpoint(
        names.join(renamed, list(NAME), "left").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    proposals = checkpoint(
        _select_best_targets(checkpoint(_find_related_names(names, min_posting_ratio)))
    )
    with_exclusions = checkpoint(
        _with_unless_text(proposals, names).withColumn(
            "longest_first", -F.length("match_text")
        )
    )
    return rank_rows(
        with_exclusions, ["book_id"], ["longest_first", "match_text"], "rule_order"
    ).select(
        "book_id",
        F.col("rule_order").cast("int"),
        "match_text",
        "unless_text",
        "becomes",
        "reason",
        "stray_postings",
        "usual_postings",
        "withheld",
    )


def _normalize_account_name(account: str) -> Column:
    """Normalize case and remove padding, brackets, empty levels and any text after an unclosed bracket."""
    without_brackets = F.regexp_replace(
        normalize_text(account), r"(?<=.)\[[^\]]*\z|[\[\]()]", ""
    )
    return F.btrim(F.regexp_replace(without_brackets, "[ :]*:[ :]*", ":"), F.lit(" :"))


def _find_candidate_pairs(names: DataFrame, min_posting_ratio: int) -> DataFrame:
    """Pair each name's `id` with the `usual_id` of far more frequent names that share a blocking key.

    Each name is keyed by itself and its single-character deletions. Potential variants are also looked up by
    their ancestor accounts and by their name without the top level. Keys are hashed to avoid shuffling strings.
    """

    def explode_blocking_keys(
        df: DataFrame, max_position: Column, key_text: Column
    ) -> DataFrame:
        exploded = df.withColumn("place", F.explode(F.sequence(F.lit(0), max_position)))
        key = F.xxhash64("book_id", "is_envelope", key_text)
        return exploded.select(
            "id", "postings", F.xxhash64("account").alias("tie_break"), key.alias("key")
        )

    position = F.col("place")
    names = ensure_parallelism(names.filter(F.col("plain") != ""))
    unprefixed = F.substr("plain", F.instr("plain", ":") + 1)
    subpath = F.when(position == 0, unprefixed).otherwise(
        F.expr("substring_index(plain, ':', place)")
    )
    spelling_keys = explode_blocking_keys(
        names, F.length("plain"), remove_char_at("plain", position)
    )
    hierarchy_keys = explode_blocking_keys(
        names, count_occurrences("plain", ":"), subpath
    )
    most_frequent = get_first_per_group(
        spelling_keys.filter(F.col("postings") >= min_posting_ratio),
        ["key"],
        [F.desc("postings"), "tie_break"],
    )
    canonical = most_frequent.select(
        "key", F.col("id").alias("usual_id"), F.col("postings").alias("usual_postings")
    )
    return (
        null_safe_join(spelling_keys.union(hierarchy_keys), canonical, ["key"])
        .filter(F.col("usual_postings") >= min_posting_ratio * F.col("postings"))
        .select("id", "usual_id")
        .distinct()
    )


def _find_related_names(names: DataFrame, min_posting_ratio: int) -> DataFrame:
    """Match each name to its candidate canonical names (`usual`) and label each match with a `reason`."""
    variant = F.col("plain")
    canonical = F.col("usual.plain")
    # Numbered accounts, such as Box 1 and Box 2, are not typos of each other.
    same_digits = F.regexp_replace(variant, r"\D", "") == F.regexp_replace(
        canonical, r"\D", ""
    )
    reasons = {
        "spelling": variant == canonical,
        "typo": (F.abs(F.length(variant) - F.length(canonical)) <= 1)
        & (F.levenshtein(variant, canonical, 2) > 0)
        & same_digits,
        "detail": canonical.contains(":")
        & variant.startswith(F.concat(canonical, F.lit(":"))),
        "prefix": canonical.contains(":")
        & variant.endswith(F.concat(F.lit(":"), canonical)),
    }
    details = F.struct("account", "plain", "postings", "renamed")
    targets = names.select(
        F.col("id").alias("usual_id"), "book_id", "is_envelope", details.alias("usual")
    )
    pairs = null_safe_join(
        names.join(_find_candidate_pairs(names, min_posting_ratio), "id"),
        targets,
        ["usual_id", "book_id", "is_envelope"],
    )
    return with_values(
        pairs.withColumn("reason", evaluated_once(first_matching_label(reasons))),
        "reason",
    )


def _select_best_targets(matches: DataFrame) -> DataFrame:
    """Return the best proposal, without `unless_text`, for each variant not already rewritten by its book's rules."""
    variants = matches.select("book_id", F.col("account").alias("target")).distinct()
    candidates = matches.filter(F.col("renamed").isNull()).withColumn(
        "target", F.col("usual.account")
    )
    reason_rank = F.array_position(F.lit(list(_REASONS)), F.col("reason"))
    sort_order = [
        reason_rank,
        F.length("usual.plain").desc(),
        F.desc("usual.postings"),
        "target",
    ]
    return (
        get_first_per_group(
            null_safe_join(candidates, variants, ["book_id", "target"], "anti"),
            NAME,
            sort_order,
        )
        .select(
            "book_id",
            F.col("account").alias("match_text"),
            F.coalesce("usual.renamed", "target").alias("becomes"),
            "reason",
            F.col("postings").alias("stray_postings"),
            F.col("usual.postings").alias("usual_postings"),
        )
        .filter(F.col("match_text") != F.col("becomes"))
    )


def _with_unless_text(proposals: DataFrame, names: DataFrame) -> DataFrame:
    """Add an `unless_text` exclusion so that a rule skips other names containing its match text.

    The shortest such name is used as the exclusion. If any of the others do not contain it, the proposal
    is marked as `withheld`.
    """
    rule_keys = ["book_id", "match_text"]
    other_names = names.join(
        proposals.withColumnRenamed("match_text", "account"), list(NAME), "anti"
    )
    without_exclusions = proposals.withColumn("unless_text", F.lit(None).cast("string"))
    false_matches = join_matching_rules(other_names, without_exclusions).filter(
        F.coalesce("renamed", "account") != F.col("becomes")
    )
    false_matches = checkpoint(false_matches.select(*rule_keys, "account"))
    exclusions = get_first_per_group(
        false_matches, rule_keys, [F.length("account"), "account"]
    ).withColumnRenamed("account", "unless_text")
    conflicts = null_safe_join(false_matches, exclusions, rule_keys).filter(
        ~F.col("account").contains(F.col("unless_text"))
    )
    withheld = conflicts.groupBy(*rule_keys).agg(
        F.concat(F.lit("it would also rename "), F.min("account")).alias("withheld")
    )
    return proposals.join(exclusions, rule_keys, "left").join(
        withheld, rule_keys, "left"
    )
