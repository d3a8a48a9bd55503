"""Allow or block URLs by rule, falling back to boosted trees on URL features when no rule matches.

Implemented entirely with DataFrame expressions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_lower, count_occurrences
from tallyhouse.llm.boosted_trees import BoostedTrees, BoostingConfig, fit_boosted_trees
from tallyhouse.llm.samples import bounded_sample
from tallyhouse.llm.tasks import columns_except, store

ALLOW = "allow"
BLOCK = "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "block_score")
# Pseudo-count that smooths each affix's block rate towards the overall block rate.
_PRIOR_COUNT = 5


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, the overall block rate, and a table of `uses` and `blocks` counts per hashed `affix`."""

    trees: BoostedTrees
    block_share: float
    affixes: DataFrame


def match_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the matching `rule` and its `verdict` (null if none matches).

    `rules` maps a host and path prefix, such as `example.net/en/`, to allow or block. A rule matches URLs with
    that path prefix on its host or any subdomain. The longest rule wins, with ties going to the first by name.
    The host follows the first `://` and is ASCII-lowercased. Without `://`, both host and path are empty.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(sorted(rules, reverse=True), key=len):
        host, slash, path = name.partition("/")
        matches = F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(slash + path)
        rule = F.when(matches, name).otherwise(rule)
        verdict = F.when(matches, rules[name]).otherwise(verdict)
    return pages.withColumns(_host_and_path()).withColumns(
        {"rule": rule, "verdict": verdict}
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> UrlModel:
    """Fit on at most `max_examples` random distinct (`url`, `verdict`) pairs, using only allow and block verdicts."""
    valid_df = labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
    examples_df = valid_df.select(
        "url", (F.col("verdict") == BLOCK).cast("int").alias("label")
    )
    sample_df = store(
        bounded_sample(examples_df, max_examples).withColumns(_host_and_path())
    )
    block_rate = sample_df.agg(F.avg("label")).first()[0] or 0.0
    affix_stats_df = store(
        sample_df.select(
            "label", F.explode(F.array(*_affix_hashes().values())).alias("affix")
        )
        .groupBy("affix")
        .agg(F.count("*").alias("uses"), F.sum("label").alias("blocks"))
        # Drop affixes seen only once: their statistics would just leak that row's label to the trees.
        .filter(F.col("uses") > 1)
    )
    train_df, feature_cols = _with_features(sample_df, affix_stats_df, block_rate)
    return UrlModel(
        fit_boosted_trees(store(train_df), feature_cols, boosting),
        block_rate,
        affix_stats_df,
    )


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel | None = None
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the model's `block_score`, replacing any columns with those names.

    A matching rule determines the verdict; otherwise a URL is blocked if its score exceeds 0.5. If no model is
    given, one is fitted on the URLs that match a rule, and if there are none, all URLs are allowed.

    Rows are classified independently with no shuffle, so ids and URLs may be null or duplicated, and host
    skew is harmless. A null `url` is treated as empty, and empty input gives empty output.
    """
    passthrough_cols = columns_except(pages, _RESULT_COLUMNS)
    rule_verdicts_df = match_rules(
        pages.select("url", F.struct(*passthrough_cols).alias("page")), rules
    )
    model = model or fit_url_model(rule_verdicts_df)
    features_df, _ = _with_features(rule_verdicts_df, model.affixes, model.block_share)
    model_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        features_df.withColumn("block_score", model.trees.probability())
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
        .select("page.*", *_RESULT_COLUMNS)
    )


def lexical_features() -> dict[str, Column]:
    """Return feature expressions derived only from the `url`, `host` and `path` strings."""
    url = _url_or_empty()
    query = F.regexp_extract(url, _URL_PATTERN, 3)
    return {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": count_occurrences("host", "."),
        "path_depth": count_occurrences("path", "/"),
        "host_hyphens": count_occurrences("host", "-"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]"))
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "n_parameters": F.regexp_count(query, F.lit("[^&]+")),
        "query_length": F.length(query),
    }


def _url_or_empty() -> Column:
    return F.coalesce(F.col("url").cast("string"), F.lit(""))


def _host_and_path() -> dict[str, Column]:
    host, path = (
        F.regexp_extract(_url_or_empty(), _URL_PATTERN, group) for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of `text` in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - F.coalesce(probability * F.log2(probability), F.lit(0.0))

    return F.aggregate(
        F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0)),
        F.lit(0.0),
        add_entropy_term,
    )


def _affix_hashes() -> dict[str, Column]:
    """Return hashes of the URL components used for count and target encoding."""
    file_name = F.substring_index("path", "/", -1)
    affixes = {
        "top_domain": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.when(
            file_name.contains("."), F.substring_index(file_name, ".", -1)
        ),
        "section": F.when(
            count_occurrences("path", "/") > 1, F.substring_index("path", "/", 2)
        ),
    }
    return {name: F.xxhash64(F.lit(name), affix) for name, affix in affixes.items()}


def _with_features(
    df: DataFrame, affix_stats_df: DataFrame, block_rate: float
) -> tuple[DataFrame, list[str]]:
    """Add the lexical and affix features, and return the DataFrame with the feature column names."""
    features = lexical_features()
    for name, affix_hash in _affix_hashes().items():
        # Small enough to broadcast: at most four rows of three numbers per training example.
        lookup_df = F.broadcast(
            affix_stats_df.toDF(name, f"{name}_seen", f"{name}_blocks")
        )
        df = df.withColumn(name, affix_hash).join(lookup_df, name, "left")
        total_count, block_count = (
            F.coalesce(f"{name}_{suffix}", F.lit(0)) for suffix in ("seen", "blocks")
        )
        features |= {
            f"{name}_uses": total_count,
            f"{name}_rate": (block_count + _PRIOR_COUNT * block_rate)
            / (total_count + _PRIOR_COUNT),
        }
    return df.withColumns(features), list(features)
