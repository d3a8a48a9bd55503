import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.boosted_trees import BoostingConfig, fit_boosted_trees
from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_filter import (
    filter_urls,
    fit_url_model,
    lexical_features,
    match_rules,
)
from tests.helpers import assert_same_rows, get_physical_plan, collect_dicts
from tests.llm.corpus import table, with_conflicting_columns, words

URL_RULE_CASES = {
    "http://A.Example.NET/en/x?q=/de/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "ftp://net/": ("net", "/", "net/", "block"),
    "x://org/fr/\n://example.com/de/": (
        "org",
        "/fr/\n://example.com/de/",
        "org/fr/",
        "allow",
    ),
    "http://É.example.com/de/": ("É.example.com", "/de/", "example.com/de/", "block"),
    "http://example.net": ("example.net", "", None, None),
    "http://example.net?/en/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "http://planet/": ("planet", "/", None, None),
    "example.net/en/": ("", "", None, None),
    "http://" + "a1" * 50_000: ("a1" * 50_000, "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_selects_longest_rule_matching_host_and_path(spark):
    result_df = match_rules(table(spark, "pages", enumerate(URL_RULE_CASES)), URL_RULES)
    assert_same_rows(
        result_df.drop("page_id", "html"),
        [(url, *expected) for url, expected in URL_RULE_CASES.items()],
    )


def test_lexical_features(spark):
    url = "http://a-1.b.c/x/22?p=1&&q#z&y"
    (features,) = collect_dicts(
        match_rules(table(spark, "pages", [(1, url)]), {}).withColumns(
            lexical_features()
        )
    )
    count_columns = (
        "url_length",
        "host_depth",
        "path_depth",
        "host_hyphens",
        "n_parameters",
        "query_length",
    )
    assert [features[name] for name in count_columns] == [30, 2, 2, 1, 2, 6]
    assert features["digit_ratio"] == pytest.approx(4 / 30)
    assert features["entropy"] == pytest.approx(
        -sum(n / 30 * math.log2(n / 30) for n in Counter(url).values())
    )


def test_boosted_trees_learn_xor_interaction(spark):
    x, y = F.col("id") % 20, F.floor(F.col("id") / 20)
    grid_df = spark.range(400).select(
        x.alias("x"), y.alias("y"), ((x < 7) != (y < 12)).cast("int").alias("label")
    )
    model = fit_boosted_trees(grid_df, ["x", "y"], BoostingConfig(trees=3, depth=2))
    assert grid_df.where(F.round(model.probability()) != F.col("label")).isEmpty()


def test_classifies_held_out_urls_accurately_without_python_udfs_or_shuffle(spark):
    rng = Random(0)

    def make_url(verdict):
        domain, page = words(rng, 2)
        benign_url = f"https://www.{domain}.example/{page}/{rng.randrange(99)}.html"
        tracking_params = "&".join(
            f"{key}={rng.getrandbits(20)}" for key in words(rng, 4)
        )
        random_host_url = f"https://{rng.getrandbits(64):x}.example/"
        suspicious_urls = [
            random_host_url,
            benign_url.replace(".example", ".invalid"),
            f"{benign_url}?{tracking_params}",
        ]
        return benign_url if verdict == "allow" else rng.choice(suspicious_urls)

    rows = [
        (make_url(verdict), verdict, verdict)
        for verdict in rng.choices(["allow", "block"], k=900)
    ]
    train_df, held_out_df = (
        spark.createDataFrame(subset, ["url", "verdict", "truth"])
        for subset in (rows[:600], rows[600:])
    )
    result_df = filter_urls(
        held_out_df,
        {},
        fit_url_model(train_df, max_examples=500, boosting=BoostingConfig(trees=4)),
    )
    assert result_df.where("verdict = truth").count() >= 0.97 * 300
    assert not re.search(
        "Python|InArrow|InPandas|Exchange (hash|range)", get_physical_plan(result_df)
    )


def test_edge_case_rows_get_verdicts_and_rules_override_model(spark):
    rows = [(None, url) for url in URL_RULE_CASES] * 2
    pages_df = with_conflicting_columns(
        table(spark, "pages", rows), "host", "VERDICT", "entropy", "page"
    )
    result_rows = collect_dicts(filter_urls(pages_df, URL_RULES))
    assert len(result_rows) == 2 * len(URL_RULE_CASES)
    for row in result_rows:
        assert row["verdict"] == (
            URL_RULE_CASES[row["url"]][3]
            or ("block" if row["block_score"] > 0.5 else "allow")
        )
        assert row["entropy"] == row["page"] == "mine"
    assert {row["verdict"] for row in collect_dicts(filter_urls(pages_df, {}))} == {
        "allow"
    }
