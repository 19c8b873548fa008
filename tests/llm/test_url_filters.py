import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import by_id
from threadmill.llm.boosted_trees import BoostingParams, fit_boosted_trees
from threadmill.llm.url_filters import LEXICAL_FEATURES, fit_url_model, classify_urls
from threadmill.operators.shaping import create_local_dataframe


def labelled_urls(spark, seed: int, n_urls: int):
    """Generate synthetic URLs. Blocked URLs have a hex host, many parameters or a .zip TLD."""
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(rng.choices("etaoinshr", k=rng.randrange(3, 9)))

    def make_url(kind: int) -> str:
        host = f"{rng.getrandbits(40):x}" if kind == 0 else make_word()
        tld = "zip" if kind == 1 else rng.choice(["com", "edu", "org"])
        query = "&".join(
            f"{make_word()}=1" for _ in range(5 if kind == 2 else rng.randrange(3))
        )
        return (
            f"https://{host}.example.{tld}/{make_word()}/{rng.randrange(999)}?{query}"
        )

    kinds = [rng.randrange(8) for _ in range(n_urls)]
    columns = {
        "url": list(map(make_url, kinds)),
        "blocked": [kind < 3 for kind in kinds],
    }
    return create_local_dataframe(spark, "url string, blocked boolean", **columns)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/#a/b": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?a/b": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "://example.com/de/\n://org/fr/": (
            "example.com",
            "/de/\n://org/fr/",
            "example.com/de/",
            "block",
        ),
        "https://É.example.org/fr/": ("É.example.org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_model = fit_url_model(labelled_urls(spark, 0, 0))
    classified = classify_urls(
        create_local_dataframe(spark, "url string", url=list(expected)), untrained_model
    )
    assert {row.url: tuple(row[1:5]) for row in classified.collect()} == expected


def test_model_is_accurate_on_held_out_urls(spark):
    model = fit_url_model(
        labelled_urls(spark, 1, 3000), 1500, BoostingParams(n_trees=5)
    )
    classified = by_id(
        classify_urls(labelled_urls(spark, 2, 1000), model, rules={}), "url"
    ).values()
    assert (
        sum((row["verdict"] == "block") == row["blocked"] for row in classified) >= 980
    )


def test_trees_learn_feature_interaction_regardless_of_partitioning(spark):
    df = spark.range(900).selectExpr("id % 30 AS x", "id DIV 30 AS y")
    df = df.withColumn("label", F.expr("(x < 9) != (y < 21)"))
    params = BoostingParams(n_trees=2, depth=2)
    log_odds = fit_boosted_trees(df, ["x", "y"], params)
    assert df.filter(f"({log_odds} > 0) != label").isEmpty()
    assert log_odds == fit_boosted_trees(df.repartition(3), ["x", "y"], params)


def test_lexical_features_match_python_reference(spark):
    url = "http://a-1.b.example/x//y.html?p=1&q=\U0001f600#r&s"
    columns = {"url": [url], "host": ["a-1.b.example"], "path": ["/x//y.html"]}
    df = create_local_dataframe(
        spark, "url string, host string, path string", **columns
    )
    char_frequencies = [n / len(url) for n in Counter(url).values()]
    entropy = -sum(frequency * math.log2(frequency) for frequency in char_frequencies)
    assert list(df.selectExpr(*LEXICAL_FEATURES.values()).first()) == pytest.approx(
        [len(url), 13, 10, 2, 2, 1, 2 / len(url), 1 / 13, 2, entropy]
    )
