"""URL filtering with allow/block rules, falling back to boosted trees when no rule matches.

Feature extraction, training and scoring all use built-in Spark functions. Features come from the
URL alone: its lengths, depths, digit ratios, entropy and query parameters, and the block rate of
labelled URLs with the same suffix.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.boosted_trees import (
    BoostingParams,
    fit_boosted_trees,
    probability_sql,
)
from threadmill.llm.frames import unique_column_name, flatten_struct
from threadmill.llm.sampling import sample_by_hash
from threadmill.operators.joins import lookup_join
from threadmill.scratch import Workspace

# Each rule is a host followed by a path prefix.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# Maximum number of labelled URLs used to fit the trees. Suffix statistics use all labelled URLs.
MAX_TRAINING_ROWS = 100_000

# SQL expressions over `url`, `host` and `path`.
LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "length(host) - length(replace(host, '.'))",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "length(host) - length(replace(host, '-'))",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    "entropy": """aggregate(
        transform(
            array_distinct(regexp_extract_all(url, '(?s).', 0)),
            character -> 1 - length(replace(url, character)) / length(url)),
        0D,
        (bits, share) -> bits - share * log2(share))""",
}
SUFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$'))",
}
FEATURES = (
    *LEXICAL_FEATURES,
    *(f"{name}_{stat}" for name in SUFFIXES for stat in ("count", "rate")),
)

# Suffix statistics are computed out-of-fold, with folds assigned by URL hash, so that a URL's own
# label cannot leak into its features.
_N_FOLDS = 5
# Pseudo-count for smoothing a suffix's block rate towards the overall rate.
_PRIOR_URLS = 10


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees as a SQL expression, with the per-suffix label counts their features need."""

    log_odds_sql: str
    suffix_counts: Mapping[str, DataFrame]
    block_rate: float


def _parse_urls(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `extra_columns` and `url` (empty if null) with its `host`, `path` and `fold`."""
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return df.select(
        *extra_columns,
        url.alias("url"),
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        F.pmod(F.hash(url), F.lit(_N_FOLDS)).alias("fold"),
    )


def _count_by_suffix(labelled: DataFrame, suffix_type: str) -> DataFrame:
    """Compute out-of-fold counts of total and blocked URLs for each suffix."""
    out_of_fold = [F.col("fold") != fold for fold in range(_N_FOLDS)]
    return labelled.groupBy(F.expr(SUFFIXES[suffix_type]).alias(suffix_type)).agg(
        F.array(*map(F.count_if, out_of_fold)).alias("n_urls"),
        F.array(*(F.count_if(mask & F.col("label")) for mask in out_of_fold)).alias(
            "n_blocked"
        ),
    )


def _with_features(
    df: DataFrame, suffix_counts: Mapping[str, DataFrame], block_rate: float
) -> DataFrame:
    for name, counts in suffix_counts.items():
        n_urls, n_blocked = (
            F.zeroifnull(F.get(col, "fold")) for col in ("n_urls", "n_blocked")
        )
        smoothed_rate = (n_blocked + _PRIOR_URLS * block_rate) / (n_urls + _PRIOR_URLS)
        df = (
            lookup_join(
                df.withColumn(name, F.expr(SUFFIXES[name])), counts, [name], "left"
            )
            .withColumns({f"{name}_count": n_urls, f"{name}_rate": smoothed_rate})
            .drop("n_urls", "n_blocked")
        )
    return df.withColumns({name: F.expr(sql) for name, sql in LEXICAL_FEATURES.items()})


def fit_url_model(
    labelled: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Fit a URL classifier on (`url`, `blocked`) rows, ignoring those with a null in either column.

    Pairs are deduplicated, and the trees are fitted on the `max_rows` with the lowest hashes.
    Unless both classes are present, the model predicts the smoothed block rate for every URL.
    """
    pairs = labelled.select(
        "url", F.col("blocked").cast("boolean").alias("label")
    ).dropna()
    with Workspace(labelled.sparkSession) as workspace:
        parsed = workspace.store(_parse_urls(pairs.distinct(), "label"))
        (block_rate,) = parsed.agg(
            (F.count_if("label") + 1) / (F.count("*") + 2)
        ).first()
        counts = {
            name: workspace.keep(_count_by_suffix(parsed, name)) for name in SUFFIXES
        }
        sample = sample_by_hash(parsed, max_rows, "url", "label").repartition("url")
        trees = fit_boosted_trees(
            _with_features(sample, counts, block_rate), FEATURES, params
        )
    return UrlModel(trees, counts, block_rate)


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest `rule` matching `host` and `path`, with its `verdict`."""
    cases = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        host, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}")
        is_match &= F.col("path").startswith(slash + path)
        result = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        cases.append(F.when(is_match, result))
    return F.coalesce(*cases, F.lit(None).cast("struct<rule string, verdict string>"))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, `rule`, `verdict` and `block_probability`.

    The host follows the first `://`, with A-Z lowercased; the path runs from the host to `?` or
    `#`. Both are empty for a null URL or one without `://`. A rule matches its host and all
    subdomains if the path starts with the rule's prefix, and the longest match takes precedence.
    With no match, the verdict is `block` if the probability exceeds `threshold`, otherwise `allow`.

    Rows are classified independently, so duplicate rows get the same result. Existing columns with
    these names are overwritten.
    """
    result_column = unique_column_name(pages, "judgement")
    scored = _with_features(
        _parse_urls(pages, F.struct("*").alias("page")),
        model.suffix_counts,
        model.block_rate,
    ).withColumns(
        {
            "ruling": _match_longest_rule(rules),
            "block_probability": F.expr(probability_sql(model.log_odds_sql)),
        }
    )
    prediction = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("ruling.verdict", prediction).alias("verdict")
    result = F.struct("host", "path", "ruling.rule", verdict, "block_probability")
    return flatten_struct(
        scored.select("page.*", result.alias(result_column)), result_column
    )
