"""Mix sources to target weights with hash-based sampling, using only built-in Spark functions.

Each source's target is split into full passes over its documents plus a remainder. The remainder
is filled by sampling documents whose deterministic hash is below a threshold. The threshold is
found from a histogram of word counts per hash bucket, refining only the bucket in which the
cumulative count crosses the remainder. Documents are never sorted or grouped by source. Because
the hashes are deterministic, the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.frames import (
    unique_column_name,
    add_row_numbers,
    append_or_replace_columns,
)
from threadmill.llm.tables import read_table
from threadmill.operators.joins import lookup_join
from threadmill.operators.shaping import union_by_name
from threadmill.scratch import Workspace

MAX_REPEATS = 3
WEIGHT_CYCLE = (5, 2, 1)

_HASH_BITS = 60
_BUCKET_BITS = 12


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("source_key")


def _word_count() -> Column:
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    with Workspace(docs.sparkSession) as workspace:
        sources = workspace.store(docs.select("source").distinct())
        ranked, _ = add_row_numbers(
            workspace, sources, [F.asc_nulls_last("source")], "rank"
        )
        weight = F.get(
            F.lit(list(map(float, cycle))), (F.col("rank") % len(cycle)).cast("int")
        )
        return workspace.keep(ranked.select("source", weight.alias("weight")))


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(cap, F.col("weight") * words_per_weight)
            return sources.withColumns(
                {"budget": F.lit(float(budget)), "target": target}
            )
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _refine_threshold_search(
    doc_hashes: DataFrame, searches: DataFrame, bucket_shift: int
) -> DataFrame:
    """Narrow each search range to the first bucket whose cumulative word count exceeds `missing`.

    A search is resolved once that bucket holds a single hash, which is included in the sample if
    that leaves the word count at least as close to the target.
    """
    search_keys = ["source_key", "budget"]
    with_range = doc_hashes.withColumn(
        "range", F.shiftright("draw", bucket_shift + _BUCKET_BITS)
    )
    histogram = (
        with_range.join(
            searches.select(*search_keys, "range", "missing"), ["source_key", "range"]
        )
        .groupBy(
            *search_keys, "missing", F.shiftright("draw", bucket_shift).alias("range")
        )
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    preceding_words = F.sum("size").over(
        Window.partitionBy(*search_keys).orderBy("range")
    ) - F.col("size")
    include_boundary = (2 * F.col("missing") >= F.col("size")).cast("bigint")
    threshold = F.when(F.col("low") == F.col("high"), F.col("low") + include_boundary)
    return (
        histogram.withColumn("missing", F.col("missing") - preceding_words)
        .filter((F.col("missing") >= 0) & (F.col("missing") < F.col("size")))
        .select(*search_keys, "range", "missing", threshold.alias("threshold"))
    )


def mix_thresholds(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute `source_size`, `target`, full `passes` and hash `threshold` per source and budget.

    A budget is a fraction of the total word count. A source's weight is the sum of its rows in
    `weights` (`source`, `weight`); sources without a positive weight get a target of zero. Targets
    are capped at `max_repeats` times the source's size, even if that leaves the budget unfilled.
    """
    with Workspace(docs.sparkSession) as workspace:
        doc_hashes = workspace.store(
            docs.select(
                _source_key(),
                _word_count().alias("size"),
                _sampling_hash(seed).alias("draw"),
            )
        )
        weights = weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight"))
        sources = workspace.store(
            doc_hashes.groupBy("source_key")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "source_key", "left")
            .withColumn(
                "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
            )
        )
        target_words = F.round("target").cast("bigint")
        targets = union_by_name(
            _allocate_budget(sources, budget, max_repeats)
            for budget in dict.fromkeys(budgets)
        ).withColumns(
            {"words": target_words, "missing": F.try_mod(target_words, "source_size")}
        )
        searches = targets.filter("missing > 0").withColumn(
            "range", F.lit(0).cast("bigint")
        )
        resolved = []
        for bucket_shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
            is_pending = F.col("threshold").isNull()
            refined, n_pending = workspace.store_and_count(
                _refine_threshold_search(doc_hashes, searches, bucket_shift), is_pending
            )
            resolved.append(
                refined.filter(~is_pending).select("source_key", "budget", "threshold")
            )
            searches = refined.filter(is_pending)
            if not n_pending:
                break
        return workspace.keep(
            lookup_join(
                targets, union_by_name(resolved), ["source_key", "budget"], "left"
            ).selectExpr(
                "source_key.source",
                "budget",
                "source_size",
                "target",
                "words DIV greatest(source_size, 1) AS passes",
                "coalesce(threshold, 0) AS threshold",
            )
        )


def _with_plan(
    docs: DataFrame, weights: DataFrame, budget: float, max_repeats: int, seed: int
) -> tuple[DataFrame, str, Column]:
    """Join each document to its source's sampling plan.

    Returns the joined DataFrame, the plan struct's column name and the repeat count expression.
    """
    plan_col = unique_column_name(docs, "plan")
    thresholds = mix_thresholds(docs, weights, [budget], max_repeats, seed)
    plan = F.col(plan_col)
    same_source = F.col("source").eqNullSafe(plan["source"])
    joined = docs.join(
        thresholds.select(F.struct("*").alias(plan_col)), same_source, "left"
    )
    return (
        joined,
        plan_col,
        plan["passes"] + (_sampling_hash(seed) < plan["threshold"]).cast("bigint"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (word count), `source_size`, `target` and `repeats` (copies in the mix) columns.

    Each source lands within half a document of its target, and the result is independent of
    partitioning. A null source is treated as its own source, and null text has size 0. Rows with
    the same `doc_id` and `text` are all counted and are sampled together. Sources with no words
    are excluded from the mix. Existing columns with the same names are replaced.
    """
    joined, plan_col, repeats = _with_plan(docs, weights, budget, max_repeats, seed)
    output_columns = {
        "size": _word_count(),
        "source_size": F.col(plan_col)["source_size"],
        "target": F.col(plan_col)["target"],
        "repeats": repeats,
    }
    return append_or_replace_columns(joined, output_columns).drop(plan_col)


def apply_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix by emitting each row, unchanged, the number of times given by `plan_mix`."""
    joined, plan_col, repeats = _with_plan(docs, weights, budget, max_repeats, seed)
    copies = F.explode(F.array_repeat(F.lit(True), repeats.cast("int")))
    return joined.withColumn(plan_col, copies).drop(plan_col)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )
