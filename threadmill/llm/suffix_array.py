"""Generalized suffix array and LCP array construction, using only built-in Spark functions.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). Each suffix accumulates `names`:
the lexicographic ranks of its first 1, 2, 4, ... symbols among all suffixes. With k symbols
covered, the next name ranks the last one paired with the names of the suffix k positions ahead.
Only distinct pairs are ranked, by a range-partitioned sort, so even a very common prefix is a
single row there and causes no skew. A sequence drops out once its full length is covered, so a few
long sequences do not force extra iterations on the rest.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.frames import add_row_numbers, sorted_with_ids
from threadmill.operators.joins import lookup_join
from threadmill.operators.shaping import union_by_name
from threadmill.scratch import Workspace

_POSITION_KEY = ["doc", "position"]
_PAIR_COLUMNS = ["head", "tail"]


def _doc_window() -> Window:
    return Window.partitionBy("doc").orderBy("position")


def _build_suffixes(symbols: DataFrame) -> DataFrame:
    """Return suffixes with `length`, sequence length (`extent`) and preceding symbol (`before`)."""
    sequence_window = Window.partitionBy("doc", "gaps")
    is_contiguous = F.lag("position").over(_doc_window()) == F.col("position") - 1
    return symbols.withColumns(
        {
            "gaps": F.col("position") - F.row_number().over(_doc_window()),
            "before": F.when(is_contiguous, F.lag("symbol").over(_doc_window())),
        }
    ).select(
        *_POSITION_KEY,
        "before",
        (F.max("position").over(sequence_window) - F.col("position") + 1).alias(
            "length"
        ),
        F.count("*").over(sequence_window).alias("extent"),
        F.array("symbol").alias("names"),
    )


def _with_rank_pairs(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Add the (`head`, `tail`) pair to rank for each suffix longer than `prefix_len`."""
    tail = F.when(
        F.col("length") > prefix_len, F.lead("names", prefix_len).over(_doc_window())
    )
    return suffixes.withColumns({"head": F.element_at("names", -1), "tail": tail})


def _rank_by_prefix_doubling(workspace: Workspace, suffixes: DataFrame) -> DataFrame:
    """Double the ranked prefix length until `names` covers the full length of every suffix."""
    finished = []
    prefix_len = 1
    is_active = F.col("tail").isNotNull()
    while True:
        suffixes, n_active = workspace.store_and_count(
            _with_rank_pairs(suffixes, prefix_len), is_active
        )
        finished.append(
            suffixes.filter(F.col("extent") <= prefix_len).drop(
                *_PAIR_COLUMNS, "extent"
            )
        )
        if not n_active:
            return union_by_name(finished)
        pairs = suffixes.filter(is_active).select(*_PAIR_COLUMNS).distinct()
        ranked = workspace.store(sorted_with_ids(pairs, _PAIR_COLUMNS, "name"))
        extended = lookup_join(
            suffixes.filter(is_active), ranked, _PAIR_COLUMNS
        ).withColumn("names", F.array_append("names", F.col("name")))
        unchanged = suffixes.filter(~is_active & (F.col("extent") > prefix_len))
        suffixes = extended.drop("name").unionByName(unchanged)
        prefix_len = 2 * prefix_len


def _with_lcp_bounds(ranked: DataFrame) -> DataFrame:
    """Add bounds `low` <= LCP <= `high` by comparing names with those of the `previous` suffix."""
    previous = ranked.select(
        (F.col("rank") + 1).alias("rank"),
        F.struct(*_POSITION_KEY, "before", "length", "names").alias("previous"),
    )
    n_equal = (
        F.array_position(F.zip_with("names", "previous.names", F.equal_null), False) - 1
    )
    full_match_lcp = F.when(F.col("names") == F.col("previous.names"), F.col("length"))
    return (
        ranked.join(previous, "rank", "left")
        .withColumn("limit", F.pow(2, F.coalesce(n_equal, F.lit(0))).cast("bigint"))
        .select(
            "rank",
            *_POSITION_KEY,
            F.get("names", 0).alias("symbol"),
            F.col("previous").dropFields("names").alias("previous"),
            F.coalesce(F.col("before") != F.col("previous.before"), F.lit(True)).alias(
                "is_fresh"
            ),
            full_match_lcp.otherwise(F.shiftright("limit", 1)).alias("low"),
            full_match_lcp.otherwise(
                F.least(F.col("limit") - 1, "length", "previous.length")
            ).alias("high"),
        )
    )


def _with_lcp(lcp_bounds: DataFrame) -> DataFrame:
    """Compute the exact LCP, comparing symbols only for irreducible LCP values.

    If two adjacently ranked suffixes are preceded by the same symbol, the suffixes starting at that
    symbol are adjacent too, and their common prefix ends at the same position. The remaining
    (irreducible) values sum to O(n log n) (Kärkkäinen et al., 2009).
    """
    symbols = lcp_bounds.select(*_POSITION_KEY, "symbol")
    comparisons = (
        lcp_bounds.filter("is_fresh AND low < high")
        .withColumn("offset", F.expr("explode(sequence(int(low), int(high) - 1))"))
        .selectExpr(
            "rank",
            "offset",
            "stack(2, doc, position + offset, previous.doc, previous.position + offset)"
            " AS (doc, position)",
        )
    )
    mismatches = (
        comparisons.join(symbols, _POSITION_KEY)
        .groupBy("rank", "offset")
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .filter("differs")
        .groupBy("rank")
        .agg(F.min("offset").alias("mismatch"))
    )
    prefix_end = F.when(
        F.col("is_fresh"), F.col("position") + F.coalesce("mismatch", "high")
    )
    lcp = F.last(prefix_end, ignorenulls=True).over(_doc_window()) - F.col("position")
    return lcp_bounds.join(mismatches, "rank", "left").select(
        "rank", *_POSITION_KEY, lcp.cast("int").alias("lcp")
    )


def build_suffix_array(
    workspace: Workspace, symbols: DataFrame
) -> tuple[DataFrame, int]:
    """Return the suffixes of (`doc`, `position`, `symbol`) with `rank` and `lcp`, and their count.

    A sequence is a run of consecutive positions in one doc. Ties are broken by doc and position.
    `lcp` is the length of the longest common prefix with the previous suffix in rank order.
    """
    suffixes = _rank_by_prefix_doubling(workspace, _build_suffixes(symbols))
    ranked, n_suffixes = add_row_numbers(
        workspace, suffixes, [F.get("names", 0), "names", *_POSITION_KEY], "rank"
    )
    return (
        workspace.store(_with_lcp(workspace.store(_with_lcp_bounds(ranked)))),
        n_suffixes,
    )


def with_lcp_intervals(
    suffix_array: DataFrame, n_suffixes: int, min_lcp: int
) -> DataFrame:
    """Add `interval`: the first rank of the maximal enclosing range with LCP >= `min_lcp`.

    Ranks are partitioned into about sqrt(n) blocks of sqrt(n) rows. Interval starts are carried
    forward across blocks using one row per block, so an interval can be of any width.
    """
    blocked = suffix_array.withColumns(
        {
            "block": F.expr(f"rank DIV {math.isqrt(n_suffixes) + 1}"),
            "opens": F.when(F.col("lcp") < min_lcp, F.col("rank")),
        }
    )
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_starts = (
        blocked.groupBy("block")
        .agg(F.max("opens").alias("opens"))
        .select("block", F.max("opens").over(preceding_blocks).alias("handed_on"))
    )
    local_start = F.max("opens").over(Window.partitionBy("block").orderBy("rank"))
    return (
        blocked.join(carried_starts, "block")
        .withColumn("interval", F.coalesce(local_start, "handed_on"))
        .drop("block", "opens", "handed_on")
    )
