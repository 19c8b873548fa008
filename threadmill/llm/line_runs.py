"""Deduplicate repeated runs of lines using only built-in Spark functions.

Documents are encoded as sequences of line ids and indexed with a suffix array. All occurrences of
a run then form one longest common prefix (LCP) interval, whose minimum LCP is the match length
they all share. The first occurrence in the corpus is kept.

A unique line cannot be part of a repeated run. It gets no id and only terminates a sequence, which
keeps most of the corpus out of the suffix array.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.frames import (
    digest,
    doc_key,
    unique_column_name,
    merge_spans,
    append_or_replace_columns,
)
from threadmill.llm.prefilter import join_decisions
from threadmill.llm.suffix_array import build_suffix_array, with_lcp_intervals
from threadmill.llm.tables import read_table
from threadmill.operators.joins import lookup_join
from threadmill.operators.shaping import with_column_no_pushdown
from threadmill.scratch import Workspace

MIN_LINES = 1


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\v\f"))


def _assign_line_ids(workspace: Workspace, docs: DataFrame) -> DataFrame:
    """Return each repeated line's id (`symbol`) and its `position` among non-blank lines."""
    non_blank_lines = F.array_remove(F.transform(F.split("text", "\n"), _trim_line), "")
    lines = workspace.store(
        docs.select(doc_key(), "text")
        .select("doc", F.posexplode(non_blank_lines).alias("position", "line"))
        .withColumn("line", digest("line"))
    )
    repeated = lines.groupBy("line").count().filter("count > 1")
    ids = workspace.store(
        repeated.select("line", F.monotonically_increasing_id().alias("symbol"))
    )
    return lookup_join(lines, ids, ["line"]).drop("line").distinct()


def find_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Find all but the first occurrence of each repeated run of at least `min_lines` lines.

    Each row is one occurrence in `doc`, from `start` to `end` (zero-based, end exclusive, counting
    non-blank lines only). It extends as far as all `n_copies` occurrences of its first `min_lines`
    lines match. `first` is the location of the first occurrence. A long repeated run produces
    overlapping rows that together cover the whole run.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    with Workspace(docs.sparkSession) as workspace:
        suffix_array, n_suffixes = build_suffix_array(
            workspace, _assign_line_ids(workspace, docs)
        )
        suffixes = workspace.store(
            with_lcp_intervals(suffix_array, n_suffixes, min_lines)
        )
        location = F.struct("doc", "position")
        intervals = suffixes.groupBy("interval").agg(
            F.min(location).alias("first"),
            F.min(F.when(F.col("rank") > F.col("interval"), F.col("lcp"))).alias(
                "n_lines"
            ),
            F.count("*").alias("n_copies"),
        )
        return workspace.keep(
            lookup_join(suffixes, intervals.filter("n_copies > 1"), ["interval"])
            .filter(location != F.col("first"))
            .withColumns(
                {
                    "start": F.col("position"),
                    "end": F.col("position") + F.col("n_lines"),
                }
            )
            .select("doc", "start", "end", "n_copies", "first")
        )


def remove_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Remove duplicate runs of lines from `text` and add a `removed_lines` column.

    `removed_lines` holds the maximal removed runs as `start` and `end` line numbers (zero-based,
    end exclusive). Lines are compared after trimming whitespace. Blank lines neither count toward
    nor break a run, and are removed only when they fall inside a removed run.

    The first occurrence by `doc_id` (nulls first) and position is kept, including within a single
    document. No rows are dropped, even if their text becomes empty, and null text stays null. Rows
    with the same id and text are treated as one document and have the same lines removed. An
    existing `removed_lines` column is replaced.
    """
    with Workspace(docs.sparkSession) as workspace:
        duplicate_spans = workspace.keep(
            merge_spans(find_repeated_runs(docs, min_lines))
        )
    df, decision_col = join_decisions(docs, duplicate_spans, "found")
    lines_col, non_blank_col, removed_col = (
        unique_column_name(docs, name) for name in ("lines", "filled", "removed")
    )
    line_numbers = F.sequence(F.lit(0), F.array_size(lines_col) - 1)

    def to_line_numbers(span: Column) -> Column:
        start = F.get(non_blank_col, span["start"])
        end = F.get(non_blank_col, span["end"] - 1) + 1
        return F.struct(start.alias("start"), end.alias("end"))

    for name, value in {
        lines_col: F.when(F.col(decision_col).isNotNull(), F.split("text", "\n")),
        non_blank_col: F.filter(
            line_numbers, lambda i: _trim_line(F.get(lines_col, i)) != ""
        ),
        removed_col: F.transform(F.col(decision_col)["spans"], to_line_numbers),
    }.items():
        df = with_column_no_pushdown(df, name, value)
    removed_indices = F.flatten(
        F.transform(
            removed_col, lambda span: F.sequence(span["start"], span["end"] - 1)
        )
    )
    remaining_lines = F.transform(
        F.array_except(line_numbers, removed_indices), lambda i: F.get(lines_col, i)
    )
    df = df.withColumn("text", F.coalesce(F.array_join(remaining_lines, "\n"), "text"))
    df = append_or_replace_columns(
        df, {"removed_lines": F.coalesce(removed_col, F.array())}
    )
    return df.drop(decision_col, lines_col, non_blank_col, removed_col)


def line_dedup(
    spark: SparkSession, data_dir: str, min_lines: int = MIN_LINES
) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed."""
    cleaned = remove_repeated_runs(read_table(spark, data_dir, "documents"), min_lines)
    n_removed = "aggregate(removed_lines, 0L, (n, run) -> n + run.end - run.start)"
    return cleaned.selectExpr(
        "doc_id", f"{n_removed} AS n_removed_lines", "removed_lines", "text"
    )
