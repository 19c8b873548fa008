import os
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    positions_to_spans,
    by_id,
    documents,
    sample_table,
)
from threadmill.llm.line_runs import (
    find_repeated_runs,
    line_dedup,
    remove_repeated_runs,
)
from threadmill.llm.suffix_array import build_suffix_array
from threadmill.operators.shaping import create_local_dataframe
from threadmill.scratch import Workspace


def brute_force_remove_repeated_runs(texts: dict, min_lines: int) -> dict:
    """Return each deduplicated text and its removed spans by tracking every line window seen."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_positions = (text or "").split("\n"), set()
        stripped_lines = [line.strip(" \t\r\v\f") for line in lines]
        nonblank_indices = [i for i, content in enumerate(stripped_lines) if content]
        for start in range(len(nonblank_indices) - min_lines + 1):
            window = tuple(
                stripped_lines[i] for i in nonblank_indices[start : start + min_lines]
            )
            duplicate_positions.update(
                range(start, start + min_lines) if window in seen else ()
            )
            seen.add(window)
        runs = [
            {
                "start": nonblank_indices[run["start"]],
                "end": nonblank_indices[run["end"] - 1] + 1,
            }
            for run in positions_to_spans(duplicate_positions)
        ]
        for run in reversed(runs):
            del lines[run["start"] : run["end"]]
        results[doc_id] = ("\n".join(lines) if runs else text, runs)
    return results


def texts_and_runs(df) -> dict:
    return {
        doc_id: (row["text"], row["removed_lines"]) for doc_id, row in by_id(df).items()
    }


def test_suffix_and_lcp_arrays_match_naive_sort(spark, like_a_cluster):
    rng = random.Random(2)
    base = [rng.randrange(3) for _ in range(21)]
    sequences = [
        base,
        base,
        base[3:17],
        [*base[:13], 9, *base[14:]],
        [5] * 19,
        [1, 2] * 8,
        [4],
    ]
    sequences += [[rng.choice([0, 1, 1, None]) for _ in range(25)] for _ in range(6)]
    rows = [
        (doc, position, symbol)
        for doc, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
        if symbol is not None
    ]
    columns = dict(zip(["doc", "position", "symbol"], zip(*rows)))
    symbols_df = create_local_dataframe(
        spark, "doc int, position int, symbol long", **columns
    )
    with Workspace(spark) as workspace:
        suffix_array, n_suffixes = build_suffix_array(workspace, symbols_df)
        actual = sorted(map(tuple, suffix_array.collect()))

    def get_suffix(doc: int, position: int) -> list[int]:
        tail = [*sequences[doc][position:], None]
        return tail[: tail.index(None)]

    suffixes = sorted(
        (get_suffix(doc, position), doc, position) for doc, position, _ in rows
    )
    assert n_suffixes == len(rows)
    assert actual == [
        (
            rank,
            doc,
            position,
            len(os.path.commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, doc, position) in enumerate(suffixes)
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_removes_repeated_runs_after_first_occurrence(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["menu", " menu\r", "Menu", "über", "", " ", "legal", "x" * 500]
    texts = [
        "\n".join(
            rng.choice([*lines, str(rng.random())]) for _ in range(rng.randrange(9))
        )
        for _ in range(200)
    ]
    texts += ["same\n" * 8, *EDGE_CASE_TEXTS]
    deduped_df = remove_repeated_runs(documents(spark, texts), min_lines)
    assert texts_and_runs(deduped_df) == brute_force_remove_repeated_runs(
        dict(enumerate(texts)), min_lines
    )


def test_reports_full_run_length_and_first_occurrence(spark):
    def collect_runs(**options) -> list[tuple]:
        docs = documents(spark, ["x\na\nb\nc\ny", "a\nb\nc\nz"])
        runs_df = find_repeated_runs(docs, **options).selectExpr(
            "doc.doc_id",
            "start",
            "end",
            "n_copies",
            "first.doc.doc_id",
            "first.position",
        )
        return sorted(map(tuple, runs_df.collect()))

    assert collect_runs(min_lines=2) == [(1, 0, 3, 2, 0, 1), (1, 1, 3, 2, 0, 2)]
    assert collect_runs() == [
        (1, 0, 3, 2, 0, 1),
        (1, 1, 3, 2, 0, 2),
        (1, 2, 3, 2, 0, 3),
    ]


def test_removes_single_line_duplicates_and_boilerplate(spark, out_dir):
    texts = ["just one line", "just one line", "a\nfooter\nb", "c\nfooter\nd"]
    documents(spark, texts).write.parquet(f"{out_dir}/documents.parquet")
    rows = sorted(by_id(line_dedup(spark, out_dir)).items())
    assert [(row["text"], row["n_removed_lines"]) for _, row in rows] == [
        ("just one line", 0),
        ("", 1),
        ("a\nfooter\nb", 0),
        ("c\nd", 1),
    ]


def test_line_dedup_matches_brute_force_on_sample_data(spark, data_dir):
    texts = sample_table(data_dir, "documents", "doc_id", "text")
    assert texts_and_runs(
        line_dedup(spark, data_dir)
    ) == brute_force_remove_repeated_runs(texts, 1)
    assert texts_and_runs(
        line_dedup(spark, data_dir, 2)
    ) == brute_force_remove_repeated_runs(texts, 2)
