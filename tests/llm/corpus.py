"""Small synthetic test corpora, with plain Python helpers for reading and analyzing them."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.shaping import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One",
    "Ä ä İ \u212a\u00a0x\u2003y \U0001f600 \x00 \x1c\x85",
    "x" * 5000,
    "a " * 300,
    "line\r\nline\r\n\nline\n \nline",
]


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a single line of random words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_deleted] = random_text(rng, n_inserted).split()
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`. IDs are sequential from 0 unless provided."""
    ids = list(range(len(texts))) if ids is None else list(ids)
    return create_local_dataframe(
        spark, "doc_id bigint, text string", doc_id=ids, text=list(texts)
    )


def sample_table(data_dir: str, name: str, key_col: str, value_col: str) -> dict:
    """Read a sample table into a dict mapping `key_col` to `value_col`."""
    table = pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
    return dict(zip(table[key_col], table[value_col]))


def by_id(df: DataFrame, key_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by `key_col`, asserting that the keys are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row for row in rows}


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    """Return all n-grams of length `size`. Shorter, non-empty input yields a single n-gram."""
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return [tuple(words[start : start + size]) for start in starts]


def brute_force_components(sets: dict, threshold_pct: int = 80) -> dict:
    """Map each key to the smallest key in its connected component, by pairwise Jaccard similarity."""
    parent = {key: key for key in sets}

    def find(key):
        return key if parent[key] == key else find(parent[key])

    by_size = sorted((key for key in sets if sets[key]), key=lambda key: len(sets[key]))
    for position, small in enumerate(by_size):
        for large in by_size[position + 1 :]:
            if 100 * len(sets[small]) < threshold_pct * len(sets[large]):
                break
            n_shared = len(sets[small] & sets[large])
            if 100 * n_shared >= threshold_pct * (
                len(sets[small]) + len(sets[large]) - n_shared
            ):
                min_root, max_root = sorted([find(small), find(large)])
                parent[max_root] = min_root
    return {key: find(key) for key in sets}


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    """Merge consecutive positions into spans with an inclusive `start` and an exclusive `end`."""
    spans = []
    for position in sorted(positions):
        if spans and spans[-1]["end"] == position:
            spans[-1]["end"] += 1
        else:
            spans.append({"start": position, "end": position + 1})
    return spans
