"""Near-duplicate vector detection with SimHash LSH (Charikar, 2002), avoiding an all-pairs join.

Each random hyperplane contributes one signature bit, and the probability that two vectors match on
it depends only on the angle between them. Vectors that match on a whole band of bits become a
candidate pair. Larger groups use longer bands to keep buckets small, and more bands to keep the
false negative rate constant. Only signature bits are shuffled to find candidates; full vectors are
joined back for the few pairs that remain.
"""

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.joins import lookup_join
from threadmill.operators.matrices import to_list_array, unit_matrix
from threadmill.operators.similarity import SCORE_DECIMALS
from threadmill.scratch import materialize

# False negative rate for pairs exactly at the threshold; it is lower for more similar pairs.
MISS_PROBABILITY = 0.005

_BUCKET_ROWS = 32
_TILE_ROWS = 2048
_MAX_BANDS = 64
_MAX_BAND_BITS = 24
_SKETCH_WORDS = 8
_SKETCH_BITS = 64 * _SKETCH_WORDS


@cache
def _random_hyperplanes(dimension: int) -> np.ndarray:
    shape = (dimension, _SKETCH_BITS + _MAX_BANDS * _MAX_BAND_BITS)
    return np.random.default_rng(0).standard_normal(shape, np.float32)


def signature(vector_col: str) -> Column:
    """Compute a vector's `bands` for bucketing and an independent `sketch` for angle estimation."""

    @F.arrow_udf("bands array<int>, sketch array<bigint>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        unit_vectors = unit_matrix(vectors).astype(np.float32)
        bits = unit_vectors @ _random_hyperplanes(unit_vectors.shape[1]) > 0
        sketch = np.packbits(bits[:, :_SKETCH_BITS], axis=1).view(np.int64)
        bit_weights = 1 << np.arange(_MAX_BAND_BITS, dtype=np.int32)
        bands = (
            bits[:, _SKETCH_BITS:].reshape(len(unit_vectors), _MAX_BANDS, -1)
            @ bit_weights
        )
        return pa.StructArray.from_arrays(
            [to_list_array(bands), to_list_array(sketch)], ["bands", "sketch"]
        )

    return compute_signatures(vector_col)


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", unit_matrix(left), unit_matrix(right)))

    return cosine.asNondeterministic()(left_col, right_col)


def _assign_lsh_buckets(
    signatures: DataFrame, group_col: str, match_prob: float
) -> DataFrame:
    """Assign each vector a `bucket` per band, with its buckets from preceding bands in `earlier`.

    The number and length of the bands depend on the group size.
    """
    max_bits_for_recall = math.log(1 - MISS_PROBABILITY ** (1 / _MAX_BANDS)) / math.log(
        match_prob
    )
    target_bits = F.ceil(F.log2(F.count("*") / _BUCKET_ROWS)).cast("int")
    max_bits = min(int(max_bits_for_recall), _MAX_BAND_BITS)
    band_bits = F.greatest(F.least(target_bits, F.lit(max_bits)), F.lit(0))
    bands_needed = F.ceil(
        math.log(MISS_PROBABILITY) / F.log(1 - F.pow(match_prob, "bits"))
    )
    band_params = (
        signatures.groupBy(group_col)
        .agg(band_bits.alias("bits"))
        .withColumn(
            "n_bands", F.when(F.col("bits") == 0, 1).otherwise(bands_needed).cast("int")
        )
    )
    buckets_expr = f"""transform(slice(signature.bands, 1, n_bands), (code, band) ->
        shiftleft(band, {_MAX_BAND_BITS}) + shiftright(code, {_MAX_BAND_BITS} - bits))"""
    return (
        lookup_join(signatures, band_params, [group_col])
        .selectExpr(group_col, "id", "signature.sketch", f"{buckets_expr} AS buckets")
        .select("*", F.posexplode("buckets").alias("band", "bucket"))
        .selectExpr(
            group_col, "bucket", "id", "sketch", "slice(buckets, 1, band) AS earlier"
        )
    )


def _candidate_pairs(
    signatures: DataFrame, group_col: str, threshold: float
) -> DataFrame:
    """Return each candidate pair once, from its first matching band.

    Large buckets are salted to limit skew in the self-join.
    """
    mismatch_prob = max(math.acos(threshold) / math.pi, 1 / _SKETCH_BITS)
    expected_distance = _SKETCH_BITS * mismatch_prob
    max_distance = expected_distance + 4 * math.sqrt(expected_distance)
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(_SKETCH_WORDS)
        )
    )
    buckets = _assign_lsh_buckets(signatures, group_col, 1 - mismatch_prob)
    bucket_key = [group_col, "bucket"]
    bucket_sizes = buckets.groupBy(*bucket_key).count().filter("count > 1")
    df = lookup_join(buckets, bucket_sizes, bucket_key)
    n_salts = F.ceil(F.col("count") / _TILE_ROWS)
    salted = df.withColumn("tile", F.pmod(F.xxhash64("id"), n_salts))
    replicated = df.withColumn("tile", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        salted.alias("a")
        .join(replicated.alias("b").hint("merge"), [*bucket_key, "tile"])
        .filter((F.col("a.id") < F.col("b.id")) & (hamming_distance <= max_distance))
        .filter("NOT arrays_overlap(a.earlier, b.earlier)")
        .selectExpr("a.id AS id_a", "b.id AS id_b")
    )


def find_similar_pairs(
    signatures: DataFrame, vectors: DataFrame, group_col: str, threshold: float
) -> DataFrame:
    """Find pairs `id_a` < `id_b` in each group whose exact cosine `score` is at least `threshold`.

    `signatures` has the group column, `id` and `signature`; `vectors` has `id` and `vector`.
    Deduplicate identical vectors first, because they collide in every band.
    """
    pairs = materialize(_candidate_pairs(signatures, group_col, threshold))
    candidate_ids = pairs.select(
        F.explode(F.array("id_a", "id_b")).alias("id")
    ).distinct()
    candidates = materialize(
        vectors.join(candidate_ids, "id", "left_semi").select("id", "vector")
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, candidates.toDF(f"id_{side}", f"vector_{side}"), [f"id_{side}"]
        )
    scored = pairs.select(
        "id_a", "id_b", _cosine_similarity("vector_a", "vector_b").alias("score")
    )
    return scored.filter(F.round("score", SCORE_DECIMALS) >= threshold)
