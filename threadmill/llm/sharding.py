"""Uniform random shuffle into shards of exact sizes, using only built-in Spark functions.

Under a uniformly random permutation, the row counts that each partition sends to each shard follow
a multivariate hypergeometric distribution (Gustedt, 2003). This communication matrix is sampled
first. Each partition is then permuted and split according to its row of the matrix, and finally
the rows within each shard are permuted.

Partitions are assigned by row hash, independently of the input partitioning, so task retries are
deterministic. There are about sqrt(n) partitions of sqrt(n) rows each. Shards are permuted in
chunks of that size too, so a shard can be far larger than a single task could handle.
"""

import math
import random
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.frames import unique_column_name, literal_table
from threadmill.llm.tables import read_table
from threadmill.scratch import materialize

N_SHARDS = 16
# Cap on the matrix size (it always has at least one row). Beyond it, partitions grow instead.
MAX_MATRIX_ENTRIES = 2_000_000
# A partition is skewed if it exceeds twice the mean size by more than this many rows.
_SLACK_ROWS = 100


def _sample_hypergeometric(
    rng: random.Random, n_good: int, n_bad: int, n_draws: int
) -> int:
    """Sample the number of good items drawn without replacement, for populations of any size.

    Weights are computed outwards from the mode until they fall below floating-point precision.
    """
    low = max(0, n_draws - n_bad)
    high = min(n_draws, n_good)
    mode = (n_draws + 1) * (n_good + 1) // (n_good + n_bad + 2)

    def pmf_ratio(k: int) -> float:
        return (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))

    weights = {mode: 1.0}
    upper = lower = mode
    while upper < high and weights[upper] > 1e-17:
        weights[upper + 1] = weights[upper] * pmf_ratio(upper)
        upper += 1
    while lower > low and weights[lower] > 1e-17:
        weights[lower - 1] = weights[lower] / pmf_ratio(lower - 1)
        lower -= 1
    return rng.choices(list(weights), list(weights.values()))[0]


def communication_matrix(
    partition_sizes: Sequence[int], shard_sizes: Sequence[int], seed: int
) -> Iterator[list[int]]:
    """Yield, for each partition, the number of rows it sends to each shard."""
    rng = random.Random(seed)
    capacities = list(shard_sizes)
    for n_unassigned in partition_sizes:
        counts, remaining_capacity = [], sum(capacities)
        for shard, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            counts.append(
                _sample_hypergeometric(rng, capacity, remaining_capacity, n_unassigned)
            )
            n_unassigned -= counts[-1]
            capacities[shard] -= counts[-1]
        yield counts


def _seeded_hash(seed: int, salt: str, *columns: Column | str) -> Column:
    return F.xxhash64(F.lit(f"{salt} {seed}"), *columns)


def _assign_partitions(
    docs: DataFrame, column: str, n_partitions: int, seed: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return `docs` with a partition id in `column`, and the non-empty partition sizes in id order.

    Hashing cannot spread a heavily duplicated row, so rows in skewed partitions are redistributed
    by position instead. Positions are non-deterministic, so that result must be materialized.
    """
    docs = docs.withColumn(
        column, F.pmod(_seeded_hash(seed, "home", "doc_id", "text"), n_partitions)
    )
    sizes = dict(sorted(docs.groupBy(column).count().collect()))
    skew_threshold = 2 * sum(sizes.values()) / n_partitions + _SLACK_ROWS
    if skewed := [
        partition for partition, size in sizes.items() if size > skew_threshold
    ]:
        rebalanced_id = F.pmod(
            _seeded_hash(seed, "position", F.monotonically_increasing_id()),
            n_partitions,
        )
        partition_id = F.when(F.col(column).isin(skewed), rebalanced_id).otherwise(
            F.col(column)
        )
        docs = materialize(docs.withColumn(column, partition_id))
        sizes = dict(sorted(docs.groupBy(column).count().collect()))
    return docs, sizes


def _sample_shard_boundaries(
    spark: SparkSession, sizes: dict[int, int], n_shards: int, seed: int
) -> DataFrame:
    """Sample each `partition`'s `cuts`: the ranks at which its rows for each shard end."""
    base_size, remainder = divmod(sum(sizes.values()), n_shards)
    shard_sizes = [base_size + (shard < remainder) for shard in range(n_shards)]
    matrix = communication_matrix(list(sizes.values()), shard_sizes, seed)
    rows = [
        {"partition": key, "cuts": list(accumulate(row))}
        for key, row in zip(sizes, matrix)
    ]
    return materialize(
        literal_table(spark, "partition bigint, cuts array<bigint>", rows)
    )


def shuffle_into_shards(
    docs: DataFrame, n_shards: int = N_SHARDS, seed: int = 0
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both zero-based, uniformly at random.

    Shard sizes differ by at most one row, with larger shards first; with fewer rows than shards,
    the trailing shards are empty. Duplicate rows each get their own slot. Unless a row is
    duplicated hundreds of times, the order depends only on the seed and the nullable `doc_id` and
    `text` columns. Existing `shard` and `slot` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "slot")
    partition, rank, boundaries, chunk, offset = (
        unique_column_name(docs, name)
        for name in ("partition", "rank", "cuts", "piece", "start")
    )
    n_partitions = max(1, min(math.isqrt(docs.count()), MAX_MATRIX_ENTRIES // n_shards))
    docs, sizes = _assign_partitions(docs, partition, n_partitions, seed)
    matrix = _sample_shard_boundaries(docs.sparkSession, sizes, n_shards, seed).toDF(
        partition, boundaries
    )

    # A row's shard and chunk depend only on its partition and rank, so chunk sizes can be
    # computed from the matrix without scanning the documents.
    destination = {
        "shard": F.size(F.filter(boundaries, lambda boundary: boundary < F.col(rank))),
        chunk: F.pmod(
            _seeded_hash(seed, "piece", partition, rank),
            F.lit(n_partitions // n_shards + 1),
        ),
    }
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(chunk))
    chunk_offsets = materialize(
        matrix.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            rank,
            F.explode(
                F.sequence(F.lit(1).cast("bigint"), F.element_at(boundaries, -1))
            ),
        )
        .withColumns(destination)
        .groupBy("shard", chunk)
        .count()
        .select("shard", chunk, (running_total - F.col("count")).alias(offset))
    )

    partition_window = Window.partitionBy(partition).orderBy(rank)
    slot_sort_keys = [_seeded_hash(seed, "slot", partition, rank), partition, rank]
    chunk_window = Window.partitionBy("shard", chunk).orderBy(*slot_sort_keys)
    duplicate_index = F.row_number().over(partition_window) - F.rank().over(
        partition_window
    )
    return (
        docs.withColumn(rank, _seeded_hash(seed, "row", "doc_id", "text"))
        .withColumn(rank, _seeded_hash(seed, "repeat", rank, duplicate_index))
        .withColumn(rank, F.row_number().over(partition_window).cast("bigint"))
        .join(matrix, partition)
        .withColumns(destination)
        .drop(boundaries)
        .join(chunk_offsets, ["shard", chunk])
        .withColumn("slot", F.col(offset) + F.row_number().over(chunk_window) - 1)
        .drop(partition, rank, chunk, offset)
        .selectExpr("* EXCEPT (shard, slot)", "shard", "slot")
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write shuffled rows to a new Parquet directory, partitioned by `shard`.

    Each file contains runs of consecutive slots in ascending order.
    """
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Shuffle the documents into shards balanced by row count and return their assignments."""
    shuffled = shuffle_into_shards(read_table(spark, data_dir, "documents"), n_shards)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffled.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
