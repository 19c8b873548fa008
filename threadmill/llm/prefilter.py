"""Prefilter corpus joins with a Bloom filter to avoid shuffling the text of unmatched documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.frames import doc_key, unique_column_name
from threadmill.operators.joins import lookup_join

# Maximum size of the broadcast Bloom filter: about two million rows of 64 bits each.
MAX_FILTER_BITS = 2**27
_BITS_PER_DOC = 32


def split_by_bloom_filter(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    max_bits: int = MAX_FILTER_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches of `join_key` in `lookup_df`.

    `lookup_df` must be materialized. The filter sets one bit per hash bucket of its `doc` keys. If
    there are so many keys that most bits would be set, the filter is skipped and every row is
    returned as a possible match.
    """
    n_keys = lookup_df.count()
    if n_keys > max_bits:
        return df, df.limit(0)
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    n_words = min(_BITS_PER_DOC * n_keys, max_bits) // 64 + 1

    def get_bit_position(key: Column) -> tuple[Column, Column]:
        bucket = F.pmod(F.xxhash64(key), F.lit(64 * n_words))
        return F.shiftright(bucket, 6).alias(word_col), (bucket % 64).cast("int").alias(
            "bit"
        )

    bitmap = lookup_df.select(*get_bit_position(F.col("doc"))).groupBy(word_col)
    bitmap = bitmap.agg(F.expr("bit_or(shiftleft(1L, bit))").alias(bits_col))
    word_index, bit_index = get_bit_position(join_key)
    joined = df.join(F.broadcast(bitmap), word_index == F.col(word_col), "left")
    is_set = F.getbit(bits_col, bit_index).eqNullSafe(1)
    return joined.filter(is_set).drop(word_col, bits_col), joined.filter(~is_set).drop(
        word_col, bits_col
    )


def fetch_texts(texts: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join `text` onto `lookup_df`, which must be materialized and have one row per `doc`."""
    candidates, _ = split_by_bloom_filter(texts, F.col("doc"), lookup_df)
    return lookup_join(candidates, lookup_df, ["doc"]).dropDuplicates(["doc"])


def join_decisions(
    docs: DataFrame, decisions: DataFrame, name: str
) -> tuple[DataFrame, str]:
    """Left join `docs` to `decisions`, a materialized table with at most one row per `doc`.

    The non-key columns are packed into one struct, which is null for unmatched documents. Returns
    the joined DataFrame and the struct's column name, which is `name` unless `docs` already has a
    column with that name.
    """
    struct_col = unique_column_name(docs, name)
    key_col = unique_column_name(docs, f"{name}_doc")
    values = F.struct(*(column for column in decisions.columns if column != "doc"))
    packed = decisions.select(F.col("doc").alias(key_col), values.alias(struct_col))
    candidates, unmatched = split_by_bloom_filter(docs, doc_key(), decisions)
    joined = candidates.join(packed, doc_key() == F.col(key_col), "left").drop(key_col)
    return joined.union(unmatched.withColumn(struct_col, F.lit(None))), struct_col
