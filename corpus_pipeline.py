"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes a Spark session, the output of the previous stage and the corpus directory. All
but the last leave row contents unchanged; the last adds `shard` and `slot`. Extra columns pass
through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from threadmill.llm.decontamination import drop_contaminated
from threadmill.llm.mixing import apply_mix, cyclic_weights
from threadmill.llm.near_duplicates import drop_near_duplicates
from threadmill.llm.quality import drop_rejected, fit_quality_model
from threadmill.llm.sharding import shuffle_into_shards, write_shards
from threadmill.llm.tables import read_table
from threadmill.scratch import Workspace
from threadmill.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk, toxic, null and very short texts using rules and classifiers.

    The classifiers are always trained on the labelled documents in `sf_dir`, regardless of `docs`.
    """
    training_tables = [
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    ]
    return drop_rejected(docs, fit_quality_model(*training_tables))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near duplicates or repeated rows.

    Texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are retained.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) each source to match its target weight.

    Null is treated as a separate source, and texts with no words have zero weight.
    """
    return apply_mix(docs, cyclic_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including repeats, a unique random position in 16 shards of equal row count.

    Existing `shard` and `slot` columns are overwritten.
    """
    return shuffle_into_shards(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("out", help="a new folder for the shards")
    parser.add_argument("--master", help="a Spark master; leave out under spark-submit")
    args = parser.parse_args()
    write_shards(run(build_session(args.master), args.data), args.out)


if __name__ == "__main__":
    main()
