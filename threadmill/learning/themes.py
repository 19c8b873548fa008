"""Unsupervised clustering of issues by their stored vectors or their text."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import WORD, words
from threadmill.models.latent import learn_encoder
from threadmill.operators import centres
from threadmill.operators.inference import embed_documents
from threadmill.operators.joins import with_group_total
from threadmill.operators.ranking import top_n
from threadmill.operators.timelines import sorted_list
from threadmill.schemas import ISSUE_KEY
from threadmill.scratch import materialize
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse
from threadmill.vectors.search import get_searchable_entries

_WORDS_PER_TOPIC = 10


def cluster_issue_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 12
) -> DataFrame:
    """Group the entries into `k` clusters, with each entry's distance to its cluster mean.

    The centroids are written to `cluster_centres`; a new entry belongs to the nearest one.
    """
    entries = get_searchable_entries(Tracker(spark, data_dir)).select(
        "entry_id", "vector"
    )
    centroids = centres.fit_centres(entries, "entry_id", k)
    centres.save_centres(Warehouse(spark, out_dir).table("cluster_centres"), centroids)
    means, sizes = centres.cell_means(entries, centroids)
    return entries.withColumn(
        "place", centres.nearest_cell_and_distance(centroids, means)
    ).select(
        "entry_id",
        F.col("place.cell").alias("cluster"),
        F.lit(sizes.astype(np.int64))[F.col("place.cell")].alias("cluster_size"),
        "place.distance",
    )


def extract_topic_words(texts: DataFrame, n_words: int = _WORDS_PER_TOPIC) -> DataFrame:
    """Return the `topic_words` of each `topic`: words frequent in its texts and rare in others."""
    counts = (
        texts.select("topic", F.explode(F.array_distinct(words("text"))).alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    weight = F.log1p("count") * F.col("count") / F.col("group_total")
    counts = with_group_total(counts, ["word"], "count")
    top_words = top_n(counts, ["topic"], [weight.desc(), "word"], n_words)
    return top_words.groupBy("topic").agg(
        sorted_list("word", ["rank"]).alias("topic_words")
    )


def discover_issue_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 12
) -> DataFrame:
    """Find `k` topics in issue titles and bodies, and write their keywords to `topics`.

    Texts are embedded in a low-dimensional space learned from word co-occurrence, then clustered.
    """
    issues = Tracker(spark, data_dir).issues()
    texts = issues.select(
        *ISSUE_KEY, F.concat_ws(" ", "title", "issue_text").alias("text")
    )
    texts = materialize(texts.filter(F.col("text").rlike(WORD)))
    embedded = materialize(
        embed_documents(texts, "text", learn_encoder(texts, dimension=2 * k))
    )
    centroids = centres.fit_centres(
        embedded.withColumn("key", F.xxhash64(*ISSUE_KEY)), "key", k
    )
    assigned = embedded.withColumn("topic", centres.nearest_cells(centroids, 1)[0])
    topics = (
        Warehouse(spark, out_dir).table("topics").replace(extract_topic_words(assigned))
    )
    # Safe to broadcast: there are at most k topics.
    return assigned.join(F.broadcast(topics), "topic").select(
        *ISSUE_KEY, "topic", "topic_words"
    )
