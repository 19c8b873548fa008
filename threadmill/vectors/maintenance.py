"""Jobs that load, inspect and prune issue vector collections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.times import utc
from threadmill.functions.totals import zero_if_null
from threadmill.functions.vectors import DIMENSION, is_finite, is_zero, norm
from threadmill.operators.shaping import union_by_name
from threadmill.operators.timelines import split_at
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse
from threadmill.vectors.collection import Collection
from threadmill.vectors.search import find_nearest_entries, get_valid_search_requests

DEFAULT_FILTER = "subject = 'history'"
SECOND_BATCH_FROM = utc(2023, 1, 1)

_METADATA_COLUMNS = ("entry_id", "issue_id", "text", "subject")


def build_vector_records(tracker: Tracker) -> DataFrame:
    """Select the columns stored in a collection: IDs, insertion time, vector, text and subject."""
    return tracker.read("issue_vectors").select(
        "issue_id", "entry_id", "inserted_at", "vector", "text", "subject"
    )


def insert_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_batch_from: datetime = SECOND_BATCH_FROM,
) -> DataFrame:
    """Append two batches to a collection and return each entry's insert status.

    Inserts are idempotent on `entry_id`, so replaying a batch adds no rows.
    """
    path = Warehouse(spark, out_dir).path("collections/entries")
    collection = Collection.create(spark, path, ["entry_id"], DIMENSION)
    entries = build_vector_records(Tracker(spark, data_dir))
    for batch in split_at(entries, "inserted_at", second_batch_from):
        collection.upsert(collection.screen(batch))
    return union_by_name([collection.read(), collection.refused.read()]).select(
        "entry_id",
        "issue_id",
        "subject",
        F.coalesce("reason", F.lit("stored")).alias("status"),
        F.array_size("vector").alias("dimension"),
        F.when(F.isnull("reason"), F.col("vector")).alias("vector"),
    )


def upsert_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_batch_from: datetime = SECOND_BATCH_FROM,
) -> DataFrame:
    """Upsert two batches into a collection, keeping the latest valid vector for each issue."""
    path = Warehouse(spark, out_dir).path("collections/latest_entries")
    collection = Collection.create(spark, path, ["issue_id"], DIMENSION)
    entries = build_vector_records(Tracker(spark, data_dir))
    for batch in split_at(entries, "inserted_at", second_batch_from):
        collection.upsert(collection.screen(batch), ["inserted_at", "entry_id"])
    return collection.read()


def query_vectors(
    spark: SparkSession, data_dir: str, where: str = DEFAULT_FILTER
) -> DataFrame:
    """Return entry metadata matching a SQL filter, without reading the vector column."""
    return (
        Tracker(spark, data_dir)
        .read("issue_vectors")
        .filter(where)
        .select(*_METADATA_COLUMNS)
    )


def delete_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    where: str = DEFAULT_FILTER,
) -> DataFrame:
    """Delete entries matching a SQL filter from a collection and return the remaining entries.

    An empty collection is first loaded with all entries, without validation. The deleted row
    count is recorded in `reports/delete_vectors`.
    """
    warehouse = Warehouse(spark, out_dir)
    collection = Collection.create(
        spark, warehouse.path("collections/as_sent"), ["entry_id"], None
    )
    if not collection.entries.exists():
        collection.insert(build_vector_records(Tracker(spark, data_dir)))
    warehouse.report("delete_vectors", n_deleted=collection.delete(where))
    return collection.read().select(
        *_METADATA_COLUMNS, F.array_size("vector").alias("dimension")
    )


def vector_collection_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    where: str = DEFAULT_FILTER,
    k: int = 2,
) -> DataFrame:
    """Load a collection, delete entries matching a filter and return search results by phase.

    The saved searches run in three phases: on `all` entries, on the `filtered` entries, and
    `after_delete` on the reopened collection. Metadata of deleted entries is archived in
    `retired_entries`, and row counts are recorded in `reports/vector_collection_lifecycle`.
    """
    tracker = Tracker(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    path = warehouse.path("collections/lifecycle")
    collection = Collection.create(spark, path, ["entry_id"], DIMENSION)
    source_entries = build_vector_records(tracker)
    collection.replace(collection.screen(source_entries))
    n_inserted = collection.read().count()
    before = collection.searchable(DIMENSION)
    warehouse.table("retired_entries").replace(
        collection.query(where).select(*_METADATA_COLUMNS)
    )
    n_deleted = collection.delete(where)
    after = Collection.open(spark, path).searchable(DIMENSION)
    warehouse.report(
        "vector_collection_lifecycle",
        n_inserted=n_inserted,
        n_refused=source_entries.count() - n_inserted,
        n_deleted=n_deleted,
    )
    phases = {"all": before, "filtered": before.filter(where), "after_delete": after}
    hits = union_by_name(
        find_nearest_entries(get_valid_search_requests(tracker), entries, k).withColumn(
            "phase", F.lit(phase)
        )
        for phase, entries in phases.items()
    )
    return hits.select(
        "phase", "request_id", "rank", "entry_id", "score", "text", "subject"
    )


def vector_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile vector quality and text length by repo and dimension (-1 for null vectors)."""
    entries = Tracker(spark, data_dir).read("issue_vectors")
    dimension = F.coalesce(F.array_size("vector"), F.lit(-1))
    n_chars = zero_if_null(F.length("text"))
    return entries.groupBy("repo", dimension.alias("dimension")).agg(
        F.count("*").alias("n_entries"),
        F.count_distinct("issue_id").alias("n_issues"),
        F.count_if(F.isnotnull("vector") & ~is_finite("vector")).alias("n_not_finite"),
        F.count_if(is_zero("vector")).alias("n_zero"),
        F.avg(F.when(is_finite("vector"), norm("vector"))).alias("mean_norm"),
        F.count_if(F.isnull("text")).alias("n_null_text"),
        F.sum(n_chars).alias("total_chars"),
        F.max(n_chars).alias("max_chars"),
    )
