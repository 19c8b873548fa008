"""Batch inference over DataFrames with a caller-supplied chat model or text encoder."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.models.chat import ChatModel, ModelSetupError
from threadmill.models.encoders import Encoder
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import with_row_index
from threadmill.scratch import materialize, materialize_with_metric, scratch_path
from threadmill.sources.table import Table


def _attempt(model: ChatModel, prompt: str) -> tuple[str | None, str | None]:
    """Call the model and return (completion, error), exactly one of which is None."""
    try:
        completion = model.complete(prompt)
    except ModelSetupError:
        raise
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"
    return (
        (completion, None)
        if isinstance(completion, str)
        else (None, "the model gave no text")
    )


def _run_inference(prompts: DataFrame, model: ChatModel) -> DataFrame:
    def complete_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _attempt(model, prompt) for prompt in batch["prompt"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "prompt": batch["prompt"],
                    "completion": pa.array(
                        [completion for completion, _ in results], pa.string()
                    ),
                    "error": pa.array([error for _, error in results], pa.string()),
                }
            )

    if model.max_tasks:
        prompts = prompts.repartition(model.max_tasks, "prompt")
    return prompts.mapInArrow(
        complete_partition, "prompt string, completion string, error string"
    )


def _split_into_batches(prompts: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield batches of at most `batch_size` prompts, each readable without scanning the others."""
    prompts, n_prompts = materialize_with_metric(prompts, F.count("*"))
    if n_prompts <= batch_size:
        yield prompts
        return
    staging_dir = scratch_path(prompts.sparkSession, "parts")
    indexed = with_row_index(prompts, ["prompt"])
    indexed.selectExpr("prompt", f"row_index DIV {batch_size} AS part").write.parquet(
        staging_dir, partitionBy="part"
    )
    for batch_id in range(math.ceil(n_prompts / batch_size)):
        yield prompts.sparkSession.read.schema(prompts.schema).parquet(
            f"{staging_dir}/part={batch_id}"
        )


def _run_cached_inference(
    prompts: DataFrame, model: ChatModel, cache: Table
) -> DataFrame:
    run_id = uuid.uuid4().hex
    is_new_cache = not cache.exists()
    is_reusable = (F.col("model") == model.name) & F.isnull("error")
    pending = prompts
    if not is_new_cache:
        prompts = materialize(prompts)
        pending = prompts.join(cache.read().filter(is_reusable), "prompt", "left_anti")
    for batch_id, batch in enumerate(
        _split_into_batches(pending, model.prompts_per_part)
    ):
        batch_results = _run_inference(batch, model).withColumns(
            {"model": F.lit(model.name), "run": F.lit(run_id)}
        )
        cache.append(batch_results, f"{run_id}-{batch_id}")
    results = cache.read().withColumn("from_cache", F.col("run") != run_id)
    results = results.filter(is_reusable | ~F.col("from_cache")).drop("model", "run")
    return results if is_new_cache else results.join(prompts, "prompt", "left_semi")


def complete_distinct_prompts(
    df: DataFrame, model: ChatModel, cache: Table | None = None
) -> DataFrame:
    """Return one row per distinct `prompt`, with its `completion`, `error` and `from_cache`.

    Each prompt is sent once. Results are materialized before they are returned, so reading them
    again neither repeats paid calls nor changes them. A failed call records its error in the row;
    only a `ModelSetupError` fails the job.

    With a `cache`, every result is appended to it under the model's name, one batch at a time.
    Later runs reuse cached completions and retry cached failures.
    """
    prompts = df.select("prompt").dropna().distinct()
    if cache is None:
        return materialize(_run_inference(prompts, model)).withColumn(
            "from_cache", F.lit(False)
        )
    return _run_cached_inference(prompts, model, cache)


def complete_prompts(
    df: DataFrame, model: ChatModel, cache: Table | None = None
) -> DataFrame:
    """Join `complete_distinct_prompts` results to each row. Duplicate prompts share one result."""
    return lookup_join(
        df, complete_distinct_prompts(df, model, cache), ["prompt"], "left"
    )


def _embed_column(
    text: Column | str, encode: Callable[[Sequence[str]], np.ndarray], dimension: int
) -> Column:
    @F.arrow_udf("array<float>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        non_null = texts.drop_null().to_pylist()
        matrix = np.asarray(
            encode(non_null) if non_null else np.empty((0, dimension)), np.float32
        )
        if matrix.shape != (len(non_null), dimension):
            raise ValueError(
                f"wrong_dimension: expected {len(non_null)} vectors of {dimension} elements, "
                f"but the encoder gave an array of shape {matrix.shape}"
            )
        ends = np.cumsum(texts.is_valid().to_numpy(zero_copy_only=False)) * dimension
        offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
        return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=texts.is_null())

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the vector.
    return encode_texts.asNondeterministic()(text)


def embed_documents(df: DataFrame, text: Column | str, encoder: Encoder) -> DataFrame:
    """Add a `vector` column of document embeddings. Null text produces a null vector."""
    return df.withColumn(
        "vector", _embed_column(text, encoder.encode_documents, encoder.dimension)
    )


def embed_queries(df: DataFrame, text: Column | str, encoder: Encoder) -> DataFrame:
    """Add a `vector` column of query embeddings, in the same vector space as the documents."""
    return df.withColumn(
        "vector", _embed_column(text, encoder.encode_queries, encoder.dimension)
    )
