import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, sample_table
from threadmill.llm import line_runs, mixing, sharding
from threadmill.llm.frames import doc_key
from threadmill.llm.prefilter import split_by_bloom_filter
from threadmill.llm.tables import read_table
from threadmill.operators.shaping import create_local_dataframe


def test_drops_duplicate_contaminated_and_low_quality_docs_and_keeps_clean_docs(
    spark, data_dir, out_dir
):
    rng = random.Random(13)
    texts = sample_table(data_dir, "documents", "doc_id", "text")
    quality = sample_table(data_dir, "labels", "doc_id", "quality")
    toxic = sample_table(data_dir, "labels", "doc_id", "toxic")
    words = " ".join(
        texts[key] for key in quality if quality[key] and not toxic[key]
    ).split()
    clean_texts = [" ".join(rng.choices(words, k=200)) for _ in range(20)]
    benchmark_text = max(
        sample_table(data_dir, "benchmark", "item_id", "text").values(), key=len
    )
    # Synthetic duplicate, contaminated and low-quality texts.
    bad_texts = [
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        f"{clean_texts.pop()} {benchmark_text}",
    ]
    bad_texts += [
        clean_texts.pop().replace(" ", "$$$ "),
        clean_texts.pop().replace(" ", " | "),
    ]
    ids = range(10**6, 10**6 + len(clean_texts) + len(bad_texts))
    synthetic_docs = create_local_dataframe(
        spark, "doc_id long, text string", doc_id=ids, text=clean_texts + bad_texts
    )
    docs = read_table(spark, data_dir, "documents")
    input_docs = docs.unionByName(
        synthetic_docs.withColumn("source", F.lit("planted")), True
    )
    input_docs.write.parquet(f"{out_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, data_dir, name).write.parquet(f"{out_dir}/{name}.parquet")

    result = corpus_pipeline.run(spark, out_dir)
    assert result.columns == [*docs.columns, "shard", "slot"]
    rows = result.drop("text").collect()
    # The synthetic source is far below its target share, so its retained rows are upsampled 3x.
    retained_counts = Counter(row.doc_id for row in rows if row.source == "planted")
    assert retained_counts == dict.fromkeys(ids[: len(clean_texts)], 3)
    assert sorted(row.slot * 16 + row.shard for row in rows) == list(range(len(rows)))


@pytest.mark.parametrize(
    ("max_bits", "most_likely"), [(2**20, 160), (128, 700), (64, 1000)]
)
def test_bloom_filter_has_no_false_negatives(spark, data_dir, max_bits, most_likely):
    docs = read_table(spark, data_dir, "documents")
    filter_keys = docs.where("doc_id % 10 = 0").select(doc_key())
    candidates, unmatched = split_by_bloom_filter(
        docs, doc_key(), filter_keys, max_bits
    )
    assert unmatched.where("doc_id % 10 = 0").isEmpty()
    assert docs.count() - unmatched.count() == candidates.count() <= most_likely


@pytest.mark.parametrize(
    "job", [line_runs.line_dedup, mixing.source_mix, sharding.shard_assignment]
)
def test_native_jobs_have_no_python_operators_in_physical_plans(
    spark, out_dir, monkeypatch, capsys, job
):
    docs = spark.range(9).selectExpr(
        "id AS doc_id", "'a\\nb' AS text", "'web' AS source"
    )
    docs.write.parquet(f"{out_dir}/documents.parquet")
    original_write = type(docs).write.fget
    monkeypatch.setattr(
        type(docs), "write", property(lambda df: df.explain() or original_write(df))
    )
    job(spark, out_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") > 2
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
