"""Classifiers for an issue's area, whether it closes quickly, and a vector's subject.

Each job trains on rows before a time cutoff and predicts on rows after it, so the metric written
to `reports/` is measured on held-out data. Predictions use the model as reloaded from `models/`.
The number of areas and subjects is unbounded, so their models are tables with rows per label.
"""

import uuid
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.labels import known_area
from threadmill.functions.text import words
from threadmill.functions.times import DAY, micros_between, utc
from threadmill.functions.totals import zero_if_null
from threadmill.functions.vectors import norm
from threadmill.operators.joins import lookup_join, with_group_total
from threadmill.operators.ranking import top_n
from threadmill.operators.shaping import with_column_no_pushdown
from threadmill.operators.similarity import Match, search
from threadmill.operators.timelines import sorted_list, split_at
from threadmill.schemas import ISSUE_KEY
from threadmill.scratch import materialize, materialize_with_metric
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse
from threadmill.vectors.search import get_searchable_entries

TRAIN_CUTOFF = utc(2023, 6, 1)

_N_HASHED_FEATURES = 2**15
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 2**31 - 1


def save_model(model: PipelineModel, warehouse: Warehouse, name: str) -> None:
    """Save a new model version and make it the current one, keeping earlier versions."""
    version = uuid.uuid4().hex
    model.save(warehouse.path(f"models/{name}/{version}"))
    warehouse.journal(f"models/{name}").add({"version": version})


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest saved version of the named model."""
    current = warehouse.journal(f"models/{name}").last()
    if current is None:
        raise FileNotFoundError(f"no model named {name} in {warehouse.root}")
    return PipelineModel.load(warehouse.path(f"models/{name}/{current['version']}"))


def _record_accuracy(
    warehouse: Warehouse, name: str, predictions: DataFrame
) -> DataFrame:
    """Report the accuracy of `predicted` where `actual` is known, and return all predictions."""
    is_correct = (F.col("predicted") == F.col("actual")).cast("double")
    result, accuracy = materialize_with_metric(predictions, F.avg(is_correct))
    warehouse.report(name, accuracy=accuracy)
    return result


def _fit_complement_naive_bayes(
    training: DataFrame, model_store: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Fit complement naive Bayes (Rennie et al., 2003), store it as two tables, and return them.

    A text's score for a label is its word count times the label's `base`, plus the `weight` of
    each word that co-occurred with the label, so only observed word-label pairs need a row.
    """
    label_words = training.select(
        F.col("actual").alias("label"), F.explode_outer("words").alias("word")
    )
    counts = materialize(
        label_words.groupBy("label", "word").agg(F.count("word").alias("n"))
    )
    (n_smoothed,) = counts.agg(F.sum("n") + F.count_distinct("word") + 1).first()
    labels = counts.groupBy("label").agg(
        F.log(F.lit(n_smoothed) - F.sum("n")).alias("base")
    )
    weights = with_group_total(counts, ["word"], "n").selectExpr(
        "word", "label", "ln((group_total + 1) / (group_total - n + 1)) AS weight"
    )
    return model_store.table("weights").replace(weights), model_store.table(
        "labels"
    ).replace(labels)


def predict_issue_area(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: datetime = TRAIN_CUTOFF,
) -> DataFrame:
    """Predict an `area/` label for newer issues, using naive Bayes trained on older issue text."""
    issues = Tracker(spark, data_dir).issues()
    examples = issues.select(
        *ISSUE_KEY,
        "issue_created_at",
        F.array_distinct(words(F.concat_ws(" ", "title", "issue_text"))).alias("words"),
        known_area("label_names").alias("actual"),
    )
    training, holdout = split_at(
        materialize(examples), "issue_created_at", learn_before
    )
    name = "predict_issue_area"
    warehouse = Warehouse(spark, out_dir)
    model_store = Warehouse(spark, warehouse.path(f"models/{name}"))
    weights, labels = _fit_complement_naive_bayes(
        training.dropna(subset=["actual"]), model_store
    )

    issue_words = holdout.select(
        *ISSUE_KEY, F.size("words").alias("n"), F.explode("words").alias("word")
    )
    weight_sums = (
        issue_words.join(weights, "word")
        .groupBy(*ISSUE_KEY, "n", "label")
        .sum("weight")
    )
    score = F.col("sum(weight)") + F.col("n") * F.col("base")
    top_labels = top_n(
        lookup_join(weight_sums, labels, ["label"]),
        ISSUE_KEY,
        [F.round(score, 9).desc(), "label"],
        1,
    )
    # Issues with no in-vocabulary words fall back to the label with the highest word count.
    fallback_label = labels.select(
        F.min_by("label", F.struct("base", "label"))
    ).scalar()
    predictions = holdout.join(top_labels, ISSUE_KEY, "left").select(
        *ISSUE_KEY, F.coalesce("label", fallback_label).alias("predicted"), "actual"
    )
    return _record_accuracy(warehouse, name, predictions).toDF(
        *ISSUE_KEY, "predicted_area", "actual_area"
    )


def _compute_label_centroids(training: DataFrame) -> DataFrame:
    """Return each label as `predicted`, with the sum of its normalized vectors as `vector`."""
    elements = with_column_no_pushdown(training, "norm", norm("vector")).select(
        F.col("actual").alias("predicted"), "norm", F.posexplode("vector")
    )
    sums = elements.groupBy("predicted", "pos").agg(F.expr("sum(col / norm) AS total"))
    return sums.groupBy("predicted").agg(sorted_list("total", ["pos"]).alias("vector"))


def classify_vector_subject(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: datetime = TRAIN_CUTOFF,
) -> DataFrame:
    """Predict subjects for newer and unlabelled entries from their vectors, without a chat model.

    Each entry is assigned the subject with the nearest centroid by cosine similarity.
    """
    entries = get_searchable_entries(Tracker(spark, data_dir)).select(
        "entry_id",
        "inserted_at",
        "vector",
        F.rtrim(F.lower("subject"), F.lit(".")).alias("actual"),
    )
    is_training = (F.col("inserted_at") < F.lit(learn_before)) & F.isnotnull("actual")
    name = "classify_vector_subject"
    warehouse = Warehouse(spark, out_dir)
    centroids = warehouse.table(f"models/{name}").replace(
        _compute_label_centroids(entries.filter(is_training))
    )
    holdout = entries.filter(~is_training)
    match = Match("entry_id", ["predicted"], k=1)
    nearest = search(holdout.select("entry_id", "vector"), centroids, match)
    predictions = holdout.join(nearest, "entry_id", "left").select(
        "entry_id", "predicted", "actual"
    )
    scored = _record_accuracy(warehouse, name, predictions)
    return scored.toDF("entry_id", "predicted_subject", "actual_subject")


def _features_at_creation() -> Column:
    """Build an array of feature tokens from the fields available when an issue is opened."""
    length_bucket = F.floor(F.log2(zero_if_null(F.length("issue_text")) + 1))
    categorical_features = F.array(
        F.concat_ws("=", F.lit("repo"), "repo"),
        F.concat_ws("=", F.lit("association"), "author_association"),
        F.concat_ws("=", F.lit("length"), length_bucket),
    )
    title_words = F.transform(
        words("title"), lambda word: F.concat(F.lit("title="), word)
    )
    return F.array_distinct(
        F.concat(
            categorical_features, title_words, words(F.concat_ws("", "issue_text"))
        )
    )


def predict_quick_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: datetime = TRAIN_CUTOFF,
    score_before: datetime = utc(2024, 5, 1),
    within_days: int = 30,
) -> DataFrame:
    """Estimate each newer issue's probability of closing quickly, using logistic regression.

    Issues created at or after `score_before` are excluded: their observation window is incomplete.
    """
    name = "predict_quick_close"
    warehouse = Warehouse(spark, out_dir)
    closed_quickly = (
        micros_between("issue_created_at", "closed_at") <= within_days * DAY * 1_000_000
    )
    issues, _ = split_at(
        Tracker(spark, data_dir).issues(), "issue_created_at", score_before
    )
    examples, n_training = materialize_with_metric(
        issues.select(
            *ISSUE_KEY,
            "issue_created_at",
            _features_at_creation().alias("traits"),
            closed_quickly.eqNullSafe(True).cast("double").alias("label"),
        ),
        F.count_if(F.col("issue_created_at") < F.lit(learn_before)),
    )
    training, holdout = split_at(examples, "issue_created_at", learn_before)
    if n_training:
        hashing_tf = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=_N_HASHED_FEATURES
        )
        regression = LogisticRegression(
            regParam=0.005,
            standardization=False,
            tol=_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        )
        save_model(
            Pipeline(stages=[hashing_tf, regression]).fit(training), warehouse, name
        )
        scored = load_model(warehouse, name).transform(holdout)
        scored = scored.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    else:
        scored = holdout.withColumn("probability", F.lit(0.5))
    scored = materialize(scored.select(*ISSUE_KEY, "probability", "label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    warehouse.report(name, area_under_roc=evaluator.evaluate(scored))
    return scored.select(
        *ISSUE_KEY, "probability", (F.col("label") == 1).alias("closed_quickly")
    )
