"""Categorize issues by summarizing their titles with a chat model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.keys import render_template
from threadmill.functions.people import BOTS, NULL_GROUP_LABEL
from threadmill.functions.times import period_start, utc
from threadmill.functions.totals import total
from threadmill.models.chat import TITLE_PROMPT, ChatModel
from threadmill.models.settings import default_title_model
from threadmill.operators.inference import complete_distinct_prompts, complete_prompts
from threadmill.operators.joins import lookup_join, with_group_total
from threadmill.records import exclude_bots
from threadmill.schemas import ISSUE_KEY
from threadmill.sources.table import Table
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse


def title_prompt(length: str = "one") -> Column:
    """Build the prompt to summarize an issue's title in `one` or `three` words."""
    repo_name = F.substring_index("repo", "/", -1)
    return render_template(
        TITLE_PROMPT, length=F.lit(length), name=repo_name, title="title"
    )


def with_title_subject(
    issues: DataFrame, model: ChatModel, cache: Table | None = None
) -> DataFrame:
    """Add `title_subject`, the model's one-word summary; null where the call failed.

    Requires one row per issue. Completions join to keys only, to avoid shuffling text by prompt.
    """
    prompts = issues.select(*ISSUE_KEY, title_prompt().alias("prompt"))
    completions = complete_prompts(prompts, model, cache)
    subjects = completions.select(
        *ISSUE_KEY, F.col("completion").alias("title_subject")
    )
    return issues.join(subjects, ISSUE_KEY, "left")


def summarize_titles(
    spark: SparkSession, data_dir: str, model: ChatModel | None = None
) -> DataFrame:
    """Generate one- and three-word title summaries, keeping and flagging rows whose call fails."""
    issues = Tracker(spark, data_dir).issues()
    prompts = issues.withColumns(
        {"prompt": title_prompt("one"), "longer": title_prompt("three")}
    )
    completions = complete_distinct_prompts(
        prompts.select(F.explode(F.array("prompt", "longer")).alias("prompt")),
        model or default_title_model(spark),
    ).select("prompt", "completion")
    prompts = lookup_join(
        prompts, completions.toDF("prompt", "title_subject"), ["prompt"], "left"
    )
    prompts = lookup_join(
        prompts, completions.toDF("longer", "title_summary"), ["longer"], "left"
    )
    failed = F.isnull("title_subject") | F.isnull("title_summary")
    summaries = (
        F.when(~failed, F.col(name)).alias(name)
        for name in ("title_subject", "title_summary")
    )
    return prompts.select(*ISSUE_KEY, "prompt", *summaries, failed.alias("failed"))


def complete_prompts_cached(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ChatModel | None = None,
    first_run_at: datetime = utc(2024, 1, 1),
) -> DataFrame:
    """Complete each issue version's title prompt, calling the model only for new or failed prompts.

    If the cache does not exist, it is first seeded from issues fetched before `first_run_at`.
    Prompts that still fail are written to `failed_prompts` with their errors.
    """
    warehouse = Warehouse(spark, out_dir)
    model = model or default_title_model(spark)
    cache = warehouse.table("completions")

    def build_prompts(fetched_before: datetime | None) -> DataFrame:
        issues = Tracker(spark, data_dir, fetched_before=fetched_before).read("issues")
        return issues.groupBy(title_prompt().alias("prompt")).agg(
            F.count("*").alias("n_rows")
        )

    if not cache.exists():
        complete_distinct_prompts(build_prompts(first_run_at), model, cache)
    prompts = build_prompts(None)
    completions = complete_distinct_prompts(prompts, model, cache).withColumn(
        "failed", F.isnotnull("error")
    )
    warehouse.table("failed_prompts").replace(
        completions.filter("failed").select("prompt", "error")
    )
    return prompts.join(completions, "prompt").select(
        "prompt", "n_rows", "completion", "failed", "from_cache"
    )


def subject_trends(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel | None = None,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """Compute quarterly metrics per model-generated subject, including its share of new issues."""
    issues = exclude_bots(Tracker(spark, data_dir).issues(), "issue_user_login", bots)
    trends = (
        with_title_subject(issues, model or default_title_model(spark))
        .groupBy(
            F.coalesce("title_subject", F.lit(NULL_GROUP_LABEL)).alias("subject"),
            period_start("issue_created_at", "quarter").alias("quarter"),
        )
        .agg(
            F.count("*").alias("n_issues"),
            F.count_if(F.col("state") == "open").alias("n_open"),
            F.count_distinct("repo").alias("n_repos"),
            total("issue_reactions_total_count").alias("reactions"),
        )
    )
    share = F.col("n_issues") / F.col("group_total")
    return with_group_total(trends, ["quarter"], "n_issues").select(
        *trends.columns, share.alias("share")
    )


def categorize_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ChatModel | None = None,
) -> DataFrame:
    """Assign each issue a subject using the hosted model configured in the Spark session.

    Calls are rate limited and cached, so an interrupted run loses little work. Hosted models add
    quotes and punctuation (`"Caching."`), so `subject` is the lowercased completion with the
    surrounding punctuation stripped. Falls back to the offline model if no service is configured;
    the `model` column records which model was used.
    """
    warehouse = Warehouse(spark, out_dir)
    model = model or default_title_model(spark)
    prompts = Tracker(spark, data_dir).issues().withColumn("prompt", title_prompt())
    stripped = F.regexp_substr(
        "completion", F.lit(r"(?s)[\p{L}\p{N}](?:.*[\p{L}\p{N}+#])?")
    )
    subjects = complete_prompts(prompts, model, warehouse.table("completions")).select(
        *ISSUE_KEY,
        "title",
        F.lower(stripped).alias("subject"),
        F.lit(model.name).alias("model"),
        "error",
    )
    return warehouse.table("issue_subjects").replace(subjects)
