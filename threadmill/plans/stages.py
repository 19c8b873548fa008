"""End-to-end pipeline from saved API responses to the wide table, its summary and its text index.

Each stage reads upstream outputs from the output directory and writes a checkpoint to
`stages/NAME`. A later run skips a stage if its checkpoint shows that it completed with the same
inputs, settings and upstream run IDs.
"""

import dataclasses
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.keys import API_URL
from threadmill.functions.people import BOTS
from threadmill.ingest import entities, landing
from threadmill.ingest.entities import CORE_COLUMNS, StageRowCounts
from threadmill.models.chat import ChatModel
from threadmill.models.encoders import Encoder
from threadmill.models.settings import default_encoder, default_title_model
from threadmill.operators.joins import lookup_join
from threadmill.plans.rollups import SUMMARIZED_COLUMNS, summarize_issues
from threadmill.plans.wide import join_wide, wide_table
from threadmill.schemas import ISSUE_KEY
from threadmill.scratch import materialize
from threadmill.sources.filesystem import limit_listing_parallelism
from threadmill.sources.table import WriteResult
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse
from threadmill.vectors.text_index import discussed_issues, write_issue_text

# Columns that downstream stages read from the tables partitioned by repo.
_USED_COLUMNS = {
    "landed/issues": (*ISSUE_KEY, "status"),
    "issues": CORE_COLUMNS["issue"],
    "comments": CORE_COLUMNS["comment"],
    "issue_with_comments": SUMMARIZED_COLUMNS,
}


@dataclass(frozen=True)
class StageReport:
    """Counts of rows read, written and rejected by a stage, and whether this run skipped it."""

    stage: str
    n_read: int
    n_written: int
    n_rejected: int
    skipped: bool = False


@dataclass(frozen=True)
class _PipelineRun:
    tracker: Tracker
    warehouse: Warehouse
    bots: Sequence[str]
    api_url: str
    model: ChatModel
    encoder: Encoder
    _copies: dict[str, DataFrame] = field(default_factory=dict)
    _locks: dict[str, Lock] = field(default_factory=dict)

    def stored(self, name: str) -> DataFrame:
        """Return the required columns of an upstream table, compacted on first access.

        Opening a small file costs more than reading its rows, so each repo's files are opened
        only once per run.
        """
        with self._locks.setdefault(name, Lock()):
            if name not in self._copies:
                df = self.warehouse.table(name).read()
                self._copies[name] = materialize(df.select(*_USED_COLUMNS[name]))
            return self._copies[name]

    def land_issues(self) -> StageRowCounts:
        return landing.store_issue_details(
            self.tracker, self.warehouse, self.bots, self.api_url
        )

    def issues(self) -> StageRowCounts:
        landed_keys = (
            self.stored("landed/issues").filter("status = 'ok'").select(*ISSUE_KEY)
        )
        return entities.write_issues(
            self.tracker, self.warehouse, self.model, only=landed_keys
        )

    def land_threads(self) -> StageRowCounts:
        return landing.store_comment_threads(
            self.tracker, self.warehouse, self.stored("issues")
        )

    def comments(self) -> StageRowCounts:
        return entities.write_comments(self.tracker, self.warehouse)

    def land_profiles(self) -> StageRowCounts:
        return landing.store_user_profiles(self.tracker, self.warehouse, self.api_url)

    def users(self) -> StageRowCounts:
        return entities.write_users(self.tracker, self.warehouse)

    def wide(self) -> StageRowCounts:
        issues = self._of_crawled_repos(self.stored("issues"))
        comments = self._of_crawled_repos(self.stored("comments"))
        wide = join_wide(
            issues, comments, self.warehouse.table("users").read(), self.bots
        )
        write_result = wide_table(self.warehouse).write_repos(
            wide, self.tracker.crawled_repos()
        )
        # Each comment produces at most one wide row, so the difference is the rejected count.
        return StageRowCounts(
            comments, write_result, comments.count() - write_result.n_rows
        )

    def summary(self) -> StageRowCounts:
        wide = self._of_crawled_repos(self.stored("issue_with_comments"))
        table = self.warehouse.table("issue_summary")
        write_result = table.write_repos(
            summarize_issues(wide), self.tracker.crawled_repos()
        )
        return StageRowCounts(wide, write_result)

    def text_index(self) -> StageRowCounts:
        issues = discussed_issues(
            self.stored("issues"), self.stored("issue_with_comments")
        )
        collection = write_issue_text(self.warehouse, issues, self.encoder)
        write_result = WriteResult(collection.read().count(), collection.read)
        return StageRowCounts(
            issues, write_result, issues.filter(F.isnull("issue_text")).count()
        )

    def _of_crawled_repos(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.tracker.crawled_repos(), ["repo"], "left_semi")


@dataclass(frozen=True)
class _Stage:
    work: Callable[[_PipelineRun], StageRowCounts]
    tables: Sequence[str] = ()
    needs: Sequence[str] = ()


# Stages are in topological order: each is listed after its dependencies.
_STAGES = {
    "land_issues": _Stage(_PipelineRun.land_issues, ["listing_pages", "issue_files"]),
    "issues": _Stage(_PipelineRun.issues, ["issue_files"], needs=["land_issues"]),
    "land_threads": _Stage(
        _PipelineRun.land_threads, ["comment_files"], needs=["issues"]
    ),
    "comments": _Stage(_PipelineRun.comments, ["comment_files"]),
    "land_profiles": _Stage(
        _PipelineRun.land_profiles, ["profile_files"], needs=["issues", "comments"]
    ),
    "users": _Stage(_PipelineRun.users, ["profile_files", "gazetteer"]),
    "wide": _Stage(_PipelineRun.wide, needs=["issues", "comments", "users"]),
    "summary": _Stage(_PipelineRun.summary, needs=["wide"]),
    "text_index": _Stage(_PipelineRun.text_index, needs=["issues", "wide"]),
}
STAGES = tuple(_STAGES)
ENTITY_STAGES = ("land_issues", "issues", "comments", "users")


def _describe_dependencies(run: _PipelineRun, name: str) -> dict:
    """Return everything the stage's output depends on as a serializable dict for its checkpoint."""
    stage, tracker = _STAGES[name], run.tracker
    checkpoints = {
        dep: run.warehouse.journal(f"stages/{dep}").last() for dep in stage.needs
    }
    unfinished = [dep for dep, checkpoint in checkpoints.items() if not checkpoint]
    if unfinished:
        raise ValueError(
            f"stage {name} needs these to finish first: {', '.join(unfinished)}"
        )
    return {
        "tables": {table: tracker.fingerprint(table) for table in stage.tables},
        "needs": {dep: checkpoint["id"] for dep, checkpoint in checkpoints.items()},
        "repos": None if tracker.repos is None else sorted(tracker.repos),
        "bots": sorted(run.bots),
        "api_url": run.api_url,
        "models": [run.model.name, run.encoder.name],
    }


def _run_stage(
    run: _PipelineRun, name: str, force: bool, after: Sequence[Future]
) -> StageReport:
    for future in after:
        future.result()
    journal = run.warehouse.journal(f"stages/{name}")
    dependencies = _describe_dependencies(run, name)
    checkpoint = journal.last()
    if checkpoint and checkpoint["basis"] == dependencies and not force:
        return dataclasses.replace(StageReport(**checkpoint["report"]), skipped=True)
    if checkpoint:
        # Invalidate the previous checkpoint before modifying the outputs it describes.
        journal.add({})
    counts = _STAGES[name].work(run)
    report = StageReport(
        name, counts.read.count(), counts.written.n_rows, counts.n_rejected
    )
    journal.add(
        {
            "id": uuid.uuid4().hex,
            "basis": dependencies,
            "report": dataclasses.asdict(report),
        }
    )
    return report


def run_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    stages: Sequence[str] = STAGES,
    repos: Sequence[str] | None = None,
    bots: Sequence[str] = BOTS,
    api_url: str = API_URL,
    model: ChatModel | None = None,
    encoder: Encoder | None = None,
    force: bool = False,
) -> list[StageReport]:
    """Run the given stages for the given repos, skipping up-to-date stages unless `force` is set.

    Each stage starts as soon as its dependencies complete. A failure is raised only after all
    stages have finished.
    """
    unknown_stages = set(stages) - set(STAGES)
    if unknown_stages:
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {', '.join(STAGES)}"
        )
    run = _PipelineRun(
        Tracker(spark, data_dir, repos),
        Warehouse(spark, out_dir),
        bots,
        api_url,
        model or default_title_model(spark),
        encoder or default_encoder(spark),
    )
    futures = {}
    with limit_listing_parallelism(spark), ThreadPoolExecutor(len(STAGES)) as pool:
        for name in sorted(set(stages), key=STAGES.index):
            upstream_futures = [
                futures[dep] for dep in _STAGES[name].needs if dep in futures
            ]
            run_in_job_group = inheritable_thread_target(spark)(_run_stage)
            futures[name] = pool.submit(
                run_in_job_group, run, name, force, upstream_futures
            )
    return [future.result() for future in futures.values()]


def run_all_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the entity tables, resume with the remaining stages, and return the wide table.

    Each stage's read, written and rejected row counts are saved to `reports/run_all_stages`. Use
    `run_stages` to choose stages, repos, bots or models.
    """
    warehouse = Warehouse(spark, out_dir)
    run_stages(spark, data_dir, warehouse.root, ENTITY_STAGES)
    reports = run_stages(spark, data_dir, warehouse.root)
    warehouse.report(
        "run_all_stages", stages=[dataclasses.asdict(report) for report in reports]
    )
    return wide_table(warehouse).read()
