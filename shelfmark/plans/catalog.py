"""Publish the merge decisions of a run as the next version of a catalog."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfmark.operators.merge import ACTIONS, DELETE, UNCHANGED, with_action
from shelfmark.schemas import CATALOG, TEXT, schema
from shelfmark.sources.published import PublishedTable
from shelfmark.sources.storage import read_parquet
from shelfmark.sources.tables import Source, read_table

log = logging.getLogger(__name__)

DECISIONS_SCHEMA = schema(CATALOG, action=TEXT)

Counts = dict[str, int]


@dataclass(frozen=True)
class PassResult:
    """The output of a run: the resulting catalog, each row's action, and summary counts."""

    catalog: DataFrame
    decisions: DataFrame
    counts: Counts


@dataclass(frozen=True)
class PreparedPass:
    """Decisions that are written but not yet committed, with row counts per action."""

    part: str
    actions: Counts


def open_catalog_table(spark: SparkSession, target: str) -> PublishedTable:
    """Open the catalog that a job publishes."""
    return PublishedTable(spark, f"{target}/catalog", CATALOG)


def count_actions(decisions: DataFrame, observation: Observation) -> DataFrame:
    """Attach ``observation`` to count rows per action as the decisions are written."""
    metrics = [
        expr(f"count_if(action = '{action}') AS `{action}`") for action in ACTIONS
    ]
    return decisions.observe(observation, *metrics)


def no_op_result(catalog: DataFrame, counts: Counts) -> PassResult:
    """Log a warning and return a result with every catalog row marked unchanged."""
    log.warning("Nothing to apply, so the catalog is left alone: %s", counts)
    return PassResult(catalog, with_action(catalog, UNCHANGED), counts)


class CatalogPass:
    """A single run that builds the next version of ``<target>/catalog`` from the catalog ``before``.

    Args:
        catalog: The initial catalog, or ``None`` to use the target's current catalog.
        target: The directory that the job publishes to.
        run_id: Idempotency key that lets a retry detect an already published run.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: Source | None,
        target: str,
        run_id: str | None = None,
    ) -> None:
        self._table = open_catalog_table(spark, target)
        self._run_id = run_id
        self.before = (
            self._table.read()
            if catalog is None
            else read_table(spark, catalog, CATALOG)
        )

    @property
    def is_published(self) -> bool:
        """Whether an earlier attempt of this run has already committed."""
        return self._table.version_of_run(self._run_id) is not None

    def prepare(self, decisions: DataFrame) -> PreparedPass:
        """Write the decisions partitioned by action, without making them visible to readers."""
        observation = Observation()
        draft = self._table.draft(count_actions(decisions, observation), "action")
        return PreparedPass(draft.part, observation.get)

    def publish(
        self, prepared: PreparedPass, counts: Counts | None = None
    ) -> PassResult:
        """Atomically commit all inserts, updates and deletes, recording ``counts`` as metadata.

        The new version references every action partition except deletes. This avoids writing rows
        twice and lets change consumers skip the unchanged rows.
        """
        totals = {**(counts or {}), **prepared.actions}
        retained_actions = [
            action for action in ACTIONS if action != DELETE and totals[action]
        ]
        parts = [f"{prepared.part}/action={action}" for action in retained_actions]
        self._table.commit(
            parts, run_id=self._run_id, decisions=prepared.part, counts=totals
        )
        log.info("Published %s: %s", self._table.location, totals)
        return self.result()

    def skip(self, counts: Counts) -> PassResult:
        """Finish a run that has no changes to apply.

        A new target is still initialized with the input catalog, so the next run can start from it.
        """
        if not self._table.version.number:
            self._table.replace(self.before)
        return no_op_result(self.before, counts)

    def result(self) -> PassResult:
        """Read this run's published decisions and counts, along with the current catalog."""
        metadata = (
            self._table.version_of_run(self._run_id) or self._table.version
        ).notes
        decisions_path = self._table.path_of(metadata["decisions"])
        decisions = read_parquet(self._table.spark, DECISIONS_SCHEMA, decisions_path)
        return PassResult(self._table.read(), decisions, metadata["counts"])
