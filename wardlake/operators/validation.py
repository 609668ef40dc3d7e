"""Health checks for a running deployment's source tables, topics and silver layer.

Failed checks are returned as results rather than raised. A check that cannot run is logged and
reported as failed, and the remaining checks still run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardlake.operators.maintenance import inspect_table
from wardlake.operators.topics import get_first_messages
from wardlake.runtime import run_concurrently, create_literal_df
from wardlake.sources.lake import SILVER, Lake
from wardlake.sources.logs import MessageLog
from wardlake.spec import TableSpec, get_topics

logger = logging.getLogger(__name__)

CHECK_GROUPS = ("tables", "topics", "lake")


class Check(NamedTuple):
    check_name: str
    table_name: str
    observed: int | None = None
    expected: int | None = None
    passed: bool = False


class Verdict(NamedTuple):
    check_name: str
    passed: bool
    n_passed: int
    n_total: int
    failing: str


@dataclass(frozen=True)
class Deployment:
    """A deployment to validate. Tables not listed in ``expected_rows`` only need to be non-empty."""

    spark: SparkSession
    tables: Sequence[TableSpec]
    read_source: Callable[[TableSpec], DataFrame]
    expected_rows: Mapping[str, int]
    log: MessageLog | None
    lake: Lake | None

    def validate(self, groups: Sequence[str] = CHECK_GROUPS) -> list[Check]:
        """Run the selected check groups concurrently."""
        runners = {
            "tables": self._check_tables,
            "topics": self._check_topics,
            "lake": self._check_lake,
        }
        results = run_concurrently(self.spark, lambda group: runners[group](), groups)
        return [check for checks in results for check in checks]

    def health(self) -> list[Verdict]:
        """Return verdicts for row counts, topics and the silver layer, followed by an overall verdict."""
        checks = {
            (check.check_name, check.table_name): check for check in self.validate()
        }

        def summarize_checks(
            name: str, check_name: str, predicate: Callable[[Check], bool]
        ) -> Verdict:
            results = [
                checks.get((check_name, table.name), Check(check_name, table.name))
                for table in self.tables
            ]
            return _build_verdict(
                name, {check.table_name: predicate(check) for check in results}
            )

        verdicts = [
            summarize_checks("row_counts", "row_count", lambda check: check.passed),
            summarize_checks(
                "topics_present", "topic_messages", lambda check: bool(check.observed)
            ),
            summarize_checks(
                "silver_layer", "silver_table", lambda check: check.passed
            ),
        ]
        return [
            *verdicts,
            _build_verdict(
                "overall", {verdict.check_name: verdict.passed for verdict in verdicts}
            ),
        ]

    def _check_tables(self) -> list[Check]:
        return [
            check
            for checks in run_concurrently(self.spark, self._check_table, self.tables)
            for check in checks
        ]

    def _check_table(self, table: TableSpec) -> list[Check]:
        try:
            n_rows, n_keys = (
                self.read_source(table).select(count("*"), count(table.key)).first()
            )
        except Exception as error:
            logger.error("Could not read the source table %s: %s", table.name, error)
            return [Check("table_exists", table.name)]
        expected = self.expected_rows.get(table.name)
        return [
            Check(
                "row_count",
                table.name,
                n_rows,
                expected,
                n_rows > 0 if expected is None else n_rows == expected,
            ),
            Check("null_keys", table.name, n_rows - n_keys, 0, n_rows == n_keys),
        ]

    def _check_topics(self) -> list[Check]:
        """Check that each topic is non-empty and that its first message is an envelope with an ``op`` key."""
        try:
            first_df = get_first_messages(
                self.log.read(get_topics(self.tables))
            ).select("topic", "n_messages", "has_op")
            results = {
                topic: (n_messages, None, has_op)
                for topic, n_messages, has_op in first_df.collect()
            }
        except Exception as error:
            logger.error("Could not read the message log: %s", error)
            return [Check("topic_messages", table.name) for table in self.tables]
        return [
            Check("topic_messages", table.name, *results.get(table.topic, (0,)))
            for table in self.tables
        ]

    def _check_lake(self) -> list[Check]:
        def check_silver_table(table: TableSpec) -> Check:
            health = inspect_table(self.lake.table(SILVER, table.name))
            return Check(
                "silver_table",
                table.name,
                health.n_rows or 0,
                None,
                health.problem is None,
            )

        return run_concurrently(self.spark, check_silver_table, self.tables)


def _build_verdict(name: str, results: Mapping[str, bool]) -> Verdict:
    failing = [target for target, passed in results.items() if not passed]
    return Verdict(
        name, not failing, len(results) - len(failing), len(results), ",".join(failing)
    )


def checks_to_df(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    schema = "check_name string, table_name string, observed bigint, expected bigint, passed boolean"
    return create_literal_df(spark, checks, schema)


def verdicts_to_df(spark: SparkSession, verdicts: Sequence[Verdict]) -> DataFrame:
    return create_literal_df(
        spark,
        verdicts,
        "check_name string, passed boolean, n_passed int, n_total int, failing string",
    )
