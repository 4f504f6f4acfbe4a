"""Run data tests and report their results."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from ledgermart.models.star import STAR_MODELS, StarSchema
from ledgermart.operators.rows import create_literal_df
from ledgermart.quality.data_tests import (
    DataTest,
    Models,
    count_relationship_and_rule_failures,
    get_required_models,
)
from ledgermart.schemas import DATASET_TABLES
from ledgermart.session import run_concurrently
from ledgermart.sources.dataset import read_table
from ledgermart.sources.scratch import materialize, scratch_space

log = logging.getLogger(__name__)

_TEST_EXECUTION_ERRORS = (
    PySparkException,
    Py4JJavaError,
    LookupError,
    ValueError,
    FileNotFoundError,
)
_REPORT_COLUMNS = {
    "model_name": "string",
    "test_kind": "string",
    "column_name": "string",
    "failures": "bigint",
    "status": "string",
}


@dataclass(frozen=True)
class DataTestResult:
    """The result of a single test. ``failures`` is None if the test could not run."""

    test: DataTest
    failures: int | None

    @property
    def status(self) -> str:
        """PASS, WARN, FAIL, or ERROR for a test that could not run."""
        if self.failures is None:
            return "ERROR"
        if self.failures == 0:
            return "PASS"
        return "WARN" if self.test.warn_only else "FAIL"

    @property
    def passed(self) -> bool:
        """Whether the test ran and did not fail. A warning counts as a pass."""
        return self.status in ("PASS", "WARN")


@dataclass(frozen=True)
class SuiteResult:
    """The results of a test suite."""

    spark: SparkSession
    outcomes: Sequence[DataTestResult]

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return all(outcome.passed for outcome in self.outcomes)

    def report(self) -> DataFrame:
        """Return one row per test with its failure count and status."""
        rows = [
            (o.test.model, o.test.kind, o.test.label, o.failures, o.status)
            for o in self.outcomes
        ]
        return create_literal_df(self.spark, rows, _REPORT_COLUMNS)


def run_tests(
    spark: SparkSession, models: Models, tests: Sequence[DataTest]
) -> SuiteResult:
    """Run the tests and count their failures. A failure or error in one test does not stop the others.

    A model's row-level rules share one scan, which also covers its ``relationships`` tests if it has several.
    Every other test runs as a separate job. Jobs run concurrently, and only counts are collected to the driver.
    """
    row_rules = defaultdict(list)
    fk_tests = defaultdict(list)
    for test in tests:
        if test.is_row_rule:
            row_rules[test.model].append(test)
        elif test.kind == "relationships":
            fk_tests[test.model].append(test)
    shared_scans = row_rules | {
        model: group + row_rules.get(model, [])
        for model, group in fk_tests.items()
        if len(group) > 1
    }
    batches = [
        *shared_scans.values(),
        *([test] for test in tests if test not in shared_scans.get(test.model, [])),
    ]
    batch_results = run_concurrently(
        spark, [partial(_run_test_batch, models, batch) for batch in batches]
    )
    report_order = [
        *chain(*row_rules.values()),
        *(test for test in tests if not test.is_row_rule),
    ]
    result = SuiteResult(
        spark,
        sorted(
            chain(*batch_results), key=lambda outcome: report_order.index(outcome.test)
        ),
    )
    log.info(
        "%d data tests ran and %s",
        len(tests),
        "passed" if result.passed else "did not all pass",
    )
    return result


def inspect_test(models: Models, test: DataTest) -> tuple[DataTestResult, DataFrame]:
    """Run one test and return its result along with the materialized failing rows for inspection."""
    failures_df = materialize(test.failures(models))
    outcome = DataTestResult(test, failures_df.count())
    log.info(
        "%s: %s with %d failing rows", test.label, outcome.status, outcome.failures
    )
    return outcome, failures_df


def run_dataset_tests(
    spark: SparkSession, data_dir: str, tests: Sequence[DataTest]
) -> SuiteResult:
    """Run tests on a dataset's tables."""
    tables = load_available_models(
        spark,
        get_required_models(tests, DATASET_TABLES),
        partial(read_table, spark, data_dir),
    )
    return run_tests(spark, tables, tests)


def run_star_tests(star: StarSchema, tests: Sequence[DataTest]) -> SuiteResult:
    """Run tests on a star schema. Models with multiple tests are materialized once and reused."""
    tests_per_model = Counter(test.model for test in tests)
    with scratch_space(star.spark) as save:

        def build_model(name: str) -> DataFrame:
            return (
                save(star.model(name))
                if tests_per_model[name] > 1
                else star.model(name)
            )

        return run_tests(
            star.spark,
            load_available_models(
                star.spark, get_required_models(tests, STAR_MODELS), build_model
            ),
            tests,
        )


def load_available_models(
    spark: SparkSession, names: Sequence[str], load_model: Callable[[str], DataFrame]
) -> Models:
    """Load the named models, skipping any that fail to load. Tests that depend on a skipped model report ERROR."""

    def try_load_model(name: str) -> DataFrame | None:
        try:
            return load_model(name)
        except _TEST_EXECUTION_ERRORS as error:
            log.error("%s is not available for testing: %r", name, error)
            return None

    models = run_concurrently(spark, [partial(try_load_model, name) for name in names])
    return {name: model for name, model in zip(names, models) if model is not None}


def _run_test_batch(models: Models, tests: Sequence[DataTest]) -> list[DataTestResult]:
    fk_tests = [test for test in tests if not test.is_row_rule]
    row_rules = [test for test in tests if test.is_row_rule]
    try:
        if len(tests) == 1:
            return [DataTestResult(tests[0], tests[0].failures(models).count())]
        if fk_tests:
            return list(
                map(
                    DataTestResult,
                    fk_tests + row_rules,
                    count_relationship_and_rule_failures(models, fk_tests, row_rules),
                )
            )
        failure_counts = (
            models[tests[0].model]
            .agg(*(count_if(test.fails()) for test in tests))
            .first()
        )
        return [
            DataTestResult(test, count) for test, count in zip(tests, failure_counts)
        ]
    except _TEST_EXECUTION_ERRORS as error:
        if len(tests) > 1:
            retry_batches = (
                [row_rules, *([test] for test in fk_tests)]
                if fk_tests and row_rules
                else [[test] for test in tests]
            )
            return [
                outcome
                for batch in retry_batches
                for outcome in _run_test_batch(models, batch)
            ]
        log.error("%s could not run: %r", tests[0], error)
        return [DataTestResult(tests[0], None)]
