"""Declarative data tests. A test passes when it finds no failing rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from ledgermart.operators.joins import lookup, find_missing_keys
from ledgermart.operators.rows import union_all
from ledgermart.sources.scratch import materialize

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DataTest:
    """A data test for one model. ``column`` is a column name or SQL expression, or a sequence for a composite key.

    ========================  ==========================================================
    ``kind``                  Failures
    ========================  ==========================================================
    ``not_null``              rows where the column is null
    ``not_negative``          rows where the column is negative
    ``accepted_values``       rows where the column is not in ``values``
    ``not_accepted_values``   rows where the column is in ``values``
    ``expression``            rows where the ``sql`` condition is false
    ``unique``                values that appear in more than one row
    ``relationships``         rows with no match in ``parent_column`` of ``parent``
    ``singular``              rows returned by ``sql``, which references models by name
    ========================  ==========================================================

    Nulls pass every kind except ``not_null``. A ``warn_only`` test reports failures without failing the run.
    """

    model: str
    kind: str
    column: str | Sequence[str] = ()
    name: str = ""
    values: Sequence[object] = ()
    sql: str = ""
    parent: str = ""
    parent_column: str | Sequence[str] = ()
    warn_only: bool = False
    tags: Sequence[str] = ()

    @property
    def label(self) -> str:
        """The test name, falling back to its column names."""
        return self.name or ", ".join(_as_list(self.column))

    @property
    def is_row_rule(self) -> bool:
        """Whether the test evaluates each row independently and can therefore share a scan with other tests."""
        return self.kind in _ROW_RULES

    def fails(self) -> Column:
        """Return a predicate matching failing rows. Only valid for row-level rules."""
        return _ROW_RULES[self.kind](self)

    def failures(self, models: Models) -> DataFrame:
        """Return the failing rows or, for ``unique``, the duplicate values with their ``row_count``."""
        if self.is_row_rule:
            return models[self.model].where(self.fails())
        if self.kind not in _TABLE_RULES:
            raise ValueError(f"unknown kind of test: {self.kind!r}")
        return _TABLE_RULES[self.kind](self, models)


def select_tests(
    tests: Iterable[DataTest], model: str | None = None, tag: str | None = None
) -> list[DataTest]:
    """Filter tests by model, tag or both. Raise ``ValueError`` if none match, so an empty selection cannot pass."""
    selected = [
        test
        for test in tests
        if model in (None, test.model) and (tag is None or tag in test.tags)
    ]
    if not selected:
        raise ValueError(f"no test matches model={model!r} and tag={tag!r}")
    return selected


def get_required_models(
    tests: Sequence[DataTest], known_models: Iterable[str]
) -> list[str]:
    """Return the known models the tests depend on. A singular test may read any model, so it requires them all."""
    referenced = {name for test in tests for name in (test.model, test.parent)}
    return [
        name
        for name in known_models
        if name in referenced or any(test.kind == "singular" for test in tests)
    ]


def count_relationship_and_rule_failures(
    models: Models, fk_tests: Sequence[DataTest], row_rules: Sequence[DataTest]
) -> Sequence[int]:
    """Return failure counts for one model's ``relationships`` tests, then its row-level rules, using a single scan.

    Each row is exploded into one copy per relationship, with only that relationship's foreign key set. A single
    group-by then matches child and parent rows. This avoids a join, and partial aggregation means each task
    shuffles a hot key only once.
    """
    model_df = models[fk_tests[0].model]
    fk_index = col("_link")
    key_exprs, parent_dfs, orphan_counts = {}, [], []
    for test_index, test in enumerate(fk_tests):
        foreign_key = {
            f"_key_{test_index}_{index}": expr(column)
            for index, column in enumerate(_as_list(test.column))
        }
        parent_df = (
            models[test.parent]
            .selectExpr(*_as_list(test.parent_column))
            .toDF(*foreign_key)
        )
        if (
            parent_df.dtypes
            != model_df.withColumns(foreign_key).select(*foreign_key).dtypes
        ):
            raise ValueError(
                f"{test.label} differs in type from its parent, so the two cannot be grouped together"
            )
        key_exprs |= {
            name: when(fk_index == test_index, value)
            for name, value in foreign_key.items()
        }
        parent_dfs.append(
            parent_df.withColumns({"_link": lit(test_index), "_is_parent": lit(True)})
        )
        orphan_counts.append(
            when(_all_not_null(foreign_key) & ~col("_has_parent"), col("_rows"))
        )

    failure_flags = {
        f"_fault_{test_index}": test.fails()
        for test_index, test in enumerate(row_rules)
    }
    exploded_df = model_df.withColumn("_link", explode(lit(list(range(len(fk_tests))))))
    child_df = exploded_df.withColumns(key_exprs | failure_flags).select(
        "_link", *key_exprs, *failure_flags, lit(False).alias("_is_parent")
    )
    key_counts_df = (
        union_all([child_df, *parent_dfs])
        .groupBy("_link", *key_exprs)
        .agg(
            bool_or("_is_parent").alias("_has_parent"),
            count_if(~col("_is_parent")).alias("_rows"),
            *(count_if(name).alias(name) for name in failure_flags),
        )
    )
    failure_counts = [
        *orphan_counts,
        *(when(fk_index == 0, col(name)) for name in failure_flags),
    ]
    return key_counts_df.agg(
        *(zeroifnull(F.sum(count)) for count in failure_counts)
    ).first()


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _all_not_null(columns: Iterable[str]) -> Column:
    return expr(" AND ".join(f"({column}) IS NOT NULL" for column in columns))


def _drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(_all_not_null(columns))


def _find_duplicates(test: DataTest, models: Models) -> DataFrame:
    columns = _as_list(test.column)
    counts_df = (
        _drop_nulls(models[test.model], columns)
        .groupBy(*map(expr, columns))
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.where("row_count > 1")


def _find_orphans(test: DataTest, models: Models) -> DataFrame:
    columns = _as_list(test.column)
    foreign_key = {
        f"_key_{index}": expr(column) for index, column in enumerate(columns)
    }
    parent_df = (
        models[test.parent].selectExpr(*_as_list(test.parent_column)).toDF(*foreign_key)
    )
    child_df = _drop_nulls(models[test.model], columns).withColumns(foreign_key)
    missing_keys_df = materialize(
        find_missing_keys(child_df, parent_df, list(foreign_key))
    )
    return lookup(child_df, missing_keys_df, list(foreign_key), "left_semi").drop(
        *foreign_key
    )


def _run_singular_test(test: DataTest, models: Models) -> DataFrame:
    if not models:
        raise ValueError("there is no model to query")
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return next(iter(models.values())).sparkSession.sql(test.sql)


_ROW_RULES: dict[str, Callable[[DataTest], Column]] = {
    "not_null": lambda test: expr(test.column).isNull(),
    "not_negative": lambda test: expr(test.column) < 0,
    "accepted_values": lambda test: ~expr(test.column).isin(*test.values),
    "not_accepted_values": lambda test: expr(test.column).isin(*test.values),
    "expression": lambda test: ~expr(test.sql),
}
_TABLE_RULES: dict[str, Callable[[DataTest, Models], DataFrame]] = {
    "unique": _find_duplicates,
    "relationships": _find_orphans,
    "singular": _run_singular_test,
}
