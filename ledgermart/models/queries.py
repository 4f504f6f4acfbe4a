"""Model queries over a dataset directory. Table models are written to a temporary warehouse and read back."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgermart.defaults import SECOND_LOAD_TIME, THIRD_LOAD_TIME
from ledgermart.functions.dates import day_of, time_literal
from ledgermart.models import incremental, staging
from ledgermart.models.dimensions import CALENDAR_START, build_date_dimension
from ledgermart.models.facts import build_daily_market_fact
from ledgermart.models.star import StarSchema
from ledgermart.models.typed_dumps import TYPED_COLUMNS, TypedDumpTable
from ledgermart.operators.merge import delete_insert_by_key
from ledgermart.schemas import TRANSACTION_KEY
from ledgermart.sources.dataset import read_table, table_path
from ledgermart.sources.dumps import parse_dump_lines
from ledgermart.sources.warehouse import Warehouse


def conform_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the loader's stored tables as model sources and return the transaction source."""
    return _read_stored_source(spark, data_dir, "src_transactions")


def conform_block_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loader's block table conformed to the source schema."""
    return _read_stored_source(spark, data_dir, "src_blocks")


def conform_quote_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loader's quote table conformed to the source schema, keyed by the provider's coin id."""
    return _read_stored_source(spark, data_dir, "src_quotes")


def stg_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block staging view."""
    return _read_staging_view(spark, data_dir, "stg_blocks")


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction staging view."""
    return _read_staging_view(spark, data_dir, "stg_transactions")


def stg_prices_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote staging view."""
    return _read_staging_view(spark, data_dir, "stg_prices_volumes")


def stg_transactions_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump rows that pass strict type conversion, and quarantine the rest."""
    staging_table = TypedDumpTable(Warehouse.temporary(spark))
    staging_table.add(parse_dump_lines(read_table(spark, data_dir, "dump_lines")))
    return staging_table.rows().select(*TYPED_COLUMNS)


def stg_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction source with strings normalized and test or malformed rows removed."""
    return staging.cleanse_transactions(read_table(spark, data_dir, "raw_transactions"))


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transaction, with a summary of its history."""
    return staging.summarize_transaction_versions(
        read_table(spark, data_dir, "raw_transactions")
    )


def dim_date(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Build the date dimension for ``run_date`` (default: last transaction load date). Empty if neither exists."""
    if run_date is None:
        run_date = (
            read_table(spark, data_dir, "raw_transactions")
            .agg(F.max(day_of("loaded_at")))
            .first()[0]
        )
    dates = (
        build_date_dimension(spark, run_date)
        if run_date
        else build_date_dimension(spark, CALENDAR_START).limit(0)
    )
    return _materialize_table("dim_date", dates.orderBy("full_date"))


def dim_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the block dimension."""
    return _materialize_table(
        "dim_block", StarSchema.of_dataset(spark, data_dir).dim_block
    )


def fct_transactions_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact, with foreign keys to the date, coin and block dimensions."""
    return _materialize_table(
        "fct_transactions_star",
        StarSchema.of_dataset(spark, data_dir).fct_transactions_star,
    )


def fct_daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily market fact."""
    return _materialize_table(
        "fct_daily_market_summary",
        StarSchema.of_dataset(spark, data_dir).fct_daily_market_summary,
    )


def fct_daily_block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily on-chain activity fact."""
    return _materialize_table(
        "fct_daily_block_summary",
        StarSchema.of_dataset(spark, data_dir).fct_daily_block_summary,
    )


def incremental_append(
    spark: SparkSession, data_dir: str, second_load: datetime = SECOND_LOAD_TIME
) -> DataFrame:
    """Build the market fact in two runs, each appending only dates after the high watermark."""
    star = StarSchema.of_dataset(spark, data_dir)
    table = Warehouse.temporary(spark).table("fct_daily_market_summary")
    first_batch, _ = _split_by_load_time(star.quotes(), [second_load])
    for run_no, quotes in enumerate([first_batch, star.quotes()], start=1):
        incremental.append_after_watermark(
            table, _build_market_fact_for_run(star, quotes, run_no), "price_date"
        )
    return table.read()


def incremental_delete_insert(
    spark: SparkSession, data_dir: str, second_load: datetime = SECOND_LOAD_TIME
) -> DataFrame:
    """Build the market fact in two runs, using delete+insert on the (date, coin) key."""
    star = StarSchema.of_dataset(spark, data_dir)
    table = Warehouse.temporary(spark).table(
        "fct_daily_market_summary", day_column="price_date"
    )
    for run_no, quotes in enumerate(
        _split_by_load_time(star.quotes(), [second_load]), start=1
    ):
        delete_insert_by_key(
            table,
            _build_market_fact_for_run(star, quotes, run_no),
            ["price_date", "crypto_key"],
        )
    return table.read()


def incremental_merge(
    spark: SparkSession, data_dir: str, second_load: datetime = SECOND_LOAD_TIME
) -> DataFrame:
    """Build a transaction table in two runs, each upserting source rows at or after the high watermark."""
    source = read_table(spark, data_dir, "raw_transactions").dropna(
        subset=[*TRANSACTION_KEY, "tx_time"]
    )
    table = Warehouse.temporary(spark).table(
        "merged_transactions", day_column="tx_time"
    )
    first_batch, _ = _split_by_load_time(source, [second_load])
    for run_no, snapshot in enumerate([first_batch, source], start=1):
        df = snapshot.select(*staging.INGESTED_COLUMNS, lit(run_no).alias("run_no"))
        incremental.merge_from_watermark(
            table, df, "tx_time", TRANSACTION_KEY, "ingest_seq"
        )
    return table.read()


def incremental_daily_summary(
    spark: SparkSession,
    data_dir: str,
    later_loads: Sequence[datetime] = (SECOND_LOAD_TIME, THIRD_LOAD_TIME),
) -> DataFrame:
    """Build the daily transaction summary incrementally, one batch at a time."""
    warehouse = Warehouse.temporary(spark)
    for batch in _split_by_load_time(
        read_table(spark, data_dir, "raw_transactions"), later_loads
    ):
        incremental.update_daily_summary(warehouse, batch)
    return warehouse.table(incremental.DAILY_SUMMARY).read()


def quote_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each market quote, with a validity interval per version."""
    return incremental.build_quote_history(read_table(spark, data_dir, "raw_quotes"))


def _read_stored_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # Read without an explicit schema, which would fill a missing column with nulls instead of raising an error.
    table_names = ("stored_blocks", "stored_transactions", "stored_quotes", "coins")
    staging.register_stored_sources(
        *(spark.read.parquet(table_path(data_dir, table)) for table in table_names)
    )
    return spark.table(name)


def _read_staging_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    source, _ = staging.STAGING_VIEWS[name]
    staging.register_dataset_sources(spark, data_dir, [source])
    staging.register_staging_views(spark, [name])
    return spark.table(name)


def _materialize_table(name: str, model: DataFrame) -> DataFrame:
    table = Warehouse.temporary(model.sparkSession).table(name)
    table.replace(model)
    return table.read()


def _split_by_load_time(
    source: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``source`` into batches by ``loaded_at``. Each cutoff is the inclusive start of the next batch."""
    batches = []
    for cutoff in cutoffs:
        batches.append(source.where(col("loaded_at") < time_literal(cutoff)))
        source = source.where(col("loaded_at") >= time_literal(cutoff))
    return [*batches, source]


def _build_market_fact_for_run(
    star: StarSchema, quotes: DataFrame, run_no: int
) -> DataFrame:
    return build_daily_market_fact(
        quotes, star.dim_date, star.dim_cryptocurrency
    ).withColumn("run_no", lit(run_no))
