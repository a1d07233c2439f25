"""Incremental loading of daily text extracts, and the nightly job that builds the fraud report."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from ledgerhouse.fraud.report import REPORT_SCHEMA, FraudScreen, fraud_mart
from ledgerhouse.functions.money import coalesce_zero, total
from ledgerhouse.operators.cleanse import split_rejects
from ledgerhouse.parallel import run_concurrently
from ledgerhouse.schemas import DATE, LONG, TEXT, TRANSACTION, TXN_EXTRACTS, schema
from ledgerhouse.scratch import checkpoint_to_parquet, scratch_scope
from ledgerhouse.sources.csv_export import CsvExport
from ledgerhouse.sources.extract_files import FILE_KEY_COLUMNS, ExtractFiles, open_inbox
from ledgerhouse.sources.extracts import cleanse_lines, is_header
from ledgerhouse.sources.tables import BatchTable
from ledgerhouse.warehouse.facts import FactTable
from ledgerhouse.warehouse.progress import ChangedDays

# Deduplication order: the last line by these columns is kept for each transaction.
LINE_ORDER = ("file_date", "file_name", "line_no")
FILES_PER_RUN = 10_000

STAGED = schema(*TRANSACTION, file_date=DATE, file_name=TEXT, line_no=LONG)
QUARANTINED = schema(*TXN_EXTRACTS, reasons=TEXT)
LOADED_FILES = schema(
    file_name=TEXT, file_date=DATE, line_count=LONG, headers=LONG, rejected=LONG
)


class ExtractLoader:
    """Loads extract files into a fact table, with a quarantine and a manifest of loaded files."""

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        self.spark = spark
        fact_schema = schema(*STAGED, txn_date=DATE)
        self.facts = FactTable(
            spark, f"{warehouse_dir}/fact_extract", fact_schema, LINE_ORDER
        )
        self.quarantine = BatchTable(spark, f"{warehouse_dir}/quarantine", QUARANTINED)
        self.loaded_files = BatchTable(
            spark, f"{warehouse_dir}/loaded_files", LOADED_FILES
        )

    def load(
        self,
        inbox: ExtractFiles,
        end_date: date = date.max,
        then: Callable[[set[date]], None] | None = None,
        files_per_run: int = FILES_PER_RUN,
    ) -> None:
        """Load files delivered up to ``end_date``; files already in the manifest are not read.

        The whole backlog is processed, oldest first, in runs of ``files_per_run``. After each run,
        the ``then`` callback receives the dates whose facts changed. The manifest is written last,
        so an interrupted run's files are reprocessed; every earlier step is idempotent.
        """
        if files_per_run < 1:
            raise ValueError("a run must take at least one file")
        eligible_files = inbox.files().filter(col("file_date") <= end_date)
        with scratch_scope():
            backlog = checkpoint_to_parquet(
                eligible_files.join(
                    self.loaded_files.log(), FILE_KEY_COLUMNS, "left_anti"
                )
            )
            pending_count = backlog.count()
            while pending_count > files_per_run:
                oldest_files = backlog.orderBy("file_date", "file_name").limit(
                    files_per_run
                )
                self._load_run(inbox, oldest_files, then)
                backlog = checkpoint_to_parquet(
                    backlog.join(oldest_files, FILE_KEY_COLUMNS, "left_anti")
                )
                pending_count -= files_per_run
            if pending_count:
                self._load_run(inbox, backlog, then)

    def line_accounts(self) -> DataFrame:
        """Reconcile each file's line count into header, rejected, superseded and loaded lines."""
        count_columns = ("line_count", "headers", "rejected")
        sum_exprs = [F.sum(name).alias(name) for name in count_columns]
        input_counts = self.loaded_files.log().groupBy("file_name").agg(*sum_exprs)
        loaded_totals = (
            self.facts.read()
            .groupBy("file_name")
            .agg(count("*").alias("won"), total().alias("amount"))
        )
        valid_count = col("line_count") - col("headers") - col("rejected")
        return input_counts.join(loaded_totals, "file_name", "left").select(
            "file_name",
            *count_columns,
            (valid_count - zeroifnull("won")).alias("superseded"),
            zeroifnull("won").alias("loaded"),
            coalesce_zero("amount").alias("amount"),
        )

    def _load_run(
        self,
        inbox: ExtractFiles,
        files: DataFrame,
        then: Callable[[set[date]], None] | None,
    ) -> None:
        run_id = (self.loaded_files.last_batch() or 0) + 1
        changed_days = ChangedDays(self.spark, self.loaded_files.path, run_id)
        with scratch_scope():
            lines = inbox.lines(files)
            valid, rejected = split_rejects(checkpoint_to_parquet(cleanse_lines(lines)))
            run_concurrently(
                self.spark,
                lambda: self._upsert(valid, changed_days),
                lambda: self.quarantine.write(run_id, rejected),
            )
            if then:
                then(changed_days.read())
            self.loaded_files.write(run_id, _count_lines_per_file(lines, rejected))

    def _upsert(self, valid: DataFrame, changed_days: ChangedDays) -> None:
        days = self.facts.touched_days(valid)
        changed_days.add(days)
        self.facts.upsert(valid, days)


def fraud_export(spark: SparkSession, warehouse_dir: str) -> CsvExport:
    """Return the CSV export used to publish the fraud report."""
    return CsvExport(spark, f"{warehouse_dir}/export_fraud", REPORT_SCHEMA)


def run_nightly(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    batch_date: date,
    screen: FraudScreen,
) -> DataFrame:
    """Load the new files delivered up to ``batch_date``, then update and publish the fraud report.

    Returns the stored report.
    """
    loader = ExtractLoader(spark, warehouse_dir)
    mart = fraud_mart(spark, warehouse_dir)

    def publish(changed_days: set[date]) -> None:
        days = screen.refresh(mart, loader.facts, changed_days)
        fraud_export(spark, warehouse_dir).publish(mart.read(days), days)

    loader.load(open_inbox(spark, inbox), batch_date, then=publish)
    return mart.read()


def _count_lines_per_file(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count the total, header and rejected lines in each file."""
    line_counts = lines.groupBy(*FILE_KEY_COLUMNS).agg(
        count("*").alias("line_count"), count_if(is_header()).alias("headers")
    )
    reject_counts = rejected.groupBy(*FILE_KEY_COLUMNS).agg(
        count("*").alias("rejected")
    )
    return line_counts.join(reject_counts, FILE_KEY_COLUMNS, "left").fillna(
        {"rejected": 0}
    )
