"""Loading scrape results into tables for querying."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.times import format_time_label
from foliomill.operators.joins import SkewedRows, prefilter_by_keys, prune_partitions
from foliomill.operators.ordering import latest_per_key
from foliomill.operators.partitioning import repartition_if_small
from foliomill.records import ERROR
from foliomill.sources.generations import MARKED, GenerationStore
from foliomill.sources.keyed import KeyedTable
from foliomill.sources.result_files import parse_result_files
from foliomill.sources.stored import add_missing
from foliomill.sources.tables import SCHEMAS
from foliomill.workspace import (
    make_folder,
    materialize,
    qualify_path,
    scratch_scope,
    sql_literal,
)

# Start time, in microseconds, for a run with no timestamps. It sorts after every real timestamp.
_MISSING_START_SENTINEL = 2**63 - 1
_RECENCY_COLUMNS = ("scraped_at", "record_id")


def parse_and_split_rejects(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse result files once and return the accepted records and the rejects as raw text."""
    is_rejected = F.isnotnull("reject_reason")
    parsed = parse_result_files(repartition_if_small(files, "file_path"))
    materialized = materialize(
        parsed.withColumn("raw_record", F.when(is_rejected, F.col("raw_record")))
    )
    return (
        materialized.filter(~is_rejected).drop("reject_reason", "raw_record"),
        materialized.filter(is_rejected).select(
            "file_path", "record_no", "reject_reason", "raw_record"
        ),
    )


def is_valid_url_record() -> Column:
    """True for a record that has a URL and is not an error record from a crashed worker."""
    return F.isnotnull("pdf_url") & ~F.col("dl_status").eqNullSafe(ERROR)


def get_latest_per_url(records: DataFrame) -> DataFrame:
    """Return the latest valid record per URL, using the same rules as :class:`LatestRecords`."""
    return latest_per_key(
        records.filter(is_valid_url_record()), "pdf_url", _RECENCY_COLUMNS
    )


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a new generation in ``folder``, and point the catalog table ``name`` at it.

    Queries see the previous generation until the write completes. Raises ``ValueError`` if a table
    of that name is stored outside ``folder``, since it is managed by someone else.
    """
    spark = df.sparkSession
    generations = GenerationStore(spark, qualify_path(spark, folder))
    exists = spark.catalog.tableExists(name)
    if exists and not _get_table_location(spark, name).startswith(
        f"{generations.folder}/"
    ):
        raise ValueError(f"the table {name} exists, and is not stored in {folder}")
    location = generations.next()
    df.write.options(**MARKED).parquet(location)
    if exists:
        alter_sql = (
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {sql_literal(location)}"
        )
        spark.sql(alter_sql, {"name": name})
    else:
        spark.catalog.createTable(name, location, "parquet", df.schema)
    return spark.table(name)


def _get_table_location(spark: SparkSession, table: str) -> str:
    details = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": table}
    ).collect()
    return {row.col_name: row.data_type for row in details}.get("Location", "")


class ResultTables:
    """Two catalog tables loaded from result files: ``name``, and its quarantine ``name_rejects``.

    Each file's path is written to a ledger before any of its records are stored. Files missing from
    the ledger therefore contain only new records and can be loaded without scanning the tables.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        # The catalog would resolve a relative path against its warehouse directory.
        self.folder = qualify_path(spark, folder)
        self.name = name
        self.rejects_name = f"{name}_rejects"
        self.ledger = KeyedTable(
            spark, f"{self.folder}/ledger", "file_path string", "file_path"
        )

    def load(self, files: DataFrame) -> None:
        """Load ``(file_path, content)`` rows idempotently, skipping records already stored."""
        with scratch_scope(self.spark):
            accepted, rejected = parse_and_split_rejects(
                files.select("file_path", "content")
            )
            self._create(self.name, f"{self.folder}/accepted", accepted)
            self._create(self.rejects_name, f"{self.folder}/rejected", rejected)
            known_paths = self._note(
                accepted.select("file_path").union(rejected.select("file_path"))
            )
            for table, records in (
                (self.name, accepted),
                (self.rejects_name, rejected),
            ):
                if known_paths is not None:
                    existing = prefilter_by_keys(
                        self.spark.table(table), known_paths, "file_path"
                    )
                    records = records.join(
                        existing, ["file_path", "record_no"], "left_anti"
                    )
                records.write.insertInto(table)

    def all_records(self) -> DataFrame:
        """Return the union of accepted and rejected records, distinguished by ``reject_reason``."""
        rejected = self.spark.table(self.rejects_name).drop("raw_record")
        return rejected.unionByName(
            self.spark.table(self.name), allowMissingColumns=True
        )

    def _create(self, table: str, folder: str, template_df: DataFrame) -> None:
        if not self.spark.catalog.tableExists(table):
            make_folder(self.spark, folder)
            self.spark.catalog.createTable(table, folder, "parquet", template_df.schema)

    def _note(self, paths: DataFrame) -> DataFrame | None:
        """Add ``paths`` to the ledger and return those that may have stored records, or None."""
        if self.ledger.loads():
            known_paths = materialize(self.ledger.lookup(paths))
            self.ledger.upsert(
                paths.distinct().join(known_paths, "file_path", "left_anti")
            )
            return None if known_paths.isEmpty() else known_paths
        # The tables may have been populated, or copied here, without their ledger.
        stored_paths = self.all_records().select("file_path")
        self.ledger.upsert(paths.union(stored_paths).distinct())
        return paths if stored_paths.inputFiles() else None


class LatestRecords:
    """The latest record per URL, plus a separate table for crash records and those with no URL."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = SCHEMAS["scrape_records"]
        self.table = KeyedTable(
            spark, f"{folder}/latest", schema, "pdf_url", _RECENCY_COLUMNS
        )
        self.set_aside = KeyedTable(spark, f"{folder}/set_aside", schema, "record_id")

    def merge(self, records: DataFrame) -> None:
        """Upsert one batch. Splitting, reordering or replaying batches gives the same result."""
        self.table.upsert(records.filter(is_valid_url_record()))
        self.set_aside.upsert(records.filter(~is_valid_url_record()))

    def backfill(self, records: DataFrame, n_batches: int) -> None:
        """Merge historical records in ``record_id`` order, committing each batch separately."""
        quantiles = [i / n_batches for i in range(1, n_batches + 1)]
        upper_bounds = (
            records.agg(F.percentile_approx("record_id", quantiles)).first()[0] or []
        )
        remaining = records
        for upper_bound in sorted(set(upper_bounds[:-1])):
            self.merge(remaining.filter(F.col("record_id") <= upper_bound))
            remaining = records.filter(F.col("record_id") > upper_bound)
        self.merge(remaining)


class RunPartitionedTable:
    """Records stored in ``folder``, partitioned by the ``label`` of their run's start time.

    A run starts at its earliest ``scraped_at``. Runs with equal labels, or none, share a partition.
    A lookup table holds each run's start. When a late-arriving record changes it, the whole run is
    rewritten under its new label. The stale copy stays on disk, but :meth:`read` filters it out.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        schema = "run_id bigint, run_start bigint"
        self.starts = KeyedTable(spark, f"{folder}/_starts", schema, "run_id")

    def add(self, records: DataFrame) -> None:
        """Append records not yet stored. A new start takes effect once its run is fully written."""
        run_start = F.coalesce(
            F.unix_micros(F.min("scraped_at")), F.lit(_MISSING_START_SENTINEL)
        )
        with scratch_scope(self.spark):
            known_starts = self.starts.lookup(records).withColumnRenamed(
                "run_start", "known_start"
            )
            run_starts = materialize(
                records.groupBy("run_id")
                .agg(run_start.alias("run_start"))
                .join(known_starts, "run_id", "left")
                .withColumn("run_start", F.least("run_start", "known_start"))
            )
            changed_runs = run_starts.filter(F.col("run_start") < F.col("known_start"))
            if not changed_runs.isEmpty():
                existing = self._filed(
                    changed_runs.selectExpr("run_id", "known_start AS run_start")
                )
                to_rewrite = existing.join(
                    records, ["run_id", "record_id"], "left_anti"
                )
                records = materialize(records.union(to_rewrite.select(records.columns)))
            labels = _with_run_labels(run_starts.drop("known_start"))
            labelled = SkewedRows(records, "run_id", ["record_id"]).join(labels)
            add_missing(
                labelled, self.folder, ["run_id", "run_start", "record_id"], ["label"]
            )
            self.starts.upsert(run_starts)

    def read(self, runs: DataFrame | None = None) -> DataFrame:
        """Return each stored record once, with the ``label`` and ``label_extended`` of its run.

        Pass ``runs`` to filter by its ``run_id`` values and scan only the matching partitions.
        """
        return self._filed(
            self.starts.read() if runs is None else self.starts.lookup(runs)
        )

    def _filed(self, run_starts: DataFrame) -> DataFrame:
        schema = f"{SCHEMAS['scrape_records']}, run_start long, label_extended string, label string"
        stored = self.spark.read.schema(schema).parquet(self.folder)
        pruned = prune_partitions(stored, _with_run_labels(run_starts), "label")
        skewed_rows = SkewedRows(pruned, ["run_id", "run_start"], ["record_id"])
        return (
            skewed_rows.join(run_starts, "left_semi")
            .select(pruned.columns)
            .drop("run_start")
        )


def _with_run_labels(run_starts: DataFrame) -> DataFrame:
    start_ts = F.timestamp_micros(F.nullif("run_start", F.lit(_MISSING_START_SENTINEL)))
    return run_starts.withColumns(
        {
            "label": format_time_label(start_ts),
            "label_extended": format_time_label(start_ts, extended=True),
        }
    )


def write_by_run_label(records: DataFrame, folder: str) -> DataFrame:
    """Add records to the :class:`RunPartitionedTable` in ``folder`` and return the whole table."""
    table = RunPartitionedTable(records.sparkSession, folder)
    table.add(records)
    return table.read()
