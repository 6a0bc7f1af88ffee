"""Ingest the daily shopper activity CSV files delivered by the web shop and the app."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    to_date,
    when,
)

from martkit.functions.labels import first_matching_label
from martkit.functions.money import zero_if_null
from martkit.functions.parsing import parse_count, parse_time
from martkit.operators.checks import union_all
from martkit.session import materialize
from martkit.sources.files import CORRUPT_LINE, CsvField, CsvSchema, LandingFolder
from martkit.sources.warehouse import Warehouse

ACTIVITY_SCHEMA = CsvSchema(
    (
        CsvField("occurred_at", parse_time, required=True),
        CsvField("login"),
        CsvField("action"),
        CsvField("sku"),
        CsvField("quantity", parse_count),
        CsvField("search_text"),
    )
)
TARGET = "activity"
QUARANTINE = "activity_quarantine"
LOG = "activity_file_log"

# File rejection thresholds: the first is a percentage of all data lines, the others of valid lines.
MAX_BAD_PERCENT = 10
MIN_ON_DAY_PERCENT = 50
MAX_ANONYMOUS_PERCENT = 20


def read_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all delivered files into typed rows; a malformed line is kept as `corrupt_line`."""
    return ACTIVITY_SCHEMA.parse(
        LandingFolder(spark, landing_dir).read().select("file_name", "line")
    )


def report_arrivals(
    spark: SparkSession,
    landing_dir: str,
    manifest: DataFrame,
    transfer_log: DataFrame | None = None,
) -> DataFrame:
    """Report which files are missing, empty, late or unexpected, without waiting for arrivals.

    Missing and empty files are detected from the landing folder. A file's arrival time is its
    latest (file_name, arrived_at) row in `transfer_log`, falling back to its modification time.
    """
    folder = LandingFolder(spark, landing_dir)
    line_counts = (
        folder.read()
        .filter(ACTIVITY_SCHEMA.is_data(col("line")))
        .groupBy("file_name")
        .count()
    )
    arrivals = (
        folder.list_files()
        .join(line_counts, "file_name", "left")
        .select(
            "file_name",
            col("modified_at").cast("timestamp_ntz").alias("arrived_at"),
            zero_if_null("count").alias("data_lines"),
        )
    )
    if transfer_log is not None:
        latest_transfers = transfer_log.groupBy("file_name").agg(
            F.max("arrived_at").alias("logged_at")
        )
        arrivals = arrivals.join(latest_transfers, "file_name", "left")
        arrivals = arrivals.withColumn(
            "arrived_at", coalesce("logged_at", "arrived_at")
        )
    state_rules = {
        "unexpected": isnull("due_at"),
        "missing": isnull("data_lines"),
        "empty": col("data_lines") == 0,
        "late": col("arrived_at") > col("due_at"),
    }
    report = manifest.join(arrivals, "file_name", "full").select(
        "file_name",
        "arrived_at",
        zero_if_null("data_lines").alias("data_lines"),
        first_matching_label(state_rules, "ok").alias("state"),
    )
    return report.withColumn("passed", ~col("state").isin("missing", "empty"))


def load_activity_files(
    spark: SparkSession,
    landing_dir: str,
    manifest: DataFrame,
    warehouse_dir: str,
    min_on_day_percent: int = MIN_ON_DAY_PERCENT,
    max_anonymous_percent: int = MAX_ANONYMOUS_PERCENT,
) -> DataFrame:
    """Validate the expected files that have arrived, load those that pass, and return the outcomes.

    A loaded file is never re-read; a rejected file is retried only if its size or modification time
    changes. Target, quarantine and log are published atomically, so no file is loaded twice. The
    log retains every run's outcomes, including those of files not listed in the manifest.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    folder = LandingFolder(spark, landing_dir)
    run_no = warehouse.progress[LOG] = warehouse.progress.get(LOG, 0) + 1
    expected_files = manifest.select(
        "file_name", "business_date", lit(True).alias("expected")
    )
    pending_files = materialize(
        expected_files.join(folder.list_files(), "file_name", "full"), "landing-files"
    )
    log_entries = []
    if warehouse.has(LOG):
        retained_entries = _get_retained_entries(
            warehouse.read(LOG).filter(col("run_no") == run_no - 1), pending_files
        )
        pending_files = pending_files.join(retained_entries, "file_name", "left_anti")
        log_entries.append(retained_entries.drop("run_no"))
    lines = folder.read_listed(pending_files.filter("expected"))
    rows = materialize(ACTIVITY_SCHEMA.parse(lines), "activity")
    file_outcomes = _classify_files(
        rows, pending_files, min_on_day_percent, max_anonymous_percent
    )
    file_outcomes = materialize(file_outcomes, "file-verdicts")

    accepted_files = file_outcomes.filter(col("outcome") == "loaded")
    valid_rows = rows.filter(isnotnull("occurred_at")).drop(CORRUPT_LINE)
    loaded_rows = warehouse.extend(
        TARGET, valid_rows.join(accepted_files, "file_name", "left_semi")
    )
    corrupt_rows = rows.filter(isnotnull(CORRUPT_LINE)).select(
        "file_name", CORRUPT_LINE
    )
    warehouse.extend(QUARANTINE, corrupt_rows)
    row_counts = loaded_rows.groupBy("file_name").agg(count("*").alias("loaded_rows"))
    log_entries.append(
        file_outcomes.join(row_counts, "file_name", "left").fillna({"loaded_rows": 0})
    )
    log = warehouse.extend(
        LOG, union_all(log_entries).withColumn("run_no", lit(run_no))
    )
    warehouse.publish()
    return log.filter(col("outcome") != "unexpected").select(
        "file_name", "outcome", "data_lines", "bad_lines", "loaded_rows"
    )


def file_load_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each file's outcome per run, with its row count in the target after that run.

    `search_chars`, the total search text length, is a control total to reconcile with the sender.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    rows_by_file = warehouse.read(TARGET).groupBy(
        "file_name", lit("loaded").alias("outcome")
    )
    totals = rows_by_file.agg(
        count("*").alias("loaded_rows"),
        F.sum(length("search_text")).alias("search_chars"),
    )
    log = warehouse.read(LOG).select("file_name", "run_no", "outcome")
    metrics = [
        zero_if_null(name).alias(name) for name in ("loaded_rows", "search_chars")
    ]
    return log.join(totals, ["file_name", "outcome"], "left").select(
        *log.columns, *metrics
    )


def _get_retained_entries(previous_log: DataFrame, files: DataFrame) -> DataFrame:
    """Return the log entries to carry forward: loaded files and unchanged rejected files."""
    was_loaded = col("outcome") == "loaded"
    rejected = previous_log.filter(~was_loaded & (col("data_lines") > 0))
    unchanged = rejected.join(files, ["file_name", "bytes", "modified_at"], "left_semi")
    return previous_log.filter(was_loaded).unionByName(unchanged)


def _classify_files(
    rows: DataFrame,
    files: DataFrame,
    min_on_day_percent: int,
    max_anonymous_percent: int,
) -> DataFrame:
    daily_counts = rows.groupBy("file_name", to_date("occurred_at").alias("day")).agg(
        count("occurred_at").alias("good"),
        count(CORRUPT_LINE).alias("bad"),
        count("login").alias("named"),
    )
    valid_count = F.sum("good")
    corrupt_count = F.sum("bad")
    identified_count = F.sum("named")
    on_day_count = zero_if_null(
        F.sum(when(col("day") == col("business_date"), col("good")))
    )
    outcome_rules = {
        "unexpected": isnull("expected"),
        "missing": isnull("bytes"),
        "empty": zero_if_null(valid_count + corrupt_count) == 0,
        "malformed": corrupt_count * 100
        > (valid_count + corrupt_count) * MAX_BAD_PERCENT,
        "wrong_day": on_day_count * 100 < valid_count * min_on_day_percent,
        "anonymous": (valid_count - identified_count) * 100
        > valid_count * max_anonymous_percent,
    }
    return (
        files.join(daily_counts, "file_name", "left")
        .groupBy("file_name", "expected", "bytes", "modified_at")
        .agg(
            first_matching_label(outcome_rules, "loaded").alias("outcome"),
            zero_if_null(valid_count + corrupt_count).alias("data_lines"),
            zero_if_null(corrupt_count).alias("bad_lines"),
        )
    )
