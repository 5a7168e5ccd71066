"""Keep a typed measurement table up to date as deliveries arrive.

Each run loads the files that no finished run has handled: those that pass
every delivery rule and do not repeat an accepted file's lines.  The folder has
two tables.  ``lines`` holds measurements by load, supplier and day, and
``files`` is the ledger: every handled file with the fingerprint of its lines.
Both take effect together when a run finishes, so a run that stops loses and
repeats nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import settle
from quayside.plans import checks, loads
from quayside.plans.audits import FINGERPRINT, line_fingerprints
from quayside.plans.validation import MEASUREMENT_COLUMNS, MEASUREMENT_SCHEMA, typed_measurements

_DAYS = ("supplier_code", "measure_date")
_LEDGER = "file_path string, accepted boolean, loaded boolean, n_lines bigint, hash_1 decimal(38,0), hash_2 decimal(38,0)"


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """All measurements loaded so far."""
    return loads.read(spark, folder, "lines", MEASUREMENT_SCHEMA, _DAYS).select(*MEASUREMENT_COLUMNS)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The handled files: whether each was accepted and loaded, and its fingerprint."""
    return loads.read(spark, folder, "files", _LEDGER)


def load_new_files(listing: DataFrame, lines: DataFrame, suppliers: DataFrame, expected_values: DataFrame, folder: str) -> int:
    """Load the listed files that are not in the ledger yet; returns how many were handled.

    ``lines`` holds the files' lines as the delivery reader gives them.  Of
    accepted files with the same lines, in any order, only the first counts: by
    ``modified_at``, then path.  Files must become visible in that order, and
    with all their lines.
    """
    spark = listing.sparkSession
    ledger = read_ledger(spark, folder)
    new = settle(listing.join(ledger, "file_path", "left_anti"))
    n_new = new.count()
    if not n_new:
        return 0
    # Three steps need the new files' lines.  A copy on the executors' disks spares them two more searches of all lines.
    arrived = lines.join(new, "file_path", "left_semi").persist(StorageLevel.DISK_ONLY)
    try:
        arrived.count()  # two uses in one job would each begin to fill the copy
        _load(new, arrived, ledger, suppliers, expected_values, folder)
    finally:
        arrived.unpersist()
    return n_new


def _load(new: DataFrame, arrived: DataFrame, ledger: DataFrame, suppliers: DataFrame, expected_values: DataFrame, folder: str) -> None:
    """Judge the new files by their lines and load those that are accepted and no copies."""
    verdicts = checks.file_verdicts(checks.validate(new, arrived, suppliers, expected_values))
    judged = settle(
        new.select("file_path", "modified_at").join(verdicts, "file_path").join(line_fingerprints(arrived), "file_path", "left")
    )
    # The first of each group of equal files, unless an earlier run has loaded one.
    first = (
        judged.where("all_passed and n_lines > 0").groupBy(*FINGERPRINT).agg(F.min(F.struct("modified_at", "file_path")).alias("first"))
        .join(ledger.where("loaded"), list(FINGERPRINT), "left_anti")
        .select("first.file_path", F.lit(True).alias("is_first"))
    )
    files = settle(judged.join(first, "file_path", "left").select(
        "file_path", F.col("all_passed").alias("accepted"), F.coalesce("is_first", F.lit(False)).alias("loaded"), *FINGERPRINT
    ))
    load = loads.new_load()
    loads.write(typed_measurements(arrived.join(files.where("loaded"), "file_path", "left_semi")), folder, "lines", load, _DAYS)
    loads.write(files, folder, "files", load)
    loads.finish(arrived.sparkSession, folder, load)
