"""Staging ingest from the landing table, and storage layout jobs.

``staging_ingest`` types every landing line, numbers the accepted ones in
arrival order and publishes the staging table and its quarantine together, so
staging is replaced in full and every line is in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwhouse import schemas
from kwhouse.operators.keys import Keyed
from kwhouse.plans.warehouse import ETL_JOB, FACT, etl_store, etl_warehouse
from kwhouse.session import ensure_checkpoint_dir, store_root
from kwhouse.sources import ingest
from kwhouse.sources.fingerprint import input_fingerprint
from kwhouse.sources.layouts import clustered, clustered_options, retype_column
from kwhouse.sources.store import TableStore, read_versioned
from kwhouse.sources.tables import session_landing, table_path, vehicle_dim_v1

INGEST_JOB = "staging_ingest"
STAGING = "staging"
QUARANTINE = "landing_rejects"


def staging_store(spark: SparkSession, folder: str) -> TableStore:
    return TableStore(spark, store_root(spark, "staging", table_path(folder, "session_landing")))


def run_ingest(spark: SparkSession, landing: DataFrame, store: TableStore, fingerprint: str = "") -> dict:
    """Type landing lines and publish staging plus quarantine in one commit.

    The typed lines feed two outputs, so they are checkpointed once.
    """
    ensure_checkpoint_dir(spark)
    typed = ingest.type_lines(landing).checkpoint(eager=True)
    accepted: Keyed = ingest.accepted_lines(typed)
    version = store.new_version()
    entries = [
        store.write(STAGING, accepted.frame, version, rows=accepted.rows),
        store.write(QUARANTINE, ingest.rejected_lines(typed), version),
    ]
    accepted.release()
    return store.commit(INGEST_JOB, fingerprint, entries)


def _ingest(spark: SparkSession, folder: str, reuse: bool) -> dict:
    store = staging_store(spark, folder)
    source = table_path(folder, "session_landing")
    fingerprint = input_fingerprint(spark, source, salt=INGEST_JOB)
    if reuse:
        found = store.find(INGEST_JOB, fingerprint, [STAGING, QUARANTINE])
        if found is not None:
            return found
    return run_ingest(spark, session_landing(spark, folder), store, fingerprint)


def staging_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landing table into staging; return staging as written."""
    entries = _ingest(spark, folder, reuse=False)
    return read_versioned(spark, entries[STAGING].path, schemas.STAGING)


def landing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the current ingest of this landing table (ingesting it
    first if needed)."""
    entries = _ingest(spark, folder, reuse=True)
    return read_versioned(spark, entries[QUARANTINE].path, schemas.LANDING_REJECTS)


def warehouse_clustered_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the fact clustered by user_key, then vehicle_key, with bloom
    filters on the other lookup keys, and publish it in place of the fact."""
    store = etl_store(spark, folder)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    options = clustered_options(["session_key", "station_key", "time_key"])
    while True:
        etl_warehouse(spark, folder)
        read = store.current()[FACT]
        rows = read_versioned(spark, read.path, schemas.SESSION_FACT)
        fact = clustered(rows, ["user_key", "vehicle_key", "session_key"], read.row_count, min_files=shuffle_partitions)
        entry = store.write(FACT, fact, store.new_version(), options=options, rows=read.row_count)
        # A load published meanwhile has other dimensions; its fact is rewritten instead.
        if store.current()[FACT].version == read.version:
            store.commit(ETL_JOB, read.fingerprint, [entry])
            return read_versioned(spark, entry.path, schemas.FACT)


def vehicle_age_retype(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored vehicle dimension with age as decimal(5,2)."""
    source = table_path(folder, "vehicle_dim_v1")
    store = TableStore(spark, store_root(spark, "vehicle_dim", source))
    retyped = retype_column(vehicle_dim_v1(spark, folder), "vehicle_age_years", schemas.dec(5, 2))
    version = store.new_version()
    entry = store.write("dim_vehicle", retyped, version)
    store.commit("vehicle_age_retype", input_fingerprint(spark, source), [entry])
    return read_versioned(spark, entry.path, schemas.DIM_VEHICLE)
