"""The two warehouse loads and access to their published tables.

Clean-first (ETL): dedup -> cost rule -> zero fills -> mean temperature ->
text -> invalid rows; then the five dimensions and the fact with its measure
guards.

Load-first (ELT): dedup -> invalid and incomplete rows; dimensions and fact
loaded with text standardized in the projections; then, in the warehouse,
battery repair, daypart derivation, efficiency and outlier removal.

Both loads replace the warehouse in full: keys restart at 1 and every table is
written as a new version, published in one commit once all are written (see
``kwhouse.sources.store``).  Cleaned staging is written first, as a table of
the load, and read back by its six consumers, each scanning only the columns
it needs; key assignment writes each dimension's rows once, so its row
count is known before the fact join decides what to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse import schemas
from kwhouse.operators import cleaning
from concurrent.futures import ThreadPoolExecutor

from kwhouse.operators.dimensions import build_dimensions
from kwhouse.operators.facts import load_fact_elt, load_fact_etl
from kwhouse.operators.keys import Keyed
from kwhouse.session import store_root
from kwhouse.sources.fingerprint import input_fingerprint
from kwhouse.sources.layouts import clustered, clustered_options
from kwhouse.sources.store import Entry, TableStore, read_versioned
from kwhouse.sources.tables import read_staging, table_path

ETL_JOB = "etl_warehouse_load"
ELT_JOB = "elt_warehouse_load"
# Bumped whenever a change to the load logic changes its output.
PIPELINE_VERSION = "1"

# Intermediate tables each load keeps next to the warehouse.
CLEANED_STAGING = "staging_cleaned"
FILTERED_STAGING = "staging_filtered"
LOADED_PREFIX = "loaded_"

FACT = "fact_charging_sessions"
# The published fact with the session id, times and daypart of each row.
SESSION_FACTS = "session_facts"

# The fact at one row per session, made from the published warehouse.
STRICT_JOB, STRICT_FACTS = "fact_load_strict_grain", "strict_facts"

# The fact is stored by user and vehicle; a hot pair may span several files.
FACT_ORDER = ("user_key", "vehicle_key", "session_key")
FACT_OPTIONS = clustered_options(["session_key", "station_key", "time_key"])

EXTRA_SCHEMAS = {
    CLEANED_STAGING: schemas.STAGING,
    FILTERED_STAGING: schemas.STAGING,
    LOADED_PREFIX + "dim_vehicle": schemas.DIM_VEHICLE,
    LOADED_PREFIX + "dim_time": schemas.DIM_TIME,
    LOADED_PREFIX + "fact_charging_sessions": schemas.FACT,
}


@dataclass
class Warehouse:
    """Published warehouse tables with their row counts as written."""

    tables: dict[str, DataFrame]
    rows: dict[str, int]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def _schema(name: str):
    if name in schemas.WAREHOUSE_SCHEMAS:
        return schemas.WAREHOUSE_SCHEMAS[name]
    return EXTRA_SCHEMAS[name]


def _open(spark: SparkSession, entries: Mapping[str, Entry], elt: bool = False) -> Warehouse:
    tables, rows = {}, {}
    for name, entry in entries.items():
        rows[name] = entry.row_count
        if name == FACT and elt:
            kept = read_versioned(spark, entry.path, schemas.MARKED_FACT).filter(~F.col("outlier"))
            tables[FACT] = kept.select(*schemas.FACT_ELT.names)
            tables[SESSION_FACTS] = kept.select(*schemas.SESSION_FACT_COLUMNS)
            continue
        tables[name] = read_versioned(spark, entry.path, _schema(name))
        if name == FACT:
            tables[SESSION_FACTS] = read_versioned(spark, entry.path, schemas.SESSION_FACT)
    return Warehouse(tables, rows)


def _write_all(store: TableStore, version: str, frames: Mapping[str, DataFrame], rows: Mapping[str, int]) -> dict[str, Entry]:
    """Write independent tables from parallel threads."""
    options = {"fact_charging_sessions": FACT_OPTIONS}
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {n: pool.submit(store.write, n, df, version, (), options.get(n), rows.get(n)) for n, df in frames.items()}
        return {n: f.result() for n, f in futures.items()}


def _release(*keyed: Keyed) -> None:
    for table in keyed:
        table.release()


def run_etl_load(spark: SparkSession, staging: DataFrame, store: TableStore, fingerprint: str = "") -> Warehouse:
    """Clean staging first, then load and publish the star schema."""
    version = store.new_version()
    # Cleaned staging is a table of the load; writing it first also cuts the
    # lineage, and its six consumers read only the Parquet columns they need.
    cleaned_entry = store.write(CLEANED_STAGING, cleaning.etl_clean(staging), version)
    cleaned = read_versioned(spark, cleaned_entry.path, schemas.STAGING)
    keyed = build_dimensions(cleaned, "etl")
    dims = {n: k.frame for n, k in keyed.items()}
    rows = {n: k.rows for n, k in keyed.items()}
    fact = load_fact_etl(cleaned, dims, dim_rows=rows)
    rows["fact_charging_sessions"] = fact.rows
    written = _write_all(store, version, {**dims, "fact_charging_sessions": clustered(fact.frame, FACT_ORDER, fact.rows)}, rows)
    _release(*keyed.values(), fact)
    written[CLEANED_STAGING] = cleaned_entry
    entries = store.commit(ETL_JOB, fingerprint, list(written.values()))
    return _open(spark, entries)


def run_elt_load(spark: SparkSession, staging: DataFrame, store: TableStore, fingerprint: str = "") -> Warehouse:
    """Filter staging, load dimensions and fact, transform in the warehouse,
    then publish.

    The as-loaded vehicle, time and fact tables are kept under a ``loaded_``
    prefix.  The fact is stored once for both of its states: rows that the
    transformation removes are marked, and readers of the final fact skip them.
    """
    version = store.new_version()
    filtered_entry = store.write(FILTERED_STAGING, cleaning.elt_filter(staging), version)
    filtered = read_versioned(spark, filtered_entry.path, schemas.STAGING)
    keyed = build_dimensions(filtered, "elt")
    dims = {n: k.frame for n, k in keyed.items()}
    rows = {n: k.rows for n, k in keyed.items()}
    fact = load_fact_elt(filtered, dims, dim_rows=rows)
    marked = cleaning.derive_efficiency(fact.frame).withColumn("outlier", cleaning.outlier()).select(*schemas.MARKED_FACT.names)
    frames, frame_rows = {FACT: clustered(marked, FACT_ORDER, fact.rows)}, {FACT: fact.rows}
    for name, df in dims.items():
        target = LOADED_PREFIX + name if name in ("dim_vehicle", "dim_time") else name
        frames[target] = df
        frame_rows[target] = rows[name]
    written = _write_all(store, version, frames, frame_rows)
    _release(*keyed.values(), fact)
    written[FILTERED_STAGING] = filtered_entry
    written[LOADED_PREFIX + FACT] = replace(written[FACT], table_name=LOADED_PREFIX + FACT)
    # Transform inside the warehouse: read the loaded tables back and repair.
    loaded = {n: read_versioned(spark, written[LOADED_PREFIX + n].path, _schema(n)) for n in ("dim_vehicle", "dim_time")}
    final = {"dim_vehicle": cleaning.repair_battery(loaded["dim_vehicle"]), "dim_time": cleaning.derive_daypart(loaded["dim_time"])}
    # Repairs keep every vehicle and time member, so their counts are known.
    written.update(_write_all(store, version, final, {n: rows[n] for n in final}))
    kept = read_versioned(spark, written[FACT].path, schemas.MARKED_FACT).filter(~F.col("outlier")).count()
    written[FACT] = replace(written[FACT], row_count=kept)
    entries = store.commit(ELT_JOB, fingerprint, list(written.values()))
    return _open(spark, entries, elt=True)


def _fingerprint(spark: SparkSession, path: str, job: str) -> str:
    return input_fingerprint(spark, path, salt=f"{job}:{PIPELINE_VERSION}")


def etl_store(spark: SparkSession, folder: str) -> TableStore:
    source = table_path(folder, "charge_sessions")
    return TableStore(spark, store_root(spark, "etl", source))


def elt_store(spark: SparkSession, folder: str) -> TableStore:
    source = table_path(folder, "charge_sessions")
    return TableStore(spark, store_root(spark, "elt", source))


def load_etl(spark: SparkSession, folder: str) -> Warehouse:
    """Run the clean-first load of ``<folder>/charge_sessions.parquet``."""
    source = table_path(folder, "charge_sessions")
    return run_etl_load(spark, read_staging(spark, source), etl_store(spark, folder), _fingerprint(spark, source, ETL_JOB))


def load_elt(spark: SparkSession, folder: str) -> Warehouse:
    """Run the load-first load of ``<folder>/charge_sessions.parquet``."""
    source = table_path(folder, "charge_sessions")
    return run_elt_load(spark, read_staging(spark, source), elt_store(spark, folder), _fingerprint(spark, source, ELT_JOB))


ETL_TABLES = [*schemas.WAREHOUSE_TABLES, CLEANED_STAGING]
ELT_TABLES = [
    *schemas.WAREHOUSE_TABLES,
    FILTERED_STAGING,
    LOADED_PREFIX + "dim_vehicle",
    LOADED_PREFIX + "dim_time",
    LOADED_PREFIX + "fact_charging_sessions",
]


def etl_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The published clean-first warehouse of this input, loading it first if
    the newest load is missing or was built from different input."""
    source = table_path(folder, "charge_sessions")
    store = etl_store(spark, folder)
    found = store.find(ETL_JOB, _fingerprint(spark, source, ETL_JOB), ETL_TABLES)
    if found is None:
        return load_etl(spark, folder)
    return _open(spark, found)


def elt_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The published load-first warehouse of this input, loading it if needed."""
    source = table_path(folder, "charge_sessions")
    store = elt_store(spark, folder)
    found = store.find(ELT_JOB, _fingerprint(spark, source, ELT_JOB), ELT_TABLES)
    if found is None:
        return load_elt(spark, folder)
    return _open(spark, found, elt=True)


# Jobs -----------------------------------------------------------------------


def etl_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the clean-first load and return the six table counts as written."""
    from kwhouse.operators.quality import count_rows

    return count_rows(load_etl(spark, folder).tables)


def elt_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load-first load and return the six table counts as written."""
    from kwhouse.operators.quality import count_rows

    return count_rows(load_elt(spark, folder).tables)


def etl_elt_count_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Table counts of both loads of the same staging, side by side."""
    from kwhouse.operators.quality import count_rows

    etl = count_rows(etl_warehouse(spark, folder).tables).withColumnRenamed("row_count", "etl_count")
    elt = count_rows(elt_warehouse(spark, folder).tables).withColumnRenamed("row_count", "elt_count")
    return etl.join(elt, "table_name").select(
        "table_name", "etl_count", "elt_count", (F.col("etl_count") - F.col("elt_count")).alias("count_difference")
    )


def _table(load, name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return load(spark, folder)[name]

    job.__name__ = name
    return job


dim_user_etl = _table(etl_warehouse, "dim_user")
dim_vehicle_etl = _table(etl_warehouse, "dim_vehicle")
dim_station_etl = _table(etl_warehouse, "dim_station")
dim_time_etl = _table(etl_warehouse, "dim_time")
dim_environment_etl = _table(etl_warehouse, "dim_environment")
fact_load_etl = _table(etl_warehouse, "fact_charging_sessions")

dim_user_elt = _table(elt_warehouse, "dim_user")
dim_vehicle_elt = _table(elt_warehouse, LOADED_PREFIX + "dim_vehicle")
dim_station_elt = _table(elt_warehouse, "dim_station")
dim_time_elt = _table(elt_warehouse, LOADED_PREFIX + "dim_time")
dim_environment_elt = _table(elt_warehouse, "dim_environment")
fact_load_elt = _table(elt_warehouse, LOADED_PREFIX + "fact_charging_sessions")
repair_battery = _table(elt_warehouse, "dim_vehicle")
derive_daypart = _table(elt_warehouse, "dim_time")
drop_outliers = _table(elt_warehouse, "fact_charging_sessions")


def derive_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """session_key and kWh per km of every as-loaded load-first fact row."""
    fact = elt_warehouse(spark, folder)[LOADED_PREFIX + "fact_charging_sessions"]
    return cleaning.derive_efficiency(fact).select("session_key", "charging_efficiency")


def strict_warehouse(spark: SparkSession, folder: str, reuse: bool = True) -> Warehouse:
    """The clean-first warehouse with its fact at one row per cleaned session,
    which is stored next to it."""
    wh, store = etl_warehouse(spark, folder), etl_store(spark, folder)
    source = store.current()[CLEANED_STAGING].version
    found = store.find(STRICT_JOB, source, [STRICT_FACTS]) if reuse else None
    if not found:
        dims = {n: wh[n] for n in schemas.WAREHOUSE_TABLES if n.startswith("dim_")}
        fact = load_fact_etl(wh[CLEANED_STAGING], dims, strict_grain=True, dim_rows=wh.rows)
        entry = store.write(STRICT_FACTS, fact.frame, store.new_version(), rows=fact.rows)
        fact.release()
        found = store.commit(STRICT_JOB, source, [entry])
    facts = read_versioned(spark, found[STRICT_FACTS].path, schemas.SESSION_FACT)
    tables = {**wh.tables, SESSION_FACTS: facts, FACT: facts.select(*schemas.FACT_COLUMNS)}
    return Warehouse(tables, {**wh.rows, FACT: found[STRICT_FACTS].row_count})


def fact_load_strict_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean-first fact at one row per cleaned session: station and
    time members must also match charger type and labels (NULL matches NULL)."""
    return strict_warehouse(spark, folder, reuse=False)[FACT]
