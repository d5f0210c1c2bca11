"""Building and publishing warehouse snapshots.

A snapshot is a folder of Parquet tables under ``<root>/snapshots/<version>``.
Publishing writes every table first and only then adds a pointer file under
``<root>/published``; readers follow the newest pointer, so they never see a
half-written snapshot and the previous one stays readable if a run fails.
A run restarted with the same version skips tables whose write committed.

The build writes the dimensions before the fact, so the fact's key checks
join against tables of known length: a dimension of up to ``BROADCAST_ROWS``
is broadcast, so that the fact isn't shuffled for it. Larger ones are
shuffle joins, with skewed fact keys split by adaptive skew-join handling.
The fact and its dimensions meet with their UUIDs as bytes, and tables are
written with zstd: most of a sale line is UUIDs, which hardly compress as text otherwise.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import inspect
import sys
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import codes, dates, measures, text
from tillstar.operators import rows
from tillstar.operators.rows import REJECT_COLUMN, Cleaned
from tillstar.plans import loads, star
from tillstar.plans.loads import STAGING_NAMES, clean_all
from tillstar.plans.star import (
    DIMENSIONS,
    FACT,
    FACT_COLUMNS,
    FOREIGN_KEYS,
    REJECTED_CELLS,
    STAR_TABLES,
    KeyedDimension,
    cell_rejects,
    conform_recording,
    key_dimension,
    repeated_hashes,
    rows_as_json,
)
from tillstar.sources.storage import fingerprint, is_complete_table, list_names, path_exists, read_marker, shared_work_dir, write_marker
from tillstar.sources.tables import SOURCE_TABLES, read_sources, spread, table_path

# Attributes each dimension contributes to the reporting table ``sales_lines``.
SALES_ATTRIBUTES = {
    "dim_store_details": {"store_type": "store_type", "country_code": "store_country", "locality": "locality"},
    "dim_products": {
        "product_price": "product_price",
        "category": "category",
        "weight_in_kg": "weight_in_kg",
        "weight_category": "weight_category",
        "is_removed": "is_removed",
    },
    "dim_card_details": {"card_provider": "card_provider", "datetime_expiry_date": "datetime_expiry_date"},
    "dim_users": {"country_code": "user_country", "join_date": "join_date"},
    "dim_date_times": {
        "complete_timestamp": "complete_timestamp",
        "year": "date_year",
        "month": "date_month",
        "time_period": "time_period",
    },
}
# Largest dimensions first: a dimension too big to broadcast is a shuffle join,
# and it should shuffle the fact while its rows are still narrow; small
# dimensions (broadcast joins) add their attributes afterwards without moving
# the fact. Sale-time records grow with the fact, users and cards at about a
# twentieth of it, products at a two-hundredth; stores are a fixed few hundred.
JOIN_ORDER = ["dim_date_times", "dim_users", "dim_card_details", "dim_products", "dim_store_details"]

# A dimension's key and reporting attributes take up to about 200 bytes a row in an executor's memory.
BROADCAST_ROWS = 1_000_000
UUID_KEYS = ("date_uuid", "user_uuid")

REJECT_COLUMNS = ["table_name", "column_name", "rule", "value", "rows"]
# Tables written into every snapshot folder.
WRITTEN_TABLES = [
    *STAR_TABLES, "sales_checked", "rejects", "key_report", "table_report", "key_counts", "load_rejects",
    "load_report",
]
# Tables readers open: the written ones, with the checked fact offered as
# ``sales_lines`` (its kept partition only).
SNAPSHOT_TABLES = [*STAR_TABLES, "sales_lines", "rejects", "key_report", "table_report", "key_counts", "load_rejects", "load_report"]
KEYS_OK = "keys_ok"


def _keys_hold() -> Column:
    """Rows of the kept partition (partition values read back as text)."""
    return F.col(KEYS_OK).cast("string") == F.lit("true")


def _fk_column(dim: str) -> str:
    return next(col for col, d in FOREIGN_KEYS if d == dim)


def key_marker(col: str) -> str:
    return f"_has_{col}"


def broadcast_if_small(right: DataFrame) -> DataFrame:
    """Ask for a broadcast of up to ``BROADCAST_ROWS``, unless the session has broadcasts turned off."""
    limit = right.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return F.broadcast(right) if not limit.startswith("-") and right.count() <= BROADCAST_ROWS else right


def check_fact(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Left-join conformed order rows to every dimension on its key.

    Adds the dimensions' reporting attributes, a presence marker per foreign
    key, ``line_pence`` and, for rows that break a key, ``reject_column`` and
    ``reject_rule`` (``null_key`` or ``orphan``) naming the first broken key.
    """
    checked = orders.withColumns({col: codes.uuid_bytes(F.col(col)) for col in UUID_KEYS})
    for dim in JOIN_ORDER:
        col = _fk_column(dim)
        attrs = SALES_ATTRIBUTES[dim]
        key = codes.uuid_bytes(F.col(col)).alias(col) if col in UUID_KEYS else F.col(col)
        right = dims[dim].select(key, *[F.col(src).alias(dst) for src, dst in attrs.items()], F.lit(True).alias(key_marker(col)))
        checked = checked.join(broadcast_if_small(right), on=col, how="left")
    checked = checked.withColumns({col: codes.uuid_text(F.col(col)) for col in UUID_KEYS})
    rule = None
    column = None
    for col, _ in FOREIGN_KEYS:
        is_null = F.col(col).isNull()
        is_orphan = F.col(key_marker(col)).isNull()
        rule = (F.when(is_null, "null_key").when(is_orphan, "orphan")) if rule is None else rule.when(is_null, "null_key").when(is_orphan, "orphan")
        column = F.when(is_null | is_orphan, F.lit(col)) if column is None else column.when(is_null | is_orphan, F.lit(col))
    return checked.withColumns(
        {
            "line_pence": codes.line_pence(F.col("product_quantity"), F.col("product_price")),
            "reject_rule": rule,
            "reject_column": column,
        }
    )


SALES_LINE_COLUMNS = [
    *FACT_COLUMNS,
    "line_pence",
    *[dst for dim in JOIN_ORDER for dst in SALES_ATTRIBUTES[dim].values()],
]


@dataclass
class Warehouse:
    """A published warehouse rooted at ``root``."""

    spark: SparkSession
    root: str
    quarantine: bool = True
    session_version: str | None = None
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)
    _opened: dict[tuple[str, str], DataFrame] = field(default_factory=dict, repr=False)

    @property
    def pointer_dir(self) -> str:
        return f"{self.root}/published"

    def snapshot_dir(self, version: str) -> str:
        return f"{self.root}/snapshots/{version}"

    def current_version(self) -> str | None:
        names = [n for n in list_names(self.spark, self.pointer_dir) if n.endswith(".version")]
        if not names:
            return None
        return read_marker(self.spark, f"{self.pointer_dir}/{names[-1]}").strip()

    def table(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.current_version()
        if version is None:
            raise LookupError(f"no snapshot is published under {self.root}")
        key = (version, name)
        if key not in self._opened:
            if name == "sales_lines":
                checked = self.spark.read.parquet(f"{self.snapshot_dir(version)}/sales_checked")
                self._opened[key] = checked.filter(_keys_hold()).select(*SALES_LINE_COLUMNS)
            else:
                self._opened[key] = self.spark.read.parquet(f"{self.snapshot_dir(version)}/{name}")
        return self._opened[key]

    def checked_lines(self, version: str) -> DataFrame:
        """All order lines of a snapshot, those that break a key included."""
        return self.spark.read.parquet(f"{self.snapshot_dir(version)}/sales_checked")

    def tables(self, version: str | None = None) -> Mapping[str, DataFrame]:
        """The snapshot's tables by name, each opened on first use (a
        snapshot never changes, so an opened table is reused)."""
        version = version or self.current_version()
        if version is None:
            raise LookupError(f"no snapshot is published under {self.root}")
        return SnapshotTables(self, version)

    def register_views(self, prefix: str = "", version: str | None = None) -> list[str]:
        """Expose the (current) snapshot's tables to SQL as temporary views
        named ``prefix`` + table name; returns the view names."""
        tables = self.tables(version)
        names = []
        for name in SNAPSHOT_TABLES:
            tables[name].createOrReplaceTempView(f"{prefix}{name}")
            names.append(f"{prefix}{name}")
        return names

    def _begin(self, inputs: str) -> str:
        """The version of a stopped build of the same inputs by the same code, or a new one."""
        marker = f"{self.root}/begun/{hashlib.sha256(f'{inputs} {_code_digest()}'.encode()).hexdigest()}"
        if path_exists(self.spark, marker):
            version = read_marker(self.spark, marker).strip()
            if version and not any(name.endswith(f"-{version}.version") for name in list_names(self.spark, self.pointer_dir)):
                return version
        version = new_version()
        write_marker(self.spark, marker, version)
        return version

    def publish(self, sources: dict[str, DataFrame], version: str | None = None, inputs: str | None = None) -> str:
        """Clean, conform, key and write a whole snapshot, then switch readers
        to it. Returns the published version.

        ``inputs`` names what the sources hold (see ``storage.fingerprint``). If
        a build of the same inputs was stopped, also in another application, this one
        goes on with it and writes only the tables that are missing. Two builds of the
        same inputs must therefore not run at the same time.
        """
        version = version or (self._begin(inputs) if inputs else new_version())
        build_snapshot(self.spark, sources, self.snapshot_dir(version), quarantine=self.quarantine)
        pointer = f"{self.pointer_dir}/{_dt.datetime.now(_dt.UTC).strftime('%Y%m%d%H%M%S%f')}-{version}.version"
        write_marker(self.spark, pointer, version)
        return version


@cache
def _code_digest() -> str:
    """Changes with the code that decides what a snapshot holds."""
    modules = (loads, star, codes, dates, measures, rows, text, sys.modules[__name__])
    return hashlib.sha256("".join(inspect.getsource(m) for m in modules).encode()).hexdigest()


class SnapshotTables(Mapping):
    """Read-only mapping of a snapshot's table names to DataFrames."""

    def __init__(self, warehouse: Warehouse, version: str):
        self._warehouse = warehouse
        self.version = version

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SNAPSHOT_TABLES:
            raise KeyError(name)
        return self._warehouse.table(name, self.version)

    def __iter__(self):
        return iter(SNAPSHOT_TABLES)

    def __len__(self) -> int:
        return len(SNAPSHOT_TABLES)


def new_version(after: str | None = None) -> str:
    """A version name that sorts after every earlier one (and after
    ``after``): a microsecond timestamp, then a random suffix."""
    stamp = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S%f")
    if after is not None and stamp <= after[: len(stamp)]:
        stamp = after[: len(stamp)]
        stamp = stamp[:-1] + str(int(stamp[-1]) + 1) if stamp[-1] != "9" else stamp + "0"
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class KeyViolation(RuntimeError):
    """Raised before publishing when keys repeat or orders are orphans and
    quarantine was not chosen."""


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet unless an earlier run already committed it,
    then read it back (cutting the lineage)."""
    spark = df.sparkSession
    if not is_complete_table(spark, path):
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by is not None:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
    if partition_by is not None and not any(name.startswith(f"{partition_by}=") for name in list_names(spark, path)):
        # Without rows there are no partitions, so one empty file has to carry the columns.
        df.limit(0).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


ROW_RULES = ("null_key", "duplicate_key", "orphan")


def _reject_rows(df: DataFrame, table: str, column: str, rule: str) -> DataFrame:
    """Rejected whole rows as (table, column, rule, row JSON, count)."""
    return (
        df.groupBy(rows_as_json(df).alias("value"))
        .agg(F.count("*").alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), "value", "rows")
    )


def _build_dimension(dim: str, cleaned: Cleaned, out: str, work: str) -> DataFrame:
    """Conform, key and write one dimension and its rejects; returns the
    written dimension.

    The cleaning job's checked frame (kept and rejected rows together) is
    conformed and written once; the kept rows, the load's rejected rows and
    the rule rejects are all filters of that one table.
    """
    key = DIMENSIONS[dim][1]
    staged = _write(conform_recording(cleaned.checked, dim), f"{work}/staged_{dim}")
    kept = cleaned.over(staged.drop(REJECTED_CELLS)).kept
    repeated = _write(repeated_hashes(kept, key), f"{work}/repeated_{dim}")
    by_key = _write(key_dimension(kept, key, repeated).by_key, f"{work}/by_key_{dim}")
    keyed = KeyedDimension(staged=kept, key=key, repeated=repeated, by_key=by_key)
    written = _write(keyed.kept, f"{out}/{dim}")
    parts = [
        _reject_rows(keyed.null_key_rows(), dim, key, "null_key"),
        _reject_rows(keyed.conflicting_rows(keyed.conflicting_keys), dim, key, "duplicate_key"),
        cell_rejects(staged.filter(F.col(REJECT_COLUMN).isNull()), dim).withColumnRenamed("cells", "rows"),
    ]
    _write(_union(parts).select(*REJECT_COLUMNS), f"{work}/rejects_{dim}")
    return written


def _parallel(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent Spark jobs from concurrent threads; Spark schedules
    their tasks side by side on the cluster's free cores."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def build_snapshot(spark: SparkSession, sources: dict[str, DataFrame], out: str, quarantine: bool = True) -> None:
    """Write the six star tables, ``sales_checked`` (every order row joined to
    its dimensions' reporting attributes, partitioned by ``keys_ok``; its
    kept partition is read as ``sales_lines``), ``rejects`` (cells nulled by a rule and
    rows dropped for a key), ``load_rejects`` (rows each cleaning job
    rejected, with the step), and the ``key_report``, ``key_counts``,
    ``table_report`` and ``load_report`` summaries under ``out``.

    Intermediate tables go to ``out/_work``: each is written once and read
    back, which cuts lineage (a lost executor recomputes from the last
    written table, not from the sources) and lets later steps scan instead
    of recompute.
    """
    work = f"{out}/_work"
    cleaned = clean_all({name: spread(df) for name, df in sources.items()})
    staging = {STAGING_NAMES[src]: c.kept for src, c in cleaned.items()}

    by_stage = {STAGING_NAMES[src]: c for src, c in cleaned.items()}
    dims = _parallel(
        {
            dim: (lambda dim=dim, stage=stage: _build_dimension(dim, by_stage[stage], out, work))
            for dim, (stage, _key) in DIMENSIONS.items()
        }
    )
    load_rejects = _union(
        [
            by_stage[stage].over(spark.read.parquet(f"{work}/staged_{dim}")).rejects
            for dim, (stage, _key) in DIMENSIONS.items()
        ]
        + [by_stage["orders"].rejects]
    )

    orders = conform_recording(staging["orders"], FACT)
    # The checked fact is written once, split by whether its keys hold: the
    # kept partition is what readers see as ``sales_lines``, the other one
    # feeds the rejects; no second copy of the fact is written.
    checked = _write(
        check_fact(orders, dims).withColumn(KEYS_OK, F.col("reject_rule").isNull()),
        f"{out}/sales_checked",
        partition_by=KEYS_OK,
    )
    bad_orders = checked.filter(~_keys_hold())
    if not quarantine:
        conflicts = _union(
            [spark.read.parquet(f"{work}/by_key_{d}").filter(F.col("_rows") > 1).select(F.lit(d).alias("t")) for d in DIMENSIONS]
        ).limit(1).count()
        orphans = bad_orders.filter(F.col("reject_rule") == "orphan").limit(1).count()
        if conflicts or orphans:
            raise KeyViolation("keys repeat in a dimension or orders point to missing keys; nothing was published")
    ok = checked.filter(_keys_hold())
    order_cols = ["index", *FACT_COLUMNS]

    def order_rejects() -> DataFrame:
        broken = bad_orders.groupBy(
            F.col("reject_column").alias("column_name"),
            F.col("reject_rule").alias("rule"),
            F.to_json(F.struct(*order_cols)).alias("value"),
        ).agg(F.count("*").alias("rows")).select(F.lit(FACT).alias("table_name"), "column_name", "rule", "value", "rows")
        cells = cell_rejects(checked, FACT).withColumnRenamed("cells", "rows")
        return _write(broken.unionByName(cells).select(*REJECT_COLUMNS), f"{work}/rejects_{FACT}")

    _parallel(
        {
            FACT: lambda: _write(ok.select(*FACT_COLUMNS), f"{out}/{FACT}"),
            "rejects": order_rejects,
            "load_rejects": lambda: _write(load_rejects, f"{out}/load_rejects"),
        }
    )
    rejects = _write(
        _union([spark.read.parquet(f"{work}/rejects_{t}") for t in STAR_TABLES]), f"{out}/rejects"
    )
    repeated_keys = _union(
        [
            spark.read.parquet(f"{work}/by_key_{dim}")
            .filter(F.col("_copies") >= 2)
            .select(
                F.lit(dim).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                F.col("_copies").alias("row_count"),
                F.col("_rows").cast("long").alias("distinct_rows"),
            )
            for dim, (_stage, key) in DIMENSIONS.items()
        ]
    )
    _write(repeated_keys, f"{out}/key_counts")

    pk_rows = []
    for dim, (_stage, key) in DIMENSIONS.items():
        by_key = spark.read.parquet(f"{work}/by_key_{dim}")
        flags = by_key.filter(F.col("_rows") > 1).select(F.lit(1).alias("dup"), F.lit(0).alias("nul")).unionByName(
            rejects.filter((F.col("table_name") == dim) & (F.col("rule") == "null_key")).select(
                F.lit(0).alias("dup"), F.col("rows").alias("nul")
            )
        )
        pk_rows.append(
            flags.agg(
                F.coalesce(F.sum("nul"), F.lit(0)).cast("long").alias("null_rows"),
                F.coalesce(F.sum("dup"), F.lit(0)).cast("long").alias("duplicate_keys"),
            ).select(
                F.lit(dim).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.lit("primary").alias("kind"),
                F.lit(None).cast("string").alias("referenced_table"),
                "null_rows",
                "duplicate_keys",
                F.lit(0).cast("long").alias("orphan_rows"),
            )
        )
    fk_aggs = []
    for col, _dim in FOREIGN_KEYS:
        fk_aggs += [
            F.count_if(F.col(col).isNull()).alias(f"{col}__null"),
            F.count_if(F.col(col).isNotNull() & F.col(key_marker(col)).isNull()).alias(f"{col}__orphan"),
        ]
    fk_counts = checked.agg(*fk_aggs)
    fk_rows = [
        fk_counts.select(
            F.lit(FACT).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.lit("foreign").alias("kind"),
            F.lit(dim).alias("referenced_table"),
            F.col(f"{col}__null").alias("null_rows"),
            F.lit(0).cast("long").alias("duplicate_keys"),
            F.col(f"{col}__orphan").alias("orphan_rows"),
        )
        for col, dim in FOREIGN_KEYS
    ]
    counts = [
        spark.read.parquet(f"{out}/{t}").agg(F.count("*").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in STAR_TABLES
    ]
    row_rejects = (
        rejects.filter(F.col("rule").isin(*ROW_RULES)).groupBy("table_name").agg(F.sum("rows").alias("rejected_rows"))
    )
    report = _union(counts).join(row_rejects, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows")
    )
    _parallel(
        {
            "key_report": lambda: _write(_union(pk_rows + fk_rows).coalesce(1), f"{out}/key_report"),
            "table_report": lambda: _write(report.coalesce(1), f"{out}/table_report"),
            "load_report": lambda: _write(
                load_report(sources, spark.read.parquet(f"{out}/load_rejects"), out).coalesce(1), f"{out}/load_report"
            ),
        }
    )


# Each load by source table, with the written table (inside a snapshot
# folder) holding its kept rows.
LOAD_NAMES = {
    "legacy_users": ("load_legacy_users", "_work/staged_dim_users"),
    "card_details": ("load_card_details", "_work/staged_dim_card_details"),
    "store_responses": ("load_store_details", "_work/staged_dim_store_details"),
    "product_catalog": ("load_products", "_work/staged_dim_products"),
    "orders_table": ("load_orders", "sales_checked"),
    "date_events": ("load_date_events", "_work/staged_dim_date_times"),
}


def load_report(sources: dict[str, DataFrame], load_rejects: DataFrame, out: str) -> DataFrame:
    """Per load: rows read, kept, rejected and removed as exact repeats.

    Rows read are the source's rows (for the store load, the store numbers
    with a successful reply); kept rows are counted in the written staging
    tables and rejected rows in the written rejects, so no cleaning is rerun.
    """
    spark = load_rejects.sparkSession
    rejected = load_rejects.groupBy("load_name").agg(F.count("*").alias("rejected_rows"))
    parts = []
    for source, (load, kept_table) in LOAD_NAMES.items():
        raw = sources[source]
        if source == "store_responses":
            read = raw.filter(F.col("http_status") == 200).agg(F.countDistinct("store_number").alias("n"))
        else:
            read = raw.agg(F.count("*").alias("n"))
        kept_rows = spark.read.parquet(f"{out}/{kept_table}")
        if REJECT_COLUMN in kept_rows.columns:
            kept_rows = kept_rows.filter(F.col(REJECT_COLUMN).isNull())
        kept = kept_rows.agg(F.count("*").alias("n"))
        parts.append(read.select(F.lit(load).alias("load_name"), F.lit("input").alias("k"), "n"))
        parts.append(kept.select(F.lit(load).alias("load_name"), F.lit("kept").alias("k"), "n"))
    counts = _union(parts).groupBy("load_name").agg(
        *[F.sum(F.when(F.col("k") == k, F.col("n"))).cast("long").alias(k) for k in ("input", "kept")]
    )
    joined = counts.join(rejected, "load_name", "left").withColumn(
        "rejected_rows", F.coalesce("rejected_rows", F.lit(0)).cast("long")
    )
    return joined.select(
        "load_name",
        F.col("input").alias("input_rows"),
        F.col("kept").alias("kept_rows"),
        "rejected_rows",
        F.greatest(F.col("input") - F.col("kept") - F.col("rejected_rows"), F.lit(0)).cast("long").alias("removed_repeats"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_SESSION_WAREHOUSES: dict[tuple[str, str], Warehouse] = {}
_SESSION_LOCK = threading.Lock()


def publish_from(warehouse: Warehouse, source_dir: str) -> str:
    """Publish a snapshot of the sources in ``source_dir``, going on with a stopped build of the same files if there is one."""
    inputs = fingerprint(warehouse.spark, [table_path(source_dir, name) for name in SOURCE_TABLES])
    warehouse.session_version = warehouse.publish(read_sources(warehouse.spark, source_dir), inputs=inputs)
    return warehouse.session_version


def session_warehouse(spark: SparkSession, source_dir: str, build: bool = True) -> Warehouse:
    """The warehouse published from the sources in ``source_dir`` during this
    Spark application, built on first use.

    It lives in the shared checkpoint folder under the source folder's digest.
    Every report of a session reads one consistent snapshot, and a new
    application never reads an old one, but goes on with a build that another one left unfinished.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    with _SESSION_LOCK:
        warehouse = _SESSION_WAREHOUSES.get(key)
        if warehouse is None:
            digest = hashlib.sha1(key[1].encode("utf-8")).hexdigest()[:16]
            warehouse = _SESSION_WAREHOUSES[key] = Warehouse(spark, f"{shared_work_dir(spark)}/tillstar-warehouses/{digest}")
    with warehouse._lock:
        if build and warehouse.session_version is None:
            publish_from(warehouse, source_dir)
    return warehouse
