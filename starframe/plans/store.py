"""Versioned product tables and the manifest of the files they cover.

A product version is written to a folder of its own,
``<root>/<product>/v=<n>/<attempt>``, and becomes current only when its
number and folder are appended to ``<root>/<product>/_commits``. The
manifest of processed files is itself a product (``_manifest``) and is
committed after the data it describes, so a job that dies half way leaves
the previous version current and its files marked as unprocessed. Nothing is
ever overwritten or deleted: a retried write goes to a new attempt folder,
and old versions stay readable.

A change of a few keys (snapshots) is committed as a delta that holds only
their rows; reading merges the deltas, and now and then they are merged into
a new whole version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("sim", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("mtime", T.TimestampType()),
        T.StructField("options", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors share.

    It is the session's ``spark.checkpoint.dir``, or a folder in the
    warehouse when that setting is unset.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def stored_copy(df: DataFrame) -> DataFrame:
    """``df`` as written once to the shared folder: what reads it need not compute it, and joins know how large it is."""
    path = scratch_root(df.sparkSession, "rows")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointer(spark: SparkSession):
    """``df -> df.checkpoint()`` with the shared folder configured; cuts lineage reliably."""
    shared_dir(spark)
    return lambda df: df.checkpoint(eager=True)


#: The commit log of a product. A delta holds the rows of some keys, a whole version all rows.
COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("delta", T.BooleanType()),
        T.StructField("schema", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

#: Deltas that may follow a whole version before all of them are merged into a new one.
MAX_DELTAS = 16


@dataclass(frozen=True)
class Part:
    """One committed folder of a product."""

    version: int
    path: str
    delta: bool
    schema: str


class ProductStore:
    """Versioned Parquet products under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # What this store object has read or committed; it is the only writer.
        self._known: dict[str, list[Part]] = {}

    def _commits(self, product: str) -> str:
        return f"{self.root}/{product}/_commits"

    def _parts(self, product: str) -> list[Part]:
        """The last whole version of ``product`` and the deltas since; there are at most MAX_DELTAS of them."""
        if product not in self._known:
            try:
                log = self.spark.read.schema(COMMITS_SCHEMA).parquet(self._commits(product))
                whole = log.filter("not delta").agg(F.max("version").alias("_whole"))
                rows = log.join(whole, F.col("version") >= F.col("_whole")).orderBy("version", "committed_at").collect()
            except AnalysisException:
                return []
            latest = {r.version: Part(r.version, r.path, r.delta, r.schema) for r in rows}
            self._known[product] = list(latest.values())
        return self._known[product]

    def version(self, product: str) -> int | None:
        """The current version of ``product``, or None when it was never committed."""
        parts = self._parts(product)
        return parts[-1].version if parts else None

    def _rows(self, part: Part) -> DataFrame:
        # With the schema declared, a folder without any row can be read too.
        reader = self.spark.read.schema(T.StructType.fromJson(json.loads(part.schema)))
        return reader.parquet(f"{part.path}/rows" if part.delta else part.path)

    def read(self, product: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The current rows: of each key those of the last commit that replaced it."""
        parts = self._parts(product)
        if not parts:
            return None if schema is None else self.spark.createDataFrame([], schema)
        if len(parts) == 1:
            return self._rows(parts[0])
        numbered = [self._rows(p).withColumn("_version", F.lit(p.version)) for p in parts]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), numbered)
        keys = [self.spark.read.parquet(f"{p.path}/keys").withColumn("_version", F.lit(p.version)) for p in parts if p.delta]
        key = [c for c in keys[0].columns if c != "_version"]
        last = reduce(DataFrame.unionByName, keys).groupBy(*key).agg(F.max("_version").alias("_last"))
        current = rows.join(last, key, "left").filter("_last is null or _last <= _version")
        return current.select(*[c for c in rows.columns if c != "_version"])

    def write(self, product: str, df: DataFrame, version: int | None = None, partition_by: Sequence[str] = ()) -> Part:
        """Write a new whole version (not yet current) to a fresh folder."""
        part = self._next(product, df, version, delta=False)
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(part.path)
        return part

    def _next(self, product: str, df: DataFrame, version: int | None, delta: bool) -> Part:
        if version is None:
            version = (self.version(product) or 0) + 1
        return Part(int(version), f"{self.root}/{product}/v={version}/{uuid.uuid4().hex[:12]}", delta, df.schema.json())

    def commit(self, product: str, part: Part) -> None:
        """Make a written part current by appending it to the commit log."""
        before = self._parts(product) if part.delta else []
        entry = self.spark.createDataFrame(
            [(part.version, part.path, part.delta, part.schema, datetime.now(timezone.utc))], COMMITS_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self._commits(product))
        self._known[product] = [*before, part]

    def replace(self, product: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write and commit a new whole version; return it as stored."""
        part = self.write(product, df, partition_by=partition_by)
        self.commit(product, part)
        return self._rows(part)

    def upsert(
        self, product: str, df: DataFrame, keys: DataFrame, order: Sequence[str] = (), partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> DataFrame:
        """Replace all rows of ``keys`` by ``df``, which may hold none for some of them; return ``df`` as stored.

        Only ``df`` and ``keys`` are written. Every product keeps to one set
        of key columns. After MAX_DELTAS deltas all rows are merged into one
        folder, in ``order``, under the same version number.
        """
        part = self._next(product, df, version, delta=bool(self._parts(product)))
        if not part.delta:
            df.write.mode("errorifexists").partitionBy(*partition_by).parquet(part.path)
            self.commit(product, part)
            return self._rows(part)
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{part.path}/rows")
        keys.distinct().write.mode("errorifexists").parquet(f"{part.path}/keys")
        self.commit(product, part)
        if len(self._parts(product)) > MAX_DELTAS:
            merged = self.read(product)
            merged = merged.orderBy(*order) if order else merged
            self.commit(product, self.write(product, merged, part.version, partition_by))
        return self._rows(part)

    # --- manifest ----------------------------------------------------------

    def manifest(self) -> DataFrame:
        return self.read(MANIFEST, MANIFEST_SCHEMA)

    def record_files(self, product: str, files: DataFrame, options: str | None = None) -> None:
        """Upsert ``(sim, path, mtime)`` rows processed for ``product`` into the manifest.

        Without ``options`` the product's latest recorded ones stay.
        """
        if options is None:
            recorded = self.manifest().filter(F.col("product") == product)
            options = recorded.agg(F.max_by("options", "processed_at")).first()[0] or ""
        new = files.select(
            F.lit(product).alias("product"),
            "sim",
            "path",
            "mtime",
            F.lit(options).alias("options"),
            F.current_timestamp().alias("processed_at"),
        )
        old = self.manifest().join(new.select("product", "path"), ["product", "path"], "left_anti")
        self.replace(MANIFEST, old.unionByName(new))


