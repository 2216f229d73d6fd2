"""Explicit schemas for the raw simulation tables and a lazy loader.

Snapshot files arrive decoded into one row per dataset entry, with their
provenance (``source_path``, ``file_time``, ``step``, ``row_index``); text logs
arrive one row per line (``path``, ``line_no``). Reading with a declared schema
keeps Parquet column pruning and predicate pushdown, and avoids schema
inference over many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

D = T.DoubleType()
L = T.LongType()
N = T.IntegerType()
S = T.StringType()
TS = T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_PROV = (("sim", S), ("source_path", S), ("file_time", D), ("step", N))

SCHEMAS: dict[str, T.StructType] = {
    "snap_files": _schema(
        ("path", S), ("sim", S), ("mtime", TS), ("size_bytes", L), ("listed_at", TS)
    ),
    "snap_scalars": _schema(
        *_PROV,
        ("ttot", D), ("t_over_tcr0", D), ("rbar", D), ("vstar", D), ("zmbar", D), ("tscale", D),
        ("rdens1", D), ("rdens2", D), ("rdens3", D), ("rc", D),
        ("rg1", D), ("rg2", D), ("rg3", D), ("vg1", D), ("vg2", D), ("vg3", D),
        ("n", D), ("n_single", D), ("n_binary", D), ("n_merger", D),
    ),
    "snap_singles": _schema(
        *_PROV,
        ("row_index", L), ("ttot", D), ("name", L), ("kw", N),
        ("x1", D), ("x2", D), ("x3", D), ("v1", D), ("v2", D), ("v3", D),
        ("mass", D), ("star_radius", D), ("lum", D), ("teff", D),
        ("star_core_radius", D), ("star_core_mass", D),
    ),
    "snap_binaries": _schema(
        *_PROV,
        ("row_index", L), ("ttot", D), ("name1", L), ("name2", L), ("cm_name", L),
        ("kw1", N), ("kw2", N), ("cm_kw", N), ("m1", D), ("m2", D),
        ("radius1", D), ("radius2", D), ("teff1", D), ("teff2", D),
        ("cm_x1", D), ("cm_x2", D), ("cm_x3", D), ("cm_v1", D), ("cm_v2", D), ("cm_v3", D),
        ("rel_x1", D), ("rel_x2", D), ("rel_x3", D), ("rel_v1", D), ("rel_v2", D), ("rel_v3", D),
        ("a_au", D), ("ecc", D), ("period_d", D),
    ),
    "snap_triples": _schema(
        *_PROV,
        ("row_index", L), ("ttot", D), ("nam1", L), ("nam2", L), ("nam3", L),
        ("kw1", N), ("kw2", N), ("kw3", N), ("m1", D), ("m2", D), ("m3", D),
        ("a0_au", D), ("ecc0", D), ("a1_au", D), ("ecc1", D),
        ("cm_x1", D), ("cm_x2", D), ("cm_x3", D),
    ),
    "snap_containers": _schema(
        ("sim", S), ("source_path", S), ("step_group", S), ("dataset", S), ("values", T.ArrayType(D))
    ),
    "log_lines": _schema(("sim", S), ("path", S), ("line_no", L), ("line", S)),
    "scan_manifest": _schema(
        ("product", S), ("sim", S), ("path", S), ("mtime", TS), ("options", S), ("processed_at", TS)
    ),
    "gw_catalog": _schema(
        ("event", S),
        ("mass_1_source", D), ("mass_1_source_lower", D), ("mass_1_source_upper", D),
        ("mass_2_source", D), ("mass_2_source_lower", D), ("mass_2_source_upper", D),
        ("redshift", D), ("network_snr", D),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazily opened raw tables of one archive root.

    ``Tables(spark, root).singles`` reads ``<root>/snap_singles.parquet`` on
    first use. Frames may also be supplied directly, which is how streams,
    refreshed subsets and tests hand their own rows to the same operators.
    """

    _ALIASES = {
        "files": "snap_files",
        "scalars": "snap_scalars",
        "singles": "snap_singles",
        "binaries": "snap_binaries",
        "triples": "snap_triples",
        "containers": "snap_containers",
        "logs": "log_lines",
        "manifest": "scan_manifest",
        "gw": "gw_catalog",
    }

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        for key, df in frames.items():
            self._frames[self._ALIASES.get(key, key)] = df

    def get(self, name: str) -> DataFrame:
        name = self._ALIASES.get(name, name)
        if name not in self._frames:
            if self.root is None:
                self._frames[name] = empty_table(self.spark, name)
            else:
                self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy that replaces some tables, keeping the rest."""
        out = Tables(self.spark, self.root)
        out._frames = dict(self._frames)
        for key, df in frames.items():
            out._frames[self._ALIASES.get(key, key)] = df
        return out

    def __getattr__(self, item: str) -> DataFrame:
        if item.startswith("_") or item not in self._ALIASES:
            raise AttributeError(item)
        return self.get(item)
