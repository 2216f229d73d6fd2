"""Snapshot containers: the named arrays of each step become rows of the snapshot tables.

A step is read when it has a header with a time and its arrays fit together:
arrays over the same objects are equally long unless writing broke off. A
broken step is left out as a whole, so a later copy of the same snapshot can
take its place. Of a time that a file holds at several whole steps, the first
counts. Arrays without a column are ignored; a column without an array is
null.

Long arrays are cut into chunks before their values are set side by side, so
no task ever holds a whole snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starframe.sources.catalog import file_time_from_path
from starframe.sources.tables import SCHEMAS

HEADER = "000 Scalars"

#: Positions of the header values, from 1.
HEADER_POSITIONS = {
    "ttot": 1, "rbar": 3, "zmbar": 4, "n": 5, "rdens1": 7, "rdens2": 8, "rdens3": 9, "t_over_tcr0": 10,
    "tscale": 11, "vstar": 12, "rc": 13, "rg1": 21, "rg2": 22, "rg3": 23, "vg1": 24, "vg2": 25, "vg3": 26,
    "n_single": 68, "n_binary": 69, "n_merger": 70,
}

#: The array behind each column. "176 Bin cm Name" is a label; names are in 163.
ARRAYS = {
    "snap_singles": {
        "x1": "001 X1", "x2": "002 X2", "x3": "003 X3", "v1": "004 V1", "v2": "005 V2", "v3": "006 V3",
        "mass": "023 M", "star_radius": "026 R*", "lum": "027 L*", "teff": "028 Teff*",
        "star_core_radius": "029 RC*", "star_core_mass": "030 MC*", "kw": "031 KW", "name": "032 Name",
    },
    "snap_binaries": {
        "cm_x1": "101 Bin cm X1", "cm_x2": "102 Bin cm X2", "cm_x3": "103 Bin cm X3",
        "cm_v1": "104 Bin cm V1", "cm_v2": "105 Bin cm V2", "cm_v3": "106 Bin cm V3",
        "m1": "123 Bin M1*", "m2": "124 Bin M2*",
        "rel_x1": "125 Bin rel X1", "rel_x2": "126 Bin rel X2", "rel_x3": "127 Bin rel X3",
        "rel_v1": "128 Bin rel V1", "rel_v2": "129 Bin rel V2", "rel_v3": "130 Bin rel V3",
        "radius1": "144 Bin RS1*", "teff1": "146 Bin Teff1*", "radius2": "147 Bin RS2*", "teff2": "149 Bin Teff2*",
        "a_au": "154 Bin A[au]", "ecc": "155 Bin ECC", "period_d": "156 Bin P[d]",
        "kw1": "158 Bin KW1", "kw2": "159 Bin KW2", "cm_kw": "160 Bin cm KW",
        "name1": "161 Bin Name1", "name2": "162 Bin Name2", "cm_name": "163 Bin cm Name",
    },
    "snap_triples": {
        "cm_x1": "201 Mer XC1", "cm_x2": "202 Mer XC2", "cm_x3": "203 Mer XC3",
        "m1": "207 Mer M1", "m2": "208 Mer M2", "m3": "209 Mer M3",
        "a0_au": "238 Mer A0[au]", "ecc0": "239 Mer ECC0", "a1_au": "241 Mer A1[au]", "ecc1": "242 Mer ECC1",
        "kw1": "244 Mer KW1", "kw2": "245 Mer KW2", "kw3": "246 Mer KW3",
        "nam1": "248 Mer NAM1", "nam2": "249 Mer NAM2", "nam3": "250 Mer NAM3",
    },
}

#: Values of one array that a row of an intermediate table holds at most.
CHUNK = 4096

STEP = ["sim", "source_path", "step"]


def _arrays(containers: DataFrame) -> DataFrame:
    """The arrays of all groups that are steps, with the step's number."""
    number = F.regexp_extract("step_group", r"^Step#(\d+)$", 1)
    return containers.filter(number != "").select("sim", "source_path", number.cast("int").alias("step"), "dataset", "values")


def container_steps(containers: DataFrame) -> DataFrame:
    """Every step with its header values and ``state``.

    The state is 'read', 'no header', 'broken' (arrays of unequal length) or
    'repeated' (an earlier whole step of the file has the same time).
    """
    header = F.col("dataset") == HEADER
    # Only headers keep their values: of all other arrays the length will do.
    arrays = _arrays(containers).select(
        *STEP, F.when(header, F.col("values")).alias("_header"),
        F.when(~header, F.substring("dataset", 1, 1)).alias("_objects"), F.size("values").alias("_length"),
    )
    lengths = [F.when(F.col("_objects") == kind, F.col("_length")) for kind in "012"]
    unequal = F.lit(False)
    for length in lengths:
        unequal = unequal | F.coalesce(F.min(length) != F.max(length), F.lit(False))
    steps = arrays.groupBy(*STEP).agg(F.max("_header").alias("_header"), unequal.alias("_unequal"))
    steps = steps.select(*STEP, "_unequal", *[F.get("_header", F.lit(at - 1)).alias(c) for c, at in HEADER_POSITIONS.items()])
    timeless = F.col("ttot").isNull() | F.isnan("ttot")
    whole = ~timeless & ~F.col("_unequal")
    earlier = Window.partitionBy("sim", "source_path", "ttot").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    repeated = F.coalesce(F.max(whole).over(earlier), F.lit(False))
    state = F.when(timeless, "no header").when(F.col("_unequal"), "broken").when(repeated, "repeated").otherwise("read")
    return steps.withColumn("state", state).drop("_unequal")


def _typed(value: Column, kind: str) -> Column:
    return value if kind == "double" else F.when(~F.isnan(value), value.cast(kind))


def _rows(arrays: DataFrame, steps: DataFrame, table: str) -> DataFrame:
    """Rows of one table: value ``i`` of every array makes row ``i`` of the step."""
    columns = ARRAYS[table]
    numbers = F.sequence(F.lit(0), F.expr(f"(size(values) - 1) div {CHUNK}").cast("int"))
    chunks = arrays.filter(F.col("dataset").isin(*columns.values()) & (F.size("values") > 0)).withColumn("_chunk", F.explode(numbers))
    part = F.slice("values", F.col("_chunk") * CHUNK + 1, CHUNK)
    empty = F.array().cast("array<double>")
    beside = chunks.select(*STEP, "_chunk", "dataset", part.alias("_part")).groupBy(*STEP, "_chunk").agg(
        *[F.coalesce(F.max(F.when(F.col("dataset") == d, F.col("_part"))), empty).alias(c) for c, d in columns.items()]
    )
    rows = beside.select(*STEP, "_chunk", F.posexplode(F.arrays_zip(*columns)).alias("_at", "_row"))
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS[table]}
    return rows.join(steps.select(*STEP, "ttot"), STEP).select(
        *STEP, "ttot", file_time_from_path("source_path").alias("file_time"),
        (F.col("_chunk").cast("long") * CHUNK + F.col("_at")).alias("row_index"),
        *[_typed(F.col("_row")[c], types[c]).alias(c) for c in columns],
    ).select(*SCHEMAS[table].names)


def decode_containers(containers: DataFrame) -> dict[str, DataFrame]:
    """The four snapshot tables, in their usual columns, of all steps that can be read."""
    steps = container_steps(containers).filter("state = 'read'").drop("state")
    arrays = _arrays(containers)
    headers = steps.withColumn("file_time", file_time_from_path("source_path")).select(*SCHEMAS["snap_scalars"].names)
    return {"snap_scalars": headers} | {table: _rows(arrays, steps, table) for table in ARRAYS}
