"""Spark operators on the H3 grid.

The grid arithmetic runs in NumPy on Arrow batches on the executors
(``pandas_udf`` / ``mapInArrow``); everything around it - grouping, joins,
sums - stays in Spark's JVM operators.  Cell ids travel as ``long`` through
joins and aggregations and become 15-digit hexadecimal text only in
published columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

# Ring distance per grid step in kilometres used to turn a radius into k.
KM_PER_RING = 5.2


def cell_hex(cell: Column) -> Column:
    """15-digit lower-case hexadecimal text of a cell id (null for null/-1)."""
    return F.when(cell >= 0, F.lpad(F.lower(F.hex(cell)), 15, "0"))


def hex_cell(text: Column) -> Column:
    """Cell id from its hexadecimal text."""
    return F.conv(text, 16, 10).cast("long")


def _as_float(s: pd.Series) -> np.ndarray:
    return pd.to_numeric(s, errors="coerce").to_numpy(dtype=np.float64, na_value=np.nan)


def _cells_res7_res5_impl(lat: pd.Series, lng: pd.Series) -> pd.DataFrame:
    from ..functions import hexgrid
    la, lo = _as_float(lat), _as_float(lng)
    c7 = hexgrid.latlng_to_cell(la, lo, 7)
    c5 = hexgrid.latlng_to_cell(la, lo, 5)
    return pd.DataFrame({"r7": pd.array(np.where(c7 < 0, None, c7), dtype="Int64"),
                         "r5": pd.array(np.where(c5 < 0, None, c5), dtype="Int64")})


def _cell_res7_impl(lat: pd.Series, lng: pd.Series) -> pd.Series:
    from ..functions import hexgrid
    c7 = hexgrid.latlng_to_cell(_as_float(lat), _as_float(lng), 7)
    return pd.Series(pd.array(np.where(c7 < 0, None, c7), dtype="Int64"))


# The grid UDFs are deterministic, so filters on other columns are pushed
# below them.  Filters that would test a UDF result test the equivalent
# position condition instead (a cell is null exactly when the position is
# invalid), so no filter re-evaluates the UDF.
_cells_res7_res5 = F.pandas_udf(_cells_res7_res5_impl, StructType([StructField("r7", LongType()),
                                                                   StructField("r5", LongType())]))
_cell_res7 = F.pandas_udf(_cell_res7_impl, LongType())


def valid_position(lat: Column, lng: Column) -> Column:
    """The condition under which a point has a grid cell."""
    return lat.isNotNull() & lng.isNotNull() & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0) \
        & ~F.isnan(lat) & ~F.isnan(lng)


def cell_res7(lat: Column, lng: Column) -> Column:
    """Resolution-7 cell id (long) of a point in degrees; null if invalid."""
    return _cell_res7(lat, lng)


def index_points(df: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Adds ``h3_index_res7`` and ``h3_index_res5``: the cells containing the
    point at each resolution, each computed from the point (resolution 5 is
    not derived from 7); null when the position is null or out of range."""
    cells = _cells_res7_res5(F.col(lat), F.col(lng))
    return (df.withColumn("_cells", cells)
              .withColumn("h3_index_res7", cell_hex(F.col("_cells.r7")))
              .withColumn("h3_index_res5", cell_hex(F.col("_cells.r5")))
              .drop("_cells"))


def population_cells(pixels: DataFrame) -> DataFrame:
    """Population per (resolution-7 cell, year): pixels summed, nulls ignored.
    Pixels with an invalid position have no cell and are left out."""
    located = pixels.where(valid_position(F.col("latitude"), F.col("longitude")))
    cells = located.select(cell_res7(F.col("latitude"), F.col("longitude")).alias("cell"), "year", "population")
    return cells.groupBy("cell", "year").agg(F.sum("population").alias("population"))


def cell_text(name: Column) -> Column:
    """A cell id as 15 lower-case hexadecimal digits, from 15 hexadecimal or 18
    decimal digits; null for any other text."""
    decimal = F.lpad(F.lower(F.hex(name.try_cast("long"))), 15, "0")
    return F.when(name.rlike(r"\A[0-9a-fA-F]{15}\z"), F.lower(name)).when(name.rlike(r"\A[0-9]{18}\z"), decimal)


def keyed_population(table: DataFrame) -> DataFrame:
    """Population that arrives keyed by cell: the same rows with their cell ids
    in one notation.  Ids that name no cell become null; no row is dropped."""
    return table.select(cell_text(F.col("h3_index_res7")).alias("h3_index_res7"), "population", "year")


def population_by_cell(cells: DataFrame, year: int | None = None) -> DataFrame:
    """Population per cell over all years (or one ``year``).  Takes the rows of
    :func:`population_cells` or of :func:`keyed_population`."""
    if "cell" not in cells.columns:
        cells = cells.where(F.col("h3_index_res7").isNotNull()).withColumn("cell", hex_cell(F.col("h3_index_res7")))
    if year is not None:
        cells = cells.where(F.col("year") == year)
    return cells.groupBy("cell").agg(F.sum("population").alias("population"))


def ring_count(radius_km: Column, km_per_ring: float = KM_PER_RING) -> Column:
    """k = ceil(radius / km_per_ring) as int; null radius gives null."""
    return F.ceil(radius_km / F.lit(km_per_ring)).cast("int")


_DISK_SCHEMA = StructType([StructField("center", LongType()), StructField("k", IntegerType()),
                           StructField("cell", LongType()), StructField("distance", IntegerType())])


COARSEST = 4


def parent_cell(cell, resolution: int):
    """The coarser cell that a cell belongs to: the resolution in its own four
    bits, and ones for all finer digits.  Takes columns and NumPy arrays."""
    finer = (1 << 3 * (15 - resolution)) - 1
    kept = ~(15 << 52) & ~finer
    if isinstance(cell, Column):
        return cell.bitwiseAND(F.lit(kept)).bitwiseOR(F.lit(resolution << 52 | finer))
    return cell & kept | (resolution << 52 | finer)


def _merge_whole(owner: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the cells of each owner by coarser ones where all seven parts of
    those are there."""
    owners, merged = [], []
    for resolution in range(6, COARSEST - 1, -1):
        parents = parent_cell(cells, resolution)
        order = np.lexsort((parents, owner))
        owner, cells, parents = owner[order], cells[order], parents[order]
        starts = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (parents[1:] != parents[:-1])][:len(cells)])
        sizes = np.diff(np.r_[starts, len(cells)])
        part = np.repeat(sizes < 7, sizes)
        owners.append(owner[part])
        merged.append(cells[part])
        whole = starts[sizes == 7]
        owner, cells = owner[whole], parents[whole]
    return np.concatenate([*owners, owner]), np.concatenate([*merged, cells])


def _merged_batches(batches):
    """Disks as whole coarse cells with a rim of fine ones."""
    for batch in _expand_batches(batches):
        center, k, cell = (batch.column(i).to_numpy() for i in range(3))
        # rows of a disk are next to each other
        owner = np.cumsum(np.r_[False, (center[1:] != center[:-1]) | (k[1:] != k[:-1])])
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        owner, cell = _merge_whole(owner, cell)
        yield pa.RecordBatch.from_arrays([pa.array(center[first][owner]), pa.array(k[first][owner]), pa.array(cell)],
                                         names=["center", "k", "cell"])


def _expand_batches(batches):
    from ..functions import hexgrid
    out_schema = pa.schema([("center", pa.int64()), ("k", pa.int32()), ("cell", pa.int64()),
                            ("distance", pa.int32())])
    for batch in batches:
        centers = batch.column("center").fill_null(-1).to_numpy(zero_copy_only=False)
        ks = batch.column("k").fill_null(-1).to_numpy(zero_copy_only=False)
        # a few hundred centres at a time: each expands to up to ~2,000 cells
        for lo in range(0, len(centers), 256):
            c = np.asarray(centers[lo:lo + 256], dtype=np.int64)
            k = np.asarray(ks[lo:lo + 256], dtype=np.int64)
            owner, cells, dist = hexgrid.grid_disk_cells(c, k, 7)
            if len(cells) == 0:
                continue
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[owner], pa.int64()), pa.array(k[owner].astype(np.int32), pa.int32()),
                 pa.array(cells, pa.int64()), pa.array(dist.astype(np.int32), pa.int32())],
                schema=out_schema)


def expand_disk_cells(centers: DataFrame) -> DataFrame:
    """Every cell within ``k`` steps of each (center, k) row, with its ring
    distance.  Input columns: center (long cell id), k (int); rows with a
    null centre or k, or k < 0, give no cells."""
    return _dealt(centers).mapInArrow(_expand_batches, _DISK_SCHEMA)


def _dealt(centers: DataFrame) -> DataFrame:
    """A few bytes per row grow into thousands of cells, so the rows are dealt
    out by number: adaptive execution would merge them into one task."""
    todo = centers.where(F.col("k").isNotNull() & (F.col("k") >= 0))
    tasks = int(centers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return todo.select("center", "k").repartition(tasks, F.xxhash64("center", "k"))


def merged_disk_cells(centers: DataFrame) -> DataFrame:
    """The area of :func:`expand_disk_cells` in as few cells as possible: whole
    cells of resolutions 4 to 6 inside, and cells of resolution 7 along the
    rim.  Columns: center, k, cell.  A disk of many rings has rows in
    proportion to its rim instead of its area."""
    return _dealt(centers).mapInArrow(_merged_batches, "center long, k int, cell long")


def population_by_level(by_cell: DataFrame) -> DataFrame:
    """Population per cell, for the cells given and for those of resolutions 4
    to 6 that hold them.  Rows of other than resolution 7 are left out."""
    fine = F.shiftright("cell", 52).bitwiseAND(F.lit(15)) == 7
    cells = F.array("cell", *[parent_cell(F.col("cell"), r) for r in range(COARSEST, 7)])
    return by_cell.where(fine).select(F.explode(cells).alias("cell"), "population").groupBy("cell").agg(
        F.sum("population").alias("population"))


def expand_disk(severe: DataFrame, km_per_ring: float = KM_PER_RING) -> DataFrame:
    """One row per (event row, disk cell): hazard_id, k, the cell as hex and
    its grid distance from the centre.

    Events that share a centre cell and ring count (aftershock sequences,
    repeated fires) share one expansion: only the distinct (centre, k) pairs
    go through the grid code, and the cells are joined back to the events."""
    located = severe.where(valid_position(F.col("latitude"), F.col("longitude")))
    ev = located.select("hazard_id", hex_cell(F.col("h3_index_res7")).alias("center"),
                        ring_count(F.col("affected_radius_km"), km_per_ring).alias("k"))
    distinct_centers = ev.where(F.col("k") >= 0).select("center", "k").distinct()
    disks = expand_disk_cells(distinct_centers)
    return (ev.join(disks, ["center", "k"], "inner")
              .select("hazard_id", "k", cell_hex(F.col("cell")).alias("h3_index_res7"), "distance"))
