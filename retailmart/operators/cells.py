"""Candidate pair generation from nested cells, with a pair count linear in the number of rows.

Every row has several *paths*: lists of cells from coarse to fine, in which similar rows tend to
share a long prefix. A query follows each path to the first cell with few enough targets and is
paired with all of them, so denser regions are searched at greater depth (Bawa et al., WWW 2005).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import lookup
from retailmart.workspace import materialize

# Approximate tile size for splitting oversized cells, as a multiple of the cell size.
_CELLS_PER_TILE = 8


def build_candidate_groups(paths: DataFrame, cell_size: int) -> DataFrame:
    """Return distinct, bounded-size groups that each pair all ``seekers`` with all ``targets``.

    ``paths`` has an ``item`` and its ``cells``, and every item is both a query and a target. A path
    that ends in an oversized cell is paired with that whole cell, split into tiles.
    """
    path_cells = paths.select(
        "item",
        F.col("cells")[0].alias("path"),
        F.posexplode("cells").alias("depth", "cell"),
    )
    load_factor = F.ceil(F.count("*") / cell_size).alias("load")
    is_oversized = F.col("load") > 1
    oversized_cells = materialize(
        path_cells.groupBy("cell").agg(load_factor).filter(is_oversized)
    )
    assignments = materialize(
        lookup(path_cells, oversized_cells, "cell", "left")
        .fillna({"load": 1})
        .groupBy("item", "path")
        .agg(F.min(F.struct("load", "depth", "cell")).alias("stop"))
        .select("item", "stop.cell", "stop.load")
    )
    # Cells are nested, so if one path stops at a small enough cell, so do all paths that reach it.
    small_groups = (
        _collect_tiles(assignments.filter(~is_oversized), "seekers")
        .drop("cell")
        .distinct()
    )
    oversized_assignments = assignments.filter(is_oversized)
    members = lookup(
        path_cells,
        materialize(oversized_assignments.select("cell", "load").distinct()),
        "cell",
    )
    tiled_groups = lookup(
        _collect_tiles(oversized_assignments, "seekers"),
        _collect_tiles(members, "targets"),
        "cell",
    ).drop("cell")
    return small_groups.withColumn("targets", F.col("seekers")).unionByName(
        tiled_groups.distinct()
    )


def _collect_tiles(members: DataFrame, output_col: str) -> DataFrame:
    """Return one row per tile, with its ``cell`` and its sorted items in ``output_col``."""
    tile = F.pmod(F.xxhash64("item"), F.ceil(F.col("load") / _CELLS_PER_TILE))
    items = F.sort_array(F.collect_list("item"))
    return (
        members.groupBy("cell", tile)
        .agg(items.alias(output_col))
        .select("cell", output_col)
    )
