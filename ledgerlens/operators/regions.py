"""Region dimension: boundary features keyed to state slugs, and the map's data match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grids that boxes are compared in, as powers of two of a cell's side: from a sixteenth of a degree to more
# than the Earth's size in metres. Boxes beyond these sizes take up more cells.
FINEST_GRID, COARSEST_GRID = -4, 26


def lookup_region_key(features: DataFrame, region_names: DataFrame) -> DataFrame:
    """Attach to every feature the state slug of its display name (exact match), else NULL.

    The name table grows with the number of states, so no broadcast is
    forced; adaptive execution broadcasts it when its measured size is small.
    """
    names = region_names.select("display_name", "state_key")
    return features.join(names, "display_name", "left").select("path", "feature_index", "display_name", "state_key")


def attach_region_metrics(totals: DataFrame, keyed_features: DataFrame) -> DataFrame:
    """Pair each keyed feature with the state totals whose (lower-case) state equals its key.

    Unmatched features and states are dropped, as a map draws only matched regions.
    """
    feats = keyed_features.where(F.col("state_key").isNotNull())
    joined = feats.join(totals, feats["state_key"] == totals["state"], "inner")
    return joined.select("path", "feature_index", "display_name", "state", "total_transactions", "total_amount")


def unmapped_regions(states: DataFrame, keyed_features: DataFrame) -> DataFrame:
    """Map coverage gaps: states without a feature, and features without data.

    ``states`` holds a ``state`` column (any case); a state matches a feature
    when its lower-case form equals the feature's ``state_key``.
    """
    distinct_states = states.select("state").where(F.col("state").isNotNull()).distinct()
    keys = keyed_features.select(F.col("state_key").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    no_feature = distinct_states.join(keys, F.lower(F.col("state")) == F.col("_key"), "left_anti").select(
        F.lit("state_without_feature").alias("side"),
        F.col("state").alias("name"),
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("int").alias("feature_index"),
    )
    lowered = distinct_states.select(F.lower("state").alias("_lower")).distinct()
    no_data = keyed_features.join(lowered, keyed_features["state_key"] == lowered["_lower"], "left_anti").select(
        F.lit("feature_without_data").alias("side"),
        F.col("display_name").alias("name"),
        "path",
        "feature_index",
    )
    return no_feature.unionByName(no_data)


def plain_name(name: Column) -> Column:
    """A name reduced to lower-case letters and digits of any script, with single spaces between; ``&`` reads as 'and'."""
    return F.trim(F.regexp_replace(F.replace(F.lower(name), F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{Nd}]+", " "))


def suggest_region_keys(keyed_features: DataFrame, states: DataFrame, most: int = 2) -> DataFrame:
    """For every region name without a state key, the states spelled most alike, at most ``most`` edits away.

    Names are compared in their plain form. Of a state's name cut into one piece
    more than the edits allowed, one piece is unharmed and stands in the region's
    name, moved by no more places than there are edits. So only names that share
    such a piece are compared. A region without a suggestion keeps one row with NULLs.
    """
    names = keyed_features.where("state_key IS NULL AND display_name IS NOT NULL").select("display_name").distinct()
    names = names.withColumn("_name", plain_name(F.col("display_name")))
    keys = states.where("state IS NOT NULL").select(F.col("state").alias("state_key")).distinct()
    keys = keys.withColumn("_key", plain_name(F.col("state_key")))
    pieces, numbers = most + 1, F.explode(F.sequence(F.lit(0), F.lit(most)))
    begin = lambda length, i: F.floor(length * i / pieces)
    size = lambda length, i: begin(length, i + 1) - begin(length, i)
    cut = lambda text, at, length: F.substring(text, (at + 1).cast("int"), length.cast("int"))

    length = F.char_length("_key")
    left = keys.withColumn("_n", length).withColumn("_i", numbers).withColumn("_piece", cut(F.col("_key"), begin(length, F.col("_i")), size(length, F.col("_i"))))
    own, n, i = F.char_length("_name"), F.col("_n"), F.col("_i")
    right = (
        names.withColumn("_n", F.explode(F.sequence(F.greatest(own - most, F.lit(0)), own + most)))
        .withColumn("_i", numbers)
        .withColumn("_at", F.explode(F.sequence(begin(n, i) - most, begin(n, i) + most)))
        .where((F.col("_at") >= 0) & (F.col("_at") + size(n, i) <= own))
        .select("display_name", "_name", "_n", "_i", cut(F.col("_name"), F.col("_at"), size(n, i)).alias("_piece"))
        .distinct()
    )
    near = right.join(left, ["_n", "_i", "_piece"]).select("display_name", "state_key", F.levenshtein("_name", "_key", most).alias("distance"))
    near = near.where("distance >= 0").distinct()
    least = near.groupBy("display_name").agg(F.min("distance").alias("distance"))
    return names.select("display_name").join(near.join(least, ["display_name", "distance"]), "display_name", "left").select(
        "display_name", "state_key", "distance"
    )


def overlapping_regions(boxes: DataFrame) -> DataFrame:
    """Pairs of regions whose boxes share some area, with that area's share of the smaller box.

    ``boxes`` is as :func:`~ledgerlens.sources.scans.scan_region_boxes` gives it. Grids of
    cells of 1, 2, 4 and so on units cover the map. A box lies in the finest grid whose cells are at
    least as large as itself, so in four cells at most. It is compared with the boxes in the same cells of its own and
    every coarser grid, and a pair is reported in the one cell that holds the lower left corner of the shared area.
    Boxes with NULLs or without an area overlap nothing.
    """
    known = boxes.where("west < east AND south < north")
    side = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    own = F.least(F.greatest(F.ceil(F.log2(side)), F.lit(FINEST_GRID)), F.lit(COARSEST_GRID)).cast("int")
    corners = ["west", "south", "east", "north"]
    names = ["path", "feature_index", "display_name"]
    cell = lambda place: F.floor(place / F.pow(F.lit(2.0), F.col("_grid")))

    def placed(df: DataFrame) -> DataFrame:
        columns = df.withColumn("_x", F.explode(F.sequence(cell(F.col("west")), cell(F.col("east")))))
        return columns.withColumn("_y", F.explode(F.sequence(cell(F.col("south")), cell(F.col("north")))))

    large = placed(known.withColumn("_grid", own))
    small = placed(known.withColumn("_own", own).withColumn("_grid", F.explode(F.sequence("_own", F.lit(COARSEST_GRID)))))
    small = small.withColumnsRenamed({c: f"other_{c}" for c in names + corners})
    west, south = F.greatest("west", "other_west"), F.greatest("south", "other_south")
    width, height = F.least("east", "other_east") - west, F.least("north", "other_north") - south
    first = F.struct("path", "feature_index") < F.struct("other_path", "other_feature_index")
    pairs = large.join(small, ["_grid", "_x", "_y"]).where(
        (width > 0) & (height > 0) & (cell(west) == F.col("_x")) & (cell(south) == F.col("_y")) & ((F.col("_own") < F.col("_grid")) | first)
    )
    area = lambda p: (F.col(f"{p}east") - F.col(f"{p}west")) * (F.col(f"{p}north") - F.col(f"{p}south"))
    this, other = F.struct(*names), F.struct(*(F.col(f"other_{c}").alias(c) for c in names))
    ordered = pairs.select(F.least(this, other).alias("a"), F.greatest(this, other).alias("b"), (width * height / F.least(area(""), area("other_"))).alias("overlap_share"))
    return ordered.select("a.*", *(F.col(f"b.{c}").alias(f"other_{c}") for c in names), "overlap_share")
