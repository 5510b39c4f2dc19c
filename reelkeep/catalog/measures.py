"""Filters and aggregations shared by multiple reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    sort_array,
    try_divide,
)

from reelkeep.catalog.reading import Catalog


def get_non_default_ratings(catalog: Catalog) -> DataFrame:
    """Return ratings with a positive score and vote count, which excludes default values."""
    return catalog.read("ratings").where(
        (col("averagerating") > 0) & (col("numvotes") > 0)
    )


def mean_rating() -> Column:
    """Return the unweighted mean rating. The sum is exact, so row order does not affect it."""
    return try_divide(F.sum("averagerating").cast("double"), count("averagerating"))


def aggregate_genres(catalog: Catalog) -> DataFrame:
    """Return a sorted, comma-separated ``genres`` string for each title that has genres."""
    genres = array_join(sort_array(collect_list("genre")), ",")
    return catalog.keys("basics_genres").groupBy("tconst").agg(genres.alias("genres"))
