"""Synthetic data for populating or load-testing the person table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    lpad,
    pmod,
    when,
    xxhash64,
)

from reelkeep.sources.inputs import read_input

# Values that generated names are sampled from.
FIRST_NAMES = (
    "Ada",
    "Bruno",
    "Chiara",
    "Dmitri",
    "Esme",
    "Farid",
    "Greta",
    "Hugo",
    "Inés",
    "Jun",
)
LAST_NAMES = (
    "Abara",
    "Berg",
    "Costa",
    "Dubois",
    "Endo",
    "Frost",
    "Gill",
    "Horák",
    "Ito",
    "Joshi",
)

ID_COUNT = 10_000_000
BIRTH_YEARS = (1850, 2010)
DEATH_YEARS = (1900, 2024)
PERCENT_ALIVE = 75


def synthetic_people(
    spark: SparkSession, count: int, offset: int = 0, seed: int = 0
) -> DataFrame:
    """Generate ``count`` people whose seven-digit ids start at ``offset`` and wrap around.

    Values are derived from a hash of the seed and the row number, so they are deterministic
    regardless of partitioning or task retries.
    """

    def sample_int(salt: str, low: Column | int, high: int) -> Column:
        return pmod(xxhash64(lit(seed), "seq", lit(salt)), high + 1 - lit(low)) + low

    def sample_from(salt: str, choices: Sequence[str]) -> Column:
        return get(
            lit(list(choices)), sample_int(salt, 0, len(choices) - 1).cast("int")
        )

    id_number = pmod(col("seq") + offset, lit(ID_COUNT)).cast("string")
    birthyear = sample_int("birth", *BIRTH_YEARS)
    deathyear = sample_int(
        "death", greatest(birthyear, lit(DEATH_YEARS[0])), DEATH_YEARS[1]
    )
    name = concat_ws(
        " ",
        sample_from("first name", FIRST_NAMES),
        sample_from("last name", LAST_NAMES),
    )
    has_died = sample_int("alive", 1, 100) > PERCENT_ALIVE
    return (
        spark.range(count)
        .toDF("seq")
        .select(
            "seq",
            concat(lit("nm"), lpad(id_number, 7, "0")).alias("nconst"),
            name.alias("primaryname"),
            birthyear.cast("smallint").alias("birthyear"),
            when(has_died, deathyear).cast("smallint").alias("deathyear"),
        )
    )


def generate_people(
    spark: SparkSession, data_dir: str, offset: int = 9_999_900, seed: int = 0
) -> DataFrame:
    """Generate a deterministic table of synthetic people with the same row count as the name feed."""
    count = read_input(spark, data_dir, "name_feed", spread=False).count()
    return synthetic_people(spark, count, offset, seed)
