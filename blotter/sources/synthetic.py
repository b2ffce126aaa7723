"""Synthetic incidents for running the jobs without real data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    hour,
    least,
    lit,
    make_timestamp_ntz,
)

from blotter.functions.buckets import NUM_BUCKETS, SEED, hash_bucket
from blotter.sources.layout import conform_to_schema

# Values to sample: offence types with their arrest probabilities, locations, years and districts.
ARREST_PROBABILITIES = {
    "NARCOTICS": 0.85,
    "PROSTITUTION": 0.80,
    "WEAPONS VIOLATION": 0.60,
    "BATTERY": 0.30,
    "ASSAULT": 0.25,
    "ROBBERY": 0.15,
    "THEFT": 0.10,
    "BURGLARY": 0.08,
    "MOTOR VEHICLE THEFT": 0.06,
    "CRIMINAL DAMAGE": 0.05,
}
LOCATIONS = (
    "STREET",
    "RESIDENCE",
    "APARTMENT",
    "SIDEWALK",
    "OTHER",
    "PARKING LOT",
    "SCHOOL",
    "ALLEY",
    "RESIDENCE-GARAGE",
)
YEARS = range(2020, 2026)
DISTRICTS = range(1, 26)

# Share of domestic incidents, and the domestic and early-morning effects on arrest probability.
DOMESTIC_SHARE = 0.15
DOMESTIC_EFFECT = 0.20
EARLY_MORNING_HOURS = (2, 5)
EARLY_MORNING_EFFECT = -0.10
LOWEST_CHANCE, HIGHEST_CHANCE = 0.01, 0.99


def generate_incidents(
    spark: SparkSession, num_rows: int = 10_000, seed: int = SEED
) -> DataFrame:
    """Generate incidents from hashes of their ids, so the output is identical on any cluster."""

    def uniform(salt: str) -> Column:
        return hash_bucket("id", salt=salt, seed=seed) / NUM_BUCKETS

    def choice(salt: str, values) -> Column:
        return lit(list(values))[floor(uniform(salt) * len(values))]

    date_parts = {"year": YEARS, "month": range(1, 13), "day": range(1, 29)}
    time_parts = {"hour": range(24), "minute": range(60), "second": range(1)}
    event_time = make_timestamp_ntz(
        *(choice(*part) for part in {**date_parts, **time_parts}.items())
    )
    sampled_df = spark.range(num_rows).select(
        col("id").alias("incident_id"),
        event_time.alias("date_text"),
        choice("type", ARREST_PROBABILITIES).alias("primary_type"),
        choice("type", ARREST_PROBABILITIES.values()).alias("usual_chance"),
        choice("location", LOCATIONS).alias("location_description"),
        choice("district", DISTRICTS).alias("district"),
        (uniform("domestic") < DOMESTIC_SHARE).alias("domestic"),
        uniform("arrest").alias("luck"),
    )
    arrest_prob = (
        col("usual_chance")
        + DOMESTIC_EFFECT * col("domestic").cast("int")
        + EARLY_MORNING_EFFECT
        * hour("date_text").between(*EARLY_MORNING_HOURS).cast("int")
    )
    clamped_prob = greatest(lit(LOWEST_CHANCE), least(lit(HIGHEST_CHANCE), arrest_prob))
    return conform_to_schema(
        sampled_df.withColumn("arrest", col("luck") < clamped_prob)
    )
