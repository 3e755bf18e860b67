"""Passenger manifest jobs over ``passengers``: preparation and survival rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.bands import age_group
from plinth.functions.scalars import composite_label, map_labels
from plinth.operators import aggregates, cleaning, logistic
from plinth.session import scratch_path
from plinth.sources import versioned
from plinth.sources.tables import read_table

# Survival flag values and their chart labels.
SURVIVAL_LABELS = {1: "Survived", 0: "Not Survived"}


def prepare_passengers(df: DataFrame) -> DataFrame:
    """Drop unknown ages, fill cabin and port with 'unknown', and add the age group."""
    known = cleaning.drop_missing(df, ["Age"])
    filled = cleaning.fill_constants(known, {"Cabin": "unknown", "Embarked": "unknown"})
    return filled.withColumn("AgeGroup", age_group(F.col("Age")))


def _passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


PASSENGER_PREPARE_SQL = """
SELECT * REPLACE (coalesce(Cabin, 'unknown') AS Cabin, coalesce(Embarked, 'unknown') AS Embarked),
  CASE WHEN Age < 18 THEN 'Child' WHEN Age < 35 THEN 'Young Adult' WHEN Age < 60 THEN 'Adult' ELSE 'Senior' END AS AgeGroup
FROM passengers WHERE Age IS NOT NULL"""


def passenger_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with known age, cabin and port filled, and an age group."""
    return prepare_passengers(_passengers(spark, data_dir))


SURVIVAL_BY_AGE_GROUP_SQL = """
SELECT AgeGroup, 100.0 * avg(Survived) AS SurvivalRate FROM (
  SELECT Survived, CASE WHEN Age < 18 THEN 'Child' WHEN Age < 35 THEN 'Young Adult' WHEN Age < 60 THEN 'Adult'
    ELSE 'Senior' END AS AgeGroup FROM passengers WHERE Age IS NOT NULL) GROUP BY AgeGroup"""


def survival_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate in percent per age group."""
    return aggregates.rate_by_group(passenger_prepare(spark, data_dir), ["AgeGroup"])


SURVIVAL_BY_CLASS_SEX_SQL = """
SELECT Pclass, Sex, 100.0 * avg(Survived) AS SurvivalRate,
  {'pclass': Pclass::VARCHAR, 'sex': Sex} AS Label
FROM passengers WHERE Age IS NOT NULL GROUP BY Pclass, Sex"""


def survival_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per class and sex, labelled from each row's own values."""
    rates = aggregates.rate_by_group(cleaning.drop_missing(_passengers(spark, data_dir), ["Age"]),
                                     ["Pclass", "Sex"])
    label = composite_label(F.col("Pclass"), F.col("Sex"))
    return rates.withColumn("Label", label.cast("struct<pclass:string,sex:string>"))


FARE_VS_SURVIVAL_SQL = """
SELECT PassengerId, Fare, Survived, Pclass,
  CASE Survived WHEN 1 THEN 'Survived' WHEN 0 THEN 'Not Survived' END AS SurvivalStatusStr
FROM passengers WHERE Age IS NOT NULL"""


def fare_vs_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passenger with known age: fare, class and a survival label."""
    known = cleaning.drop_missing(_passengers(spark, data_dir), ["Age"])
    return known.select("PassengerId", "Fare", "Survived", "Pclass",
                        map_labels(F.col("Survived"), SURVIVAL_LABELS).alias("SurvivalStatusStr"))


PASSENGER_FACET_FILTER_SQL = """
SELECT Pclass, Sex, 100.0 * avg(Survived) AS SurvivalRate FROM passengers WHERE Age IS NOT NULL
GROUP BY Pclass, Sex"""


def passenger_facet_filter(spark: SparkSession, data_dir: str, pclass: str = "All",
                           sex: str = "All") -> DataFrame:
    """Class-and-sex survival rates filtered by class and sex, each switchable to 'All'."""
    rates = survival_by_class_sex(spark, data_dir).select("Pclass", "Sex", "SurvivalRate")
    return cleaning.filter_facets(rates, {"Pclass": pclass, "Sex": sex})


def passenger_survival_report(spark: SparkSession, data_dir: str,
                              output_path: str | None = None) -> DataFrame:
    """The passenger job: prepare the manifest, write the three chart datasets, and return
    all survival rates in one long table (dimension, group_label, survival_rate, passengers).
    """
    out = output_path or scratch_path(spark, "passenger_report")
    prepared = passenger_prepare(spark, data_dir)
    by_age = prepared.groupBy("AgeGroup").agg(
        (F.avg("Survived") * 100.0).alias("survival_rate"), F.count(F.lit(1)).alias("passengers"))
    by_class = prepared.groupBy("Pclass", "Sex").agg(
        (F.avg("Survived") * 100.0).alias("survival_rate"), F.count(F.lit(1)).alias("passengers"))
    fares = prepared.select("PassengerId", "Fare", "Survived", "Pclass",
                            map_labels(F.col("Survived"), SURVIVAL_LABELS).alias("SurvivalStatusStr"))
    by_age.write.mode("overwrite").parquet(f"{out}/survival_by_age_group")
    by_class.write.mode("overwrite").parquet(f"{out}/survival_by_class_sex")
    fares.write.mode("overwrite").parquet(f"{out}/fare_vs_survival")
    age_rows = by_age.select(F.lit("age_group").alias("dimension"),
                             F.col("AgeGroup").alias("group_label"), "survival_rate", "passengers")
    class_rows = by_class.select(
        F.lit("class_sex").alias("dimension"),
        F.concat_ws(" ", F.col("Pclass").cast(T.StringType()), F.col("Sex")).alias("group_label"),
        "survival_rate", "passengers")
    return age_rows.unionByName(class_rows)


SURVIVAL_COLUMNS = ["Pclass", "Sex", "AgeGroup", "Embarked"]


def passenger_survival_model(spark: SparkSession, data_dir: str, weights_path: str | None = None) -> DataFrame:
    """Fit a survival model to the prepared manifest and give each passenger's chance of survival.

    The fitted weights, named by column and value, are published as a new version of the table at
    ``weights_path``; with :func:`plinth.operators.logistic.probability` they score other manifests.
    """
    out = weights_path or scratch_path(spark, "survival_weights")
    prepared = passenger_prepare(spark, data_dir)
    fitted = logistic.fit_weights(prepared, "Survived", SURVIVAL_COLUMNS)
    versioned.publish(fitted.coalesce(1), out, (versioned.latest_version(spark, out) or 0) + 1)
    chance = logistic.probability(versioned.read_latest(spark, out))
    return prepared.select("PassengerId", "Survived", chance.alias("survival_probability"))
