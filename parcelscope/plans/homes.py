"""Questions about all single-unit homes, sold or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import clean as C
from parcelscope.operators import impute, neighbours
from parcelscope.plans import models as M
from parcelscope.plans import study as SD
from parcelscope.plans.study import ErrorStudy, StudyParams
from parcelscope.sources import tables as T

# Columns worth filling in: too often missing to survive cleaning, yet much alike among
# neighbouring homes.
INFERRED_COLUMNS = ["regionidcity", "buildingqualitytypeid", "heatingorsystemtypeid", "unitcnt", "propertyzoningdesc"]


def single_unit_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property rows with one of the single-unit land uses."""
    uses = C.filter_categories(
        T.read_table(spark, data_dir, "propertylandusetype"), "propertylandusedesc", SD.SINGLE_UNIT_LAND_USES
    )
    return T.read_properties(spark, data_dir).join(uses.select("propertylandusetypeid"), "propertylandusetypeid", "left_semi")


def home_uniqueness(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Each clean sale with the number of other homes that look like the sold one: same zip
    code, bathrooms and bedrooms, built within five years, living area within a tenth."""
    same = ["regionidzip", "bathroomcnt", "bedroomcnt"]
    columns = [*same, "yearbuilt", "calculatedfinishedsquarefeet"]
    homes = single_unit_homes(spark, data_dir).select("id", *columns)
    sales = ErrorStudy(spark, data_dir, params or StudyParams()).clean.select("id", "parcelid", "logerror")
    sold = homes.join(sales.select("id").distinct(), "id")
    counts = neighbours.count_resembling(homes, sold, same, "yearbuilt", 5, "calculatedfinishedsquarefeet", 10)
    # The sold home is among those counted.
    alike = sold.join(counts, columns).groupBy("id").agg((F.max("n_resembling") - 1).alias("look_alikes"))
    return sales.join(alike, "id", "left").select(
        "id", "parcelid", "logerror", F.coalesce("look_alikes", F.lit(0)).cast("long").alias("look_alikes")
    )


def infer_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, zoning, quality, heating and units of every home, missing ones inferred from
    the homes of its zip code, else its county, else all."""
    homes = single_unit_homes(spark, data_dir).select("id", "parcelid", "regionidzip", "fips", *INFERRED_COLUMNS)
    return impute.fill_from_groups(homes, INFERRED_COLUMNS, ["regionidzip", "fips"]).drop("regionidzip", "fips")


def score_all_homes(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """The log error that model I, fitted on past sales, expects for every home; null where
    the county code or one of the scaled measures is missing.

    Encoders, scaler and coefficients are those fitted on the study's train rows; homes are
    only projected, so scoring reads seven columns and shuffles nothing.
    """
    st = ErrorStudy(spark, data_dir, params or StudyParams())
    (model,) = M.fitted(st, M.base_frame(st), "model_i")
    homes = single_unit_homes(spark, data_dir).select("id", "parcelid", "fips", *SD.SCALED_MEASURES)
    complete = C.missing_in_row(homes, ["fips", *SD.SCALED_MEASURES]) == 0
    frame = st.with_features(SD.in_study_units(homes.withColumn("_complete", complete)))
    return frame.select("id", "parcelid", F.when(F.col("_complete"), model.prediction()).alias("prediction"))
