"""Local markets: conditions before each sale, months predicted from earlier ones, and
neighbourhoods where homes are valued systematically too high or too low."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.columns import indicator, right_closed_bins
from parcelscope.operators import clean as C
from parcelscope.operators import joins as J
from parcelscope.operators import regression as R
from parcelscope.operators import stats as ST
from parcelscope.operators.recent import with_recent_mean
from parcelscope.plans import study as SD
from parcelscope.plans.study import ErrorStudy, StudyParams
from parcelscope.sources import tables as T

RECENT_DAYS = 90
# Cells of the grid are this many micro-degrees wide (0.01 degrees).
CELL = 10_000
# A middle value and a unit for each measure. Regressions predict the same with any; these
# keep the sums of products short.
UNITS = {
    "bathroomcnt": (2, 1),
    "calculatedfinishedsquarefeet": (2_000, 1_000),
    "latitude": (34_000_000, 1_000_000),
    "longitude": (-118_000_000, 1_000_000),
    "taxvaluedollarcnt": (500_000, 1_000_000),
    "yearbuilt": (1970, 100),
}
COUNTIES = [name for name in SD.COUNTY_BY_FIPS.values() if f"county_{name}" in SD.COUNTY_DUMMIES]


def sales_with_context(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Every dated sale of a known parcel, copies collapsed, with the named property columns
    and ``n_recent`` and ``mean_recent`` of its zip code."""
    sales = J.dedupe_copies(T.read_predictions(spark, data_dir).where(F.col("transactiondate").isNotNull()), "id")
    homes = T.read_properties(spark, data_dir).select("parcelid", "regionidzip", *columns)
    joined = J.entity_join(sales, homes, "parcelid")
    return with_recent_mean(joined, "regionidzip", "transactiondate", "logerror", RECENT_DAYS, "n_recent", "mean_recent")


def recent_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the number of sales in its zip code during the 90 days before it, and
    their mean log error."""
    return sales_with_context(spark, data_dir).select("id", "regionidzip", "transactiondate", "n_recent", "mean_recent")


def backtest_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of single-unit homes without missing attributes: ``month``, ``logerror``, the
    features of model I and the two of the local market."""
    uses = C.filter_categories(
        T.read_table(spark, data_dir, "propertylandusetype"), "propertylandusedesc", SD.SINGLE_UNIT_LAND_USES
    )
    sales = sales_with_context(spark, data_dir, "propertylandusetypeid", "fips", *UNITS)
    sales = sales.join(uses.select("propertylandusetypeid"), "propertylandusetypeid", "left_semi")
    sales = sales.where(C.missing_in_row(sales, ["fips", *UNITS]) == 0)
    period = right_closed_bins(F.col("yearbuilt"), SD.YEAR_EDGES_NON_GEO, SD.YEAR_LABELS_NON_GEO)
    return sales.select(
        F.trunc("transactiondate", "month").alias("month"), "logerror",
        *(indicator(SD.fips_to_county(F.col("fips")), c).alias(f"county_{c}") for c in COUNTIES),
        *(indicator(period, label).alias(f"year_bin_{label}") for label in SD.YEAR_LABELS_NON_GEO[1:]),
        *(((F.col(c) - middle) / unit).alias(f"{c}_scaled") for c, (middle, unit) in UNITS.items()),
        "n_recent", F.coalesce("mean_recent", F.lit(0.0)).alias("mean_recent"),
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each month's log errors are predicted from the sales of earlier months: by
    their mean, by model I, and by model I with the state of the local market."""
    models = {
        "rmse_baseline_mean": [],
        "rmse_model_i": SD.MODEL_I_FEATURES,
        "rmse_market": [*SD.MODEL_I_FEATURES, "n_recent", "mean_recent"],
    }
    months = R.backtest(backtest_frame(spark, data_dir), "month", models, "logerror")
    return spark.createDataFrame(
        [tuple(month.values()) for month in months],
        "month date, n_train bigint, n_test bigint, " + ", ".join(f"{name} double" for name in models),
    )


def error_hotspots(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Cells of 0.01 degrees whose surroundings have a mean log error that differs from that
    of all other train rows, adjusted for the number of cells tested.

    The number of cells depends on the area covered, not on the number of sales.
    """
    st = ErrorStudy(spark, data_dir, params or StudyParams())
    train = st.require(st.train, ["latitude", "longitude"], "the search for hotspots")

    def cell(c: str):
        return F.when(~F.isnan(c), F.floor(F.round(F.col(c) * 1e6) / CELL)).cast("long")

    rows = train.select("logerror", cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell"))
    tests = ST.with_adjusted_p(ST.ttest_by_neighbourhood(rows, "lat_cell", "lon_cell", "logerror"), "p_value", "adjusted_p")
    found = F.col("adjusted_p") < st.params.alpha
    kind = F.when(found & (F.col("t_stat") > 0), "high").when(found & (F.col("t_stat") < 0), "low").otherwise("none")
    return tests.withColumn("kind", kind)
