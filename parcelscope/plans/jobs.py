"""One job per question of the valuation-error study, each ``(spark, data_dir) -> DataFrame``.

Every job reads the study's source tables from ``data_dir`` and returns a DataFrame. Jobs
that depend on the study's choices take other ``params`` than the default ones. Jobs that must leave outputs behind (the clean table, the split, valid and quarantined
records) write them below the shared folder as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import missing, rescale
from parcelscope.operators import chart_data as V
from parcelscope.operators import clean as C
from parcelscope.operators import cluster as K
from parcelscope.operators import features as FE
from parcelscope.operators import joins as J
from parcelscope.operators import profile as P
from parcelscope.operators import sampling as S
from parcelscope.operators import stats as ST
from parcelscope.plans import study as SD
from parcelscope.plans.study import ErrorStudy, StudyParams
from parcelscope.sources import files as IO
from parcelscope.sources import tables as T


def _study(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> ErrorStudy:
    return ErrorStudy(spark, data_dir, params or StudyParams())


# ------------------------------------------------------------------ acquire


def latest_transaction_per_parcel(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Every sale record on its parcel's latest sale date, ties kept, copies collapsed."""
    return _study(spark, data_dir, params).latest_records().select("id", "parcelid", "transactiondate", "logerror")


def latest_date_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale date of each parcel."""
    preds = T.read_predictions(spark, data_dir)
    return J.group_max(preds, "parcelid", "transactiondate", "latest_date")


def transactions_with_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale record (copies collapsed) joined to its parcel's property row.

    Copies collapse by id before the join, so both sides of the join are plain shuffles by
    parcel and adaptive execution can split the partition of a parcel with very many sales.
    """
    preds = J.dedupe_copies(T.read_predictions(spark, data_dir), "id")
    props = T.read_properties(spark, data_dir).select(
        "parcelid", F.col("id").alias("property_id"), "regionidzip", "propertylandusetypeid", "taxvaluedollarcnt"
    )
    return J.entity_join(preds, props, "parcelid").select(
        "id", "parcelid", "transactiondate", "logerror", "property_id", "regionidzip",
        "propertylandusetypeid", "taxvaluedollarcnt",
    )


def lookup_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property row with its seven code descriptions (null for null or unknown codes)."""
    props = T.read_properties(spark, data_dir)
    out = J.lookup_enrich(props, T.read_lookups(spark, data_dir))
    return out.select("id", "parcelid", *[d for _, _, d in T.LOOKUPS])


def acquire_raw_table(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """The raw table: latest sale records with all property columns and descriptions."""
    return _study(spark, data_dir, params).raw()


# ------------------------------------------------------------------ clean


def single_unit_filter(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Raw rows of the five single-unit land uses (exact spelling)."""
    return _study(spark, data_dir, params).single_unit().select("parcelid", "transdate", "logerror", "propertylandusedesc")


def sparse_column_prune(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Which raw columns survive the missing-value rule on single-unit rows."""
    return _study(spark, data_dir, params).column_decisions()


def sparse_row_prune(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Missing values per single-unit row over the surviving columns, and whether it stays."""
    return _study(spark, data_dir, params).row_decisions()


def wrangle_clean_table(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """The clean table (written below the shared folder and read back)."""
    return _study(spark, data_dir, params).clean


def null_profile(spark: SparkSession, data_dir: str, max_null: float = 1.0, params: StudyParams | None = None) -> DataFrame:
    """Count and share of missing values per raw column."""
    return C.null_profile(_study(spark, data_dir, params).raw(), max_null)


def shape_and_retention(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Row and column counts of the raw and clean tables and the share of rows kept."""
    st = _study(spark, data_dir, params)
    raw = st.raw()
    clean = st.clean
    raw_n = raw.select(F.count(F.lit(1))).scalar()
    clean_n = clean.select(F.count(F.lit(1))).scalar()
    both = spark.range(1).select(raw_n.alias("raw_rows"), clean_n.alias("clean_rows"))
    return both.select(
        F.col("raw_rows").cast("long"),
        F.lit(len(raw.columns)).cast("int").alias("raw_columns"),
        F.col("clean_rows").cast("long"),
        F.lit(len(clean.columns)).cast("int").alias("clean_columns"),
        F.try_divide(F.col("clean_rows").cast("double"), F.col("raw_rows").cast("double")).alias("retained_share"),
    )


def column_info(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Name, position, type and non-null count of each clean column (one aggregate)."""
    clean = _study(spark, data_dir, params).clean
    cols = clean.columns
    counts = clean.agg(*[F.count_if(~missing(clean, c)).alias(f"c{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(clean.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("long").alias("non_null_count"),
        )
        for i, c in enumerate(cols)
    ]
    return counts.select(F.inline(F.array(*structs)))


def describe_clean(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Summary statistics of every numeric clean column."""
    return P.describe(_study(spark, data_dir, params).clean)


def distinct_land_uses(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Distinct raw land-use descriptions, null included, with row counts."""
    return P.distinct_levels(_study(spark, data_dir, params).raw(), "propertylandusedesc")


def error_by_land_use(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Size, mean error and mean absolute error of the raw rows per land use, largest first."""
    raw = _study(spark, data_dir, params).raw()
    grouped = raw.groupBy("propertylandusedesc").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("logerror").alias("mean_logerror"),
        F.avg(F.abs("logerror")).alias("mean_abs_logerror"),
    )
    # One row per land use: the ranking window runs over the small grouped result.
    order = Window.orderBy(F.col("n").desc(), F.col("propertylandusedesc").asc_nulls_last())
    return grouped.withColumn("position", F.row_number().over(order).cast("int"))


def describe_logerror_by_zip(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Summary statistics of logerror per zip code over all raw rows."""
    return P.describe_by_group(_study(spark, data_dir, params).raw(), "regionidzip", "logerror")


def land_use_counts_by_county(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Clean rows per observed county and land use."""
    return P.value_counts_by_group(_study(spark, data_dir, params).clean, "county", "propertylandusedesc")


# ------------------------------------------------------------------ split, sample, order


def split_clean_table(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """The clean table split 56/24/20 into train, validate and test (three folders)."""
    return _study(spark, data_dir, params).split


def split_summary(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Rows and columns of each subset."""
    return S.split_summary(_study(spark, data_dir, params).split)


def model_input_table(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """The split table projected to the modelling columns."""
    return _study(spark, data_dir, params).split.select(
        "parcelid", "county", "yearbuilt", "latitude", "longitude", "taxvaluedollarcnt",
        "bathroomcnt", "calculatedfinishedsquarefeet", "logerror", "subset",
    )


def sorted_by_logerror(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """All clean rows numbered by ascending logerror, then parcel, then date."""
    clean = _study(spark, data_dir, params).clean.select("parcelid", "transdate", "logerror")
    numbered = S.number_rows(clean, ["logerror", "parcelid", "transdate"], "position")
    return numbered.select("position", "parcelid", "transdate", "logerror")


def sample_rows(spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 739, params: StudyParams | None = None) -> DataFrame:
    """An exact-size seeded sample of clean rows."""
    return S.sample_n(_study(spark, data_dir, params).clean, size, seed)


def csv_round_trip(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """The clean table saved as headered CSV and read back with its schema."""
    st = _study(spark, data_dir, params)
    clean = st.clean
    path = st.output_dir("csv_round_trip")
    IO.csv_sink(clean, path)
    return IO.csv_scan(spark, path, schema=clean.schema)


# ------------------------------------------------------------------ scalar transforms


def county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """County name of every property's numeric county code."""
    props = T.read_properties(spark, data_dir)
    return props.select("id", "fips", SD.fips_to_county(F.col("fips")).alias("county"))


def degree_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property coordinates in degrees."""
    props = T.read_properties(spark, data_dir)
    return props.select(
        "id",
        rescale(F.col("latitude"), 1e-6).alias("latitude_deg"),
        rescale(F.col("longitude"), 1e-6).alias("longitude_deg"),
    )


def year_bins_non_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Construction-period label of every property, first preset."""
    props = T.read_properties(spark, data_dir).select("id", "yearbuilt")
    return _study(spark, data_dir).year_bins(props, geo=False)


def year_bins_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Construction-period label of every property, second preset."""
    props = T.read_properties(spark, data_dir).select("id", "yearbuilt")
    return _study(spark, data_dir).year_bins(props, geo=True)


# ------------------------------------------------------------------ features


def one_hot_county(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """County indicators learned on train, first level omitted, for every split row."""
    st = _study(spark, data_dir, params)
    enc = st.county_encoder
    return enc.transform(st.split.select("parcelid", "subset", "county"))


def minmax_scale_train(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Six measures min-max scaled with train's minimum and maximum."""
    st = _study(spark, data_dir, params)
    return st.minmax.transform(st.split).select("parcelid", "subset", *SD.SCALED_FEATURES)


def scaler_parameters(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Fitted min-max parameters, one row per measure."""
    st = _study(spark, data_dir, params)
    return st.minmax.to_frame(spark).select("column_name", "min_value", "max_value", "scale")


def standard_scale(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Six measures standardised with train's mean and population deviation."""
    st = _study(spark, data_dir, params)
    scaler = FE.fit_standard(st.train, SD.SCALED_MEASURES, suffix="_std")
    return scaler.transform(st.split).select("parcelid", "subset", *[f"{c}_std" for c in SD.SCALED_MEASURES])


def scale_and_encode(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """The eleven model-I features of every split row, parameters learned on train."""
    return _study(spark, data_dir, params).scale_and_encode()


def features_and_target(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Train rows as key, label and feature array; the key is never a feature."""
    feats = _study(spark, data_dir, params).scale_and_encode().where(F.col("subset") == "train")
    return feats.select(
        "parcelid",
        F.col("logerror").alias("label"),
        F.array(*[F.col(c).cast("double") for c in SD.MODEL_I_FEATURES]).alias("features"),
    )


def year_bin_shares_by_county(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Share of each construction period within each county, on train."""
    st = _study(spark, data_dir, params)
    binned = st.year_bins(st.train.where(F.col("county").isNotNull()))
    return P.value_shares_by_group(binned, "county", "year_bin")


# ------------------------------------------------------------------ outliers and shares


def flag_train_outliers(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Every split row flagged against train's 1.5·IQR fences."""
    return _study(spark, data_dir, params).flagged().select("parcelid", "transdate", "logerror", "county", "subset", "is_outlier")


def _flagged_train(st: ErrorStudy) -> DataFrame:
    return st.flagged().where(F.col("subset") == "train")


def logerror_iqr_fences(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Train logerror quartiles and 1.5·IQR fences."""
    st = _study(spark, data_dir, params)
    return P.iqr_fences(st.train, "logerror", st.params.iqr_k)


def outlier_rate(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Share of train rows that are outliers."""
    out = P.flag_rate(_flagged_train(_study(spark, data_dir, params)), "is_outlier")
    return out.select(F.col("n").cast("long"), F.col("is_outlier_share").alias("outlier_share"))


def outlier_rate_by_county(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Share of train outliers per county."""
    out = P.flag_rate_by_group(_flagged_train(_study(spark, data_dir, params)), "county", "is_outlier")
    return out.select("county", F.col("n").cast("long"), F.col("is_outlier_share").alias("outlier_share"))


def county_shares(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Share of train rows per county, largest first."""
    return P.value_shares(_study(spark, data_dir, params).train, "county")


def county_vs_rest_means(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Mean train logerror per county next to the mean of all other train rows."""
    out = P.complement_means(_study(spark, data_dir, params).train, "county", "logerror")
    return out.select("county", "n", F.col("mean").alias("mean_logerror"), "n_rest", "mean_rest")


def describe_logerror_by_county(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Summary statistics of train logerror per county."""
    return P.describe_by_group(_study(spark, data_dir, params).train, "county", "logerror")


def _la_crosstab(st: ErrorStudy) -> DataFrame:
    flagged = C.flag_category(_flagged_train(st), "county", "Los Angeles", "is_losangeles")
    return P.crosstab(flagged, "is_outlier", "is_losangeles", [False, True], [False, True])


def county_outlier_crosstab(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Train rows by outlier flag and Los Angeles membership, zero cells included."""
    return _la_crosstab(_study(spark, data_dir, params))


def county_outlier_chi_square(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Chi-square test (Yates) of outliers against lying in Los Angeles county, on train."""
    st = _study(spark, data_dir, params)
    return ST.chi_square_2x2(_la_crosstab(st), "is_outlier", "is_losangeles", "n", st.params.alpha)


# ------------------------------------------------------------------ hypothesis tests


def orange_logerror_greater(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Is Orange county's mean train logerror greater than the rest's?"""
    st = _study(spark, data_dir, params)
    return ST.ttest_level_greater(st.train, "county", "Orange", "logerror", st.params.alpha)


def ttest_by_category(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Two-sided t-tests of each county against all other train rows, three measures."""
    st = _study(spark, data_dir, params)
    return ST.ttest_by_category(st.train, ["county"], SD.TTEST_MEASURES, st.params.alpha)


def ttest_by_category_greater(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """One-sided (greater) t-tests of each county against all other train rows."""
    st = _study(spark, data_dir, params)
    return ST.ttest_by_category(st.train, ["county"], SD.TTEST_MEASURES, st.params.alpha, "greater")


def pearson_pairs(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Pearson correlation tests of every pair of eight measures on train."""
    st = _study(spark, data_dir, params)
    return ST.pearson_pairs(st.train, SD.PEARSON_MEASURES, st.params.alpha)


# ------------------------------------------------------------------ chart data


def logerror_histogram(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Histogram of train logerror on shared edges, per outlier flag."""
    return V.histogram(_flagged_train(_study(spark, data_dir, params)), "logerror", hue="is_outlier")


def logerror_box_summary(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Box-plot figures of train logerror."""
    return V.box_summary_by_group(_study(spark, data_dir, params).train, "logerror")


def box_summary_by_county(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Box-plot figures of train logerror per county."""
    return V.box_summary_by_group(_study(spark, data_dir, params).train, "logerror", "county")


def pairwise_trend(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Least-squares line of every ordered pair of eight measures on all train rows."""
    return V.pairwise_trend(_study(spark, data_dir, params).train, SD.TREND_MEASURES, SD.TREND_MEASURES)


def category_measure_summary(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Per county and measure: mean with a 95% interval and quartiles, on train."""
    return V.category_measure_summary(_study(spark, data_dir, params).train, "county", SD.SUMMARY_MEASURES)


def outlier_spatial_density(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Train outliers and non-outliers counted per 0.01-degree cell."""
    return V.spatial_density(_flagged_train(_study(spark, data_dir, params)), "longitude", "latitude", "is_outlier").select(
        "is_outlier", "lat_cell", "lon_cell", F.col("n").cast("long")
    )


# ------------------------------------------------------------------ approximate summaries


def approx_logerror_quartiles_by_zip(spark: SparkSession, data_dir: str, accuracy: int = 1000, params: StudyParams | None = None) -> DataFrame:
    """Sketch-based logerror quartiles per zip code; rank error at most n/accuracy."""
    raw = _study(spark, data_dir, params).raw().where(F.col("regionidzip").isNotNull())
    q = P.approx_quantiles(F.col("logerror"), (0.25, 0.5, 0.75), accuracy)
    return raw.groupBy("regionidzip").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "regionidzip", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def approx_distinct_parcels_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact record counts and approximate distinct parcels per sale month."""
    preds = T.read_predictions(spark, data_dir).where(
        F.col("parcelid").isNotNull() & F.col("transactiondate").isNotNull()
    )
    month = F.trunc("transactiondate", "month").alias("month")
    # Collapse copies with a (month, id) aggregate, then count per month.
    records = preds.groupBy(month, "id").agg(F.any_value("parcelid").alias("parcelid"))
    return records.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("parcelid", rsd).alias("distinct_parcels"),
    )


def approx_logerror_fences(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based 1.5·IQR fences of logerror over all delivered records."""
    records = T.read_predictions(spark, data_dir).groupBy("id").agg(F.any_value("logerror").alias("logerror"))
    q = P.approx_quantiles(F.col("logerror"), (0.25, 0.75), accuracy)
    return (
        records.agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower", F.col("q1") - F.lit(1.5) * F.col("iqr"))
        .withColumn("upper", F.col("q3") + F.lit(1.5) * F.col("iqr"))
    )


# ------------------------------------------------------------------ data quality


def quarantine_bad_records(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Every distinct record with its copy count and status; valid records and the
    quarantined rest are also written to two tables."""
    st = _study(spark, data_dir, params)
    preds = T.read_predictions(spark, data_dir)
    records = preds.groupBy("id").agg(
        F.any_value("parcelid").alias("parcelid"),
        F.any_value("transactiondate").alias("transactiondate"),
        F.any_value("logerror").alias("logerror"),
        F.count(F.lit(1)).cast("int").alias("copies"),
    )
    path = st.output_dir("quarantine_bad_records")
    # Distinct keys: a repeated property row never repeats a record. They are written first
    # so that the join shuffles both sides itself and can split a parcel with very many sales.
    T.read_properties(spark, data_dir).select("parcelid").distinct().write.mode("overwrite").parquet(path + "_parcels")
    known = spark.read.parquet(path + "_parcels").withColumn("_known", F.lit(True))
    joined = records.join(known, on="parcelid", how="left")
    status = (
        F.when(F.col("parcelid").isNull(), F.lit("null_parcelid"))
        .when(F.col("transactiondate").isNull(), F.lit("null_transactiondate"))
        .when(F.col("_known").isNull(), F.lit("unknown_parcel"))
        .otherwise(F.lit("valid"))
    )
    out = joined.select("id", "parcelid", "transactiondate", "logerror", "copies", status.alias("status"))
    out.write.mode("overwrite").partitionBy("status").parquet(path)
    written = spark.read.parquet(path)
    written.where(F.col("status") == "valid").drop("status").write.mode("overwrite").parquet(path + "_valid")
    written.where(F.col("status") != "valid").write.mode("overwrite").parquet(path + "_quarantine")
    return written.select("id", "parcelid", "transactiondate", "logerror", "copies", "status")


# ------------------------------------------------------------------ clustering


def _cluster_frame(st: ErrorStudy) -> DataFrame:
    """Split rows with both year-bin presets' inputs, county dummies and scaled measures."""
    return st.model_frame(geo_bins=False)


def _fit_clusters(st: ErrorStudy, features: list[str]) -> K.KMeansResult:
    return st.kmeans(features)


def _kmeans_job(
    spark: SparkSession, data_dir: str, features: list[str], label: str, params: StudyParams | None
) -> DataFrame:
    st = _study(spark, data_dir, params)
    result = _fit_clusters(st, features)
    train = _cluster_frame(st).where(F.col("subset") == "train")
    labelled = result.assign(train, label)
    path = st.output_dir(f"train_{label}")
    labelled.write.mode("overwrite").parquet(path)
    return result.summary(spark.read.parquet(path), "cluster").select("cluster", "n", "centre", "sse")


def geo_kmeans(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """k-means (k = 6) on eight scaled geographic and property features of train rows;
    labelled train rows are written with ``cluster_geo``."""
    return _kmeans_job(spark, data_dir, SD.GEO_CLUSTER_FEATURES, "cluster_geo", params)


def non_geo_kmeans(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """k-means (k = 6) on four scaled property features; train rows get ``cluster``."""
    return _kmeans_job(spark, data_dir, SD.NON_GEO_CLUSTER_FEATURES, "cluster", params)


def kmeans_elbow(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Within-cluster sum of squares for k = 2..19 on both feature sets, with the centres."""
    st = _study(spark, data_dir, params)
    train = _cluster_frame(st).where(F.col("subset") == "train")
    rows = []
    for name, feats in (("geo", SD.GEO_CLUSTER_FEATURES), ("non_geo", SD.NON_GEO_CLUSTER_FEATURES)):
        for k, cost, centres in K.elbow(train, feats, range(2, 20), st.params.seed):
            rows.append((name, k, cost, centres))
    return spark.createDataFrame(rows, "feature_set string, k int, sse double, centres array<array<double>>")


def _labelled_train(st: ErrorStudy) -> DataFrame:
    """Train rows with outlier flag and both cluster labels."""
    frame = _cluster_frame(st)
    lower, upper = st.fences
    geo = _fit_clusters(st, SD.GEO_CLUSTER_FEATURES)
    non_geo = _fit_clusters(st, SD.NON_GEO_CLUSTER_FEATURES)
    train = frame.where(F.col("subset") == "train")
    train = C.flag_outliers(train, "logerror", lower, upper)
    return non_geo.assign(geo.assign(train, "cluster_geo"), "cluster")


def ttest_by_cluster_greater(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """One-sided t-tests of each cluster's mean logerror and value against all other
    train rows, for the non-geo (``cluster``) and geo (``cluster_geo``) clusterings, with
    the centre that a cluster's number stands for."""
    st = _study(spark, data_dir, params)
    tests = ST.ttest_by_category(_labelled_train(st), ["cluster", "cluster_geo"], ["logerror", "taxvaluedollarcnt"],
                                 st.params.alpha, "greater")
    fits = {"cluster": SD.NON_GEO_CLUSTER_FEATURES, "cluster_geo": SD.GEO_CLUSTER_FEATURES}
    centres = [(label, str(i), c) for label, features in fits.items() for i, c in enumerate(st.kmeans(features).centres)]
    centres = spark.createDataFrame(centres, "category_column string, category_value string, centre array<double>")
    return tests.join(centres, ["category_column", "category_value"], "left")


def cluster_profile(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Per clustering and cluster: size and share, county mix, outlier rate, and for log
    error, assessed value and year built the mean, the quartiles and the one-sided t-test
    against all other clusters."""
    st = _study(spark, data_dir, params)
    labelled = _labelled_train(st)
    path = st.output_dir("cluster_profile_train")
    labelled.write.mode("overwrite").parquet(path)
    labelled = spark.read.parquet(path)
    measures = ("logerror", "taxvaluedollarcnt", "yearbuilt")
    frames = []
    for label in ("cluster", "cluster_geo"):
        keyed = labelled.withColumn("cluster", F.col(label))
        prof = keyed.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("county").eqNullSafe("Los Angeles").cast("double")).alias("share_los_angeles"),
            F.avg(F.col("county").eqNullSafe("Orange").cast("double")).alias("share_orange"),
            F.avg(F.col("county").eqNullSafe("Ventura").cast("double")).alias("share_ventura"),
            F.avg(F.col("is_outlier").cast("double")).alias("outlier_share"),
            *(F.avg(m).alias(f"mean_{m}") for m in measures),
        )
        total = F.sum("n").over(Window.partitionBy(F.lit(0)))
        prof = prof.withColumn("share", F.col("n") / total)
        for m in measures:
            quartiles = P.quantile_table(keyed, ["cluster"], m, (0.25, 0.5, 0.75)).select(
                "cluster", *(F.col("_q")[i].alias(f"{q}_{m}") for i, q in enumerate(("q1", "median", "q3")))
            )
            prof = prof.join(quartiles, on="cluster", how="left")
        tests = ST.ttest_by_category(labelled, [label], list(measures), st.params.alpha, "greater")
        tests = tests.groupBy(F.col("category_value").cast("int").alias("cluster")).agg(*(
            F.max(F.when(F.col("measure") == m, F.col(found))).alias(f"{name}_{m}")
            for m in measures
            for found, name in (("t_stat", "t_stat"), ("p_value", "p_value"), ("reject_null", "greater"))
        ))
        frames.append(prof.join(tests, on="cluster", how="left").select(
            F.lit(label).alias("clustering"), "cluster", "n", "share",
            "share_los_angeles", "share_orange", "share_ventura", "outlier_share",
            *(f"{part}_{m}" for m in measures
              for part in ("mean", "q1", "median", "q3", "t_stat", "p_value", "greater")),
        ))
    return frames[0].unionByName(frames[1])


def assign_nearest_centre(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Every split row labelled with the nearest of the per-county train centres of the
    four non-geo scaled features (ids by county name), with the distance to it."""
    st = _study(spark, data_dir, params)
    feats = st.scale_and_encode()
    with_county = st.minmax.transform(st.split.where(F.col("subset") == "train")).where(F.col("county").isNotNull())
    rows = (
        with_county.groupBy("county")
        .agg(*[F.avg(c).alias(c) for c in SD.NON_GEO_CLUSTER_FEATURES])
        .orderBy("county")
        .collect()
    )
    # One centre per county: a handful of rows.
    centres = [[r[c] for c in SD.NON_GEO_CLUSTER_FEATURES] for r in rows]
    labelled = K.assign_nearest(feats, SD.NON_GEO_CLUSTER_FEATURES, centres, "cluster", distance="distance")
    return labelled.select("parcelid", "subset", "cluster", "distance")
