"""The home-valuation error study: the package's operators configured for one dataset.

A valuation model's log error per sale (``predictions_2017``) is joined to parcel
attributes (``properties_2017``) and seven code lookups. The study keeps each parcel's
latest sale records, cleans the table, splits it 56/24/20, and explores and models
``logerror``. Names, codes and bin edges live here; the operators know none of them.

Stages that later stages reuse (the raw and the clean table, the split, cluster centres) are
written as Parquet below the shared folder and read back. That cuts lineage, so a lost
executor costs a re-read instead of a recompute from the sources, and the written folders
are also a read-through cache: they are keyed by a fingerprint of the source files and the
package version and by the parameters that the stage depends on, and reused when nothing
changed. Studies with other parameters so share the stages that do not depend on them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import parcelscope
from parcelscope.functions.columns import map_codes, rescale, right_closed_bins
from parcelscope.operators import clean as C
from parcelscope.operators import cluster as K
from parcelscope.operators import features as FE
from parcelscope.operators import joins as J
from parcelscope.operators import profile as P
from parcelscope.operators import sampling as S
from parcelscope.session import complete_tables, join_path, run_dir, shared_dir
from parcelscope.sources import tables as T

# Land uses of single-unit homes, spelled exactly as in the land-use lookup.
SINGLE_UNIT_LAND_USES = [
    "Single Family Residential",
    "Mobile Home",
    "Manufactured, Modular, Prefabricated Homes",
    "Residential General",
    "Townhouse",
]

# County names of the numeric county (FIPS) codes.
COUNTY_BY_FIPS = {6037: "Los Angeles", 6059: "Orange", 6111: "Ventura"}

# Dense columns that repeat other columns and are dropped by name after pruning.
REDUNDANT_COLUMNS = ["calculatedbathnbr", "fullbathcnt", "finishedsquarefeet12", "assessmentyear", "roomcnt"]

# Construction-period bins, right-closed: edges and labels of the two presets.
YEAR_EDGES_NON_GEO = [1870, 1940, 1975, 1980, 2020]
YEAR_LABELS_NON_GEO = ["old_homes", "war_post_war_homes", "eighties_homes", "new_homes"]
YEAR_EDGES_GEO = [1870, 1945, 1970, 1985, 2020]
YEAR_LABELS_GEO = ["war_pre_war_homes", "post_war_homes", "eight_to_sixties_homes", "new_homes"]

# Measures scaled for models and clustering.
SCALED_MEASURES = [
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "latitude",
    "longitude",
    "taxvaluedollarcnt",
    "yearbuilt",
]
COUNTY_DUMMIES = ["county_Orange", "county_Ventura"]
SCALED_FEATURES = [f"{c}_scaled" for c in SCALED_MEASURES]
YEAR_DUMMIES_NON_GEO = [f"year_bin_{lbl}" for lbl in YEAR_LABELS_NON_GEO[1:]]
YEAR_DUMMIES_GEO = [f"year_bin_{lbl}" for lbl in YEAR_LABELS_GEO[1:]]
MODEL_I_FEATURES = COUNTY_DUMMIES + YEAR_DUMMIES_NON_GEO + SCALED_FEATURES
MODEL_II_FEATURES = COUNTY_DUMMIES + SCALED_FEATURES + YEAR_DUMMIES_GEO
GEO_FEATURES = COUNTY_DUMMIES + SCALED_FEATURES

# Clustering feature sets, in the order centres are compared.
GEO_CLUSTER_FEATURES = [
    "latitude_scaled",
    "longitude_scaled",
    "county_Orange",
    "county_Ventura",
    "yearbuilt_scaled",
    "taxvaluedollarcnt_scaled",
    "bathroomcnt_scaled",
    "calculatedfinishedsquarefeet_scaled",
]
NON_GEO_CLUSTER_FEATURES = [
    "yearbuilt_scaled",
    "taxvaluedollarcnt_scaled",
    "bathroomcnt_scaled",
    "calculatedfinishedsquarefeet_scaled",
]

# Measures of the correlation tests, trend lines and per-county summaries.
PEARSON_MEASURES = [
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "yearbuilt",
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
    "latitude",
    "longitude",
]
TREND_MEASURES = [
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "yearbuilt",
    "taxvaluedollarcnt",
    "lotsizesquarefeet",
    "latitude",
    "longitude",
]
SUMMARY_MEASURES = [
    "calculatedfinishedsquarefeet",
    "yearbuilt",
    "bedroomcnt",
    "bathroomcnt",
    "taxvaluedollarcnt",
    "latitude",
    "longitude",
]
TTEST_MEASURES = ["logerror", "taxvaluedollarcnt", "yearbuilt"]

SOURCE_TABLES = ["predictions_2017", "properties_2017"] + [t for t, _, _ in T.LOOKUPS]


@dataclass(frozen=True)
class StudyParams:
    seed: int = 739
    alpha: float = 0.05
    iqr_k: float = 1.5
    max_null_column: float = 0.01
    max_null_row: float = 0.01
    n_clusters: int = 6
    train_share_of_rest: float = 0.7
    rest_share: float = 0.8
    sample_size: int = 1000
    kmeans_starts: int = 10


# The parameters that each written stage depends on.
CLEAN_PARAMS = ("max_null_column", "max_null_row")
SPLIT_PARAMS = (*CLEAN_PARAMS, "seed", "rest_share", "train_share_of_rest")
KMEANS_PARAMS = (*SPLIT_PARAMS, "n_clusters", "kmeans_starts")


def fips_to_county(c) -> object:
    return map_codes(c, COUNTY_BY_FIPS)


def in_study_units(rows: DataFrame) -> DataFrame:
    """Property rows with the name of their county in place of its code, and coordinates in
    degrees; columns that are absent stay so, but ``county`` is then null."""
    county = fips_to_county(F.col("fips")) if "fips" in rows.columns else F.lit(None).cast("string")
    out = rows.withColumn("county", county).drop("fips")
    for c in ("latitude", "longitude"):
        if c in rows.columns:
            out = out.withColumn(c, rescale(F.col(c), 1e-6))
    return out


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash of the package version and of every source file's path, size and modification
    time, without reading the files; a changed input or release builds fresh tables."""
    paths = [T.table_path(data_dir, name) for name in SOURCE_TABLES]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*"))).first()
    return hashlib.sha256(f"{parcelscope.__version__}|{data_dir}|{tuple(row)}".encode()).hexdigest()[:24]


@dataclass
class ErrorStudy:
    """Lazily built stages of the study over the tables in ``data_dir``.

    ``work_dir`` holds the written stages; by default a folder below the cluster's
    ``spark.checkpoint.dir``.
    """

    spark: SparkSession
    data_dir: str
    params: StudyParams = field(default_factory=StudyParams)
    work_dir: str | None = None
    reuse: bool = True

    # ---------------------------------------------------------------- storage

    @cached_property
    def cache_dir(self) -> str:
        base = (self.work_dir or shared_dir(self.spark)).rstrip("/")
        return join_path(base, "parcelscope", "study", _fingerprint(self.spark, self.data_dir))

    def _materialize(self, name: str, build, params: Sequence[str], partition_by: str | None = None) -> DataFrame:
        """The stage ``name`` as a written table, built where there is none yet for the values
        of those ``params`` that it depends on.

        Every build writes a folder of its own, which counts once Spark has marked it
        complete, so jobs that build a stage at the same time never disturb each other.
        """
        values = json.dumps([getattr(self.params, p) for p in params])
        stage = join_path(self.cache_dir, f"{name}_{hashlib.sha256(values.encode()).hexdigest()[:12]}")
        built = complete_tables(self.spark, stage) if self.reuse else []
        if not built:
            built = [join_path(stage, uuid.uuid4().hex)]
            writer = build().write
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.parquet(built[0])
        return self.spark.read.parquet(built[0])

    def output_dir(self, name: str) -> str:
        """A fresh folder for one job's written outputs."""
        return run_dir(self.spark, name, self.work_dir)

    # ---------------------------------------------------------------- sources

    def table(self, name: str) -> DataFrame:
        return T.read_table(self.spark, self.data_dir, name)

    @property
    def predictions(self) -> DataFrame:
        return T.read_predictions(self.spark, self.data_dir)

    @property
    def properties(self) -> DataFrame:
        return T.read_properties(self.spark, self.data_dir)

    def records(self) -> DataFrame:
        """Delivered sale records with re-deliveries collapsed (one row per id)."""
        return self.predictions.dropDuplicates(["id"])

    # ---------------------------------------------------------------- acquire

    def latest_records(self) -> DataFrame:
        """Every record on its parcel's latest sale date, ties kept, copies collapsed."""
        return J.latest_per_key(self.predictions, "parcelid", "transactiondate", record_id="id")

    def build_raw(self) -> DataFrame:
        latest = self.latest_records().select(
            "parcelid", "logerror", F.col("transactiondate").alias("transdate")
        )
        joined = J.entity_join(latest, self.properties, "parcelid")
        enriched = J.lookup_enrich(joined, T.read_lookups(self.spark, self.data_dir))
        columns = ["logerror", "transdate", *[n for n, _ in T.PROPERTIES_COLUMNS], *[d for _, _, d in T.LOOKUPS]]
        return enriched.select(*columns)

    @cached_property
    def _raw(self) -> DataFrame:
        return self._materialize("raw", self.build_raw, ())

    def raw(self) -> DataFrame:
        """The raw table (68 columns): logerror, transdate, every property column and the
        seven code descriptions, one row per latest sale record with a property row. It is
        written once, so that no later job repeats the large joins."""
        return self._raw

    # ---------------------------------------------------------------- clean

    def single_unit(self) -> DataFrame:
        return C.filter_categories(self.raw(), "propertylandusedesc", SINGLE_UNIT_LAND_USES)

    def column_decisions(self) -> DataFrame:
        return C.sparse_column_decisions(self.single_unit(), self.params.max_null_column)

    @cached_property
    def surviving_columns(self) -> list[str]:
        single = self.single_unit()
        decisions = self.column_decisions().collect()
        kept = {r["column_name"] for r in decisions if r["kept"]}
        return [c for c in single.columns if c in kept]

    def row_decisions(self) -> DataFrame:
        single = self.single_unit()
        cols = self.surviving_columns
        n_missing = C.missing_in_row(single, cols)
        keep = C.row_missing_keep(single, cols, self.params.max_null_row)
        return single.select(
            "parcelid", "transdate", "logerror", n_missing.cast("int").alias("n_missing"), keep.alias("kept")
        )

    def build_clean(self) -> DataFrame:
        single = self.single_unit()
        cols = self.surviving_columns
        return self._clean_from(single, cols)

    def _clean_from(self, single: DataFrame, cols: list[str]) -> DataFrame:
        rows = single.where(C.row_missing_keep(single, cols, self.params.max_null_row)).select(*cols)
        return C.drop_columns(in_study_units(rows), REDUNDANT_COLUMNS)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean table, written once and read back."""
        return self._materialize("clean", self.build_clean, CLEAN_PARAMS)

    def require(self, df: DataFrame, columns: list[str], stage: str) -> DataFrame:
        """Fail with a clear message when cleaning pruned a column a later stage needs."""
        absent = [c for c in columns if c not in df.columns]
        if absent:
            raise ValueError(
                f"{stage} needs {absent}, which the missing-value rule removed from the clean table"
            )
        return df

    # ---------------------------------------------------------------- split

    def build_split(self) -> DataFrame:
        df = self.clean
        mix = F.round(F.col("logerror") * F.lit(1e6)).cast("long")
        h = S.hash_order_key(F.col("parcelid"), self.params.seed, mix)
        return S.ordered_split(
            df,
            h,
            ["parcelid", "logerror"],
            self.params.rest_share,
            self.params.train_share_of_rest,
        )

    @cached_property
    def split(self) -> DataFrame:
        """Clean rows with ``subset``; written as one folder per subset."""
        df = self._materialize("split", self.build_split, SPLIT_PARAMS, partition_by="subset")
        return df.select(*self.clean.columns, "subset")

    def subset(self, name: str) -> DataFrame:
        return self.split.where(F.col("subset") == name)

    @property
    def train(self) -> DataFrame:
        return self.subset("train")

    # ---------------------------------------------------------------- explore

    @cached_property
    def fences(self) -> tuple[float, float]:
        return P.fit_fences(self.train, "logerror", self.params.iqr_k)

    def flagged(self) -> DataFrame:
        lower, upper = self.fences
        return C.flag_outliers(self.split, "logerror", lower, upper)

    # ---------------------------------------------------------------- features

    def year_bins(self, df: DataFrame, geo: bool = False, name: str = "year_bin") -> DataFrame:
        self.require(df, ["yearbuilt"], "year bins")
        edges, labels = (YEAR_EDGES_GEO, YEAR_LABELS_GEO) if geo else (YEAR_EDGES_NON_GEO, YEAR_LABELS_NON_GEO)
        return df.withColumn(name, right_closed_bins(F.col("yearbuilt"), edges, labels))

    @cached_property
    def county_encoder(self) -> FE.OneHot:
        return FE.fit_one_hot(self.train, ["county"])

    @cached_property
    def minmax(self) -> FE.Scaler:
        return FE.fit_minmax(self.require(self.train, SCALED_MEASURES, "scaling"), SCALED_MEASURES)

    def year_encoder(self, geo: bool = False) -> FE.OneHot:
        labels = YEAR_LABELS_GEO if geo else YEAR_LABELS_NON_GEO
        return FE.OneHot({"year_bin": labels})

    def model_frame(self, geo_bins: bool = False) -> DataFrame:
        """Split rows with county and year-bin indicators and min-max scaled measures,
        all parameters learned on train."""
        return self.with_features(self.split, geo_bins)

    def with_features(self, rows: DataFrame, geo_bins: bool = False) -> DataFrame:
        """Any rows in the study's units with the indicators and scaled measures that were
        learned on train."""
        df = self.year_bins(rows, geo=geo_bins)
        df = self.county_encoder.transform(df)
        df = self.year_encoder(geo_bins).transform(df)
        return self.minmax.transform(df)

    def kmeans(self, features: list[str]) -> K.KMeansResult:
        """k-means centres fitted on the train rows of the model frame.

        The centres are a small table written once below the cache folder (keyed like
        the clean table, plus the feature list) and read back, so every job that labels
        rows with a clustering uses the same centres without fitting again.
        """
        features = list(features)
        name = "kmeans_" + hashlib.sha256(",".join(features).encode()).hexdigest()[:12]

        def build() -> DataFrame:
            train = self.model_frame(geo_bins=False).where(F.col("subset") == "train")
            fit = K.fit_kmeans(
                train, features, self.params.n_clusters, self.params.seed, starts=self.params.kmeans_starts
            )
            rows = [(i, [float(v) for v in c], int(fit.iterations)) for i, c in enumerate(fit.centres)]
            return self.spark.createDataFrame(rows, "cluster int, centre array<double>, iterations int")

        rows = self._materialize(name, build, KMEANS_PARAMS).orderBy("cluster").collect()
        iterations = rows[0]["iterations"] if rows else 0
        return K.KMeansResult(features, [list(r["centre"]) for r in rows], iterations)

    def scale_and_encode(self) -> DataFrame:
        df = self.model_frame(geo_bins=False)
        return df.select("parcelid", "subset", "logerror", *MODEL_I_FEATURES)
