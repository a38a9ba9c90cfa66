"""The whole study in one call: acquire, clean, split, explore, cluster and model.

Each stage's result is written as Parquet under one output folder; the call returns a
manifest with one row per output (stage, name, rows, path).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelscope.plans import extensions, homes, jobs, models
from parcelscope.plans.study import StudyParams
from parcelscope.session import join_path, run_dir

# Stages in run order, with the jobs whose outputs each writes.
STAGES: dict[str, list[Callable[..., DataFrame]]] = {
    "acquire": [jobs.acquire_raw_table, jobs.null_profile, jobs.distinct_land_uses, jobs.error_by_land_use],
    "clean": [
        jobs.sparse_column_prune, jobs.wrangle_clean_table, jobs.shape_and_retention, jobs.column_info, jobs.describe_clean,
    ],
    "split": [jobs.split_clean_table, jobs.split_summary],
    "explore": [
        jobs.logerror_iqr_fences, jobs.flag_train_outliers, jobs.outlier_rate, jobs.outlier_rate_by_county,
        jobs.describe_logerror_by_county, jobs.county_vs_rest_means, extensions.hypothesis_test_report,
        extensions.outlier_classifier, jobs.logerror_histogram, jobs.box_summary_by_county, jobs.pairwise_trend,
        jobs.outlier_spatial_density,
    ],
    "cluster": [jobs.kmeans_elbow, jobs.geo_kmeans, jobs.non_geo_kmeans, jobs.cluster_profile],
    "model": [
        models.model_i_coefficients, models.model_leaderboard, models.holdout_evaluation, models.model_residuals,
        models.model_error_by_county, extensions.piecewise_cluster_model, homes.score_all_homes,
    ],
}


def error_study_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: list[str] | None = None,
    params: StudyParams | None = None,
) -> DataFrame:
    """Run the chosen stages (all by default) with the study's parameters, write every output
    to a folder of its own and return the manifest."""
    out_dir = out_dir or run_dir(spark, "error_study_run")
    manifest = []
    for stage, outputs in STAGES.items():
        if stages is not None and stage not in stages:
            continue
        for job in outputs:
            path = join_path(out_dir, stage, job.__name__)
            job(spark, data_dir, params=params).write.parquet(path)
            manifest.append((stage, job.__name__, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(manifest, "stage string, output string, rows bigint, path string")
