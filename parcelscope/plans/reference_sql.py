"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each constant computes the same table as the job of the same name, over the source
tables registered as views under their names; the tests compare the jobs with them.
The missing-value rules span all 68 raw columns, so those parts are generated from the
declared schemas instead of being written out column by column.
"""

from __future__ import annotations

from pyspark.sql import types as T

from parcelscope.plans import study as SD
from parcelscope.sources import tables as TB

_LOOKUP_JOINS = "\n".join(
    f"LEFT JOIN {t} ON p.{k} = {t}.{k}" for t, k, _ in TB.LOOKUPS
)
_LOOKUP_DESCS = ", ".join(f"{t}.{d}" for t, _, d in TB.LOOKUPS)
RAW_COLUMNS = ["logerror", "transdate"] + [n for n, _ in TB.PROPERTIES_COLUMNS] + [d for _, _, d in TB.LOOKUPS]
_DOUBLE = {n for n, t in TB.PROPERTIES_COLUMNS if isinstance(t, T.DoubleType)} | {"logerror"}


def _missing(c: str, alias: str = "") -> str:
    ref = f"{alias}{c}"
    return f"({ref} IS NULL OR isnan({ref}))" if c in _DOUBLE else f"({ref} IS NULL)"


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# Each parcel's records on its latest date, copies collapsed, joined to properties and lookups.
RAW_TABLE_CTE = f"""
rec AS (
  SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017
  WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
),
latest AS (
  SELECT rec.* FROM rec
  JOIN (SELECT parcelid, max(transactiondate) AS d FROM rec GROUP BY parcelid) mx
    ON rec.parcelid = mx.parcelid AND rec.transactiondate = mx.d
),
raw AS (
  SELECT l.logerror, l.transactiondate AS transdate, p.*, {_LOOKUP_DESCS}
  FROM latest l JOIN properties_2017 p ON p.parcelid = l.parcelid
  {_LOOKUP_JOINS}
)"""

_SINGLE_UNIT_FILTER = f"propertylandusedesc IN ({_in_list(SD.SINGLE_UNIT_LAND_USES)})"

_SHARE_COLUMNS = ",\n    ".join(
    f"sum(CASE WHEN {_missing(c)} THEN 1 ELSE 0 END) AS m{i}" for i, c in enumerate(RAW_COLUMNS)
)
_KEPT = " + ".join(
    f"CASE WHEN round_even(s.m{i}::DOUBLE / s.n * 10000, 0) / 10000 < 0.01 THEN 1 ELSE 0 END"
    for i, _ in enumerate(RAW_COLUMNS)
)
_ROW_MISSING = " + ".join(
    f"CASE WHEN round_even(s.m{i}::DOUBLE / s.n * 10000, 0) / 10000 < 0.01 AND {_missing(c, 'u.')} THEN 1 ELSE 0 END"
    for i, c in enumerate(RAW_COLUMNS)
)

CLEAN_COLUMNS_SQL = """
  u.logerror, u.transdate, u.id, u.parcelid, u.bathroomcnt, u.bedroomcnt,
  u.calculatedfinishedsquarefeet, u.censustractandblock, u.landtaxvaluedollarcnt,
  u.latitude * 1e-6 AS latitude, u.longitude * 1e-6 AS longitude, u.lotsizesquarefeet,
  u.propertycountylandusecode, u.propertylandusetypeid, u.rawcensustractandblock,
  u.regionidcounty, u.regionidzip, u.structuretaxvaluedollarcnt, u.taxamount,
  u.taxvaluedollarcnt, u.yearbuilt, u.propertylandusedesc,
  CASE u.fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county"""

# Single-unit rows, the per-column missing counts over them, and the rows whose missing
# share over the surviving columns is below 1%.
CLEAN_TABLE_CTE = f"""{RAW_TABLE_CTE},
single AS (SELECT * FROM raw WHERE {_SINGLE_UNIT_FILTER}),
shares AS (
  SELECT count(*) AS n,
    {_SHARE_COLUMNS}
  FROM single
),
judged AS (
  SELECT u.*, ({_ROW_MISSING}) AS n_missing, ({_KEPT}) AS n_kept
  FROM single u CROSS JOIN shares s
),
clean AS (
  SELECT {CLEAN_COLUMNS_SQL}
  FROM judged u WHERE n_missing::DOUBLE / n_kept < 0.01
)"""

# The 56/24/20 split by the seeded multiplicative hash, then parcel and logerror.
SPLIT_TABLE_CTE = f"""{CLEAN_TABLE_CTE},
hashed AS (
  SELECT *, ((((parcelid + 739) * 2654435761 + CAST(round(logerror * 1e6) AS BIGINT)) % 4294967296)
             + 4294967296) % 4294967296 AS h
  FROM clean
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY h, parcelid, logerror) AS pos, count(*) OVER () AS n_all FROM hashed
),
split AS (
  SELECT * EXCLUDE (h, pos, n_all),
    CASE WHEN pos <= floor(0.7 * floor(0.8 * n_all::DOUBLE)) THEN 'train'
         WHEN pos <= floor(0.8 * n_all::DOUBLE) THEN 'validate' ELSE 'test' END AS subset
  FROM numbered
),
train AS (SELECT * FROM split WHERE subset = 'train'),
fences AS (
  SELECT quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.75) AS q3 FROM train
),
flagged AS (
  SELECT s.*, (s.logerror < f.q1 - 1.5 * (f.q3 - f.q1) OR s.logerror > f.q3 + 1.5 * (f.q3 - f.q1)) AS is_outlier
  FROM split s CROSS JOIN fences f
),
mm AS (
  SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SD.SCALED_MEASURES)} FROM train
)"""


def _scaled(c: str) -> str:
    return (
        f"({c} - mm.lo_{c}) / CASE WHEN mm.hi_{c} - mm.lo_{c} = 0 THEN 1 ELSE mm.hi_{c} - mm.lo_{c} END"
        f" AS {c}_scaled"
    )


def _bins(edges, labels) -> str:
    parts = " ".join(
        f"WHEN yearbuilt > {lo} AND yearbuilt <= {hi} THEN '{lbl}'" for lo, hi, lbl in zip(edges[:-1], edges[1:], labels)
    )
    return f"CASE {parts} END"


def _describe(x: str) -> str:
    return (
        f"count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, min({x})::DOUBLE AS min, "
        f"quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
        f"quantile_cont({x}, 0.75) AS q75, max({x})::DOUBLE AS max"
    )


LATEST_TRANSACTION_PER_PARCEL_SQL = f"""
WITH {RAW_TABLE_CTE}
SELECT id, parcelid, transactiondate, logerror FROM latest
"""

LATEST_DATE_PER_PARCEL_SQL = """
SELECT parcelid, max(transactiondate) AS latest_date FROM predictions_2017
WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL GROUP BY parcelid
"""

TRANSACTIONS_WITH_PROPERTIES_SQL = """
WITH rec AS (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017)
SELECT r.id, r.parcelid, r.transactiondate, r.logerror, p.id AS property_id, p.regionidzip,
       p.propertylandusetypeid, p.taxvaluedollarcnt
FROM rec r JOIN properties_2017 p ON p.parcelid = r.parcelid
"""

RECENT_MARKET_CONTEXT_SQL = """
WITH sale AS (
  SELECT r.id, p.regionidzip, r.transactiondate, r.logerror
  FROM (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017) r
  JOIN properties_2017 p ON p.parcelid = r.parcelid WHERE r.transactiondate IS NOT NULL
)
SELECT s.id, s.regionidzip, s.transactiondate, count(e.id) AS n_recent, avg(e.logerror) AS mean_recent
FROM sale s LEFT JOIN sale e ON e.regionidzip = s.regionidzip
  AND e.transactiondate BETWEEN s.transactiondate - 90 AND s.transactiondate - 1
GROUP BY ALL
"""

LOOKUP_DESCRIPTIONS_SQL = f"""
SELECT p.id, p.parcelid, {_LOOKUP_DESCS}
FROM properties_2017 p
{_LOOKUP_JOINS}
"""

SINGLE_UNIT_FILTER_SQL = f"""
WITH {RAW_TABLE_CTE}
SELECT parcelid, transdate, logerror, propertylandusedesc FROM raw WHERE {_SINGLE_UNIT_FILTER}
"""

DISTINCT_LAND_USES_SQL = f"""
WITH {RAW_TABLE_CTE}
SELECT propertylandusedesc, count(*) AS n FROM raw GROUP BY propertylandusedesc
"""

ERROR_BY_LAND_USE_SQL = f"""
WITH {RAW_TABLE_CTE}
SELECT propertylandusedesc, count(*) AS n, avg(logerror) AS mean_logerror,
       avg(abs(logerror)) AS mean_abs_logerror,
       CAST(row_number() OVER (ORDER BY count(*) DESC, propertylandusedesc ASC NULLS LAST) AS INTEGER) AS position
FROM raw GROUP BY propertylandusedesc
"""

DESCRIBE_LOGERROR_BY_ZIP_SQL = f"""
WITH {RAW_TABLE_CTE}
SELECT regionidzip, {_describe("logerror")} FROM raw WHERE regionidzip IS NOT NULL GROUP BY regionidzip
"""

NULL_PROFILE_SQL = f"""
WITH {RAW_TABLE_CTE},
counts AS (SELECT count(*) AS n, {", ".join(f"sum(CASE WHEN {_missing(c)} THEN 1 ELSE 0 END) AS m{i}" for i, c in enumerate(RAW_COLUMNS))} FROM raw)
SELECT column_name, position, count_null, round_even(count_null::DOUBLE / n * 10000, 0) / 10000 AS percent_null
FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {i + 1} AS position, m{i}::BIGINT AS count_null, n FROM counts" for i, c in enumerate(RAW_COLUMNS))}
)
"""

SPARSE_COLUMN_PRUNE_SQL = f"""
WITH {RAW_TABLE_CTE},
single AS (SELECT * FROM raw WHERE {_SINGLE_UNIT_FILTER}),
counts AS (SELECT count(*) AS n, {", ".join(f"sum(CASE WHEN {_missing(c)} THEN 1 ELSE 0 END) AS m{i}" for i, c in enumerate(RAW_COLUMNS))} FROM single),
long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {i + 1} AS position, m{i} AS m, n FROM counts" for i, c in enumerate(RAW_COLUMNS))}
)
SELECT column_name, position,
       CASE WHEN n > 0 THEN round_even(m::DOUBLE / n * 10000, 0) / 10000 END AS missing_share,
       coalesce(CASE WHEN n > 0 THEN round_even(m::DOUBLE / n * 10000, 0) / 10000 < 0.01 END, false) AS kept
FROM long
"""

SPARSE_ROW_PRUNE_SQL = f"""
WITH {CLEAN_TABLE_CTE}
SELECT parcelid, transdate, logerror, n_missing::INTEGER AS n_missing, n_missing::DOUBLE / n_kept < 0.01 AS kept
FROM judged
"""

WRANGLE_CLEAN_TABLE_SQL = f"""
WITH {CLEAN_TABLE_CTE}
SELECT * FROM clean
"""

SHAPE_AND_RETENTION_SQL = f"""
WITH {CLEAN_TABLE_CTE}
SELECT (SELECT count(*) FROM raw) AS raw_rows, 68 AS raw_columns,
       (SELECT count(*) FROM clean) AS clean_rows, 23 AS clean_columns,
       (SELECT count(*) FROM clean)::DOUBLE / nullif((SELECT count(*) FROM raw), 0) AS retained_share
"""

LAND_USE_COUNTS_BY_COUNTY_SQL = f"""
WITH {CLEAN_TABLE_CTE}
SELECT county, propertylandusedesc, count(*) AS n FROM clean
WHERE county IS NOT NULL AND propertylandusedesc IS NOT NULL GROUP BY county, propertylandusedesc
"""

SORTED_BY_LOGERROR_SQL = f"""
WITH {CLEAN_TABLE_CTE}
SELECT row_number() OVER (ORDER BY logerror, parcelid, transdate) AS position, parcelid, transdate, logerror
FROM clean
"""

SPLIT_CLEAN_TABLE_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT * FROM split
"""

SPLIT_SUMMARY_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT subset, count(*) AS rows, 23 AS columns FROM split GROUP BY subset
"""

MODEL_INPUT_TABLE_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT parcelid, county, yearbuilt, latitude, longitude, taxvaluedollarcnt, bathroomcnt,
       calculatedfinishedsquarefeet, logerror, subset FROM split
"""

COUNTY_NAMES_SQL = """
SELECT id, fips, CASE fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county
FROM properties_2017
"""

DEGREE_COORDINATES_SQL = """
SELECT id, latitude * 1e-6 AS latitude_deg, longitude * 1e-6 AS longitude_deg FROM properties_2017
"""

YEAR_BINS_NON_GEO_SQL = f"""
SELECT id, yearbuilt, {_bins(SD.YEAR_EDGES_NON_GEO, SD.YEAR_LABELS_NON_GEO)} AS year_bin FROM properties_2017
"""

YEAR_BINS_GEO_SQL = f"""
SELECT id, yearbuilt, {_bins(SD.YEAR_EDGES_GEO, SD.YEAR_LABELS_GEO)} AS year_bin FROM properties_2017
"""

ONE_HOT_COUNTY_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT parcelid, subset, county,
       CASE WHEN county = 'Orange' THEN 1 ELSE 0 END AS county_Orange,
       CASE WHEN county = 'Ventura' THEN 1 ELSE 0 END AS county_Ventura
FROM split
"""

MINMAX_SCALE_TRAIN_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT parcelid, subset, {", ".join(_scaled(c) for c in SD.SCALED_MEASURES)}
FROM split CROSS JOIN mm
"""

SCALER_PARAMETERS_SQL = f"""
WITH {SPLIT_TABLE_CTE}
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, lo_{c} AS min_value, hi_{c} AS max_value, CASE WHEN hi_{c} - lo_{c} = 0 THEN 1 ELSE hi_{c} - lo_{c} END AS scale FROM mm" for c in SD.SCALED_MEASURES)}
"""

STANDARD_SCALE_SQL = f"""
WITH {SPLIT_TABLE_CTE},
sd AS (SELECT {", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in SD.SCALED_MEASURES)} FROM train)
SELECT parcelid, subset, {", ".join(f"({c} - mu_{c}) / CASE WHEN sd_{c} = 0 THEN 1 ELSE sd_{c} END AS {c}_std" for c in SD.SCALED_MEASURES)}
FROM split CROSS JOIN sd
"""

SCALE_AND_ENCODE_SQL = f"""
WITH {SPLIT_TABLE_CTE},
binned AS (SELECT *, {_bins(SD.YEAR_EDGES_NON_GEO, SD.YEAR_LABELS_NON_GEO)} AS year_bin FROM split)
SELECT parcelid, subset, logerror,
       CASE WHEN county = 'Orange' THEN 1 ELSE 0 END AS county_Orange,
       CASE WHEN county = 'Ventura' THEN 1 ELSE 0 END AS county_Ventura,
       {", ".join(f"CASE WHEN year_bin = '{lbl}' THEN 1 ELSE 0 END AS year_bin_{lbl}" for lbl in SD.YEAR_LABELS_NON_GEO[1:])},
       {", ".join(_scaled(c) for c in SD.SCALED_MEASURES)}
FROM binned CROSS JOIN mm
"""

YEAR_BIN_SHARES_BY_COUNTY_SQL = f"""
WITH {SPLIT_TABLE_CTE},
binned AS (
  SELECT county, {_bins(SD.YEAR_EDGES_NON_GEO, SD.YEAR_LABELS_NON_GEO)} AS year_bin FROM train WHERE county IS NOT NULL
)
SELECT county, year_bin, count(*) AS n, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY county) AS share
FROM binned WHERE year_bin IS NOT NULL GROUP BY county, year_bin
"""

FLAG_TRAIN_OUTLIERS_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT parcelid, transdate, logerror, county, subset, is_outlier FROM flagged
"""

LOGERROR_IQR_FENCES_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM fences
"""

OUTLIER_RATE_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT count(*) AS n, avg(CASE WHEN is_outlier THEN 1.0 ELSE 0.0 END) AS outlier_share
FROM flagged WHERE subset = 'train'
"""

OUTLIER_RATE_BY_COUNTY_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT county, count(*) AS n, avg(CASE WHEN is_outlier THEN 1.0 ELSE 0.0 END) AS outlier_share
FROM flagged WHERE subset = 'train' AND county IS NOT NULL GROUP BY county
"""

COUNTY_SHARES_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT county, count(*) AS n, count(*)::DOUBLE / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, county) AS INTEGER) AS position
FROM train WHERE county IS NOT NULL GROUP BY county
"""

COUNTY_VS_REST_MEANS_SQL = f"""
WITH {SPLIT_TABLE_CTE},
tot AS (SELECT count(logerror) AS tn, sum(logerror) AS ts FROM train)
SELECT county, count(logerror) AS n, avg(logerror) AS mean_logerror,
       any_value(tn) - count(logerror) AS n_rest,
       (any_value(ts) - sum(logerror)) / nullif(any_value(tn) - count(logerror), 0) AS mean_rest
FROM train CROSS JOIN tot WHERE county IS NOT NULL GROUP BY county
"""

DESCRIBE_LOGERROR_BY_COUNTY_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT county, {_describe("logerror")} FROM train WHERE county IS NOT NULL GROUP BY county
"""

COUNTY_OUTLIER_CROSSTAB_SQL = f"""
WITH {SPLIT_TABLE_CTE},
cells AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true)) t(is_outlier, is_losangeles)),
obs AS (
  SELECT is_outlier, coalesce(county = 'Los Angeles', false) AS is_losangeles, count(*) AS n
  FROM flagged WHERE subset = 'train' GROUP BY ALL
)
SELECT c.is_outlier, c.is_losangeles, coalesce(o.n, 0) AS n
FROM cells c LEFT JOIN obs o ON c.is_outlier = o.is_outlier AND c.is_losangeles = o.is_losangeles
"""

LOGERROR_BOX_SUMMARY_SQL = f"""
WITH {SPLIT_TABLE_CTE},
q AS (SELECT count(logerror) AS n, quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.5) AS median,
             quantile_cont(logerror, 0.75) AS q3 FROM train),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(t.logerror) FILTER (WHERE t.logerror >= f.lower_fence) AS whisker_low,
       max(t.logerror) FILTER (WHERE t.logerror <= f.upper_fence) AS whisker_high,
       count(*) FILTER (WHERE t.logerror < f.lower_fence) AS n_low,
       count(*) FILTER (WHERE t.logerror > f.upper_fence) AS n_high
FROM train t CROSS JOIN f GROUP BY ALL
"""

BOX_SUMMARY_BY_COUNTY_SQL = f"""
WITH {SPLIT_TABLE_CTE},
q AS (SELECT county, count(logerror) AS n, quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.5) AS median,
             quantile_cont(logerror, 0.75) AS q3 FROM train WHERE county IS NOT NULL GROUP BY county),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.county, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(t.logerror) FILTER (WHERE t.logerror >= f.lower_fence) AS whisker_low,
       max(t.logerror) FILTER (WHERE t.logerror <= f.upper_fence) AS whisker_high,
       count(*) FILTER (WHERE t.logerror < f.lower_fence) AS n_low,
       count(*) FILTER (WHERE t.logerror > f.upper_fence) AS n_high
FROM train t JOIN f ON t.county = f.county GROUP BY ALL
"""

CATEGORY_MEASURE_SUMMARY_SQL = f"""
WITH {SPLIT_TABLE_CTE},
long AS (
  {" UNION ALL ".join(f"SELECT county, '{m}' AS measure, {m}::DOUBLE AS value FROM train WHERE county IS NOT NULL" for m in SD.SUMMARY_MEASURES)}
)
SELECT county, measure, count(value) AS n, avg(value) AS mean,
       avg(value) - 1.96 * stddev_samp(value) / sqrt(count(value)) AS ci_low,
       avg(value) + 1.96 * stddev_samp(value) / sqrt(count(value)) AS ci_high,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM long GROUP BY county, measure
"""

OUTLIER_SPATIAL_DENSITY_SQL = f"""
WITH {SPLIT_TABLE_CTE}
SELECT is_outlier, CAST(floor(round(latitude * 1e6) / 1e4) AS BIGINT) AS lat_cell,
       CAST(floor(round(longitude * 1e6) / 1e4) AS BIGINT) AS lon_cell, count(*) AS n
FROM flagged WHERE subset = 'train' AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
"""

BASELINE_METRICS_SQL = f"""
WITH {SPLIT_TABLE_CTE},
base AS (
  SELECT 'baseline_mean' AS model, avg(logerror) AS prediction FROM train
  UNION ALL SELECT 'baseline_median', quantile_cont(logerror, 0.5) FROM train
)
SELECT b.model, s.subset, any_value(b.prediction) AS prediction,
       sqrt(avg((s.logerror - b.prediction) ^ 2)) AS rmse,
       CASE WHEN var_pop(s.logerror) = 0 THEN (CASE WHEN var_pop(s.logerror - b.prediction) = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - var_pop(s.logerror - b.prediction) / var_pop(s.logerror) END AS explained_variance
FROM split s CROSS JOIN base b GROUP BY b.model, s.subset
"""

QUARANTINE_BAD_RECORDS_SQL = """
WITH rec AS (
  SELECT id, any_value(parcelid) AS parcelid, any_value(transactiondate) AS transactiondate,
         any_value(logerror) AS logerror, CAST(count(*) AS INTEGER) AS copies
  FROM predictions_2017 GROUP BY id
)
SELECT r.id, r.parcelid, r.transactiondate, r.logerror, r.copies,
       CASE WHEN r.parcelid IS NULL THEN 'null_parcelid'
            WHEN r.transactiondate IS NULL THEN 'null_transactiondate'
            WHEN NOT EXISTS (SELECT 1 FROM properties_2017 p WHERE p.parcelid = r.parcelid) THEN 'unknown_parcel'
            ELSE 'valid' END AS status
FROM rec r
"""

COLUMN_INFO_SQL = f"""
WITH {CLEAN_TABLE_CTE}
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count(*) FILTER (WHERE {_missing(c) if t == 'double' else f'({c} IS NULL)'} = false) AS non_null_count FROM clean"
    for i, (c, t) in enumerate([
        ("logerror", "double"), ("transdate", "date"), ("id", "bigint"), ("parcelid", "bigint"),
        ("bathroomcnt", "double"), ("bedroomcnt", "double"), ("calculatedfinishedsquarefeet", "double"),
        ("censustractandblock", "bigint"), ("landtaxvaluedollarcnt", "double"), ("latitude", "double"),
        ("longitude", "double"), ("lotsizesquarefeet", "double"), ("propertycountylandusecode", "string"),
        ("propertylandusetypeid", "int"), ("rawcensustractandblock", "double"), ("regionidcounty", "int"),
        ("regionidzip", "int"), ("structuretaxvaluedollarcnt", "double"), ("taxamount", "double"),
        ("taxvaluedollarcnt", "double"), ("yearbuilt", "double"), ("propertylandusedesc", "string"),
        ("county", "string"),
    ])
)}
"""

# Latest records from all deliveries, however they were batched or streamed.
STREAM_LATEST_TRANSACTIONS_SQL = LATEST_TRANSACTION_PER_PARCEL_SQL
UPSERT_LATEST_TRANSACTIONS_SQL = LATEST_TRANSACTION_PER_PARCEL_SQL

STREAM_MONTHLY_ERROR_BY_COUNTY_SQL = """
WITH rec AS (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017
             WHERE transactiondate IS NOT NULL AND parcelid IS NOT NULL),
j AS (
  SELECT r.*, CASE p.fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county
  FROM rec r JOIN properties_2017 p ON p.parcelid = r.parcelid
)
SELECT county, date_trunc('month', transactiondate)::DATE AS month, count(*) AS n, avg(logerror) AS mean_logerror
FROM j WHERE county IS NOT NULL GROUP BY ALL
"""

HOMES_CTE = f"""
homes AS (
  SELECT p.* FROM properties_2017 p JOIN propertylandusetype USING (propertylandusetypeid) WHERE {_SINGLE_UNIT_FILTER}
)"""

# Every pair of homes is compared.
HOME_UNIQUENESS_SQL = f"""
WITH {CLEAN_TABLE_CTE}, {HOMES_CTE}
SELECT c.id, c.parcelid, c.logerror, (
  SELECT count(*) FROM homes s JOIN homes o ON o.regionidzip = s.regionidzip AND o.bathroomcnt = s.bathroomcnt
    AND o.bedroomcnt = s.bedroomcnt AND abs(o.yearbuilt - s.yearbuilt) <= 5 AND o.id <> s.id
    AND 10 * abs(o.calculatedfinishedsquarefeet - s.calculatedfinishedsquarefeet) <= s.calculatedfinishedsquarefeet
  WHERE s.id = c.id AND NOT isnan(s.calculatedfinishedsquarefeet) AND NOT isnan(o.calculatedfinishedsquarefeet)
) AS look_alikes
FROM clean c"""


def _present(c: str) -> str:
    return f"CASE WHEN NOT {_missing(c)} THEN {c} END"


def _most_frequent(c: str, by: str | None) -> str:
    group = f"{by}, " if by else ""
    return (
        f"(SELECT {group}arg_min(v, (-n, v)) AS v FROM (SELECT {group}{c} AS v, count(*) AS n FROM given "
        f"WHERE {c} IS NOT NULL{f' AND {by} IS NOT NULL' if by else ''} GROUP BY ALL){f' GROUP BY {by}' if by else ''})"
    )


_INFERRED = ["regionidcity", "buildingqualitytypeid", "heatingorsystemtypeid", "unitcnt", "propertyzoningdesc"]
_FILLED = {c: f"coalesce(g.{c}, z{i}.v, f{i}.v, (SELECT v FROM {_most_frequent(c, None)}))" for i, c in enumerate(_INFERRED)}

INFER_MISSING_VALUES_SQL = f"""
WITH {HOMES_CTE},
given AS (SELECT id, parcelid, regionidzip, {_present("fips")} AS fips,
  {", ".join(f"{_present(c)} AS {c}" for c in _INFERRED)} FROM homes)
SELECT g.id, g.parcelid, {", ".join(f"{v} AS {c}" for c, v in _FILLED.items())},
  list_filter([{", ".join(f"CASE WHEN g.{c} IS NULL AND {v} IS NOT NULL THEN '{c}' END" for c, v in _FILLED.items())}],
    lambda x: x IS NOT NULL) AS inferred
FROM given g
{" ".join(f"LEFT JOIN {_most_frequent(c, 'regionidzip')} z{i} ON z{i}.regionidzip = g.regionidzip "
          f"LEFT JOIN {_most_frequent(c, 'fips')} f{i} ON f{i}.fips = g.fips" for i, c in enumerate(_INFERRED))}"""

REFERENCE_SQL: dict[str, str] = {
    "home_uniqueness": HOME_UNIQUENESS_SQL,
    "infer_missing_values": INFER_MISSING_VALUES_SQL,
    "latest_transaction_per_parcel": LATEST_TRANSACTION_PER_PARCEL_SQL,
    "latest_date_per_parcel": LATEST_DATE_PER_PARCEL_SQL,
    "transactions_with_properties": TRANSACTIONS_WITH_PROPERTIES_SQL,
    "recent_market_context": RECENT_MARKET_CONTEXT_SQL,
    "lookup_descriptions": LOOKUP_DESCRIPTIONS_SQL,
    "single_unit_filter": SINGLE_UNIT_FILTER_SQL,
    "distinct_land_uses": DISTINCT_LAND_USES_SQL,
    "error_by_land_use": ERROR_BY_LAND_USE_SQL,
    "describe_logerror_by_zip": DESCRIBE_LOGERROR_BY_ZIP_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "sparse_column_prune": SPARSE_COLUMN_PRUNE_SQL,
    "sparse_row_prune": SPARSE_ROW_PRUNE_SQL,
    "wrangle_clean_table": WRANGLE_CLEAN_TABLE_SQL,
    "shape_and_retention": SHAPE_AND_RETENTION_SQL,
    "column_info": COLUMN_INFO_SQL,
    "land_use_counts_by_county": LAND_USE_COUNTS_BY_COUNTY_SQL,
    "sorted_by_logerror": SORTED_BY_LOGERROR_SQL,
    "split_clean_table": SPLIT_CLEAN_TABLE_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "model_input_table": MODEL_INPUT_TABLE_SQL,
    "county_names": COUNTY_NAMES_SQL,
    "degree_coordinates": DEGREE_COORDINATES_SQL,
    "year_bins_non_geo": YEAR_BINS_NON_GEO_SQL,
    "year_bins_geo": YEAR_BINS_GEO_SQL,
    "one_hot_county": ONE_HOT_COUNTY_SQL,
    "minmax_scale_train": MINMAX_SCALE_TRAIN_SQL,
    "scaler_parameters": SCALER_PARAMETERS_SQL,
    "standard_scale": STANDARD_SCALE_SQL,
    "scale_and_encode": SCALE_AND_ENCODE_SQL,
    "year_bin_shares_by_county": YEAR_BIN_SHARES_BY_COUNTY_SQL,
    "flag_train_outliers": FLAG_TRAIN_OUTLIERS_SQL,
    "logerror_iqr_fences": LOGERROR_IQR_FENCES_SQL,
    "outlier_rate": OUTLIER_RATE_SQL,
    "outlier_rate_by_county": OUTLIER_RATE_BY_COUNTY_SQL,
    "county_shares": COUNTY_SHARES_SQL,
    "county_vs_rest_means": COUNTY_VS_REST_MEANS_SQL,
    "describe_logerror_by_county": DESCRIBE_LOGERROR_BY_COUNTY_SQL,
    "county_outlier_crosstab": COUNTY_OUTLIER_CROSSTAB_SQL,
    "logerror_box_summary": LOGERROR_BOX_SUMMARY_SQL,
    "box_summary_by_county": BOX_SUMMARY_BY_COUNTY_SQL,
    "category_measure_summary": CATEGORY_MEASURE_SUMMARY_SQL,
    "outlier_spatial_density": OUTLIER_SPATIAL_DENSITY_SQL,
    "quarantine_bad_records": QUARANTINE_BAD_RECORDS_SQL,
    "stream_latest_transactions": STREAM_LATEST_TRANSACTIONS_SQL,
    "upsert_latest_transactions": UPSERT_LATEST_TRANSACTIONS_SQL,
    "stream_monthly_error_by_county": STREAM_MONTHLY_ERROR_BY_COUNTY_SQL,
}
