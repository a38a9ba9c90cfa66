"""Declared schemas and readers for the valuation-error tables.

Readers always pass a schema, so types never depend on what a file happens to hold and
a column projection reaches the Parquet scan as a pruned ``ReadSchema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelscope.session import join_path

# Sale records: one row per delivered record; re-deliveries repeat an id.
PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parcelid", T.LongType()),
        T.StructField("logerror", T.DoubleType()),
        T.StructField("transactiondate", T.DateType()),
    ]
)

# Parcel attributes in table order: id, parcelid, then the rest alphabetically.
PROPERTIES_COLUMNS = [
    ("id", T.LongType()),
    ("parcelid", T.LongType()),
    ("airconditioningtypeid", T.IntegerType()),
    ("architecturalstyletypeid", T.IntegerType()),
    ("assessmentyear", T.IntegerType()),
    ("basementsqft", T.DoubleType()),
    ("bathroomcnt", T.DoubleType()),
    ("bedroomcnt", T.DoubleType()),
    ("buildingclasstypeid", T.IntegerType()),
    ("buildingqualitytypeid", T.IntegerType()),
    ("calculatedbathnbr", T.DoubleType()),
    ("calculatedfinishedsquarefeet", T.DoubleType()),
    ("censustractandblock", T.LongType()),
    ("decktypeid", T.IntegerType()),
    ("finishedfloor1squarefeet", T.DoubleType()),
    ("finishedsquarefeet12", T.DoubleType()),
    ("finishedsquarefeet13", T.DoubleType()),
    ("finishedsquarefeet15", T.DoubleType()),
    ("finishedsquarefeet50", T.DoubleType()),
    ("finishedsquarefeet6", T.DoubleType()),
    ("fips", T.DoubleType()),
    ("fireplacecnt", T.DoubleType()),
    ("fireplaceflag", T.DoubleType()),
    ("fullbathcnt", T.DoubleType()),
    ("garagecarcnt", T.DoubleType()),
    ("garagetotalsqft", T.DoubleType()),
    ("hashottuborspa", T.DoubleType()),
    ("heatingorsystemtypeid", T.IntegerType()),
    ("landtaxvaluedollarcnt", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("lotsizesquarefeet", T.DoubleType()),
    ("numberofstories", T.DoubleType()),
    ("poolcnt", T.DoubleType()),
    ("poolsizesum", T.DoubleType()),
    ("pooltypeid10", T.IntegerType()),
    ("pooltypeid2", T.IntegerType()),
    ("pooltypeid7", T.IntegerType()),
    ("propertycountylandusecode", T.StringType()),
    ("propertylandusetypeid", T.IntegerType()),
    ("propertyzoningdesc", T.StringType()),
    ("rawcensustractandblock", T.DoubleType()),
    ("regionidcity", T.IntegerType()),
    ("regionidcounty", T.IntegerType()),
    ("regionidneighborhood", T.IntegerType()),
    ("regionidzip", T.IntegerType()),
    ("roomcnt", T.DoubleType()),
    ("storytypeid", T.IntegerType()),
    ("structuretaxvaluedollarcnt", T.DoubleType()),
    ("taxamount", T.DoubleType()),
    ("taxdelinquencyflag", T.StringType()),
    ("taxdelinquencyyear", T.IntegerType()),
    ("taxvaluedollarcnt", T.DoubleType()),
    ("threequarterbathnbr", T.DoubleType()),
    ("typeconstructiontypeid", T.IntegerType()),
    ("unitcnt", T.DoubleType()),
    ("yardbuildingsqft17", T.DoubleType()),
    ("yardbuildingsqft26", T.DoubleType()),
    ("yearbuilt", T.DoubleType()),
]
PROPERTIES_SCHEMA = T.StructType([T.StructField(n, t) for n, t in PROPERTIES_COLUMNS])

# The seven code lookups as (table, key column, description column), in the order their
# descriptions follow the property columns in the raw table.
LOOKUPS = [
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
]


def lookup_schema(key: str, desc: str) -> T.StructType:
    return T.StructType([T.StructField(key, T.IntegerType()), T.StructField(desc, T.StringType())])


SCHEMAS: dict[str, T.StructType] = {
    "predictions_2017": PREDICTIONS_SCHEMA,
    "properties_2017": PROPERTIES_SCHEMA,
    **{table: lookup_schema(key, desc) for table, key, desc in LOOKUPS},
}


def table_path(base_dir: str, name: str) -> str:
    return join_path(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (one Parquet file or folder per table)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "predictions_2017")


def read_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "properties_2017")


def read_lookups(spark: SparkSession, base_dir: str) -> list[tuple[DataFrame, str, str]]:
    """The seven lookups as ``(frame, key, description)`` in raw-table order."""
    return [(read_table(spark, base_dir, table), key, desc) for table, key, desc in LOOKUPS]
