"""Profiles of the property tax roll and the landed sales log: missing
values, zeros, value counts, quantile fences, column summaries and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.operators import profile
from tidepool.sources.tables import load


def properties(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "property_records")


def count_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.count_values(properties(spark, folder), exclude=("id", "parcelid"))


def nulls_by_col_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.nulls_by_col(properties(spark, folder))


def cols_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.cols_missing(properties(spark, folder))


def missing_zero_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_zero_values_table(properties(spark, folder))


def iqr_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    df = properties(spark, folder)
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return profile.iqr_bounds(df, doubles, m=1.5)


def table_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_profile(properties(spark, folder))


def approx_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles and quartiles of home value per county code from mergeable
    sketches with rank error at most n / 10000."""
    return profile.approx_quantiles(
        properties(spark, folder),
        "taxvaluedollarcnt",
        [0.1, 0.25, 0.5, 0.75, 0.9],
        ["p10", "q1", "median", "q3", "p90"],
        by=["fips"],
    )


def approx_distinct_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_distinct_profile(load(spark, folder, "store_sales"))


# --- reference SQL (DuckDB) --------------------------------------------------

# Columns of the landed property table; the two text columns are listed apart.
PROPERTY_TEXT_COLUMNS = ["propertycountylandusecode", "propertyzoningdesc"]
PROPERTY_COLUMNS = [
    "id", "parcelid", "airconditioningtypeid", "architecturalstyletypeid", "basementsqft",
    "bathroomcnt", "bedroomcnt", "buildingclasstypeid", "buildingqualitytypeid", "calculatedbathnbr",
    "calculatedfinishedsquarefeet", "finishedsquarefeet12", "fips", "fireplacecnt", "fullbathcnt",
    "garagecarcnt", "heatingorsystemtypeid", "latitude", "longitude", "lotsizesquarefeet", "poolcnt",
    "propertycountylandusecode", "propertylandusetypeid", "propertyzoningdesc",
    "rawcensustractandblock", "regionidcity", "regionidcounty", "regionidzip", "roomcnt",
    "storytypeid", "threequarterbathnbr", "typeconstructiontypeid", "unitcnt", "yearbuilt",
    "numberofstories", "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "assessmentyear",
    "landtaxvaluedollarcnt", "taxamount", "censustractandblock",
]
_NUMERIC = [c for c in PROPERTY_COLUMNS if c not in PROPERTY_TEXT_COLUMNS]
_DOUBLES = [c for c in _NUMERIC if c not in ("id", "parcelid")]


def _type_of(c: str) -> str:
    return "string" if c in PROPERTY_TEXT_COLUMNS else "bigint" if c in ("id", "parcelid") else "double"


NULLS_BY_COL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL OR isnan({c}::DOUBLE) IS TRUE) AS number_missing_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}::DOUBLE) IS TRUE) / count(*) AS percent_rows_missing "
    "FROM property_records"
    if c not in PROPERTY_TEXT_COLUMNS
    else f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS number_missing_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS percent_rows_missing FROM property_records"
    for c in PROPERTY_COLUMNS
)

COLS_MISSING_SQL = (
    "SELECT num_cols_missing::INT AS num_cols_missing, count(*) AS num_rows, "
    f"num_cols_missing / {len(PROPERTY_COLUMNS)} AS pct_cols_missing FROM (SELECT "
    + " + ".join(f"({c} IS NULL)::INT" for c in PROPERTY_COLUMNS)
    + " AS num_cols_missing FROM property_records) GROUP BY num_cols_missing"
)

MISSING_ZERO_VALUES_TABLE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, {"count(*) FILTER (WHERE " + c + " = 0)" if c not in PROPERTY_TEXT_COLUMNS else "0::BIGINT"} AS zero_values,
       count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 1) AS pct_null,
       {"count(*) FILTER (WHERE " + c + " = 0)" if c not in PROPERTY_TEXT_COLUMNS else "0"} + count(*) FILTER (WHERE {c} IS NULL) AS total_zero_null,
       round_even(100.0 * ({"count(*) FILTER (WHERE " + c + " = 0)" if c not in PROPERTY_TEXT_COLUMNS else "0"} + count(*) FILTER (WHERE {c} IS NULL)) / count(*), 1) AS pct_zero_null,
       '{_type_of(c)}' AS data_type
FROM property_records"""
    for c in PROPERTY_COLUMNS
)

COUNT_VALUES_SQL = " UNION ALL ".join(
    (
        f"SELECT '{c}' AS column, {c} AS value_text, NULL::DOUBLE AS value_num, count(*) AS count "
        f"FROM property_records WHERE {c} IS NOT NULL GROUP BY {c}"
    )
    if c in PROPERTY_TEXT_COLUMNS
    else (
        f"SELECT '{c}' AS column, NULL::VARCHAR AS value_text, {c}::DOUBLE AS value_num, count(*) AS count "
        f"FROM property_records WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE) GROUP BY {c}"
    )
    for c in PROPERTY_COLUMNS
    if c not in ("id", "parcelid")
)

IQR_BOUNDS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count({c}) AS n, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3,
       quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS upper,
       quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lower
FROM property_records"""
    for c in _DOUBLES
)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    (
        f"""SELECT '{c}' AS column, '{_type_of(c)}' AS data_type, count(*) AS rows, count({c}) AS non_null,
       count(DISTINCT {c}) AS distinct, avg({c}) AS mean, stddev_samp({c}) AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3,
       max({c})::DOUBLE AS max FROM property_records"""
    )
    if c not in PROPERTY_TEXT_COLUMNS
    else (
        f"""SELECT '{c}', 'string', count(*), count({c}), count(DISTINCT {c}), NULL::DOUBLE, NULL::DOUBLE,
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM property_records"""
    )
    for c in PROPERTY_COLUMNS
)
