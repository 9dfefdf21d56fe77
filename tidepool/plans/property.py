"""Property tax roll: the 2017 sales extract, two cleaning variants, derived
features, reproducible splits, scaling, and a saved copy of the extract.

The extract joins sales to properties and decodes seven type-code lookups; the
cleaners filter to single-unit homes, drop sparse columns and rows, label the
county, fill, cap and (in the full variant) cast, rename and add labels. Step
order matters: null thresholds and quartiles are computed on the rows that
survive the earlier steps.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.binning import bin_fixed, quantile_labels
from tidepool.operators.columns import cast_columns, remove_columns, rename_columns, require_columns, select_by_type, text_columns
from tidepool.operators.joins import attach_one_row, decode_lookups
from tidepool.operators.missing import drop_based_on_pct, fill_by_column, handle_missing_values
from tidepool.operators.nearest import nearest_sales
from tidepool.session import input_dir, job_dir
from tidepool.sources import store
from tidepool.sources.tables import load, nan_to_null, read_table

# The seven lookup kinds of the tax roll, in output order.
LOOKUP_KINDS = [
    "airconditioning",
    "architecturalstyle",
    "buildingclass",
    "heatingorsystem",
    "propertylanduse",
    "story",
    "typeconstruction",
]


# --- extract ---------------------------------------------------------------


def latest_sales(transactions: DataFrame) -> DataFrame:
    """Latest transaction date per (parcel, logerror). ISO text sorts as dates."""
    return transactions.groupBy("parcelid", "logerror").agg(
        F.max("transactiondate").alias("transactiondate")
    )


def extract(properties: DataFrame, transactions: DataFrame, codes: DataFrame, year: str = "2017") -> DataFrame:
    """One row per property and sale of ``year`` with its type descriptions.

    Sales are reduced to the latest date per (parcel, logerror) before the
    year test. Sales of earlier years can't be the latest of a pair that passes
    it, so they are left out at the scan.
    """
    sales = latest_sales(transactions.where(F.col("transactiondate") >= year))
    sales = sales.where(F.col("transactiondate").startswith(year))
    props = properties.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    joined = props.join(sales, "parcelid", "inner")
    decoded = decode_lookups(joined, codes, LOOKUP_KINDS)
    return decoded.select(
        *properties.columns,
        "logerror",
        "transactiondate",
        *[f"{k}desc" for k in LOOKUP_KINDS],
    )


def property_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Property records with coordinates, sales and type codes.

    The coordinates are tested before NaN becomes null, or the test would not
    reach the Parquet scan."""
    located = read_table(spark, folder, "property_records").where("latitude is not null and longitude is not null")
    return (
        nan_to_null(located),
        load(spark, folder, "parcel_transactions"),
        load(spark, folder, "type_codes"),
    )


def extract_from(spark: SparkSession, folder: str) -> DataFrame:
    """The extract of the tables in ``folder``, saved once per input.

    Cleaning, splitting and exploration all start from the extract; saving
    it under the shared folder (reused while the input files are unchanged)
    cuts the lineage every later step would otherwise recompute.
    """
    inputs = property_inputs(spark, folder)
    tag = store.input_fingerprint(*inputs)
    path = store.save_or_reuse(extract(*inputs), job_dir(spark, "property_extract"), tag)
    return spark.read.parquet(path)


# --- cleaning --------------------------------------------------------------


def county_label(fips):
    """County name of a FIPS code; anything else, null included, is Ventura."""
    return (
        F.when(fips == 6037, F.lit("Los_Angeles"))
        .when(fips == 6059, F.lit("Orange"))
        .otherwise(F.lit("Ventura"))
    )


def single_unit_filter(df: DataFrame, land_use: list[int], min_area: float) -> DataFrame:
    return df.where(
        F.col("propertylandusetypeid").isin(land_use)
        & (F.col("bedroomcnt") > 0)
        & (F.col("bathroomcnt") > 0)
        & ((F.col("unitcnt") <= 1) | F.col("unitcnt").isNull())
        & (F.col("calculatedfinishedsquarefeet") > min_area)
    )


# Columns both cleaners remove after labelling the county.
BASIC_DROPS = [
    "id",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "heatingorsystemtypeid",
    "propertycountylandusecode",
    "propertylandusetypeid",
    "propertyzoningdesc",
    "censustractandblock",
    "propertylandusedesc",
]
# Land-use ids of single-unit homes kept by the basic cleaner.
BASIC_LAND_USE = [261, 262, 263, 264, 266, 268, 273, 276, 279]
# Fill values of the basic cleaner.
BASIC_FILLS = {
    "unitcnt": 1.0,
    "heatingorsystemdesc": "None",
    "lotsizesquarefeet": 7313.0,
    "buildingqualitytypeid": 6.0,
}


def clean_basic(ext: DataFrame) -> DataFrame:
    """Single-unit homes: filter, drop sparse columns then rows (rounded
    thresholds), label the county, drop ids and codes, fill, cap the value,
    then drop rows with any null."""
    df = single_unit_filter(ext, BASIC_LAND_USE, 350)
    df = handle_missing_values(df, 0.5, 0.70)
    require_columns(df, ["fips", *BASIC_DROPS, *BASIC_FILLS, "taxvaluedollarcnt"], "basic cleaning")
    df = df.withColumn("county", county_label(F.col("fips")))
    df = remove_columns(df, BASIC_DROPS)
    df = fill_by_column(df, BASIC_FILLS)
    df = df.where(F.col("taxvaluedollarcnt") < 5_000_000)
    return df.dropna(how="any")


# Land-use ids of the full cleaner, its extra drops, fills, casts and renames.
FULL_LAND_USE = [260, 261, 262, 263, 264, 265, 266, 267, 268, 269, 273, 275, 276, 279]
FULL_DROPS = BASIC_DROPS + ["heatingorsystemdesc", "assessmentyear", "regionidcounty"]
FULL_FILLS = {"unitcnt": 1.0, "lotsizesquarefeet": 7265.0, "buildingqualitytypeid": 7.0}
FULL_INT_COLUMNS = [
    "fips",
    "buildingqualitytypeid",
    "bedroomcnt",
    "roomcnt",
    "home_age",
    "yearbuilt",
    "regionidzip",
    "unitcnt",
]
FULL_RENAMES = {
    "bathroomcnt": "bathrooms",
    "bedroomcnt": "bedrooms",
    "buildingqualitytypeid": "property_quality",
    "calculatedfinishedsquarefeet": "sqft",
    "lotsizesquarefeet": "lot_sqft",
    "regionidzip": "zip_code",
    "landtaxvaluedollarcnt": "land_value",
    "structuretaxvaluedollarcnt": "structure_value",
    "taxvaluedollarcnt": "home_value",
}


def clean_full(ext: DataFrame, age_year: int = 2021) -> DataFrame:
    """Second cleaning variant: wider land-use set, area over 500, unrounded
    null thresholds with parcelid as a row label, more drops, caps on value
    and area, home age, integer casts, renames and logerror quartile labels."""
    df = single_unit_filter(ext, FULL_LAND_USE, 500)
    df = drop_based_on_pct(df, 0.6, 0.7, label="parcelid")
    require_columns(
        df,
        ["fips", *FULL_DROPS, *FULL_FILLS, "taxvaluedollarcnt", "yearbuilt", "logerror", *FULL_RENAMES],
        "full cleaning",
    )
    df = df.withColumn("county", county_label(F.col("fips")))
    df = remove_columns(df, FULL_DROPS)
    df = fill_by_column(df, FULL_FILLS)
    df = df.dropna(how="any")
    df = df.where((F.col("taxvaluedollarcnt") < 5_000_000) & (F.col("calculatedfinishedsquarefeet") < 12_500))
    df = df.withColumn("home_age", F.lit(float(age_year)) - F.col("yearbuilt"))
    df = cast_columns(df, {c: "bigint" for c in FULL_INT_COLUMNS})
    df = rename_columns(df, FULL_RENAMES)
    return quantile_labels(df, "logerror", "logerror_quartiles")


def logerror_quartiles(ext: DataFrame) -> DataFrame:
    """Quartile label of every sale's valuation error."""
    return quantile_labels(ext, "logerror", "logerror_quartiles").select(
        "id", "logerror", "logerror_quartiles"
    )


# --- features --------------------------------------------------------------

# Edges and labels of the fixed bins of the feature step.
AGE_EDGES = [0, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120, 130, 140]
AGE_LABELS = [0, 0.066, 0.133, 0.20, 0.266, 0.333, 0.40, 0.466, 0.533, 0.60, 0.666, 0.733, 0.8, 0.866, 0.933]
TENTHS = [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
ACRES_EDGES = [0, 0.10, 0.15, 0.25, 0.5, 1, 5, 10, 20, 50, 200]
SQFT_EDGES = [0, 800, 1000, 1250, 1500, 2000, 2500, 3000, 4000, 7000, 12000]
STRUCTURE_DOLLAR_EDGES = [0, 25, 50, 75, 100, 150, 200, 300, 500, 1000, 1500]
LOT_DOLLAR_EDGES = [0, 1, 5, 20, 50, 100, 250, 500, 1000, 1500, 2000]
# regionidcity of the city flagged by ``cola``.
CITY_ID = 12447


def dbl(labels) -> list[float]:
    return [float(x) for x in labels]


def features(df: DataFrame, year: int = 2017) -> DataFrame:
    """Age, acres and price-per-area measures, their bins, the bath-to-bed
    ratio and the city flag, in one projection. Division by zero gives null."""
    age = F.lit(float(year)) - F.col("yearbuilt")
    acres = F.col("lotsizesquarefeet") / F.lit(43560.0)
    sdps = F.try_divide(F.col("structuretaxvaluedollarcnt"), F.col("calculatedfinishedsquarefeet"))
    ldps = F.try_divide(F.col("landtaxvaluedollarcnt"), F.col("lotsizesquarefeet"))
    out = df.withColumns(
        {
            "age": age,
            "acres": acres,
            "structure_dollar_per_sqft": sdps,
            "land_dollar_per_sqft": ldps,
        }
    )
    return out.select(
        *df.columns,
        "age",
        bin_fixed(F.col("age"), AGE_EDGES, dbl(AGE_LABELS)).alias("age_bin"),
        "acres",
        bin_fixed(F.col("acres"), ACRES_EDGES, dbl(TENTHS)).alias("acres_bin"),
        bin_fixed(F.col("calculatedfinishedsquarefeet"), SQFT_EDGES, dbl(TENTHS)).alias("sqft_bin"),
        "structure_dollar_per_sqft",
        bin_fixed(F.col("structure_dollar_per_sqft"), STRUCTURE_DOLLAR_EDGES, dbl(TENTHS)).alias(
            "structure_dollar_sqft_bin"
        ),
        "land_dollar_per_sqft",
        bin_fixed(F.col("land_dollar_per_sqft"), LOT_DOLLAR_EDGES, dbl(TENTHS)).alias("lot_dollar_sqft_bin"),
        F.try_divide(F.col("bathroomcnt"), F.col("bedroomcnt")).alias("bath_bed_ratio"),
        F.when(F.col("regionidcity") == CITY_ID, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("cola"),
    )


# --- splits and scaling ----------------------------------------------------

HASH_SPACE = 16**15


def split_hash(key, seed: int):
    """Integer of the first 15 hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(20,0)").cast("long")


def split_column(key, seed: int = 3210, train: float = 0.56, validate: float = 0.80):
    """'train', 'validate' or 'test' from a seeded hash of the key, so the
    same key always lands in the same split whatever the partitioning."""
    h = split_hash(key, seed)
    t1 = -(-Fraction(train).limit_denominator(10**6) * HASH_SPACE // 1)
    t2 = -(-Fraction(validate).limit_denominator(10**6) * HASH_SPACE // 1)
    return (
        F.when(h < F.lit(int(t1)), F.lit("train"))
        .when(h < F.lit(int(t2)), F.lit("validate"))
        .otherwise(F.lit("test"))
    )


def split(df: DataFrame, key: str = "parcelid", seed: int = 3210) -> DataFrame:
    return df.withColumn("split", split_column(F.col(key), seed))


def features_and_target(df: DataFrame, target: str = "taxvaluedollarcnt", key: str = "parcelid"):
    """(features without the target, target with the key) of a split table."""
    return df.drop(target), df.select(key, target)


def scale_columns(df: DataFrame, exclude=("parcelid",)) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if f.dataType.simpleString() in ("double", "int", "bigint", "float", "smallint")
        and f.name not in exclude
    ]


def train_min_max(df: DataFrame, columns: list[str], split_col: str = "split") -> DataFrame:
    """One-row table of the train split's min and max of every column."""
    train = df.where(F.col(split_col) == "train")
    return train.agg(
        *[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in columns],
        *[F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in columns],
    )


def min_max_scale(df: DataFrame, split_col: str = "split", exclude=("parcelid",)):
    """Scale numeric columns of every split by the train min and max.

    Returns (scaled rows, long table of column, min, max). Values are not
    clipped; a zero range subtracts the minimum only.
    """
    columns = scale_columns(df, exclude)
    stats = train_min_max(df, columns, split_col)
    joined = attach_one_row(df, stats)
    scaled = {}
    for c in columns:
        lo, hi = F.col(f"{c}__min"), F.col(f"{c}__max")
        x = F.col(c).cast("double")
        scaled[c] = F.when(hi == lo, x - lo).otherwise((x - lo) / (hi - lo))
    out = joined.withColumns(scaled).select(*df.columns)
    long = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max"),
                    )
                    for c in columns
                ]
            )
        )
    )
    return out, long


def model_matrix(
    splits: DataFrame, target: str = "taxvaluedollarcnt", key: str = "parcelid", dates: tuple[str, ...] = ("transactiondate",)
) -> tuple[DataFrame, DataFrame]:
    """(the rows as arrays of numbers, the name of every place in the arrays).

    Columns are chosen by type. Numbers are scaled by the train split's minimum
    and maximum. Text gives an indicator for each value that the train split
    has, in order of code points; other values and nulls give 0 in all of them.
    A null number stays null. The values are learned as one row of lists and
    attached to the rows, so they never pass through the driver; there are no
    more of them than entries in each row's array."""
    numbers = [c for c in select_by_type(splits, "other").columns if c not in (key, target)]
    texts = [c for c in text_columns(splits) if c not in (*dates, "split")]
    scaled, _ = min_max_scale(splits, exclude=(key, target))
    train = splits.where(F.col("split") == "train")
    levels = train.agg(*[F.array_sort(F.collect_set(c)).alias(f"{c}__levels") for c in texts] or [F.count("*")])

    def indicators(c: str) -> Column:
        return F.transform(f"{c}__levels", lambda level: level.eqNullSafe(F.col(c)).cast("double"))

    features = F.concat(F.array(*[F.col(c).cast("double") for c in numbers]), *map(indicators, texts))
    rows = attach_one_row(scaled, levels).select(key, "split", F.col(target).alias("target"), features.alias("features"))

    def labels(c: str) -> Column:
        return F.transform(f"{c}__levels", lambda level: F.concat(F.lit(f"{c}="), level))

    all_names = F.concat(F.array(*map(F.lit, numbers)).cast("array<string>"), *map(labels, texts))
    names = levels.select(F.posexplode(all_names).alias("place", "feature"))
    return rows, names


# --- jobs ------------------------------------------------------------------


def property_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the extract and save it (reusing the saved copy of this input)."""
    return extract_from(spark, folder)


def cached_extract(spark: SparkSession, folder: str, table: str, refresh: bool = False) -> DataFrame:
    """The extract served from a saved copy at ``table``.

    A complete copy is returned as saved unless ``refresh`` is set; otherwise,
    or when no complete copy exists (a stopped write leaves none), the extract
    is rebuilt, saved as a new version and the saved copy re-read.
    """
    if not refresh:
        current = store.latest_version(spark, table)
        if current is not None:
            return spark.read.parquet(current)
    path = store.write_version(extract(*property_inputs(spark, folder)), table)
    return spark.read.parquet(path)


def property_cache_job(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """The extract of this folder from its saved copy, rebuilt on ``refresh``."""
    return cached_extract(spark, folder, input_dir(spark, "property_cache", folder), refresh=refresh)


def clean_basic_from(spark: SparkSession, folder: str) -> DataFrame:
    return clean_basic(extract_from(spark, folder))


def property_clean_basic_job(spark: SparkSession, folder: str) -> DataFrame:
    path = store.write_version(clean_basic_from(spark, folder), job_dir(spark, "property_clean_basic"))
    return spark.read.parquet(path)


def property_clean_full_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_full(extract_from(spark, folder))


def drop_based_on_pct_job(spark: SparkSession, folder: str) -> DataFrame:
    return drop_based_on_pct(extract_from(spark, folder), 0.6, 0.7, label="parcelid")


def logerror_quartiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return logerror_quartiles(extract_from(spark, folder))


def features_from(spark: SparkSession, folder: str) -> DataFrame:
    return features(clean_basic_from(spark, folder))


def property_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return features_from(spark, folder)


def split_from(spark: SparkSession, folder: str) -> DataFrame:
    """Featured properties with their split, saved once per input as one
    table partitioned by split, so reading one split prunes the others."""
    inputs = property_inputs(spark, folder)
    tag = store.input_fingerprint(*inputs)

    def build() -> DataFrame:
        return split(features(clean_basic(extract_from(spark, folder))))

    path = store.build_or_reuse(
        spark, job_dir(spark, "property_split") + "/splits", tag, build, partition_by=("split",)
    )
    saved = spark.read.parquet(path)
    # Partition columns are read last; restore the split as the last column.
    return saved.select(*[c for c in saved.columns if c != "split"], "split")


def train_from(spark: SparkSession, folder: str) -> DataFrame:
    return split_from(spark, folder).where(F.col("split") == "train")


def property_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split and save train, validate and test (one table partitioned by
    split), plus features-without-target and target tables of each."""
    base = job_dir(spark, "property_split")
    saved = split_from(spark, folder)
    x, _ = features_and_target(saved)
    store.write_version(x, f"{base}/features", partition_by=("split",))
    y = saved.select("parcelid", "taxvaluedollarcnt", "split")
    store.write_version(y, f"{base}/target", partition_by=("split",))
    return saved


def property_min_max_job(spark: SparkSession, folder: str) -> DataFrame:
    scaled, stats = min_max_scale(split_from(spark, folder))
    store.write_version(stats, job_dir(spark, "property_min_max") + "/train_min_max")
    return scaled


def property_model_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The model matrix of the split properties; the feature names are saved beside it."""
    matrix, names = model_matrix(split_from(spark, folder))
    out = job_dir(spark, "property_model_matrix")
    store.write_version(names, f"{out}/features")
    return matrix


def located(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Rows with usable coordinates, as ``latitude`` and ``longitude`` in degrees."""
    degrees = {c: F.col(c) / 1e6 for c in ("latitude", "longitude")}
    placed = df.withColumns(degrees).where("latitude between -90 and 90 and longitude between -180 and 180")
    return placed.select("id", "parcelid", "latitude", "longitude", *columns)


def property_nearest_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the valuation error of every property, sold or not, by the mean of its five nearest sales."""
    sales = located(extract_from(spark, folder).where("logerror is not null"), F.col("logerror").alias("value"))
    homes = located(load(spark, folder, "property_records"))
    found = nearest_sales(homes, sales, job_dir(spark, "property_nearest_sales"))
    total = F.aggregate("nearest.value", F.lit(0.0), lambda so_far, x: so_far + x)
    return found.select(
        "id",
        "parcelid",
        F.col("nearest.id").alias("sale_ids"),
        F.try_divide(total, F.size("nearest")).alias("mean_logerror"),
        F.try_element_at("nearest.metres", F.lit(-1)).alias("farthest_m"),
    )


# --- reference SQL (DuckDB) --------------------------------------------------

EXTRACT_SQL_CTE = """extract AS (
  WITH sales AS (
    SELECT parcelid, logerror, max(transactiondate) AS transactiondate
    FROM parcel_transactions GROUP BY parcelid, logerror
  )
  SELECT p.*, s.logerror, s.transactiondate,
    (SELECT description FROM type_codes t WHERE t.kind = 'airconditioning' AND t.type_id = p.airconditioningtypeid) AS airconditioningdesc,
    (SELECT description FROM type_codes t WHERE t.kind = 'architecturalstyle' AND t.type_id = p.architecturalstyletypeid) AS architecturalstyledesc,
    (SELECT description FROM type_codes t WHERE t.kind = 'buildingclass' AND t.type_id = p.buildingclasstypeid) AS buildingclassdesc,
    (SELECT description FROM type_codes t WHERE t.kind = 'heatingorsystem' AND t.type_id = p.heatingorsystemtypeid) AS heatingorsystemdesc,
    (SELECT description FROM type_codes t WHERE t.kind = 'propertylanduse' AND t.type_id = p.propertylandusetypeid) AS propertylandusedesc,
    (SELECT description FROM type_codes t WHERE t.kind = 'story' AND t.type_id = p.storytypeid) AS storydesc,
    (SELECT description FROM type_codes t WHERE t.kind = 'typeconstruction' AND t.type_id = p.typeconstructiontypeid) AS typeconstructiondesc
  FROM property_records p JOIN sales s USING (parcelid)
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND s.transactiondate LIKE '2017%'
)"""

PROPERTY_EXTRACT_SQL = f"WITH {EXTRACT_SQL_CTE} SELECT * FROM extract"

LOGERROR_QUARTILES_SQL = f"""
WITH {EXTRACT_SQL_CTE},
edges AS (
  SELECT quantile_cont(logerror, 0.25) AS e1, quantile_cont(logerror, 0.5) AS e2,
         quantile_cont(logerror, 0.75) AS e3 FROM extract
)
SELECT id, logerror,
       CASE WHEN logerror <= e1 THEN 'q1' WHEN logerror <= e2 THEN 'q2'
            WHEN logerror <= e3 THEN 'q3' ELSE 'q4' END AS logerror_quartiles
FROM extract, edges
"""

# The basic cleaner's result at the documented null shares, where the
# null rule keeps exactly these columns of the extract.
_BASIC_KEPT = [
    "parcelid", "bathroomcnt", "bedroomcnt", "buildingqualitytypeid", "calculatedfinishedsquarefeet",
    "fips", "latitude", "longitude", "lotsizesquarefeet", "rawcensustractandblock", "regionidcity",
    "regionidcounty", "regionidzip", "roomcnt", "unitcnt", "yearbuilt", "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt", "assessmentyear", "landtaxvaluedollarcnt", "taxamount", "logerror",
    "transactiondate", "heatingorsystemdesc",
]
_BASIC_ALL_KEPT = _BASIC_KEPT + [
    "id", "calculatedbathnbr", "finishedsquarefeet12", "fullbathcnt", "heatingorsystemtypeid",
    "propertycountylandusecode", "propertylandusetypeid", "propertyzoningdesc",
    "censustractandblock", "propertylandusedesc",
]
_BASIC_NONNULL = " + ".join(f"({c} IS NOT NULL)::INT" for c in _BASIC_ALL_KEPT)

CLEAN_BASIC_SQL_CTE = f"""filtered AS (
  SELECT * FROM extract
  WHERE propertylandusetypeid IN (261, 262, 263, 264, 266, 268, 273, 276, 279)
    AND bedroomcnt > 0 AND bathroomcnt > 0 AND (unitcnt <= 1 OR unitcnt IS NULL)
    AND calculatedfinishedsquarefeet > 350
),
dense AS (
  SELECT * FROM filtered WHERE {_BASIC_NONNULL} >= round_even({0.70 * len(_BASIC_ALL_KEPT)}, 0)
),
clean_basic AS (
  SELECT parcelid, bathroomcnt, bedroomcnt, coalesce(buildingqualitytypeid, 6.0) AS buildingqualitytypeid,
         calculatedfinishedsquarefeet, fips, latitude, longitude,
         coalesce(lotsizesquarefeet, 7313) AS lotsizesquarefeet, rawcensustractandblock, regionidcity,
         regionidcounty, regionidzip, roomcnt, coalesce(unitcnt, 1) AS unitcnt, yearbuilt,
         structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt,
         taxamount, logerror, transactiondate, coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc,
         CASE WHEN fips = 6037 THEN 'Los_Angeles' WHEN fips = 6059 THEN 'Orange' ELSE 'Ventura' END AS county
  FROM dense
  WHERE taxvaluedollarcnt < 5000000
)"""

_BASIC_COLUMNS = _BASIC_KEPT + ["county"]
PROPERTY_CLEAN_BASIC_SQL = f"""
WITH {EXTRACT_SQL_CTE}, {CLEAN_BASIC_SQL_CTE}
SELECT * FROM clean_basic WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _BASIC_COLUMNS)}
"""


def _bin_sql(x: str, edges, labels) -> str:
    whens = " ".join(
        f"WHEN {x} > {lo} AND {x} <= {hi} THEN {float(lab)}" for lo, hi, lab in zip(edges[:-1], edges[1:], labels)
    )
    return f"CASE {whens} END"


FEATURES_SQL_CTE = f"""features AS (
  SELECT *,
    2017 - yearbuilt AS age,
    {_bin_sql("(2017 - yearbuilt)", AGE_EDGES, AGE_LABELS)} AS age_bin,
    lotsizesquarefeet / 43560 AS acres,
    {_bin_sql("(lotsizesquarefeet / 43560)", ACRES_EDGES, TENTHS)} AS acres_bin,
    {_bin_sql("calculatedfinishedsquarefeet", SQFT_EDGES, TENTHS)} AS sqft_bin,
    CASE WHEN calculatedfinishedsquarefeet <> 0 THEN structuretaxvaluedollarcnt / calculatedfinishedsquarefeet END
      AS structure_dollar_per_sqft,
    {_bin_sql("(CASE WHEN calculatedfinishedsquarefeet <> 0 THEN structuretaxvaluedollarcnt / calculatedfinishedsquarefeet END)", STRUCTURE_DOLLAR_EDGES, TENTHS)}
      AS structure_dollar_sqft_bin,
    CASE WHEN lotsizesquarefeet <> 0 THEN landtaxvaluedollarcnt / lotsizesquarefeet END AS land_dollar_per_sqft,
    {_bin_sql("(CASE WHEN lotsizesquarefeet <> 0 THEN landtaxvaluedollarcnt / lotsizesquarefeet END)", LOT_DOLLAR_EDGES, TENTHS)}
      AS lot_dollar_sqft_bin,
    CASE WHEN bedroomcnt <> 0 THEN bathroomcnt / bedroomcnt END AS bath_bed_ratio,
    CASE WHEN regionidcity = 12447 THEN 1 ELSE 0 END::INT AS cola
  FROM ({PROPERTY_CLEAN_BASIC_SQL.replace("WITH " + EXTRACT_SQL_CTE + ", " + CLEAN_BASIC_SQL_CTE, "")})
)"""

PROPERTY_FEATURES_SQL = f"""
WITH {EXTRACT_SQL_CTE}, {CLEAN_BASIC_SQL_CTE}, {FEATURES_SQL_CTE}
SELECT * FROM features
"""

PROPERTY_SPLIT_SQL = f"""
WITH {EXTRACT_SQL_CTE}, {CLEAN_BASIC_SQL_CTE}, {FEATURES_SQL_CTE},
hashed AS (
  SELECT *, ('0x' || substr(md5('3210:' || parcelid::VARCHAR), 1, 15))::UBIGINT::HUGEINT AS h FROM features
)
SELECT * EXCLUDE (h),
  CASE WHEN h * 25 < 14 * (16::HUGEINT ** 15) THEN 'train'
       WHEN h * 5 < 4 * (16::HUGEINT ** 15) THEN 'validate' ELSE 'test' END AS split
FROM hashed
"""

# Columns of the extract that keep at least 40 percent non-null values at the
# null shares of the landed tables, in extract order; parcelid is the label.
_SPARSE_DROP_SURVIVORS = [
    "id", "bathroomcnt", "bedroomcnt", "buildingqualitytypeid", "calculatedbathnbr",
    "calculatedfinishedsquarefeet", "finishedsquarefeet12", "fips", "fullbathcnt", "heatingorsystemtypeid",
    "latitude", "longitude", "lotsizesquarefeet", "propertycountylandusecode", "propertylandusetypeid",
    "propertyzoningdesc", "rawcensustractandblock", "regionidcity", "regionidcounty", "regionidzip",
    "roomcnt", "unitcnt", "yearbuilt", "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "assessmentyear",
    "landtaxvaluedollarcnt", "taxamount", "censustractandblock", "logerror", "transactiondate",
    "heatingorsystemdesc", "propertylandusedesc",
]
DROP_BASED_ON_PCT_SQL = f"""
WITH {EXTRACT_SQL_CTE}
SELECT id, parcelid, {", ".join(_SPARSE_DROP_SURVIVORS[1:])} FROM extract
WHERE ({" + ".join(f"({c} IS NOT NULL)::INT" for c in _SPARSE_DROP_SURVIVORS)})
      >= (1.0::DOUBLE - 0.7::DOUBLE) * {len(_SPARSE_DROP_SURVIVORS)}
"""

# Columns of the split table in order; the text columns are not scaled.
_SPLIT_COLUMNS = [
    "parcelid", "bathroomcnt", "bedroomcnt", "buildingqualitytypeid", "calculatedfinishedsquarefeet", "fips",
    "latitude", "longitude", "lotsizesquarefeet", "rawcensustractandblock", "regionidcity", "regionidcounty",
    "regionidzip", "roomcnt", "unitcnt", "yearbuilt", "structuretaxvaluedollarcnt", "taxvaluedollarcnt",
    "assessmentyear", "landtaxvaluedollarcnt", "taxamount", "logerror", "transactiondate",
    "heatingorsystemdesc", "county", "age", "age_bin", "acres", "acres_bin", "sqft_bin",
    "structure_dollar_per_sqft", "structure_dollar_sqft_bin", "land_dollar_per_sqft", "lot_dollar_sqft_bin",
    "bath_bed_ratio", "cola", "split",
]
_SPLIT_TEXT = ("parcelid", "transactiondate", "heatingorsystemdesc", "county", "split")
_SCALED = [c for c in _SPLIT_COLUMNS if c not in _SPLIT_TEXT]


def _scaled_sql(c: str) -> str:
    lo, hi = f"s.{c}__min", f"s.{c}__max"
    return f"CASE WHEN {hi} = {lo} THEN t.{c} - {lo} ELSE (t.{c} - {lo}) / ({hi} - {lo}) END::DOUBLE AS {c}"


PROPERTY_MIN_MAX_SCALE_SQL = f"""
WITH t AS ({PROPERTY_SPLIT_SQL}),
s AS (
  SELECT {", ".join(f"min({c})::DOUBLE AS {c}__min, max({c})::DOUBLE AS {c}__max" for c in _SCALED)}
  FROM t WHERE split = 'train'
)
SELECT {", ".join(f"t.{c}" if c in _SPLIT_TEXT else _scaled_sql(c) for c in _SPLIT_COLUMNS)}
FROM t, s
"""
