"""Address parsing for shipping labels, and delivery counts by postal region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.addresses import split_address, extract_zip_code
from dialbook.functions.text import compact_key
from dialbook.operators.joins import join_lookup
from dialbook.sources.tables import read_employees, read_table

_ZIP_PART_PATTERN = r"^(\d{4})\s*([A-Za-z]{2})\z"
_HOUSE_NUMBER_PATTERN = r" (\d+)\z"


def parcel_labels(personal: DataFrame) -> DataFrame:
    """Parse each address into street, house number, zip code and town.

    The zip code is the first comma-separated part that fully matches the zip code pattern. The
    street is the part before it and the town is the part after it. Missing fields are null.
    """
    parts = F.col("pieces")
    zip_index = F.col("place")
    street_line = F.col("street_line")
    is_zip = F.transform(parts, lambda part: part.rlike(_ZIP_PART_PATTERN))
    non_zip_parts = F.filter(parts, lambda _, index: ~index.eqNullSafe(zip_index))
    return (
        personal.select("id", split_address(F.col("address")).alias("pieces"))
        .withColumn(
            "place", F.nullifzero(F.array_position(is_zip, True)).cast("int") - 1
        )
        .withColumn("street_line", F.get(parts, zip_index - 1))
        .select(
            "id",
            F.regexp_replace(street_line, rf"\s*{_HOUSE_NUMBER_PATTERN}", "").alias(
                "street"
            ),
            _null_if_empty(
                F.regexp_extract(street_line, _HOUSE_NUMBER_PATTERN, 1)
            ).alias("house_number"),
            F.upper(
                F.regexp_replace(F.get(parts, zip_index), _ZIP_PART_PATTERN, "$1 $2")
            ).alias("zip_code"),
            F.get(parts, zip_index + 1).alias("town"),
            F.array_join(non_zip_parts, ", ").alias("address_without_zip"),
        )
    )


def delivery_points(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Count distinct employees, zip codes and addresses per area and postal region.

    The region is the first two digits of the zip code. Zip codes and addresses are compared
    ignoring case and whitespace.
    """
    address = F.col("address")
    zip_code = F.col("zip_code")
    areas = calls.select("id", "area").distinct()
    return (
        join_lookup(personal.select("id", address), areas, ["id"])
        .withColumn("zip_code", _null_if_empty(compact_key(extract_zip_code(address))))
        .groupBy("area", F.substring(zip_code, 1, 2).alias("region"))
        .agg(
            F.count_distinct("id").alias("employees"),
            F.count_distinct(zip_code).alias("zip_codes"),
            F.count_distinct(_null_if_empty(compact_key(address))).alias("addresses"),
        )
    )


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def mailing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each employee's address into shipping label fields.

    Zip codes are formatted as '1234 AB'. If none is found, only ``address_without_zip`` is
    populated, so the label can be completed manually.
    """
    return parcel_labels(read_table(spark, data_dir, "employee_personal"))


def postal_region_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees and addresses per department and postal region, to plan gift shipments.

    Addresses without a zip code are grouped under a null region. Duplicates don't affect counts.
    """
    return delivery_points(*read_employees(spark, data_dir))
