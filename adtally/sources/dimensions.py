"""Reading and loading the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.schemas import PARTNERS_TYPE


def scan_job_dimension(job: DataFrame) -> DataFrame:
    """The job dimension's four columns, ``id`` renamed to ``job_id``."""
    return job.select(F.col("id").alias("job_id"), "company_id", "campaign_id", "group_id")


def read_job_dimension_jdbc(spark: SparkSession, url: str, table: str = "job", properties: dict | None = None) -> DataFrame:
    """The same four columns through a JDBC subquery, so only they travel."""
    query = f'(SELECT "id" AS "job_id", "company_id", "campaign_id", "group_id" FROM {table}) AS jobs'
    return spark.read.jdbc(url, query, properties=properties or {})


def scan_publisher_ids(publishers: DataFrame) -> DataFrame:
    """Distinct publisher ids, active or not."""
    return publishers.select("id").distinct()


def read_dimension_csv(
    spark: SparkSession, path: str, schema: StructType, timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
) -> DataFrame:
    """A dimension CSV with header, read with a declared schema.

    Quotes inside cells are doubled (``escape='"'``; Spark's default escape
    would split such cells), quoted cells keep commas and JSON intact, and an
    empty cell is NULL.
    """
    return (
        spark.read.schema(schema)
        .options(
            header="true",
            multiLine="true",
            escape='"',
            encoding="UTF-8",
            timestampFormat=timestamp_format,
            mode="FAILFAST",
        )
        .csv(path)
    )


def parse_publisher_settings(publishers: DataFrame) -> DataFrame:
    """Typed country lists and data-sharing partner lists per publisher.

    ``countries`` is split on commas, trimmed, empties dropped, order kept.
    ``partners`` is the JSON array of ``{id, companyName}`` objects; text that
    is not such an array gives NULL.
    """
    items = F.transform(F.split(F.col("countries"), ","), lambda x: F.trim(x))
    countries = F.when(F.col("countries").isNotNull(), F.filter(items, lambda x: x != ""))
    text = F.col("data_sharing")
    is_array = F.regexp_like(text, F.lit(r"^\s*\[[\s\S]*\]\s*$"))
    partners = F.when(is_array, F.from_json(text, PARTNERS_TYPE, {"mode": "PERMISSIVE"}))
    return publishers.select("id", countries.alias("countries"), partners.alias("partners"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCAN_JOB_DIMENSION_SQL = "SELECT id AS job_id, company_id, campaign_id, group_id FROM job"

SCAN_PUBLISHER_IDS_SQL = "SELECT DISTINCT id FROM master_publisher"

PARSE_PUBLISHER_SETTINGS_SQL = """
SELECT id,
       CASE WHEN countries IS NOT NULL THEN
         list_filter(list_transform(string_split(countries, ','), lambda x: trim(x)), lambda x: x <> '') END AS countries,
       CASE WHEN json_valid(data_sharing) AND json_type(data_sharing) = 'ARRAY'
            THEN from_json(data_sharing, '[{"id":"INTEGER","companyName":"VARCHAR"}]') END AS partners
FROM master_publisher
"""
