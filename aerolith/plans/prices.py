"""Published cloud instance price sheets (``price_rows``) turned into numbers.

Cells arrive as published text: ``$0.0116 per Hour``, ``$1,234.56/month``,
``0,0619 € HT/heure``; memory as ``1,024 GiB`` or ``7 Go``; vcpu as ``8``,
``Variable`` or ``4 vCores``. Numbers are parsed with regular expressions
and cast straight from text to exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.ordering import ordered_position
from aerolith.sources.tables import read_table

MONEY = "decimal(18,6)"


def leading_int(cell: str) -> Column:
    digits = F.regexp_extract(F.col(cell), r"^\s*(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def memory_gib(cell: str) -> Column:
    """GiB amounts use ',' for thousands; 'Go' amounts use ',' as the decimal mark."""
    m = F.regexp_extract(F.col(cell), r"^\s*([0-9][0-9.,]*)\s*(GiB|Go)\b", 1)
    unit = F.regexp_extract(F.col(cell), r"^\s*([0-9][0-9.,]*)\s*(GiB|Go)\b", 2)
    gib = F.regexp_replace(m, ",", "")
    go = F.regexp_replace(m, ",", ".")
    return (F.when(unit == "GiB", gib.try_cast(MONEY)).when(unit == "Go", go.try_cast(MONEY)))


def price_amount(cell: str) -> Column:
    """Dollar amounts drop '$' and thousands commas; euro amounts use ','
    as the decimal mark."""
    usd = F.regexp_extract(F.col(cell), r"\$\s*([0-9][0-9,]*(?:\.[0-9]+)?)", 1)
    eur = F.regexp_extract(F.col(cell), r"([0-9][0-9 ]*(?:,[0-9]+)?)\s*€", 1)
    return (F.when(usd != "", F.regexp_replace(usd, ",", "").try_cast(MONEY))
            .when(eur != "", F.regexp_replace(F.regexp_replace(eur, " ", ""), ",", ".").try_cast(MONEY)))


def currency(cell: str) -> Column:
    return F.when(F.col(cell).contains("$"), "USD").when(F.col(cell).contains("€"), "EUR")


def period(cell: str) -> Column:
    c = F.col(cell)
    return F.when(c.contains("Hour") | c.contains("heure"), "hour").when(c.contains("month"), "month")


def normalize_prices(rows: DataFrame) -> DataFrame:
    return rows.select(
        "row_id", "provider", "instance", leading_int("vcpu").alias("vcpu"),
        memory_gib("memory").alias("memory_gib"), price_amount("price").alias("price"),
        currency("price").alias("currency"), period("price").alias("period"))


def price_sheet_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Published price-sheet cells turned into vCPU counts, GiB, exact prices, currency and
    billing period."""
    return normalize_prices(read_table(spark, folder, "price_rows"))


HOURS_PER_MONTH = 730


def compare_prices(listed: DataFrame, usd_per_eur: float | None) -> DataFrame:
    """Dollar price per vCPU-hour and GiB-hour of normalised rows, ranked by
    the former; equal prices share a rank. Rows with neither are left out."""
    rate = F.when(F.col("currency") == "USD", 1.0).when(F.col("currency") == "EUR", F.lit(usd_per_eur).cast("double"))
    hours = F.when(F.col("period") == "hour", 1.0).when(F.col("period") == "month", float(HOURS_PER_MONTH))
    hourly = F.col("price").cast("double") * rate / hours
    priced = listed.select(
        "row_id", "provider", "instance", F.try_divide(hourly, F.col("vcpu").cast("double")).alias("usd_per_vcpu_hour"),
        F.try_divide(hourly, F.col("memory_gib").cast("double")).alias("usd_per_gib_hour")) \
        .where("usd_per_vcpu_hour IS NOT NULL OR usd_per_gib_hour IS NOT NULL")
    # Hourly and monthly listings of one price may differ in the last binary digit.
    placed = ordered_position(priced.withColumn("_price", F.round("usd_per_vcpu_hour", 12)).where("_price IS NOT NULL")
                              .select("_price", "row_id"), ["_price", "row_id"])
    ranks = placed.groupBy("_price").agg(F.min("position").alias("rank"))
    return priced.join(ranks, F.round("usd_per_vcpu_hour", 12) == F.col("_price"), "left").drop("_price")


def price_per_vcpu_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Instances of all providers ranked by dollars per vCPU-hour, euros at
    the latest published rate."""
    rates = read_table(spark, folder, "exchange_rates").where("usd_per_eur IS NOT NULL")
    latest = rates.agg(F.max_by("usd_per_eur", F.struct("rate_date", "rate_id"))).head()[0]
    return compare_prices(normalize_prices(read_table(spark, folder, "price_rows")), latest)
