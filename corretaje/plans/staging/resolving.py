"""Resolve the names and codes on transaction lines to catalog entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.operators.lookups import (
    lookup_as_of,
    lookup_one,
    lookup_status,
    matches,
    build_timeline,
)
from corretaje.sources.catalog import get_live_entries

# Maps each product attribute to the line field it is joined on.
PRODUCT_ATTRIBUTES = {
    "genericattribute1": "confon",
    "genericattribute2": "conplan",
    "genericattribute3": "cosubp",
}

# Lines of a kind are loaded only while the catalog flag named <prefix><kind> is enabled.
LOAD_SWITCH_PREFIX = "CARGA_"


def with_product(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the `product` lookup result, matched on code prefix (`ramo`) and three attributes as of `fecha`.

    Exploding each product into every prefix of its short code turns the "starts with" match into an equi-join.
    """
    products = get_live_entries(catalog, "PRODUCT").fillna("", list(PRODUCT_ATTRIBUTES))
    prefixes = F.transform(
        F.sequence(F.lit(0), F.length("codigo")),
        lambda length: F.left("codigo", length),
    )
    join_keys = {"prefix": "ramo", **PRODUCT_ATTRIBUTES}
    product_timeline = build_timeline(
        products.withColumn("prefix", F.explode(prefixes)), list(join_keys), ["codigo"]
    )
    return lookup_as_of(requests, product_timeline, join_keys, "fecha", "product")


def resolve_request_products(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    return with_product(requests, catalog).select(
        "id",
        lookup_status("product").alias("status"),
        matches("product").alias("n_candidates"),
        F.col("product.codigo").alias("productid"),
    )


def resolve_request_dimensions(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up each request's period, calendar, business unit and currency. A failed lookup does not null the others."""
    lookups = {
        "period": (
            "PERIOD",
            {"startdate": F.trunc("fecha", "month")},
            ["seq", "name", "calendarseq"],
        ),
        "calendar": ("CALENDAR", {"seq": "period.calendarseq"}, ["name"]),
        "unit": ("BUSINESSUNIT", {"name": "unidad"}, ["mask"]),
        "currency": ("UNITTYPE", {"name": "moneda"}, ["seq"]),
    }
    for name, (kind, join_keys, value_columns) in lookups.items():
        requests = lookup_one(
            requests, get_live_entries(catalog, kind), join_keys, value_columns, name
        )
    return requests.select(
        "id",
        lookup_status(*lookups).alias("status"),
        F.col("period.seq").alias("periodseq"),
        F.col("period.name").alias("periodo"),
        F.col("calendar.name").alias("calendario"),
        "unit.mask",
        F.col("currency.seq").alias("unittypeseq"),
    )


def load_switch_name() -> Column:
    return F.concat(F.lit(LOAD_SWITCH_PREFIX), "tipo")


def with_load_switch(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `switched_on`: whether loading was enabled for the line's kind on its arrival date."""
    enabled_timeline = build_timeline(
        get_live_entries(catalog, "FLAG").where(F.col("genericboolean1") == 1), ["name"]
    )
    joined = lookup_as_of(
        lines,
        enabled_timeline,
        {"name": load_switch_name()},
        F.to_date("createdate"),
        "switch",
    )
    return joined.withColumn("switched_on", matches("switch") > 0).drop("switch")
