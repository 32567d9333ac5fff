"""Column expressions for locations, countries and sales regions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCATION_COLUMNS = ("country", "region", "city", "postal_code")

# Sales region names, keyed by their code in the order system.
SALES_REGIONS = {1: "Eastern", 2: "Western", 3: "Northern", 4: "Southern"}

# ISO 3166-1 alpha-3 codes of the countries served, keyed by their name in the order system.
ISO3_CODES = {
    "Argentina": "ARG",
    "Austria": "AUT",
    "Belgium": "BEL",
    "Brazil": "BRA",
    "Canada": "CAN",
    "Denmark": "DNK",
    "Finland": "FIN",
    "France": "FRA",
    "Germany": "DEU",
    "Ireland": "IRL",
    "Italy": "ITA",
    "Mexico": "MEX",
    "Norway": "NOR",
    "Poland": "POL",
    "Portugal": "PRT",
    "Spain": "ESP",
    "Sweden": "SWE",
    "Switzerland": "CHE",
    "UK": "GBR",
    "USA": "USA",
    "Venezuela": "VEN",
}


def normalize_location_columns() -> dict[str, Column]:
    """Null out all location columns when ``city`` is null, since a location requires a city."""
    return {
        name: F.expr(f"IF(city IS NULL, NULL, {name})") for name in LOCATION_COLUMNS
    }


def map_values(key_col: str, mapping: Mapping) -> Column:
    """Look up ``key_col`` in a small static ``mapping``, returning null for missing keys."""
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(lookup_map, F.col(key_col))


def iso3(country_col: str) -> Column:
    """Return the country's ISO alpha-3 code, or 'unknown'."""
    return F.coalesce(map_values(country_col, ISO3_CODES), F.lit("unknown"))


def sales_region(region_id_col: str) -> Column:
    """Return the sales region name, or null for an unknown code."""
    return map_values(region_id_col, SALES_REGIONS)
