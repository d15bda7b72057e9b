"""Parse location labels of the form `City, Country` or `City, Region, Country`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, split, substring_index, when

from martkit.functions.logic import first_matching_label

SEPARATOR = ", "
UNKNOWN_COUNTRY = "Unknown"
OTHER_CONTINENT = "Other"

# Countries in each marketplace sales region. Spellings must match the location labels.
COUNTRIES_BY_CONTINENT = {
    "Europe": (
        "Germany",
        "France",
        "Spain",
        "Italy",
        "Netherlands",
        "Poland",
        "Portugal",
        "Austria",
        "Belgium",
        "Ireland",
        "United Kingdom",
        "Greece",
        "Czech Republic",
        "Sweden",
        "Norway",
        "Denmark",
        "Finland",
        "Switzerland",
        "Croatia",
        "Hungary",
        "Romania",
        "Iceland",
        "Turkey",
    ),
    "North America": ("United States", "Canada", "Mexico"),
    "South America": ("Brazil", "Argentina", "Colombia", "Chile", "Peru"),
    "Asia": (
        "Japan",
        "Thailand",
        "Indonesia",
        "Vietnam",
        "India",
        "China",
        "South Korea",
        "Singapore",
        "Malaysia",
        "Philippines",
        "Taiwan",
    ),
    "Oceania": ("Australia", "New Zealand"),
    "Africa": ("Egypt", "South Africa", "Morocco", "Kenya", "Ethiopia", "Tanzania"),
    "Middle East": ("UAE", "Israel", "Jordan", "Saudi Arabia", "Qatar"),
}


def city(label: Column) -> Column:
    """Return the text before the first separator, or the whole label if there is no separator."""
    return substring_index(label, SEPARATOR, 1)


def country(label: Column) -> Column:
    """Return all text after the first separator, including any region. Defaults to `UNKNOWN_COUNTRY`."""
    return coalesce(get(split(label, SEPARATOR, 2), 1), lit(UNKNOWN_COUNTRY))


def continent(label: Column) -> Column:
    """Look up the sales region by exact match on the country name after the last separator."""
    country_name = when(
        label.contains(SEPARATOR), substring_index(label, SEPARATOR, -1)
    )
    conditions = {
        name: country_name.isin(*countries)
        for name, countries in COUNTRIES_BY_CONTINENT.items()
    }
    return first_matching_label(conditions, OTHER_CONTINENT)
