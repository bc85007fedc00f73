"""A clean dimension of ads from the listing feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.operators.rollup import AD_KEY

# Postal codes and names of the 50 states and the District of Columbia.
STATES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia", "FL": "Florida", "GA": "Georgia",
    "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas",
    "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan",
    "MN": "Minnesota", "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada",
    "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York", "NC": "North Carolina",
    "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania",
    "RI": "Rhode Island", "SC": "South Carolina", "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas",
    "UT": "Utah", "VT": "Vermont", "VA": "Virginia", "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin",
    "WY": "Wyoming",
}


def stripped(text: Column) -> Column:
    """Text without blanks, tabs and line breaks at either end."""
    return F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def state_code(state: Column) -> Column:
    """The postal code of a state given by code or name in any case; else NULL."""
    codes = {**{code: code for code in STATES}, **{name.upper(): code for code, name in STATES.items()}}
    return F.create_map(*(F.lit(x) for pair in codes.items() for x in pair))[F.upper(stripped(state))]


def city_name(city: Column) -> Column:
    """The text before the first comma in lower case; NULL if nothing remains."""
    return F.nullif(F.lower(stripped(F.substring_index(stripped(city), ",", 1))), F.lit(""))


def occupation_code(code: Column) -> Column:
    """``NN-NNNN.NN``, also from codes without hyphen or suffix ('.00' then); else NULL."""
    found = r"^([0-9]{2})-?([0-9]{4})(\.[0-9]{2})?\z"
    text = stripped(code)
    suffix = F.coalesce(F.nullif(F.regexp_extract(text, found, 3), F.lit("")), F.lit(".00"))
    whole = F.concat(F.regexp_extract(text, found, 1), F.lit("-"), F.regexp_extract(text, found, 2), suffix)
    return F.when(text.rlike(found), whole)


def ad_dimension(listings: DataFrame) -> DataFrame:
    """One row per ad: the latest state, city and occupation code that its listings
    name, in one spelling, with its first listing time and number of records.

    Each value is the latest that isn't NULL; records without a creation time are
    the oldest, and of equal times the greatest ``listing_id`` counts. Records
    without a ``jobid`` or with an empty one are left out.
    """
    def latest(value: Column) -> Column:
        return F.max(F.when(value.isNotNull(), F.struct("datecreatedclient", "listing_id", value.alias("value"))))["value"]

    return listings.where("jobid != ''").groupBy(*AD_KEY).agg(
        latest(state_code(F.col("state"))).alias("state"),
        latest(city_name(F.col("city"))).alias("city"),
        latest(occupation_code(F.col("onetcode"))).alias("onetcode"),
        F.min("datecreatedclient").alias("first_listed"),
        F.count("*").alias("records"),
    )
