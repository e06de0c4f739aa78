"""Declared schemas of the athlete-entry inputs and of the curated tables.

Declaring schemas avoids an inference pass over the data and pins the column
order that downstream stages and stored tables rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw entries as delivered: measures are text, 'NA' marks a missing value.
ATHLETE_EVENTS = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Sex", T.StringType()),
        T.StructField("Age", T.StringType()),
        T.StructField("Height", T.StringType()),
        T.StructField("Weight", T.StringType()),
        T.StructField("Team", T.StringType()),
        T.StructField("NOC", T.StringType()),
        T.StructField("Games", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Season", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Sport", T.StringType()),
        T.StructField("Event", T.StringType()),
        T.StructField("Medal", T.StringType()),
    ]
)

NOC_REGIONS = T.StructType(
    [
        T.StructField("NOC", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

HOST_CITIES = T.StructType(
    [
        T.StructField("City", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Continent", T.StringType()),
        T.StructField("Summer", T.StringType()),
        T.StructField("Winter", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Opening_Ceremony", T.StringType()),
        T.StructField("Closing_Ceremony", T.StringType()),
    ]
)

# Target types of the text measures (whole numbers for Age and Height).
MEASURE_TYPES = {"Age": "int", "Height": "int", "Weight": "double"}

# The 18 curated columns, in stored order.
CURATED_COLUMNS = [
    "ID", "Name", "Sex", "Age", "Height", "Weight", "Team", "NOC", "Region",
    "Games", "Year", "Season", "Sport", "Event", "City", "Country", "Medal", "Notes",
]

CURATED = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Sex", T.StringType()),
        T.StructField("Age", T.IntegerType()),
        T.StructField("Height", T.IntegerType()),
        T.StructField("Weight", T.DoubleType()),
        T.StructField("Team", T.StringType()),
        T.StructField("NOC", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Games", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Season", T.StringType()),
        T.StructField("Sport", T.StringType()),
        T.StructField("Event", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Medal", T.StringType()),
        T.StructField("Notes", T.StringType()),
    ]
)
