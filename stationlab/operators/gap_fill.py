"""Fill missing measurements of a report from its own METAR text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.schema import TIME_PARTS

FILLED = ("tmpf", "dwpf", "drct", "sknt", "gust", "vsby", "alti")

# Words that end the observation; remarks or a forecast follow.
END_OF_OBSERVATION = ("RMK", "NOSIG", "BECMG", "TEMPO")

WIND = r"^([0-9]{3}|VRB)([0-9]{2,3})(?:G([0-9]{2,3}))?KT\z"
VISIBILITY = r"^([0-9]{4})\z"
TEMPERATURE = r"^(M?[0-9]{2})/(M?[0-9]{2})\z"
PRESSURE = r"^([QA])([0-9]{4})\z"

METRES_PER_MILE = 1609.344
HECTOPASCALS_PER_INCH = 33.8639


def observation_groups(metar: str) -> Column:
    """The space-separated groups of the text before remarks and forecasts."""
    groups = F.split(metar, " ")
    end = F.array_position(F.transform(groups, lambda g: g.isin(*END_OF_OBSERVATION)), True)
    return F.when(end > 0, F.slice(groups, F.lit(1), (end - 1).cast("int"))).otherwise(groups)


def _first(pattern: str) -> Column:
    return F.try_element_at(F.filter("_groups", lambda g: g.rlike(pattern)), F.lit(1))


def _number(group: str, pattern: str, index: int) -> Column:
    """A part of the group as a number; null if it is absent or has no digits."""
    return F.regexp_extract(group, pattern, index).try_cast("double")


def _fahrenheit(index: int) -> Column:
    celsius = F.translate(F.regexp_extract("_temperature", TEMPERATURE, index), "M", "-").cast("double")
    return celsius * 1.8 + 32


def fill_from_metar(rows: DataFrame) -> DataFrame:
    """Station-minute rows whose missing temperature, dew point, wind, visibility and
    pressure come from the text.  ``filled`` names the columns that were filled; a
    stored value never changes, and a null text fills nothing."""
    found = rows.withColumn("_groups", observation_groups("metar")).select(
        "*", _first(WIND).alias("_wind"), _first(VISIBILITY).alias("_visibility"),
        _first(TEMPERATURE).alias("_temperature"), _first(PRESSURE).alias("_pressure"),
    )
    unit = F.when(F.col("_pressure").startswith("Q"), HECTOPASCALS_PER_INCH).otherwise(100.0)
    told = {
        "tmpf": _fahrenheit(1),
        "dwpf": _fahrenheit(2),
        "drct": _number("_wind", WIND, 1),
        "sknt": _number("_wind", WIND, 2),
        "gust": _number("_wind", WIND, 3),
        "vsby": _number("_visibility", VISIBILITY, 1) / METRES_PER_MILE,
        "alti": _number("_pressure", PRESSURE, 2) / unit,
    }
    read = found.select("*", *[told[c].alias(f"_{c}") for c in FILLED])
    gaps = [F.when(F.col(c).isNull() & F.col(f"_{c}").isNotNull(), F.lit(c)) for c in FILLED]
    return read.select(
        "ingest_seq", "station_id", *TIME_PARTS,
        *[F.coalesce(F.col(c).cast("double"), F.col(f"_{c}")).alias(c) for c in FILLED],
        F.array_compact(F.array(*gaps)).alias("filled"),
    )
