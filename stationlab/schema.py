"""Column names and keys of the raw feed and of the stored observation."""

from __future__ import annotations

# The 31 fields of a raw report line, in CSV header order.
RAW_FIELDS = (
    "station", "valid", "lon", "lat", "tmpf", "dwpf", "relh", "drct", "sknt",
    "p01i", "alti", "mslp", "vsby", "gust", "skyc1", "skyc2", "skyc3", "skyc4",
    "skyl1", "skyl2", "skyl3", "skyl4", "wxcodes", "ice_accretion_1hr",
    "ice_accretion_3hr", "ice_accretion_6hr", "peak_wind_gust",
    "peak_wind_drct", "peak_wind_time", "feel", "metar",
)

# The 20 numeric fields of a raw line, in the order parsed observations carry them.
NUMERIC_FIELDS = (
    "tmpf", "dwpf", "relh", "drct", "sknt", "p01i", "alti", "mslp", "vsby",
    "gust", "skyl1", "skyl2", "skyl3", "skyl4", "ice_accretion_1hr",
    "ice_accretion_3hr", "ice_accretion_6hr", "peak_wind_gust",
    "peak_wind_drct", "feel",
)

# Free-text fields: the missing mark 'M' becomes null, anything else is kept.
TEXT_FIELDS = ("skyc1", "skyc2", "skyc3", "skyc4", "wxcodes", "peak_wind_time", "metar")

# The 13 numeric indicators that are stored and can be queried.
INDICATORS = (
    "tmpf", "dwpf", "relh", "drct", "sknt", "alti", "vsby", "gust",
    "skyl1", "skyl2", "skyl3", "skyl4", "feel",
)

TIME_PARTS = ("year", "month", "day", "hour", "minute")

# The stored observation: ingest position plus the 27 stored columns, in order.
STORED_COLUMNS = (
    "ingest_seq", "station_id", "latitude", "longitude",
    "year", "month", "day", "hour", "minute",
    "tmpf", "dwpf", "relh", "drct", "sknt", "alti", "vsby", "gust",
    "skyc1", "skyc2", "skyc3", "skyc4",
    "skyl1", "skyl2", "skyl3", "skyl4",
    "wxcodes", "feel", "metar",
)

# Keys of the three stored layouts.
STATION_MINUTE_KEY = ("station_id", "year", "month", "day", "hour", "minute")
LOCATION_HOUR_KEY = ("year", "month", "day", "hour", "latitude", "longitude")
MINUTE_KEY = ("year", "month", "day", "hour", "minute")

LAYOUT_KEYS = {
    "station_minute": STATION_MINUTE_KEY,
    "location_hour": LOCATION_HOUR_KEY,
    "minute": MINUTE_KEY,
}

# Default analysis area: 40-50 N, 5 W to 7.5 E, edges included.
DEFAULT_BOX = (40.0, 50.0, -5.0, 7.5)
