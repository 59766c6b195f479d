"""Calendar expressions over the integer time parts of a report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names by number: 1 spring (Mar-May), 2 summer, 3 autumn, 4 winter (Dec-Feb).
SEASON_NAMES = ("spring", "summer", "autumn", "winter")


def season_of_month(month: str | Column = "month") -> Column:
    """Season number: month div 3, with 0 replaced by 4 (so 13 is winter)."""
    m = F.col(month) if isinstance(month, str) else month
    q = F.floor(m / 3).cast("int")
    return F.when(q == 0, F.lit(4)).otherwise(q)


def season_name(season: str | Column = "season") -> Column:
    s = F.col(season) if isinstance(season, str) else season
    return F.element_at(F.array(*[F.lit(n) for n in SEASON_NAMES]), s)


def time_code() -> Column:
    """year*10^8 + month*10^6 + day*10^4 + hour*100 + minute as BIGINT."""
    return (
        F.col("year").cast("bigint") * 100000000
        + F.col("month").cast("bigint") * 1000000
        + F.col("day").cast("bigint") * 10000
        + F.col("hour").cast("bigint") * 100
        + F.col("minute").cast("bigint")
    )
