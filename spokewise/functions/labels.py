"""Day type and weather category labels used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

from spokewise.functions.columns import ColumnOrName, as_column

# Labels and thresholds of the published reports. Temperatures are in Celsius, wind speeds in km/h.
WEEKDAY, WEEKEND = "Radni dan", "Vikend"
DRY, RAINY = "Dry", "Rainy"
CALM, WINDY = "Calm", "Windy"
WIND_SPEED_THRESHOLD = 20
TEMPERATURE_LIMITS = (5, 10, 15, 20)
TEMPERATURE_LABELS = (
    "Vrlo hladno (<5°C)",
    "Hladno (5-10°C)",
    "Umjereno (10-15°C)",
    "Toplo (15-20°C)",
    "Vrlo toplo (>=20°C)",
)
HOTTEST_LABEL = TEMPERATURE_LABELS[-1]


def day_type(is_weekend: ColumnOrName) -> Column:
    """Return the weekend or weekday label."""
    return when(as_column(is_weekend), WEEKEND).otherwise(WEEKDAY)


def temperature_band(temp: ColumnOrName) -> Column:
    """Return the band index (number of thresholds reached, 0 to 4); null if ``temp`` is null."""
    return sum(
        (as_column(temp) >= threshold).cast("int") for threshold in TEMPERATURE_LIMITS
    )


def temperature_category(temp: ColumnOrName, unknown: str = HOTTEST_LABEL) -> Column:
    """Return the temperature band label.

    The published reports assign null temperatures to the hottest band. Pass another label as
    ``unknown`` to report them separately.
    """
    return coalesce(
        get(lit(list(TEMPERATURE_LABELS)), temperature_band(temp)), lit(unknown)
    )


def is_rainy(prcp: ColumnOrName) -> Column:
    """Check whether any precipitation was recorded; never null."""
    return coalesce(prcp, lit(0.0)) != 0


def rain_condition(prcp: ColumnOrName) -> Column:
    """Return the rainy or dry label; missing readings count as dry."""
    return when(is_rainy(prcp), RAINY).otherwise(DRY)


def wind_condition(wspd: ColumnOrName) -> Column:
    """Return the windy or calm label; missing readings count as calm."""
    return when(as_column(wspd) > WIND_SPEED_THRESHOLD, WINDY).otherwise(CALM)
