"""Labels the feeds use and how they map to travel modes.

Labels are matched exactly, as delivered: case and surrounding spaces count, so ``'bus'`` and
``'Bus '`` are other spellings and are left out of the measured modes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ridership modes whose entries are measured and feed the share estimates.
MEASURED_MODES = ("Subway", "Bus")

# Agency whose felonies are reported for city transit; every one of them is counted as Subway.
CITY_TRANSIT_AGENCY = "NYCT"
FELONY_MODE = "Subway"

# Transit safety metrics read as accidents per million customers, and the mode each one is for.
TRANSIT_ACCIDENT_METRICS = {
    "Bus Customer Accidents per million customers": "Bus",
    "Subway Customer Accidents": "Subway",
}

# Person injury labels that count as a street casualty (deaths included).
CASUALTY_INJURIES = ("Injured", "Killed")

# Person types that count as street travel, and the travel mode each one stands for.
STREET_PERSON_MODES = {
    "Occupant": "Car",
    "Bicyclist": "Bike",
    "Pedestrian": "Pedestrian",
}

# Mode shares of city trips (percent) used to estimate travel that is not measured,
# against the 17 percent share of Bus plus Subway.
ESTIMATED_MODE_SHARES = {"Pedestrian": 45, "Car": 34, "Bike": 3}
MEASURED_BASE_SHARE = 17

# Felony agencies the feed may name.
FELONY_AGENCIES = ("NYCT", "LIRR", "MNR", "SIR")


def recode(c: str | Column, mapping: dict[str, str], otherwise: Column | None = None) -> Column:
    """Map labels to new values with a chain of exact comparisons.

    Unmapped labels become ``otherwise`` (NULL when not given).
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, value in mapping.items():
        expr = F.when(c == label, F.lit(value)) if expr is None else expr.when(c == label, F.lit(value))
    if expr is None:
        return otherwise if otherwise is not None else F.lit(None).cast("string")
    return expr.otherwise(otherwise) if otherwise is not None else expr


def street_mode(person_type: str | Column = "PERSON_TYPE") -> Column:
    """Travel mode of a person row: Occupant is Car, Bicyclist is Bike, Pedestrian stays."""
    return recode(person_type, STREET_PERSON_MODES)


def is_street_casualty(
    person_type: str | Column = "PERSON_TYPE", person_injury: str | Column = "PERSON_INJURY"
) -> Column:
    """True for injured or killed occupants, bicyclists and pedestrians."""
    t = F.col(person_type) if isinstance(person_type, str) else person_type
    i = F.col(person_injury) if isinstance(person_injury, str) else person_injury
    return i.isin(*CASUALTY_INJURIES) & t.isin(*STREET_PERSON_MODES)
