"""DuckDB SQL stating what the monthly models and the reports built on them return.

The SQL runs over the raw feeds registered as views under their table names. Tests compare
each Spark job with it; it is a statement of the result, not part of any job.
"""

from __future__ import annotations

from importlib.resources import files


def sql_file(name: str) -> str:
    """The text of ``<name>.sql`` beside this module."""
    return (files("transit_risk.plans") / f"{name}.sql").read_text()


def over_models(body: str) -> str:
    """``body`` with the four fact tables available as common table expressions."""
    return (
        "WITH fct_ridership AS (\n" + sql_file("monthly_trips") + "\n),\n"
        "fct_collisions AS (\n" + sql_file("monthly_injuries") + "\n),\n"
        "fct_felonies AS (\n" + sql_file("monthly_felonies") + "\n),\n"
        "fct_safety_incidents AS (\n" + sql_file("safety_incidents") + "\n)\n"
        "SELECT * FROM (\n" + body + "\n)"
    )


MONTHLY_FELONIES_SQL = sql_file("monthly_felonies")
MONTHLY_TRIPS_SQL = sql_file("monthly_trips")
MONTHLY_INJURIES_SQL = sql_file("monthly_injuries")
SAFETY_INCIDENTS_SQL = over_models("SELECT * FROM fct_safety_incidents")
