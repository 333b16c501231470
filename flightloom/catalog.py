"""Registries for looking up reports and stored tables by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flightloom.models import (
    air_time,
    anomalies,
    arrival_delay,
    clustering,
    forecast,
    risk,
)
from flightloom.network import connections, rotations, routes
from flightloom.quality import (
    codes,
    consistency,
    dependencies,
    load_impact,
    profiles,
    rules,
)
from flightloom.reports import (
    charts,
    comparisons,
    cube_views,
    dashboards,
    estimates,
    operations,
)
from flightloom.streaming.facts import STREAMED_FLIGHTS
from flightloom.streaming.monitors import COUNTED_REPORTS
from flightloom.streaming.reports import CURRENT_FLIGHTS
from flightloom.tables import (
    FACT_FLIGHTS,
    REJECTED_AIRPORT_UPDATES,
    REJECTED_LINES,
    REJECTED_REPORTS,
    FLIGHTS_WITH_LINEAGE,
)

# Tables that are appended to incrementally and need periodic compaction.
INCREMENTAL_TABLES = {
    table.name: table
    for table in (
        *(
            FLIGHTS_WITH_LINEAGE,
            FACT_FLIGHTS,
            STREAMED_FLIGHTS,
            CURRENT_FLIGHTS,
            COUNTED_REPORTS,
        ),
        *(REJECTED_LINES, REJECTED_REPORTS, REJECTED_AIRPORT_UPDATES),
    )
}

_MODULES = (
    *(profiles, codes, rules, consistency, dependencies, load_impact),
    *(charts, dashboards, cube_views, operations, comparisons, estimates),
    *(routes, connections, rotations),
    *(arrival_delay, air_time, risk, clustering, forecast, anomalies),
)

# A report is any public function defined in these modules whose first two parameters are `spark` and `location`.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
}
