"""Greedy planning of the van moves that offset each day's net bike flow, nearest stations first."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from spokeline.functions.geo import KM_PER_DEGREE
from spokeline.operators.frames import spread_by
from spokeline.operators.stations import station_events
from spokeline.session import register_module_by_value

register_module_by_value(__name__)

_MOVE_SCHEMA = "flow_date date, from_station_id string, to_station_id string, bikes long, distance_km double"


def compute_rebalancing_moves(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute how many ``bikes`` to move from surplus stations to deficit stations each day.

    The closest remaining surplus-deficit pair is always matched first, with ties broken by the
    smaller ids. Only registered stations with coordinates are included. Total surplus and deficit
    can differ because bikes are also left elsewhere; in that case the smaller total is moved.

    Days are planned in parallel, each from one row per station regardless of trip volume.
    """
    return (
        station_events(trips)
        .dropna(subset="at")
        .groupBy("station_id", to_date("at").alias("flow_date"))
        .agg(F.sum("change").alias("net_flow"))
        .filter("net_flow != 0")
        .join(
            stations.select("station_id", "latitude", "longitude").dropna(),
            "station_id",
        )
        .transform(spread_by, "flow_date")
        .groupBy("flow_date")
        .applyInArrow(_plan_daily_moves, _MOVE_SCHEMA)
    )


def _plan_daily_moves(day: pa.Table) -> pa.Table:
    """Match one day's surplus and deficit stations using a nearest-neighbor chain.

    Greedy matching by distance also pairs mutual nearest neighbors, so there is no need to
    enumerate and sort all pairs.
    """
    day = day.sort_by("station_id")
    locations = day["latitude"].to_numpy() + 1j * day["longitude"].to_numpy()
    surplus = day["net_flow"].to_numpy().copy()
    moves, chain = [], []
    while surplus.max() > 0 > surplus.min():
        chain = chain or [surplus.argmax()]
        candidates = np.flatnonzero(
            surplus < 0 if surplus[chain[-1]] > 0 else surplus > 0
        )
        nearest = candidates[
            np.abs(locations[candidates] - locations[chain[-1]]).argmin()
        ]
        if chain[-2:-1] != [nearest]:
            chain.append(nearest)
            continue
        target, source = sorted(
            [chain.pop(), chain.pop()], key=lambda station: surplus[station]
        )
        bikes = min(surplus[source], -surplus[target])
        surplus[[source, target]] += -bikes, bikes
        moves.append((source, target, bikes))
    sources, targets, bikes = np.array(moves, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "flow_date": day["flow_date"].take(sources),
            "from_station_id": day["station_id"].take(sources),
            "to_station_id": day["station_id"].take(targets),
            "bikes": bikes,
            "distance_km": KM_PER_DEGREE
            * np.abs(locations[sources] - locations[targets]),
        }
    )
