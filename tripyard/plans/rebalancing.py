"""Which bikes to move between stations overnight, at the least total distance."""

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, functions as F

from tripyard.operators import sized_broadcast
from tripyard.plans.nearest import EARTH_KM, on_earth


def distances_km(here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Great-circle distances between two lists of (lat, lng), one row for each position of the first."""
    def on_sphere(places: np.ndarray) -> np.ndarray:
        lat, lng = np.radians(places).T
        return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)
    a, b = on_sphere(here), on_sphere(there)
    squares = sum((a[:, None, axis] - b[None, :, axis]) ** 2 for axis in range(3))
    return 2 * EARTH_KM * np.arcsin(np.minimum(1.0, np.sqrt(squares) / 2))


def cheapest_flow(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Units to send from each row to each column at the least total cost.

    All of ``supply`` is sent; ``demand`` must add up to as much or more. Each row's units take the cheapest way to
    a column with room, which may push units of other rows on to other columns. Prices on
    rows and columns keep every way's cost at zero or more, so the search is Dijkstra's.
    """
    left, room = supply.copy(), demand.copy()
    flow = np.zeros(cost.shape, np.int64, order="F")  # read by column
    row_price, column_price = np.zeros(len(supply)), np.zeros(len(demand))
    for start in range(len(supply)):
        while left[start]:
            way = cost[start] - row_price[start] - column_price
            open_way, sender = way.copy(), np.full(len(demand), start)
            reached, entered = {start: 0.0}, {}
            while True:
                column = int(open_way.argmin())
                length = way[column]
                if room[column]:
                    break
                open_way[column] = np.inf
                for row in flow[:, column].nonzero()[0].tolist():
                    if row not in reached:
                        reached[row], entered[row] = length, column
                        longer = cost[row] - column_price
                        longer += length - row_price[row]
                        better = ((longer < way) & (open_way < np.inf)).nonzero()[0]
                        if len(better):
                            way[better] = open_way[better] = longer[better]
                            sender[better] = row
            passed = open_way == np.inf
            column_price[passed] += way[passed] - length
            for row, at in reached.items():
                row_price[row] += length - at
            path, row = [(int(sender[column]), column)], int(sender[column])
            while row != start:
                path.append((int(sender[entered[row]]), entered[row]))
                row = path[-1][0]
            units = min([left[start], room[column]] + [flow[row, entered[row]] for row, _ in path[:-1]])
            for row, to in path:
                flow[row, to] += units
                if row != start:
                    flow[row, entered[row]] -= units
            left[start] -= units
            room[column] -= units
    return flow


def _plan_night(day: pd.DataFrame) -> pd.DataFrame:
    day = day.sort_values("station_id")
    gives, gets = day[day.net > 0], day[day.net < 0]
    km = distances_km(gives[["lat", "lng"]].to_numpy(), gets[["lat", "lng"]].to_numpy())
    spare, short = gives.net.to_numpy(), -gets.net.to_numpy()
    flow = cheapest_flow(spare, short, km) if spare.sum() <= short.sum() else cheapest_flow(short, spare, km.T).T
    a, b = np.nonzero(flow)
    return pd.DataFrame({"flow_date": day.flow_date.iloc[0], "from_station_id": gives.station_id.to_numpy()[a],
                         "to_station_id": gets.station_id.to_numpy()[b], "bikes": flow[a, b], "distance_km": km[a, b]})


def overnight_rebalancing_plan(net_flow: DataFrame, stations: DataFrame) -> DataFrame:
    """(flow_date, from_station_id, to_station_id, bikes, distance_km): the moves that undo a day's drift of bikes.

    Stations that gained bikes give up to as many, stations that lost bikes get up to as many, and as many bikes
    move as both sides allow, over the least total distance. Stations without a position on earth take no part. Each
    day is planned in one task, which holds a distance for every giving and getting station of the
    network, however many trips there are.
    """
    places = stations.where(F.col("station_id").isNotNull() & on_earth("lat", "lng")).select("station_id", "lat", "lng")
    drift = net_flow.where("net != 0").select("station_id", "flow_date", "net")
    return drift.join(sized_broadcast(places), "station_id").groupBy("flow_date").applyInPandas(
        _plan_night, "flow_date date, from_station_id string, to_station_id string, bikes long, distance_km double")
