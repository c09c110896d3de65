"""Station repair: drop empty endpoints, recover missing details, derive stations, resolve IDs.

Trip rows carry ``source_file`` and ``line_no``; together they are the input
order that "first" and "last" refer to. The steps, in order:

1. ``drop_empty_endpoints``: drop a trip whose four start fields, or four end
   fields, are all null.
2. ``recover_station_info``: a null start name or ID is taken from the first
   complete trip at exactly the same unrounded start coordinates (null equals
   null); a null end name from the first complete trip with the same raw end
   ID. Then both IDs get one normalization pass.
3. ``station_dimension``: all start endpoints, then all end endpoints, with IDs
   normalized again and positions rounded to 4 places; first endpoint per ID,
   then first per (name, lat, lng).
4. ``fill_station_ids``: a null ID takes the ID of the last station with the
   same name; then an exact position match with a station's rounded position
   replaces the ID; one more normalization pass and ``-1`` for unknown.
"""

from pyspark.sql import DataFrame, functions as F

from tripyard.functions import normalize_station_id, round_coordinate
from tripyard.operators import first_per_key, last_value_per_key, order_key, sized_broadcast
from tripyard.schemas import UNKNOWN_STATION

SIDES = ("start", "end")


def _side_fields(side: str) -> list[str]:
    return [f"{side}_station_name", f"{side}_station_id", f"{side}_lat", f"{side}_lng"]


def has_both_endpoints() -> "F.Column":
    """True when the start and the end each have at least one of name, ID, lat, lng non-null."""
    cond = None
    for side in SIDES:
        has_any = F.lit(False)
        for c in _side_fields(side):
            has_any = has_any | F.col(c).isNotNull()
        cond = has_any if cond is None else cond & has_any
    return cond


def drop_empty_endpoints(rows: DataFrame) -> DataFrame:
    """Drop rows whose start, or whose end, has name, ID, lat and lng all null (empty text is not null)."""
    return rows.where(has_both_endpoints())


def _position(prefix: str = "") -> "F.Column":
    return order_key(f"{prefix}source_file", f"{prefix}line_no")


def first_complete_start(kept: DataFrame) -> DataFrame:
    """First complete start (name and ID present) per exact start position, nulls grouped together."""
    complete = kept.where(F.col("start_station_name").isNotNull() & F.col("start_station_id").isNotNull())
    return (complete.groupBy("start_lat", "start_lng")
            .agg(F.min_by(F.struct(F.col("start_station_name").alias("name"),
                                   F.col("start_station_id").alias("id")), _position()).alias("ref"))
            .select(F.col("start_lat").alias("_ref_lat"), F.col("start_lng").alias("_ref_lng"),
                    F.lit(True).alias("_ref_start"),
                    F.col("ref.name").alias("_ref_start_name"), F.col("ref.id").alias("_ref_start_id")))


def first_complete_end(kept: DataFrame) -> DataFrame:
    """First complete end (name and ID present) per raw end ID."""
    complete = kept.where(F.col("end_station_name").isNotNull() & F.col("end_station_id").isNotNull())
    return (complete.groupBy("end_station_id")
            .agg(F.min_by(F.col("end_station_name"), _position()).alias("_ref_end_name"))
            .withColumnRenamed("end_station_id", "_ref_end_id"))


def recover_station_info(kept: DataFrame, null_keys_match: bool = True) -> DataFrame:
    """Fill missing start name/ID by start position and missing end name by end ID; normalize IDs.

    Only rows that lack something are joined: complete rows pass through
    without a shuffle. The position lookup can have as many rows as there are
    distinct coordinates, so it is a shuffle join (adaptive execution splits a
    hot position); the end-ID lookup is one row per raw ID. With
    ``null_keys_match=False`` a trip without start coordinates takes nothing
    from other trips without coordinates.
    """
    needs_start = F.col("start_station_name").isNull() | F.col("start_station_id").isNull()
    needs_end = F.col("end_station_name").isNull() & F.col("end_station_id").isNotNull()

    complete = kept.where(~needs_start & ~needs_end)
    # Rows that want no end name get keys that match nothing, so they do not all meet under null.
    no_match = F.concat(F.lit("\u0000"), F.pmod(F.xxhash64("source_file", "line_no"), F.lit(4096)).cast("string"))
    partial = kept.where(needs_start | needs_end).withColumn(
        "_want_start", F.when(needs_start, F.lit(True))).withColumn(
        "_want_end_id", F.when(needs_end, F.col("end_station_id")).otherwise(no_match))

    sref = first_complete_start(kept)
    eref = first_complete_end(kept)
    joined = partial.join(
        sref,
        (partial["_want_start"] == sref["_ref_start"])
        & (partial["start_lat"].eqNullSafe(sref["_ref_lat"]) if null_keys_match
           else partial["start_lat"] == sref["_ref_lat"])
        & (partial["start_lng"].eqNullSafe(sref["_ref_lng"]) if null_keys_match
           else partial["start_lng"] == sref["_ref_lng"]),
        "left",
    ).join(eref, F.col("_want_end_id") == eref["_ref_end_id"], "left")
    fills = {
        "start_station_name": "_ref_start_name",
        "start_station_id": "_ref_start_id",
        "end_station_name": "_ref_end_name",
    }
    filled = joined.select(*[
        F.coalesce(F.col(c), F.col(fills[c])).alias(c) if c in fills else F.col(c)
        for c in kept.columns
    ])
    return (complete.unionByName(filled)
            .withColumn("start_station_id", normalize_station_id("start_station_id"))
            .withColumn("end_station_id", normalize_station_id("end_station_id")))


def station_endpoints(recovered: DataFrame) -> DataFrame:
    """Both endpoints of every trip as ``(station_id, station_name, lat, lng, pos)``.

    ``pos`` orders all start endpoints before all end endpoints, each in input
    order. IDs get another normalization pass and positions are rounded; endpoints
    lacking an ID or a name are removed. One scan yields both sides.
    """
    def side_struct(i: int, side: str):
        return F.struct(
            normalize_station_id(f"{side}_station_id").alias("station_id"),
            F.col(f"{side}_station_name").alias("station_name"),
            round_coordinate(f"{side}_lat").alias("lat"),
            round_coordinate(f"{side}_lng").alias("lng"),
            F.struct(F.lit(i).alias("side"), F.col("source_file"), F.col("line_no")).alias("pos"),
        )
    return (recovered.select(F.inline(F.array(side_struct(0, "start"), side_struct(1, "end"))))
            .where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull()))


def first_station_per_id(endpoints: DataFrame) -> DataFrame:
    """First endpoint per station ID, with its position in endpoint order."""
    return first_per_key(endpoints, ["station_id"], F.col("pos"))


def station_dimension_with_order(recovered: DataFrame) -> DataFrame:
    """Station dimension plus ``pos``, the endpoint order that later lookups use."""
    by_id = first_station_per_id(station_endpoints(recovered))
    return first_per_key(by_id, ["station_name", "lat", "lng"], F.col("pos")).select(
        "station_id", "station_name", "lat", "lng", "pos")


def station_lookups(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Name-to-ID and position-to-ID lookups; the station last in dimension order wins a repeated key."""
    by_name = last_value_per_key(stations, ["station_name"], "station_id", F.col("pos"))
    by_position = last_value_per_key(
        stations.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()),
        ["lat", "lng"], "station_id", F.col("pos"))
    return by_name, by_position


# How a station position found at a trip's coordinates combines with the trip's own ID:
# "override" lets the position replace a present ID (the coded rule); "fallback" uses the
# position only when neither the trip's ID nor its name gave one (the documented intent).
COORD_POLICIES = ("override", "fallback")


def fill_station_ids(recovered: DataFrame, stations: DataFrame, station_rows: int | None = None,
                     coord_policy: str = "override") -> DataFrame:
    """Resolve both endpoints to a station ID, ``-1`` when unknown.

    For each side: a null ID takes the name lookup's ID; an exact match of the
    raw trip position with a station's rounded position replaces the ID (null
    coordinates never match); then one normalization pass and ``-1`` for null.
    Lookups have one row per station and are broadcast behind a size check, so
    the trips are not shuffled. ``station_rows`` bounds both lookups when known.
    """
    if coord_policy not in COORD_POLICIES:
        raise ValueError(f"coord_policy must be one of {COORD_POLICIES}")
    by_name, by_position = station_lookups(stations)
    by_name = sized_broadcast(by_name, rows=station_rows)
    by_position = sized_broadcast(by_position, rows=station_rows)
    out = recovered
    for side in SIDES:
        name_hit = by_name.select(F.col("station_name").alias("_n_name"),
                                  F.col("station_id").alias("_n_id"))
        pos_hit = by_position.select(F.col("lat").alias("_p_lat"), F.col("lng").alias("_p_lng"),
                                     F.col("station_id").alias("_p_id"))
        id_col = f"{side}_station_id"
        out = (out.join(name_hit, out[f"{side}_station_name"] == name_hit["_n_name"], "left")
               .join(pos_hit, (F.col(f"{side}_lat") == pos_hit["_p_lat"])
                     & (F.col(f"{side}_lng") == pos_hit["_p_lng"]), "left")
               .withColumn(id_col, F.coalesce(
                   normalize_station_id(
                       F.coalesce(F.col("_p_id"), F.col(id_col), F.col("_n_id")) if coord_policy == "override"
                       else F.coalesce(F.col(id_col), F.col("_n_id"), F.col("_p_id"))),
                   F.lit(UNKNOWN_STATION)))
               .drop("_n_name", "_n_id", "_p_lat", "_p_lng", "_p_id"))
    return out


def station_alias_report(recovered: DataFrame, stations: DataFrame) -> DataFrame:
    """IDs removed when aliases collapse: first endpoint per ID absent from the dimension.

    ``kept_station_id`` is the dimension ID with the same (name, lat, lng), nulls equal.
    """
    by_id = first_station_per_id(station_endpoints(recovered)).drop("pos")
    dim_ids = stations.select("station_id")
    dropped = by_id.join(dim_ids, "station_id", "left_anti")
    keep = stations.select(F.col("station_id").alias("kept_station_id"),
                           F.col("station_name").alias("_k_name"),
                           F.col("lat").alias("_k_lat"), F.col("lng").alias("_k_lng"))
    return (dropped.join(keep, dropped["station_name"].eqNullSafe(keep["_k_name"])
                         & dropped["lat"].eqNullSafe(keep["_k_lat"])
                         & dropped["lng"].eqNullSafe(keep["_k_lng"]), "left")
            .select("station_id", "station_name", "lat", "lng", "kept_station_id"))
