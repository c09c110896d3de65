"""Station audits: how IDs, names and positions of stations behave in the delivered data."""

from pyspark.sql import DataFrame, functions as F

from tripyard.functions.station_ids import MISSING_ID_TOKENS, _STRIP_PATTERN
from tripyard.operators import materialize
from tripyard.operators.components import connected_components


def endpoint_rows(recovered: DataFrame) -> DataFrame:
    """Both endpoints of each recovered trip: ID, name, raw lat/lng and the trip's start time."""
    def side(s):
        return F.struct(F.col(f"{s}_station_id").alias("station_id"), F.col(f"{s}_station_name").alias("station_name"),
                        F.col(f"{s}_lat").alias("lat"), F.col(f"{s}_lng").alias("lng"),
                        F.col("started_at").alias("started_at"))
    return recovered.select(F.inline(F.array(side("start"), side("end"))))


def station_coordinate_spread(recovered: DataFrame) -> DataFrame:
    """Per normalized station ID: endpoints, distinct exact positions, and the lat/lng range."""
    ends = endpoint_rows(recovered).where(F.col("station_id").isNotNull())
    position = F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.struct("lat", "lng"))
    return ends.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("endpoints"),
        F.count_distinct(position).cast("bigint").alias("positions"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lng").alias("min_lng"), F.max("lng").alias("max_lng"))


def station_name_history(recovered: DataFrame) -> DataFrame:
    """Every (station ID, name) pair recorded, with endpoint count and first and last start time."""
    ends = endpoint_rows(recovered).where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
    return ends.groupBy("station_id", "station_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("endpoints"),
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"))


def _one_pass(v):
    stripped = F.regexp_replace(v, _STRIP_PATTERN, "")
    out = F.regexp_replace(F.regexp_replace(stripped, r"_+$", ""), r"\.0+$", "")
    return F.when(~out.isin(MISSING_ID_TOKENS), out)


def station_id_fixpoint(trip_records: DataFrame) -> DataFrame:
    """Each distinct raw station ID normalized until a pass changes nothing, with the passes that changed it.

    Every changing pass shortens the text or nulls it, so ``length + 1`` passes
    always reach the fixpoint; the loop is one higher-order expression per value.
    """
    raw = (trip_records.select(F.explode(F.array("start_station_id", "end_station_id")).alias("raw_id"))
           .where(F.col("raw_id").isNotNull()).distinct())
    start = F.struct(F.col("raw_id").alias("v"), F.lit(0).alias("n"))

    def step(acc, _):
        nxt = _one_pass(acc["v"])
        stable = acc["v"].isNull() | nxt.eqNullSafe(acc["v"])
        return F.when(stable, acc).otherwise(F.struct(nxt.alias("v"), (acc["n"] + 1).alias("n")))

    done = F.aggregate(F.sequence(F.lit(0), F.length("raw_id")), start, step)
    return raw.select("raw_id", done["v"].alias("final_id"), done["n"].cast("int").alias("passes"))


def station_alias_groups(stations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Connected components of station IDs linked by an exact shared name or rounded position.

    Each name and each position links its IDs to the smallest of them, so one
    shared by many IDs costs one link per ID. Chains of any length end up in one
    group.
    """
    nodes = stations.where(F.col("station_id").isNotNull()).select("station_id", "station_name", "lat", "lng")
    nodes = materialize(nodes.unionByName(aliases.select("station_id", "station_name", "lat", "lng")))
    by_name = nodes.where(F.col("station_name").isNotNull()).select("station_id", F.struct(
        "station_name", F.lit(None).alias("lat"), F.lit(None).alias("lng")).alias("shared"))
    by_position = nodes.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("station_id", F.struct(
        F.lit(None).alias("station_name"), "lat", "lng").alias("shared"))
    members = by_name.unionByName(by_position)
    hubs = members.groupBy("shared").agg(F.min("station_id").alias("hub"))
    groups = connected_components(members.join(hubs, "shared"), "station_id", "hub")
    labels = (nodes.select("station_id").distinct()
              .join(groups.withColumnRenamed("node", "station_id"), "station_id", "left")
              .select("station_id", F.coalesce("component", "station_id").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return labels.join(sizes, "group_id").select("station_id", "group_id", "group_size")
