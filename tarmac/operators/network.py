"""Flights as a network: what links them through their aircraft, airports and passengers.

Times are counted in minutes since 1970-01-01 on the airports' own clocks,
without a time zone. Flights are the analysis table or the typed extract with
``CSRDepTS``; identical rows count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.flights import NO_AIRCRAFT
from tarmac.functions.clock import departure_timestamp, local_minute

DAY = 24 * 60
FLIGHT_ORDER = ["CSRDepTS", "UniqueCarrier", "FlightNum", "Origin", "Dest"]


def by_aircraft(flights: DataFrame) -> DataFrame:
    """Distinct flights that have a scheduled departure and name their aircraft."""
    named = F.col("TailNum").isNotNull() & ~F.col("TailNum").isin(*NO_AIRCRAFT)
    return flights.where(named & F.col("CSRDepTS").isNotNull()).distinct()


def _in_order(*keys: Column | str, columns: Sequence[str] = FLIGHT_ORDER):
    return Window.partitionBy(*keys).orderBy(*[F.asc_nulls_first(c) for c in columns])


def scheduled_arrival() -> Column:
    """Minute of CRSArrTime on the date of departure, or the next date if it is earlier on the clock."""
    overnight = F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), DAY).otherwise(0)
    return local_minute(departure_timestamp("Year", "Month", "DayofMonth", "CRSArrTime")) + overnight


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Unbroken chains of flights per aircraft, each starting where the one before ended.

    ``rotation`` counts an aircraft's chains from 1. ``next_airport`` is where
    its next flight starts instead of ``end_airport``: between the two, a flight
    is missing or wrongly recorded. A null airport breaks a chain.
    """
    track = _in_order("TailNum")
    follows = F.coalesce(F.col("Origin") == F.lag("Dest").over(track), F.lit(False))
    placed = by_aircraft(flights).withColumns({
        "place": F.row_number().over(track), "next_origin": F.lead("Origin").over(track), "starts": (~follows).cast("long")})
    chain = F.sum("starts").over(Window.partitionBy("TailNum").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("rotation", chain).groupBy("TailNum", "rotation").agg(
        F.count("*").alias("n_flights"), F.min("CSRDepTS").alias("first_dep"), F.max("CSRDepTS").alias("last_dep"),
        F.min_by("Origin", "place").alias("start_airport"), F.max_by("Dest", "place").alias("end_airport"),
        F.max_by("next_origin", "place").alias("next_airport"))


def delay_propagation(flights: DataFrame) -> DataFrame:
    """Each flight's delay split into minutes brought along by its aircraft and minutes of its own.

    A flight inherits as much of its departure delay as its aircraft arrived
    late that day. ``passed_on_minutes`` are the inherited minutes of later
    flights that began with this one. While inheritance lasts, it can pass on no
    more than the least inherited since, so a running minimum over the later
    flights gives it. A flight that inherits nothing ends the chain, which keeps
    the lists of later flights short.
    """
    columns = [*FLIGHT_ORDER, "DepDelay", "ArrDelay"]
    day = _in_order("TailNum", "date", columns=columns)
    late = F.greatest(F.lit(0), F.least("DepDelay", "arrived_late"))
    placed = by_aircraft(flights).withColumn("date", F.to_date("CSRDepTS")).withColumns({
        "place": F.row_number().over(day), "arrived_late": F.lag("ArrDelay").over(day)})
    inherited = F.when(F.col("DepDelay").isNotNull() & F.col("arrived_late").isNotNull(), late).otherwise(0).cast("long")
    so_far = Window.partitionBy("TailNum", "date").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    chained = (placed.withColumn("inherited_minutes", inherited)
               .withColumn("chain", F.count_if(F.col("inherited_minutes") == 0).over(so_far)))
    later = Window.partitionBy("TailNum", "date", "chain").orderBy("place").rowsBetween(1, Window.unboundedFollowing)

    def pass_on(state: Column, minutes: Column) -> Column:
        least = F.least(state["least"], minutes)
        return F.struct(least.alias("least"), (state["total"] + F.greatest(F.lit(0), least - F.col("inherited_minutes"))).alias("total"))

    start = F.struct(F.lit(1 << 40).alias("least"), F.lit(0).cast("long").alias("total"))
    return (chained.withColumn("later", F.collect_list("inherited_minutes").over(later))
            .select("TailNum", *FLIGHT_ORDER, "DepDelay", "ArrDelay", "inherited_minutes",
                    (F.col("ArrDelay") - F.col("inherited_minutes")).alias("own_minutes"),
                    F.aggregate("later", start, pass_on)["total"].alias("passed_on_minutes")))


def missed_connections(flights: DataFrame, least: int = 45, most: int = 180) -> DataFrame:
    """Connections of one carrier per route through a hub, and how many of them delays break.

    Two flights connect if the second is scheduled to leave the first's
    destination ``least`` to ``most`` minutes after the first is due, for
    anywhere but where that came from. Flights meet by carrier, hub and a slot of
    time about as long as that range, of which the first flight's connections
    touch two at most. Flights of one route with equal times are counted before
    they meet. Flights with an unknown time or airport are left out.
    """
    leaves = local_minute("CSRDepTS")
    timed = flights.distinct().select(
        "UniqueCarrier", "Origin", "Dest", leaves.alias("leaves"), (leaves + F.col("DepDelay")).alias("left"),
        scheduled_arrival().alias("due"), (scheduled_arrival() + F.col("ArrDelay")).alias("arrived")).dropna()
    slot = most - least + 1
    slots = F.sequence(F.floor((F.col("due") + least) / slot), F.floor((F.col("due") + most) / slot))
    first = (timed.groupBy("UniqueCarrier", "Origin", F.col("Dest").alias("Hub"), "due", "arrived").agg(F.count("*").alias("n_first"))
             .withColumn("slot", F.explode(slots)))
    second = (timed.groupBy("UniqueCarrier", F.col("Origin").alias("Hub"), "Dest", "leaves", "left").agg(F.count("*").alias("n_second"))
              .withColumn("slot", F.floor(F.col("leaves") / slot)))
    pairs = F.col("n_first") * F.col("n_second")
    return (first.join(second, ["UniqueCarrier", "Hub", "slot"])
            .where((F.col("leaves") - F.col("due")).between(least, most) & (F.col("Dest") != F.col("Origin")))
            .groupBy("Origin", "Hub", "Dest")
            .agg(F.sum(pairs).alias("n_connections"), F.sum(F.when(F.col("left") < F.col("arrived"), pairs).otherwise(0)).alias("n_missed"))
            .withColumn("missed_share", F.col("n_missed") / F.col("n_connections")))


def airport_congestion(flights: DataFrame) -> DataFrame:
    """Per airport and date: minutes spent taxiing, and when the most aircraft taxied at once.

    Every taxiing adds an aircraft at its first minute and takes one away after
    its last; the changes are summed per minute and run through in order. At the
    origin it lasts TaxiOut minutes from departure, at the destination TaxiIn
    minutes until arrival; where one of the two isn't known, the other counts.
    """
    leaves = local_minute("CSRDepTS") + F.col("DepDelay")
    arrives = scheduled_arrival() + F.col("ArrDelay")
    taxiing = flights.distinct().select(F.inline(F.array(
        F.struct(F.col("Origin").alias("airport"), leaves.alias("start"), (leaves + F.col("TaxiOut")).alias("end")),
        F.struct(F.col("Dest").alias("airport"), F.when(F.col("CSRDepTS").isNotNull(), arrives - F.col("TaxiIn")).alias("start"), arrives.alias("end")))))
    taxiing = taxiing.where(F.col("airport").isNotNull() & (F.col("start") < F.col("end")))
    days = F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY)))
    changes = (taxiing.withColumn("day", days)
               .select("airport", "day", F.inline(F.array(
                   F.struct(F.greatest("start", F.col("day") * DAY).alias("minute"), F.lit(1).alias("change")),
                   F.struct(F.least("end", (F.col("day") + 1) * DAY).alias("minute"), F.lit(-1).alias("change")))))
               .groupBy("airport", "day", "minute").agg(F.sum("change").alias("change")))
    aircraft = F.sum("change").over(Window.partitionBy("airport", "day").orderBy("minute"))
    peak = F.max(F.struct("aircraft", (-F.col("minute")).alias("before")))
    date = F.date_from_unix_date(F.col("day").cast("int"))
    peak_minute = (-F.col("peak.before") - F.col("day") * DAY).cast("int")
    return (changes.withColumn("aircraft", aircraft).groupBy("airport", "day")
            .agg((-F.sum(F.col("minute") * F.col("change"))).alias("taxi_minutes"), peak.alias("peak"))
            .select("airport", date.alias("date"), "taxi_minutes", F.col("peak.aircraft").alias("peak_aircraft"),
                    (date.cast("timestamp_ntz") + F.make_dt_interval(mins=peak_minute)).alias("peak_at")))
