"""Reference SQL, written independently for DuckDB, for the jobs that link flights, merge their lines or compare months.

The statements take the plain way: pairs of flights by a range condition, every
taxiing minute and every inherited minute as a row of its own.
"""

from __future__ import annotations

from tarmac.flights import (
    FLIGHT_COLUMNS, FLIGHT_KEY, KEPT_RAW_COLUMNS, LABEL, MODEL_FEATURES, NO_AIRCRAFT, TYPED_TEXT_COLUMNS,
)
from tarmac.plans.reference_sql import EXPLORATION_CTE, _int, _q, _ts

_NAMED = "TailNum NOT IN (" + ", ".join(f"'{name}'" for name in NO_AIRCRAFT) + ")"
_ORDER = "CSRDepTS, UniqueCarrier NULLS FIRST, FlightNum NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST"
_MINUTES = "to_minutes(CAST({} AS BIGINT))"
_DUE = f"{_ts('CRSArrTime')} + to_days(CAST(CRSArrTime < CRSDepTime AS INTEGER))"
_FLOWN = f"flown AS (SELECT DISTINCT *, {_ts('CRSDepTime')} AS CSRDepTS FROM ontime_typed WHERE Cancelled = 0)"

AIRCRAFT_ROTATIONS_SQL = f"""WITH {_FLOWN},
placed AS (
  SELECT *, row_number() OVER w AS place, lag(Dest) OVER w AS came_to, lead(Origin) OVER w AS next_origin
  FROM flown WHERE CSRDepTS IS NOT NULL AND {_NAMED}
  WINDOW w AS (PARTITION BY TailNum ORDER BY {_ORDER})),
numbered AS (
  SELECT *, count(*) FILTER (came_to IS NULL OR Origin IS NULL OR came_to <> Origin)
            OVER (PARTITION BY TailNum ORDER BY place) AS rotation
  FROM placed)
SELECT TailNum, rotation, count(*) AS n_flights, min(CSRDepTS) AS first_dep, max(CSRDepTS) AS last_dep,
       first(Origin ORDER BY place) AS start_airport, last(Dest ORDER BY place) AS end_airport,
       last(next_origin ORDER BY place) AS next_airport
FROM numbered GROUP BY TailNum, rotation"""

DELAY_PROPAGATION_SQL = f"""WITH {EXPLORATION_CTE},
placed AS (
  SELECT *, CAST(CSRDepTS AS DATE) AS day, row_number() OVER w AS place, lag(ArrDelay) OVER w AS late
  FROM (SELECT DISTINCT * FROM exploration) WHERE CSRDepTS IS NOT NULL AND {_NAMED}
  WINDOW w AS (PARTITION BY TailNum, CAST(CSRDepTS AS DATE)
               ORDER BY {_ORDER}, DepDelay NULLS FIRST, ArrDelay NULLS FIRST)),
flights AS (
  SELECT *, CASE WHEN late > 0 AND DepDelay > 0 THEN CAST(least(late, DepDelay) AS BIGINT) ELSE 0 END AS inherited
  FROM placed),
minutes AS (SELECT TailNum, day, place, unnest(range(1, inherited + 1)) AS minute FROM flights WHERE inherited > 0),
begun AS (
  SELECT m.TailNum, m.day, m.place, m.minute, max(f.place) AS source
  FROM minutes m JOIN flights f ON f.TailNum = m.TailNum AND f.day = m.day AND f.place < m.place AND f.inherited < m.minute
  GROUP BY ALL),
passed AS (SELECT TailNum, day, source AS place, count(*) AS n FROM begun GROUP BY ALL)
SELECT TailNum, CSRDepTS, UniqueCarrier, FlightNum, Origin, Dest, DepDelay, ArrDelay, inherited AS inherited_minutes,
       ArrDelay - inherited AS own_minutes, coalesce(n, 0) AS passed_on_minutes
FROM flights LEFT JOIN passed USING (TailNum, day, place)"""

MISSED_CONNECTIONS_SQL = f"""WITH {EXPLORATION_CTE},
timed AS (
  SELECT UniqueCarrier, Origin, Dest, CSRDepTS AS leaves, CSRDepTS + {_MINUTES.format('DepDelay')} AS left_at,
         {_DUE} AS due, {_DUE} + {_MINUTES.format('ArrDelay')} AS arrived
  FROM (SELECT DISTINCT * FROM exploration))
SELECT a.Origin AS Origin, a.Dest AS Hub, b.Dest AS Dest, count(*) AS n_connections,
       count(*) FILTER (b.left_at < a.arrived) AS n_missed, n_missed / n_connections AS missed_share
FROM timed a JOIN timed b
  ON a.UniqueCarrier = b.UniqueCarrier AND a.Dest = b.Origin AND a.Origin <> b.Dest
 AND b.leaves BETWEEN a.due + to_minutes(45) AND a.due + to_minutes(180)
WHERE a.left_at IS NOT NULL AND a.arrived IS NOT NULL AND b.left_at IS NOT NULL AND b.arrived IS NOT NULL
GROUP BY ALL"""

AIRPORT_CONGESTION_SQL = f"""WITH {_FLOWN},
taxiing AS (
  SELECT Origin AS airport, CSRDepTS + {_MINUTES.format('DepDelay')} AS start, TaxiOut AS minutes FROM flown
  UNION ALL
  SELECT Dest, {_DUE} + {_MINUTES.format('ArrDelay - TaxiIn')}, TaxiIn FROM flown WHERE CSRDepTS IS NOT NULL),
busy AS (
  SELECT airport, start + to_minutes(unnest(range(CAST(minutes AS BIGINT)))) AS minute
  FROM taxiing WHERE airport IS NOT NULL AND start IS NOT NULL AND minutes > 0),
counted AS (SELECT airport, minute, count(*) AS aircraft FROM busy GROUP BY ALL)
SELECT airport, CAST(minute AS DATE) AS date, CAST(sum(aircraft) AS BIGINT) AS taxi_minutes, max(aircraft) AS peak_aircraft,
       first(minute ORDER BY aircraft DESC, minute) AS peak_at
FROM counted GROUP BY ALL"""

_MONTHLY = ", ".join(f"{_int(c)} AS {_q(c)}" for c in ("Year", "Month", "DepDelay", "DepTime", "CRSArrTime", LABEL))

FEATURE_DRIFT_BY_MONTH_SQL = f"""WITH
lines AS (SELECT DISTINCT {", ".join(map(_q, KEPT_RAW_COLUMNS))} FROM ontime_raw),
clean AS (SELECT {_MONTHLY}, coalesce({_int('TaxiOut')}, 0) AS TaxiOut FROM lines
          WHERE {_int('Cancelled')} = 0 AND {_int(LABEL)} IS NOT NULL),
vals AS (""" + " UNION ALL ".join(
    f"SELECT Year * 12 + Month - 1 AS place, '{c}' AS column_name, {_q(c)} AS x FROM clean "
    f"WHERE {_q(c)} IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL" for c in [*MODEL_FEATURES, LABEL]) + """),
months AS (SELECT DISTINCT place FROM vals),
pairs AS (SELECT m.place AS place, column_name, x, count(*) FILTER (v.place < m.place) AS earlier, count(*) FILTER (v.place = m.place) AS own
          FROM months m JOIN vals v ON v.place <= m.place GROUP BY ALL),
shares AS (
  SELECT place, column_name, sum(earlier) OVER everything AS n_earlier, sum(own) OVER everything AS n_month,
         sum(earlier) OVER up_to AS earlier_up_to, sum(own) OVER up_to AS own_up_to
  FROM pairs WINDOW everything AS (PARTITION BY place, column_name), up_to AS (PARTITION BY place, column_name ORDER BY x))
SELECT CAST(place // 12 AS INTEGER) AS Year, CAST(place % 12 + 1 AS INTEGER) AS Month, column_name, CAST(n_earlier AS BIGINT) AS n_earlier,
       CAST(n_month AS BIGINT) AS n_month, max(abs(earlier_up_to / n_earlier - own_up_to / n_month)) AS distance
FROM shares WHERE n_earlier > 0 AND n_month > 0 GROUP BY ALL"""


_CARRIER = "translate(trim(UniqueCarrier, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
_REST = [c for c in FLIGHT_COLUMNS if c not in FLIGHT_KEY]

FLIGHT_VERSIONS_SQL = "WITH known AS (SELECT loaded_at, " + ", ".join(
    f"nullif({_CARRIER if c == 'UniqueCarrier' else c}, 'NA') AS {c}" if c in TYPED_TEXT_COLUMNS else f"{_int(c)} AS {_q(c)}"
    for c in FLIGHT_COLUMNS) + " FROM ontime_raw)\nSELECT " + ", ".join(
    _q(c) if c in FLIGHT_KEY else f"first({_q(c)} ORDER BY loaded_at DESC NULLS LAST, {_q(c)} DESC) FILTER ({_q(c)} IS NOT NULL) AS {_q(c)}"
    for c in FLIGHT_COLUMNS) + ", count(*) AS n_lines, concat_ws(',', " + ", ".join(
    f"CASE WHEN count(DISTINCT {_q(c)}) > 1 THEN '{c}' END" for c in _REST) + ") AS changed_columns\nFROM known WHERE " + " AND ".join(
    f"{_q(c)} IS NOT NULL" for c in FLIGHT_KEY) + "\nGROUP BY " + ", ".join(map(_q, FLIGHT_KEY))
