"""Column names, column groups and labels shared by every flight job.

The raw on-time files carry 29 text columns. The stored flight table keeps
the 22 loaded columns plus the key, its four parts and ``seq`` (the arrival
order of the winning line), all typed.
"""

from __future__ import annotations

# The 29 columns of the raw on-time CSV header, in file order.
RAW_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Raw columns that ingest drops.
DROPPED_COLUMNS = ["CancellationCode", "TaxiIn", "TaxiOut"]

# Text-valued columns; every other loaded column is an integer.
TEXT_COLUMNS = ["UniqueCarrier", "TailNum", "Origin", "Dest"]

# The five delay-cause columns and the label each one reports under.
CAUSE_LABELS = {
    "CarrierDelay": "Carrier",
    "WeatherDelay": "Weather",
    "NASDelay": "NAS",
    "SecurityDelay": "Security",
    "LateAircraftDelay": "LateAircraft",
}
CAUSE_COLUMNS = list(CAUSE_LABELS)

# Columns of the stored flight table, in order.
STORED_COLUMNS = [
    "key", "FlightNum", "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime",
    "CRSDepTime", "ArrTime", "CRSArrTime", "UniqueCarrier", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin",
    "Dest", "Distance", "Cancelled", "Diverted", *CAUSE_COLUMNS, "seq",
]

# Integer columns of the stored table taken from the raw line.
INT_COLUMNS = [
    c for c in STORED_COLUMNS
    if c not in ("key", "seq", "FlightNum", "Year", "Month", "DayofMonth", *TEXT_COLUMNS)
]

# Fields of the prepared 26-field export, in file order.
PREPARED_FIELDS = [
    "key", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime", "UniqueCarrier",
    "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "Cancelled", "Diverted", *CAUSE_COLUMNS,
    "DestRep", "DistanceRep", "TailNumRep",
]

# The four column groups of the wide-column layout; a column may sit in two groups.
COLUMN_GROUPS = {
    "general": [
        "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime", "UniqueCarrier",
        "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime", "Origin", "Dest",
        "Distance",
    ],
    "aircraft": ["TailNum", "ArrDelay", "DepDelay", "Distance"],
    "airport": ["Dest", "Cancelled", "Diverted"],
    "delay_causes": list(CAUSE_COLUMNS),
}

# Flight-info projection returned by lookups: output name -> stored column.
FLIGHT_INFO = {
    "flight_num": "FlightNum",
    "day_of_week": "DayOfWeek",
    "dep_time": "DepTime",
    "arr_time": "ArrTime",
    "carrier": "UniqueCarrier",
    "tail_num": "TailNum",
    "air_time": "AirTime",
    "origin": "Origin",
    "dest": "Dest",
    "distance": "Distance",
}

# Label for flights whose tail number is missing, in per-aircraft reports.
UNKNOWN_TAIL = "UNKNOWN"

# Arrivals at least this many minutes late count as delayed.
DELAY_THRESHOLD_MINUTES = 15
