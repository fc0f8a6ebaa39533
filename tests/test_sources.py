"""File sources and layout helpers: CSV arrival order, inferred types, JSON replace, groups."""

from __future__ import annotations

import os

from aerotally.operators import layout
from aerotally.operators.ingest import stored_flights
from aerotally.schema import COLUMN_GROUPS, RAW_COLUMNS
from aerotally.sources.tables import read_table

HEADER = ",".join(RAW_COLUMNS)
# Made-up on-time lines for the test; the third repeats the first key with a later arrival.
LINES_A = [
    "2008,1,1,2,1343,1325,1451,1435,AA,979,N1,68,70,55,16,18,ATL,ORD,600,4,9,0,,0,16,0,0,0,0",
    "2008,1,1,2,905,910,1010,1020,BB,97,N2,65,70,50,-10,-5,ATL,DFW,700,5,10,0,,0,NA,NA,NA,NA,NA",
]
LINES_B = [
    "2008,1,1,2,1343,1325,1500,1435,CC,979,N9,68,70,55,25,18,ATL,ORD,600,4,9,0,,0,25,0,0,0,0",
]


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER, *lines]) + "\n")
    return path


def test_column_groups_and_scan(spark, sf0001):
    flights = stored_flights(read_table(spark, sf0001, "flight_legs"))
    grouped = layout.column_groups(flights)
    assert grouped.columns == ["key", *COLUMN_GROUPS]
    assert layout.table_scan(flights, group="airport").columns == ["key", "Dest", "Cancelled", "Diverted"]
    assert layout.table_scan(flights, columns=["TailNum"]).columns == ["key", "TailNum"]
