"""Hand-worked trip lines and their expected enrichment.

The lines are made up for the tests. ``JAN`` has a mean load of exactly 50 and ``FEB`` of 12.5;
``FEB`` has no arrival past midnight, an arrival already wrapped by the feed, and a line with
empty fields, the last two outside the usual domain on purpose.
"""

HEADER = "Date,TransportType,Route,DepartureTime,ArrivalTime,Passengers,DepartureStation,ArrivalStation,Delay"

JAN = [
    "2023-01-01,Bus,Route_1,08:05,09:00,10,Station_1,Station_2,0",
    "2023-01-01,Train,Route_1,22:50,24:10,50,Station_2,Station_3,1",
    "2023-01-02,Tram,Route_1,22:59,26:14,90,Station_3,Station_3,75",
    "2023-01-07,Bus,Route_2,03:15,03:27,51,Station_4,Station_5,10",
    "2023-01-15,Metro,Route_2,22:00,24:00,49,Station_5,Station_6,11",
    "2023-01-31,Metro,Route_2,22:00,23:59,50,Station_6,Station_7,20",
]
FEB = [
    "2023-02-01,Train,Route_3,12:00,12:40,20,Station_7,Station_8,21",
    "2023-02-14,Tram,Route_3,23:50,00:20,5,Station_8,Station_9,-3",
    "2023-02-28,Bus,Route_3,10:00,,,Station_9,Station_10,",
]

# Per row, keyed by departure station: duration, wrapped arrival, modulo arrival, day of week,
# delay class, peak flag against the file's mean, peak flag against the mean of both files.
EXPECTED = {
    "Station_1": (55, "09:00", "09:00", 1, "Pas de Retard", "Off-Peak", "Off-Peak"),
    "Station_2": (80, "00:10", "00:10", 1, "Retard Court", "Off-Peak", "Peak"),
    "Station_3": (195, "00:14", "02:14", 2, "Long Retard", "Peak", "Peak"),
    "Station_4": (12, "03:27", "03:27", 7, "Retard Court", "Peak", "Peak"),
    "Station_5": (120, "00:00", "00:00", 1, "Retard Moyen", "Off-Peak", "Peak"),
    "Station_6": (119, "23:59", "23:59", 3, "Retard Moyen", "Off-Peak", "Peak"),
    "Station_7": (40, "12:40", "12:40", 4, "Long Retard", "Peak", "Off-Peak"),
    "Station_8": (-1410, "00:20", "00:20", 3, "Pas de Retard", "Off-Peak", "Off-Peak"),
    "Station_9": (None, None, None, 3, "Unknown", "Off-Peak", "Off-Peak"),
}

ROUTE_REPORT = {("Route_1", 25, 50, 3), ("Route_2", 13, 50, 3), ("Route_3", 9, 12, 3)}
DELAY_COUNTS = {("Long Retard", 2), ("Pas de Retard", 2), ("Retard Court", 2), ("Retard Moyen", 2), ("Unknown", 1)}
TYPE_REPORT = {("Bus", 31.0), ("Metro", 50.0), ("Train", 35.0), ("Tram", 48.0)}


def write_delivery(root: str, delivery_id: int, file_name: str, lines: list[str], landed_ms: int | None = None) -> str:
    """Drop one delivery into a raw zone as ``<root>/<delivery_id>/<file_name>``."""
    import os

    path = os.path.join(root, str(delivery_id), file_name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER] + lines) + "\n")
    if landed_ms is not None:
        os.utime(path, (landed_ms / 1000, landed_ms / 1000))
    return path
