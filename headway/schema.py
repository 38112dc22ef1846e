"""Typed layout of a conformed transit feed.

Every feed table is described once here: its columns and their logical kind,
its primary key, the columns that may not be null, the columns limited to
0/1, and its foreign keys. Loaders, checks and queries are all driven by
these specs, so a rule is stated in one place.

Raw tables carry one extra column, ``feed_id`` (bigint), naming the archive a
row came from. Identifiers are only unique inside one feed, so ``feed_id`` is
part of every key and every join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Logical column kinds. "clock" is text with the hour zero-padded.
TEXT = "text"
INT = "int"
REAL = "real"
CLOCK = "clock"

_SPARK_TYPE = {
    TEXT: T.StringType(),
    INT: T.LongType(),
    REAL: T.DoubleType(),
    CLOCK: T.StringType(),
}


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    required: bool = False
    clock_header: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    def struct(self, with_feed: bool = True) -> T.StructType:
        fields = [T.StructField("feed_id", T.LongType(), True)] if with_feed else []
        fields += [T.StructField(c, _SPARK_TYPE[k], True) for c, k in self.columns]
        return T.StructType(fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.struct())


_WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

AGENCY = TableSpec(
    "agency",
    (("agency_id", TEXT), ("agency_name", TEXT), ("agency_url", TEXT),
     ("agency_timezone", TEXT), ("agency_lang", TEXT), ("agency_phone", TEXT)),
    key=("agency_id",),
    not_null=("agency_name",),
    required=True,
)

ROUTES = TableSpec(
    "routes",
    (("route_id", TEXT), ("agency_id", TEXT), ("route_short_name", TEXT),
     ("route_long_name", TEXT), ("route_desc", TEXT), ("route_type", INT),
     ("route_url", TEXT), ("route_color", TEXT), ("route_text_color", TEXT)),
    key=("route_id",),
    foreign_keys=(ForeignKey("agency_id", "agency", "agency_id"),
                  ForeignKey("route_type", "route_type", "route_type_id")),
    required=True,
)

STOPS = TableSpec(
    "stops",
    (("stop_id", TEXT), ("stop_name", TEXT), ("stop_desc", TEXT), ("stop_lat", REAL),
     ("stop_lon", REAL), ("zone_id", TEXT), ("stop_url", TEXT)),
    key=("stop_id",),
    not_null=("stop_name",),
    required=True,
)

SHAPES = TableSpec(
    "shapes",
    (("shape_id", TEXT), ("shape_pt_lat", REAL), ("shape_pt_lon", REAL),
     ("shape_pt_sequence", INT), ("shape_dist_traveled", REAL)),
    key=("shape_id", "shape_pt_sequence"),
    not_null=("shape_id", "shape_pt_sequence"),
)

CALENDAR = TableSpec(
    "calendar",
    (("service_id", TEXT),) + tuple((d, INT) for d in _WEEKDAYS)
    + (("start_date", TEXT), ("end_date", TEXT)),
    key=("service_id",),
    not_null=_WEEKDAYS,
    flags=_WEEKDAYS,
    required=True,
)

CALENDAR_DATES = TableSpec(
    "calendar_dates",
    (("service_id", TEXT), ("date", TEXT), ("exception_type", INT)),
    key=("service_id", "date"),
    not_null=("service_id", "date"),
    foreign_keys=(ForeignKey("service_id", "calendar", "service_id"),
                  ForeignKey("exception_type", "exception_type", "exception_type_id")),
)

TRIPS = TableSpec(
    "trips",
    (("trip_id", TEXT), ("route_id", TEXT), ("service_id", TEXT), ("trip_headsign", TEXT),
     ("direction_id", INT), ("block_id", TEXT), ("shape_id", TEXT)),
    key=("trip_id",),
    not_null=("route_id", "service_id"),
    flags=("direction_id",),
    foreign_keys=(ForeignKey("route_id", "routes", "route_id"),
                  ForeignKey("service_id", "calendar", "service_id")),
    required=True,
)

STOP_TIMES = TableSpec(
    "stop_times",
    (("trip_id", TEXT), ("stop_id", TEXT), ("stop_sequence", INT), ("arrival_time", CLOCK),
     ("departure_time", CLOCK), ("stop_headsign", TEXT), ("pickup_type", INT),
     ("drop_off_type", INT)),
    key=("trip_id", "stop_sequence"),
    not_null=("trip_id", "stop_id", "stop_sequence"),
    foreign_keys=(ForeignKey("trip_id", "trips", "trip_id"),
                  ForeignKey("stop_id", "stops", "stop_id")),
    required=True,
    clock_header=("arrival_time", "departure_time"),
)

FREQUENCIES = TableSpec(
    "frequencies",
    (("trip_id", TEXT), ("start_time", CLOCK), ("end_time", CLOCK), ("headway_secs", INT)),
    key=("trip_id", "start_time"),
    not_null=("trip_id", "start_time"),
    foreign_keys=(ForeignKey("trip_id", "trips", "trip_id"),),
    clock_header=("start_time", "end_time"),
)

FARE_ATTRIBUTES = TableSpec(
    "fare_attributes",
    (("fare_id", TEXT), ("price", REAL), ("currency_type", TEXT), ("payment_method", INT),
     ("transfers", INT), ("transfer_duration", INT)),
    key=("fare_id",),
)

FARE_RULES = TableSpec(
    "fare_rules",
    (("fare_id", TEXT), ("route_id", TEXT), ("origin_id", TEXT), ("destination_id", TEXT),
     ("contains_id", TEXT)),
    key=("fare_id", "route_id"),
    not_null=("fare_id",),
    foreign_keys=(ForeignKey("fare_id", "fare_attributes", "fare_id"),
                  ForeignKey("route_id", "routes", "route_id")),
)

# The eleven feed tables, in load order (parents before children).
FEED_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (AGENCY, ROUTES, STOPS, SHAPES, CALENDAR, CALENDAR_DATES, TRIPS, STOP_TIMES,
              FREQUENCIES, FARE_ATTRIBUTES, FARE_RULES)
}

# Foreign keys in the order they are audited.
FOREIGN_KEYS: list[tuple[str, ForeignKey]] = [
    ("routes", ROUTES.foreign_keys[0]),
    ("routes", ROUTES.foreign_keys[1]),
    ("calendar_dates", CALENDAR_DATES.foreign_keys[0]),
    ("calendar_dates", CALENDAR_DATES.foreign_keys[1]),
    ("trips", TRIPS.foreign_keys[0]),
    ("trips", TRIPS.foreign_keys[1]),
    ("stop_times", STOP_TIMES.foreign_keys[0]),
    ("stop_times", STOP_TIMES.foreign_keys[1]),
    ("frequencies", FREQUENCIES.foreign_keys[0]),
    ("fare_rules", FARE_RULES.foreign_keys[0]),
    ("fare_rules", FARE_RULES.foreign_keys[1]),
]

# GTFS route_type codes and their labels, as seeded into the route_type lookup.
ROUTE_TYPES: list[tuple[int, str]] = [
    (0, "Tram / Light rail"), (1, "Subway / Metro"), (2, "Rail"),
    (3, "Bus"), (4, "Ferry"), (5, "Cable tram"), (6, "Aerial lift"),
    (7, "Funicular"), (11, "Trolleybus"), (12, "Monorail"),
]

# calendar_dates.exception_type codes and their labels.
EXCEPTION_TYPES: list[tuple[int, str]] = [(1, "Service added"), (2, "Service removed")]

LOOKUP_TABLES = ("route_type", "exception_type")

ROUTE_TYPE_SCHEMA = "route_type_id bigint, description string"
EXCEPTION_TYPE_SCHEMA = "exception_type_id bigint, description string"

# Members every feed archive must hold.
REQUIRED_MEMBERS = tuple(n for n, s in FEED_TABLES.items() if s.required)

# All tables of a published load, in name order.
PUBLISHED_TABLES = tuple(sorted(list(FEED_TABLES) + list(LOOKUP_TABLES)))

WEEKDAYS = _WEEKDAYS
