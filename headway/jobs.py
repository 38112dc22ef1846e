"""Runnable jobs: each takes a session and the folder of raw feed tables.

These are the entry points a scheduler calls. Each opens the raw tables under
``path`` (``<path>/<table>.parquet``), conforms them lazily and returns the
job's result as a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import calendar as _calendar
from headway.operators import connections as _connections
from headway.operators import feeds as _feeds
from headway.operators import sketches as _sketches
from headway.operators import fares as _fares
from headway.operators import history as _history
from headway.operators import modes as _modes
from headway.operators import network as _network
from headway.operators import quality as _quality
from headway.operators import schedule as _schedule
from headway.operators import spatial as _spatial
from headway.operators import timetable as _timetable
from headway.operators.conform import open_feed
from headway.plans import export as _export
from headway.plans import publish as _publish
from headway.plans import valid_rows as _valid
from headway.schema import FEED_TABLES
from headway.session import scratch_path
from headway.sources.raw import RawFeed
from headway.streaming import ingest as _ingest


# --- conformed tables --------------------------------------------------------

def conform_agency(spark: SparkSession, path: str) -> DataFrame:
    return open_feed(spark, path).agency


def conform_routes(spark: SparkSession, path: str) -> DataFrame:
    return open_feed(spark, path).routes


def conform_stops(spark: SparkSession, path: str) -> DataFrame:
    return open_feed(spark, path).stops


def conform_shapes(spark: SparkSession, path: str) -> DataFrame:
    return open_feed(spark, path).shapes


def conform_calendar(spark: SparkSession, path: str) -> DataFrame:
    return open_feed(spark, path).calendar


def conform_calendar_dates(spark: SparkSession, path: str) -> DataFrame:
    return open_feed(spark, path).calendar_dates


def conform_trips(spark: SparkSession, path: str) -> DataFrame:
    return open_feed(spark, path).trips


def conform_stop_times(spark: SparkSession, path: str) -> DataFrame:
    return open_feed(spark, path).stop_times


def conform_frequencies(spark: SparkSession, path: str) -> DataFrame:
    return open_feed(spark, path).frequencies


def conform_fare_attributes(spark: SparkSession, path: str) -> DataFrame:
    return open_feed(spark, path).fare_attributes


def conform_fare_rules(spark: SparkSession, path: str) -> DataFrame:
    return open_feed(spark, path).fare_rules


# --- schedule queries --------------------------------------------------------

def trips_per_route(spark: SparkSession, path: str) -> DataFrame:
    return _schedule.trips_per_route(open_feed(spark, path))


def busiest_stops(spark: SparkSession, path: str) -> DataFrame:
    return _schedule.busiest_stops(open_feed(spark, path))


def stops_per_route(spark: SparkSession, path: str) -> DataFrame:
    return _schedule.stops_per_route(open_feed(spark, path))


def route_service_span(spark: SparkSession, path: str) -> DataFrame:
    return _schedule.route_service_span(open_feed(spark, path))


def route_avg_headway(spark: SparkSession, path: str) -> DataFrame:
    return _schedule.route_avg_headway(open_feed(spark, path))




# --- data quality ------------------------------------------------------------

def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return _quality.check_primary_keys(open_feed(spark, path))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return _quality.check_not_null(open_feed(spark, path))


def check_domains(spark: SparkSession, path: str) -> DataFrame:
    return _quality.check_domains(open_feed(spark, path))


def check_clock_format(spark: SparkSession, path: str) -> DataFrame:
    return _quality.check_clock_format(open_feed(spark, path))


def audit_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return _quality.audit_foreign_keys(open_feed(spark, path))


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return _quality.table_row_counts(open_feed(spark, path))


def check_required_files(spark: SparkSession, path: str) -> DataFrame:
    return _quality.check_required_files(open_feed(spark, path))


def feed_violations(spark: SparkSession, path: str) -> DataFrame:
    return _quality.feed_violations(open_feed(spark, path))


def unused_entities(spark: SparkSession, path: str) -> DataFrame:
    return _quality.unused_entities(open_feed(spark, path))


# --- timetable ----------------------------------------------------------------


def stop_segments(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.stop_segments(open_feed(spark, path))


def check_stop_time_order(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.check_stop_time_order(open_feed(spark, path))


def trip_durations(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.trip_durations(open_feed(spark, path))


def service_hours_per_route(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.service_hours_per_route(open_feed(spark, path))


def vehicles_in_service(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.vehicles_in_service(open_feed(spark, path))


def block_chains(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.block_chains(open_feed(spark, path))


def interpolate_stop_times(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.interpolate_stop_times(open_feed(spark, path))


def route_patterns(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.route_patterns(open_feed(spark, path))


def departures_per_stop_hour(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.departures_per_stop_hour(open_feed(spark, path))


def stop_first_last_departure(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.stop_first_last_departure(open_feed(spark, path))


def stop_headways(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.stop_headways(open_feed(spark, path))


def expand_frequency_departures(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.expand_frequency_departures(open_feed(spark, path))


def frequency_window_overlaps(spark: SparkSession, path: str) -> DataFrame:
    return _timetable.frequency_window_overlaps(open_feed(spark, path))


# --- calendar --------------------------------------------------------------


def service_active_dates(spark: SparkSession, path: str) -> DataFrame:
    return _calendar.service_active_dates(open_feed(spark, path))


def trips_per_service_date(spark: SparkSession, path: str) -> DataFrame:
    return _calendar.trips_per_service_date(open_feed(spark, path))


def service_gaps(spark: SparkSession, path: str) -> DataFrame:
    return _calendar.service_gaps(open_feed(spark, path))


def annual_service_hours_per_route(spark: SparkSession, path: str) -> DataFrame:
    return _calendar.annual_service_hours_per_route(open_feed(spark, path))


def yearly_stop_calls(spark: SparkSession, path: str) -> DataFrame:
    return _calendar.yearly_stop_calls(open_feed(spark, path))


# --- fares -----------------------------------------------------------------


def route_fares(spark: SparkSession, path: str) -> DataFrame:
    return _fares.route_fares(open_feed(spark, path))


def fare_zone_pairs(spark: SparkSession, path: str) -> DataFrame:
    return _fares.fare_zone_pairs(open_feed(spark, path))


# --- spatial ---------------------------------------------------------------


def nearby_stop_pairs(spark: SparkSession, path: str) -> DataFrame:
    return _spatial.nearby_stop_pairs(open_feed(spark, path))


def cross_feed_stop_matches(spark: SparkSession, path: str) -> DataFrame:
    return _spatial.cross_feed_stop_matches(open_feed(spark, path))


def unified_stops(spark: SparkSession, path: str) -> DataFrame:
    return _spatial.unified_stops(open_feed(spark, path))


def stop_location_outliers(spark: SparkSession, path: str) -> DataFrame:
    return _spatial.stop_location_outliers(open_feed(spark, path))


def shape_lengths(spark: SparkSession, path: str) -> DataFrame:
    return _spatial.shape_lengths(open_feed(spark, path))


def segment_speeds(spark: SparkSession, path: str) -> DataFrame:
    return _spatial.segment_speeds(open_feed(spark, path))


def implausible_segment_speeds(spark: SparkSession, path: str) -> DataFrame:
    return _spatial.implausible_segment_speeds(open_feed(spark, path))


def stop_shape_offsets(spark: SparkSession, path: str) -> DataFrame:
    return _spatial.stop_shape_offsets(open_feed(spark, path))


def direct_connections(spark: SparkSession, path: str) -> DataFrame:
    return _connections.direct_connections(open_feed(spark, path))


def transfer_waits(spark: SparkSession, path: str) -> DataFrame:
    return _connections.transfer_waits(open_feed(spark, path))


# --- network ---------------------------------------------------------------


def trips_per_mode(spark: SparkSession, path: str) -> DataFrame:
    return _network.trips_per_mode(open_feed(spark, path))


def transfer_hubs(spark: SparkSession, path: str) -> DataFrame:
    return _network.transfer_hubs(open_feed(spark, path))


def network_components(spark: SparkSession, path: str) -> DataFrame:
    return _network.network_components(open_feed(spark, path))


def earliest_arrival(spark: SparkSession, path: str) -> DataFrame:
    return _network.earliest_arrival(open_feed(spark, path))


def route_overlap(spark: SparkSession, path: str) -> DataFrame:
    return _network.route_overlap(open_feed(spark, path))


def route_overlap_approx(spark: SparkSession, path: str) -> DataFrame:
    return _network.route_overlap_approx(open_feed(spark, path))


# --- feeds -----------------------------------------------------------------


def feed_summary(spark: SparkSession, path: str) -> DataFrame:
    return _feeds.feed_summary(open_feed(spark, path))


def feed_diff(spark: SparkSession, path: str) -> DataFrame:
    return _feeds.feed_diff(open_feed(spark, path))


def publication_history(spark: SparkSession, path: str) -> DataFrame:
    return _history.publication_history(open_feed(spark, path))


# --- sketches --------------------------------------------------------------


def approx_stops_per_route(spark: SparkSession, path: str) -> DataFrame:
    return _sketches.approx_stops_per_route(open_feed(spark, path))


def approx_busiest_stops(spark: SparkSession, path: str) -> DataFrame:
    return _sketches.approx_busiest_stops(open_feed(spark, path))


def headway_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return _sketches.headway_quantiles(open_feed(spark, path))


# --- load and publish -----------------------------------------------------------
#
# These jobs write tables. Their destination is a new folder under the
# session's checkpoint folder (shared storage on a cluster); callers with a
# fixed destination use headway.plans.publish directly.

def feed_load(spark: SparkSession, path: str) -> DataFrame:
    return _publish.feed_load(open_feed(spark, path), scratch_path(spark, "published"))


def load_valid_rows(spark: SparkSession, path: str) -> DataFrame:
    return _valid.load_valid_rows(open_feed(spark, path), scratch_path(spark, "published"))


def export_clean_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Write the valid rows of every feed as archives and count the values that they hold."""
    dest = scratch_path(spark, "published")
    _valid.load_valid_rows(open_feed(spark, path), dest)
    archives = scratch_path(spark, "exported")
    return _export.value_counts(_export.export_archives(_publish.open_published(spark, dest), archives))


def timetable_fact(spark: SparkSession, path: str) -> DataFrame:
    """Publish the valid rows and join them into one table of calls."""
    dest = scratch_path(spark, "published")
    _valid.load_valid_rows(open_feed(spark, path), dest)
    return _valid.timetable_fact(_publish.open_published(spark, dest))


def feed_verify(spark: SparkSession, path: str) -> DataFrame:
    dest = scratch_path(spark, "published")
    _publish.feed_load(open_feed(spark, path), dest)
    return _publish.feed_verify(_publish.open_published(spark, dest))


def feed_publish_latest(spark: SparkSession, path: str) -> DataFrame:
    return _publish.publish_latest(open_feed(spark, path), scratch_path(spark, "latest"))


def cluster_published_tables(spark: SparkSession, path: str) -> DataFrame:
    return _publish.cluster_published_tables(open_feed(spark, path), scratch_path(spark, "clustered"))


def merge_feeds(spark: SparkSession, path: str) -> DataFrame:
    return _publish.merge_feeds(open_feed(spark, path), scratch_path(spark, "merged"))


# How many trips of each feed still run after midnight of their service day.
LATE_TRIPS = """
SELECT feed_id, count(DISTINCT trip_id) AS late_trips
FROM stop_times WHERE departure_time >= '24:00:00'
GROUP BY feed_id
"""


def late_trips(spark: SparkSession, path: str) -> DataFrame:
    """Publish the feeds and ask the published tables in SQL for trips after midnight."""
    dest = scratch_path(spark, "published")
    _publish.feed_load(open_feed(spark, path), dest)
    return _publish.sql_over_feed(_publish.open_published(spark, dest), LATE_TRIPS)


# --- streaming ------------------------------------------------------------------
#
# The raw tables are streamed as they land; the table's file set is named by a
# glob, which the file stream source accepts as well as a landing folder.

def _table_files(path: str, name: str) -> str:
    return f"{path}/{name}.parque[t]"


def busiest_stops_stream(spark: SparkSession, path: str) -> DataFrame:
    members = RawFeed.from_parquet(spark, path).members
    return _ingest.busiest_stops_stream(spark, _table_files(path, "stop_times"), members,
                                        scratch_path(spark, "stream-sink"),
                                        scratch_path(spark, "stream-checkpoint"))


def trips_per_route_stream(spark: SparkSession, path: str) -> DataFrame:
    return _ingest.trips_per_route_stream(spark, _table_files(path, "trips"),
                                          scratch_path(spark, "stream-sink"),
                                          scratch_path(spark, "stream-checkpoint"))


def archive_arrivals_stream(spark: SparkSession, path: str) -> DataFrame:
    return _ingest.archive_arrivals_stream(spark, _table_files(path, "feed_members"),
                                           scratch_path(spark, "stream-sink"),
                                           scratch_path(spark, "stream-checkpoint"))


def feed_stream_ingest(spark: SparkSession, path: str) -> DataFrame:
    raw = RawFeed.from_parquet(spark, path)
    tables = {n: raw.table(n) for n in FEED_TABLES}
    return _ingest.feed_stream_ingest(spark, _table_files(path, "feed_members"), tables,
                                      scratch_path(spark, "stream-published"),
                                      scratch_path(spark, "stream-checkpoint"))


# --- modes ----------------------------------------------------------------------

def infer_missing_route_type(spark: SparkSession, path: str) -> DataFrame:
    return _modes.infer_missing_route_type(open_feed(spark, path))
