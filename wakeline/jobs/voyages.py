"""Jobs over coastal traffic: voyages between ports, and what follows from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import arrivals, contacts, places, track_stats, voyages
from wakeline.operators.tracks import gps_jump_filter, moving_filter
from wakeline.plans.encounters import clean_tracks, track_legs
from wakeline.plans.storage import reuse
from wakeline.schema import CLEAN_COLUMNS
from wakeline.sources.tables import read_table

TRAFFIC_TABLE = "coastal_traffic"


class Traffic(NamedTuple):
    """What the jobs share, each computed once."""

    tracks: DataFrame
    calls: DataFrame
    voyages: DataFrame

    @property
    def ports(self) -> DataFrame:
        """Each port's cell, the middle of that cell, and its number of stops."""
        cells = self.calls.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("stops"))
        middle = lambda c: ((F.col(c) + 0.5) / 100).alias
        return cells.select("*", middle("lat_cell")("latitude"), middle("lon_cell")("longitude"))


def _traffic(spark: SparkSession, tables_dir: str) -> Traffic:
    legs = reuse(track_legs(read_table(spark, tables_dir, TRAFFIC_TABLE)), "traffic-legs")
    tracks = moving_filter(gps_jump_filter(legs)).select(*CLEAN_COLUMNS)
    calls = reuse(places.port_calls(track_stats.stop_episodes(legs)), "port-calls")
    return Traffic(tracks, calls, reuse(voyages.port_voyages(calls, tracks), "voyages"))


def port_voyages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's voyages between ports: from where to where, when, how long and how far."""
    return _traffic(spark, tables_dir).voyages


def arrival_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half an hour after each departure, the port that the vessel is expected to reach next, and when."""
    traffic = _traffic(spark, tables_dir)
    return arrivals.arrival_forecast(traffic.voyages, reuse(traffic.ports), traffic.tracks)


def sea_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The course that voyages usually take from one port to another, in 20 parts, and how widely they spread."""
    traffic = _traffic(spark, tables_dir)
    return voyages.sea_lanes(traffic.voyages, traffic.tracks)


def port_contact_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels that a chain of contacts in ports reaches from the first vessel that lay in one."""
    return contacts.port_contact_chains(_traffic(spark, tables_dir).calls)


def ship_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ship type that each vessel reports, and the one that its movement suggests."""
    from wakeline.operators.classify import movement_features, predict_ship_types

    traffic = read_table(spark, tables_dir, TRAFFIC_TABLE)
    return predict_ship_types(reuse(movement_features(clean_tracks(traffic), traffic), "movement-features"))
