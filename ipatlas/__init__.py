"""Batch and streaming IPv4 geolocation on Apache Spark.

This module exports the main entry points. Batch jobs are in ``ipatlas.plans``, and streaming jobs are in
``ipatlas.streaming``.
"""

from ipatlas.errors import MissingInput
from ipatlas.operators.locate import Locator, geolocate
from ipatlas.operators.locate_ipv6 import geolocate_ipv6
from ipatlas.plans.lookups.csv_folder import locate_csv_folder
from ipatlas.sources.database import Database
from ipatlas.sources.datasets import BLOCKS, PLACES
from ipatlas.sources.releases import ReleaseStore
from ipatlas.sources.tables import Tables

__all__ = [
    "BLOCKS",
    "PLACES",
    "Database",
    "Locator",
    "MissingInput",
    "ReleaseStore",
    "Tables",
    "geolocate",
    "geolocate_ipv6",
    "locate_csv_folder",
]
