"""Lakeward: a governed, multi-zone retail data lake on PySpark."""

import sys

from pyspark import cloudpickle

from lakeward.operators.changes import Upsert
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake
from lakeward.sources.versions import Load

__all__ = ["Dataset", "Lake", "Load", "Upsert", "Zone"]

# Pickle task functions by value, so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
