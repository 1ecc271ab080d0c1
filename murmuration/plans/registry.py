"""Every job by name, for the command-line runner and for schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from murmuration.plans import  loading, paging, publishing, streams

Job = Callable[[SparkSession, str], DataFrame]
