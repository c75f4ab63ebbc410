"""Access Spark session configuration through the public API."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SIZE_UNITS = "bkmgtp"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.conf.get("spark.master", "").partition("[")[0] == "local"


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative means disabled."""
    return _parse_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), default_unit="b"
    )


def min_heap_bytes(spark: SparkSession) -> int:
    """Return the size of the smallest driver or executor heap that must hold a broadcast table."""
    roles = ["driver"] if is_local(spark) else ["driver", "executor"]
    return min(
        _parse_bytes(spark.conf.get(f"spark.{role}.memory", "1g"), "m")
        for role in roles
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config; streams started in the block keep the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _parse_bytes(size: str, default_unit: str) -> int:
    number, unit = re.match(rf"\s*(-?\d+)([{_SIZE_UNITS}]?)", size.lower()).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit or default_unit)
