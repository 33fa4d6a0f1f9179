"""Sets of tables that are replaced together, so that readers never see a mix of old and new.

Two folders under the target take turns.  A new version is written to the
one that is not current and becomes current when its number appears under
``published/``, which is a single step of the file system.  A run that stops
before that leaves the current version as it is, and the next run writes over
what it left.  One job at a time may publish to a target; a reader that started
before can finish unless two more versions are published meanwhile.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from chargelens import session


def _newest(spark: SparkSession, target: str) -> int:
    return max((int(name) for name in session.child_names(spark, f"{target}/published") if name.isdigit()), default=-1)


def current_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the current version under ``target``, or None before the first one is published."""
    target = target.rstrip("/")
    newest = _newest(spark, target)
    return f"{target}/slot={newest % 2}" if newest >= 0 else None


def next_version(spark: SparkSession, target: str) -> tuple[str, str]:
    """Folder to write the next version to, and the marker to pass to ``session.create_marker`` once it is complete."""
    target = target.rstrip("/")
    number = _newest(spark, target) + 1
    return f"{target}/slot={number % 2}", f"{target}/published/{number:010d}"
