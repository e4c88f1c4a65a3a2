"""Deterministic hashing used to split the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed text of the train/test split and its threshold: a row trains when the
# first four hex digits of md5('42:' || id) sort below 'b333', which is
# floor(0.7 * 65536) written in hex, so about 70% of ids train.
SPLIT_SEED = 42
TRAIN_THRESHOLD_HEX = "b333"


def split_bucket(id_col: Column | str, seed: int = SPLIT_SEED) -> Column:
    """First four hex digits of the MD5 of ``'<seed>:' || id`` (lower case)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), c)), 1, 4)


def trains(id_col: Column | str, seed: int = SPLIT_SEED, threshold_hex: str = TRAIN_THRESHOLD_HEX) -> Column:
    """True when a row with this id belongs to the training side.

    The side depends on the id only, never on partitioning, order or other
    rows, so repeated rows and revisions of an event share their side.
    """
    return split_bucket(id_col, seed) < F.lit(threshold_hex)


def threshold_for(fraction: float) -> str:
    """Hex threshold that sends about ``fraction`` of ids to the training side."""
    return format(int(fraction * 65536), "04x")
