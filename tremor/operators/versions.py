"""Resolving revisions: one current row per event id.

Exports repeat lines and carry later revisions of an event under the same
id. The current version of an id is the one with the latest ``updated``
instant (milliseconds kept; an unreadable ``updated`` counts as oldest),
ties going to the later ``fetched_at`` and then the greater
``export_file``. Rows equal in every column are one version. Any further
tie is broken on the remaining columns, so the choice never depends on the
order rows arrive in (values are preferred to nulls), and merging the same
or older versions again changes nothing.

The choice is ``row_number() == 1`` over a window per id. Spark plans that
as a group limit that also runs before the shuffle, so each task ships at
most one row per id, and a heavily revised id costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.parsing import export_instant
from tremor.schema import CATALOG_COLUMNS, VERSIONED_COLUMNS
from tremor.sources.exports import accepted, parsed_catalog

# Order of preference among versions of one id, most preferred first.
_TIE_BREAK = [c for c in CATALOG_COLUMNS if c != "id"]


def versioned_rows(raw: DataFrame) -> DataFrame:
    """Accepted export rows with the catalog columns and their version columns.

    ``updated`` is the parsed revision instant (null when it does not read);
    ``export_file`` and ``fetched_at`` say where the row came from.
    """
    typed = parsed_catalog(
        raw,
        extra=[F.col("export_file"), F.col("fetched_at")],
        extra_parsed=[export_instant("updated", keep_millis=True).alias("updated")],
    )
    return typed.where(accepted()).select(*VERSIONED_COLUMNS)


def version_order() -> list:
    """Most preferred version first: latest updated, then fetched_at, then export_file."""
    return (
        [F.col("updated").desc_nulls_last(), F.col("fetched_at").desc_nulls_last(),
         F.col("export_file").desc_nulls_last()]
        + [F.col(c).asc_nulls_last() for c in _TIE_BREAK]
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per id: its preferred version (see module notes)."""
    w = Window.partitionBy("id").orderBy(*version_order())
    return (
        versions.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select(*VERSIONED_COLUMNS)
    )


def merge_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The current catalog after merging new versions into it.

    New ids are inserted and older versions replaced; a version older than
    the one held, or one already held, changes nothing. Both inputs have
    the versioned catalog columns.
    """
    return latest_versions(current.select(*VERSIONED_COLUMNS).unionByName(incoming.select(*VERSIONED_COLUMNS)))


def version_history(versions: DataFrame) -> DataFrame:
    """Every version of each id with the time span in which it was the latest.

    One row per id and distinct ``updated`` instant, chosen among repeats as in
    :func:`latest_versions`; an unreadable ``updated`` makes one version, the
    oldest. ``version`` counts from 1, ``valid_from`` is ``updated`` and
    ``valid_to`` the next version's, null for the latest. At any instant at
    most one version of an id is valid, so the catalog as of a moment is the
    rows with ``valid_from <= moment < valid_to``.
    """
    # Dealt by id alone, so that both windows run on one shuffle.
    dealt = versions.select(*VERSIONED_COLUMNS).repartition("id")
    same = Window.partitionBy("id", "updated").orderBy(*version_order())
    by_age = Window.partitionBy("id").orderBy(F.col("updated").asc_nulls_first())
    kept = dealt.withColumn("_pick", F.row_number().over(same)).where(F.col("_pick") == 1)
    return kept.select(
        "id", F.row_number().over(by_age).alias("version"), F.col("updated").alias("valid_from"),
        F.lead("updated").over(by_age).alias("valid_to"), *_TIE_BREAK)
