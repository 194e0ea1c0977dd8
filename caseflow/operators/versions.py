"""Registry versions: merging re-extracts, point-in-time views and change history.

A version is a distinct registry row. Rows of the base extract are older
than any re-extract; a re-extract row is the full image of its incident at
``extracted_at``. The newest version per incident is found with ``max_by``,
an aggregate Spark combines map-side, so an incident re-sent very many times
is reduced within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INCIDENT_COLUMNS = (
    "IncidentID", "PersonId", "DisShort", "Disease", "DtEpisode", "DtCreate", "DtReceived",
    "LastName", "FirstName", "DOB", "Age", "Sex", "Ethnicity", "Race", "Address", "AptNo",
    "City", "State", "Zip", "CntyOfResid", "LHJ", "Investigator", "RStatus", "DtOnset",
    "DtLabCollect", "DtLabResult", "Laboratory",
)
VERSION_COLUMNS = INCIDENT_COLUMNS + ("extracted_at",)


def base_versions(incidents: DataFrame) -> DataFrame:
    """Distinct base rows, with a null ``extracted_at``."""
    return incidents.select(*INCIDENT_COLUMNS).distinct().withColumn(
        "extracted_at", F.lit(None).cast("timestamp_ntz")
    )


def delta_rows(deltas: DataFrame, as_of=None) -> DataFrame:
    """Re-extract rows, optionally only those extracted at or before ``as_of`` (pushed to the scan)."""
    rows = deltas.select(*VERSION_COLUMNS)
    if as_of is not None:
        rows = rows.where(F.col("extracted_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return rows


def newest_versions(incidents: DataFrame, deltas: DataFrame) -> DataFrame:
    """Current rows: the newest re-extract per incident, else its distinct base rows.

    Re-extract rows equal in incident and extract time are copies, so
    ``max_by`` picks the one newest image without de-duplicating first; only
    the base rows of incidents no re-extract touched are made distinct.
    """
    image = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    latest = deltas.groupBy("IncidentID").agg(F.max_by(image, "extracted_at").alias("v"))
    latest = latest.select(*[F.col(f"v.{c}").alias(c) for c in VERSION_COLUMNS])
    touched = deltas.select("IncidentID").distinct()
    untouched = base_versions(incidents.join(touched, "IncidentID", "left_anti"))
    return latest.unionByName(untouched.select(*VERSION_COLUMNS))


def registry_upsert(incidents: DataFrame, deltas: DataFrame) -> DataFrame:
    return newest_versions(incidents, delta_rows(deltas))


def registry_as_of(incidents: DataFrame, deltas: DataFrame, as_of: str = "2020-10-01 00:00:00") -> DataFrame:
    return newest_versions(incidents, delta_rows(deltas, as_of))


def status_change_history(incidents: DataFrame, deltas: DataFrame) -> DataFrame:
    """Each change of registry status between consecutive versions of an incident.

    Incidents whose base rows disagree on the status are left out. The
    previous status comes from ``lag`` over the incident's versions, which
    number one per extract day.
    """
    base = incidents.select("IncidentID", "RStatus").distinct()
    conflicted = base.groupBy("IncidentID").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    base = base.join(conflicted.select("IncidentID"), "IncidentID", "left_anti").withColumn(
        "extracted_at", F.lit(None).cast("timestamp_ntz")
    )
    later = deltas.select("IncidentID", "extracted_at", "RStatus").distinct()
    later = later.join(conflicted.select("IncidentID"), "IncidentID", "left_anti")
    versions = base.unionByName(later)
    w = Window.partitionBy("IncidentID").orderBy(F.col("extracted_at").asc_nulls_first())
    with_prev = versions.withColumns({
        "previous_status": F.lag("RStatus").over(w),
        "__pos": F.row_number().over(w),
    })
    changed = with_prev.where((F.col("__pos") > 1) & ~F.col("RStatus").eqNullSafe(F.col("previous_status")))
    return changed.select("IncidentID", "extracted_at", "previous_status", F.col("RStatus").alias("r_status"))


def registry_change_summary(incidents: DataFrame, deltas: DataFrame) -> DataFrame:
    """Incidents the re-extracts added, changed, left unchanged or did not touch."""
    base = incidents.select(*INCIDENT_COLUMNS).distinct()
    later = deltas.select(*INCIDENT_COLUMNS).distinct()
    cond = None
    for c in INCIDENT_COLUMNS:
        term = later[c].eqNullSafe(base[c])
        cond = term if cond is None else cond & term
    differing = later.join(base, cond, "left_anti").select("IncidentID").distinct().withColumn("d", F.lit(True))
    b = base.select("IncidentID").distinct().withColumn("b", F.lit(True))
    r = later.select("IncidentID").distinct().withColumn("r", F.lit(True))
    ids = b.join(r, "IncidentID", "full").join(differing, "IncidentID", "left")
    change = (
        F.when(F.col("b").isNull(), "new")
        .when(F.col("r").isNull(), "untouched")
        .when(F.col("d").isNotNull(), "changed")
        .otherwise("unchanged")
    )
    return ids.groupBy(change.alias("change")).agg(F.count(F.lit(1)).alias("n"))
