"""Graph queries: care networks of practitioners and likely duplicate patients.

Both build a bipartite graph - entities on one side, the things that link them
(shared patients; shared identifiers or contact details) on the other - and
take connected components of it.  Each shared thing is first contracted onto the
smallest entity carrying it, so the edge count stays linear in the input,
where joining members pairwise would grow with the square of the largest
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.text import norm_text
from carestar.operators.graph import bipartite_components


def _with_sizes(labelled: DataFrame, out_id: str, group_id: str, size: str) -> DataFrame:
    groups = labelled.select(F.col(out_id), F.col("component").alias(group_id))
    sizes = groups.groupBy(group_id).agg(F.count(F.lit(1)).alias(size))
    return groups.join(sizes, group_id, "inner").select(out_id, group_id, size)


def care_network_components(encounter: DataFrame) -> DataFrame:
    """Practitioners grouped into networks, linked when they have seen a common patient."""
    seen = encounter.select("practitioner_id", "patient_id")
    labelled = bipartite_components(seen, "practitioner_id", "patient_id")
    return _with_sizes(labelled, "practitioner_id", "network_id", "network_size")


def patient_duplicate_groups(patient: DataFrame) -> DataFrame:
    """Patient ids linked through a shared identifier or contact detail, in groups of two or more."""
    by_identifier = patient.select("id", F.concat(F.lit("i:"), "identifier").alias("via"))
    contact = norm_text("telecom")
    by_contact = patient.where(contact.isNotNull() & (contact != "")).select(
        "id", F.concat(F.lit("t:"), contact).alias("via"))
    links = by_identifier.unionByName(by_contact)
    labelled = bipartite_components(links, "id", "via", entities=patient.select("id"))
    groups = _with_sizes(labelled.withColumnRenamed("id", "patient_id"), "patient_id", "group_id", "group_size")
    return groups.where(F.col("group_size") >= 2)
