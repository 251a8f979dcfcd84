"""Detection of borrowers who share phones or mailboxes, which can cause spillover between experiment arms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from recoup.operators.components import connected_components
from recoup.operators.joins import lookup_join, materialize_unless_small
from recoup.policy import WRONG_PERSON
from recoup.schemas import LOAN_ID
from recoup.sources.workspace import materialize

_CONTACT_POINT_ID = "contact_point_id"


def find_linked_groups(attempts: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Return each contacted loan's connected component over shared contact points, with its size and arm count.

    Loans that share a contact point are linked only to its minimum loan id, so the number of edges stays
    linear rather than quadratic for widely shared numbers such as switchboards.
    """
    valid_attempts = attempts.filter(~col("outcome").eqNullSafe(WRONG_PERSON))
    loan_contacts = materialize(
        valid_attempts.select(LOAN_ID, _CONTACT_POINT_ID).dropna().distinct()
    )
    shared_contacts = (
        loan_contacts.groupBy(_CONTACT_POINT_ID)
        .agg(F.min(LOAN_ID).alias("a"), count("*").alias("loans"))
        .filter("loans > 1")
    )
    edges = (
        lookup_join(
            loan_contacts,
            materialize_unless_small(shared_contacts),
            [_CONTACT_POINT_ID],
        )
        .select("a", col(LOAN_ID).alias("b"))
        .filter("a <> b")
    )
    members = materialize(
        loan_contacts.select(LOAN_ID)
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", LOAN_ID),
            LOAN_ID,
            "left",
        )
        .join(enrolments, LOAN_ID, "left")
        .select(LOAN_ID, coalesce("component", LOAN_ID).alias("component"), "arm")
    )
    groups = (
        members.groupBy("component", "arm")
        .agg(F.min(LOAN_ID).alias("lowest"), count("*").alias("loans"))
        .groupBy("component")
        .agg(
            F.min("lowest").alias("group_id"),
            F.sum("loans").alias("group_size"),
            count("arm").cast("int").alias("arms_in_group"),
        )
    )
    return lookup_join(
        members.drop("arm"), materialize_unless_small(groups), ["component"]
    ).drop("component")
