"""Entity resolution for customer accounts that likely belong to the same person."""

from pyspark.sql import DataFrame

from ordermill.cleaning.clean import filter_valid_rows
from ordermill.functions.text import name_key
from ordermill.operators.components import connected_components
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.operators.similarity import find_similar_pairs
from ordermill.schema import CUSTOMERS


def find_near_duplicate_customers(
    customers: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find pairs of customers with the same name and emails within edit distance `max_edits`."""
    candidates = customers.selectExpr(
        "customer_id AS id", f"{name_key('full_name')} AS block", "email AS text"
    )
    return find_similar_pairs(candidates.filter("block <> ''"), max_edits).toDF(
        "customer_id", "other_customer_id", "email", "other_email", "edit_distance"
    )


def build_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Assign each customer id to a cluster of ids linked transitively by shared valid emails.

    Each id is linked only to the lowest id with the same email. This gives the same connected
    components as linking all pairs, with just one edge per id and email.
    """
    customers_with_id = raw_customers.filter("customer_id IS NOT NULL")
    customer_emails = (
        filter_valid_rows(CUSTOMERS, customers_with_id)
        .selectExpr("email", "customer_id AS a")
        .distinct()
    )
    email_groups = aggregate(
        customer_emails, ["email"], "min(a) AS b", "count(*) > 1 AS shared"
    )
    edges = lookup_join(
        customer_emails, email_groups.filter("shared"), ["email"], "inner"
    ).selectExpr("a", "b")
    clusters = connected_components(edges).withColumnRenamed("node", "customer_id")
    return (
        customers_with_id.selectExpr("customer_id")
        .distinct()
        .join(clusters, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(component, customer_id) AS cluster_id",
            "coalesce(component_size, 1) AS cluster_size",
        )
    )
