"""Identity resolution: find accounts that belong to the same customer."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.text import match_key
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import Groups
from tallyhouse.sources.shop import Source, open_shop

# Two accounts are linked if they match on every column in any one of these groups.
IDENTIFYING_COLUMNS = (("email",), ("first_name", "last_name", "customer_city"))


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that share an email, or a name and city, including transitive matches.

    Matching ignores case and surrounding spaces; null or empty values never match. The cluster id is
    its lowest customer id. Each account is linked only to the lowest customer id for each of its
    identifiers, so a very common identifier produces a star graph rather than all pairs.
    """
    customers = open_shop(spark, source)["customers"]
    key_exprs = ", ".join(
        f"array({', '.join(map(match_key, columns))})"
        for columns in IDENTIFYING_COLUMNS
    )
    identifiers = customers.select(
        "customer_id", *named_columns(identifier=f"explode(array({key_exprs}))")
    )
    identifiers = identifiers.filter("forall(identifier, part -> part <> '')")
    edges = Groups.of(identifiers, "identifier").with_totals(
        identifiers, first_holder="min(customer_id)"
    )
    clusters = connected_components(
        edges.selectExpr("customer_id AS a", "first_holder AS b")
    )
    return customers.join(
        clusters.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        *named_columns(
            cluster_id="coalesce(component, customer_id)",
            cluster_size="coalesce(size, 1)",
        ),
    )
