"""Entity resolution for accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.parsing import blank_to_null
from lotledger.operators.skew import join_salted, detect_hot_keys
from lotledger.storage import materialise


def group_linked_accounts(accounts: DataFrame) -> DataFrame:
    """Return each account with the minimum account id and size of its connected component."""
    members = connected_components(build_identity_edges(accounts)).toDF(
        "account_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    account_groups = (
        accounts.select("account_id")
        .join(members, "account_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "account_id"))
    )
    joined = join_salted(
        account_groups, group_sizes, detect_hot_keys(members, ["group_id"]), "left"
    )
    return joined.select("account_id", "group_id", "group_size").fillna(
        {"group_size": 1}
    )


def build_identity_edges(accounts: DataFrame) -> DataFrame:
    """Build edges (``node``, ``other``) between accounts with the same email, or the same name and date of birth.

    Each account links only to the minimum account id for each match key, so it has at most two outgoing edges.
    """
    email, name = (F.lower(blank_to_null(column)) for column in ("email", "name"))
    identities = F.array(
        F.concat(F.lit("email "), email),
        F.concat(F.lit("born "), "dob", F.lit(" "), name),
    )
    match_keys = accounts.select(
        "account_id", F.explode(identities).alias("identity")
    ).filter("identity IS NOT NULL")
    key_stats = match_keys.groupBy("identity").agg(
        F.min("account_id").alias("other"), F.count("*").alias("accounts")
    )
    linked = join_salted(
        match_keys,
        key_stats.filter("accounts > 1"),
        detect_hot_keys(match_keys, ["identity"]),
    )
    return linked.filter("account_id > other").selectExpr("account_id AS node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return edges (``node``, ``other``) mapping each non-root node to the minimum node in its connected component.

    Alternates the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never increases, and even long chains converge in a few iterations.
    """
    edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialise(edges.distinct())
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        neighbours = _symmetrise_edges(edges)
        larger = _with_min_neighbour(neighbours).filter("other > node")
        edges = materialise(
            larger.select("other", F.least("node", "lowest"))
            .toDF("node", "other")
            .distinct()
        )
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
            F.col("other")
        )
        edges = materialise(
            _with_min_neighbour(edges)
            .select(source, "lowest")
            .toDF("node", "other")
            .distinct()
        )
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    return join_salted(edges, min_neighbours, detect_hot_keys(edges, ["node"]))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("neighbours"))
    )
    return nodes.filter("lowest < node AND neighbours > 1").isEmpty()
