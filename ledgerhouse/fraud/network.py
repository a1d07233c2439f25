"""Graph analyses that link accounts to blocked accounts via shared identifiers and transfers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
)

from ledgerhouse.functions.text import normalize_id_digits
from ledgerhouse.functions.txns import has
from ledgerhouse.operators.graph import connected_components, link_by_shared_value
from ledgerhouse.operators.joins import join_lookup, semi_join, anti_join
from ledgerhouse.scratch import checkpoint_to_parquet

# Steps between checkpoints run as a single query, so they reuse one shuffle of the edges.
STEPS_PER_CHECKPOINT = 5


def find_linked_accounts(accounts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Group accounts into rings: connected components over shared document or phone numbers."""
    id_exprs = [
        concat(lit(name), normalize_id_digits(name))
        for name in ("document_no", "phone")
    ]
    identifier = explode(array_compact(array(*id_exprs)))
    node_values = accounts.select(
        col("account_id").alias("node"), identifier.alias("value")
    )
    components = connected_components(link_by_shared_value(node_values))
    members = (
        _flag_blocklisted(accounts.select("account_id"), blocklist)
        .join(components.withColumnRenamed("node", "account_id"), "account_id", "left")
        .select(
            "account_id", "listed", coalesce("component", "account_id").alias("ring_id")
        )
    )
    members = checkpoint_to_parquet(members)
    rings = members.groupBy("ring_id").agg(
        count("*").alias("ring_size"), count_if("listed").alias("blocked_accounts")
    )
    return join_lookup(members, rings, "ring_id").select("account_id", *rings.columns)


def trace_funds(
    transfers: DataFrame, blocklist: DataFrame, max_hops: int = 5
) -> DataFrame:
    """Return the accounts reachable from blocked accounts via transfers in strict time order.

    Paths are never enumerated. Anything reachable from a later arrival at an account is also
    reachable from the earliest one, so each hop needs only one timestamp per account.
    """
    edges = checkpoint_to_parquet(transfers.select("account_id", "payee_id", "txn_ts"))
    frontier = semi_join(edges, blocklist, "account_id")
    arrivals_by_hop = []
    for hop in range(1, max_hops + 1):
        by_payee = frontier.groupBy(col("payee_id").alias("account_id"))
        arrivals = checkpoint_to_parquet(
            by_payee.agg(F.min("txn_ts").alias("reached_at"))
        )
        arrivals_by_hop.append(arrivals.withColumn("hops", lit(hop)))
        frontier = edges.join(arrivals, "account_id").filter(
            col("txn_ts") > col("reached_at")
        )
    reachable_accounts = (
        reduce(DataFrame.unionByName, arrivals_by_hop)
        .groupBy("account_id")
        .agg(F.min("hops").alias("hops"), F.min("reached_at").alias("reached_at"))
    )
    return anti_join(reachable_accounts, blocklist, "account_id")


def propagate_risk(
    transfers: DataFrame,
    blocklist: DataFrame,
    num_steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score each account by how much of its incoming funds originates from blocked accounts.

    Blocked accounts have ``risk`` 1. At each step, every other account's risk is set to ``damping``
    times the mean risk of its senders, weighted by amount sent.
    """
    total_sent = F.sum("amount").cast("double").alias("sent")
    edges = checkpoint_to_parquet(
        transfers.groupBy("account_id", "payee_id").agg(total_sent)
    )
    node_ids = edges.select(
        explode(array("account_id", "payee_id")).alias("account_id")
    ).distinct()
    nodes = checkpoint_to_parquet(_flag_blocklisted(node_ids, blocklist))
    seeds = nodes.filter("listed").select("account_id", lit(1.0).alias("risk"))
    blocked_payees = seeds.select(col("account_id").alias("payee_id"))
    edges_to_unblocked = edges.join(blocked_payees, "payee_id", "left_anti")

    scores = seeds
    for step in range(1, num_steps + 1):
        scores = (
            edges_to_unblocked.join(scores, "account_id", "left")
            .groupBy(col("payee_id").alias("account_id"))
            .agg(
                (damping * F.sum(col("sent") * col("risk")) / F.sum("sent")).alias(
                    "risk"
                )
            )
            .filter(has("risk"))
            .unionByName(seeds)
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint_to_parquet(scores)
    return nodes.join(scores, "account_id", "left").fillna({"risk": 0.0})


def _flag_blocklisted(accounts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add a boolean ``listed`` column that is true if the account has any blocklist entry."""
    blocklisted = (
        blocklist.select("account_id").distinct().withColumn("listed", lit(True))
    )
    return accounts.join(blocklisted, "account_id", "left").fillna({"listed": False})
