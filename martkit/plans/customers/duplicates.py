"""Entity resolution for customer accounts, since duplicates distort customer scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from martkit.functions.labels import first_matching_label
from martkit.functions.text import extract_digits, normalize_text, is_full_match
from martkit.operators.graphs import connected_components, resolve_chains
from martkit.operators.joins import join_groups, skewed_lookup
from martkit.operators.similarity import pairs_within_one_edit
from martkit.session import materialize
from martkit.sources.tables import read_table

# Thirteen digits, excluding the all-zero placeholder.
VALID_PHONE_PATTERN = "(?!0{13})[0-9]{13}"
# Placeholders that users and forms enter for missing values.
PLACEHOLDER_TEXT = r"(?i)[^\pL\pN]*+(n/?a|none|null|unknown)?[^\pL\pN]*"
PLACEHOLDER_BIRTH_DATE = date(1970, 1, 1)
MASTER_RECORD_COLUMNS = (
    "full_name",
    "email",
    "phone",
    "birth_date",
    "city_id",
    "segment",
)


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs with the same birth date and names within an edit distance of one."""
    accounts = read_table(spark, data_dir, "shoppers").withColumn(
        "name", normalize_text("full_name")
    )
    pairs = pairs_within_one_edit(
        accounts.filter("name != ''"), "customer_id", "birth_date", "name"
    )
    return pairs.withColumnRenamed("id", "customer_id")


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email or phone, directly or transitively.

    Each account is linked only to the lowest account id with the same contact, so the edge count
    for a widely shared contact is linear in the number of accounts rather than quadratic.
    """
    shoppers = read_table(spark, data_dir, "shoppers")
    email = normalize_text("email")
    phone = extract_digits("phone")
    match_keys = array(
        when(email.contains("@"), email),
        when(is_full_match(phone, VALID_PHONE_PATTERN), phone),
    )
    return _group_linked_accounts(shoppers, match_keys)


def golden_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per person for the customer dimension.

    Accounts match if they share an email or phone and also a name or birth date, since unrelated
    people may use the same contact. Each attribute comes from the most recently registered account
    with a valid value, so nulls and placeholders in one account are filled from the others.
    The registration time is that of the earliest account.
    """

    def get_latest_non_null(name: str) -> Column:
        recency = when(isnotnull(name), struct("registered_at", "customer_id"))
        return max_by(name, recency).alias(name)

    validation_rules = {
        "full_name": ~is_full_match("full_name", PLACEHOLDER_TEXT),
        "email": col("email").rlike("[^@ ]@[^@ ]"),
        "phone": is_full_match(extract_digits("phone"), VALID_PHONE_PATTERN),
        "birth_date": col("birth_date") != PLACEHOLDER_BIRTH_DATE,
        "segment": ~is_full_match("segment", PLACEHOLDER_TEXT),
    }
    accounts = read_table(spark, data_dir, "shoppers").withColumns(
        {
            name: when(condition, col(name))
            for name, condition in validation_rules.items()
        }
    )
    match_keys = [
        when(
            contact.isNotNull() & attribute.isNotNull(),
            array(contact, lit(kind), attribute),
        )
        for contact in (normalize_text("email"), extract_digits("phone"))
        for kind, attribute in (
            ("name", normalize_text("full_name")),
            ("born", expr("string(birth_date)")),
        )
    ]
    return (
        accounts.join(
            _group_linked_accounts(accounts, array(*match_keys)), "customer_id"
        )
        .groupBy("group_id")
        .agg(
            count("*").alias("accounts"),
            F.min("registered_at").alias("first_registered_at"),
            *map(get_latest_non_null, MASTER_RECORD_COLUMNS),
        )
    )


def resolve_merged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's merge chain to the surviving account, so facts can be re-keyed.

    The outcome is `resolved`, `dangling` if the chain ends at an unknown id, or `loop` for a cycle.
    """
    accounts = read_table(spark, data_dir, "shoppers").select(
        col("customer_id").alias("node"), col("merged_into").alias("target")
    )
    chain_ends = resolve_chains(accounts)
    is_resolved = col("end_is_node")
    return chain_ends.select(
        col("node").alias("customer_id"),
        first_matching_label(
            {"resolved": is_resolved, "loop": isnull("end")}, "dangling"
        ).alias("outcome"),
        when(is_resolved, col("end")).alias("survivor_id"),
        when(is_resolved, col("hops").cast("int")).alias("hops"),
    )


def rekey_merged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key orders from merged accounts to the surviving account; other orders are unchanged.

    `former_customer_id` is set only on re-keyed orders, so the step can be audited and rolled back.
    """
    id_mapping = resolve_merged_accounts(spark, data_dir).filter(col("hops") > 0)
    id_mapping = materialize(
        id_mapping.select("customer_id", "survivor_id"), "account-moves"
    )
    orders = read_table(spark, data_dir, "shop_orders")
    return skewed_lookup(
        orders, id_mapping, "customer_id", ["survivor_id"], "order_id"
    ).select(
        "order_id",
        coalesce("survivor_id", "customer_id").alias("customer_id"),
        when(isnotnull("survivor_id"), col("customer_id")).alias("former_customer_id"),
    )


def _group_linked_accounts(accounts: DataFrame, match_keys: Column) -> DataFrame:
    """Group accounts into connected components, linked by any shared non-null match key."""
    account_keys = accounts.select(
        col("customer_id").alias("node"), explode(match_keys).alias("mark")
    ).filter(isnotnull("mark"))
    key_stats = account_keys.groupBy("mark").agg(
        F.min("node").alias("neighbour"), count("*").alias("n")
    )
    edges = join_groups(account_keys, key_stats.filter("n > 1"), ["mark"]).filter(
        "node != neighbour"
    )
    members = materialize(connected_components(edges), "linked-accounts")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    account_groups = join_groups(members, groups, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return accounts.join(account_groups, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
