"""Silver layer: deduplicate bronze orders, validate them and add clean columns.

The deduplication is a
``row_number() = 1`` filter over the key pair, which Spark plans as a
partial ``WindowGroupLimit`` in every map task (duplicates collapse before
the exchange) and a final one after it.  Because the survivor is chosen by
ordering rather than carried in an aggregate buffer, Catalyst still prunes
every column the caller does not use, down to the Parquet scan.  Jobs that
write silver use every column; there, only rows that may have copies are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerline.functions.cleansing import mask_customer_id, normalize_category, quality_score
from ledgerline.operators.sift import sift

DEDUP_KEYS = ("order_id", "event_timestamp")

# The expectation silver enforces: rows failing it are dropped.
SILVER_RULES = {"valid_order_id": "order_id IS NOT NULL"}

# Rules measured on every run; only those in SILVER_RULES drop rows.
MEASURED_RULES = {
    "valid_order_id": "order_id IS NOT NULL",
    "valid_price": "unit_price IS NOT NULL AND unit_price >= 0",
    "valid_customer": "customer_id IS NOT NULL AND customer_id <> ''",
    "valid_timestamp": "event_timestamp IS NOT NULL",
}


def survivor_order() -> list[Column]:
    """Preference among duplicates: earliest ingested, then smallest id (nulls last).

    Copies tied on both may differ elsewhere; any of them may survive.  No
    further tie-breaker is added, because one that looked at every column
    would stop Catalyst from pruning the columns a caller does not use.
    """
    return [F.col("ingestion_timestamp").asc(), F.col("id").asc_nulls_last()]


def deduplicate_orders(bronze: DataFrame, keys=DEDUP_KEYS, ties=()) -> DataFrame:
    """One row per key pair (nulls match nulls), the earliest ingested surviving.

    All bronze columns, new ones included, are taken from the survivor.
    ``ties`` orders copies that are equal in ingestion time and id.
    """
    w = Window.partitionBy(*keys).orderBy(*survivor_order(), *ties)
    return (bronze.withColumn("_survivor_rank", F.row_number().over(w))
            .filter(F.col("_survivor_rank") == 1)
            .drop("_survivor_rank"))


def deduplicate_whole_orders(bronze: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """The rows of :func:`deduplicate_orders`, for callers that use all columns of a stored table.

    Key pairs are counted by their hash first, so rows without a copy are not
    shuffled and stay in the order in which they are stored.
    """
    pair = F.xxhash64(*keys)
    repeated = bronze.groupBy(pair.alias("pair")).agg(F.count("*").alias("n")).filter("n > 1").select("pair")
    copies, single = sift(bronze, pair, repeated)
    return single.union(deduplicate_orders(copies, keys))


def rule_holds(rule_sql: str) -> Column:
    """A rule passes only when its predicate is true; false and null both fail."""
    return F.coalesce(F.expr(rule_sql), F.lit(False))


def expect_or_drop(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Keep rows that pass every rule."""
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & rule_holds(rule)
    return df.filter(cond)


def expectation_counts(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Passed and failed row counts per rule, from one aggregate over ``df``."""
    aggs = []
    for name, rule in rules.items():
        aggs += [F.count_if(rule_holds(rule)).alias(f"{name}__passed"),
                 F.count_if(~rule_holds(rule)).alias(f"{name}__failed")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("expectation"),
                 F.col(f"{name}__passed").alias("passed"),
                 F.col(f"{name}__failed").alias("failed"))
        for name in rules]))
    return wide.select(stacked.alias("r")).select("r.*")


def observe_expectations(df: DataFrame, rules: dict[str, str], name: str = "expectations"):
    """Attach pass/fail counters to ``df``; they fill in when an action runs.

    Returns the observed DataFrame and the Observation.  Counting during the
    write means no second pass over the input.
    """
    obs = Observation(name)
    metrics = []
    for rule_name, rule in rules.items():
        metrics += [F.count_if(rule_holds(rule)).alias(f"{rule_name}__passed"),
                    F.count_if(~rule_holds(rule)).alias(f"{rule_name}__failed")]
    return df.observe(obs, *metrics), obs


def observed_counts(obs: Observation, rules: dict[str, str]) -> list[tuple[str, int, int]]:
    got = obs.get
    return [(r, int(got[f"{r}__passed"]), int(got[f"{r}__failed"])) for r in rules]


def add_clean_columns(df: DataFrame) -> DataFrame:
    """Add category_clean, customer_id_masked and dq_score."""
    return df.withColumns({
        "category_clean": normalize_category("category"),
        "customer_id_masked": mask_customer_id("customer_id"),
        "dq_score": quality_score("order_id", "customer_id", "unit_price", "quantity"),
    })


def clean_orders(bronze: DataFrame, rules: dict[str, str] | None = None, deduplicate=deduplicate_orders) -> DataFrame:
    """Silver orders: deduplicate, drop rows failing the rules, add clean columns."""
    rules = SILVER_RULES if rules is None else rules
    return add_clean_columns(expect_or_drop(deduplicate(bronze), rules))


def clean_orders_observed(bronze: DataFrame, measured: dict[str, str] | None = None,
                          enforced: dict[str, str] | None = None):
    """Silver orders plus an Observation of every measured rule's counts.

    The counts are taken on the deduplicated rows, before any rule drops them,
    while the silver rows are being produced. ``bronze`` should be a stored table.
    """
    measured = SILVER_RULES if measured is None else measured
    enforced = SILVER_RULES if enforced is None else enforced
    observed, obs = observe_expectations(deduplicate_whole_orders(bronze), measured)
    return add_clean_columns(expect_or_drop(observed, enforced)), obs


def quarantined_orders(bronze: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Deduplicated rows failing a rule, one row per (row, failed rule)."""
    rules = SILVER_RULES if rules is None else rules
    deduped = deduplicate_orders(bronze)
    failed = F.array_compact(F.array(*[F.when(~rule_holds(r), F.lit(n)) for n, r in rules.items()]))
    return (deduped.withColumn("_failed", failed)
            .filter(F.size("_failed") > 0)
            .withColumn("rule", F.explode("_failed"))
            .drop("_failed"))
