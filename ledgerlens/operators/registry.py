"""Registries: factories, created product tokens, address book, decoded tables, chain txs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.units import trimmed

NOT_DECODED = "NOT DECODED"


def factory_registry(protocol_logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Factories registered with the controller, with address-book namespace and name.

    Factories are the controller's initial list united with later
    additions.  A factory with several label rows gives one row per distinct
    (namespace, name); missing labels or fields read ``NOT DECODED``.
    """
    initial = (protocol_logs.filter(F.col("event_name") == "ControllerInitialized")
               .select(F.explode("args.factories").alias("factory")))
    added = protocol_logs.filter(F.col("event_name") == "FactoryAdded").select(F.col("args.factory").alias("factory"))
    factories = initial.unionByName(added).filter(F.col("factory").isNotNull()).dropDuplicates()
    book = labels.select(F.col("address").alias("factory"), "namespace", "name").dropDuplicates()
    joined = factories.join(book, on="factory", how="left")
    return joined.select("factory", F.coalesce("namespace", F.lit(NOT_DECODED)).alias("namespace"),
                         F.coalesce("name", F.lit(NOT_DECODED)).alias("name")).dropDuplicates()


def set_components_initial(protocol_logs: DataFrame) -> DataFrame:
    """Initial components and raw units of each created product token, paired by position.

    The shorter array is padded with NULL; NULL arrays count as empty.
    """
    created = protocol_logs.filter(F.col("event_name") == "SetTokenCreated").dropDuplicates()
    comps = F.coalesce(F.col("args.components"), F.array().cast("array<binary>"))
    units = F.coalesce(F.col("args.units"), F.array().cast("array<decimal(38,0)>"))
    zipped = created.select(F.col("args.set_token").alias("set_token"), F.col("evt_block_time").alias("created_at"),
                            F.posexplode(F.arrays_zip(comps.alias("component"), units.alias("unit"))))
    return zipped.select("set_token", "created_at", (F.col("pos") + 1).cast("int").alias("position"),
                         F.col("col.component").alias("component"), F.col("col.unit").alias("unit"))


def set_creation_registry(protocol_logs: DataFrame, products: DataFrame) -> DataFrame:
    """Every created product token: creation time, initial and later-added component counts."""
    created = protocol_logs.filter(F.col("event_name") == "SetTokenCreated").dropDuplicates()
    first = created.groupBy(F.col("args.set_token").alias("set_token")).agg(
        F.min(F.struct(F.col("evt_block_time").alias("created_at"), F.col("args.components").alias("components"),
                       F.col("args.units").alias("units"))).alias("_c"))
    comps = F.coalesce(F.col("_c.components"), F.array().cast("array<binary>"))
    units = F.coalesce(F.col("_c.units"), F.array().cast("array<decimal(38,0)>"))
    base = first.select(
        "set_token", F.col("_c.created_at").alias("created_at"),
        F.size(F.array_distinct(F.filter(comps, lambda x: x.isNotNull()))).cast("int").alias("initial_components"),
        (F.size(units) < F.size(comps)).alias("units_missing"), comps.alias("_initial"))
    initial = base.select("set_token", F.explode("_initial").alias("component"))
    added = (protocol_logs.filter(F.col("event_name") == "ComponentAdded")
             .select(F.col("contract_address").alias("set_token"), F.col("args.component").alias("component"))
             .filter(F.col("component").isNotNull()).dropDuplicates()
             .join(initial, on=["set_token", "component"], how="left_anti")
             .groupBy("set_token").agg(F.count(F.lit(1)).alias("added_components")))
    prods = products.select(F.col("token_address").alias("set_token"), "symbol")
    out = base.join(added, on="set_token", how="left").join(prods, on="set_token", how="left")
    return out.select("set_token", "symbol", "created_at", "initial_components", "units_missing",
                      F.coalesce("added_components", F.lit(0)).cast("bigint").alias("added_components"))


def address_book_clean(labels: DataFrame) -> DataFrame:
    """One cleaned entry per address: sorted label types, contract flag, first namespace and name."""
    clean = labels.select(
        "address", F.lower(trimmed("label_type")).alias("label_type"), trimmed("namespace").alias("namespace"),
        trimmed("name").alias("name"))
    order_key = F.struct(
        F.col("label_type").isNull().alias("n1"), F.col("label_type").alias("label_type"),
        F.col("namespace").isNull().alias("n2"), F.col("namespace").alias("namespace"),
        F.col("name").isNull().alias("n3"), F.col("name").alias("name"))
    per = clean.groupBy("address").agg(
        F.array_sort(F.collect_set(F.when(F.col("label_type") != "", F.col("label_type")))).alias("label_types"),
        F.min(order_key).alias("_first"))
    return per.select("address", "label_types", F.array_contains("label_types", "contract").alias("is_contract"),
                      F.col("_first.namespace").alias("namespace"), F.col("_first.name").alias("name"))


def split_decoded_table_names(tables: DataFrame, schemas: Sequence[str] | None = None) -> DataFrame:
    """Split decoded table names ``<contract>_<evt|call>_<name>`` into their parts.

    ``tables`` has ``table_schema`` and ``table_name``; only names holding
    ``_evt_`` or ``_call_`` are kept, optionally only in ``schemas``.  A name
    is split at the first of these marks, so underscores in the contract's or
    the trace's own name stay.
    """
    rows = tables
    if schemas is not None:
        rows = rows.filter(F.col("table_schema").isin(list(schemas)))
    rows = rows.filter(F.col("table_name").contains("_evt_") | F.col("table_name").contains("_call_"))

    def part(i: int):
        return F.regexp_extract("table_name", r"^(.*?)_(evt|call)_(.*)$", i)

    return rows.select("table_schema", "table_name", part(1).alias("contract"), part(2).alias("trace_type"),
                       part(3).alias("trace_name")).dropDuplicates()


def decoded_event_tables(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Decoded event and call tables implied by decoded logs: one per (contract, log name).

    By the naming rule of the contracts' language, a name that starts with a
    lower-case letter is a function, so its table holds calls.
    The schema is the contract's address-book namespace and the contract
    part is its name (spaces removed), falling back to ``unlabelled`` and the
    address in hex.
    """
    book = (labels.select("address", F.trim("namespace").alias("ns"), F.regexp_replace(F.trim("name"), r"[\s_]+", "")
                          .alias("nm")).groupBy("address").agg(F.min("ns").alias("ns"), F.min("nm").alias("nm")))
    pairs = logs.select(F.col("contract_address").alias("address"), "event_name").dropDuplicates()
    joined = pairs.join(book, on="address", how="left")
    contract = F.coalesce(F.nullif(F.col("nm"), F.lit("")), F.concat(F.lit("0x"), F.lower(F.hex("address"))))
    kind = F.when(F.col("event_name").rlike("^[a-z]"), "call").otherwise("evt")
    return joined.select(F.coalesce(F.nullif(F.col("ns"), F.lit("")), F.lit("unlabelled")).alias("table_schema"),
                         F.concat_ws("_", contract, kind, F.col("event_name")).alias("table_name"))


def failed_tx_daily(chain_txs: DataFrame) -> DataFrame:
    """Daily transactions, failures, failure share, gas used, senders and contract creations."""
    per_sender = chain_txs.groupBy(F.to_date("block_time").alias("day"), "from_address").agg(
        F.count(F.lit(1)).alias("_n"), F.sum((~F.col("success")).cast("int")).alias("_f"),
        F.sum("gas_used").alias("_g"), F.sum(F.col("to_address").isNull().cast("int")).alias("_c"))
    out = per_sender.groupBy("day").agg(
        F.sum("_n").cast("bigint").alias("txs"), F.sum("_f").cast("bigint").alias("failed"),
        F.sum("_g").cast("bigint").alias("gas_used"), F.count(F.lit(1)).cast("bigint").alias("senders"),
        F.sum("_c").cast("bigint").alias("creations"))
    return out.select("day", "txs", "failed", (F.col("failed") / F.col("txs")).alias("failed_share"), "gas_used",
                      "senders", "creations")
