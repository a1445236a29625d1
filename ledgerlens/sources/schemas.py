"""Declared schemas of the decoded chain tables the jobs read.

Addresses are 20-byte ``binary``, hashes 32-byte ``binary``; raw token
amounts are ``decimal(38,0)`` before scaling by ``10^decimals``; times are
UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = T.BinaryType()
RAW = T.DecimalType(38, 0)
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("symbol", T.StringType()), ("name", T.StringType()), ("index_type", T.StringType()),
    ("issuance_model", T.StringType()), ("issuance_chain", T.StringType()),
    ("token_address", ADDRESS), ("decimals", T.IntegerType()),
)

TOKEN_TRANSFERS = _schema(
    ("contract_address", ADDRESS), ("from_address", ADDRESS), ("to_address", ADDRESS),
    ("value", RAW), ("evt_block_time", TS), ("evt_block_number", T.LongType()),
    ("evt_tx_hash", ADDRESS), ("evt_index", T.LongType()),
)

ISSUANCE_LOGS = _schema(
    ("evt_block_time", TS), ("evt_tx_hash", ADDRESS), ("evt_index", T.LongType()),
    ("contract_address", ADDRESS), ("module", T.StringType()), ("direction", T.StringType()),
    ("set_token", ADDRESS), ("account", ADDRESS), ("quantity", RAW),
)

ROUTER_LOGS = _schema(
    ("evt_block_time", TS), ("evt_tx_hash", ADDRESS), ("evt_index", T.LongType()),
    ("contract_address", ADDRESS), ("direction", T.StringType()), ("set_token", ADDRESS),
)

CHAIN_TXS = _schema(
    ("hash", ADDRESS), ("block_number", T.LongType()), ("block_time", TS),
    ("from_address", ADDRESS), ("to_address", ADDRESS), ("gas_used", T.LongType()),
    ("success", T.BooleanType()),
)

POOL_LOGS = _schema(
    ("contract_address", ADDRESS), ("event_name", T.StringType()), ("evt_block_time", TS),
    ("evt_tx_hash", ADDRESS), ("evt_index", T.LongType()), ("sender", ADDRESS),
    ("amount0", RAW), ("amount1", RAW), ("liquidity", RAW),
)

MINUTE_PRICES = _schema(
    ("symbol", T.StringType()), ("contract_address", ADDRESS), ("decimals", T.IntegerType()),
    ("minute", TS), ("price", T.DoubleType()),
)

DEX_TRADES = _schema(
    ("block_time", TS), ("tx_hash", ADDRESS), ("trace_address", T.ArrayType(T.LongType(), True)),
    ("evt_index", T.LongType()), ("project", T.StringType()), ("version", T.StringType()),
    ("trader", ADDRESS), ("token_a_address", ADDRESS), ("token_a_amount", T.DoubleType()),
    ("token_b_address", ADDRESS), ("token_b_amount", T.DoubleType()),
)

BALANCES_DAILY = _schema(
    ("day", TS), ("wallet_address", ADDRESS), ("token_address", ADDRESS),
    ("amount_raw", RAW), ("amount", T.DoubleType()),
)

SET_POSITIONS = _schema(
    ("day", TS), ("set_address", ADDRESS), ("component_address", ADDRESS),
    ("component_symbol", T.StringType()), ("real_units", T.DoubleType()),
)

PROTOCOL_ARGS = _schema(
    ("reserve", ADDRESS), ("borrow_rate", RAW), ("rate_mode", T.StringType()),
    ("total_pooled", RAW), ("total_shares", RAW), ("set_token", ADDRESS),
    ("components", T.ArrayType(ADDRESS, True)), ("units", T.ArrayType(RAW, True)),
    ("component", ADDRESS), ("factory", ADDRESS), ("factories", T.ArrayType(ADDRESS, True)),
)

PROTOCOL_LOGS = _schema(
    ("contract_address", ADDRESS), ("event_name", T.StringType()), ("evt_block_time", TS),
    ("evt_tx_hash", ADDRESS), ("evt_index", T.LongType()), ("args", PROTOCOL_ARGS),
)

ADDRESS_LABELS = _schema(
    ("address", ADDRESS), ("label_type", T.StringType()), ("namespace", T.StringType()),
    ("name", T.StringType()),
)

POOLS = _schema(
    ("pool_address", ADDRESS), ("token0_address", ADDRESS), ("token1_address", ADDRESS),
    ("token0_decimals", T.IntegerType()), ("token1_decimals", T.IntegerType()), ("fee_tier", T.IntegerType()),
)

WALLET_OWNERS = _schema(("wallet_address", ADDRESS), ("owner_id", T.LongType()))

SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "token_transfers": TOKEN_TRANSFERS,
    "issuance_logs": ISSUANCE_LOGS,
    "router_logs": ROUTER_LOGS,
    "chain_txs": CHAIN_TXS,
    "pool_logs": POOL_LOGS,
    "minute_prices": MINUTE_PRICES,
    "dex_trades": DEX_TRADES,
    "balances_daily": BALANCES_DAILY,
    "set_positions": SET_POSITIONS,
    "protocol_logs": PROTOCOL_LOGS,
    "address_labels": ADDRESS_LABELS,
    "pools": POOLS,
    "wallet_owners": WALLET_OWNERS,
}
