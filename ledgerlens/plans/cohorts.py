"""Wallet cohort jobs for the product: ledger, bot filter, grid, retention.

The chain reads each intermediate result more than once: the ledger feeds
the bot filter and the exposure, the exposure feeds the cohorts and the
daily amounts, the grid feeds the cohort limits and the trimmed rows.
Those three results are materialised once into the shared checkpoint
folder, so the transfer scan behind the ledger runs once per job and a
lost executor replays one step, not the chain.

The wallet x day grid is kept as a table that ``cohort_retention``,
``holder_growth`` and ``repeat_buyers`` share; it is built anew when a file
of its source tables or the code that computes it has changed.
"""

from __future__ import annotations

import hashlib
import inspect
from types import ModuleType
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import lookups, timeseries, units
from ledgerlens.functions.lookups import labelled_address, product_address
from ledgerlens.operators import lots, performance, wallets
from ledgerlens.plans import defaults as D
from ledgerlens.plans.market import pool_price_feed_view
from ledgerlens.plans.storage import job_table_path
from ledgerlens.plans.tables import FILE_KEY, parquet_files, read_if_exists
from ledgerlens.session import materialise
from ledgerlens.sources import Tables

GRID_TABLE = "daily_wallet_balance"
GRID_SOURCES = ("token_transfers", "pool_logs", "chain_txs", "address_labels", "products")
GRID_RULES = (wallets, lookups, timeseries, units, D)  # modules that decide what the grid holds
RETENTION_TABLE = "cohort_retention"


def movements_frame(t: Tables, symbol: str = D.PRODUCT, pool_name: str = D.POOL_NAME) -> DataFrame:
    return wallets.wallet_movements(t.token_transfers, t.pool_logs, t.chain_txs, t.address_labels,
                                    product_address(t.products, symbol), labelled_address(t.address_labels, pool_name))


def exposure_frame(t: Tables) -> DataFrame:
    moves = materialise(movements_frame(t))
    return wallets.running_exposure(moves, wallets.round_trip_wallets(moves))


def grid_frame(t: Tables, spine_start: str = D.COHORT_SPINE_START, as_of: str = D.AS_OF_DATE) -> DataFrame:
    exposure = materialise(exposure_frame(t))
    return wallets.daily_wallet_balance(exposure, wallets.wallet_cohorts(exposure), spine_start, as_of)


def rules_version(modules: tuple[ModuleType, ...] = GRID_RULES) -> str:
    """A digest of the modules' source: any correction of the rules gives another one."""
    return hashlib.sha256("".join(map(inspect.getsource, modules)).encode()).hexdigest()[:16]


def kept_grid(t: Tables, spine_start: str = D.COHORT_SPINE_START, as_of: str = D.AS_OF_DATE) -> DataFrame:
    """The wallet x day grid as a table, built once for each state of its source files and rules.

    A record, named by the rules' version and the files' names, sizes and
    times, tells where the grid lies.  It is written last, and no grid is ever overwritten, so a stopped
    run leaves nothing half-done and jobs may run side by side.
    """
    files, digest = parquet_files(t.spark, [t.path(name) for name in GRID_SOURCES]).agg(
        F.count("*"), F.sum(F.xxhash64(*FILE_KEY).cast("decimal(20,0)"))).first()
    home = job_table_path(t.spark, t.root, GRID_TABLE)
    record = f"{home}/records/{spine_start}_{as_of}_{files}_{digest}_{rules_version()}"
    known = read_if_exists(t.spark, record)
    row = None if known is None else known.first()
    if row is not None:
        return t.spark.read.parquet(row.grid)
    path = f"{home}/grids/{uuid4().hex}"
    grid_frame(t, spine_start, as_of).write.parquet(path)
    t.spark.range(1).select(F.lit(path).alias("grid")).write.mode("overwrite").parquet(record)
    return t.spark.read.parquet(path)


def wallet_movements(spark: SparkSession, root: str) -> DataFrame:
    """Double-entry ledger of product units per wallet."""
    return movements_frame(Tables(spark, root))


def round_trip_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Wallets that look like bots or routers."""
    return wallets.round_trip_wallets(movements_frame(Tables(spark, root)))


def running_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Running product units of each non-flagged wallet at every movement."""
    return exposure_frame(Tables(spark, root))


def wallet_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """First day, monthly cohort and exposure bucket per wallet."""
    return wallets.wallet_cohorts(exposure_frame(Tables(spark, root)))


def daily_wallet_balance(spark: SparkSession, root: str) -> DataFrame:
    """Dense wallet x day grid with running balance."""
    return grid_frame(Tables(spark, root))


def mature_cohort_days(spark: SparkSession, root: str) -> DataFrame:
    """Wallet grid trimmed to mature cohort days with retention flags."""
    return wallets.mature_cohort_days(materialise(grid_frame(Tables(spark, root))))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Full retention job: keep the grid, publish the retention curve table."""
    grid = kept_grid(Tables(spark, root))
    result_path = job_table_path(spark, root, RETENTION_TABLE)
    wallets.cohort_retention(wallets.mature_cohort_days(grid)).write.mode("overwrite").parquet(result_path)
    return spark.read.parquet(result_path)


def holder_growth(spark: SparkSession, root: str) -> DataFrame:
    """Holders by exposure bucket and cohort."""
    return wallets.holder_growth(wallets.mature_cohort_days(kept_grid(Tables(spark, root))))


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Wallets per day by number of buy days so far."""
    return wallets.repeat_buyers(kept_grid(Tables(spark, root)))


def holder_pnl(spark: SparkSession, root: str, as_of_hour: str = D.AS_OF_HOUR) -> DataFrame:
    """Mark-to-market cost, proceeds, value and result of every wallet in the product."""
    t = Tables(spark, root)
    return wallets.holder_pnl(movements_frame(t), pool_price_feed_view(t), as_of_hour)


def holder_pnl_average_cost(spark: SparkSession, root: str, as_of: str = D.AS_OF_TIME) -> DataFrame:
    """Realised and unrealised result of every wallet in the product on the average-cost method."""
    t = Tables(spark, root)
    return performance.holder_pnl_average_cost(t.token_transfers, t.wallet_owners, pool_price_feed_view(t),
                                               product_address(t.products, D.PRODUCT), as_of)


def holder_lots_fifo(spark: SparkSession, root: str, as_of: str = D.AS_OF_TIME) -> DataFrame:
    """Every disposal of the product with the holder's oldest units that it used up, their cost and gain."""
    t = Tables(spark, root)
    return lots.holder_lots_fifo(t.token_transfers, t.wallet_owners, pool_price_feed_view(t), product_address(t.products, D.PRODUCT), as_of)


def wallet_holding_periods(spark: SparkSession, root: str, spine_start: str = D.DATA_START,
                           as_of: str = D.AS_OF_DATE) -> DataFrame:
    """First day, exit day, days held and peak balance of every wallet in the product.

    Days count from ``spine_start`` (by default the start of the data, so
    every wallet's period starts on its first day), not from the later
    start of the retention grid.
    """
    exposure = materialise(exposure_frame(Tables(spark, root)))
    return wallets.wallet_holding_periods(exposure, wallets.wallet_cohorts(exposure), spine_start, as_of)
