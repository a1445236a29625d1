"""ledgerlens: on-chain token and DeFi analytics as Spark DataFrame jobs.

The library turns decoded chain tables (token transfers, issuance logs,
pool logs, prices, balances, positions, protocol logs, address labels)
into product analytics: issuance and supply, price feeds, NAV/AUM and
market premium, TVL, fee revenue, leveraged staking yield, DEX volume,
incentivised liquidity and wallet cohorts.

Layout:

* ``sources``   -- declared input schemas and table loading.
* ``functions`` -- reusable column and DataFrame building blocks
  (unit scaling, exact decimal sums, calendar spines, running totals,
  forward fill, as-of lookups, moving averages).
* ``operators`` -- the analytics operators: pure DataFrame -> DataFrame
  functions with keys and time bounds as arguments.
* ``plans``     -- end-to-end jobs that read a table folder, wire the
  operators together and (where a job publishes a table) write results.
* ``streaming`` -- Structured Streaming jobs over the event tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
