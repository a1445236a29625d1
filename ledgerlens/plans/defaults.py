"""Default parameters of the jobs: the flagship product, its pool and the data span."""

# The leveraged staking product the dashboards follow, and its components.
PRODUCT = "NTVLX2"
COLLATERAL = "ASNTV"
DEBT = "VDWNTV"
NATIVE = "NTV"
BORROWED = "WNTV"

# Address-book names of the product's liquidity pool, its LP token and the
# LP staking contract.
POOL_NAME = "NTVLX2-WNTV Pool"
LP_TOKEN_NAME = "NTVLX2-WNTV LP"
STAKING_NAME = "NTVLX2-WNTV LP Staking"

# End of the data span (UTC) as date, hour, minute and second.
AS_OF_DATE = "2022-12-31"
AS_OF_HOUR = "2022-12-31 23:00:00"
AS_OF_MINUTE = "2022-12-31 23:59:00"
AS_OF_TIME = "2022-12-31 23:59:59"
DATA_START = "2021-04-01"

# Wallet cohorts: first day of the daily grid.
COHORT_SPINE_START = "2022-03-05"

# Streaming fee of the product per year.
STREAMING_FEE = 0.0195

# Liquidity incentive: tokens paid per month to those who stake the LP token.
REWARD_BUDGET = 1000.0
