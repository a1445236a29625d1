"""Tax lots: which received units a holder's disposals used up, oldest first.

Units are matched without replaying a holder's transfers one by one.  All units
a holder ever received lie on one line, in the order in which they came; each
lot is a stretch of it.  Disposals use the line up from its start, so each
disposal is a stretch too, and a lot and a disposal that overlap share exactly
those units.  Both kinds of stretches follow from running totals.

A disposal beyond the holding uses up nothing, and later receipts never cover
it.  The units so missing are the highest lead that the units sent ever had over
those received, which is a running maximum.

Totals run within a day, on top of those of earlier days, and a long line is cut
into parts, so one busy holder is spread over many tasks.  A line may be longer than
38 digits tell; places on it are wide numbers, and plain ones within a part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.units import ZERO_ADDRESS, comparable, narrow, scale, wide, wide_add, wide_double, wide_sub, wide_sum
from ledgerlens.operators.transfers import valued_transfers
from ledgerlens.session import materialise

PART_LEGS = 100_000  # receipts and disposals for each part of a holder's line
PART_UNITS = 1e37  # the longest part, so that places within it fit 38 digits
ORDER = ("evt_block_time", "evt_tx_hash", "evt_index", "from_address", "to_address", "value")
UNITS = "decimal(38,0)"


def holder_moves(transfers: DataFrame, owners: DataFrame) -> DataFrame:
    """Distinct transfers between different holders, with ``from_holder``, ``to_holder`` and the sender's ``owner_id``.

    A holder is an owner with all known wallets or a wallet without a known
    owner; the zero address is none (NULL).
    """
    moves = valued_transfers(transfers).filter("value != 0")
    for side in ("to", "from"):
        wallet = F.col(f"{side}_address")
        known = owners.select(F.col("wallet_address").alias(f"{side}_address"), F.col("owner_id").alias(f"{side}_owner"))
        name = F.coalesce(F.concat(F.lit("owner "), F.col(f"{side}_owner").cast("string")), F.hex(wallet))
        moves = moves.join(known, f"{side}_address", "left").withColumn(
            f"{side}_holder", F.when(wallet != F.lit(ZERO_ADDRESS), name))
    return (moves.filter(~F.col("from_holder").eqNullSafe(F.col("to_holder")))
            .withColumnRenamed("from_owner", "owner_id").drop("to_owner"))


def _zero() -> Column:
    return F.lit(0).cast(UNITS)


def _located(moves: DataFrame) -> DataFrame:
    """Both sides of every move with their stretch ``first`` to ``end`` of the holder's line, and the units ``missing``."""
    sides = F.array(F.struct(F.col("to_holder").alias("holder"), F.col("value").alias("got"), _zero().alias("gave")),
                    F.struct(F.col("from_holder").alias("holder"), _zero().alias("got"), F.col("value").alias("gave")))
    legs = (moves.select(F.struct(*ORDER).alias("place"), "from_address", "owner_id", "usd_price", F.explode(sides).alias("side"))
            .select("*", "side.*").drop("side").filter("holder IS NOT NULL").withColumn("day", F.to_date("place.evt_block_time"))
            .withColumn("got_wide", wide(F.col("got"))).withColumn("gave_wide", wide(F.col("gave"))))

    in_day = Window.partitionBy("holder", "day").orderBy("place")
    so_far, before = in_day.rowsBetween(Window.unboundedPreceding, 0), in_day.rowsBetween(Window.unboundedPreceding, -1)
    legs = (legs.withColumn("got_day", wide_sum("got_wide", so_far)).withColumn("gave_day", wide_sum("gave_wide", so_far))
            .withColumn("lead", comparable(wide_sub(F.col("gave_day"), F.col("got_day"))))
            .withColumn("lead_before", F.max("lead").over(before)))
    days = legs.groupBy("holder", "day").agg(wide_sum("got_wide").alias("got"), wide_sum("gave_wide").alias("gave"),
                                             F.max("lead").alias("lead"), F.count("*").alias("legs"))
    earlier = Window.partitionBy("holder").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("holder")
    line = wide_double(wide_sum("got", whole))
    days = (days.withColumn("got_before", wide_sum("got", earlier)).withColumn("gave_before", wide_sum("gave", earlier))
            .withColumn("ahead", wide_sub(F.col("gave_before"), F.col("got_before")))
            .withColumn("lead", comparable(wide_add(F.col("ahead"), F.col("lead"))))
            .select("holder", "day", "got_before", "gave_before", "ahead", F.max("lead").over(earlier).alias("lead_of_days"), line.alias("line"),
                    F.greatest(F.ceil(F.sum("legs").over(whole) / PART_LEGS), F.ceil(line / PART_UNITS)).alias("parts")))
    legs = legs.join(days, ["holder", "day"])
    led = F.when(F.col("lead_before").isNotNull(), comparable(wide_add(F.col("ahead"), F.col("lead_before"))))
    received, nothing = F.col("got") > 0, wide(_zero())
    legs = (legs.withColumn("missing_before", F.greatest(nothing, "lead_of_days", led))
            .withColumn("beyond", comparable(wide_sub(wide_add(F.col("ahead"), F.col("lead")), F.col("missing_before"))))
            .withColumn("missing", F.when(received | (F.col("beyond") < nothing), _zero()).otherwise(narrow(F.col("beyond"))))
            .withColumn("end", comparable(F.when(received, wide_add(F.col("got_before"), F.col("got_day"))).otherwise(
                wide_sub(wide_sub(wide_add(F.col("gave_before"), F.col("gave_day")), F.col("missing_before")), wide(F.col("missing"))))))
            .withColumn("units", F.when(received, F.col("got")).otherwise(F.col("gave") - F.col("missing"))))
    return legs.select("holder", "place", "from_address", "owner_id", "usd_price", received.alias("received"), "missing",
                       comparable(wide_sub(F.col("end"), wide(F.col("units")))).alias("first"), "end",
                       (F.col("line") / F.col("parts") + 1).cast(UNITS).alias("width"))


def _in_part(place: str) -> Column:
    """The part of the line that ``place`` lies in, and how many units into it."""
    width = wide(F.col("width"))
    near = F.floor(wide_double(F.col(place)) / F.col("width").cast("double"))  # at most one off, as doubles are rounded
    times = near.cast("decimal(19,0)")
    into = narrow(wide_sub(F.col(place), F.struct((times * width["high"]).alias("high"), (times * width["low"]).alias("low"))))
    step = F.when(into < 0, -1).when(into >= F.col("width"), 1).otherwise(0)
    return F.struct((near + step).alias("part"), (into - step * F.col("width")).cast(UNITS).alias("into"))


def _shared_units(legs: DataFrame) -> DataFrame:
    """The units that each disposal took from each lot."""
    parts = (legs.filter("end > first").withColumn("from", _in_part("first")).withColumn("to", _in_part("end"))
             .withColumn("part", F.explode(F.sequence("from.part", "to.part")))
             .withColumn("start", F.when(F.col("part") == F.col("from.part"), F.col("from.into")).otherwise(_zero()))
             .withColumn("stop", F.when(F.col("part") == F.col("to.part"), F.col("to.into")).otherwise(F.col("width"))))
    own = F.struct("first", "place", "from_address", "owner_id", "usd_price", "stop")
    line = Window.partitionBy("holder", "part").orderBy("start", "received")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    shared = (parts.filter("start < stop")
              .select("holder", "part", "received", "start", F.when(F.col("received"), own).alias("lot"),
                      F.when(~F.col("received"), own).alias("disposal"))
              .select("holder", "start", F.lead("start").over(line).alias("next"), F.last("lot", True).over(so_far).alias("lot"),
                      F.last("disposal", True).over(so_far).alias("disposal")))
    units = F.least("next", "lot.stop", "disposal.stop") - F.col("start")
    return (shared.filter(F.col("lot").isNotNull() & F.col("disposal").isNotNull()).withColumn("units", units).filter("units > 0")
            .groupBy("holder", F.col("lot.first").alias("lot_at"), F.col("disposal.first").alias("disposal_at"))
            .agg(F.first("lot").alias("lot"), F.first("disposal").alias("disposal"), F.sum("units").alias("units")))


def holder_lots_fifo(transfers: DataFrame, owners: DataFrame, feed: DataFrame, product: bytes, as_of: str) -> DataFrame:
    """Every disposal of the product up to ``as_of`` with the lots it used up, oldest first.

    One row per sent transfer and lot: both transfers' times and hashes, the
    units, and their value at the hourly price (``feed``) when acquired and when disposed
    of; NULL without a price.  Units sent beyond the holding give one row without
    an acquisition.  Moves between wallets of one owner are no disposals.
    """
    end = F.lit(as_of).cast("timestamp")
    moves = holder_moves(transfers.filter((F.col("contract_address") == F.lit(product)) & (F.col("evt_block_time") <= end)), owners)
    priced = moves.withColumn("hour", F.date_trunc("hour", "evt_block_time")).join(feed.select("hour", "usd_price"), "hour", "left")
    legs = materialise(_located(priced))
    matched = _shared_units(legs).select(
        "disposal.*", F.col("lot.place").alias("bought"), F.col("lot.usd_price").alias("paid"), "units")
    uncovered = legs.filter("missing > 0").select("*", F.col("missing").alias("units"))
    rows = matched.unionByName(uncovered, allowMissingColumns=True).withColumn("units", scale("units"))
    cost, proceeds = F.col("units") * F.col("paid"), F.col("units") * F.col("usd_price")
    return rows.select(
        F.col("from_address").alias("wallet"), "owner_id", F.col("bought.evt_block_time").alias("acquired_at"),
        F.col("bought.evt_tx_hash").alias("acquired_tx"), F.col("place.evt_block_time").alias("disposed_at"),
        F.col("place.evt_tx_hash").alias("disposed_tx"), "units", cost.alias("cost_usd"), proceeds.alias("proceeds_usd"),
        (proceeds - cost).alias("gain_usd"))
