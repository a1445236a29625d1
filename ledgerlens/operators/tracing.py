"""Follow units through the transfer graph in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.units import zero_address
from ledgerlens.operators.transfers import valued_transfers
from ledgerlens.session import materialise


def fund_trace(transfers: DataFrame, labels: DataFrame, sources: DataFrame) -> DataFrame:
    """Every address that units sent by ``sources`` (column ``address``) can have reached.

    A transfer is traced if its sender is a source, or received an earlier traced
    transfer and lets units pass.  Labelled addresses and the zero address let
    nothing pass, as funds mix there, unless they are sources.

    The trace goes out in steps of one transfer.  A step takes the addresses whose first
    traced receipt is new or has moved forward, and traces only those of their
    transfers that were not traced before, so every transfer is traced once
    and the number of steps is that of the longest way.

    Returns ``address``, ``reached_at``, ``hops`` (fewest transfers from a source),
    ``units`` and ``trail_ends``.
    """
    sources = sources.select("address").distinct()
    closed = labels.select("address").union(labels.sparkSession.range(1).select(zero_address())).distinct()
    at = F.struct("evt_block_number", "evt_index").alias("at")
    moves = (valued_transfers(transfers).filter("value > 0")
             .select(F.col("from_address").alias("address"), F.col("to_address").alias("receiver"), "value", "evt_block_time", at))
    from_sources = moves.join(sources, "address", "left_semi")
    passing = closed.union(sources)  # neither passes on what it received: sources are traced in full from the start
    onward = materialise(moves.join(passing, "address", "left_anti").repartition("address"))

    def received(traced: DataFrame, hops: int) -> DataFrame:
        return materialise(traced.groupBy(F.col("receiver").alias("address")).agg(
            F.min(F.struct("at", "evt_block_time")).alias("first"), F.sum("value").alias("raw"), F.lit(hops).alias("hops")))

    found = [received(from_sources, 1)]
    known = None
    while True:
        # Addresses with their first traced receipt, and the one that was known before this step.
        new = found[-1].select("address", F.col("first.at").alias("since"))
        if known is not None:
            new = (new.join(known.withColumnRenamed("since", "until"), "address", "left")
                   .filter("until IS NULL OR since < until"))
        else:
            new = new.withColumn("until", F.lit(None).cast(onward.schema["at"].dataType))
        new = materialise(new)
        later = onward.join(new, "address").filter("at > since AND (until IS NULL OR at <= until)")
        step = received(later, len(found) + 1)
        if step.isEmpty():
            break
        seen = new.select("address", "since")
        known = materialise((seen if known is None else known.union(seen)).groupBy("address").agg(F.min("since").alias("since")))
        found.append(step)
    every = found[0]
    for step in found[1:]:
        every = every.union(step)
    reached = every.groupBy("address").agg(F.min("first").alias("first"), F.min("hops").alias("hops"), F.sum("raw").alias("raw"))
    ends = closed.withColumn("trail_ends", F.lit(True))
    return (reached.join(sources, "address", "left_anti").join(ends, "address", "left")
            .select("address", F.col("first.evt_block_time").alias("reached_at"), "hops",
                    (F.col("raw").cast("double") / 1e18).alias("units"), F.coalesce("trail_ends", F.lit(False)).alias("trail_ends")))
