"""What one vessel may have passed on to others that lay in the same port at the same time.

A port is cut into busy periods, in which at least one vessel is always there. Once a
carrier lies in a port, all vessels there carry, and so does everyone who comes before the
port is empty again. A busy period thus needs only one number, the moment when the first
carrier was there, and no two vessels are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.sequences import time_chunk, with_greatest_before, with_run_start
from wakeline.plans.storage import reuse

_PORT = ["lat_cell", "lon_cell"]
_CHUNK_S = 86400


def busy_periods(calls: DataFrame) -> DataFrame:
    """Port calls with ``period``: when the port was last empty before them (as its next arrival)."""
    chunk = time_chunk("stop_start", _CHUNK_S)
    order = ["stop_start", "stop_end", "mmsi"]
    rows = calls.select("mmsi", "stop_start", "stop_end", *_PORT)
    left = with_greatest_before(rows, _PORT, order, F.col("stop_end"), chunk, "_left")
    first = F.col("_left").isNull() | (F.col("_left") < F.col("stop_start"))
    return with_run_start(left, _PORT, order, first, chunk).select(*rows.columns, F.col("_run").alias("period"))


def port_contact_chains(calls: DataFrame, first_carrier: int | None = None) -> DataFrame:
    """Every vessel that a chain of contacts in ports reaches from the first carrier, when and where.

    The first carrier carries from its first port call on; by default it is the vessel with the
    earliest one. Each round follows the vessels reached, or reached earlier than known, in the
    last one to their later ports, until none is new.
    """
    visits = reuse(busy_periods(calls), "port-visits")
    starts = visits if first_carrier is None else visits.where(F.col("mmsi") == first_carrier)
    moment = F.struct(F.col("stop_start").alias("reached_at"), *_PORT)
    begin = starts.orderBy("stop_start", "mmsi").limit(1)
    reached = reuse(begin.select("mmsi", moment.alias("reached")), "carriers")
    fresh = reached
    while not fresh.isEmpty():
        # Where the new carriers lay from then on, and since when each of those busy periods has had one.
        carried = visits.join(fresh, "mmsi").where(F.col("stop_end") >= F.col("reached.reached_at"))
        since = carried.groupBy(*_PORT, "period").agg(F.min(F.greatest("stop_start", "reached.reached_at")).alias("_since"))
        met = visits.join(since, [*_PORT, "period"]).where(F.col("stop_end") >= F.col("_since"))
        when = F.struct(F.greatest("stop_start", "_since").alias("reached_at"), *_PORT)
        found = met.groupBy("mmsi").agg(F.min(when).alias("_found"))
        new = found.join(reached, "mmsi", "left").where(F.col("reached").isNull() | (F.col("_found.reached_at") < F.col("reached.reached_at")))
        fresh = reuse(new.select("mmsi", F.col("_found").alias("reached")), "new-carriers")
        reached = reuse(reached.unionByName(fresh).groupBy("mmsi").agg(F.min("reached").alias("reached")), "carriers")
    return reached.select("mmsi", "reached.*")
