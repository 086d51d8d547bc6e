"""Compare a stored table with the loads that it should hold."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.dedup import keep_last
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.sources.tables import ARRIVAL_ORDER


def unexplained_rows(stored: DataFrame, loads: DataFrame, key: str) -> DataFrame:
    """Keys whose stored row isn't their last loaded version: (key, issue, changed_columns).

    * ``missing``: loaded but not stored; ``never_loaded``: stored but never loaded;
    * ``outdated``: the stored row equals an earlier version; ``edited``: it equals none.

    ``changed_columns`` lists the columns that differ from the last version. NULL equals
    NULL, and rows without a key are left out.
    """
    values = [c for c in stored.columns if c != key]
    stored, loads = stored.where(F.col(key).isNotNull()), loads.where(F.col(key).isNotNull())
    last = keep_last(loads, [key], ARRIVAL_ORDER, values).select(key, *(F.col(c).alias(f"_last_{c}") for c in values), F.lit(True).alias("_loaded"))
    both = stored.withColumn("_stored", F.lit(True)).join(last, key, "full")
    changed = F.concat_ws(",", *(F.when(~F.col(c).eqNullSafe(F.col(f"_last_{c}")), F.lit(c)) for c in values))
    missing, unloaded = F.col("_stored").isNull(), F.col("_loaded").isNull()
    absent = both.where(missing | unloaded).select(
        key, F.when(missing, F.lit("missing")).otherwise(F.lit("never_loaded")).alias("issue"), F.lit(None).cast("string").alias("changed_columns")
    )
    different = both.where(~missing & ~unloaded).withColumn("changed_columns", changed).where("changed_columns <> ''")

    kept = different.select(F.col(key).alias("_key"), *(F.col(c).alias(f"_kept_{c}") for c in values))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_kept_{c}")) for c in values), F.col(key) == F.col("_key"))
    earlier = loads.join(broadcast_if_small(kept), same).select(key, F.lit("outdated").alias("issue")).distinct()
    explained = different.select(key, "changed_columns").join(earlier, key, "left")
    return absent.unionByName(explained.select(key, F.coalesce("issue", F.lit("edited")).alias("issue"), "changed_columns"))
