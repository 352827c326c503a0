"""Join strategies for a large, skewed fact table against its dimensions.

The fact table may hold one key on a third of its rows. Joins that only need to
know *whether* a fact key exists in a dimension (foreign-key checks) avoid
shuffling the fact: the distinct fact keys that have no match (usually a
handful) are computed first, their number is checked, and only a set within
the limit is broadcast. Beyond the limit the flag is added with a shuffle join,
where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.plans.workspace import run_folder

# Largest key set broadcast to every task; far below executor memory.
MAX_BROADCAST_KEYS = 1_000_000
# Bits that stand for a key in a bitmap of keys, and the most keys of one (200 MB in every executor).
BITS_PER_KEY, MAX_BITMAP_KEYS = 16, 100_000_000


def unmatched_keys(fact: DataFrame, key: str, dimension: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Distinct non-null values of ``fact[key]`` that match no ``dimension`` key exactly."""
    dim_keys = dimension.select(F.col(dim_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return fact.select(key).where(F.col(key).isNotNull()).distinct().join(dim_keys, key, "left_anti")


def flag_keys(
    fact: DataFrame,
    key: str,
    keys: DataFrame,
    flag: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """``fact`` plus a boolean ``flag``: true when ``fact[key]`` is one of ``keys[key]``.

    The key set is computed once and written to a fresh folder under the
    session's checkpoint folder (so it survives executor loss and is not
    recomputed), counted, and broadcast only when it holds at most
    ``max_broadcast_keys`` keys; otherwise a shuffle join adds the flag.
    """
    spark = fact.sparkSession
    folder = run_folder(spark, "key-set")
    keys.select(key).where(F.col(key).isNotNull()).distinct().write.parquet(folder)
    marked = spark.read.parquet(folder).withColumn("_hit", F.lit(True))
    side = F.broadcast(marked) if marked.count() <= max_broadcast_keys else marked
    joined = fact.join(side, key, "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def flag_unmatched(
    fact: DataFrame,
    key: str,
    dimension: DataFrame,
    flag: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """``fact`` plus a boolean ``flag``: true when ``key`` is null or matches no dimension key."""
    flagged = flag_keys(fact, key, unmatched_keys(fact, key, dimension), flag, max_broadcast_keys)
    return flagged.withColumn(flag, F.col(key).isNull() | F.col(flag))


def broadcast_if_small(dimension: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``dimension`` marked for broadcast when it holds at most ``max_rows`` rows.

    For joins that adaptive execution cannot re-plan (streaming micro-batches),
    this keeps a hot key on the other side from landing in one shuffle task,
    while a dimension above the limit is still joined by shuffle.
    """
    return F.broadcast(dimension) if dimension.count() <= max_rows else dimension


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame, max_keys: int = MAX_BITMAP_KEYS) -> tuple[DataFrame, DataFrame]:
    """``(candidates, others)``: the rows whose ``key`` may be one of ``keys[key]``, and those where it surely is not.

    Only the candidates, few more than the rows that do match, need a join with
    ``keys`` and its shuffle. They are told by a bitmap of hashes that is sent to every
    task. With more than ``max_keys`` keys all rows are candidates. Both tables are
    read several times and should be stored ones.
    """
    n = keys.count()
    if n > max_keys:
        return rows, rows.limit(0)
    slot = F.pmod(F.xxhash64(key), F.lit(max(n, 1) * BITS_PER_KEY))
    bitmaps = keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    place = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), place % 8 + 1)) != 0, F.lit(False))
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmaps), "_bucket", "left")
    return marked.where(is_set).select(rows.columns), marked.where(~is_set).select(rows.columns)


def join_counted(rows: DataFrame, groups: DataFrame, key: str, most_heavy: int = 1_000) -> DataFrame:
    """``rows`` joined to ``groups``, which has one row per ``key`` and the number ``n`` of rows with it.

    Keys that hold more than one in ``most_heavy`` of all these rows are at most
    ``most_heavy`` many, so they are sent to every task and their rows stay where
    they are. Only the rows of other keys are shuffled, none of which can fill a task.
    Both tables are read twice and should be stored ones.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    heavy, light = groups.where(F.col("n") * most_heavy > total), groups.where(F.col("n") * most_heavy <= total)
    if total < most_heavy * most_heavy or heavy.isEmpty():
        return rows.join(groups, key)
    others = rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
    return rows.join(F.broadcast(heavy), key).unionByName(others.join(light, key))
