"""Join and lookup helpers for null keys, skewed keys and small calendar tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.time import DAY, bucket_index
from watchtide.sources.scratch import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join. The join keys appear once, as the leading columns."""

    def pack_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("join_key", F.struct(*keys)).drop(*keys)

    joined = pack_join_key(left).join(pack_join_key(right), "join_key", how)
    return joined.select("join_key.*", *joined.columns[1:])


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, usable in any other DataFrame."""
    return df.agg(agg_expr).scalar()


def cross_join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``periods``, for reports that must include periods without data.

    ``periods`` has at most one ``window_start`` per hour of history. Rows are replicated per 30-day
    bucket and equi-joined on that bucket, which avoids broadcasting all periods to every task.
    """
    month = bucket_index("window_start", 30 * DAY)
    month_range = global_aggregate(
        periods, F.struct(F.min(month).alias("first"), F.max(month).alias("last"))
    )
    replicated = df.withColumn("span", month_range).withColumn(
        "month", F.explode(F.sequence("span.first", "span.last"))
    )
    return replicated.join(periods.withColumn("month", month), "month").drop(
        "span", "month"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_salted(
    large_df: DataFrame, small_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Perform a salted inner join that distributes each key of ``large_df`` across several tasks.

    ``small_df`` is replicated once per salt, so filter it to the required keys first.
    The salt is a hash of ``spread_by``, which keeps the output deterministic across task retries.
    """
    num_salts = min(get_shuffle_partitions(large_df), 256)
    salted = large_df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(num_salts)))
    replicated = small_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, [key, "salt"]).drop("salt")


def join_skewed(
    large_df: DataFrame,
    small_df: DataFrame,
    key: str,
    spread_by: str,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Like :func:`join_salted`, but scale each key's salt count so that only hot keys are replicated.

    ``small_df`` must have one row per key, with that key's row count in ``large_df`` as column ``rows``.
    """
    num_salts = F.ceil(F.col("rows") / rows_per_salt)
    hot_keys = materialize(
        small_df.select(key, num_salts.alias("salts")).where("salts > 1")
    )
    salt = F.zeroifnull(F.pmod(F.hash(spread_by), F.col("salts")))
    salted = large_df.join(hot_keys, key, "left").withColumn("salt", salt).drop("salts")
    replicated = small_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "salt"]).drop("salt")
