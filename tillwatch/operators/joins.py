"""Join utilities that handle skewed keys."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.filesystem import Location
from tillwatch.parallel import run_concurrently
from tillwatch.session import (
    get_broadcast_byte_limit,
    get_group_row_limit,
    get_shuffle_partitions,
)
from tillwatch.workspace import materialize, allocate_scratch_path

# Maximum number of hot keys inlined in the plan, largest first. The rest are joined from a table.
LISTED_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the row limit, used when estimating key sizes.
SAMPLED_ROWS_AT_LIMIT = 100

# Without compression or dictionary encoding, size on disk approximates size in memory.
_PLAIN_PARQUET_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


class HotKeys:
    """Detects and salts the keys of a DataFrame that have more than ``limit`` rows.

    Joining ``spread(rows)`` with ``replicate(other)`` on the keys and ``salts`` is equivalent to
    the unsalted join. Sampling affects only load balancing, not correctness.

    Attributes:
        sizes: estimated row counts of the largest hot keys, by key hash.
        row_count: the estimated total row count across all hot keys.
        salts: the salt column added by ``spread`` and ``replicate``; empty if no key is hot.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        limit: int | None = None,
        salt_col: str = "_salt",
    ):
        self._limit = limit or get_group_row_limit(rows.sparkSession)
        self._most_salts = 4 * get_shuffle_partitions(rows.sparkSession)
        # Cast the keys so both sides hash identically, even if the other side has narrower types.
        types = dict(rows.dtypes)
        self._hash = f"xxhash64({', '.join(f'try_cast(`{key}` AS {types[key]})' for key in keys)})"

        fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / self._limit)
        sample = rows.sample(fraction=fraction, seed=0).select(
            F.expr(self._hash).alias("_hash")
        )
        key_sizes = sample.groupBy("_hash").agg(
            (F.count("*") / fraction).alias("_size")
        )
        hot_keys = key_sizes.filter(F.col("_size") > self._limit)
        self.sizes = dict(
            hot_keys.orderBy(F.desc("_size")).limit(LISTED_HOT_KEYS).collect()
        )
        self.row_count = sum(self.sizes.values())
        self.salts = [salt_col] if self.sizes else []
        self._unlisted = None
        if len(self.sizes) == LISTED_HOT_KEYS:
            self._unlisted = materialize(
                hot_keys.filter(~_is_in_hashes("_hash", self.sizes))
            )
            self.row_count += self._unlisted.agg(F.sum("_size")).first()[0] or 0

    def only_hot(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        if self._unlisted is None:
            return rows.filter(_is_in_hashes(self._hash, self.sizes))
        return self._with_salt_count(rows).filter(F.col("_salts") > 1).drop("_salts")

    def spread(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Assign a salt to each hot-key row by hashing the ``by`` columns."""
        for salt_col in self.salts:
            salt = F.pmod(F.xxhash64(*by), "_salts").cast("int")
            rows = self._with_salt_count(rows).withColumn(salt_col, salt).drop("_salts")
        return rows

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value of its key."""
        for salt_col in self.salts:
            all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
            rows = (
                self._with_salt_count(rows)
                .withColumn(salt_col, all_salts)
                .drop("_salts")
            )
        return rows

    def _with_salt_count(self, rows: DataFrame) -> DataFrame:
        """Add ``_salts``. Inlined counts are rounded up to powers of two to limit IN checks."""
        salt_count = F.lit(1)
        if self._unlisted is not None:
            # Inlined keys need no match and would skew this join, so distribute them by row hash.
            is_inlined = _is_in_hashes(self._hash, self.sizes)
            row_hash = F.xxhash64(*rows.columns)
            key = F.when(is_inlined, row_hash).otherwise(F.expr(self._hash))
            rows = rows.join(
                self._unlisted.toDF("_hot", "_hot_size"), key == F.col("_hot"), "left"
            )
            required_salts = F.coalesce(
                F.ceil(F.col("_hot_size") / self._limit), salt_count
            )
            salt_count = F.least(required_salts, F.lit(self._most_salts)).cast("int")

        hashes_by_salt_count = defaultdict(list)
        for key_hash, size in self.sizes.items():
            required_salts = 2 ** math.ceil(math.log2(size / self._limit))
            hashes_by_salt_count[min(required_salts, self._most_salts)].append(key_hash)
        for num_salts, hashes in hashes_by_salt_count.items():
            salt_count = F.when(_is_in_hashes(self._hash, hashes), num_salts).otherwise(
                salt_count
            )
        return rows.withColumn("_salts", salt_count).drop("_hot", "_hot_size")


def _is_in_hashes(hash_expr: str, hashes: Iterable[int]) -> Column:
    literals = ", ".join(f"{value}L" for value in hashes)
    return F.expr(f"{hash_expr} IN ({literals})") if literals else F.lit(False)


def join_in_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join of two materialized DataFrames of distinct rows.

    Each key yields the Cartesian product of its two sides, so hot keys are salted on both.
    """
    spark = left.sparkSession
    tile_size = 2 * math.isqrt(get_group_row_limit(spark))
    left_hot_keys, right_hot_keys = run_concurrently(
        spark,
        lambda: HotKeys(left, keys, tile_size, "_across"),
        lambda: HotKeys(right, keys, tile_size, "_down"),
    )
    salts = [*left_hot_keys.salts, *right_hot_keys.salts]
    salted_left = right_hot_keys.replicate(left_hot_keys.spread(left, left.columns))
    if salts:
        # Given the small input, Spark would otherwise broadcast it or coalesce the partitions.
        salted_left = salted_left.repartition(
            get_shuffle_partitions(spark), *keys, *salts
        ).hint("merge")
    salted_right = left_hot_keys.replicate(right_hot_keys.spread(right, right.columns))
    return salted_left.join(salted_right, [*keys, *salts]).drop(*salts)


class Lookup:
    """A materialized lookup table with few rows per key, for joining to potentially skewed data.

    The table is broadcast if its stored size is within the broadcast limit. Otherwise a shuffle
    join is used, with hot keys salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], path: str):
        spark = table.sparkSession
        self.table = table
        self._keys = list(keys)
        self._is_small = Location(spark, path).size_bytes() <= get_broadcast_byte_limit(
            spark
        )

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], path: str | None = None
    ) -> "Lookup":
        """Materialize ``table`` at a new ``path``, which defaults to a scratch directory."""
        path = path or allocate_scratch_path(table.sparkSession)
        return cls(materialize(table, path, **_PLAIN_PARQUET_OPTIONS), keys, path)

    @classmethod
    def open(cls, spark: SparkSession, keys: Sequence[str], path: str) -> "Lookup":
        """Load a lookup previously written to ``path`` by ``of``."""
        return cls(spark.read.parquet(path), keys, path)

    def attach(
        self,
        rows: DataFrame,
        spread_by: str,
        how: str = "inner",
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup table to ``rows`` using null-safe key equality.

        Args:
            spread_by: the column of ``rows`` to salt by; needs high cardinality within a hot key.
            like: a DataFrame to sample for hot keys, if ``rows`` is too expensive to compute twice.
        """
        if self._is_small:
            return join_null_safe(rows, F.broadcast(self.table), self._keys, how)
        hot_keys = HotKeys(rows if like is None else like, self._keys)
        salted = hot_keys.spread(rows, [spread_by])
        table = hot_keys.replicate(self.table)
        return join_null_safe(salted, table, [*self._keys, *hot_keys.salts], how).drop(
            *hot_keys.salts
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` with a broadcast semi join. No-op if the table is too large."""
        if not self._is_small:
            return rows
        return join_null_safe(rows, F.broadcast(self.table), self._keys, "left_semi")


def join_lookups(
    rows: DataFrame, lookups: Iterable[Lookup], spread_by: str
) -> DataFrame:
    """Left-join several lookups to ``rows``."""
    joined = rows
    for lookup in lookups:
        joined = lookup.attach(joined, spread_by, "left", like=rows)
    return joined
