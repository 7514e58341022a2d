"""Hot key detection and skew-resistant joins.

The feed assigns every unregistered batter the same placeholder id, so a single key can account for
a large share of a table. Aggregations handle this through partial aggregation before the shuffle.
Joins and windows do not, so they use this module and ``sequences``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod, sequence, when

from pitchlake.functions.expressions import to_sql_list, alias_expressions
from pitchlake.session import get_full_parallelism, materialize

HOT_KEY_SETTING = "spark.pitchlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Hot keys are tracked by hash bucket, which bounds the list size however many keys are hot. The few non-hot keys
# that collide with a hot bucket get the same skew handling, which is harmless.
_NUM_HASH_BUCKETS = 2**16
_SAMPLED_ROWS_AT_LIMIT = 100
_SALTS_PER_LIMIT = 8
_SALTS_PER_TASK = 4

# Bloom filter sizing, in 64-bit words. The false positive rate is about 1%, and rises once the size cap is reached.
_KEYS_PER_WORD = 4
_MOST_WORDS = 2**20


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _hash_bucket_sql(columns: Sequence[str]) -> str:
    return f"pmod(xxhash64({', '.join(columns)}), {_NUM_HASH_BUCKETS})"


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets (``slots``) of the hot keys in ``columns``. They affect the query plan, never the result."""

    columns: tuple[str, ...]
    slots: tuple[int, ...] = ()
    salts: int = 1

    def __bool__(self) -> bool:
        return bool(self.slots)

    def matches(self) -> Column:
        """Return a non-null predicate that is true for rows whose key falls in a hot bucket."""
        return expr(f"{_hash_bucket_sql(self.columns)} IN {to_sql_list(self.slots)}")

    def divide(
        self,
        rows: DataFrame,
        ordinary: Callable[[DataFrame], DataFrame],
        large: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``large`` to hot key rows and the equivalent ``ordinary`` to the rest, then union the results."""
        if not self:
            return ordinary(rows)
        return ordinary(rows.filter(~self.matches())).unionByName(
            large(rows.filter(self.matches()))
        )

    @property
    def join_keys(self) -> list[str]:
        """The columns for joining the output of ``salt`` to the output of ``repeat``."""
        return [*self.columns, "_salt"] if self else list(self.columns)

    def salt(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Salt hot key rows by hashing ``spread_by``, a column that must vary within each hot key."""
        return (
            rows.withColumn("_salt", pmod(F.hash(spread_by), self._salts_of_key()))
            if self
            else rows
        )

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate the lookup rows of hot keys once per salt value. Other rows are not replicated."""
        if not self:
            return lookup_df
        return lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), self._salts_of_key() - 1))
        )

    def _salts_of_key(self) -> Column:
        return when(self.matches(), self.salts).otherwise(1)


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Sample the key columns to estimate which keys, including null, exceed the hot key threshold."""
    threshold = get_hot_key_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / threshold)
    hot_buckets = (
        rows.selectExpr(*columns)
        .sample(fraction=fraction, seed=0)
        .groupBy(
            *alias_expressions(
                slot=_hash_bucket_sql(columns), key=f"hash({', '.join(columns)})"
            )
        )
        .agg(*alias_expressions(size=f"count(*) / {fraction}D"))
        .filter(f"size > {threshold}")
        .groupBy("slot")
        .agg(*alias_expressions(size="max(size)"))
        .collect()
    )
    if not hot_buckets:
        return HotKeys(tuple(columns))
    # Cap the salt count: a few salts per task are enough to spread a key across all tasks.
    max_salts = _SALTS_PER_TASK * get_full_parallelism(rows.sparkSession)
    num_salts = min(
        max_salts,
        int(_SALTS_PER_LIMIT * max(bucket.size for bucket in hot_buckets) / threshold),
    )
    return HotKeys(
        tuple(columns), tuple(sorted(bucket.slot for bucket in hot_buckets)), num_salts
    )


def find_long_sequences(rows: DataFrame, keys: Sequence[str], position: str) -> HotKeys:
    """Find keys that are still hot with one row per ``position``, such as a game with millions of plays.

    Such keys must have positions that are negative or above the hot key threshold, so on valid data
    predicate pushdown skips every Parquet row group.
    """
    return find_hot_keys(
        rows.filter(
            f"{position} < 0 OR {position} > {get_hot_key_threshold(rows.sparkSession)}"
        ),
        keys,
    )


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``keys``, salting hot keys to distribute them across tasks.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate, so hot keys
    are salted explicitly by ``spread_by``. No broadcast hint is applied; Spark broadcasts automatically
    when ``lookup_df`` is small. The join keys must have the same types on both sides. Pass ``hot`` when
    it is cheaper to detect hot keys on the source table of ``rows``.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    return (
        hot.salt(rows, spread_by)
        .join(hot.repeat(lookup_df), hot.join_keys, how)
        .drop("_salt")
    )


def _bloom_filter_position(keys_df: DataFrame, num_words: int) -> list[Column]:
    """Return a key's Bloom filter ``_word`` index and three-bit ``_bits`` mask, hashed using ``keys_df``'s types."""
    hash_sql = f"xxhash64({', '.join(f'try_cast({name} AS {data_type})' for name, data_type in keys_df.dtypes)})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return alias_expressions(
        _word=f"pmod(shiftright({hash_sql}, 18), {num_words})", _bits=f"({bitmask_sql})"
    )


@dataclass(frozen=True)
class KeySet:
    """A set of distinct keys for filtering a large table without a full shuffle.

    Small key sets are broadcast. For large ones, only a size-capped Bloom filter is broadcast, and only the rows that
    pass it are shuffled for an exact join on the keys. The input may be read twice, so it must be deterministic.
    """

    keys: DataFrame
    bloom: DataFrame | None = None
    words: int = 0

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "KeySet":
        """Snapshot the distinct keys of ``rows``, broadcasting them only if at or below the hot key threshold."""
        keys_df = materialize(rows.select(*columns).distinct())
        if (key_count := keys_df.count()) <= get_hot_key_threshold(rows.sparkSession):
            return cls(broadcast(keys_df))
        num_words = min(key_count // _KEYS_PER_WORD + 1, _MOST_WORDS)
        bloom_df = (
            keys_df.select(*_bloom_filter_position(keys_df, num_words))
            .groupBy("_word")
            .agg(*alias_expressions(_set="bit_or(_bits)"))
        )
        return cls(keys_df, broadcast(materialize(bloom_df)), num_words)

    def sift(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into candidate matches and non-matches without a shuffle. Equal keys stay together."""
        if self.bloom is None:
            joined_dfs = (
                rows.join(self.keys, self.keys.columns, how)
                for how in ("left_semi", "left_anti")
            )
            return tuple(df.select(*rows.columns) for df in joined_dfs)
        probed_df = rows.select(
            "*", *_bloom_filter_position(self.keys, self.words)
        ).join(self.bloom, "_word", "left")
        might_match = expr("(_set & _bits) <=> _bits")
        return probed_df.filter(might_match).select(*rows.columns), probed_df.filter(
            ~might_match
        ).select(*rows.columns)

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (a semi join)."""
        candidates_df, _ = self.sift(rows)
        return (
            candidates_df
            if self.bloom is None
            else self._checked(candidates_df, "_member")
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set (an anti join)."""
        unshuffled_df, shuffled_df = self.others_apart(rows)
        return unshuffled_df.unionByName(shuffled_df)

    def others_apart(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the result of ``others`` in two parts: the unshuffled rows and the shuffled rows."""
        candidates_df, unmatched_df = self.sift(rows)
        return unmatched_df, (
            rows.limit(0)
            if self.bloom is None
            else self._checked(candidates_df, "_member IS NULL")
        )

    def _checked(self, candidates_df: DataFrame, condition: str) -> DataFrame:
        """Left join and filter, as Spark would push a semi or anti join below the Bloom filter and shuffle all rows."""
        flagged_df = candidates_df.join(
            self.keys.withColumn("_member", lit(True)), self.keys.columns, "left"
        )
        return flagged_df.filter(condition).select(*candidates_df.columns)
