"""A Bloom filter for excluding rows that cannot match before a shuffle."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starhouse.operators.sizing import broadcast_limit
from starhouse.sources.scratch import materialize

_KEYS_PER_WORD = 2
_MIN_WORDS = 1024


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as a DataFrame of 64-bit words. Null is treated as a regular key.

    The bit array is capped at the broadcast threshold, beyond which more keys only raise the false positive rate.
    Rows with the same key always get the same result, and rows that pass still need an exact check.
    """

    key_types: Mapping[str, str]
    word_count: int
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> "Sieve":
        """Build a Bloom filter from a DataFrame of key columns, which is scanned twice."""
        key_types = dict(keys.dtypes)
        max_words = broadcast_limit(keys.sparkSession) // 8
        word_count = max(_MIN_WORDS, min(keys.count() // _KEYS_PER_WORD, max_words))
        word_index, mask = _place(key_types, word_count)
        return cls(
            key_types,
            word_count,
            materialize(
                keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
            ),
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._sifted(df, "semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match, the complement of :meth:`passing`."""
        return self._sifted(df, "anti")

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _place(self.key_types, self.word_count)
        might_contain = (col("_word") == word_index) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self.words), might_contain, how)


def _place(key_types: Mapping[str, str], word_count: int) -> tuple[Column, Column]:
    """Return a key's word index and two-bit mask. Keys are cast first because the hash depends on the data type."""
    key_hash = xxhash64(
        *[col(name).try_cast(data_type) for name, data_type in key_types.items()]
    )
    offsets = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    ]
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    return pmod(shiftright(key_hash, 12), lit(word_count)), first_bit.bitwiseOR(
        second_bit
    )
