"""Mixing sources to target weights, in blocks of a fixed number of words.

Each source's words are laid end to end and cut into blocks. Every output shard draws how many of its slots
go to each source. A source's slots then step through a pseudorandom permutation of its blocks, a new one
for each epoch, and the blocks are joined to the slots by index. Only built-in functions are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starhouse.llm.text import words
from starhouse.operators.frames import repartition_by
from starhouse.operators.ordering import (
    add_row_number,
    running_total,
    add_running_aggregates,
    sum_before,
)
from starhouse.operators.skew import lookup
from starhouse.sources.scratch import materialize

_BUCKET_WORDS = 2**18
_DRAWS_PER_ROW = 2**12
_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class DataMixture:
    """``blocks`` holds the mix: shard, slot, source, epoch, block, n_words, text, and the ``pieces`` of documents.

    ``documents`` accounts for it: each row's doc_id, source, ``size``, its source's ``source_size`` and
    ``target``, and the words ``taken`` from it.
    """

    blocks: DataFrame
    documents: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> DataMixture:
    """Mixes rows of (doc_id, source, text) by a table of (source, weight).

    The sources divide ``share`` of all words by weight. No target exceeds ``most_epochs`` times its source's
    size; the excess goes to the others. Each target is met to the word, so the last block of an epoch and the
    last one that a source gives may be short. The same rows and seed give the same mix under any partitioning.

    A null source is a source, and a null text has no words. Repeated rows and rows with a null id are documents
    like any other. A source's repeated weights add up, and without a positive weight it is left out.
    """
    # In a struct a null source joins like any other value.
    origin = struct("source").alias("origin")
    rows = documents.select(
        "doc_id",
        origin,
        xxhash64(lit(seed), "doc_id", "text").alias("lot"),
        words("text").alias("words"),
    ).withColumn("size", F.size("words").cast("bigint"))
    sized = materialize(rows.drop("words"))
    sources = materialize(
        sized.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(origin).agg(F.sum("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    total = sources.agg(zeroifnull(F.sum("source_size"))).first()[0]
    sources = _with_targets(sources, share * total, most_epochs)

    # Words travel as one text, which is far smaller than an array.
    layout = _DocumentLayout(sized, total)
    packed = _pack_blocks(
        layout.place(rows.withColumn("words", array_join("words", " "))), block_words
    )
    blocks = _fill_slots(
        _assign_slots(sources, block_words, shard_blocks, seed), packed
    )

    pieces = blocks.select("origin", inline("pieces"))
    taken = pieces.groupBy("origin", "start").agg(F.sum("n_words").alias("taken"))
    accounted = lookup(layout.place(sized), sources, "origin").join(
        taken, ["origin", "start"], "left"
    )
    return DataMixture(
        blocks.select(
            "shard",
            "slot",
            "origin.source",
            "epoch",
            "block",
            "n_words",
            "text",
            "pieces",
        ),
        accounted.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "origin.source",
        ),
    )


def assign_weights_round_robin(
    documents: DataFrame, cycle: Sequence[float]
) -> DataFrame:
    """Deals the weights of a cycle to the sources in the order of their code points, null last."""
    sources = materialize(documents.select("source").distinct())
    numbered = add_row_number(sources, [asc_nulls_last("source")], "place")
    return numbered.select(
        "source", lit(list(cycle))[(col("place") - 1) % len(cycle)].alias("weight")
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Where a keyed permutation of 0 to ``count`` - 1 sends an index, without any sorting.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any count.
    """

    def swap_or_not(place: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), count) - place, count)
        return when(
            xxhash64(key, step, greatest(place, partner)) < 0, partner
        ).otherwise(place)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _with_targets(sources: DataFrame, budget: float, most_epochs: int) -> DataFrame:
    """Raises the words per unit of weight until the sources that are not exhausted make up the budget."""
    limit = col("source_size") * most_epochs
    weight = col("weight")
    level, exhausted = 0.0, -1
    while True:
        is_exhausted = (weight > 0) & (limit <= weight * level)
        count, given, open_weight = sources.agg(
            count_if(is_exhausted),
            F.sum(when(is_exhausted, limit)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        if count <= exhausted or not open_weight:
            return sources.withColumn(
                "target", least(limit.cast("double"), weight * level)
            )
        level = (budget - (given or 0)) / open_weight
        exhausted = count


class _DocumentLayout:
    """Lays each source's documents end to end in a shuffled order, summing within buckets of bounded size."""

    def __init__(self, sized: DataFrame, total: int):
        self._bucket = pmod("lot", lit(max(math.ceil(total / _BUCKET_WORDS), 1))).alias(
            "bucket"
        )
        sizes = materialize(
            sized.groupBy("origin", self._bucket).agg(F.sum("size").alias("size"))
        )
        self._starts = add_running_aggregates(
            sizes, "origin", ["bucket"], before=sum_before(col("size"))
        ).drop("size")

    def place(self, rows: DataFrame) -> DataFrame:
        """Adds the place of each document's first word in its source as ``start``, or null if it has none."""
        bucketed = rows.select("*", self._bucket).join(
            self._starts, ["origin", "bucket"]
        )
        in_bucket = Window.partitionBy("origin", "bucket").orderBy(
            "lot", "doc_id", "size"
        )
        so_far = F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
        start = zeroifnull("before") + so_far - col("size")
        return bucketed.withColumn("start", when(col("size") > 0, start))


def _pack_blocks(placed: DataFrame, block_words: int) -> DataFrame:
    """Each ``block`` of each source, with its ``text`` and the ``pieces`` of documents in it."""
    start = col("start")
    end = col("start") + col("size")
    block_start = col("block") * block_words
    first = greatest(start, block_start)
    length = least(end, block_start + block_words) - first
    piece = struct(
        (first - block_start).alias("position"),
        "doc_id",
        "start",
        (first - start).alias("first_word"),
        length.alias("n_words"),
    )
    text = array_join(
        F.slice("words", (first - start + 1).cast("int"), length.cast("int")), " "
    )
    touched = sequence(_div(start, block_words), _div(end - 1, block_words))
    return (
        placed.filter("start IS NOT NULL")
        .withColumn("words", split("words", " "))
        .withColumn("block", explode(touched))
        .select(
            "origin",
            "block",
            piece.alias("piece"),
            struct("start", text.alias("text")).alias("part"),
        )
        .groupBy("origin", "block")
        .agg(
            sort_array(collect_list("piece")).alias("pieces"),
            array_join(sort_array(collect_list("part"))["text"], " ").alias("text"),
        )
    )


def _assign_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Each ``shard`` and ``slot`` with the source, ``epoch``, ``block`` and ``n_words`` that fill it."""
    size = col("source_size")
    quota = F.round("target").cast("bigint")
    draw = col("draw")
    per_epoch = _div(size + block_words - 1, block_words)
    whole_blocks = _div(size, block_words)
    draws = _div(quota, size) * per_epoch + _div(
        quota % size + block_words - 1, block_words
    )
    counts = _sample_shard_counts(
        sources.filter(quota > 0).select("origin", draws.alias("draws")),
        shard_blocks,
        seed,
    )
    counts = add_running_aggregates(
        counts, "origin", ["shard"], before=sum_before(col("count"))
    )
    numbered = repartition_by(counts, "origin", "shard").select(
        "*", posexplode("slots").alias("number", "slot")
    )
    numbered = numbered.select(
        "origin", "shard", "slot", (zeroifnull("before") + col("number")).alias("draw")
    )

    # The short block comes last in every epoch, so the words before a draw follow from its number.
    epoch = _div(draw, per_epoch)
    place = draw % per_epoch
    keyed = lookup(numbered, sources, "origin").withColumn(
        "key", xxhash64(lit(seed), "origin", epoch)
    )
    block = when(
        place < whole_blocks, permute_index(place, whole_blocks, col("key"))
    ).otherwise(place)
    n_words = least(
        least(size, quota - epoch * size) - place * block_words, lit(block_words)
    )
    return materialize(
        keyed.select(
            "shard",
            "slot",
            "origin",
            epoch.alias("epoch"),
            block.alias("block"),
            n_words.alias("n_words"),
        )
    )


def _sample_shard_counts(wanted: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """For each ``shard`` and source, the ``count`` of slots that it draws and those ``slots``.

    The counts are multinomial, conditioned on each source's total of ``draws``. Independent draws would miss
    the targets and overrun the epoch limit. Dealing all draws to the slots at random has that distribution.
    """
    ranged = running_total(wanted, ["origin"], "draws")
    last = col("running_total") - 1
    starts = sequence(last + 1 - col("draws"), last, lit(_DRAWS_PER_ROW))
    tickets = sequence("first", least(col("first") + _DRAWS_PER_ROW - 1, last))
    return materialize(
        repartition_by(ranged.withColumn("first", explode(starts)), "first")
        .withColumn("ticket", explode(tickets))
        .select(
            "origin",
            permute_index(col("ticket"), col("grand_total"), lit(seed)).alias("place"),
        )
        .groupBy("origin", _div(col("place"), shard_blocks).alias("shard"))
        .agg(
            F.count("*").alias("count"),
            sort_array(collect_list(col("place") % shard_blocks)).alias("slots"),
        )
    )


def _fill_slots(slots: DataFrame, packed: DataFrame) -> DataFrame:
    """Joins blocks to their slots, cutting each down to the words that its slot takes."""
    n_words = col("n_words")

    def within_slot(piece: Column) -> Column:
        return piece.withField(
            "n_words", least(piece["n_words"], n_words - piece["position"])
        )

    return slots.join(packed, ["origin", "block"]).withColumns(
        {
            "text": call_function(
                "substring_index", col("text"), lit(" "), n_words.cast("int")
            ),
            "pieces": transform(
                F.filter("pieces", lambda piece: piece["position"] < n_words),
                within_slot,
            ),
        }
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
