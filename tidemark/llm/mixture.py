"""Mix the sources of a corpus to target weights by Sainte-Laguë apportionment of equal-token blocks.

Each source is laid end to end in a seeded order of its documents and cut into blocks of nearly equal
numbers of words. The blocks of the mix are the seats: each goes to the source with the highest
quotient of votes (the blocks its target asks for) by 1, 3, 5, ... Seats are won shard by shard, so
every shard holds an integer quota of each source and has nearly the target mix by itself. A source
fills its quotas by reading its blocks in turn from a seeded one, and from the start again when the
target asks for repeats.

Only (source, bucket) totals pass through windows over whole sources, and only one row per source
through windows over all of them; a source that holds most documents is spread over `BUCKETS` groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARDS = 32
BUCKETS = 4096


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: float = 2) -> DataFrame:
    """Add `place` and `target` to (source, source_size).

    Sources in code-point order, null last, take `weights` in turn and share `share` times all words by
    weight. A target stops at `repeats` times its source's size; what it leaves is shared again by weight.
    """
    cap = F.col("source_size") * F.lit(float(repeats))
    everything = Window.partitionBy()
    ranked = (
        sources.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    # Sources reach their caps in the order of cap / weight. The common level is set by the first source
    # that stays below its own: what the ones before leave, divided by the weights from there on.
    filling = Window.orderBy(cap / F.col("weight"), "place")
    before = F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.col("wanted") - before) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everything))
        .withColumn("target", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)))
        .drop("weight", "wanted", "level")
    )


def apportioned(votes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Seats won by each `place` once the first 1, 2, ... `shards` shards are full: (place, shard, seats).

    `votes` has `place` and a positive `votes`. There are as many seats as the rounded votes add up to,
    dealt evenly to the shards. Ties go to the smaller place.
    """
    everything, shard = Window.partitionBy(), Window.partitionBy("shard")
    total, voters = F.sum("votes").over(everything), F.count("*").over(everything)
    houses = (
        votes.withColumn("per_seat", F.col("votes") / total).withColumn("voters", voters)
        .withColumn("house", F.sum(F.floor(F.col("votes") + 0.5)).over(everything))
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("house", F.floor(F.col("house") * F.col("shard") / shards))
    )

    def near(house: Column) -> Column:
        return F.floor(F.col("per_seat") * house + 0.5)

    # A divisor for a house smaller by half the voters gives no seat too many, one for a house larger by
    # as much none too few: only the few seats between are ranked by quotient.
    sure = F.greatest(F.lit(0), near(F.col("house") - F.col("voters") / 2) - 1)
    contested = houses.withColumn("sure", sure).withColumn(
        "left", F.col("house") - F.sum("sure").over(shard)).withColumn(
        "seat", F.explode(F.sequence(F.col("sure") + 1, near(F.col("house") + F.col("voters") / 2) + 1)))
    rank = F.row_number().over(shard.orderBy(F.desc(F.col("votes") / (2 * F.col("seat") - 1)), "place"))
    return (
        contested.withColumn("won", (rank <= F.col("left")).cast("long"))
        .groupBy("place", "shard").agg((F.max("sure") + F.sum("won")).alias("seats"))
    )


def source_quotas(sources: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add `shards` to (source, source_size, place, target): the words that each shard reads of the source.

    `shards` is an array of (shard, first, last): word positions counted from the source's seeded first block
    (`begin`) on, past the source's end for repeats.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    cut = (
        sources.where("source_size > 0").withColumn("blocks", blocks)
        .withColumn("votes", F.col("target") * F.col("blocks") / F.col("source_size"))
        .withColumn("first_block", F.pmod(F.xxhash64("source", F.lit(seed)), "blocks"))
    )

    def words_before(block: Column) -> Column:
        """Words before a block: the first blocks hold one word more where the size doesn't divide evenly."""
        return block * F.expr("source_size div blocks") + F.least(block, F.expr("source_size % blocks"))

    begin = words_before(F.col("first_block"))
    reached = F.col("first_block") + F.col("seats")
    last = F.floor(reached / F.col("blocks")) * F.col("source_size") + words_before(reached % F.col("blocks")) - begin
    steps = Window.partitionBy("place").orderBy("shard")
    quotas = (
        cut.join(apportioned(cut.where("votes > 0").select("place", "votes"), shards), "place")
        .withColumn("last", last).withColumn("first", F.coalesce(F.lag("last").over(steps), F.lit(0)))
        .groupBy("place").agg(F.max(begin).alias("begin"), F.collect_list(F.struct("shard", "first", "last")).alias("shards"))
    )
    return sources.join(quotas, "place", "left")


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                    block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """What the mix takes of every document: (doc_id, source, size, source_size, target, spans).

    `documents` has `doc_id`, `text` and `source`; other columns are ignored. `size` is the number of words,
    0 for a null text. `spans` is an array of (shard, first, last): the words from `first` up to `last` that a
    shard reads; a word taken twice is in two spans, and none is taken more than `repeats` times. A null source
    is a source. Repeated rows count as documents of their own. The same rows and seed give the same mix. An
    empty table gives an empty result.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    sizes = stored(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"), F.pmod(F.shiftright(order, 40), F.lit(BUCKETS)).alias("bucket")), "mixture-sizes")
    per_source = Window.partitionBy("source")
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")).withColumn(
        "bucket_first", F.sum("bucket_size").over(per_source.orderBy("bucket")) - F.col("bucket_size"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = stored(source_quotas(source_targets(sources, weights, share, repeats), block_words, shards, seed), "mixture-quotas")

    in_bucket = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sizes.withColumn("inside", F.sum("size").over(in_bucket) - F.col("size")).alias("d").join(
        buckets.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.bucket") == F.col("b.bucket"))
    ).select("d.doc_id", "d.source", "d.size", (F.col("b.bucket_first") + F.col("d.inside")).alias("start"))
    known = placed.alias("d").join(quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source"))).select(
        "d.*", "q.source_size", "q.target", "q.begin", "q.shards")

    def part(turn: int) -> Column:
        """The document's words that shards read on their `turn`-th way through the source."""
        start = F.col("start") - F.col("begin") + F.col("source_size") * turn
        return F.transform("shards", lambda s: F.struct(
            s["shard"].alias("shard"), F.greatest(F.lit(0), s["first"] - start).alias("first"),
            F.least(F.col("size"), s["last"] - start).alias("last")))

    spans = F.filter(F.concat(*[part(turn) for turn in range(repeats + 1)]), lambda s: s["first"] < s["last"])
    empty = F.array().cast("array<struct<shard:int,first:bigint,last:bigint>>")
    return known.select("doc_id", "source", "size", "source_size", "target", F.coalesce(spans, empty).alias("spans"))


def shard_texts(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The texts of the mix: (shard, doc_id, first, text), one row per span, words joined by one space.

    `doc_id` must be unique and not null.
    """
    spans = mixed.select("doc_id", F.inline("spans"))
    words = documents.select("doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    text = F.array_join(F.slice("words", (F.col("first") + 1).cast("int"), (F.col("last") - F.col("first")).cast("int")), " ")
    return spans.join(words, "doc_id").select("shard", "doc_id", "first", text.alias("text"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the `documents` table's sources takes of each document."""
    mixed = mixed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
