"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

Every document becomes the set of its distinct five-word shingles under one 64-bit hash. Equal sets
collapse to their smallest document first, so exact copies never meet each other. Of the rest:

1. The `SKETCH` smallest hashes of a set are its sketch. Two sets with similarity 0.75 share all
   but surely `SHARED` of them, so they also share one of each other's rarest retained values: only
   those enter the inverted lists, and a passage that thousands of documents quote drops out.
2. In a list, every document meets the list's hubs, the documents whose retained values are the most
   common among all (the likely origin of a group of near copies), and short lists meet in full.
3. The sketch of a pair's union estimates its similarity; pairs far below the threshold leave.
4. What remains is compared on full sets, and links join into components.
5. A long list whose documents are in several components may still hide links between them. Its
   documents meet two others of a small random block, which joins groups without a centre after few comparisons.
   What is still apart is searched by full sets: two similar sets share one of each other's rarest
   shingles, at places in their order by rarity that leave enough shingles behind them to share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored
from tidemark.llm.words import Words, hash_words, mix, text_slices

WORDS = 5
SKETCH = 48
SHARED = 18
SHORT_LIST = 24
BLOCK = 16
SIZES_PER_DOUBLING = 16
CELLS = 1 << 20
PLACES = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle as a whole."""
    hashes, starts = words
    windows = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
    for place, code in enumerate(PLACES):
        windows += hashes[place : place + len(windows)] * code
    windows = mix(windows)
    sets = []
    for first, last in zip(starts[:-1], starts[1:]):
        count = last - first
        if count >= WORDS:
            sets.append(np.unique(windows[first : last - WORDS + 1]))
        elif count:
            sets.append(mix(np.uint64(count) + (hashes[first:last] * PLACES[:count]).sum(keepdims=True)))
        else:
            sets.append(hashes[:0])
    return sets


def ragged(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrow list column of signed 64-bit values."""
    offsets = np.append(0, np.cumsum([len(a) for a in arrays])).astype(np.int32)
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches):
        sets = shingle_sets(hash_words(texts))
        sums = np.array([[s.sum(), mix(s).sum()] for s in sets], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]),
             pa.array(sums[:, 1]), ragged([s[:SKETCH] for s in sets])],
            ["doc_id", "n_shingles", "print_a", "print_b", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), ragged(shingle_sets(hash_words(texts)))], ["doc_id", "shingles"])


def list_entries(sketches: DataFrame) -> DataFrame:
    """(value, doc_id, n_shingles, common) for the rarest retained values that a partner must share.

    `common` sums the logarithms of how many documents retain each of the document's values.
    """
    entries = sketches.select("doc_id", "n_shingles", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    held = entries.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    needed = F.when(F.col("n_shingles") <= F.lit(int(SKETCH * 0.75)), F.ceil(F.col("n_shingles") * 0.75)).otherwise(SHARED)
    per_doc = Window.partitionBy("doc_id")
    return (
        entries.join(held, "value")
        .withColumn("place", F.row_number().over(per_doc.orderBy("holders", "value")))
        .withColumn("single", F.col("kept") - F.count("*").over(per_doc))
        .withColumn("common", F.sum(F.log("holders")).over(per_doc))
        .where(F.col("single") + F.col("place") <= F.col("kept") - needed + 1)
        .select("value", "doc_id", "n_shingles", "common")
    )


def candidate_pairs(entries: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of documents to compare, of sizes that allow the similarity."""
    weight = F.struct("common", (-F.col("doc_id")).alias("doc"), "n_shingles")
    hubs = entries.groupBy("value").agg(
        F.count("*").alias("members"), F.max(weight).alias("top"),
        F.max(F.struct(F.xxhash64("doc_id"), (-F.col("doc_id")).alias("doc"), "n_shingles")).alias("any"),
    ).where("members > 1")
    stars = entries.join(hubs, "value").select(
        "doc_id", "n_shingles",
        F.inline(F.array(*[F.struct((-F.col(f"{h}.doc")).alias("other"), F.col(f"{h}.n_shingles").alias("size"))
                           for h in ("top", "any")])))
    short = entries.join(hubs.where(F.col("members") <= SHORT_LIST).select("value"), "value")
    other = short.select("value", F.col("doc_id").alias("other"), F.col("n_shingles").alias("size"))
    full = short.join(other, "value").where("doc_id < other").select("doc_id", "n_shingles", "other", "size")
    return (
        stars.union(full)
        .where("doc_id <> other and 100 * least(n_shingles, size) >= 75 * greatest(n_shingles, size)")
        .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    )


def long_lists(entries: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, lists) of the documents in lists that don't meet in full; `lists` has each one's value and members."""
    sizes = entries.groupBy("value").agg(F.count("*").alias("members")).where(F.col("members") > SHORT_LIST)
    return entries.join(sizes, "value").groupBy("doc_id", "n_shingles").agg(F.collect_list(F.struct("value", "members")).alias("lists"))


def unsettled(lists: DataFrame, components: DataFrame) -> DataFrame:
    """(value, doc_id, n_shingles, members, component, apart) of the lists whose documents are in several components.

    `apart` marks the documents outside the list's largest component. A document meets its component once, however
    many lists it is in.
    """
    owned = lists.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"), F.inline("lists"))
    largest = (
        owned.groupBy("value", "component").agg(F.count("*").alias("own"))
        .groupBy("value").agg(F.max(F.struct("own", "component")).alias("main"), F.count("*").alias("components"))
        .where("components > 1").select("value", F.col("main.component").alias("main"))
    )
    return owned.join(largest, "value").withColumn("apart", F.col("component") != F.col("main")).drop("main")


def pairs_in_blocks(lists: DataFrame, turn: int) -> DataFrame:
    """Distinct pairs (a < b) of documents of different components that meet in one `turn`.

    The turn deals every list into small blocks and picks two documents in each: one of the list's largest component
    and one apart from it. Every document apart meets these two, so the pairs grow with the lists and not with the
    square of a block or list.
    """
    blocks = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.lit(1.0), F.col("members") / BLOCK)))).cast("long")
    draw = F.xxhash64("doc_id", F.lit(turn))
    dealt = lists.withColumn("draw", draw).withColumn("block", F.pmod("draw", blocks))
    member = F.struct("draw", F.col("doc_id").alias("other"), F.col("n_shingles").alias("size"), F.col("component").alias("beside"))
    picked = dealt.groupBy("value", "block").agg(
        F.max(F.when(~F.col("apart"), member)).alias("main"), F.max(F.when(F.col("apart"), member)).alias("own"))
    return (
        dealt.where("apart").join(picked, ["value", "block"])
        .select("doc_id", "n_shingles", "component", F.inline(F.array("main", "own")))
        .where("component <> beside and 100 * least(n_shingles, size) >= 75 * greatest(n_shingles, size)")
        .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    )


def pairs_apart(sets: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of documents of different components that may be similar, by their full sets.

    `sets` has `doc_id`, `component` and `shingles`. Sets of n and m shingles with similarity 0.75 share at least
    3/7 (n + m). Take every set's shingles in one order, the rarest first. Those before the first common one, at
    places i and j, aren't shared, so min(n - i, m - j) + 1 must reach that number. This leaves few entries for a
    set whose own shingles are many, however long the lists of its others are. `fits` is the largest partner that
    an entry allows; entries meet by the smaller set's size, so that those that can't fit don't meet at all.
    """
    def step(size: Column) -> Column:
        return F.floor(F.log2(size) * SIZES_PER_DOUBLING)

    shingles = sets.select("doc_id", "component", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("value"))
    held = shingles.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    order = Window.partitionBy("doc_id").orderBy("holders", "value")
    entries = stored(
        shingles.join(held, "value", "left").withColumn("holders", F.coalesce("holders", F.lit(1)))
        .withColumn("place", F.row_number().over(order))
        .withColumn("fits", F.floor((7 * (F.col("n") - F.col("place") + 1)) / 3) - F.col("n"))
        .where("holders > 1 and 4 * fits >= 3 * n").select("value", "doc_id", "component", "n", "fits"), "rare-shingles")
    smaller = entries.where("fits >= n").withColumn("step", step(F.col("n")))
    larger = entries.select(
        "value", F.col("doc_id").alias("other"), F.col("component").alias("beside"), F.col("n").alias("size"), F.col("fits").alias("room"),
        F.explode(F.sequence(step(F.ceil(F.col("n") * 0.75)), step(F.least("n", "fits")))).alias("step"))
    return (
        smaller.join(larger, ["value", "step"])
        .where("component <> beside and n <= size and size <= fits and n <= room")
        .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    )


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose union sketch doesn't rule the similarity out (five standard errors below it)."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
            left, right = {x % 2**64 for x in left}, {x % 2**64 for x in right}
            union = sorted(left | right)[:SKETCH]
            keep.append(len(left & right & set(union)) >= (0.75 - 5 * (0.1875 / SKETCH) ** 0.5) * len(union))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _with_sides(pairs: DataFrame, sides: DataFrame, column: str) -> DataFrame:
    left = sides.select(F.col("doc_id").alias("a"), F.col(column).alias("left"))
    right = sides.select(F.col("doc_id").alias("b"), F.col(column).alias("right"))
    return pairs.join(left, "a").join(right, "b")


def marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of `texts` whose doc_id is in `wanted`, and few others, without shuffling any text.

    Each wanted id sets one bit in a table of at most `CELLS` rows of 64 bits, whatever the input
    size, so it can be broadcast. Rows that share a bit by chance pass and must do no harm later.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS * 64))
    cell, bit = F.floor(place / 64).alias("marks cell"), F.pmod(place, F.lit(64)).cast("int")
    marks = wanted.groupBy(cell).agg(F.bit_or(F.expr("shiftleft(1L, int(pmod(xxhash64(doc_id), 64)))")).alias("marks"))
    return (
        texts.withColumn("marks cell", cell).join(F.broadcast(marks), "marks cell")
        .where(F.getbit("marks", bit) == 1).select(texts.columns)
    )


def full_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the wanted documents, and few others."""
    return stored(marked(texts, wanted).mapInArrow(_full_sets, "doc_id long, shingles array<long>"), "shingle-sets")


def confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Those of `pairs` whose full sets have Jaccard similarity 0.75 or more."""
    both = F.size(F.array_intersect("left", "right"))
    return _with_sides(pairs, full, "shingles").where(
        100 * both >= 75 * (F.size("left") + F.size("right") - both)).select("a", "b")


def similar_pairs(pairs: DataFrame, texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of `pairs` with Jaccard similarity 0.75 or more."""
    likely = stored(_with_sides(pairs, sketches.select("doc_id", "sketch"), "sketch")
                    .mapInArrow(_estimated, "a long, b long"), "likely-pairs")
    return confirmed(likely, full_sets(texts, likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))


def linked_documents(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """(node, component) of the documents that are linked with another, over all links."""
    entries = stored(list_entries(sketches), "sketch-lists")
    components = connected_components(similar_pairs(candidate_pairs(entries), texts, sketches))
    lists, turn, before = stored(long_lists(entries), "long-lists"), 0, float("inf")
    while True:
        open_lists = stored(unsettled(lists, components), "open-lists")
        left = open_lists.where("apart").count()
        if not left:
            return components
        if left > before / 2:
            break
        links = similar_pairs(pairs_in_blocks(open_lists, turn), texts, sketches)
        components = connected_components(links.union(components.select("node", "component")))
        turn, before = turn + 1, left
    documents = open_lists.select("doc_id", "component").distinct()
    full = full_sets(texts, documents)
    links = confirmed(pairs_apart(full.join(documents, "doc_id")), full)
    return connected_components(links.union(components.select("node", "component")))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group of every document: (doc_id, n_shingles, component_id, kept).

    `documents` has a unique, non-null long `doc_id` and `text`; other columns are ignored.
    `component_id` is the smallest document reachable over links of Jaccard similarity 0.75 or more,
    and `kept` marks that document itself. Null texts and texts without words have no shingles, link
    with nothing and stay. An empty table gives an empty result.
    """
    texts = documents.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, print_a long, print_b long, sketch array<long>"), "sketches")
    prints = ["n_shingles", "print_a", "print_b"]
    groups = sketches.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("first"))
    first = sketches.join(groups.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = linked_documents(texts, first)
    return (
        sketches.join(groups, prints, "left")
        .join(members.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table in `folder`."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
