"""Listing (ETF list) operators: the full-snapshot loads and the reports around them.

A snapshot is every row with one `fetched_at`. Snapshots apply in
`fetched_at` order; the merge key is `symbol`, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.values import fill_missing_number, fill_text, price_rank_key, zero_signed
from tidemark.operators.merge import apply_ordered_upserts, latest_per_key
from tidemark.operators.numbering import CHUNK, number_rows, placed_in_ranges
from tidemark.sources.landing import LISTING_COLUMNS

KEY = "symbol"
VALUES = ["name", "price", "exchange", "exchangeShortName", "type"]
TEXT_COLUMNS = ["name", "exchange", "exchangeShortName", "type"]


def key_rejects(listing: DataFrame) -> DataFrame:
    """Rows a load rejects because the merge key is null, each kept as often as it occurs."""
    return listing.where(F.col(KEY).isNull()).select(
        "fetched_at", "request_id", "name", "price", F.lit("null_symbol").alias("reason")
    )


def keyed_rows(listing: DataFrame) -> DataFrame:
    return listing.where(F.col(KEY).isNotNull())


def fill_prices(listing: DataFrame, value: float = 0.0) -> DataFrame:
    """Null or NaN price becomes `value` (0 by default), as the bronze load stores it."""
    return listing.withColumn("price", fill_missing_number("price", value))


def bronze_from_snapshots(listing: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Bronze listing after applying every snapshot in order to `target` (empty when None).

    Null keys are dropped, prices filled, repeated symbols in a snapshot keep
    the greatest price, and each symbol ends with its row from the latest
    snapshot listing it; symbols absent later are kept.
    """
    batches = fill_prices(keyed_rows(listing))
    return apply_ordered_upserts(target, batches, [KEY], ["fetched_at"], LISTING_COLUMNS, prefer=["price"])


def silver_from_bronze(bronze: DataFrame, staging: str, fill: str = "Nan") -> DataFrame:
    """Silver listing rows: text nulls filled, `ID` (0-based, global) and `rank` (1-based per exchange),
    both by symbol in byte order. `staging` is a new path for the rows in ranges of symbols."""
    filled = placed_in_ranges(fill_text(bronze, TEXT_COLUMNS, fill), [KEY], staging)
    chunk = F.col(CHUNK)
    with_id = number_rows(filled, "ID", [KEY], chunk=chunk, start=0)
    with_rank = number_rows(with_id, "rank", [KEY], within=["exchangeShortName"], chunk=chunk, start=1)
    return with_rank.select(*LISTING_COLUMNS, "ID", "rank")


def reduce_snapshot_rows(listing: DataFrame) -> DataFrame:
    """One row per (snapshot, symbol) without filling: the greatest price, null and NaN lowest."""
    ranked = keyed_rows(listing).withColumn("_price_key", price_rank_key("price"))
    return latest_per_key(ranked, ["fetched_at", KEY], ["_price_key"], VALUES)


def snapshot_index(listing: DataFrame) -> DataFrame:
    """`fetched_at` of every snapshot with its 1-based position. One row per snapshot."""
    snaps = listing.select("fetched_at").distinct()
    return snaps.withColumn("snap", F.row_number().over(Window.orderBy("fetched_at")))


def exchange_counts(silver: DataFrame) -> DataFrame:
    return silver.groupBy("exchangeShortName").agg(
        F.count(F.lit(1)).alias("instruments"),
        F.max("rank").alias("max_rank"),
        F.min(KEY).alias("first_symbol"),
        F.max(KEY).alias("last_symbol"),
    )


def silver_preview(silver: DataFrame, k: int = 60) -> DataFrame:
    """First k rows by exchange then rank, with their position."""
    top = silver.orderBy("exchangeShortName", "rank").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy("exchangeShortName", "rank")).cast("long").alias("position"),
        KEY, "name", "price", "exchangeShortName", "ID", "rank",
    )


def suffix_mismatch(bronze: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Symbols whose exchange is missing or unknown, or whose suffix differs from the exchange's."""
    dim = exchanges.select(
        F.col("exchange_code").alias("exchangeShortName"), F.col("symbol_suffix").alias("expected_suffix"),
        F.lit(True).alias("_known"))
    joined = bronze.select(KEY, "exchangeShortName").join(dim, "exchangeShortName", "left")
    suffix = F.regexp_extract(F.col(KEY), r"(\.[^.]*)$", 1)
    reason = (
        F.when(F.col("exchangeShortName").isNull(), "no_exchange")
        .when(F.col("_known").isNull(), "unknown_exchange")
        .when(suffix != F.col("expected_suffix"), "suffix_mismatch")
    )
    return joined.select(KEY, "exchangeShortName", "expected_suffix", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# White space: Unicode white space plus the ASCII separators U+001C..U+001F.
_SPACE = r"[\s\x{1C}-\x{1F}]"


def name_anomalies(bronze: DataFrame, long_after: int = 100) -> DataFrame:
    n = F.col("name")
    missing = n.isNull()

    def flag(cond: F.Column) -> F.Column:
        return F.when(missing, F.lit(False)).otherwise(cond)

    out = bronze.select(
        KEY,
        F.when(~missing, F.char_length(n)).cast("int").alias("name_length"),
        missing.alias("missing"),
        flag(n.rlike(r"(?U)^" + _SPACE)).alias("leading_blank"),
        flag(n.rlike(r"(?U)" + _SPACE + r"\z")).alias("trailing_blank"),
        flag(n.rlike(r"[^\x{00}-\x{7F}]")).alias("non_ascii"),
        flag(F.char_length(n) > long_after).alias("long_name"),
    )
    return out.where(
        F.col("missing") | F.col("leading_blank") | F.col("trailing_blank") | F.col("non_ascii") | F.col("long_name")
    )


def snapshot_sizes(listing: DataFrame) -> DataFrame:
    """Per snapshot: rows, null keys, distinct, repeated, new and dropped symbols."""
    snaps = snapshot_index(listing)
    counts = listing.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(KEY).isNull()).alias("null_symbols"),
    )
    present = keyed_rows(listing).select("fetched_at", KEY).distinct().join(snaps, "fetched_at")
    distinct = present.groupBy("fetched_at").agg(F.count(F.lit(1)).alias("distinct_symbols"))
    first_seen = present.groupBy(KEY).agg(F.min("snap").alias("snap"))
    new = first_seen.groupBy("snap").agg(F.count(F.lit(1)).alias("new_symbols"))
    earlier = present.select(KEY, (F.col("snap") + 1).alias("snap"))
    dropped = (
        earlier.join(present.select(KEY, "snap"), [KEY, "snap"], "left_anti")
        .groupBy("snap").agg(F.count(F.lit(1)).alias("dropped_symbols"))
    )
    out = (
        counts.join(snaps, "fetched_at")
        .join(distinct, "fetched_at", "left")
        .join(new, "snap", "left")
        .join(dropped, "snap", "left")
    )
    distinct_c = F.coalesce(F.col("distinct_symbols"), F.lit(0))
    return out.select(
        "fetched_at", "rows", "null_symbols", distinct_c.alias("distinct_symbols"),
        (F.col("rows") - F.col("null_symbols") - distinct_c).alias("repeated_rows"),
        F.coalesce(F.col("new_symbols"), F.lit(0)).alias("new_symbols"),
        F.coalesce(F.col("dropped_symbols"), F.lit(0)).alias("dropped_symbols"),
    )


def null_profile_by_snapshot(listing: DataFrame) -> DataFrame:
    """Missing values per column of each snapshot; NaN counts as missing for price."""
    columns = [c for c in listing.columns if c != "fetched_at"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        cond = F.col(c).isNull() | F.isnan(F.col(c)) if c == "price" else F.col(c).isNull()
        aggs.append(F.count_if(cond).alias(f"m_{c}"))
    wide = listing.groupBy("fetched_at").agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("missing")) for c in columns]))
    return wide.select("fetched_at", "rows", stacked.alias("_m")).select(
        "fetched_at", "_m.column_name", "rows", "_m.missing"
    )


def price_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(zero_signed("price"), [0.5, 0.9, 0.99], accuracy)
    return bronze.groupBy("exchangeShortName").agg(F.count(F.lit(1)).alias("instruments"), q.alias("_q")).select(
        "exchangeShortName", "instruments",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def distinct_symbols_estimate(listing: DataFrame, rsd: float = 0.01) -> DataFrame:
    return listing.groupBy("exchangeShortName").agg(
        F.approx_count_distinct(KEY, rsd).cast("double").alias("approx_symbols"),
        F.count(F.lit(1)).alias("rows"),
    )


def _values_equal(a: str, b: str) -> F.Column:
    cond = F.lit(True)
    for c in VALUES:
        cond = cond & F.col(f"{a}_{c}").eqNullSafe(F.col(f"{b}_{c}"))
    return cond


def snapshot_changes(listing: DataFrame) -> DataFrame:
    """Per pair of consecutive snapshots, the symbols added, removed or changed."""
    snaps = snapshot_index(listing)
    rows = reduce_snapshot_rows(listing).join(snaps, "fetched_at")
    last = snaps.agg(F.max("snap")).first()[0] or 0
    old = rows.select(KEY, (F.col("snap") + 1).alias("pair"), *[F.col(c).alias(f"o_{c}") for c in VALUES], F.lit(True).alias("_o"))
    new = rows.select(KEY, F.col("snap").alias("pair"), *[F.col(c).alias(f"n_{c}") for c in VALUES], F.lit(True).alias("_n"))
    both = old.where(F.col("pair") <= last).join(new.where(F.col("pair") > 1), [KEY, "pair"], "full_outer")
    change = (
        F.when(F.col("_o").isNull(), "added").when(F.col("_n").isNull(), "removed")
        .when(~_values_equal("o", "n"), "changed")
    )
    pair_at = snaps.select(F.col("snap").alias("pair"), "fetched_at")
    return (
        both.select(KEY, "pair", change.alias("change"), F.col("o_price").alias("old_price"), F.col("n_price").alias("new_price"))
        .where(F.col("change").isNotNull())
        .join(pair_at, "pair")
        .select("fetched_at", KEY, "change", "old_price", "new_price")
    )


def price_moves(listing: DataFrame) -> DataFrame:
    """Price change of every symbol priced in two consecutive snapshots; `relative_change` is null from a price of 0."""
    rows = reduce_snapshot_rows(listing).join(snapshot_index(listing), "fetched_at")
    before = Window.partitionBy(KEY).orderBy("snap")
    pairs = rows.select("fetched_at", KEY, F.lag("price").over(before).alias("old_price"), F.col("price").alias("new_price"),
                        (F.col("snap") - F.lag("snap").over(before)).alias("step"))
    priced = pairs.where("step = 1 and old_price is not null and new_price is not null and not isnan(old_price) and not isnan(new_price)")
    change = F.col("new_price") - F.col("old_price")
    return priced.select("fetched_at", KEY, "old_price", "new_price", change.alias("change"),
                         F.when(F.col("old_price") != 0, change / F.col("old_price")).alias("relative_change"))


def price_index(listing: DataFrame) -> DataFrame:
    """Price index of every exchange over the snapshots, 100 before its first move.

    Each snapshot moves an exchange's level by the geometric mean of its instruments' relative prices; an
    instrument counts once it is priced above 0 in two consecutive snapshots. A null exchange is a group of its own.
    """
    moves = price_moves(listing).where("old_price > 0 and new_price > 0")
    places = reduce_snapshot_rows(listing).select("fetched_at", KEY, "exchangeShortName")
    steps = moves.join(places, ["fetched_at", KEY]).groupBy("exchangeShortName", "fetched_at").agg(
        F.count(F.lit(1)).alias("instruments"), F.count_if(F.col("change") > 0).alias("risen"),
        F.count_if(F.col("change") < 0).alias("fallen"), F.avg(F.log(F.col("new_price") / F.col("old_price"))).alias("_log"))
    level = F.exp(F.sum("_log").over(Window.partitionBy("exchangeShortName").orderBy("fetched_at"))) * 100
    return steps.select("exchangeShortName", "fetched_at", "instruments", "risen", "fallen",
                        F.exp("_log").alias("relative"), level.alias("index_level"))


def history_intervals(listing: DataFrame) -> DataFrame:
    """Validity intervals of each symbol's values across snapshots (a type-2 history)."""
    snaps = snapshot_index(listing)
    last = snaps.agg(F.max("snap")).first()[0] or 0
    rows = reduce_snapshot_rows(listing).join(snaps, "fetched_at")
    by_symbol = Window.partitionBy(KEY).orderBy("snap")
    prev = [F.lag(c).over(by_symbol).alias(f"p_{c}") for c in VALUES]
    staged = rows.select(KEY, "snap", *[F.col(c).alias(f"c_{c}") for c in VALUES], F.lag("snap").over(by_symbol).alias("p_snap"), *prev)
    starts = (F.col("p_snap").isNull() | (F.col("p_snap") != F.col("snap") - 1) | ~_values_equal("p", "c")).cast("int")
    staged = staged.withColumn("_version", F.sum(starts).over(by_symbol.rowsBetween(Window.unboundedPreceding, 0)))
    runs = staged.groupBy(KEY, "_version").agg(
        F.min("snap").alias("first_snap"), F.max("snap").alias("last_snap"),
        F.first(F.struct(*[F.col(f"c_{c}").alias(c) for c in VALUES])).alias("_v"),
    )
    starts_at = snaps.select(F.col("snap").alias("first_snap"), F.col("fetched_at").alias("valid_from"))
    ends_at = snaps.select((F.col("snap") - 1).alias("last_snap"), F.col("fetched_at").alias("valid_to"))
    out = runs.join(starts_at, "first_snap").join(ends_at, "last_snap", "left")
    return out.select(
        KEY, "valid_from", "valid_to", *[F.col(f"_v.{c}").alias(c) for c in VALUES],
        (F.col("last_snap") == F.lit(last)).alias("is_current"),
    )


def delisted(listing: DataFrame) -> DataFrame:
    """Symbols some snapshot lists but the latest does not."""
    keyed = keyed_rows(listing)
    latest = listing.agg(F.max("fetched_at")).first()[0]
    seen = keyed.groupBy(KEY).agg(F.max("fetched_at").alias("last_seen"), F.countDistinct("fetched_at").alias("snapshots"))
    if latest is None:
        return seen.limit(0)
    return seen.where(F.col("last_seen") < F.lit(latest))


def duplicate_keys(listing: DataFrame) -> DataFrame:
    """Symbols occurring more than once in one snapshot, with the number of distinct versions."""
    keyed = keyed_rows(listing)
    per_version = keyed.groupBy("fetched_at", KEY, *VALUES).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("fetched_at", KEY)
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )


def merge_audit(target: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Counts of one upsert: source rows, rejects, inserted, updated, kept and output rows.

    `source_rows` is the raw snapshot (null keys included); `target` the table before the merge.
    """
    src = keyed_rows(source_rows).select(KEY).distinct().withColumn("_s", F.lit(True))
    tgt = target.select(KEY).withColumn("_t", F.lit(True))
    both = src.join(tgt, KEY, "full_outer").withColumn("_rej", F.lit(False))
    rejected = source_rows.where(F.col(KEY).isNull()).select(
        KEY, F.lit(None).cast("boolean").alias("_s"), F.lit(None).cast("boolean").alias("_t"), F.lit(True).alias("_rej"))
    counts = both.unionByName(rejected).agg(
        F.count_if(F.col("_s").isNotNull()).alias("source_rows"),
        F.count_if(F.col("_rej")).alias("rejected"),
        F.count_if(F.col("_s").isNotNull() & F.col("_t").isNull()).alias("inserted"),
        F.count_if(F.col("_s").isNotNull() & F.col("_t").isNotNull()).alias("updated"),
        F.count_if(F.col("_t").isNotNull() & F.col("_s").isNull()).alias("kept"),
    )
    return counts.select(
        "source_rows", "rejected", "inserted", "updated", "kept",
        (F.col("inserted") + F.col("updated") + F.col("kept")).alias("output_rows"),
    )
