"""Listing jobs over a landing folder: full loads into bronze and silver, and their reports.

Each job takes (spark, landing_dir), reads the landing tables it needs with
their declared schemas, and returns a DataFrame. Load jobs write their
tables into a run folder (see `workspace`) and return what they read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.operators import listing as ops
from tidemark.operators.merge import upsert
from tidemark.plans.workspace import run_folder, utc_session
from tidemark.sources.landing import ETF_LISTING, LISTING_COLUMNS, read_landing
from tidemark.sources.published import Run, Tables, labels, part_label
from tidemark.sources.responses import LISTING_ENDPOINT, LISTING_PAYLOAD_RECORDS_SQL, listing_records, rejects
from tidemark.sources.tables import read_or_empty, table_exists, write_snapshot, write_table

BRONZE_SCHEMA = ETF_LISTING.__class__([f for f in ETF_LISTING.fields if f.name in LISTING_COLUMNS])


def _listing(spark: SparkSession, landing_dir: str) -> DataFrame:
    utc_session(spark)
    return read_landing(spark, landing_dir, "etf_listing")


def upsert_listing(spark: SparkSession, snapshots: DataFrame, target_path: str, output_path: str) -> DataFrame:
    """Apply snapshots in order to the bronze listing at `target_path`, writing the result to `output_path`.

    The table is created on first load (no target yet). The merged table is
    written to a new path and never over the table being read.
    """
    target = read_or_empty(spark, target_path, BRONZE_SCHEMA) if table_exists(spark, target_path) else None
    merged = ops.bronze_from_snapshots(snapshots, target)
    write_snapshot(merged, output_path, read_paths=[target_path])
    return spark.read.schema(BRONZE_SCHEMA).parquet(output_path)


def bronze_listing(spark: SparkSession, listing: DataFrame, folder: str) -> DataFrame:
    return upsert_listing(spark, listing, f"{folder}/bronze/etf_list/v0", f"{folder}/bronze/etf_list/v1")


def listing_bronze_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Full load: every snapshot upserted in order into an empty bronze listing."""
    listing = _listing(spark, landing_dir)
    return bronze_listing(spark, listing, run_folder(spark, "listing_bronze"))


def promote_listing(spark: SparkSession, bronze: DataFrame, target_path: str, output_path: str) -> DataFrame:
    """Fill, number and upsert the bronze listing into silver (created on first load)."""
    rows = ops.silver_from_bronze(bronze, f"{output_path}.ranges")
    if table_exists(spark, target_path):
        rows = upsert(spark.read.parquet(target_path), rows, [ops.KEY])
    write_snapshot(rows, output_path, read_paths=[target_path])
    return spark.read.parquet(output_path)


def silver_listing(spark: SparkSession, listing: DataFrame, folder: str) -> DataFrame:
    bronze = bronze_listing(spark, listing, folder)
    return promote_listing(spark, bronze, f"{folder}/silver/etf_list/v0", f"{folder}/silver/etf_list/v1")


def listing_silver_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    listing = _listing(spark, landing_dir)
    return silver_listing(spark, listing, run_folder(spark, "listing_silver"))


def listing_exchange_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.exchange_counts(listing_silver_load(spark, landing_dir))


def listing_silver_preview(spark: SparkSession, landing_dir: str, k: int = 60) -> DataFrame:
    return ops.silver_preview(listing_silver_load(spark, landing_dir), k)


def listing_suffix_mismatch(spark: SparkSession, landing_dir: str) -> DataFrame:
    bronze = listing_bronze_load(spark, landing_dir)
    return ops.suffix_mismatch(bronze, read_landing(spark, landing_dir, "exchanges"))


def listing_name_anomalies(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.name_anomalies(listing_bronze_load(spark, landing_dir))


def listing_snapshot_sizes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.snapshot_sizes(_listing(spark, landing_dir))


def profile_nulls(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.null_profile_by_snapshot(_listing(spark, landing_dir))


def approx_price_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.price_quantiles(listing_bronze_load(spark, landing_dir))


def approx_distinct_symbols(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.distinct_symbols_estimate(_listing(spark, landing_dir))


def listing_key_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.key_rejects(_listing(spark, landing_dir))


def listing_duplicate_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.duplicate_keys(_listing(spark, landing_dir))


def listing_delisted(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.delisted(_listing(spark, landing_dir))


def listing_snapshot_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.snapshot_changes(_listing(spark, landing_dir))


def listing_history_intervals(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.history_intervals(_listing(spark, landing_dir))


def listing_merge_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Audit of the last upsert: the latest snapshot merged into the load of all earlier ones."""
    listing = _listing(spark, landing_dir)
    latest = listing.agg(F.max("fetched_at")).first()[0]
    earlier = listing.where(F.col("fetched_at") < F.lit(latest))
    source = listing.where(F.col("fetched_at") == F.lit(latest))
    return ops.merge_audit(ops.bronze_from_snapshots(earlier), source)


def listing_price_moves(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Price change of every instrument between consecutive snapshots, for spotting bad ticks."""
    return ops.price_moves(_listing(spark, landing_dir))


def listing_gold_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the listing's gold table, a price index of every exchange, and return it."""
    index = ops.price_index(_listing(spark, landing_dir))
    path = f"{run_folder(spark, 'listing_gold')}/gold/etf_list"
    write_table(index, path)
    return spark.read.schema(index.schema).parquet(path)


def listing_payload_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    utc_session(spark)
    records = listing_records(read_landing(spark, landing_dir, "api_responses"))
    return records.drop("received_at")


def landed_snapshot(responses: DataFrame) -> DataFrame:
    """Records of all usable etf/list responses, as one snapshot."""
    return listing_records(responses).select(F.lit(1).cast("long").cast("timestamp").alias("fetched_at"), *LISTING_COLUMNS)


def listing_landed_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Next full-load run from landed listing responses, applied to the bronze listing.

    All usable etf/list responses together form one snapshot, later than any stored one.
    """
    folder = run_folder(spark, "listing_landed")
    bronze_listing(spark, _listing(spark, landing_dir), folder)
    responses = read_landing(spark, landing_dir, "api_responses").where(F.col("endpoint") == LISTING_ENDPOINT)
    write_table(rejects(responses), f"{folder}/quarantine/responses")
    return upsert_listing(spark, landed_snapshot(responses), f"{folder}/bronze/etf_list/v1", f"{folder}/bronze/etf_list/v2")


BRONZE, SILVER = "bronze/etf_list", "silver/etf_list"
SILVER_SCHEMA = StructType([*BRONZE_SCHEMA.fields, StructField("ID", LongType(), True), StructField("rank", LongType(), True)])


def refresh_listing(run: Run, snapshots: DataFrame, partition_by: Sequence[str] = ("exchangeShortName",)) -> None:
    """Upsert snapshots into the stored bronze listing and carry the result through to silver.

    In silver only the parts that hold a changed row, before or after, are rewritten; an instrument that changed
    its exchange leaves its old part.
    """
    bronze = run.replace(BRONZE, ops.bronze_from_snapshots(snapshots, run.read(BRONZE, BRONZE_SCHEMA)))
    by = {c: F.col(c) for c in partition_by}
    old = run.read(SILVER, SILVER_SCHEMA)
    numbered = ops.silver_from_bronze(bronze, f"{run.folder}/ranges/{run.name}-{uuid.uuid4().hex[:8]}")
    merged = run.append("silver/etf_list_merged", upsert(old, numbered.select(*SILVER_SCHEMA.fieldNames()), [ops.KEY]))
    both = merged.select(ops.KEY, F.struct("*").alias("new")).join(old.select(ops.KEY, F.struct("*").alias("old")), ops.KEY, "left")
    changed = both.where(~F.col("new").eqNullSafe(F.col("old")))
    parts = labels(changed.select("new.*"), by) | labels(changed.where("old is not null").select("old.*"), by)
    if parts:
        run.replace(SILVER, merged.where(part_label(by).isin(sorted(parts))) if by else merged, by, parts)


def listing_silver_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored silver listing, split by exchange, after the landed snapshot."""
    tables = Tables(spark, run_folder(spark, "listing_silver_refresh"))
    responses = read_landing(spark, landing_dir, "api_responses")
    for name, snapshots in (("fetched", _listing(spark, landing_dir)), ("landed", landed_snapshot(responses))):
        run = tables.begin(name)
        refresh_listing(run, snapshots)
        run.publish()
    return tables.read(SILVER, SILVER_SCHEMA)


# Reference SQL (DuckDB dialect, UTC session) stating what the full loads return.

# Bronze: per non-null symbol, its row from the latest snapshot listing it, price filled with 0;
# copies within a snapshot keep the greatest price.
LISTING_BRONZE_SQL = """
WITH filled AS (
    SELECT fetched_at, symbol, name,
           CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
           exchange, exchangeShortName, type
    FROM etf_listing WHERE symbol IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol
        ORDER BY fetched_at DESC, price DESC, name DESC NULLS LAST, exchange DESC NULLS LAST,
                 exchangeShortName DESC NULLS LAST, type DESC NULLS LAST) AS pick
    FROM filled
)
SELECT symbol, name, price, exchange, exchangeShortName, type FROM ranked WHERE pick = 1
"""

# Silver: bronze with text nulls as 'Nan', ID by symbol from 0, rank by symbol within exchange from 1.
LISTING_SILVER_SQL = f"""
WITH bronze AS ({LISTING_BRONZE_SQL}), filled AS (
    SELECT symbol, coalesce(name, 'Nan') AS name, price, coalesce(exchange, 'Nan') AS exchange,
           coalesce(exchangeShortName, 'Nan') AS exchangeShortName, coalesce(type, 'Nan') AS type
    FROM bronze
)
SELECT *, row_number() OVER (ORDER BY symbol) - 1 AS ID,
       row_number() OVER (PARTITION BY exchangeShortName ORDER BY symbol) AS rank
FROM filled
"""

LISTING_EXCHANGE_COUNTS_SQL = f"""
SELECT exchangeShortName, count(*) AS instruments, max(rank) AS max_rank,
       min(symbol) AS first_symbol, max(symbol) AS last_symbol
FROM ({LISTING_SILVER_SQL}) GROUP BY exchangeShortName
"""

LISTING_KEY_REJECTS_SQL = """
SELECT fetched_at, request_id, name, price, 'null_symbol' AS reason FROM etf_listing WHERE symbol IS NULL
"""

# Symbols repeated within a snapshot; versions counts distinct value tuples (null = null, NaN = NaN).
LISTING_DUPLICATE_KEYS_SQL = """
SELECT fetched_at, symbol, count(*) AS rows,
       count(DISTINCT (coalesce(name, '<null>'), coalesce(CAST(price AS VARCHAR), '<null>'),
                       coalesce(exchange, '<null>'), coalesce(exchangeShortName, '<null>'),
                       coalesce(type, '<null>'))) AS versions,
       versions > 1 AS conflicting
FROM etf_listing WHERE symbol IS NOT NULL GROUP BY fetched_at, symbol HAVING count(*) > 1
"""

LISTING_DELISTED_SQL = """
WITH latest AS (SELECT max(fetched_at) AS t FROM etf_listing),
listed AS (SELECT symbol, max(fetched_at) AS last_seen, count(DISTINCT fetched_at) AS snapshots
           FROM etf_listing WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT symbol, last_seen, snapshots FROM listed, latest WHERE last_seen < latest.t
"""

# Snapshots in fetched_at order, numbered from 1.
_SNAPSHOTS_SQL = """
SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS snap FROM (SELECT DISTINCT fetched_at FROM etf_listing)
"""

# One row per snapshot and non-null symbol: the greatest price (null and NaN lowest), then greatest values.
_REDUCED_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY fetched_at, symbol
        ORDER BY (price IS NOT NULL AND NOT isnan(price)) DESC,
                 CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END DESC NULLS LAST,
                 name DESC NULLS LAST, price DESC NULLS LAST, exchange DESC NULLS LAST,
                 exchangeShortName DESC NULLS LAST, type DESC NULLS LAST) AS pick
    FROM etf_listing WHERE symbol IS NOT NULL
)
SELECT r.fetched_at, s.snap, r.symbol, r.name, r.price, r.exchange, r.exchangeShortName, r.type
FROM ranked r JOIN ({_SNAPSHOTS_SQL}) s USING (fetched_at) WHERE pick = 1
"""

_SAME_VALUES_SQL = """(a.name IS NOT DISTINCT FROM b.name AND a.price IS NOT DISTINCT FROM b.price
     AND a.exchange IS NOT DISTINCT FROM b.exchange AND a.exchangeShortName IS NOT DISTINCT FROM b.exchangeShortName
     AND a.type IS NOT DISTINCT FROM b.type)"""

LISTING_SNAPSHOT_CHANGES_SQL = f"""
WITH r AS ({_REDUCED_SQL}), snaps AS ({_SNAPSHOTS_SQL}), last AS (SELECT max(snap) AS m FROM snaps),
pairs AS (
    SELECT coalesce(b.snap, a.snap + 1) AS pair, coalesce(b.symbol, a.symbol) AS symbol,
           CASE WHEN a.symbol IS NULL THEN 'added' WHEN b.symbol IS NULL THEN 'removed'
                WHEN NOT {_SAME_VALUES_SQL} THEN 'changed' END AS change,
           a.price AS old_price, b.price AS new_price
    FROM (SELECT * FROM r, last WHERE snap < last.m) a
    FULL OUTER JOIN (SELECT * FROM r WHERE snap > 1) b ON a.symbol = b.symbol AND a.snap + 1 = b.snap
)
SELECT s.fetched_at, p.symbol, p.change, p.old_price, p.new_price
FROM pairs p JOIN snaps s ON s.snap = p.pair WHERE p.change IS NOT NULL
"""

LISTING_HISTORY_INTERVALS_SQL = f"""
WITH r AS ({_REDUCED_SQL}), snaps AS ({_SNAPSHOTS_SQL}), flagged AS (
    SELECT b.*, CASE WHEN a.symbol IS NULL OR NOT {_SAME_VALUES_SQL} THEN 1 ELSE 0 END AS starts
    FROM r b LEFT JOIN r a ON a.symbol = b.symbol AND a.snap + 1 = b.snap
), versioned AS (
    SELECT *, sum(starts) OVER (PARTITION BY symbol ORDER BY snap ROWS UNBOUNDED PRECEDING) AS version FROM flagged
), runs AS (
    SELECT symbol, version, min(snap) AS first_snap, max(snap) AS last_snap,
           first(name ORDER BY snap) AS name, first(price ORDER BY snap) AS price,
           first(exchange ORDER BY snap) AS exchange, first(exchangeShortName ORDER BY snap) AS exchangeShortName,
           first(type ORDER BY snap) AS type
    FROM versioned GROUP BY symbol, version
)
SELECT runs.symbol, f.fetched_at AS valid_from, t.fetched_at AS valid_to, name, price, exchange, exchangeShortName,
       type, t.fetched_at IS NULL AS is_current
FROM runs JOIN snaps f ON f.snap = runs.first_snap LEFT JOIN snaps t ON t.snap = runs.last_snap + 1
"""

LISTING_SNAPSHOT_SIZES_SQL = f"""
WITH snaps AS ({_SNAPSHOTS_SQL}),
present AS (SELECT DISTINCT l.fetched_at, s.snap, l.symbol FROM etf_listing l JOIN snaps s USING (fetched_at)
            WHERE l.symbol IS NOT NULL),
counts AS (SELECT fetched_at, count(*) AS rows, count(*) FILTER (WHERE symbol IS NULL) AS null_symbols
           FROM etf_listing GROUP BY fetched_at),
dist AS (SELECT fetched_at, count(*) AS n FROM present GROUP BY fetched_at),
new AS (SELECT snap, count(*) AS n FROM (SELECT symbol, min(snap) AS snap FROM present GROUP BY symbol) GROUP BY snap),
dropped AS (SELECT a.snap + 1 AS snap, count(*) AS n FROM present a
            WHERE NOT EXISTS (SELECT 1 FROM present b WHERE b.symbol = a.symbol AND b.snap = a.snap + 1)
            GROUP BY a.snap)
SELECT s.fetched_at, c.rows, c.null_symbols, coalesce(d.n, 0) AS distinct_symbols,
       c.rows - c.null_symbols - coalesce(d.n, 0) AS repeated_rows, coalesce(n.n, 0) AS new_symbols,
       coalesce(x.n, 0) AS dropped_symbols
FROM snaps s JOIN counts c USING (fetched_at) LEFT JOIN dist d USING (fetched_at)
LEFT JOIN new n ON n.snap = s.snap LEFT JOIN dropped x ON x.snap = s.snap
"""

# The latest snapshot upserted into the load of all earlier ones.
LISTING_MERGE_AUDIT_SQL = """
WITH latest AS (SELECT max(fetched_at) AS t FROM etf_listing),
src AS (SELECT DISTINCT symbol FROM etf_listing, latest WHERE fetched_at = latest.t AND symbol IS NOT NULL),
tgt AS (SELECT DISTINCT symbol FROM etf_listing, latest WHERE fetched_at < latest.t AND symbol IS NOT NULL),
counts AS (
    SELECT (SELECT count(*) FROM src) AS source_rows,
           (SELECT count(*) FROM etf_listing, latest WHERE fetched_at = latest.t AND symbol IS NULL) AS rejected,
           (SELECT count(*) FROM src WHERE NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.symbol = src.symbol)) AS inserted,
           (SELECT count(*) FROM src WHERE EXISTS (SELECT 1 FROM tgt WHERE tgt.symbol = src.symbol)) AS updated,
           (SELECT count(*) FROM tgt WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.symbol = tgt.symbol)) AS kept
)
SELECT *, inserted + updated + kept AS output_rows FROM counts
"""

# White space: Unicode white space (as Java's \\s with UNICODE_CHARACTER_CLASS) plus U+001C..U+001F.
_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"

LISTING_NAME_ANOMALIES_SQL = f"""
WITH flagged AS (
    SELECT symbol, CAST(length(name) AS INTEGER) AS name_length, name IS NULL AS missing,
           coalesce(regexp_matches(name, '^{_SPACE_CLASS}'), false) AS leading_blank,
           coalesce(regexp_matches(name, '{_SPACE_CLASS}$'), false) AS trailing_blank,
           coalesce(regexp_matches(name, '[^\\x00-\\x7F]'), false) AS non_ascii,
           coalesce(length(name) > 100, false) AS long_name
    FROM ({LISTING_BRONZE_SQL})
)
SELECT * FROM flagged WHERE missing OR leading_blank OR trailing_blank OR non_ascii OR long_name
"""

LISTING_SUFFIX_MISMATCH_SQL = f"""
WITH b AS ({LISTING_BRONZE_SQL}), checked AS (
    SELECT b.symbol, b.exchangeShortName, e.symbol_suffix AS expected_suffix,
           CASE WHEN b.exchangeShortName IS NULL THEN 'no_exchange'
                WHEN e.exchange_code IS NULL THEN 'unknown_exchange'
                WHEN regexp_extract(b.symbol, '(\\.[^.]*)$', 1) <> e.symbol_suffix THEN 'suffix_mismatch' END AS reason
    FROM b LEFT JOIN exchanges e ON e.exchange_code = b.exchangeShortName
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

LISTING_SILVER_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY exchangeShortName, rank) AS position, symbol, name, price, exchangeShortName, ID, rank
FROM ({LISTING_SILVER_SQL}) ORDER BY position LIMIT 60
"""

PROFILE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT fetched_at, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {cond}) AS missing "
    f"FROM etf_listing GROUP BY fetched_at"
    for c, cond in [("request_id", "request_id IS NULL"), ("symbol", "symbol IS NULL"), ("name", "name IS NULL"),
                    ("price", "price IS NULL OR isnan(price)"), ("exchange", "exchange IS NULL"),
                    ("exchangeShortName", "exchangeShortName IS NULL"), ("type", "type IS NULL")]
)

# The landed listing payloads as one more snapshot, upserted into the bronze listing.
LISTING_LANDED_INGEST_SQL = f"""
WITH bronze AS ({LISTING_BRONZE_SQL}), incoming AS (
    SELECT symbol, name, CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
           exchange, exchangeShortName, type
    FROM ({LISTING_PAYLOAD_RECORDS_SQL}) WHERE symbol IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol
        ORDER BY price DESC, name DESC NULLS LAST, exchange DESC NULLS LAST, exchangeShortName DESC NULLS LAST,
                 type DESC NULLS LAST) AS pick
    FROM incoming
), snapshot AS (SELECT symbol, name, price, exchange, exchangeShortName, type FROM ranked WHERE pick = 1)
SELECT * FROM snapshot
UNION ALL
SELECT * FROM bronze b WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.symbol = b.symbol)
"""

# Silver after the landed snapshot: the silver rules over bronze as that snapshot leaves it.
LISTING_SILVER_REFRESH_SQL = LISTING_SILVER_SQL.replace(LISTING_BRONZE_SQL, LISTING_LANDED_INGEST_SQL)

# Exact distinct symbols per exchange; the estimate must lie within 5% of them.
DISTINCT_SYMBOLS_SQL = """
SELECT exchangeShortName, CAST(count(DISTINCT symbol) AS DOUBLE) AS approx_symbols, count(*) AS rows
FROM etf_listing GROUP BY exchangeShortName
"""

# Bronze prices of each exchange in ascending order, to check approximate quantiles by rank.
SORTED_PRICES_SQL = f"""
SELECT exchangeShortName, list(price + 0.0 ORDER BY price) AS prices FROM ({LISTING_BRONZE_SQL}) GROUP BY exchangeShortName
"""
