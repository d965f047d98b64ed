"""The operations feed as delivered: files per day, possibly re-delivered or late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import file_day
from cardledger.schemas import KIND_TABLE, RECORD_KINDS
from cardledger.sources.tables import repeated_marks, with_copies_counted, without_copies


# How many months' files a task keeps open at once; rows of further months are sorted first.
OPEN_MONTHS, OPEN_FILES = 32, "spark.sql.maxConcurrentOutputFileWriters"


def write_feed_tables(frames: dict[str, DataFrame], path: str,
                      mode: str = "errorifexists") -> None:
    """Store typed feed tables under ``path``, one folder per table, by op month.

    Exact repeats (re-delivered files) are dropped before writing.  Files
    arrive by day, so each task writes the few months that it read and no
    record is moved for it.
    """
    for name, df in frames.items():
        conf = df.sparkSession.conf
        before = conf.get(OPEN_FILES)
        conf.set(OPEN_FILES, str(OPEN_MONTHS))
        try:
            (without_copies(df, repeated_marks(df))
             .withColumn("op_month", F.date_format("op_date", "yyyy-MM"))
             .write.mode(mode).partitionBy("op_month").parquet(f"{path}/{name}"))
        finally:
            conf.set(OPEN_FILES, before)


def ingest_report(feed: dict[str, DataFrame]) -> DataFrame:
    """Per record kind and operation day: distinct records, copies and late ones.

    A re-delivered file repeats its rows exactly; such repeats count once.  A
    record is late when its file is named for a later day than its op_date.
    """
    parts = []
    for kind in RECORD_KINDS:
        df = feed[KIND_TABLE[kind]]
        distinct = with_copies_counted(df, repeated_marks(df))
        parts.append(distinct.groupBy("op_date").agg(
            F.count("*").alias("n_records"),
            F.sum(F.col("_rows") - 1).cast("bigint").alias("n_copies"),
            F.count_if(file_day(F.col("source_file")) > F.col("op_date")).alias("n_late"))
            .select(F.lit(kind).alias("record_kind"), "op_date", "n_records", "n_copies",
                    "n_late"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_key(kind: str) -> Column:
    """A record's key as text: document, account code or card code."""
    if kind == "holder":
        return F.trim("document_value")
    if kind in ("master", "additional"):
        return F.col("account_code").cast("string")
    return F.trim("card_code")


def late_feed_records(feed: dict[str, DataFrame]) -> DataFrame:
    """Distinct feed records that arrived in a file of a later day than their op_date."""
    parts = []
    for kind in RECORD_KINDS:
        df = feed[KIND_TABLE[kind]].dropDuplicates(["seq"])
        lag = F.datediff(file_day(F.col("source_file")), F.col("op_date"))
        parts.append(df.filter(lag > 0).select(
            F.lit(kind).alias("record_kind"), "op_date", "seq", "source_file",
            record_key(kind).alias("record_key"), lag.cast("int").alias("days_late")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, tables as views under their names) stating what
# ``ingest_report`` and ``late_feed_records`` return, used to test them.
INGEST_OPERATIONS_FEED_SQL = """
WITH distinct_rows AS (
    SELECT 'holder' AS record_kind, op_date, source_file, count(*) AS n_rows
    FROM holder_events
    GROUP BY document_value, document_type, name, username, op_date, seq, source_file
    UNION ALL
    SELECT 'master', op_date, source_file, count(*)
    FROM master_events
    GROUP BY account_code, account_type, credit_limit, holder_document, op_date, seq, source_file
    UNION ALL
    SELECT 'additional', op_date, source_file, count(*)
    FROM additional_events
    GROUP BY account_code, master_code, holder_document, op_date, seq, source_file
    UNION ALL
    SELECT 'card', op_date, source_file, count(*)
    FROM card_events
    GROUP BY card_code, account_code, expiry, op_date, seq, source_file
    UNION ALL
    SELECT 'movement', op_date, source_file, count(*)
    FROM movement_events
    GROUP BY movement_type, card_code, movement_date, amount, description, reference,
             new_card_code, op_date, seq, source_file
)
SELECT record_kind, op_date,
       CAST(count(*) AS BIGINT) AS n_records,
       CAST(sum(n_rows - 1) AS BIGINT) AS n_copies,
       CAST(count(*) FILTER (WHERE try_cast(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
                                    '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) > op_date) AS BIGINT) AS n_late
FROM distinct_rows
GROUP BY record_kind, op_date
"""

LATE_FEED_RECORDS_SQL = """
WITH records AS (
    SELECT DISTINCT 'holder' AS record_kind, op_date, seq, source_file,
           trim(document_value) AS record_key FROM holder_events
    UNION ALL
    SELECT DISTINCT 'master', op_date, seq, source_file, CAST(account_code AS VARCHAR)
    FROM master_events
    UNION ALL
    SELECT DISTINCT 'additional', op_date, seq, source_file, CAST(account_code AS VARCHAR)
    FROM additional_events
    UNION ALL
    SELECT DISTINCT 'card', op_date, seq, source_file, trim(card_code) FROM card_events
    UNION ALL
    SELECT DISTINCT 'movement', op_date, seq, source_file, trim(card_code) FROM movement_events
), dated AS (
    SELECT *, try_cast(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
                                      '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_day
    FROM records
)
SELECT record_kind, op_date, seq, source_file, record_key,
       CAST(date_diff('day', op_date, file_day) AS INTEGER) AS days_late
FROM dated
WHERE file_day > op_date
"""
