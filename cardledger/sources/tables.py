"""Reading the issuer's tables with declared schemas.

The feed arrives as files per operation day; a file may be delivered twice, so
its records repeat exactly.  Every feed record carries its ``seq`` (its position
in the feed), which is the record's identity: copies share it.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.schemas import TABLE_SCHEMAS


#: Record numbers that repeat are marked in so many words of 64 bits, whatever the feed's size.
MARK_WORDS = 1 << 17


@dataclass(frozen=True)
class Tables:
    """The input tables of one ledger run.  Feed tables may hold copies."""

    holder_events: DataFrame
    master_events: DataFrame
    additional_events: DataFrame
    card_events: DataFrame
    movement_events: DataFrame
    catalog_entries: DataFrame
    movement_kinds: DataFrame
    rule_values: DataFrame
    report_requests: DataFrame | None = None

    FEED = ("holder_events", "master_events", "additional_events", "card_events",
            "movement_events")

    def feed(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.FEED}

    def distinct_feed(self) -> "Tables":
        """The same tables with re-delivered copies dropped (one row per seq).

        Rows equal in ``seq`` are exact copies, so a plain ``distinct`` keeps
        one row per ``seq``; it plans as a hash aggregate with a map-side
        combine instead of a sort over the whole feed.  Movements are too many
        for that and keep their copies here: see ``without_copies``.
        """
        return replace(self, **{name: df.distinct() for name, df in self.feed().items()
                                if name != "movement_events"})

    def with_feed(self, **frames: DataFrame) -> "Tables":
        return replace(self, **frames)

    def filter_feed(self, condition) -> "Tables":
        """Apply one condition (a Column over feed columns) to all feed tables."""
        return replace(self, **{name: df.filter(condition)
                                for name, df in self.feed().items()})


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table stored as ``<path>/<name>.parquet`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{path}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_tables(spark: SparkSession, path: str, with_requests: bool = True) -> Tables:
    """Read every input table of a ledger from folder ``path``."""
    names = [f.name for f in fields(Tables) if f.name != "report_requests"]
    frames = {name: read_table(spark, path, name) for name in names}
    if with_requests:
        frames["report_requests"] = read_table(spark, path, "report_requests")
    return Tables(**frames)


def _mark_place(column: str = "seq") -> tuple[Column, Column]:
    """The word and the bit that mark a value, by default a record's ``seq``."""
    place = F.xxhash64(column)
    bit = F.shiftrightunsigned(place, 58).cast("int")
    return (place.bitwiseAND(F.lit(MARK_WORDS - 1)).alias("_word"),
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))


def repeated_marks(df: DataFrame, column: str = "seq") -> DataFrame:
    """Marks of every value of ``column`` that occurs more than once: ``_word, _marks``.

    Only these values are shuffled.
    """
    word, bit = _mark_place(column)
    repeated = df.groupBy(column).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    return repeated.groupBy(word).agg(F.bit_or(bit).alias("_marks"))


def _by_mark(df: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``seq`` has no mark, and the others."""
    word, bit = _mark_place()
    marked = df.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    repeats = F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))
    return marked.filter(~repeats).select(df.columns), marked.filter(repeats).select(df.columns)


def without_copies(df: DataFrame, marks: DataFrame) -> DataFrame:
    """``df.distinct()`` for a large feed table, given its ``repeated_marks``.

    Equal rows share their ``seq``, so a row without a mark is the only one of
    its kind and stays where it is.  Only marked rows are shuffled and compared.
    """
    single, repeated = _by_mark(df, marks)
    return single.unionByName(repeated.distinct())


def with_copies_counted(df: DataFrame, marks: DataFrame) -> DataFrame:
    """``without_copies`` with the number of equal rows, ``_rows``."""
    single, repeated = _by_mark(df, marks)
    return single.withColumn("_rows", F.lit(1).cast("bigint")).unionByName(
        repeated.groupBy(*df.columns).agg(F.count("*").alias("_rows")))


def _among_marks(df: DataFrame, column: str, marks: DataFrame) -> DataFrame:
    word, bit = _mark_place(column)
    marked = df.withColumn("_word", word).join(F.broadcast(marks), "_word")
    return marked.filter(F.col("_marks").bitwiseAND(bit) != 0).select(df.columns)


def mostly_among(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``df`` without nearly all rows whose ``column`` is not in that of ``wanted``.

    No wanted row is lost, and none is shuffled, so a join with ``wanted``
    that follows moves little more than it returns.
    """
    word, bit = _mark_place(column)
    return _among_marks(df, column, wanted.groupBy(word).agg(F.bit_or(bit).alias("_marks")))


def mostly_repeated(df: DataFrame, columns: list[str], every: DataFrame) -> DataFrame:
    """``df`` without nearly all rows whose ``columns`` occur only once in ``every``.

    No row that repeats is lost.  Only one number per row is shuffled.
    """
    alike = F.xxhash64(*columns).alias("_alike")
    marks = repeated_marks(every.select(alike), "_alike")
    return _among_marks(df.select("*", alike), "_alike", marks).select(df.columns)


def last_feed_day(tables: Tables) -> DataFrame:
    """One-row frame ``as_of``: the last operation day of the whole feed."""
    days = None
    for df in tables.feed().values():
        part = df.select(F.max("op_date").alias("as_of"))
        days = part if days is None else days.unionByName(part)
    return days.agg(F.max("as_of").alias("as_of"))
