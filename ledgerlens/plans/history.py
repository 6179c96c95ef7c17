"""Reports over every delivered version: what was known when, and what a delivery changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import classify_trend, growth_percent
from ledgerlens.operators.extract import extract_agg_trans
from ledgerlens.plans.reports import transaction_dynamics
from ledgerlens.sources import sinks
from ledgerlens.sources.landed import current_versions

REPORT = "transaction_dynamics"

# Days from 1970 on that spans can cover, as a power of two (to the year 2328).
DAY_BITS = 17

_KEYS = ["state", "transaction_type", "year", "quarter"]
_VALUES = ["total_transactions", "total_amount", "growth_percentage", "trend_status"]


def valid_at(moment: Column) -> Column:
    """True for versions that were current at ``moment``."""
    return (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))


def known_on(history: DataFrame, dates: DataFrame) -> DataFrame:
    """The versions in ``history`` that were current on each of ``dates`` (column ``as_of``, from 1970 on).

    Days are put into blocks of 1, 2, 4 and so on. A version's span is made up of at most two blocks of each
    size, and a date lies in one block of each size, so the two meet in exactly one block, by equality. A
    version is then copied a few times, however long it was current. A repeated date counts once.
    """
    day = lambda moment: F.greatest(F.unix_date(F.to_date(moment)), F.lit(0))
    spans = history.withColumns({"_from": day(F.col("valid_from")), "_to": F.when(F.col("valid_to").isNull(), 1 << DAY_BITS).otherwise(day(F.col("valid_to")) + 1)})
    blocks = spans.withColumn("_size", F.explode(F.sequence(F.lit(0), F.lit(DAY_BITS)))).withColumns({
        "_from": F.expr("(_from + shiftleft(1, _size) - 1) DIV shiftleft(1, _size)"), "_to": F.expr("_to DIV shiftleft(1, _size)"),
    })
    ends = F.filter(F.array(F.when(F.col("_from") % 2 == 1, F.col("_from")), F.when(F.col("_to") % 2 == 1, F.col("_to") - 1)), lambda b: b.isNotNull())
    blocks = blocks.where("_from < _to").withColumn("_block", F.explode(ends)).drop("_from", "_to")
    wanted = dates.select("as_of").distinct().withColumn("_size", F.explode(F.sequence(F.lit(0), F.lit(DAY_BITS))))
    wanted = wanted.withColumn("_block", F.expr("unix_date(to_date(as_of)) DIV shiftleft(1, _size)").cast("long"))
    return blocks.join(wanted, ["_size", "_block"]).where(valid_at(F.col("as_of"))).select("as_of", *history.columns)


def quarter_starts(history: DataFrame) -> DataFrame:
    """The first moment of every quarter between the first and the last delivery in ``history``."""
    ends = history.agg(F.min("valid_from").alias("low"), F.max("valid_from").alias("high")).where("low IS NOT NULL")
    quarters = F.sequence(F.date_trunc("quarter", "low"), F.col("high"), F.expr("INTERVAL 3 MONTHS"))
    return ends.select("low", F.explode(quarters).alias("as_of")).where("as_of >= low").select("as_of")


def state_totals_on(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Each state's totals over all quarters as they were known on each of ``dates``, and the newest quarter known."""
    files = history.groupBy("state", "year", "quarter", "valid_from", "valid_to").agg(
        F.sum("transaction_count").alias("count"), F.sum("transaction_amount").alias("amount")
    )
    newest = F.max(F.struct("year", "quarter"))
    return known_on(files, dates).groupBy("as_of", "state").agg(
        F.sum("count").alias("total_transactions"), F.sum("amount").alias("total_amount"), newest["year"].alias("last_year"), newest["quarter"].alias("last_quarter")
    )


def first_published_growth(history: DataFrame) -> DataFrame:
    """Growth and trend label of every quarter when its figures first landed, next to today's.

    ``history`` is a table of versions as :func:`~ledgerlens.plans.reports.delivery_history`
    gives it. The first growth compares with the latest earlier quarter known at
    that time, in the version that was current then. A state has few quarters, so each of its
    versions meets few publications, and only the latest earlier quarter of each is kept.
    """
    published = history.groupBy("state", "year", "quarter").agg(F.min("valid_from").alias("published_at"))
    versions = history.groupBy(*_KEYS, "valid_from", "valid_to").agg(F.sum("transaction_amount").alias("amount"))
    known = published.withColumnsRenamed({"year": "at_year", "quarter": "at_quarter"}).join(versions, "state").where(valid_at(F.col("published_at")))
    period, at = F.struct("year", "quarter"), F.struct(F.col("at_year").alias("year"), F.col("at_quarter").alias("quarter"))
    known = known.where(period <= at).groupBy("state", "transaction_type", "at_year", "at_quarter").agg(
        F.count_if(period == at).alias("own"),
        F.max(F.when(period == at, F.col("amount"))).alias("amount"),
        F.max_by(F.when(period < at, F.col("amount")), F.when(period < at, period)).alias("previous"),
    )
    growth = growth_percent(F.col("amount"), F.col("previous"))
    first = known.where("own > 0").select(
        "state", "transaction_type", F.col("at_year").alias("year"), F.col("at_quarter").alias("quarter"), F.lit(True).alias("is_first"), growth.alias("growth")
    )
    current = transaction_dynamics(history.where("valid_to IS NULL"), ordered=False)
    both = first.unionByName(current.select(*_KEYS, F.lit(False).alias("is_first"), F.col("growth_percentage").alias("growth")))
    value = lambda first, column: F.max(F.when(F.col("is_first") == first, column))
    trend = classify_trend(F.col("growth"))
    together = both.groupBy(*_KEYS).agg(
        value(True, F.col("growth")).alias("first_growth"), value(True, trend).alias("first_trend"),
        value(False, F.col("growth")).alias("current_growth"), value(False, trend).alias("current_trend"),
    )
    return together.join(published, ["state", "year", "quarter"]).select(
        *_KEYS, "published_at", "first_growth", "first_trend", "current_growth", "current_trend"
    )


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report rows that were added, changed or removed; figures within a billionth of each other are equal."""
    sides = old.select(*_KEYS, F.lit("old").alias("side"), *_VALUES).unionByName(new.select(*_KEYS, F.lit("new").alias("side"), *_VALUES))
    row = lambda side: F.max(F.when(F.col("side") == side, F.struct(*_VALUES))).alias(side)
    both = sides.groupBy(*_KEYS).agg(row("old"), row("new"))

    def differs(name: str) -> Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if name not in ("total_amount", "growth_percentage"):
            return ~a.eqNullSafe(b)
        near = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
        return ~F.coalesce(near, a.isNull() & b.isNull())

    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(differs(_VALUES[0]) | differs(_VALUES[1]) | differs(_VALUES[2]) | differs(_VALUES[3]), "changed")
    )
    return both.select(change.alias("change"), *_KEYS, "new.*").where("change IS NOT NULL")


def applied_versions(files: DataFrame) -> DataFrame:
    """The newest delivery of every path, without its content: which versions a report over ``files`` rests on."""
    return files.groupBy("path", "state").agg(F.max("modified_at").alias("modified_at"))


def store_report(spark: SparkSession, folder: str, report: DataFrame, files: DataFrame) -> None:
    """Store ``report`` under ``folder`` as the one that the versions in ``files`` give."""
    sinks.publish(spark, folder, {REPORT: report, "applied": applied_versions(files)})


def refresh_report(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Bring the stored transaction report up to date with ``files`` and return the rows that changed.

    ``files`` are all state transaction deliveries. Their paths and times tell
    which states have new versions, whatever order these landed in. Only those states'
    documents are parsed and their series computed again; the other rows are taken over.
    The report and the versions it rests on are replaced together, so a refresh that fails
    can simply run again. Without a stored report every row is new.
    """
    seen = applied_versions(files)
    if sinks.last_version(spark, folder):
        stored = sinks.published(spark, folder)
        report, applied = stored[REPORT], stored["applied"]
    else:
        report, applied = transaction_dynamics(extract_agg_trans(current_versions(files)), ordered=False).limit(0), seen.limit(0)
    versions = seen.select("*", F.lit(1).alias("now")).unionByName(applied.select("*", F.lit(0).alias("now")))
    versions = versions.groupBy("path", "state").agg(*(F.max(F.when(F.col("now") == i, F.col("modified_at"))).alias(c) for i, c in enumerate(("was", "is"))))
    stale = versions.where(~F.col("was").eqNullSafe(F.col("is"))).select("state").distinct().checkpoint()
    fresh = extract_agg_trans(current_versions(files.join(stale, "state", "left_semi")))
    fresh = transaction_dynamics(fresh, ordered=False).checkpoint()
    changes = changed_rows(report.join(stale, "state", "left_semi"), fresh).checkpoint()
    sinks.publish(spark, folder, {REPORT: report.join(stale, "state", "left_anti").unionByName(fresh), "applied": seen})
    return changes
