"""Reports over the stored quarterly tables.

Each report is a function from stored tables (as produced by
:mod:`ledgerlens.operators.extract`) to a lazy DataFrame. Aggregations run
before windows and joins, so every window partition and join side holds one
row per key and quarter rather than raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.documents import checked
from ledgerlens.functions.labels import format_count, format_crore, title_case
from ledgerlens.functions.metrics import classify_trend, growth_percent, percent_of, period_index, round_rate
from ledgerlens.operators.forecast import level_shifts, seasonal_forecast
from ledgerlens.operators.relational import (
    filter_category,
    filter_known,
    filter_period,
    project_tagged,
    rank_rows,
    sort_desc,
    sum_by,
    top_k,
    top_k_per_group,
    union_levels,
    unpivot_metrics,
)
from ledgerlens.operators.stats import approx_quantiles, box_stats, kmeans_segments, linear_trend
from ledgerlens.operators.series import (
    hierarchy_totals,
    previous_period,
    previous_row,
    series_totals,
    stack_series,
)

_PERIOD = ["year", "quarter"]
_STATE_PERIOD = ["state", "year", "quarter"]
_TRANSACTION_SUMS = {"total_transactions": "transaction_count", "total_amount": "transaction_amount"}


def _with_growth(df: DataFrame, keys: list[str], value: str, out: str = "growth_percentage") -> DataFrame:
    return previous_period(df, keys, value, "_prev").withColumn(out, growth_percent(F.col(value), F.col("_prev"))).drop(
        "_prev"
    )


def transaction_dynamics(agg_trans: DataFrame, ordered: bool = True) -> DataFrame:
    """Totals, quarter-on-quarter amount growth and a trend label per state, category and quarter."""
    totals = sum_by(agg_trans, ["state", "year", "quarter", "transaction_type"], _TRANSACTION_SUMS)
    grown = _with_growth(totals, ["state", "transaction_type"], "total_amount")
    out = grown.select(
        "state",
        "transaction_type",
        "year",
        "quarter",
        "total_transactions",
        "total_amount",
        "growth_percentage",
        classify_trend(F.col("growth_percentage")).alias("trend_status"),
    )
    return sort_desc(out, ["year", "quarter", "growth_percentage"]) if ordered else out


def category_growth(agg_trans: DataFrame) -> DataFrame:
    """Country-wide totals and amount growth per payment category and quarter."""
    totals = sum_by(agg_trans, ["transaction_type", "year", "quarter"], _TRANSACTION_SUMS)
    return _with_growth(totals, ["transaction_type"], "total_amount").select(
        "transaction_type", "year", "quarter", "total_transactions", "total_amount", "growth_percentage"
    )


def device_engagement(agg_users: DataFrame, per_state: bool = False, ordered: bool = True) -> DataFrame:
    """App opens per hundred registered users by state, known brand and quarter, with opens growth.

    By default the previous value is the preceding row of the same brand in
    (year, quarter, state) order, usually another state in the same quarter.
    ``per_state=True`` compares with the same state and brand's previous quarter.
    """
    known = filter_known(agg_users, "brand")
    totals = sum_by(
        known,
        ["state", "brand", "year", "quarter"],
        {"total_registered_users": "registered_users", "total_app_opens": "app_opens"},
    ).withColumn("engagement_rate", percent_of(F.col("total_app_opens"), F.col("total_registered_users")))
    if per_state:
        with_prev = previous_period(totals, ["brand", "state"], "total_app_opens", "prev_app_opens")
    else:
        with_prev = previous_row(totals, ["brand"], "total_app_opens", ["state"], "prev_app_opens")
    out = with_prev.select(
        "state",
        "brand",
        "year",
        "quarter",
        "total_registered_users",
        "total_app_opens",
        "engagement_rate",
        "prev_app_opens",
        growth_percent(F.col("total_app_opens"), F.col("prev_app_opens")).alias("growth_percentage"),
    )
    return out if per_state or not ordered else sort_desc(out, ["year", "quarter", "engagement_rate"])


def insurance_penetration(
    map_insur: DataFrame, agg_trans: DataFrame, fanout: bool = True, ordered: bool = True
) -> DataFrame:
    """Policies, value, value growth and policies per hundred state transactions per district and quarter.

    Computed from two pre-aggregates instead of a many-to-many join. With
    ``fanout=True`` the rate keeps the inflation a row-level join of the two
    tables produces: ``100 * I * n / (T * m)`` for ``m`` insurance rows
    summing to ``I`` and ``n`` transaction rows summing to ``T``.
    ``fanout=False`` gives the plain ``100 * I / T``.
    """
    insurance = map_insur.groupBy("state", "year", "quarter", "insurance_type").agg(
        F.sum("insurance_count").alias("total_policies"),
        F.sum("insurance_amount").alias("total_value"),
        F.count(F.lit(1)).alias("_m"),
    )
    insurance = _with_growth(insurance, ["state", "insurance_type"], "total_value")
    transactions = agg_trans.groupBy(*_STATE_PERIOD).agg(
        F.sum("transaction_count").alias("_t"), F.count(F.lit(1)).alias("_n")
    )
    joined = insurance.where(F.col("insurance_type").isNotNull()).join(transactions, _STATE_PERIOD, "inner")
    policies = F.col("total_policies").cast("double")
    if fanout:
        rate = F.try_divide(policies * F.col("_n") * F.lit(100.0), F.col("_t").cast("double") * F.col("_m"))
    else:
        rate = F.try_divide(policies * F.lit(100.0), F.col("_t").cast("double"))
    out = joined.select(
        "state",
        "year",
        "quarter",
        "insurance_type",
        "total_policies",
        "total_value",
        "growth_percentage",
        rate.alias("penetration_rate"),
    )
    return sort_desc(out, ["growth_percentage", "penetration_rate"]) if ordered else out


def top_insurance_growth(penetration: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` district-quarter rows with the highest value growth; a state may repeat."""
    best = top_k(penetration, "growth_percentage", ["state", "year", "quarter", "insurance_type"], k)
    return sort_desc(best, ["growth_percentage"])


def market_expansion(agg_trans: DataFrame, ordered: bool = True) -> DataFrame:
    """All-time totals and mean quarterly amount growth (rounded to 2 places) per state."""
    quarterly = sum_by(agg_trans, _STATE_PERIOD, _TRANSACTION_SUMS)
    quarterly = _with_growth(quarterly, ["state"], "total_amount", "_growth")
    out = quarterly.groupBy("state").agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_amount").alias("total_transaction_amount"),
        round_rate(F.avg("_growth")).alias("avg_growth_rate"),
    )
    return sort_desc(out, ["avg_growth_rate", "total_transaction_amount"]) if ordered else out


def market_metrics_long(expansion: DataFrame) -> DataFrame:
    """Market-expansion totals as one ``(state, metric, value)`` row per measure."""
    return unpivot_metrics(expansion, ["state"], ["total_transaction_amount", "total_transactions"])


def state_district_totals(agg_trans: DataFrame, top_trans: DataFrame, level: str | None = None) -> DataFrame:
    """All-time state totals stacked on totals per top-listed location.

    Without ``level`` every list level is mixed under 'District', as the
    source does; ``level='districts'`` keeps only that list.
    """
    states = sum_by(agg_trans, ["state"], _TRANSACTION_SUMS)
    listed = top_trans if level is None else top_trans.where(F.col("category") == F.lit(level))
    locations = sum_by(listed, ["location"], _TRANSACTION_SUMS)
    sums = {"total_transactions": "total_transactions", "total_amount": "total_amount"}
    out = union_levels(
        [
            project_tagged(states, "State", {"name": "state", **sums}),
            project_tagged(locations, "District", {"name": "location", **sums}),
        ]
    )
    return sort_desc(out, ["total_amount"])


def category_transaction_bars(stacked: DataFrame) -> DataFrame:
    """Transaction counts per list category of the stacked state and location totals."""
    return stacked.groupBy("category").agg(
        F.sum("total_transactions").alias("total_transactions"), F.count(F.lit(1)).alias("rows")
    )


def state_totals(agg_trans: DataFrame, year: int, quarter: int, transaction_type: str) -> DataFrame:
    """Count and amount per lower-cased state for one quarter and one category (case ignored)."""
    rows = filter_category(filter_period(agg_trans, year, quarter), "transaction_type", transaction_type)
    return rows.groupBy(F.lower("state").alias("state")).agg(
        F.sum("transaction_count").alias("total_transactions"), F.sum("transaction_amount").alias("total_amount")
    )


def category_totals(agg_trans: DataFrame, year: int, quarter: int) -> DataFrame:
    """Transaction count per category for one quarter, with display labels."""
    totals = filter_period(agg_trans, year, quarter).groupBy("transaction_type").agg(
        F.sum("transaction_count").alias("total_count")
    )
    return totals.select(
        "transaction_type",
        "total_count",
        title_case(F.col("transaction_type")).alias("type_label"),
        format_count(F.col("total_count")).alias("count_label"),
    )


def leaderboard(df: DataFrame, name: str, amount: str, k: int = 10) -> DataFrame:
    """Top ``k`` names by summed amount, numbered from 1, with an amount label in crores.

    Ties on the amount are broken by name ascending with NULL first.
    """
    totals = df.groupBy(F.col(name).alias("name")).agg(F.sum(amount).alias("total_amount"))
    ranked = rank_rows(totals, "total_amount", ["name"], k)
    return ranked.select("rank", "name", "total_amount", format_crore(F.col("total_amount")).alias("amount_label"))


def top_states(agg_trans: DataFrame, year: int, quarter: int, k: int = 10) -> DataFrame:
    """States ranked by transaction amount in one quarter, over all categories."""
    return leaderboard(filter_period(agg_trans, year, quarter), "state", "transaction_amount", k)


def top_districts(map_trans: DataFrame, year: int, quarter: int, k: int = 10) -> DataFrame:
    """District names ranked by amount in one quarter; equal names of different states merge."""
    return leaderboard(filter_period(map_trans, year, quarter), "transaction_type", "transaction_amount", k)


def top_postal_codes(top_trans: DataFrame, year: int, quarter: int, k: int = 10, level: str | None = None) -> DataFrame:
    """Top-listed locations ranked by amount in one quarter; all list levels unless ``level`` is given."""
    rows = filter_period(top_trans, year, quarter)
    if level is not None:
        rows = rows.where(F.col("category") == F.lit(level))
    return leaderboard(rows, "location", "transaction_amount", k)


def top_insurance_locations(top_insur: DataFrame, year: int, quarter: int, k: int = 10) -> DataFrame:
    """Top-listed locations ranked by insurance amount in one quarter, all levels mixed."""
    return leaderboard(filter_period(top_insur, year, quarter), "location", "insurance_amount", k)


def district_leaderboard_per_state(map_trans: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` districts by amount within each state and quarter, keeping the state."""
    totals = map_trans.groupBy("state", "year", "quarter", F.col("transaction_type").alias("district")).agg(
        F.sum("transaction_amount").alias("total_amount"), F.sum("transaction_count").alias("total_transactions")
    )
    ranked = top_k_per_group(totals, _STATE_PERIOD, "total_amount", ["district"], k)
    return ranked.select("state", "year", "quarter", "rank", "district", "total_amount", "total_transactions")


def district_transaction_growth(map_trans: DataFrame) -> DataFrame:
    """Quarter-on-quarter amount growth and trend label per state and district."""
    totals = sum_by(
        map_trans.withColumnRenamed("transaction_type", "district"),
        ["state", "district", "year", "quarter"],
        _TRANSACTION_SUMS,
    )
    grown = _with_growth(totals, ["state", "district"], "total_amount")
    return grown.withColumn("trend_status", classify_trend(F.col("growth_percentage"))).select(
        "state",
        "district",
        "year",
        "quarter",
        "total_transactions",
        "total_amount",
        "growth_percentage",
        "trend_status",
    )


def category_share_by_state(agg_trans: DataFrame) -> DataFrame:
    """Each category's share of its state's quarterly amount."""
    per_type = agg_trans.groupBy("state", "year", "quarter", "transaction_type").agg(
        F.sum("transaction_amount").alias("amount")
    )
    state_amount = F.sum("amount").over(Window.partitionBy(*_STATE_PERIOD))
    return per_type.withColumn("state_amount", state_amount).withColumn(
        "share_percentage", percent_of(F.col("amount"), F.col("state_amount"))
    )


def district_share_of_state(map_trans: DataFrame, agg_trans: DataFrame) -> DataFrame:
    """Each district's share of its state's quarterly amount; districts without state data are kept."""
    districts = map_trans.groupBy("state", "year", "quarter", F.col("transaction_type").alias("district")).agg(
        F.sum("transaction_amount").alias("district_amount")
    )
    states = agg_trans.groupBy(*_STATE_PERIOD).agg(F.sum("transaction_amount").alias("state_amount"))
    joined = districts.join(states, _STATE_PERIOD, "left")
    return joined.select(
        "state",
        "year",
        "quarter",
        "district",
        "district_amount",
        "state_amount",
        percent_of(F.col("district_amount"), F.col("state_amount")).alias("share_percentage"),
    )


def _leader(entity: str, value: str, entity_nulls_last: bool = False):
    """``min_by`` ordering that picks the greatest value, then the smallest entity."""
    e = F.col(entity)
    v = F.col(value)
    entity_null = e.isNull().cast("int") if entity_nulls_last else e.isNotNull().cast("int")
    return F.min_by(F.struct(e.alias("entity"), v.alias("value")), F.struct(v.isNull().cast("int"), -v, entity_null, e))


def brand_leaders_by_state(agg_users: DataFrame) -> DataFrame:
    """The leading known device brand by registered users per state and quarter, with its share."""
    per_brand = filter_known(agg_users, "brand").groupBy("state", "year", "quarter", "brand").agg(
        F.sum("registered_users").alias("users")
    )
    best = per_brand.groupBy(*_STATE_PERIOD).agg(
        _leader("brand", "users").alias("_top"),
        F.sum("users").alias("_all"),
        F.count("brand").alias("brands"),
    )
    return best.select(
        "state",
        "year",
        "quarter",
        F.col("_top.entity").alias("leader"),
        F.col("_top.value").alias("leader_users"),
        percent_of(F.col("_top.value"), F.col("_all")).alias("leader_share"),
        "brands",
    )


def top_user_locations(top_users_keyed: DataFrame) -> DataFrame:
    """The location with the most registered users per state, list level and quarter."""
    best = top_users_keyed.groupBy("state", "category", "year", "quarter").agg(
        _leader("location", "registered_users", entity_nulls_last=True).alias("_top"),
        F.count(F.lit(1)).alias("entries"),
    )
    return best.select(
        "state",
        "category",
        "year",
        "quarter",
        F.col("_top.entity").alias("leader"),
        F.col("_top.value").alias("leader_users"),
        "entries",
    )


def user_growth_by_state(agg_users: DataFrame) -> DataFrame:
    """Registered users, app opens, opens per user and user growth per state and quarter."""
    per_file = agg_users.groupBy(*_STATE_PERIOD).agg(
        F.max("total_registered_users").alias("registered_users"), F.max("total_app_opens").alias("app_opens")
    )
    with_prev = previous_period(per_file, ["state"], "registered_users", "_prev")
    return with_prev.select(
        "state",
        "year",
        "quarter",
        "registered_users",
        "app_opens",
        F.try_divide(F.col("app_opens").cast("double"), F.col("registered_users").cast("double")).alias(
            "opens_per_user"
        ),
        growth_percent(F.col("registered_users"), F.col("_prev")).alias("user_growth_percentage"),
    )


def user_source_consistency(map_users: DataFrame, user_growth: DataFrame) -> DataFrame:
    """Registered users summed from district documents against the state documents, per quarter."""
    districts = map_users.groupBy(*_STATE_PERIOD).agg(F.sum("registered_users").alias("district_users"))
    states = user_growth.select(*_STATE_PERIOD, F.col("registered_users").alias("state_users"))
    joined = districts.join(states, _STATE_PERIOD, "full")
    return joined.select(
        *_STATE_PERIOD,
        "district_users",
        "state_users",
        (F.col("district_users") - F.col("state_users")).alias("difference"),
    )


def state_quarter_scorecard(agg_trans: DataFrame, agg_insur: DataFrame, agg_users: DataFrame) -> DataFrame:
    """One row per state and quarter with transaction, insurance and user totals side by side."""
    trans = agg_trans.groupBy(*_STATE_PERIOD).agg(
        F.sum("transaction_count").alias("transactions"), F.sum("transaction_amount").alias("transaction_amount")
    )
    insur = agg_insur.groupBy(*_STATE_PERIOD).agg(
        F.sum("transaction_count").alias("policies"), F.sum("transaction_amount").alias("policy_amount")
    )
    users = agg_users.groupBy(*_STATE_PERIOD).agg(
        F.max("total_registered_users").alias("registered_users"), F.max("total_app_opens").alias("app_opens")
    )
    joined = trans.join(insur, _STATE_PERIOD, "full").join(users, _STATE_PERIOD, "full")
    return joined.select(
        *_STATE_PERIOD,
        "transactions",
        "transaction_amount",
        "policies",
        "policy_amount",
        "registered_users",
        "app_opens",
    )


def national_list_consistency(top_trans: DataFrame, agg_trans: DataFrame) -> DataFrame:
    """National top-list state entries against the state documents' own totals for the quarter."""
    listed = top_trans.where(F.col("category") == F.lit("states")).select(
        "location", "year", "quarter", F.col("transaction_amount").alias("listed_amount")
    )
    states = agg_trans.groupBy(F.col("state").alias("location"), "year", "quarter").agg(
        F.sum("transaction_amount").alias("state_amount")
    )
    joined = listed.join(states, ["location", "year", "quarter"], "left")
    return joined.select(
        "location",
        "year",
        "quarter",
        "listed_amount",
        "state_amount",
        (F.col("listed_amount") - F.col("state_amount")).alias("difference"),
    )


def type_trend_bars(dynamics: DataFrame) -> DataFrame:
    """Bar extents of amount per category and trend label (positive and negative stacks)."""
    return series_totals(dynamics, ["transaction_type", "trend_status"], "total_amount")


def brand_growth_bars(engagement: DataFrame) -> DataFrame:
    """App-open growth per brand and state summed over quarters, gains and losses stacked apart."""
    growth = F.col("growth_percentage")
    sums = engagement.groupBy("brand", "state").agg(
        F.sum(F.when(growth > 0, growth).otherwise(0.0)).alias("positive_total"),
        F.sum(F.when(growth < 0, growth).otherwise(0.0)).alias("negative_total"),
    )
    return sums.withColumn("net_total", F.col("positive_total") + F.col("negative_total"))


def insurance_state_bars(penetration: DataFrame) -> DataFrame:
    """Value and penetration summed over quarters per state and district, as the bar charts add them."""
    return penetration.groupBy("state", "insurance_type").agg(
        F.sum("total_value").alias("value_total"),
        F.sum("penetration_rate").alias("penetration_total"),
        F.count(F.lit(1)).alias("quarters"),
    )


def brand_hierarchy_totals(engagement: DataFrame) -> DataFrame:
    """Brand and brand-by-state totals of app opens and of engagement rates (rates are added)."""
    rolled = hierarchy_totals(
        engagement,
        ["brand", "state"],
        {"app_opens_total": F.sum("total_app_opens"), "engagement_total": F.sum("engagement_rate")},
        ["brand", "state"],
    )
    return rolled.select("level", "brand", "state", "app_opens_total", "engagement_total")


def brand_stacked_engagement(engagement: DataFrame) -> DataFrame:
    """Stacked-area heights of engagement per quarter number, stacking brand-year series."""
    sums = engagement.groupBy("quarter", "brand", "year").agg(
        F.coalesce(F.sum("engagement_rate"), F.lit(0.0)).alias("engagement_sum")
    )
    return stack_series(sums, "quarter", ["brand", "year"], "engagement_sum").select(
        "quarter", "brand", "year", "engagement_sum", "stacked_top"
    )


def trend_box_stats(dynamics: DataFrame) -> DataFrame:
    """Box-plot statistics of quarterly growth per trend label (exact quartiles)."""
    return box_stats(dynamics.where(F.col("growth_percentage").isNotNull()), "trend_status", "growth_percentage")


def approx_growth_quantiles(dynamics: DataFrame) -> DataFrame:
    """Approximate quartiles of quarterly growth per trend label from a mergeable sketch."""
    return approx_quantiles(
        dynamics.where(F.col("growth_percentage").isNotNull()),
        "trend_status",
        "growth_percentage",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
    )


def amount_trend_forecast(dynamics: DataFrame) -> DataFrame:
    """Least-squares trend of each state and category's quarterly amounts, forecast one quarter ahead."""
    series = dynamics.where(F.col("total_amount").isNotNull()).withColumn(
        "t", period_index(F.col("year"), F.col("quarter"))
    )
    fit = linear_trend(series, ["state", "transaction_type"], "t", "total_amount")
    return fit.select(
        "state",
        "transaction_type",
        "points",
        "slope",
        F.floor(F.col("_next") / 4).cast("int").alias("next_year"),
        (F.col("_next") % 4 + 1).cast("int").alias("next_quarter"),
        F.col("forecast").alias("forecast_amount"),
    )


def seasonal_amount_forecast(dynamics: DataFrame) -> DataFrame:
    """Next quarter's amount of each state and category, with its season, and the usual error in percent.

    Amounts grow by percentages, so their logarithms are smoothed; quarters without a positive amount count as missing.
    """
    series = dynamics.where(F.col("total_amount") > 0).select(
        "state", "transaction_type", period_index(F.col("year"), F.col("quarter")).alias("t"), F.log("total_amount").alias("y")
    )
    at = F.col("next_t")
    return seasonal_forecast(series, ["state", "transaction_type"], "t", "y").select(
        "state", "transaction_type", "points", F.floor(at / 4).cast("int").alias("next_year"), (at % 4 + 1).cast("int").alias("next_quarter"),
        F.exp("forecast").alias("forecast_amount"), (F.expm1("typical_error") * 100).alias("typical_error_percent"),
    )


def growth_shifts(dynamics: DataFrame) -> DataFrame:
    """The quarters from which a state and category keeps growing at another pace, with the mean growth before and after."""
    series = dynamics.withColumn("t", period_index(F.col("year"), F.col("quarter")))
    return level_shifts(series, ["state", "transaction_type"], "t", "growth_percentage").select(
        "state", "transaction_type", F.floor(F.col("t") / 4).cast("int").alias("year"), (F.col("t") % 4 + 1).cast("int").alias("quarter"),
        F.col("level_before").alias("growth_before"), F.col("level_after").alias("growth_after"),
    )


def state_growth_segments(spark, expansion: DataFrame, k: int = 4) -> DataFrame:
    """Four market segments of states by mean growth and (log) size, by k-means until stable."""
    usable = expansion.where(
        F.col("avg_growth_rate").isNotNull() & (F.col("total_transaction_amount") > 0)
    ).select("state", F.col("avg_growth_rate").alias("g"), F.log10("total_transaction_amount").alias("s"))
    return kmeans_segments(spark, usable, "state", ["g", "s"], ["s", "state"], k=k)


def approx_distinct_districts(map_trans: DataFrame, bits: int = 14) -> DataFrame:
    """Approximate distinct district names per state (HyperLogLog sketch), with exact quarter counts."""
    return map_trans.groupBy("state").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("transaction_type", F.lit(bits))), F.lit(0)).cast("double").alias("distinct_districts_estimate"),
        F.count_distinct("year", "quarter").alias("quarters"),
    )


def insurance_policy_growth(agg_insur: DataFrame) -> DataFrame:
    """Policies and their value per state and quarter, each with its growth since the state's previous quarter."""
    totals = sum_by(agg_insur, _STATE_PERIOD, {"total_policies": "transaction_count", "total_value": "transaction_amount"})
    grown = _with_growth(totals, ["state"], "total_policies", "policy_growth_percentage")
    return _with_growth(grown, ["state"], "total_value", "value_growth_percentage").select(
        *_STATE_PERIOD, "total_policies", "total_value", "policy_growth_percentage", "value_growth_percentage"
    )


def district_engagement(map_users_keyed: DataFrame) -> DataFrame:
    """App opens per registered user of every district, next to its whole state's rate."""
    sums = {"registered_users": "registered_users", "app_opens": "app_opens"}
    districts = sum_by(map_users_keyed.where(F.col("district").isNotNull()), ["state", "district"], sums)
    of_state = Window.partitionBy("state")
    return districts.select(
        "state",
        "district",
        "registered_users",
        "app_opens",
        F.try_divide("app_opens", "registered_users").alias("opens_per_user"),
        F.try_divide(F.sum("app_opens").over(of_state), F.sum("registered_users").over(of_state)).alias("state_opens_per_user"),
    )


def national_top_list_churn(top_trans: DataFrame, top_insur: DataFrame) -> DataFrame:
    """How many places enter, leave and stay in the national top lists from one quarter to the next.

    Every listing counts for its own quarter and as the past of the quarter
    after it, so one grouping compares both lists without a join. A list whose
    previous quarter has none gives no row.
    """
    place = ["category", "year", "quarter", "location"]
    listed = top_trans.select(F.lit("transaction").alias("subject"), *place).unionByName(
        top_insur.select(F.lit("insurance").alias("subject"), *place)
    )
    listed = listed.where(F.col("category").isin("districts", "pincodes") & F.col("location").isNotNull())
    period = F.col("year") * 4 + F.col("quarter") - 1
    side = lambda at, now: F.struct(at.alias("period"), F.lit(now).alias("now"))
    sides = F.explode(F.array(side(period, True), side(period + 1, False)))
    seen = (
        listed.select("subject", "category", "location", sides.alias("side"))
        .groupBy("subject", "category", "side.period", "location")
        .agg(F.bool_or("side.now").alias("now"), F.bool_or(~F.col("side.now")).alias("before"))
    )
    counts = seen.groupBy("subject", "category", "period").agg(
        F.count_if(~F.col("before")).alias("entered"),
        F.count_if(~F.col("now")).alias("dropped"),
        F.count_if(F.col("now") & F.col("before")).alias("kept"),
    )
    return counts.where("entered + kept > 0 AND dropped + kept > 0").select(
        "subject",
        "category",
        F.floor(F.col("period") / 4).cast("int").alias("year"),
        (F.col("period") % 4 + 1).cast("int").alias("quarter"),
        "entered",
        "dropped",
        "kept",
    )


def state_postal_codes(listed: DataFrame) -> DataFrame:
    """Transaction totals per state and postal code, and in how many quarters the state's top list names the code."""
    return listed.groupBy("state", F.col("location").alias("postal_code")).agg(
        F.count_distinct("year", "quarter").alias("quarters_listed"),
        F.sum("transaction_count").alias("total_transactions"),
        F.sum("transaction_amount").alias("total_amount"),
    )


def home_page(agg_trans: DataFrame, map_trans: DataFrame, top_trans: DataFrame, k: int = 10) -> DataFrame:
    """The home page's figures for every quarter and category, one row per figure, told apart by ``panel``.

    'map' has each state's totals per category, both in lower case; 'categories'
    the transactions per category; 'states', 'districts' and 'postal_codes' the
    ``k`` largest amounts of the quarter with their rank.
    """
    none = lambda kind: F.lit(None).cast(kind)

    def panel(rows: DataFrame, title: str, **columns) -> DataFrame:
        kinds = {"transaction_type": "string", "name": "string", "rank": "int", "total_transactions": "bigint", "total_amount": "double"}
        return rows.select(F.lit(title).alias("panel"), *_PERIOD, *[columns.get(c, none(t)).cast(t).alias(c) for c, t in kinds.items()])

    def leaders(table: DataFrame, title: str, place: str) -> DataFrame:
        totals = table.groupBy(*_PERIOD, F.col(place).alias("name")).agg(F.sum("transaction_amount").alias("total_amount"))
        ranked = top_k_per_group(totals, _PERIOD, "total_amount", ["name"], k)
        return panel(ranked, title, name=F.col("name"), rank=F.col("rank"), total_amount=F.col("total_amount"))

    count, amount = F.col("total_transactions"), F.col("total_amount")
    kind = F.lower("transaction_type").alias("transaction_type")
    states = sum_by(agg_trans.where("transaction_type IS NOT NULL").select(F.lower("state").alias("state"), kind, *_PERIOD, *_TRANSACTION_SUMS.values()),
                    ["state", "transaction_type", *_PERIOD], _TRANSACTION_SUMS)
    categories = sum_by(agg_trans, ["transaction_type", *_PERIOD], _TRANSACTION_SUMS)
    return union_levels([
        panel(states, "map", transaction_type=F.col("transaction_type"), name=F.col("state"), total_transactions=count, total_amount=amount),
        panel(categories, "categories", transaction_type=F.col("transaction_type"), total_transactions=count),
        leaders(agg_trans, "states", "state"),
        leaders(map_trans, "districts", "transaction_type"),
        leaders(top_trans, "postal_codes", "location"),
    ])


def delivery_history(deliveries: DataFrame) -> DataFrame:
    """The extracted rows of every delivered version, with the time span in which it was current.

    ``deliveries`` has one row per delivery with its ``rows`` or ``problem``. A
    malformed version that was replaced gives no rows but ends the one before it; a current one fails the job.
    """
    versions = deliveries.dropDuplicates(["path", "modified_at"])
    until = F.lead("modified_at").over(Window.partitionBy("path").orderBy("modified_at"))
    spans = versions.withColumn("valid_to", until).where("problem IS NULL OR valid_to IS NULL")
    return spans.select(
        *_STATE_PERIOD,
        F.inline(checked(F.col("rows"), F.col("problem"), F.col("path"))),
        F.col("modified_at").alias("valid_from"),
        "valid_to",
    )
