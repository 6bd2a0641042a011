"""Reports that follow sessions and visitors over time.

Views without a time (their event has the default, the Unix epoch) are left out
here, and so is the empty visitor id, which stands for many people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import (
    CART_PATH,
    CONFIRMATION_PATH,
    PAYMENT_PATH,
    default_for,
    hour_bucket,
    is_product,
    utc_day,
    utc_monday,
)
from clickmart.operators.skew import hot_keys, spread_join
from clickmart.operators.topk import top_k_per_group
from clickmart.plans.analytics import unique_purchases
from clickmart.plans.marts import MartInputs

#: Steps of a purchase in the order in which a session has to take them.
STEPS = ["product", "cart", "payment", "confirmation"]
ALSO_BOUGHT = 10


def timed_views(m: MartInputs) -> DataFrame:
    """Page views that have a time."""
    return m.views.where(F.col("event_timestamp") != default_for("time"))


def visitors(m: MartInputs) -> DataFrame:
    """``click_id, user_custom_id`` of the sessions of known visitors."""
    return m.device.where(F.col("user_custom_id") != "").select("click_id", "user_custom_id")


def _steps_reached(moments: str, already: Column) -> Column:
    """How many steps are taken after ``moments`` (sorted seconds and steps), if ``already`` were taken before."""
    return F.aggregate(moments, already, lambda taken, moment: F.when(moment % 8 == taken, taken + 1).otherwise(taken))


def session_step_reach(m: MartInputs) -> DataFrame:
    """Per UTC day of the first view: sessions, and those that took each step after the steps before it.

    Steps at the same second count as in order.  No task sorts a whole session:
    each hour of one is reduced to its different seconds with a step, hence to
    how far it leads from every step taken before, and the few hours are then
    followed in order.
    """
    path = F.col("page_url_path")
    step = F.when(is_product(path), 0).when(path == CART_PATH, 1).when(path == PAYMENT_PATH, 2).when(path == CONFIRMATION_PATH, 3)
    moment = F.unix_seconds("event_timestamp") * 8 + step
    hours = (
        timed_views(m)
        .groupBy("click_id", hour_bucket("event_timestamp").alias("hour"))
        .agg(F.min("event_timestamp").alias("first_view"), F.sort_array(F.collect_set(moment)).alias("moments"))
    )
    leads_to = F.array(*[_steps_reached("moments", F.lit(taken).cast("int")) for taken in range(len(STEPS))])
    sessions = hours.groupBy("click_id").agg(
        F.min("first_view").alias("first_view"),
        F.sort_array(F.collect_list(F.struct("hour", leads_to.alias("leads_to")))).alias("hours"),
    )
    reached = F.aggregate(
        "hours", F.lit(0), lambda taken, hour: F.when(taken < len(STEPS), F.get(hour["leads_to"], taken)).otherwise(taken)
    )
    return (
        sessions.select(utc_day("first_view").alias("day"), reached.alias("reached"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            *[F.count_if(F.col("reached") > n).alias(f"reached_{step}") for n, step in enumerate(STEPS)],
        )
    )


def weekly_visitor_retention(m: MartInputs) -> DataFrame:
    """Visitors by the week of their first view, and how many of them came back in each later week."""
    weeks = timed_views(m).select("click_id", utc_monday("event_timestamp").alias("week")).distinct()
    seen = weeks.join(visitors(m), "click_id").select("user_custom_id", "week").distinct()
    first = seen.groupBy("user_custom_id").agg(F.min("week").alias("cohort_week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = seen.join(first, "user_custom_id").groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("visitors"))
    # One row for each pair of weeks.
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("share", F.col("visitors") / cohort)


def visitor_sessions(m: MartInputs) -> DataFrame:
    """One row per session of a known visitor: its earliest view, and its first confirmation if it bought a product."""
    path = F.col("page_url_path")
    first = F.min(F.struct("event_timestamp", "event_id", "utm_source", "utm_campaign"))
    sessions = timed_views(m).groupBy("click_id").agg(
        first.alias("first"),
        F.min(F.when(path == CONFIRMATION_PATH, F.col("event_timestamp"))).alias("confirmed"),
        F.max(is_product(path)).alias("has_product"),
    )
    bought = F.when(F.col("has_product"), F.col("confirmed")).alias("bought")
    return sessions.select("click_id", "first", bought).join(visitors(m), "click_id")


def first_purchase_journey(m: MartInputs) -> DataFrame:
    """For every buyer: the source of their first view, their first purchase, and the sessions it took."""
    sessions = visitor_sessions(m)
    buyers = sessions.groupBy("user_custom_id").agg(F.min("first").alias("seen"), F.min("bought").alias("first_purchase"))
    buyers = buyers.where(F.col("first_purchase").isNotNull())
    # A session has a view by a certain time when its earliest view is not later.
    by_then = sessions.join(buyers, "user_custom_id").where(F.col("first.event_timestamp") <= F.col("first_purchase"))
    return by_then.groupBy(
        "user_custom_id",
        F.col("seen.event_timestamp").alias("first_seen"),
        F.col("seen.utm_source").alias("first_source"),
        F.col("seen.utm_campaign").alias("first_campaign"),
        "first_purchase",
    ).agg(F.count(F.lit(1)).alias("sessions"))


def repeat_buyers(m: MartInputs) -> DataFrame:
    """Visitors who bought in at least two weeks, with each page they bought and how often they bought it.

    A session's purchases all fall in the week of its earliest confirmation.
    """
    confirmed = timed_views(m).where(F.col("page_url_path") == CONFIRMATION_PATH).groupBy("click_id").agg(F.min("event_timestamp").alias("at"))
    sessions = confirmed.select("click_id", utc_monday("at").alias("week")).join(visitors(m), "click_id")
    pages = m.facts.select("click_id", "page_url_path").distinct()
    bought = pages.join(sessions, "click_id")
    products = bought.groupBy("user_custom_id", "page_url_path").agg(
        F.count_distinct("week").alias("product_weeks"), F.count_distinct("click_id").alias("product_sessions")
    )
    weeks = bought.groupBy("user_custom_id").agg(F.count_distinct("week").alias("visitor_weeks")).where("visitor_weeks > 1")
    return products.join(weeks, "user_custom_id").select(
        "user_custom_id", "page_url_path", "visitor_weeks", "product_weeks", "product_sessions"
    )


def also_bought_products(m: MartInputs, k: int = ALSO_BOUGHT) -> DataFrame:
    """For every product page, the ``k`` other pages that most of its buyers bought too.

    Pages are paired per visitor.  Visitors with very many pages make the most
    pairs, so their pages are dealt over many tasks.
    """
    bought = unique_purchases(m).where(F.col("user_custom_id") != "").select("user_custom_id", "page_url_path")
    sizes = bought.groupBy("user_custom_id").agg((F.count(F.lit(1)) * F.count(F.lit(1))).alias("pairs"))
    other = bought.select("user_custom_id", F.col("page_url_path").alias("also_bought"))
    pairs = spread_join(bought, other, "user_custom_id", hot_keys(sizes, "user_custom_id", "pairs"), ["page_url_path"])
    counted = pairs.where("page_url_path < also_bought").groupBy("page_url_path", "also_bought").agg(F.count(F.lit(1)).alias("buyers"))
    both_ways = counted.unionByName(
        counted.select(F.col("also_bought").alias("page_url_path"), F.col("page_url_path").alias("also_bought"), "buyers")
    )
    ranked = top_k_per_group(both_ways, ["page_url_path"], "buyers", ["also_bought"], k)
    buyers = bought.groupBy("page_url_path").agg(F.count(F.lit(1)).alias("all_buyers"))
    return ranked.join(buyers, "page_url_path").select(
        "page_url_path", F.col("rank").cast("int").alias("rank"), "also_bought", "buyers", (F.col("buyers") / F.col("all_buyers")).alias("share")
    )


def page_entries_exits(m: MartInputs) -> DataFrame:
    """Per page: its views and sessions, the sessions that start, end or only view it, and the mean seconds spent on it.

    The next view of a session is looked up within each hour, and across hours
    from one row per session and hour, so no task sorts a whole session.
    """
    views = timed_views(m).select("click_id", "dt_hour", "event_timestamp", "event_id", "page_url_path")
    at = F.unix_seconds("event_timestamp")
    in_hour = Window.partitionBy("click_id", "dt_hour").orderBy("event_timestamp", "event_id")
    per_session = (
        views.withColumn("stay", F.lead(at).over(in_hour) - at)
        .groupBy("click_id", "page_url_path")
        .agg(F.count(F.lit(1)).alias("views"), F.sum("stay").alias("seconds"), F.count("stay").alias("followed"))
        .withColumn("sessions", F.lit(1))
    )
    view = F.struct("event_timestamp", "event_id", "page_url_path")
    hours = views.groupBy("click_id", "dt_hour").agg(F.min(view).alias("first"), F.max(view).alias("last"), F.count(F.lit(1)).alias("n"))
    following = F.lead("first").over(Window.partitionBy("click_id").orderBy("dt_hour"))
    across = hours.withColumn("next", following).where(F.col("next").isNotNull()).select(
        F.col("last.page_url_path").alias("page_url_path"),
        (F.unix_seconds("next.event_timestamp") - F.unix_seconds("last.event_timestamp")).alias("seconds"),
        F.lit(1).alias("followed"),
    )
    sessions = hours.groupBy("click_id").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    entries = sessions.select(
        F.col("first.page_url_path").alias("page_url_path"), F.lit(1).alias("entries"), (F.col("n") == 1).cast("int").alias("bounces")
    )
    exits = sessions.select(F.col("last.page_url_path").alias("page_url_path"), F.lit(1).alias("exits"))
    parts = per_session.drop("click_id")
    for part in (across, entries, exits):
        parts = parts.unionByName(part, allowMissingColumns=True)
    counts = ["views", "sessions", "entries", "exits", "bounces"]
    return parts.groupBy("page_url_path").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.try_divide(F.sum("seconds"), F.sum("followed")).alias("avg_seconds"),
    )
