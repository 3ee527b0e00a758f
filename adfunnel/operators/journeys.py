"""What users did in time order: conversions, assists between campaigns, and clicks by exposure.

All follow a ``user_id`` through the accepted events.  An empty ``user_id`` names nobody.
A single user may have a large share of all events (a bot, a shared device), so no step
gathers a user's events into one row, and none pairs them with one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.time import utc_hour
from adfunnel.operators.rollups import zero_money
from adfunnel.operators.selection import exact_medians
from adfunnel.schemas import EVENT_TYPES, KEY

PERSON = ["user_id", *KEY]

# Events of one user, campaign and channel that one task joins at most, about.
ROWS_PER_SPLIT = 5_000_000


def busy_people(events: DataFrame, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Users with more events under a key than one task should hold, with their number of splits.

    There is at most one for every ``rows_per_split`` events, which bounds the table's size.
    """
    return (events.groupBy(*PERSON).agg(F.ceil(F.count("*") / F.lit(rows_per_split)).cast("int").alias("splits"))
            .where("splits > 1"))


def first_after(reached: DataFrame, events: DataFrame, busy: DataFrame) -> DataFrame:
    """Each person's earliest event at or after ``at``, for those who have one.

    A busy person's events are spread over several splits, each of which meets a copy of
    the person's row, and the earliest event is found per split first.
    """
    side = F.broadcast(busy)
    spread = events.join(side, PERSON, "left").select(
        *PERSON, "ts", F.coalesce(F.pmod(F.xxhash64("ts"), F.col("splits")), F.lit(0)).cast("int").alias("split"))
    copies = reached.join(side, PERSON, "left").select(
        *PERSON, "start", "at", F.explode(F.sequence(F.lit(0), F.coalesce("splits", F.lit(1)) - 1)).alias("split"))
    return (copies.join(spread, [*PERSON, "split"]).where(F.col("ts") >= F.col("at"))
            .groupBy(*PERSON).agg(F.min("start").alias("start"), F.min("ts").alias("at")))


def ordered_funnel(events: DataFrame, working: str, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Users reaching each funnel stage in time order, and exact median times, per campaign and channel.

    A user reaches a stage with the earliest such event at or after reaching the stage
    before.  ``working`` is a new folder that all executors share; each stage's people are
    kept there, so that later steps and lost executors read them instead of starting over.
    """
    spark = events.sparkSession
    events = events.where(F.col("user_id") != "").select(*PERSON, "event_type", "ts")
    later = events.where(F.col("event_type") != EVENT_TYPES[0])
    busy = busy_people(later, rows_per_split)
    people = (events.where(F.col("event_type") == EVENT_TYPES[0]).groupBy(*PERSON)
              .agg(F.min("ts").alias("start")).withColumn("at", F.col("start")))
    stages = []
    for order, event_type in enumerate(EVENT_TYPES):
        if order:
            people = first_after(people, later.where(F.col("event_type") == event_type), busy)
        path = f"{working}/stage={order}"
        people.write.parquet(path)
        people = spark.read.schema(people.schema).parquet(path)
        stages.append(people.select(*KEY, F.lit(order).alias("stage"),
                                    (F.unix_micros("at") - F.unix_micros("start")).alias("micros")))
    reached = stages[0].unionByName(stages[1]).unionByName(stages[2]).unionByName(stages[3])
    users = reached.groupBy(*KEY).agg(*[F.count_if(F.col("stage") == order).alias(f"{name}_users") for order, name
                                        in enumerate(("impression", "click", "signup", "activation"))])
    medians = exact_medians(stages[1].unionByName(stages[2]), [*KEY, "stage"], "micros")
    times = medians.groupBy(*KEY).agg(
        *[F.max(F.when(F.col("stage") == order, F.col("median") / 1e6)).alias(f"median_seconds_to_{name}")
          for order, name in ((1, "click"), (2, "signup"))])
    return users.join(times, KEY, "left")


def _later_signups(first_clicks: DataFrame, signups: DataFrame) -> DataFrame:
    """For each first click, the user's signups at or after it, under any key.

    Signups of later hours come from running sums over hours, and those of the click's own
    hour from a running sum over that hour alone, so no window holds more than one hour
    of a user's signups or one row per hour.
    """
    none = F.lit(None).cast("string")
    moments = signups.groupBy("user_id", "ts").agg(F.count("*").alias("n")).select(
        "user_id", "ts", "n", *[none.alias(c) for c in KEY])
    marks = moments.unionByName(first_clicks.withColumn("n", F.lit(0).cast("long"))).withColumn("hour", utc_hour("ts"))
    ahead = Window.partitionBy("user_id").orderBy(F.unix_micros("hour")).rangeBetween(1, Window.unboundedFollowing)
    hours = (marks.groupBy("user_id", "hour").agg(F.sum("n").alias("n"))
             .select("user_id", "hour", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("later_hours")))
    onward = (Window.partitionBy("user_id", "hour").orderBy(F.unix_micros("ts"))
              .rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return (marks.withColumn("same_hour", F.sum("n").over(onward)).where(F.col(KEY[0]).isNotNull())
            .join(hours, ["user_id", "hour"])
            .select(*PERSON, (F.col("same_hour") + F.col("later_hours")).alias("signups")))


def assisted_signups(events: DataFrame, working: str) -> DataFrame:
    """Per campaign and channel: click cost, signups, those that other keys helped, and assists.

    A key assists a signup under another key when the user clicked under it before or at
    the signup.  Only the earliest click of a user and key matters, so assists are counted
    as the user's signups from that click on, less those under the key itself.  ``working``
    is a new folder that all executors share, for the clicks and signups of the events.
    """
    spark = events.sparkSession
    found = events.where(F.col("event_type").isin("ad_click", "signup")).select(*PERSON, "event_type", "ts", "cost")
    found.write.parquet(f"{working}/clicks_and_signups")
    found = spark.read.schema(found.schema).parquet(f"{working}/clicks_and_signups")
    is_click, is_signup = F.col("event_type") == "ad_click", F.col("event_type") == "signup"
    totals = found.groupBy(*KEY).agg(
        F.coalesce(F.sum(F.when(is_click, F.col("cost"))), zero_money()).alias("click_cost"),
        F.count_if(is_signup).alias("signups"))

    known = found.where(F.col("user_id") != "")
    signups = known.where(is_signup).select(*PERSON, "ts")
    first = known.where(is_click).groupBy(*PERSON).agg(F.min("ts").alias("ts"))

    # The two keys a user clicked first settle whether any key other than a signup's own did.
    key = F.struct(*KEY)
    earliest = first.groupBy("user_id").agg(F.min(F.struct("ts", key.alias("key"))).alias("first"))
    second = (first.join(earliest, "user_id").where(key != F.col("first.key"))
              .groupBy("user_id").agg(F.min("ts").alias("second")))
    by_user = earliest.join(second, "user_id", "left")
    other = F.when(key != F.col("first.key"), F.col("first.ts")).otherwise(F.col("second"))
    helped = signups.join(by_user, "user_id").where(other <= F.col("ts")).groupBy(*KEY).agg(
        F.count("*").alias("helped_signups"))

    own = (signups.join(first.withColumnRenamed("ts", "clicked"), PERSON).where(F.col("clicked") <= F.col("ts"))
           .groupBy(*KEY).agg(F.count("*").alias("own")))
    assisted = _later_signups(first, signups).groupBy(*KEY).agg(F.sum("signups").alias("all"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0))
    return (totals.join(helped, KEY, "left").join(own, KEY, "left").join(assisted, KEY, "left")
            .select(*KEY, "click_cost", "signups", count("helped_signups").alias("helped_signups"),
                    (count("all") - count("own")).alias("assisted_signups")))


def _up_to_total(totals: DataFrame) -> DataFrame:
    """For each exposure number, the users who saw a key at least that often.

    The number is the same from one user total to the next, so users are counted per total
    first, and each stretch is then written out in parts of bounded size.
    """
    part = 1 << 16
    more = Window.partitionBy(*KEY).orderBy(F.desc("total"))
    stretches = (totals.groupBy(*KEY, "total").agg(F.count("*").alias("users"))
                 .select(*KEY, "total", F.sum("users").over(more).alias("impressions"),
                         (F.coalesce(F.lead("total").over(more), F.lit(0)) + 1).alias("least")))
    parts = stretches.select(*KEY, "total", "impressions",
                             F.explode(F.sequence("least", "total", F.lit(part).cast("long"))).alias("least"))
    numbers = F.sequence("least", F.least("total", F.col("least") + part - 1))
    return parts.select(*KEY, F.explode(numbers).alias("exposure"), "impressions")


def exposure_frequency(events: DataFrame, working: str) -> DataFrame:
    """Impressions, clicks and click-through by how often a user had seen the campaign and channel.

    A click belongs to the user's last impression at or before it, or to exposure 0 without
    one.  Its number is the user's impressions of earlier hours plus those of its own hour so
    far, so no window holds more than an hour of a user's events or one row per hour.
    ``working`` is a new folder that all executors share, for the counts per user and moment.
    """
    is_click = F.col("event_type") == "ad_click"
    moments = (events.where((F.col("user_id") != "") & F.col("event_type").isin("ad_impression", "ad_click"))
               .groupBy(*PERSON, "ts").agg(F.count_if(~is_click).alias("seen"), F.count_if(is_click).alias("clicks"),
                                           F.sum(F.when(is_click, F.col("cost"))).alias("click_cost"))
               .withColumn("hour", utc_hour("ts")))
    moments.write.parquet(f"{working}/moments")
    moments = events.sparkSession.read.schema(moments.schema).parquet(f"{working}/moments")

    hours = moments.groupBy(*PERSON, "hour").agg(F.sum("seen").alias("seen"), F.sum("clicks").alias("clicks"))
    past = (Window.partitionBy(*PERSON).orderBy(F.unix_micros("hour"))
            .rangeBetween(Window.unboundedPreceding, -1))
    before = (hours.withColumn("before", F.coalesce(F.sum("seen").over(past), F.lit(0)))
              .where("clicks > 0").select(*PERSON, "hour", "before"))
    so_far = F.sum("seen").over(Window.partitionBy(*PERSON, "hour").orderBy("ts"))
    clicks = (moments.withColumn("so_far", so_far).where("clicks > 0").join(before, [*PERSON, "hour"])
              .groupBy(*KEY, (F.col("before") + F.col("so_far")).alias("exposure"))
              .agg(F.sum("clicks").alias("clicks"), F.sum("click_cost").alias("click_cost")))

    totals = hours.groupBy(*PERSON).agg(F.sum("seen").alias("total")).where("total > 0")
    rows = _up_to_total(totals).unionByName(clicks, allowMissingColumns=True).groupBy(*KEY, "exposure").agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(F.sum("click_cost"), zero_money()).cast("decimal(28,6)").alias("click_cost"))
    return rows.withColumn("ctr", F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")).otherwise(0.0))
