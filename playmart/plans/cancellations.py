"""Which listeners are likely to cancel their account next, learned from what earlier cancellers did."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.ids import written

CANCELLED = "Cancellation Confirmation"
DAY_MS = 86_400_000
# The model learns at the starts of the last SNAPSHOTS spans of SPAN_DAYS who cancels within that span.
SNAPSHOTS = 12
SPAN_DAYS = 7
# Pages that tell how content a listener is; their shares are features.
PAGES = ("NextSong", "Thumbs Up", "Thumbs Down", "Roll Advert", "Downgrade", "Submit Downgrade", "Upgrade", "Submit Upgrade",
         "Help", "Error", "Add Friend", "Add to Playlist", "Settings", "Logout", "Home", "About")


def _behaviour(days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Features of each user at each snapshot, from the days before it.

    ``days`` has one row per user and day, so a very active user weighs no more than the days of the log.
    """
    seen = days.join(F.broadcast(snapshots), F.col("day") < F.col("snapshot"))
    recent = F.col("day") >= F.col("snapshot") - SPAN_DAYS
    sums = [F.sum(c).alias(c) for c in ("events", *_page_columns())] + [
        F.coalesce(F.sum(F.when(recent, F.col(c))), F.lit(0)).alias(f"recent_{c}") for c in ("events", *_page_columns())]
    users = seen.groupBy("userid", "snapshot").agg(
        *sums, F.max("day").alias("last_day"), F.min("day").alias("first_day"), F.count("*").alias("active_days"),
        F.count_if(recent).alias("recent_days"), F.min("registered").alias("registered"), F.max(F.struct("day", "paid")).getField("paid").alias("paid"))
    known_days = F.col("snapshot") - F.col("first_day")
    features = {
        "idle": F.log1p(F.col("snapshot") - F.col("last_day")), "known": F.log1p(known_days),
        "member": F.log1p(F.greatest(F.coalesce(F.col("snapshot") - F.col("registered"), known_days), F.lit(0))),
        "active": F.col("active_days") / known_days, "recent": F.col("recent_days"), "is_paid": F.col("paid"),
        "volume": F.log1p("events"), "recent_volume": F.log1p("recent_events"),
    }
    for c in _page_columns():
        # A few events of average kind are added, so that rare visitors don't get extreme shares.
        features[f"share_{c}"] = F.col(c) / (F.col("events") + 20)
        features[f"recent_share_{c}"] = F.col(f"recent_{c}") / (F.col("recent_events") + 20)
    return users.select("userid", "snapshot", *[v.cast("double").alias(k) for k, v in features.items()])


def _page_columns() -> list[str]:
    return [f"page_{i}" for i in range(len(PAGES))]


def predict_cancellations(events: DataFrame, until_ms: int) -> DataFrame:
    """``(userid, score)`` for each user with events before ``until_ms`` and no cancellation among them.

    Later events have no influence.  A logistic regression learns from past snapshots of all users;
    what a user did after cancelling is left out.  Without earlier cancellations every score is 0.
    """
    until = until_ms // DAY_MS
    past = events.where(F.col("userid").isNotNull() & (F.col("ts") < until_ms))
    day = F.floor(F.col("ts") / DAY_MS)
    days = written(past.groupBy("userid", day.alias("day")).agg(
        F.count("*").alias("events"), *[F.count_if(F.col("page") == p).alias(c) for p, c in zip(PAGES, _page_columns(), strict=True)],
        F.min(F.floor(F.col("registration") / DAY_MS)).alias("registered"),
        F.coalesce(F.max_by(F.col("level") == "paid", "ts"), F.lit(False)).cast("int").alias("paid"),
        F.min(F.when(F.col("page") == CANCELLED, day)).alias("cancelled")), "user_days")
    ends = days.groupBy("userid").agg(F.min("cancelled").alias("ended"))
    days = days.drop("cancelled").join(ends, "userid")
    spark = events.sparkSession
    starts = spark.createDataFrame([(until - SPAN_DAYS * i,) for i in range(1, SNAPSHOTS + 1)], "snapshot long")
    # A user belongs to a snapshot until the span in which they cancel.
    learned = _behaviour(days.where("ended is null or day < ended"), starts).join(ends, "userid").where("ended is null or ended >= snapshot")
    learned = written(learned.withColumn("label", F.coalesce(F.col("ended") < F.col("snapshot") + SPAN_DAYS, F.lit(False)).cast("double")), "snapshots")
    asked = _behaviour(days.where("ended is null"), spark.createDataFrame([(until,)], "snapshot long"))
    if learned.select("label").distinct().count() < 2:
        return asked.select("userid", F.lit(0.0).alias("score"))
    columns = [c for c in asked.columns if c not in ("userid", "snapshot")]
    vectors = VectorAssembler(inputCols=columns, outputCol="features")
    model = LogisticRegression(regParam=0.02, maxIter=50).fit(vectors.transform(learned).select("features", "label"))
    return model.transform(vectors.transform(asked)).select("userid", vector_to_array("probability")[1].alias("score"))
