"""Usage analytics over the BI server's metadata and logs.

The server answers these questions one user at a time; here each is one job
over all users at once. Facts (activity, stars, query log) are joined to
dimensions (dashboards, charts) by equi-joins; Spark's adaptive execution
broadcasts a dimension only when its measured size is under the broadcast
limit, and splits skewed keys (the few dashboards and users that are busy
everywhere) when it cannot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanlens.functions.columns import seconds_between, ts_literal
from fanlens.operators.metrics import exact_median

# Logged actions left out of the recent-activity view: SQL editor traffic and the
# link shortener.
NOISE_ACTIONS = ("queries", "shortner", "sql_json")
# The permission that grants read access to every datasource.
ALL_ACCESS = "all_datasource_access"
# Users, and objects, of one permission that are paired at a time.
_SLOT_ROWS = 1_000


def enrich_activity(
    log: DataFrame,
    dashboards: DataFrame,
    charts: DataFrame,
    exclude: Sequence[str] = NOISE_ACTIONS,
) -> DataFrame:
    """Activity events with the object they touched.

    Events with a null action or an excluded one are dropped. A matching
    dashboard wins over a matching chart; ids that match nothing give nulls.
    """
    events = log.where(F.col("action").isNotNull() & ~F.col("action").isin(list(exclude)))
    d = dashboards.select(F.col("id").alias("_d_id"), F.col("dashboard_title").alias("_d_title"))
    c = charts.select(F.col("id").alias("_c_id"), F.col("slice_name").alias("_c_title"))
    joined = events.join(d, events["dashboard_id"] == d["_d_id"], "left").join(
        c, events["slice_id"] == c["_c_id"], "left"
    )
    is_dash = F.col("_d_id").isNotNull()
    is_chart = F.col("_c_id").isNotNull()
    return joined.select(
        "id",
        "user_id",
        "action",
        "dttm",
        F.when(is_dash, F.lit("dashboard")).when(is_chart, F.lit("chart")).alias("item_kind"),
        F.when(is_dash, F.col("_d_id")).when(is_chart, F.col("_c_id")).alias("item_id"),
        F.when(is_dash, F.col("_d_title")).when(is_chart, F.col("_c_title")).alias("item_title"),
    )


def favourites(stars: DataFrame, dashboards: DataFrame, charts: DataFrame) -> DataFrame:
    """Every star on an existing dashboard ('Dashboard') or chart ('slice'),
    with title, star time and the object's creator. Stars of users that are
    null and other spellings of the kind match nothing."""
    s = stars.where(F.col("user_id").isNotNull())
    d = dashboards.select(
        F.col("id").alias("obj_id"),
        F.col("dashboard_title").alias("title"),
        F.col("created_by_fk").alias("creator_id"),
        F.lit("Dashboard").alias("kind"),
    )
    c = charts.select(
        F.col("id").alias("obj_id"),
        F.col("slice_name").alias("title"),
        F.col("created_by_fk").alias("creator_id"),
        F.lit("slice").alias("kind"),
    )
    objects = d.unionByName(c)
    joined = s.join(objects, (s["class_name"] == objects["kind"]) & (s["obj_id"] == objects["obj_id"]), "inner")
    return joined.select(
        s["id"].alias("star_id"),
        s["user_id"],
        objects["kind"],
        s["obj_id"],
        objects["title"],
        s["dttm"],
        objects["creator_id"],
    )


def owned_or_favourite(charts: DataFrame, stars: DataFrame) -> DataFrame:
    """Per user, the charts they created, last changed or starred, dated by
    their latest star on it, else by the chart's last change.

    The three ways to qualify are a distinct union of (user, chart) pairs, so
    no join has an OR condition.
    """
    owners = charts.select(F.col("created_by_fk").alias("user_id"), F.col("id").alias("chart_id")).unionByName(
        charts.select(F.col("changed_by_fk").alias("user_id"), F.col("id").alias("chart_id"))
    )
    starred = (
        stars.where((F.col("class_name") == "slice") & F.col("user_id").isNotNull())
        .groupBy("user_id", F.col("obj_id").alias("chart_id"))
        .agg(F.max("dttm").alias("_star_dttm"))
    )
    pairs = (
        owners.unionByName(starred.select("user_id", "chart_id"))
        .where(F.col("user_id").isNotNull() & F.col("chart_id").isNotNull())
        .distinct()
    )
    c = charts.select(
        F.col("id").alias("chart_id"), F.col("slice_name").alias("title"), "viz_type", "changed_on"
    )
    out = pairs.join(c, "chart_id", "inner").join(starred, ["user_id", "chart_id"], "left")
    return out.select(
        "user_id", "chart_id", "title", "viz_type", F.coalesce("_star_dttm", "changed_on").alias("dttm")
    )


def _permitted(held: DataFrame, keys: DataFrame) -> DataFrame:
    """user_id, kind and obj_id for each holder and each object of a permission.

    Holders and objects of a permission are dealt to slots of about
    ``_SLOT_ROWS``, and each pair of slots is joined by itself. So the many pairs
    of a permission that everybody holds spread over all tasks.
    """
    slots = F.ceil(F.count(F.lit(1)) / F.lit(_SLOT_ROWS))
    grid = held.groupBy("perm").agg(slots.alias("_users")).join(keys.groupBy("perm").agg(slots.alias("_objects")), "perm")
    cell = ["perm", "_user_slot", "_object_slot"]

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    users = held.join(grid, "perm").select(
        "perm", "user_id", F.pmod(F.xxhash64("user_id"), "_users").alias("_user_slot"), every("_objects").alias("_object_slot")
    )
    objects = keys.join(grid, "perm").select(
        "perm", "kind", "obj_id", F.pmod(F.xxhash64("kind", "obj_id"), "_objects").alias("_object_slot"), every("_users").alias("_user_slot")
    )
    # A fixed number of partitions: by their few bytes, Spark would put the slots together again.
    tasks = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = users.repartition(tasks, *cell).join(objects.repartition(tasks, *cell), cell)
    return joined.select("user_id", "kind", "obj_id")


def visible_objects(grants: DataFrame, charts: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Per user with grants: the charts whose dataset permission they hold and
    the dashboards holding at least one such chart. The all-datasource grant
    sees every chart and every dashboard.

    Each object is listed under the permissions that unlock it and, once more,
    under the all-datasource grant, whose holders need no other. Only objects
    with several permissions can reach a user twice, so only their rows are
    made distinct after the join.
    """
    granted = grants.select("user_id", "perm").where(F.col("perm").isNotNull()).distinct()
    everything = granted.where(F.col("perm") == ALL_ACCESS)
    unlimited = everything.select(F.col("user_id").alias("_unlimited"))
    limited = granted.join(unlimited, F.col("user_id").eqNullSafe(F.col("_unlimited")), "left_anti")
    held = limited.unionByName(everything)

    chart_keys = charts.select(F.lit("chart").alias("kind"), F.col("id").alias("obj_id"), "perm")
    placed = dashboards.select(F.col("id").alias("obj_id"), F.explode("chart_ids").alias("_chart_id"))
    dashboard_keys = placed.join(charts.select(F.col("id").alias("_chart_id"), "perm"), "_chart_id").select(
        F.lit("dashboard").alias("kind"), "obj_id", "perm"
    )
    keys = chart_keys.unionByName(dashboard_keys).where(F.col("perm").isNotNull() & (F.col("perm") != ALL_ACCESS)).distinct()
    of_object = Window.partitionBy("kind", "obj_id")
    keys = keys.withColumn("_perms", F.count(F.lit(1)).over(of_object))
    objects = charts.select(F.lit("chart").alias("kind"), F.col("id").alias("obj_id")).unionByName(
        dashboards.select(F.lit("dashboard").alias("kind"), F.col("id").alias("obj_id"))
    )
    once = keys.where(F.col("_perms") == 1).drop("_perms").unionByName(
        objects.distinct().withColumn("perm", F.lit(ALL_ACCESS))
    )
    several = keys.where(F.col("_perms") > 1).drop("_perms")
    return _permitted(held, once).unionByName(_permitted(limited, several).distinct())


def activity_per_day(log: DataFrame) -> DataFrame:
    """Events per UTC day (null times dropped), with the day's midnight in
    Unix seconds for the calendar heat map."""
    days = log.where(F.col("dttm").isNotNull()).groupBy(F.to_date("dttm").alias("day")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return days.select("day", (F.unix_date("day").cast("long") * F.lit(86_400)).alias("epoch_s"), "count")


def search_log(
    log: DataFrame,
    user_id: int | None = None,
    database_id: int | None = None,
    status: str | None = None,
    search_text: str | None = None,
    start: str | dt.datetime | None = None,
    end: str | dt.datetime | None = None,
    limit: int = 1_000,
) -> DataFrame:
    """Search the SQL query log: optional equalities, ``sql LIKE %text%`` (the
    text's own % and _ act as wildcards), strict time bounds; oldest first,
    capped, numbered from 1."""
    cond = F.lit(True)
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    if database_id is not None:
        cond = cond & (F.col("database_id") == F.lit(database_id))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    if search_text is not None:
        cond = cond & F.col("sql").like(f"%{search_text}%")
    if start is not None:
        cond = cond & (F.col("start_time") > ts_literal(start))
    if end is not None:
        cond = cond & (F.col("start_time") < ts_literal(end))
    order = [F.col("start_time").asc_nulls_last(), F.col("id").asc()]
    capped = log.where(cond).orderBy(*order).limit(limit)
    ranked = capped.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "rank", "id", "client_id", "user_id", "database_id", "status", "start_time", "sql"
    )


def changed_since(log: DataFrame, epoch_ms: int, user_id: int | None = None) -> DataFrame:
    """Incremental extract: rows changed at or after ``epoch_ms`` (inclusive),
    optionally for one user."""
    cond = F.col("changed_on") >= F.timestamp_millis(F.lit(epoch_ms))
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    return log.where(cond).select("id", "client_id", "user_id", "status", "changed_on")


def owned_by(charts: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Per user, the charts and dashboards they created or last changed.

    Creator and last changer are two unions of (user, object) rows, made
    distinct, instead of a join on an OR condition.
    """

    def pairs(df: DataFrame, kind: str, title: str) -> DataFrame:
        base = [F.lit(kind).alias("kind"), F.col("id").alias("obj_id"), F.col(title).alias("title"), "changed_on"]
        return df.select(F.col("created_by_fk").alias("user_id"), *base).unionByName(
            df.select(F.col("changed_by_fk").alias("user_id"), *base)
        )

    both = pairs(charts, "chart", "slice_name").unionByName(pairs(dashboards, "dashboard", "dashboard_title"))
    return both.where(F.col("user_id").isNotNull()).dropDuplicates(["user_id", "kind", "obj_id"])


def latest_per_key(
    df: DataFrame,
    key: str = "user_id",
    n: int = 1_000,
    order: Sequence[str] = ("dttm", "id"),
    salt_buckets: int = 16,
) -> DataFrame:
    """Each key's newest ``n`` rows (descending on ``order``), numbered ``rn``.

    A key may hold a large share of the table, so the top-n runs in two steps:
    first per key and hash bucket of the row, then per key over at most
    ``n * salt_buckets`` survivors. The result is exact: a row in a key's top
    n is in the top n of its own bucket.
    """
    keyed = df.where(F.col(key).isNotNull())
    sort = [F.col(c).desc_nulls_last() for c in order]
    salted = keyed.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salt_buckets)))
    first = salted.withColumn("_rn", F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*sort)))
    survivors = first.where(F.col("_rn") <= n).drop("_rn", "_salt")
    ranked = survivors.withColumn("rn", F.row_number().over(Window.partitionBy(key).orderBy(*sort)))
    return ranked.where(F.col("rn") <= n)


def dashboard_usage_daily(log: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Per dashboard and UTC day: opens, distinct users, and the title."""
    opens = log.where((F.col("action") == "dashboard") & F.col("dashboard_id").isNotNull())
    daily = opens.groupBy("dashboard_id", F.to_date("dttm").alias("day")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users")
    )
    titles = dashboards.select(F.col("id").alias("dashboard_id"), F.col("dashboard_title").alias("title"))
    return daily.join(titles, "dashboard_id", "left").select("dashboard_id", "day", "views", "users", "title")


def query_failure_rates(log: DataFrame, failed: Sequence[str] = ("failed", "timed_out")) -> DataFrame:
    """Per database and UTC day: queries, failed ones, the failure rate and the
    exact median run time in seconds over queries with both times.

    The median is computed by ranking (see ``exact_median``), so a busy
    database-day is spread over many tasks instead of held in one.
    """
    started = log.where(F.col("start_time").isNotNull()).withColumn("day", F.to_date("start_time"))
    daily = started.groupBy("database_id", "day").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(F.when(F.col("status").isin(list(failed)), F.lit(1))).alias("failed"),
    )
    durations = started.where(F.col("end_time").isNotNull()).select(
        "database_id", "day", seconds_between("end_time", "start_time").alias("_s")
    )
    medians = exact_median(durations, ("database_id", "day"), "_s", "median_s")
    joined = daily.join(medians, ["database_id", "day"], "left")
    return joined.select(
        "database_id",
        "day",
        "queries",
        "failed",
        (F.col("failed") / F.col("queries")).alias("failure_rate"),
        "median_s",
    )


def annotations(
    df: DataFrame,
    layer: str,
    since: str | dt.datetime | int,
    until: str | dt.datetime | int,
    layer_col: str = "layer",
    start_col: str = "start_dttm",
    end_col: str = "end_dttm",
) -> DataFrame:
    """Rows of one annotation layer that overlap ``[since, until)``."""
    return df.where(
        (F.col(layer_col) == F.lit(layer))
        & (F.col(end_col) >= ts_literal(since))
        & (F.col(start_col) < ts_literal(until))
    )

