"""Per-user behaviour and session histories without per-user windows.

A per-user window puts all of one user's rows into one task, and one user can
hold a large share of the log. Instead every row gets its exact position
inside its user from a global range-partitioned rank, sessions are cut in each
range and put together where a user fills several, and each history list is
assembled from a bounded number of entries (at most ``max_len`` per group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwork.operators.ranking import AT, RANGE, running_totals, sorted_ranges


def position_in_user(df: DataFrame, user: str, order: list, flag: Column | None = None,
                     flag_name: str = "flag_before") -> DataFrame:
    """Add ``pos`` (0-based row index inside the user) and, when ``flag`` is
    given, ``flag_before``: how many earlier rows of the user have the flag.
    """
    values = {"__n": F.lit(1).cast("long")}
    if flag is not None:
        values["__f"] = flag.cast("long")
    out = running_totals(df, [F.col(user)] + list(order), values)
    out = out.withColumn("__n", F.col("__n") - 1)
    if flag is not None:
        out = out.withColumn("__f", F.col("__f") - flag.cast("long"))
    base = out.groupBy(user).agg(F.min("__n").alias("__n0"), *([F.min("__f").alias("__f0")] if flag is not None else []))
    out = out.join(base, user)
    cols = [F.col(c) for c in df.columns] + [(F.col("__n") - F.col("__n0")).alias("pos")]
    if flag is not None:
        cols.append((F.col("__f") - F.col("__f0")).alias(flag_name))
    return out.select(*cols)


def trailing_lists(events: DataFrame, user: str, seq: str, payload: list[str], max_len: int,
                   target: str = "target") -> DataFrame:
    """For every target index t >= 1, the payloads of events with seq in [t - max_len, t - 1].

    Each event is copied to the ``max_len`` targets that can see it, then the
    copies are grouped, so every group holds at most ``max_len`` entries.
    Returns (user, target, items) with items ordered by seq, oldest first.
    """
    fanned = events.select(user, seq, *payload,
                           F.explode(F.sequence(F.col(seq) + 1, F.col(seq) + max_len)).alias(target))
    grouped = fanned.groupBy(user, target).agg(
        F.array_sort(F.collect_list(F.struct(F.col(seq).alias("__s"), *[F.col(p) for p in payload]))).alias("items"))
    return grouped


def click_histories(imps: DataFrame, max_len: int = 16) -> DataFrame:
    """(imp_id, user_id, hist_ads, hist_categories, hist_len) for distinct impressions.

    The history is the user's latest ``max_len`` clicked impressions strictly
    before this one in (event_ts, imp_id) order, oldest first.
    """
    known = imps.where(F.col("user_id").isNotNull())
    ranked = position_in_user(known.select("imp_id", "user_id", "event_ts", "click", "ad_id", "ad_category"),
                              "user_id", [F.col("event_ts"), F.col("imp_id")], F.col("click") == 1, "clicks_before")
    clicks = ranked.where(F.col("click") == 1).select("user_id", F.col("clicks_before").alias("seq"), "ad_id", "ad_category")
    lists = trailing_lists(clicks, "user_id", "seq", ["ad_id", "ad_category"], max_len)
    lists = lists.select(F.col("user_id").alias("__lu"), F.col("target").alias("__lt"), "items")
    # the lists are far larger than the stored rows from which Spark guesses their size, so they must not be broadcast
    joined = ranked.join(lists.hint("merge"), (F.col("user_id") == F.col("__lu")) & (F.col("clicks_before") == F.col("__lt")), "left")
    items = F.coalesce(F.col("items"), F.array().cast(lists.schema["items"].dataType))
    with_hist = joined.select("imp_id", "user_id",
                              F.transform(items, lambda e: e["ad_id"]).alias("hist_ads"),
                              F.transform(items, lambda e: e["ad_category"]).alias("hist_categories"))
    anonymous = imps.where(F.col("user_id").isNull()).select(
        "imp_id", "user_id", F.array().cast("array<bigint>").alias("hist_ads"),
        F.array().cast("array<bigint>").alias("hist_categories"))
    out = with_hist.unionByName(anonymous)
    return out.withColumn("hist_len", F.size("hist_ads").cast("int"))


def _cut(rows: DataFrame, gap_micros: int) -> DataFrame:
    """Cut the rows that a user has in one sorted range, as if there were no others.

    Adds ``__pos``, ``__new`` (a session starts), ``__seq`` and ``__first``, the position where the row's session starts.
    """
    mine, at = Window.partitionBy(RANGE, "user_id").orderBy(AT), F.unix_micros("event_ts")
    so_far = mine.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = rows.withColumn("__pos", F.row_number().over(mine).cast("long") - 1).withColumn(
        "__new", F.coalesce(at - F.lag(at).over(mine) > gap_micros, F.lit(True)))
    return marked.withColumn("__seq", F.sum(F.col("__new").cast("long")).over(so_far) - 1).withColumn(
        "__first", F.max(F.when(F.col("__new"), F.col("__pos"))).over(so_far))


def _carried(rows: DataFrame, gap_micros: int) -> DataFrame:
    """What users with rows in several ranges bring into each of them: one or two rows for each range.

    ``__rows`` and ``__sessions`` are added to positions and session numbers. If ``__joined``, the range's first session
    of the user began earlier, at position ``__open``.
    """
    ends = rows.groupBy(RANGE).agg(F.array_distinct(F.array(F.min("user_id"), F.max("user_id"))).alias("users"))
    shared = ends.select(F.explode("users").alias("user_id")).groupBy("user_id").count().where("count > 1").select("user_id")
    at = F.unix_micros("event_ts")
    pieces = _cut(rows.join(F.broadcast(shared), "user_id"), gap_micros).groupBy("user_id", RANGE).agg(
        F.count(F.lit(1)).alias("n"), F.max("__seq").alias("last"), F.max("__first").alias("start"),
        F.min_by(at, AT).alias("begin"), F.max_by(at, AT).alias("end"))
    ranges = Window.partitionBy("user_id").orderBy(RANGE)
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    joined = pieces.withColumn("__joined", F.coalesce(F.col("begin") - F.lag("end").over(ranges) <= gap_micros, F.lit(False)))
    own = F.col("last") + 1 - F.col("__joined").cast("long")
    placed = joined.withColumn("__rows", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn(
        "__sessions", F.coalesce(F.sum(own).over(earlier), F.lit(0)) - F.col("__joined").cast("long"))
    opened = F.when(~F.col("__joined") | (F.col("start") > 0), F.col("__rows") + F.col("start"))
    return placed.withColumn("__opened", opened).select(
        RANGE, "user_id", "__joined", "__rows", "__sessions", F.max("__opened").over(earlier).alias("__open"))


def sessionize(imps: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Cut each user's impressions into sessions where the gap exceeds ``gap_seconds``.

    Adds ``pos``, ``session_seq`` (0-based per user) and ``pos_in_session``. The rows are sorted once, into ranges that
    are cut side by side; a user whose rows fill several ranges is put together from a few numbers for each.
    """
    gap_micros = gap_seconds * 1_000_000
    rows = sorted_ranges(imps.where(F.col("user_id").isNotNull()), [F.col(c) for c in ("user_id", "event_ts", "imp_id")])
    cut = _cut(rows, gap_micros).join(F.broadcast(_carried(rows, gap_micros)), [RANGE, "user_id"], "left")
    before = F.coalesce("__rows", F.lit(0))
    start = F.when(F.col("__joined") & (F.col("__first") == 0), F.col("__open")).otherwise(F.col("__first") + before)
    pos = F.col("__pos") + before
    return cut.select(*imps.columns, pos.alias("pos"), (F.col("__seq") + F.coalesce("__sessions", F.lit(0))).alias("session_seq"),
                      (pos - start).alias("pos_in_session"))


def session_summaries(sessions: DataFrame) -> DataFrame:
    """One row per (user, session): start, end, impressions, clicks and ads in order."""
    return sessions.groupBy("user_id", "session_seq").agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("impressions"), F.sum(F.col("click").cast("long")).alias("clicks"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos_in_session", "ad_id"))), lambda e: e["ad_id"]).alias("ads"))


def earlier_sessions(imps: DataFrame, max_sessions: int = 5, max_items: int = 10, gap_seconds: int = 1800) -> DataFrame:
    """(imp_id, sessions, sess_count): the latest earlier sessions of the user, each
    as its first ``max_items`` ad ids; anonymous impressions get an empty list."""
    sess = sessionize(imps.select("imp_id", "user_id", "event_ts", "ad_id"), gap_seconds)
    heads = sess.where(F.col("pos_in_session") < max_items).groupBy("user_id", "session_seq").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos_in_session", "ad_id"))), lambda e: e["ad_id"]).alias("ads"))
    lists = trailing_lists(heads, "user_id", "session_seq", ["ads"], max_sessions)
    lists = lists.select(F.col("user_id").alias("__lu"), F.col("target").alias("__lt"), "items")
    joined = sess.join(lists, (F.col("user_id") == F.col("__lu")) & (F.col("session_seq") == F.col("__lt")), "left")
    items = F.transform(F.coalesce(F.col("items"), F.array().cast(lists.schema["items"].dataType)), lambda e: e["ads"])
    known = joined.select("imp_id", items.alias("sessions"))
    anonymous = imps.where(F.col("user_id").isNull()).select("imp_id", F.array().cast("array<array<bigint>>").alias("sessions"))
    return known.unionByName(anonymous).withColumn("sess_count", F.size("sessions").cast("int"))


def prior_counts(events: DataFrame, fields: dict[str, str], key: str = "imp_id") -> DataFrame:
    """Rows known before each event that share a value with it: ``<name>_shown`` and ``<name>_clicks``.

    ``fields`` maps a name to a column; ``key`` is unique. A row counts from the moment at which it has both happened
    and arrived, and only for events strictly later than that. Every row enters one time line for each value twice: as
    an arrival that adds to the running sums, and as a question that reads them; at equal times questions come first.
    The time lines are cut into ranges, so a value that a third of all rows share is still spread over many tasks.
    A null value gives null counts.
    """
    happened = F.unix_micros("event_ts")
    known = F.greatest(happened, F.unix_micros("received_at"))
    clicked = (F.coalesce(F.col("click"), F.lit(0)) == 1).cast("long")
    names = F.array(*[F.struct(F.lit(name).alias("name"), F.col(column).cast("string").alias("value"))
                      for name, column in fields.items()])
    moments = F.array(
        F.struct(happened.alias("at"), F.lit(0).alias("arrival"), F.lit(0).cast("long").alias("clicked")),
        F.struct(known.alias("at"), F.lit(1).alias("arrival"), clicked.alias("clicked")))
    line = events.select(key, "event_ts", "received_at", "click", F.inline(names)) \
        .where(F.col("value").isNotNull()).select(key, "name", "value", F.inline(moments))
    sums = running_totals(line, ["name", "value", "at", "arrival", key],
                          {"shown": F.col("arrival").cast("long"), "clicks": F.col("clicked")})
    # the first moment of a value is always a question, so its sums are what came before the value
    start = sums.groupBy("name", "value").agg(F.min("shown").alias("__s"), F.min("clicks").alias("__c"))
    asked = sums.where(F.col("arrival") == 0).join(start, ["name", "value"])
    counts = asked.groupBy(key).agg(*[
        F.max(F.when(F.col("name") == name, F.col(total) - F.col(base))).alias(f"{name}_{total}")
        for name in fields for total, base in (("shown", "__s"), ("clicks", "__c"))])
    return events.select(key).join(counts, key, "left")
