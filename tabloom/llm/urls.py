"""URL filters: captures of web pages judged by the lists that were in force when they were fetched.

A list's changes (an entry added or removed on a date) become intervals in which the entry
holds. A capture is joined to the entries for its host, the host's parent domains and the
path's parent folders, as of its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def intervals(changes: DataFrame) -> DataFrame:
    """(list, entry, since, until) from changes (list, entry, listed, changed_at).

    An entry holds from the time it is listed up to the next change of it; ``until`` is null
    while it still holds. Of several changes at one time, being listed wins. Changes with a
    null are void.
    """
    clean = changes.select("list", F.lower(F.trim("entry")).alias("entry"), "changed_at", "listed").na.drop()
    once = clean.groupBy("list", "entry", "changed_at").agg(F.max("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy("list", "entry").orderBy("changed_at"))
    return once.withColumn("until", until).where("listed").select("list", "entry", F.col("changed_at").alias("since"), "until")


def entries_for(url: Column) -> Column:
    """The entries that would cover a URL: its host and parent domains, each alone, and the host with each parent folder of the path.

    Null, and an array without items, for text that is no http(s) URL.
    """
    host = F.regexp_extract(F.lower(url), r"^\s*https?://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1)
    path = F.regexp_extract(F.lower(url), r"^\s*https?://[^/?#]+(/[^?#\s]*)", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - 1)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.array_remove(F.split(path, "/"), "")
    folders = F.when(
        F.size(parts) > 0,
        F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i), "/"))),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, folders))).otherwise(F.array().cast("array<string>"))


def judge(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, blocked, lists, entries) for every row of captures (page_id, url, fetched_at).

    ``lists`` and ``entries`` name what was in force at the fetch time, sorted. A capture
    without URL or fetch time matches nothing and isn't blocked. Repeated rows stay. Each
    different (entry, fetch time) is joined once, so that a host with a large share of all
    captures is one entry looked up for each of its fetch times, not a key that fills a task.
    """
    rows = captures.select("page_id", "url", "fetched_at", entries_for(F.col("url")).alias("keys"))
    asked = rows.select(F.explode("keys").alias("entry"), "fetched_at").where("fetched_at is not null").distinct()
    holds = (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    in_force = asked.join(intervals(changes).withColumnRenamed("entry", "listed_entry"), (F.col("entry") == F.col("listed_entry")) & holds)
    answers = in_force.groupBy("entry", "fetched_at").agg(F.collect_set("list").alias("found"))
    places = rows.select("page_id", "url", "fetched_at", F.explode("keys").alias("entry"))
    hits = (
        places.join(answers, ["entry", "fetched_at"])
        .groupBy("page_id", "url", "fetched_at")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("lists"), F.array_sort(F.collect_set("entry")).alias("entries"))
    )
    names = ["page_id", "url", "fetched_at"]
    hits = hits.withColumnsRenamed({c: f"hit_{c}" for c in names})
    left = captures.select(*names)
    none = F.array().cast("array<string>")
    return left.join(hits, [F.col(c).eqNullSafe(F.col(f"hit_{c}")) for c in names], "left").select(
        *names, F.col("lists").isNotNull().alias("blocked"), F.coalesce("lists", none).alias("lists"), F.coalesce("entries", none).alias("entries")
    )
