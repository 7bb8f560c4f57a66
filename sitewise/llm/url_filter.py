"""Judge captures of web pages by the filter list that held when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Host of a URL as browsers read it: the scheme may be missing, slashes may lean either way,
#: and the last @ ends the user's name.
HOST = r"^[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.-]*:[/\\]+|[/\\]{2,})?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:@\[\]]+)"


def host_name(name: Column) -> Column:
    """``name`` in lower case, without outer blanks and final dots, which do not change the host."""
    return F.lower(F.regexp_replace(F.trim(name), r"\.+$", ""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """domain, listed, since and until (exclusive, null: still valid) from dated list entries.

    ``entries`` has domain, day and listed (false: taken off).  The last state
    given for a day holds, where listing wins; entries that repeat the state
    before them are merged into its interval.
    """
    by_domain = Window.partitionBy("domain").orderBy("since")
    days = (entries.where("domain is not null and day is not null")
            .groupBy(host_name(F.col("domain")).alias("domain"), F.col("day").alias("since")).agg(F.max("listed").alias("listed")))
    return (days.withColumn("before", F.lag("listed").over(by_domain))
            .where("before is null or before <> listed")
            .select("domain", "listed", "since", F.lead("since").over(by_domain).alias("until")))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, host, blocked and the most specific listed domain, for each capture.

    ``captures`` has page_id, url and fetched.  An entry covers its domain and
    all below it.  Each capture meets the one interval per domain that holds its
    fetch time.  A URL without a scheme begins with its host.  A null or hostless
    URL, or a null time, is not blocked.  Repeated captures stay.
    """
    host = host_name(F.regexp_extract("url", HOST, 1))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    listed = validity_intervals(entries).where("listed")
    asked = captures.select("page_id", "url", "fetched", F.coalesce(host, F.lit("")).alias("host"))
    hits = (asked.select("host", "fetched").distinct().select("host", "fetched", F.explode(domains).alias("domain"))
            .join(listed, "domain").where("since <= fetched and (until is null or fetched < until)")
            .groupBy(F.col("host").alias("hit_host"), F.col("fetched").alias("hit_time"))
            .agg(F.max_by("domain", F.length("domain")).alias("listed_domain")))
    return (asked.join(hits, (F.col("host") == F.col("hit_host")) & (F.col("fetched") == F.col("hit_time")), "left")
            .select("page_id", "host", F.col("listed_domain").isNotNull().alias("blocked"), "listed_domain"))
