"""Filter web captures by the lists that were in force when each was fetched.

List entries are dated: an entry is added one day and may be removed another.  Its
changes become validity intervals, and every capture is judged by the intervals that
hold its fetch time, so later changes of a list never alter earlier decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.staging import staged


def entry_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which entries are on their lists.

    ``changes`` has ``list_name``, ``entry``, ``action`` (``add`` or ``remove``) and
    ``changed_at``.  Returns ``list_name``, ``entry``, ``since`` and ``until``
    (excluded; null while the entry is still listed).  Of changes at one time, a
    removal is the last.  Changes with a null field are left out.
    """
    history = Window.partitionBy("list_name", "entry").orderBy("changed_at", "action")
    return (
        changes.select("list_name", F.lower("entry").alias("entry"), "action", "changed_at").dropna()
        .withColumn("until", F.lead("changed_at").over(history))
        .where("action = 'add' AND (until IS NULL OR until > changed_at)")
        .select("list_name", "entry", F.col("changed_at").alias("since"), "until")
    )


#: Host and path of a URL, without user, port, query and fragment; any characters may stand in them.
URL_PARTS = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#\\]*\]|[^:/?#\\]*)[^/?#\\]*([^?#]*)"


def url_places(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``, the parts of the path that are not empty, in lower case.

    URLs without a host are left out; characters that a strict parser rejects are taken as
    they are.
    """
    url = F.lower(F.btrim("url", F.lit(" \t\r\n")))
    host = F.rtrim(F.regexp_extract(url, URL_PARTS, 1), F.lit("."))
    path = F.filter(F.split(F.regexp_extract(url, URL_PARTS, 2), r"[/\\]"), lambda part: part != "")
    return urls.withColumn("host", host).where("host <> ''").withColumn("path", path)


def listed_hosts(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """The intervals of every ``host`` that is on a list itself or by a parent domain.

    Only parent domains of as many labels as some entry has are looked up.
    """
    labels = F.size(F.split("entry", "[.]"))
    fewest, most = domains.agg(F.min(labels), F.max(labels)).first()
    names = F.split("host", "[.]")
    lengths = F.filter(F.sequence(F.lit(fewest or 1), F.lit(most or 1)), lambda n: n <= F.size(names))
    parents = F.transform(lengths, lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."))
    return hosts.withColumn("entry", F.explode(parents)).join(domains, "entry").select(
        "host", "list_name", "since", "until")


def listed_sections(places: DataFrame, sections: DataFrame) -> DataFrame:
    """Rows of ``places`` with the intervals of every listed section that holds them.

    A section is a host with the first parts of a path.  Paths are cut only on hosts that
    have sections on a list, and no deeper than the deepest of these.
    """
    depth = F.size(F.split("entry", "/")) - 1
    hosts = sections.groupBy(F.substring_index("entry", "/", 1).alias("host")).agg(F.max(depth).alias("depth"))
    depths = F.filter(F.sequence(F.lit(1), F.col("depth")), lambda n: n <= F.size("path"))
    folders = F.transform(depths, lambda n: F.concat_ws("/", "host", F.slice("path", 1, n)))
    return places.join(hosts, "host").withColumn("entry", F.explode(folders)).join(sections, "entry")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture by the entries active at its fetch time.

    ``captures`` has ``url`` and ``fetched_at``; ``changes`` is described at
    :func:`entry_intervals`.  Returns the rows of ``captures`` with two more columns:
    ``lists``, the sorted names of lists that held a matching entry, and ``blocked``.
    An entry is a host, which stands for its subdomains too, or a host with the first parts
    of a path; letter case is ignored.  A null url or fetch time is never blocked.
    Captures that repeat a url and time are looked up once, and parent domains once for
    each host.
    """
    intervals = staged(entry_intervals(changes), "list-intervals")
    sections = F.contains("entry", F.lit("/"))
    places = url_places(captures.select("url", "fetched_at").dropna().distinct())
    hosts = staged(listed_hosts(places.select("host").distinct(), intervals.where(~sections)), "listed-hosts")
    found = ["url", "fetched_at", "list_name", "since", "until"]
    matches = (
        places.join(hosts, "host").select(found)
        .unionByName(listed_sections(places, intervals.where(sections)).select(found))
        .where("since <= fetched_at AND (until IS NULL OR fetched_at < until)")
        .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    )
    kept = captures.drop("lists", "blocked")
    return kept.join(matches, ["url", "fetched_at"], "left").select(
        *(kept[name] for name in kept.columns),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("lists").isNotNull().alias("blocked"))
