"""Allow and block rules for URLs, matched by a sorted sweep over reversed host names.

``www.example.com`` becomes the key ``com.example.www.``. In the order of these
keys a rule's host and all its subdomains are one interval, and intervals nest
or lie apart. A sweep in that order therefore needs only a stack of the rules
still open: it drops those that have ended and hands the rest to each host.
The path decides among them.

Only distinct hosts are swept, so a host with very many pages weighs no more
than any other. Rules and hosts are sorted together and cut into short runs,
wherever the cuts fall: a domain with millions of subdomains takes many runs.
A rule that is still open where a run starts has a host that the first one of
the run ends with, so each run looks its open rules up by these few names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hosts and rules in one sweep.
RUN = 500
_PATHS = "array<struct<length:int,path:string,verdict:string>>"
_OPEN = f"array<struct<until:string,host:string,paths:{_PATHS}>>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: One pass over a run's events in key order; a rule comes before the hosts it holds.
_SWEEP = f"""
aggregate(
  events,
  named_struct('open', cast(array() as {_OPEN}), 'found', cast(array() as array<struct<host:string,open:{_OPEN}>>)),
  (state, event) -> if(
    event.is_host,
    named_struct(
      'open', filter(state.open, rule -> event.key < rule.until),
      'found', concat(state.found, array(named_struct(
        'host', event.host, 'open', filter(state.open, rule -> event.key < rule.until))))),
    named_struct(
      'open', concat(filter(state.open, rule -> event.key < rule.until),
                     array(named_struct('until', event.until, 'host', event.host, 'paths', event.paths))),
      'found', state.found)),
  state -> state.found)
"""

#: The rules of the site review: host, path, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of an absolute URL; both empty without ``://``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.expr(f"substring({url}, locate('://', {url}) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _key(host: str) -> Column:
    """Place of a host in the sweep: its labels from the right, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _sorted_runs(events: DataFrame) -> DataFrame:
    """Events in key order, a rule before the hosts it holds, with the number of their run.

    Spark draws the ranges from a sample, so the order is stored before it is used twice.
    """
    at = F.monotonically_increasing_id()
    ordered = events.repartitionByRange("key").sortWithinPartitions("key", "is_host")
    return ordered.withColumn("run", F.floor(at / RUN)).checkpoint()


def _still_open(events: DataFrame) -> DataFrame:
    """Rules that begin before a run and hold its first event, as events of that run."""
    first = events.groupBy("run").agg(F.min(F.struct("key", "is_host")).alias("first")).select("run", "first.*")
    labels = F.split("key", r"\.", -1)
    above = first.withColumn("labels", labels).select(
        "run", F.explode(F.expr("""
            transform(sequence(1, size(labels) - 1), n -> struct(
                concat(array_join(slice(labels, 1, n), '.'), '.') as key, n < size(labels) - 1 or is_host as earlier))
        """)).alias("above"),
    )
    above = above.where("above.earlier").select("run", "above.key")
    return events.where("not is_host").drop("run").join(above, "key").select(*events.columns)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every page's ``url``: page_id, host, path, rule, verdict.

    Rules have ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all subdomains where the
    path starts with its own. Of several, the one with the longest host wins, then the longest path; of the same rule
    given twice, block. A URL that no rule fits has a null rule and the ``default`` verdict, and so has a null URL. Rules
    without a host are ignored, repeated pages are all judged, and other columns are ignored.
    """
    host, path = url_parts("url")
    parsed = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    hosts = parsed.select("host").where("host != ''").distinct()
    longest = F.sort_array(F.collect_list(F.struct(F.length("path").alias("length"), "path", "verdict")), asc=False)
    rules = (
        rules.where("host is not null and host != ''")
        .select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .groupBy("host").agg(longest.alias("paths"))
    )
    rules = rules.withColumns({"key": _key("host"), "is_host": F.lit(False)})
    rules = rules.withColumn("until", F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/")))
    hosts = hosts.withColumns({"key": _key("host"), "is_host": F.lit(True)})
    events = _sorted_runs(hosts.unionByName(rules, allowMissingColumns=True))
    event = F.struct("key", "is_host", "host", "until", "paths")
    found = (
        events.unionByName(_still_open(events))
        .groupBy("run").agg(F.sort_array(F.collect_list(event)).alias("events"))
        .select(F.inline(F.expr(_SWEEP)))
        .where(F.size("open") > 0)
    )
    fitting = F.expr("""
        filter(flatten(transform(reverse(open), rule -> transform(
            rule.paths, p -> named_struct('host', rule.host, 'path', p.path, 'verdict', p.verdict)))),
            rule -> startswith(path, rule.path))
    """)
    judged = parsed.join(found, "host", "left").withColumn("winner", F.get(fitting, F.lit(0)))
    return judged.select(
        "page_id", "host", "path", F.concat("winner.host", "winner.path").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all crawled pages by the site rules; pages outside them are allowed."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
