"""URL filter: fixed rules first, then the reputation of the host.

A host's share of bad pages is estimated from its labelled pages.  Few hosts have
many, so each estimate is drawn towards that of the registered domain, the
domain's towards that of its suffix, and the suffix's towards that of all pages.
How strongly is learned from how much hosts of a domain, domains of a suffix and
suffixes differ.  A host is blocked once even a cautious bound of its share is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap.llm.lookups import look_up
from aerolap.operators.stats import materialize

# A suffix of two parts: one of these names under a country's code (co.uk, com.br).
SECOND_LEVEL = "ac|co|com|edu|gov|net|org"
LEAST_LINE = 40  # characters of a line that tells one text from others


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (``host/path``) that fits a page; NULL if none does.

    A rule fits its host and all subdomains, where the page's path starts with the rule's.
    """
    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(f"/{rest}"))

    found = [F.when(fits(rule), rule) for rule in sorted(rules, key=len, reverse=True)]
    return F.coalesce(*found, F.lit(None).cast("string"))


def _site(host: Column) -> Column:
    """Host without user name and port."""
    return F.regexp_replace(host, "^.*@|:[0-9]*$", "")


def _levels(site: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a site; an address of numbers is a domain without suffix."""
    suffix = F.regexp_extract(site, rf"(?:^|\.)((?:(?:{SECOND_LEVEL})\.)?[a-z]{{2}}|[^.]*)$", 1)
    number = site.rlike(r"^[0-9.]*$|\]$")
    domain = F.concat(F.regexp_extract(F.substring(site, F.lit(1), F.length(site) - F.length(suffix)), r"([^.]*\.)$", 1), suffix)
    return F.when(number, site).otherwise(domain), F.when(number, "").otherwise(suffix)


def outcomes(pages: DataFrame, html: Column, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Pages whose text is known from labelled documents, and whether it is bad.

    ``pages`` has page_id and site, ``documents`` doc_id and text, ``labels`` doc_id and
    ``bad`` (true or false; NULL doesn't count).  Texts are compared by their lines of
    at least LEAST_LINE characters; a page is bad if, over its known lines, more than
    half of the documents that hold them are.  Returns page_id, site and ``bad``; rows
    that share both count as one page.
    """
    def lines(text: Column) -> Column:
        long = F.filter(F.transform(F.split(text, "\n"), F.trim), lambda line: F.length(line) >= LEAST_LINE)
        return F.array_distinct(F.transform(long, lambda line: F.xxhash64(line)))

    plain = F.regexp_replace(html, "(?s)<(script|style)\\b.*?</\\1>|<[^>]*>", "\n")
    shown = pages.select("page_id", "site", F.explode(lines(plain)).alias("line"))
    marked = labels.where(F.col("bad").isNotNull()).select("doc_id", F.col("bad").cast("double").alias("bad"))
    # Only the lines' hashes meet the labels, never whole texts.
    known = (documents.select("doc_id", lines(F.col("text")).alias("lines")).join(marked, "doc_id")
             .select("bad", F.explode("lines").alias("line")).groupBy("line").agg(F.avg("bad").alias("bad")))
    frequency = shown.groupBy("line").agg(F.count(F.lit(1)).alias("rows"))
    found = look_up(shown, materialize(known.join(frequency, "line")), "line", F.col("page_id"))
    return found.groupBy("page_id", "site").agg((F.avg("bad") > 0.5).alias("bad"))


def _posterior(table: DataFrame) -> DataFrame:
    """Adds ``share``, the expected share of bad pages, and ``certainty``, the pages it rests on.

    ``table`` has the numbers of ``labelled`` and ``bad`` pages, and the share expected
    without them: ``prior``, which rests on ``prior_pages``.  The prior counts as many
    pages as fits how far the rows differ from it beyond chance (method of moments),
    and fewer if it is uncertain itself.  One imagined row that differs much keeps a
    few rows that happen to agree from making the prior certain.
    """
    n, prior = F.col("labelled"), F.col("prior")
    chance = prior * (1 - prior)
    alike, informed = table.agg(
        F.try_divide(F.sum((F.col("bad") - n * prior) ** 2 - n * chance), F.sum(n * (n - 1) * chance)), F.count_if(n > 1)).first()
    alike = (min(max(alike or 0.0, 0.0), 0.999) * informed + 0.5) / (informed + 1)
    weight = 1 / (alike / (1 - alike) + 1 / F.col("prior_pages"))
    return table.withColumns({"certainty": n + weight, "share": (prior * weight + F.col("bad")) / (n + weight)})


def reputations(hosts: DataFrame) -> DataFrame:
    """Adds ``share`` and ``certainty`` to hosts: ``site``, ``rows``, and its numbers of ``labelled`` and ``bad`` pages."""
    domain, suffix = _levels(F.col("site"))
    hosts = hosts.withColumns({"domain": domain, "suffix": suffix})

    def summed(table: DataFrame, *keys: str) -> DataFrame:
        return materialize(table.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")))

    def below(table: DataFrame, above: DataFrame, key: str, own: str) -> DataFrame:
        prior = _posterior(above).select(key, "rows", F.col("share").alias("prior"), F.col("certainty").alias("prior_pages"))
        return look_up(table, materialize(prior), key, F.col(own))

    domains = summed(hosts, "domain", "suffix")
    suffixes = summed(domains, "suffix")
    labelled, bad = suffixes.agg(F.coalesce(F.sum("labelled"), F.lit(0)) + 2, F.coalesce(F.sum("bad"), F.lit(0)) + 1).first()
    suffixes = suffixes.withColumns({"prior": F.lit(bad / labelled), "prior_pages": F.lit(labelled)})
    return _posterior(below(hosts, below(domains, suffixes, "suffix", "domain"), "domain", "site"))


def judge(pages: DataFrame, html: str, documents: DataFrame, labels: DataFrame, allow: Sequence[str] = (),
          block: Sequence[str] = (), most_bad: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Allows or blocks every page of ``pages`` (page_id, url and the column ``html``).

    The longest fitting rule of ``allow`` and ``block`` decides.  Where none fits, the
    page is blocked if its host's share of bad pages exceeds ``most_bad`` even when
    lowered by so many standard ``deviations`` of its posterior distribution.
    ``documents`` and their ``labels`` tell which pages are bad (``outcomes``).  Without
    any, hosts are allowed.

    Returns one row per row: ``page`` (all its columns), ``host``, ``path``, ``rule``,
    ``bad_share``, ``least_bad_share`` (the bound) and ``verdict``.
    """
    host, path = split_url(F.col("page.url"))
    rows = pages.select(F.struct("*").alias("page")).select("page", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("site", _site(F.col("host")))
    labelled = outcomes(rows.select("page.page_id", "site", F.col(f"page.{html}").alias("html")), F.col("html"),
                        documents, labels)
    counts = labelled.groupBy("site").agg(F.count(F.lit(1)).alias("labelled"), F.count_if("bad").alias("bad"))
    hosts = rows.groupBy("site").agg(F.count(F.lit(1)).alias("rows")).join(counts, "site", "left").na.fill(0)
    known = reputations(materialize(hosts))
    least = F.col("share") - deviations * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("certainty") + 1))
    known = materialize(known.select("site", "rows", F.col("share").alias("bad_share"), least.alias("least_bad_share")))
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    judged = look_up(rows.withColumn("rule", rule), known, "site", F.col("page.page_id"))
    blocked = F.when(F.col("rule").isNull(), F.col("least_bad_share") > most_bad).otherwise(F.col("rule").isin(*block))
    return judged.select("page", "host", "path", "rule", "bad_share", "least_bad_share",
                         F.when(blocked, "block").otherwise("allow").alias("verdict"))
