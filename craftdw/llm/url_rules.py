"""URL filtering: fixed host rules first, then association rules mined from labelled URLs.

A URL is a set of tokens (host labels, path segments, query keys).  FP-growth finds
token sets that occur often, and those that nearly always carry one label become
rules.  An index from one token of each rule to the rule finds the rules a URL can
match without trying them all.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HostRule:
    """Decides all URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to /, ? or #, with A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), _URL, 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), _URL, 2)


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL; numbers count by their first digit."""
    hosts = F.transform(F.split(host(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path(url), "/"), lambda x: F.regexp_replace(F.lower(x), r"\.\w+$", ""))
    segments = F.transform(segments, lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"^(\d)\d*$", "$1..")))
    query = F.regexp_extract_all(F.coalesce(url.cast("string"), F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    query = F.transform(query, lambda x: F.concat(F.lit("query:"), F.lower(x)))
    return F.filter(F.array_distinct(F.concat(hosts, segments, query)), lambda x: ~x.endswith(":"))


def mine_rules(labelled: DataFrame, support: float = 0.005, confidence: float = 0.9) -> DataFrame:
    """Rules (items, any_of, label, confidence, support) from labelled URLs (url, label).

    Tokens found on exactly the same URLs count as one, so that they do not multiply the
    token sets: ``items`` names the smallest of each such group and ``any_of`` lists its
    tokens, each of which stands for the group.  A token that only ever comes with one
    label is a rule by itself; adding tokens could not make it surer, so FP-growth mines
    combinations of the other tokens only.  A rule is dropped when one with a token less
    is at least as certain of the same label.  Without labelled URLs there are no rules.
    """
    urls = labelled.where("label is not null").select(
        F.monotonically_increasing_id().alias("id"), "label", url_tokens(F.col("url")).alias("tokens")
    )
    urls = urls.checkpoint()  # fixes the ids
    total = urls.count()
    least = max(1, math.ceil(support * total))
    uses = urls.select("id", "label", F.explode("tokens").alias("token"))
    where_found = F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("where_found")
    tokens = uses.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), where_found, F.min("label").alias("label"), F.max("label").alias("last_label")
    )
    groups = (
        tokens.where(F.col("n") >= least)
        .groupBy("n", "where_found", "label", "last_label")
        .agg(F.min("token").alias("item"), F.array_sort(F.collect_set("token")).alias("any_of"))
        .checkpoint()
    )
    certain = groups.where("label = last_label").select(
        F.array("item").alias("items"), "label", F.lit(1.0).alias("confidence"), (F.col("n") / total).alias("support")
    )

    open_ = groups.where("label <> last_label").select(F.col("item").alias("token"))
    baskets = uses.join(open_, "token", "left_semi").groupBy("id", "label").agg(F.collect_set("token").alias("tokens"))
    baskets = baskets.select(F.array_append("tokens", F.concat(F.lit("label:"), "label")).alias("items")).checkpoint()
    n = max(1, baskets.count())
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / n), minConfidence=confidence).fit(baskets)
    mined = (
        model.associationRules.where(F.col("consequent")[0].startswith("label:"))
        .select(
            F.array_sort("antecedent").alias("items"),
            F.substring(F.col("consequent")[0], 7, 2**31 - 1).alias("label"),
            "confidence",
            (F.col("support") * n / max(1, total)).alias("support"),
        )
        .checkpoint()
    )
    one_less = F.explode(F.transform("items", lambda x: F.array_remove("items", x))).alias("less")
    shorter = mined.select(F.col("items").alias("less"), "label", F.col("confidence").alias("sure"))
    needless = mined.select("items", "label", "confidence", one_less).join(shorter, ["less", "label"]).where("sure >= confidence")
    rules = certain.unionByName(mined.join(needless, ["items", "label"], "left_anti"))

    members = groups.select("item", "any_of")
    named = rules.select("items", "label", F.explode("items").alias("item")).join(members, "item")
    named = named.groupBy("items", "label").agg(F.collect_list("any_of").alias("any_of"))
    return rules.join(named, ["items", "label"]).select("items", "any_of", "label", "confidence", "support")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, label) of every distinct url that a rule matches: the most certain rule decides, then the best supported.

    A rule matches a URL that has a token of each of its groups.  The index leads from
    the tokens of one group to the rule.
    """
    tokens = urls.select("url").distinct().select("url", url_tokens(F.col("url")).alias("tokens"))
    index = rules.select(F.explode(F.col("any_of")[0]).alias("token"), "any_of", "label", "confidence", "support")
    found = (
        tokens.select("url", "tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.forall("any_of", lambda group: F.arrays_overlap(group, F.col("tokens"))))
    )
    order = F.struct("confidence", "support", "label")
    return found.groupBy("url").agg(F.max_by("label", order).alias("label"))


def judge_urls(pages: DataFrame, rules: Sequence[HostRule], default: str = "allow", support: float = 0.005, confidence: float = 0.9) -> DataFrame:
    """Decide every page by the longest fitting host rule, otherwise by mined rules.

    ``pages`` needs page_id and url.  URLs that a host rule decides are the labelled
    examples from which the other rules are mined; a URL that matches none gets
    ``default``.  Returns one row per row of pages: page_id, host, path, rule (the
    host rule, or NULL) and verdict.  A NULL url, or one without ``://``, has an
    empty host and path and fits no host rule.
    """
    urls = pages.select("page_id", F.col("url").cast("string").alias("url"))
    urls = urls.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule = fixed = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = F.col("path").startswith(r.path) & ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}"))
        rule = F.when(fits, r.name).otherwise(rule)
        fixed = F.when(fits, r.verdict).otherwise(fixed)
    urls = urls.withColumns({"rule": rule, "fixed": fixed}).checkpoint()
    mined = mine_rules(urls.select("url", F.col("fixed").alias("label")), support, confidence)
    open_ = match_rules(urls.where("fixed is null and url is not null"), mined)
    verdict = F.coalesce("fixed", "label", F.lit(default)).alias("verdict")
    return urls.join(open_, "url", "left").select("page_id", "host", "path", "rule", verdict)
