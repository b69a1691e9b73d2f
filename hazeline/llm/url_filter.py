"""Allow or block pages by URL rules and propagate blocks to their aliases, using only DataFrame operations.

Redirects and canonical links group equivalent URLs into connected components. Blocking any URL, crawled or not,
blocks its whole component, except for URLs that a rule explicitly allows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    size,
    split,
)

from hazeline.llm.components import connected_components, with_component
from hazeline.llm.frames import broadcast_ids
from hazeline.llm.urls import (
    url_fingerprint,
    ascii_lower,
    extract_alias_urls,
    extract_host,
    path_of,
    resolve_url,
)
from hazeline.sources.workspace import broadcast_if_small, materialize


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, host, path)`` rules; read large rule sets from storage."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rows = spark.range(1, numPartitions=1).select(explode(rules_array).alias("rule"))
    return rows.selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, allowed)`` with the longest matching rule for each distinct URL that has a match."""
    rules = rules.filter("verdict IN ('allow', 'block') AND host != ''").select(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        (col("verdict") == "allow").alias("allowed"),
    )
    n_rules, max_depth = rules.agg(
        count("*"), F.max(size(split("domain", r"\.")))
    ).first()
    host_suffixes = (
        f"transform(sequence(1, {max_depth or 1}), n -> substring_index(host, '.', -n))"
    )
    parsed_urls = urls.select(
        "url", extract_host(col("url")).alias("host"), path_of(col("url")).alias("path")
    )
    domains = parsed_urls.selectExpr(
        "url", "path", f"explode(array_distinct({host_suffixes})) AS domain"
    )
    matches = domains.join(broadcast_if_small(rules, n_rules), "domain").filter(
        "startswith(path, prefix)"
    )
    longest_match = expr(
        "max(struct(length(domain || prefix), allowed, domain || prefix AS rule)) AS best"
    )
    return (
        matches.groupBy("url")
        .agg(longest_match)
        .select("url", "best.rule", "best.allowed")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict, inherited_from`` for each row of ``pages``.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches URLs on its host and
    all subdomains by path prefix. The longest match applies and is reported as ``rule``; ties resolve to allow.
    An unmatched page is allowed unless an alias is blocked, in which case ``inherited_from`` holds the blocking rule.
    Aliases come from the ``html`` of the pages and from ``redirects``, a crawl log of ``url`` and ``location``.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Null HTML declares no
    aliases. Rules without a host or a valid verdict are ignored, as are extra columns. Duplicate rows are preserved.
    The HTML is read once and never shuffled.
    """
    pages = materialize(
        pages.select("page_id", "url", extract_alias_urls(col("html")).alias("aliases"))
    )
    links = pages.select("url", explode("aliases").alias("location"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "location"))
    links = materialize(
        links.select("url", resolve_url(col("url"), col("location")).alias("location"))
    )
    components = connected_components(
        links.select(url_fingerprint(col("url")), url_fingerprint(col("location")))
    )

    def with_alias_class(df: DataFrame) -> DataFrame:
        return with_component(
            df.withColumn("address", url_fingerprint(col("url"))),
            components,
            "address",
            "alias_class",
        )

    all_urls = pages.select("url").union(
        links.select(explode(array("url", "location")))
    )
    rule_matches = materialize(_match_longest_rules(all_urls, rules))
    blocked_components = (
        with_alias_class(rule_matches.filter("NOT allowed"))
        .groupBy("alias_class")
        .agg(F.min("rule").alias("inherited"))
    )
    annotated_pages = with_alias_class(pages).join(
        broadcast_ids(materialize(blocked_components)), "alias_class", "left"
    )
    return annotated_pages.join(rule_matches, "url", "left").select(
        "page_id",
        "url",
        extract_host(col("url")).alias("host"),
        path_of(col("url")).alias("path"),
        "rule",
        expr("if(coalesce(allowed, inherited IS NULL), 'allow', 'block') AS verdict"),
        expr("if(rule IS NULL, inherited, NULL) AS inherited_from"),
    )
