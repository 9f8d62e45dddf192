"""Classify pages by URL rules and propagate blocks to every alias of a blocked URL.

Two URLs are aliases if a chain of redirects and canonical links connects them, in either direction. Variants that
servers routinely redirect between (the scheme, ``www.`` and ``m.``, a default port, a trailing slash, tracking
parameters) are normalized to one address up front, so they add no edges to the alias graph.

Rules are stored in a table and matched with equi-joins, so the same approach scales to blocklists of millions of sites.
"""

from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import scratch
from martwright.llm.words import ascii_lower
from martwright.operators.components import connected_components
from martwright.operators.joins import skew_join
from martwright.operators.sizing import with_columns_once
from martwright.session import create_report_df

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*(?:&|\z)"

# Comments and scripts are matched but not captured, so tags inside them are skipped.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_TARGET = r"""(?is)^link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TARGET = r"""(?is)^meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?[;,\s]url\s*=\s*["']?([^"'\s]+)"""


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"{self} needs a host in lower case and the verdict {ALLOW} or {BLOCK}."
            )


def _extract_host(url: Column) -> Column:
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, 1)
    )


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that its common variants compare equal. Return null if it has no host."""
    site = F.regexp_replace(
        _extract_host(url), r"^(?:.*@)?(?:(?:www|m)\.(?=.+\.))?|\.?(?::80|:443)?\z", ""
    )
    query = F.regexp_replace(
        F.regexp_extract(url, _HOST_PATH_QUERY, 3), _TRACKING_PARAMETER, ""
    )
    return F.when(
        _extract_host(url) != "",
        F.concat(
            site, F.rtrim(_extract_path(url), F.lit("/")), F.rtrim(query, F.lit("?&"))
        ),
    )


def _resolve_url(link: Column, base_url: Column) -> Column:
    """Resolve a possibly relative link against ``base_url``."""
    origin = F.regexp_extract(base_url, r"^.*?://[^/?#]*", 0)
    link_path = F.regexp_extract(link, r"^[^?#]*", 0)
    path = (
        F.when(link_path == "", _extract_path(base_url))
        .when(link_path.startswith("/"), link_path)
        .otherwise(
            F.concat(
                F.regexp_replace(_extract_path(base_url), r"/[^/]*\z", ""),
                F.lit("/"),
                link_path,
            )
        )
    )
    normalized_path = F.aggregate(
        F.split(F.substr(path, F.lit(2)), "/"),
        F.lit(""),
        lambda acc, segment: F.when(
            segment == "..", F.regexp_replace(acc, r"/[^/]*\z", "")
        )
        .when(segment == ".", acc)
        .otherwise(F.concat(acc, F.lit("/"), segment)),
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("https:"), link))
        .otherwise(
            F.concat(origin, normalized_path, F.regexp_extract(link, r"[?#].*", 0))
        )
    )


def extract_declared_targets(url: Column, html: Column) -> Column:
    """Extract the targets of a page's canonical links and meta refresh tags as absolute URLs."""
    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_LINK_OR_META_TAG), 1), "")
    links = F.transform(
        tags,
        lambda tag: F.concat(
            *(
                F.regexp_extract(tag, pattern, 1)
                for pattern in (_CANONICAL_TARGET, _REFRESH_TARGET)
            )
        ),
    )
    return F.transform(
        F.array_remove(links, ""),
        lambda link: _resolve_url(F.regexp_replace(link, "&amp;", "&"), url),
    )


def read_rule_list(spark: SparkSession, path: str, verdict: str = BLOCK) -> DataFrame:
    """Read rules from text files with a ``host`` or ``host/path`` per line, skipping blank lines and ``#`` comments."""
    host, prefix = (
        F.regexp_extract("value", r"^\s*([^/#\s]*)([^#\s]*)", group) for group in (1, 2)
    )
    rules = spark.read.text(path).select(
        F.lit(verdict).alias("verdict"), host.alias("host"), prefix.alias("path")
    )
    return rules.where("host != ''")


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Deduplicate rules to one ``verdict`` per ``site`` and path ``prefix``. Conflicts resolve to allow."""
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.format_string(f"A rule's verdict is {ALLOW} or {BLOCK}, not %s.", verdict)
    )
    group_keys = ascii_lower(F.col("host")).alias("site"), F.coalesce(
        "path", F.lit("")
    ).alias("prefix")
    validated_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        verdict_error
    )
    return scratch.save(
        rules.where("host != ''")
        .groupBy(*group_keys)
        .agg(F.min(validated_verdict).alias("verdict"))
    )


def _find_best_matching_rules(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Return the highest-precedence rule, as ``own``, for each ``host`` and ``path`` that matches any rule.

    Each URL is exploded into its parent domains, then into one path prefix per distinct prefix length in that domain's
    rules. The join fan-out therefore depends on the number of distinct lengths, not the number of rules for a site.
    """
    sites = scratch.save(
        rule_index.groupBy("site").agg(
            F.collect_set(F.length("prefix")).alias("lengths")
        )
    )
    max_labels = sites.agg(F.max(F.size(F.split("site", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    candidates = skew_join(
        urls.select("host", "path", F.explode(domains).alias("site")), sites, "site"
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    matches = skew_join(
        candidates.withColumn("prefix", F.explode(prefixes)).drop("lengths"),
        rule_index,
        ["site", "prefix"],
    )
    rule = F.concat("site", "prefix")
    sort_key = F.struct(-F.length(rule), "verdict", -F.length("site"))
    return matches.groupBy("host", "path").agg(
        F.min_by(F.struct(rule.alias("rule"), "verdict"), sort_key).alias("own")
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = F.col("url")
    return scratch.save(
        with_columns_once(
            urls,
            host=_extract_host(url),
            path=_extract_path(url),
            address=normalize_url(url),
        )
    )


def _with_alias_group(
    urls: DataFrame, roots: DataFrame, all_urls: DataFrame
) -> DataFrame:
    joined = skew_join(
        urls,
        roots.withColumnRenamed("node", "address"),
        "address",
        "left",
        keys_from=all_urls,
    )
    return joined.withColumn("alias_group", F.coalesce("root", "address"))


def classify_pages(
    pages: DataFrame,
    rules: DataFrame | Iterable[Rule],
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_alias``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects`` may add a crawler's ``url`` and ``target`` pairs.
    A ``rules`` DataFrame has the fields of ``Rule``. Its hosts are case-insensitive, rules without a host are skipped,
    a null path is treated as empty, and an unknown verdict fails the job.

    The longest matching rule takes precedence, with ties resolved to allow. A page that matches a rule gets that
    rule's verdict, so an explicit allow overrides any blocked alias. An unmatched page is blocked if a rule blocks any
    of its aliases, crawled or not, and ``blocked_alias`` holds the first in sort order. Allow verdicts are never
    propagated, since anyone can link to an allowed site.

    A URL that is null or has no ``://`` has an empty host and path, no aliases, and is allowed. Null HTML yields no
    links. Every row is returned, including duplicates, and other columns are ignored.
    """
    if not isinstance(rules, DataFrame):
        rules = create_report_df(
            pages.sparkSession,
            list(map(astuple, rules)),
            "verdict string, host string, path string",
        )
    rule_index = _build_rule_index(rules)
    targets = extract_declared_targets(F.col("url"), F.col("html"))
    crawled = _parse_urls(pages.select("page_id", "url", targets.alias("targets")))
    links = crawled.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    roots = connected_components(
        links.select(normalize_url(F.col("url")), normalize_url(F.col("target"))).toDF(
            "from", "to"
        )
    )

    linked_urls = _parse_urls(
        links.select(F.explode(F.array("url", "target")).alias("url")).distinct()
    )
    all_urls = crawled.select(linked_urls.columns).union(linked_urls)
    best_rules = scratch.save(_find_best_matching_rules(all_urls, rule_index))
    blocked_urls = skew_join(
        all_urls,
        best_rules.where(F.col("own.verdict") == BLOCK),
        ["host", "path"],
        "left_semi",
    )
    blocked_groups = _with_alias_group(blocked_urls, roots, all_urls).groupBy(
        "alias_group"
    )
    blocked_groups = scratch.save(
        blocked_groups.agg(F.min("url").alias("blocked_alias"))
    )
    grouped = skew_join(
        _with_alias_group(crawled.drop("targets"), roots, all_urls),
        blocked_groups,
        "alias_group",
        "left",
    )
    classified = skew_join(
        grouped, best_rules, ["host", "path"], "left", keys_from=all_urls
    )
    blocked_alias = F.when(F.col("own").isNull(), F.col("blocked_alias"))
    verdict = F.coalesce(
        "own.verdict", F.when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "own.rule",
        verdict.alias("verdict"),
        "alias_group",
        blocked_alias.alias("blocked_alias"),
    )
