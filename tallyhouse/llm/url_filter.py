"""URL filtering with allow and block rules that propagate across aliases of the same page."""

import re
from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    translate,
)

from tallyhouse.llm.components import EDGES_PER_TASK, connected_components
from tallyhouse.llm.tables import join_results, hint_shuffle_hash
from tallyhouse.llm.tasks import Batches, map_partitions
from tallyhouse.llm.texts import decode_text
from tallyhouse.sources.scratch import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

_BROADCAST_RULE_BYTES = 4 << 20
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and raw-text elements, outside the capture group, so that tags inside them are skipped.
_ALIAS_TAGS = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea|noscript)\b.*?(?:</\1|\z)"
    r"|(<base\s[^<>]*+>|<(?:link|meta)\s(?=[^<>]*?(?:canonical|refresh))[^<>]*+>)"
)
_REFRESH = re.compile(
    r"""\s*[\d.]+\s*[;,\s]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add `host`, `path`, `address`, the directly matched `rule`, the `verdict`, and `alias_rule` if inherited.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains if its path
    is a prefix of the page's path. The longest match takes precedence, with ties going to allow rules.

    Canonical links and meta refresh tags in `html`, along with any `redirects` (`url`, `target`), define
    aliases. Aliases are transitive and can include uncrawled URLs. Scheme and fragment are ignored when
    comparing URLs. A direct match always determines the verdict. Otherwise, a page is blocked if any of
    its aliases is blocked and none is explicitly allowed.

    A URL that is null or lacks `://` has an empty host and path, no aliases, and is allowed. Null HTML
    has no links. Rules without a host or a valid verdict are ignored, and a null rule path matches all paths.
    Every page row is returned, and duplicates get identical results. Empty inputs yield no rows or no matches.
    """
    rules = rules.select(
        _ascii_lower(col("host")).alias("domain"),
        concat_ws("", "path").alias("prefix"),
        "verdict",
    )
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("domain") != ""))
    links = _declared_aliases(pages)
    links = (
        links if redirects is None else links.union(redirects.select("url", "target"))
    )

    parsed = pages.withColumns(
        {"host": _host("url"), "path": _url_part("url", 2), "address": _address("url")}
    )
    verdicts = materialize_result(
        _resolve_verdicts, parsed.select("address"), links, rules, edges_per_task
    )
    return join_results(parsed, verdicts, "address").fillna({"verdict": ALLOW})


def _resolve_verdicts(
    addresses: DataFrame, links: DataFrame, rules: DataFrame, edges_per_task: int
) -> DataFrame:
    """Return the verdict for every address that matches a rule, directly or through an alias."""
    links = links.filter((_host("url") != "") & (_host("target") != ""))
    links = materialize(
        links.select(
            _address("url").alias("a"), _address("target").alias("b")
        ).distinct()
    )
    addresses = materialize(
        addresses.union(links.select(explode(array("a", "b")))).distinct()
    )
    direct_matches = materialize(_match_best_rules(addresses, materialize(rules)))

    components = connected_components(
        links.select(_alias_node("a").alias("a"), _alias_node("b").alias("b")),
        edges_per_task,
    )
    aliases = addresses.join(
        hint_shuffle_hash(components), _alias_node("address") == col("node")
    )
    aliases = materialize(
        aliases.join(hint_shuffle_hash(direct_matches), "address", "left")
    )
    # "allow" sorts before "block", which gives it precedence.
    best_rule = F.min(struct("verdict", "rule")).alias("lead")
    component_rules = materialize(
        aliases.filter("rule IS NOT NULL").groupBy("component").agg(best_rule)
    )
    inherited = aliases.filter("rule IS NULL").join(
        hint_shuffle_hash(component_rules), "component"
    )
    inherited = inherited.selectExpr(
        "address", "lead.verdict", "lead.rule AS alias_rule"
    )
    return direct_matches.unionByName(inherited, allowMissingColumns=True)


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each address's best rule by joining on domain suffixes, up to the label count of the deepest rule."""
    depth = size(split("domain", r"\."))
    rule_bytes = octet_length(concat("domain", "prefix"))
    max_depth, total_bytes = rules.agg(
        coalesce(F.max(depth), lit(1)), coalesce(F.sum(rule_bytes), lit(0))
    ).first()
    parsed = addresses.select(
        "address",
        _url_part("address", 1).alias("host"),
        _url_part("address", 2).alias("path"),
    )
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -count) for count in range(1, max_depth + 1))
        )
    )
    rules = (
        broadcast(rules)
        if total_bytes <= _BROADCAST_RULE_BYTES
        else hint_shuffle_hash(rules)
    )
    matches = (
        parsed.withColumn("domain", explode(domains))
        .join(rules, "domain")
        .filter("startswith(path, prefix)")
    )
    rule = concat("domain", "prefix")
    best_rule = F.min(struct(-length(rule), "verdict", rule.alias("rule"))).alias(
        "best"
    )
    return (
        matches.groupBy("address")
        .agg(best_rule)
        .select("address", "best.rule", "best.verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _url_part(url_col: str, group: int) -> Column:
    return regexp_extract(concat_ws("", url_col), _HOST_PATH_QUERY, group)


def _host(url_col: str) -> Column:
    return _ascii_lower(_url_part(url_col, 1))


def _address(url_col: str) -> Column:
    """Normalize a URL by dropping its scheme and fragment and lowercasing its host."""
    return concat(
        lit("://"), _host(url_col), _url_part(url_col, 2), _url_part(url_col, 3)
    )


def _alias_node(address_col: str) -> Column:
    """Return an address's node id in the alias graph, normalizing an empty path to `/`."""
    return regexp_replace(address_col, "^(://[^/?]*+)(?!/)", "$1/")


def _declared_aliases(pages: DataFrame) -> DataFrame:
    """Extract the `url` and absolute `target` of each canonical link and meta refresh.

    Only the relevant tags are sent to the Python workers, not the full HTML.
    """

    def resolve_links(batches: Batches) -> Iterator[tuple[list[str], list[str]]]:
        for batch in batches:
            rows = zip(
                *(map(decode_text, column.to_pylist()) for column in batch.columns),
                strict=True,
            )
            links = [
                (url, target)
                for url, tags in rows
                for target in _AliasParser(url).targets(tags)
            ]
            yield [url for url, _ in links], [target for _, target in links]

    tags = array_join(regexp_extract_all("html", lit(_ALIAS_TAGS), 2), "")
    candidates = pages.filter(
        col("html").ilike("%canonical%") | col("html").ilike("%refresh%")
    )
    page_tags = candidates.select(
        col("url").cast("binary"), tags.cast("binary").alias("tags")
    )
    return map_partitions(page_tags, resolve_links, "url string, target string")


class _AliasParser(HTMLParser):
    def __init__(self, url: str) -> None:
        super().__init__()
        self._url = url
        self._base = ""
        self._references = []

    def targets(self, tags: str) -> Iterator[str]:
        self.feed(tags)
        for reference in self._references:
            with suppress(ValueError):
                yield urljoin(urljoin(self._url, self._base), reference.strip())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value for name, value in reversed(attrs) if value}
        if tag == "base":
            self._base = self._base or attributes.get("href", "")
        elif (
            tag == "link"
            and "canonical" in attributes.get("rel", "").lower().split()
            and "href" in attributes
        ):
            self._references.append(attributes["href"])
        elif attributes.get("http-equiv", "").lower() == "refresh" and (
            match := _REFRESH.match(attributes.get("content", ""))
        ):
            self._references.append(match[1])
