"""Allow or block pages using a small set of site-level rules and a URL blocklist of any size."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm import urls
from retailmart.llm.bloom import BlockedBloomFilter
from retailmart.llm.frames import unnest_columns, nest_columns, store
from retailmart.operators.joins import filter_not_null, lookup


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The host concatenated with the path prefix."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Add a ``verdict`` for each page's ``url``. Matching rules take precedence over the blocklist.

    The ``url`` values of ``pages`` and ``blocklist`` are compared in canonical form; blocklist
    entries may omit the scheme. A Bloom filter rules out most pages map-side. Only the candidate
    matches are shuffled, into a hash join with the blocklist that removes false positives.

    Also adds ``host``, ``path``, the longest matching ``rule`` (ties go to the first one given),
    ``canonical_url`` and ``is_listed``. A null URL or one without ``://`` has an empty host and
    path and is allowed. Null and duplicate blocklist entries have no effect, and pages are not
    deduplicated. URLs may have any length, and either table may be empty. Other columns are
    preserved unless their names collide with an output column.
    """
    url = F.col("url")
    with_scheme = F.when(url.rlike("^[^/?#]*://"), url).otherwise(
        F.concat(F.lit("://"), url)
    )
    entries = blocklist.select(urls.canonicalize_url(with_scheme).alias("canonical"))
    blocked_urls = filter_not_null(store(entries.distinct()), "canonical")
    bloom = BlockedBloomFilter.build(blocked_urls, "canonical", bits_per_url)

    probed = bloom.probe(
        nest_columns(pages, canonical=urls.canonicalize_url(url)),
        "canonical",
        "is_possible",
    )
    blocklist_lookup = blocked_urls.withColumn("is_listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    checked_candidates = lookup(
        probed.filter("is_possible"), blocklist_lookup, "canonical", "left"
    )
    checked_pages = checked_candidates.unionByName(
        probed.filter(~F.col("is_possible")), allowMissingColumns=True
    )

    page_url = F.col("row.url")
    checked_pages = checked_pages.withColumns(
        {"host": urls.host(page_url), "path": urls.path(page_url)}
    )
    is_listed = F.col("is_listed").isNotNull()
    return unnest_columns(
        checked_pages.withColumn("rule", _match_longest_rule(rules)),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce(
            "rule.verdict", F.when(is_listed, "block").otherwise("allow")
        ),
        canonical_url=F.col("canonical"),
        is_listed=is_listed,
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
