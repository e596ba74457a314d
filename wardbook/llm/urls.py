"""Blocking pages by host and path rules and by a list of URLs of any size, in built-in functions only."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.bloom import BITS_PER_ENTRY, MAX_BLOCKS, with_possible_hit
from wardbook.llm.frames import PassthroughFrame, lower_ascii, text_or_empty
from wardbook.llm.identical_rows import salted_join
from wardbook.sources.files import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# User names, a leading "www.", a final dot and the default ports don't change which site is meant.
_HOST_STRIP_PATTERN = r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$"

# Query parameters that only record where a visitor came from.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[^=]*|fbclid|gclid|ref)(?:=|$)"


class UrlRule(NamedTuple):
    """Gives its ``verdict`` on a host and all its subdomains, for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = BITS_PER_ENTRY,
    most_blocks: int = MAX_BLOCKS,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Judge each page's URL by ``rules`` and, where none fits, by whether it is among the URLs in ``listed``.

    Adds:

    - ``host``: from the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case
    - ``path``: from there up to ``?``, ``#`` or the end
    - ``rule``: the host and path of the longest rule that fits, or null
    - ``verdict``: that rule's, else ``block`` if the URL is listed, else ``allow``
    - ``canonical_url``, ``possible_hit`` (it passed the Bloom filter) and ``listed`` (it is really on the list)

    The list is compared in canonical form. Its blocked Bloom filter is broadcast, and has at most ``most_blocks`` of
    64 bytes. Only the possible hits are shuffled, into a hash join with the list that removes the false positives. A
    list too long for the filter makes more of those, but never a wrong verdict.

    A URL that is null or has no ``://`` has an empty host and path and is allowed; on the list it is ignored. URLs of
    any length count whole. Of two rules of equal length the earlier wins. Repeats on the list count once, and
    repeated pages are each judged. Ids only spread a frequent URL over tasks and may be null. Either table may be
    empty. Other columns pass through unless they are named like a result.
    """
    url = text_or_empty(url_column)
    entries = materialize(
        listed.select(canonical_url(url).alias("canonical_url")).dropna().distinct()
    )
    carrier = PassthroughFrame(
        pages, id=F.col(id_column), url=url, canonical_url=canonical_url(url)
    )
    probed = with_possible_hit(
        carrier.rows, entries, "canonical_url", bits_per_url, most_blocks
    )
    exact = entries.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    hits = salted_join(probed.filter("possible_hit"), exact, ["canonical_url"], "left")
    judged = hits.unionByName(
        probed.filter("NOT possible_hit"), allowMissingColumns=True
    )

    judged = judged.withColumns(
        {"host": _extract_host(F.col("url")), "path": _extract_path(F.col("url"))}
    )
    return carrier.deliver(
        judged.withColumn("fitting", _match_longest_rule(rules)),
        *("host", "path", "canonical_url", "possible_hit"),
        listed=F.col("listed").isNotNull(),
        rule=F.col("fitting")[0],
        verdict=F.coalesce(
            F.col("fitting")[1], F.when(F.col("listed"), "block"), F.lit("allow")
        ),
    )


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of one page, or null without a host.

    It has no scheme, fragment, final slash or tracking parameters, and the other parameters are sorted.
    """
    parameters = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    meaningful = F.filter(
        parameters,
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    site = F.nullif(
        F.regexp_replace(_extract_host(url), _HOST_STRIP_PATTERN, ""), F.lit("")
    )
    return F.concat(
        site,
        F.rtrim(_extract_path(url), F.lit("/")),
        F.lit("?"),
        F.array_join(F.sort_array(meaningful), "&"),
    )


def _extract_host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """The name and verdict of the longest rule that fits ``host`` and ``path``."""
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    fitting = (
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(*fitting, F.lit(None).cast("array<string>"))
