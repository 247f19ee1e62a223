"""Allow or block URLs using rules indexed by their rarest literal token.

A URL's tokens are its runs of ASCII letters and digits. A rule can only match a URL that contains all of the rule's
literal tokens, so each rule is indexed by the token found in the fewest URLs, and its regex runs only on those URLs.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    struct,
    translate,
    when,
)

from bronzegate.llm.documents import lookup
from bronzegate.operators.joins import skew_safe_join
from bronzegate.storage.scratch import materialize, create_small_df

ALLOW, BLOCK = "allow", "block"

# Added to every URL's tokens as the join key for rules that have no literal token.
_WILDCARD_KEY = ""
_SUBDOMAIN_PATTERN = r"(?:[^/?#]*\.)?"


def _literal_tokens(pattern: str) -> list[str]:
    """Return the lowercased alphanumeric runs that are not adjacent to a wildcard."""
    tokens = re.findall(
        r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", pattern, re.ASCII | re.IGNORECASE
    )
    return [token.lower() for token in tokens]


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on ``host`` (given in lowercase) or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if re.search("[/?#]", self.host) or not re.fullmatch(r"(/[^?#]*)?", self.path):
            raise ValueError(f"{self.host!r} and {self.path!r} are no host and path")

    @property
    def name(self) -> str:
        return self.host + self.path

    def regex(self) -> str:
        return f"^{_SUBDOMAIN_PATTERN}{re.escape(self.name)}" + (
            "" if self.path else r"(?:[/?#]|\z)"
        )

    def tokens(self) -> list[str]:
        return _literal_tokens(self.name.replace("*", "-") + "*" * bool(self.path))

    def precedence(self) -> tuple:
        """Return the sort key: site rules outrank patterns, then prefer the longer rule, longer host, and block."""
        return 1, len(self.name), len(self.host), self.verdict == BLOCK


@dataclass(frozen=True)
class PatternRule:
    """Matches an Adblock-style pattern, case-insensitively, anywhere after ``://``.

    ``*`` matches anything, and ``^`` matches the start, the end or a non-alphanumeric character. A leading ``||``
    anchors the pattern to the start of the host or one of its labels, and a trailing ``|`` to the end of the URL.
    """

    verdict: str
    name: str

    def regex(self) -> str:
        body = self.name.removeprefix("||").removesuffix("|")
        parts = [
            r"(?:[^a-z0-9]|\A|\z)".join(map(re.escape, part.split("^")))
            for part in body.split("*")
        ]
        parts[-1] += r"\z" * self.name.endswith("|")
        prefixes = [r"(?:[^/?#]*?\.)??" if self.name.startswith("||") else ".*?"] + [
            ".*?"
        ] * (len(parts) - 1)
        # The earliest match of each part is never worse than a later one, so atomic groups can prevent backtracking.
        return "(?is)^" + "".join(
            f"(?>{prefix}{part})" for prefix, part in zip(prefixes, parts)
        )

    def tokens(self) -> list[str]:
        return _literal_tokens("*" * (not self.name.startswith("||")) + self.name + "*")

    def precedence(self) -> tuple:
        """Return the sort key: allow rules outrank block rules, then prefer the longer pattern."""
        return 0, self.verdict == ALLOW, len(self.name), 0


# Keywords for gambling, drug, adult, advertising and spam sites, followed by login pages and executables.
DEFAULT_BLOCKLIST = tuple(
    PatternRule(BLOCK, pattern)
    for pattern in (
        *"^casino^ ^poker^ ^bets^ ^betting^ ^pills^ ^viagra^ ^adult^ ^porn^ ^xxx^ ||ads^ ||adserver^ ^spam^".split(),
        *"/wp-login.php /signin^*redirect= .exe| .apk|".split(),
    )
) + (PatternRule(ALLOW, "^adult^education^"),)


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Nest each row in the struct ``row`` and add ``host``, ``path`` and ``address`` (everything after ``://``)."""

    def extract_group(group: int) -> Column:
        return regexp_extract(
            coalesce("url", lit("")), r"(?s)://([^/?#]*)([^?#]*)(.*)", group
        )

    host = _ascii_lower(extract_group(1))
    path = extract_group(2)
    address = concat(host, path, extract_group(3))
    return pages.select(
        struct("*").alias("row"),
        host.alias("host"),
        path.alias("path"),
        address.alias("address"),
    )


def _index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest ``token``, based on frequency across all distinct URLs."""
    candidates = rules.select("rank", "regex", explode("tokens").alias("token"))
    rule_tokens = lookup(
        candidates.select("token").distinct(), "rule-tokens", octet_length("token")
    )
    token_counts = url_tokens.join(rule_tokens, "token").groupBy("token").count()
    rarest_token = min_by("token", struct(coalesce("count", lit(0)), "token")).alias(
        "token"
    )
    index = (
        candidates.join(token_counts, "token", "left")
        .groupBy("rank", "regex")
        .agg(rarest_token)
    )
    return lookup(index, "rule-index", octet_length("regex") + octet_length("token"))


def _apply_url_rules(
    pages: DataFrame, rules: Sequence[SiteRule | PatternRule], default: str
) -> DataFrame:
    if unknown := {default, *(rule.verdict for rule in rules)} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    ranked_rules = [
        (
            rank,
            rule.name,
            isinstance(rule, SiteRule),
            rule.verdict,
            rule.regex(),
            rule.tokens() or [_WILDCARD_KEY],
        )
        for rank, rule in enumerate(
            sorted(rules, key=lambda rule: (rule.precedence(), rule.name))
        )
    ]
    schema = "rank int, name string, is_site boolean, verdict string, regex string, tokens array<string>"
    rules_df = create_small_df(pages.sparkSession, ranked_rules, schema)

    parsed = _parse_urls(pages)
    addresses = materialize(
        parsed.select("address").filter(col("address") != "").distinct(), "addresses"
    )
    tokens_col = array_distinct(
        regexp_extract_all(_ascii_lower(col("address")), lit("[a-z0-9]+"), 0)
    )
    url_tokens = addresses.select(
        "address", explode(array_append(tokens_col, _WILDCARD_KEY)).alias("token")
    )
    matches = url_tokens.join(_index(rules_df, url_tokens), "token").filter(
        regexp_like("address", col("regex"))
    )
    best_matches = (
        matches.groupBy("address")
        .agg(F.max("rank").alias("rank"))
        .join(rules_df.drop("regex", "tokens"), "rank")
    )
    return skew_safe_join(parsed, best_matches, ["address"]).withColumn(
        "verdict", coalesce("verdict", lit(default))
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[SiteRule | PatternRule], default: str = ALLOW
) -> DataFrame:
    """Return the ``host``, ``path``, ``verdict`` and deciding rule for each row of ``page_id`` and ``url``.

    A site rule is reported in ``rule`` and a pattern rule in ``pattern``; if none matches, ``default`` applies. The
    host follows the first ``://``, with A-Z lowercased. A null URL, or one without ``://``, has an empty host and path
    and matches no rule. Among matching rules with equal ``precedence``, the one whose name sorts last applies.
    """
    name = col("name")
    return _apply_url_rules(pages.select("page_id", "url"), rules, default).select(
        "row.page_id",
        "host",
        "path",
        when(col("is_site"), name).alias("rule"),
        "verdict",
        when(~col("is_site"), name).alias("pattern"),
    )


def drop_blocked(
    pages: DataFrame, rules: Sequence[SiteRule | PatternRule], default: str = ALLOW
) -> DataFrame:
    """Return the rows whose ``url`` is allowed, preserving all columns."""
    return (
        _apply_url_rules(pages, rules, default)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )
