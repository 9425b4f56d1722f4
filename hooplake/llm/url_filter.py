"""Allow or block pages using glob rules on their URLs. Rules are evaluated together, without a shuffle."""

import re
import string
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import InvalidArgument
from hooplake.llm.arrays import slice_by_budget
from hooplake.llm.staging import unwrap_numbered_rows
from hooplake.llm.tasks import WorkerCachedObject
from hooplake.llm.wildcards import WildcardAutomaton, escape_wildcards
from hooplake.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Maximum pattern bytes per broadcast, equivalent to 64 MB of bitmasks. Larger rule sets take multiple passes.
MAX_PATTERN_BYTES = 1 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UNRESERVED = frozenset(f"{string.ascii_letters}{string.digits}-._~")
_NORMALIZATION_CANDIDATE_PATTERN = r"^[^/]*[@:]|%|\./|/\.|^[^/]+$"


class Rule(NamedTuple):
    """Assigns `verdict` to canonical URLs that match any of `patterns`. The longest `name` takes precedence."""

    verdict: str
    name: str
    patterns: tuple[str, ...]

    @classmethod
    def glob(cls, verdict: str, pattern: str) -> "Rule":
        """Create a rule from a `wildcards` pattern on the lowercase host plus the path, e.g. `*.example.com/**.zip`."""
        return cls(verdict, pattern, (pattern,))

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "") -> "Rule":
        """Create a rule for `host` and all its subdomains, limited to paths with the prefix `path`."""
        host = host.translate(_TO_LOWER_CASE)
        suffixes = [f"{escape_wildcards(path)}**"] if path else ["", "/**"]
        patterns = (
            f"{subdomain}{escape_wildcards(host)}{suffix}"
            for subdomain in ("", "*.")
            for suffix in suffixes
        )
        return cls(verdict, host + path, tuple(patterns))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if null or without `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the raw path, from the end of the host up to `?` or `#`. Empty if null or without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _normalize_percent_escape(escape: re.Match) -> str:
    character = chr(int(escape[1], 16))
    return character if character in _UNRESERVED else escape[0].upper()


def _normalize_url(url: str) -> str:
    """Normalize a host and path per RFC 3986, and strip the userinfo, the port and the host's trailing dot."""
    authority, *segments = re.sub(
        "%([0-9A-Fa-f]{2})", _normalize_percent_escape, url
    ).split("/")
    host = (
        re.sub(r":[0-9]*\Z", "", authority.rpartition("@")[2])
        .rstrip(".")
        .translate(_TO_LOWER_CASE)
    )
    path = []
    for segment in segments:
        if segment == "..":
            del path[-1:]
        elif segment != ".":
            path.append(segment)
    needs_trailing_slash = segments[-1:] in (["."], [".."])
    return f"{host}/{'/'.join(path + [''] * needs_trailing_slash)}"


def _normalize_urls(urls: pa.Array) -> pa.Array:
    candidate_mask = pc.match_substring_regex(urls, _NORMALIZATION_CANDIDATE_PATTERN)
    normalized_urls = pa.array(
        map(_normalize_url, urls.filter(candidate_mask).to_pylist()), urls.type
    )
    return pc.replace_with_mask(urls, candidate_mask, normalized_urls)


def _match_first_rule(
    spark: SparkSession, url: Column, rules: Sequence[Rule], normalize: bool
) -> Column:
    """Return a (`rule`, `verdict`) struct for the first matching rule, or null if none matches."""
    patterns = [pattern for rule in rules for pattern in rule.patterns]
    outcomes = [(rule.name, rule.verdict) for rule in rules for _ in rule.patterns]
    automaton = WorkerCachedObject(spark, partial(WildcardAutomaton, patterns))
    decisions = WorkerCachedObject(
        spark,
        partial(
            pa.array, outcomes, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        ),
    )

    @F.arrow_udf("rule string, verdict string")
    def evaluate_rules(urls: pa.Array) -> pa.Array:
        pattern_indices = automaton.value.first_matches(
            _normalize_urls(urls) if normalize else urls
        )
        return decisions.value.take(pa.array(pattern_indices, mask=pattern_indices < 0))

    return evaluate_rules(url)


def apply_url_rules(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    *,
    normalize: bool = False,
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the name of the matching `rule`, and the `verdict`.

    The canonical URL is the host followed by the path. `normalize` also removes components that could be used to
    bypass a rule: userinfo, a port, a trailing dot, unnecessary percent-encoding, and `.` or `..` segments.

    The matching rule with the longest name takes precedence; ties are broken by block rules first, then by name
    ascending. If none matches, the rule is null and the verdict is `default`. A null or malformed URL is treated as
    empty. All rows are preserved, including duplicates, and existing columns with these four names are overwritten.
    URLs are matched in full regardless of length, and empty input gives empty output.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise InvalidArgument(f"a verdict is either {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    sizes = np.array(
        [
            sum(len(pattern.encode()) + 1 for pattern in rule.patterns)
            for rule in sorted_rules
        ],
        np.int64,
    )
    first_batch, *remaining_batches = [
        sorted_rules[chunk] for chunk in slice_by_budget(sizes, MAX_PATTERN_BYTES)
    ] or [[]]
    host = F.col("host")
    path = F.col("path")
    decision = F.col("decision")
    match_rules = partial(
        _match_first_rule,
        pages_df.sparkSession,
        F.concat(host, path),
        normalize=normalize,
    )

    df = pages_df.select(
        F.struct("*"), url_host(F.col("url")), url_path(F.col("url"))
    ).toDF("doc", "host", "path")
    df = df.withColumn("decision", match_rules(first_batch))
    for rule_batch in remaining_batches:
        df = materialize(df).withColumn(
            "decision", F.coalesce(decision, match_rules(rule_batch))
        )
    verdict = F.coalesce(decision["verdict"], F.lit(default))
    return unwrap_numbered_rows(
        df, host=host, path=path, rule=decision["rule"], verdict=verdict
    )
