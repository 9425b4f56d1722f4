"""License detection by matching digests of canonicalized text, using only built-in Spark functions.

A license text must match an entire document, paragraph or line. A license with an added or modified clause, or a
sentence that only mentions a license, is therefore never reported as that license.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm.license_texts import (
    COPYLEFT,
    PERMISSIVE,
    RESTRICTED,
    iter_known_license_texts,
)
from hooplake.llm.staging import numbered
from hooplake.operators.columns import with_computed_column
from hooplake.operators.joins import lookup_join
from hooplake.scratch import materialize

MAX_BROADCAST_WORDINGS = 200_000

# Maps spelling variants that are equivalent in license text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"[^\p{L}\p{N}\n©(]*+"
_YEAR = r"\b(?:\d{4}|yyyy|year)\b"
# Require a copyright symbol or a year, since a line in the license body can start with "copyright holders".
_COPYRIGHT_LINE = (
    rf"(?:©|copyright\b(?=[^\n]*?(?:©|\(c\)|{_YEAR}))|\(c\)(?=[^\n]*?{_YEAR}))[^\n]*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved{_LINE_PREFIX}$)?"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)](?=[ \t]+\p{L})"
_KINDS_BY_STRICTNESS = (PERMISSIVE, COPYLEFT, RESTRICTED)


def _normalize_spellings(text: Column, spellings: tuple[str, str]) -> Column:
    variant, standard = spellings
    if " " not in variant:
        return F.replace(text, F.lit(variant), F.lit(standard))
    return F.regexp_replace(
        text, variant.replace(" ", r"(\W+)"), standard.replace(" ", "$1")
    )


def _canonicalize_lines(text: Column) -> Column:
    """Normalize case and spelling, strip copyright lines and list markers, and keep each line's letters and digits."""
    stripped = F.regexp_replace(
        F.lower(text), rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    normalized = reduce(_normalize_spellings, EQUIVALENT_SPELLINGS.items(), stripped)
    # Most of the removed characters are spaces, and a literal replace drops them faster than the regex would.
    return F.regexp_replace(F.replace(normalized, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def _hash_canonical_text(canonical_text: Column) -> Column:
    return F.sha2(F.nullif(F.replace(canonical_text, F.lit("\n")), F.lit("")), 256)


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of `text`, ignoring case, punctuation, layout, copyright lines and spelling variants.

    The digest is null if the text is empty after canonicalization.
    """
    return _hash_canonical_text(_canonicalize_lines(text))


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in license texts, with columns `license` (an SPDX identifier), `kind` and `text`."""
    columns = map(list, zip(*iter_known_license_texts()))
    return spark.createDataFrame(
        pa.table(dict(zip(["license", "kind", "text"], columns)))
    )


def read_licenses(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read additional license texts of one `kind` from a folder of files named after their license, e.g. `MIT.txt`."""
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return (
        spark.read.text(folder, wholetext=True)
        .select(name, F.lit(kind), "value")
        .toDF("license", "kind", "text")
    )


def _build_digest_table(known_licenses: DataFrame) -> DataFrame:
    digests = known_licenses.select(
        canonical_digest(F.col("text")).alias("digest"), "license", "kind"
    )
    digests = materialize(digests.dropna(subset=["digest", "license"]).distinct())
    return (
        F.broadcast(digests) if digests.count() <= MAX_BROADCAST_WORDINGS else digests
    )


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Detect licenses by joining document, paragraph and line digests to the digests of `known_licenses`.

    `known_licenses` defaults to the result of `load_known_licenses`. Returns one row per input row, with `doc_id` and:

    - `digest`: the digest of the full text, or null if the text is null or empty;
    - `text_license`: the license that matches the full text, or the first in sort order if several do;
    - `licenses`: all detected licenses, sorted;
    - `kind`: the strictest kind detected. Anything other than permissive or copyleft counts as restricted.

    If nothing matches, `licenses` is empty and `text_license` and `kind` are null. IDs don't affect matching, and other
    columns are ignored. Texts are never truncated, and empty input gives an empty result.
    """
    digests = _build_digest_table(
        load_known_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    rows = numbered(docs.select("doc_id", "text")).select(
        "row", "doc.doc_id", "doc.text"
    )
    rows = with_computed_column(rows, "text", _canonicalize_lines(F.col("text")))
    # The full text is at index 0, and stays there when an identical paragraph or line is deduplicated.
    units = F.array_distinct(
        F.concat(F.array("text"), F.split("text", "\n\n"), F.split("text", "\n"))
    )
    units = rows.select(
        "row", "doc_id", F.posexplode_outer(units).alias("unit", "text")
    )
    unit_digests = with_computed_column(
        units, "digest", _hash_canonical_text(F.col("text"))
    ).drop("text")

    is_full_text = F.col("unit") == 0
    kinds = F.lit(list(_KINDS_BY_STRICTNESS))
    strictness = F.when(F.col("kind") == PERMISSIVE, 0).when(
        F.col("kind") == COPYLEFT, 1
    )
    per_document = lookup_join(unit_digests, digests, "digest").groupBy("row", "doc_id")
    return per_document.agg(
        F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.min(F.when(is_full_text, F.col("license"))).alias("text_license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.get(kinds, F.max(strictness.when(F.col("license").isNotNull(), 2))).alias(
            "kind"
        ),
    ).drop("row")
