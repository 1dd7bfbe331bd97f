"""URL allowlist and blocklist matching by hash prefix, using only built-in DataFrame functions.

Each URL is expanded into its host-suffix and path-prefix expressions. These are equi-joined to the
rules on the leading bytes of their SHA-256 digests, and each match is verified on the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_if,
    explode,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
)

from spokewise.errors import InputError
from spokewise.llm.corpus import corpus_operator, deduplicate_by_key
from spokewise.primitives.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@corpus_operator
def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Match each page's ``url`` against ``rules`` with columns ``host``, ``path`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues up to ``?`` or ``#``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's. The longest rule takes precedence; ties prefer the longer host,
    then block over allow.

    Returns ``page_id``, ``host``, ``path``, the best matching ``rule`` or null, and its ``verdict``
    or ``default``. Null URLs and URLs without ``://`` have an empty host and path. Expansion is
    bounded by the rules' host depths and path lengths, regardless of URL length. Rows with a null
    ``page_id`` are dropped, and the rest are deduplicated by ``page_id``, keeping the maximum URL.
    Rules without a host never match, and a null rule path matches every path. Other columns are
    ignored, and empty ``pages`` produce an empty result.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("A hash prefix has one to seven bytes")
    rules = rules.filter(length("host") > 0).select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    host_depths, path_lengths, invalid_count = rules.agg(
        collect_set(_host_depth("host")),
        collect_set(length("path")),
        count_if(~coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))),
    ).first()
    if invalid_count:
        raise InputError(
            f"{invalid_count} rules have a verdict other than {ALLOW} or {BLOCK}"
        )

    url = coalesce("url", lit(""))
    parsed = deduplicate_by_key(pages, "page_id", "url").select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    url_expressions = (
        parsed.withColumn("labels", _host_depth("host"))
        .withColumn("depth", explode(lit(host_depths).cast("array<int>")))
        .withColumn("length", explode(lit(path_lengths).cast("array<int>")))
        .filter("depth <= labels and length <= length(path)")
        .selectExpr(
            "page_id",
            "substring_index(host, '.', -depth) host",
            "left(path, length) path",
        )
    )
    url_hashes = url_expressions.select("page_id", *_digest_columns(prefix_bytes))
    precedence = struct(
        length(concat("host", "path")).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        concat("host", "path").alias("rule"),
    )
    rule_hashes = rules.distinct().select(
        *_digest_columns(prefix_bytes), precedence.alias("winner")
    )
    best_matches = (
        lookup_join(
            url_hashes, rule_hashes.withColumnRenamed("digest", "listed"), ["prefix"]
        )
        .filter("digest = listed")
        .groupBy("page_id")
        .agg(F.max("winner").alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return parsed.join(best_matches, "page_id", "left").select(
        *parsed.columns, "winner.rule", verdict
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _host_depth(host_col: str) -> Column:
    return size(split(host_col, r"\."))


def _digest_columns(prefix_bytes: int) -> list[Column]:
    """Return the hash prefix and full digest of ``host`` and ``path``.

    The separator is ``#`` because it cannot occur in a URL's host.
    """
    digest = sha2(concat_ws("#", "host", "path"), 256)
    prefix = conv(substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("long")
    return [prefix.alias("prefix"), unhex(digest).alias("digest")]
