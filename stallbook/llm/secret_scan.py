"""Detect credentials in text and use ownership counts to distinguish live secrets from examples.

A value shared by many owners was copied from documentation or a template. A random-looking value
with a single owner, in any number of repositories, is probably live. Values are aggregated by
hash, and only built-in Spark functions are used.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stallbook.llm.corpus import bind_once, text_key, sanitize_text
from stallbook.llm.runtime import prepare, materialize_to_scratch

MAX_OWNERS = 2
MAX_REPOSITORIES = 50
LIVE_MIN_CHARS = 8
LIVE_MIN_DISTINCT_CHARS = 6
REDACTION_MARKER = "[SECRET]"
NUM_SALTS = 4096

# Common placeholders used instead of real credentials.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456"
)


@dataclass(frozen=True)
class Detector:
    """Regex rule for one kind of secret.

    The value is capture group `group` of `pattern` and must be at the end of the match. If `hints`
    are given, texts that contain none of them are skipped. A `certain` kind is always reported;
    other kinds are reported only when the value is classified as live.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    group: int = 0
    min_chars: int = 1
    certain: bool = False

    def occurs_in(self, text: Column) -> Column:
        has_hint = (
            reduce(or_, map(text.contains, self.hints)) if self.hints else lit(True)
        )
        return has_hint & text.rlike(self.pattern)

    def matches(self, text: Column) -> Column:
        """Return the `advance`, `width` and `value` of each match, in order.

        `advance` is the distance from the end of the previous match to the end of this one.
        """
        pattern = lit(self.pattern)
        gaps = split(text, pattern)
        full_matches = regexp_extract_all(text, pattern, 0)

        def measure_match(gap: Column, match: Column) -> Column:
            width = length(match)
            return struct((length(gap) + width).alias("advance"), width.alias("width"))

        match_structs = zip_with(
            zip_with(gaps, full_matches, measure_match),
            regexp_extract_all(text, pattern, self.group),
            lambda lengths, value: lengths.withField("value", value),
        )
        return when(self.occurs_in(text), match_structs)


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        hints=(":", "="),
        group=2,
        min_chars=6,
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", hints=("AKIA",), certain=True),
    Detector("hex", r"[0-9a-f]{24,}", certain=True),
    Detector(
        "vendor",
        r"\b(?:gh[opsu]_|github_pat_|glpat-|xox[abp]-|[sr]k_live_|AIza)[\w-]{16,}",
        hints=("_", "-", "AIza"),
    ),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,}", hints=("eyJ",)),
    Detector("bearer", r"\bBearer +([\w.~+/=-]{16,})", hints=("Bearer",), group=1),
    Detector("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", hints=("://",), group=1),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{31,}[A-Za-z0-9+/=])",
        hints=("PRIVATE KEY",),
        group=1,
    ),
    Detector(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{32})(?=[\w+/-]*?\d)(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])"
        r"[A-Za-z0-9+]{32,128}+(?![\w+/-])={0,2}",
        hints=tuple(digits),
    ),
)
CERTAIN_KINDS = tuple(detector.kind for detector in DETECTORS if detector.certain)


def _get_detector_attribute(attribute: str) -> Column:
    values = (lit(getattr(detector, attribute)) for detector in DETECTORS)
    return array(*values)[col("detector")]


def _is_likely_live_secret(value: Column) -> Column:
    return (
        (length(value) >= LIVE_MIN_CHARS)
        & value.rlike(r"\d|[a-z][A-Z]|^AKIA")
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & (array_size(array_distinct(split(value, ""))) >= LIVE_MIN_DISTINCT_CHARS)
    )


def candidates(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id"
) -> DataFrame:
    """Return one row per match with its text `key`, owner, repository, offsets and `value_hash`."""
    text = col("text")
    value = col("match.value")
    partition_cols = ["key", "owner", "repository", "detector"]
    match_window = Window.partitionBy(*partition_cols).orderBy("number")
    return (
        docs.select(
            text_key().alias("key"),
            col(owner).alias("owner"),
            col(repository).alias("repository"),
            sanitize_text().alias("text"),
        )
        .select(
            "*",
            posexplode(
                array(*(detector.matches(text) for detector in DETECTORS))
            ).alias("detector", "matches"),
        )
        .select(*partition_cols, posexplode("matches").alias("number", "match"))
        .where(value.isNotNull())
        .select(
            *partition_cols,
            "number",
            "match.advance",
            "match.width",
            length(value).alias("chars"),
            sha2(value, 256).alias("value_hash"),
            _is_likely_live_secret(value).alias("looks_live"),
        )
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumns(
            {
                "start": col("end") - col("chars"),
                "kind": _get_detector_attribute("kind"),
            }
        )
        .withColumn("match_start", col("end") - col("width"))
        .where(col("chars") >= _get_detector_attribute("min_chars"))
        .drop("number", "advance", "width", "chars")
    )


def ownership(
    candidates_df: DataFrame,
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """Compute `n_owners`, `n_repositories` and a `verdict` for each candidate `value_hash`.

    A value is an `example` if it has more than `max_owners` owners, or several owners and more than
    `max_repositories` repositories. Otherwise it is `live` if it looks random and a `placeholder`
    if not. Null counts as one owner or repository. Each step pre-aggregates before its shuffle.
    """
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners > max_owners) | (
        (n_owners > 1) & (n_repositories > max_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    return (
        candidates_df.select("value_hash", "looks_live", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "looks_live", "owner")
        .count()
        .groupBy("value_hash", "looks_live")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
        .select("value_hash", n_owners, n_repositories, verdict.alias("verdict"))
    )


def join_ownership(candidates_df: DataFrame, ownership_df: DataFrame) -> DataFrame:
    """Join candidates to their `ownership`, salting the join key to avoid skew on common values.

    Each ownership row is replicated only for the salts in use, so a rare value stays a single row.
    """
    salted_candidates = candidates_df.withColumn(
        "salt", pmod(xxhash64("key"), lit(NUM_SALTS))
    )
    salted_ownership = (
        salted_candidates.select("value_hash", "salt")
        .distinct()
        .join(ownership_df, "value_hash")
    )
    return salted_candidates.join(salted_ownership, ["value_hash", "salt"]).drop("salt")


def find_secret_candidates(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id", **limits: int
) -> DataFrame:
    """Return reportable candidates with their ownership. `limits` are passed to `ownership`.

    A candidate whose kind is not `certain` is dropped if an earlier candidate's span contains it.
    """
    prepare(docs.sparkSession)
    candidates_df = materialize_to_scratch(
        candidates(docs, owner, repository), "candidates"
    )
    ownership_df = materialize_to_scratch(
        ownership(candidates_df, **limits), "ownership"
    )
    is_certain = col("kind").isin(*CERTAIN_KINDS)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_ownership(candidates_df, ownership_df)
        .where(is_certain | (col("verdict") == "live"))
        .drop("owner", "repository", "looks_live")
        .distinct()
        .withColumn("covered_to", F.max("end").over(preceding_window))
        .where(is_certain | (col("end") > zeroifnull("covered_to")))
    )


def _collect_per_document(
    docs: DataFrame, secrets_df: DataFrame, *fields: str
) -> DataFrame:
    """Return each document as the struct `doc`, with its secrets' sorted `fields` as `found`."""
    secrets_by_key = secrets_df.groupBy("key").agg(
        sort_array(collect_list(struct(*fields))).alias("found")
    )
    empty_array = array().cast(secrets_by_key.schema["found"].dataType)
    return (
        docs.select(struct("*").alias("doc"), text_key().alias("key"))
        .join(secrets_by_key, "key", "left")
        .select("doc", coalesce("found", empty_array).alias("found"))
    )


def scan(docs: DataFrame, **options) -> DataFrame:
    """Return each `doc_id` with its `secrets`, sorted by start offset and then `DETECTORS` order.

    Each secret has a `kind`, its value's `start` and exclusive `end` in code points, its `verdict`,
    `n_owners` and `n_repositories`, and a `match_start` that includes any prefix such as
    `password=`. `options` are passed to `find_secret_candidates`. Every input row produces one
    output row, including duplicates and rows with a null id. Null or empty text has no secrets.
    """
    fields = (
        "start",
        "detector",
        "end",
        "kind",
        "verdict",
        "n_owners",
        "n_repositories",
    )
    annotated_docs = _collect_per_document(
        docs, find_secret_candidates(docs, **options), *fields, "match_start"
    )
    secrets = transform("found", lambda secret: secret.dropFields("detector"))
    return annotated_docs.select("doc.doc_id", secrets.alias("secrets"))


def redact(docs: DataFrame, marker: str = REDACTION_MARKER, **options) -> DataFrame:
    """Replace every secret that `scan` reports in `text` with `marker`.

    Overlapping or adjacent secrets share one marker, and `n_chars` is recomputed if present. Other
    rows, including those with null text, are unchanged. Rows without a candidate skip the shuffle.
    """
    has_candidate = reduce(
        or_, (detector.occurs_in(sanitize_text()) for detector in DETECTORS)
    )
    candidate_docs = materialize_to_scratch(docs.where(has_candidate), "suspects")
    annotated_docs = _collect_per_document(
        candidate_docs,
        find_secret_candidates(candidate_docs, **options),
        "start",
        "covered_to",
        "end",
    )
    text = sanitize_text("doc.text")

    # UTF-32 has four bytes per code point, so slicing does not rescan the text from the start.
    def replace_secrets(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_start = (4 * start + 1).cast("int")
            byte_length = (4 * (end - start)).cast("int")
            return decode(
                concat(lit(BOM_UTF32_BE), utf32_bytes.substr(byte_start, byte_length)),
                "UTF-32",
            )

        def starts_new_span(secret: Column) -> Column:
            return secret.covered_to.isNull() | (secret.start > secret.covered_to)

        def get_preceding_text(secret: Column) -> Column:
            return slice_text(zeroifnull(secret.covered_to), secret.start)

        trailing_text = slice_text(array_max("found.end"), length(text))
        return concat_ws(
            marker,
            transform(F.filter("found", starts_new_span), get_preceding_text),
            trailing_text,
        )

    def with_text(redacted_text: Column) -> Column:
        doc = col("doc").withField("text", redacted_text)
        return (
            doc.withField("n_chars", length(redacted_text))
            if "n_chars" in docs.columns
            else doc
        )

    redacted = bind_once(bind_once(encode(text, "UTF-32"), replace_secrets), with_text)
    doc = when(array_size("found") > 0, redacted).otherwise(col("doc"))
    return docs.where(~has_candidate).union(annotated_docs.select(inline(array(doc))))
