"""Detect credentials, using ownership counts to distinguish live secrets from widely copied examples.

A key from documentation appears in many unrelated repositories, while a leaked key is confined to its owner. Each
candidate is therefore hashed, and distinct repositories and owners are counted per hash across the corpus.
Only built-in functions run on the executors, and no secret is shuffled in plaintext.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    select_with_passthrough,
)
from tickloom.llm.spans import (
    SpanPattern,
    dispatch_by_kind,
    find_spans,
    let,
    mask_spans,
)
from tickloom.operators.lookup import join_salted
from tickloom.session import materialize

ASSIGNMENT_PATTERN = r"""(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""

# Patterns that are always reported. Assigned values must also have at least MIN_ASSIGNED_VALUE_LENGTH characters.
BASE_PATTERNS = (
    SpanPattern("assign", ASSIGNMENT_PATTERN + r"[A-Za-z0-9+/_.=-]++", needs="[:=]"),
    SpanPattern("access", r"AKIA[A-Z0-9]{16,}+"),
    SpanPattern("hex", r"[0-9a-f]{24,}+"),
)
BASE_KINDS = tuple(pattern.kind for pattern in BASE_PATTERNS)
MIN_ASSIGNED_VALUE_LENGTH = 6

# Published token formats, reported only when classified as live.
EXTENDED_PATTERNS = (
    SpanPattern(
        "service",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_|npm_|AIza)[\w-]{20,}+",
        needs="[_-]|AIza",
    ),
    SpanPattern(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", needs=r"\.eyJ"
    ),
    SpanPattern("bearer", r"Bearer [\w.~+/-]{20,}+=*+"),
    SpanPattern("url_password", r"://[^\s:/@]++:[^\s/@]++(?=@)", needs="[:=]"),
    SpanPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]++-----END [A-Z ]{1,31}-----",
    ),
)
SECRET_PREFIX_PATTERN = rf"^(?:{ASSIGNMENT_PATTERN}|Bearer |://[^:]++:)"  # The part of a match before the secret value
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|password|your[_-]|xxxx|123456"
)
MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    *,
    owner: str | Column = "source",
    repository: str | Column = "text",
    example_owners: int = 3,
    example_repositories: int = 5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row, with the ``secrets`` found in its ``text``, ordered by start offset.

    Each finding has ``kind``, ``start``, ``end``, ``secret_start``, counts of the ``repositories`` and ``owners`` with
    the same secret, and a ``verdict``: ``example`` if both counts reach their thresholds, otherwise ``live``, or
    ``placeholder`` if the value does not look random. Base kinds are always reported, and other kinds only if live.

    By default each distinct text counts as a repository, so mirrors of a leak do not turn it into an example. A null
    owner or repository counts as a distinct value. Null or empty text has no secrets, and long text is scanned in
    full. Duplicate rows each get a result, and empty input produces empty output.
    """
    # Materialize the row IDs immediately so that task retries cannot change them.
    scanned = docs.select(
        pack_passthrough(keep),
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
        _find_candidates(F.col("text")).alias("candidates"),
    )
    scanned = materialize(scanned, "secret-candidates")
    occurrences = scanned.select("row", "owner", "repository", F.inline("candidates"))
    ownership_counts = occurrences.groupBy("digest").agg(
        F.count("*").alias("sightings"),
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("owner").alias("owners"),
    )
    occurrences_with_counts = join_salted(
        occurrences,
        materialize(ownership_counts, "ownership"),
        "digest",
        uses="sightings",
        spread_by="row",
    )

    is_example = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    finding = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "secret_start",
        "repositories",
        "owners",
        "verdict",
    )
    reported_finding = F.when(
        F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == "live"), finding
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(reported_finding)),
        lambda secret: secret.dropFields("rank"),
    )
    findings = (
        occurrences_with_counts.withColumn("verdict", verdict)
        .groupBy("row")
        .agg(sorted_findings.alias("secrets"))
    )

    # Most documents have no candidates, so keep them out of the join to avoid shuffling them.
    has_candidates = F.size("candidates") > 0
    without_candidates = scanned.filter(~has_candidates).select(
        PASSTHROUGH_COLUMN, F.array().cast(findings.schema["secrets"].dataType)
    )
    with_candidates = (
        scanned.filter(has_candidates)
        .join(findings, "row")
        .select(PASSTHROUGH_COLUMN, "secrets")
    )
    return select_with_passthrough(with_candidates.union(without_candidates), "secrets")


def mask_secrets(docs: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace each secret that :func:`scan_secrets` reports in ``text`` with ``marker``, keeping all rows and columns.

    The key a secret is assigned to is preserved, and ``n_secrets`` counts the findings. Documents without candidates,
    including null and empty ones, are read twice to avoid materializing or shuffling them.
    """
    has_candidates = F.size(_find_candidates(F.col("text"))) > 0
    rows = docs.select(pack_passthrough(docs.columns), "text", "source")
    scanned = scan_secrets(
        rows.filter(has_candidates), keep=[PASSTHROUGH_COLUMN, "text"]
    )
    value_spans = F.transform(
        "secrets", lambda secret: secret.withField("start", secret["secret_start"])
    )
    masked_row = F.col(PASSTHROUGH_COLUMN).withField(
        "text", mask_spans(F.col("text"), value_spans, marker)
    )
    without_candidates = rows.filter(~has_candidates).select(
        PASSTHROUGH_COLUMN, F.lit(0).alias("n_secrets")
    )
    return select_with_passthrough(
        without_candidates.union(scanned.select(masked_row, F.size("secrets"))),
        "n_secrets",
    )


def _find_candidates(text: Column) -> Column:
    def build_candidate(span: Column, secret: Column) -> Column:
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(secret, ""))) >= MIN_DISTINCT_CHARACTERS
        )
        candidate_struct = F.struct(
            *(span[name].alias(name) for name in ("start", "rank", "end", "kind")),
            (span["end"] - F.length(secret)).alias("secret_start"),
            F.unhex(F.sha2(secret, 256)).alias("digest"),
            (has_enough_distinct_chars & ~secret.rlike(PLACEHOLDER_PATTERN)).alias(
                "looks_live"
            ),
        )
        return F.when(
            dispatch_by_kind(
                span, {"assign": F.length(secret) >= MIN_ASSIGNED_VALUE_LENGTH}, True
            ),
            candidate_struct,
        )

    def parse_span(span: Column) -> Column:
        return let(
            F.regexp_replace(span["match"], SECRET_PREFIX_PATTERN, ""),
            lambda secret: build_candidate(span, secret),
        )

    return F.array_compact(
        F.transform(find_spans(text, BASE_PATTERNS + EXTENDED_PATTERNS), parse_span)
    )
