"""Secret scanning that uses ownership to distinguish leaked credentials from copied examples.

Regex detectors generate candidates. A leaked credential belongs to one owner, however many of that
owner's repositories contain it, whereas a tutorial's sample key appears under many owners.
Candidates are therefore hashed, and their distinct owners and repositories are counted across the
corpus. Plaintext secrets are never stored or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count_distinct,
    get,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from ordertide.llm.columns import let, text_or_empty
from ordertide.llm.spans import Match, find_matches
from ordertide.operators.skew import skew_aware_join
from ordertide.sources.workspace import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class Detector:
    """A regex detector. `group` is the secret's capture group and `least` its minimum length."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    hint: str | None = None


# Matches are always reported, regardless of their verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
        hint="[:=]",
    ),
    Detector("access", "AKIA[A-Z0-9]+", least=18),
    Detector("hex", "[0-9a-f]{16,}", least=16),
)

# Prone to false positives: matches are reported only if they look live and are owner-specific.
BROAD_DETECTORS = (
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[\w-]+",
        least=24,
        hint="[_-]|AIza",
    ),
    Detector(
        "jwt", r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]+", least=40, hint=r"\.eyJ"
    ),
    Detector("url_password", r"://[^\s/:@]++:([^\s/@]++)@", least=8, group=1, hint="@"),
    Detector("bearer", r"Bearer ([\w.~+/=-]+)", least=20, group=1),
    Detector(
        "random",
        r"(?<![\w+/])(?=[\w+/]{24})(?=[\w+/]*[0-9])(?=[\w+/]*[a-z])(?=[\w+/]*[A-Z])[\w+/]+=*",
        least=24,
        hint="[0-9]",
    ),
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER_WORDS = (
    "(?i)example|sample|dummy|placeholder|changeme|your[_-]|password|xxxx|123456"
)
_MIN_ENTROPY_BITS = 2.5


@dataclass(frozen=True)
class OwnershipRule:
    """Thresholds for classifying a value as a widely copied example.

    A value is an example if it has at least `owners` owners, or multiple owners and at least
    `repositories` repositories. A value with a single owner is never an example.
    """

    owners: int = 3
    repositories: int = 10


def _shannon_entropy(secret: Column) -> Column:
    """Compute the character-level Shannon entropy of a non-empty string."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(secret, char)) / length(secret)
        return acc - probability * log2(probability)

    return aggregate(array_distinct(split(secret, "")), lit(0.0), add_entropy_term)


def _apply_detector(text: Column, detector_index: int, detector: Detector) -> Column:
    def build_candidate(match: Match, secret: Column) -> Column:
        has_high_entropy = _shannon_entropy(secret) >= _MIN_ENTROPY_BITS
        candidate = struct(
            match.end.alias("end"),
            sha2(secret, 256).alias("digest"),
            lit(detector_index).alias("order"),
            match.start.alias("start"),
            lit(detector.kind).alias("kind"),
            lit(detector in BASE_DETECTORS).alias("base"),
            (has_high_entropy & ~secret.rlike(_PLACEHOLDER_WORDS)).alias("looks_live"),
        )
        return when(length(secret) >= detector.least, candidate)

    def extract_candidate(match: Match) -> Column:
        secret = regexp_extract(match.value, detector.pattern, detector.group)
        return let(secret, lambda bound_secret: build_candidate(match, bound_secret))

    return find_matches(text, detector.pattern, extract_candidate, detector.hint)


def find_secret_candidates(text: Column | str) -> Column:
    """Return all candidate secrets in `text`, each with its span, digest and `looks_live` flag.

    Broad detector matches are dropped if an earlier detector found the same secret at the same
    position.
    """

    def deduplicate(sorted_candidates: Column) -> Column:
        def should_keep(candidate: Column, i: Column) -> Column:
            previous = get(sorted_candidates, i - 1)
            is_distinct = (candidate["end"] != previous["end"]) | (
                candidate["digest"] != previous["digest"]
            )
            return candidate["base"] | (i == 0) | is_distinct

        return F.filter(sorted_candidates, should_keep)

    detectors = list(enumerate(BASE_DETECTORS + BROAD_DETECTORS))
    candidates = let(
        text_or_empty(text),
        lambda t: concat(*(_apply_detector(t, *entry) for entry in detectors)),
    )
    return let(sort_array(candidates), deduplicate)


def classify_secret_ownership(
    candidates: DataFrame, rule: OwnershipRule = OwnershipRule()
) -> DataFrame:
    """Count distinct owners and repositories per `digest` and assign a `verdict`.

    Null owners or repositories count as one distinct value. Distinct counts shuffle by digest and
    owner/repository first, so the work for a hot digest is still spread across tasks.
    """
    ownership_counts = candidates.groupBy("digest", "looks_live").agg(
        count_distinct(struct("owner")).alias("n_owners"),
        count_distinct(struct("owner", "repository")).alias("n_repositories"),
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners > 1) & (
        (n_owners >= rule.owners) | (n_repositories >= rule.repositories)
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(PLACEHOLDER)
    )
    return ownership_counts.select(
        "digest", n_owners, n_repositories, verdict.alias("verdict")
    )


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    rule: OwnershipRule = OwnershipRule(),
) -> DataFrame:
    """Return each row's `doc_id` and its `secrets`, sorted by start offset, then detector order.

    Each secret has kind, start, end, base, digest, n_owners, n_repositories and verdict.
    `owner_col` and `repository_col` name the ownership columns. Null and empty texts have no
    secrets. Duplicate rows each get a result but do not inflate the ownership counts. The texts
    are read once and never shuffled.
    """
    scanned_docs = materialize(
        docs.select(
            "doc_id",
            col(owner_col).alias("owner"),
            col(repository_col).alias("repository"),
            find_secret_candidates("text").alias("candidates"),
            monotonically_increasing_id().alias("row"),
        )
    )
    candidates = scanned_docs.select(
        "row", "doc_id", "owner", "repository", inline("candidates")
    )
    classified = skew_aware_join(
        candidates, classify_secret_ownership(candidates, rule), ["digest"]
    )
    secret = struct(
        "start",
        "order",
        "end",
        "kind",
        "base",
        "digest",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    reported_secret = when(col("base") | (col("verdict") == LIVE), secret)
    secrets_by_doc = classified.groupBy("row", "doc_id").agg(
        sort_array(collect_list(reported_secret)).alias("secrets")
    )
    clean_docs = scanned_docs.filter(size("candidates") == 0).select(
        "doc_id", array().alias("secrets")
    )
    return secrets_by_doc.drop("row").unionByName(clean_docs)
