"""Detect secrets and link the parts of a credential, using only built-in Spark functions.

Some strings are secrets on their own. Others, such as a short password, a username or a host, are too common to
report unless a complementary part is nearby. Proximity is checked with an interval join within a *scope*: a block of
text delimited by blank lines or ``[section]`` headers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.functions.expressions import let
from loadwright.llm.corpus import (
    add_doc_key,
    validate_range,
    select_with_results,
    workspace,
)

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A rule that finds leftmost, non-overlapping matches of ``lead`` followed by ``value``, both Java regexes.

    Matches with a value shorter than ``min_length`` are dropped. Unless ``strong`` is set, a match is only reported
    with a complementary part. ``clue`` is a cheaper prefilter regex that must match every text containing a match.
    """

    kind: str
    role: str | None
    value: str
    lead: str = ""
    min_length: int = 1
    strong: bool = False
    clue: str = ""


def _assignment_patterns(*names: str) -> dict[str, str]:
    return {
        "lead": rf"""(?i:{"|".join(names)})["']?\x20*[:=]\x20*["']?""",
        "clue": "[:=]",
    }


_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_CHAR_CLASS_LOOKAHEADS = "".join(
    f"(?={_BASE64_CHAR}*?[{char_range}])" for char_range in ("a-z", "A-Z", "0-9")
)
_MIXED_KEY_PATTERN = f"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{32}}){_CHAR_CLASS_LOOKAHEADS}{_BASE64_CHAR}++=?=?"
_URL_SCHEMES = "https?|s?ftp|ssh|ldaps?|amqps?|rediss?|mysql|postgres|postgresql|sqlserver|mongodb|smtps?|s3"

# Exclude placeholders and words that forms or documentation use to describe a value.
_NOT_PLACEHOLDER = r"""(?![$<{*%]|(?i:required|optional|none|null|true|false|unknown|hidden|invalid|incorrect|expired)\b)"""
# Exclude prose: two consecutive plain words after a colon are treated as the start of a sentence.
_NOT_PROSE = r"(?!(?<=:\x20)\p{L}++\x20\p{Ll}++(?!\w*+\x20*+[:=]))"
_URL_USER = r"[^\s:/@]{1,100}"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        "[A-Za-z0-9+/_.=-]+",
        min_length=12,
        strong=True,
        **_assignment_patterns("password", "passwd", "secret", "token", "api_?key"),
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", strong=True),
    Detector("hex", SECRET, "[0-9a-f]{16,}", strong=True),
    Detector(
        "password",
        SECRET,
        _NOT_PLACEHOLDER + _NOT_PROSE + r"""[^\s"',;]{4,}""",
        **_assignment_patterns(
            "password", "passwd", "pass", "pwd", "secret", "token", "key"
        ),
    ),
    Detector("key", SECRET, _MIXED_KEY_PATTERN),
    Detector(
        "account",
        IDENTIFIER,
        _NOT_PLACEHOLDER + _NOT_PROSE + r"[\w.@-]{2,}",
        **_assignment_patterns(
            "user(?:_?name)?", "login", "uid", "(?:client|app|account|key)[_-]?s?id"
        ),
    ),
    Detector(
        "url",
        ENDPOINT,
        rf"""\b(?i:{_URL_SCHEMES})://(?![^\s/@]*+@)[^\s"'<>,;]+""",
        clue="://",
    ),
    Detector(
        "host",
        ENDPOINT,
        r"[\w.-]{3,}+(?::\d{1,5})?(?!://)",
        **_assignment_patterns("host(?:name)?", "server", "endpoint"),
    ),
    Detector("account", IDENTIFIER, rf"(?<=://){_URL_USER}+(?=[^\s/@]*+@)", clue="://"),
    Detector(
        "password",
        SECRET,
        rf"(?<=:)(?<=://{_URL_USER}:|://:){_NOT_PLACEHOLDER}[^\s/@]++(?=@)",
        clue="://",
    ),
    Detector(
        "host",
        ENDPOINT,
        r"(?<=@)(?<=://[^\s/@]{1,400}@)[\w.-]++(?::\d{1,5})?",
        clue="://",
    ),
)

_SCOPE_BREAK = Detector("break", None, r"\n[\t\r\x20]*+(?=\n|\[[^\]\n]{1,80}\])")


def scan_secrets(
    docs: DataFrame, reach: int = 256, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``secrets`` column with all strong findings and any weak findings that have a complementary part.

    Secrets complement identifiers and endpoints, and vice versa. The two parts must be in the same scope, at most
    ``reach`` characters apart, and must not overlap. Each finding has a ``kind``, a ``start`` and exclusive ``end``
    in code points, and a ``value_start`` after any prefix such as ``password=``. ``secret_at``, ``identifier_at`` and
    ``endpoint_at`` hold the start offsets of the nearest complementary parts, with ties going to the earliest.
    Findings are sorted by start, then by detector order. A weak finding is dropped if an earlier detector matched
    exactly the same value span.

    Null or empty text has no findings, and texts are scanned in full regardless of length. Duplicate rows and rows with
    a null id each get their own findings. Empty input produces empty output. An existing result column is replaced.
    """
    validate_range("reach", reach, 1)
    corpus = add_doc_key(docs)
    with workspace(docs.sparkSession) as materialize:
        parts = materialize(_find_credential_parts(corpus, detectors))
        linked = parts.join(
            _join_nearest_complements(parts, reach),
            ["doc", "start", "detector"],
            "left",
        )
        link_columns = [f"{role}_at" for role in (SECRET, IDENTIFIER, ENDPOINT)]
        reported = linked.where(F.col("strong") | F.coalesce(*link_columns).isNotNull())
        sortable_finding = F.struct(
            "start",
            "detector",
            F.struct("kind", "start", "end", "value_start", *link_columns).alias(
                "finding"
            ),
        )
        findings = storage.materialize(
            reported.groupBy("doc").agg(
                F.sort_array(F.collect_list(sortable_finding))["finding"].alias("found")
            )
        )
    return select_with_results(
        corpus.join(findings, "doc", "left"),
        docs,
        secrets=F.coalesce("found", F.array()),
    )


def _find_credential_parts(
    corpus: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one row per finding, with its ``scope``. Offsets are running sums of match and preceding gap lengths."""
    detectors = [*detectors, _SCOPE_BREAK]
    prefilter_columns = {
        pattern: f"clue_{index}"
        for index, pattern in enumerate(
            dict.fromkeys(detector.clue for detector in detectors)
        )
    }
    texts = corpus.select(
        "doc",
        "text",
        *(
            F.col("text").rlike(pattern).alias(name)
            for pattern, name in prefilter_columns.items()
        ),
    )
    match_arrays = [
        _matches(index, detector, F.col(prefilter_columns[detector.clue]))
        for index, detector in enumerate(detectors)
    ]
    matches = texts.select("doc", F.inline(F.concat(*match_arrays))).repartition("doc")
    with_end = matches.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("doc", "detector").orderBy("number")),
    )
    spans = with_end.where("is_long_enough").selectExpr(
        "*", "end - length AS start", "end - value_length AS value_start"
    )
    scoped_spans = spans.withColumns(
        {
            "scope": F.count_if(F.isnull("role")).over(
                Window.partitionBy("doc").orderBy("start")
            ),
            "first": F.min("detector").over(
                Window.partitionBy("doc", "value_start", "end")
            ),
        }
    )
    parts = scoped_spans.where("role IS NOT NULL AND (strong OR detector = first)")
    return parts.select(
        "doc",
        "scope",
        "start",
        "value_start",
        "end",
        "detector",
        "kind",
        "role",
        "strong",
    )


def _matches(
    detector_index: int, detector: Detector, passes_prefilter: Column
) -> Column:
    pattern = f"{detector.lead}(?:{detector.value})"

    def build_match_struct(match: Column, gap: Column, match_index: Column) -> Column:
        value_length = F.length(match) - F.length(
            F.regexp_extract(match, f"^{detector.lead}", 0)
        )
        return F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).cast("string").alias("role"),
            F.lit(detector.strong).alias("strong"),
            match_index.alias("number"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("length"),
            value_length.alias("value_length"),
            (value_length >= detector.min_length).alias("is_long_enough"),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split("text", pattern), 1, F.size(matches))
        )
        pairs = F.arrays_zip(matches.alias("match"), gaps.alias("gap"))
        return F.transform(
            pairs,
            lambda pair, match_index: build_match_struct(
                pair["match"], pair["gap"], match_index
            ),
        )

    matches = F.when(passes_prefilter, F.regexp_extract_all("text", F.lit(pattern), 0))
    return F.coalesce(let(matches, annotate_matches), F.array())


def _join_nearest_complements(parts: DataFrame, reach: int) -> DataFrame:
    """Find the nearest complements with an interval join on bins of ``reach`` characters, each holding few parts."""

    def explode_into_bins(margin: int) -> DataFrame:
        bins = F.sequence(
            F.floor((F.col("start") - margin) / reach),
            F.floor((F.col("end") + margin) / reach),
        )
        return parts.withColumn("cell", F.explode(bins))

    candidates = explode_into_bins(reach).select(
        "doc", "scope", "cell", F.struct("start", "end", "role").alias("other")
    )
    distance = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    is_complement = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    pairs = (
        explode_into_bins(0)
        .join(candidates, ["doc", "scope", "cell"])
        .where(is_complement & distance.between(0, reach))
    )
    nearest_starts = [
        F.min(F.when(F.col("other.role") == role, F.struct(distance, "other.start")))[
            "start"
        ].alias(f"{role}_at")
        for role in (SECRET, IDENTIFIER, ENDPOINT)
    ]
    return pairs.groupBy("doc", "start", "detector").agg(*nearest_starts)
