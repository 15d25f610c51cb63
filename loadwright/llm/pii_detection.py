"""Detect PII mentions in text using built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.functions.expressions import let
from loadwright.llm.corpus import join_with_size_check
from loadwright.llm.pii_names import (
    END,
    FULL_NAME,
    NAME_WORD,
    SPACED_SCRIPT_CHAR,
    START,
    UNSPACED_NAME,
    find_names,
)
from loadwright.operators.joins import join_lookup

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
# Prefixes preserved when a secret is replaced: the left-hand side of an assignment, or an access key prefix.
_SECRET_ASSIGNMENT = (
    r"""\w*?(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_AWS_ACCESS_KEY_PREFIX = "AKIA"

PII_PATTERNS = {
    "secret": (
        rf"""(?=\w{{5,60}}+["']?\x20*+[:=]){_SECRET_ASSIGNMENT}[\w+/.=-]{{11,}}[\w+/=]|{_AWS_ACCESS_KEY_PREFIX}[A-Z0-9]{{14,}}"""
    ),
    "email": rf"[{SPACED_SCRIPT_CHAR}._%+-]{{1,64}}+@(?:[{SPACED_SCRIPT_CHAR}-]{{1,63}}+\.){{1,8}}[\p{{L}}&&{SPACED_SCRIPT_CHAR}]{{2,24}}",
    "ipv6": (
        r"(?=[23fF]\p{XDigit}{3}:)"
        rf"(?:{_HEXTET}(?::{_HEXTET}){{7}}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})"
    ),
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"(?=4|5[1-5]|2[2-7]|35|6[025])\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|[2-9](?<!\d .)\d\d [2-9]\d\d \d{4}(?! \d)"
        r"|\+[1-9](?=(?:[ .()-]{0,2}\d){8})\d{0,2}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
    ),
}

_NUMERIC_PII_PATTERN = "|".join(
    PII_PATTERNS[kind] for kind in ("ip", "card", "ssn", "phone")
)
_STRUCTURED_PII_PATTERN = rf"{PII_PATTERNS['secret']}|{PII_PATTERNS['email']}|{PII_PATTERNS['ipv6']}|(?=[\d(+])(?:{_NUMERIC_PII_PATTERN})"
_COUNTRY_CODE = r"^\+(?:1|\d{1,3}(?=\D)|\d\d)"


def mention_pattern(has_people: Column) -> Column:
    """Return the regex used to split a text at candidate mentions.

    In texts that contain person names, it also matches every name-like word, since any could be a repeat mention.
    """
    pattern_with_names = (
        f"{START}(?:{_STRUCTURED_PII_PATTERN}|{NAME_WORD}){END}|{UNSPACED_NAME}"
    )
    return F.when(has_people, pattern_with_names).otherwise(
        f"{START}(?:{_STRUCTURED_PII_PATTERN}){END}"
    )


def find_mentions(corpus: DataFrame, materialize: storage.Materializer) -> DataFrame:
    """Return one row per ``mention_pattern`` match, with its ``doc``, index (``number``) and ``has_people`` flag.

    Each match is split into a ``surface`` form and a non-PII prefix (``lead``) and suffix (``rest``). ``kind`` is null
    if the surface form is not PII either. ``identity`` is the normalized value, and names may have a ``gender``. Words
    of a detected name count as PII throughout its document. They are resolved with a join, which keeps the cost linear
    in the text length.
    """
    names = find_names(corpus, materialize)
    has_people = F.col("has_people")
    docs_with_names = materialize(
        names.select("doc", F.lit(True).alias("has_people")).distinct()
    )
    texts = join_with_size_check(
        corpus.select("doc", "text"), docs_with_names, "left"
    ).fillna({"has_people": False})
    may_match = (
        has_people
        | F.col("text").rlike("[0-9:=@]")
        | F.col("text").contains(_AWS_ACCESS_KEY_PREFIX)
    )
    matches = F.when(
        may_match, F.regexp_extract_all("text", mention_pattern(has_people), 0)
    )
    candidates = texts.select(
        "doc", "has_people", F.posexplode(matches).alias("number", "match")
    )

    match = F.col("match")
    surface = F.col("surface")
    kind = F.col("kind")
    name_lookup = names.select("doc", "word", F.struct("kind", "gender").alias("name"))
    candidates = join_lookup(
        candidates, name_lookup, {"doc": "doc", "word": F.lower(match)}
    )
    short_name_lookup = name_lookup.where(
        F.col("name.kind") == FULL_NAME
    ).withColumnRenamed("name", "shorter")
    candidates = join_lookup(
        candidates,
        short_name_lookup,
        {"doc": "doc", "word": F.when(F.isnull("name"), match.substr(1, 2))},
    )
    pattern_kinds = [
        F.when(match.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in PII_PATTERNS.items()
    ]
    prefix = F.when(
        kind == "secret",
        F.regexp_extract(
            match, f"^(?:{_SECRET_ASSIGNMENT}|{_AWS_ACCESS_KEY_PREFIX})", 0
        ),
    ).otherwise("")
    suffix = F.when(F.isnotnull("shorter"), F.substr(match, F.lit(3))).otherwise("")
    parsed = (
        candidates.withColumn(
            "kind", F.coalesce("name.kind", "shorter.kind", *pattern_kinds)
        )
        .withColumns({"lead": prefix, "rest": suffix})
        .withColumn(
            "surface",
            F.expr(
                "substr(left(match, length(match) - length(rest)), length(lead) + 1)"
            ),
        )
    )
    digits = F.regexp_replace(F.regexp_replace(surface, _COUNTRY_CODE, ""), r"\D", "")
    is_valid = F.when(kind == "card", luhn_remainder(digits) == 0).otherwise(True)
    identity = F.when(kind.isin("card", "ssn", "phone"), digits).when(
        kind == "secret", surface
    )
    mentions = parsed.withColumns(
        {
            "kind": F.when(is_valid, kind),
            "identity": identity.otherwise(F.lower(surface)),
        }
    )
    return mentions.select(
        "doc",
        "has_people",
        "number",
        "lead",
        "surface",
        "rest",
        "kind",
        "identity",
        "name.gender",
    )


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum of a digit string modulo 10, which is 0 if the check digit is valid."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return let(
            digit.cast("int") * (1 + index % 2),
            lambda value: F.when(value > 9, value - 9).otherwise(value),
        )

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return (
        F.aggregate(weighted_digits, F.lit(0), lambda total, value: total + value) % 10
    )
