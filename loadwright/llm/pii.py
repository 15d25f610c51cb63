"""Pseudonymize PII with keyed, format-preserving surrogates, using only built-in Spark functions.

Each distinct value gets a surrogate derived from a keyed hash, so it is replaced consistently across the corpus. A
candidate that collides with a real value or another value's surrogate is rejected, and generation is retried.
"""

import hashlib
import hmac
from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import with_pushdown_barrier, let
from loadwright.llm.corpus import (
    join_lookup_with_size_check,
    join_with_size_check,
    add_doc_key,
    select_with_results,
    workspace,
)
from loadwright.llm.pii_detection import find_mentions, luhn_remainder, mention_pattern
from loadwright.llm.pii_lexicon import (
    CHARACTER_GROUPS,
    GENDERED_SUFFIXES,
    GIVEN_NAME_SUFFIXES,
    GIVEN_NAMES,
    SCRIPT_LETTERS,
)
from loadwright.llm.pii_names import FULL_NAME, GIVEN_NAME, SURNAME
from loadwright.operators.ordering import collect_ordered

# After this many attempts, the format is considered exhausted and each retry adds a character.
MAX_SAME_FORMAT_ATTEMPTS = 3
# Attempts to pick an unused given name from the lexicon before falling back to a synthetic one.
MAX_NAME_LIST_ATTEMPTS = 2
# Additional candidates generated per attempt for values that are likely to collide.
EXTRA_CANDIDATES = 15

_VALUE_KEY_COLUMNS = ["kind", "identity"]


def pseudonymize_pii(docs: DataFrame, key: str, report: bool = True) -> DataFrame:
    """Replace names, email and IP addresses, phone, card and social security numbers, and secrets in ``text``.

    Surrogates preserve type, script, case and punctuation. Given names keep their gender, surnames their gendered
    suffix, phone numbers their country code, and emails their top-level domain. Card numbers keep their network and
    have a valid check digit. The mapping is one-to-one: equal values get the same surrogate, even if formatted
    differently, and distinct values get distinct ones. This also applies to the local part and domain of an email.
    The result is deterministic for a given corpus and ``key``. ``report`` adds a ``replaced`` column listing the kind
    of each replacement in order. See ``pii_names`` for name detection.

    Null, empty and PII-free texts are unchanged, and long texts are processed in full. If two values generate the same
    surrogate, ties go to the one that sorts first. Duplicate rows and rows with a null id are processed normally.
    Empty input yields empty output, and an input column with the same name as an output column is overwritten.
    """
    if not key:
        raise ConfigurationError("Surrogates need a secret key")
    corpus = add_doc_key(docs)
    with workspace(docs.sparkSession) as materialize:
        mentions = materialize(
            _split_email_addresses(find_mentions(corpus, materialize))
        )
        values = mentions.selectExpr(
            "stack(2, kind, identity, 'domain', domain) AS (kind, identity)", "gender"
        )
        surrogates = _generate_surrogates(
            values.dropna(subset=_VALUE_KEY_COLUMNS).distinct(),
            _derive_key(key, "draws"),
            materialize,
        )
        replacements = storage.materialize(_build_replacements(mentions, surrogates))
    gaps = F.split("text", mention_pattern(F.col("has_people")))
    parts = F.zip_with(
        gaps, "fillings", lambda gap, replacement: F.concat_ws("", gap, replacement)
    )
    text = F.when(F.isnull("fillings"), F.col("text")).otherwise(F.concat_ws("", parts))
    report_columns = {"replaced": F.coalesce("replaced", F.array())} if report else {}
    joined = join_with_size_check(
        corpus, replacements, "left", 3 * F.octet_length(F.to_json("fillings"))
    )
    return select_with_results(joined, docs, text=text, **report_columns)


def _split_email_addresses(mentions: DataFrame) -> DataFrame:
    """Split emails into local part and ``domain``, so addresses with the same domain share a surrogate domain."""
    parts = F.when(F.col("kind") == "email", F.split("identity", "@"))
    return mentions.withColumns(
        {"identity": F.coalesce(parts[0], "identity"), "domain": parts[1]}
    )


def _build_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Collect each document's replacement strings (``fillings``) and PII kinds (``replaced``) in mention order."""
    domains = surrogates.where("kind = 'domain'").selectExpr(
        "identity AS domain", "surrogate AS new_domain"
    )
    joined = join_lookup_with_size_check(
        join_lookup_with_size_check(
            mentions, surrogates.drop("gender"), *_VALUE_KEY_COLUMNS
        ),
        domains,
        "domain",
    )
    return (
        joined.withColumn("surrogate", F.concat_ws("@", "surrogate", "new_domain"))
        .groupBy("doc", "has_people")
        .agg(
            collect_ordered(
                F.concat("lead", _match_surface_format(), "rest"), "number"
            ).alias("fillings"),
            F.array_compact(collect_ordered("kind", "number")).alias("replaced"),
        )
    )


def _generate_surrogates(
    values: DataFrame, key: str, materialize: storage.Materializer
) -> DataFrame:
    """Assign each value a unique ``surrogate`` that does not collide with any real value."""
    mapping = values.withColumn("surrogate", F.lit(None).cast("string"))
    for attempt in count():
        pending = mapping.where("surrogate IS NULL").drop("surrogate")
        is_collision_prone = (
            (F.col("kind") == GIVEN_NAME) | (F.length("identity") < 5) | (attempt > 0)
        )
        draws = pending.withColumn(
            "draw",
            F.explode(
                F.sequence(F.lit(0), is_collision_prone.cast("int") * EXTRA_CANDIDATES)
            ),
        )
        seeded = draws.withColumn(
            "seed", _keyed_hash(key, "kind", "identity", F.lit(attempt), "draw")
        )
        candidates = seeded.withColumn(
            "surrogate", with_pushdown_barrier(_candidate_surrogate(attempt))
        )
        reserved = mapping.select(
            F.explode(F.array_compact(F.array("identity", "surrogate"))).alias(
                "surrogate"
            )
        )
        available = candidates.join(reserved, "surrogate", "left_anti")
        deduplicated = available.groupBy("surrogate").agg(
            F.min(F.struct("draw", "identity", "kind")).alias("claim")
        )
        assigned = (
            deduplicated.select("*", "claim.*")
            .groupBy(*_VALUE_KEY_COLUMNS)
            .agg(F.min_by("surrogate", "draw").alias("surrogate"))
        )
        mapping = materialize(
            mapping.where("surrogate IS NOT NULL").unionByName(
                pending.join(assigned, _VALUE_KEY_COLUMNS, "left")
            )
        )
        if mapping.where("surrogate IS NULL").count() == 0:
            break
    return mapping


def _candidate_surrogate(attempt: int) -> Column:
    """Generate a candidate matching the row's ``kind`` and ``identity`` format, lengthened after repeated collisions."""
    kind = F.col("kind")
    identity = F.col("identity")
    seed = F.col("seed")
    extra_length = max(attempt + 1 - MAX_SAME_FORMAT_ATTEMPTS, 0)
    padding = F.lit("0" * extra_length)
    use_name_list = (kind == GIVEN_NAME) & (attempt < MAX_NAME_LIST_ATTEMPTS)
    return (
        F.when(
            use_name_list,
            let(
                _select_by_script_and_gender(GIVEN_NAMES),
                lambda names: _random_choice(names, seed),
            ),
        )
        .when(
            kind.isin(GIVEN_NAME, SURNAME, FULL_NAME, "email", "domain", "secret"),
            _fake_word(identity, extra_length, seed),
        )
        .when(
            kind == "ip",
            F.concat(
                _fake_ipv4(identity, seed),
                _randomize_characters(padding, F.reverse(seed)),
            ),
        )
        .when(kind == "ipv6", _fake_ipv6(F.concat(identity, padding), seed))
        .when(kind == "card", _fake_card_number(F.concat(identity, padding), seed))
        .otherwise(_fake_phone_or_ssn(F.concat(identity, padding), seed))
    )


def _select_by_script_and_gender(lookup: Mapping[tuple[str, str], str]) -> Column:
    """Look up the entry for the given name's script and gender, inferring an unknown gender from the suffix."""
    identity = F.col("identity")
    inferred_gender = F.when(
        identity.rlike(
            f"[{''.join(female for female, _ in GIVEN_NAME_SUFFIXES.values())}]$"
        ),
        "female",
    )
    script = F.coalesce(
        *(
            F.when(identity.rlike(rf"\p{{Is{name}}}"), name)
            for name in GIVEN_NAME_SUFFIXES
        )
    )
    key = F.concat(
        F.coalesce(script, F.lit("latin")),
        F.coalesce("gender", inferred_gender.otherwise("male")),
    )
    return F.str_to_map(
        F.lit(
            ",".join(
                f"{''.join(key_parts)}:{' '.join(text.split())}"
                for key_parts, text in lookup.items()
            )
        )
    )[key]


def _random_choice(names: Column, seed: Column) -> Column:
    choices = F.split(F.lower(names), " ")
    return choices[_random_index(seed, F.lit(0), F.size(choices))]


def _fake_word(word: Column, extra_length: int, seed: Column) -> Column:
    """Randomize a word except for a gendered suffix or top-level domain, padding the stem with itself if needed."""
    kind, genders = F.col("kind"), ("female", "male")
    suffix_pattern = F.when(
        kind == SURNAME, f"(?<=..)(?:{'|'.join(GENDERED_SUFFIXES)})$"
    ).when(kind == "domain", r"\.[^.]*$")
    suffix_pattern = suffix_pattern.when(kind == GIVEN_NAME, ".$").otherwise("$")
    suffix_lookup = {
        (script, genders[i]): suffixes[i]
        for script, suffixes in GIVEN_NAME_SUFFIXES.items()
        for i in (0, 1)
    }
    suffix = F.when(
        kind == GIVEN_NAME, _select_by_script_and_gender(suffix_lookup)
    ).otherwise(F.regexp_substr(word, suffix_pattern))
    stem = F.regexp_replace(word, suffix_pattern, "")
    return F.concat_ws(
        "",
        _randomize_characters(F.rpad(stem, F.length(stem) + extra_length, stem), seed),
        suffix,
    )


def _fake_ipv6(address: Column, seed: Column) -> Column:
    """Randomize an IPv6 address, preserving the first hextet, which identifies the network type."""
    return F.concat(
        address.substr(1, 4),
        _randomize_characters(F.substr(address, F.lit(5)), seed, "abcdef"),
    )


def _fake_ipv4(address: Column, seed: Column) -> Column:
    """Randomize an IPv4 address, preserving the number of digits in each octet."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        min_value, num_choices = (
            F.element_at(F.lit(bounds), F.length(octet))
            for bounds in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _random_index(seed, index, num_choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _fake_card_number(digits: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number, preserving the first two digits, which identify the network."""

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(-luhn_remainder(F.concat(payload, F.lit("0"))), 10).cast("string"),
        )

    return let(
        F.concat(
            digits.substr(1, 2), _randomize_characters(F.substr(digits, F.lit(4)), seed)
        ),
        append_check_digit,
    )


def _fake_phone_or_ssn(digits: Column, seed: Column) -> Column:
    """Generate a number with a leading digit from 2 to 8, which is valid for both phone numbers and SSNs."""
    first_digit = 2 + _random_index(seed, F.lit(-1), F.lit(7))
    return F.concat(
        first_digit.cast("string"),
        _randomize_characters(F.substr(digits, F.lit(2)), seed),
    )


def _randomize_characters(text: Column, seed: Column, *priority_groups: str) -> Column:
    """Replace each letter and digit with a random one from the same character group."""
    groups = F.split(F.lit(" ".join([*priority_groups, *CHARACTER_GROUPS])), " ")

    def replace(character: Column, index: Column) -> Column:
        matching_group = F.get(
            F.filter(groups, lambda group: group.contains(character)), 0
        )
        script_groups = [
            F.when(character.rlike(rf"\p{{Is{script}}}"), letters)
            for script, letters in SCRIPT_LETTERS.items()
        ]
        fallback_group = F.when(
            character.rlike(r"[\p{L}\p{N}]"), SCRIPT_LETTERS["Latin"]
        )
        return let(
            F.coalesce(matching_group, *script_groups, fallback_group, character),
            lambda group: group.substr(
                1 + _random_index(seed, index, F.length(group)), F.lit(1)
            ),
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("."), 0), replace), ""
    )


def _match_surface_format() -> Column:
    kind = F.col("kind")
    surface = F.col("surface")
    surrogate = F.col("surrogate")
    # Each token is a digit with any preceding punctuation. Country code tokens are preserved.
    tokens = F.regexp_extract_all(surface, F.lit(r"\D*\d"), 0)
    country_code_length = F.size(tokens) - F.length("identity")

    def replace_digit(token: Column, index: Column) -> Column:
        digit = surrogate.substr(index - country_code_length + 1, F.lit(1))
        return F.when(index < country_code_length, token).otherwise(
            F.regexp_replace(token, r"\d", digit)
        )

    formatted_number = F.concat(
        F.array_join(F.transform(tokens, replace_digit), ""),
        F.substr(surrogate, F.length("identity") + 1),
    )
    return (
        F.when(kind.isNull(), surface)
        .when(kind == "secret", surrogate)
        .when(kind.isin("card", "ssn", "phone"), formatted_number)
        .when(surface == F.upper(surface), F.upper(surrogate))
        .when(surface.rlike(r"^\p{Lu}"), F.initcap(surrogate))
        .otherwise(surrogate)
    )


def _random_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), num_choices).cast("int")


def _keyed_hash(key: str, *parts: Column | str) -> Column:
    """Compute a nested SHA-256 hash, applying the key twice to prevent length extension attacks."""
    return F.sha2(
        F.concat(F.lit(key), F.sha2(F.concat_ws("\n", F.lit(key), *parts), 256)), 256
    )


def _derive_key(key: str, purpose: str) -> str:
    return hmac.new(key.encode(), purpose.encode(), hashlib.sha256).hexdigest()
