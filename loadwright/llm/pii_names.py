"""Detect person names from context and corpus statistics, using only built-in Spark functions.

A span of capitalized words is a name if it has a title or context cue, or contains a known given name or surname.
Detection bootstraps from short seed lists. Names found in the first pass become known across the corpus, so a person
introduced once is also detected where there is no cue. Contexts that mostly surround names are then learned as new
cues. Corpus statistics also give negative evidence: a word that is lowercase in more documents than it is capitalized
ends a span.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.functions.expressions import is_true
from loadwright.llm import pii_lexicon as lexicon
from loadwright.llm.corpus import join_lookup_with_size_check, join_with_size_check

GIVEN_NAME = "given_name"
SURNAME = "surname"
FULL_NAME = "full_name"

# Minimum count and fraction of a context's spans that must be names for it to become a cue.
MIN_CUE_NAMES, MIN_CUE_SHARE = 10, 2 / 3

# A letter or digit, excluding scripts written without spaces between words.
SPACED_SCRIPT_CHAR = r"[\p{L}\p{N}&&[^\u0E00-\u0E7F\u3040-\uD7AF]]"
START = f"(?<!{SPACED_SCRIPT_CHAR})"
END = f"(?!{SPACED_SCRIPT_CHAR})"

_CAPITALIZED = r"\p{Lu}(?:\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?|\p{Lu}{1,30}+)"
_ARABIC = r"[\u0621-\u064A]{2,20}+"
_HAN = r"[\u4E00-\u9FFF]"
_HANGUL = r"[\uAC00-\uD7A3]"
NAME_WORD = f"{_CAPITALIZED}|{_ARABIC}"
# A surname followed by a possible given name. The last of three Han characters may belong to the next word.
UNSPACED_NAME = f"[{lexicon.HAN_NAME_CHARS[0]}]{_HAN}{{1,2}}|(?<!{_HANGUL})[{lexicon.HANGUL_NAME_CHARS[0]}]{_HANGUL}{{2}}"


def _regex_any_of(alternatives) -> str:
    return f"(?:{'|'.join(alternatives)})"


_GENDER_BY_NAME = {
    name.lower(): gender
    for (_, gender), names in lexicon.GIVEN_NAMES.items()
    for name in names.split()
}
_GENDER_BY_TITLE = {
    title: gender
    for gender, titles in lexicon.TITLES.items()
    for title in titles.split()
}

_WORD = f"(?:[OD]['’])?{_CAPITALIZED}(?:-{_CAPITALIZED})?{END}"
_NEXT_WORD = rf" (?!{_regex_any_of(_GENDER_BY_TITLE)}\b)(?:\p{{Lu}}\. ){{0,2}}(?:{_regex_any_of(lexicon.NAME_PARTICLES)} ){{0,2}}{_WORD}"
_TITLE_PREFIX = rf"(?:{_regex_any_of(_GENDER_BY_TITLE)}\.? ){{1,3}}"
_NAME_SPAN = f"{_WORD}(?:{_NEXT_WORD}){{1,7}}+"
# The lookaheads reject most words early, before the long alternations are evaluated.
_SPAN_START = rf"(?=\p{{Lu}}){START}(?=[\p{{L}}'’-]{{2,70}}+\.? (?:\p{{Lu}}|{_regex_any_of(lexicon.NAME_PARTICLES)} ))"
_CANDIDATE_SPAN_PATTERN = (
    f"{_SPAN_START}(?:{_TITLE_PREFIX}{_WORD}(?:{_NEXT_WORD}){{0,3}}|{_NAME_SPAN})"
)
_CUED_SPAN_PATTERN = rf"{_SPAN_START}(?:(?<=\b(?iu:{_regex_any_of(lexicon.CUES_BEFORE)}) ){_NAME_SPAN}|{_NAME_SPAN}(?=,? {_regex_any_of(lexicon.CUES_AFTER)}\b))"


def _caseless_name_pattern() -> str:
    title, given_name = (
        _regex_any_of(word for word in words if re.fullmatch(_ARABIC, word))
        for words in (_GENDER_BY_TITLE, _GENDER_BY_NAME)
    )
    han, hangul = (
        "".join(letters[1:])
        for letters in (lexicon.HAN_NAME_CHARS, lexicon.HANGUL_NAME_CHARS)
    )
    surname = f"[{lexicon.HAN_NAME_CHARS[0]}]"
    honorific_lookahead = f"(?= ?{_regex_any_of(lexicon.HONORIFICS)})"
    return _regex_any_of(
        [
            f"{START}(?:{title} )?(?:{given_name} ){{1,3}}{_ARABIC}",
            rf"{START}{title} {_ARABIC}(?: (?=\p{{L}}{{4}}){_ARABIC})?",
            f"{surname}(?:{_HAN}{{1,2}}{honorific_lookahead}|[{han}]{{1,2}})",
            f"(?<={_regex_any_of(lexicon.INTRODUCTION_CUES)}){surname}{_HAN}{{1,2}}",
            f"(?<!{_HANGUL})[{lexicon.HANGUL_NAME_CHARS[0]}](?:{_HANGUL}{{2}}{honorific_lookahead}|[{hangul}]{{2}})",
        ]
    )


def find_names(corpus: DataFrame, materialize: storage.Materializer) -> DataFrame:
    """Return one row per ``doc`` and lowercased name ``word``, with the word's most common ``kind`` and ``gender``."""
    words, row_count = storage.store_with_metric(
        materialize, _extract_candidate_words(corpus), F.count("*")
    )
    if not row_count:
        return words.selectExpr("doc", "word", "'' AS kind", "'' AS gender").limit(0)
    words = materialize(_split_at_common_words(corpus, words, materialize))
    first_pass = _flag_name_words(
        words.withColumn("known_as", F.lit(None).cast("string"))
    )
    known_names = materialize(
        _most_common_roles(first_pass).selectExpr("word", "kind AS known_as")
    )
    words = materialize(
        _flag_name_words(join_lookup_with_size_check(words, known_names, "word"))
    )

    spans_by_context = words.where("place = last AND context IS NOT NULL").groupBy(
        "context"
    )
    is_cue = (F.count_if("is_name") >= MIN_CUE_NAMES) & (
        F.count_if("is_name") >= MIN_CUE_SHARE * F.count("*")
    )
    cues, row_count = storage.store_with_metric(
        materialize,
        spans_by_context.agg(is_cue.alias("is_cue")).where("is_cue"),
        F.count("*"),
    )
    if row_count:
        evidence = F.when(F.col("is_cue") & (F.col("evidence") == ""), "cue").otherwise(
            F.col("evidence")
        )
        words = materialize(
            _flag_name_words(
                join_lookup_with_size_check(words, cues, "context").withColumn(
                    "evidence", evidence
                )
            )
        )
    names = words.where("is_name").select("doc", "word").distinct()
    return materialize(
        join_lookup_with_size_check(
            names, materialize(_most_common_roles(words)), "word"
        )
    )


def _extract_candidate_words(corpus: DataFrame) -> DataFrame:
    """Return one row per word of each candidate span, with the span's ``evidence`` and adjacent words (``context``)."""

    def extract_spans(
        pattern: str,
        condition: Column,
        evidence: str,
        context_fn=lambda _: F.lit(None).cast("string"),
    ) -> Column:
        def to_struct(span: Column, index: Column) -> Column:
            return F.struct(
                span.alias("spelling"),
                F.lit(evidence).alias("evidence"),
                context_fn(index).alias("context"),
            )

        matches = F.when(condition, F.regexp_extract_all("text", F.lit(pattern), 0))
        return F.transform(F.coalesce(matches, F.array()), to_struct)

    def extract_context(index: Column) -> Column:
        before = F.right(F.col("gaps")[index], F.lit(24))
        after = F.left(F.col("gaps")[index + 1], F.lit(24))
        return F.lower(
            F.concat_ws(
                "_",
                F.regexp_extract(before, r"\S* ?\z", 0),
                F.regexp_extract(after, r" ?\S*", 0),
            )
        )

    has_caseless_script = (F.octet_length("text") > F.length("text")) & F.col(
        "text"
    ).rlike(r"[\u0621-\u064A\u4E00-\uD7A3]")
    texts = corpus.select(
        "doc", "text", F.split("text", _CANDIDATE_SPAN_PATTERN).alias("gaps")
    )
    has_spans = F.size("gaps") > 1
    cued_spans = extract_spans(_CUED_SPAN_PATTERN, has_spans, "cue")
    caseless_spans = extract_spans(
        _caseless_name_pattern(), has_caseless_script, "title"
    )
    spans = F.posexplode(
        F.concat(
            extract_spans(_CANDIDATE_SPAN_PATTERN, has_spans, "", extract_context),
            cued_spans,
            caseless_spans,
        )
    ).alias("run", "found")
    title = F.regexp_extract(
        "found.spelling", rf"^({_regex_any_of(_GENDER_BY_TITLE)})\.? ", 1
    )
    name = F.regexp_replace("found.spelling", f"^{_TITLE_PREFIX}", "")
    words = F.transform(
        F.regexp_extract_all(name, F.lit(f"{NAME_WORD}|{UNSPACED_NAME}"), 0), F.lower
    )
    return texts.select("doc", spans).select(
        "doc",
        "run",
        F.when(title != "", "title")
        .otherwise(F.col("found.evidence"))
        .alias("evidence"),
        "found.context",
        _map_lookup(_GENDER_BY_TITLE, title).alias("addressed_as"),
        F.posexplode(words).alias("place", "word"),
    )


def _split_at_common_words(
    corpus: DataFrame, words: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Split spans at common words, dropping those words and numbering the remaining segments in ``part``.

    A word directly after a title or given name may be a name even if it is usually lowercase.
    """
    texts = join_with_size_check(
        corpus, materialize(words.select("doc").distinct()), "left_semi"
    )
    lowercase_words = F.array_distinct(
        F.regexp_extract_all("text", F.lit(r"(?<!\p{L})\p{Ll}++"), 0)
    )
    capitalized_counts = materialize(
        words.groupBy("word").agg(F.count_distinct("doc").alias("capitalized"))
    )
    lowercase_matches = join_lookup_with_size_check(
        texts.select(F.explode(lowercase_words).alias("word")),
        capitalized_counts,
        "word",
        how="inner",
    )
    common_words = (
        lowercase_matches.groupBy("word", "capitalized")
        .count()
        .where("count > capitalized")
        .select("word", "count")
    )

    word = F.col("word")
    span_window = Window.partitionBy("doc", "run").orderBy("place")
    follows_title = (F.col("evidence") == "title") & (F.col("place") < 2)
    previous_word = F.lag(word, 1, "").over(span_window)
    has_name_evidence = (
        follows_title
        | F.coalesce(
            _map_lookup(_GENDER_BY_NAME, word),
            _map_lookup(_GENDER_BY_NAME, previous_word),
        ).isNotNull()
    )
    ends_name = (
        word.isin(lexicon.NAME_STOPWORDS)
        | (word == previous_word)
        | (F.isnotnull("count") & ~has_name_evidence)
    )
    flagged = join_lookup_with_size_check(
        words, materialize(common_words), "word"
    ).withColumn("ends_name", ends_name)
    return (
        flagged.withColumn("part", F.count_if("ends_name").over(span_window))
        .where("NOT ends_name")
        .drop("count")
    )


def _flag_name_words(words: DataFrame) -> DataFrame:
    """Add ``is_name``, ``kind`` and ``gender`` to each word.

    A name starts at the position indicated by the strongest evidence and extends to the end of its segment.
    """
    word = F.col("word")
    position = F.col("place")
    segment_window = Window.partitionBy("doc", "run", "part")
    words = words.withColumns(
        {
            "first": F.min(position).over(segment_window),
            "last": F.max(position).over(segment_window),
        }
    )
    first = F.col("first")
    last = F.col("last")
    suffixes = lexicon.GENDER_INDICATOR_SUFFIXES
    suffix_gender = F.coalesce(
        *(
            F.when(
                word.rlike(f"....{_regex_any_of(suffixes[gender].split())}$"), gender
            )
            for gender in suffixes
        )
    )
    is_given_name = _map_lookup(_GENDER_BY_NAME, word).isNotNull() | F.col(
        "known_as"
    ).eqNullSafe(GIVEN_NAME)
    is_surname = (
        word.isin(lexicon.SURNAMES)
        | F.col("known_as").eqNullSafe(SURNAME)
        | suffix_gender.isNotNull()
    )
    name_start = F.coalesce(
        F.when((F.col("evidence") == "title") & (first == 0), 0),
        F.min(F.when(is_given_name & (position < last), position)).over(segment_window),
        F.min(F.when(is_surname & (position > first), position - 1)).over(
            segment_window
        ),
        F.when((F.col("evidence") == "cue") & (first < last), last - 1),
    )
    kind = F.when(word.rlike(UNSPACED_NAME), FULL_NAME).when(
        (position < last) | (is_given_name & (first == last)), GIVEN_NAME
    )
    gender = F.coalesce(
        _map_lookup(_GENDER_BY_NAME, word),
        "addressed_as",
        F.max(suffix_gender).over(segment_window),
    )
    return words.withColumns(
        {
            "is_name": is_true(position >= name_start),
            "kind": kind.otherwise(SURNAME),
            "gender": gender,
        }
    )


def _most_common_roles(words: DataFrame) -> DataFrame:
    modes = [
        F.mode(column, deterministic=True).alias(column)
        for column in ("kind", "gender")
    ]
    return words.where("is_name").groupBy("word").agg(*modes)


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.nullif(
        F.str_to_map(F.lit(",".join(map(":".join, mapping.items()))))[key], F.lit("")
    )
