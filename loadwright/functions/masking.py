"""Format-preserving masking for sample data. Masking is deterministic for a given salt, which should be kept secret."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from loadwright.functions.expressions import let


def mask(value: Column, data_type: DataType, salt: str) -> Column:
    """Mask strings and numbers, recursing into arrays and structs. Nulls and other types are left unchanged."""
    if isinstance(data_type, StringType):
        return mask_text(value, salt)
    if isinstance(data_type, NumericType):
        return mask_number(value, data_type, salt)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: mask(element, data_type.elementType, salt)
        )
    if isinstance(data_type, StructType):
        fields = [
            mask(value[field.name], field.dataType, salt).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def mask_text(text: Column, salt: str) -> Column:
    """Replace letters with ASCII letters of the same case and ASCII digits with digits; preserve other characters."""
    return let(_salted_seed(text, salt), lambda seed: _mask_characters(text, seed))


def mask_number(number: Column, data_type: DataType, salt: str) -> Column:
    """Mask the significant digits, preserving the digit count, sign and scale. Zero is left unchanged."""
    text = number.cast("string")
    prefix, first_digit, rest, exponent = (
        F.regexp_extract(text, "([^1-9]*)(.?)([^E]*)(.*)", group)
        for group in (1, 2, 3, 4)
    )
    masked = let(
        _salted_seed(text, salt),
        lambda seed: F.concat(
            prefix,
            _char_in_range(seed, "1", "9"),
            _mask_characters(rest, seed),
            exponent,
        ),
    )
    # The masked value may overflow an integer type; the smallest number with the same digit count always fits.
    fallback = F.concat(
        prefix, F.lit("1"), F.regexp_replace(rest, "[0-9]", "0"), exponent
    )
    return F.when(first_digit == "", number).otherwise(
        F.coalesce(masked.try_cast(data_type), fallback.try_cast(data_type))
    )


def _mask_characters(text: Column, seed: Column) -> Column:
    def mask_character(character: Column, position: Column) -> Column:
        hash_value = F.xxhash64(seed, position)
        return (
            F.when(character.between("a", "z"), _char_in_range(hash_value, "a", "z"))
            .when(character.between("0", "9"), _char_in_range(hash_value, "0", "9"))
            .when(character.rlike(r"\p{Lu}"), _char_in_range(hash_value, "A", "Z"))
            .when(character.rlike(r"\p{L}"), _char_in_range(hash_value, "a", "z"))
            .otherwise(character)
        )

    return F.array_join(F.transform(F.split(text, ""), mask_character), "")


def _salted_seed(text: Column, salt: str) -> Column:
    return F.xxhash64(F.sha2(F.concat(F.lit(f"{len(salt)}:{salt}"), text), 256))


def _char_in_range(hash_value: Column, first: str, last: str) -> Column:
    return F.char(F.pmod(hash_value, ord(last) - ord(first) + 1) + ord(first))
