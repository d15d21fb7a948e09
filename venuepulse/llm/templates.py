"""Convert text to templates by replacing numbers, names and units with typed placeholders."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    transform,
    upper,
    when,
    zip_with,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out English numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency and temperature with a regular -s plural.
_UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree
""".split()
# Units with irregular plurals, abbreviations and symbols.
_OTHER_UNITS = """
    inch inches foot feet mm cm km ft mg kg lb lbs oz ml mph kph percent yen usd eur celsius fahrenheit $ € £ ¥ % °
""".split()
# English words that commonly start a sentence or question, and are not treated as names when capitalised.
_SENTENCE_STARTERS = """
    the an this that these those there he she it we you they his her its our your their each every all some
    what which who when where why how if then and but or so after before at by for from in of on to with
    is are was were do does did can will find calculate compute solve suppose given let
""".split()

# Matches a word, a number with its separators, or a unit symbol. All other characters are delimiters.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+){0,8}|[$€£¥%°]"


def tokenize(text: Column) -> Column:
    """Extract the words, numbers and unit symbols from a text, without normalising them."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def folded(token: Column) -> Column:
    """Case-fold a token. Uppercasing also makes ß match the SS in an all-caps copy."""
    return upper(token)


def to_template(tokens: Column) -> Column:
    """Map each token to its placeholder or case-folded form. Capitalised words in no other category count as names."""
    units = [*_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS), *_OTHER_UNITS]

    def canonicalize(token: Column, folded_token: Column) -> Column:
        def is_in(words: list[str]) -> Column:
            return folded_token.isin([word.upper() for word in words])

        return (
            when(is_in(_NUMBER_WORDS), NUMBER)
            .when(is_in(units), UNIT)
            # Fast path: most tokens start with a-z and skip the regex checks.
            .when((token >= "a") & (token < "{"), folded_token)
            .when(token.rlike(r"^\p{N}"), NUMBER)
            .when(token.rlike(r"^\p{Lu}\p{Ll}") & ~is_in(_SENTENCE_STARTERS), NAME)
            .otherwise(folded_token)
        )

    return zip_with(tokens, transform(tokens, folded), canonicalize)


def is_slot(template_token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return template_token.isin(NUMBER, NAME, UNIT)
