"""Column expressions for tokenizing headlines and parsing chat replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def sentiment_label(score: Column) -> Column:
    """Map a sentiment score to a positive, negative or neutral label."""
    return (
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    )


def parse_json_with_checksum(body: Column | str) -> Column:
    """Parse ``body`` as the first element of a JSON array whose second element holds its checksum.

    Spark's parser stops after one value and ignores trailing content. Finding the checksum right after that
    value proves the entire body was parsed. Choices are kept as strings, so later ones may have any schema.
    """
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(',{"seal":"'), F.md5(body), F.lit('"}]')
    )
    return F.from_json(
        wrapped_json,
        "array<struct<choices: array<string>, seal: string>>",
        _STRICT_JSON_OPTIONS,
    )


def extract_reply_summary(body: Column | str, parsed_body: Column | str) -> Column:
    """Return the trimmed text of a chat reply's first choice, or null if it is missing or the JSON is invalid.

    Duplicate keys are allowed, and the last value is used.
    """
    first_choice = F.get(F.get(parsed_body, 0)["choices"], 0)
    content = F.from_json(
        first_choice, "message struct<content: variant>", _STRICT_JSON_OPTIONS
    )["message"]["content"]
    checksum_matches = F.get(parsed_body, 1)["seal"] == F.md5(body)
    # Once read as text, a JSON object is indistinguishable from a string containing a serialized object.
    is_object = F.get_json_object(body, "$.choices[0].message").isNotNull()
    is_string = F.schema_of_variant(content) == "STRING"
    return F.when(
        checksum_matches & is_string & is_object,
        F.btrim(content.cast("string"), F.lit(WHITE_SPACE)),
    )


def is_positive_summary(summary: Column) -> Column:
    """Check whether a summary contains the substring 'positive' (case-sensitive), which signals a weight increase."""
    return F.coalesce(summary.contains("positive"), F.lit(False))
