"""Column functions to clean, concatenate and tokenize review, product and summary text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F, as literal characters and as regex character classes.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"
NON_SPACE = r"[^\t-\r\x1c-\x20\x85\p{Z}]"

# Brand names and filler terms that do not indicate the product type, listed in removal order.
PRODUCT_STOP_TERMS = ("amazon", "fire", "kindle", "echo", "new", "all", "thgeneration")

# Common English stop words, plus the field prefixes added by name_title_text.
STOP_WORDS = tuple("""
    name title review about after all also and any are been but can could did does don each even every for from had
    has have her his how into its just like more most much not now off one only other our out over she some still
    than that the their them then there these they this those too very was were what when which who will with would
    yet you your
    """.split())

# Maximum number of characters per review sent to a sentiment model.
SENTIMENT_TEXT_LIMIT = 1000


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or whitespace-only, or null for null input."""
    return F.regexp_like(text, F.lit(rf"\A{SPACE}*+\z"))


def explode_non_empty(text: Column) -> Column:
    """Return a generator expression that emits the text and drops rows where it is empty.

    A filter would be pushed below the projection, evaluating an expensive text expression twice.
    """
    return F.explode(F.array_remove(F.array(text), ""))


def truncate(text: Column | str, limit: int | None) -> Column:
    """Truncate the text to ``limit`` code points (no limit if ``None``). Null is treated as empty."""
    return (
        null_to_empty(text)
        if limit is None
        else F.substring(null_to_empty(text), 1, limit)
    )


def name_title_text(
    name: Column | str, title: Column | str, text: Column | str
) -> Column:
    """Concatenate the product name, review title and text with field prefixes, for embedding and quoting."""
    return F.concat(
        F.lit("Name: "), name, F.lit(" Title: "), title, F.lit(" Review: "), text
    )


def full_review(title: Column | str, text: Column | str) -> Column:
    """Join the title and text with a space and strip the result, for use as sentiment model input."""
    return strip(F.concat_ws(" ", title, text))


def build_sentiment_input(limit: int | None = SENTIMENT_TEXT_LIMIT) -> Column:
    """Build the sentiment model input from ``review_title`` and ``review_text``, truncated to ``limit``."""
    return truncate(full_review("review_title", "review_text"), limit)


def merge_title_text(title: Column | str, text: Column | str) -> Column:
    """Join the stripped title and text with a period and a space, skipping null or blank parts."""
    return F.array_join(F.array_remove(F.array(strip(title), strip(text)), ""), ". ")


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and collapse everything except letters, numbers and common punctuation to single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}_'.,!?-]+", " "))


def product_description(name: Column | str, keys: Column | str) -> Column:
    """Return ``name. keys``, or just the name if there are no keys. Both are stripped; null is treated as empty."""
    return F.concat_ws(
        ". ", strip(null_to_empty(name)), F.nullif(strip(keys), F.lit(""))
    )


def clean_product_name(
    name: Column | str,
    stop_terms: Sequence[str] = PRODUCT_STOP_TERMS,
    whole_words: bool = False,
) -> Column:
    """Normalize a product name to lowercase ASCII alphanumeric tokens and remove the stop terms.

    Terms match as substrings by default, which handles ``5thGeneration`` but also turns ``small`` into ``sm``.
    Set ``whole_words`` to match on word boundaries only.
    """
    cleaned = F.regexp_replace(F.lower(null_to_empty(name)), "[^a-z0-9]+", " ")
    boundary = r"\b" if whole_words else ""
    for term in stop_terms:
        cleaned = F.regexp_replace(cleaned, boundary + re.escape(term) + boundary, "")
    return F.trim(cleaned)


def clean_summary(text: Column | str) -> Column:
    """Clean up text generation artifacts: tags, a stray leading letter, ``. ,`` sequences and newlines."""
    replacements = (
        ("<[^>]+>", ""),
        (rf"\A[a-zA-Z]\.{SPACE}*", ""),
        (rf"\.{SPACE}*,", "."),
        (r"\n+", " "),
    )
    for pattern, replacement in replacements:
        text = F.regexp_replace(text, pattern, replacement)
    return strip(text)


def comma_items(text: Column | str) -> Column:
    """Split a comma-separated string into stripped, non-empty items, preserving order."""
    return F.array_remove(F.transform(F.split(text, ","), strip), "")


def extract_unicode_words(text: Column | str) -> Column:
    """Extract lowercase tokens of Unicode letters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def extract_ascii_words(text: Column | str) -> Column:
    """Extract lowercase tokens of three or more ASCII letters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), 0)


def content_words(name: str) -> Column:
    """Extract lowercase tokens of 3+ letters or 3+ digits from column ``name``, excluding ``STOP_WORDS``."""
    stop_words_sql = ", ".join(f"'{word}'" for word in STOP_WORDS)
    tokens_sql = (
        rf"regexp_extract_all(lower(`{name}`), r'\p{{L}}{{3,}}|[0-9]{{3,}}', 0)"
    )
    return F.expr(
        f"filter(coalesce({tokens_sql}, array()), word -> word NOT IN ({stop_words_sql}))"
    )


def count_char(text: Column | str, char: str) -> Column:
    """Count the occurrences of a single ASCII character."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def count_words(text: Column | str) -> Column:
    """Count the whitespace-delimited words."""
    return F.regexp_count(text, F.lit(f"{NON_SPACE}+"))


def sentences(text: Column | str) -> Column:
    """Split the text into stripped, non-empty sentences on whitespace after ``.``, ``!`` or ``?``."""
    return F.array_remove(F.split(strip(text), f"(?<=[.!?]){SPACE}+"), "")
