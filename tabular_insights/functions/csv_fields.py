"""Split headerless CSV lines of any width into arrays of fields, as JVM-side expressions.

Spark's CSV reader takes the number of fields from a schema (or the first row), so a ragged
export such as a basket file, where every line has its own length, cannot be read with it.
Instead each line is tokenised with one regular expression and the quoted fields are unquoted
with a higher-order ``transform``. Everything stays in whole-stage code generation.

Field rules (the usual spreadsheet CSV dialect with a comma delimiter):

* fields are separated by commas outside double quotes;
* a field that opens with a double quote runs to its closing quote; inside it a doubled quote
  stands for one quote and commas are literal;
* text after the closing quote joins the field as written;
* a quote that is never closed runs to the end of the line;
* a quote inside a field that did not open with one is an ordinary character;
* nothing is trimmed, case-folded or normalised; an empty field is the empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field and its delimiter, matched against the line with one extra comma appended, so every
# field, the last included, ends in a comma. A comma inside an open quote is content unless it is
# that appended last one. Possessive quantifiers keep the matcher linear on long lines.
FIELD_PATTERN = r'("(?:[^",]++|,(?!\z)|"")*+(?:"[^,]*+)?|[^,]*+),'
# A line whose fields are all either unquoted without any quote, or quoted with no quote inside.
SIMPLE_LINE_PATTERN = r'^(?:"[^"]*+"|[^",]*+)(?:,(?:"[^"]*+"|[^",]*+))*+\z'
# The content of one field of such a line: after an opening quote up to the closing one, else
# up to the next comma. A field starts at the line start or right after a comma.
SIMPLE_FIELD_PATTERN = r'(?:^|(?<=,))"?+((?<=")[^"]*+(?=")|(?<!")[^",]*+)"?+(?:,|\z)'
# The body of a quoted field, without the opening quote.
QUOTED_BODY_PATTERN = r'^"((?:[^"]++|"")*+)'
# What follows the closing quote of a quoted field; no match when the quote is never closed.
AFTER_QUOTE_PATTERN = r'(?s)^"(?:[^"]++|"")*+"(.*)'


def strip_line_ending(line: Column) -> Column:
    """Remove one trailing carriage return, the remains of a CRLF line ending."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    body = F.replace(F.regexp_extract(field, QUOTED_BODY_PATTERN, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(body, F.regexp_extract(field, AFTER_QUOTE_PATTERN, 1))
    ).otherwise(field)


def _simple_fields(text: Column) -> Column:
    """Fields of lines in the common forms, without a higher-order function; null otherwise."""
    return (
        F.when(text == "", F.array().cast("array<string>"))
        .when(~text.contains('"'), F.split(text, ",", -1))
        .when(text.rlike(SIMPLE_LINE_PATTERN), F.regexp_extract_all(text, F.lit(SIMPLE_FIELD_PATTERN), 1))
    )


def _tokenised_fields(text: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def with_csv_fields(
    df: DataFrame, line_col: str = "line", out_col: str = "items", keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with the parsed fields of ``line_col`` in ``out_col`` (the line itself dropped).

    Same result as :func:`csv_fields`, planned as three projections so that most lines never
    leave generated code: the first drops the carriage return, the second parses lines without
    quotes or with simply quoted fields, and only the rest (doubled quotes, text after a closing
    quote, an unclosed quote) reach the tokeniser and its per-field ``transform``, which Spark
    evaluates without code generation. The parsed text is referenced twice in the last step, so
    the optimiser keeps the steps apart instead of inlining the parser into one expression.
    """
    keep = [c for c in df.columns if c != line_col] if keep is None else list(keep)
    text, fast = "_csv_text", "_csv_fast"
    staged = df.select(*keep, strip_line_ending(F.col(line_col)).alias(text))
    staged = staged.select(*keep, text, _simple_fields(F.col(text)).alias(fast))
    items = F.when(F.col(fast).isNotNull(), F.col(fast)).otherwise(_tokenised_fields(F.col(text)))
    return staged.select(*keep, items.alias(out_col))


def csv_fields(line: Column) -> Column:
    """Parse one CSV line into ``array<string>``.

    An empty line (after dropping one trailing carriage return) gives an empty array, never
    null; a null line gives null. A line without quotes is split at every comma and a line of
    simply quoted fields is read with one pattern; only the rest pay for the tokeniser and the
    per-field unquoting. As one expression it is evaluated without code generation; prefer
    :func:`with_csv_fields` on DataFrames.
    """
    text = strip_line_ending(line)
    return F.coalesce(_simple_fields(text), _tokenised_fields(text))
