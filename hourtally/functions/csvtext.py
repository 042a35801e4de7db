"""CSV lines as Spark column expressions: splitting, unquoting and quoting.

Fields are split at commas outside double quotes: a field is a run of
characters other than comma and quote, quoted segments ``"..."`` (which may
hold commas), and at most one unterminated quote running to the end of the
line.  A field enclosed in quotes loses them and its doubled quotes become
one.  With a comma put in front of the line, every field is the text after
one comma, so a single left-to-right regular-expression scan yields all
fields, empty ones included, in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One comma and the field after it (possessive, so long lines never backtrack).
FIELD_RE = r',((?:[^,"]++|"[^"]*+"|"[^"]*+$)*+)'
_NEEDS_QUOTES_RE = r'[,"\r\n]'


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """ARRAY<STRING> of the unquoted fields of one CSV line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_RE), 1)

    def unquote(f: Column) -> Column:
        enclosed = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def quote_field(text: Column) -> Column:
    """Minimal quoting: enclose in quotes, doubling inner quotes, only when needed."""
    return F.when(text.rlike(_NEEDS_QUOTES_RE),
                  F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)
