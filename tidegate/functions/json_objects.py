"""Strict reading of flat JSON objects, with built-in expressions only.

``from_json`` alone is too forgiving for validation: it ignores whatever follows the first value
and turns numbers and objects into strings. Here each wanted field is first read as a *token*:
the text of its value, starting with a double quote exactly if the value was a JSON string. An
absent or null field has an empty or null token.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    nullif,
    regexp_replace,
    split,
    try_validate_utf8,
    when,
)

STRING = "string"
INTEGER = "bigint"
WELL_FORMED = "_well_formed"

# For each JSON name, the column that it goes to and its type.
Fields = Mapping[str, tuple[str, str]]

_COMPACT_VALUE_PATTERNS = {
    STRING: r'("[^"\\\x00-\x1f]*+)"',
    INTEGER: r"(0|-?[1-9][0-9]*+)",
}
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_VALID_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_FIELD_NAME_PATTERN = rf'("){_VALID_CHAR_PATTERN}{{1000,}}+(")(?=[ \t\r\n]*+:)'
_STRICT_OPTIONS = {
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_json_fields(df: DataFrame, source: str, fields: Fields) -> DataFrame:
    """Add a column for each of the ``fields``, and the column ``WELL_FORMED``.

    ``WELL_FORMED`` says whether the bytes in ``source`` are exactly one UTF-8 JSON object in which
    those fields are absent, null or of their type. If not, all the new columns are null. Other
    fields are ignored, and of a name that comes twice the last counts.
    """
    text = try_validate_utf8(col(source).cast("string"))
    values, checks = [], ["_tokens IS NOT NULL"]
    for place, (column, kind) in enumerate(fields.values()):
        token = f"_tokens[{place}]"
        if kind == STRING:
            values.append(
                f"if(startswith({token}, '\"'), substring({token}, 2), NULL) AS {column}"
            )
        else:
            values.append(
                f"if({token} = '', NULL, try_cast({token} AS bigint)) AS {column}"
            )
        checks.append(f"({column} IS NOT NULL OR coalesce({token}, '') = '')")
    checked = [
        f"if({WELL_FORMED}, {column}, NULL) AS {column}"
        for column, _ in fields.values()
    ]
    # Filters cannot move below a generator, so each text is parsed once and not per predicate.
    return (
        df.withColumn("_compact", _extract_compact_tokens(text, fields))
        .withColumn("_parsed", when(isnull("_compact"), _parse_tagged(text, fields)))
        .withColumn(
            "_tokens",
            expr(f"coalesce(_compact, {_parsed_tokens_sql('_parsed', fields)})"),
        )
        .selectExpr("*", *values)
        .withColumn(WELL_FORMED, expr(f"explode(array({' AND '.join(checks)}))"))
        .selectExpr(*[f"`{name}`" for name in df.columns], *checked, WELL_FORMED)
    )


def _extract_compact_tokens(text: Column, fields: Fields) -> Column:
    """The fast path: one regex for objects with fields in order and no escapes or white space.

    Producers write nearly all messages this way. Any other text gives null.
    """
    members = "".join(
        rf'(?:"{re.escape(name)}":(?:{_COMPACT_VALUE_PATTERNS[kind]}|null)(?:,(?=")|(?=\}})))?'
        for name, (_, kind) in fields.items()
    )
    groups = "\t".join(f"${number}" for number in range(1, len(fields) + 1))
    line = regexp_replace(text, rf"(?s)\A(?:\{{{members}\}}\z|.*)", groups)
    return split(nullif(line, lit("\t" * (len(fields) - 1))), "\t")


def _parse_tagged(text: Column, fields: Fields) -> Column:
    """The general path: parse the text with every string, names included, tagged by a quote.

    The object is parsed as the first item of an array whose second item has an untagged name,
    which no text can contain. Reaching that item proves that nothing follows the object. The
    parser's limit on the length of names cannot be lifted, so very long ones are emptied first.
    """
    shortened = regexp_replace(
        text, f"{_LONG_FIELD_NAME_PATTERN}|({_STRING_PATTERN})", "$1$2$3"
    )
    tagged = regexp_replace(shortened, _STRING_PATTERN, r'"\\"$1')
    document = concat(lit('{"items":['), tagged, lit(',{"last":true}]}'))
    members = ", ".join(f'`"{name}`: string' for name in fields)
    schema = f"items array<struct<{members}, last: boolean>>, corrupt string"
    return from_json(document, schema, _STRICT_OPTIONS)


def _parsed_tokens_sql(parsed: str, fields: Fields) -> str:
    body = f"get({parsed}.items, 0)"
    whole = f"{parsed}.corrupt IS NULL AND {body} IS NOT NULL AND get({parsed}.items, 1).last"
    tokens = ", ".join(f'{body}.`"{name}`' for name in fields)
    return f"if({whole}, array({tokens}), NULL)"
