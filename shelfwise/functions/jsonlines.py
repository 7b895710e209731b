"""Reading fields out of raw JSON Lines text, by key or by position.

Two parses of each line do the work, both Spark's JSON reader:

* an all-text parse (every field STRING, plus a corrupt-record column) tells whether the
  line is a JSON object at all and gives each field as text: strings unquoted with escapes
  decoded, numbers as written ('2004.0' stays '2004.0');
* a typed parse (item_id and user_id BIGINT, rating INT) succeeds for a field only when
  it is a JSON integer, which separates 4 from 4.0, "4" and 1e2.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, StructField, StructType

from shelfwise.functions.text import PY_SPACE, strip_space

_CORRUPT = "_corrupt_record"

TEXT_FIELDS = ["item_id", "user_id", "rating", "title", "authors", "year", "lang", "description"]
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}


def is_blank(line: Column) -> Column:
    """Empty or white-space-only line."""
    return strip_space(line) == ""


def _struct(types: dict[str, DataType]) -> StructType:
    return StructType([StructField(name, kind) for name, kind in types.items()])


def text_fields(line: Column, names: list[str] = TEXT_FIELDS) -> Column:
    return F.from_json(line, _struct(dict.fromkeys([*names, _CORRUPT], StringType())), _JSON_OPTIONS)


def typed_fields(line: Column, item_id: str = "item_id", user_id: str = "user_id", rating: str = "rating") -> Column:
    return F.from_json(line, _struct({item_id: LongType(), user_id: LongType(), rating: IntegerType()}), _JSON_OPTIONS)


def is_json_object(line: Column, text: Column) -> Column:
    """The line is one JSON object, with nothing but white space after its closing brace.

    The parser stops after the first object, so the line is also read as an array's only element.
    """
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return (text.isNotNull() & text[_CORRUPT].isNull() & F.coalesce(alone, F.lit(False))
            & (line.endswith("}") | F.regexp_replace(line, rf"{PY_SPACE}+$", "").endswith("}")))


def _parsed_once(line: Column, text: Column, typed: Column, fields: Callable[[Column, Column, Column], Column]) -> Column:
    """`fields` of a line's two parses and of whether it is a JSON object.

    However often `fields` uses them, they are computed once for each line.
    """
    parses = F.array(F.struct(text.alias("text"), typed.alias("typed")))
    checked = F.transform(parses, lambda p: F.struct(
        p["text"].alias("text"), p["typed"].alias("typed"), is_json_object(line, p["text"]).alias("is_object")))
    return F.get(F.transform(checked, lambda p: fields(p["text"], p["typed"], p["is_object"])), 0)


def item_id_is_quoted(line: Column) -> Column:
    return line.rlike(r'"item_id"\s*:\s*"')


def rating_line(line: Column, item_id: str = "item_id", user_id: str = "user_id", rating: str = "rating") -> Column:
    """Struct of the fields of a landed rating line and, when it is invalid, why.

    Valid: one JSON object whose item_id is a JSON integer or a string of digits, whose
    rating is a JSON integer (no fraction, exponent or quotes) and whose user_id, when
    present and not null, is a JSON integer. Key order, spacing and extra keys are free.
    The three names are the keys to read, if the lines call them otherwise.
    """
    def fields(text: Column, typed: Column, obj: Column) -> Column:
        item_ok = typed[item_id].isNotNull() | F.coalesce(text[item_id].rlike(r"^[0-9]+\z"), F.lit(False))
        rating_ok = typed[rating].isNotNull()
        user_ok = text[user_id].isNull() | typed[user_id].isNotNull()
        reason = (F.when(~obj, F.when(is_blank(line), F.lit("empty")).otherwise(F.lit("not_json_object")))
                  .when(~item_ok, F.lit("item_id_invalid"))
                  .when(~rating_ok, F.lit("rating_invalid"))
                  .when(~user_ok, F.lit("user_id_invalid")))
        return F.struct(
            F.when(obj, text[item_id]).alias("item_id"),
            F.when(obj, typed[user_id]).alias("user_id"),
            F.when(obj, typed[rating]).alias("rating"),
            reason.alias("reason"),
        )

    return _parsed_once(line, text_fields(line, [item_id, user_id, rating]), typed_fields(line, item_id, user_id, rating), fields)


def meta_line(line: Column) -> Column:
    """Struct of the fields of a landed metadata line, read by key.

    `valid` is true for one JSON object whose item_id is a JSON integer or a string.
    Fields are null when the line is not a JSON object.
    """
    def fields(text: Column, typed: Column, obj: Column) -> Column:
        item_ok = typed["item_id"].isNotNull() | (text["item_id"].isNotNull() & item_id_is_quoted(line))
        columns = [F.when(obj, text[f]).alias(f) for f in ["item_id", "title", "authors", "year", "lang", "description"]]
        return F.struct(*columns, (obj & item_ok).alias("valid"), F.when(is_blank(line), True)
                        .otherwise(False).alias("blank"))

    return _parsed_once(line, text_fields(line), typed_fields(line), fields)


_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def positional_rating_line(line: Column) -> Column:
    """Fields of a rating line read by position, ignoring key names.

    The line is split at every ':'; item_id is the second piece up to its first ',',
    stripped, quotes kept; the rating is the fourth piece with every '}' removed, stripped,
    and must be a signed run of ASCII digits. `accepted` is false otherwise.
    """
    pieces = F.split(line, ":", -1)
    enough = F.size(pieces) >= 4
    item = strip_space(F.substring_index(F.get(pieces, 1), ",", 1))
    rating_text = strip_space(F.replace(F.get(pieces, 3), F.lit("}"), F.lit("")))
    rating = F.when(rating_text.rlike(_SIGNED_DIGITS), rating_text.try_cast("bigint"))
    accepted = enough & rating.isNotNull()
    return F.struct(F.when(accepted, item).alias("item_id"),
                    F.when(accepted, rating).alias("rating"),
                    F.coalesce(accepted, F.lit(False)).alias("accepted"))
