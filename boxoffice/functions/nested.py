"""Column expressions over parsed JSON records.

Records arrive as ``VARIANT`` values, which keep every shape the API sends:
a field may be a list in one record and a single object in the next. All
accessors are ``try_`` forms, so a missing key, a JSON null, a wrong shape or an
unparseable value gives SQL NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_END = "end of body"


def _whole(body: Column) -> Column:
    """A list variant with the parsed body first, NULL when the body is not one valid JSON document.

    The parser stops after the first document, so the body is read as the first of
    two elements of a list: only where nothing follows it is the other one second.
    The filter looks at the list without parsing it again.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))
    return F.try_element_at(F.filter(F.array(pair), lambda p: get(p, "$[1]") == _END), F.lit(1))


def parse_body(body: Column) -> Column:
    """The parsed body as a variant, NULL when it is not one valid JSON document."""
    return get(_whole(body), "$[0]", "variant")


def body_records(body: Column, resource: str) -> Column:
    """``records`` of a body's text, without a copy of the whole parsed body."""
    return get(_whole(body), f"$[0]._embedded.{resource}", "array<variant>")


def get(v: Column, path: str, type_: str = "string") -> Column:
    """Value at a JSON path, cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(v, path, type_)


def records(v: Column, resource: str) -> Column:
    """The record list under ``_embedded.<resource>``, NULL when absent or not a list."""
    return get(v, f"$._embedded.{resource}", "array<variant>")


def unwrapped(items: Column) -> Column:
    """The elements of an array of variants, where an element that is itself a list stands for its members."""
    return F.flatten(F.transform(items, lambda i: F.coalesce(get(i, "$", "array<variant>"), F.array(i))))


def first_or_self(v: Column, field: str, leaf: str, type_: str = "string") -> Column:
    """``field[0].leaf`` when ``field`` is a list, ``field.leaf`` when it is an object.

    An empty list, an absent field or a missing leaf gives NULL.
    """
    return F.coalesce(get(v, f"$.{field}[0].{leaf}", type_), get(v, f"$.{field}.{leaf}", type_))


def is_object(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object; only its top-level keys are read."""
    return get(v, path, "map<string,variant>").isNotNull()


def is_list(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON list."""
    return get(v, path, "array<variant>").isNotNull()


def has_key(v: Column, path: str) -> Column:
    """True when ``path`` names a present value, JSON null included."""
    return get(v, path, "variant").isNotNull()


def has_value(v: Column, path: str) -> Column:
    """True when ``path`` names a present value that is not JSON null."""
    found = get(v, path, "variant")
    return found.isNotNull() & ~F.is_variant_null(found)


def first_element(v: Column, field: str) -> Column:
    """The first element of a list field, or the field itself when it is an object."""
    return F.coalesce(get(v, f"$.{field}[0]", "variant"),
                      F.when(is_object(v, f"$.{field}"), get(v, f"$.{field}", "variant")))


def as_list(v: Column, field: str) -> Column:
    """A list field as an array of variants; a single object becomes a one-element list.

    Absent fields, JSON nulls and scalars give NULL; an empty list stays empty.
    """
    return F.coalesce(get(v, f"$.{field}", "array<variant>"),
                      F.when(is_object(v, f"$.{field}"), F.array(get(v, f"$.{field}", "variant"))))


def instant(text: Column) -> Column:
    """ISO-8601 date and time to a timestamp; NULL when unparseable, and for a date or a time alone."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"), F.try_to_timestamp(text))


def local_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL unless it is a valid date in exactly that form."""
    return F.try_to_date(text, "yyyy-MM-dd")


def field_ids(items: Column, field: str = "id") -> Column:
    """The ``field`` of every element of an array of variants, in order, repeats kept."""
    return F.transform(items, lambda a: F.try_variant_get(a, f"$.{field}", "string"))


def map_value(m: Column, key: str, default: Column | None = None) -> Column:
    """Value of ``key`` in a map column, or ``default`` when the key is absent."""
    found = F.try_element_at(m, F.lit(key))
    return found if default is None else F.coalesce(found, default)
