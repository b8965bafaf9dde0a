"""Find what readable result files hold that loading silently loses.

Files are read with a fixed schema, which passes over a key that it does not know and takes a value
of the wrong type for null. That keeps one odd value from costing a file, but it also hides a
collector that has renamed a key or begun to quote its numbers. The audit counts every key and type
that really occur, and tells in which file each first did.

Records are opened one level at a time within a single scan, and only counts are shuffled.
"""

from collections.abc import Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    format_string,
    inline,
    inline_outer,
    lit,
    min_by,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from scentboard import schemas
from scentboard.functions.strict_json import items_of, kind_of, members_of
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.result_files import records_of

# In a path, this stands for any item of a list. A file is a list, so it is also a record's path.
ITEM = "[]"

_KINDS = {"struct": "object", "array": "list", "string": "string", "long": "integer"}


def audit_formats(folder: DataFolder) -> DataFrame:
    """One row per ``path``, such as ``[].resultat[].sök``, and ``kind`` of value found there.

    ``verdict`` is ``read`` for null and the ``expected`` kind, ``read_as_text`` for another where
    a string is expected, and ``wrong_type`` or ``unknown_key`` for what is lost. The last three
    count once, whatever they contain. ``occurrences`` and ``files`` count the finds, which date
    from ``first_written_at``, in ``first_file``, to ``last_written_at``.

    A repeated key counts each time, and one of over a thousand characters shows as empty.
    Unreadable files are left out, as are the runs that this library wrote by its own schema.
    """
    levels = list(_levels({ITEM: StructType.fromDDL(schemas.FILE_RECORD)}))
    records = records_of(folder.parsed_outlines())
    values = records.select(
        "file_name", "written_at", inline(array(_value(lit(ITEM), col("outline"))))
    )
    for expected in levels[:-1]:
        values = values.select(
            "file_name", "written_at", inline_outer(_opened(expected))
        )

    per_file = values.groupBy("path", "kind", "file_name", "written_at").count()
    found = per_file.groupBy("path", "kind").agg(
        F.sum("count").alias("occurrences"),
        count("*").alias("files"),
        min_by("file_name", struct("written_at", "file_name")).alias("first_file"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
    )
    expected = _expected_kind(
        {path: kind for level in levels for path, kind in level.items()}
    )
    verdict = (
        when(expected.isNull(), "unknown_key")
        .when(col("kind").isin(expected, "null"), "read")
        .when(expected == "string", "read_as_text")
        .otherwise("wrong_type")
    )
    judged = expected.alias("expected"), verdict.alias("verdict")
    return found.select("path", "kind", *judged, *found.columns[2:])


def _levels(types: dict[str, DataType]) -> Iterator[dict[str, str]]:
    """The kind of value expected at each of these paths, then one level down, and so on."""
    yield {path: _KINDS[each.typeName()] for path, each in types.items()}
    below = {}
    for path, each in types.items():
        if isinstance(each, ArrayType):
            below[path + ITEM] = each.elementType
        elif isinstance(each, StructType):
            below |= {f"{path}.{field.name}": field.dataType for field in each}
    if below:
        yield from _levels(below)


def _expected_kind(expected: dict[str, str]) -> Column:
    return try_element_at(create_map(*map(lit, chain(*expected.items()))), col("path"))


def _value(path: Column, outline: Column) -> Column:
    return struct(
        path.alias("path"), kind_of(outline).alias("kind"), outline.alias("outline")
    )


def _opened(expected: dict[str, str]) -> Column:
    """A value without its outline, and what it holds if it is a list or object as ``expected``."""
    path = col("path")
    kind = col("kind")
    outline = col("outline")

    def member(entry: Column) -> Column:
        # Quotes keep a key from passing for several steps of a path.
        key = when(entry["key"].rlike(r"[.\[]"), format_string('"%s"', entry["key"]))
        return _value(concat_ws(".", path, key.otherwise(entry["key"])), entry["value"])

    items = transform(
        items_of(outline), lambda item: _value(concat(path, lit(ITEM)), item)
    )
    members = transform(members_of(outline), member)
    held = when(kind == "list", items).when(kind == "object", members)
    wanted = when(outline.isNotNull() & (kind == _expected_kind(expected)), held)
    closed = struct(path, kind, lit(None).cast("string").alias("outline"))
    return concat(array(closed), coalesce(wanted, array()))
