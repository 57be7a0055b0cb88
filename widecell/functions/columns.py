"""Column expressions that build and place cells.

Everything here returns a ``pyspark.sql.Column`` made of built-in functions,
so it stays inside whole-stage code generation and runs on the executors.
Strings compare by Spark's default collation, which is unsigned UTF-8 byte
order, the order the table stores keys in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from widecell.spec import TEXT, VALUE, Part, SpecError, files_to_buckets


def field(name: str) -> Column:
    """A record field by exact name (backtick-quoted, so dots and spaces are safe)."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_key(key_column: str) -> Column:
    """The row key: the key column as read, with no trimming, padding or salting."""
    return field(key_column).cast("string")


def part_column(part: Part) -> Column:
    """A TEXT part is its token; a VALUE part is the record field it names."""
    if part.tag == TEXT:
        return F.lit(part.token)
    if part.tag == VALUE:
        return field(part.token).cast("string")
    raise SpecError(f"unknown tag {part.tag!r}")


def composite_qualifier(parts: Sequence[Part], separator: str) -> Column:
    """Join the parts in order with ``separator``; a null field prints ``null``.

    Nothing is escaped, so different field combinations can give the same
    qualifier.  ``concat_ws`` would skip nulls, so ``array_join`` with a null
    replacement is used instead.
    """
    if not parts:
        raise SpecError("a qualifier needs at least one part")
    return F.array_join(F.array(*[part_column(p) for p in parts]), separator, "null")


def cell_value(part: Part) -> Column:
    """The cell value: a field copied as text (never parsed) or a constant."""
    return part_column(part)


def utf8(col: Column) -> Column:
    """UTF-8 bytes of a string column."""
    return F.encode(col, "UTF-8")


def from_utf8(col: Column) -> Column:
    return F.decode(col, "UTF-8")


def utf8_length(col: Column) -> Column:
    """Byte length of a string in UTF-8."""
    return F.octet_length(col)


def bucket_of(key: Column, buckets: int) -> Column:
    """File slot of a row key: the first 32 bits of MD5 of its UTF-8 bytes, mod ``buckets``.

    It depends only on the key's content, so a key gets the same slot in every
    family, load and rerun.
    """
    if buckets < 1:
        raise SpecError(f"bucket count must be at least 1, got {buckets}")
    if buckets == 1:
        return F.lit(0).cast("int")
    hi32 = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return F.pmod(hi32, F.lit(buckets)).cast("int")


def bucket_for_files(key: Column, files_per_region: int) -> Column:
    return bucket_of(key, files_to_buckets(files_per_region))


# Up to this many regions the lookup is an inlined comparison tree, which
# code generation compiles; above it, a binary search over one array literal
# keeps the plan small however many regions a table has.
TREE_REGIONS = 64


def region_of(key: Column, start_keys: Sequence[str]) -> Column:
    """Region of a row key: how many start keys after the first are at most the key.

    ``start_keys`` is sorted by UTF-8 bytes; region 0's key is never compared.
    Each row does about log2(regions) string comparisons.
    """
    keys = list(start_keys)
    if not keys:
        raise SpecError("a table needs at least one region")
    lookup = _region_tree(key, keys) if len(keys) <= TREE_REGIONS else _region_search(key, keys)
    return F.when(key.isNull(), F.lit(None)).otherwise(lookup).cast("int")


def _region_tree(key: Column, keys: list[str]) -> Column:
    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key >= F.lit(keys[mid]), tree(mid, hi)).otherwise(tree(lo, mid - 1))

    return tree(0, len(keys) - 1)


def _region_search(key: Column, keys: list[str]) -> Column:
    """Binary search for the last start key at or below ``key``, as a fold of halving steps."""
    bounds = F.lit(keys[1:])
    n = len(keys) - 1

    def step(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = ((lo + hi + 1) / 2).cast("int")
        up = key >= F.element_at(bounds, F.greatest(mid, F.lit(1)))
        return (
            F.when(lo >= hi, acc)
            .when(up, F.struct(mid.alias("lo"), hi.alias("hi")))
            .otherwise(F.struct(lo.alias("lo"), (mid - 1).alias("hi")))
        )

    start = F.struct(F.lit(0).alias("lo"), F.lit(n).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(n.bit_length())), start, step)["lo"]
