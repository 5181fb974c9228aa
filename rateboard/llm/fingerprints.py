"""Document fingerprints: scaled sketches of word shingles, in built-in functions alone.

A *sketch* is the sorted array of all shingle hashes that lie in the lowest 1/`scale` of the hash
range (FracMinHash; Irber et al., 2022). Unlike a sketch of fixed size it grows with its text, so
a paragraph and a book that quotes it keep the very same hashes of that paragraph.

A text so short that no hash is low enough keeps its lowest one. It can then still be told from
other short texts, though not be found inside a long one.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    coalesce,
    concat,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from rateboard.llm.columns import (
    WHITESPACE,
    bind_once,
    text_or_empty,
    with_struct_fields,
)

SHINGLE_WORDS = 5
SKETCH_SCALE = 8


def compute_sketch(
    text: Column, scale: int = SKETCH_SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Sketch the shingles of a text's lower-cased words. Fewer words than a shingle are one."""

    def hashes(words: Column) -> Column:
        def shingle_hash(_: Column, start: Column) -> Column:
            # Picked one by one, because every `slice` would copy the whole array of words.
            shingle = (get(words, start + offset) for offset in range(shingle_words))
            return shiftrightunsigned(xxhash64(*shingle), 1)

        shingles = greatest(size(words) - shingle_words + 1, lit(1))
        return transform(F.slice(words, 1, shingles), shingle_hash)

    words = array_remove(split(lower(text), f"[{WHITESPACE}]+"), "")
    return _downsample_hashes(bind_once(words, hashes), scale)


def merge(left: Column, right: Column, scale: int = SKETCH_SCALE) -> Column:
    """Return exactly the sketch that the shingles of both sketches' texts have together."""
    return _downsample_hashes(concat(left, right), scale)


def _downsample_hashes(hashes: Column, scale: int) -> Column:
    def low_enough(values: Column) -> Column:
        highest = greatest(lit((2**63 - 1) // scale), array_min(values))
        return bind_once(
            highest, lambda limit: F.filter(values, lambda value: value <= limit)
        )

    return sort_array(array_distinct(bind_once(hashes, low_enough)))


def estimate_containment(part: Column, whole: Column) -> Column:
    """Estimate from two sketches which share of the shingles of `part` also occurs in `whole`.

    A text without words counts as contained only in another text without words.
    """
    shared = try_divide(size(array_intersect(part, whole)), size(part))
    return coalesce(shared, (size(whole) == 0).cast("double"))


def fingerprint(hashes: Column) -> Column:
    """Write a sketch as text, with 16 hexadecimal digits for each hash."""
    return lower(
        array_join(transform(hashes, lambda one: lpad(F.hex(one), 16, "0")), "")
    )


def parse_fingerprint(text: Column) -> Column:
    """Turn a stored fingerprint back into its sketch."""
    digits = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(digits, lambda one: conv(one, 16, 10).cast("long"))


def with_fingerprints(
    docs: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    scale: int = SKETCH_SCALE,
) -> DataFrame:
    """Add the `fingerprint` of each `text`, and compare it with other texts of the same row.

    `compare_with` maps a label to a column of text. Each adds `<label>_fingerprint`, and
    `near_<label>`: the containment of `text` in that other text, from 0 to 1. Nothing is shuffled.

    Texts with the same words have the same fingerprint. That of a null or empty text is empty, and
    a long text is sketched in whole. Rows are handled one by one, so repeated rows and null ids
    stay, and no rows give no rows. Other columns are carried along, or replaced if their name is
    that of a new one.
    """
    others = dict(compare_with or {})
    names = ["fingerprint"]
    for label in others:
        names += [f"{label}_fingerprint", f"near_{label}"]

    def describe(sketches: Column) -> Column:
        values = [fingerprint(sketches[0])]
        for number in range(1, len(others) + 1):
            values += [
                fingerprint(sketches[number]),
                estimate_containment(sketches[0], sketches[number]),
            ]
        return struct(*(value.alias(name) for value, name in zip(values, names)))

    sketches = array(
        *(
            compute_sketch(text_or_empty(name), scale)
            for name in ("text", *others.values())
        )
    )
    return with_struct_fields(docs, bind_once(sketches, describe), names)
