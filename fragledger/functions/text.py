"""Trigram similarity for fuzzy name search.

A text's trigram set: lower-case it, split it into words (maximal runs of Unicode letters
and digits), pad each word with two spaces before and one after, and take every
3-character substring. Similarity is |A ∩ B| / |A ∪ B|, or 0 when either set is empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts and nesting of any length are accepted; a VARIANT value itself holds up to 128 MB.
_JSON_LIMITS = {"maxStringLen": str(2**31 - 1), "maxNestingDepth": "1000000"}
_VARIANT_BYTES = 100_000_000


def json_object(body, fields: tuple[str, ...] = ()):
    """VARIANT of a JSON object text, NULL for any other text.

    Documents too large for one value are reduced to the named top-level ``fields`` first.
    """
    looks_like_object = body.rlike(r"^[ \t\n\r]*\{") & body.rlike(r"\}[ \t\n\r]*\z")
    whole = F.from_json(body, "variant", _JSON_LIMITS)
    if fields:
        schema = ", ".join(f"{name} variant" for name in fields) + ", _corrupt string"
        picked = F.from_json(body, schema, {**_JSON_LIMITS, "columnNameOfCorruptRecord": "_corrupt"})
        whole = F.when(F.octet_length(body) < _VARIANT_BYTES, whole).otherwise(
            F.when(picked["_corrupt"].isNull(), F.from_json(F.to_json(picked), "variant", _JSON_LIMITS)))
    return F.when(looks_like_object, whole)


def json_fields(body: Column, schema: str) -> Column:
    """The named fields of a JSON object text of any size, as a struct; fields are NULL if another
    type is found or the text is no object."""
    return F.from_json(body, schema, _JSON_LIMITS)


WORD = r"[\p{L}\p{N}]+"


def trigram_set(text: Column) -> Column:
    """Distinct trigrams of ``text`` as an array of strings (NULL for NULL text)."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(padded, lambda p: F.transform(
        F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)))
    return F.array_distinct(F.flatten(grams))


def trigram_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two trigram arrays built by :func:`trigram_set`."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0)).otherwise(
        inter.cast("double") / union.cast("double"))
