"""Column expressions for JSON documents held as text.

Landed files arrive as whole-file strings. They are parsed once into Spark's
``VARIANT`` type, which keeps the difference between a key that is absent
(SQL NULL from ``try_variant_get``) and a key whose value is JSON ``null``
(a variant null). Lenient extractors substitute defaults only for absent
keys; strict extractors fail only on absent keys.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON text accepted as a document must be exactly one JSON value. Spark's
# parser stops after the first value and ignores trailing text, so the text
# is wrapped as the first element of a two-element array whose second
# element we supply: any trailing value or garbage then breaks the array.
# That element is the text's own length, so text that closes the array itself
# doesn't pass for a document.

# Spark's parser refuses single strings of 20 million characters and documents
# of about 128 MB. Smaller text that doesn't parse is invalid; larger text may not be.
REFUSED_BYTES = 20_000_000


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let documents repeat a key; its last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(content: Column) -> Column:
    """Parse text holding exactly one JSON value into a VARIANT.

    Returns SQL NULL for empty, blank, truncated or otherwise invalid text,
    and for text holding more than one JSON value. A document that is the
    JSON literal ``null`` gives a variant null, not SQL NULL. Of repeated keys
    the last counts, given ``spark.sql.variant.allowDuplicateKeys``, which reading a landed
    table sets. Text that may only be too large for the parser fails the job.
    """
    size = F.length(content)
    wrapped = F.try_parse_json(F.concat(F.lit("["), content, F.lit(","), size.cast("string"), F.lit("]")))

    def document(pair: Column) -> Column:
        single = (F.try_variant_get(pair, "$[1]", "int") == size) & F.try_variant_get(pair, "$[2]", "variant").isNull()
        refused = pair.isNull() & (F.octet_length(content) >= REFUSED_BYTES)
        return (
            F.when(single, F.try_variant_get(pair, "$[0]", "variant"))
            .when(refused, F.raise_error(F.lit("a document is too large for the JSON parser")).cast("variant"))
        )

    # the one-element array binds the parsed value, so the text is parsed once
    return F.get(F.transform(F.array(wrapped), document), F.lit(0))


def content_problem(content: Column, doc: Column) -> Column:
    """Why a file's text is unreadable: 'empty', 'blank', 'invalid_json' or NULL."""
    return (
        F.when(F.length(content) == 0, F.lit("empty"))
        .when(content.rlike(r"^\s+$"), F.lit("blank"))
        .when(doc.isNull(), F.lit("invalid_json"))
    )


def node(v: Column, path: str) -> Column:
    """The variant at a JSON path below ``v``; SQL NULL when the key is absent."""
    return F.try_variant_get(v, path, "variant")


def is_null_or_absent(v: Column) -> Column:
    """True for an absent key and for an explicit JSON null."""
    return v.isNull() | F.is_variant_null(v)


def as_type(v: Column, type_name: str) -> Column:
    """Cast a variant leaf to a SQL type; JSON null and absent both give NULL."""
    return F.try_variant_get(v, "$", type_name)


def as_array(v: Column) -> Column:
    """A JSON array as ``array<variant>``; NULL for null, absent or non-arrays."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object_map(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; NULL for null, absent or non-objects."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def field_or_default(v: Column, type_name: str, default) -> Column:
    """Leaf value with a default used only when the key is absent.

    An explicit JSON null stays NULL, matching a dictionary ``get`` with a
    default on the parsed document.
    """
    return F.when(v.isNull(), F.lit(default).cast(type_name)).otherwise(as_type(v, type_name))


def fail_unless_valid(problem: Column, label: Column) -> Column:
    """A predicate that is true for rows without a problem and fails the job otherwise.

    Used as a ``where`` condition so that column pruning can never remove
    the check: a strict extractor must fail on a bad file even when the
    caller only reads some of its columns.
    """
    return F.when(problem.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("rejected document "), label, F.lit(": "), problem)).cast("boolean")
    )


def checked(value: Column, problem: Column, label: Column) -> Column:
    """``value`` when ``problem`` is NULL; otherwise the job fails naming ``label``.

    Used inside the projection that also defines the parsed document, so the
    document is parsed once and the check cannot be pruned away while any
    row derived from the document is needed.
    """
    failure = F.raise_error(F.concat(F.lit("rejected document "), label, F.lit(": "), problem))
    return F.when(problem.isNull(), value).otherwise(failure)
