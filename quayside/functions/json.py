"""JSON helpers on top of Spark's variant type.

Most jobs parse payloads with ``from_json`` and a schema naming only the
fields they need. Where a job must accept any JSON type for a field and judge
it afterwards, the payload is parsed once into a variant with
``try_parse_json`` and fields are read from the binary variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def parse(payload: Column | str) -> Column:
    """Variant of a JSON text, or null when the text is null or not valid JSON."""
    return F.try_parse_json(payload)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (never null)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def with_object(df: DataFrame, name: str, text: Column, schema: StructType) -> DataFrame:
    """Add struct ``name``: the fields of ``schema`` from a JSON object, or null where ``text`` is anything else.

    The text is parsed as the only element of an array that another field
    follows, so text after the object counts as an error too. The parse sits
    in a generator, which the optimizer doesn't copy: filters and columns that
    use the struct share one parse.
    """
    wrapped = StructType([StructField("only", ArrayType(schema)), StructField("end", StringType()),
                          StructField("corrupt", StringType())])
    parsed = F.from_json(F.concat(F.lit('{"only":['), text, F.lit('],"end":1}')), wrapped,
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"})
    d = df.select("*", F.explode(F.array(parsed)).alias(name))
    p = F.col(name)
    whole = p["corrupt"].isNull() & p["end"].isNotNull() & (F.size(p["only"]) == 1)
    return d.withColumn(name, F.when(whole, p["only"][0]))
