"""Text normal forms that Spark has no built-in for.

Spark offers ``lower`` and ``trim`` but neither Unicode NFC normalization nor
full case folding, so the normal form runs as an Arrow-batched UDF.
Callers apply it to distinct values (after a ``groupBy``), so the Python work
grows with the number of spellings, not with the number of rows.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_form_text(text: str | None) -> str | None:
    """NFC-normalize, fully case-fold, trim and collapse runs of white space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


def _normal_form_udf():
    # Defined inside a function so the UDF ships by value: executors need
    # only pyarrow and the standard library, not this package.
    def normalize(texts: pa.Array) -> pa.Array:
        import unicodedata as ud

        import pyarrow as pa

        # A batch repeats many texts; each is normalized once.
        coded = texts.dictionary_encode()
        forms = [" ".join(ud.normalize("NFC", t).casefold().split()) for t in coded.dictionary.to_pylist()]
        return pa.array(forms, pa.string()).take(coded.indices)

    return F.arrow_udf(normalize, "string")


def normal_form(col: Column | str) -> Column:
    """Column form of :func:`normal_form_text`."""
    return _normal_form_udf()(F.col(col) if isinstance(col, str) else col)
