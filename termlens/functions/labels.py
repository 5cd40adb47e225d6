"""Column expressions that map codes to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

Label = Column | str | int


def decode(
    code: Column, codebook: Mapping[int, Label], default: Label | None = None
) -> Column:
    """Map ``code`` to its label, using ``default`` for unknown and null codes."""
    (first_code, first_label), *remaining = codebook.items()
    decoded = when(code == first_code, first_label)
    for known_code, label in remaining:
        decoded = decoded.when(code == known_code, label)
    return decoded.otherwise(default)


def decode_with_fallback(
    code: Column, codebook: Mapping[int, str], suffix: str = ""
) -> Column:
    """Map ``code`` to its label, falling back to the code itself followed by ``suffix``."""
    return decode(code, codebook, concat(code.cast("string"), lit(suffix)))


class RankedLabels:
    """A codebook that encodes labels as their alphabetical rank.

    The maximum rank decodes to the maximum label. Spark computes an integer ``max`` with a hash aggregate,
    whereas a string ``max`` would fall back to a sort aggregate.
    """

    def __init__(self, codebook: Mapping[int, str], default: str):
        self._labels = sorted({*codebook.values(), default})
        self._ranks = {
            code: self._labels.index(label) for code, label in codebook.items()
        }
        self._default_rank = self._labels.index(default)

    def rank(self, code: Column) -> Column:
        """Return the rank of the label for ``code``."""
        return decode(code, self._ranks, self._default_rank)

    def label(self, rank: Column) -> Column:
        """Return the label for ``rank``."""
        return decode(rank, dict(enumerate(self._labels)))
