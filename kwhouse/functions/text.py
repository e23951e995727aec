"""Text standardization.

Labels arrive in mixed case with stray spaces.  ``standardize`` trims space
characters (U+0020 only, so a leading tab survives) and title-cases the result:
in every maximal run of letters and decimal digits the first character is
upper-cased and the rest lower-cased; any other character is kept and starts a
new run.  So ``' long-distance TRAVELER '`` becomes ``'Long-Distance Traveler'``
and ``"o'malley springs"`` becomes ``"O'Malley Springs"``.  Spark's ``initcap``
only starts words after white space, which is why it is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Private-use character that marks where a run of letters and digits ends.
_MARK = "\ue000"
# Latin digraphs whose title case differs from their upper case: title form,
# then upper form.
_DIGRAPH_TITLE = "\u01c5\u01c8\u01cb\u01f2"
_DIGRAPH_UPPER = "\u01c4\u01c7\u01ca\u01f1"
# Symbols that have a case but are no letters: Roman numerals, circled letters
# and the combining iota.  Private-use characters stand in for them meanwhile.
_CASED_SYMBOLS = "".join(map(chr, [*range(0x2160, 0x2180), *range(0x24B6, 0x24EA), 0x345]))
_STAND_INS = "".join(chr(0xE100 + i) for i in range(len(_CASED_SYMBOLS)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of each letter/digit run, lower-case the rest.

    ``initcap`` starts words only after a space, so a marker and a space are
    put after every character that is not a letter or digit, ``initcap`` runs,
    and the markers are taken out again.  All steps are plain codegen
    expressions.  NULL stays NULL, the empty string stays empty, idempotent.
    """
    shielded = F.translate(_col(c), _CASED_SYMBOLS, _STAND_INS)
    marked = F.regexp_replace(shielded, r"([^\p{L}\p{Nd}])", "$1" + _MARK + " ")
    cased = F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
    return F.translate(cased, _DIGRAPH_TITLE + _STAND_INS, _DIGRAPH_UPPER + _CASED_SYMBOLS)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 characters only."""
    return F.trim(_col(c), F.lit(" "))


def standardize(c: Column | str) -> Column:
    """Trim spaces, then title-case."""
    return title_case(trim_spaces(c))
