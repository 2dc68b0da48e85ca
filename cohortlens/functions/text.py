"""Text rules: Unicode forms, status suggestions, e-mail and handle checks.

Spark has no built-in Unicode normalisation, so the two normalising helpers
are Arrow-batched pandas UDFs around :mod:`unicodedata`; callers apply them
to distinct values or to the roster, never to raw event rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from cohortlens.functions.expressions import LIVE, RECORDING, col

# The pandas functions below run in Python workers; shipping this module by
# value means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode composed form (NFC) of each value; nulls stay null."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


@pandas_udf(StringType())
def without_marks(values: pd.Series) -> pd.Series:
    """Decompose (NFD) and drop combining marks: ``GRABACIÓN`` -> ``GRABACION``."""
    def strip(v):
        if v is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFD", v)
                       if not unicodedata.combining(ch))
    return values.map(strip)


def trim_space(c) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def suggested_status(raw) -> Column:
    """The valid status a raw session status most likely means, else null.

    Accents and case are dropped, underscores read as spaces and runs of
    spaces collapsed; ``EN VIVO`` and ``GRABACION`` are recognised.
    """
    folded = F.upper(F.regexp_replace(
        trim_space(F.regexp_replace(without_marks(col(raw)), "_", " ")), " +", " "))
    return (F.when(folded == "EN VIVO", F.lit(LIVE))
            .when(folded == "GRABACION", F.lit(RECORDING)))


def has_one_at(c) -> Column:
    """True when the text has exactly one ``@`` with text on both sides."""
    return col(c).rlike(r"^[^@]+@[^@]+$")


def canonical_email(email) -> Column:
    """E-mail trimmed, in composed Unicode form, lower-cased; empty becomes null."""
    folded = F.lower(nfc(trim_space(email)))
    return F.when(folded != "", folded)
