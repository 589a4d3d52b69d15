"""Money text to numbers by the feed's separator rules.

Only digits, ``.`` and ``,`` are kept (so signs and currency marks are lost),
then the first rule that fits is applied:

1. several dots             -> remove the dots     (``€3.400.000`` -> 3400000)
2. several commas           -> remove the commas   (``$3,400,000.50`` -> 3400000.5)
3. one comma and one dot    -> remove the comma    (``3,400.50`` -> 3400.5)
4. ends in ``,00`` or ``,0`` -> cut from that comma (``3400,00`` -> 3400)
5. otherwise                -> cut from the first separator (``3,400`` -> 3)

Empty text gives 0; text that is still not a number (``1.200.000,50``)
gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_amount(raw: Column) -> Column:
    kept = F.regexp_replace(F.coalesce(raw, F.lit("")), "[^0-9.,]", "")
    dots = F.length(kept) - F.length(F.replace(kept, F.lit("."), F.lit("")))
    commas = F.length(kept) - F.length(F.replace(kept, F.lit(","), F.lit("")))
    rewritten = (
        F.when(dots > 1, F.replace(kept, F.lit("."), F.lit("")))
        .when(commas > 1, F.replace(kept, F.lit(","), F.lit("")))
        .when((commas == 1) & (dots == 1), F.replace(kept, F.lit(","), F.lit("")))
        .when(kept.endswith(",00") | kept.endswith(",0"), F.regexp_replace(kept, ",0{1,2}$", ""))
        .otherwise(F.regexp_extract(kept, "^([^.,]*)", 1))
    )
    return F.when(rewritten == "", F.lit(0.0)).otherwise(
        F.when(rewritten.rlike("^[0-9]*\\.?[0-9]+$|^[0-9]+\\.$"), rewritten.try_cast("double")))
