"""Server id normalisation.

Hosts sometimes report variant spellings of their id: upper or title case,
a stray space, a trailing tab. Normalising removes every space, tab, line
feed, vertical tab, form feed and carriage return anywhere in the id and
lower-cases the rest. Other characters, such as a no-break space, stay.
Normalising twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ID_SPACE = r"[ \t\n\x0B\f\r]"


def normalize_server_id(server_id: Column) -> Column:
    return F.lower(F.regexp_replace(server_id, _ID_SPACE, ""))
