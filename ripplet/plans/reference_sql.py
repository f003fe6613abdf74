"""Reference SQL, in the DuckDB dialect, stating what the table-level jobs
return over the same tables registered as views under their names.

Each ``<name>.sql`` file beside this module holds one statement; ``{other}``
inside it stands for the statement of ``other.sql``, so shared steps such as
message decoding are written once.  The test suite runs these statements in
DuckDB and compares their rows with the Spark jobs' output.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


@cache
def load(name: str) -> str:
    """The statement of ``<name>.sql`` with every ``{include}`` expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load(m.group(1)), text)


def over_decoded_invoices(name: str) -> str:
    """A statement over ``invoices`` run on the decoded invoice messages instead."""
    return f"WITH invoices AS ({load('decoded_invoice_messages')})\n{load(name)}"


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
