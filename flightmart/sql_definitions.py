"""Reference definitions of the queries, written in plain DuckDB SQL over the source tables.

No job runs this SQL. It is an independent implementation of each rule, which the tests compare the Spark code
against. Each file lives in the ``sql`` folder next to that code. It can reference another file as ``${name}``
and the masking salt as ``${salt}``.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def load_sql_definition(name: str, salt: str = "") -> str:
    """Return the reference SQL for ``name`` with all placeholders expanded."""

    def expand_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] == "salt":
            return "'" + salt.replace("'", "''") + "'"
        return f"(\n{load_sql_definition(placeholder[1], salt)})"

    return re.sub(
        r"\$\{(\w+)\}", expand_placeholder, SQL_FILES[name].read_text(encoding="utf-8")
    )
