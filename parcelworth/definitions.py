"""Reference DuckDB SQL that defines the expected output of each job. Not optimized for scale.

The queries are stored in `sql` directories next to the jobs and read each extract from a view of
the same name. SQL cannot unzip a workbook, so the city sales queries read a `workbook_rows` view
with columns `file_path`, `row_no` and `cells`. `{{name}}` inlines another query as a subquery.
"""

import re
from importlib.resources import files

_PACKAGES = ("parcelworth.plans", "parcelworth.streaming")


def render_sql(name: str) -> str:
    """Load the named SQL query and recursively expand its `{{name}}` placeholders."""
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
            )
    raise LookupError(f"There is no SQL statement named {name}.")
