"""DuckDB reference queries that define the expected output of each job for the tests.

Each ``.sql`` file sits next to the job it describes and is written for clarity rather than speed.
It may use the CTEs defined in ``terms.sql`` and the macros below. Jobs never run these queries.
"""

import re
from pathlib import Path

from widthwise.members import DATE_COLUMNS, MEMBER_COLUMNS, MEMBER_FIELDS

PACKAGE_DIR = Path(__file__).parent

_PARSE_DATE_SQL = (
    r"CASE WHEN regexp_full_match(\1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND \1 >= '0001' "
    r"THEN try_cast(\1 AS DATE) END"
)


def _format_member_columns(template: str, date_template: str | None = None) -> str:
    return ", ".join(
        (
            date_template if date_template and column in DATE_COLUMNS else template
        ).format(column, field)
        for column, field in MEMBER_FIELDS.items()
    )


_SQL_MACROS = {
    "$members": ", ".join(MEMBER_COLUMNS),
    "$member_keys": _format_member_columns("'{1}'"),
    "$pivot_members": _format_member_columns(
        "any_value(value) FILTER (field_name = '{1}') AS {0}"
    ),
    "$typed_members": _format_member_columns("{0}", "as_date({0}) AS {0}"),
    "$exported_members": _format_member_columns(
        "{0}", "as_date({0}) || 'T00:00:00.000Z' AS {0}"
    ),
    "$json_members": _format_member_columns("body ->> '{1}' AS {0}"),
    "$named_members": _format_member_columns("{{'name': '{0}', 'text': {0}::VARCHAR}}"),
    "$fails": """coalesce(CASE rule
        WHEN 'required' THEN value IS NULL OR value = ''
        WHEN 'date' THEN as_date(value) IS NULL
        WHEN 'list' THEN NOT list_contains(list_values, value)
        WHEN 'checkstringlengthbounds' THEN length(value) NOT BETWEEN min_length AND max_length
        WHEN 'regex' THEN NOT regexp_matches(value, pattern) END, false)""",
    "$verdict": """CASE WHEN bool_or(violated AND reaction = 'Reject') THEN 'Reject'
        WHEN bool_or(violated) THEN 'Report' ELSE 'Load' END""",
    "$cut": "trim(substring(line_text, start_position, field_length), ' ')",
}


def load_expected_sql(name: str, sql_dir: Path = PACKAGE_DIR) -> str:
    """Load ``<sql_dir>/<name>.sql``, prepend the shared CTEs and expand the macros."""
    ctes, body = (
        path.read_text()
        for path in (PACKAGE_DIR / "terms.sql", sql_dir / f"{name}.sql")
    )
    query = f"WITH {ctes}\nSELECT * FROM (\n{body})"
    query = re.sub(r"\$[a-z_]+", lambda match: _SQL_MACROS[match[0]], query)
    return re.sub(r"\bas_date\(([\w.]+)\)", _PARSE_DATE_SQL, query)
