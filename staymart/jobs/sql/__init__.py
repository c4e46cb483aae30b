"""Independent reference implementations of the jobs, in plain DuckDB SQL over the input tables.

Each file is named after its job, and the tests compare their results. The statements favour
clarity over speed. A `$name` placeholder expands to another job's statement or to a shared
fragment in `parts`.
"""

from importlib.resources import files
from string import Template

_FOLDER = files(__name__)


def list_job_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    names = (entry.name for entry in _FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_statement(name: str) -> str:
    """Load the SQL for a job or shared fragment, with all placeholders expanded."""
    sql_dir = _FOLDER if name in list_job_names() else _FOLDER / "parts"
    return render_sql((sql_dir / f"{name}.sql").read_text(encoding="utf-8"))


def render_sql(sql: str) -> str:
    """Recursively expand each `$name` placeholder into a parenthesised subquery."""
    template = Template(sql.strip())
    return template.substitute(
        {n: f"({load_statement(n)})" for n in template.get_identifiers()}
    )
