"""End-to-end jobs.  Each job module has ``(spark, folder)`` functions; the
``.sql`` files beside them state the same answers in DuckDB SQL."""

from __future__ import annotations

from importlib import resources


def answer_sql(name: str) -> str:
    """The DuckDB statement of the answer of job ``name`` over tables named like the inputs."""
    return (resources.files(__package__) / f"{name}.sql").read_text()
