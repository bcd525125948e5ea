"""Reference DuckDB SQL for the expected output of some corpus jobs. Not optimized for scale."""

from importlib.resources import files


def load_sql(name: str) -> str:
    return (files("parcelworth.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
