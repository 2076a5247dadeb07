"""DuckDB statements that restate deterministic jobs, for testing them.

Each `{name}.sql` file lies beside the module that computes `name` and reads
the input tables as views named `keystrokes`, `essay_scores`, `essay_texts`,
`fold_predictions` and `model_presets`.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def available() -> dict[str, Path]:
    """Job name -> path of its DuckDB statement."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def statement(name: str) -> str:
    path = available().get(name)
    if path is None:
        raise KeyError(f"no DuckDB statement for {name}")
    return path.read_text()


def register_tables(con, tables_dir: str, names: list[str] | None = None) -> None:
    """Create DuckDB views over the Parquet tables of a tables directory."""
    names = names or ["keystrokes", "essay_scores", "essay_texts", "fold_predictions", "model_presets"]
    for name in names:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
