"""The documentation lists every query, and its examples run."""

import re
from pathlib import Path

from spokewise.plans.catalog import QUERIES
from tests.sql_comparison import STATEMENTS, run_sql

ROOT = Path(__file__).parents[1]


def test_every_query_is_documented_with_its_columns(barren_tables):
    query_docs = (ROOT / "docs" / "queries.md").read_text()
    entries = dict(re.findall(r"### `(\w+)`.*?- Returns: (.*?`)\n", query_docs, re.S))
    assert list(entries) == list(QUERIES)
    for name, statement in STATEMENTS.items():
        assert (
            re.findall(r"\w+", entries[name])
            == run_sql(statement, barren_tables).schema.names
        )


def test_readme_examples_run(spark, delivered_files, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("spokewise.session.build_session", lambda: spark)
    examples = "".join(
        re.findall(r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.S)
    )
    paths = zip(
        ["data/trips", "data/weather.csv", "results"], [*delivered_files, tmp_path]
    )
    for placeholder, path in paths:
        examples = examples.replace(f'"{placeholder}', f'"{path}')
    exec(examples, {})
    assert "B Street -> A Street" in capsys.readouterr().out
