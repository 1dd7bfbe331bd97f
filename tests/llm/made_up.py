"""Small synthetic test corpora, including edge-case rows that every operator must handle."""

import random

from pyspark.sql.functions import lit

from tests.made_up import make_df

# Names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = (
    "content offset copies start starts ends kept score label node length piece toxic words "
    "item_id host path verdict rule digest component_id"
).split()


def make_random_text(seed, n_words: int) -> str:
    """Generate random words that are unlikely to collide with those of another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfgkmpvzaeiouäé", k=7)) for _ in range(n_words)
    )


def with_substitutions(text: str, positions, prefix: str = "changed") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def with_conflicting_columns(df):
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, lit("x")))


def make_documents_df(spark, texts):
    """Build documents with IDs from 0, adding duplicates, a null ID and conflicting columns."""
    rows = list(enumerate(texts))
    if rows:
        rows += [rows[-1], (0, None), (None, texts[0])]
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").coalesce(2)
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
