"""Tests that the example in the package README runs."""

import re
from pathlib import Path

from spokewise import llm
from tests.llm.made_up import make_documents_df, make_random_text
from tests.llm.test_packing import tokenizer_path
from tests.made_up import make_df


def test_readme_example_packs_deduplicated_non_toxic_documents(spark):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.S,
    )
    # The insult is synthetic test data.
    namespace = {
        "documents": make_documents_df(
            spark,
            [
                make_random_text(1, 60),
                make_random_text(1, 60),
                "You idiot",
                make_random_text(2, 60),
            ],
        ),
        "labels": make_df(spark, [(0, 0), (2, 1)], "doc_id long, toxic int"),
        "tokenizer_path": tokenizer_path(),
    }
    exec(example, namespace)
    assert [row.doc_ids for row in namespace["sequences"].collect()] == [[0, 3]]
