"""Test that the documentation lists every query in the catalog."""

import re
from pathlib import Path

from candleflow.plans.catalog import named_queries


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == sorted(
        named_queries()
    )
