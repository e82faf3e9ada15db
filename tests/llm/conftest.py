"""Python workers import the library, so its folder is on their path before the session starts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.llm.helpers import SCHEMA, prose

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH", "")]))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, ties, repeated rows and passages found twice."""
    passage = prose(99, 40)
    rows = [
        (1, prose(1, 80), "en", "a", 5), (2, prose(1, 80), "en", "a", 5), (2, prose(1, 80), "en", "a", 5),
        (3, prose(2, 60) + "\n" + passage, "en", "b", None), (4, passage + " " + prose(3, 70), None, "b", 1),
        (5, None, "en", "a", None), (6, "", "de", None, 0), (7, " \n\t ", "de", "c", 4),
        (8, "Grüße, 漢字 😀 <|endoftext|> it's\r\n\r\n  12", "de", "c", 9), (None, prose(4, 90), "en", "a", 1),
        (9, prose(5, 30_000), "en", "a", 1), (10, prose(1, 79) + " river", "en", "a", 5), (11, "HALLO welt", None, None, None),
        (12, "ha " * 200, "en", "a", 600), (13, "Released under the MIT licence", "en", "a", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
