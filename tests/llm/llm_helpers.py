"""Plain-Python counterparts that tests of the corpus jobs share."""

from __future__ import annotations

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents(spark, rows):
    """A documents table from (doc_id, text) pairs; the other columns are null."""
    return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
