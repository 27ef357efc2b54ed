"""A small session for the text jobs, and documents with odd rows."""

import pytest

# Made up for these tests: nulls, blanks, repeats, other scripts and one long run.
ODD_TEXTS = [None, "", " \n\t ", "a", "one two", "a" * 3000, "Ünï çödé 漢字 🙂  x", "the cat sat on the mat\n" * 3,
             "the cat sat on the mat\n" * 3, "x\x1cy\x85z", "  two  blanks ", "'s 'll don't"]


@pytest.fixture
def odd_docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "en" if i % 2 else None, 7) for i, t in enumerate(ODD_TEXTS)]
    # Extra columns whose names the jobs use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size int")
