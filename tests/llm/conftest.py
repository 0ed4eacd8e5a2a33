"""Small tables with odd rows: NULLs, empty and long texts, repeated rows, and columns named like the operators' own."""

import pytest

SCHEMA = "doc_id long, text string, lang string, digest string, fingerprint int, size string, _extra_id long"


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table of ``(doc_id, text)`` rows."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "x", 1, "y", 2) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    long = " ".join(f"word{i % 977} of{i}" for i in range(20_000))
    return [(1, "one two three four five six"), (2, None), (3, ""), (4, long), (5, long), (5, long), (None, "no id here"), (7, " \n\t ")]
