import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with copies, near copies, odd and clashing values."""
    prose = " ".join(f"word{i} of text{i * i % 97}" for i in range(150))
    rows = [
        (1, "Some short text here"),
        (2, "Some  short\ntext here"),
        (3, "Some short text here!"),
        (4, None),
        (5, ""),
        (6, " \t\n"),
        (7, prose),
        (8, prose + " end"),
        (9, prose.upper()),
        (10, "Größe und Maß ähnlich 漢字"),
        (10, "Größe und Maß ähnlich 漢字"),
        (None, "Some short text here"),
        (11, "x" * 300_000),
        (12, "123 456 !!"),
    ]
    return spark.createDataFrame(
        [(i, t, "en" if t else None, None if (i or 0) % 5 == 0 else f"s{(i or 0) % 2}", 7, "own") for i, t in rows],
        "doc_id long, text string, lang string, source string, fingerprint int, part string",
    )
