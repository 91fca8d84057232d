import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, id string, size int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, blanks, repeated rows, one huge text and clashing extra columns."""
    draw = random.Random(5)
    prose = lambda n: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))
    base = prose(200)
    texts = [None, "", " \n\t ", "one", "Two words", base, base, base + " more", prose(60), "###  !!! ###", prose(40_000)]
    rows = [(i, t, "en", "s1" if i % 3 else None, None, "x", "y", 1) for i, t in enumerate(texts)]
    rows.append(rows[8])
    rows.append((None, prose(30), None, None, None, None, None, None))
    return spark.createDataFrame(rows, DOC_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
