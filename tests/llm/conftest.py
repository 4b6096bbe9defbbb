import random

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Small made-up documents with copies, near copies, shared passages and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(60, 200))) for _ in range(12)]
    passage = " ".join(draw.choices(words, k=110))
    near = texts[0].split()
    near[50] = "changed"
    texts += [texts[1], texts[1], " ".join(near), f"{texts[2]} {passage} {texts[3]}", f"É{passage}\n{texts[4]}",
              "ab " * 400, "", "   ", "short", "Short", "!?", "é" * 300, None, None]
    rows = [(i * 3, t, "en" if i % 2 else None, "kept") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
