import pytest

SCHEMA = "doc_id long, text string, lang string, size int, shard string, node long, ids string"


def prose(seed: int, words: int) -> str:
    """Made-up text; different seeds share no run of five words."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i * 17) % 9973}" for i in range(words))


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up rows with nulls, empty, long and repeated texts."""
    copy = prose(1, 120)
    return [
        (1, copy), (2, copy), (3, copy.replace("w1 ", "W1, ", 1) + " tail"), (4, prose(4, 200)), (5, None), (6, ""),
        (7, "too short"), (8, "same " * 400), (9, prose(9, 60) + "\n" + copy[:400] + "\n" + prose(10, 60)),
        (10, "Ünïcödé 中文 text <|endoftext|> 👍 it's\n\n  done"), (11, "x" * 30_000), (12, prose(12, 9000)), (4, prose(4, 200)),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 1, "s", 2, "x") for i, t in odd_texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
