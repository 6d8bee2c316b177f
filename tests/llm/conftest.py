import pytest


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    """Small corpus tables with a helper that reads one of them."""
    return lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")


#: Made-up texts that cover odd cases: null, empty, white space, repeats, non-ASCII, one long text.
ODD_TEXTS = [
    None, "", " \t\n", "one", "one", "One  two\tTHREE", "Été über 你好 \U0001f600 end", "a b c d e f g h i j k l",
    "a b c d e f g h i j k l", "x " * 5000, "word\x00with\x0bodd\x1fbytes   nbsp", "tail",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with repeated and null keys and a column named like a working column."""
    rows = [(None if i == 3 else i // 2, t, "x", "src", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, print int")
