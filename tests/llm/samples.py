"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "at block digest draw leading length node number place row score size start a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "It's   we'll'd 'S  x\n\n\ny \r\n z ",
    "a<|endoftext|>b <|endoftext|><|endoftext|>  <|endoftext",
    "|>naïve café\u00a0 \u2003x\u0085y\x1c z 霧の朝 🚕🚕 e\u0301",
    "12,345.67 x1y2 __init__ \x00",
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words from a vocabulary large enough that different seeds share no phrase."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]


def replace_words(words: list[str], *positions: int, mark: str = "x") -> list[str]:
    return [
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(words)
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (ID, text or word list) pairs, plus columns that operators must ignore."""
    documents = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return add_conflicting_columns(
        make_df(spark, "doc_id long, text string", documents).repartition(2)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
