"""Small test corpora that cover edge cases. All text is synthetic."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "1234 !?",
    "\x00",
    "Ünïcödé spaces　and 𝔞stral 🙂 letters 漢字",
    "a" * 700,
    "ab " * 300,
    "x" * 40 + " " + "x" * 41,
]

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "score kept n_words n_removed removed_spans hits item_ids component_id token_ids decoded anchor start "
    "bucket digest others label id chosen host verdict record rank a.b"
).split()


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("given") for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with extra columns to test name collisions."""
    return with_clashing_columns(make_df(spark, "doc_id long, text string", rows))


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def random_words(rng: random.Random, count: int, letters: str = "abcdeéf") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def repetitive_corpus(seed: int, size: int = 60) -> dict[int, str | None]:
    """Generate a corpus with exact duplicates, partially shared passages, periodic texts and one very long text."""
    rng = random.Random(seed)
    passages = [random_words(rng, length) for length in (12, 34, 35, 36, 90)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[-3:],
        " ".join(random_words(rng, 90_000) + passages[-1]),
    ]
    for _ in range(size):
        passage = rng.choice(passages)[rng.choice((0, 0, 3)) :]
        words = (
            random_words(rng, rng.randint(0, 50))
            + passage
            + random_words(rng, rng.randint(0, 50))
        )
        texts += [rng.choice((" ", " ", "\n", "  ")).join(words)] * rng.choice(
            (1, 1, 1, 2, 7)
        )
    texts += [
        " ".join(random_words(rng, period) * (45 // period + 2))
        for period in (1, 2, 3, 5, 11, 26, 40)
    ]
    return dict(zip(rng.sample(range(-50, 10**6), len(texts)), texts, strict=True))
