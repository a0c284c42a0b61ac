"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from reelkin.operators.frames import create_literal_df

# Column names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """score predicted strength kept keep_id key page bucket content row_hash whole repeat known_id
    digest component_id n_shingles token_ids n_tokens length piece offset sequence_id rank part vector label""".split()

# Texts that tokenizers tend to get wrong.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b   c \n d\n\ne\r\n\tf  ",
    "It's they'RE we've ''s 'll'd x'",
    "1234567 3.14 ٣٤ ½ x2y",
    "naïve Größe, 日本語のテキスト。 🙂🙂 e\u0301",
    "a\u00a0 b \u00a0c \u2003d\u3000 \u0085e \x1cf\x0b\x0cg",
    "before <|endoftext|> after",
    "\x00\x01 \x7f",
    "=" * 300 + " " * 300 + "z" * 3000,
]

_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se si so".split()


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        word + rng.choice([""] * 10 + [",", ".", ".\n"]) for word in words(rng, n_words)
    ).capitalize()


def generate_toxic_text(rng: random.Random, n_words: int) -> str:
    """Generate prose with a few nonsense words inserted as placeholders for insults."""
    tokens = prose(rng, n_words).split(" ")
    for _ in range(2 + n_words // 60):
        insult = rng.choice(["gruxt", "zwop", "vyxx"]) + rng.choice(["", "er", "ish"])
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def generate_low_quality_text(rng: random.Random, n_words: int) -> str:
    """Generate a navigation menu, all-caps text, or repetitive text."""
    tokens = words(rng, n_words)
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:2] * (n_words // 2)),
        ]
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def create_documents_df(spark, rows):
    """Create a (doc_id, text) DataFrame with extra columns whose names collide with the operators' own."""
    return with_conflicting_columns(
        create_literal_df(spark, list(rows), "doc_id long, text string")
    )


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(sql: str, **tables) -> pa.Table:
    """Run a DuckDB query, registering each DataFrame as a table under its keyword name."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).to_arrow_table()
