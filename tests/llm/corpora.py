"""Test corpus builders and helpers. All texts, addresses and credentials are synthetic."""

import os
import re
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df, to_records

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


class Corpus:
    """A directory of corpus tables stored as Parquet files."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    def rows(self, table: str) -> list:
        return to_records(pq.read_table(f"{self.folder}/{table}.parquet"))

    @property
    def texts(self) -> dict[int, str]:
        return {row.doc_id: row.text or "" for row in self.rows("documents")}

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            return connection.sql(query).to_arrow_table()


def write_corpus(folder: Path, **tables) -> Corpus:
    """Write each corpus table to Parquet from tuples, filling omitted trailing values with null."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return Corpus(folder)


def make_documents_df(spark, rows, *extra_columns: str):
    """Build a DataFrame from `(doc_id, text)` rows, adding `extra_columns` with a dummy value."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    return docs_df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words with a low probability of repeats."""
    rng = Random(seed)
    syllables = [c + v for c in "bdklmnprstv" for v in "aeiouéü"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    passage, rng = random_text(1, 60), Random(2)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "Two WORDS",
        "two\nwords ",
        "É é İ ß ǅ K",
        "no break here\u0085or\x1chere\x00 and \U0001f469‍\U0001f467 漢字、かな",
        "it's 'tis they'RE we'll'd x''s 1'm \n'd   a<|endoftext|> b <|endoftext|><|endof",
        "same line\nsame line\r\nsame line\n \n \n\nsame line",
        "#*$%&|<> " * 30,
        "la " * 19,
        "la " * 20,
        "la " * 400,
        "ping pong " * 50,
        passage,
        passage,
        passage.upper(),
        f"{random_text(3, 25)}\n\n{passage.replace(' ', '  ')}\t{random_text(4, 25)}",
        " ".join(passage.split()[5:24]),
        " ".join(passage.split()[5:25]),
        f"{random_text(5, 30)} {random_text(6, 5)} {random_text(5, 30)}",
        "\U0001f511 PassWord\" : 'abcdefgh secret=short token=token=12345678 api_key="
        + "0a" * 20,
        "AKIA"
        + "Z9" * 6
        + " AKIA"
        + "Z" * 11
        + " "
        + "f" * 31
        + " ſecret=abcdefgh toKen=abcdefgh",
        "x" * 30_000 + " " * 3000 + "-" * 3000,
        random_text(7, 320_000) + " " + passage,
    ]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "HTTP://WWW.Example.NET/en/Page?x=/de/#y",
        "http://example.net",
        "http://example.net/EN/",
        "http://notexample.net/en/",
        "http://net/",
        "http://internet/",
        "http://example.net:80/en/",
        "http://user@Éxample.com/de/?u=http://example.org/fr/",
        "x?y=https://a.example.org/fr/\n2",
        "http://example.com#/de/",
        "http://" + "ab" * 500 + ".example.com/de/" + "c/" * 2000,
    ]
    vectors = [
        [rng.choice([-1.5, -0.0004, 0, 0.25, 2]) for _ in range(3)] for _ in range(300)
    ]
    vectors[100], vectors[200] = [0, 0, 0], None
    vectors[1:6] = [
        [],
        [900.5],
        [1, None, 1],
        [float("nan"), 1, 1],
        [float("-inf"), 1, 1],
    ]
    return {
        "documents": [
            (i, text, rng.choice(["en", None])) for i, text in zip(doc_ids, texts)
        ],
        "labels": [(i, rng.choice([0, 1, 1, None])) for i in [*doc_ids[::2], 777]],
        "pages": [
            (i, url, rng.choice([None, "<p>a word"])) for i, url in enumerate(urls)
        ],
        "embeddings": [(i - 100, vector) for i, vector in enumerate(vectors)],
    }
