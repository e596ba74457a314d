"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = ["ka", "lo", "mi", "ré", "tu", "san", "vel", "ño", "Or", "ish"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def build_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows covering nulls, blanks, unusual whitespace, periodic text, and duplicate ids and rows."""
    rng = random.Random(7)
    duplicate_text = prose(rng, 40)
    shared_passage = prose(rng, 30)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "no break wide \x00zero \x1cfile 😀 É"),
        (9007, "a" * 700),
        (9008, "ab cd " * 150),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9010, shared_passage + " " + prose(rng, 20)),
        (9010, prose(rng, 20) + "\n\n" + shared_passage),
        (None, shared_passage),
        (None, prose(rng, 25)),
        (None, None),
        (-5, "\t".join(shared_passage.split(" ")[:20]) + "\r\n"),
        (2**62, duplicate_text + " end"),
    ]


def generate_overlapping_texts(
    seed: int, count: int = 120
) -> list[tuple[int | None, str | None]]:
    """Generate unique texts, exact and near duplicates, and excerpts, followed by the edge-case texts.

    About a third of the generated texts share a common passage.
    """
    rng = random.Random(seed)
    shared_passage = prose(rng, 22)
    texts = [prose(rng, 80)]
    while len(texts) < count:
        base_text = rng.choice(texts)
        start = rng.randrange(len(base_text))
        texts.append(
            rng.choice(
                [
                    prose(rng, rng.randint(1, 120)),
                    base_text,
                    apply_random_edits(rng, base_text, rng.randint(1, 4)),
                    f"{prose(rng, 10)} {base_text[start : start + rng.randint(20, 200)]} {prose(rng, 5)}",
                    f"{prose(rng, rng.randint(1, 30))} {shared_passage} {prose(rng, rng.randint(1, 30))}",
                    f"{prose(rng, 1)} {shared_passage} {prose(rng, 1)}",
                ]
            )
        )
    return [*zip(rng.sample(range(count), count), texts), *build_edge_case_texts()]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` tuples, optionally followed by ``lang`` and ``source``."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def in_order(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_concurrently(jobs: dict) -> dict:
    """Run jobs in a thread pool and return their futures by name. Spark jobs on tiny tables mostly wait."""
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}
