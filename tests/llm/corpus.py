"""Edge-case texts and helpers for building small synthetic test documents."""

import random
import re
from collections import Counter

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "one two",
    "12 345 !?",
    "  it's   we'll\n\n\nI'M '' ll   a  　\tb\u0085 c\x1c \x00 d  ",
    "<|endoftext|> a <|endoftext|>b<|endoftext|><|endoftext |endoftext|>.",
    "É é İ ı ß ẞ é 日本語のテキスト 👩‍👩‍👧 𝄞",
    "a" * 3000,
    "ha " * 400,
    " " * 700 + "end",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_words(
    seed, count, syllables=("ta", "ne", "ri", "so", "lu", "mé", "ka", "do")
):
    """Return a list of `count` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def documents(spark, rows):
    """Create a multi-partition DataFrame from (`doc_id`, `text`) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(3)


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))
