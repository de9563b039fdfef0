"""Small test corpora. All texts are synthetic, including the malformed ones."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n\n\n",
    "one",
    " two  words ",
    "ONE",
    "nul\x00byte nul\x00 nul",
    "no\u00a0break\u2003em\u3000wide \u0085 next\u2028line \x1c\x1d sep",
    "Ünï çödé İß 漢字かな 🍜🍜 e\u0301 ٣٤ ½",
    "it's they'll I'M o'clock ''s 's\t's  'd",
    "a  <|endoftext|>  b<|endoftext|><|endoftext|> <|endoftext| x\n<|endoftext|>",
    "tabs\t\tand  spaces   \n \n  end  ",
    "#*$%&|<> 12345 6.7 a1b2 x_y",
    "=" * 3000,
    "abcdefgh" * 2500 + "!",
]


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 3000
) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    syllables = ["th", "er", "on", "an", "ing", "ble", "st", "ou", "tion", "ea"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def apply_word_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def build_rows_with_edge_cases(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids, adding edge-case texts, a duplicate row, and duplicate, null and extreme ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    first, second = rows[0][1], rows[1][1]
    return [
        *rows,
        rows[0],
        (2, second),
        (None, first),
        (-(2**63), second),
        (2**63 - 1, first),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with ``extra_columns`` set to "mine"."""
    df = spark.createDataFrame(list(rows), "doc_id LONG, text STRING").coalesce(3)
    return df.withColumns({name: F.lit("mine") for name in extra_columns})


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows_of(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of row tuples."""
    return Counter(zip(*df.select(*columns).toArrow().to_pydict().values()))
