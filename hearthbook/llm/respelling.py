"""Normalise spelling variants in texts to their canonical form.

The variants table grows with the corpus, so it is joined rather than broadcast. A Bloom filter
prunes non-variant words before that join, and texts without variants before the join back.
"""

from __future__ import annotations

import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.batches import with_batch_columns
from hearthbook.llm.bloom import bloom_join, split_by_filter
from hearthbook.llm.frames import ascii_lower, get_unique_column_name
from hearthbook.llm.spelling_variants import WORD_PATTERN
from hearthbook.operators.joins import salted_lookup_join
from hearthbook.session import materialise, tidy

_TEXT = "make_valid_utf8(text)"
_ROW_KEY = "xxhash64(doc_id, text)"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@tidy
def respell(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each variant ``word`` in ``text`` with its ``root`` and add an ``n_respelt`` count.

    ``variants`` is the output of ``group_variants``, or the subset to apply. A rare word similar to
    a common one is not necessarily a typo, so filter for a high ``form_n / n``. Words are maximal
    runs of letters, matched ignoring ASCII case. Replacements preserve all-uppercase spelling and
    initial capitals. If a word has several roots, the smallest is used; null roots are ignored.

    Null and empty texts are unchanged, and text length is unlimited. Returns one row per input row,
    including duplicates and rows with a null ``doc_id``. Other columns pass through, except that an
    existing ``n_respelt`` is overwritten. Empty ``docs`` produces empty output, and empty
    ``variants`` leaves the texts unchanged.
    """
    roots = materialise(
        variants.filter("root != word").groupBy("word").agg(F.min("root").alias("root"))
    )
    word_array = F.regexp_extract_all(
        ascii_lower(F.expr(_TEXT)), F.lit(WORD_PATTERN), 0
    )
    key_col = get_unique_column_name(docs, "row_key")
    roots_col = get_unique_column_name(docs, "roots")
    words = docs.select(F.expr(_ROW_KEY), F.explode(F.array_distinct(word_array))).toDF(
        key_col, "word"
    )
    candidates, _ = split_by_filter(words, roots, "word")
    corrections = (
        salted_lookup_join(materialise(candidates), roots, "word", spread_by=[key_col])
        .groupBy(key_col)
        .agg(F.collect_set(F.struct("word", "root")).alias(roots_col))
    )
    keyed_docs = docs.withColumn(key_col, F.expr(_ROW_KEY))
    joined = bloom_join(keyed_docs, materialise(corrections), [key_col], "left")
    schema = "text STRING, n_respelt LONG"
    return with_batch_columns(
        joined, [F.expr(_TEXT), roots_col], _apply_corrections, schema
    ).drop(key_col, roots_col)


def _apply_corrections(texts: pa.Array, findings: pa.Array) -> tuple:
    corrected = texts.to_pylist()
    counts = [0] * len(texts)
    for row_idx, corrections in enumerate(findings.to_pylist()):
        if corrections:
            root_by_word = dict(map(dict.values, corrections))
            parts = re.split(f"({WORD_PATTERN})", corrected[row_idx])
            for i in range(1, len(parts), 2):
                if (root := root_by_word.get(parts[i].translate(_LOWER))) is not None:
                    parts[i] = _match_case(parts[i], root)
                    counts[row_idx] += 1
            corrected[row_idx] = "".join(parts)
    return pa.array(corrected, pa.string()), pa.array(counts, pa.int64())


def _match_case(original: str, root: str) -> str:
    if original.isupper():
        return root.upper()
    return root[:1].upper() + root[1:] if original[0].isupper() else root
