"""Compression-based language identification: a text compresses best with the dictionary for its own language."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.kernels.arrays import (
    from_binary,
    segment_sums,
    lengths_to_offsets,
    to_binary,
)
from lotledger.llm.kernels.words import letters_only
from lotledger.llm.tasks import (
    blockwise_udf,
    broadcast_model,
    struct_array,
    text_bytes,
    with_fields,
)
from lotledger.storage import materialise, scratch_scope

UNDETERMINED = "und"
COMPRESSION_LEVEL = 4

# Matches a dictionary entry: a word, or a chunk of text in a script written without spaces.
WORD = r"[\p{L}\p{M}]{1,24}"

# Words are ranked by capped document frequency, with a hash as the tie-breaker.
COUNT_CEILING = 255
TIE_BREAKS = 256

# Compress in chunks of this size, or a long text would mostly match against itself instead of the dictionary.
PIECE_BYTES = 2048

# The margin at which the score is 0.5.
HALF_SCORE_MARGIN = 0.02


class Dictionaries:
    """Per-language zstandard raw-content dictionaries built from sample text. Ties go to earlier languages."""

    def __init__(self, samples: Mapping[str, str]) -> None:
        self.languages = list(samples)
        self.contents = _normalise_texts(
            pa.array([samples[language] for language in self.languages], pa.string())
        )

    def compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return the compressed size in bytes of each full text under each language's dictionary."""
        cleaned = _normalise_texts(texts)
        chunks = [
            text[start : start + PIECE_BYTES]
            for text in cleaned
            for start in range(0, len(text), PIECE_BYTES)
        ]
        offsets = lengths_to_offsets(
            np.array([-(-len(text) // PIECE_BYTES) for text in cleaned])
        )
        sizes = np.zeros((len(cleaned), len(self.languages)))
        for lang_idx, compressor in enumerate(self._compressors):
            sizes[:, lang_idx] = segment_sums(
                np.array([len(compressor.compress(chunk)) for chunk in chunks]), offsets
            )
        return sizes

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        compressors = []
        for content in self.contents:
            parameters = zstandard.ZstdCompressionParameters.from_level(
                COMPRESSION_LEVEL,
                dict_size=max(map(len, self.contents)),
                source_size=PIECE_BYTES,
                min_match=4,
                format=zstandard.FORMAT_ZSTD1_MAGICLESS,
                write_content_size=False,
            )
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )
        return compressors

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "contents": self.contents}


def fit_dictionaries(
    docs: DataFrame,
    *,
    examples_per_language: int = 3000,
    dictionary_bytes: int = 250_000,
    max_languages: int = 200,
    lang_col: str = "lang",
    text_col: str = "text",
) -> Dictionaries:
    """Build each language's dictionary from its top words, placing the most frequent last, where matches are cheapest.

    Words are counted over the full texts of a hash sample of up to roughly ``examples_per_language`` rows. Ranking by
    document frequency keeps out words that come from repetition within a text or from a few mislabelled texts. Rows
    with a null language or no letters are ignored, and texts are deduplicated. Languages are ordered by descending row
    count, then by code point. Exceeding ``max_languages`` raises an error, to bound the data collected and broadcast.
    """
    labelled_df = docs.filter(F.isnotnull(lang_col) & _has_letter(text_col))
    labelled_df = labelled_df.select(
        F.col(lang_col).cast("string").alias("language"), F.col(text_col).alias("text")
    )
    counts = dict(
        labelled_df.groupBy("language")
        .count()
        .orderBy(F.desc("count"), "language")
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"{lang_col} has more than {max_languages} values; raise max_languages if they are languages"
        )
    if not counts:
        return Dictionaries({})

    sample_df = labelled_df.filter(
        F.pmod(F.xxhash64("text"), _lookup_by_language(counts)) < examples_per_language
    ).distinct()
    words = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORD), 0
    )
    rank = F.least(F.count("*"), F.lit(COUNT_CEILING)) * TIE_BREAKS + F.pmod(
        F.xxhash64("word"), F.lit(TIE_BREAKS)
    )
    with scratch_scope(docs.sparkSession):
        occurrences_df = sample_df.select(
            "language", F.explode(F.array_distinct(words)).alias("word")
        )
        ranked_df = materialise(
            occurrences_df.groupBy("language", "word").agg(rank.alias("rank"))
        )
        histogram = (
            ranked_df.groupBy("rank", "language")
            .agg(F.sum(F.octet_length("word") + 1))
            .collect()
        )
        cumulative_bytes = Counter()
        rank_cutoffs = dict.fromkeys(counts, 0)
        for rank, language, size in sorted(histogram, reverse=True):
            cumulative_bytes[language] += size
            if cumulative_bytes[language] > dictionary_bytes:
                rank_cutoffs[language] = max(rank_cutoffs[language], rank)
        vocabulary = ranked_df.filter(
            F.col("rank") > _lookup_by_language(rank_cutoffs)
        ).toArrow()

    words_by_language = defaultdict(list)
    for entry in vocabulary.sort_by(
        [("rank", "ascending"), ("word", "ascending")]
    ).to_pylist():
        words_by_language[entry["language"]].append(entry["word"])
    return Dictionaries(
        {language: " ".join([*words_by_language[language], ""]) for language in counts}
    )


def identify_language(
    docs: DataFrame,
    dictionaries: Dictionaries,
    *,
    min_margin: float = 0.02,
    text_col: str = "text",
) -> DataFrame:
    """Label each text with the language whose dictionary compresses it best, without a shuffle.

    ASCII case, digits and punctuation are ignored. Null texts and texts with no letters are labelled ``und`` with a
    score of 0, as are all texts if no languages were fitted. Ties resolve to the more common language with a margin
    of 0; with a single language the margin is 1. The result depends only on the text, so duplicates get the same label.
    Texts are never truncated. Empty input produces an empty result.

    Returns:
        ``docs`` with these columns added or replaced: ``best_language``; ``margin``, the relative reduction from the
        second smallest compressed size to the smallest; ``score``, from 0 to 1, increasing with the margin; and
        ``language``, which is the best language, or ``und`` if the margin is below ``min_margin``.
    """
    broadcast = broadcast_model(docs.sparkSession, dictionaries)

    def predict_language(texts: pa.Array) -> pa.Array:
        sizes = broadcast.value.compressed_sizes(texts)
        labels = pa.array([*broadcast.value.languages, UNDETERMINED])
        is_scorable = sizes.any(axis=1)
        sizes = np.pad(sizes, ((0, 0), (0, 2)), constant_values=np.inf)
        smallest, second_smallest = np.sort(sizes, axis=1).T[:2]
        margin = 1 - np.divide(
            smallest, second_smallest, out=np.ones(len(sizes)), where=is_scorable
        )
        best = np.where(is_scorable, sizes.argmin(axis=1), len(labels) - 1)
        return struct_array(
            best_language=labels.take(best),
            margin=margin,
            score=margin / (margin + HALF_SCORE_MARGIN),
        )

    text = F.when(_has_letter(text_col), text_bytes(text_col)).otherwise(F.lit(b""))
    schema = "best_language string, margin double, score double"
    scored_df = with_fields(docs, blockwise_udf(predict_language, schema)(text))
    is_confident = F.col("margin") >= min_margin
    return scored_df.withColumn(
        "language", F.when(is_confident, F.col("best_language")).otherwise(UNDETERMINED)
    )


def _lookup_by_language(values: Mapping[str, int]) -> Column:
    return F.create_map(*(F.lit(item) for pair in values.items() for item in pair))[
        F.col("language")
    ]


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase ASCII letters, collapse runs of other ASCII characters to one space, and strip leading spaces."""
    data, offsets = from_binary(texts)
    data = letters_only(data)
    is_letter = data != ord(" ")
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    return to_binary(
        data[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))
    ).to_pylist()
