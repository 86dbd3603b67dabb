"""Language identification by cross-parsing text against a labelled reference for each language.

A suffix automaton built from a language's reference text accepts exactly its substrings. Traversing
it splits the input into the longest phrases found in the reference. The phrase count, multiplied by
the log of the reference length and divided by the input length in bytes, estimates the
cross-entropy (Ziv and Merhav, 1993). The prediction is the language with the lowest estimate.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    when,
    xxhash64,
)

from cohortlens.errors import TooLargeError
from cohortlens.execution import collect_bounded
from cohortlens.llm import batches, corpus
from cohortlens.operators.joins import join_lookup
from cohortlens.sources import storage

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 1000
REFERENCE_BYTES = 100_000
MAX_MODEL_BYTES = 512 << 20
MAX_LANGUAGES = 2000

EXCERPT_CHARACTERS = 200
# Block size for parsing, which is vectorized over thousands of blocks. Phrases never span blocks.
BLOCK_BYTES = 256
# Cap each language's cost for a block at this multiple of the lowest cost, so that a quotation in
# another script cannot outweigh the longer text around it.
MAX_BLOCK_RATIO = 1.2
SLICE_BYTES = 4 << 20

_AUTOMATON_SCHEMA = (
    "lang string, reference_bytes long, sources binary, symbols binary, targets binary"
)
_PADDING = 0


def _has_letter(text: str) -> Column:
    return coalesce(col(text).rlike(r"\p{L}"), lit(False))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and text lengths, collapsing ASCII non-letter runs to one space."""
    data, offsets = batches.text_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | (data - np.uint8(ord("a")) < 26)
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    drop_indices = np.flatnonzero(~(is_letter | follows_letter[:-1]))
    lengths = np.diff(offsets - np.searchsorted(drop_indices, offsets))
    return (
        np.delete(np.where(is_letter, data, np.uint8(ord(" "))), drop_indices),
        lengths,
    )


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the minimal suffix automaton and return each state's transitions.

    Uses the online construction of Blumer et al. (1985). State 0 is the initial state.
    """
    transitions = [{}]
    suffix_link = [-1]
    depth = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = next_state = transitions[state][symbol]
        if depth[next_state] > depth[state] + 1:
            transitions.append(dict(transitions[next_state]))
            suffix_link.append(suffix_link[next_state])
            depth.append(depth[state] + 1)
            suffix_link[next_state] = suffix_link[last] = len(transitions) - 1
            while state >= 0 and transitions[state][symbol] == next_state:
                transitions[state][symbol] = suffix_link[last]
                state = suffix_link[state]
    return transitions


def _compile_automaton(excerpts: pa.Table) -> pa.Table:
    text = " ".join(excerpts.sort_by("position")["excerpt"].to_pylist())
    reference = _normalize_texts(pa.array([text]))[0].tobytes()
    transitions = build_suffix_automaton(reference)
    edges = np.array(
        [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
    )
    automaton = {
        "lang": excerpts["lang"][0].as_py(),
        "reference_bytes": len(reference),
        "sources": edges[:, 0].astype("<i4").tobytes(),
        "symbols": edges[:, 1].astype("u1").tobytes(),
        "targets": edges[:, 2].astype("<i4").tobytes(),
    }
    return pa.Table.from_pylist([automaton])


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct ``draw`` hashes per language.

    A prefilter keeps about twice that many, so no task has to rank all rows of a language.
    """
    hashes = storage.materialize(labelled.select("lang", "draw").distinct())
    language_counts = storage.materialize(hashes.groupBy("lang").count())
    is_candidate = pmod("draw", "count") < 2 * sample_size + 50
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = (
        join_lookup(hashes, language_counts, "lang")
        .filter(is_candidate)
        .withColumn("rank", rank)
    )
    return storage.materialize(ranked.filter(col("rank") <= sample_size).select("draw"))


def train(
    docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    reference_bytes: int = REFERENCE_BYTES,
) -> DataFrame:
    """Train one suffix automaton per ``lang`` on a bounded sample.

    Each language's reference is about ``reference_bytes`` of excerpts from at most
    ``documents_per_language`` distinct texts. Both texts and excerpts are sampled by hash. Rows
    with a null ``lang`` or no letters are ignored. Only the sampled texts are shuffled.
    """
    text = make_valid_utf8("text").alias("text")
    labelled = (
        docs.select(col("lang").cast("string"), text)
        .filter(col("lang").isNotNull() & _has_letter("text"))
        .withColumn("draw", xxhash64("lang", "text"))
    )
    sample = join_lookup(
        labelled, _sample_per_language(labelled, documents_per_language), "draw"
    )

    excerpt_array = regexp_extract_all(
        "text", lit(rf"(?s)\p{{L}}.{{0,{EXCERPT_CHARACTERS}}}"), 0
    )
    excerpts = sample.select("lang", explode(excerpt_array).alias("excerpt")).distinct()
    language_window = Window.partitionBy("lang").orderBy(xxhash64("excerpt"), "excerpt")
    excerpt_bytes = octet_length("excerpt")
    with_positions = excerpts.withColumn(
        "position", F.sum(excerpt_bytes).over(language_window) - excerpt_bytes
    )
    reference = with_positions.filter(col("position") < reference_bytes)
    return storage.materialize(
        reference.groupBy("lang").applyInArrow(_compile_automaton, _AUTOMATON_SCHEMA)
    )


def _count_phrases(automaton: dict, block_matrix: np.ndarray) -> np.ndarray:
    """Count the phrases per block. Each column of ``block_matrix`` holds one block's bytes."""
    sources, targets = (
        np.frombuffer(automaton[name], "<i4") for name in ("sources", "targets")
    )
    symbols = np.frombuffer(automaton["symbols"], np.uint8)
    # In the transition table, column 0 is for padding and column 1 for bytes not in the reference.
    alphabet = np.flatnonzero(np.bincount(symbols))
    byte_to_column = np.ones(256, np.int64)
    byte_to_column[_PADDING], byte_to_column[alphabet] = 0, 2 + np.arange(len(alphabet))
    width = 2 + len(alphabet)

    # Each entry is twice the next state's row offset, plus one if a new phrase starts. A missing
    # transition ends the phrase, and the byte starts the next one from the initial state.
    entries = 2 * width * targets + (sources == 0)
    restart_row = np.ones(width, np.int32)
    restart_row[0], restart_row[byte_to_column[symbols[sources == 0]]] = (
        0,
        entries[sources == 0],
    )
    transition_table = np.tile(restart_row, targets.max() + 1)
    transition_table[width * sources + byte_to_column[symbols]] = entries

    entry, phrase_counts = np.zeros((2, block_matrix.shape[1]), np.int32)
    for current_bytes in block_matrix:
        entry = transition_table.take(byte_to_column.take(current_bytes) + (entry >> 1))
        phrase_counts += entry & 1
    return phrase_counts


def _identify_batch(texts: pa.Array, automata: list[dict]) -> pa.Array:
    data, lengths = _normalize_texts(texts)
    block_counts = -(-lengths // BLOCK_BYTES)
    padded = np.insert(
        data, np.repeat(np.cumsum(lengths), -lengths % BLOCK_BYTES), _PADDING
    )
    block_matrix = np.ascontiguousarray(padded.reshape(-1, BLOCK_BYTES).T)
    phrase_counts = np.array(
        [_count_phrases(automaton, block_matrix) for automaton in automata]
    )
    bits = phrase_counts * np.log2(
        [[max(automaton["reference_bytes"], 256)] for automaton in automata]
    )
    bits = np.minimum(bits, MAX_BLOCK_RATIO * bits.min(axis=0))
    text_bits = [
        np.bincount(batches.parent_indices(block_counts), block_bits, len(texts))
        for block_bits in bits
    ]
    entropy = np.array(text_bits) / np.maximum(lengths, 1)
    min_entropy = entropy.min(axis=0)
    # Estimation noise falls with the square root of the length, so scale the margin by that factor.
    score = 1 / np.exp2((min_entropy - entropy) * np.sqrt(lengths)).sum(axis=0)
    language = pa.array([automaton["lang"] for automaton in automata]).take(
        entropy.argmin(axis=0)
    )
    return pa.StructArray.from_arrays(
        [language, score, min_entropy], ["lang_pred", "score", "entropy"]
    )


def identify_language(docs: DataFrame, automata: DataFrame) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``entropy`` to each row, based only on its full ``text``.

    ``score`` is the predicted language's normalized confidence (at most 1), and ``entropy`` is its
    estimated cross-entropy in bits per byte. Ties are broken by language name. Texts that are null
    or have no letters get ``und``, score 0 and null entropy, as do all texts if the model is empty.
    """
    automaton_bytes = sum(
        octet_length(column) for column in ("sources", "symbols", "targets")
    )
    if (automata.agg(F.sum(automaton_bytes)).first()[0] or 0) > MAX_MODEL_BYTES:
        raise TooLargeError(
            "the automata are too large to broadcast; lower reference_bytes"
        )
    rows = sorted(
        collect_bounded(automata, MAX_LANGUAGES, "languages"), key=lambda row: row.lang
    )
    result_type = "struct<lang_pred: string, score: double, entropy: double>"
    prediction = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(result_type)
    if rows:
        model = docs.sparkSession.sparkContext.broadcast([row.asDict() for row in rows])
        identify_udf = batches.make_text_udf(
            lambda texts: _identify_batch(texts, model.value), result_type, SLICE_BYTES
        )
        prediction = when(
            _has_letter("text"), identify_udf(make_valid_utf8("text"))
        ).otherwise(prediction)
    return corpus.unnest_columns(corpus.nest_columns(docs, found=prediction), "found.*")
